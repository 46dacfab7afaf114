"""Split texts into dictionary-encoded words, so each distinct word is processed once per slice."""

import sys
from collections.abc import Callable, Sequence
from functools import cache
from itertools import chain
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tokenizers

from kerbsight.llm.arrays import (
    runs_to_binary,
    flatten_bytes,
    hash_strings,
    run_offsets,
    run_sums,
)

# Pre-tokenization regex that byte-level BPE tokenizers apply before merging.
BYTE_LEVEL_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_WHITE_SPACE_LEAD_BYTES = b"\xc2\xe1\xe2\xe3"


class Words(NamedTuple):
    """Dictionary-encoded words: `distinct[codes]` is the sequence, `lengths` the count per text."""

    distinct: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, words: pa.Array, lengths: np.ndarray) -> Self:
        """Dictionary-encode `words`."""
        encoded = pc.dictionary_encode(words)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), lengths)

    @classmethod
    def among(
        cls, parts: pa.ListArray, predicate: Callable[[pa.Array], pa.Array]
    ) -> Self:
        """Filter each text's parts by `predicate` and dictionary-encode the result."""
        flat_parts = parts.flatten()
        mask = predicate(flat_parts)
        lengths = run_sums(mask.to_numpy(False), parts.value_lengths().to_numpy())
        return cls.of(flat_parts.filter(mask), lengths)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace, dropping empty strings."""
    return Words.among(
        pc.ascii_split_whitespace(texts), lambda parts: pc.not_equal(parts, "")
    )


def split_pre_tokens(
    texts: pa.Array, pattern: str, special_tokens: Sequence[str] = ()
) -> Words:
    """Split texts into matches of `pattern`. Special tokens stay intact and act as boundaries."""
    if pattern != BYTE_LEVEL_PATTERN or any(" " in token for token in special_tokens):
        return _split_by_pattern(texts, pattern, special_tokens)
    # Regex matching is slow, so run it once per distinct space-delimited segment.
    segments = _split_before_spaces(
        texts, [token.encode()[0] for token in special_tokens]
    )
    pre_tokens = _split_by_pattern(segments.distinct, pattern, special_tokens)
    code_lists = pa.LargeListArray.from_arrays(
        run_offsets(pre_tokens.lengths), pre_tokens.codes
    )
    lengths = run_sums(pre_tokens.lengths[segments.codes], segments.lengths)
    return Words(
        pre_tokens.distinct,
        code_lists.take(segments.codes).flatten().to_numpy(),
        lengths,
    )


def _split_before_spaces(texts: pa.Array, excluded_next_bytes: list[int]) -> Words:
    """Split before spaces followed by non-whitespace, as the byte-level pattern always does."""
    data, sizes = flatten_bytes(texts)
    allows_split = np.arange(256) > ord(" ")
    allows_split[[*_WHITE_SPACE_LEAD_BYTES, *excluded_next_bytes]] = False
    space_offsets = np.flatnonzero(data[:-1] == ord(" "))
    is_start = np.zeros(len(data), bool)
    is_start[space_offsets] = allows_split[data[space_offsets + 1]]
    text_starts = run_offsets(sizes)[:-1][sizes > 0]
    is_start[text_starts - 1] = False
    is_start[text_starts] = True
    segments = runs_to_binary(data, np.diff(np.flatnonzero(is_start), append=len(data)))
    return Words.of(segments.view(pa.large_string()), run_sums(is_start, sizes))


def _split_by_pattern(
    texts: pa.Array, pattern: str, special_tokens: Sequence[str]
) -> Words:
    splitter = regex.compile(pattern)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_token_re = regex.compile(f"({'|'.join(map(regex.escape, longest_first))})")
    newer_unicode_re = regex.compile(_newer_unicode_char_class())

    def split_slow_path(text: str) -> list[str]:
        words = []
        for i, part in enumerate(
            special_token_re.split(text) if special_tokens else [text]
        ):
            matches = splitter.finditer(newer_unicode_re.sub("\uffff", part))
            words += (
                [part] if i % 2 else [part[slice(*match.span())] for match in matches]
            )
        return words

    needs_slow_path = pc.match_substring_regex(texts, newer_unicode_re.pattern)
    for token in special_tokens:
        needs_slow_path = pc.or_(needs_slow_path, pc.match_substring(texts, token))
    strings = texts.to_numpy(False).tolist()
    word_lists = list(
        map(split_slow_path if splitter.groups else splitter.findall, strings)
    )
    for row in pc.indices_nonzero(needs_slow_path).to_pylist():
        word_lists[row] = split_slow_path(strings[row])
    lengths = np.fromiter(map(len, word_lists), np.int64, len(word_lists))
    return Words.of(
        pa.array(list(chain.from_iterable(word_lists)), pa.string()), lengths
    )


@cache
def _newer_unicode_char_class() -> str:
    """Build a character class of letters and numbers known to `regex` but not to tokenizers.

    Tokenizer libraries use an older Unicode version in which these are unassigned, like U+FFFF.
    """
    pattern = r"[\p{L}\p{N}]+"
    all_chars = (
        np.arange(sys.maxunicode, dtype="<u4").tobytes().decode("utf-32-le", "ignore")
    )
    remove_known = tokenizers.normalizers.Replace(tokenizers.Regex(pattern), "")
    unknown = (
        remove_known.normalize_str("".join(regex.findall(pattern, all_chars)))
        + "\uffff"
    )
    code_points = np.array([ord(character) for character in unknown])
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) != 1) + 1)
    return "[" + "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in ranges) + "]"


class WordCache:
    """Per-worker cache of token ids for up to `capacity` short words.

    Ids are stored and returned as packed little-endian uint32 bytes. Words and ids are kept in flat
    arrays. The cache is direct-mapped: each word hashes to a single slot, and hits are verified
    against the full word, so a collision only causes re-encoding.
    """

    LONGEST_WORD = 64
    _SLOTS = 1 << 21

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], capacity: int = 500_000
    ):
        self._encode = encode
        self._capacity = capacity
        self._words = self._ids = pa.array([], pa.large_binary())
        self._places = np.full(self._SLOTS, -1, np.int32)

    def ids_of_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids, encoding any cache misses. `words` must be distinct."""
        slots = (hash_strings(words) % self._SLOTS).view(np.int64)
        positions = self._places[slots]
        indices = pa.array(positions, mask=positions < 0)
        is_hit = pc.equal(
            self._words.take(indices), words.cast(pa.large_binary())
        ).fill_null(False)
        is_miss = pc.invert(is_hit)
        new_words = words.filter(is_miss)
        new_ids = pa.array(
            self._encode(new_words.to_numpy(False).tolist()), pa.large_binary()
        )
        ids = pc.replace_with_mask(self._ids.take(indices), is_miss, new_ids)
        self._remember(new_words, new_ids, slots[is_miss.to_numpy(False)])
        return ids

    def ids_of_texts(self, words: Words) -> pa.Array:
        """Return the concatenated token ids of each text's words."""
        data, word_bytes = flatten_bytes(
            self.ids_of_words(words.distinct).take(words.codes)
        )
        return runs_to_binary(data, run_sums(word_bytes, words.lengths))

    def _remember(self, words: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        mask = (self._places[slots] < 0) & (
            pc.utf8_length(words).to_numpy() <= self.LONGEST_WORD
        )
        self._places[slots[mask]] = len(self._words) + np.arange(mask.sum())
        self._words = pa.concat_arrays(
            [self._words, words.filter(mask).cast(pa.large_binary())]
        )
        self._ids = pa.concat_arrays([self._ids, ids.filter(mask)])
        if len(self._words) > self._capacity:
            # Evict the newest entries, since frequent words tend to be cached early.
            num_retained = self._capacity * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
            self._places[self._places >= num_retained] = -1
