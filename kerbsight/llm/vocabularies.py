"""Tokenizer loading. Files are read on the driver and broadcast, so executors need no copy."""

import os
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from kerbsight.llm.tasks import cached_for_step
from kerbsight.llm.words import WordCache

# Token ids are serialized as little-endian unsigned integers of this width.
ID_BYTES = 4

# Registered as an added token so that the words on either side are encoded independently.
_SEPARATOR = "\0"
_WORDS_PER_CALL = 128


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of `name` in `folder` (default: the `TOKENIZER_DIR` environment variable)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """Read a tokenizer file as UTF-8 text."""
    return Path(path).read_text(encoding="utf-8")


def encode_strings(definition: str, strings: list[str]) -> list[bytes]:
    """Encode each string to token ids with a `tokenizers` definition, adding no special tokens."""
    return [_ids(_load_tokenizer(definition), string).tobytes() for string in strings]


@cached_for_step
def worker_cache(definition: str) -> WordCache:
    """Return this worker's cache of encoded words, shared by tasks of the same step."""
    return WordCache(partial(_encode_words, definition))


def _encode_words(definition: str, words: list[str]) -> list[bytes]:
    """Like `encode_strings`, but batched, as per-call overhead rivals encoding a short word."""
    tokenizer = _load_tokenizer(definition, _SEPARATOR)
    encoded = []
    for start in range(0, len(words), _WORDS_PER_CALL):
        batch = words[start : start + _WORDS_PER_CALL]
        ids = _ids(tokenizer, _SEPARATOR.join(batch))
        separator_offsets = (
            np.flatnonzero(ids == tokenizer.token_to_id(_SEPARATOR)) * ID_BYTES
        )
        if len(separator_offsets) == len(batch) - 1:
            data, boundaries = ids.tobytes(), [
                -ID_BYTES,
                *separator_offsets.tolist(),
                None,
            ]
            encoded += [
                data[offset + ID_BYTES : end] for offset, end in pairwise(boundaries)
            ]
        else:
            encoded += encode_strings(definition, batch)
    return encoded


def _ids(tokenizer: Tokenizer, string: str) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([string], add_special_tokens=False)[0].ids, "<u4"
    )


@cached_for_step
def _load_tokenizer(definition: str, *separators: str) -> Tokenizer:
    # Disable tokenizer parallelism by default because Spark allocates one core per task.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.add_special_tokens(list(separators))
    return tokenizer
