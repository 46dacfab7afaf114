"""Exact token counts using a two-tier map-side lookup.

A byte-level BPE tokenizer encodes each pre-token independently, so a text's token count is the sum
over its pre-tokens. Frequent pre-tokens are looked up in a compact broadcast hash table. Misses
fall back to the tokenizer through a per-worker cache. Pre-tokens are never shuffled.
"""

import json
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.llm.arrays import HashTable, hash_strings, run_sums
from kerbsight.llm.groups import sample_approx_rows
from kerbsight.llm.tasks import SLICE_BYTES, annotate, iter_slices, sanitize_text
from kerbsight.llm.vocabularies import ID_BYTES, read_vocabulary, worker_cache
from kerbsight.llm.words import BYTE_LEVEL_PATTERN, WordCache, split_pre_tokens
from kerbsight.workers import ship_package


def count_tokens(
    docs: DataFrame, tokenizer_path: str, lookup: HashTable | None = None
) -> DataFrame:
    """Add `n_tokens`, the full text's token count under a byte-level BPE `tokenizer.json`.

    No special tokens are added; one that appears in the text counts as a single token. Null or
    empty text counts as 0. Rows are counted independently. `lookup` must come from
    `build_token_count_lookup` with the same tokenizer, and is built from `docs` by default. Which
    pre-tokens it contains affects only performance, never the counts.
    """
    definition = read_vocabulary(tokenizer_path)
    special_tokens = _get_special_tokens(definition)
    lookup = lookup or build_token_count_lookup(docs, tokenizer_path)
    broadcast = docs.sparkSession.sparkContext.broadcast((lookup, definition))

    def count_slice_tokens(texts: pa.Array) -> list[np.ndarray]:
        count_lookup, tokenizer_json = broadcast.value
        pre_tokens = split_pre_tokens(texts, BYTE_LEVEL_PATTERN, special_tokens)
        token_counts = count_lookup.get(hash_strings(pre_tokens.distinct)).astype(
            np.int64
        )
        misses = np.flatnonzero(token_counts == 0)
        token_counts[misses] = _encoded_lengths(
            tokenizer_json, pre_tokens.distinct.take(misses)
        )
        return [run_sums(token_counts[pre_tokens.codes], pre_tokens.lengths)]

    return annotate(docs, count_slice_tokens, "n_tokens long", sanitize_text())


def build_token_count_lookup(
    docs: DataFrame,
    tokenizer_path: str,
    size: int = 1 << 17,
    sample_docs: int = 2_000,
    sample_bytes: int = 16 << 20,
) -> HashTable:
    """Build a hash-to-token-count lookup of up to `size` frequent pre-tokens (10 bytes per slot).

    A single task selects them from a sample capped at roughly `sample_docs` documents and
    `sample_bytes` of text.
    """
    spark = docs.sparkSession
    ship_package(spark)
    definition = read_vocabulary(tokenizer_path)
    special_tokens = _get_special_tokens(definition)
    broadcast = spark.sparkContext.broadcast(definition)

    def build_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, remaining_bytes = Counter(), sample_bytes
        for (texts,) in iter_slices(batches, SLICE_BYTES):
            if remaining_bytes > 0:
                words = split_pre_tokens(texts, BYTE_LEVEL_PATTERN, special_tokens)
                counts.update(
                    dict(
                        zip(
                            words.distinct.to_pylist(),
                            np.bincount(words.codes).tolist(),
                        )
                    )
                )
                remaining_bytes -= texts.nbytes
        top_words = [
            w for w, _ in counts.most_common(size) if len(w) <= WordCache.LONGEST_WORD
        ]
        pre_tokens = pa.array(top_words, pa.string())
        lengths = _encoded_lengths(broadcast.value, pre_tokens).astype(np.uint16)
        yield pa.record_batch(
            {
                "hashes": [hash_strings(pre_tokens).tobytes()],
                "lengths": [lengths.tobytes()],
            }
        )

    sample = sample_approx_rows(docs, sample_docs).select(sanitize_text().alias("text"))
    sample = sample.filter(F.octet_length("text") <= SLICE_BYTES).repartition(1)
    # Spark runs no task for an input it knows is empty, so there may be no result row.
    results = sample.mapInArrow(
        build_entries, "hashes binary, lengths binary"
    ).collect()
    hashes, lengths = results[0] if results else (b"", b"")
    return HashTable(
        np.frombuffer(hashes, np.uint64), np.frombuffer(lengths, np.uint16), missing=0
    )


def _encoded_lengths(definition: str, words: pa.Array) -> np.ndarray:
    return (
        pc.binary_length(worker_cache(definition).ids_of_words(words)).to_numpy()
        // ID_BYTES
    )


def _get_special_tokens(definition: str) -> list[str]:
    """Return the added tokens. Raise `ValueError` unless the tokenizer is plain byte-level."""
    config = json.loads(definition)
    pre_tokenizer = config["pre_tokenizer"] or {}
    tokens = config["added_tokens"]
    if (
        config["normalizer"]
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in tokens
        )
    ):
        raise ValueError(
            "token counts need a plain byte-level tokenizer without a normalizer"
        )
    return [token["content"] for token in tokens]
