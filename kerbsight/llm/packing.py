"""Pack examples into training sequences using vector bin packing.

A sequence has three capacities: tokens, segments, and tokens that contribute to the loss. The last
balances the loss weight across sequences when prompts are masked, as in instruction data. Sequences
are filled using the dot-product heuristic (Panigrahy et al., 2011): among the pieces that fit, pick
the one whose demand vector has the largest dot product with the remaining capacity.

The pipeline is `tokenize`, `split_into_pieces`, `pack` and `assemble_sequences`.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbsight.llm.tasks import annotate, map_groups, sanitize_text
from kerbsight.llm.vocabularies import (
    ID_BYTES,
    encode_strings,
    read_vocabulary,
    worker_cache,
)
from kerbsight.llm.words import split_words
from kerbsight.operators.joins import lookup_join
from kerbsight.sources.scratch import materialize


@dataclass(frozen=True)
class SequenceLimits:
    """Capacity limits for a single training sequence."""

    tokens: int = 2048
    segments: int = 128
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def tokenize(
    docs: DataFrame, tokenizer_path: str, end_id: int, prompt_col: str | None = None
) -> DataFrame:
    """Add `token_ids` (little-endian unsigned 32-bit integers) and the `prompt_tokens` count.

    The ids are the `tokenizer.json` encoding of `prompt_col` (if given), followed by that of the
    full `text`, then `end_id`. Prompt tokens are excluded from the loss. Null or empty text yields
    only `end_id`. Each row is a separate example, regardless of its id.
    """
    tokenizer_json = read_vocabulary(tokenizer_path)
    encode_by_word = _ignores_white_space(tokenizer_json)
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(texts: pa.Array) -> pa.Array:
        if encode_by_word:
            return worker_cache(tokenizer_broadcast.value).ids_of_texts(
                split_words(texts)
            )
        return pa.array(
            encode_strings(tokenizer_broadcast.value, texts.to_pylist()),
            pa.large_binary(),
        )

    def tokenize_batch(texts: pa.Array, prompts: pa.Array) -> list:
        end_token, separator = pa.array(
            [end_id.to_bytes(ID_BYTES, "little"), b""], pa.large_binary()
        )
        prompt_ids = encode(prompts)
        token_ids = pc.binary_join_element_wise(
            prompt_ids, encode(texts), end_token, separator
        )
        return [token_ids, pc.binary_length(prompt_ids).to_numpy() // ID_BYTES]

    prompts = sanitize_text(prompt_col) if prompt_col else F.lit("")
    schema = "token_ids binary, prompt_tokens long"
    return annotate(
        docs, tokenize_batch, schema, sanitize_text(), prompts, slice_bytes=4 << 20
    )


def split_into_pieces(
    examples: DataFrame, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Split the output of `tokenize` into pieces that each fit in a sequence.

    Examples that already fit are not split. Each piece has `doc_id`, `start`, `length`,
    `loss_tokens`, its example's `doc_tokens`, and its own `token_ids`.
    """
    doc_tokens = (F.length("token_ids") / ID_BYTES).cast("long")
    within_loss_limit = doc_tokens - F.col("prompt_tokens") <= limits.loss_tokens
    step = F.when(within_loss_limit, limits.tokens).otherwise(
        min(limits.tokens, limits.loss_tokens)
    )
    with_sizes = examples.select(
        "doc_id",
        "token_ids",
        "prompt_tokens",
        doc_tokens.alias("doc_tokens"),
        step.alias("step"),
    )
    starts = F.sequence(F.lit(0), F.col("doc_tokens") - 1, "step")
    start = F.col("start")
    length = F.least("step", F.col("doc_tokens") - F.col("start"))
    tokens_after_prompt = F.greatest(start + length - F.col("prompt_tokens"), F.lit(0))
    byte_span = ((start * ID_BYTES + 1).cast("int"), (length * ID_BYTES).cast("int"))
    return with_sizes.withColumn("start", F.explode(starts)).select(
        "doc_id",
        "start",
        length.alias("length"),
        F.least(length, tokens_after_prompt).alias("loss_tokens"),
        "doc_tokens",
        F.col("token_ids").substr(*byte_span).alias("token_ids"),
    )


def pack(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 8192
) -> DataFrame:
    """Add `sequence_id` and `offset` to the output of `split_into_pieces`, keeping all columns.

    Pieces are hash-partitioned into pools of about `pool_size` that are packed independently, so
    the result does not depend on input partitioning. Ties between equally sized pieces are broken
    by `doc_id` and `start`. Any number of rows may have null or duplicate ids, but their placement
    may depend on the partitioning. Sequence ids are not consecutive.
    """
    pooled, num_pools = _assign_pools(pieces.drop("sequence_id", "offset"), pool_size)

    def pack_pool(table: pa.Table) -> pa.Table:
        # Sort only the sizes, so token ids are returned zero-copy in their original batches.
        pool_pieces = pa.Table.from_struct_array(table["piece"])
        order = pc.sort_indices(
            pool_pieces, [("doc_id", "ascending"), ("start", "ascending")]
        ).to_numpy()
        lengths, loss_tokens = (
            pool_pieces[name].to_numpy()[order] for name in ("length", "loss_tokens")
        )
        sequence_indices, offsets = np.empty((2, len(table)), np.int64)
        sequence_indices[order], offsets[order] = bin_pack_pool(
            lengths, loss_tokens, limits
        )
        sequence_ids = sequence_indices * num_pools + table["pool"][0].as_py()
        return pa.table(
            {"piece": table["piece"], "sequence_id": sequence_ids, "offset": offsets}
        )

    added_fields = StructType.fromDDL("sequence_id long, offset long")
    schema = StructType([pooled.schema["piece"], *added_fields])
    return map_groups(pooled.groupBy("pool"), pack_pool, schema).select(
        "piece.*", *added_fields.names
    )


def assemble_sequences(
    packed: DataFrame, limits: SequenceLimits = SequenceLimits(), pad_id: int = 0
) -> DataFrame:
    """Return one row per `sequence_id` with its `token_ids`, padded to the limit, and `segments`.

    Each segment has `offset`, `length`, `loss_tokens` (counted from its end), `doc_id` and `start`.
    These fields are used to build attention masks, position ids and loss masks.
    """
    segment = F.struct(
        "offset", "length", "loss_tokens", "doc_id", "start", "token_ids"
    )
    grouped = packed.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment)).alias("parts")
    )
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padding = F.lit(pad_id.to_bytes(ID_BYTES, "little"))
    return grouped.select(
        "sequence_id",
        F.rpad(token_ids, limits.tokens * ID_BYTES, padding).alias("token_ids"),
        F.transform("parts", lambda part: part.dropFields("token_ids")).alias(
            "segments"
        ),
    )


def bin_pack_pool(
    lengths: np.ndarray, loss_tokens: np.ndarray, limits: SequenceLimits
) -> tuple[np.ndarray, np.ndarray]:
    """Pack one pool with the dot-product heuristic; return each piece's sequence index and offset.

    Demands and remaining capacity are normalized by total capacity, and each dimension is weighted
    by the pool's mean demand for it. Pieces with identical demands are grouped and scored once.
    """
    capacity = np.array([limits.tokens, limits.segments, limits.loss_tokens])
    demands = np.column_stack([lengths, np.ones_like(lengths), loss_tokens])
    if (demands > capacity).any():
        raise ValueError("a piece exceeds the limits; cut and pack with the same ones")
    group_demands, group_ids, unplaced_counts = np.unique(
        demands, axis=0, return_inverse=True, return_counts=True
    )
    queue = np.argsort(group_ids, kind="stable")
    heads = np.cumsum(unplaced_counts) - unplaced_counts
    weighted_demands = group_demands / capacity**2 * (demands / capacity).mean(axis=0)
    group_lengths = group_demands[:, 0].copy()
    group_loss_tokens = group_demands[:, 2].copy()

    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    sequence_index, free_capacity = 0, capacity.copy()

    def find_best_group() -> int | None:
        candidates = slice(np.searchsorted(group_lengths, free_capacity[0], "right"))
        scores = (weighted_demands[candidates] @ free_capacity) * (
            group_loss_tokens[candidates] <= free_capacity[2]
        )
        return scores.argmax() if free_capacity[1] and scores.any() else None

    for _ in lengths:
        if (group := find_best_group()) is None:
            sequence_index, free_capacity = sequence_index + 1, capacity.copy()
            group = find_best_group()
        piece = queue[heads[group]]
        sequence_indices[piece], offsets[piece] = (
            sequence_index,
            limits.tokens - free_capacity[0],
        )
        free_capacity -= group_demands[group]
        heads[group] += 1
        unplaced_counts[group] -= 1
        if not unplaced_counts[group]:
            weighted_demands[group] = 0
    return sequence_indices, offsets


def _assign_pools(pieces: DataFrame, pool_size: int) -> tuple[DataFrame, int]:
    """Return the rows as `piece` structs with an assigned `pool`, and the number of pools.

    Duplicate ids cause hash skew, so pools over twice `pool_size` are rehashed by row number.
    """
    row_number = F.monotonically_increasing_id().alias("number")
    numbered = materialize(
        pieces.select(F.struct("*").alias("piece"), row_number), "pieces"
    )
    num_pools = max(math.ceil(numbered.count() / pool_size), 1)

    def hash_to_pool(*columns: Column | str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(num_pools))

    pooled = numbered.withColumn(
        "pool", hash_to_pool(F.col("piece.doc_id").cast("long"), "piece.start")
    )
    skewed_pools = pooled.groupBy("pool").count().filter(F.col("count") > 2 * pool_size)
    with_skew_counts = lookup_join(
        pooled, materialize(skewed_pools, "crowded-pools"), ["pool"], "left"
    )
    pool = F.when(F.isnull("count"), F.col("pool")).otherwise(hash_to_pool("number"))
    return with_skew_counts.select("piece", pool.alias("pool")), num_pools


def _ignores_white_space(tokenizer_json: str) -> bool:
    """Check whether whitespace only separates words, so each distinct word can be encoded once."""
    words = ["One", "two,", "3", "it's", "über", "."]
    text = " One two,\t3\r\nit's  über\x0b\x0c.\n"
    encoded_text, *encoded_words = encode_strings(tokenizer_json, [text, *words])
    return encoded_text == b"".join(encoded_words)
