"""Exact top-k inner product search with term-at-a-time scoring.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks forms a tile. For
each tile, a task builds an inverted index of the candidates, scatter-adds each query term's
weighted postings into a dense score matrix, and selects the top k with a partial sort. Spark then
merges the per-tile results. All pairs are scored in integer arithmetic, so results are exact.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.llm.arrays import run_ids
from kerbsight.sources.scratch import materialize
from kerbsight.workers import ship_package

# Score matrix dimensions, sized to fit in the CPU cache.
_CANDIDATES_PER_STEP = 1024
_QUERIES_PER_STEP = 64

_LONG = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize `embedding` as floor(`scale` * x) into sparse vectors: `vec_id`, `terms`, `weights`.

    Null vectors and vectors with a null or non-finite component are dropped. Components are clamped
    to the int64 range.
    """
    vector = F.col("embedding").cast("array<double>")
    quantized = F.transform(vector, lambda x: F.floor(x * scale))
    valid_df = embeddings.filter(F.forall(vector, lambda x: F.abs(x) < math.inf))
    nonzero_indices = F.transform(
        "whole", lambda weight, term: F.when(weight != 0, term)
    )
    return valid_df.select("vec_id", quantized.alias("whole")).select(
        "vec_id",
        F.array_compact(nonzero_indices).alias("terms"),
        F.array_remove("whole", 0).alias("weights"),
    )


def search(
    queries: DataFrame, candidates: DataFrame, k: int, block_entries: int = 1 << 21
) -> DataFrame:
    """Return up to `k` top-scoring candidates per query: `query_id`, `rank`, `vec_id`, `score`.

    Both inputs have `vec_id`, distinct integer `terms` and their integer `weights`. Self-matches
    are excluded and ties go to the smaller id. Missing terms have weight 0, so vectors may be empty
    or differ in length. Scores are clamped to the int64 range. Rows containing any null are
    dropped, and rows that share an id are deduplicated by keeping the greatest vector.

    Each block holds about `block_entries` terms, which bounds per-task memory.
    """
    spark = queries.sparkSession
    ship_package(spark)
    queries, query_blocks = _prepare_vectors(queries, block_entries)
    candidates, candidate_blocks = _prepare_vectors(candidates, block_entries)
    min_candidate_blocks = math.ceil(
        spark.sparkContext.defaultParallelism / query_blocks
    )
    candidate_blocks = max(candidate_blocks, min_candidate_blocks)

    def group_by_tile(
        vectors: DataFrame, hash_axis: tuple[str, int], fanout_axis: tuple[str, int]
    ):
        replicated_df = vectors.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), F.lit(hash_axis[1]))
            .cast("int")
            .alias(hash_axis[0]),
            F.explode(F.sequence(F.lit(0), F.lit(fanout_axis[1] - 1))).alias(
                fanout_axis[0]
            ),
        )
        # Tiles are compute-heavy for their size, so fix the partition count to prevent coalescing.
        num_partitions = min(2 * query_blocks * candidate_blocks, 1 << 20)
        return replicated_df.repartition(num_partitions, "row", "column").groupBy(
            "row", "column"
        )

    rows = ("row", query_blocks)
    columns = ("column", candidate_blocks)
    tiles = group_by_tile(queries, rows, columns).cogroup(
        group_by_tile(candidates, columns, rows)
    )
    # Fetch k + 1 results because one of them may be a self-match.
    matches = tiles.applyInArrow(
        lambda query_block, candidate_block: _search_tile(
            query_block, candidate_block, k + 1
        ),
        "query_id long, vec_id long, score long",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        matches.filter("query_id != vec_id")
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )


class _InvertedIndex(NamedTuple):
    """Inverted index over a batch of vectors, mapping each term to its row indices and weights."""

    ids: np.ndarray
    by_term: dict[int, tuple[np.ndarray, np.ndarray]]
    largest_norm: float


def _prepare_vectors(vectors: DataFrame, block_entries: int) -> tuple[DataFrame, int]:
    """Return the valid vectors, deduplicated by id, and the number of blocks they need."""
    vector = F.struct(
        *(F.col(name).cast("array<long>").alias(name) for name in ("terms", "weights"))
    )
    has_no_nulls = F.forall(
        F.concat("terms", "weights"), lambda value: value.isNotNull()
    )
    is_valid = has_no_nulls & (F.size("terms") == F.size("weights"))
    deduplicated_df = materialize(
        vectors.filter(F.isnotnull("vec_id") & is_valid)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.max(vector).alias("vector"))
        .select("vec_id", "vector.*"),
        "vectors",
    )
    num_entries = deduplicated_df.agg(F.sum(F.size("terms") + 1)).first()[0] or 1
    return deduplicated_df, math.ceil(num_entries / block_entries)


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    candidates = candidates.sort_by("vec_id").combine_chunks()
    indexes = [
        _build_inverted_index(batch)
        for batch in candidates.to_batches(_CANDIDATES_PER_STEP)
        if len(batch)
    ]
    results = [np.empty((3, 0), np.int64)]
    for batch in filter(len, queries.combine_chunks().to_batches(_QUERIES_PER_STEP)):
        query_index = _build_inverted_index(batch)
        ids = scores = np.empty((len(query_index.ids), 0), np.int64)
        for postings in indexes:
            scores = np.hstack([scores, _accumulate_scores(query_index, postings).T])
            ids = np.hstack(
                [ids, np.broadcast_to(postings.ids, (len(ids), len(postings.ids)))]
            )
            mask = _top_k_mask(scores, k)
            ids, scores = (
                values[mask].reshape(len(mask), -1) for values in (ids, scores)
            )
        results.append(
            np.stack(
                [np.repeat(query_index.ids, ids.shape[1]), ids.ravel(), scores.ravel()]
            )
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _build_inverted_index(vectors: pa.RecordBatch) -> _InvertedIndex:
    terms, weights = (
        vectors[name].flatten().to_numpy() for name in ("terms", "weights")
    )
    rows = run_ids(vectors["terms"].value_lengths().to_numpy())
    order = np.argsort(terms, kind="stable")
    distinct_terms, starts = np.unique(terms[order], return_index=True)
    postings = zip(
        np.split(rows[order], starts[1:]), np.split(weights[order], starts[1:])
    )
    largest_norm = math.sqrt(
        np.bincount(rows, np.square(weights, dtype=float), 1).max()
    )
    return _InvertedIndex(
        vectors["vec_id"].to_numpy(),
        dict(zip(distinct_terms.tolist(), postings)),
        largest_norm,
    )


def _accumulate_scores(
    queries: _InvertedIndex, candidates: _InvertedIndex
) -> np.ndarray:
    """Compute the candidate-by-query score matrix in an integer dtype that cannot overflow."""
    score_bound = queries.largest_norm * candidates.largest_norm
    dtype = (
        np.int32 if score_bound < 2**30 else np.int64 if score_bound < 2**62 else object
    )
    scores = np.zeros((len(candidates.ids), len(queries.ids)), dtype)
    for term in queries.by_term.keys() & candidates.by_term.keys():
        rows, weights = candidates.by_term[term]
        columns, query_weights = queries.by_term[term]
        if 8 * len(columns) > len(queries.ids):
            # Scatter-adding entire rows is much cheaper than updating individual cells.
            dense_weights = np.zeros(len(queries.ids), dtype)
            dense_weights[columns] = query_weights
            scores[rows] += np.outer(weights.astype(dtype), dense_weights)
        else:
            products = np.outer(weights.astype(dtype), query_weights.astype(dtype))
            scores[rows[:, None], columns] += products
    return (
        scores.clip(_LONG.min, _LONG.max).astype(np.int64)
        if dtype is object
        else scores
    )


def _top_k_mask(scores: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of up to `k` top scores per row, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    kth_score = np.partition(scores, -k, axis=1)[:, [-k]]
    above = scores > kth_score
    equal = scores == kth_score
    return above | (
        equal & (np.cumsum(equal, axis=1) <= k - above.sum(axis=1, keepdims=True))
    )
