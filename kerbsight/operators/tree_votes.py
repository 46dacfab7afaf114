"""Vectorized random forest inference over batches of rows.

MLlib passes each row through all trees, whose nodes do not fit in the CPU cache. Here a batch is
scored one tree at a time. Votes are summed in the same order, so the results are identical.
"""

from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from kerbsight.operators.tree_tops import TOP_LEVELS, TreeTopIndex, take

_TREES_PER_CHECK = 4
_COMPACTION_THRESHOLD = 0.3
_ROUNDING_MARGIN = 1 + 1e-9


class Tree(NamedTuple):
    """A decision tree stored as flat arrays.

    Node n occupies slots 2n and 2n + 1, which point to its right and left child respectively.
    Leaves point to themselves.
    """

    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    child: np.ndarray
    shares: np.ndarray

    def top(self, num_levels: int) -> np.ndarray:
        """Return the slots of the nodes down to depth `num_levels`, in `TreeTopIndex` order."""
        slots = np.zeros(2, np.intp)
        for level in range(num_levels):
            slots = np.append(slots, self.child[slots[1 << level :, None] + (1, 0)])
        return slots

    def vote(
        self, values: np.ndarray, node: np.ndarray, start_level: int
    ) -> np.ndarray:
        """Traverse from `node` at `start_level` and return each row's (free, full) probabilities."""
        row_offsets = np.arange(0, values.size, values.shape[1])
        for _ in range(start_level, self.depth):
            value = take(values.ravel(), take(self.feature, node) + row_offsets)
            node = take(self.child, node + (value <= take(self.threshold, node)))
        return take(self.shares, node)


class _TreeEnsemble:
    """A forest's trees, their `TreeTopIndex`, and the nodes directly below the indexed levels."""

    def __init__(self, trees: Sequence[Tree]):
        num_levels = min(TOP_LEVELS, max(tree.depth for tree in trees))
        top_slots, self.below = np.hsplit(
            np.stack([tree.top(num_levels) for tree in trees]), 2
        )
        splits = [
            (tree.feature[slots], tree.threshold[slots])
            for tree, slots in zip(trees, top_slots)
        ]
        self.trees = trees
        self.tops = TreeTopIndex.of(*map(np.stack, zip(*splits)))

    def vote(self, tree_id: int, values: np.ndarray, bitmaps: np.ndarray) -> np.ndarray:
        """Return the (free, full) probabilities that the given tree predicts for each row."""
        node = take(
            self.below[tree_id], self.tops.exits(tree_id, bitmaps)[: len(values)]
        )
        return self.trees[tree_id].vote(values, node, self.tops.levels)


def read_trees(spark: SparkSession, model_dir: str) -> tuple[Tree, ...]:
    """Load the trees of a saved MLlib forest."""
    nodes_df = spark.read.parquet(f"{model_dir}/data").select("treeID", "nodeData.*")
    nodes_df = nodes_df.selectExpr(
        "treeID",
        "id",
        "greatest(split.featureIndex, 0)",
        "coalesce(get(split.leftCategoriesOrThreshold, 0), 0)",
        *(
            f"if({child_col} < 0, id, {child_col})"
            for child_col in ("rightChild", "leftChild")
        ),
        *(f"impurityStats[{label}]" for label in (0, 1)),
    )
    sorted_nodes = nodes_df.toArrow().sort_by(
        [("treeID", "ascending"), ("id", "ascending")]
    )
    _, node_ids, *columns = (column.to_numpy() for column in sorted_nodes.columns)
    root_offsets = np.flatnonzero(node_ids == 0)[1:]
    return tuple(
        map(_build_tree, *(np.split(column, root_offsets) for column in columns))
    )


def predict_probability(
    trees: Sequence[Tree], features: Column, max_probability: Column | float = 1.0
) -> Column:
    """Predict the probability of being full from an array column of features.

    Vote totals never decrease, so rows that exceed `max_probability` can exit early and get null.
    """
    ensemble = _TreeEnsemble(trees)

    @F.arrow_udf("double")
    def forest_votes(rows: pa.Array, limits: pa.Array) -> pa.Array:
        probabilities = _predict_batch(
            ensemble, _to_matrix(rows), limits.to_numpy(False)
        )
        return pa.array(probabilities, mask=np.isnan(probabilities))

    return forest_votes(features, F.lit(max_probability))


def predict_with_replacements(
    trees: Sequence[Tree], features: Column, replacements: Column
) -> Column:
    """Predict an array of probabilities per row, replacing one feature at a time.

    Element 0 scores the original row, and element n takes the nth feature from `replacements`.
    Each row is sent to Python once for all its variants, and unchanged variants are not rescored.
    """
    ensemble = _TreeEnsemble(trees)

    @F.arrow_udf("array<double>")
    def predict_variants(rows: pa.Array, replacement_rows: pa.Array) -> pa.Array:
        probabilities = _predict_batch_with_replacements(
            ensemble, _to_matrix(rows), _to_matrix(replacement_rows)
        )
        offsets = (
            np.arange(len(probabilities) + 1, dtype=np.int32) * probabilities.shape[1]
        )
        return pa.ListArray.from_arrays(offsets, probabilities.ravel())

    return predict_variants(features, replacements)


def _to_matrix(rows: pa.Array) -> np.ndarray:
    values = rows.flatten()
    if values.null_count:
        raise ValueError("a row with a null feature cannot be scored")
    return values.to_numpy(False).reshape(len(rows), len(values) // max(len(rows), 1))


def _predict_batch_with_replacements(
    ensemble: _TreeEnsemble, values: np.ndarray, replacements: np.ndarray
) -> np.ndarray:
    probabilities = _predict_batch(ensemble, values)[:, None].repeat(
        1 + values.shape[1], axis=1
    )
    for feature, replacement in enumerate(replacements.T):
        changed_rows = np.flatnonzero(values[:, feature] != replacement)
        variants = take(values, changed_rows)
        variants[:, feature] = replacement[changed_rows]
        probabilities[changed_rows, 1 + feature] = _predict_batch(ensemble, variants)
    return probabilities


def _predict_batch(
    ensemble: _TreeEnsemble, values: np.ndarray, limits: np.ndarray | float = 1
) -> np.ndarray:
    probabilities, active_rows = np.full(len(values), np.nan), np.arange(len(values))
    if not len(values):
        return probabilities
    max_votes = np.full(len(values), limits * len(ensemble.trees) * _ROUNDING_MARGIN)
    votes, bitmaps = np.zeros((len(values), 2)), ensemble.tops.answers(values)
    for tree_ids in batched(range(len(ensemble.trees)), _TREES_PER_CHECK):
        for tree_id in tree_ids:
            votes += ensemble.vote(tree_id, values, bitmaps)
        # Compaction requires recomputing the bitmaps, so it only pays off when many rows are dropped.
        if (exceeds_limit := votes[:, 1] > max_votes).mean() > _COMPACTION_THRESHOLD:
            remaining = np.flatnonzero(~exceeds_limit)
            active_rows, values, max_votes, votes = (
                take(array, remaining)
                for array in (active_rows, values, max_votes, votes)
            )
            if not len(active_rows):
                break
            bitmaps = ensemble.tops.answers(values)
    probabilities[active_rows] = np.where(
        votes[:, 1] > max_votes, np.nan, votes[:, 1] / votes.sum(axis=1)
    )
    return probabilities


def _build_tree(feature: np.ndarray, threshold: np.ndarray, *pairs: np.ndarray) -> Tree:
    children = np.stack(pairs[:2], axis=1)
    counts = np.stack(pairs[2:], axis=1)
    depth, frontier = 0, np.zeros(1, int)
    while len(
        frontier := children[frontier[children[frontier, 0] != frontier]].ravel()
    ):
        depth += 1
    probabilities = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    return Tree(
        depth,
        feature.astype(np.intp).repeat(2),
        threshold.repeat(2),
        2 * children.astype(np.intp).ravel(),
        probabilities.repeat(2, axis=0),
    )
