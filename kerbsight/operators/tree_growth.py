"""Train a random forest on a large dataset, with one Spark job per tree level.

MLlib stores a bootstrap count and a node id for every row and tree, over a kilobyte per row. Here
each row is stored once, as one byte per feature, and both values are recomputed on read. Tasks
aggregate rows into histograms, Spark shuffles these by tree, and only splits reach the driver.
With histogram subtraction, only the smaller sibling is counted; the other is derived from the parent.

The algorithm matches MLlib's: Poisson bootstrap, 32 quantile bins, sqrt feature subsampling at each
node, Gini impurity, and pruning of sibling leaves of the same class. The random draws differ.
"""

import json
import math
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, partial
from itertools import batched, chain, islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbsight.errors import SourceError
from kerbsight.frames import build_replication_chunks
from kerbsight.operators.bundles import bundle_features
from kerbsight.operators.row_blocks import (
    BLOCK_ROWS,
    SMALL_ROW_GROUPS,
    dictionary_encode_blocks,
    coded_columns,
    rebatch_into_blocks,
    serialize_blocks,
    deserialize_blocks,
    value_counts,
)
from kerbsight.operators.tree_tops import TreeTopIndex, take
from kerbsight.schemas import LABEL
from kerbsight.sources import storage
from kerbsight.sources.scratch import materialize, scope
from kerbsight.totals import running_totals

BINS = 32

# Trees are stored densely: every level allocates a slot for each possible node.
MAX_DEPTH = 12

# Rows with identical bins and label are collapsed into weighted rows of at most this weight.
_MAX_ROW_WEIGHT = 64
_DRAW_BITS = 16
_ROWS_PER_FILE = 500_000

# A task holds one chunk of rows in memory at a time and processes it block by block.
_CHUNK_ROWS = 3_000_000

# Trees are processed in batches sized to fit this many histogram cells in total.
_HELD_CELLS = 1 << 24

# Histogram subtraction needs histograms for all features. Above this total bin count, it is
# cheaper to count every node directly, for its candidate features only.
_MAX_SUBTRACTED_BINS = 1024

# Rows in smaller siblings are selected for this many blocks and trees at a time, then counted.
_PICKED_BLOCKS = 4
_PICKING_TREES = 20

# Past this many top nodes, it is cheaper to traverse only the sampled rows during row selection.
_PICKING_TOP = 128

_SPLIT_SCHEMA = (
    "tree bigint, node bigint, feature bigint, last_left bigint, gain double, "
    "left_free bigint, left_full bigint, right_free bigint, right_full bigint"
)
_COUNT_SCHEMA = "tree int, counts binary"
_LEVEL_SCHEMA = f"splits array<struct<{_SPLIT_SCHEMA}>>, {_COUNT_SCHEMA}"
_NODE_SCHEMA = (
    "treeID int, nodeData struct<id: int, prediction: double, impurity: double, "
    "impurityStats: array<double>, rawCount: bigint, gain: double, leftChild: int, "
    "rightChild: int, split: struct<featureIndex: int, "
    "leftCategoriesOrThreshold: array<double>, numCategories: int>>"
)


class _LevelState(NamedTuple):
    """Per-tree state: bootstrap key, existing splits, and candidate features for new nodes."""

    keys: np.ndarray
    feature: np.ndarray
    last_left: np.ndarray
    candidates: np.ndarray


class _SiblingPlan(NamedTuple):
    """The bin count of each feature, and a per-tree mask of the level's nodes to count directly."""

    widths: list[int]
    is_counted: np.ndarray

    @property
    def shape(self) -> tuple[int, int, int]:
        """The shape of one tree's histogram: (bins across all features, parent nodes, labels)."""
        return sum(self.widths), max(self.is_counted.shape[1] // 2, 1), 2


class _TreeArrays:
    """Arrays indexed by (tree, node). The root is node 1, and node n has children 2n and 2n + 1."""

    def __init__(self, num_trees: int, max_depth: int):
        shape = (num_trees, 2 << max_depth)
        self.feature = np.zeros(shape, np.int16)
        self.last_left = np.full(shape, BINS, np.uint8)
        self.gain = np.zeros(shape)
        self.counts = np.zeros((*shape, 2))

    def add(self, splits: pa.Table) -> None:
        """Record a level's best splits. A node with zero gain becomes a leaf."""
        tree, node, feature, last_left, gain, *child_counts = (
            column.to_numpy() for column in splits.columns
        )
        left = np.stack(child_counts[:2], axis=1)
        right = np.stack(child_counts[2:], axis=1)
        is_split = (gain > 0) & ((node == 1) | (self.gain[tree, node // 2] > 0))
        self.counts[tree, node] = left + right
        self.counts[tree, 2 * node], self.counts[tree, 2 * node + 1] = left, right
        self.feature[tree, node] = feature
        self.last_left[tree, node] = np.where(is_split, last_left, BINS)
        self.gain[tree, node] = gain * is_split

    def smaller_siblings(self, num_nodes: int) -> np.ndarray:
        """Return a per-tree mask of the sibling with fewer rows. A leaf routes all its rows left."""
        if num_nodes == 1:
            return np.ones((len(self.gain), 1), bool)
        sizes = self.counts[:, num_nodes : 2 * num_nodes].sum(axis=2)
        is_left = (sizes[:, ::2] < sizes[:, 1::2]) & (
            self.gain[:, num_nodes // 2 : num_nodes] > 0
        )
        return np.stack([is_left, ~is_left], axis=2).reshape(-1, num_nodes)

    def prune(self) -> None:
        """Prune splits whose children are both leaves of the same class, working bottom-up."""
        classes = self.counts.argmax(axis=2)
        for node in reversed(range(1, self.gain.shape[1] // 2)):
            left, right = 2 * node, 2 * node + 1
            are_leaves = (self.gain[:, left] == 0) & (self.gain[:, right] == 0)
            self.gain[are_leaves & (classes[:, left] == classes[:, right]), node] = 0


def fit_histogram_forest(
    train_df: DataFrame,
    row_count: int,
    features: Sequence[str],
    num_trees: int,
    max_depth: int,
    seed: int,
    folder: str,
) -> None:
    """Fit trees of depth 1 to `MAX_DEPTH` to all labelled rows, and save them as an MLlib forest.

    The input is scanned once. All counts are integers and sampling is hash-based, so the forest
    does not depend on row order or partitioning.
    """
    spark = train_df.sparkSession
    rng = np.random.default_rng(seed % 2**64)
    num_candidates = (
        len(features) if num_trees == 1 else math.ceil(math.sqrt(len(features)))
    )
    keys = rng.integers(2**64, size=num_trees, dtype=np.uint64) | np.uint64(1)
    trees = _TreeArrays(num_trees, max_depth)
    with scope(spark):
        encoded_df = dictionary_encode_blocks(train_df, [*features, LABEL])
        cuts = _thresholds_from_blocks(encoded_df, features)
        blocks_df = serialize_blocks(_binned_rows(encoded_df, row_count, cuts, seed))
        widths, parents = [len(feature_cuts) + 1 for feature_cuts in cuts], None
        for depth in range(max_depth):
            num_nodes = 1 << depth
            feature_order = rng.random((num_trees, len(features), num_nodes)).argsort(
                axis=1
            )
            candidates = feature_order[:, :num_candidates].astype(np.int16)
            level = _LevelState(
                keys,
                trees.feature[:, :num_nodes],
                trees.last_left[:, :num_nodes],
                candidates,
            )
            if sum(widths) > _MAX_SUBTRACTED_BINS:
                splits_df = _find_splits_by_counting(blocks_df, level)
            else:
                siblings = _SiblingPlan(widths, trees.smaller_siblings(num_nodes))
                is_last = depth == max_depth - 1
                splits_df, parents = _find_splits_by_subtraction(
                    blocks_df, level, siblings, parents, is_last
                )
            trees.add(splits_df.toArrow())
            if not trees.gain[:, num_nodes:].any():
                break
    trees.prune()
    _save_mllib_model(
        spark,
        trees,
        cuts,
        {"impurity": "gini", "maxDepth": max_depth, "seed": seed},
        folder,
    )


def _find_splits_by_counting(blocks_df: DataFrame, level: _LevelState) -> DataFrame:
    histograms_df = blocks_df.mapInArrow(partial(_count_blocks, level), _COUNT_SCHEMA)
    return _repartition_by_tree(histograms_df).mapInArrow(
        partial(_choose_splits, level.candidates), _SPLIT_SCHEMA
    )


def _find_splits_by_subtraction(
    blocks_df: DataFrame,
    level: _LevelState,
    siblings: _SiblingPlan,
    parents: DataFrame | None,
    is_last: bool,
) -> tuple[DataFrame, DataFrame | None]:
    """Return a level's splits and its node histograms, which become the next level's `parents`."""
    histograms_df = blocks_df.mapInArrow(
        partial(_build_sibling_histograms, level, siblings), _COUNT_SCHEMA
    )
    histograms_df = histograms_df.withColumn("is_parent", F.lit(False))
    if parents is not None:
        histograms_df = histograms_df.union(
            parents.withColumn("is_parent", F.lit(True))
        )
    split_fn = partial(_subtract_and_choose_splits, level.candidates, siblings, is_last)
    level_df = _repartition_by_tree(histograms_df).mapInArrow(split_fn, _LEVEL_SCHEMA)
    if is_last:
        return level_df.select(F.inline("splits")), None
    level_df = materialize(level_df, "histograms", SMALL_ROW_GROUPS)
    return level_df.select(F.inline("splits")), level_df.drop("splits")


def _repartition_by_tree(histograms_df: DataFrame) -> DataFrame:
    return histograms_df.repartitionById(
        histograms_df.sparkSession.sparkContext.defaultParallelism, "tree"
    )


def compute_bin_thresholds(df: DataFrame, features: Sequence[str]) -> list[np.ndarray]:
    """Compute each feature's thresholds for at most `BINS` quantile bins, using exact ranks.

    A feature with at most `BINS` distinct values gets one bin per value.
    """
    with scope(df.sparkSession):
        return _thresholds_from_blocks(dictionary_encode_blocks(df, features), features)


def _thresholds_from_blocks(
    encoded_df: DataFrame, features: Sequence[str]
) -> list[np.ndarray]:
    """Compute bin thresholds from dictionary-encoded blocks whose first columns are the features."""
    counts_df = value_counts(encoded_df).withColumnRenamed("column", "feature")
    counts_df = counts_df.where(F.col("feature") < len(features)).withColumn(
        "values", F.lit(1)
    )
    ranked_df = running_totals(
        counts_df, ["feature"], F.col("value"), ["count", "values"]
    )
    mid_quantile = (F.col("count_so_far") - F.col("count") / 2) / F.col("count_total")
    per_value_bin = F.when(F.col("values_total") <= BINS, F.col("values_so_far"))
    bins_df = ranked_df.groupBy(
        "feature", per_value_bin.otherwise(F.floor(mid_quantile * BINS)).alias("bin")
    ).agg(
        F.min("value"), F.max("value"), F.bool_or(F.isnull("value") | F.isnan("value"))
    )
    bin_ranges = [[] for _ in features]
    for feature, _, low, high, has_missing in sorted(bins_df.collect()):
        if has_missing:
            raise SourceError(
                f"the feature {features[feature]} is missing in some training rows"
            )
        bin_ranges[feature].append((low, high))
    return [
        np.array([_midpoint(low, high) for (_, low), (high, _) in pairwise(ranges)])
        for ranges in bin_ranges
    ]


def _midpoint(low: float, high: float) -> float:
    midpoint = low / 2 + high / 2
    return midpoint if low <= midpoint < high else low


def _binned_rows(
    encoded_df: DataFrame, row_count: int, cuts: Sequence[np.ndarray], seed: int
) -> DataFrame:
    """Return rows of `bins`, label and a random `draw`, each representing `copies` training rows."""
    schema = f"bins binary, {LABEL} tinyint, count bigint"
    binned_df = encoded_df.drop("counts").mapInArrow(partial(_bin_rows, cuts), schema)
    num_cores = encoded_df.sparkSession.sparkContext.defaultParallelism
    num_partitions = num_cores * math.ceil(row_count / _ROWS_PER_FILE / num_cores)
    grouped = binned_df.repartition(num_partitions, "bins").groupBy("bins", LABEL)
    chunks_df = build_replication_chunks(
        grouped.agg(F.sum("count").alias("count")), F.col("count"), _MAX_ROW_WEIGHT
    )
    copies = (F.col("end_copy") - F.col("first_copy")).cast("tinyint").alias("copies")
    draw = F.xxhash64(F.lit(seed), "bins", LABEL, "first_copy").alias("draw")
    return chunks_df.select("bins", LABEL, copies, draw)


def _bin_rows(
    cuts: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin each block and pre-aggregate duplicates, so that frequent rows do not skew the shuffle."""
    for *columns, (labels, label_codes) in chain.from_iterable(
        map(coded_columns, batches)
    ):
        bins = np.empty((len(label_codes), len(cuts)), np.uint8)
        for feature, (values, codes) in enumerate(columns):
            bins[:, feature] = cuts[feature].searchsorted(values)[codes]
        packed = pa.Array.from_buffers(
            pa.binary(len(cuts)), len(bins), [None, pa.py_buffer(bins)]
        )
        label = pa.array(labels).cast(pa.int8()).take(label_codes)
        table = pa.table({"bins": packed.cast(pa.binary()), LABEL: label})
        aggregated = table.group_by(["bins", LABEL], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from aggregated.rename_columns({"count_all": "count"}).to_batches()


@cache
def _bootstrap_count_table() -> np.ndarray:
    """Build a flat lookup table of bootstrap counts: Poisson(c) quantiles for each row weight c."""
    probabilities = (np.arange(1 << _DRAW_BITS) + 0.5) / (1 << _DRAW_BITS)
    outcomes = np.arange(1, 3 * _MAX_ROW_WEIGHT)
    pmfs = (
        np.cumprod([math.exp(-mean), *(mean / outcomes)])
        for mean in range(_MAX_ROW_WEIGHT + 1)
    )
    return np.concatenate(
        [pmf.cumsum().searchsorted(probabilities).astype(np.uint8) for pmf in pmfs]
    )


class _BinnedBlock:
    """A block of binned rows stored as NumPy arrays.

    Bins are stored column-major, so a tree reads only the features it splits on. Operations run
    in place where possible, since each new array evicts another from the CPU cache.
    """

    def __init__(self, batch: pa.RecordBatch):
        bins, labels, copies, draws = batch.sort_by("copies").columns
        row_major = np.frombuffer(
            bins.buffers()[2], np.uint8, len(batch) * len(bins[0].as_py())
        )
        self.length = len(batch)
        self.bins = row_major.reshape(len(batch), -1).T.ravel()
        self.labels = labels.to_numpy().view(np.uint8)
        self.singles = copies.to_numpy().searchsorted(2)
        self.copies_offsets = (
            copies.to_numpy()[self.singles :].astype(np.int64) - 1
        ) << _DRAW_BITS
        self.draws = draws.to_numpy().view(np.uint64)

    def count_into(
        self,
        histograms: dict[int, np.ndarray],
        level: _LevelState,
        top_index: TreeTopIndex,
    ) -> None:
        """Add each tree's bootstrap sample to its (candidate, node, label, bin) histogram."""
        bitmaps = top_index.answers(self.bins.reshape(-1, self.length).T)
        num_nodes = level.feature.shape[1]
        offset_dtype = np.min_scalar_type(num_nodes * 2 * BINS - 1)
        for tree, counts in histograms.items():
            rows, weights = self._sample(level.keys[tree])
            node = self._descend(
                level, tree, top_index.levels, top_index.exits(tree, bitmaps), rows
            )
            offsets = (
                node.astype(offset_dtype) * (2 * BINS) + take(self.labels, rows) * BINS
            )
            weights = weights.astype(counts.dtype)
            for histogram, features in zip(counts, level.candidates[tree]):
                indices = offsets + self._bins_at(features, node, rows)
                np.add.at(histogram, indices.astype(np.intp), weights)

    def pick(
        self,
        trees: Iterable[int],
        level: _LevelState,
        siblings: _SiblingPlan,
        top_index: TreeTopIndex,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each tree's sampled rows in counted nodes as (indices, parent/label codes, weights)."""
        bitmaps = top_index.answers(self.bins.reshape(-1, self.length).T)
        for tree in trees:
            exit_nodes = top_index.exits(tree, bitmaps)
            is_counted = siblings.is_counted[tree]
            if len(is_counted) == 1 << top_index.levels:
                rows = np.flatnonzero(take(is_counted, exit_nodes[: self.length]))
                selected, weights = self._sample(level.keys[tree], rows)
                rows = take(rows, selected)
                node = take(exit_nodes, rows)
            else:
                rows, weights = self._sample(level.keys[tree])
                node = self._descend(level, tree, top_index.levels, exit_nodes, rows)
                selected = np.flatnonzero(take(is_counted, node))
                rows, weights, node = (
                    take(array, selected) for array in (rows, weights, node)
                )
            yield rows, node.astype(np.uint16) & ~np.uint16(1) | take(
                self.labels, rows
            ), weights

    def _descend(
        self,
        level: _LevelState,
        tree: int,
        top_levels: int,
        exit_nodes: np.ndarray,
        rows: np.ndarray,
    ) -> np.ndarray:
        node = take(exit_nodes, rows).astype(np.intp)
        for depth in range(top_levels, level.feature.shape[1].bit_length() - 1):
            bins = self._bins_at(level.feature[tree, 1 << depth :], node, rows)
            goes_right = bins > take(level.last_left[tree, 1 << depth :], node)
            node += node
            node += goes_right
        return node

    def _sample(
        self, key: np.uint64, subset: np.ndarray | None = None
    ) -> tuple[np.ndarray, ...]:
        """Return the sampled row indices, relative to `subset` if given, and their bootstrap counts."""
        draws, offsets = self.draws, self.copies_offsets
        if subset is not None:
            weighted_rows = subset[subset.searchsorted(self.singles) :] - self.singles
            draws = take(draws, subset)
            offsets = take(offsets, weighted_rows)
        quantiles = draws * key
        quantiles >>= np.uint64(64 - _DRAW_BITS)
        indices = quantiles.view(np.int64)
        indices[len(indices) - len(offsets) :] += offsets
        bootstrap_counts = take(_bootstrap_count_table()[1 << _DRAW_BITS :], indices)
        rows = np.flatnonzero(bootstrap_counts > 0)
        return rows, take(bootstrap_counts, rows)

    def _bins_at(
        self, features: np.ndarray, node: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        indices = take(features.astype(np.intp) * self.length, node)
        indices += rows
        return take(self.bins, indices)


def _count_blocks(
    level: _LevelState, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return _build_histograms(level, deserialize_blocks(batches))


def _build_histograms(
    level: _LevelState, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    num_trees, num_candidates, num_nodes = level.candidates.shape
    top_index = TreeTopIndex.of(level.feature, level.last_left)
    shape = (num_candidates, num_nodes * 2 * BINS)
    for chunk in batched(
        map(_BinnedBlock, rebatch_into_blocks(batches)), _CHUNK_ROWS // BLOCK_ROWS
    ):
        for trees in batched(range(num_trees), max(1, _HELD_CELLS // math.prod(shape))):
            histograms = {tree: np.zeros(shape, np.uint32) for tree in trees}
            for block in chunk:
                block.count_into(histograms, level, top_index)
            for tree in trees:
                yield _histogram_batch(tree, histograms.pop(tree).tobytes())


def _build_sibling_histograms(
    level: _LevelState, siblings: _SiblingPlan, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build histograms of all features from each tree's bootstrap sample, for counted nodes only."""
    top_index = TreeTopIndex.of(
        level.feature[:, :_PICKING_TOP], level.last_left[:, :_PICKING_TOP]
    )
    shape = (siblings.shape[0], 2 * siblings.shape[1])
    bundles = bundle_features(siblings.widths, shape[1])

    def update_histograms(
        histograms: dict[int, np.ndarray], blocks: Sequence[_BinnedBlock]
    ) -> None:
        columns = [block.bins.reshape(-1, block.length) for block in blocks]
        bundle_codes = [
            np.concatenate(list(map(bundle.encode, columns))) for bundle in bundles
        ]
        sample_iters = [
            block.pick(list(histograms), level, siblings, top_index) for block in blocks
        ]
        for trees in batched(histograms, _PICKING_TREES):
            samples_by_block = [
                list(islice(sample_iter, len(trees))) for sample_iter in sample_iters
            ]
            for tree, *samples in zip(trees, *samples_by_block):
                rows, groups, weights = zip(*samples)
                rows = np.concatenate(
                    [block_rows + i * BLOCK_ROWS for i, block_rows in enumerate(rows)]
                )
                groups = np.concatenate(groups)
                weights = np.concatenate(weights, dtype=float)
                for bundle, codes in zip(bundles, bundle_codes):
                    bundle.count_into(
                        histograms[tree], take(codes, rows) + groups, weights
                    )

    for chunk in batched(
        map(_BinnedBlock, rebatch_into_blocks(deserialize_blocks(batches))),
        _CHUNK_ROWS // BLOCK_ROWS,
    ):
        for trees in batched(
            range(len(level.keys)), max(1, _HELD_CELLS // math.prod(shape))
        ):
            histograms = {tree: np.zeros(shape, np.int32) for tree in trees}
            for blocks in batched(chunk, _PICKED_BLOCKS):
                update_histograms(histograms, blocks)
            for tree in trees:
                yield _histogram_batch(tree, histograms.pop(tree).tobytes())


def _histogram_batch(tree: int, counts: bytes) -> pa.RecordBatch:
    return pa.record_batch({"tree": np.int32([tree]), "counts": [counts]})


def _subtract_and_choose_splits(
    candidates: np.ndarray,
    siblings: _SiblingPlan,
    is_last: bool,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one row per tree with its best splits and, except on the last level, node histograms."""
    totals, parents = {}, {}
    for batch in batches:
        for tree, counts, is_parent in zip(*batch.to_pydict().values()):
            if is_parent:
                parents[tree] = np.frombuffer(counts, np.int64).reshape(siblings.shape)
            else:
                totals[tree] = totals.get(tree, np.int64(0)) + np.frombuffer(
                    counts, np.int32
                )
    widths = np.array(siblings.widths)
    nodes = np.arange(candidates.shape[2])[:, None]
    has_bin = np.arange(BINS) < widths[:, None]
    bin_indices = ((widths.cumsum() - widths)[:, None] + np.arange(BINS)) * has_bin
    for tree, counts in totals.items():
        counts = counts.reshape(siblings.shape)
        tree_candidates = candidates[tree]
        if tree in parents:
            sibling_counts = np.concatenate(
                [parents.pop(tree) - counts, counts], axis=1
            )
            counts = sibling_counts.take(
                nodes[:, 0] // 2 + siblings.is_counted[tree] * counts.shape[1], 1
            )
        candidate_counts = (
            counts[bin_indices[tree_candidates], nodes]
            * has_bin[tree_candidates][..., None]
        )
        splits = _best_splits(
            tree, tree_candidates, candidate_counts.swapaxes(2, 3)
        ).to_struct_array()
        splits_column = pa.ListArray.from_arrays([0, len(splits)], splits)
        output_batch = _histogram_batch(tree, b"" if is_last else counts.tobytes())
        yield output_batch.add_column(0, "splits", splits_column)


def _choose_splits(
    candidates: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each tree's partial histograms and choose the split with the highest gain per node."""
    totals = {}
    for batch in batches:
        for tree, counts in zip(batch["tree"].to_pylist(), batch["counts"]):
            partial_counts = np.frombuffer(counts.as_buffer(), np.uint32)
            totals[tree] = totals.get(tree, np.int64(0)) + partial_counts
    _, num_candidates, num_nodes = candidates.shape
    for tree, counts in totals.items():
        yield _best_splits(
            tree, candidates[tree], counts.reshape(num_candidates, num_nodes, 2, BINS)
        )


def _best_splits(
    tree: int, candidates: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    """Return each node's best split from a tree's (candidate, node, label, bin) histogram."""
    num_candidates, num_nodes = candidates.shape
    left = counts.transpose(2, 1, 0, 3).cumsum(axis=3)
    child_counts = np.concatenate([left, left[..., -1:] - left]).reshape(
        4, num_nodes, num_candidates * BINS
    )
    gains = _gini_gains(*child_counts.astype(float))
    node = np.arange(num_nodes)
    best = gains.argmax(axis=1)
    feature = candidates[best // BINS, node].astype(np.int64)
    split_columns = [
        np.full(num_nodes, tree),
        num_nodes + node,
        feature,
        best % BINS,
        gains[node, best],
    ]
    return pa.record_batch(
        [*split_columns, *child_counts[:, node, best]], _SPLIT_SCHEMA.split()[::2]
    )


def _gini_gains(
    left_free: np.ndarray,
    left_full: np.ndarray,
    right_free: np.ndarray,
    right_full: np.ndarray,
) -> np.ndarray:
    left = left_free + left_full
    right = right_free + right_full
    imbalance = left_full * right_free - left_free * right_full
    return 2 * imbalance**2 / np.maximum(left * right * (left + right) ** 2, 1)


def _save_mllib_model(
    spark: SparkSession,
    trees: _TreeArrays,
    cuts: Sequence[np.ndarray],
    params: dict,
    folder: str,
) -> None:
    """Write the trees in MLlib's persistence format, the only way it accepts pre-trained trees."""

    def build_metadata(model_type: str, params: dict, **sizes: int) -> str:
        class_name = (
            f"org.apache.spark.ml.classification.{model_type}ClassificationModel"
        )
        header = {
            "class": class_name,
            "uid": model_type,
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        return json.dumps(header | {"paramMap": params, "defaultParamMap": {}} | sizes)

    size_params = {"numTrees": len(trees.gain)}
    forest_metadata = build_metadata(
        "RandomForest",
        params | size_params,
        numFeatures=len(cuts),
        numClasses=2,
        **size_params,
    )
    storage.write_text(spark, f"{folder}/metadata/part-00000", forest_metadata)
    spark.range(len(trees.gain), numPartitions=1).select(
        F.col("id").cast("int").alias("treeID"),
        F.lit(build_metadata("DecisionTree", params)).alias("metadata"),
        F.lit(1.0).alias("weights"),
    ).write.parquet(f"{folder}/treesMetadata")
    spark.createDataFrame(_node_table(trees, cuts)).write.parquet(f"{folder}/data")


def _node_table(trees: _TreeArrays, cuts: Sequence[np.ndarray]) -> pa.Table:
    records = []
    for tree, gains in enumerate(trees.gain):
        children = (2 * np.flatnonzero(gains)[:, None] + (0, 1)).ravel().tolist()
        node_ids = {node: node_id for node_id, node in enumerate([1, *children])}
        for node, node_id in node_ids.items():
            (free, full), is_split = trees.counts[tree, node].tolist(), gains[node] > 0
            feature = int(trees.feature[tree, node]) if is_split else -1
            threshold = (
                [float(cuts[feature][trees.last_left[tree, node]])] if is_split else []
            )
            impurity = 2 * free * full / max(free + full, 1) ** 2
            stats = (float(full > free), impurity, [free, full], int(free + full))
            split_fields = (
                node_ids.get(2 * node, -1),
                node_ids.get(2 * node + 1, -1),
                (feature, threshold, -1),
            )
            records.append(
                (
                    tree,
                    (node_id, *stats, gains[node] if is_split else -1.0, *split_fields),
                )
            )
    struct_type = pa.struct(to_arrow_schema(StructType.fromDDL(_NODE_SCHEMA)))
    return pa.Table.from_struct_array(pa.array(records, struct_type))
