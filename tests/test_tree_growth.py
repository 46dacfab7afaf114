import math
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.sql import functions as F

from kerbsight.errors import SourceError
from kerbsight.operators import row_blocks, tree_growth
from kerbsight.operators.forest import ForestSettings, fit_forest
from kerbsight.schemas import LABEL, PROBABILITY, RATIO
from tests.brute_force import pairwise_auc
from tests.builders import SMALL_FOREST
from tests.comparison import assert_same_rows


@pytest.fixture
def grow(fold, monkeypatch):
    """Return a function that fits a forest on a small dataset using the large-dataset code path."""

    def fit(df, settings):
        with monkeypatch.context() as patch:
            patch.setattr("kerbsight.operators.forest._MAX_CACHED_ROWS", 0)
            return fit_forest(df, fold.history_rows, settings)

    return fit


def test_large_dataset_fit_uses_all_rows_without_per_row_per_tree_cache(
    spark, monkeypatch
):
    monkeypatch.setattr(RandomForestClassifier, "fit", None)
    # Only 30 rows have the value 2, so fitting on a subsample would miss them.
    df = spark.range(300_000).selectExpr(
        "if(id < 30, 2, id % 2) AS x",
        f"int(x = 2 OR id DIV 2 % 10 < if(x = 0, 7, 2)) AS {LABEL}",
    )
    forest = fit_forest(df, 300_000, ForestSettings(20, 3, features=("x",)))
    actual = dict(forest.score(spark.range(3).toDF("x")).collect())
    assert actual == pytest.approx({0: 0.7, 1: 0.2, 2: 1}, abs=0.002)
    assert len({tree.shares[0, 1] for tree in forest.trees}) == 20


def test_custom_forest_has_auc_comparable_to_mllib_and_is_partition_invariant(
    fold, grow
):
    settings = ForestSettings(max_depth=5)
    holdout_df = fold.encoded_held_out
    forest = grow(fold.fit_rows, settings)
    custom_auc, mllib_auc = (
        pairwise_auc(model.score(holdout_df).select(PROBABILITY, LABEL).collect())
        for model in (forest, fold.fit(settings))
    )
    assert custom_auc > mllib_auc - 0.02
    importances = forest.ranked_importances()
    assert next(iter(importances)) == RATIO and importances["schools"] == 0
    shuffled_df = fold.fit_rows.repartition(5).sortWithinPartitions(F.desc("temp_c"))
    assert_same_rows(
        grow(shuffled_df, settings).score(holdout_df), forest.score(holdout_df)
    )


def test_large_dataset_fit_without_positive_labels_predicts_zero(fold, grow):
    df = fold.fit_rows.withColumn(LABEL, F.lit(0))
    forest = grow(df, replace(SMALL_FOREST, seed=-1))
    assert_same_rows(forest.score(df).select(PROBABILITY).distinct(), [(0.0,)])


def test_bin_thresholds_use_quantiles_of_all_rows(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = spark.range(3200).selectExpr(
        "id",
        "7 AS fixed",
        "if(id = 5, double('inf'), least(id, 2)) AS rare",
        "nullif(id, 9) AS gap",
    )
    uniform, constant, rare = tree_growth.compute_bin_thresholds(
        df, ["id", "fixed", "rare"]
    )
    assert uniform.tolist() == [100 * step - 0.5 for step in range(1, 32)]
    assert (constant.tolist(), rare.tolist()) == ([], [0.5, 1.5, 2])
    with pytest.raises(SourceError, match="gap"):
        tree_growth.compute_bin_thresholds(df, ["gap"])


@pytest.mark.parametrize("copies", [1, 5, 64])
def test_bootstrap_counts_for_duplicate_rows_follow_poisson_distribution(copies):
    counts = tree_growth._bootstrap_count_table().reshape(65, -1)[copies]
    assert (counts.mean(), counts.var()) == pytest.approx((copies, copies), rel=0.001)
    assert np.mean(counts == 0) == pytest.approx(math.exp(-copies), abs=1e-4)


@pytest.mark.parametrize("depth, row_steps", [(0, 0), (3, 0), (8, 0), (10, 2)])
def test_histograms_match_full_traversal_while_skipping_top_levels(
    monkeypatch, depth, row_steps
):
    rng = np.random.default_rng(depth)
    num_nodes = 1 << depth
    bins = rng.integers(32, size=(150, 4), dtype=np.uint8)
    labels = rng.integers(2, size=150, dtype=np.int8)
    draws = rng.integers(2**63, size=150)
    level = tree_growth._LevelState(
        rng.integers(2**64, size=3, dtype=np.uint64),
        rng.integers(4, size=(3, num_nodes), dtype=np.int16),
        rng.integers(33, size=(3, num_nodes), dtype=np.uint8),
        rng.integers(4, size=(3, 2, num_nodes), dtype=np.int16),
    )
    expected = np.zeros((3, 2, num_nodes, 2, 32), np.uint32)
    for tree, key in enumerate(level.keys.tolist()):
        for row, label, draw in zip(bins, labels, draws.tolist()):
            node = 1
            while node < num_nodes:
                node = 2 * node + int(
                    row[level.feature[tree, node]] > level.last_left[tree, node]
                )
            weight = tree_growth._bootstrap_count_table().reshape(65, -1)[
                1, draw * key % 2**64 >> 48
            ]
            for candidate_idx, feature in enumerate(
                level.candidates[tree, :, node - num_nodes]
            ):
                expected[
                    tree, candidate_idx, node - num_nodes, label, row[feature]
                ] += weight

    def spy_take(values, indices):
        bin_reads.append(values.shape == (bins.size,))
        return values[indices]

    bin_reads = []
    monkeypatch.setattr(tree_growth, "take", spy_take)
    monkeypatch.setattr(tree_growth, "_HELD_CELLS", 2 * expected[0].size)
    columns = [list(map(bytes, bins)), labels, np.ones(150, np.int32), draws]
    batch = pa.record_batch(columns, ["bins", LABEL, "copies", "draw"])
    actual = pa.Table.from_batches(
        tree_growth._build_histograms(level, [batch])
    ).to_pydict()
    assert actual == {
        "tree": [0, 1, 2],
        "counts": [hist.tobytes() for hist in expected],
    }
    assert sum(bin_reads) == 3 * (2 + row_steps)


def test_input_is_scanned_once_and_each_level_reads_row_blocks(spark, monkeypatch):
    rows_read, blocks_read = (spark.sparkContext.accumulator(0) for _ in range(2))
    map_in_arrow = type(spark.range(0)).mapInArrow

    def with_row_counter(df, accumulator):
        def count_rows(batches):
            for batch in batches:
                accumulator.add(len(batch))
                yield batch

        return map_in_arrow(df, count_rows, df.schema)

    def spy_map_in_arrow(df, func, schema):
        is_histogram_pass = schema.startswith("tree int")
        return map_in_arrow(
            with_row_counter(df, blocks_read) if is_histogram_pass else df, func, schema
        )

    df = spark.range(5000).selectExpr(
        "id % 31 AS x", "id % 29 AS y", f"int(x > y) AS {LABEL}"
    )
    monkeypatch.setattr(type(df), "mapInArrow", spy_map_in_arrow)
    monkeypatch.setattr("kerbsight.operators.forest._MAX_CACHED_ROWS", 0)
    fit_forest(
        with_row_counter(df, rows_read), 5000, ForestSettings(3, 2, features=("x", "y"))
    )
    assert rows_read.value == 5000
    assert 2 <= blocks_read.value <= 2 * spark.sparkContext.defaultParallelism


def test_histogram_subtraction_builds_same_forest_as_direct_counting(
    spark, monkeypatch
):
    cardinalities = {"fixed": 1, "flag": 2, "few": 7, "some": 20, "many": 1000}
    df = spark.range(6000).selectExpr(
        *(
            f"pmod(hash(id, {size}), {size}) AS {name}"
            for name, size in cardinalities.items()
        ),
        f"int(few > 1 AND pmod(hash(id), 1200) < many + 200 * flag) AS {LABEL}",
    )
    settings = ForestSettings(4, 9, features=tuple(cardinalities))
    monkeypatch.setattr("kerbsight.operators.forest._MAX_CACHED_ROWS", 0)
    with monkeypatch.context() as patch:
        patch.setattr(tree_growth, "_count_blocks", None)
        subtraction_forest = fit_forest(df, 6000, settings)
    monkeypatch.setattr(tree_growth, "_MAX_SUBTRACTED_BINS", 0)
    np.testing.assert_equal(
        subtraction_forest.trees, fit_forest(df, 6000, settings).trees
    )
    assert max(tree.depth for tree in subtraction_forest.trees) == 9


@pytest.mark.parametrize("depth", [0, 1, 7, 8, 11])
def test_sibling_histograms_cover_all_features_for_smaller_siblings_only(
    monkeypatch, depth
):
    for name, value in {
        "BLOCK_ROWS": 100,
        "_CHUNK_ROWS": 600,
        "_PICKING_TREES": 2,
    }.items():
        monkeypatch.setattr(tree_growth, name, value)
    monkeypatch.setattr(row_blocks, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(depth)
    num_nodes = 1 << depth
    num_bins = [32, 1, 5, 17]
    bins = rng.integers(num_bins, size=(950, 4), dtype=np.uint8)
    labels, copies = (
        rng.choice(np.int8(choices), 950) for choices in ([0, 1], [1, 1, 2, 64])
    )
    columns = [list(map(bytes, bins)), labels, copies, rng.integers(2**63, size=950)]
    trees = tree_growth._TreeArrays(3, depth + 1)
    trees.feature[:] = rng.integers(4, size=trees.feature.shape)
    trees.last_left[:] = rng.integers(np.array(num_bins)[trees.feature])
    trees.gain[:] = 1
    keys = rng.integers(2**64, size=3, dtype=np.uint64)
    expected = np.zeros((3, num_nodes, sum(num_bins), 2), int)
    offsets = np.cumsum(num_bins) - num_bins
    for tree, key in enumerate(keys.tolist()):
        for row, label, num_copies, draw in zip(
            bins, labels, copies, columns[3].tolist()
        ):
            node = 1
            while node < num_nodes:
                node = 2 * node + int(
                    row[trees.feature[tree, node]] > trees.last_left[tree, node]
                )
            weight = tree_growth._bootstrap_count_table().reshape(65, -1)[
                num_copies, draw * key % 2**64 >> 48
            ]
            expected[tree, node - num_nodes, offsets + row, label] += weight
            trees.counts[tree, node, label] += weight

    level = tree_growth._LevelState(
        keys, trees.feature[:, :num_nodes], trees.last_left[:, :num_nodes], None
    )
    siblings = tree_growth._SiblingPlan(num_bins, trees.smaller_siblings(num_nodes))
    blocks = row_blocks._serialize_batches(
        [pa.record_batch(columns, ["bins", LABEL, "copies", "draw"])]
    )
    actual = np.zeros((3, *siblings.shape), int)
    for batch in tree_growth._build_sibling_histograms(level, siblings, blocks):
        for partial in batch.to_pylist():
            actual[partial["tree"]] += np.frombuffer(
                partial["counts"], np.int32
            ).reshape(siblings.shape)
    for sibling_hist, full_hist, is_counted in zip(
        actual, expected, siblings.is_counted
    ):
        np.testing.assert_array_equal(
            sibling_hist.swapaxes(0, 1), full_hist[is_counted]
        )
        assert sibling_hist.sum() <= full_hist.sum() / min(num_nodes, 2)
