import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from kerbsight.operators.forest import ForestSettings
from kerbsight.operators.tree_tops import TOP_LEVELS
from kerbsight.schemas import PROBABILITY, RATIO
from tests.brute_force import forest_probability
from tests.comparison import assert_same_rows, physical_plan


def test_vectorized_scoring_matches_mllib_probabilities_exactly(fold, forecaster):
    non_finite = F.get(
        F.lit([float("nan"), float("inf"), float("-inf")]), F.col("day_of_week") - 1
    )
    df = fold.encoded_held_out.withColumn(
        "precip_mm", F.coalesce(non_finite, "precip_mm")
    )
    scored_df = forecaster.score(df)
    assert "ArrowEvalPython" in physical_plan(scored_df)
    for row in scored_df.collect():
        assert row[PROBABILITY] == forest_probability(forecaster.forest, row)


def test_null_feature_is_rejected(fold, forecaster):
    with pytest.raises(PythonException, match="null feature"):
        forecaster.score(fold.encoded_held_out.withColumn(RATIO, F.lit(None))).collect()


def test_deep_tree_scoring_matches_mllib_and_respects_probability_limit(fold):
    forest = fold.fit(ForestSettings(num_trees=9, max_depth=11)).forest
    assert max(tree.depth for tree in forest.trees) > TOP_LEVELS
    scored_rows = forest.score(fold.encoded_held_out).collect()
    assert all(
        row[PROBABILITY] == forest_probability(forest, row) for row in scored_rows
    )
    rows_within_limit = [row for row in scored_rows if row[PROBABILITY] <= 0.2]
    assert 0 < len(rows_within_limit) < len(scored_rows)
    assert_same_rows(
        forest.score_up_to(fold.encoded_held_out, F.lit(0.2)), rows_within_limit
    )


def test_score_swaps_sends_each_row_to_python_udf_once(fold, forecaster):
    forest = forecaster.forest
    replacements = [0.9, 3.0, float("nan"), *[0.0] * 15]
    scored_df = forest.score_swaps(fold.encoded_held_out.limit(10), F.lit(replacements))
    plan_after_udf, plan_before_udf = physical_plan(scored_df).split("ArrowEvalPython")
    assert "Generate" in plan_after_udf and "Generate" not in plan_before_udf
    swaps = [{}, *({name: value} for name, value in zip(forest.features, replacements))]
    rows = scored_df.collect()
    assert sorted(row.at for row in rows) == sorted([*range(19)] * 10)
    for row in rows:
        assert row[PROBABILITY] == forest_probability(
            forest, row.asDict() | swaps[row.at]
        )
