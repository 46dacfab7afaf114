import pytest
from pyspark.sql import functions as F

from kerbsight.operators import recommender
from kerbsight.operators.context import with_default_context
from kerbsight.operators.outlook import all_slots, expand_segments_to_slots
from kerbsight.operators.profiles import explode_week_maps
from kerbsight.schemas import PROBABILITY, RATIO, SEGMENT, SLOT_KEY, WEEK_HOUR_KEY
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("kinds", [1, 997])
def test_shortlists_from_pruned_candidates_match_full_ranking(spark, forecaster, kinds):
    weeks = with_default_context(spark.range(4000).toDF(SEGMENT)).withColumns(
        {
            "week": F.expr(
                f"map(0, {SEGMENT} % {kinds} / 997, 1, {SEGMENT} % {kinds} % 3 / 2)"
            ),
            "precip_mm": F.col(SEGMENT) % kinds % 7,
            "temp_c": F.col(SEGMENT) % kinds % 31,
        }
    )
    slots = all_slots(spark).filter("month = 3").limit(3)
    candidates_df = recommender._score_candidates(forecaster, weeks, slots)
    full_df = forecaster.score(expand_segments_to_slots(weeks, slots)).select(
        *candidates_df.columns
    )
    assert candidates_df.count() < 4000
    shortlists = (
        recommender.rank_least_occupied(df, SLOT_KEY, PROBABILITY, 11)
        for df in (candidates_df, full_df)
    )
    assert_same_rows(*shortlists)


@pytest.mark.parametrize("id_type", ["bigint", "string"])
def test_pruning_drops_most_cells_without_history_and_keeps_top_rows_per_tie_group(
    spark, id_type
):
    weeks = spark.range(4000).select(
        F.col("id").cast(id_type).alias(SEGMENT),
        F.expr("map(0, id % 3 / 2, if(id < 3995, 1, 2), id % 5 / 4)").alias("week"),
    )
    candidates_df = recommender._candidate_cells(weeks)
    full_df = explode_week_maps(weeks)
    assert candidates_df.count() < full_df.count() / 3
    tie_key = [*WEEK_HOUR_KEY, RATIO]
    assert_same_rows(
        *(
            recommender.rank_least_occupied(df, tie_key, RATIO, 11)
            for df in (candidates_df, full_df)
        )
    )
