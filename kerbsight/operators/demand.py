"""Analytics on client requests and how well the historical data serves them."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.frames import Sources, union_all
from kerbsight.functions.clock import calendar_features, truncate_to_hour, wall_time
from kerbsight.functions.rules import is_full
from kerbsight.functions.splits import DEFAULT_SPLIT, Split
from kerbsight.operators.cleaning import training_table, usable_rows, valid_rows
from kerbsight.operators.joins import lookup_join
from kerbsight.operators.profiles import (
    NEUTRAL_RATIO,
    join_week_maps,
    with_calendar_and_label,
    occupancy_profile,
    build_week_maps,
    lookup_week_cell,
)
from kerbsight.operators.recommender import Recommender
from kerbsight.operators.requests import SEARCH_DEPTHS, valid_requests
from kerbsight.schemas import (
    OBSERVATION_KEY,
    OBSERVATIONS,
    OBSERVED_AT,
    PROBABILITY,
    SEGMENT,
)
from kerbsight.sources.scratch import materialize


def find_most_requested_segments(requests_df: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the `top_n` segments by valid request count, breaking ties by lowest id.

    The counts are exact: tasks pre-aggregate requests per segment and keep only their local top N.
    """
    sort_order = (F.desc("estimated_requests"), SEGMENT)
    segments_df = (
        valid_requests(requests_df)
        .select(F.col("segment_number").alias(SEGMENT))
        .dropna()
    )
    counts_df = segments_df.groupBy(SEGMENT).agg(
        F.count("*").alias("estimated_requests")
    )
    top_segments_df = counts_df.orderBy(*sort_order).limit(top_n)
    return top_segments_df.withColumn(
        "rank_no", F.row_number().over(Window.orderBy(*sort_order))
    )


def find_unmatched_segment_ids(
    requests_df: DataFrame, raw_sources: Sources, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Return each raw requested id that matches no known segment, and the stage that dropped it."""
    by_requested_id = valid_requests(requests_df).groupBy(SEGMENT, "segment_number")
    requested_ids_df = by_requested_id.agg(
        F.count("*").alias("request_count"),
        F.max("received_at").alias("last_received_at"),
    )
    # Use the raw string as the join key for non-numeric ids. It still matches nothing, but avoids
    # the skew of sending all null keys to one task.
    join_key = F.coalesce(F.col("segment_number").cast("string"), SEGMENT)
    funnel_df = _build_segment_funnel(raw_sources, split).withColumn(
        "key", F.col(SEGMENT).cast("string")
    )
    cause = (
        F.when(F.isnull("segment_number"), "not_a_number")
        .when(F.isnull("is_observed"), "no_observation")
        .when(F.isnull("has_road"), "no_road_row")
        .when(F.isnull("is_trained_on"), "no_weather")
        .when(~F.col("is_trained_on"), "only_test_rows")
    )
    joined_df = requested_ids_df.withColumn("key", join_key).join(
        funnel_df.drop(SEGMENT), "key", "left"
    )
    causes_df = joined_df.select(
        SEGMENT, "request_count", "last_received_at", cause.alias("cause")
    )
    return causes_df.filter(F.isnotnull("cause"))


def count_sparse_history_by_hour(
    requests_df: DataFrame, profile_df: DataFrame
) -> DataFrame:
    """Count the answered requests backed by zero or one history row, per hour of the week."""
    week_maps_df = materialize(build_week_maps(profile_df, "row_count"), "weeks")
    answered_df = join_week_maps(
        valid_requests(requests_df), week_maps_df, "segment_number"
    )
    history_counts_df = answered_df.withColumn("cell_rows", lookup_week_cell())
    hourly_df = history_counts_df.groupBy("day_of_week", "hour").agg(
        F.count("*").alias("ok_requests"),
        F.count_if(F.isnull("cell_rows")).alias("fallback_requests"),
        F.count_if(F.col("cell_rows") == 1).alias("single_row_requests"),
    )
    return hourly_df.withColumn(
        "fallback_share", F.col("fallback_requests") / F.col("ok_requests")
    )


def count_alternative_listings(responses_df: DataFrame) -> DataFrame:
    """Count how often each segment is recommended as an alternative, and find its peak hour."""
    hourly_df = (
        _explode_alternatives(responses_df)
        .groupBy(SEGMENT, "clock_hour")
        .agg(
            F.count("*").alias("listings"),
            F.count_if(F.col("rank_no") == 1).alias("firsts"),
        )
    )
    return hourly_df.groupBy(SEGMENT).agg(
        F.sum("listings").alias("times_listed"),
        F.sum("firsts").alias("times_first"),
        F.min_by("clock_hour", F.struct(-F.col("listings"), "clock_hour")).alias(
            "peak_hour"
        ),
        F.max("listings").alias("peak_listings"),
    )


def compare_forecasts_to_outcomes(
    requests_df: DataFrame, raw_sources: Sources, cutoff: date
) -> DataFrame:
    """Backtest forecasts for the requested hours, using only the history before `cutoff`.

    Observations are pre-aggregated to one row per segment and clock hour before being joined to
    requests, which avoids a many-to-many join on hot segments.
    """
    week_maps_df = build_week_maps(_build_profile_before(raw_sources, cutoff))
    hourly_df = _aggregate_hourly_outcomes(raw_sources, cutoff).withColumns(
        calendar_features(F.col("clock_hour"))
    )
    outcomes_df = hourly_df.join(week_maps_df, SEGMENT).select(
        SEGMENT,
        "clock_hour",
        F.coalesce(lookup_week_cell(), F.lit(NEUTRAL_RATIO)).alias("forecast"),
        "observations",
        "full_share",
    )
    request_keys_df = valid_requests(requests_df).select(
        "request_id",
        F.col("segment_number").alias(SEGMENT),
        truncate_to_hour(F.col("wall_time")).alias("clock_hour"),
    )
    matched_df = lookup_join(
        request_keys_df, materialize(outcomes_df, "outcomes"), [SEGMENT, "clock_hour"]
    )
    return matched_df.select(
        "request_id", SEGMENT, "forecast", "observations", "full_share"
    )


def compare_alternatives_to_outcomes(
    requests_df: DataFrame, raw_sources: Sources, cutoff: date
) -> DataFrame:
    """Backtest recommended alternatives by rank, using only the history before `cutoff`.

    A listing is observed if its segment has a valid observation in the requested clock hour. The
    predicted and actual rates are averaged over the observed listings.
    """
    test_requests_df = valid_requests(requests_df).filter(
        F.col("wall_time") >= wall_time(cutoff)
    )
    responses_df = Recommender.from_profile(
        _build_profile_before(raw_sources, cutoff)
    ).answer(test_requests_df)
    listing_counts_df = (
        _explode_alternatives(responses_df)
        .groupBy(SEGMENT, "clock_hour", "rank_no", PROBABILITY)
        .count()
    )
    joined_df = listing_counts_df.join(
        _aggregate_hourly_outcomes(raw_sources, cutoff), [SEGMENT, "clock_hour"], "left"
    )
    observed_count = F.when(F.isnotnull("full_share"), F.col("count")).otherwise(0)

    def weighted_mean(column_name: str) -> Column:
        return F.try_divide(
            F.sum(observed_count * F.col(column_name)), F.sum(observed_count)
        )

    return joined_df.groupBy("rank_no").agg(
        F.sum("count").alias("listings"),
        F.sum(observed_count).alias("observed_listings"),
        weighted_mean(PROBABILITY).alias("stated_share"),
        weighted_mean("full_share").alias("full_share"),
    )


def aggregate_hourly_traffic(validated_df: DataFrame) -> DataFrame:
    """Count requests per hour received: total, invalid, and valid by driver profile."""
    is_valid = F.isnull("problem")
    profile_counts = [
        F.count_if(is_valid & (F.col("driver_profile") == name)).alias(f"{name}_calls")
        for name in SEARCH_DEPTHS
    ]
    by_hour = validated_df.groupBy(
        truncate_to_hour(F.col("received_at")).alias("window_start")
    )
    return by_hour.agg(
        F.count("*").alias("messages"),
        F.count_if(~is_valid).alias("invalid_calls"),
        *profile_counts,
    )


def _explode_alternatives(responses_df: DataFrame) -> DataFrame:
    """Return one row per recommended alternative, with its rank and requested clock hour."""
    exploded_df = responses_df.select(
        truncate_to_hour(F.col("wall_time")).alias("clock_hour"),
        F.posexplode("top_alternatives").alias("place", "entry"),
    )
    return exploded_df.select(
        F.col("entry")[SEGMENT].cast("bigint").alias(SEGMENT),
        "clock_hour",
        (F.col("place") + 1).alias("rank_no"),
        f"entry.{PROBABILITY}",
    )


def _build_profile_before(raw_sources: Sources, cutoff: date) -> DataFrame:
    history_df = training_table(raw_sources).filter(
        F.col(OBSERVED_AT) < wall_time(cutoff)
    )
    return occupancy_profile(with_calendar_and_label(history_df))


def _aggregate_hourly_outcomes(raw_sources: Sources, start_date: date) -> DataFrame:
    """Aggregate valid observations on or after `start_date` by segment and clock hour."""
    observations_df = valid_rows(raw_sources.observations, OBSERVATIONS).filter(
        F.col(OBSERVED_AT) >= wall_time(start_date)
    )
    return observations_df.groupBy(
        SEGMENT, truncate_to_hour(F.col(OBSERVED_AT)).alias("clock_hour")
    ).agg(
        F.count("*").alias("observations"),
        F.avg(is_full().cast("int")).alias("full_share"),
    )


def _build_segment_funnel(raw_sources: Sources, split: Split) -> DataFrame:
    """Flag the stages of the profile pipeline that each segment reaches; the others are null.

    Only row existence matters, so the sources are neither deduplicated nor joined.
    """
    observations_df, roads_df, weather_df = raw_sources.transform(usable_rows)
    tagged_keys_df = union_all(
        df.select(*OBSERVATION_KEY, F.lit(True).alias(flag))
        for df, flag in ((observations_df, "is_observed"), (weather_df, "has_weather"))
    )
    is_matched = F.bool_or("is_observed") & F.bool_or("has_weather")
    key_flags_df = tagged_keys_df.groupBy(*OBSERVATION_KEY).agg(
        F.bool_or("is_observed").alias("is_observed"),
        F.when(is_matched, split.is_training()).alias("is_trained_on"),
    )
    stage_flags_df = union_all(
        [key_flags_df, roads_df.select(SEGMENT, F.lit(True).alias("has_road"))]
    )
    stages = ("is_observed", "has_road", "is_trained_on")
    return stage_flags_df.groupBy(SEGMENT).agg(
        *(F.bool_or(stage).alias(stage) for stage in stages)
    )
