"""Data quality audits of the rows that cleaning and merging drop or duplicate."""

from datetime import timedelta
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import (
    Sources,
    build_replication_chunks,
    explode_replication_chunks,
    get_shuffle_partitions,
    union_all,
)
from kerbsight.functions.clock import epoch_micros
from kerbsight.functions.rules import (
    missing_value_flags,
    is_complete,
    is_full,
    is_plausible,
)
from kerbsight.operators.cleaning import (
    copartition_sources,
    usable_rows,
    valid_rows,
    valid_sources,
)
from kerbsight.operators.joins import lookup_join
from kerbsight.schemas import (
    FEEDS,
    OBSERVATION_KEY,
    OBSERVATIONS,
    OBSERVED_AT,
    ROADS,
    ROW_NO,
    SEGMENT,
    WEATHER,
    Feed,
)
from kerbsight.sources.scratch import materialize

_STAGES = ("raw", "complete", "clean", "valid")
_RANGE_REASONS = {
    OBSERVATIONS: "count_out_of_range",
    WEATHER: "temperature_out_of_range",
}
# 2^14 registers give a standard error of about 0.8%.
_SKETCH_PRECISION = 14


def count_rows_by_stage(raw: Sources) -> DataFrame:
    """Count the rows remaining after each cleaning and merge stage, scanning each source once."""
    road_count = _stage_count_column(ROADS, "valid")
    stage_counts = {
        (feed.name, stage): _stage_count_column(feed, stage)
        for feed in FEEDS
        for stage in _STAGES
        if stage != "valid" or feed in _RANGE_REASONS
    }
    stage_counts["training_table", "with_roads"] = (
        _stage_count_column(OBSERVATIONS, "valid") * road_count
    )
    stage_counts["training_table", "final"] = F.col("weather_pairs") * road_count
    records = [
        F.struct(
            F.lit(source).alias("source_name"),
            F.lit(stage).alias("stage"),
            _sum_or_zero(row_count).alias("row_count"),
        )
        for (source, stage), row_count in stage_counts.items()
    ]
    return _count_by_segment(raw).select(F.inline(F.array(*records)))


def audit_merge_losses(raw: Sources) -> DataFrame:
    """Count the valid observations per segment that the joins drop or fan out.

    Output row counts are computed from per-key counts, without running the joins.
    """
    observation_count = _stage_count_column(OBSERVATIONS, "valid")
    road_count = _stage_count_column(ROADS, "valid")
    road_match_count = F.when(road_count > 0, observation_count).otherwise(0)
    retained_count = F.when(road_count > 0, F.col("with_weather")).otherwise(0)
    fanout_count = F.when(road_count == 1, F.col("with_conflicting_weather")).otherwise(
        retained_count
    )
    segment_counts_df = _count_by_segment(copartition_sources(raw)).filter(
        observation_count > 0
    )
    return segment_counts_df.select(
        SEGMENT,
        observation_count.alias("observations"),
        (observation_count - road_match_count).alias("lost_no_road"),
        (road_match_count - retained_count).alias("lost_no_weather"),
        retained_count.alias("kept"),
        fanout_count.alias("multiplied"),
        (F.col("weather_pairs") * road_count).alias("output_rows"),
    )


def count_weather_near_misses(
    raw: Sources, tolerance: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Count valid observations with no weather match per segment, and the near misses among them.

    A near miss has a reading within `tolerance`. Readings are grouped into time buckets of that
    width and aggregated to their min and max timestamps, so each observation joins to at most
    three rows regardless of how often its segment reports.
    """
    observations_df, _, weather_df = valid_sources(raw)
    tolerance_us = tolerance // timedelta(microseconds=1)
    timestamp_us = epoch_micros(F.col(OBSERVED_AT))
    bucket = timestamp_us - F.pmod(timestamp_us, F.lit(tolerance_us))
    buckets_df = (
        usable_rows(raw.weather, WEATHER)
        .groupBy(SEGMENT, bucket.alias("period"))
        .agg(F.min(timestamp_us).alias("first"), F.max(timestamp_us).alias("last"))
    )
    unmatched_df = observations_df.join(weather_df, [OBSERVED_AT, SEGMENT], "left_anti")
    probes_df = unmatched_df.withColumn(
        "period",
        F.explode(F.array(bucket - tolerance_us, bucket, bucket + tolerance_us)),
    )
    is_near = (F.col("last") >= timestamp_us - tolerance_us) & (
        F.col("first") <= timestamp_us + tolerance_us
    )
    by_observation = probes_df.join(buckets_df, [SEGMENT, "period"], "left").groupBy(
        *unmatched_df.columns
    )
    flagged_df = by_observation.agg(F.bool_or(is_near).alias("is_near"))
    return flagged_df.groupBy(SEGMENT).agg(
        F.count("*").alias("without_weather"),
        F.count_if("is_near").alias("near_misses"),
    )


def doubtful_labels(raw_observations_df: DataFrame) -> DataFrame:
    """Count observations per segment that pass the range check but are internally inconsistent.

    An observation is labelled full whenever no space is available, even if the street was closed
    or occupancy was below capacity.
    """
    capacity = F.col("max_capacity")
    occupied = F.col("occupied")
    by_segment = valid_rows(raw_observations_df, OBSERVATIONS).groupBy(SEGMENT)
    return by_segment.agg(
        F.count("*").alias("observations"),
        F.count_if(occupied != capacity - F.col("available")).alias("not_adding_up"),
        F.count_if(is_full()).alias("full_rows"),
        F.count_if(capacity == 0).alias("full_but_closed"),
        F.count_if(is_full() & (occupied < capacity)).alias("full_but_not_taken"),
    )


def conflicting_keys(valid: DataFrame, feed: Feed) -> DataFrame:
    """Return the keys with multiple valid rows and the columns in which those rows differ."""
    differing_columns = [
        F.when(F.min(name) != F.max(name), name) for name in feed.measures
    ]
    key_stats_df = valid.groupBy(*feed.key).agg(
        F.count("*").alias("variants"),
        F.concat_ws(",", *differing_columns).alias("differing_columns"),
    )
    return key_stats_df.filter(F.col("variants") > 1)


def column_gaps(raw: DataFrame) -> DataFrame:
    """Count each column's nulls, NaNs, and rows where it is the only missing value."""
    missing_flags = missing_value_flags(raw)
    missing_count = reduce(
        add, (is_missing.cast("int") for is_missing in missing_flags.values())
    )
    records = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            F.count_if(is_missing & F.isnotnull(name)).alias("nan_count"),
            F.count_if(is_missing & F.col("has_one_gap")).alias("sole_gap_count"),
        )
        for name, is_missing in missing_flags.items()
    ]
    return raw.withColumn("has_one_gap", missing_count == 1).select(
        F.inline(F.array(*records))
    )


def find_rejected_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return every raw row that cleaning rejects, with the first `reason` that applies.

    The reasons are `incomplete`, `duplicate`, and the feed's range check. Among identical rows, one
    with the lowest index is the original and the others are duplicates. Originals are found with an
    aggregation rather than a window, so duplicates are combined map-side before the shuffle.
    """
    value_columns = raw.drop(ROW_NO).columns
    complete_df = raw.filter(is_complete(raw))
    has_duplicates = F.col("copies") > 1
    is_out_of_range = ~is_plausible(feed)
    deduplicated_df = complete_df.groupBy(*value_columns).agg(
        F.min(ROW_NO).alias("original_no"), F.count("*").alias("copies")
    )
    flagged_df = materialize(
        deduplicated_df.filter(has_duplicates | is_out_of_range), "suspect-rows"
    )

    duplicates_df = lookup_join(
        complete_df, flagged_df.filter(has_duplicates).drop("copies"), value_columns
    )
    retained_count = F.col(ROW_NO).eqNullSafe(F.col("original_no")).cast("bigint")
    duplicate_counts_df = duplicates_df.groupBy(
        ROW_NO, "original_no", *value_columns
    ).agg((F.count("*") - retained_count).alias("surplus"))
    rejected_by_reason = {
        "incomplete": raw.filter(~is_complete(raw)),
        "duplicate": _repeat_rows(duplicate_counts_df, F.col("surplus")),
    }
    if feed in _RANGE_REASONS:
        out_of_range_df = flagged_df.filter(is_out_of_range).withColumnRenamed(
            "original_no", ROW_NO
        )
        rejected_by_reason[_RANGE_REASONS[feed]] = out_of_range_df
    return union_all(
        df.select(*raw.columns, F.lit(reason).alias("reason"))
        for reason, df in rejected_by_reason.items()
    )


def estimate_reporting_segments(raw_observations_df: DataFrame) -> DataFrame:
    """Estimate the distinct segments with a usable observation per day and trailing 7-day window.

    Each task shuffles only one HyperLogLog sketch per day. Weekly estimates merge daily sketches.
    """
    daily_df = (
        usable_rows(raw_observations_df, OBSERVATIONS)
        .groupBy(F.col(OBSERVED_AT).cast("date").alias("day"))
        .agg(F.hll_sketch_agg(SEGMENT, _SKETCH_PRECISION).alias("sketch"))
    )
    # Union each sketch with itself, since an unmerged sketch's estimate depends on input order.
    merged_sketch = F.hll_union("sketch", "sketch").alias("sketch")
    exploded_df = daily_df.select(
        "day", merged_sketch, F.explode(F.sequence(F.lit(0), F.lit(6))).alias("age")
    )
    is_same_day = F.col("age") == 0
    rolling_df = exploded_df.groupBy(
        F.date_add("day", "age").alias("observed_date")
    ).agg(
        F.hll_union_agg(F.when(is_same_day, F.col("sketch"))).alias("day_sketch"),
        F.hll_union_agg("sketch").alias("week_sketch"),
        F.bool_or(is_same_day).alias("has_rows"),
    )
    return rolling_df.filter("has_rows").select(
        "observed_date",
        F.hll_sketch_estimate("day_sketch").alias("segments_day"),
        F.hll_sketch_estimate("week_sketch").alias("segments_week"),
    )


def _count_by_segment(raw: Sources) -> DataFrame:
    """Return per-segment row counts for each feed and stage, plus weather join match counts."""
    observations_df, roads_df, weather_df = raw.transform(_count_by_distinct_row)
    observation_count = _stage_count_column(OBSERVATIONS, "valid")
    weather_count = _stage_count_column(WEATHER, "valid")
    key_counts_df = _sum_by(
        union_all([observations_df, weather_df]), *OBSERVATION_KEY
    ).withColumns(
        {
            "with_weather": F.when(weather_count > 0, observation_count),
            "with_conflicting_weather": F.when(weather_count > 1, observation_count),
            "weather_pairs": observation_count * weather_count,
        }
    )
    return _sum_by(union_all([key_counts_df.drop(OBSERVED_AT), roads_df]), SEGMENT)


def _count_by_distinct_row(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return each distinct raw row's key and the number of rows it contributes to each stage."""
    is_complete_row = is_complete(raw)
    row_count = F.col("count")
    weights = (
        row_count,
        F.when(is_complete_row, row_count),
        is_complete_row,
        is_complete_row & is_plausible(feed),
    )
    stage_counts = [
        weight.cast("bigint").alias(f"{feed.name}_{stage}")
        for stage, weight in zip(_STAGES, weights)
    ]
    return (
        raw.groupBy(*raw.drop(ROW_NO).columns).count().select(*feed.key, *stage_counts)
    )


def _stage_count_column(feed: Feed, stage: str) -> Column:
    return F.col(f"{feed.name}_{stage}")


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _sum_by(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(_sum_or_zero(name).alias(name) for name in df.drop(*keys).columns)
    )


def _repeat_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row `num_copies` times, chunking large counts to spread them across tasks."""
    chunks_df = build_replication_chunks(df, num_copies).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    return explode_replication_chunks(chunks_df).select(*df.columns)
