"""Occupancy profiles: how often each segment was full in each hour of the week.

A cell is one segment in one hour of the week. Its occupancy ratio replaces the segment id in the
model's features (target encoding).
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.functions.clock import (
    HOURS_PER_WEEK,
    calendar_features,
    wall_time,
    week_hour_index,
    week_hour_parts,
)
from kerbsight.functions.rules import is_full
from kerbsight.functions.splits import DEFAULT_SPLIT, Split
from kerbsight.operators.joins import lookup_join
from kerbsight.schemas import CELL_KEY, LABEL, OBSERVED_AT, RATIO, SEGMENT

# Default ratio for a cell with no history, where there is no evidence either way.
NEUTRAL_RATIO = 0.5

# Estimated row size: a 4-byte key and an 8-byte value per hour, plus headroom for scalar columns.
_WEEK_ROW_BYTES = 12 * HOURS_PER_WEEK + 256


def with_calendar_and_label(df: DataFrame) -> DataFrame:
    """Add the calendar features and the binary label to rows of the training table."""
    return df.withColumns(
        calendar_features(F.col(OBSERVED_AT)) | {LABEL: is_full().cast("int")}
    )


def occupancy_profile(training_df: DataFrame) -> DataFrame:
    """Aggregate labelled rows by cell and compute the unsmoothed fraction that are full."""
    cell_counts = training_df.groupBy(*CELL_KEY).agg(
        F.count("*").alias("row_count"), F.sum(LABEL).alias("full_rows")
    )
    return _with_ratio(cell_counts)


def training_profile(labelled_df: DataFrame, split: Split = DEFAULT_SPLIT) -> DataFrame:
    """Build the occupancy profile from the labelled rows in the training split."""
    return occupancy_profile(labelled_df.filter(split.is_training()))


def merge_profiles(left: DataFrame, right: DataFrame) -> DataFrame:
    """Merge two profiles by summing their counts per cell and recomputing the ratio."""
    grouped = left.unionByName(right).groupBy(*CELL_KEY)
    return _with_ratio(
        grouped.agg(*(F.sum(name).alias(name) for name in ("row_count", "full_rows")))
    )


def summarize_segment_history(training_df: DataFrame) -> DataFrame:
    """Return the cell counts, row count and latest observation time for each segment."""
    cell_stats = training_df.groupBy(*CELL_KEY).agg(
        F.count("*").alias("row_count"), F.max(OBSERVED_AT).alias(OBSERVED_AT)
    )
    return cell_stats.groupBy(SEGMENT).agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("row_count") == 1).alias("single_row_cells"),
        F.sum("row_count").alias("training_rows"),
        F.max(OBSERVED_AT).alias("last_observed_at"),
    )


def encode(
    df: DataFrame, profile: DataFrame, fallback: float = NEUTRAL_RATIO
) -> DataFrame:
    """Target-encode rows with their cell's ratio, or with `fallback` (flagged by `is_fallback`)."""
    joined_df = lookup_join(df, profile.select(*CELL_KEY, RATIO), CELL_KEY, "left")
    return joined_df.withColumns(ratio_or_fallback(F.col(RATIO), fallback))


def ratio_or_fallback(
    ratio: Column, fallback: float = NEUTRAL_RATIO
) -> dict[str, Column]:
    """Return columns that fill a null ratio (no history) and flag it with `is_fallback`."""
    return {RATIO: F.coalesce(ratio, F.lit(fallback)), "is_fallback": F.isnull(ratio)}


def aggregate_cells_by_split(labelled_df: DataFrame, is_history: Column) -> DataFrame:
    """Count total and full rows per cell, separately for the history and held-out splits.

    All rows in a cell share one ratio, so any metric that compares a profile with held-out rows can
    be computed from these four counts, without joining the profile back to the rows.
    """
    in_history = F.col("is_history")
    is_positive = F.col(LABEL) == 1
    flagged_df = labelled_df.withColumn("is_history", is_history)
    return flagged_df.groupBy(*CELL_KEY).agg(
        F.count_if(in_history).alias("history_rows"),
        F.count_if(in_history & is_positive).alias("history_full"),
        F.count_if(~in_history).alias("held_out_rows"),
        F.count_if(~in_history & is_positive).alias("held_out_full"),
    )


def profile_drift(labelled_df: DataFrame, since: date) -> DataFrame:
    """Measure each segment's drift by comparing its ratios from `since` onward with earlier ones.

    Only cells with rows in both periods are included, weighted by their recent row count, so a
    change in a segment's reporting times is not mistaken for a change in occupancy.
    """
    weight = F.col("held_out_rows")
    baseline_ratio = F.col("history_full") / F.col("history_rows")
    recent_ratio = F.col("held_out_full") / weight
    cell_counts = aggregate_cells_by_split(
        labelled_df, F.col(OBSERVED_AT) < wall_time(since)
    )
    shared_cells = cell_counts.filter((F.col("history_rows") > 0) & (weight > 0))
    return shared_cells.groupBy(SEGMENT).agg(
        F.count("*").alias("shared_cells"),
        F.sum(weight).alias("recent_rows"),
        (F.sum(weight * baseline_ratio) / F.sum(weight)).alias("expected_share"),
        (F.sum("held_out_full") / F.sum(weight)).alias("recent_share"),
        (F.sum(weight * F.abs(recent_ratio - baseline_ratio)) / F.sum(weight)).alias(
            "mean_abs_change"
        ),
    )


def build_week_maps(profile: DataFrame, value_col: str = RATIO) -> DataFrame:
    """Return one row per known segment, with a `week` map from hour of the week to `value_col`.

    Each map has at most 168 entries. A single join to this table both checks that a segment is
    known and provides its cell values.
    """
    entries = F.collect_list(F.struct(week_hour_index(), value_col))
    return profile.groupBy(SEGMENT).agg(F.map_from_entries(entries).alias("week"))


def join_week_maps(
    df: DataFrame, week_maps: DataFrame, segment_col: str, how: str = "inner"
) -> DataFrame:
    """Join each row to its segment's `week` map, using `segment_col` as the join key."""
    lookup_df = week_maps.withColumnRenamed(SEGMENT, segment_col)
    return lookup_join(df, lookup_df, [segment_col], how, row_bytes=_WEEK_ROW_BYTES)


def lookup_week_cell() -> Column:
    """Look up the row's hour and weekday in its `week` map, returning null if there is no entry."""
    return F.try_element_at("week", week_hour_index())


def explode_week_maps(week_maps: DataFrame) -> DataFrame:
    """Explode each segment's week map into 168 rows, using the neutral ratio for missing cells."""
    exploded_df = week_maps.withColumn(
        "index", F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1)))
    )
    cells = exploded_df.withColumns(week_hour_parts(F.col("index")))
    return cells.withColumns(ratio_or_fallback(lookup_week_cell())).drop(
        "index", "week"
    )


def _with_ratio(cell_counts: DataFrame) -> DataFrame:
    return cell_counts.withColumn(RATIO, F.col("full_rows") / F.col("row_count"))
