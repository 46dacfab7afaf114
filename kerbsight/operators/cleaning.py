"""Clean and join the three raw sources to build the training table."""

import math
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from kerbsight.concurrency import map_concurrently
from kerbsight.frames import Sources
from kerbsight.functions.rules import is_complete, is_plausible
from kerbsight.operators.joins import (
    HotKeys,
    lookup_join,
    salted_join,
    estimate_count_and_hot_keys,
)
from kerbsight.schemas import OBSERVED_AT, ROW_NO, SEGMENT, TRAINING_COLUMNS, Feed

# The timestamp comes first because Spark sorts fastest on a high-cardinality leading column.
_WEATHER_JOIN_KEY = [OBSERVED_AT, SEGMENT]

# Approximate row limit per task, since each holds its observations and weather in hash tables.
ROWS_PER_TASK = 600_000


class Skew(NamedTuple):
    """The hot (timestamp, segment) and segment keys to salt, and the estimated input row count."""

    count_moments: HotKeys
    weather_moments: HotKeys
    segments: HotKeys
    rows: int

    @classmethod
    def of(cls, sources: Sources) -> Self:
        """Estimate skew from one sample of observation keys and one of weather keys."""

        def estimate_key_stats(rows: DataFrame) -> tuple[int, list[HotKeys]]:
            keys_df = complete_rows(rows.select(_WEATHER_JOIN_KEY))
            return estimate_count_and_hot_keys(keys_df, _WEATHER_JOIN_KEY, [SEGMENT])

        fact_dfs = (sources.observations, sources.weather)
        row_counts, (observation_hot_keys, weather_hot_keys) = zip(
            *map_concurrently(sources.roads.sparkSession, estimate_key_stats, fact_dfs)
        )
        return cls(
            observation_hot_keys[0],
            weather_hot_keys[0],
            weather_hot_keys[1] | observation_hot_keys[1],
            sum(row_counts),
        )


def complete_rows(raw: DataFrame) -> DataFrame:
    """Drop rows with a null or NaN, and the export index column, which prevents deduplication."""
    return raw.drop(ROW_NO).filter(is_complete(raw))


def plausible_rows(rows: DataFrame, feed: Feed) -> DataFrame:
    """Return the rows that pass the feed's range check."""
    return rows.filter(is_plausible(feed))


def usable_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return complete, in-range rows. Duplicates are retained, so no shuffle is needed."""
    return plausible_rows(complete_rows(raw), feed)


def valid_rows(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return deduplicated usable rows. Rows that share a key but differ in a value are retained."""
    return usable_rows(raw, feed).distinct()


def copartition_sources(raw: Sources, skew: Skew | None = None) -> Sources:
    """Return each source's complete rows, co-partitioning observations and weather by join key.

    Deduplication, the join, and any aggregation by (timestamp, segment) then reuse that shuffle.
    A hot key would overload a single task, so repartitioning is skipped if there is one. Each later
    step can then combine duplicates map-side before shuffling.

    The partition count is based on row count, since adaptive execution sees only compressed size.
    """
    observations_df, roads_df, weather_df = complete_sources = Sources(
        *map(complete_rows, raw)
    )
    skew = skew or Skew.of(raw)
    if skew.count_moments or skew.weather_moments:
        return complete_sources
    repartition_args = _WEATHER_JOIN_KEY
    if skew.rows > ROWS_PER_TASK:
        parallelism = roads_df.sparkSession.sparkContext.defaultParallelism
        repartition_args = [
            parallelism * math.ceil(skew.rows / ROWS_PER_TASK / parallelism),
            *_WEATHER_JOIN_KEY,
        ]
    return Sources(
        observations_df.repartition(*repartition_args),
        roads_df,
        weather_df.repartition(*repartition_args),
    )


def clean_sources(raw: Sources, skew: Skew | None = None) -> Sources:
    """Return the complete, deduplicated rows of each source, partitioned for joining."""
    return Sources(*(df.distinct() for df in copartition_sources(raw, skew)))


def valid_sources(raw: Sources, skew: Skew | None = None) -> Sources:
    """Return the valid rows of each source, partitioned for joining."""
    return clean_sources(raw, skew).transform(plausible_rows)


def join_weather(
    observations_df: DataFrame, weather_df: DataFrame, skew: Skew
) -> DataFrame:
    """Inner join observations to weather readings on segment and exact timestamp."""
    hot_keys = (skew.count_moments, skew.weather_moments)
    return salted_join(
        observations_df, weather_df, _WEATHER_JOIN_KEY, "inner", *hot_keys
    )


def with_roads(
    rows: DataFrame,
    roads_df: DataFrame,
    skew: Skew,
    raw_roads_df: DataFrame | None = None,
) -> DataFrame:
    """Join weather-enriched observations to road attributes on segment.

    If given, `raw_roads_df` replaces `roads_df` for size estimation, which avoids a shuffle.
    """
    joined_df = lookup_join(
        rows, roads_df, [SEGMENT], sized_like=raw_roads_df, hot=skew.segments
    )
    return joined_df.select(
        *TRAINING_COLUMNS, *joined_df.drop(*TRAINING_COLUMNS).columns
    )


def training_table(raw: Sources) -> DataFrame:
    """Clean the three sources and join them into the base training table.

    Observations with no weather or road match are dropped, and conflicting rows for a key cause
    fan-out. Weather is joined first because its key distributes even a hot segment evenly and the
    rows are still narrow.
    """
    skew = Skew.of(raw)
    observations_df, roads_df, weather_df = valid_sources(raw, skew)
    return with_roads(
        join_weather(observations_df, weather_df, skew), roads_df, skew, raw.roads
    )
