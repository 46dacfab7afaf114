"""Incremental processing of an incoming batch against much larger stored tables.

Stored rows are prefiltered with a Bloom filter of the batch's keys, so little more than the
matching rows is shuffled, even if the batch is too large to broadcast and has late-arriving rows
for every day.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.concurrency import map_concurrently
from kerbsight.frames import Sources, union_all
from kerbsight.operators.cleaning import (
    Skew,
    usable_rows,
    valid_rows,
    with_roads,
    join_weather,
)
from kerbsight.operators.context import get_max_row_per_segment
from kerbsight.operators.joins import filter_by_keys, possible_matches
from kerbsight.schemas import CELL_KEY, OBSERVATION_KEY, ROAD_MEASURES, ROW_NO, SEGMENT
from kerbsight.sources.scratch import materialize, materialize_sources

NEW_FLAGS = ("new_observation", "new_road", "new_weather")


def filter_new_rows(
    incoming_df: DataFrame, stored_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in `stored_df`.

    An anti join can only broadcast its right side, so that side is prefiltered to likely matches.
    """
    return incoming_df.join(
        possible_matches(stored_df, incoming_df, keys), list(keys), "left_anti"
    )


def added_training_rows(
    old: Sources,
    new: Sources,
    pruned_old: Sources | None = None,
    clean: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Return the training rows added by `new`, with a flag per source marking the new data.

    `old` and `new` must be disjoint and contain only valid rows, and `new` must be materialized.
    Old rows are joined to each other only for segments with a new road row, which matches all of
    that segment's observations. `pruned_old` is a subset of `old` containing all its rows for the
    days in `new`. `clean` is applied to the old rows used in the joins.
    """
    pruned_old = _with_new_flags(pruned_old or old, False)
    old = _with_new_flags(old, False)
    new = _with_new_flags(new, True)

    def materialize_matches(
        lookup: tuple[DataFrame, DataFrame, Sequence[str]],
    ) -> DataFrame:
        """Materialize the matching stored rows, since they are sampled before being joined."""
        stored_df, incoming_df, keys = lookup
        if incoming_df.isEmpty():
            return stored_df.limit(0)
        return materialize(
            clean(filter_by_keys(stored_df, incoming_df, keys)), "partners"
        )

    lookups = [
        (pruned_old.weather, new.observations, OBSERVATION_KEY),
        (pruned_old.observations, new.weather, OBSERVATION_KEY),
        (old.observations, new.roads, [SEGMENT]),
        (old.weather, new.roads, [SEGMENT]),
    ]
    matched_weather, matched_observations, *new_road_matches = map_concurrently(
        new.roads.sparkSession, materialize_matches, lookups
    )
    join_pairs = [
        (new.observations, matched_weather.unionByName(new.weather)),
        (matched_observations, new.weather),
        new_road_matches,
    ]
    observations, weather = map(union_all, zip(*join_pairs))
    roads = clean(old.roads).unionByName(new.roads)
    skew = Skew.of(Sources(observations, roads, weather))
    joined_df = with_roads(
        union_all(join_weather(*pair, skew) for pair in join_pairs), roads, skew
    )
    return joined_df.filter(" OR ".join(NEW_FLAGS)).select(
        *joined_df.drop(*NEW_FLAGS).columns, *NEW_FLAGS
    )


def training_rows_from_deliveries(raw: Sources, deliveries: Sources) -> DataFrame:
    """Like `added_training_rows`, from raw sources and deliveries that may repeat their rows."""
    old = raw.transform(usable_rows)
    incoming = materialize_sources(deliveries.transform(valid_rows))
    new_dfs = (
        filter_new_rows(df, stored_df, df.columns)
        for df, stored_df in zip(incoming, old)
    )
    new = materialize_sources(Sources(*new_dfs))
    return added_training_rows(old, new, clean=lambda df: df.distinct())


def initial_training_rows(new: Sources) -> DataFrame:
    """`added_training_rows` when nothing is stored yet."""
    (observations, roads, weather), skew = _with_new_flags(new, True), Skew.of(new)
    return with_roads(join_weather(observations, weather, skew), roads, skew)


def latest_road_rows(df: DataFrame) -> DataFrame:
    """Return the latest row per segment, ordered by delivery time, file name and position in file.

    Rows without a source file are ordered by row index, then by their measures.
    """
    order_cols = [
        name for name in ("delivered_at", "file", "place", ROW_NO) if name in df.columns
    ]
    return get_max_row_per_segment(
        df.select(SEGMENT, *order_cols, *ROAD_MEASURES)
    ).drop("place")


def detect_road_changes(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the current road rows with their `change_type` relative to a previous snapshot."""
    measures = F.struct(*ROAD_MEASURES)
    joined_df = current_df.join(
        previous_df.select(SEGMENT, measures.alias("before")), SEGMENT, "left"
    )
    return joined_df.select(
        SEGMENT, *ROAD_MEASURES, "delivered_at", _change_type(measures)
    )


def detect_profile_changes(current_df: DataFrame, previous_df: DataFrame) -> DataFrame:
    """Return the current cells with `added_rows` and `change_type` since a previous profile."""
    row_count = F.col("row_count")
    joined_df = current_df.join(
        previous_df.select(*CELL_KEY, row_count.alias("before")), list(CELL_KEY), "left"
    )
    added_rows = (row_count - F.coalesce("before", F.lit(0))).alias("added_rows")
    return joined_df.select(*current_df.columns, added_rows, _change_type(row_count))


def _change_type(current: Column) -> Column:
    change = F.when(F.isnull("before"), "inserted").when(
        current != F.col("before"), "updated"
    )
    return change.otherwise("unchanged").alias("change_type")


def _with_new_flags(sources: Sources, is_new: bool) -> Sources:
    return Sources(
        *(df.withColumn(flag, F.lit(is_new)) for df, flag in zip(sources, NEW_FLAGS))
    )
