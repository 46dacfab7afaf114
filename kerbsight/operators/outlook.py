"""Network-wide forecasts for every known segment over a small set of timestamps."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.frames import ensure_min_partitions
from kerbsight.functions.clock import (
    HOURS_PER_WEEK,
    calendar_features,
    wall_time,
    week_hour_parts,
)
from kerbsight.operators.context import with_default_context
from kerbsight.operators.forecaster import Forecaster
from kerbsight.operators.joins import lookup_join
from kerbsight.operators.profiles import (
    NEUTRAL_RATIO,
    explode_week_maps,
    build_week_maps,
)
from kerbsight.schemas import PROBABILITY, RATIO, SLOT_KEY, WEEK_HOUR_KEY
from kerbsight.sources.scratch import materialize

# Limits the size of the forecast times table, which is broadcast.
MAX_FORECAST_HOURS = 366 * 24

# Maps each output probability column to its context feature overrides.
type Scenarios = Mapping[str, Mapping[str, float] | None]


def all_slots(spark: SparkSession) -> DataFrame:
    """Return all 2,016 combinations of hour, weekday and month."""
    hours = spark.range(HOURS_PER_WEEK, numPartitions=1).withColumns(
        week_hour_parts(F.col("id"))
    )
    return hours.select(
        *WEEK_HOUR_KEY, F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month")
    )


def expand_segments_to_slots(week_maps: DataFrame, slots: DataFrame) -> DataFrame:
    """Return one row per segment and distinct slot, with the corresponding ratio.

    Each segment's row is exploded and broadcast joined to at most 2,016 slots, so the expansion
    happens in the task that reads the segment and its output is never shuffled.
    """
    return explode_week_maps(week_maps).join(
        F.broadcast(slots.select(*SLOT_KEY).distinct()), list(WEEK_HOUR_KEY)
    )


def score_distinct_ratios(
    forecaster: Forecaster, slots: DataFrame, scenarios: Scenarios
) -> DataFrame:
    """Score each distinct (slot, ratio) pair under each scenario.

    When all segments share the same context, they differ only in their ratio. There are far fewer
    ratios than segments, so each ratio is scored once and the result serves as a lookup table.
    """
    slots = slots.select(*SLOT_KEY).distinct()
    neutral_df = slots.select(*WEEK_HOUR_KEY, F.lit(NEUTRAL_RATIO).alias(RATIO))
    ratios = (
        forecaster.profile.select(*WEEK_HOUR_KEY, RATIO)
        .unionByName(neutral_df)
        .distinct()
    )
    scores = ensure_min_partitions(
        materialize(ratios.join(F.broadcast(slots), list(WEEK_HOUR_KEY)), "ratios")
    )
    for output_col, overrides in scenarios.items():
        scores = forecaster.score(with_default_context(scores, overrides), output_col)
    return materialize(scores.select(*SLOT_KEY, RATIO, *scenarios), "ratio-scores")


def forecast_hourly(
    forecaster: Forecaster, start: date, hours: int, scenarios: Scenarios | None = None
) -> DataFrame:
    """Forecast every known segment at `hours` hourly timestamps (`forecast_at`) from `start`."""
    if not 0 < hours <= MAX_FORECAST_HOURS:
        raise ValueError(
            f"an outlook covers from 1 to {MAX_FORECAST_HOURS} hours, not {hours}"
        )
    offsets = forecaster.profile.sparkSession.range(hours, numPartitions=1)
    forecast_at = wall_time(start) + F.make_dt_interval(hours=F.col("id").cast("int"))
    forecast_times = offsets.select(forecast_at.alias("forecast_at")).withColumns(
        calendar_features(F.col("forecast_at"))
    )
    scores = score_distinct_ratios(
        forecaster, forecast_times, scenarios or {PROBABILITY: None}
    )
    cells = explode_week_maps(materialize(build_week_maps(forecaster.profile), "weeks"))
    return lookup_join(
        cells.join(F.broadcast(forecast_times), list(WEEK_HOUR_KEY)),
        scores,
        [*SLOT_KEY, RATIO],
    )
