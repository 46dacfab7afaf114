"""Weather and road feature values to use when forecasting future times."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import Sources
from kerbsight.operators.cleaning import usable_rows
from kerbsight.operators.joins import filter_by_keys
from kerbsight.schemas import (
    CONTEXT_FEATURES,
    OBSERVATION_KEY,
    OBSERVED_AT,
    ROADS,
    SEGMENT,
    WEATHER,
)
from kerbsight.sources.scratch import materialize

# Serving defaults: a mild, dry day on a typical mixed-use street.
DEFAULT_CONTEXT = {
    "temp_c": 21.0,
    "windspeed_kmph": 12.0,
    "precip_mm": 0.0,
    "commercial": 1.0,
    "residential": 1.0,
    "transportation": 0.0,
    "schools": 0.0,
    "eventsites": 0.0,
    "restaurant": 0.0,
    "shopping": 0.0,
    "office": 0.0,
    "supermarket": 0.0,
    "num_off_street_parking": 1.0,
    "off_street_capa": 50.0,
}


def with_default_context(
    df: DataFrame, overrides: Mapping[str, float] | None = None
) -> DataFrame:
    """Set the 14 weather and road features to their defaults, applying any `overrides`."""
    feature_values = {**DEFAULT_CONTEXT, **(overrides or {})}
    if unknown := sorted(feature_values.keys() - DEFAULT_CONTEXT.keys()):
        raise ValueError(f"not a weather or road feature: {', '.join(unknown)}")
    return df.withColumns(
        {name: F.lit(float(value)) for name, value in feature_values.items()}
    )


def with_segment_context(segments_df: DataFrame, raw_sources: Sources) -> DataFrame:
    """Return each segment's road features and latest weather, timestamped by `weather_at`.

    Features fall back to the defaults when a source no longer has a usable row for the segment.
    """
    roads_df = get_max_row_per_segment(
        usable_rows(raw_sources.roads, ROADS).select(*ROADS.columns)
    )
    # Taking the max of a struct requires a sort, so filter to each segment's latest timestamp first.
    readings_df = usable_rows(raw_sources.weather, WEATHER).select(*WEATHER.columns)
    latest_keys_df = materialize(
        readings_df.groupBy(SEGMENT).agg(F.max(OBSERVED_AT).alias(OBSERVED_AT)),
        "latest",
    )
    weather_df = get_max_row_per_segment(
        filter_by_keys(readings_df, latest_keys_df, OBSERVATION_KEY)
    )
    joined_df = (
        segments_df.select(SEGMENT)
        .join(weather_df, SEGMENT, "left")
        .join(roads_df, SEGMENT, "left")
    )
    filled_df = joined_df.fillna(DEFAULT_CONTEXT)
    return filled_df.select(
        SEGMENT, F.col(OBSERVED_AT).alias("weather_at"), *CONTEXT_FEATURES
    )


def get_max_row_per_segment(df: DataFrame) -> DataFrame:
    """Return the maximum row per segment, comparing the other columns from left to right.

    This resolves conflicts deterministically and never mixes values from different rows.
    """
    max_row = F.max(F.struct(*df.drop(SEGMENT).columns)).alias("greatest")
    return df.groupBy(SEGMENT).agg(max_row).select(SEGMENT, "greatest.*")
