"""Predicates for validating source rows and detecting full segments."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.schemas import OBSERVATIONS, ROW_NO, WEATHER, Feed

# Temperatures in Celsius at or beyond these bounds are sensor faults.
TEMPERATURE_BOUNDS = (-20, 50)


def missing_value_flags(df: DataFrame) -> dict[str, Column]:
    """Return a null-or-NaN flag for each column except the export's row index."""
    return {
        name: (
            F.isnull(name) | F.isnan(name)
            if data_type in ("double", "float")
            else F.isnull(name)
        )
        for name, data_type in df.dtypes
        if name != ROW_NO
    }


def is_complete(df: DataFrame) -> Column:
    """Check that a row has no missing values. Unlike `dropna`, this allows Parquet filter pushdown."""
    return ~reduce(or_, missing_value_flags(df).values())


def has_plausible_counts() -> Column:
    """Check that both counts are between 0 and capacity, inclusive. They need not sum to it."""
    capacity = F.col("max_capacity")
    return F.col("occupied").between(0, capacity) & F.col("available").between(
        0, capacity
    )


def has_plausible_temperature(
    bounds: tuple[float, float] = TEMPERATURE_BOUNDS,
) -> Column:
    """Check that the temperature is strictly between the bounds."""
    low, high = bounds
    return (F.col("temp_c") > low) & (F.col("temp_c") < high)


def is_plausible(feed: Feed) -> Column:
    """Return the range check for a feed. Road rows always pass."""
    if feed == OBSERVATIONS:
        return has_plausible_counts()
    if feed == WEATHER:
        return has_plausible_temperature()
    return F.lit(True)


def is_full() -> Column:
    """Check whether a segment has no available spaces. Closed streets count as full."""
    return F.col("available") == 0
