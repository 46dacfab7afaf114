"""Wall-clock arithmetic on `timestamp_ntz` columns.

`date_trunc`, `unix_micros` and `timestampdiff` convert through the session time zone, which shifts
timestamps that fall in a daylight-saving gap. These helpers do not depend on the session time zone.
"""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

HOURS_PER_WEEK = 168

_EPOCH = date(1970, 1, 1)
_ONE_MICROSECOND = "INTERVAL '0.000001' SECOND"


def wall_time(value: date | datetime) -> Column:
    """Create a `timestamp_ntz` literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def calendar_features(timestamp: Column) -> dict[str, Column]:
    """Extract the model's calendar features: hour (0-23), weekday (Sunday = 1) and month (1-12)."""
    return {
        "hour": F.hour(timestamp),
        "day_of_week": F.dayofweek(timestamp),
        "month": F.month(timestamp),
    }


def iso_weekday(timestamp: Column) -> Column:
    """Return the ISO weekday (Monday = 1, Sunday = 7)."""
    return F.weekday(timestamp) + 1


def week_hour_index() -> Column:
    """Encode `hour` and `day_of_week` as an hour-of-week index from 0 to 167."""
    return (F.col("day_of_week") - 1) * 24 + F.col("hour")


def week_hour_parts(index: Column) -> dict[str, Column]:
    """Decode a `week_hour_index` value into `hour` and `day_of_week`."""
    return {
        "hour": (index % 24).cast("int"),
        "day_of_week": (index / 24).cast("int") + 1,
    }


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(timestamp)
    )


def year_month(timestamp: Column) -> Column:
    """Return the year and month as a yyyyMM integer, such as 202507."""
    return F.year(timestamp) * 100 + F.month(timestamp)


def whole_seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from `start` to `end`, truncated to an integer."""
    return (end - start).cast("bigint")


def epoch_micros(timestamp: Column) -> Column:
    """Return the microseconds since 1970-01-01 00:00, without time zone conversion."""
    return F.call_function(
        "div", timestamp - wall_time(_EPOCH), F.expr(_ONE_MICROSECOND)
    )


def utc_wall_time(instant: Column) -> Column:
    """Convert a time-zone-aware timestamp to `timestamp_ntz` in UTC."""
    return wall_time(_EPOCH) + F.expr(_ONE_MICROSECOND) * F.unix_micros(instant)
