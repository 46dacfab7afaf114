"""Validate forecast requests. Invalid requests are flagged in `problem` and never fail a job."""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import with_columns_evaluated_once
from kerbsight.functions.clock import calendar_features, iso_weekday
from kerbsight.functions.json_objects import parse_json_object
from kerbsight.functions.lookups import look_up
from kerbsight.functions.text import parse_iso_wall_time, segment_number
from kerbsight.schemas import SEGMENT, SLOT_KEY

# Number of alternatives returned for each driver profile.
SEARCH_DEPTHS = {"active": 10, "standard": 5, "inactive": None}
DEFAULT_PROFILE = "inactive"

# Maps each request column to its key in the JSON body.
BODY_FIELDS = {
    SEGMENT: "road_segment_id",
    "requested_time": "timestamp",
    "driver_profile": "driver_profile",
}


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse and validate each request's three string fields, and derive the columns for scoring.

    Adds `segment_number`, `wall_time` with its calendar features, `search_depth` and `problem`, and
    defaults a missing driver profile. A non-numeric id is treated as unknown rather than invalid.
    """
    parsed_df = with_columns_evaluated_once(
        requests.withColumn(
            "driver_profile", F.coalesce("driver_profile", F.lit(DEFAULT_PROFILE))
        ),
        {
            "segment_number": segment_number(F.col(SEGMENT)),
            "wall_time": parse_iso_wall_time(F.col("requested_time")),
        },
    )
    validation_error = (
        F.when(F.isnull(SEGMENT), "missing_segment")
        .when(F.isnull("wall_time"), "bad_time")
        .when(~F.col("driver_profile").isin(*SEARCH_DEPTHS), "bad_profile")
    )
    return parsed_df.withColumns(
        {
            **calendar_features(F.col("wall_time")),
            "search_depth": look_up(F.col("driver_profile"), SEARCH_DEPTHS).cast("int"),
            "problem": validation_error,
        }
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """Validate requests and return only those that pass."""
    return check_requests(requests).filter(F.isnull("problem"))


def requested_slots(checked: DataFrame) -> DataFrame:
    """Return the distinct slots of the valid requests."""
    return checked.filter(F.isnull("problem")).select(*SLOT_KEY).distinct()


def with_iso_weekday(checked: DataFrame) -> DataFrame:
    """Switch `day_of_week` to ISO numbering (Monday first), for clients that rely on it.

    Profiles number weekdays from Sunday, so each request then matches the previous day's cells.
    """
    return checked.withColumn("day_of_week", iso_weekday(F.col("wall_time")))


def parse_and_validate_bodies(messages: DataFrame) -> DataFrame:
    """Parse each message's JSON `payload`, then deduplicate and validate the resulting requests.

    Two additional errors take precedence and leave the three request fields null: `bad_json` if the
    payload is not exactly one JSON object, and `bad_type` if a field is present but not a string.
    """
    parsed_df = with_columns_evaluated_once(
        messages, {"body": parse_json_object("payload", BODY_FIELDS.values())}
    )
    field_values = {
        field: F.col("body")[json_key] for field, json_key in BODY_FIELDS.items()
    }
    has_valid_types = reduce(
        and_,
        (
            F.isnull(value) | (F.schema_of_variant(value) == "STRING")
            for value in field_values.values()
        ),
    )
    # Deduplicate redelivered messages after parsing to avoid shuffling large payloads.
    deduplicated_df = parsed_df.select(
        "message_id",
        "received_at",
        *(
            F.when(has_valid_types, value.cast("string")).alias(field)
            for field, value in field_values.items()
        ),
        F.when(F.isnull("body"), "bad_json")
        .when(~has_valid_types, "bad_type")
        .alias("body_problem"),
    ).distinct()
    error_overrides = {
        "driver_profile": F.when(F.isnull("body_problem"), F.col("driver_profile")),
        "problem": F.coalesce("body_problem", "problem"),
    }
    return (
        check_requests(deduplicated_df)
        .withColumns(error_overrides)
        .drop("body_problem")
    )
