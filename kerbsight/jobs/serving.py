"""Jobs that answer requests and write forecasts."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.frames import Sources
from kerbsight.functions.clock import HOURS_PER_WEEK
from kerbsight.operators.context import with_segment_context
from kerbsight.operators.outlook import forecast_hourly
from kerbsight.operators.profiles import with_calendar_and_label
from kerbsight.operators.recommender import Recommender, status_code
from kerbsight.operators.requests import (
    parse_and_validate_bodies,
    check_requests,
    requested_slots,
    with_iso_weekday,
)
from kerbsight.schemas import (
    FORECAST_COLUMNS,
    PROBABILITY,
    RATIO,
    RESPONSE_FIELD_TYPES,
    RESPONSE_FIELDS,
    SEGMENT,
)
from kerbsight.sources import scratch
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.sinks import replace_json, replace_table

JSON_RESPONSE_SCHEMA = f"message_id bigint, status_code int, {RESPONSE_FIELD_TYPES}"


def answer_requests(
    model_dir: str,
    requests_df: DataFrame,
    output_path: str,
    *,
    context: Mapping[str, float] | Sources | None = None,
    iso_weekday: bool = False,
) -> DataFrame:
    """Answer a table of requests with the current model, overwriting any previous responses.

    With the default weather and road values, responses are simply looked up in the published
    tables. `context` either overrides some of these values or provides raw sources to derive
    per-segment values from. The requested slots are then rescored and reranked.
    """
    spark = requests_df.sparkSession
    store = ModelStore(spark, model_dir)
    validated_df = check_requests(requests_df)
    if iso_weekday:
        validated_df = with_iso_weekday(validated_df)
    if not context:
        return write_responses(store.recommender(), validated_df, output_path)
    forecaster = store.load()
    with scratch.scope(spark):
        slots_df = scratch.materialize(requested_slots(validated_df), "slots")
        if isinstance(context, Sources):
            segment_context_df = with_segment_context(
                forecaster.profile.select(SEGMENT).distinct(), context
            )
            recommender = Recommender.with_own_context(
                forecaster, slots_df, segment_context_df
            )
        else:
            recommender = Recommender.with_shared_context(forecaster, slots_df, context)
        return write_responses(recommender, validated_df, output_path)


def write_responses(
    recommender: Recommender, validated_df: DataFrame, output_path: str
) -> DataFrame:
    """Write one response per validated request, overwriting any previous output."""
    responses_df = recommender.answer(validated_df).select(
        "request_id", "status", *RESPONSE_FIELDS
    )
    return replace_table(responses_df, output_path)


def build_json_responses(
    recommender: Recommender, validated_df: DataFrame
) -> DataFrame:
    """Build responses matching `JSON_RESPONSE_SCHEMA` for validated request bodies."""
    status_code_col = status_code(F.col("status")).alias("status_code")
    return recommender.answer(validated_df).select(
        "message_id", status_code_col, *RESPONSE_FIELDS
    )


def write_json_responses(
    recommender: Recommender, messages_df: DataFrame, output_path: str
) -> DataFrame:
    """Write one JSON response per raw JSON request body, then read back and return the output."""
    path = replace_json(
        build_json_responses(recommender, parse_and_validate_bodies(messages_df)),
        output_path,
    )
    return messages_df.sparkSession.read.schema(JSON_RESPONSE_SCHEMA).json(
        path, mode="FAILFAST"
    )


def forecast_week(
    spark: SparkSession,
    model_dir: str,
    week_start: date,
    output_path: str,
    overrides: Mapping[str, float] | None = None,
) -> DataFrame:
    """Forecast every known segment for the 168 hours starting at `week_start`.

    Each week is written to `output_path/<week_start>`, so a rerun overwrites only that week.
    """
    forecaster = ModelStore(spark, model_dir).load()
    with scratch.scope(spark):
        hourly_df = forecast_hourly(
            forecaster, week_start, HOURS_PER_WEEK, {PROBABILITY: overrides}
        )
        forecasts_df = hourly_df.select(SEGMENT, "forecast_at", RATIO, PROBABILITY)
        return replace_table(forecasts_df, f"{output_path}/{week_start.isoformat()}")


def score_observations(
    model_dir: str, training_df: DataFrame, output_path: str
) -> DataFrame:
    """Score training table rows with the current model, using each row's observed context."""
    spark = training_df.sparkSession
    forecaster = ModelStore(spark, model_dir).load()
    with scratch.scope(spark):
        forecasts_df = forecaster.forecast(with_calendar_and_label(training_df)).select(
            *FORECAST_COLUMNS
        )
        return replace_table(forecasts_df, output_path)
