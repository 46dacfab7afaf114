"""Serving queries for request validation, recommendations and network-wide forecasts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs import serving
from kerbsight.jobs.training import train
from kerbsight.operators.context import with_segment_context, with_default_context
from kerbsight.operators.csv_lines import parse_archived_sources
from kerbsight.operators.increments import training_rows_from_deliveries
from kerbsight.operators.outlook import (
    Scenarios,
    forecast_hourly,
    expand_segments_to_slots,
)
from kerbsight.operators.profiles import explode_week_maps, build_week_maps
from kerbsight.operators.recommender import Recommender, rank_least_occupied
from kerbsight.operators.requests import parse_and_validate_bodies, requested_slots
from kerbsight.plans import inputs
from kerbsight.schemas import (
    FEATURES,
    RATIO,
    REQUEST_FIELDS,
    RESPONSE_FIELDS,
    SEGMENT,
    SLOT_KEY,
    WEEK_HOUR_KEY,
)
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.scratch import materialize, new_folder
from kerbsight.sources.tables import read_table

FORECAST_WEEK = date(2025, 6, 30)
SCENARIO_DAY = date(2025, 7, 4)
WEATHER_SCENARIOS = {
    "probability_default": {},
    "probability_rain": {"temp_c": 12, "windspeed_kmph": 25, "precip_mm": 5},
    "probability_heat": {"temp_c": 32, "windspeed_kmph": 5, "precip_mm": 0},
}


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed requests with calendar features, search depth and any validation error."""
    columns = (
        "segment_number",
        "wall_time",
        *SLOT_KEY,
        "driver_profile",
        "search_depth",
    )
    return inputs.checked_requests(spark, data_dir).select(
        "request_id", *columns, "problem"
    )


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct JSON body into request fields and report any validation error."""
    parsed_df = parse_and_validate_bodies(read_table(spark, data_dir, "request_bodies"))
    return parsed_df.select("message_id", "received_at", *REQUEST_FIELDS, "problem")


def candidate_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for every known segment and requested slot, using the default context."""
    slots = requested_slots(inputs.checked_requests(spark, data_dir))
    grid = expand_segments_to_slots(
        build_week_maps(inputs.profile(spark, data_dir)), slots
    )
    return with_default_context(grid).select(SEGMENT, *FEATURES)


def slot_shortlists(spark: SparkSession, data_dir: str, length: int = 10) -> DataFrame:
    """Rank the segments with the lowest historical occupancy ratio for each hour of the week."""
    candidates = explode_week_maps(build_week_maps(inputs.profile(spark, data_dir)))
    ranked_df = rank_least_occupied(candidates, WEEK_HOUR_KEY, RATIO, length)
    return ranked_df.select(*WEEK_HOUR_KEY, "rank_no", SEGMENT, RATIO, "is_fallback")


def segment_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each known segment's road features and latest weather, to replace the defaults."""
    known_segments = inputs.profile(spark, data_dir).select(SEGMENT).distinct()
    return with_segment_context(known_segments, inputs.sources(spark, data_dir))


def publish_serving_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a model and return its precomputed forecast and rank for each segment and slot."""
    return (
        ModelStore(spark, inputs.published_model(spark, data_dir))
        .recommender()
        .forecasts()
    )


def recommend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's occupancy probability and alternatives for each request."""
    model_dir = inputs.published_model(spark, data_dir)
    output_dir = new_folder(spark, "responses")
    return serving.answer_requests(
        model_dir, inputs.requests(spark, data_dir), output_dir
    )


def recommend_real_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recommend`, but score each segment with its own road features and latest weather."""
    model_dir = inputs.published_model(spark, data_dir)
    output_dir = new_folder(spark, "responses")
    requests = inputs.requests(spark, data_dir)
    sources = inputs.sources(spark, data_dir)
    return serving.answer_requests(model_dir, requests, output_dir, context=sources)


def recommend_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recommend`, but score with the historical ratio, which requires no training."""
    requests = inputs.checked_requests(spark, data_dir)
    output_dir = new_folder(spark, "responses")
    return serving.write_responses(
        _profile_recommender(spark, data_dir), requests, output_dir
    )


def recommend_iso_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recommend_profile`, but number weekdays from Monday and flag changed responses."""
    requests = inputs.checked_requests(spark, data_dir)
    comparison_df = _profile_recommender(spark, data_dir).compare_weekday_numberings(
        requests
    )
    return comparison_df.select("request_id", "status", *RESPONSE_FIELDS, "differs")


def recommend_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like `recommend_profile`, but map raw JSON bodies to JSON responses with HTTP statuses."""
    bodies = read_table(spark, data_dir, "request_bodies")
    output_dir = new_folder(spark, "responses")
    return serving.write_json_responses(
        _profile_recommender(spark, data_dir), bodies, output_dir
    )


def week_forecast(
    spark: SparkSession, data_dir: str, week_start: date = FORECAST_WEEK
) -> DataFrame:
    """Forecast one week of hourly occupancy probabilities for every known segment."""
    model_dir = inputs.published_model(spark, data_dir)
    return serving.forecast_week(
        spark, model_dir, week_start, new_folder(spark, "forecasts")
    )


def weather_scenarios(
    spark: SparkSession,
    data_dir: str,
    day: date = SCENARIO_DAY,
    scenarios: Scenarios = WEATHER_SCENARIOS,
) -> DataFrame:
    """Forecast one day for the whole network, with one probability column per scenario."""
    forecast_df = forecast_hourly(
        train(inputs.fold(spark, data_dir)), day, 24, scenarios
    )
    return forecast_df.select(SEGMENT, "hour", RATIO, *scenarios)


def score_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the training rows added by later deliveries with a model not trained on them."""
    model_dir = inputs.published_model(spark, data_dir)
    new_sources = parse_archived_sources(read_table(spark, data_dir, "source_lines"))
    new_rows_df = materialize(
        training_rows_from_deliveries(inputs.sources(spark, data_dir), new_sources),
        "added",
    )
    return serving.score_observations(
        model_dir, new_rows_df, new_folder(spark, "forecasts")
    )


def _profile_recommender(spark: SparkSession, data_dir: str) -> Recommender:
    return Recommender.from_profile(inputs.profile(spark, data_dir))
