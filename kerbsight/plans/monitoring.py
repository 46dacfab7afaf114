"""Monitoring queries for model status, request traffic and prediction quality."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbsight.operators import demand, runs
from kerbsight.operators.recommender import Recommender
from kerbsight.plans import inputs
from kerbsight.sources.tables import read_table


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether a model is ready and when it was last trained."""
    return runs.get_model_readiness(read_table(spark, data_dir, "training_runs"))


def request_model_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active model and its age at the time each request was received."""
    requests = inputs.requests(spark, data_dir).select("request_id", "received_at")
    return runs.with_active_model(
        requests, read_table(spark, data_dir, "training_runs")
    )


def frequent_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most requested segments, known or not, to prioritize data quality work."""
    return demand.find_most_requested_segments(inputs.requests(spark, data_dir))


def unknown_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested segment ids that cannot be served, with request counts and reasons."""
    requests = inputs.requests(spark, data_dir)
    sources = inputs.sources(spark, data_dir)
    return demand.find_unmatched_segment_ids(requests, sources)


def fallback_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses based on the fallback ratio or a single observation, by hour of week."""
    requests = inputs.requests(spark, data_dir)
    profile = inputs.profile(spark, data_dir)
    return demand.count_sparse_history_by_hour(requests, profile)


def alternative_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how heavily profile-based recommendations concentrate on a few segments."""
    recommender = Recommender.from_profile(inputs.profile(spark, data_dir))
    return demand.count_alternative_listings(
        recommender.answer(inputs.checked_requests(spark, data_dir))
    )


def answer_outcomes(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.RECENT_SINCE
) -> DataFrame:
    """Compare forecasts for real requests with the target's observed occupancy in that hour."""
    requests = inputs.requests(spark, data_dir)
    sources = inputs.sources(spark, data_dir)
    return demand.compare_forecasts_to_outcomes(requests, sources, cutoff)


def alternative_outcomes(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.RECENT_SINCE
) -> DataFrame:
    """Report the observed availability of recommended alternatives by rank."""
    requests = inputs.requests(spark, data_dir)
    sources = inputs.sources(spark, data_dir)
    return demand.compare_alternatives_to_outcomes(requests, sources, cutoff)
