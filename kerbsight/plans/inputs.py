"""Shared query inputs loaded from a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbsight.frames import Sources
from kerbsight.jobs.training import refresh_model
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.forecaster import Fold
from kerbsight.operators.profiles import with_calendar_and_label, training_profile
from kerbsight.operators.requests import check_requests
from kerbsight.sources.scratch import new_folder
from kerbsight.sources.tables import SourcePaths, read_sources, read_table

# Default cutoff date for queries that compare two periods.
RECENT_SINCE = date(2025, 5, 1)


def sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the three raw source tables."""
    return read_sources(spark, SourcePaths.in_folder(data_dir))


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table with calendar features and the label."""
    return with_calendar_and_label(training_table(sources(spark, data_dir)))


def profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the occupancy profile from the training split."""
    return training_profile(labelled_rows(spark, data_dir))


def fold(spark: SparkSession, data_dir: str) -> Fold:
    """Return a hash-based 80/20 train/test split of the training table."""
    return Fold.by_hash(sources(spark, data_dir))


def published_model(spark: SparkSession, data_dir: str) -> str:
    """Train and publish a model from the sources in `data_dir`, and return its directory."""
    model_dir = new_folder(spark, "model")
    refresh_model(spark, SourcePaths.in_folder(data_dir), model_dir)
    return model_dir


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw client requests."""
    return read_table(spark, data_dir, "requests")


def checked_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests after type casting and validation."""
    return check_requests(requests(spark, data_dir))
