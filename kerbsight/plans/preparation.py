"""Queries that parse, clean and join raw data into the training table."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs.preparation import build_training_table
from kerbsight.operators.cleaning import valid_rows
from kerbsight.operators.csv_lines import infer_column_types, parse_archive
from kerbsight.schemas import OBSERVATIONS, ROADS, WEATHER
from kerbsight.sources.scratch import new_folder
from kerbsight.sources.tables import SourcePaths, read_table


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delivered CSV line into a typed row; `well_formed` flags schema matches."""
    return parse_archive(read_table(spark, data_dir, "source_lines"))


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each delivered file's column types to detect violations of the declared schema."""
    return infer_column_types(read_table(spark, data_dir, "source_lines"))


def valid_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, distinct, plausible observations, with or without road and weather data."""
    return valid_rows(read_table(spark, data_dir, OBSERVATIONS.name), OBSERVATIONS)


def valid_roads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, distinct road rows. Conflicting rows for a segment are all retained."""
    return valid_rows(read_table(spark, data_dir, ROADS.name), ROADS)


def valid_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete, distinct weather readings with a plausible temperature."""
    return valid_rows(read_table(spark, data_dir, WEATHER.name), WEATHER)


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid observations to road features by segment and weather by segment and time."""
    output_dir = new_folder(spark, "training-table")
    return build_training_table(
        spark, SourcePaths.in_folder(data_dir), output_dir
    ).table
