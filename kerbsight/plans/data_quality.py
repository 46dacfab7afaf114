"""Data quality queries for source rows dropped or duplicated while building the training table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.frames import Sources, union_all
from kerbsight.jobs.preparation import quarantine_rejected
from kerbsight.operators import audit
from kerbsight.operators.cleaning import valid_sources
from kerbsight.plans import inputs
from kerbsight.schemas import OBSERVATION_KEY, OBSERVATIONS, ROW_NO
from kerbsight.sources.scratch import new_folder
from kerbsight.sources.tables import SourcePaths, read_table


def row_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining after each stage, from the raw sources to the training table."""
    return audit.count_rows_by_stage(inputs.sources(spark, data_dir))


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row rejected by cleaning, with its reason, from the quarantine tables."""
    output_dir = new_folder(spark, "quarantine")
    quarantined = quarantine_rejected(
        spark, SourcePaths.in_folder(data_dir), output_dir
    )
    return _union_reports(quarantined).select(
        "source_name", ROW_NO, *OBSERVATION_KEY, "reason"
    )


def join_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations per segment that the joins drop as unmatched or duplicate."""
    return audit.audit_merge_losses(inputs.sources(spark, data_dir))


def weather_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per segment that lack weather but would match with a one-minute tolerance."""
    return audit.count_weather_near_misses(inputs.sources(spark, data_dir))


def doubtful_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count observations per segment labelled full despite being closed or not fully occupied."""
    return audit.doubtful_labels(read_table(spark, data_dir, OBSERVATIONS.name))


def key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that still have conflicting rows after cleaning and so fan out training rows."""
    cleaned_sources = valid_sources(inputs.sources(spark, data_dir))
    conflicts_df = _union_reports(cleaned_sources.transform(audit.conflicting_keys))
    return conflicts_df.select(
        "source_name", *OBSERVATION_KEY, "variants", "differing_columns"
    )


def column_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rows lost to missing values in each column, since only complete rows are used."""
    return _union_reports(
        Sources(*map(audit.column_gaps, inputs.sources(spark, data_dir)))
    )


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of reporting segments per day and trailing week, to detect outages."""
    return audit.estimate_reporting_segments(
        read_table(spark, data_dir, OBSERVATIONS.name)
    )


def _union_reports(reports: Sources) -> DataFrame:
    return union_all(
        df.select(F.lit(feed.name).alias("source_name"), "*")
        for feed, df in reports.by_feed()
    )
