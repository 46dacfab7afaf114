"""File stream readers with explicit schemas. The jobs accept any stream with the same columns.

`options` are passed to Spark's file source, e.g. `maxFilesPerTrigger` or `maxBytesPerTrigger`.
"""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.operators.csv_lines import parse_well_formed_rows
from kerbsight.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA, ROW_NO, Feed, schema_of
from kerbsight.sources.exports import stream_lines

# By default Spark ignores files over a week older than the newest one it has seen, which would
# skip late deliveries that were moved into place with their original modification time.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def stream_export(
    spark: SparkSession, feed: Feed, path: str, **options: str | int
) -> DataFrame:
    """Stream the well-formed rows from a feed's CSV files."""
    return parse_well_formed_rows(
        stream_lines(spark, feed, path, **(_MAX_FILE_AGE_OPTIONS | options)), feed
    )


def stream_table(
    spark: SparkSession,
    feed: Feed,
    path: str,
    schema: str | None = None,
    **options: str | int
) -> DataFrame:
    """Stream rows from a feed's Parquet files.

    `schema` overrides the default schema, for feeds with string IDs or extra columns.
    """
    return _stream_parquet(
        spark, schema or schema_of(ROW_NO, *feed.columns), path, options
    )


def stream_requests(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream requests from Parquet files."""
    return _stream_parquet(spark, REQUEST_SCHEMA, path, options)


def stream_messages(spark: SparkSession, path: str, **options: str | int) -> DataFrame:
    """Stream raw queue messages from Parquet files."""
    return _stream_parquet(spark, MESSAGE_SCHEMA, path, options)


def _stream_parquet(
    spark: SparkSession, schema: str, path: str, options: dict
) -> DataFrame:
    reader = spark.readStream.schema(schema).options(
        **(_MAX_FILE_AGE_OPTIONS | options)
    )
    return reader.parquet(path, recursiveFileLookup=True)
