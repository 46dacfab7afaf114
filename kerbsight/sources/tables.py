"""Paths and batch readers for the three source feeds."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.concurrency import map_concurrently
from kerbsight.frames import Sources
from kerbsight.functions.clock import utc_wall_time
from kerbsight.schemas import FEEDS, OBSERVED_AT, ROW_NO, Feed
from kerbsight.sources import storage
from kerbsight.sources.exports import (
    read_export,
    read_inferred_export,
    require_columns,
    require_source,
)
from kerbsight.sources.scratch import materialize_sources


def _read_parquet(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    require_source(spark, feed.name, path)
    return spark.read.parquet(path)


READERS = {
    "parquet": _read_parquet,
    "csv": read_export,
    "inferred_csv": read_inferred_export,
}


@dataclass(frozen=True)
class SourcePaths:
    """One path per source, all in the same format, which must be a key of `READERS`.

    `deliveries` is an optional landing directory of incremental CSV exports to append.
    """

    groundtruth: str
    road_features: str
    weather_features: str
    format: str = "parquet"
    deliveries: str | None = None

    @classmethod
    def in_folder(cls, data_dir: str, deliveries: str | None = None) -> Self:
        """Build the paths of the three Parquet source tables in `data_dir`."""
        return cls(
            *(table_path(data_dir, feed.name) for feed in FEEDS), deliveries=deliveries
        )

    def of(self, feed: Feed) -> str:
        """Return the path for `feed`."""
        return getattr(self, feed.name)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a Parquet table in `data_dir`."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_feed(
    spark: SparkSession, feed: Feed, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read one raw feed, raising an error that identifies any missing path or column.

    The row index column is optional. Timezone-aware timestamps are converted to UTC wall time.
    """
    df = READERS[file_format](spark, feed, path)
    require_columns(df, feed)
    column_types = dict(df.dtypes)
    if ROW_NO not in column_types:
        df = df.select(F.lit(None).cast("bigint").alias(ROW_NO), "*")
    if column_types.get(OBSERVED_AT) == "timestamp":
        df = df.withColumn(OBSERVED_AT, utc_wall_time(F.col(OBSERVED_AT)))
    return df


def read_sources(spark: SparkSession, paths: SourcePaths) -> Sources:
    """Read the current raw data from all three sources.

    CSV input is materialized in scratch tables so that it is not parsed again when the merge
    samples its join keys.
    """

    def read_source(feed: Feed) -> DataFrame:
        return read_feed(spark, feed, paths.of(feed), paths.format)

    sources = Sources(*map_concurrently(spark, read_source, FEEDS))
    if paths.format != "parquet":
        sources = materialize_sources(sources)
    if paths.deliveries is not None:
        sources = sources.append(
            materialize_sources(read_deliveries(spark, paths.deliveries))
        )
    return sources


def read_deliveries(spark: SparkSession, landing_dir: str) -> Sources:
    """Read the CSV files under `landing_dir/<feed name>`. Feeds with no deliveries are empty."""
    require_source(spark, "deliveries", landing_dir)
    empty_dfs = dict(Sources.empty(spark).by_feed())

    def read_feed_deliveries(feed: Feed) -> DataFrame:
        path = f"{landing_dir}/{feed.name}"
        return (
            read_export(spark, feed, path)
            if storage.exists(spark, path)
            else empty_dfs[feed]
        )

    return Sources(*map_concurrently(spark, read_feed_deliveries, FEEDS))


def fingerprint_sources(spark: SparkSession, paths: SourcePaths) -> tuple:
    """Hash source file metadata to detect added, modified or deleted files without opening them."""
    candidate_paths = [*map(paths.of, FEEDS), paths.deliveries]
    existing_paths = [
        path for path in candidate_paths if path and storage.exists(spark, path)
    ]
    if not existing_paths:
        return ()
    files_df = spark.read.format("binaryFile").load(
        existing_paths, recursiveFileLookup=True
    )
    digest = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return tuple(files_df.agg(F.count("*"), digest).first())
