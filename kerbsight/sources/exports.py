"""Readers for the CSV exports of the three feeds.

Each file has a header, then one line per row with the row index and the feed's columns. Files may
be in subdirectories. A directory named like `delivered_at=2025-07-01T00-46-00` sets the delivery
time of its files; otherwise the file modification time is used.

Files in the declared layout are read as plain text, because Spark's CSV reader would accept
malformed values and skip blank lines. `csv_lines` applies the feed's schema.
"""

import re
from collections import defaultdict
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.concurrency import map_concurrently
from kerbsight.errors import SourceError
from kerbsight.frames import create_empty_df, union_all
from kerbsight.functions.clock import utc_wall_time
from kerbsight.operators.csv_lines import parse_well_formed_rows
from kerbsight.schemas import (
    COLUMN_TYPES,
    HEADER_NAMES,
    ROW_NO,
    SEGMENT,
    Feed,
    schema_of,
)
from kerbsight.sources import storage


def require_source(spark: SparkSession, name: str, path: str) -> None:
    """Raise a `SourceError` naming the source if its path does not exist."""
    if not storage.exists(spark, path):
        raise SourceError(f"source {name} is missing: {path}")


def require_columns(df: DataFrame, feed: Feed) -> None:
    """Raise a `SourceError` listing any feed columns missing from `df`."""
    if missing := [column for column in feed.columns if column not in df.columns]:
        raise SourceError(f"source {feed.name} lacks the columns {', '.join(missing)}")


def read_lines(spark: SparkSession, feed: Feed, path: str) -> tuple[DataFrame, int]:
    """Return the non-empty lines of a feed's files and the number of header lines among them.

    The columns are `raw_line`, `delivered_at`, `file` and `place`, a sort key within each file.
    Header lines never match the schema. Raises `SourceError` if a header is not the declared one.
    """
    text_df = _read_text(spark, feed, path)
    is_valid = F.col("header").rlike(_header_pattern(feed))
    header_count, mismatch = (
        _read_headers(text_df)
        .agg(F.count("*"), F.min(F.when(~is_valid, F.struct("*"))))
        .first()
    )
    if mismatch:
        raise SourceError(
            f"{_header_error(feed)}{mismatch.path} starts with {mismatch.header[:200]!r}"
        )
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("row")
    )
    return _select_lines(text_df, position.alias("place")), header_count


def stream_lines(
    spark: SparkSession, feed: Feed, path: str, **options: str | int
) -> DataFrame:
    """Stream lines from files as they arrive. An unexpected header layout fails the stream."""
    lines = _select_lines(
        spark.readStream.options(**options).text(path, recursiveFileLookup=True)
    )
    line = F.col("raw_line")
    is_bad_header = line.rlike(rf"(?i)\A\D*{SEGMENT}\D*\z") & ~line.rlike(
        _header_pattern(feed)
    )
    header_check = F.assert_true(
        ~is_bad_header, F.concat(F.lit(_header_error(feed)), "file")
    )
    return lines.filter(header_check.isNull())


def read_export(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a feed's files, keeping only rows that match its declared schema."""
    return parse_well_formed_rows(
        read_lines(spark, feed, path)[0].select("raw_line"), feed
    )


def read_delivery(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Like `read_export`, but include the `delivered_at`, `file` and `place` metadata columns."""
    return parse_well_formed_rows(read_lines(spark, feed, path)[0], feed)


def read_inferred_export(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    """Read a feed's files with schema inference, using each file's own header.

    Use this for exports with extra or reordered columns, or string segment ids. Header names are
    case-insensitive and may be quoted. A missing column, or text in a timestamp, count or measure
    column, raises a `SourceError` naming the column. Inference costs an extra pass over the files.
    """
    paths_by_header = defaultdict(list)
    for file_path, header in _read_headers(
        _read_text(spark, feed, path)
    ).toLocalIterator():
        paths_by_header[header].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file_path))
        )
    if not paths_by_header:
        return create_empty_df(spark, schema_of(ROW_NO, *feed.columns))
    dfs = map_concurrently(
        spark,
        lambda key: _read_with_inferred_schema(spark, feed, paths_by_header[key]),
        sorted(paths_by_header),
    )
    string_columns = {
        name for df in dfs for name, dtype in df.dtypes if dtype == "string"
    }
    return union_all(
        df.withColumns(
            {name: df[name].cast("string") for name in string_columns & {*df.columns}}
        )
        for df in dfs
    )


def _read_with_inferred_schema(
    spark: SparkSession, feed: Feed, paths: list[str]
) -> DataFrame:
    """Read files that share a header, casting known columns to declared types where lossless."""
    df = spark.read.options(
        header=True, inferSchema=True, nullValue="null", escape='"', timeZone="UTC"
    ).csv(paths)
    name_map = {
        HEADER_NAMES.get(name, name).lower(): name for name in (ROW_NO, *feed.columns)
    }
    df = df.toDF(*(name_map.get(name.lower(), name.lower()) for name in df.columns))
    require_columns(df, feed)
    casts = {}
    for name, dtype in df.dtypes:
        if dtype == "timestamp":
            casts[name] = utc_wall_time(F.col(name))
        elif name in feed.columns and dtype == "string":
            # An all-null column is also inferred as string.
            is_numeric = F.col(name).try_cast("double").isNotNull()
            sample = df.select(name).dropna().orderBy(is_numeric).first()
            if sample is None:
                casts[name] = F.col(name).cast(COLUMN_TYPES[name])
            elif name != SEGMENT:
                raise SourceError(
                    f"source {feed.name} has text in {name}, such as {sample[0]!r}"
                )
        elif name in name_map.values() and (
            dtype in ("int", "date") or COLUMN_TYPES[name] == "double"
        ):
            casts[name] = F.col(name).cast(COLUMN_TYPES[name])
    declared_columns = [name for name in name_map.values() if name in df.columns]
    return df.withColumns(casts).select(
        *declared_columns, *df.drop(*declared_columns).columns
    )


def _read_text(spark: SparkSession, feed: Feed, path: str) -> DataFrame:
    require_source(spark, feed.name, path)
    return spark.read.text(path, recursiveFileLookup=True)


def _read_headers(text_df: DataFrame) -> DataFrame:
    """Return each file's `path` and first non-empty line, checking only its first split."""
    first_split_df = text_df.filter(
        "_metadata.file_block_start = 0 AND value != ''"
    ).select(
        F.col("_metadata.file_path").alias("file"),
        F.monotonically_increasing_id().alias("row"),
        "value",
    )
    # `min_by` on a string alone sorts all lines. With `collect_set`, Spark keeps one line per file.
    headers_df = first_split_df.groupBy("file").agg(
        F.collect_set("file")[0].alias("path"), F.min_by("value", "row").alias("header")
    )
    return headers_df.drop("file")


def _declared_header(feed: Feed) -> list[str]:
    return [HEADER_NAMES.get(name, name) for name in feed.columns]


def _header_pattern(feed: Feed) -> str:
    """Build a case-insensitive regex: the index, then declared names in order, quoted or not."""
    names = zip(_declared_header(feed), feed.columns)
    return (
        r"(?i)\A[^,]*"
        + "".join(f',"?(?:{header}|{column})"?' for header, column in names)
        + r"\z"
    )


def _header_error(feed: Feed) -> str:
    return (
        f"source {feed.name} must have the header ,{','.join(_declared_header(feed))}: "
    )


def _select_lines(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    # Use the path relative to the delivery directory, so it stays stable if that directory moves.
    file = F.regexp_replace(
        "_metadata.file_path", r"\A.*/delivered_at=[^/]+/", ""
    ).alias("file")
    line = F.col("value").alias("raw_line")
    delivered_at = _delivery_time().alias("delivered_at")
    return text_df.filter("value != ''").select(
        line, delivered_at, file, *extra_columns
    )


def _delivery_time() -> Column:
    raw_timestamp = F.regexp_extract(
        "_metadata.file_path", r".*/delivered_at=([^/]+)/", 1
    )
    iso_timestamp = F.regexp_replace(raw_timestamp, r"T(\d\d)-(\d\d)-", "T$1:$2:")
    modified_at = utc_wall_time(F.col("_metadata.file_modification_time"))
    return F.coalesce(iso_timestamp.try_cast("timestamp_ntz"), modified_at)
