"""Parse raw CSV export lines from files, a stream or a table into typed columns.

An archive is a table containing the files of all feeds, one row per line: `line_id`, `file_id`,
`feed`, `line_no` and `raw_line`.
"""

from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import Sources, with_columns_evaluated_once
from kerbsight.functions.lookups import look_up
from kerbsight.functions.text import (
    NULL_TOKENS,
    unquote_csv_field,
    split_csv_line,
    extract_export_fields,
    parse_export_value,
)
from kerbsight.schemas import COLUMN_TYPES, FEEDS, ROW_NO, Feed

# Candidate types for schema inference, in priority order, mapped to their reported names.
_TYPE_NAMES = {
    "int": "int",
    "bigint": "bigint",
    "double": "double",
    "timestamp_ntz": "timestamp",
}


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Replace `raw_line` with the export index, `well_formed` and the feed's typed columns.

    A line is malformed if it has the wrong number of fields or a value does not match its declared
    type. Its values are then unreliable, so all are set to null. An invalid index never makes a
    line malformed.
    """
    row_index = parse_export_value(
        unquote_csv_field(F.substring_index("raw_line", ",", 1)), "bigint"
    )
    parsed_df = _parse_by_feed(
        lines_df.withColumn(ROW_NO, row_index), F.lit(feed.name), [feed]
    )
    return with_columns_evaluated_once(
        parsed_df, {name: F.col(name) for name in ("well_formed", *feed.columns)}
    )


def parse_well_formed_rows(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines with the feed's schema, dropping malformed ones."""
    return parse_lines(lines_df, feed).filter("well_formed").drop("well_formed")


def filter_data_lines(
    archive_df: DataFrame, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Filter an archive to the given feeds, excluding headers and empty lines."""
    is_selected_feed = F.col("feed").isin([feed.name for feed in feeds])
    return archive_df.filter(
        is_selected_feed & (F.col("line_no") != 1) & (F.col("raw_line") != "")
    )


def parse_archive(archive_df: DataFrame) -> DataFrame:
    """Parse all data lines of an archive in one scan. Columns not in a line's feed are null."""
    return _parse_by_feed(
        filter_data_lines(archive_df).select("line_id", "feed", "raw_line"),
        F.col("feed"),
        FEEDS,
    )


def parse_archived_sources(archive_df: DataFrame) -> Sources:
    """Parse the well-formed lines of an archive into the three raw source tables."""
    return Sources(
        *(
            parse_well_formed_rows(
                filter_data_lines(archive_df, [feed]).select("raw_line"), feed
            )
            for feed in FEEDS
        )
    )


def infer_column_types(archive_df: DataFrame) -> DataFrame:
    """Infer the narrowest type per file and column, and count the values that violate the schema.

    Lines with the wrong number of fields are skipped, since columns are matched by position.
    """
    column_names = look_up(
        F.col("feed"), {feed.name: list(feed.columns) for feed in FEEDS}
    )
    split_df = with_columns_evaluated_once(
        filter_data_lines(archive_df), {"fields": split_csv_line(F.col("raw_line"))}
    )
    fields_df = split_df.filter(F.size("fields") == F.size(column_names) + 1).select(
        "file_id",
        "feed",
        F.posexplode(F.slice("fields", 2, F.size(column_names))).alias(
            "place", "field"
        ),
    )
    unquoted_df = fields_df.withColumn("text", unquote_csv_field(F.col("field")))
    type_counts_df = unquoted_df.groupBy("file_id", "feed", "place").agg(
        F.get(column_names, "place").alias("column_name"),
        F.count("text").alias("value_count"),
        *(
            F.count(parse_export_value(F.col("text"), dtype)).alias(dtype)
            for dtype in _TYPE_NAMES
        ),
    )

    value_count = F.col("value_count")
    matching_types = [
        F.when(F.col(dtype) == value_count, name) for dtype, name in _TYPE_NAMES.items()
    ]
    inferred_type = F.coalesce(
        F.when(value_count > 0, F.coalesce(*matching_types)), F.lit("string")
    )
    valid_count_by_column = {name: F.col(dtype) for name, dtype in COLUMN_TYPES.items()}
    return type_counts_df.select(
        "file_id",
        "feed",
        "column_name",
        "value_count",
        inferred_type.alias("inferred_type"),
        (value_count - look_up(F.col("column_name"), valid_count_by_column)).alias(
            "misfit_count"
        ),
    )


def _parse_by_feed(
    lines_df: DataFrame, feed_name: Column, feeds: Sequence[Feed]
) -> DataFrame:
    """Parse each line with the schema of the feed in `feeds` that matches `feed_name`."""
    fields_by_feed, positions = {}, defaultdict(dict)
    for feed in feeds:
        fields_by_feed[feed.name] = extract_export_fields(
            F.col("raw_line"), map(COLUMN_TYPES.get, feed.columns)
        )
        for position, name in enumerate(feed.columns):
            positions[name][feed.name] = position
    raw_values = {
        name: F.get("texts", look_up(feed_name, positions[name])) for name in positions
    }
    parsed_df = lines_df.withColumn(
        "texts", look_up(feed_name, fields_by_feed)
    ).withColumns(
        {
            name: raw_value.try_cast(COLUMN_TYPES[name])
            for name, raw_value in raw_values.items()
        }
    )

    # A correctly formatted value can still fail to cast: integer overflow or an invalid date.
    cast_checks = [
        F.isnotnull(name) | F.isnull(raw_value) | raw_value.isin(*NULL_TOKENS)
        for name, raw_value in raw_values.items()
        if COLUMN_TYPES[name] != "double"
    ]
    validated_df = parsed_df.withColumn(
        "well_formed", reduce(and_, cast_checks, F.isnotnull("texts"))
    )
    value_columns = [
        F.when(F.col("well_formed"), F.col(name)).alias(name) for name in raw_values
    ]
    return validated_df.select(
        *lines_df.drop("raw_line").columns, "well_formed", *value_columns
    )
