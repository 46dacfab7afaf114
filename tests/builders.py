"""Builders for small synthetic test datasets."""

import random
from collections.abc import Iterable, Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from kerbsight import schemas
from kerbsight.frames import Sources
from kerbsight.operators.forest import ForestSettings
from kerbsight.schemas import (
    FEEDS,
    HEADER_NAMES,
    ROAD_MEASURES,
    ROW_NO,
    Feed,
    schema_of,
)

NAN = float("nan")
FRIDAY = datetime(2025, 7, 4, 8, 30)
SMALL_FOREST = ForestSettings(num_trees=10, max_depth=5)

ARCHIVE_SCHEMA = (
    "line_id bigint, file_id bigint, delivered_at timestamp_ntz, feed string, line_no int, "
    "raw_line string"
)
_OTHER_SCHEMAS = {
    "requests": schemas.REQUEST_SCHEMA,
    "request_bodies": schemas.MESSAGE_SCHEMA,
    "training_runs": schemas.RUN_SCHEMA,
    "source_lines": ARCHIVE_SCHEMA,
}
_ARROW_TYPES = {"bigint": "int64", "int": "int32", "timestamp_ntz": "timestamp[us]"}


class SourceRows(NamedTuple):
    """Rows for the three sources, without the row index column."""

    counts: Sequence[tuple] = ()
    roads: Sequence[tuple] = ()
    readings: Sequence[tuple] = ()


def count(segment=1, at=FRIDAY, capacity=5, occupied=2, available=3) -> tuple:
    return segment, at, capacity, occupied, available


def road(segment=1, **measures) -> tuple:
    return segment, *(measures.get(name, 1.0) for name in ROAD_MEASURES)


def weather_reading(segment=1, at=FRIDAY, temp=20.0, wind=10.0, rain=0.0) -> tuple:
    return segment, at, temp, wind, rain


def with_matching_features(counts: Sequence[tuple]) -> SourceRows:
    """Return `counts` with a road row per segment and a weather row per (segment, timestamp)."""
    join_keys = dict.fromkeys(row[:2] for row in counts)
    segments = dict.fromkeys(segment for segment, _ in join_keys)
    return SourceRows(
        counts,
        [road(segment) for segment in segments],
        [weather_reading(*key) for key in join_keys],
    )


def generate_town_rows(segments: int = 14, counts: int = 3000) -> SourceRows:
    """Generate six months of data where occupancy rises with segment ID, evening hours and rain.

    The data is skewed: segment 1 has over a third of the observations.
    """
    rng = random.Random(7)
    rows = SourceRows(
        [], [road(i, office=float(i % 4)) for i in range(1, segments + 1)], []
    )
    for _ in range(counts):
        segment = 1 if rng.random() < 1 / 3 else rng.randint(1, segments)
        offset = timedelta(
            rng.randrange(181), rng.randrange(3600), hours=rng.choice([8, 18])
        )
        ts = datetime(2025, 1, 1) + offset
        rain = rng.choice([0.0, 0.0, 5.0])
        full_probability = (
            0.6 * segment / segments + 0.25 * (ts.hour == 18) + 0.05 * rain - 0.1
        )
        available = 0 if rng.random() < full_probability else rng.randint(1, 5)
        rows.counts.append(count(segment, ts, 5, 5 - available, available))
        rows.readings.append(
            weather_reading(segment, ts, temp=float(rng.randint(0, 30)), rain=rain)
        )
    return rows


def numbered_requests(
    fields: Iterable[tuple], received_at: datetime = FRIDAY
) -> list[tuple]:
    """Build requests with sequential IDs from (segment, time, profile) strings."""
    return [(request_id, received_at, *row) for request_id, row in enumerate(fields)]


def town_requests() -> list[tuple]:
    """Build requests for all town segments and an unknown one in four slots, plus two invalid."""
    times = [
        "2025-07-04T08:30",
        "2025-07-04T18:05",
        "2025-03-07T08:00",
        "2025-07-06T03:00",
    ]
    valid_fields = [
        (str(segment), time, profile)
        for segment in range(1, 16)
        for time in times
        for profile in ("active", "standard", None)
    ]
    return numbered_requests(
        [*valid_fields, ("1", "soon", "active"), (None, times[0], "active")]
    )


def arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES.get(dtype, dtype)) for name, dtype in fields]
    )
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def raw_schema(feed: Feed) -> str:
    return schema_of(ROW_NO, *feed.columns)


def with_row_index(rows: Iterable[tuple]) -> list[tuple]:
    return [(index, *row) for index, row in enumerate(rows)]


def sources(spark: SparkSession, rows: SourceRows) -> Sources:
    rows_by_feed = zip(FEEDS, rows)
    return Sources(
        *(
            table(spark, raw_schema(feed), with_row_index(feed_rows))
            for feed, feed_rows in rows_by_feed
        )
    )


def write_parquet(path: Path, schema: str, rows: Iterable[Sequence]) -> str:
    """Write Parquet atomically via a hidden temporary file, so streams never see a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(arrow_table(schema, rows), temp_path)
    return str(temp_path.replace(path))


def write_data_folder(
    data_dir: Path, rows: SourceRows, **other_tables: Sequence[tuple]
) -> str:
    for feed, feed_rows in zip(FEEDS, rows):
        write_parquet(
            data_dir / f"{feed.name}.parquet",
            raw_schema(feed),
            with_row_index(feed_rows),
        )
    for name, feed_rows in other_tables.items():
        write_parquet(data_dir / f"{name}.parquet", _OTHER_SCHEMAS[name], feed_rows)
    return str(data_dir)


def write_export(path: Path, feed: Feed, rows: Iterable[tuple | str]) -> str:
    """Write a CSV export. Rows passed as strings are written verbatim."""
    header = ["", *(HEADER_NAMES.get(name, name) for name in feed.columns)]
    lines = [",".join(header)]
    for index, row in enumerate(rows):
        fields = ("null" if value is None else str(value) for value in (index, *row))
        lines.append(
            row if isinstance(row, str) else ",".join(fields).replace("nan", "NaN")
        )
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")
    return str(path)
