"""Compare Spark results with each other or with DuckDB results as multisets of typed rows."""

import io
import math
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in `data_dir`."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        file_glob = (
            f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
        )
        connection.read_parquet(file_glob).create_view(table_path.stem)
    return connection


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match a DuckDB query over the tables in `data_dir`."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql).to_arrow_table()
    expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    assert actual.schema.simpleString() == expected_schema.simpleString()
    _assert_same_multiset(actual.toArrow().to_pylist(), expected.to_pylist())


def assert_same_rows(actual: DataFrame, expected: DataFrame | list[tuple]) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    expected_rows = expected if isinstance(expected, list) else expected.collect()
    _assert_same_multiset(actual.collect(), expected_rows)


def physical_plan(df: DataFrame) -> str:
    """Return the output of `df.explain()` as a string."""
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain()
    return buffer.getvalue()


def _assert_same_multiset(actual: list, expected: list) -> None:
    left, right = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(left, right):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return 2, tuple(map(_sort_key, value))
    if value is None or value != value:
        return int(value is None), 0
    return 2, round(value, 9) if isinstance(value, float) else value


def _is_close(found, wanted) -> bool:
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        both_nan = math.isnan(found) and math.isnan(wanted)
        return both_nan or math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return found == wanted
