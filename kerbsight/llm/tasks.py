"""Helpers for running NumPy and Arrow code in Spark tasks on size-bounded batch slices."""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache, lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbsight.sources.scratch import new_folder, scope
from kerbsight.workers import ship_package

SLICE_BYTES = 1 << 20
SLICE_ROWS = 1 << 11

# A batch uses both JVM off-heap memory and Python memory, so keep it close to the slice size.
BATCH_BYTES = 4 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

_step_caches = []


def sanitize_text(name: str = "text") -> Column:
    """Convert a column to valid UTF-8 text, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def annotate(
    rows: DataFrame,
    work: Callable[..., Sequence],
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add or replace the columns in `schema` using an Arrow UDF, without a shuffle.

    `work` takes a slice of each input as an Arrow array and returns one array per new column. The
    first input must be string or binary and sets slice boundaries. Other columns stay in the JVM.
    """
    step = _prepare_python_step(rows.sparkSession)
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    @F.arrow_udf(output_schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        _turn_to(step)
        for columns in iter_slices(
            map(pa.RecordBatch.from_struct_array, batches), slice_bytes
        ):
            yield _to_record_batch(work(*columns), arrow_schema).to_struct_array()
        _release_memory()

    args = F.struct(*(column.alias(f"_{i}") for i, column in enumerate(inputs)))
    # The generator blocks predicate pushdown, which would otherwise re-evaluate `compute`.
    return rows.select(
        *_other_columns(rows, output_schema.names), F.inline(F.array(compute(args)))
    )


def map_slices(
    rows: DataFrame,
    work: Callable[..., Sequence],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Like `annotate`, but `work` receives all columns and its output replaces the input rows."""
    step = _prepare_python_step(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _turn_to(step)
        for columns in iter_slices(batches, slice_bytes):
            yield _to_record_batch(work(*columns), arrow_schema)
        _release_memory()

    return rows.mapInArrow(compute, schema)


def map_groups(
    groups: GroupedData, work: Callable[[pa.Table], pa.Table], schema: StructType | str
) -> DataFrame:
    """Apply `work` to each group as an Arrow table. Each group must fit in memory."""
    step = _prepare_python_step(groups.session)

    def compute(rows: pa.Table) -> pa.Table:
        _turn_to(step)
        return work(rows)

    return groups.applyInArrow(compute, schema)


def iter_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int
) -> Iterator[list[pa.Array]]:
    """Yield batch slices as lists of columns, with at most `slice_bytes` in the first column.

    An oversized value is never split; its row is yielded as a single-row slice.
    """
    for batch in batches:
        start = total_bytes = 0
        for row, size in enumerate(
            pc.binary_length(batch.column(0)).fill_null(0).to_pylist()
        ):
            if row > start and (
                total_bytes + size > slice_bytes or row - start == SLICE_ROWS
            ):
                yield batch.slice(start, row - start).columns
                start, total_bytes = row, 0
            total_bytes += size
        if batch.num_rows:
            yield batch.slice(start).columns


def cached_for_step(function: Callable) -> Callable:
    """Cache results across a worker's tasks until it starts a different step from this module.

    Spark reuses workers, so they would otherwise retain the lookup tables of all earlier operators.
    """
    _step_caches.append(cache(function))
    return _step_caches[-1]


def materialize_steps(
    spark: SparkSession, purpose: str, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Write the result of `steps` to a scratch table and delete its intermediate scratch tables."""
    path = f"{new_folder(spark, purpose)}/rows"
    with scope(spark):
        result_df = steps()
        result_df.write.parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)


def _prepare_python_step(spark: SparkSession) -> str:
    """Set up the session and return a unique step id. Preserves any configured batch size."""
    ship_package(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    return uuid.uuid4().hex


@lru_cache(maxsize=1)
def _turn_to(step: str) -> None:
    """Reset worker caches and memory. `lru_cache` makes this a no-op unless the step changed."""
    for cached_func in _step_caches:
        cached_func.cache_clear()
    _release_memory()
    # Arrow's default allocator retains freed pages, which NumPy then cannot reuse.
    pa.set_memory_pool(pa.system_memory_pool())


def _release_memory() -> None:
    """Return unused memory to the OS, since idle workers still count towards executor memory."""
    pa.default_memory_pool().release_unused()


def _other_columns(rows: DataFrame, names: Sequence[str]) -> list[Column]:
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in rows.drop(*names).columns
    ]


def _to_record_batch(columns: Sequence, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        values if isinstance(values, pa.Array) else pa.array(values)
        for values in columns
    ]
    return pa.record_batch(arrays, names=arrow_schema.names).cast(arrow_schema)
