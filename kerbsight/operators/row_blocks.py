"""Scratch tables that store a block of input rows in each row.

Spark's per-row overhead for transferring data to Python can exceed the cost of processing it. Rows
that are read repeatedly are therefore serialized once and then transferred a block at a time.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbsight.sources.scratch import materialize
from kerbsight.workers import ship_package

# Large enough to amortize per-call overhead, and small enough to fit in the CPU caches.
BLOCK_ROWS = 65_536

# Readers buffer a whole row group, and by default writers only check its size every 100 rows.
SMALL_ROW_GROUPS = {
    "parquet.block.size": 4 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
}
_ENCODED_SCHEMA = (
    "values array<array<double>>, counts array<array<bigint>>, codes array<binary>"
)


def rebatch_into_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of `BLOCK_ROWS`. The last may be smaller, but is never empty."""
    buffered, remaining_capacity = [], BLOCK_ROWS
    for batch in batches:
        while len(batch) >= remaining_capacity:
            yield pa.concat_batches([*buffered, batch[:remaining_capacity]])
            buffered = []
            batch = batch[remaining_capacity:]
            remaining_capacity = BLOCK_ROWS
        if len(batch):
            buffered.append(batch)
            remaining_capacity -= len(batch)
    if buffered:
        yield pa.concat_batches(buffered)


def serialize_blocks(df: DataFrame) -> DataFrame:
    """Materialize `df` as a scratch table of Arrow IPC blocks, readable by `deserialize_blocks`."""
    ship_package(df.sparkSession)
    return materialize(
        df.mapInArrow(_serialize_batches, "block binary"), "packed", SMALL_ROW_GROUPS
    )


def deserialize_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deserialize the output of `serialize_blocks` into record batches of the original rows."""
    for batch in batches:
        for block in batch["block"]:
            yield from pa.ipc.open_stream(block.as_buffer())


def dictionary_encode_blocks(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Materialize numeric columns as a scratch table of dictionary-encoded blocks.

    Each block stores every column's distinct values and one code per row. Nulls become NaN.
    """
    ship_package(df.sparkSession)
    numeric_df = df.select(
        F.array(*(F.col(name).cast("double") for name in columns)).alias("row")
    )
    return materialize(
        numeric_df.mapInArrow(_encode, _ENCODED_SCHEMA), "coded", SMALL_ROW_GROUPS
    )


def value_counts(encoded_df: DataFrame) -> DataFrame:
    """Count rows per `column` index and `value` from the output of `dictionary_encode_blocks`."""
    exploded_df = encoded_df.select(
        F.posexplode(F.arrays_zip("values", "counts")).alias("column", "own")
    )
    value_count_pairs = F.inline(F.arrays_zip("own.values", "own.counts")).alias(
        "value", "count"
    )
    grouped = exploded_df.select("column", value_count_pairs).groupBy("column", "value")
    return grouped.agg(F.sum("count").alias("count"))


def coded_columns(
    batch: pa.RecordBatch,
) -> Iterator[list[tuple[np.ndarray, np.ndarray]]]:
    """Yield per-column (dictionary, indices) pairs for each block of `dictionary_encode_blocks`."""
    for block_values, block_codes in zip(batch["values"], batch["codes"]):
        yield [
            (
                values.values.to_numpy(),
                np.frombuffer(codes.as_buffer(), _code_dtype(len(values))),
            )
            for values, codes in zip(block_values, block_codes)
        ]


def _serialize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_into_blocks(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, block.schema) as writer:
            writer.write(block)
        yield pa.record_batch({"block": [sink.getvalue().to_pybytes()]})


def _encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in rebatch_into_blocks(batches):
        values, counts, codes = [], [], []
        for column in (
            block["row"].flatten().to_numpy(False).reshape(len(block), -1).T.copy()
        ):
            encoded = pa.array(column).dictionary_encode()
            indices = encoded.indices.to_numpy()
            values.append(encoded.dictionary.to_numpy())
            counts.append(np.bincount(indices))
            codes.append(indices.astype(_code_dtype(len(encoded.dictionary))).tobytes())
        yield pa.record_batch(
            {"values": [values], "counts": [counts], "codes": [codes]}
        )


def _code_dtype(cardinality: int) -> np.dtype:
    return np.min_scalar_type(cardinality - 1)
