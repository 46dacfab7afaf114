import numpy as np
import pyarrow as pa
import pytest

from kerbsight.operators import row_blocks
from tests.comparison import assert_same_rows


@pytest.mark.parametrize("sizes", [[], [0], [4], [3, 0, 1, 2], [13], [1, 11]])
def test_rebatching_yields_full_blocks_and_remainder(monkeypatch, sizes):
    monkeypatch.setattr(row_blocks, "BLOCK_ROWS", 4)
    end_offsets = np.cumsum(sizes)
    ids = list(range(sum(sizes)))
    batches = [
        pa.record_batch({"id": np.arange(end - size, end)})
        for size, end in zip(sizes, end_offsets)
    ]
    blocks = [
        block["id"].to_pylist() for block in row_blocks.rebatch_into_blocks(batches)
    ]
    assert blocks == [ids[start : start + 4] for start in range(0, len(ids), 4)]


def test_block_serialization_round_trips(spark):
    df = spark.range(70_000, numPartitions=1).selectExpr(
        "id", "binary(string(id)) AS text"
    )
    blocks = row_blocks.serialize_blocks(df).toArrow()
    assert len(blocks) == 2
    deserialized = pa.Table.from_batches(
        row_blocks.deserialize_blocks(blocks.to_batches())
    )
    assert deserialized.sort_by("id").to_pydict() == df.toArrow().to_pydict()


def test_dictionary_encoding_preserves_values_at_any_cardinality(spark):
    df = spark.range(70_000, numPartitions=1).selectExpr(
        "id / 3 AS all_differ", "id % 256 AS narrow", "id % 257 AS wide"
    )
    encoded_df = row_blocks.dictionary_encode_blocks(df, df.columns)
    decoded_rows = [
        row
        for batch in encoded_df.toArrow().to_batches()
        for block in row_blocks.coded_columns(batch)
        for row in zip(*(values[codes] for values, codes in block))
    ]
    assert sorted(decoded_rows) == [(n / 3, n % 256, n % 257) for n in range(70_000)]
    counts_df = row_blocks.value_counts(encoded_df).filter("column = 2").drop("column")
    assert_same_rows(counts_df, df.groupBy(df.wide.cast("double")).count())
