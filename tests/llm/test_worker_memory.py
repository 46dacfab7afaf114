import os
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import GroupedData

from kerbsight.llm.packing import pack
from kerbsight.llm.tasks import BATCH_BYTES, annotate, map_slices, sanitize_text


def resident_megabytes(pid: int) -> float:
    return (
        int(re.search(r"RssAnon:\s+(\d+)", Path(f"/proc/{pid}/status").read_text())[1])
        / 1024
    )


@pytest.mark.parametrize("step", [annotate, map_slices])
def test_worker_releases_freed_memory_after_task(spark, step):
    def allocate_and_free(texts):
        arrays = [pa.repeat(1, 8000) for _ in range(3000)]
        # Keep a few arrays alive so the allocator cannot simply trim the top of the heap.
        sys.modules[step.__module__].survivors = arrays[::100]
        status = Path("/proc/self/status").read_text()
        return [[os.getpid()], [int(re.search(r"RssAnon:\s+(\d+)", status)[1]) // 1024]]

    df = spark.range(1, numPartitions=1).select(sanitize_text("id").alias("text"))
    inputs = [sanitize_text()] if step is annotate else []
    (usage,) = step(df, allocate_and_free, "pid long, peak long", *inputs).collect()
    assert resident_megabytes(usage.pid) < usage.peak - 150


def test_packing_does_not_copy_token_ids(spark, monkeypatch):
    apply_in_arrow = GroupedData.applyInArrow
    captured_funcs = []

    def spy_apply_in_arrow(grouped, func, schema):
        captured_funcs.append(func)
        return apply_in_arrow(grouped, func, schema)

    monkeypatch.setattr(GroupedData, "applyInArrow", spy_apply_in_arrow)
    monkeypatch.setattr("kerbsight.llm.tasks._turn_to", lambda step: None)
    sizes = dict.fromkeys(["start", "length", "loss_tokens"], np.full(3000, 2048))
    pieces = pa.table(
        {"doc_id": -np.arange(3000), **sizes, "token_ids": [bytes(8192)] * 3000}
    )
    pack(spark.createDataFrame(pieces[:1]))
    batches = pa.chunked_array(
        batch.to_struct_array() for batch in pieces.to_batches(500)
    )
    pool = pa.table({"piece": batches, "pool": [0] * 3000})
    baseline_bytes = pa.total_allocated_bytes()
    packed = captured_funcs[0](pool)
    assert pa.total_allocated_bytes() - baseline_bytes < BATCH_BYTES
    assert max(batch.nbytes for batch in packed.to_batches()) <= BATCH_BYTES
    assert packed["sequence_id"].to_pylist() == list(reversed(range(3000)))
