"""Start `foreachBatch` streaming queries that write to a ledger."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from kerbsight.sources.ledger import Ledger

# Keyword arguments for `DataStreamWriter.trigger`. If omitted, micro-batches run back to back.
type Trigger = Mapping[str, str | bool] | None

AVAILABLE_NOW = {"availableNow": True}


def start_stream(
    stream_df: DataFrame,
    ledger: Ledger,
    process_batch: Callable[[DataFrame, int], object],
    trigger: Trigger,
) -> StreamingQuery:
    """Call `process_batch` with each micro-batch and its ID, compacting the ledger as needed.

    `process_batch` must be idempotent because Spark replays the last batch after a failure. The
    checkpoint is stored in the ledger directory so that both are moved or reset together.
    """

    def process_and_compact(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(batch_df, batch_id)
        ledger.merge_recent()

    writer = stream_df.writeStream.foreachBatch(process_and_compact)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(checkpointLocation=f"{ledger.folder}/_checkpoint")
