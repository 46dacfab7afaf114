"""Streaming queries that incrementally update stored tables.

Rows can arrive a year late or be redelivered at any time. Spark's streaming joins and deduplication
would have to drop such rows or keep the full history in state. These queries are stateless: each
micro-batch is compared with the stored data for the dates it affects.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kerbsight.frames import Sources, create_empty_df, union_all
from kerbsight.jobs.incremental import (
    ProfileTable,
    TrafficTable,
    TrainingTable,
    WeatherTable,
)
from kerbsight.schemas import Feed
from kerbsight.streaming.runner import Trigger, start_stream


def maintain_weather_table(
    readings: DataFrame, table: WeatherTable, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain a cleaned, deduplicated weather table from a stream of raw readings."""
    return start_stream(
        readings, table.ledger, lambda batch_df, _: table.add(batch_df), trigger
    )


def maintain_training_table(
    sources: Sources, table: TrainingTable, trigger: Trigger = None
) -> StreamingQuery:
    """Incrementally update the training table from the three feeds, any of which may be streaming.

    Feeds may arrive in any order. A row is appended once all of its join inputs are available.
    Static feeds are ingested with the first micro-batch after each start.
    """
    streams = {feed: df for feed, df in sources.by_feed() if df.isStreaming}
    combined_df = union_all(
        df.select(F.struct("*").alias(feed.name)) for feed, df in streams.items()
    )
    is_first_batch = True

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal is_first_batch

        def get_feed_batch(source_df: DataFrame, feed: Feed) -> DataFrame:
            if feed in streams:
                return batch_df.filter(F.isnotnull(feed.name)).select(f"{feed.name}.*")
            return source_df if is_first_batch else source_df.limit(0)

        table.add(sources.transform(get_feed_batch))
        is_first_batch = False

    return start_stream(combined_df, table.ledger, process_batch, trigger)


def maintain_profile(
    sources: Sources, table: ProfileTable, trigger: Trigger = None
) -> StreamingQuery:
    """Update the occupancy profile from streaming observations and static road and weather tables.

    The static tables are ingested on the first start only, to avoid cleaning them in every
    micro-batch. Pass later changes to `table.add` while the stream is stopped.
    """
    empty_sources = Sources.empty(table.ledger.spark)
    if table.ledger.last_batch() is None:
        empty_df = create_empty_df(
            table.ledger.spark, sources.observations.schema.toNullable().toDDL()
        )
        table.add(sources._replace(observations=empty_df))

    def process_batch(batch_df: DataFrame, _: int) -> None:
        table.add(empty_sources._replace(observations=batch_df))

    return start_stream(sources.observations, table.ledger, process_batch, trigger)


def maintain_traffic_counts(
    messages: DataFrame, table: TrafficTable, trigger: Trigger = None
) -> StreamingQuery:
    """Maintain hourly request counts from a queue with at-least-once delivery."""
    return start_stream(
        messages, table.ledger, lambda batch_df, _: table.add(batch_df), trigger
    )
