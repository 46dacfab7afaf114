"""Jobs that turn raw sources into cleaned tables and report on the rejected rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from kerbsight.concurrency import map_concurrently
from kerbsight.frames import Sources, create_literal_df
from kerbsight.functions.rules import is_complete
from kerbsight.operators.audit import find_rejected_rows
from kerbsight.operators.cleaning import (
    Skew,
    copartition_sources,
    complete_rows,
    plausible_rows,
    with_roads,
    join_weather,
)
from kerbsight.operators.csv_lines import parse_lines
from kerbsight.schemas import FEEDS, OBSERVATIONS, WEATHER, Feed
from kerbsight.sources import scratch
from kerbsight.sources.exports import read_lines, require_source
from kerbsight.sources.sinks import replace_table
from kerbsight.sources.tables import SourcePaths, read_sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingTableResult:
    """The written training table, its row count, and the clean row count of each source."""

    table: DataFrame
    row_count: int
    clean_rows: dict[str, int]


def load_exports(
    spark: SparkSession, paths: SourcePaths, output_path: str
) -> DataFrame:
    """Write each feed's CSV files as a typed and cleaned table in `output_path/<feed name>`.

    Returns one summary row per feed that accounts for every data line. The counts are collected
    during the write, so each line is parsed once. Nothing is written if a source or header is
    invalid.
    """
    for feed in FEEDS:
        require_source(spark, feed.name, paths.of(feed))
    exports = map_concurrently(
        spark, lambda feed: read_lines(spark, feed, paths.of(feed)), FEEDS
    )

    def load_feed(feed: Feed) -> tuple:
        lines_df, header_count = exports[FEEDS.index(feed)]
        parsed_df = parse_lines(lines_df.select("raw_line"), feed)
        grouped_df = parsed_df.groupBy("well_formed", *feed.columns).count()
        occurrences = F.col("count")
        well_formed = F.col("well_formed")
        complete = is_complete(grouped_df)
        metrics = {
            "data_lines": occurrences,
            "malformed_lines": F.when(~well_formed, occurrences),
            "incomplete_rows": F.when(well_formed & ~complete, occurrences),
            "duplicate_rows": F.when(complete, occurrences - 1),
            "clean_rows": F.when(complete, 1),
        }
        observation = Observation()
        totals = [F.sum(expr).alias(name) for name, expr in metrics.items()]
        clean_df = (
            grouped_df.observe(observation, *totals)
            .filter(complete)
            .select(*feed.columns)
        )
        replace_table(clean_df, f"{output_path}/{feed.name}")
        counts = {name: observation.get[name] or 0 for name in metrics}
        counts["data_lines"] -= header_count
        counts["malformed_lines"] -= header_count
        log.info("Loaded %s: %s", feed.name, counts)
        return (feed.name, *counts.values())

    return create_literal_df(
        spark,
        map_concurrently(spark, load_feed, FEEDS),
        "feed string, data_lines bigint, malformed_lines bigint, incomplete_rows bigint, "
        "duplicate_rows bigint, clean_rows bigint",
    )


def build_training_table(
    spark: SparkSession, paths: SourcePaths, output_path: str
) -> TrainingTableResult:
    """Clean and join the three sources, and overwrite the output with the result.

    The two large sources are counted with observed metrics on the join inputs to avoid an extra
    pass. A join may skip rows that cannot match, so an observed count is used only if it covers
    every scanned row.
    """
    scan_metrics, join_metrics = (
        {OBSERVATIONS: Observation(), WEATHER: Observation()} for _ in range(2)
    )

    def filter_complete_and_count(raw: DataFrame, feed: Feed) -> DataFrame:
        df = complete_rows(raw)
        return (
            df.observe(scan_metrics[feed], F.count("*").alias("rows"))
            if feed in scan_metrics
            else df
        )

    def deduplicate_and_count(df: DataFrame, feed: Feed) -> DataFrame:
        grouped_df = df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
        totals = (F.sum("_copies").alias("rows"), F.count("*").alias("distinct"))
        return (
            grouped_df.observe(join_metrics[feed], *totals)
            if feed in join_metrics
            else grouped_df
        ).drop("_copies")

    def count_clean_rows(raw: DataFrame, feed: Feed) -> int:
        # Spark eliminates a join that turns out to be empty, along with its observed metrics.
        if (
            row_count
            and feed in join_metrics
            and join_metrics[feed].get["rows"] == scan_metrics[feed].get["rows"]
        ):
            return join_metrics[feed].get["distinct"]
        return complete_rows(raw).distinct().count()

    with scratch.scope(spark):
        raw = read_sources(spark, paths)
        skew = Skew.of(raw)
        clean_sources = copartition_sources(
            raw.transform(filter_complete_and_count), skew
        ).transform(deduplicate_and_count)
        observations_df, roads_df, weather_df = clean_sources.transform(plausible_rows)
        joined_df = with_roads(
            join_weather(observations_df, weather_df, skew), roads_df, skew, raw.roads
        )
        training_df = replace_table(joined_df, output_path)
        row_count = training_df.count()
        counts = {feed.name: count_clean_rows(df, feed) for feed, df in raw.by_feed()}
    log.info("Merged the clean rows %s into %d training rows", counts, row_count)
    return TrainingTableResult(training_df, row_count, counts)


def quarantine_rejected(
    spark: SparkSession, paths: SourcePaths, output_path: str
) -> Sources:
    """Write the rows rejected by cleaning, with their reasons, to `output_path/<feed name>`."""
    raw_by_feed = dict(read_sources(spark, paths).by_feed())

    def quarantine_feed(feed: Feed) -> DataFrame:
        return replace_table(
            find_rejected_rows(raw_by_feed[feed], feed), f"{output_path}/{feed.name}"
        )

    with scratch.scope(spark):
        return Sources(*map_concurrently(spark, quarantine_feed, FEEDS))
