"""Run request serving and periodic retraining concurrently in one Spark application."""

import logging
from dataclasses import dataclass
from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from kerbsight.jobs.training import refresh_model
from kerbsight.operators.forest import DEFAULT_FOREST, ForestSettings
from kerbsight.sources import scratch
from kerbsight.sources.tables import SourcePaths, fingerprint_sources
from kerbsight.streaming.answering import start_response_stream
from kerbsight.streaming.runner import Trigger

log = logging.getLogger(__name__)

RETRAIN_INTERVAL = "1 hour"


@dataclass
class Retrainer:
    """Publishes a new model version when the source files have changed since the last training run.

    Training is deterministic, so unchanged sources would produce the same model.
    """

    spark: SparkSession
    paths: SourcePaths
    model_dir: str
    settings: ForestSettings = DEFAULT_FOREST
    trained_on: tuple | None = None

    def refresh(self) -> None:
        """Retrain if the source fingerprint has changed, propagating any errors."""
        fingerprint = fingerprint_sources(self.spark, self.paths)
        if fingerprint != self.trained_on:
            refresh_model(self.spark, self.paths, self.model_dir, self.settings)
            self.trained_on = fingerprint


@dataclass(frozen=True)
class Service:
    """Handle to the running serving and retraining queries."""

    answering: StreamingQuery
    retraining: StreamingQuery
    stopping: Event

    def stop(self) -> None:
        """Stop both queries. Uncommitted work is reprocessed on restart."""
        self.stopping.set()
        self.retraining.stop()
        self.answering.stop()

    def await_termination(self) -> None:
        """Block until the serving query terminates, and raise its exception if it failed."""
        try:
            self.answering.awaitTermination()
        finally:
            self.stop()


def start_service(
    paths: SourcePaths,
    model_dir: str,
    requests: DataFrame,
    output_dir: str,
    *,
    settings: ForestSettings = DEFAULT_FOREST,
    retrain_every: str = RETRAIN_INTERVAL,
    trigger: Trigger = None,
) -> Service:
    """Train an initial model, then serve a stream of requests and retrain periodically.

    If initial training fails, the error propagates and serving never starts. The two queries share
    only the model directory. Set `spark.scheduler.mode=FAIR` to keep training from using all cores.
    """
    spark = requests.sparkSession
    retrainer = Retrainer(spark, paths, model_dir, settings)
    retrainer.refresh()
    serving_query = start_response_stream(
        model_dir, requests, output_dir, trigger=trigger
    )
    stop_event = Event()

    def retrain_on_tick(*_: object) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", "retraining")
        try:
            retrainer.refresh()
        except Exception:
            if not stop_event.is_set():
                log.exception(
                    "Retraining failed; the previous version answers until the next try"
                )

    ticks_df = spark.readStream.format("rate-micro-batch").load(
        rowsPerBatch=1, numPartitions=1
    )
    retraining_query = (
        ticks_df.writeStream.foreachBatch(retrain_on_tick)
        .trigger(processingTime=retrain_every)
        .start(checkpointLocation=scratch.new_folder(spark, "retraining-ticks"))
    )
    return Service(serving_query, retraining_query, stop_event)
