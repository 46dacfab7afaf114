"""Jobs that train a forecaster for evaluation or deployment."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbsight.functions.splits import DEFAULT_SPLIT, Split
from kerbsight.operators.forecaster import Fold, Forecaster, utc_now
from kerbsight.operators.forest import DEFAULT_FOREST, ForestSettings
from kerbsight.operators.metrics import exact_auc
from kerbsight.schemas import FORECAST_COLUMNS, PROBABILITY
from kerbsight.sources import scratch
from kerbsight.sources.model_store import ModelStore, Version
from kerbsight.sources.sinks import replace_table
from kerbsight.sources.tables import SourcePaths, read_sources

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """The forecasts for the held-out rows, their ROC AUC, and the ranked feature importances."""

    forecasts: DataFrame
    auc: float | None
    importances: dict[str, float]


def train(fold: Fold, settings: ForestSettings = DEFAULT_FOREST) -> Forecaster:
    """Fit a forecaster on a fold's training data, and log the row count and feature importances."""
    profile_status = "has cells" if fold.history_rows else "is empty"
    log.info("Training on %d rows; the profile %s", fold.history_rows, profile_status)
    forecaster = fold.fit(settings)
    for rank, (feature, importance) in enumerate(
        forecaster.forest.ranked_importances().items(), start=1
    ):
        log.info("Importance %2d: %.4f %s", rank, importance, feature)
    return forecaster


def run_backtest(
    fold: Fold, output_path: str, settings: ForestSettings = DEFAULT_FOREST
) -> Backtest:
    """Train on a fold, and write a forecast for each held-out row using its observed context."""
    forecaster = train(fold, settings)
    forecasts_df = replace_table(
        forecaster.forecast(fold.held_out).select(*FORECAST_COLUMNS), output_path
    )
    auc = exact_auc(forecasts_df, PROBABILITY)
    log.info("Held-out ROC AUC: %s", auc)
    return Backtest(forecasts_df, auc, forecaster.forest.ranked_importances())


def refresh_model(
    spark: SparkSession,
    paths: SourcePaths,
    model_dir: str,
    settings: ForestSettings = DEFAULT_FOREST,
    split: Split = DEFAULT_SPLIT,
) -> Version:
    """Train from scratch on the current source data, and publish the model as a new version.

    Used for both initial training and scheduled hourly retraining. On failure, the error is
    recorded in the store's run log and re-raised, and the previous version stays active.
    """
    store = ModelStore(spark, model_dir)
    started_at = utc_now()
    try:
        with scratch.scope(spark):
            forecaster = train(
                Fold.by_hash(read_sources(spark, paths), split), settings
            )
            version = store.publish(forecaster, started_at=started_at)
    except Exception as error:
        log.error("Refresh failed, and published nothing: %s", error)
        store.record_failure(started_at, error)
        raise
    log.info(
        "Published version %d, trained at %s UTC", version.number, version.trained_at
    )
    return version
