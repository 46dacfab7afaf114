"""Queries that train, save and evaluate the forest. Each fits its own model from scratch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from kerbsight.jobs.training import run_backtest, train
from kerbsight.operators import experiments
from kerbsight.operators.forecaster import Fold, build_examples
from kerbsight.operators.forest import ForestSettings
from kerbsight.plans import inputs
from kerbsight.schemas import LABEL, OBSERVATION_KEY, PROBABILITY, RATIO
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.scratch import new_folder

MODEL_AGE_CUTOFFS = (date(2024, 12, 1), date(2025, 3, 1), date(2025, 6, 1))
TUNING_CANDIDATES = tuple(
    ForestSettings(num_trees, max_depth)
    for num_trees in (25, 100)
    for max_depth in (5, 10)
)


def train_forecaster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and publish the serving model, and return a one-row summary of the saved model."""
    return ModelStore(spark, inputs.published_model(spark, data_dir)).load().summary()


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each test row's forecast before and after saving and reloading the model."""
    fold = inputs.fold(spark, data_dir)
    trained_model = train(fold)
    model_dir = new_folder(spark, "model")
    ModelStore(spark, model_dir).publish(trained_model)
    loaded_model = ModelStore(spark, model_dir).load()
    before_df = trained_model.forecast(fold.held_out).withColumnRenamed(
        PROBABILITY, "probability_before"
    )
    after_df = loaded_model.forecast(before_df.drop(RATIO)).withColumnRenamed(
        PROBABILITY, "probability_after"
    )
    return after_df.select(
        *OBSERVATION_KEY, RATIO, "probability_before", "probability_after"
    )


def backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the history and forecast every row in the held-out 20%."""
    result = run_backtest(inputs.fold(spark, data_dir), new_folder(spark, "backtest"))
    return result.forecasts.drop(RATIO)


def backtest_by_time(
    spark: SparkSession, data_dir: str, cutoff: date = inputs.RECENT_SINCE
) -> DataFrame:
    """Run an out-of-time backtest that mirrors production: train before `cutoff`, forecast the rest."""
    fold = Fold.by_time(build_examples(inputs.sources(spark, data_dir)), cutoff)
    return run_backtest(fold, new_folder(spark, "backtest")).forecasts


def backtest_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forest to the ratio baseline on train and test rows, showing gain and overfitting."""
    fold = inputs.fold(spark, data_dir)
    return experiments.compare_forest_to_baseline(fold, train(fold))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the features by their importance in the trained forest."""
    return train(inputs.fold(spark, data_dir)).forest.importance_table(spark)


def permutation_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the drop in held-out AUC when each feature is permuted in turn."""
    fold = inputs.fold(spark, data_dir)
    return experiments.compute_permutation_importance(
        fold.encoded_held_out, train(fold).forest
    )


def feature_elimination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track AUC as the least important features are removed, to see which are worth collecting."""
    return experiments.eliminate_features(inputs.fold(spark, data_dir))


def serving_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare test forecasts using actual weather and road values with those using serving defaults."""
    fold = inputs.fold(spark, data_dir)
    scored_df = experiments.compare_real_to_default_context(
        fold.encoded_held_out, train(fold).forest
    )
    return scored_df.select(
        *OBSERVATION_KEY, LABEL, RATIO, "probability_real", "probability_default"
    )


def retraining_benefit(
    spark: SparkSession, data_dir: str, cutoffs: Sequence[date] = MODEL_AGE_CUTOFFS
) -> DataFrame:
    """Evaluate models of different ages on the same recent rows to measure the value of retraining."""
    return experiments.evaluate_by_model_age(
        build_examples(inputs.sources(spark, data_dir)), cutoffs
    )


def forest_tuning(
    spark: SparkSession,
    data_dir: str,
    candidates: Sequence[ForestSettings] = TUNING_CANDIDATES,
) -> DataFrame:
    """Compare forest sizes on a 20% validation split of the training rows. No test rows are used."""
    return experiments.compare_forests(
        Fold.for_tuning(inputs.sources(spark, data_dir)), candidates
    )
