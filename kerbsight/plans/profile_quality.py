"""Evaluation of the historical occupancy ratio as a baseline for the random forest."""

from pyspark.sql import DataFrame, SparkSession

from kerbsight.functions.splits import DEFAULT_SPLIT
from kerbsight.operators import calibration, metrics, profile_quality
from kerbsight.operators.profiles import aggregate_cells_by_split
from kerbsight.plans import inputs


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's exact ROC AUC on the training and test sets."""
    return profile_quality.metrics_by_split(_split_cell_counts(spark, data_dir)).drop(
        "brier"
    )


def roc_auc_binned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the baseline's test ROC AUC from a curve of about 1,000 points."""
    return metrics.binned_auc(_test_label_counts(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC point at every threshold, to choose when to classify a segment as full."""
    return metrics.roc_points(_test_label_counts(spark, data_dir))


def segment_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the baseline's test metrics per segment to find poorly predicted segments."""
    return profile_quality.metrics_by_segment(_split_cell_counts(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the profile's predicted probabilities with observed test set positive rates."""
    return calibration.compute_calibration_bins(_test_label_counts(spark, data_dir))


def calibration_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve that maps the overconfident ratio to a calibrated probability."""
    return calibration.fit_logistic_calibration(_test_label_counts(spark, data_dir))


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest monthly refreshes, evaluating each month with a profile of all earlier months."""
    return profile_quality.metrics_by_month(inputs.labelled_rows(spark, data_dir))


def _split_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_cells_by_split(
        inputs.labelled_rows(spark, data_dir), DEFAULT_SPLIT.is_training()
    )


def _test_label_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile_quality.held_out_label_counts(_split_cell_counts(spark, data_dir))
