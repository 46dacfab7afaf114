"""Queries for the train/test split, the occupancy profile and the model features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.functions.splits import DEFAULT_SPLIT, split_name
from kerbsight.operators import features, profiles
from kerbsight.operators.cleaning import training_table
from kerbsight.plans import inputs
from kerbsight.schemas import FEATURES, LABEL, OBSERVATION_KEY


def split_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table 80/20 by a hash of segment and time, stable across runs and clusters."""
    merged_df = training_table(inputs.sources(spark, data_dir))
    split_col = split_name(DEFAULT_SPLIT.is_training(F.col("bucket")))
    return merged_df.withColumn("bucket", DEFAULT_SPLIT.moment_bucket()).withColumn(
        "split_name", split_col
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the training table roughly 80/20 using an independent, seeded random value per row."""
    merged_df = training_table(inputs.sources(spark, data_dir))
    is_training = DEFAULT_SPLIT.is_training(DEFAULT_SPLIT.row_bucket(merged_df.columns))
    return merged_df.withColumn("split_name", split_name(is_training))


def occupancy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each segment is full by hour and weekday, from training rows only."""
    return inputs.profile(spark, data_dir)


def known_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the segments that can be forecast, with the amount of training history for each."""
    labelled_df = inputs.labelled_rows(spark, data_dir)
    return profiles.summarize_segment_history(
        labelled_df.filter(DEFAULT_SPLIT.is_training())
    )


def encode_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every training row with its label and the 18 features."""
    return inputs.fold(spark, data_dir).encoded_history.select(
        *OBSERVATION_KEY, LABEL, *FEATURES
    )


def encode_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every test row with its label and the 18 features, with no test label leakage."""
    encoded_df = inputs.fold(spark, data_dir).encoded_held_out
    return encoded_df.select(*OBSERVATION_KEY, LABEL, *FEATURES, "is_fallback")


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's range, mean, standard deviation and label correlation on training rows."""
    return features.compute_feature_statistics(encode_train(spark, data_dir))


def feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's quantiles, to detect outliers and validate the serving defaults."""
    return features.feature_quantiles(encode_train(spark, data_dir))


def profile_drift(
    spark: SparkSession, data_dir: str, since: date = inputs.RECENT_SINCE
) -> DataFrame:
    """Measure how far each segment's recent occupancy has drifted from its earlier profile."""
    return profiles.profile_drift(inputs.labelled_rows(spark, data_dir), since)
