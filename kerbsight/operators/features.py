"""Summary statistics for the model's features."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbsight.frames import union_all
from kerbsight.schemas import FEATURES, LABEL

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of a quantile is at most about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000


def compute_feature_statistics(encoded_df: DataFrame) -> DataFrame:
    """Compute each feature's range, mean, sample standard deviation and label correlation."""
    # A null placeholder row keeps each feature in the result when the input is empty.
    positions = encoded_df.sparkSession.range(len(FEATURES), numPartitions=1)
    values = union_all(
        [_values(encoded_df), positions.select(F.col("id").cast("int").alias("pos"))]
    )
    both_vary = (F.min("value") < F.max("value")) & (F.min(LABEL) < F.max(LABEL))
    # `corr` fails on a constant column in ANSI mode.
    correlation = F.try_divide(
        F.covar_samp("value", LABEL), F.stddev("value") * F.stddev(LABEL)
    )
    statistics = values.groupBy("pos").agg(
        (F.col("pos") + 1).alias("feature_position"),
        F.count("value").alias("row_count"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("mean_value"),
        F.stddev("value").alias("stddev_value"),
        F.when(both_vary, correlation).alias("label_correlation"),
    )
    return statistics.select(_feature_name(), "*").drop("pos")


def feature_quantiles(
    encoded_df: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate feature percentiles using one mergeable sketch per feature and task."""
    fractions = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("value", fractions, QUANTILE_ACCURACY)
    quantile_map = F.map_from_arrays(F.lit(list(percentiles)), quantiles)
    quantiles_df = (
        _values(encoded_df).groupBy("pos").agg(quantile_map.alias("quantiles"))
    )
    return quantiles_df.select(
        _feature_name(), F.explode("quantiles").alias("pct", "quantile_value")
    )


def feature_array(features: Sequence[str | Column] = FEATURES) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return F.array(*features).cast("array<double>")


def _values(encoded_df: DataFrame) -> DataFrame:
    return encoded_df.select(LABEL, F.posexplode(feature_array()).alias("pos", "value"))


def _feature_name() -> Column:
    return F.get(F.lit(list(FEATURES)), "pos").alias("feature")
