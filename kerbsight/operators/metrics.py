"""Exact ROC and Brier metrics for scores between 0 and 1.

Metrics are computed from label counts: DataFrames with a `score` and the number of `full` and
`free` rows with that score. Equal scores are aggregated map-side before any shuffle, however many
rows share one. To avoid sorting all scores in a single task, scores are ranked within narrow
buckets, and then the buckets are ranked.
"""

from collections.abc import Sequence

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.frames import create_literal_df
from kerbsight.schemas import LABEL
from kerbsight.sources.scratch import materialize

SCORE_BUCKETS = 2**16


def to_label_counts(df: DataFrame, score_col: str, *keep_cols: str) -> DataFrame:
    """Convert each labelled row to `full` and `free` counts, without aggregating."""
    label = F.col(LABEL).cast("bigint")
    return df.select(
        *keep_cols,
        F.col(score_col).alias("score"),
        label.alias("full"),
        (1 - label).alias("free"),
    )


def sum_by_score(label_counts: DataFrame, *group_cols: str) -> DataFrame:
    """Group by `group_cols` and score, summing all other columns."""
    sums = [
        F.sum(name).alias(name)
        for name in label_counts.drop(*group_cols, "score").columns
    ]
    return label_counts.groupBy(*group_cols, "score").agg(*sums)


def compute_score_metrics(
    label_counts: DataFrame, group_cols: Sequence[str] = (), few_scores: bool = False
) -> DataFrame:
    """Compute `row_count`, `full_rows`, exact `auc` and `brier` per group, summing other columns.

    The AUC is the fraction of (full, free) pairs in which the full row scores higher, with ties
    counting as 0.5. It is null unless both labels occur. Pairs are counted without a cross join by
    merging blocks of adjacent scores hierarchically, 65,536 at a time. Set `few_scores` to merge in
    one step when no group can have more distinct scores than that.
    """
    score = F.col("score")
    full = F.col("full")
    free = F.col("free")
    extra_cols = label_counts.drop(*group_cols, "score", "full", "free").columns
    blocks = sum_by_score(label_counts, *group_cols).select(
        *group_cols,
        *extra_cols,
        full,
        free,
        score.alias("position"),
        (0.5 * full * free).alias("wins"),
        (full * (1 - score) ** 2 + free * score**2).alias("squared_error"),
    )
    if not few_scores:
        for bucket in (
            F.floor(F.col("position") * SCORE_BUCKETS**2),
            F.floor(F.col("position") / SCORE_BUCKETS),
        ):
            merged = _merge_blocks(
                blocks.withColumn("band", bucket), [*group_cols, "band"]
            )
            blocks = merged.withColumnRenamed("band", "position")
    return _merge_blocks(blocks, group_cols).select(
        *group_cols,
        F.coalesce(full + free, F.lit(0)).alias("row_count"),
        F.coalesce(full, F.lit(0)).alias("full_rows"),
        *extra_cols,
        F.try_divide("wins", full.cast("double") * free).alias("auc"),
        F.try_divide("squared_error", full + free).alias("brier"),
    )


def exact_auc(df: DataFrame, score_col: str) -> float | None:
    """Compute the exact area under the ROC curve for `score_col` over labelled rows."""
    return (
        compute_score_metrics(to_label_counts(df, score_col)).select("auc").first().auc
    )


def binned_auc(label_counts: DataFrame, num_bins: int = 1000) -> DataFrame:
    """Return one row with MLlib's AUC, from a curve downsampled to about `num_bins` points."""
    scores = materialize(
        sum_by_score(label_counts.select("score", "full", "free")), "scores"
    )
    full, free = (
        total or 0 for total in scores.agg(F.sum("full"), F.sum("free")).first()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", weightCol="weight", numBins=num_bins
    )
    auc = (
        min(evaluator.evaluate(_weighted_labels(scores)), 1.0)
        if full and free
        else None
    )
    schema = "test_rows bigint, full_rows bigint, auc double"
    return create_literal_df(
        label_counts.sparkSession, [(full + free, full, auc)], schema
    )


def roc_points(label_counts: DataFrame) -> DataFrame:
    """Compute an ROC point for each distinct score threshold, numbered from highest to lowest."""
    count_cols = ("points", "full", "free")
    scores = sum_by_score(label_counts.select("score", "full", "free")).withColumns(
        {"points": F.lit(1), "band": F.floor(F.col("score") * SCORE_BUCKETS)}
    )

    # There are at most 65,537 buckets, so a single-partition window and a broadcast are safe.
    desc_window = Window.orderBy(F.desc("band"))
    total_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bucket_counts = scores.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in count_cols)
    )
    offsets = bucket_counts.select(
        "band",
        *(
            (F.sum(name).over(desc_window) - F.col(name)).alias(f"{name}_above")
            for name in count_cols
        ),
        *(F.sum(name).over(total_window).alias(f"{name}_total") for name in count_cols),
    )

    def cumulative_sum(name: str) -> Column:
        bucket_window = Window.partitionBy("band").orderBy(F.desc("score"))
        return F.col(f"{name}_above") + F.sum(name).over(bucket_window)

    true_positives = cumulative_sum("full")
    false_positives = cumulative_sum("free")
    return scores.join(F.broadcast(offsets), "band").select(
        cumulative_sum("points").alias("point_no"),
        F.col("score").alias("threshold"),
        true_positives.alias("true_positives"),
        false_positives.alias("false_positives"),
        F.try_divide(true_positives, "full_total").alias("true_positive_rate"),
        F.try_divide(false_positives, "free_total").alias("false_positive_rate"),
        (true_positives / (true_positives + false_positives)).alias("precision_rate"),
    )


def _weighted_labels(label_counts: DataFrame) -> DataFrame:
    """Unpivot label counts into the `score`, `label` and `weight` rows that MLlib expects."""
    unpivoted_df = label_counts.unpivot(
        "score", ["full", "free"], "side", "weight"
    ).filter(F.col("weight") > 0)
    return unpivoted_df.select(
        "score", (F.col("side") == "full").cast("double").alias("label"), "weight"
    )


def _merge_blocks(blocks: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge blocks by `keys`, adding concordant (full, free) pairs across blocks to `wins`."""
    asc_window = Window.partitionBy(*keys).orderBy("position")
    free_below = F.sum("free").over(asc_window) - F.col("free")
    ranked = blocks.withColumn(
        "wins", F.col("wins") + F.col("full").cast("double") * free_below
    )
    sums = [F.sum(name).alias(name) for name in blocks.drop(*keys, "position").columns]
    return ranked.groupBy(*keys).agg(*sums)
