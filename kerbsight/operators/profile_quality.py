"""Evaluation of the profile ratio as a standalone predictor.

All metrics are computed from per-cell counts (`profiles.aggregate_cells_by_split`), so the training
table is aggregated once and never joined to the profile.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.frames import create_literal_df, union_all
from kerbsight.operators.metrics import compute_score_metrics
from kerbsight.operators.profiles import NEUTRAL_RATIO
from kerbsight.schemas import CELL_KEY, LABEL, OBSERVED_AT, SEGMENT


def held_out_label_counts(cells: DataFrame, *keep_cols: str) -> DataFrame:
    """Return each cell's held-out label counts, using its training ratio as the score."""
    row_count = F.col("held_out_rows")
    full_count = F.col("held_out_full")
    return cells.filter(row_count > 0).select(
        *keep_cols,
        _history_ratio().alias("score"),
        full_count.alias("full"),
        (row_count - full_count).alias("free"),
        F.when(F.col("history_rows") == 0, row_count)
        .otherwise(0)
        .alias("fallback_rows"),
    )


def metrics_by_split(cells: DataFrame) -> DataFrame:
    """Evaluate the ratio on the `train` split it was computed from and on the `test` split."""
    split_structs = [
        F.struct(
            F.lit(name).alias("split_name"),
            _history_ratio().alias("score"),
            F.col(f"{prefix}_full").alias("full"),
            (F.col(f"{prefix}_rows") - F.col(f"{prefix}_full")).alias("free"),
        )
        for name, prefix in (("train", "history"), ("test", "held_out"))
    ]
    # A zero-count placeholder row keeps each split in the result when the input is empty.
    placeholders = create_literal_df(
        cells.sparkSession,
        [(name, NEUTRAL_RATIO, 0, 0) for name in ("train", "test")],
        "split_name string, score double, full bigint, free bigint",
    )
    label_counts = union_all(
        [cells.select(F.inline(F.array(*split_structs))), placeholders]
    )
    return compute_score_metrics(label_counts, ["split_name"])


def metrics_by_segment(cells: DataFrame) -> DataFrame:
    """Compute held-out metrics per segment. A segment has at most one distinct score per cell."""
    metrics = compute_score_metrics(
        held_out_label_counts(cells, SEGMENT), [SEGMENT], few_scores=True
    )
    return metrics.withColumnRenamed("row_count", "test_rows")


def metrics_by_month(df: DataFrame) -> DataFrame:
    """Backtest each calendar month of labelled rows against the profile of all earlier months.

    Each month's profile is a running sum per cell, so one pass evaluates all months.
    """
    month_start = F.trunc(F.col(OBSERVED_AT).cast("date"), "month").alias("month_start")
    monthly_counts = df.groupBy(*CELL_KEY, month_start).agg(
        F.count("*").alias("held_out_rows"), F.sum(LABEL).alias("held_out_full")
    )
    cells = monthly_counts.withColumns(
        {
            "history_rows": _sum_of_earlier_months("held_out_rows", *CELL_KEY),
            "history_full": _sum_of_earlier_months("held_out_full", *CELL_KEY),
        }
    )
    monthly_metrics = compute_score_metrics(
        held_out_label_counts(cells, "month_start"), ["month_start"]
    )
    return monthly_metrics.select(
        "month_start",
        _sum_of_earlier_months("row_count").alias("history_rows"),
        F.col("row_count").alias("test_rows"),
        "fallback_rows",
        "auc",
        "brier",
    ).filter(F.col("history_rows") > 0)


def _history_ratio() -> Column:
    return F.coalesce(
        F.try_divide("history_full", "history_rows"), F.lit(NEUTRAL_RATIO)
    )


def _sum_of_earlier_months(col_name: str, *partition_cols: str) -> Column:
    return F.sum(col_name).over(
        Window.partitionBy(*partition_cols).orderBy("month_start")
    ) - F.col(col_name)
