"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.sources.scratch import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: Column,
    value_cols: Sequence[str],
) -> DataFrame:
    """Add a group total `<name>_total` and inclusive running sum `<name>_so_far` per value column.

    Groups are range-partitioned by `order_col`, and each partition's running sum is offset by the
    totals of the preceding partitions. The keys in `group_cols` must not be null.
    """
    partitioned_df = df.repartitionByRange(*group_cols, order_col).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df, "ranges")
    keys = [*group_cols, "_range"]
    group_window = Window.partitionBy(*group_cols)
    partition_window = Window.partitionBy(*keys).orderBy(order_col)
    offset_window = group_window.orderBy("_range")
    subtotals_df = partitioned_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    offsets_df = subtotals_df.select(
        *keys,
        *(
            (F.sum(name).over(offset_window) - F.col(name)).alias(f"{name}_so_far")
            for name in value_cols
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in value_cols),
    )
    running_sums = {
        f"{name}_so_far": F.col(f"{name}_so_far") + F.sum(name).over(partition_window)
        for name in value_cols
    }
    return (
        partitioned_df.join(F.broadcast(offsets_df), keys)
        .withColumns(running_sums)
        .drop("_range")
    )
