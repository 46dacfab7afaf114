"""Skew-resistant joins, group aggregates and running totals."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbsight.frames import get_shuffle_partitions
from kerbsight.sources.scratch import materialize

# Maximum size of a broadcast id bitmap, in 64-bit words (about 40 MB as a hash table).
MAX_BROADCAST_WORDS = 1 << 20

# A single task can process this many narrow rows in less time than it takes to start a shuffle.
FEW_ROWS = 20_000


def with_group_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    spread_by: str,
    refine: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Add group aggregates to each row, like a window function, using a salted join to avoid skew.

    Rows are salted by `spread_by`, which should vary within a group. Each group is aggregated
    map-side and its result is replicated only to the salts it has rows in, so hot keys need not be
    detected first. `refine` may filter or extend the aggregates before the join. Rows with a null
    key, or whose group was filtered out, are dropped. `df` is read twice.
    """
    salt = F.pmod(
        F.hash(spread_by, F.lit("salt")), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted = df.withColumn("_salt", salt)
    groups = refine(
        salted.groupBy(*keys).agg(*aggregates, F.collect_set("_salt").alias("_salt"))
    )
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated, [*keys, "_salt"]).drop("_salt")


def with_running_total(
    df: DataFrame, keys: Sequence[str], value_col: str, band: Column, order_by: Column
) -> DataFrame:
    """Add `total`, the inclusive running sum of `value_col` per group in (`band`, `order_by`) order.

    A window partition holds only one band's rows, or one row per band. `df` is read twice.
    """
    banded = df.withColumn("_band", band)
    prior_bands = (
        Window.partitionBy(*keys)
        .orderBy("_band")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset = F.coalesce(F.sum(F.sum(value_col)).over(prior_bands), F.lit(0))
    band_offsets = banded.groupBy(*keys, "_band").agg(offset.alias("_before"))
    band_window = Window.partitionBy(*keys, "_band").orderBy(order_by)
    total = F.col("_before") + F.sum(value_col).over(
        band_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        banded.join(band_offsets, [*keys, "_band"])
        .withColumn("total", total)
        .drop("_band", "_before")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Return the documents whose `doc_id` is in `ids`, or all the others if `keep=False`.

    The ids are packed into an exact bitmap, which is broadcast when small enough to avoid shuffling
    the text. Any million ids fit, as do 64 million dense ones. Larger bitmaps use a sort-merge join.
    """
    word_index = F.shiftright(F.col("doc_id").cast("long"), 6)
    bit_mask = F.expr("shiftleft(1L, CAST(doc_id & 63 AS INT))")
    bitmap = ids.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))
    bitmap = materialize(bitmap, "id-bitmap")
    join_condition = (word_index == bitmap["word"]) & (
        bit_mask.bitwiseAND(bitmap["bits"]) != 0
    )
    strategy = "broadcast" if bitmap.count() <= MAX_BROADCAST_WORDS else "merge"
    return docs.join(
        bitmap.hint(strategy), join_condition, "left_semi" if keep else "left_anti"
    )


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a materialized DataFrame of at most `FEW_ROWS` rows to one partition.

    This avoids shuffles in the late rounds of an iterative job, which have few rows left but would
    otherwise need as many stages as the first. The computation is the same either way.
    """
    return df.coalesce(1) if df.count() <= FEW_ROWS else df


def sample_approx_rows(df: DataFrame, num_rows: int) -> DataFrame:
    """Randomly sample about `num_rows` rows, for decisions that affect only performance."""
    return df.sample(min(1.0, num_rows / max(df.count(), 1)), seed=0)
