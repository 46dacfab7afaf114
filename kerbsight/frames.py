"""Container for the three source DataFrames, and helpers for building DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbsight.schemas import FEEDS, ROW_NO, Feed, schema_of

COPIES_PER_CHUNK = 10_000


class Sources(NamedTuple):
    """The observation, road and weather DataFrames, at any stage of cleaning."""

    observations: DataFrame
    roads: DataFrame
    weather: DataFrame

    @classmethod
    def empty(cls, spark: SparkSession) -> "Sources":
        """Create three empty DataFrames with the raw source schemas."""
        return cls(
            *(
                create_empty_df(spark, schema_of(ROW_NO, *feed.columns))
                for feed in FEEDS
            )
        )

    def by_feed(self) -> Iterator[tuple[Feed, DataFrame]]:
        """Iterate over (feed, DataFrame) pairs."""
        return zip(FEEDS, self)

    def transform(self, func: Callable[[DataFrame, Feed], DataFrame]) -> "Sources":
        """Apply a transformation to all three DataFrames."""
        return Sources(*(func(df, feed) for feed, df in self.by_feed()))

    def append(self, other: "Sources") -> "Sources":
        """Union each DataFrame with its counterpart in `other`."""
        return Sources(*map(union_all, zip(self, other)))


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame from literals, avoiding the Python worker `createDataFrame` starts."""
    row_type = StructType.fromDDL(schema)
    row_structs = [F.struct(*map(F.lit, row)).cast(row_type) for row in rows]
    return spark.range(1, numPartitions=1).select(F.inline(F.array(*row_structs)))


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    null_row = [None] * len(StructType.fromDDL(schema))
    return create_literal_df(spark, [null_row], schema).limit(0)


def with_columns_evaluated_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Predicate pushdown through `withColumns` inlines a column's expression at every reference.
    Using a generator blocks the pushdown.
    """
    columns_struct = F.struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_columns = [name for name in df.columns if name not in columns]
    return df.select(*passthrough_columns, F.inline(F.array(columns_struct)))


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition up to the default parallelism so that an expensive step can use all cores.

    A DataFrame with enough partitions is returned unchanged. Pass one read directly from files,
    since getting the partition count of a join or aggregation would execute it.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if df.rdd.getNumPartitions() >= min_partitions
        else df.repartition(min_partitions)
    )


def build_replication_chunks(
    df: DataFrame, num_copies: Column, chunk_size: int | None = None
) -> DataFrame:
    """Split each row's `num_copies` into one row per chunk, for `explode_replication_chunks`.

    Repartition the chunks before exploding them to avoid skew from heavily replicated rows.
    """
    chunk_size = chunk_size or COPIES_PER_CHUNK
    start_offsets = F.sequence(F.lit(0), num_copies - 1, F.lit(chunk_size))
    chunks_df = df.filter(num_copies > 0).withColumn(
        "first_copy", F.explode(start_offsets)
    )
    return chunks_df.withColumn(
        "end_copy", F.least(num_copies, F.col("first_copy") + chunk_size)
    )


def explode_replication_chunks(chunks_df: DataFrame) -> DataFrame:
    """Explode `build_replication_chunks` output into one row per replica, indexed by `copy`."""
    copy_indices = F.sequence("first_copy", F.col("end_copy") - 1)
    return chunks_df.withColumn("copy", F.explode(copy_indices)).drop(
        "first_copy", "end_copy"
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
