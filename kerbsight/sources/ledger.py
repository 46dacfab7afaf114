"""Incremental tables that are committed together in atomic, numbered batches.

    <folder>/batch-000007/<table>/month=202507/part-*.parquet

A batch contains only inserted or updated rows, and files are immutable. An interrupted job
therefore leaves the tables unchanged and is safe to rerun. A `snapshot-000015` directory covers all
batches through 15, and `merged-000016-000031` covers batches 16 through 31.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbsight.errors import OutputError, SourceError
from kerbsight.frames import create_empty_df
from kerbsight.functions.clock import year_month
from kerbsight.sources import scratch, storage

MERGE_FACTOR = 16


@dataclass(frozen=True)
class Table:
    """Definition of a ledger table with one row per `key`.

    If `upserted` is set, a row replaces any row with the same key from an earlier batch. Otherwise
    an optional `time` column partitions the table by month. `file_format` is `parquet` or `json`.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time: str | None = None
    upserted: bool = False
    file_format: str = "parquet"


class Ledger:
    """A directory of tables written in batches. Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, folder: str, tables: Sequence[Table]):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.tables = tables
        if parts := self._parts():
            table_names = storage.list_names(spark, f"{self.folder}/{parts[-1]}")
            if table_names != sorted(table.name for table in tables):
                raise OutputError(
                    f"{folder} belongs to another job; it holds {', '.join(table_names)}"
                )

    def last_batch(self) -> int | None:
        """Return the latest batch number, or None if no batch has been committed."""
        parts = self._parts()
        return _parse_batch_range(parts[-1])[1] if parts else None

    def has_batch(self, batch_no: int) -> bool:
        """Return whether the given batch has been committed."""
        last_batch_no = self.last_batch()
        return last_batch_no is not None and batch_no <= last_batch_no

    def read(self, table: Table, as_of: int | None = None) -> DataFrame:
        """Read a table's current state, or its state after batch `as_of`."""
        return self._read_parts(table, self._parts(as_of))

    def _read_parts(self, table: Table, parts: Sequence[str]) -> DataFrame:
        paths = [f"{self.folder}/{part}/{table.name}" for part in parts]
        df = _read_files(self.spark, table, paths)
        if table.upserted and len(paths) > 1:
            value_columns = df.drop(*table.key, "batch_no").columns
            latest_values = [
                F.max_by(name, "batch_no").alias(name) for name in value_columns
            ]
            df = df.groupBy(*table.key).agg(*latest_values)
        return df.drop("batch_no")

    def read_days(self, table: Table, like: DataFrame) -> DataFrame:
        """Read rows for the dates present in `like`, or all rows if the table has no time column.

        Only the month partitions containing those dates are scanned.
        """
        if table.time is None:
            return self.read(table)
        timestamp = F.col(table.time)
        epoch_day = F.unix_date(timestamp.cast("date"))
        parts = self._parts()
        month_by_day = (
            dict(like.select(epoch_day, year_month(timestamp)).distinct().collect())
            if parts
            else {}
        )
        if not month_by_day:
            return create_empty_df(self.spark, table.schema)
        month_glob = _brace_glob(set(month_by_day.values()))
        pattern = f"{self.folder}/{_brace_glob(parts)}/{table.name}/month={month_glob}"
        df = _read_files(self.spark, table, storage.glob(self.spark, pattern))
        # The date filter implies the lower bound, but only the bound is pushed down to Parquet.
        lower_bound = F.date_from_unix_date(F.lit(min(month_by_day))).cast(
            "timestamp_ntz"
        )
        return df.filter(
            (timestamp >= lower_bound) & epoch_day.isin(*month_by_day)
        ).drop("batch_no")

    @contextmanager
    def batch(self, batch_no: int | None = None) -> Iterator["Batch"]:
        """Open the given batch (default: the next one) and commit it if the block succeeds."""
        if batch_no is None:
            last_batch_no = self.last_batch()
            batch_no = 0 if last_batch_no is None else last_batch_no + 1
        with self._commit(f"batch-{batch_no:06d}") as batch:
            yield batch

    def compact(self) -> None:
        """Compact the current state of all tables into a snapshot that later reads start from."""
        parts = self._parts()
        if len(parts) > 1:
            self._fold(parts, f"snapshot-{_parse_batch_range(parts[-1])[1]:06d}")

    def merge_recent(self) -> None:
        """Run tiered compaction, merging every `MERGE_FACTOR` directories of a tier into one.

        When called after each batch, this keeps both the number of directories to read and the
        rewrites per row logarithmic in the number of batches.
        """
        parts, tier_size = self._parts(), 1
        batch_count = _parse_batch_range(parts[-1])[1] + 1 if parts else 1
        while batch_count % (tier_size * MERGE_FACTOR) == 0:
            tier_size *= MERGE_FACTOR
        recent_parts = [
            part
            for part in parts
            if _parse_batch_range(part)[0] >= batch_count - tier_size
        ]
        if len(recent_parts) > 1:
            self._fold(
                recent_parts,
                f"merged-{_parse_batch_range(recent_parts[0])[0]:06d}-{batch_count - 1:06d}",
            )

    def superseded(self) -> list[str]:
        """List directories needed only for time travel reads. No others are safe to delete."""
        names = self._committed()
        return [f"{self.folder}/{name}" for name in sorted({*names} - {*self._parts()})]

    def _fold(self, parts: Sequence[str], name: str) -> None:
        with self._commit(name) as merged_batch:
            for table in self.tables:
                merged_batch.write(table, self._read_parts(table, parts))

    @contextmanager
    def _commit(self, name: str) -> Iterator["Batch"]:
        target_dir = f"{self.folder}/{name}"
        with storage.atomic_folder(
            self.spark, target_dir
        ) as staging_dir, scratch.scope(self.spark):
            for table in self.tables:
                storage.make_folder(self.spark, f"{staging_dir}/{table.name}")
            batch = Batch(self, _parse_batch_range(name)[1], staging_dir)
            yield batch
        batch.folder = target_dir

    def _committed(self) -> list[str]:
        names = storage.list_names(self.spark, self.folder)
        return [
            name
            for name in names
            if re.fullmatch(r"(batch|snapshot|merged-\d+)-\d+", name)
        ]

    def _parts(self, as_of: int | None = None) -> list[str]:
        """Return the fewest directories covering the batches, in order. Raise on a missing batch."""
        sorted_names = sorted(self._committed(), key=_parse_batch_range, reverse=True)
        part_by_end_batch = {_parse_batch_range(name)[1]: name for name in sorted_names}
        parts = []
        batch_no = max(part_by_end_batch, default=-1) if as_of is None else as_of
        while batch_no >= 0:
            if batch_no not in part_by_end_batch:
                raise SourceError(f"{self.folder} has no batch {batch_no}")
            parts.append(part_by_end_batch[batch_no])
            batch_no = _parse_batch_range(parts[-1])[0] - 1
        return parts[::-1]


@dataclass
class Batch:
    """A single ledger batch. Its writes are not visible to ledger readers until committed."""

    ledger: Ledger
    number: int
    folder: str

    def write(self, table: Table, df: DataFrame, rebalance: bool = True) -> None:
        """Append rows to a table in this batch.

        Rebalancing avoids small files and splits a skewed month across tasks. It can be skipped for
        freshly shuffled data, at the cost of one file per task and month until compaction.
        """
        schema = StructType.fromDDL(table.schema)
        df = df.select(schema.names).to(schema)
        if table.upserted:
            df = df.withColumn("batch_no", F.lit(self.number).cast("bigint"))
        writer = df.write
        if table.time:
            output_df = df.withColumn("month", year_month(F.col(table.time)))
            output_df = output_df.hint("rebalance", "month") if rebalance else output_df
            writer = output_df.write.partitionBy("month")
        writer.save(
            f"{self.folder}/{table.name}",
            table.file_format,
            "append",
            ignoreNullFields=False,
        )

    def rows(self, table: Table) -> DataFrame:
        """Read the rows written to a table in this batch."""
        path = f"{self.folder}/{table.name}"
        return _read_files(self.ledger.spark, table, [path]).drop("batch_no")


def _read_files(spark: SparkSession, table: Table, paths: Sequence[str]) -> DataFrame:
    schema = f"{table.schema}, batch_no bigint"
    if not paths:
        return create_empty_df(spark, schema)
    options = {"recursiveFileLookup": True, "mode": "FAILFAST"}
    return spark.read.load(list(paths), table.file_format, schema, **options)


def _parse_batch_range(name: str) -> tuple[int, int]:
    """Parse a directory name into the first and last batch numbers it covers."""
    prefix, *numbers = name.split("-")
    return 0 if prefix == "snapshot" else int(numbers[0]), int(numbers[-1])


def _brace_glob(names: Collection) -> str:
    return "{" + ",".join(map(str, names)) + "}"
