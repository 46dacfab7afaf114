"""Stored tables that are updated incrementally instead of being fully rebuilt.

Each batch is deduplicated against the stored data, so late, duplicate and out-of-order rows are
handled and replaying a batch is idempotent. No state is held in memory between batches, which is
why the streaming jobs also use these classes and need no watermark.
"""

from abc import ABC, abstractmethod
from dataclasses import replace
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from kerbsight.concurrency import map_concurrently
from kerbsight.errors import SourceError
from kerbsight.frames import Sources, create_empty_df, create_literal_df
from kerbsight.functions.rules import is_complete, is_plausible
from kerbsight.operators.cleaning import valid_rows
from kerbsight.operators.demand import aggregate_hourly_traffic
from kerbsight.operators.increments import (
    NEW_FLAGS,
    added_training_rows,
    initial_training_rows,
    latest_road_rows,
    detect_profile_changes,
    detect_road_changes,
    filter_new_rows,
)
from kerbsight.operators.joins import filter_by_keys
from kerbsight.operators.profiles import (
    merge_profiles,
    with_calendar_and_label,
    training_profile,
)
from kerbsight.operators.requests import parse_and_validate_bodies
from kerbsight.schemas import (
    CELL_KEY,
    FEEDS,
    OBSERVATIONS,
    OBSERVED_AT,
    PROFILE_SCHEMA,
    ROADS,
    ROW_NO,
    SEGMENT,
    TRAINING_COLUMNS,
    WEATHER,
    Feed,
    schema_of,
)
from kerbsight.sources.ledger import Batch, Ledger, Table
from kerbsight.sources.scratch import materialize

# The schema of each feed's first batch, excluding the export's index column.
_FEED_SCHEMAS_TABLE = Table("layouts", "feed string, columns string", ("feed",))


def _define_source_table(feed: Feed, schema: str | None = None) -> Table:
    """Define the table of a feed's valid rows, used to deduplicate and join later batches."""
    key = tuple(StructType.fromDDL(schema).names) if schema else feed.columns
    time_column = OBSERVED_AT if OBSERVED_AT in feed.key else None
    return Table(feed.name, schema or schema_of(*feed.columns), key, time_column)


class StoredTable:
    """A `table` stored in a ledger folder with the `supporting` tables needed to maintain it."""

    table: Table
    supporting: tuple[Table, ...] = ()

    def __init__(self, spark: SparkSession, folder: str):
        self.ledger = Ledger(spark, folder, (self.table, *self.supporting))

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the current table, or its snapshot after batch `as_of`."""
        return self.ledger.read(self.table, as_of=as_of)


class ObservationTable(StoredTable):
    """Valid observations, each with its first delivery timestamp."""

    table = Table(
        "observations",
        f"{schema_of(*OBSERVATIONS.columns)}, first_delivered_at timestamp_ntz",
        OBSERVATIONS.columns,
        OBSERVED_AT,
    )

    def add(self, raw: DataFrame) -> None:
        """Insert valid observations that are not yet stored. Apply deliveries oldest first."""
        grouped = _filter_valid_deliveries(raw, OBSERVATIONS).groupBy(
            *OBSERVATIONS.columns
        )
        earliest_df = grouped.agg(F.min("delivered_at").alias("first_delivered_at"))
        with self.ledger.batch() as batch:
            _insert_new_rows(batch, self.table, earliest_df)


class WeatherTable(StoredTable):
    """Valid weather readings."""

    table = _define_source_table(WEATHER)

    def add(self, raw: DataFrame) -> None:
        """Insert valid readings that are not yet stored."""
        with self.ledger.batch() as batch:
            _insert_valid(batch, self.table, raw.select(*WEATHER.columns), WEATHER)


class RoadTable(StoredTable):
    """The latest road measures, with one row per segment."""

    table = Table(
        "roads",
        f"{schema_of(*ROADS.columns, ROW_NO)}, delivered_at timestamp_ntz, file string",
        ROADS.key,
        upserted=True,
    )

    def add(self, raw: DataFrame) -> None:
        """Upsert each segment's row, unless the stored row was delivered later.

        Rows without `delivered_at` are treated as an initial load. Their order does not indicate
        recency, so ties between them are broken by the largest measures.
        """
        export_order = F.when(F.isnotnull("delivered_at"), F.col(ROW_NO))
        valid_df = _filter_valid_deliveries(raw, ROADS).withColumn(ROW_NO, export_order)
        with self.ledger.batch() as batch:
            incoming_df = materialize(latest_road_rows(valid_df), "arrived")
            existing_df = filter_by_keys(self.read(), incoming_df, ROADS.key)
            batch.write(
                self.table, latest_road_rows(existing_df.unionByName(incoming_df))
            )

    def changes(self, since: int = 0) -> DataFrame:
        """Return the table annotated with each row's changes since batch `since`."""
        return detect_road_changes(self.read(), self.read(as_of=since))


class MergedTable(StoredTable, ABC):
    """A table derived from all three feeds, whose valid rows are kept in supporting tables.

    The first batch determines each feed's schema, which may include string ids and extra columns.
    These take part in cleaning like any other column, as they do in a full rebuild.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.supporting = (_FEED_SCHEMAS_TABLE, *map(_define_source_table, FEEDS))
        super().__init__(spark, folder)
        self._has_layouts = False
        self._recall_layouts()

    def read(self, as_of: int | None = None) -> DataFrame:
        self._recall_layouts()
        return super().read(as_of)

    @abstractmethod
    def _schema_for(self, fields: dict[str, StructField]) -> StructType:
        """Build the table's schema from the fields of all feeds."""

    def _absorb(self, batch: Batch, raw: Sources) -> DataFrame:
        """Insert each feed's new valid rows and return the resulting new training rows."""
        ledger = self.ledger
        if batch.number == 0:
            schemas = {feed.name: _get_schema_ddl(df) for feed, df in raw.by_feed()}
            batch.write(
                _FEED_SCHEMAS_TABLE,
                create_literal_df(
                    ledger.spark, schemas.items(), _FEED_SCHEMAS_TABLE.schema
                ),
            )
            self._use_layouts(schemas)
        self._recall_layouts()
        tables = self.supporting[1:]
        inserts = [
            partial(_insert_valid, batch, *source) for source in zip(tables, raw, FEEDS)
        ]
        new_rows = Sources(*map_concurrently(ledger.spark, call, inserts))
        if batch.number == 0:
            return initial_training_rows(new_rows)
        times_df = new_rows.observations.select(OBSERVED_AT).union(
            new_rows.weather.select(OBSERVED_AT)
        )
        same_day_dfs = map_concurrently(
            ledger.spark, partial(ledger.read_days, like=times_df), tables
        )
        return added_training_rows(
            Sources(*map(ledger.read, tables)), new_rows, Sources(*same_day_dfs)
        )

    def _recall_layouts(self) -> None:
        if not self._has_layouts and self.ledger.last_batch() is not None:
            self._use_layouts(dict(self.ledger.read(_FEED_SCHEMAS_TABLE).collect()))
            self._has_layouts = True

    def _use_layouts(self, schemas: dict[str, str]) -> None:
        self.supporting = (
            _FEED_SCHEMAS_TABLE,
            *(_define_source_table(feed, schemas[feed.name]) for feed in FEEDS),
        )
        fields = {}
        for feed in (OBSERVATIONS, WEATHER, ROADS):
            for field in StructType.fromDDL(schemas[feed.name]):
                fields.setdefault(field.name, field)
        schema = self._schema_for(fields)
        self.table = replace(self.table, schema=schema.toDDL())
        self.ledger.tables = (self.table, *self.supporting)


class TrainingTable(MergedTable):
    """The training table, with flags marking which parts of each row were new in its batch."""

    table = Table(
        "training_table",
        ", ".join(
            [schema_of(*TRAINING_COLUMNS), *(f"{flag} boolean" for flag in NEW_FLAGS)]
        ),
        TRAINING_COLUMNS,
        OBSERVED_AT,
    )

    def add(self, raw: Sources) -> DataFrame:
        """Append and return the new training rows produced by a batch of raw source rows."""
        with self.ledger.batch() as batch:
            new_rows_df = self._absorb(batch, raw)
            batch.write(self.table, new_rows_df, rebalance=False)
        return batch.rows(self.table)

    def _schema_for(self, fields: dict[str, StructField]) -> StructType:
        ordered_fields = {name: fields[name] for name in TRAINING_COLUMNS} | fields
        flag_fields = (StructField(flag, BooleanType()) for flag in NEW_FLAGS)
        return StructType([*ordered_fields.values(), *flag_fields])


class ProfileTable(MergedTable):
    """The occupancy profile of the training split."""

    table = Table("profile", PROFILE_SCHEMA, CELL_KEY, upserted=True)

    def add(self, raw: Sources) -> None:
        """Upsert the profile cells that gain training rows from a batch of raw source rows."""
        with self.ledger.batch() as batch:
            labelled_df = with_calendar_and_label(self._absorb(batch, raw))
            delta_df = materialize(training_profile(labelled_df), "added-cells")
            batch.write(
                self.table,
                merge_profiles(
                    filter_by_keys(self.read(), delta_df, CELL_KEY), delta_df
                ),
            )

    def _schema_for(self, fields: dict[str, StructField]) -> StructType:
        return StructType([fields[SEGMENT], *StructType.fromDDL(PROFILE_SCHEMA)[1:]])

    def changes(self, since: int = 0) -> DataFrame:
        """Return the profile annotated with each cell's changes since batch `since`."""
        return detect_profile_changes(self.read(), self.read(as_of=since))


class TrafficTable(StoredTable):
    """Hourly call counts by validity and driver profile."""

    table = Table(
        "hourly_traffic",
        "window_start timestamp_ntz, messages bigint, invalid_calls bigint, "
        "active_calls bigint, standard_calls bigint, inactive_calls bigint",
        ("window_start",),
        upserted=True,
    )
    calls = Table(
        "calls",
        "message_id bigint, received_at timestamp_ntz, driver_profile string, problem string",
        ("message_id",),
        "received_at",
    )
    supporting = (calls,)

    def add(self, messages_df: DataFrame) -> None:
        """Add raw queue messages to the hourly totals, skipping those already counted."""
        with self.ledger.batch() as batch:
            new_calls_df = _insert_new_rows(
                batch, self.calls, parse_and_validate_bodies(messages_df)
            )
            delta_df = materialize(
                aggregate_hourly_traffic(new_calls_df), "added-traffic"
            )
            combined_df = filter_by_keys(
                self.read(), delta_df, self.table.key
            ).unionByName(delta_df)
            totals = [
                F.sum(name).alias(name)
                for name in delta_df.drop(*self.table.key).columns
            ]
            batch.write(self.table, combined_df.groupBy(*self.table.key).agg(*totals))


def _filter_valid_deliveries(raw: DataFrame, feed: Feed) -> DataFrame:
    """Return complete, plausible rows, adding null `delivered_at` and `file` columns if missing."""
    for name, data_type in (("delivered_at", "timestamp_ntz"), ("file", "string")):
        if name not in raw.columns:
            raw = raw.withColumn(name, F.lit(None).cast(data_type))
    return raw.filter(is_complete(raw.select(*feed.columns)) & is_plausible(feed))


def _insert_new_rows(batch: Batch, table: Table, incoming_df: DataFrame) -> DataFrame:
    """Insert and return the incoming rows whose key is not yet in the table."""
    if batch.number > 0:
        incoming_df = materialize(incoming_df, "arrived")
        incoming_df = filter_new_rows(
            incoming_df, batch.ledger.read_days(table, like=incoming_df), table.key
        )
    batch.write(table, incoming_df, rebalance=False)
    return batch.rows(table)


def _insert_valid(batch: Batch, table: Table, raw: DataFrame, feed: Feed) -> DataFrame:
    if raw.isEmpty():
        return create_empty_df(raw.sparkSession, table.schema)
    if mismatched_columns := sorted({*raw.drop(ROW_NO).columns} ^ {*table.key}):
        raise SourceError(
            f"source {feed.name} differs from the stored one in {', '.join(mismatched_columns)}"
        )
    typed_df = raw.select(*table.key).to(StructType.fromDDL(table.schema))
    return _insert_new_rows(batch, table, valid_rows(typed_df, feed))


def _get_schema_ddl(raw: DataFrame) -> str:
    return raw.drop(ROW_NO).schema.toNullable().toDDL()
