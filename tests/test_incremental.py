import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from kerbsight.errors import SourceError
from kerbsight.functions.clock import wall_time
from kerbsight.jobs.incremental import (
    ObservationTable,
    ProfileTable,
    RoadTable,
    TrainingTable,
)
from kerbsight.operators import joins
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.increments import NEW_FLAGS, training_rows_from_deliveries
from kerbsight.operators.profiles import with_calendar_and_label, training_profile
from kerbsight.schemas import CELL_KEY, ROADS, SEGMENT, TRAINING_COLUMNS
from kerbsight.sources.exports import read_delivery
from tests import builders
from tests.builders import (
    FRIDAY,
    NAN,
    SourceRows,
    count,
    weather_reading,
    road,
    sources,
)
from tests.comparison import assert_same_rows

LAST_YEAR = datetime(2024, 7, 5, 8)

STORED = SourceRows(
    counts=[count(1), count(2, LAST_YEAR), count(3, LAST_YEAR)],
    roads=[road(1), road(2), road(3)],
    readings=[weather_reading(1), weather_reading(3, LAST_YEAR)],
)
DELIVERED = SourceRows(
    counts=[count(1), count(1, available=0), count(4), count(5)],
    roads=[road(1), road(3, office=2.0), road(4)],
    readings=[weather_reading(2, LAST_YEAR), weather_reading(4), weather_reading(4)],
)
# A corrected observation, late-arriving weather, an updated road record and a new segment.
ADDED = [
    (1, True, False, False),
    (2, False, False, True),
    (3, False, True, False),
    (4, True, True, True),
]


def with_delivery_time(df, day_offset: int):
    return df.withColumn("delivered_at", wall_time(FRIDAY + timedelta(day_offset)))


def random_batches(rows: SourceRows, num_batches: int) -> list[SourceRows]:
    """Randomly assign each row to one or two batches, regardless of its timestamp or join key."""
    rng = random.Random(3)
    batches = [SourceRows([], [], []) for _ in range(num_batches)]
    for feed_index, feed_rows in enumerate(rows):
        for row in feed_rows:
            for batch in rng.sample(batches, rng.choice([1, 1, 2])):
                batch[feed_index].append(row)
    return batches


def test_observations_are_deduplicated_keeping_first_delivery(spark, tmp_path):
    def make_batch(*observations):
        return sources(spark, SourceRows(observations)).observations

    table = ObservationTable(spark, str(tmp_path))
    late_row = count(at=LAST_YEAR)
    table.add(make_batch(count(), count(occupied=9)))
    table.add(
        with_delivery_time(make_batch(count(), late_row, count(at=None)), 2).union(
            with_delivery_time(make_batch(late_row), 1)
        )
    )
    table.add(with_delivery_time(make_batch(late_row, count(available=0)), 3))
    expected = [
        (*count(), None),
        (*late_row, FRIDAY + timedelta(1)),
        (*count(available=0), FRIDAY + timedelta(3)),
    ]
    assert_same_rows(table.read(), expected)


def test_road_upsert_keeps_latest_record_when_older_delivery_is_replayed(
    spark, tmp_path
):
    def make_batch(*offices):
        return sources(
            spark,
            SourceRows(
                roads=[road(segment, office=value) for segment, value in offices]
            ),
        ).roads

    table = RoadTable(spark, str(tmp_path))
    table.add(make_batch((1, 5.0), (1, 1.0), (2, 1.0), (3, 1.0)))
    older_df = with_delivery_time(make_batch((2, 7.0), (3, 7.0)), 1)
    table.add(older_df)
    table.add(
        with_delivery_time(
            make_batch((1, NAN), (2, 9.0), (2, 8.0), (3, 1.0), (4, 1.0)), 2
        )
    )
    table.add(older_df)
    latest_ts = FRIDAY + timedelta(2)
    assert_same_rows(
        table.changes().select(SEGMENT, "office", "delivered_at", "change_type"),
        [
            (1, 5.0, None, "unchanged"),
            (2, 8.0, latest_ts, "updated"),
            (3, 1.0, latest_ts, "unchanged"),
            (4, 1.0, latest_ts, "inserted"),
        ],
    )


def test_adding_delivery_is_idempotent_after_interruption(spark, tmp_path, monkeypatch):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    table = TrainingTable(spark, str(tmp_path))
    delivery = sources(spark, DELIVERED)
    table.add(sources(spark, STORED))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("kerbsight.jobs.incremental.added_training_rows", raise_interrupt)
        table.add(delivery)
    assert_same_rows(table.add(delivery).select(SEGMENT, *NEW_FLAGS), ADDED)
    assert table.add(delivery).isEmpty()
    rebuilt_df = training_table(sources(spark, STORED).append(delivery))
    assert_same_rows(table.read().select(*TRAINING_COLUMNS), rebuilt_df)


@pytest.mark.parametrize("broadcast_limit", ["10MB", "40b", "-1"])
def test_added_rows_are_independent_of_broadcast_threshold(
    spark, configure, broadcast_limit
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    stored = sources(spark, STORED)
    added_df = training_rows_from_deliveries(
        stored.append(stored), sources(spark, DELIVERED)
    )
    assert_same_rows(added_df.select(SEGMENT, *NEW_FLAGS), ADDED)


def test_profile_from_large_out_of_order_batches_matches_full_rebuild(
    spark, tmp_path, as_if_large
):
    rows = builders.generate_town_rows(counts=300)
    table = ProfileTable(spark, str(tmp_path))
    for batch in random_batches(rows, 3):
        table.add(sources(spark, batch))
    assert_same_rows(
        table.read(),
        training_profile(with_calendar_and_label(training_table(sources(spark, rows)))),
    )

    previous_counts = {row[:3]: row.row_count for row in table.read(as_of=1).collect()}
    columns = (F.struct(*CELL_KEY), "row_count", "added_rows", "change_type")
    change_types = set()
    for cell, row_count, added_rows, change_type in (
        table.changes(since=1).select(*columns).collect()
    ):
        assert added_rows == row_count - previous_counts.get(tuple(cell), 0)
        assert (change_type == "inserted") == (tuple(cell) not in previous_counts)
        assert (change_type == "unchanged") == (added_rows == 0)
        change_types.add(change_type)
    assert change_types == {"inserted", "updated", "unchanged"}


def test_large_batch_with_late_data_for_every_day_shuffles_few_stored_rows(
    spark, configure, monkeypatch
):
    def spy_possible_matches(df, lookup_df, join_keys):
        filtered_df = original_possible_matches(df, lookup_df, join_keys)
        shuffled_counts.append(filtered_df.count())
        return filtered_df

    original_possible_matches = joins.possible_matches
    shuffled_counts = []
    stored = builders.generate_town_rows(counts=6000)
    monkeypatch.setattr(joins, "possible_matches", spy_possible_matches)
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    late_row_by_date = {
        ts.date(): count(segment, ts, 9) for segment, ts, *_ in stored.counts
    }
    delivery = SourceRows(list(late_row_by_date.values()), [road(99)])
    added_df = training_rows_from_deliveries(
        sources(spark, stored), sources(spark, delivery)
    )
    assert (
        len(late_row_by_date) == 181 <= added_df.count() <= sum(shuffled_counts) < 200
    )


def test_road_ties_resolve_to_last_line_of_last_file_ignoring_index(spark, tmp_path):
    def make_csv_line(index, segment, office):
        return ",".join(map(str, (index, *road(segment, office=office))))

    delivery_dir = tmp_path / "delivered_at=2025-07-04T08-30-00"
    table = RoadTable(spark, f"{tmp_path}/t")
    first_file = builders.write_export(
        delivery_dir / "a.csv",
        ROADS,
        [make_csv_line(7, 1, 9.0), make_csv_line(8, 2, 9.0)],
    )
    builders.write_export(
        delivery_dir / "b.csv",
        ROADS,
        [make_csv_line(1, 1, 5.0), make_csv_line(3, 2, 6.0), make_csv_line(2, 2, 4.0)],
    )
    for path in (str(delivery_dir), first_file):
        table.add(read_delivery(spark, ROADS, path))
        assert_same_rows(table.read().select(SEGMENT, "office"), [(1, 5.0), (2, 4.0)])


def test_string_ids_and_extra_columns_are_stored_and_used_in_cleaning(spark, tmp_path):
    def with_sensors(rows, *sensors):
        raw = sources(spark, rows).transform(
            lambda df, _: df.withColumn(SEGMENT, F.format_string("A%d", SEGMENT))
        )
        sensor_col = F.explode(F.lit(list(sensors)))
        return raw._replace(
            observations=raw.observations.withColumn("sensor", sensor_col)
        )

    first_batch = with_sensors(STORED, "loop")
    second_batch = with_sensors(DELIVERED, "loop", "camera", None)
    for batch in (first_batch, second_batch):
        TrainingTable(spark, str(tmp_path)).add(batch)
    table = TrainingTable(spark, str(tmp_path))
    assert_same_rows(
        table.read().drop(*NEW_FLAGS), training_table(first_batch.append(second_batch))
    )
    with pytest.raises(SourceError, match="sensor"):
        table.add(sources(spark, SourceRows([count()])))


def test_merged_rows_are_partitioned_by_month_without_extra_shuffle(
    spark, tmp_path, monkeypatch
):
    df_class, hints = type(spark.range(0)), []
    original_hint = df_class.hint
    monkeypatch.setattr(
        df_class,
        "hint",
        lambda df, *args: hints.append(args[0]) or original_hint(df, *args),
    )
    added_df = TrainingTable(spark, str(tmp_path)).add(sources(spark, STORED))
    assert "rebalance" not in hints and list(
        tmp_path.glob("batch-*/training_table/month=*")
    )
    assert_same_rows(added_df.drop(*NEW_FLAGS), training_table(sources(spark, STORED)))
