import random
from datetime import UTC, timedelta
from itertools import product

import pytest
from pyspark.sql import functions as F

from kerbsight.errors import SourceError
from kerbsight.jobs.preparation import build_training_table, quarantine_rejected
from kerbsight.operators.audit import (
    count_weather_near_misses,
    find_rejected_rows,
    estimate_reporting_segments,
)
from kerbsight.operators.cleaning import (
    Skew,
    training_table,
    valid_rows,
    valid_sources,
    join_weather,
)
from kerbsight.schemas import OBSERVATIONS, WEATHER
from kerbsight.sources.tables import SourcePaths, read_feed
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
from tests.comparison import assert_same_rows, physical_plan


def test_counts_are_validated_against_capacity_independently(spark):
    valid = [
        count(occupied=a, available=b) for a, b in [(0, 5), (5, 0), (5, 5), (0, 0)]
    ]
    invalid = [
        count(occupied=a, available=b) for a, b in [(-1, 2), (2, -1), (6, 0), (0, 6)]
    ]
    raw_df = sources(
        spark, SourceRows([*valid, *invalid, *valid, count(occupied=None)])
    ).observations
    assert_same_rows(valid_rows(raw_df, OBSERVATIONS), valid)


def test_temperature_bounds_are_exclusive_and_wind_is_unchecked(spark):
    valid = [
        weather_reading(temp=-19.9),
        weather_reading(temp=49.9),
        weather_reading(wind=-1.0),
    ]
    invalid = [
        weather_reading(temp=-20.0),
        weather_reading(temp=50.0),
        weather_reading(temp=NAN),
        weather_reading(rain=NAN),
    ]
    assert_same_rows(
        valid_rows(
            sources(spark, SourceRows(readings=valid + invalid)).weather, WEATHER
        ),
        valid,
    )


def test_merge_drops_unmatched_observations_and_fans_out_on_duplicate_keys(spark):
    rows = SourceRows(
        counts=[count(1), count(2), count(3)],
        roads=[road(2), road(3), road(3, office=2.0)],
        readings=[
            weather_reading(1),
            weather_reading(2, FRIDAY + timedelta(seconds=1)),
            weather_reading(3),
            weather_reading(3, temp=21.0),
        ],
    )
    merged_df = training_table(sources(spark, rows)).select(
        "road_segment_id", "office", "temp_c"
    )
    assert_same_rows(
        merged_df, [(3, office, temp) for office in (1.0, 2.0) for temp in (20.0, 21.0)]
    )


def test_observations_and_weather_shuffle_once_with_predicate_pushdown(town, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.maxMetadataStringLength", "2000")
    plan = physical_plan(training_table(town))
    shuffles = [
        line
        for line in plan.splitlines()
        if "Exchange" in line and "observed_at" in line
    ]
    assert len(shuffles) == 2
    assert (
        "GreaterThan(temp_c,-20.0)" in plan and "GreaterThanOrEqual(occupied,0)" in plan
    )


def test_merge_partition_size_is_bounded(town, monkeypatch):
    expected_df = training_table(town)
    monkeypatch.setattr("kerbsight.operators.joins.KEY_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("kerbsight.operators.joins.MIN_ROWS_PER_SALT", 100)
    monkeypatch.setattr("kerbsight.operators.cleaning.ROWS_PER_TASK", 200)
    partition_ids_df = valid_sources(town).observations.select(
        F.spark_partition_id().alias("task")
    )
    assert (
        partition_ids_df.groupBy("task").count().agg(F.max("count")).first()[0] <= 200
    )
    assert_same_rows(training_table(town), expected_df)


def test_skewed_duplicates_are_deduplicated_before_shuffle(spark, as_if_large):
    skewed_rows = builders.with_matching_features(
        [count(1)] * 50 + [count(n) for n in range(2, 100)]
    )
    merged_df = training_table(sources(spark, skewed_rows))
    assert "REPARTITION" not in physical_plan(merged_df)
    assert merged_df.count() == 99


@pytest.mark.parametrize(
    ("roads", "merged"),
    [([road(1), road(1), road(None)], 1), ([road(None)], 0), ([road(7)], 0)],
)
def test_job_counts_clean_rows_before_range_validation(
    spark, tmp_path, configure, roads, merged
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    readings = [
        *(weather_reading(segment) for segment in range(1, 40)),
        weather_reading(temp=99.0),
    ]
    rows = SourceRows(
        [count(), count(), count(occupied=9), count(at=None)], roads, readings
    )
    paths = SourcePaths.in_folder(builders.write_data_folder(tmp_path, rows))
    result = build_training_table(spark, paths, str(tmp_path / "table"))
    clean_road_count = len({row for row in roads if None not in row})
    assert list(result.clean_rows.values()) == [2, clean_road_count, 40]
    assert result.row_count == result.table.count() == merged


def test_missing_column_error_names_source_and_column(spark, tmp_path):
    paths = SourcePaths.in_folder(builders.write_data_folder(tmp_path, SourceRows()))
    wrong_paths = SourcePaths(paths.groundtruth, paths.road_features, paths.groundtruth)
    with pytest.raises(SourceError, match="weather_features lacks the columns temp_c"):
        build_training_table(spark, wrong_paths, str(tmp_path / "table"))


def test_read_feed_accepts_missing_index_and_timezone_aware_timestamps(spark, tmp_path):
    utc_timestamp = F.lit(FRIDAY.replace(tzinfo=UTC))
    raw_df = sources(spark, SourceRows([count(), count()])).observations
    raw_df.drop("row_no").withColumn("observed_at", utc_timestamp).write.parquet(
        str(tmp_path / "counts")
    )
    rejected_df = find_rejected_rows(
        read_feed(spark, OBSERVATIONS, str(tmp_path / "counts")), OBSERVATIONS
    )
    assert_same_rows(rejected_df, [(None, *count(), "duplicate")])


def test_near_miss_tolerance_is_inclusive_and_symmetric(spark):
    tolerance = timedelta(minutes=1)
    epsilon = timedelta(microseconds=1)
    offsets = [
        sign * delta
        for sign in (1, -1)
        for delta in (epsilon, tolerance, tolerance + epsilon, 2 * tolerance)
    ]
    cases = list(
        enumerate(product([FRIDAY - epsilon, FRIDAY, FRIDAY + tolerance / 2], offsets))
    )
    rows = SourceRows(
        counts=[count(-1), *(count(segment, ts) for segment, (ts, _) in cases)],
        readings=[
            weather_reading(-1),
            *(weather_reading(segment, ts + offset) for segment, (ts, offset) in cases),
        ],
    )
    expected = [
        (segment, 1, int(abs(offset) <= tolerance)) for segment, (_, offset) in cases
    ]
    assert_same_rows(count_weather_near_misses(sources(spark, rows)), expected)


def test_quarantine_preserves_all_columns_of_rejected_rows(spark, tmp_path):
    rows = SourceRows(
        [count(), count(available=9)], [road(), road()], [weather_reading(temp=None)]
    )
    paths = SourcePaths.in_folder(builders.write_data_folder(tmp_path, rows))
    rejected = quarantine_rejected(spark, paths, str(tmp_path / "quarantine"))
    assert_same_rows(
        rejected.observations, [(1, *count(available=9), "count_out_of_range")]
    )
    assert_same_rows(rejected.roads, [(1, *road(), "duplicate")])
    assert_same_rows(rejected.weather, [(0, *weather_reading(temp=None), "incomplete")])


def test_rejects_all_but_one_duplicate_when_row_index_repeats(spark, monkeypatch):
    monkeypatch.setattr("kerbsight.frames.COPIES_PER_CHUNK", 4)
    duplicates = [(3, *count())] * 11 + [(8, *count())] * 4
    raw_df = builders.table(spark, builders.raw_schema(OBSERVATIONS), duplicates)
    assert_same_rows(
        find_rejected_rows(raw_df, OBSERVATIONS),
        [(*row, "duplicate") for row in duplicates[1:]],
    )


def test_coverage_estimate_is_accurate_and_order_independent(spark):
    segments_by_day = {
        day: set(range(day * 700, day * 700 + 4000)) for day in (0, 1, 6, 7, 20)
    }
    observations = [
        count(segment, FRIDAY + timedelta(day))
        for day in segments_by_day
        for segment in segments_by_day[day]
    ]
    observations.append(count(at=FRIDAY + timedelta(3), occupied=-1))
    estimates = estimate_reporting_segments(
        sources(spark, SourceRows(observations)).observations.coalesce(1)
    ).collect()

    assert sorted(
        (row.observed_date - FRIDAY.date()).days for row in estimates
    ) == list(segments_by_day)
    for row in estimates:
        current_day = (row.observed_date - FRIDAY.date()).days
        weekly_segments = set().union(
            *(
                segments_by_day[day]
                for day in segments_by_day
                if current_day - 7 < day <= current_day
            )
        )
        assert row.segments_day == pytest.approx(4000, rel=0.03)
        assert row.segments_week == pytest.approx(len(weekly_segments), rel=0.03)

    random.Random(1).shuffle(observations)
    recomputed_df = estimate_reporting_segments(
        sources(spark, SourceRows(observations + observations[:500])).observations
    )
    assert_same_rows(recomputed_df, estimates)


@pytest.mark.parametrize("flooded", ["counts", "readings"])
def test_skewed_join_key_is_spread_across_partitions(
    spark, tmp_path, as_if_large, configure, flooded
):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = builders.with_matching_features([count(segment) for segment in range(600)])
    row_factories = {
        "counts": lambda n: count(capacity=6 + n),
        "readings": lambda n: weather_reading(wind=11.0 + n),
    }
    getattr(rows, flooded).extend(map(row_factories[flooded], range(300)))
    raw_sources = sources(spark, rows)
    observations_df, _, weather_df = valid_sources(raw_sources)
    joined_df = join_weather(observations_df, weather_df, Skew.of(raw_sources))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(road_segment_id = 1)")
    )
    assert (
        max(hot_key_count for _, hot_key_count in partition_counts_df.collect()) < 200
    )

    paths = SourcePaths.in_folder(builders.write_data_folder(tmp_path, rows))
    result = build_training_table(spark, paths, str(tmp_path / "table"))
    assert (result.row_count, *result.clean_rows.values()) == (900, *map(len, rows))
