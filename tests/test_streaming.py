import json
import os
import time
from dataclasses import replace
from datetime import datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from kerbsight.errors import NoModelError, SourceError
from kerbsight.jobs.incremental import (
    ProfileTable,
    TrafficTable,
    TrainingTable,
    WeatherTable,
)
from kerbsight.jobs.serving import answer_requests
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.profiles import with_calendar_and_label, training_profile
from kerbsight.operators.recommender import status_code
from kerbsight.operators.requests import BODY_FIELDS
from kerbsight.schemas import (
    MESSAGE_SCHEMA,
    OBSERVATIONS,
    PROBABILITY,
    RATIO,
    REQUEST_SCHEMA,
    SEGMENT,
    TRAINING_COLUMNS,
    WEATHER,
)
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.tables import SourcePaths
from kerbsight.streaming import answering, readers, runner, upkeep
from kerbsight.streaming.answering import (
    JsonResponseTable,
    ResponseTable,
    start_json_response_stream,
    start_response_stream,
)
from kerbsight.streaming.runner import AVAILABLE_NOW
from kerbsight.streaming.service import Retrainer, start_service
from tests import builders
from tests.builders import (
    FRIDAY,
    SMALL_FOREST,
    SourceRows,
    count,
    weather_reading,
    road,
    sources,
    write_parquet,
)
from tests.comparison import assert_same_rows

LAST_YEAR = FRIDAY - timedelta(365)


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that crashes a stream after applying a batch, before Spark commits it."""

    def start_failing_stream(stream, ledger, apply, trigger):
        def apply_then_fail(batch_df, batch_id):
            apply(batch_df, batch_id)
            raise RuntimeError("simulated crash")

        return runner.start_stream(stream, ledger, apply_then_fail, trigger)

    def run_until_crash(start_query):
        with monkeypatch.context() as patch:
            for module in (upkeep, answering):
                patch.setattr(module, "start_stream", start_failing_stream)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                start_query().awaitTermination()

    return run_until_crash


def write_feed_file(directory, name, feed, rows):
    write_parquet(
        directory / f"{name}.parquet",
        builders.raw_schema(feed),
        builders.with_row_index(rows),
    )


def wait_until(condition, timeout_seconds=180):
    deadline = time.monotonic() + timeout_seconds
    while not condition():
        assert time.monotonic() < deadline, "timed out"
        time.sleep(0.3)


def test_weather_stream_ingests_late_files_and_deduplicates_readings(
    spark, tmp_path, crash
):
    input_dir = tmp_path / "inbox"
    table = WeatherTable(spark, str(tmp_path / "table"))
    builders.write_export(
        input_dir / "a.csv",
        WEATHER,
        [weather_reading(), "7,cut off", weather_reading(temp=50.0)],
    )
    stream = readers.stream_export(spark, WEATHER, str(input_dir))
    crash(lambda: upkeep.maintain_weather_table(stream, table, AVAILABLE_NOW))

    old_file = builders.write_export(
        input_dir / "b.csv", WEATHER, [weather_reading(at=LAST_YEAR), weather_reading()]
    )
    os.utime(old_file, (0, time.time() - 400 * 86_400))
    upkeep.maintain_weather_table(stream, table, AVAILABLE_NOW).awaitTermination()
    assert_same_rows(table.read(), [weather_reading(), weather_reading(at=LAST_YEAR)])


def test_observations_join_weather_regardless_of_arrival_order(spark, tmp_path, crash):
    observations_dir = tmp_path / "counts"
    weather_dir = tmp_path / "weather"
    early = SourceRows(
        [count(1), count(1, LAST_YEAR)],
        [road(1), road(2)],
        [weather_reading(1), weather_reading(2)],
    )
    late = SourceRows(
        [count(1), count(2)],
        [],
        [weather_reading(1, LAST_YEAR), weather_reading(1, temp=25.0)],
    )
    table = TrainingTable(spark, str(tmp_path / "table"))

    def start_query(name, rows):
        write_feed_file(observations_dir, name, OBSERVATIONS, rows.counts)
        write_feed_file(weather_dir, name, WEATHER, rows.readings)
        raw = sources(spark, early)._replace(
            observations=readers.stream_table(
                spark, OBSERVATIONS, str(observations_dir)
            ),
            weather=readers.stream_table(spark, WEATHER, str(weather_dir)),
        )
        return upkeep.maintain_training_table(raw, table, AVAILABLE_NOW)

    crash(lambda: start_query("early", early))
    start_query("late", late).awaitTermination()
    expected = training_table(sources(spark, early).append(sources(spark, late)))
    assert expected.count() == 4
    assert_same_rows(table.read().select(*TRAINING_COLUMNS), expected)


def test_profile_stream_does_not_double_count_rows(spark, tmp_path, crash):
    rows = builders.generate_town_rows(counts=200)
    input_dir = tmp_path / "counts"
    table = ProfileTable(spark, str(tmp_path / "table"))
    static_sources = sources(spark, rows)
    write_feed_file(input_dir, "first", OBSERVATIONS, rows.counts[:120])
    raw = static_sources._replace(
        observations=readers.stream_table(spark, OBSERVATIONS, str(input_dir))
    )
    crash(lambda: upkeep.maintain_profile(raw, table, AVAILABLE_NOW))
    write_feed_file(input_dir, "overlapping", OBSERVATIONS, rows.counts[80:])
    upkeep.maintain_profile(raw, table, AVAILABLE_NOW).awaitTermination()
    assert_same_rows(
        table.read(),
        training_profile(with_calendar_and_label(training_table(static_sources))),
    )


def test_redelivered_message_is_counted_once(spark, tmp_path, crash):
    # Synthetic queue messages.
    valid = (1, FRIDAY, '{"road_segment_id": "1", "timestamp": "2025-07-04"}')
    nine_am = FRIDAY.replace(hour=9, minute=0)
    input_dir = tmp_path / "inbox"
    table = TrafficTable(spark, str(tmp_path / "table"))
    write_parquet(
        input_dir / "a.parquet", MESSAGE_SCHEMA, [valid, valid, (2, nine_am, None)]
    )
    stream = readers.stream_messages(spark, str(input_dir))
    crash(lambda: upkeep.maintain_traffic_counts(stream, table, AVAILABLE_NOW))
    write_parquet(input_dir / "b.parquet", MESSAGE_SCHEMA, [valid, (3, FRIDAY, "{}")])
    upkeep.maintain_traffic_counts(stream, table, AVAILABLE_NOW).awaitTermination()
    assert_same_rows(
        table.read(),
        [(nine_am.replace(hour=8), 2, 1, 0, 0, 1), (nine_am, 1, 1, 0, 0, 0)],
    )


def test_streaming_responses_match_batch_job(spark, model_dir, tmp_path, crash):
    requests = builders.town_requests()
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    write_parquet(input_dir / "a.parquet", REQUEST_SCHEMA, requests[::2])
    stream = readers.stream_requests(spark, str(input_dir))
    crash(
        lambda: start_response_stream(model_dir, stream, output, trigger=AVAILABLE_NOW)
    )
    write_parquet(input_dir / "b.parquet", REQUEST_SCHEMA, requests[1::2])
    start_response_stream(
        model_dir, stream, output, trigger=AVAILABLE_NOW
    ).awaitTermination()
    expected = answer_requests(
        model_dir, spark.read.parquet(str(input_dir)), str(tmp_path / "batch")
    )
    assert_same_rows(ResponseTable(spark, output).read().drop("version"), expected)


def test_each_request_is_parsed_once_with_large_model(
    spark, model_dir, tmp_path, as_if_large, monkeypatch
):
    parsed_count = spark.sparkContext.accumulator(0)
    check_requests = answering.check_requests

    def count_rows(batches):
        for batch in batches:
            parsed_count.add(len(batch))
            yield batch

    monkeypatch.setattr(
        answering,
        "check_requests",
        lambda df: check_requests(df.mapInArrow(count_rows, df.schema)),
    )
    requests = builders.town_requests()
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    write_parquet(input_dir / "a.parquet", REQUEST_SCHEMA, requests)
    stream = readers.stream_requests(spark, str(input_dir))
    start_response_stream(
        model_dir, stream, output, trigger=AVAILABLE_NOW
    ).awaitTermination()
    assert (
        parsed_count.value
        == len(requests)
        == ResponseTable(spark, output).read().count()
    )


def test_late_request_uses_model_version_as_of_received_time(
    spark, forecaster, tmp_path
):
    store = ModelStore(spark, str(tmp_path / "model"))
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    may = datetime(2025, 5, 1)
    june = datetime(2025, 6, 1)
    epsilon = timedelta(microseconds=1)

    def publish_and_serve(ratio, published_at, arrivals):
        profile = forecaster.profile.withColumn(RATIO, F.lit(ratio))
        store.publish(
            replace(forecaster, profile=profile, forest=None), published_at=published_at
        )
        requests = [
            (request_id, received_at, "1", timestamp, None)
            for request_id, received_at, timestamp in arrivals
        ]
        write_parquet(input_dir / f"{ratio}.parquet", REQUEST_SCHEMA, requests)
        stream = readers.stream_requests(spark, str(input_dir))
        query = start_response_stream(
            store.folder, stream, output, as_received=True, trigger=AVAILABLE_NOW
        )
        query.awaitTermination()

    day = "2025-07-04"
    publish_and_serve(
        0.25, may, [(1, may - epsilon, day), (2, LAST_YEAR, None), (3, may, day)]
    )
    publish_and_serve(
        0.75, june, [(4, june, f"{day}T08:00"), (5, june - epsilon, f"{day}T08:00")]
    )
    assert_same_rows(
        ResponseTable(spark, output)
        .read()
        .select("request_id", "version", "status", PROBABILITY),
        [
            (1, None, "not_ready", None),
            (2, None, "invalid_request", None),
            (3, 1, "ok", 0.5),
            (4, 2, "ok", 0.75),
            (5, 1, "ok", 0.25),
        ],
    )


def test_streams_do_not_start_without_model(spark, tmp_path):
    stream = readers.stream_requests(spark, str(tmp_path))
    model_dir = str(tmp_path / "model")
    output = str(tmp_path / "out")
    with pytest.raises(NoModelError):
        start_response_stream(model_dir, stream, output)
    with pytest.raises(SourceError):
        start_service(SourcePaths.in_folder(str(tmp_path)), model_dir, stream, output)
    assert not spark.streams.active


def test_retraining_is_skipped_when_sources_are_unchanged(spark, town_dir, tmp_path):
    retrainer = Retrainer(
        spark, SourcePaths.in_folder(town_dir), str(tmp_path), SMALL_FOREST
    )
    retrainer.refresh()
    retrainer.refresh()
    assert ModelStore(spark, str(tmp_path)).version().number == 1


def test_service_recovers_from_failed_retraining_and_serves_new_segment(
    spark, tmp_path
):
    data_dir = tmp_path / "data"
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    paths = SourcePaths.in_folder(
        builders.write_data_folder(data_dir, builders.generate_town_rows(3, counts=60))
    )
    store = ModelStore(spark, str(tmp_path / "model"))
    responses = ResponseTable(spark, output)
    input_dir.mkdir()

    def request_segment_four(request_id):
        request = (request_id, FRIDAY, "4", "2025-07-04", None)
        write_parquet(input_dir / f"{request_id}.parquet", REQUEST_SCHEMA, [request])
        wait_until(lambda: responses.ledger.has_batch(request_id))

    stream = readers.stream_requests(spark, str(input_dir))
    service = start_service(
        paths,
        store.folder,
        stream,
        output,
        settings=SMALL_FOREST,
        retrain_every="1 second",
    )
    try:
        write_parquet(data_dir / "weather_features.parquet", "row_no bigint", [])
        wait_until(lambda: not store.runs().filter("outcome = 'failed'").isEmpty())
        request_segment_four(0)
        builders.write_data_folder(data_dir, builders.generate_town_rows(4, counts=60))
        wait_until(lambda: store.version().number > 1)
        request_segment_four(1)
    finally:
        service.stop()
    actual = responses.read().select("request_id", F.col("version") > 1, "status")
    assert_same_rows(actual, [(0, False, "unknown_segment"), (1, True, "ok")])


def test_restarted_stream_uses_new_model_dir(spark, forecaster, tmp_path):
    input_dir = tmp_path / "inbox"
    output = str(tmp_path / "out")
    for index, ratio in enumerate((0.25, 0.75)):
        store = ModelStore(spark, f"{tmp_path}/model-{index}")
        profile = forecaster.profile.withColumn(RATIO, F.lit(ratio))
        store.publish(replace(forecaster, profile=profile, forest=None))
        request = (index, FRIDAY, "1", "2025-07-04T08:00", None)
        write_parquet(input_dir / f"{index}.parquet", REQUEST_SCHEMA, [request])
        stream = readers.stream_requests(spark, str(input_dir))
        start_response_stream(
            store.folder, stream, output, trigger=AVAILABLE_NOW
        ).awaitTermination()
    actual = ResponseTable(spark, output).read().select("request_id", PROBABILITY)
    assert_same_rows(actual, [(0, 0.25), (1, 0.75)])


def test_json_stream_responds_exactly_once_and_matches_batch_job(
    spark, forecaster, tmp_path, crash
):
    def build_message(message_id, received_at, *fields):
        body = {
            name: value for name, value in zip(BODY_FIELDS.values(), fields) if value
        }
        return message_id, received_at, json.dumps(body)

    store = ModelStore(spark, f"{tmp_path}/model")
    input_dir = tmp_path / "in"
    output = f"{tmp_path}/out"
    string_id_profile = forecaster.profile.withColumn(
        SEGMENT, F.format_string("A%d", SEGMENT)
    )
    store.publish(replace(forecaster, profile=string_id_profile))
    requests = [
        (req_id, ts, segment and f"A{segment}", *rest)
        for req_id, ts, segment, *rest in builders.town_requests()
    ]
    messages = [build_message(*request) for request in requests]
    overrides = {"precip_mm": 5.0}

    def start_query():
        stream = readers.stream_messages(spark, str(input_dir))
        return start_json_response_stream(
            store.folder,
            stream,
            output,
            overrides=overrides,
            iso_weekday=True,
            trigger=AVAILABLE_NOW,
        )

    write_parquet(
        input_dir / "a.parquet", MESSAGE_SCHEMA, messages[:100] + messages[:5]
    )
    crash(start_query)
    write_parquet(input_dir / "b.parquet", MESSAGE_SCHEMA, messages[50:])
    start_query().awaitTermination()

    requests_df = builders.table(spark, REQUEST_SCHEMA, requests)
    batch_responses = answer_requests(
        store.folder,
        requests_df,
        f"{tmp_path}/batch",
        context=overrides,
        iso_weekday=True,
    )
    expected = batch_responses.withColumn("status", status_code(F.col("status")))
    assert_same_rows(JsonResponseTable(spark, output).read(), expected)
    lines = spark.read.text(f"{output}/batch-*/responses").collect()
    assert {len(json.loads(line.value)) for line in lines} == {7}
