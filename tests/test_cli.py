import json

import pytest

from kerbsight.cli import STORED_TABLES, main
from kerbsight.schemas import FEEDS, MESSAGE_SCHEMA, REQUEST_SCHEMA
from kerbsight.sources.sinks import read_result, result_path
from tests import builders
from tests.builders import FRIDAY

ROWS = builders.generate_town_rows(segments=3, counts=40)
FOREST_ARGS = "--trees 2 --depth 2"
PATH_ARGS = (
    "--groundtruth {0}/groundtruth --road-features {0}/road_features "
    "--weather-features {0}/weather_features"
)
REQUEST_ARGS = "--input {inputs}/requests"
PARQUET = PATH_ARGS.format("{inputs}/parquet")
CSV = PATH_ARGS.format("{inputs}/csv")


@pytest.fixture(scope="module")
def inputs(tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inputs")
    for feed, rows in zip(FEEDS, ROWS):
        builders.write_export(input_dir / "csv" / feed.name / "a.csv", feed, rows)
        path = input_dir / "parquet" / feed.name / "a.parquet"
        builders.write_parquet(
            path, builders.raw_schema(feed), builders.with_row_index(rows)
        )
    requests = builders.town_requests()[:5]
    builders.write_parquet(
        input_dir / "requests" / "a.parquet", REQUEST_SCHEMA, requests
    )
    builders.write_parquet(
        input_dir / "messages" / "a.parquet", MESSAGE_SCHEMA, [(1, FRIDAY, "{}")]
    )
    return input_dir


@pytest.fixture
def run(spark, inputs, model_dir, town_dir, tmp_path):
    paths = {
        "inputs": inputs,
        "model": model_dir,
        "town": town_dir,
        "out": tmp_path / "out",
    }
    return lambda command: main([arg.format(**paths) for arg in command.split()])


def test_status_is_ready_after_refresh(run, capsys):
    assert run("status --model-dir {out}") == 1
    assert json.loads(capsys.readouterr().out)["last_trained_at_utc"] is None
    assert (
        run(
            f"refresh {PARQUET} --deliveries {{inputs}}/csv {FOREST_ARGS} --model-dir {{out}}"
        )
        == 0
    )
    assert run("status --model-dir {out}") == 0
    assert json.loads(capsys.readouterr().out)["model_ready"] is True


def test_ask_prints_json_response(run, capsys):
    assert (
        run("ask --model-dir {model} 3 2025-07-04 --profile standard --assume temp_c=5")
        == 0
    )
    response = json.loads(capsys.readouterr().out)
    assert response["road_segment_id"] == "3" and len(response["top_alternatives"]) == 5


def test_expected_error_logs_message_and_exits_nonzero(run, caplog):
    assert run("ask --model-dir {out} 3 2025-07-04") == 1
    assert "no model has been published" in caplog.text


@pytest.mark.parametrize(
    ("line", "result", "row_count"),
    [
        (f"load-exports {CSV}", "road_features", 3),
        (f"quarantine {PARQUET} --deliveries {{inputs}}/csv", "groundtruth", 40),
        (f"backtest {PARQUET} {FOREST_ARGS} --cutoff 2026-01-01", "", 0),
        (f"answer --model-dir {{model}} {REQUEST_ARGS}", "", 5),
        (
            "forecast-week --model-dir {model} --week-start 2025-06-30",
            "2025-06-30",
            14 * 168,
        ),
    ],
)
def test_batch_commands_write_their_result(
    spark, run, tmp_path, line, result, row_count
):
    assert run(line + " --output {out}") == 0
    assert read_result(spark, str(tmp_path / "out" / result)).count() == row_count


def test_commands_can_be_chained(spark, run, tmp_path):
    assert run(f"build-training-table {CSV} --format csv --output {{out}}/table") == 0
    assert (
        run("score --model-dir {model} --input {out}/table --output {out}/scored") == 0
    )
    assert (
        run(
            "answer-json --model-dir {model} --input {inputs}/messages --output {out}/json"
        )
        == 0
    )
    assert run("report valid_roads {town} --save-to {out}/roads") == 0
    assert read_result(spark, f"{tmp_path}/out/scored").count() == 40
    assert (
        spark.read.json(result_path(spark, f"{tmp_path}/out/json")).first().status_code
        == 422
    )
    assert read_result(spark, f"{tmp_path}/out/roads").count() == 14


@pytest.mark.parametrize(
    ("line", "kind"),
    [
        (
            "add-observations --input {inputs}/csv/groundtruth --format csv",
            "observations",
        ),
        ("add-roads --input {inputs}/parquet/road_features", "roads"),
        (f"extend-training-table {PARQUET}", "training-table"),
        (f"update-profile {PARQUET}", "profile"),
        ("stream-weather --input {inputs}/csv/weather_features --once", "weather"),
        (f"stream-training-table {PARQUET} --once", "training-table"),
        (f"stream-profile {PARQUET} --once", "profile"),
        ("stream-traffic --input {inputs}/messages --once", "traffic"),
        (f"stream-answers --model-dir {{model}} {REQUEST_ARGS} --once", "responses"),
        (
            f"serve {PARQUET} {FOREST_ARGS} --model-dir {{out}}-model {REQUEST_ARGS} --once",
            "responses",
        ),
    ],
)
def test_stored_tables_are_populated_and_can_be_compacted(
    spark, run, tmp_path, line, kind
):
    assert run(line + " --output {out}") == 0
    assert run(f"compact {kind} --output {{out}}") == 0
    assert not STORED_TABLES[kind](spark, str(tmp_path / "out")).read().isEmpty()
