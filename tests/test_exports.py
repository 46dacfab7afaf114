"""Tests for reading CSV exports. The malformed lines are synthetic."""

import os
from datetime import UTC, datetime

import pytest
from pyspark.errors import StreamingQueryException

from kerbsight.errors import SourceError
from kerbsight.jobs.preparation import build_training_table, load_exports
from kerbsight.operators.cleaning import training_table
from kerbsight.operators.csv_lines import parse_lines
from kerbsight.schemas import FEEDS, OBSERVATIONS, TRAINING_COLUMNS, WEATHER
from kerbsight.sources import exports
from kerbsight.sources.exports import read_delivery, read_export, read_inferred_export
from kerbsight.sources.sinks import read_result
from kerbsight.sources.tables import SourcePaths
from kerbsight.streaming.readers import stream_export
from tests import builders
from tests.builders import (
    FRIDAY,
    NAN,
    SourceRows,
    count,
    weather_reading,
    road,
    write_export,
)
from tests.comparison import assert_same_rows, physical_plan

TIMESTAMP_TEXT = str(FRIDAY)
HEADER = "road_segment_id,timestamp,max_capacity,occupied,available"

COUNT_LINES = {
    f"0,1,{TIMESTAMP_TEXT},5,2,3": (1, FRIDAY, 5, 2, 3),
    f'"0","+01","{TIMESTAMP_TEXT}.000000","5","-2","3"': (1, FRIDAY, 5, -2, 3),
    f'"an ""index"", quoted",1,{TIMESTAMP_TEXT},5,2,3': (1, FRIDAY, 5, 2, 3),
    f'0,{-(2**63)},null,"null",,""': (-(2**63), None, None, None, None),
    f"0,{2**63},{TIMESTAMP_TEXT},5,2,3": None,
    f"0,1,{TIMESTAMP_TEXT},{2**31},2,3": None,
    f"0,1,{TIMESTAMP_TEXT},5,2,NULL": None,
    f"0,1,{TIMESTAMP_TEXT},5,2.0,3": None,
    f"0,1,{TIMESTAMP_TEXT},5, 2,3": None,
    f"0,1,{TIMESTAMP_TEXT},5,２,3": None,
    f'0,1,{TIMESTAMP_TEXT},5,"2,3"': None,
    f'0,1,{TIMESTAMP_TEXT},5,2,"1': None,
    f"0,1,{TIMESTAMP_TEXT},5,2": None,
    f"0,1,{TIMESTAMP_TEXT},5,2,3,": None,
    f"0,1,{TIMESTAMP_TEXT},5,2,3\n": None,
    f"0,1,{TIMESTAMP_TEXT}.1234567,5,2,3": None,
    "0,1,2025-02-29 08:00:00,5,2,3": None,
    "0,1,2025-07-04T08:30:00,5,2,3": None,
    "0,1,2025-07-04 24:00:00,5,2,3": None,
    '"' + 'x""' * 50_000: None,
}
DOUBLE_TEXTS = {"1": 1.0, "-1.": -1.0, "+.5": 0.5, "2E-1": 0.2, "NaN": NAN}
INVALID_DOUBLE_TEXTS = ["nan", "Infinity", "1d", "0x1p3", ".", "1e", "n/a"]


def parse_feed_lines(spark, feed, lines):
    lines_df = builders.table(spark, "line int, raw_line string", enumerate(lines))
    return parse_lines(lines_df, feed).select("line", "well_formed", *feed.columns)


def write_exports(export_dir, rows: SourceRows) -> SourcePaths:
    paths = map(
        write_export, (export_dir / f"{feed.name}.csv" for feed in FEEDS), FEEDS, rows
    )
    return SourcePaths(*paths, format="csv")


def test_line_parses_fully_or_yields_all_nulls(spark):
    expected = [
        (line_id, values is not None, *(values or [None] * 5))
        for line_id, values in enumerate(COUNT_LINES.values())
    ]
    assert_same_rows(parse_feed_lines(spark, OBSERVATIONS, COUNT_LINES), expected)


def test_only_decimal_numbers_and_nan_parse_as_doubles(spark):
    texts = [*DOUBLE_TEXTS, *INVALID_DOUBLE_TEXTS]
    parsed_df = parse_feed_lines(
        spark, WEATHER, [f"0,1,{TIMESTAMP_TEXT},{text},0,0" for text in texts]
    )
    expected = [
        (n, text in DOUBLE_TEXTS, DOUBLE_TEXTS.get(text))
        for n, text in enumerate(texts)
    ]
    assert_same_rows(parsed_df.select("line", "well_formed", "temp_c"), expected)


def test_read_export_supports_crlf_and_subdirectories(spark, tmp_path):
    lines = [f"0,1,{TIMESTAMP_TEXT},5,2,3\r", "", f"0,3,{TIMESTAMP_TEXT},5,2,3\x1f4"]
    write_export(tmp_path / "a.csv", OBSERVATIONS, lines)
    write_export(tmp_path / "later" / "b.csv", OBSERVATIONS, [count(2)])
    df = read_export(spark, OBSERVATIONS, str(tmp_path))
    assert_same_rows(df, [(0, *count(1)), (0, *count(2))])


def test_delivery_time_uses_partition_path_or_falls_back_to_mtime(spark, tmp_path):
    write_export(
        tmp_path / "delivered_at=2025-03-09T02-30-00.5/a.csv", OBSERVATIONS, [count(1)]
    )
    unpartitioned_path = write_export(tmp_path / "b.csv", OBSERVATIONS, [count(2)])
    os.utime(unpartitioned_path, (0, FRIDAY.replace(tzinfo=UTC).timestamp()))
    df = read_delivery(spark, OBSERVATIONS, str(tmp_path))
    expected = [(1, datetime(2025, 3, 9, 2, 30, 0, 500_000)), (2, FRIDAY)]
    assert_same_rows(df.select("road_segment_id", "delivered_at"), expected)


def test_load_accounts_for_every_line_and_rerun_overwrites_tables(spark, tmp_path):
    output_dir = str(tmp_path / "clean")
    load_exports(
        spark, write_exports(tmp_path, SourceRows([count(9)], [road(9)])), output_dir
    )
    observations = [
        count(),
        count(),
        count(occupied=-1),
        count(at=None),
        "1,2,cut off",
        "",
    ]
    paths = write_exports(
        tmp_path, SourceRows(observations, [], [weather_reading(rain=NAN)])
    )
    assert_same_rows(
        load_exports(spark, paths, output_dir),
        [
            ("groundtruth", 5, 1, 1, 1, 2),
            ("road_features", 0, 0, 0, 0, 0),
            ("weather_features", 1, 0, 1, 0, 0),
        ],
    )
    assert_same_rows(
        read_result(spark, f"{output_dir}/groundtruth"), [count(), count(occupied=-1)]
    )
    assert read_result(spark, f"{output_dir}/road_features").isEmpty()


def test_feeds_without_files_report_zero_counts(spark, tmp_path):
    (tmp_path / "empty").mkdir()
    paths = SourcePaths(*[str(tmp_path / "empty")] * 3)
    report_df = load_exports(spark, paths, str(tmp_path / "clean"))
    assert_same_rows(report_df, [(feed.name, 0, 0, 0, 0, 0) for feed in FEEDS])


def test_missing_source_fails_load_before_any_write(spark, tmp_path):
    existing_path = write_export(tmp_path / "counts.csv", OBSERVATIONS, [count()])
    paths = SourcePaths(existing_path, existing_path, str(tmp_path / "absent"))
    with pytest.raises(SourceError, match="weather_features"):
        load_exports(spark, paths, str(tmp_path / "clean"))
    assert not (tmp_path / "clean").exists()


def test_csv_and_typed_sources_produce_same_training_table(spark, tmp_path):
    rows = builders.generate_town_rows(counts=50)
    result = build_training_table(
        spark, write_exports(tmp_path, rows), str(tmp_path / "table")
    )
    assert_same_rows(result.table, training_table(builders.sources(spark, rows)))


def test_schema_inference_allows_extra_columns_and_string_ids(spark, tmp_path):
    ts = datetime(2025, 3, 9, 2, 30)
    rows = SourceRows(
        [],
        [road("A7"), road("B2")],
        [weather_reading("A7", ts), weather_reading("B2", ts)],
    )
    paths = write_exports(tmp_path, rows)
    (tmp_path / "groundtruth.csv").write_text(
        ",available,occupied,max_capacity,timestamp,road_segment_id,sensor\n"
        f"0,3,2,5,{ts},A7,camera\n1,3,2,5,{ts},A7,camera\n2,3,2,5,{ts},B2,null\n"
    )
    inferred_csv_paths = SourcePaths(*map(paths.of, FEEDS), format="inferred_csv")
    training_df = build_training_table(
        spark, inferred_csv_paths, str(tmp_path / "table")
    ).table
    assert training_df.columns == [*TRAINING_COLUMNS, "sensor"]
    assert_same_rows(
        training_df, [(*count("A7", ts), *road()[1:], *weather_reading()[2:], "camera")]
    )


def test_blank_lines_and_repeated_headers_count_as_malformed(spark, tmp_path):
    observations = [count(), "   ", "\t", "", f",{HEADER}"]
    report_df = load_exports(
        spark,
        write_exports(tmp_path, SourceRows(observations)),
        str(tmp_path / "clean"),
    )
    assert_same_rows(
        report_df.filter("data_lines > 0"), [("groundtruth", 4, 3, 0, 0, 1)]
    )


def test_header_validation_ignores_quotes_and_case_but_enforces_order(spark, tmp_path):
    export_dir = tmp_path / "counts"
    line = f"0,1,{TIMESTAMP_TEXT},5,2,3"
    export_dir.mkdir()
    (export_dir / "a.csv").write_text(
        '\ufeff\n"","' + HEADER.upper().replace(",", '","') + f'"\n{line}'
    )
    assert_same_rows(read_export(spark, OBSERVATIONS, str(export_dir)), [(0, *count())])

    reordered_header = HEADER.replace("occupied,available", "available,occupied")
    (export_dir / "b.csv").write_text(f",{reordered_header}\n{line}")
    with pytest.raises(SourceError, match="must have the header.*b.csv"):
        read_export(spark, OBSERVATIONS, str(export_dir))
    writer = stream_export(spark, OBSERVATIONS, str(export_dir)).writeStream.trigger(
        availableNow=True
    )
    with pytest.raises(StreamingQueryException, match="must have the header.*b.csv"):
        writer.start(
            format="noop", checkpointLocation=str(tmp_path / "state")
        ).awaitTermination()


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    write_export(tmp_path / "a [1].csv", OBSERVATIONS, [count(1)])
    write_export(tmp_path / "header only.csv", OBSERVATIONS, [])
    (tmp_path / "b.csv").write_text(
        f',"AVAILABLE",Occupied,max_capacity,TimeStamp,road_segment_id\n0,"0",null,5,{TIMESTAMP_TEXT},{2**40}'
    )
    df = read_inferred_export(spark, OBSERVATIONS, str(tmp_path))
    assert df.dtypes == builders.sources(spark, SourceRows()).observations.dtypes
    assert_same_rows(
        df, [(0, *count(1)), (0, *count(2**40, occupied=None, available=0))]
    )


@pytest.mark.parametrize(
    "content, message",
    [
        (
            f",{HEADER}\n0,1,{TIMESTAMP_TEXT},5,2,3\n1,1,{TIMESTAMP_TEXT},5,NULL,3",
            "text in occupied, such as 'NULL'",
        ),
        (
            f",{HEADER.removesuffix(',available')}\n0,1,{TIMESTAMP_TEXT},5,2",
            "lacks the columns available",
        ),
    ],
)
def test_schema_inference_error_names_non_numeric_or_missing_column(
    spark, tmp_path, content, message
):
    write_export(tmp_path / "good.csv", OBSERVATIONS, [count()])
    (tmp_path / "bad.csv").write_text(content)
    with pytest.raises(SourceError, match=message):
        read_inferred_export(spark, OBSERVATIONS, str(tmp_path))


def test_headers_are_read_without_sorting(spark, tmp_path):
    file_contents = {
        "a.csv": "z,y\n1,2\n3,4\n",
        "b.csv": "\n\ny,z\n2,1\n",
        "empty.csv": "\n",
    }
    for name, text in file_contents.items():
        (tmp_path / name).write_text(text)
    headers_df = exports._read_headers(spark.read.text(str(tmp_path)))
    assert "Sort" not in physical_plan(headers_df)
    headers_by_file = {
        os.path.basename(path): header for path, header in headers_df.collect()
    }
    assert headers_by_file == {"a.csv": "z,y", "b.csv": "y,z"}
