"""Fuzz the three text parsers against plain Python references, using mutated synthetic input."""

import json
import random
import re
from datetime import datetime

from kerbsight.operators.csv_lines import infer_column_types, parse_archive
from kerbsight.operators.requests import (
    BODY_FIELDS,
    parse_and_validate_bodies,
    check_requests,
)
from kerbsight.schemas import COLUMN_TYPES, MESSAGE_SCHEMA, REQUEST_SCHEMA, WEATHER
from tests.builders import ARCHIVE_SCHEMA, FRIDAY, numbered_requests, table
from tests.comparison import assert_same_rows

NUM_FUZZ_CASES = 4000


def mutate_texts(seed_texts: list[str], alphabet: str) -> list[str]:
    """Return copies with up to two random edits: insert, replace or delete a character, or truncate."""
    rng, texts = random.Random(11), []
    for _ in range(NUM_FUZZ_CASES):
        text = rng.choice(seed_texts)
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(text))
            num_removed = rng.choice([0, 0, 1, 1, 1, len(text)])
            text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + num_removed :]
        texts.append(text)
    return texts


def reference_parse_timestamp(text: str) -> datetime | None:
    try:
        return None if text[11:13] == "24" else datetime.fromisoformat(text)
    except ValueError:
        return None


def reference_parse_value(text: str, data_type: str):
    if data_type == "timestamp_ntz":
        format_match = re.fullmatch(
            r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?", text, re.ASCII
        )
        return reference_parse_timestamp(text) if format_match else None
    if data_type == "double":
        format_match = re.fullmatch(
            r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN", text, re.ASCII
        )
        return float(text) if format_match else None
    limit = 2**31 if data_type == "int" else 2**63
    return (
        int(text)
        if re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
        else None
    )


def reference_split_fields(line: str) -> list[str | None]:
    fields, rest = [], line + ","
    while rest:
        quoted = re.match(r'"((?:[^"]|"")*)",', rest)
        text, rest = (quoted[1], rest[quoted.end() :]) if quoted else rest.split(",", 1)
        fields.append(None if text in ("", "null") else text)
    return fields


def weather_archive(spark):
    seed_lines = [
        "7,9223372036854775807,2024-02-29 23:59:59.12345,-1.5e1,.5,NaN",
        '"7","2147483647","2025-07-04 08:30:00","20.0",null,""',
    ]
    lines = [line for line in mutate_texts(seed_lines, '0369,"+-.e :\\７') if line]
    rows = [(n, n, FRIDAY, WEATHER.name, 2, line) for n, line in enumerate(lines)]
    return [reference_split_fields(line)[1:] for line in lines], table(
        spark, ARCHIVE_SCHEMA, rows
    )


def test_csv_parsing_matches_reference(spark):
    split_lines, archive_df = weather_archive(spark)
    types = [COLUMN_TYPES[name] for name in WEATHER.columns]
    expected = []
    for line_id, fields in enumerate(split_lines):
        values = [
            text and reference_parse_value(text, data_type)
            for text, data_type in zip(fields, types)
        ]
        is_well_formed = len(fields) == len(types) and values.count(
            None
        ) == fields.count(None)
        expected.append(
            (
                line_id,
                is_well_formed,
                *(values if is_well_formed else [None] * len(types)),
            )
        )
    parsed_df = parse_archive(archive_df).select(
        "line_id", "well_formed", *WEATHER.columns
    )
    assert_same_rows(parsed_df, expected)


def test_type_inference_matches_reference(spark):
    split_lines, archive_df = weather_archive(spark)
    types = ("int", "bigint", "double", "timestamp_ntz")
    expected = []
    for line_id, fields in enumerate(split_lines):
        if len(fields) == len(WEATHER.columns):
            for name, text in zip(WEATHER.columns, fields):
                matching_types = [
                    data_type
                    for data_type in types
                    if text and reference_parse_value(text, data_type) is not None
                ]
                inferred_type = [*matching_types, "string"][0].removesuffix("_ntz")
                is_mismatch = (
                    text is not None and COLUMN_TYPES[name] not in matching_types
                )
                expected.append(
                    (
                        line_id,
                        name,
                        int(text is not None),
                        inferred_type,
                        int(is_mismatch),
                    )
                )
    assert_same_rows(infer_column_types(archive_df).drop("feed"), expected)


def test_request_field_parsing_matches_reference(spark):
    segments = mutate_texts([" +007\t", "-9223372036854775808"], "09+-. \n\x0b\x1c７")
    timestamps = mutate_texts(
        ["2024-02-29T23:59:59.12345+02:00", "2025-07-04 08:30Z", "2025-07-04"],
        "0369T Z+-:.\n",
    )
    pattern = r"(\d{4}-\d\d-\d\d)(?:([T ]\d\d:\d\d(?::\d\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)?"
    expected = []
    for request_id, (segment, ts) in enumerate(zip(segments, timestamps)):
        format_match = re.fullmatch(pattern, ts, re.ASCII)
        wall_time = format_match and reference_parse_timestamp(
            "".join(format_match.groups(""))
        )
        expected.append(
            (
                request_id,
                reference_parse_value(segment.strip(" \t\n\r\x0b\x0c"), "bigint"),
                wall_time,
            )
        )
    requests_df = table(
        spark,
        REQUEST_SCHEMA,
        numbered_requests(zip(segments, timestamps, [None] * NUM_FUZZ_CASES)),
    )
    validated_df = check_requests(requests_df).select(
        "request_id", "segment_number", "wall_time"
    )
    assert_same_rows(validated_df, expected)


def test_json_body_parsing_matches_reference(spark):
    def reference_parse_body(payload: str) -> tuple:
        try:
            body = json.loads(payload)
        except ValueError:
            body = None
        if not isinstance(body, dict):
            return None, None, "bad_json"
        if not all(
            isinstance(body.get(field, ""), str) for field in BODY_FIELDS.values()
        ):
            return None, None, "bad_type"
        return body.get("road_segment_id"), body.get("timestamp"), None

    seed_payloads = [
        '{"road_segment_id": "7\\u00e4\\n", "x": [1.5e3, {"timestamp": null}], "timestamp": ""}',
        '{"road_segment_id":70,"y":-0.1}',
        '{"timestamp":"{}"} ',
    ]
    payloads = mutate_texts(seed_payloads, "{}[]\",:\\ \t\n\x0c01.-+e'/")
    messages_df = table(
        spark, MESSAGE_SCHEMA, [(n, FRIDAY, text) for n, text in enumerate(payloads)]
    )
    parsed_df = parse_and_validate_bodies(messages_df).selectExpr(
        "message_id",
        "road_segment_id",
        "requested_time",
        "if(problem IN ('bad_json', 'bad_type'), problem, NULL)",
    )
    assert_same_rows(
        parsed_df, [(n, *reference_parse_body(text)) for n, text in enumerate(payloads)]
    )
