"""Tests for request validation. The malformed IDs, timestamps and bodies are synthetic."""

from datetime import datetime

from kerbsight.operators.requests import parse_and_validate_bodies, check_requests
from kerbsight.schemas import MESSAGE_SCHEMA, REQUEST_FIELDS, REQUEST_SCHEMA
from tests.builders import FRIDAY, numbered_requests, table
from tests.comparison import assert_same_rows

REQUEST_TIMESTAMP = "2025-07-04T08:30"

SEGMENT_ID_CASES = {
    "007": 7,
    " \t+7\r\n": 7,
    "-0": 0,
    "0" * 40 + "7": 7,
    str(2**63 - 1): 2**63 - 1,
    **dict.fromkeys(
        [str(2**63), "7.0", "7 7", "７", "\u00a07", "1e3", "+", "", "Mill Lane"]
    ),
}
TIMESTAMP_CASES = {
    "2025-07-04": datetime(2025, 7, 4),
    "2025-07-04 08:30": FRIDAY,
    "2025-07-04T08:30Z": FRIDAY,
    "2025-07-04T08:30:00-05:30": FRIDAY,
    "2024-02-29T23:59:59.999999": datetime(2024, 2, 29, 23, 59, 59, 999_999),
    "2025-03-09T02:30": datetime(2025, 3, 9, 2, 30),
    **dict.fromkeys(
        ["2025-02-29", "0000-01-01", "2025-7-4", "2025-07", "08:30", "", None]
    ),
    **dict.fromkeys(
        f"2025-07-04{suffix}" for suffix in ["Z", "T", "T08", "T24:00", "t08:30", "\n"]
    ),
    **dict.fromkeys(
        REQUEST_TIMESTAMP + suffix
        for suffix in [":60", ":00.", ":00.1234567", ".5", "+02", " "]
    ),
}

VALID_JSON_FIELDS = f'"road_segment_id": "7", "timestamp": "{REQUEST_TIMESTAMP}"'
REQUEST_BODY_CASES = {
    f"\n {{ {VALID_JSON_FIELDS} }}\t": ("7", REQUEST_TIMESTAMP, "inactive", None),
    f'{{"x": {{"driver_profile": 1}}, {VALID_JSON_FIELDS}}}': (
        "7",
        REQUEST_TIMESTAMP,
        "inactive",
        None,
    ),
    f'{{"driver_\\u0070rofile": "\\u0061ctive", {VALID_JSON_FIELDS}}}': (
        "7",
        REQUEST_TIMESTAMP,
        "active",
        None,
    ),
    f'{{{VALID_JSON_FIELDS}, "driver_profile": "active "}}': (
        "7",
        REQUEST_TIMESTAMP,
        "active ",
        "bad_profile",
    ),
    '{"road_segment_id": "null"}': ("null", None, "inactive", "bad_time"),
    '{"Road_Segment_Id": "7"}': (None, None, "inactive", "missing_segment"),
}
NON_STRING_JSON_VALUES = ["7", "null", "true", '["active"]', '{"a": "b"}']
MALFORMED_BODIES = [
    *(
        None,
        "",
        " ",
        "null",
        "7",
        '"{}"',
        f"[{{{VALID_JSON_FIELDS}}}]",
        "{'a': 'b'}",
        '{"a": NaN}',
        "{a: 1}",
    ),
    *(
        f"{{{VALID_JSON_FIELDS}{suffix}"
        for suffix in ["", ",}", "} x", "}{}", "},{}", "}]", '},"x"]', "} // note"]
    ),
]


def build_checked_requests(spark, fields):
    return check_requests(table(spark, REQUEST_SCHEMA, numbered_requests(fields)))


def test_segment_id_parses_as_padded_integer_or_null_without_error(spark):
    checked_df = build_checked_requests(
        spark, [(raw_id, REQUEST_TIMESTAMP, None) for raw_id in SEGMENT_ID_CASES]
    )
    expected = [
        (raw_id, parsed_id, None) for raw_id, parsed_id in SEGMENT_ID_CASES.items()
    ]
    assert_same_rows(
        checked_df.select("road_segment_id", "segment_number", "problem"), expected
    )


def test_timestamp_parses_as_wall_clock_time(spark):
    checked_df = build_checked_requests(
        spark, [("7", raw_ts, None) for raw_ts in TIMESTAMP_CASES]
    )
    expected = [
        (raw_ts, parsed_ts, None if parsed_ts else "bad_time")
        for raw_ts, parsed_ts in TIMESTAMP_CASES.items()
    ]
    assert_same_rows(
        checked_df.select("requested_time", "wall_time", "problem"), expected
    )


def test_validation_reports_first_error_and_preserves_valid_fields(spark):
    fields = [
        (None, "x", "active"),
        ("7", "x", "Active"),
        ("7", REQUEST_TIMESTAMP, ""),
        ("7", REQUEST_TIMESTAMP, "standard"),
    ]
    checked_df = build_checked_requests(spark, fields).select(
        "segment_number", "hour", "search_depth", "problem"
    )
    expected = [
        (None, None, 10, "missing_segment"),
        (7, None, None, "bad_time"),
        (7, 8, None, "bad_profile"),
        (7, 8, 5, None),
    ]
    assert_same_rows(checked_df, expected)


def test_parsing_requires_single_json_object_with_string_fields_and_deduplicates(spark):
    null_fields = (None, None, None)
    wrong_type_bodies = [
        f'{{{VALID_JSON_FIELDS}, "driver_profile": {value}}}'
        for value in NON_STRING_JSON_VALUES
    ]
    cases = {
        **REQUEST_BODY_CASES,
        **dict.fromkeys(wrong_type_bodies, (*null_fields, "bad_type")),
        **dict.fromkeys(MALFORMED_BODIES, (*null_fields, "bad_json")),
    }
    messages = [
        (message_id, FRIDAY, payload) for message_id, payload in enumerate(cases)
    ]
    parsed_df = parse_and_validate_bodies(table(spark, MESSAGE_SCHEMA, messages * 2))
    expected = [
        (message_id, *expected_fields)
        for message_id, expected_fields in enumerate(cases.values())
    ]
    assert_same_rows(
        parsed_df.select("message_id", *REQUEST_FIELDS, "problem"), expected
    )


def test_unknown_fields_are_ignored_but_must_be_valid_json(spark):
    valid_fragments = [
        '"x": ' + "9" * 1001,
        '"x": ' + '[{"timestamp":' * 999 + "-0.5e+3" + "}]" * 999,
        f'"{"n" * 50_001}": null',
        '"x": {"a": 1, "a": [true, {}, [], "\\u00e9\\""]}',
    ]
    malformed_fragments = [
        '"y": 01',
        '"y": [1,]',
        '"y": [}',
        '"y" 1',
        '"y": s',
        '"y": "\t"',
        '"y": 1} {"z": 2',
        "",
    ]
    cases = {
        **dict.fromkeys(valid_fragments, ("7", "inactive", None)),
        f'{valid_fragments[0]}, "driver\\u005fprofile": "\\u0061ctive"': (
            "7",
            "active",
            None,
        ),
        f'"driver_profile": {"9" * 1001}': (None, None, "bad_type"),
        **{
            f"{valid_fragments[0]}, {fragment}": (None, None, "bad_json")
            for fragment in malformed_fragments
        },
    }
    messages = [
        (n, FRIDAY, f" {{{VALID_JSON_FIELDS}, {fragment}}}\n")
        for n, fragment in enumerate(cases)
    ]
    parsed_df = parse_and_validate_bodies(table(spark, MESSAGE_SCHEMA, messages))
    actual_df = parsed_df.select(
        "message_id", "road_segment_id", "driver_profile", "problem"
    )
    assert_same_rows(
        actual_df,
        [(n, *expected_fields) for n, expected_fields in enumerate(cases.values())],
    )
