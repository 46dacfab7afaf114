"""Check the reports against hand-calculated results for a dozen synthetic rows.

All observations but one fall on Fridays between 08:00 and 09:00. Segment 1 has two full training
rows and one free row, so its ratio is 2/3. Segment 2 has two road records, so the join duplicates
its single free training row. Segment 6 has a single full training row. Segment 3 has no valid road
record, segment 4 has no valid weather reading, and segment 5 has only a test row.
"""

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from itertools import count as integers

import pytest

from kerbsight.plans.catalog import named_queries
from tests import builders
from tests.builders import NAN, SourceRows, count, weather_reading, road
from tests.comparison import assert_same_rows

APRIL_4, APRIL_11, MAY_2, MAY_9 = (
    datetime(2025, *month_day, 8) for month_day in ((4, 4), (4, 11), (5, 2), (5, 9))
)
HOUR = timedelta(hours=1)


def find_key_in_split(
    split: str, segment: int, hour_start: datetime
) -> tuple[int, datetime]:
    """Return the hour's first (segment, timestamp) key that hashes to `split` (train or test)."""
    for ts in (hour_start + timedelta(seconds=n) for n in integers()):
        epoch_micros = (ts - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        bucket = (
            int(
                hashlib.md5(f"42|{segment}|{epoch_micros}".encode()).hexdigest()[:8], 16
            )
            % 10_000
        )
        if (bucket < 8000) == (split == "train"):
            return segment, ts


FULL, FREE = (5, 5, 0), (5, 2, 3)
MATCHED = [
    (*find_key_in_split("train", 1, APRIL_4), *FULL),
    (*find_key_in_split("train", 1, APRIL_11), *FREE),
    (*find_key_in_split("train", 1, MAY_2), 5, 4, 0),
    (*find_key_in_split("test", 1, MAY_2), *FREE),
    (*find_key_in_split("test", 1, MAY_9), *FULL),
    (*find_key_in_split("test", 1, MAY_9 + HOUR), *FREE),
    (*find_key_in_split("train", 2, APRIL_4), *FREE),
    (*find_key_in_split("test", 2, MAY_2), *FULL),
    (3, APRIL_4, *FREE),
    (*find_key_in_split("test", 5, MAY_2), *FREE),
    (*find_key_in_split("train", 6, APRIL_4), 0, 0, 0),
]
SOURCES = SourceRows(
    [
        *MATCHED,
        MATCHED[0],
        count(4, APRIL_4),
        count(7, occupied=9),
        count(None),
        count(None, None),
    ],
    [
        road(1),
        road(1),
        road(2),
        road(2, office=3.0),
        road(4),
        road(5),
        road(6),
        road(3, office=NAN),
    ],
    [
        *(weather_reading(*row[:2]) for row in MATCHED),
        weather_reading(4, APRIL_4, temp=50.0),
    ],
)
REQUESTS = [
    (1, APRIL_4 - HOUR, "1", "2025-05-02T08:15", "standard"),
    (2, APRIL_4, "001", "2025-05-02T08:59", "active"),
    (3, APRIL_4 + HOUR, "6", "2025-05-09T08:00", "standard"),
    (4, APRIL_11, "2", "2025-05-09T09:00", None),
    (5, MAY_2, "1", "never", None),
    *(
        (6 + n, MAY_2, raw_id, "2025-05-02", None)
        for n, raw_id in enumerate(["x", "3", "4", "5", "7"])
    ),
    (11, MAY_9, "x", "2025-05-02", None),
]
RUNS = [
    (1, APRIL_4 - HOUR, APRIL_4, "published", None),
    (2, APRIL_4, APRIL_4 + HOUR / 2, "failed", "made-up error"),
    (3, APRIL_4, APRIL_11 - HOUR, "published", None),
    (4, APRIL_4, APRIL_11 - HOUR, "published", None),
]

# Report name -> (filter condition, expected rows after filtering).
EXPECTED_REPORTS = {
    "row_audit": (
        "true",
        [
            *zip(
                ["groundtruth"] * 4,
                ("raw", "complete", "clean", "valid"),
                (16, 14, 13, 12),
            ),
            *zip(["road_features"] * 3, ("raw", "complete", "clean"), (8, 7, 6)),
            *zip(
                ["weather_features"] * 4,
                ("raw", "complete", "clean", "valid"),
                (12, 12, 12, 11),
            ),
            ("training_table", "with_roads", 13),
            ("training_table", "final", 12),
        ],
    ),
    "join_losses": (
        "road_segment_id < 5",
        [
            (1, 6, 0, 0, 6, 0, 6),
            (2, 2, 0, 0, 2, 2, 4),
            (3, 1, 1, 0, 0, 0, 0),
            (4, 1, 0, 1, 0, 0, 0),
        ],
    ),
    "key_conflicts": ("true", [("road_features", 2, None, 2, "office")]),
    "column_completeness": (
        "null_count + nan_count + sole_gap_count > 0",
        [
            ("groundtruth", "road_segment_id", 16, 2, 0, 1),
            ("groundtruth", "observed_at", 16, 1, 0, 0),
            ("road_features", "office", 8, 0, 1, 1),
        ],
    ),
    "doubtful_labels": (
        "full_rows > 0",
        [(1, 6, 1, 3, 0, 1), (2, 2, 0, 1, 0, 0), (6, 1, 0, 1, 1, 0)],
    ),
    # The six training rows have `office` values 1, 1, 1, 1, 3, 1 and labels 1, 0, 1, 0, 0, 1.
    "feature_stats": (
        "feature IN ('hour', 'office')",
        [
            ("hour", 2, 6, 8.0, 8.0, 8.0, 0.0, None),
            ("office", 15, 6, 1.0, 3.0, 4 / 3, math.sqrt(2 / 3), -1 / math.sqrt(5)),
        ],
    ),
    "profile_drift": (
        "true",
        [(1, 1, 3, 1 / 2, 2 / 3, 1 / 6), (2, 1, 2, 0.0, 1.0, 1.0)],
    ),
    # Segment 1's full test row ties with one free row and ranks above the other, which scores 0.5.
    "segment_auc": (
        "true",
        [
            (1, 3, 1, 1, 0.75, (4 / 9 + 1 / 9 + 1 / 4) / 3),
            (2, 2, 2, 0, None, 1.0),
            (5, 1, 0, 1, None, 0.25),
        ],
    ),
    "calibration_table": (
        "true",
        [
            (0, False, 2, 2, 0.0, 1.0),
            (5, True, 2, 0, 0.5, 0.0),
            (6, False, 2, 1, 2 / 3, 0.5),
        ],
    ),
    # In May, two full rows and all three free rows score 0.5; the other two full rows score 0.
    "rolling_backtest": ("true", [(date(2025, 5, 1), 5, 7, 2, 0.25, (5 / 4 + 2) / 7)]),
    "request_model_version": (
        "request_id <= 4",
        [
            (1, APRIL_4 - HOUR, False, None, None, None),
            (2, APRIL_4, True, 1, APRIL_4, 0),
            (3, APRIL_4 + HOUR, True, 1, APRIL_4, 3600),
            (4, APRIL_11, True, 4, APRIL_11 - HOUR, 3600),
        ],
    ),
    "frequent_targets": (
        "true",
        [(1, 2, 1), *((segment, 1, segment) for segment in range(2, 8))],
    ),
    "unknown_segments": (
        "true",
        [
            ("x", 2, MAY_9, "not_a_number"),
            ("7", 1, MAY_2, "no_observation"),
            ("3", 1, MAY_2, "no_road_row"),
            ("4", 1, MAY_2, "no_weather"),
            ("5", 1, MAY_2, "only_test_rows"),
        ],
    ),
    "fallback_usage": ("true", [(6, 8, 3, 0, 1, 0.0), (6, 9, 1, 1, 0, 1.0)]),
    # The alternatives are segments 2 and 6 for requests 1 and 2, and segments 2 and 1 for request 3.
    "alternative_load": (
        "true",
        [(2, 3, 3, MAY_2, 2), (6, 2, 0, MAY_2, 2), (1, 1, 0, MAY_9, 1)],
    ),
    "answer_outcomes": ("true", [(1, 1, 0.5, 2, 0.5), (2, 1, 0.5, 2, 0.5)]),
    "alternative_outcomes": ("true", [(1, 3, 2, 0.0, 1.0), (2, 3, 1, 0.5, 1.0)]),
}


@pytest.fixture(scope="module")
def comparisons(spark, tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("by-hand")
    data_dir = builders.write_data_folder(
        tmp_dir, SOURCES, requests=REQUESTS, training_runs=RUNS
    )

    def assert_report_matches(name):
        condition, expected = EXPECTED_REPORTS[name]
        assert_same_rows(
            named_queries()[name](spark, data_dir).filter(condition), expected
        )

    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(assert_report_matches, name) for name in EXPECTED_REPORTS
        }


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report(comparisons, name):
    comparisons[name].result()
