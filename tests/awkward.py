"""Synthetic test dataset of edge cases and invalid records."""

import json
from datetime import datetime, timedelta
from pathlib import Path

from kerbsight.schemas import FEEDS
from tests import builders
from tests.builders import FRIDAY, NAN, SourceRows, count, weather_reading, road

DST_GAP_TIME = datetime(2025, 3, 9, 2, 30)
MAY_DAY = datetime(2025, 5, 1)
MICROSECOND = timedelta(microseconds=1)


def write(data_dir: Path) -> str:
    builders.write_data_folder(
        data_dir,
        SourceRows(),
        requests=_build_requests(),
        request_bodies=_build_request_bodies(),
        training_runs=_runs(),
        source_lines=_build_csv_lines(),
    )
    for feed, rows in zip(FEEDS, _build_sources()):
        indexed_rows = builders.with_row_index(rows)
        rows_with_duplicates = indexed_rows + indexed_rows[-12:]
        path = data_dir / f"{feed.name}.parquet"
        builders.write_parquet(path, builders.raw_schema(feed), rows_with_duplicates)
    return str(data_dir)


def _build_sources() -> SourceRows:
    times = [
        DST_GAP_TIME,
        datetime(1969, 12, 31, 23, 59, 59, 5),
        MAY_DAY,
        MAY_DAY - MICROSECOND,
    ]
    boundary_rows = builders.with_matching_features(
        [
            count(segment, ts, 0, 0, 0)
            for segment in (-3, 0, 2**63 - 1, 2)
            for ts in times
        ]
    )
    dirty_rows = SourceRows(
        counts=[
            *[count(1)] * 200,
            *(count(segment) for segment in (None, 2, 3, 4, 90, 91)),
            count(2, occupied=5, available=0),
            count(at=None),
            count(capacity=None),
            count(occupied=-1),
            count(occupied=-1),
            count(available=6),
        ],
        roads=[
            road(2, office=9.0),
            road(2, commercial=0.0, office=99.0),
            road(None),
            road(90, schools=NAN),
            road(91),
            road(91),
            road(92),
        ],
        readings=[
            *(weather_reading(segment) for segment in (None, 1, 2, 90)),
            weather_reading(1, rain=-0.0),
            weather_reading(2, wind=999.0, rain=1.5),
            weather_reading(3, FRIDAY + timedelta(seconds=1)),
            *(
                weather_reading(4, temp=temp)
                for temp in (-20.0, -19.9, 49.9, 50.0, 50.0, NAN, None)
            ),
        ],
    )
    rows_by_feed = zip(
        builders.generate_town_rows(counts=300), boundary_rows, dirty_rows
    )
    return SourceRows(
        *([*typical, *boundary, *dirty] for typical, boundary, dirty in rows_by_feed)
    )


def _build_request_fields() -> list[tuple]:
    segments = [
        "1",
        "002",
        " +3\t",
        "-3",
        "0",
        "90",
        "91",
        "92",
        "4.0",
        "７",
        "",
        None,
        str(2**63),
    ]
    times = [
        "2025-07-04T08:59:59.999999+02:00",
        "2025-03-09 02:30",
        "2025-05-01",
        "2025-04-30T23:00Z",
        "2025-02-30T08:00",
        "2025-07-04T24:00",
        None,
    ]
    profiles = ["active", "standard", None, "Active"]
    return [
        (segment, time, profile)
        for segment in segments
        for time in times
        for profile in profiles
    ]


def _build_requests() -> list[tuple]:
    received_times = [
        DST_GAP_TIME,
        MAY_DAY - MICROSECOND,
        MAY_DAY,
        FRIDAY,
        datetime(2024, 1, 1),
    ]
    return [
        (i, received_times[i % 5], *row)
        for i, row in enumerate(_build_request_fields())
    ]


def _build_request_bodies() -> list[tuple]:
    field_names = ("road_segment_id", "timestamp", "driver_profile")
    bodies = [
        json.dumps(
            {name: value for name, value in zip(field_names, row) if value is not None}
        )
        for row in _build_request_fields()
    ]
    invalid_bodies = [
        None,
        "",
        "[]",
        '{"road_segment_id": 1}',
        '{"timestamp": null}',
        "{} {}",
        '{"a": "b',
    ]
    messages = [
        (i, DST_GAP_TIME, body) for i, body in enumerate(bodies + invalid_bodies)
    ]
    return messages + messages[::9]


def _runs() -> list[tuple]:
    outcomes = [
        (DST_GAP_TIME - timedelta(hours=1, microseconds=1), "published"),
        (MAY_DAY, "published"),
        (MAY_DAY, "published"),
        (FRIDAY + MICROSECOND, "published"),
        (FRIDAY, "Published"),
        (FRIDAY, "failed"),
        (FRIDAY, None),
        (None, "published"),
    ]
    return [
        (i, datetime(2025, 1, 1), *outcome, None) for i, outcome in enumerate(outcomes)
    ]


def _build_csv_lines() -> list[tuple]:
    ts = "2025-03-09 02:30:00"
    files = {
        (0, "groundtruth"): [
            f"0,1,{ts},5,2,3",
            f'"1,x","+7","{ts}.123456","5","","null"',
            f"2,{2**63},{ts},5,2,3",
            f"3,{2**31},{ts},{2**31},2,3",
            "4,1,2025-02-30 08:00:00,5,2,3",
            f"5,1,{ts},5,4.0,NULL",
            f'6,1,{ts},5,2,"3',
            f"7,1,{ts},5,2,3,",
            "",
            " ",
        ],
        (1, "groundtruth"): [",,,,,"],
        (2, "weather_features"): [
            f"0,1,{ts},-1.5e1,.5,NaN",
            f'1,1,{ts},20,"1,5",0.',
            f"2,1,{ts}, 20,1d,Infinity",
            f"3,1,{ts},20,999,0",
        ],
        (3, "road_features"): ["0,3" + ",1.0" * 11, "1,1" + ",1.0" * 10],
        (4, "road_features"): [],
        (5, "tickets"): ["0,1"],
    }
    rows = [
        (file_id, FRIDAY, feed, line_no, line)
        for (file_id, feed), lines in files.items()
        for line_no, line in enumerate(["header", *lines], start=1)
    ]
    return builders.with_row_index(rows)
