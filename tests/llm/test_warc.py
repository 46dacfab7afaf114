"""Tests for WARC archives, using synthetic pages and URLs."""

import gzip
import hashlib
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from kerbsight.llm import definitions, queries
from kerbsight.llm.warc import Archive, coalesce_ranges
from tests.builders import table
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.llm.corpus import with_conflicting_columns

SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    (1, "http://a.example/1", LARGE),
    (3, "http://a.example/3", LARGE),
    (0, "http://a.example/0", LARGE),
    (None, "http://a.example/none", LARGE),
    (4, "http://a.example/4", SMALL),
    (5, "http://a.example/5", SMALL),
    (5, "http://a.example/5", SMALL),
    (6, None, None),
    (7, "", ""),
    (8, "http://a.example/8", "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0"),
    (9, "http://a.example/long", "<p>long</p>" * 500_000),
]
NOON = datetime(2025, 7, 4, 12, tzinfo=UTC)


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    warc_archive = Archive(spark, str(tmp_path_factory.mktemp("with space")))
    pages = with_conflicting_columns(
        table(spark, SCHEMA, PAGES), "payload", "refers_to", "offset"
    )
    warc_archive.write(pages, file_bytes=1000, captured_at=NOON)
    return warc_archive


def test_round_trip_matches_reference_sql_on_sample(spark, sample_dir):
    actual = queries.round_trip_warc_pages(spark, sample_dir)
    assert_matches_sql(actual, definitions.ARCHIVED_PAGES_SQL, sample_dir)


def test_edge_case_pages_round_trip(archive):
    expected = []
    for page_id, url, html in PAGES:
        payload = (html or "").encode()
        is_revisit = page_id in (0, 1)
        type_and_ref = ("revisit", 3) if is_revisit else ("response", None)
        digest = hashlib.sha1(payload).hexdigest()
        expected.append(
            (
                page_id,
                url,
                *type_and_ref,
                digest,
                len(payload),
                None if is_revisit else payload,
            )
        )
    assert_same_rows(archive.read(archive.index()), expected)


def test_index_covers_files_with_contiguous_complete_records(archive):
    end_offsets, record_ids = {}, {}
    for row in archive.index().orderBy("offset").collect():
        assert row.offset == end_offsets.get(row.file, 0)
        end_offsets[row.file] = row.offset + row.length
        data = Path(archive.folder, "records", row.file).read_bytes()
        header, body = gzip.decompress(data[row.offset :][: row.length]).split(
            b"\r\n\r\n", 1
        )
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-07-04T12:00:00Z")
        assert body[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        record_ids[row.page_id] = (
            fields["WARC-Record-ID"],
            fields.get("WARC-Refers-To"),
        )
    assert end_offsets == {
        path.name: path.stat().st_size
        for path in Path(archive.folder).glob("records/*")
    }
    assert (
        len(end_offsets) > 1
        and record_ids[0][1] == record_ids[1][1] == record_ids[3][0]
    )


def test_revisit_record_resolves_to_original_payload(archive):
    selection = archive.index().filter("url = 'http://a.example/1'")
    records = archive.read(archive.responses_of(selection))
    assert_same_rows(records.select("page_id", "payload"), [(3, LARGE.encode())])


def test_reads_only_selected_ranges_and_detects_corruption(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    url = "http://a.example/ü x\r\nWARC-Type: forged"
    archive.write(
        table(spark, SCHEMA, [(1, "first", "one"), (2, url, "two")]).coalesce(1)
    )
    (path,) = tmp_path.glob("records/*.warc.gz")
    path.write_bytes(b"damaged" + path.read_bytes()[7:])
    second_page = archive.read(archive.index().filter("page_id = 2")).select(
        "url", "payload"
    )
    assert_same_rows(
        second_page, [("http://a.example/%C3%BC%20x%0D%0AWARC-Type:%20forged", b"two")]
    )
    with pytest.raises(PySparkException, match="gzip"):
        archive.read(archive.index()).collect()


def test_coalesces_nearby_ranges_up_to_read_size_limit():
    ranges = [(0, 10), (10, 20), (25, 30), (36, 40), (40, 60), (60, 70), (70, 200)]
    reads = list(coalesce_ranges(ranges, max_gap=5, read_bytes=30))
    assert reads == [ranges[:3], ranges[3:5], ranges[5:6], ranges[6:]]


def test_empty_archive_returns_no_rows_and_rejects_overwrite(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write(table(spark, SCHEMA, []))
    assert archive.read(archive.index()).isEmpty()
    with pytest.raises(PySparkException, match="already exists"):
        archive.write(table(spark, SCHEMA, PAGES[:1]))
