"""Read and write indexed WARC archives.

Each record is a separate gzip member. A Parquet index stores its file, offset, length, URL and
digest, and readers filter the index with ordinary DataFrame operations. The selected byte ranges
are sorted and nearby ranges are coalesced into one read; the rest of the archive is skipped.

Tasks access files through `pyarrow.fs`, so the folder may be on shared disk, HDFS, S3 or GCS.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbsight.errors import SourceError
from kerbsight.llm.groups import with_group_aggregates
from kerbsight.llm.tasks import sanitize_text
from kerbsight.sources import storage
from kerbsight.sources.scratch import materialize, scope
from kerbsight.workers import ship_package

INDEX_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_digest": pa.string(),
        "payload_bytes": pa.int64(),
        "payload": pa.binary(),
    }
)

# WARC 1.1 constants and the characters allowed unescaped in a URI.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http; msgtype=response"
URI_CHARACTERS = "%:/?#[]@!$&'()*+,;="

NO_URL = "urn:x-no-url"


@dataclass(frozen=True)
class Archive:
    """A folder with `records/*.warc.gz`, and the `index` that makes them count as written."""

    spark: SparkSession
    folder: str

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 1 << 30,
        captured_at: datetime | None = None,
    ) -> None:
        """Write one record per row of `page_id`, `url` and `html`. Fails if the index exists.

        The payload is the UTF-8 HTML, or empty for null. Identical payloads of at least
        `min_revisit_bytes` are deduplicated: the largest id gets the response record and the others
        get revisit records. Duplicate rows each get a record, and a row with a null id is always a
        response. Empty input produces an empty index.
        """
        ship_package(self.spark)
        payload = sanitize_text("html").cast("binary")
        rows = pages.select(
            F.col("page_id").cast("long"),
            F.make_valid_utf8(F.col("url").cast("string")).alias("url"),
            payload.alias("payload"),
            F.sha1(payload).alias("payload_digest"),
        )
        date = (
            f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
        )
        write_partition = partial(_write_files, self._records_uri(), date, file_bytes)
        storage.make_folder(self.spark, f"{self.folder}/records")
        with scope(self.spark):
            revisits = _find_revisits(
                rows.where(F.length("payload") >= min_revisit_bytes)
            )
            records = rows.join(revisits, ["page_id", "payload_digest"], "left")
            # Sort deterministically so that a retried task writes identical files.
            sorted_df = records.sortWithinPartitions("page_id", "payload_digest", "url")
            index = sorted_df.mapInArrow(
                write_partition, from_arrow_schema(INDEX_SCHEMA)
            )
            index.write.parquet(f"{self.folder}/index")

    def index(self) -> DataFrame:
        """Load the index, which has one `INDEX_SCHEMA` row per record."""
        return self.spark.read.schema(from_arrow_schema(INDEX_SCHEMA)).parquet(
            f"{self.folder}/index"
        )

    def read(
        self,
        selection: DataFrame,
        max_gap: int = 64 << 10,
        read_bytes: int = 4 << 20,
        task_bytes: int = 64 << 20,
    ) -> DataFrame:
        """Read one `RECORD_SCHEMA` row for each row in `selection`, a subset of the index.

        All values are parsed from the records, and a corrupt record raises an error. A revisit has
        the digest and size of the full payload, but a null `payload`. Characters not allowed in a
        URI are returned percent-encoded. Records at most `max_gap` bytes apart are coalesced into
        reads of up to `read_bytes`, and each task fetches about `task_bytes`.
        """
        ship_package(self.spark)
        ranges = selection.select("file", "offset", "length")
        selected_bytes = ranges.agg(F.sum("length")).first()[0] or 0
        num_tasks = max(
            selected_bytes // task_bytes, self.spark.sparkContext.defaultParallelism
        )
        partitioned_df = ranges.repartition(
            num_tasks, "file", F.floor(F.col("offset") / read_bytes)
        )
        read_partition = partial(_read_ranges, self._records_uri(), max_gap, read_bytes)
        sorted_df = partitioned_df.sortWithinPartitions("file", "offset")
        return sorted_df.mapInArrow(read_partition, from_arrow_schema(RECORD_SCHEMA))

    def responses_of(self, selection: DataFrame) -> DataFrame:
        """Return the index rows of the response records for `selection`, resolving revisits."""
        response_id = F.coalesce("refers_to", "page_id").alias("holder")
        keys_df = selection.select(
            response_id, F.col("payload_digest").alias("digest")
        ).distinct()
        join_condition = F.expr("page_id <=> holder AND payload_digest = digest")
        return self.index().join(keys_df, join_condition, "left_semi")

    def _records_uri(self) -> str:
        return storage.to_absolute_uri(self.spark, f"{self.folder}/records")


def coalesce_ranges(
    ranges: Iterable[tuple[int, int]], max_gap: int, read_bytes: int
) -> Iterator[list[tuple[int, int]]]:
    """Group a file's sorted (start, end) ranges into reads. Oversized ranges are read alone."""
    group = []
    for start, end in ranges:
        if group and (start - group[-1][1] > max_gap or end - group[0][0] > read_bytes):
            yield group
            group = []
        group.append((start, end))
    if group:
        yield group


def _find_revisits(rows: DataFrame) -> DataFrame:
    """Return `page_id`, `payload_digest` and `refers_to` per revisit, shuffling no payloads."""
    digests = materialize(rows.select("page_id", "payload_digest"), "digests")
    max_page_id = F.max("page_id").alias("refers_to")
    refs_df = with_group_aggregates(
        digests, ["payload_digest"], max_page_id, spread_by="page_id"
    )
    return materialize(refs_df.where("page_id < refers_to").distinct(), "revisits")


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            yield from batch.slice(start, 256).to_pylist()


def _write_files(
    uri: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write a partition to temporary files, renaming each by its content hash once complete."""
    file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
    pages = _iter_rows(batches)
    for first_page in pages:
        tmp_path, checksum, entries = (
            f"{folder}/_draft-{uuid.uuid4().hex}",
            hashlib.sha1(),
            [],
        )
        with file_system.open_output_stream(
            tmp_path, compression=None, buffer_size=1 << 20
        ) as stream:
            for page in chain([first_page], pages):
                page["record_type"] = (
                    "response" if page["refers_to"] is None else "revisit"
                )
                member = gzip.compress(
                    _format_record(page, date), compresslevel=3, mtime=0
                )
                entries.append(
                    page
                    | {"payload": None, "offset": stream.tell(), "length": len(member)}
                )
                stream.write(member)
                checksum.update(member)
                if stream.tell() >= file_bytes or len(entries) == 100_000:
                    break
        name = f"pages-{TaskContext.get().partitionId():06d}-{checksum.hexdigest()[:16]}.warc.gz"
        file_system.move(tmp_path, f"{folder}/{name}")
        yield pa.RecordBatch.from_pylist(
            [entry | {"file": name} for entry in entries], INDEX_SCHEMA
        )


def _read_ranges(
    uri: str, max_gap: int, read_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, folder = pyarrow.fs.FileSystem.from_uri(uri)
    for name, entries in groupby(_iter_rows(batches), itemgetter("file")):
        ranges = (
            (entry["offset"], entry["offset"] + entry["length"]) for entry in entries
        )
        with file_system.open_input_file(f"{folder}/{name}") as stream:
            for group in coalesce_ranges(ranges, max_gap, read_bytes):
                base = group[0][0]
                data = stream.read_at(group[-1][1] - base, base)
                members = (
                    gzip.decompress(data[start - base : end - base])
                    for start, end in group
                )
                yield pa.RecordBatch.from_pylist(
                    list(map(_parse_record, members)), RECORD_SCHEMA
                )


def _format_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        name = f"{date} {page['url'] if page_id is None else page_id} {page['payload_digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_header("HTTP/1.1 200 OK", headers)
    digest = base64.b32encode(bytes.fromhex(page["payload_digest"])).decode()
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": (
            NO_URL if page["url"] is None else quote(page["url"], URI_CHARACTERS)
        ),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
    }
    if page["refers_to"] is None:
        block += page["payload"]
    else:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(page["refers_to"])
        fields["Refers-To-Page-ID"] = page["refers_to"]
    fields |= {"Content-Type": HTTP_RESPONSE, "Content-Length": len(block)}
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _parse_record(record: bytes) -> dict:
    fields, body = _parse_header(record)
    headers, payload = _parse_header(body[: int(fields["Content-Length"])])
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
    is_response = fields["WARC-Type"] == "response"
    if is_response and hashlib.sha1(payload).digest() != digest:
        raise SourceError(
            f"the payload of record {fields['WARC-Record-ID']} fails its digest"
        )
    page_id, refers_to = map(fields.get, ("Page-ID", "Refers-To-Page-ID"))
    return {
        "page_id": page_id and int(page_id),
        "url": (
            None if fields["WARC-Target-URI"] == NO_URL else fields["WARC-Target-URI"]
        ),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload_digest": digest.hex(),
        "payload_bytes": (
            len(payload) if is_response else int(headers["Content-Length"])
        ),
        "payload": payload if is_response else None,
    }


def _format_header(first_line: str, fields: dict) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _parse_header(data: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = data.partition(b"\r\n\r\n")
    return dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:]), body
