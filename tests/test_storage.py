from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from kerbsight.errors import KerbsightError, OutputError, SourceError
from kerbsight.sources import scratch
from kerbsight.sources.ledger import Ledger, Table
from kerbsight.sources.sinks import read_result, replace_table
from tests.builders import table
from tests.comparison import assert_same_rows

EVENTS = Table("events", "id int, at timestamp_ntz", ("id",), time="at")
TOTALS = Table("totals", "name string, total int", ("name",), upserted=True)
JUNE = datetime(2025, 6, 30)
JULY = datetime(2025, 7, 1)


@pytest.fixture
def ledger(spark, tmp_path):
    return Ledger(spark, str(tmp_path / "ledger"), [EVENTS, TOTALS])


def write(batch, events=(), totals=()):
    for target, rows in ((EVENTS, events), (TOTALS, totals)):
        if rows:
            batch.write(target, table(batch.ledger.spark, target.schema, rows))


def commit_batch(ledger, events=(), totals=()):
    with ledger.batch() as batch:
        write(batch, events, totals)


def stub_session(master, checkpoint_dir=None):
    """Return a stub SparkSession, since neither setting can be changed on a running session."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
    )
    return SimpleNamespace(
        conf={"spark.checkpoint.dir": checkpoint_dir}, sparkContext=context
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_checkpoint_dir(master):
    assert (
        scratch.get_checkpoint_dir(stub_session(master, "hdfs:///shared/"))
        == "hdfs:///shared"
    )
    with pytest.raises(KerbsightError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(stub_session(master))


def test_local_session_defaults_to_single_temp_checkpoint_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = stub_session("local[2]")
    checkpoint_dir = scratch.get_checkpoint_dir(session)
    assert (
        Path(checkpoint_dir).parent == tmp_path
        and scratch.get_checkpoint_dir(session) == checkpoint_dir
    )


def test_scope_deletes_only_its_own_scratch_tables(spark):
    def check_files_exist(files):
        return [Path(urlparse(uri).path).exists() for uri in files]

    unscoped_files = scratch.materialize(spark.range(3), "outside").inputFiles()
    with scratch.scope(spark):
        scoped_files = scratch.materialize(spark.range(3), "inside").inputFiles()
        assert all(check_files_exist(scoped_files))
    assert all(check_files_exist(unscoped_files)) and not any(
        check_files_exist(scoped_files)
    )


def test_replace_table_overwrites_only_on_success_and_preserves_unrelated_files(
    spark, tmp_path
):
    output = str(tmp_path)
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.touch()
    with pytest.raises(SourceError):
        read_result(spark, output)
    replace_table(spark.range(5), output)
    replace_table(spark.range(2), output)
    with pytest.raises(PySparkException):
        replace_table(
            spark.range(3, numPartitions=1).selectExpr("1 / (id - 2) AS id"), output
        )
    assert_same_rows(read_result(spark, output), [(0,), (1,)])
    assert unrelated_file.exists()


def test_external_reader_sees_only_current_result(spark, tmp_path):
    for row_count in (5, 4, 2):
        replace_table(spark.range(row_count), str(tmp_path))
    assert_same_rows(spark.read.parquet(f"{tmp_path}/current"), [(0,), (1,)])
    assert_same_rows(
        spark.read.parquet(str(tmp_path), recursiveFileLookup=True), [(0,), (1,)]
    )


def test_batches_append_or_upsert_and_support_time_travel(ledger):
    assert ledger.last_batch() is None and ledger.read(EVENTS).isEmpty()
    commit_batch(ledger, [(1, JUNE)], [("a", 1), ("b", 2)])
    commit_batch(ledger)
    commit_batch(ledger, [(2, JULY)], [("a", None)])
    assert ledger.last_batch() == 2
    assert_same_rows(ledger.read(EVENTS), [(1, JUNE), (2, JULY)])
    assert_same_rows(ledger.read(TOTALS), [("a", None), ("b", 2)])
    assert_same_rows(ledger.read(TOTALS, as_of=1), [("a", 1), ("b", 2)])
    with pytest.raises(SourceError, match="no batch 3"):
        ledger.read(TOTALS, as_of=3)


def test_read_days_prunes_month_partitions(spark, ledger):
    def read_events_for_days(*timestamps):
        return ledger.read_days(
            EVENTS, like=table(spark, EVENTS.schema, enumerate(timestamps))
        )

    commit_batch(ledger, [(1, JUNE), (2, JULY), (3, JULY.replace(day=2))])
    actual = read_events_for_days(JULY.replace(hour=23), datetime(2025, 8, 9))
    assert_same_rows(actual, [(2, JULY)])
    assert all("month=202507" in uri for uri in actual.inputFiles())
    assert (
        read_events_for_days(datetime(2024, 1, 1)).isEmpty()
        and read_events_for_days().isEmpty()
    )


def test_failed_batch_is_rolled_back(ledger):
    with pytest.raises(RuntimeError), ledger.batch() as batch:
        write(batch, [(1, JUNE)])
        assert ledger.read(EVENTS).isEmpty()
        raise RuntimeError("stopped")
    assert not list(Path(ledger.folder).iterdir())


def test_second_concurrent_commit_of_same_batch_fails(ledger):
    with pytest.raises(OutputError), ledger.batch() as pending_batch:
        write(pending_batch, [(1, JUNE)])
        commit_batch(ledger, [(2, JULY)])
    assert_same_rows(ledger.read(EVENTS), [(2, JULY)])


def test_compaction_preserves_rows_and_supersedes_older_batches(ledger):
    commit_batch(ledger, [(1, JUNE)], [("a", 1), ("b", 2)])
    commit_batch(ledger, [(2, JULY)], [("a", 3)])
    ledger.compact()
    ledger.compact()
    assert all("snapshot" in uri for uri in ledger.read(EVENTS).inputFiles())
    commit_batch(ledger, [(3, JULY)], [("b", 4)])
    assert_same_rows(ledger.read(EVENTS), [(1, JUNE), (2, JULY), (3, JULY)])
    assert_same_rows(ledger.read(TOTALS), [("a", 3), ("b", 4)])


def test_directory_owned_by_another_job_is_rejected(spark, ledger):
    commit_batch(ledger)
    with pytest.raises(OutputError, match="another job"):
        Ledger(spark, ledger.folder, [EVENTS])


def test_read_raises_on_missing_batch(ledger):
    commit_batch(ledger, [(1, JUNE)])
    with ledger.batch(2) as batch:
        write(batch, [(2, JULY)])
    with pytest.raises(SourceError, match="no batch 1"):
        ledger.read(EVENTS)


def test_merge_reduces_active_directories_and_reports_superseded_ones(
    ledger, monkeypatch
):
    monkeypatch.setattr("kerbsight.sources.ledger.MERGE_FACTOR", 2)
    for batch_id in range(7):
        commit_batch(
            ledger,
            [(batch_id, JUNE)] * (batch_id % 3 == 0),
            [("a", batch_id)] * (batch_id in (1, 3, 4)),
        )
        ledger.merge_recent()
    active_dirs = {str(path) for path in Path(ledger.folder).iterdir()} - {
        *ledger.superseded()
    }
    expected = {"merged-000000-000003", "merged-000004-000005", "batch-000006"}
    assert {Path(path).name for path in active_dirs} == expected
    assert_same_rows(ledger.read(EVENTS), [(0, JUNE), (3, JUNE), (6, JUNE)])
    assert_same_rows(ledger.read(TOTALS), [("a", 4)])
    assert_same_rows(ledger.read(TOTALS, as_of=2), [("a", 1)])
