"""Hadoop file system operations that Spark's readers and writers do not provide."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from kerbsight.errors import OutputError


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def to_absolute_uri(spark: SparkSession, path: str) -> str:
    """Convert a path to a fully qualified URI that can be used outside Spark."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern."""
    fs, hadoop_path = resolve_hadoop_path(spark, pattern)
    return _listing_paths(spark, fs.globStatus(hadoop_path))


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    return sorted(
        map(posixpath.basename, _listing_paths(spark, fs.listStatus(hadoop_path)))
    )


def numbered_folder(parent: str, prefix: str, number: int) -> str:
    """Build a numbered directory path, such as `parent/version-000002`."""
    return f"{parent}/{prefix}-{number:06d}"


def folder_numbers(spark: SparkSession, parent: str, prefix: str) -> list[int]:
    """Return the numbers of the `<prefix>-<number>` directories in ascending order."""
    matches = (
        re.fullmatch(rf"{prefix}-(\d+)", name) for name in list_names(spark, parent)
    )
    return sorted(int(match[1]) for match in matches if match)


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and any missing parents."""
    fs, hadoop_path = resolve_hadoop_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a directory so that all its files appear at `target` at once."""
    make_folder(spark, posixpath.dirname(target))
    fs, source_path = resolve_hadoop_path(spark, source)
    if not fs.rename(source_path, resolve_hadoop_path(spark, target)[1]):
        raise OutputError(f"could not move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a small binary file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


@contextmanager
def atomic_folder(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging directory that is renamed to `target` if the block succeeds.

    Readers never see partial output, provided the file system renames directories atomically.
    If two writers race for the same target, the second fails. The staging directory is deleted
    on failure.
    """
    staging_name = f"_draft-{uuid.uuid4().hex}"
    staging_dir = posixpath.join(posixpath.dirname(target), staging_name)
    fs, staging_path = resolve_hadoop_path(spark, staging_dir)
    fs.mkdirs(staging_path)
    try:
        yield staging_dir
        _, target_path = resolve_hadoop_path(spark, target)
        renamed = not fs.exists(target_path) and fs.rename(staging_path, target_path)
        # If the target was created concurrently, the rename nests the staging directory inside it.
        if not renamed or exists(spark, f"{target}/{staging_name}"):
            raise OutputError(f"{target} was written by another job in the meantime")
    except Exception:
        fs.delete(staging_path, True)
        raise


def _listing_paths(spark: SparkSession, statuses: JavaObject | None) -> list[str]:
    """Return the paths of a `FileStatus` array, fetched in bulk to avoid a JVM call per entry."""
    if not statuses:
        return []
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
    path_seq = getattr(
        spark._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(paths)
    return path_seq.mkString("\0").split("\0")
