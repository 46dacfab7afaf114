"""Intermediate tables in the cluster's shared checkpoint directory.

Results reused by several steps are written once as Parquet. Unlike cached DataFrames, they survive
executor loss and are never reused as stale results when the same plan runs over newer files.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from kerbsight.concurrency import map_concurrently
from kerbsight.errors import KerbsightError
from kerbsight.frames import Sources
from kerbsight.sources import storage

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder in `spark.checkpoint.dir`. Only a local session may leave that unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise KerbsightError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbsight-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory, deleted when the enclosing `scope` or the application exits."""
    scope_dir = _scope_folder.get()
    folder = f"{scope_dir or get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = storage.resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    if scope_dir is None:
        file_system.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created inside the block when it exits."""
    scope_dir = new_folder(spark, "scope")
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = storage.resolve_hadoop_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def materialize(
    df: DataFrame, purpose: str, parquet_options: Mapping[str, int] | None = None
) -> DataFrame:
    """Eagerly write `df` to a scratch table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = f"{new_folder(spark, purpose)}/rows"
    df.write.options(**parquet_options or {}).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_sources(sources: Sources) -> Sources:
    """Materialize the three source tables concurrently."""
    spark = sources.observations.sparkSession
    return Sources(
        *map_concurrently(spark, lambda df: materialize(df, "source"), sources)
    )
