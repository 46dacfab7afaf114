"""Output sinks that replace the previous result on each run.

    <output>/current/part-*
    <output>/_superseded/run-000001/part-*

`current` contains only the latest result, so any reader can load it directly. `mode("overwrite")`
would delete the previous result before the new one exists, along with any data at a mistyped path.
Instead, output is staged and renamed into place once complete, so a failed run changes nothing.
Readers skip directories that start with an underscore, and a retention policy may delete everything
under `_superseded`.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.errors import SourceError
from kerbsight.sources import storage


def replace_table(df: DataFrame, output_dir: str) -> DataFrame:
    """Write `df` as Parquet, replacing any previous result, and read it back."""
    spark = df.sparkSession
    path = _write_run(spark, output_dir, df.write.mode("append").parquet)
    return spark.read.schema(df.schema).parquet(path)


def replace_json(df: DataFrame, output_dir: str) -> str:
    """Like `replace_table`, but write JSON Lines, including null fields, and return the path."""
    writer = df.write.mode("append").option("ignoreNullFields", False)
    return _write_run(df.sparkSession, output_dir, writer.json)


def as_json(df: DataFrame) -> Column:
    """Return a column that serializes each row to JSON in the same format as `replace_json`."""
    return F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})


def result_path(spark: SparkSession, output_dir: str) -> str:
    """Return the directory containing the current result in `output_dir`."""
    if storage.exists(spark, f"{output_dir}/current"):
        return f"{output_dir}/current"
    # A run interrupted between its two renames leaves the latest result in `_superseded`.
    run_numbers = storage.folder_numbers(spark, f"{output_dir}/_superseded", "run")
    if not run_numbers:
        raise SourceError(f"{output_dir} holds no result")
    return storage.numbered_folder(f"{output_dir}/_superseded", "run", run_numbers[-1])


def read_result(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the current Parquet result in `output_dir`."""
    return spark.read.parquet(result_path(spark, output_dir))


def _write_run(
    spark: SparkSession, output_dir: str, write: Callable[[str], None]
) -> str:
    current = f"{output_dir}/current"
    superseded = f"{output_dir}/_superseded"
    with storage.atomic_folder(spark, current) as staging_dir:
        write(staging_dir)
        if storage.exists(spark, current):
            run_number = (
                max(storage.folder_numbers(spark, superseded, "run"), default=0) + 1
            )
            storage.move(
                spark, current, storage.numbered_folder(superseded, "run", run_number)
            )
    return current
