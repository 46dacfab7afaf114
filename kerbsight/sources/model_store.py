"""Versioned storage for forecasters, with atomic publishing.

    <folder>/version-000002/{forest, profile, serving, manifest.json}
    <folder>/failure-<run id>/manifest.json

A random forest is only valid with the profile it was trained on, so both are published together,
along with precomputed serving tables for the default context. The highest version is the current
one. Older versions stay readable for jobs that have already loaded them.
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from operator import call

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbsight.concurrency import map_concurrently
from kerbsight.errors import NoModelError
from kerbsight.frames import create_empty_df, union_all
from kerbsight.operators.forecaster import Forecaster, utc_now
from kerbsight.operators.forest import Forest
from kerbsight.operators.recommender import Recommender
from kerbsight.schemas import RUN_SCHEMA
from kerbsight.sources import storage
from kerbsight.sources.scratch import materialize, scope

_MANIFEST = "manifest.json"


@dataclass(frozen=True)
class Version:
    """Metadata for a published forecaster. `features` is None if it has no random forest."""

    number: int
    trained_at: datetime
    published_at: datetime
    features: tuple[str, ...] | None


class ModelStore:
    """A file-based model registry that training jobs publish to and serving jobs load from."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._known_versions: dict[int, Version] = {}

    def publish(
        self,
        forecaster: Forecaster | None,
        *,
        started_at: datetime | None = None,
        published_at: datetime | None = None,
    ) -> Version:
        """Publish a forecaster as the current version. Timestamps are UTC and default to now."""
        if forecaster is None:
            raise NoModelError("there is no trained model to save")
        version_no = max(self._numbers(), default=0) + 1
        forest = forecaster.forest
        with storage.atomic_folder(
            self.spark, self._path(version_no)
        ) as staging_dir, scope(self.spark):
            forecaster.profile.write.parquet(f"{staging_dir}/profile")
            profile = self.spark.read.schema(forecaster.profile.schema).parquet(
                f"{staging_dir}/profile"
            )
            write_tasks = [
                partial(
                    _write_serving_tables,
                    replace(forecaster, profile=profile),
                    staging_dir,
                )
            ]
            if forest:
                write_tasks.append(partial(forest.model.save, f"{staging_dir}/forest"))
            map_concurrently(self.spark, call, write_tasks)
            now = utc_now()
            manifest = {
                **_run_record(started_at or now, published_at or now, "published"),
                "trained_at": forecaster.trained_at.isoformat(),
                "features": forest.features if forest else None,
            }
            storage.write_text(
                self.spark, f"{staging_dir}/{_MANIFEST}", json.dumps(manifest)
            )
        return self.version(version_no)

    def record_failure(self, started_at: datetime, error: Exception) -> None:
        """Record a failed training run in the run log."""
        record = {
            **_run_record(started_at, utc_now(), "failed"),
            "error_text": str(error),
        }
        folder = storage.numbered_folder(self.folder, "failure", record["run_id"])
        with storage.atomic_folder(self.spark, folder) as staging_dir:
            storage.write_text(
                self.spark, f"{staging_dir}/{_MANIFEST}", json.dumps(record)
            )

    def version(self, version_no: int | None = None) -> Version:
        """Return metadata for the given version (default: current)."""
        version_no = (
            max(self._numbers(), default=None) if version_no is None else version_no
        )
        if version_no is None:
            raise NoModelError(f"no model has been published in {self.folder}")
        if version_no not in self._known_versions:
            self._known_versions[version_no] = self._read_version(version_no)
        return self._known_versions[version_no]

    def versions(self) -> list[Version]:
        """List all versions, oldest first."""
        return [self.version(version_no) for version_no in self._numbers()]

    def load(self, version_no: int | None = None) -> Forecaster:
        """Load the given forecaster version (default: current), using only the store's files."""
        version = self.version(version_no)
        forest = None
        if version.features:
            folder = f"{self._path(version.number)}/forest"
            forest = Forest.load(self.spark, folder, version.features)
        return Forecaster(self._profile(version.number), forest, version.trained_at)

    def recommender(
        self,
        version_no: int | None = None,
        overrides: Mapping[str, float] | None = None,
    ) -> Recommender:
        """Return a recommender for the given version (default: current).

        The default context uses the published serving tables. With context `overrides`, or if the
        version has no serving tables, all slots are scored and ranked once.
        """
        version_no = self.version(version_no).number
        folder = f"{self._path(version_no)}/serving"
        names = storage.list_names(self.spark, folder)
        if overrides or not names:
            tables = Recommender.with_shared_context(
                self.load(version_no), None, overrides
            ).tables()
            return Recommender(
                **{name: materialize(df, name) for name, df in tables.items()}
            )
        return Recommender(
            **{name: self.spark.read.parquet(f"{folder}/{name}") for name in names}
        )

    def profile_history(self) -> DataFrame:
        """Return the profile cells of every `version`; `is_current` flags the current version."""
        current_version_no = self.version().number
        return union_all(
            self._profile(version_no).select(
                F.lit(version_no).alias("version"),
                "*",
                F.lit(version_no == current_version_no).alias("is_current"),
            )
            for version_no in self._numbers()
        )

    def runs(self) -> DataFrame:
        """Read the log of published and failed training runs."""
        manifests = storage.glob(
            self.spark, f"{self.folder}/{{version,failure}}-*/{_MANIFEST}"
        )
        if not manifests:
            return create_empty_df(self.spark, RUN_SCHEMA)
        return self.spark.read.schema(RUN_SCHEMA).json(manifests)

    def _numbers(self) -> list[int]:
        return storage.folder_numbers(self.spark, self.folder, "version")

    def _path(self, version_no: int) -> str:
        return storage.numbered_folder(self.folder, "version", version_no)

    def _profile(self, version_no: int) -> DataFrame:
        return self.spark.read.parquet(f"{self._path(version_no)}/profile")

    def _read_version(self, version_no: int) -> Version:
        path = f"{self._path(version_no)}/{_MANIFEST}"
        if not storage.exists(self.spark, path):
            raise NoModelError(f"{self.folder} has no version {version_no}")
        manifest = json.loads(storage.read_text(self.spark, path))
        return Version(
            version_no,
            trained_at=datetime.fromisoformat(manifest["trained_at"]),
            published_at=datetime.fromisoformat(manifest["finished_at"]),
            features=manifest["features"] and tuple(manifest["features"]),
        )


def _write_serving_tables(forecaster: Forecaster, folder: str) -> None:
    tables = Recommender.with_shared_context(forecaster).tables()

    def write_table(name: str) -> None:
        tables[name].write.parquet(f"{folder}/serving/{name}")

    map_concurrently(forecaster.profile.sparkSession, write_table, tables)


def _run_record(started_at: datetime, finished_at: datetime, outcome: str) -> dict:
    """Build a run log record. The id is the start time in epoch microseconds, avoiding a counter."""
    return {
        "run_id": (started_at - datetime(1970, 1, 1)) // timedelta(microseconds=1),
        "started_at": started_at.isoformat(),
        "finished_at": finished_at.isoformat(),
        "outcome": outcome,
    }
