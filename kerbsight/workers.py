"""Distribute this package to Python workers."""

import io
import zipfile
from contextvars import Context
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from kerbsight.sources import storage
from kerbsight.sources.scratch import new_folder

_ship_lock = Lock()
_contexts_with_package = WeakSet()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on Python workers, even where it is not installed.

    Skipped if the package was loaded from an archive, since `--py-files` already distributed it.
    """
    package_dir = Path(__file__).parent
    with _ship_lock:
        if spark.sparkContext in _contexts_with_package or not package_dir.is_dir():
            return
        # Use an empty context so the directory outlives scratch scopes, for executors added later.
        zip_path = f"{Context().run(new_folder, spark, 'code')}/{package_dir.name}-for-workers.zip"
        storage.write_bytes(spark, zip_path, _zip_package(package_dir))
        spark.sparkContext.addPyFile(zip_path)
        _contexts_with_package.add(spark.sparkContext)


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
