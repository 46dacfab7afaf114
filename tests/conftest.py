import os

import pytest
from pyspark.sql import SparkSession

from kerbsight.operators.forecaster import Fold
from kerbsight.sources.model_store import ModelStore
from kerbsight.sources.tables import SourcePaths, read_sources
from tests import awkward, builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.driver.memory", "4g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Use a time zone with DST to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> str:
    """Return the directory containing the sf0.001, sf0.01 and sf0.1 datasets."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for a single test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure, monkeypatch):
    """Force large-table code paths by disabling auto-broadcast and treating keys as skewed."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr("kerbsight.operators.joins.KEY_SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr("kerbsight.operators.joins.MIN_ROWS_PER_SALT", 2)


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Return a data directory with edge-case and malformed rows for all tables."""
    return awkward.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def town_dir(tmp_path_factory) -> str:
    """Return a data directory with source tables and requests for a small town."""
    directory = tmp_path_factory.mktemp("town")
    builders.write_data_folder(
        directory, builders.generate_town_rows(), requests=builders.town_requests()
    )
    return str(directory)


@pytest.fixture(scope="session")
def town(spark, town_dir):
    return read_sources(spark, SourcePaths.in_folder(town_dir))


@pytest.fixture(scope="session")
def fold(town):
    return Fold.by_hash(town)


@pytest.fixture(scope="session")
def forecaster(fold):
    return fold.fit(builders.SMALL_FOREST)


@pytest.fixture(scope="session")
def model_dir(spark, forecaster, tmp_path_factory) -> str:
    """Publish `forecaster` to a temporary model store and return its directory."""
    directory = str(tmp_path_factory.mktemp("model"))
    ModelStore(spark, directory).publish(forecaster)
    return directory
