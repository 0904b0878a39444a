"""Shared fixtures for the Spark session and test data."""

import os
import uuid

import pytest
from pyspark.sql import SparkSession

from shelfline.session import configure
from shelfline.sources.raw_zone import RawZone
from shelfline.sources.warehouse import Warehouse
from tests import odd_catalogue
from tests.brute_force.tables import Tables

HAND_BUILT = "hand-built"
# Test queries are too short to benefit from the JVM's optimising JIT compiler.
JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


def pytest_addoption(parser):
    parser.addoption(
        "--data-sets",
        default=f"sf0.01,{HAND_BUILT}",
        help=f"comma-separated folders below TEST_DATA_DIR, or {HAND_BUILT}",
    )


def pytest_generate_tests(metafunc):
    if "data_set" in metafunc.fixturenames:
        names = metafunc.config.getoption("--data-sets").split(",")
        metafunc.parametrize("data_set", names, scope="session")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a SparkSession in a time zone with DST. Its workers cannot import the package."""
    folder = tmp_path_factory.mktemp("spark")
    builder = SparkSession.builder.master("local[4]").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
        }
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.chdir(folder)
        session = builder.getOrCreate()
    session.sparkContext.setLogLevel("OFF")
    yield configure(session)
    session.stop()


@pytest.fixture(scope="session")
def tables(data_set, tmp_path_factory):
    """Load the tables of the data set under test."""
    if data_set == HAND_BUILT:
        return Tables(odd_catalogue.write(tmp_path_factory.mktemp("odd")))
    return Tables(os.path.join(os.environ["TEST_DATA_DIR"], data_set))


@pytest.fixture
def bucket(tmp_path):
    return tmp_path / "landing bucket"


@pytest.fixture
def zone(spark, bucket):
    return RawZone(spark, str(bucket))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "stored tables"), f"test_{uuid.uuid4().hex}")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides Spark config for the duration of one test."""
    original_conf = {}

    def override_conf(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key))
            spark.conf.set(key, value)

    yield override_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)
