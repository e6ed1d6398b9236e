import os

import pytest

from crashlake.session import build_session
from crashlake.sources.lakehouse import Lakehouse
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def contrary_spark(spark):
    """A session with non-default settings, in which even tiny datasets are shuffled into multiple partitions."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.ansi.enabled": "false",
        "spark.sql.caseSensitive": "true",
        "spark.sql.session.timeZone": "Pacific/Apia",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def wide_spark(spark):
    """A session that partitions tiny datasets as if they were large, to expose the data distribution across tasks."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "64")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.fixture(params=["spark", "contrary_spark"])
def any_spark(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def samples_dir():
    return os.environ.get("TEST_DATA_DIR") or pytest.skip(
        "TEST_DATA_DIR does not name the folder of the sample data"
    )


@pytest.fixture(scope="session")
def small_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(samples_dir):
    return os.path.join(samples_dir, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), **EDGE_CASE_TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake(spark, tmp_path):
    return Lakehouse.at(spark, str(tmp_path / "lake"))
