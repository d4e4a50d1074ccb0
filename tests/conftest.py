import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from linkrank.sources.store import TableStore
from linkrank.sources.tables import SCHEMAS, create_small_dataframe


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .appName("linkrank-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "3g")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # Deliberately far from UTC: results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def table(spark):
    """Return a factory that builds a DataFrame from tuples and a schema or input table name."""
    return lambda rows, schema: create_small_dataframe(
        spark, rows, SCHEMAS.get(schema, schema)
    )


@pytest.fixture(scope="session")
def edges(table):
    """Return a factory that builds an edge DataFrame from ``(src, dst)`` pairs."""
    return lambda pairs: table(pairs, "follow_edges")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, tmp_path / "store")


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of a test."""
    original_conf = {}

    def set_conf(key, value):
        original_conf.setdefault(key, spark.conf.get(key))
        spark.conf.set(key, value)

    yield set_conf
    for key, value in original_conf.items():
        spark.conf.set(key, value)


@pytest.fixture
def no_broadcasts(settings):
    """Disable automatic broadcast joins so that small tables are joined like large ones."""
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def small_hubs(monkeypatch):
    """Lower the skew thresholds so that a small graph's highest-degree nodes are salted as hubs."""
    monkeypatch.setattr("linkrank.plans.skew.ROWS_PER_SALT", 2)
    monkeypatch.setattr("linkrank.plans.skew.ROWS_PER_BLOCK", 4)
    monkeypatch.setattr("linkrank.plans.adjacency.ROWS_PER_SALT", 2)
    monkeypatch.setattr("linkrank.plans.adjacency.HUB_SHARE", 1 / 64)
