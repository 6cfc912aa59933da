"""Shared fixtures for Spark sessions and test data folders."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loadweave.limits import CONF_PREFIX
from loadweave.session import build_session
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session whose time zone has a DST transition within the test data, to expose time zone dependencies."""
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -Xms2g",
        "spark.sql.session.timeZone": "Europe/Lisbon",
        "spark.sql.shuffle.partitions": "4",
    }
    session = build_session(os.environ.get("TEST_MASTER", "local[4]"), settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def cramped(spark: SparkSession) -> SparkSession:
    """A session with limits low enough that small inputs use the execution plans meant for large ones."""
    session = spark.newSession()
    limits = {
        "broadcastBytes": 0,
        "taskBytes": 4096,
        "taskRows": 3,
        "replicatedNodes": 0,
        "periodHours": 56,
    }
    for name, value in limits.items():
        session.conf.set(CONF_PREFIX + name, value)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


@pytest.fixture(scope="session")
def short_periods(spark: SparkSession) -> SparkSession:
    """A session that splits each meter's series into multiple rows, even with only a few days of data."""
    session = spark.newSession()
    session.conf.set(CONF_PREFIX + "periodHours", 50)
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Path to the smallest provided dataset."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Path to a provided dataset with enough meters and samples for model training."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to small synthetic tables that cover edge cases and malformed rows."""
    return awkward_tables.write_all_tables(tmp_path_factory.mktemp("awkward"))
