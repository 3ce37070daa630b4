"""Shared fixtures for Spark sessions and test data directories."""

import os
from pathlib import Path

import pytest

from starmart.operators import joins
from starmart.session import build_session
from tests import awkward_bank
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    with build_session("local[*]", spark_conf) as session:
        session.sparkContext.setLogLevel("OFF")
        yield session


@pytest.fixture(scope="session")
def cluster_like(spark):
    """Yield a session that uses cluster-scale query plans on small test tables.

    Automatic broadcast joins and partition coalescing are disabled, and hot keys are salted.
    The session time zone observes daylight saving time, which must not affect any result.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.session.timeZone", "America/Toronto")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(joins, "SAMPLE_FRACTION", 1.0)
        yield session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def bank_dir(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large_bank_dir(data_dir) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **awkward_bank.tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def source(tmp_path_factory):
    """Return a factory that writes raw tables (empty if omitted) and returns their directory."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("source"), **tables)
