"""Shared fixtures for the Spark session and source data directories."""

from __future__ import annotations

import os

import pytest

from tests.support.awkward import generate_edge_case_tables
from tests.support.tables import write_sources
from trovemart.session import build_session
from trovemart.sources.store import Store


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    # The tests run thousands of tiny jobs, so JIT compilation time matters more than peak performance.
    java_options = (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    )
    settings = {
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": f"{java_options} -Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.buffer.pageSize": "1m",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override Spark session settings for one test and restore them afterwards."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Force the large-table code paths by disabling size-based broadcasts and partition coalescing."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture(scope="session")
def data_dir():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sample_dir(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def large_sample_dir(data_dir):
    return f"{data_dir}/sf0.1"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_sources(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_sources(tmp_path_factory.mktemp("empty"))
