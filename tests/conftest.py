"""Shared fixtures: a local Spark session and the datasets that queries are tested against."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from talkdex.operators import keyed
from talkdex.session import get_session
from tests import awkward

# The tests run thousands of small, distinct query plans; these settings reduce per-query overhead.
TEST_SPARK_CONFIG = {
    "spark.default.parallelism": "2",
    "spark.sql.shuffle.partitions": "2",
    "spark.driver.memory": "4g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.showConsoleProgress": "false",
}


@pytest.fixture(scope="session")
def spark():
    config = TEST_SPARK_CONFIG | {
        # Use a half-hour UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    # Retry failed tasks, as a cluster would.
    session = get_session("local[4, 2]", config)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark, monkeypatch):
    """Disable size-based broadcasts so queries are planned as if every table were large."""
    monkeypatch.setattr(keyed, "BROADCAST_LIMIT_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_data_set(dataset_dir, awkward.tables())
    return str(dataset_dir)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    dataset_dir = tmp_path_factory.mktemp("empty")
    awkward.write_data_set(dataset_dir, {})
    return str(dataset_dir)


@pytest.fixture(scope="session", params=["sample", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")
