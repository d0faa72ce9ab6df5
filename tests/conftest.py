"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from chainloom.session import build_session
from chainloom.sources.store import Store
from tests.support.results import NO_BROADCAST_CONF, settings


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
            # Use a zone far from UTC to expose any dependence on the session time zone.
            "spark.sql.session.timeZone": "Pacific/Chatham",
            # The remaining settings only reduce the overhead of thousands of tiny queries.
            "spark.sql.leafNodeDefaultParallelism": "2",
            "spark.shuffle.sort.bypassMergeThreshold": "0",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "5",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_tables():
    """Return the sample data directory, which has one subdirectory per scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))


@pytest.fixture
def no_broadcasts(spark):
    """Disable broadcast joins so that small test tables exercise the large-table code paths."""
    with settings(spark, NO_BROADCAST_CONF):
        yield
