from __future__ import annotations

import os
import time

import pytest

from tests.awkward import EDGE_CASE_ROWS
from tests.support import read_input, write_inputs
from tillstar.session import build_session

# Spark converts collected timestamps to the Python process's local time zone.
os.environ["TZ"] = "UTC"
time.tzset()


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "6g",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
            "spark.sql.ui.explainMode": "simple",
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Eight weeks of sample data for a small retail chain, with typical data quality issues."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(sample_dir, tmp_path_factory) -> str:
    """The sample dataset with edge-case rows appended."""
    tables = {
        name: read_input(sample_dir, name) + rows
        for name, rows in EDGE_CASE_ROWS.items()
    }
    return write_inputs(tmp_path_factory.mktemp("awkward"), **tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))
