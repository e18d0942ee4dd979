"""Shared fixtures for the Spark session and the test input and output directories."""

import os
import time
from pathlib import Path

import pytest

from evenkeel.session import apply_defaults, build_session
from evenkeel.sources.workspace import Workspace
from tests.book import LandingDataBuilder
from tests.odd_data import write_fuzzed_dataset


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Collected timestamps use the process time zone, so pin it to UTC. The session time zone is
    # deliberately neither UTC nor KST and observes DST, because no result may depend on it.
    os.environ["TZ"] = "UTC"
    time.tzset()
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Los_Angeles",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.buffer.pageSize": "1m",
            "spark.shuffle.sort.bypassMergeThreshold": "1",
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def no_broadcasts(spark):
    """Return a session with automatic broadcast joins disabled, so small tables are joined like large ones."""
    session = apply_defaults(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


@pytest.fixture(scope="session")
def sample_root() -> Path:
    """Return the root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, sample_root, tmp_path_factory) -> str:
    """Write landing tables with nulls, duplicates, malformed strings, ties and a skewed account key."""
    return write_fuzzed_dataset(sample_root / "sf0.01", tmp_path_factory.mktemp("odd"))


@pytest.fixture
def book(spark) -> LandingDataBuilder:
    return LandingDataBuilder()


@pytest.fixture
def workspace(spark, tmp_path) -> Workspace:
    return Workspace(spark, str(tmp_path / "workspace"))
