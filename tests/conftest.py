import os
from functools import partial
from pathlib import Path

import pytest

from meteolake.session import build_session
from tests.samples import make_edge_case_tables, write_dataset
from tests.work import measure_work


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "meteolake-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # Tests run thousands of short-lived generated classes, so the optimising JIT compiler isn't worth its cost.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "4",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.ui.showConsoleProgress": "false",
            # This zone's DST gap (02:00 to 03:00 on 2024-03-10) exposes any dependence on the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Root directory of the sample datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Data directory with edge cases: ties, nulls, duplicates and malformed documents."""
    return write_dataset(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    """Data directory with empty tables."""
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def root(tmp_path) -> str:
    """Root path for table storage. The directory does not exist yet."""
    return str(tmp_path / "lake")


@pytest.fixture
def settings(spark):
    """Override Spark session settings for the duration of a test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(settings):
    """Disable AQE partition coalescing so small shuffles run across several tasks, as large ones would."""
    settings("spark.sql.shuffle.partitions", 7)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def work(spark, settings, tmp_path):
    """Collect metrics for the Spark jobs run in a `with work() as metrics:` block."""
    # Prevent long paths from being truncated in query plans.
    settings("spark.sql.maxMetadataStringLength", 2000)
    return partial(measure_work, spark, tmp_path)
