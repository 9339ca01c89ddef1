"""A shared Spark session and fixtures that force the query plans used for large data."""

import os
from pathlib import Path

import pytest

from cartlode.plans.limits import SETTING_PREFIX
from cartlode.session import build_session
from cartlode.sources.dataset import TABLE_COLUMNS
from tests.odd_tables import generate_edge_case_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.ui.showConsoleProgress": "false",
    }
    # Allow two attempts per task for the retry tests.
    session = build_session("cartlode tests", "local[4,2]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing `sf0.001`, `sf0.01` and `sf0.1`."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(TABLE_COLUMNS, [])
    )


@pytest.fixture
def set_limits(spark):
    """Override `Limits` fields for the duration of one test."""
    overridden_keys = []

    def override_limits(**limits):
        for name, value in limits.items():
            spark.conf.set(SETTING_PREFIX + name, value)
            overridden_keys.append(SETTING_PREFIX + name)

    yield override_limits
    for name in overridden_keys:
        spark.conf.unset(name)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_plan(request, set_limits):
    """Run a test twice: with default limits, and with limits that a few dozen rows exceed."""
    if request.param == "shuffled":
        set_limits(broadcast_bytes=1000, task_baskets=40, few_items=3)


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing so small test partitions stay separate."""
    config_key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(config_key, "false")
    yield
    spark.conf.unset(config_key)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")
