"""Shared fixtures for the Spark session and test datasets."""

import os
from pathlib import Path

import pytest

from ledgerwash import settings
from ledgerwash.session import build_session
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import Tables

# Thresholds low enough for a few hundred rows to exercise every large-table code path.
LOW_LIMITS = {
    settings.BROADCAST_BYTES: 600,
    settings.ROWS_PER_SALT: 10,
    settings.GROUP_ROWS: 12,
    settings.MAX_UNFILTERED_ROWS: 5,
    settings.NAMES_PER_CELL: 3,
    settings.MAX_UNINDEXED_NAMES: 20,
    settings.WAVE_PAIRS_PER_NAME: 1,
}


def load_test_tables(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {scale}.", pytrace=False
        )
    return Tables(Path(os.environ["TEST_DATA_DIR"], scale))


@pytest.fixture(scope="session")
def spark():
    # Allow one retry per task, since failed tasks are also retried on a cluster.
    session = build_session(
        "local[4,2]", {"spark.sql.shuffle.partitions": "4", "spark.driver.memory": "4g"}
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session options for one test and restore them afterwards."""
    original_values = {}

    def set_options(options):
        for name, value in options.items():
            original_values.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield set_options
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def low_limits(configure):
    """Lower the size thresholds so that small tables use the large-table code paths."""
    configure({setting.name: value for setting, value in LOW_LIMITS.items()})
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture(scope="session")
def small_shop():
    return load_test_tables("sf0.001")


@pytest.fixture(scope="session")
def shop():
    return load_test_tables("sf0.01")


@pytest.fixture(scope="session")
def large_shop():
    return load_test_tables("sf0.1")


@pytest.fixture(scope="session")
def odd_shop(tmp_path_factory):
    return Tables(
        write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())
    )


@pytest.fixture(scope="session")
def empty_shop(tmp_path_factory):
    return Tables(write_tables(tmp_path_factory.mktemp("empty")))
