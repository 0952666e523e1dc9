"""Shared fixtures for the Spark session, its configuration and the test table directories."""

import logging
import os
from pathlib import Path

import pytest

from tests.support import shop
from tests.support.frames import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def sample_folder():
    """Sample data root, with one directory per scale factor. Skips if TEST_DATA_DIR is unset."""
    return Path(
        os.environ.get("TEST_DATA_DIR") or pytest.skip("TEST_DATA_DIR is not set")
    )


@pytest.fixture(scope="session")
def sample_tables(sample_folder):
    """One year of synthetic retail transactions."""
    return str(sample_folder / "sf0.001")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    """Small tables with nulls, duplicates, hot keys, malformed text and boundary values."""
    return shop.write_tables(
        tmp_path_factory.mktemp("odd"), **shop.make_edge_case_rows()
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    """Tables with a served bundle but no transactions."""
    return shop.write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["sample_tables", "odd_tables"])
def filled_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(autouse=True)
def only_warnings():
    """Reset the log level to WARNING, since the CLI overrides it."""
    logging.getLogger("tillwise").setLevel(logging.WARNING)


@pytest.fixture
def as_if_large(monkeypatch, settings):
    """Lower the size thresholds so that small inputs exercise the large-input code paths."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    monkeypatch.setattr("tillwise.operators.ordering.WINDOW_ROWS", 2)
    monkeypatch.setattr("tillwise.operators.joins.BROADCAST_BYTES", 0)


@pytest.fixture
def settings(spark):
    """Override the Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def apply_overrides(overrides):
        for key, value in overrides.items():
            original_conf.setdefault(key, spark.conf.get(key, None))
            spark.conf.set(key, value)

    yield apply_overrides
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture(params=["small", "large"])
def at_both_sizes(request):
    """Run a test with both the default and the lowered size thresholds."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
