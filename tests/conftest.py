from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest

from frostline import get_session
from frostline.operators.skew import BROADCAST_ROWS_CONF, HOT_KEY_ROWS
from tests import builders


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        # Results must not depend on the session time zone, so use one far from UTC that observes daylight saving.
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
        # The tests write thousands of tiny files, so avoid creating a checksum file for each.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }
    session = get_session("local[4,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture
def work(tmp_path) -> str:
    return str(tmp_path / "work")


@pytest.fixture
def shop_with(spark, tmp_path):
    """Return a factory that builds a ``ShopDataset`` from rows by table name; unspecified tables are empty."""
    return partial(builders.shop_with, spark, tmp_path / "tables")


@pytest.fixture
def as_if_large(spark):
    """Force large-data code paths: lower the hot key threshold and disable broadcasts and partition coalescing."""
    settings = {
        HOT_KEY_ROWS[0]: "3",
        BROADCAST_ROWS_CONF[0]: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)
