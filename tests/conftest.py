"""Shared fixtures: one local Spark session and the test-data folders.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession


def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str) -> str:
    return os.path.join(data_dir(), sf)


def pieces_read(spark, monkeypatch, load) -> list[int]:
    """In how many pieces the cells were read each time ``load`` wrote a table, with pieces of at most 100 kB."""
    from pricepanel.sources import sinks, tables

    root, write, found = sf_dir("sf0.01"), sinks.write_version, []

    def counted(df, *more):
        found.append(tables.read_cells(spark, root).rdd.getNumPartitions())
        return write(df, *more)

    monkeypatch.setattr(tables, "CELL_SPLIT", "100k")
    monkeypatch.setattr(sinks, "write_version", counted)
    before = spark.conf.get(tables.SPLIT_SETTING)
    load(spark, root)
    assert spark.conf.get(tables.SPLIT_SETTING) == before
    return found


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="pricepanel-tests-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("pricepanel-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_root():
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def mid_root():
    return sf_dir("sf0.01")
