"""Declared schemas of the input tables and their scans.

Schemas are declared, never inferred: a scan with a declared schema plans
without touching the files, and Catalyst prunes it to the columns a query uses
and pushes its filters into the Parquet reader.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BooleanType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from pricepanel.config import LEGACY_RAW_COLUMNS, MODERN_COLUMNS


def _legacy_schema() -> StructType:
    special = {"bulletin_number": LongType(), "date": DateType(), "price_in_euros": BooleanType()}
    return StructType([StructField(c, special.get(c, StringType())) for c in LEGACY_RAW_COLUMNS])


def _modern_schema() -> StructType:
    special = {"edition_id": LongType(), "loaded_at": TimestampType(), "date": DateType()}
    return StructType([StructField(c, special.get(c, StringType())) for c in MODERN_COLUMNS])


COUNTRY_CODES_SCHEMA = StructType(
    [
        StructField("country_code", StringType()),
        StructField("country_name", StringType()),
        StructField("currency_code", StringType()),
        StructField("euro_year", LongType()),
    ]
)
LEGACY_PRICES_SCHEMA = _legacy_schema()
MODERN_PRICES_SCHEMA = _modern_schema()
CELLS_SCHEMA = StructType(
    [
        StructField("file", StringType()),
        StructField("sheet", StringType()),
        StructField("row", IntegerType()),
        StructField("col", IntegerType()),
        StructField("value", StringType()),
    ]
)

TABLE_SCHEMAS = {
    "country_codes": COUNTRY_CODES_SCHEMA,
    "legacy_prices": LEGACY_PRICES_SCHEMA,
    "modern_gross": MODERN_PRICES_SCHEMA,
    "modern_net": MODERN_PRICES_SCHEMA,
    "bulletin_cells": CELLS_SCHEMA,
}


SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
# Cells repeat so much that a byte of a file may hold a third of one: this is some 1.5 million cells.
CELL_SPLIT = "4m"


@contextmanager
def small_splits(spark: SparkSession, size: str | None = None) -> Iterator[None]:
    """Within it, jobs read tables in pieces of at most ``size``, by default :data:`CELL_SPLIT`.

    A task that deals its rows out to many partitions holds all of them at once, so what
    it holds must not grow with the table.
    """
    before = spark.conf.get(SPLIT_SETTING)
    spark.conf.set(SPLIT_SETTING, size or CELL_SPLIT)
    try:
        yield
    finally:
        spark.conf.set(SPLIT_SETTING, before)


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one of the panel's tables with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(root, name))


def read_country_codes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "country_codes")


def read_legacy_prices(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "legacy_prices")


def read_modern(spark: SparkSession, root: str, side: str) -> DataFrame:
    """One landed modern table: ``side`` is ``gross`` (with taxes) or ``net``."""
    if side not in ("gross", "net"):
        raise ValueError(f"side must be 'gross' or 'net', not {side!r}")
    return read_table(spark, root, f"modern_{side}")


def read_cells(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "bulletin_cells")


def load_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Country lookup from a UTF-8 CSV file with a header.

    Text passes unchanged, line breaks and white space inside quotes included. An empty
    field is NULL, a quoted empty one an empty text. A record with missing fields or a
    euro year that is no integer fails the job.
    """
    options = {
        "header": True,
        "enforceSchema": False,
        "mode": "FAILFAST",
        "multiLine": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "nullValue": "\0",  # an empty field reads as this value, a quoted one as the empty text
        "emptyValue": "",
    }
    return spark.read.options(**options).csv(path, schema=COUNTRY_CODES_SCHEMA)
