"""Queries that build the panel's staged, intermediate and fact tables.

Each query takes ``(spark, root)``, where ``root`` is the folder holding the
input tables, and returns a DataFrame. The reference SQL constants state the
same results in plain SQL for DuckDB.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pricepanel.operators.panel import order_latest_first
from pricepanel.operators.quality import Check
from pricepanel.plans import reference_sql as ref
from pricepanel.plans.panel import Panel
from pricepanel.sources import sinks


def stage_legacy_prices(spark: SparkSession, root: str) -> DataFrame:
    """The raw legacy table with every amount, VAT and rate parsed; one row per input row."""
    return Panel(spark, root).legacy_staged


def stage_modern_gross(spark: SparkSession, root: str) -> DataFrame:
    """The landed gross (with taxes) table with rate and amounts parsed; one row per landed row."""
    return Panel(spark, root).modern_staged("gross")


def stage_modern_net(spark: SparkSession, root: str) -> DataFrame:
    """The landed net (without taxes) table with rate and amounts parsed."""
    return Panel(spark, root).modern_staged("net")


def harmonize_legacy_prices(spark: SparkSession, root: str) -> DataFrame:
    """Legacy prices in euros with filled gross prices and inverted rates, weeks before 2005."""
    return Panel(spark, root).legacy_harmonized


def combine_modern_prices(spark: SparkSession, root: str) -> DataFrame:
    """Current gross and net rows paired by week and country into twelve prices."""
    return Panel(spark, root).modern_combined


def prices_long(spark: SparkSession, root: str, checks: Sequence[Check] = ()) -> DataFrame:
    """The long fact table of both eras, rebuilt and replaced atomically, latest week first.

    The table is published under the shared folder; the result is read back
    from the committed version. If rows fail one of ``checks``, nothing is
    published and the call fails.
    """
    target = sinks.workspace(spark, root, "prices_long")
    sinks.publish_table(Panel(spark, root).fact, target, checks=checks)
    return order_latest_first(sinks.read_published(spark, target))


STAGE_LEGACY_PRICES_SQL = ref.STAGED_LEGACY_SQL
STAGE_MODERN_GROSS_SQL = ref.staged_modern_sql("modern_gross")
STAGE_MODERN_NET_SQL = ref.staged_modern_sql("modern_net")
HARMONIZE_LEGACY_PRICES_SQL = ref.HARMONIZED_LEGACY_SQL
COMBINE_MODERN_PRICES_SQL = ref.COMBINED_MODERN_SQL
PRICES_LONG_SQL = ref.FACT_ROWS_SQL + " ORDER BY date DESC, country_code NULLS FIRST"
