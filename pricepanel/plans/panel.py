"""Lazily built inputs every query of the panel shares.

``Panel(spark, root)`` names the tables under ``root`` and builds each derived
model on first use. Nothing runs until a query acts on a DataFrame, so a query
using only the modern tables never scans the legacy one.
``replaced`` names tables to use instead of those under ``root``, so a rebuild
from other sources goes through the same models.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.operators import editions, panel
from pricepanel.sources import tables


class Panel:
    def __init__(self, spark: SparkSession, root: str, replaced: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self.replaced = replaced or {}

    # raw tables
    @cached_property
    def lookup(self) -> DataFrame:
        return self.replaced.get("country_codes") or tables.read_country_codes(self.spark, self.root)

    @cached_property
    def legacy_raw(self) -> DataFrame:
        return self.replaced.get("legacy_prices") or tables.read_legacy_prices(self.spark, self.root)

    def modern_raw(self, side: str) -> DataFrame:
        return self.replaced.get(f"modern_{side}") or tables.read_modern(self.spark, self.root, side)

    @cached_property
    def cells(self) -> DataFrame:
        return tables.read_cells(self.spark, self.root)

    # staged tables
    @cached_property
    def legacy_staged(self) -> DataFrame:
        return panel.stage_legacy(self.legacy_raw)

    def modern_staged(self, side: str) -> DataFrame:
        return panel.stage_modern(self.modern_raw(side))

    # current modern rows: newest edition per (date, country)
    def modern_current_raw(self, side: str) -> DataFrame:
        return editions.current_rows(self.modern_raw(side))

    def modern_current(self, side: str) -> DataFrame:
        return panel.stage_modern(self.modern_current_raw(side))

    # intermediate models
    @cached_property
    def legacy_converted(self) -> DataFrame:
        return panel.convert_legacy(self.legacy_staged)

    @cached_property
    def legacy_harmonized(self) -> DataFrame:
        return panel.fill_and_invert(self.legacy_converted)

    @cached_property
    def modern_combined(self) -> DataFrame:
        return panel.combine_modern(self.modern_current("gross"), self.modern_current("net"))

    # fact table
    @cached_property
    def fact(self) -> DataFrame:
        return panel.fact_rows(self.legacy_harmonized, self.modern_combined, self.lookup)

    @cached_property
    def series(self) -> DataFrame:
        return panel.series_values(self.fact)

    def side_tagged(self, frame: str) -> DataFrame:
        """``modern_staged`` / ``modern_current`` / ... of both sides with a ``side`` column."""
        fn = getattr(self, frame)
        return fn("gross").withColumn("side", F.lit("gross")).unionByName(
            fn("net").withColumn("side", F.lit("net"))
        )
