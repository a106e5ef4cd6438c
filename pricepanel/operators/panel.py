"""The price-panel models as DataFrame -> DataFrame operators.

staged legacy -> harmonized legacy ─┐
current gross ┬> combined modern ───┼> fact rows (long, enriched, distinct)
current net ──┘                     │
country lookup ─────────────────────┘

All steps are built-in expressions, so staging through the fact table compiles
into one Catalyst plan: one scan and one ``Expand`` per era, a broadcast of the
size-checked lookup, a shuffle join pairing the two modern sides, and one
partial-then-final aggregate for the distinct.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.config import LEGACY_AMOUNT_COLUMNS, MODERN_ERA_START, PRODUCTS
from pricepanel.functions import (
    convert_currency,
    fail_on_zero_rate,
    impute_gross,
    invert_rate,
    parse_amount,
    resolve_currency,
)
from pricepanel.operators.reshape import enrich_country, label_products, unpivot_prices

FACT_COLUMNS = [
    "date",
    "country_name",
    "country_code",
    "product_name",
    "price_units",
    "currency_code",
    "euro_exch_rate",
    "price",
    "taxes",
]
WIDE_IDS = ["date", "country_code", "exchange_rate"]


def stage_legacy(raw: DataFrame) -> DataFrame:
    """Type the raw legacy table: every amount, VAT and rate text to ``decimal(38,9)``."""
    return raw.select(
        "bulletin_number",
        "date",
        parse_amount("exchange_rate").alias("exchange_rate"),
        "price_in_euros",
        "country_code",
        *[parse_amount(c).alias(c) for c in LEGACY_AMOUNT_COLUMNS],
    )


def stage_modern(raw: DataFrame) -> DataFrame:
    """Type a landed modern table: rate and six amounts to ``decimal(38,9)``."""
    return raw.select(
        "edition_id",
        "loaded_at",
        "date",
        "country_code",
        parse_amount("exchange_rate").alias("exchange_rate"),
        *[parse_amount(p).alias(p) for p in PRODUCTS],
    )


def before_year(df: DataFrame, start: str = MODERN_ERA_START, col: str = "date") -> DataFrame:
    """Rows dated before ``start``; NULL dates drop. A plain date comparison reaches the Parquet reader."""
    return df.where(F.col(col) < F.lit(start).cast("date"))


def _with_each_product(df: DataFrame, change: Callable[[Column], dict[str, Column]]) -> DataFrame:
    """``df`` with the measures of every product that ``change`` gives for a struct of them.

    The products pass through one expression as an array. Written out for each column,
    the generated method would outgrow what the JVM compiles.
    """
    measures = ("wo_taxes", "with_taxes", "vat", "excise")
    parts = F.array(*[F.struct(*[F.col(f"{p}_{m}").alias(m) for m in measures]) for p in PRODUCTS])
    changed = F.transform(parts, lambda x: F.struct(*[c.alias(m) for m, c in change(x).items()]))
    names = list(change(F.col("_changed")))
    out = df.withColumn("_changed", changed)
    return out.withColumns({f"{p}_{m}": F.col("_changed")[i][m] for i, p in enumerate(PRODUCTS) for m in names}).drop("_changed")


def convert_legacy(staged: DataFrame) -> DataFrame:
    """Legacy rows before 2005 with net, gross and excise in euros, gross not yet filled.

    Non-euro amounts are divided by the original rate and rounded to two
    places; euro amounts pass unrounded; VAT is a percentage and never
    converted. A zero rate fails the job.
    """
    rate = fail_on_zero_rate(F.col("exchange_rate"))
    euros = F.col("price_in_euros")
    checked = before_year(staged).withColumn("exchange_rate", rate)
    converted = lambda x: {m: convert_currency(x[m], F.col("exchange_rate"), euros) for m in ("wo_taxes", "with_taxes", "excise")}
    return _with_each_product(checked, converted)


def fill_and_invert(converted: DataFrame) -> DataFrame:
    """Fill NULL gross prices from the converted parts, then invert the rate."""
    filled = _with_each_product(converted, lambda x: {"with_taxes": impute_gross(x["with_taxes"], x["wo_taxes"], x["excise"], x["vat"])})
    measures = [f"{p}_{m}" for p in PRODUCTS for m in ("wo_taxes", "with_taxes", "vat", "excise")]
    return filled.select("date", "country_code", invert_rate(F.col("exchange_rate")).alias("exchange_rate"), *measures)


def harmonize_legacy(staged: DataFrame) -> DataFrame:
    """Euro prices, filled gross prices and inverted rates for weeks before 2005."""
    return fill_and_invert(convert_legacy(staged))


def combine_modern(gross: DataFrame, net: DataFrame) -> DataFrame:
    """Pair gross and net rows of equal date and country code into twelve prices.

    Inner join: keys on one side only vanish and repeated keys multiply. The
    exchange rate comes from the gross side.
    """
    g = gross.select(
        "date", "country_code", "exchange_rate", *[F.col(p).alias(f"{p}_with_taxes") for p in PRODUCTS]
    )
    n = net.select("date", "country_code", *[F.col(p).alias(f"{p}_wo_taxes") for p in PRODUCTS])
    return g.join(n, ["date", "country_code"], "inner").select(
        "date",
        "country_code",
        "exchange_rate",
        *[f"{p}_with_taxes" for p in PRODUCTS],
        *[f"{p}_wo_taxes" for p in PRODUCTS],
    )


def long_prices(wide: DataFrame, *more: str) -> DataFrame:
    """Long rows ``(date, country_code, exchange_rate, product, taxes, price)`` of a wide era, and ``more`` of its columns."""
    ids = [*WIDE_IDS, *more]
    return unpivot_prices(wide.select(*ids, *[f"{p}_{s}" for p in PRODUCTS for s in ("with_taxes", "wo_taxes")]), ids)


def labelled_prices(long: DataFrame, lookup: DataFrame, *more: str) -> DataFrame:
    """Long rows with the nine fact columns, and ``more`` of their own; repeats stay."""
    return enrich_country(label_products(long), lookup).select(
        "date",
        "country_name",
        "country_code",
        "product_name",
        "price_units",
        resolve_currency(F.col("exchange_rate"), F.col("_lu_currency")).alias("currency_code"),
        F.col("exchange_rate").alias("euro_exch_rate"),
        "price",
        "taxes",
        *more,
    )


def fact_rows(legacy: DataFrame, modern: DataFrame, lookup: DataFrame) -> DataFrame:
    """The nine-column fact rows of both eras, distinct over all nine columns, unordered."""
    return labelled_prices(long_prices(legacy).unionByName(long_prices(modern)), lookup).distinct()


def order_latest_first(df: DataFrame) -> DataFrame:
    """Sort by date descending, then country code ascending (NULL codes first)."""
    return df.orderBy(F.col("date").desc_nulls_last(), F.col("country_code").asc_nulls_first())


def series_values(fact: DataFrame) -> DataFrame:
    """One value per (date, country, product, tax flag): the mean of its fact prices.

    Fact rows with a NULL country code are left out. The result has at most one
    row per week of a series, so later windows partitioned by series hold a
    calendar-bounded number of rows per task, whatever the data volume.
    """
    return (
        fact.where(F.col("country_code").isNotNull())
        .groupBy("date", "country_code", "product_name", "taxes")
        .agg(F.avg("price").cast("double").alias("price"))
    )
