"""Queries over the fact table itself: key conflicts, coverage and exchange rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.plans.panel import Panel
from pricepanel.plans.series import value_days_before
from pricepanel.plans.reference_sql import FACT_ROWS_SQL


def key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Fact keys (week, country, product, tax flag) carrying more than one distinct price."""
    return (
        Panel(spark, root)
        .fact.groupBy("date", "country_code", "product_name", "taxes")
        .agg(
            F.count_distinct("price").alias("prices"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.count_distinct("euro_exch_rate").alias("rates"),
        )
        .where(F.col("prices") >= 2)
    )


KEY_CONFLICTS_SQL = (
    "SELECT date, country_code, product_name, taxes, count(DISTINCT price) AS prices, min(price) AS min_price, max(price) AS max_price, "
    f"count(DISTINCT euro_exch_rate) AS rates FROM ({FACT_ROWS_SQL}) GROUP BY ALL HAVING count(DISTINCT price) >= 2"
)


def coverage_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Weeks, products and rows each country reported per year."""
    return (
        Panel(spark, root)
        .fact.where(F.col("country_code").isNotNull())
        .groupBy("country_code", F.year("date").alias("year"))
        .agg(
            F.count_distinct("date").alias("weeks"),
            F.count_distinct("product_name").alias("products"),
            F.count("*").alias("rows"),
            F.count_if("taxes").alias("gross_rows"),
        )
    )


COVERAGE_MATRIX_SQL = (
    "SELECT country_code, CAST(year(date) AS INT) AS year, count(DISTINCT date) AS weeks, count(DISTINCT product_name) AS products, "
    f"count(*) AS rows, count(*) FILTER (WHERE taxes) AS gross_rows FROM ({FACT_ROWS_SQL}) WHERE country_code IS NOT NULL GROUP BY ALL"
)


def exchange_rate_history(spark: SparkSession, root: str) -> DataFrame:
    """Weekly rate per country (mean of its distinct rates) with the week-over-week change."""
    fact = Panel(spark, root).fact
    rates = (
        fact.where(F.col("country_code").isNotNull() & F.col("euro_exch_rate").isNotNull())
        .select("date", "country_code", "euro_exch_rate")
        .distinct()
        .groupBy("date", "country_code")
        .agg(F.avg("euro_exch_rate").cast("double").alias("rate"), F.count("*").alias("rates"))
    )
    return (
        rates.select("date", "country_code", "rate", "rates", value_days_before(7, ["country_code"], "rate").alias("previous_rate"))
        .withColumn(
            "change_pct",
            F.when(F.col("previous_rate") != 0, F.try_divide(100 * (F.col("rate") - F.col("previous_rate")), F.col("previous_rate"))),
        )
    )


EXCHANGE_RATE_HISTORY_SQL = (
    "WITH r AS (SELECT date, country_code, CAST(avg(euro_exch_rate) AS DOUBLE) AS rate, count(*) AS rates FROM "
    f"(SELECT DISTINCT date, country_code, euro_exch_rate FROM ({FACT_ROWS_SQL}) WHERE country_code IS NOT NULL AND euro_exch_rate IS NOT NULL) GROUP BY ALL) "
    "SELECT r.date, r.country_code, r.rate, r.rates, p.rate AS previous_rate, "
    "CASE WHEN p.rate <> 0 THEN 100 * (r.rate - p.rate) / p.rate END AS change_pct FROM r LEFT JOIN r p ON p.country_code = r.country_code AND p.date = r.date - 7"
)
