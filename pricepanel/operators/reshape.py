"""Reshaping and lookup operators: unpivot, product labels, country enrichment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.config import PRODUCT_NAMES, PRODUCT_UNITS, PRODUCTS

# Largest lookup the library will broadcast to every executor.
MAX_BROADCAST_ROWS = 100_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Mark ``small`` for broadcast only after checking it holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unmarked, so the join falls back to a shuffle join (or to AQE's own
    runtime-measured broadcast).
    """
    n = small.limit(max_rows + 1).count()
    return F.broadcast(small) if n <= max_rows else small


def dealt_out(df: DataFrame, key: Sequence[str], total: int, per_task: int) -> DataFrame:
    """``df`` dealt out by ``key`` into partitions of at most about ``per_task`` rows, if it has ``total``.

    What a task holds then stays the same however large the table is. Groupings and
    windows whose keys include ``key`` need no further exchange.
    """
    return df.repartition(max(total // per_task + 1, df.sparkSession.sparkContext.defaultParallelism), *key)


def literal_map(mapping: dict[str, str]) -> Column:
    """A literal ``map<string,string>`` column, folded to a constant by Catalyst."""
    return F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])


def unpivot_prices(
    df: DataFrame,
    ids: Sequence[str],
    products: Sequence[str] = PRODUCTS,
    gross_suffix: str = "_with_taxes",
    net_suffix: str = "_wo_taxes",
) -> DataFrame:
    """Melt each product's gross and net columns into ``(product, taxes, price)`` rows.

    One ``Expand`` per input, so the table is scanned once rather than once per
    product. Rows with a NULL price are dropped; zero and negative prices stay.
    """
    cells = []
    for p in products:
        cells.append(F.struct(F.lit(p).alias("product"), F.lit(True).alias("taxes"), F.col(p + gross_suffix).alias("price")))
        cells.append(F.struct(F.lit(p).alias("product"), F.lit(False).alias("taxes"), F.col(p + net_suffix).alias("price")))
    return (
        df.select(*ids, F.explode(F.array(*cells)).alias("m"))
        .select(*ids, "m.product", "m.taxes", "m.price")
        .where(F.col("price").isNotNull())
    )


def label_products(df: DataFrame, product_col: str = "product") -> DataFrame:
    """Attach each product's display name and price unit."""
    return df.withColumns(
        {
            "product_name": literal_map(PRODUCT_NAMES)[F.col(product_col)],
            "price_units": literal_map(PRODUCT_UNITS)[F.col(product_col)],
        }
    )


def enrich_country(df: DataFrame, lookup: DataFrame, key: str = "country_code") -> DataFrame:
    """Left join to the country lookup on exact code equality.

    The output ``country_code`` comes from the lookup side, so a code missing
    from the lookup becomes NULL along with the name and currency.
    """
    lu = bounded_broadcast(
        lookup.select(
            F.col("country_code").alias("_lu_code"),
            F.col("country_name"),
            F.col("currency_code").alias("_lu_currency"),
        )
    )
    return (
        df.join(lu, df[key] == lu["_lu_code"], "left")
        .drop(key)
        .withColumnRenamed("_lu_code", key)
    )


def stack_by_name(*dfs: DataFrame) -> DataFrame:
    """Concatenate by column name; a column one input lacks becomes NULL."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
