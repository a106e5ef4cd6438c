"""Queries that explain the legacy harmonization row by row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.config import PRODUCTS
from pricepanel.functions import gross_from_parts
from pricepanel.plans.panel import Panel
from pricepanel.plans.reference_sql import CONVERTED_LEGACY_SQL, HARMONIZED_LEGACY_SQL, fill_gross_sql


def _per_product(df: DataFrame, fields: dict[str, str]) -> DataFrame:
    """One row per input row and product, with the product's measures under common names."""
    cells = F.array(
        *[F.struct(F.lit(p).alias("product"), *[F.col(f"{p}_{m}").alias(name) for name, m in fields.items()]) for p in PRODUCTS]
    )
    return df.select("date", "country_code", F.explode(cells).alias("_p")).select("date", "country_code", "_p.*")


def imputed_gross_rows(spark: SparkSession, root: str) -> DataFrame:
    """Legacy gross prices that harmonization filled from net, excise and VAT, with their inputs."""
    converted = Panel(spark, root).legacy_converted
    parts = _per_product(converted, {"net": "wo_taxes", "given": "with_taxes", "excise": "excise", "vat": "vat"})
    return (
        parts.where(F.col("given").isNull())
        .withColumn("gross", gross_from_parts(F.col("net"), F.col("excise"), F.col("vat")))
        .where(F.col("gross").isNotNull())
        .select("date", "country_code", "product", "net", "excise", "vat", "gross")
    )


IMPUTED_GROSS_ROWS_SQL = " UNION ALL ".join(
    f"SELECT date, country_code, '{p}' AS product, {p}_wo_taxes AS net, {p}_excise AS excise, {p}_vat AS vat, "
    f"{fill_gross_sql(f'{p}_wo_taxes', f'{p}_excise', f'{p}_vat')} AS gross FROM ({CONVERTED_LEGACY_SQL}) "
    f"WHERE {p}_with_taxes IS NULL AND {p}_wo_taxes IS NOT NULL AND {p}_excise IS NOT NULL AND {p}_vat IS NOT NULL"
    for p in PRODUCTS
)


def legacy_tax_decomposition(spark: SparkSession, root: str) -> DataFrame:
    """Each harmonized legacy gross price split into net, excise and VAT amount, in euros."""
    harmonized = Panel(spark, root).legacy_harmonized
    parts = _per_product(harmonized, {"net": "wo_taxes", "gross": "with_taxes", "excise": "excise", "vat_pct": "vat"})
    vat_amount = (F.col("net") + F.col("excise")).cast("double") * F.col("vat_pct").cast("double") / 100
    return (
        parts.where(F.col("net").isNotNull() & F.col("excise").isNotNull() & F.col("vat_pct").isNotNull())
        .withColumn("vat_amount", vat_amount)
        .select(
            "date", "country_code", "product", "net", "excise", "vat_pct", "vat_amount", "gross",
            ((F.col("gross") - F.col("net") - F.col("excise")).cast("double") - F.col("vat_amount")).alias("residual"),
        )
    )


LEGACY_TAX_DECOMPOSITION_SQL = " UNION ALL ".join(
    f"SELECT date, country_code, '{p}' AS product, {p}_wo_taxes AS net, {p}_excise AS excise, {p}_vat AS vat_pct, "
    f"CAST({p}_wo_taxes + {p}_excise AS DOUBLE) * CAST({p}_vat AS DOUBLE) / 100 AS vat_amount, {p}_with_taxes AS gross, "
    f"CAST({p}_with_taxes - {p}_wo_taxes - {p}_excise AS DOUBLE) - CAST({p}_wo_taxes + {p}_excise AS DOUBLE) * CAST({p}_vat AS DOUBLE) / 100 AS residual "
    f"FROM ({HARMONIZED_LEGACY_SQL}) WHERE {p}_wo_taxes IS NOT NULL AND {p}_excise IS NOT NULL AND {p}_vat IS NOT NULL"
    for p in PRODUCTS
)
