"""Removal of boilerplate lines, those that stand on many different sites.

Each line's sites are counted by a HyperLogLog sketch, of a bounded size, which
Spark merges from partial aggregates; so a line in a third of all documents costs
no more than others. Only lines whose estimate is close to the limit get an exact
distinct count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import spread_join, stored


def line_key(line: Column) -> Column:
    """A hash of a line without the blanks around it."""
    return F.xxhash64(F.trim(line))


def boilerplate_lines(lines: DataFrame, min_sites: int, precision: int = 12) -> DataFrame:
    """The ``line`` keys of ``lines`` (``line``, ``site``) that at least ``min_sites`` distinct sites have.

    Estimates within four standard errors of the limit are counted exactly.
    """
    error = 4 * 1.04 / 2 ** (precision / 2)
    estimates = lines.groupBy("line").agg(F.hll_sketch_estimate(F.hll_sketch_agg("site", precision)).alias("sites")).where(F.col("sites") >= min_sites * (1 - error) - 1)
    estimates = stored(estimates)
    sure = F.col("sites") > min_sites * (1 + error) + 1
    exact = (
        lines.distinct()
        .join(estimates.where(~sure).select("line"), "line", "left_semi")
        .groupBy("line")
        .agg(F.count("site").alias("sites"))
        .where(F.col("sites") >= min_sites)
    )
    return estimates.where(sure).select("line").union(exact.select("line"))


def without_boilerplate(docs: DataFrame, min_sites: int = 10, id_col: str = "doc_id", text_col: str = "text", site_col: str = "source") -> DataFrame:
    """Each document without boilerplate: ``doc_id``, ``n_lines``, ``n_removed``, ``text``.

    Lines end at a line feed and are compared without the blanks around them; blank
    lines stay. Rows without a site don't count towards a line's sites, but lose
    boilerplate too. A NULL text has one empty line; a row without an id is passed
    on as it is. Rows with the same id lose the same lines. Other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(site_col).cast("string").alias("site"))
    lines = stored(
        rows.select("doc_id", "site", F.explode(F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), line_key))).alias("line"))
    )
    found = stored(boilerplate_lines(lines.where("site is not null").select("line", "site"), min_sites))
    gone = spread_join(lines.select("doc_id", "line"), found, ["line"], "doc_id").groupBy("doc_id").agg(F.collect_set("line").alias("gone"))
    every = F.split("text", "\n")
    kept = F.when(F.col("gone").isNull(), every).otherwise(F.filter(every, lambda x: (F.trim(x) == "") | ~F.array_contains("gone", line_key(x))))
    return (
        rows.join(gone, "doc_id", "left")
        .select("doc_id", F.size(every).cast("long").alias("n_lines"), F.array_join(kept, "\n").alias("text"), F.size(kept).cast("long").alias("n_kept"))
        .select("doc_id", "n_lines", (F.col("n_lines") - F.col("n_kept")).alias("n_removed"), "text")
    )


def documents_without_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that at least ten sources share."""
    return without_boilerplate(spark.read.parquet(f"{root}/documents.parquet"))
