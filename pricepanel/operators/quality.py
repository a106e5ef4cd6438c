"""Data-quality checks as aggregate expressions.

A check is ``(column, check_name, failing-row predicate)``. All checks of one
model run as a single aggregate of ``count_if`` expressions, one scan per
model, and the counts are unpivoted into one row per check.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Check:
    column: str
    name: str
    fails: Column


def not_null(column: str) -> Check:
    """Fails on NULL."""
    return Check(column, "not_null", F.col(column).isNull())


def negative(column: str) -> Check:
    """Fails on values below 0; NULL passes."""
    return Check(column, "negative", F.col(column) < 0)


def nonnegative(column: str) -> Check:
    """Expression check ``column >= 0``: fails where the predicate is false; NULL passes."""
    return Check(column, "nonnegative", ~(F.col(column) >= 0))


def expression(column: str, predicate: Column, name: str = "expression") -> Check:
    """Fails where ``predicate`` is false; NULL passes."""
    return Check(column, name, ~predicate)


def failures_of(df: DataFrame, model: str, checks: Sequence[Check]) -> DataFrame:
    """One row per check: ``model, column_name, check_name, failures``."""
    counts = df.agg(*[F.count_if(F.coalesce(c.fails, F.lit(False))).alias(f"c{i}") for i, c in enumerate(checks)])
    rows = F.array(
        *[
            F.struct(F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"), F.col(f"c{i}").alias("failures"))
            for i, c in enumerate(checks)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select(F.lit(model).alias("model"), "r.column_name", "r.check_name", "r.failures")


def failing_rows(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Each row of ``df`` once for every check that it fails, with the check's ``column_name`` and ``check_name``."""
    failed = [F.when(c.fails, F.struct(F.lit(c.column).alias("column_name"), F.lit(c.name).alias("check_name"))) for c in checks]
    return df.select("*", F.explode(F.array_compact(F.array(*failed))).alias("_failed")).select(*df.columns, "_failed.column_name", "_failed.check_name")


def report(models: Iterable[tuple[str, DataFrame, Sequence[Check]]]) -> DataFrame:
    """Failure counts of every check of every model."""
    parts = [failures_of(df, name, checks) for name, df, checks in models]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
