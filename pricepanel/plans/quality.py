"""Data-quality queries over the raw, staged, intermediate and fact tables.

Text profiling melts the text columns of each raw table into
``(table_name, column_name, raw_text)`` with one ``explode`` per scan, then
counts with a partial-then-final aggregate, so a hot text value (such as a
common junk token) is pre-counted in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.config import LEGACY_AMOUNT_COLUMNS, PRODUCTS
from pricepanel.functions import decimal_comma_value, is_decimal_comma, parse_amount, parse_failed
from pricepanel.operators import quality as qc
from pricepanel.operators.panel import FACT_COLUMNS
from pricepanel.operators.reshape import bounded_broadcast, dealt_out, stack_by_name
from pricepanel.plans.panel import Panel
from pricepanel.sources.tables import TABLE_SCHEMAS
from pricepanel.plans.reference_sql import parse_sql
from pricepanel.plans.reference_sql import FACT_ROWS_SQL, STAGED_LEGACY_SQL, COMBINED_MODERN_SQL, HARMONIZED_LEGACY_SQL, staged_modern_sql

# Rows that a task counts at a time in search of copies.
ROWS_PER_TASK = 500_000
LEGACY_TEXT_COLUMNS = ["exchange_rate"] + LEGACY_AMOUNT_COLUMNS
MODERN_TEXT_COLUMNS = ["exchange_rate"] + list(PRODUCTS)
RAW_TEXT_COLUMNS = {
    "legacy_prices": LEGACY_TEXT_COLUMNS,
    "modern_gross": MODERN_TEXT_COLUMNS,
    "modern_net": MODERN_TEXT_COLUMNS,
}


def _raw(p: Panel, table: str) -> DataFrame:
    return p.legacy_raw if table == "legacy_prices" else p.modern_raw(table.split("_")[1])


def melt_text(df: DataFrame, table: str, columns: list[str], keep: list[str] = ()) -> DataFrame:
    """``(table_name, column_name, raw_text)`` for every non-NULL text cell of ``columns``."""
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_text")) for c in columns])
    return (
        df.select(*keep, F.explode(cells).alias("_c"))
        .select(F.lit(table).alias("table_name"), *keep, "_c.column_name", "_c.raw_text")
        .where(F.col("raw_text").isNotNull())
    )


def raw_text_cells(spark: SparkSession, root: str) -> DataFrame:
    p = Panel(spark, root)
    return stack_by_name(*[melt_text(_raw(p, t), t, cols) for t, cols in RAW_TEXT_COLUMNS.items()])


def _melt_sql(table: str, columns: list[str]) -> str:
    return " UNION ALL ".join(f"SELECT '{table}' AS table_name, '{c}' AS column_name, {c} AS raw_text FROM {table}" for c in columns)


_RAW_TEXT_SQL = " UNION ALL ".join(_melt_sql(t, c) for t, c in RAW_TEXT_COLUMNS.items())


def amount_parse_failures(spark: SparkSession, root: str) -> DataFrame:
    """Non-NULL amount and rate texts that do not parse as numbers, counted by table, column and text."""
    return (
        raw_text_cells(spark, root)
        .where(parse_failed("raw_text"))
        .groupBy("table_name", "column_name", "raw_text")
        .agg(F.count("*").alias("rows"))
    )


AMOUNT_PARSE_FAILURES_SQL = (
    f"SELECT table_name, column_name, raw_text, count(*) AS rows FROM ({_RAW_TEXT_SQL}) "
    f"WHERE raw_text IS NOT NULL AND {parse_sql('raw_text')} IS NULL GROUP BY ALL"
)


def decimal_comma_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Amount texts written with a decimal comma, the value the parse gives and the value meant."""
    return (
        raw_text_cells(spark, root)
        .where(is_decimal_comma("raw_text"))
        .groupBy("table_name", "column_name", "raw_text")
        .agg(F.count("*").alias("rows"))
        .withColumns({"parsed_value": parse_amount("raw_text"), "intended_value": decimal_comma_value("raw_text")})
    )


_TRIMMED = "regexp_replace(raw_text, '^\\s+|\\s+$', '', 'g')"
DECIMAL_COMMA_SUSPECTS_SQL = (
    f"SELECT table_name, column_name, raw_text, count(*) AS rows, any_value({parse_sql('raw_text')}) AS parsed_value, "
    f"any_value(TRY_CAST(replace(replace({_TRIMMED}, '.', ''), ',', '.') AS DECIMAL(38,9))) AS intended_value "
    f"FROM ({_RAW_TEXT_SQL}) WHERE regexp_full_match({_TRIMMED}, '-?[0-9]{{1,3}}(\\.[0-9]{{3}})*,[0-9]{{1,2}}') GROUP BY ALL"
)


def negative_prices(spark: SparkSession, root: str) -> DataFrame:
    """Every negative parsed amount of the staged tables, with table, column, edition, date and country."""
    p = Panel(spark, root)

    def melt(df: DataFrame, table: str, columns: list[str], edition) -> DataFrame:
        cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])
        return (
            df.select(edition.alias("edition_id"), "date", "country_code", F.explode(cells).alias("_c"))
            .where(F.col("_c.value") < 0)
            .select(F.lit(table).alias("table_name"), "_c.column_name", "edition_id", "date", "country_code", "_c.value")
        )

    return stack_by_name(
        melt(p.legacy_staged, "legacy_prices", LEGACY_TEXT_COLUMNS, F.lit(None).cast("long")),
        melt(p.modern_staged("gross"), "modern_gross", MODERN_TEXT_COLUMNS, F.col("edition_id")),
        melt(p.modern_staged("net"), "modern_net", MODERN_TEXT_COLUMNS, F.col("edition_id")),
    )


def _negative_sql(table: str, staged: str, columns: list[str], edition: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, {edition} AS edition_id, date, country_code, {c} AS value FROM ({staged}) WHERE {c} < 0"
        for c in columns
    )


NEGATIVE_PRICES_SQL = " UNION ALL ".join(
    [
        _negative_sql("legacy_prices", STAGED_LEGACY_SQL, LEGACY_TEXT_COLUMNS, "CAST(NULL AS BIGINT)"),
        _negative_sql("modern_gross", staged_modern_sql("modern_gross"), MODERN_TEXT_COLUMNS, "edition_id"),
        _negative_sql("modern_net", staged_modern_sql("modern_net"), MODERN_TEXT_COLUMNS, "edition_id"),
    ]
)


def unknown_country_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows whose country code has no exact lookup match, with a trimmed, upper-cased suggestion."""
    p = Panel(spark, root)
    codes = bounded_broadcast(p.lookup.select("country_code"))
    counted = stack_by_name(
        *[
            _raw(p, t).join(codes, "country_code", "left_anti").groupBy("country_code").agg(F.count("*").alias("rows")).withColumn("table_name", F.lit(t))
            for t in RAW_TEXT_COLUMNS
        ]
    )
    cleaned = F.upper(F.regexp_replace("country_code", r"^\s+|\s+$", ""))
    suggestions = codes.select(F.col("country_code").alias("suggestion"))
    return (
        counted.withColumn("_clean", cleaned)
        .join(suggestions, F.col("_clean") == F.col("suggestion"), "left")
        .select("table_name", "country_code", "rows", "suggestion")
    )


UNKNOWN_COUNTRY_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, r.country_code, count(*) AS rows, any_value(s.country_code) AS suggestion FROM {t} r "
    f"LEFT JOIN country_codes s ON s.country_code = upper(regexp_replace(r.country_code, '^\\s+|\\s+$', '', 'g')) "
    f"WHERE r.country_code IS NULL OR r.country_code NOT IN (SELECT country_code FROM country_codes) GROUP BY r.country_code"
    for t in RAW_TEXT_COLUMNS
)


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Total rows, distinct rows, surplus copies and the largest copy count of each raw table.

    Equal rows come from the same sheet, edition or bulletin. Each table is dealt out by these,
    so rows with much in common travel together and no task counts more than a bounded number.
    """
    p = Panel(spark, root)
    frames = {
        "legacy_prices": (p.legacy_raw, ["bulletin_number"]),
        "modern_gross": (p.modern_raw("gross"), ["edition_id"]),
        "modern_net": (p.modern_raw("net"), ["edition_id"]),
        "bulletin_cells": (p.cells, ["file", "sheet"]),
        "country_codes": (p.lookup, ["country_code"]),
    }
    parts = []
    for name, (df, origin) in frames.items():
        copies = dealt_out(df, origin, df.count(), ROWS_PER_TASK).groupBy(*df.columns).agg(F.count("*").alias("_n"))
        parts.append(
            copies.agg(
                F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
                F.count("*").alias("distinct_rows"),
                F.coalesce(F.max("_n"), F.lit(0)).cast("long").alias("max_copies"),
            ).select(F.lit(name).alias("table_name"), "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("surplus"), "max_copies")
        )
    return stack_by_name(*parts)


EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows, count(*) AS distinct_rows, (sum(n) - count(*))::BIGINT AS surplus, max(n) AS max_copies "
    f"FROM (SELECT count(*) AS n FROM {t} GROUP BY {', '.join(f'\"{c}\"' for c in TABLE_SCHEMAS[t].fieldNames())})"
    for t in ("legacy_prices", "modern_gross", "modern_net", "bulletin_cells", "country_codes")
)


# ------------------------------------------------------------ check report


def fact_checks() -> list[qc.Check]:
    """The declared checks of the fact table."""
    return [*(qc.not_null(c) for c in FACT_COLUMNS), qc.nonnegative("euro_exch_rate"), qc.nonnegative("price")]


def declared_checks(p: Panel) -> list[tuple[str, DataFrame, list[qc.Check]]]:
    """The 87 declared checks, grouped by the model they run on."""
    legacy_decimals = LEGACY_TEXT_COLUMNS
    modern_decimals = MODERN_TEXT_COLUMNS
    return [
        (
            "stage_legacy_prices",
            p.legacy_staged,
            [qc.not_null(c) for c in ("bulletin_number", "date", "price_in_euros", "country_code")] + [qc.negative(c) for c in legacy_decimals],
        ),
        ("stage_modern_gross", p.modern_staged("gross"), [qc.not_null("date"), qc.not_null("country_code")] + [qc.negative(c) for c in modern_decimals]),
        ("stage_modern_net", p.modern_staged("net"), [qc.not_null("date"), qc.not_null("country_code")] + [qc.negative(c) for c in modern_decimals]),
        (
            "harmonize_legacy_prices",
            p.legacy_harmonized,
            [qc.not_null("date"), qc.not_null("country_code")] + [qc.negative(c) for c in legacy_decimals],
        ),
        ("combine_modern_prices", p.modern_combined, [qc.not_null("date"), qc.not_null("country_code")]),
        ("prices_long", p.fact, fact_checks()),
    ]


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Failure count of each of the 87 declared checks; one aggregate per model."""
    return qc.report(declared_checks(Panel(spark, root)))


def _report_sql(model: str, source: str, checks: list[tuple[str, str, str]]) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE {pred}) AS c{i}" for i, (_, _, pred) in enumerate(checks))
    rows = " UNION ALL ".join(f"SELECT '{model}' AS model, '{c}' AS column_name, '{n}' AS check_name, c{i} AS failures FROM t" for i, (c, n, _) in enumerate(checks))
    return f"(WITH t AS (SELECT {counts} FROM ({source})) {rows})"


def _nn(c: str) -> tuple[str, str, str]:
    return (c, "not_null", f"{c} IS NULL")


def _neg(c: str) -> tuple[str, str, str]:
    return (c, "negative", f"{c} < 0")


QUALITY_REPORT_SQL = " UNION ALL ".join(
    [
        _report_sql("stage_legacy_prices", STAGED_LEGACY_SQL, [_nn(c) for c in ("bulletin_number", "date", "price_in_euros", "country_code")] + [_neg(c) for c in LEGACY_TEXT_COLUMNS]),
        _report_sql("stage_modern_gross", staged_modern_sql("modern_gross"), [_nn("date"), _nn("country_code")] + [_neg(c) for c in MODERN_TEXT_COLUMNS]),
        _report_sql("stage_modern_net", staged_modern_sql("modern_net"), [_nn("date"), _nn("country_code")] + [_neg(c) for c in MODERN_TEXT_COLUMNS]),
        _report_sql("harmonize_legacy_prices", HARMONIZED_LEGACY_SQL, [_nn("date"), _nn("country_code")] + [_neg(c) for c in LEGACY_TEXT_COLUMNS]),
        _report_sql("combine_modern_prices", COMBINED_MODERN_SQL, [_nn("date"), _nn("country_code")]),
        _report_sql(
            "prices_long",
            FACT_ROWS_SQL,
            [_nn(c) for c in ("date", "country_name", "country_code", "product_name", "price_units", "currency_code", "euro_exch_rate", "price", "taxes")]
            + [("euro_exch_rate", "nonnegative", "euro_exch_rate < 0"), ("price", "nonnegative", "price < 0")],
        ),
    ]
)
