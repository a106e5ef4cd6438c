"""Queries over workbook cells: profiling, layout audit, ingestion and the weekly refresh.

The loaders write their raw tables with :func:`pricepanel.sources.sinks.publish_table`,
which replaces a table atomically, and return the committed table read back.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.config import LEGACY_RAW_COLUMNS, MODERN_COLUMNS, MODERN_HEADERS
from pricepanel.functions import is_plain_number, utc_midnight
from pricepanel.functions.amounts import CELL_DATETIME
from pricepanel.operators import editions, panel, sheets
from pricepanel.operators.reshape import literal_map
from pricepanel.plans.panel import Panel
from pricepanel.sources import sinks
from pricepanel.sources.tables import LEGACY_PRICES_SCHEMA, small_splits


def cell_type_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet name and column: how many cells read as dates, numbers, missing-value tokens or text."""
    cells = Panel(spark, root).cells
    kind = (
        F.when(F.col("value").rlike(CELL_DATETIME), "d")
        .when(is_plain_number("value"), "n")
        .when(F.col("value") == sheets.NA_TOKEN, "a")
        .otherwise("o")
    )
    c = cells.withColumn("_k", kind)
    return c.groupBy("sheet", "col").agg(
        F.count("*").alias("cells"),
        F.count_if(F.col("_k") == "d").alias("dates"),
        F.count_if(F.col("_k") == "n").alias("numbers"),
        F.count_if(F.col("_k") == "a").alias("na_tokens"),
        F.count_if(F.col("_k") == "o").alias("other"),
        F.count_distinct("file").alias("files"),
    )


_CLEAN = "regexp_replace(replace(value, ',', ''), '^\\s+|\\s+$', '', 'g')"
CELL_TYPE_PROFILE_SQL = (
    "SELECT sheet, col, count(*) AS cells, count(*) FILTER (WHERE k = 'd') AS dates, count(*) FILTER (WHERE k = 'n') AS numbers, "
    "count(*) FILTER (WHERE k = 'a') AS na_tokens, count(*) FILTER (WHERE k = 'o') AS other, count(DISTINCT file) AS files FROM ("
    "SELECT *, CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN 'd' "
    f"WHEN regexp_full_match({_CLEAN}, '-?[0-9]+(\\.[0-9]+)?') THEN 'n' WHEN value = 'N.A' THEN 'a' ELSE 'o' END AS k FROM bulletin_cells) GROUP BY ALL"
)


def sheet_layout_audit(spark: SparkSession, root: str) -> DataFrame:
    """Label and block counts of every stacked per-country sheet, flagging sheets where they differ."""
    cells = Panel(spark, root).cells
    return sheets.layout_audit(cells, sheets.NET_STACKED).unionByName(sheets.layout_audit(cells, sheets.GROSS_STACKED))


def _audit_sql(sheet: str, label_col: int, label_filter: str) -> str:
    dated = (
        f"SELECT file, row, value FROM bulletin_cells WHERE sheet = '{sheet}' AND col = 2 AND row > 1 "
        "AND regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')"
    )
    return (
        f"(WITH s AS (SELECT DISTINCT file, sheet FROM bulletin_cells WHERE sheet = '{sheet}'), "
        f"l AS (SELECT file, count(*) AS labels FROM bulletin_cells WHERE sheet = '{sheet}' AND col = {label_col} AND row > 1 {label_filter} GROUP BY file), "
        f"d AS ({dated}), a AS (SELECT file, arg_min(value, row) AS anchor FROM d GROUP BY file), "
        "b AS (SELECT d.file, count(*) AS blocks FROM d JOIN a ON a.file = d.file AND d.value = a.anchor GROUP BY d.file) "
        "SELECT s.file, s.sheet, coalesce(l.labels, 0) AS labels, coalesce(b.blocks, 0) AS blocks, "
        "coalesce(l.labels, 0) = coalesce(b.blocks, 0) AS consistent, CAST(substr(a.anchor, 1, 10) AS DATE) AS anchor_date "
        "FROM s LEFT JOIN l USING (file) LEFT JOIN b USING (file) LEFT JOIN a USING (file))"
    )


SHEET_LAYOUT_AUDIT_SQL = (
    _audit_sql("Prices wo taxes, per CTR", 1, "")
    + " UNION ALL "
    + _audit_sql("Prices with taxes, per CTR", 2, "AND regexp_matches(value, '^[A-Z]{2}')")
)


def quarantined_sheets(spark: SparkSession, root: str) -> DataFrame:
    """The stacked sheets that the loaders leave out because their labels and blocks differ in number."""
    audit = sheet_layout_audit(spark, root).where(~F.col("consistent") & F.col("file").startswith("history/"))
    return audit.select("file", "sheet", (F.col("sheet") == "Prices with taxes, per CTR").alias("taxes"), "labels", "blocks", "anchor_date")


QUARANTINED_SHEETS_SQL = f"SELECT file, sheet, sheet = 'Prices with taxes, per CTR' AS taxes, labels, blocks, anchor_date FROM ({SHEET_LAYOUT_AUDIT_SQL}) WHERE NOT consistent AND file LIKE 'history/%'"


def header_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct header text of history sheets, the raw column it maps to and how often it is used."""
    cells = sheets.history_cells(Panel(spark, root).cells)
    header_rows = cells.where((F.col("col") == 2) & (F.col("value") == "Date")).select("file", "sheet", "row").distinct()
    headers = cells.join(header_rows, ["file", "sheet", "row"], "left_semi")
    return headers.groupBy(F.col("value").alias("header")).agg(
        F.count_distinct("file", "sheet").alias("sheets"), F.count("*").alias("cells")
    ).select("header", literal_map(MODERN_HEADERS)[F.col("header")].alias("mapped_column"), "sheets", "cells")


def _sql_text(s: str) -> str:
    return "'" + s.replace("'", "''").replace("\r", "' || chr(13) || '") + "'"


HEADER_INVENTORY_SQL = (
    "WITH h AS (SELECT c.* FROM bulletin_cells c WHERE c.file LIKE 'history/%' AND EXISTS (SELECT 1 FROM bulletin_cells d WHERE d.file = c.file "
    "AND d.sheet = c.sheet AND d.row = c.row AND d.col = 2 AND d.value = 'Date')), "
    "m AS (SELECT * FROM (VALUES " + ", ".join(f"({_sql_text(k)}, '{v}')" for k, v in MODERN_HEADERS.items()) + ") t(header, mapped_column)) "
    "SELECT h.value AS header, any_value(m.mapped_column) AS mapped_column, count(DISTINCT (h.file, h.sheet)) AS sheets, count(*) AS cells "
    "FROM h LEFT JOIN m ON m.header = h.value GROUP BY h.value"
)


# ----------------------------------------------------------------- loaders


def load_legacy_extractions(cells: DataFrame) -> DataFrame:
    """The raw legacy table from extraction sheets, after checking every sheet has all listed headers."""
    headers = sheets.extraction_headers(cells)
    missing = sheets.files_missing_headers(headers, cells).limit(10).collect()
    if missing:
        raise ValueError("extraction sheets lack listed headers: " + ", ".join(r.file for r in missing))
    return sheets.extract_legacy(cells)


def ingest_legacy_extractions(spark: SparkSession, root: str) -> DataFrame:
    """Load every legacy extraction sheet into the raw legacy table, replacing it atomically."""
    target = sinks.workspace(spark, root, "raw", "legacy_prices")
    sinks.publish_table(load_legacy_extractions(Panel(spark, root).cells), target)
    return sinks.read_published(spark, target, LEGACY_PRICES_SCHEMA).select(*LEGACY_RAW_COLUMNS)


def _extraction_sql() -> str:
    from pricepanel.config import legacy_header_map

    m = legacy_header_map()
    cols = []
    for c in LEGACY_RAW_COLUMNS:
        header = next(k for k, v in m.items() if v == c)
        v = f"max(d.value) FILTER (WHERE h.value = '{header}')"
        if c == "bulletin_number":
            v = f"CAST({v} AS BIGINT)"
        elif c == "date":
            v = f"CAST(substr({v}, 1, 10) AS DATE)"
        elif c == "price_in_euros":
            v = f"coalesce({v} = 'True', false)"
        cols.append(f"{v} AS {c}")
    return (
        f"SELECT {', '.join(cols)} FROM bulletin_cells d LEFT JOIN bulletin_cells h ON h.file = d.file AND h.sheet = d.sheet AND h.row = 1 AND h.col = d.col "
        "WHERE d.sheet = 'extraction' AND d.row > 1 GROUP BY d.file, d.row"
    )


INGEST_LEGACY_EXTRACTIONS_SQL = _extraction_sql()


@contextmanager
def extracted_modern(cells: DataFrame, side: str, base: str) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Rows and audit of :func:`sheets.extract_modern`, to be written within the block by tasks that read few cells each.

    The side's cells lie under ``base`` meanwhile.
    """
    with small_splits(cells.sparkSession), sinks.in_small_files(sheets.side_cells(cells, side), f"{base}/cells_{side}", sheets.CELLS_PER_TASK) as few:
        yield sheets.extract_modern(few, side)


def _ingest_modern(spark: SparkSession, root: str, side: str) -> DataFrame:
    base = sinks.workspace(spark, root, "raw")
    target = f"{base}/extracted_{side}"
    with extracted_modern(Panel(spark, root).cells, side, base) as (rows, audit):
        sinks.publish_table(audit.where(~F.col("consistent")), f"{base}/quarantined_sheets_{side}")
        sinks.publish_table(rows, target)
    return sinks.read_published(spark, target)


def ingest_modern_net_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Extract the without-taxes sheets of every history workbook into raw rows.

    Stacked sheets whose label and block counts differ are quarantined and
    listed instead of being split with shifted labels.
    """
    return _ingest_modern(spark, root, "net")


def ingest_modern_gross_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Extract the with-taxes sheets of every history workbook into raw rows."""
    return _ingest_modern(spark, root, "gross")


# ------------------------------------------------------------ weekly job

def newest_workbook(cells: DataFrame) -> DataFrame:
    """The history file with the latest publication date, ties to the greater id: one row."""
    # A per-file count the optimizer must keep, so the name parsing below runs once
    # per file rather than once per cell.
    files = sheets.history_cells(cells).groupBy("file").agg(F.count("*").alias("_cells")).where(F.col("_cells") > 0)
    date = F.regexp_extract("file", r"(\d{8})_(\d+)\.xlsx$", 1)
    ident = F.regexp_extract("file", r"(\d{8})_(\d+)\.xlsx$", 2)
    return (
        files.where(date != "")
        .select("file", F.to_date(date, "yyyyMMdd").alias("published"), ident.cast("decimal(38,0)").alias("ident"))
        .agg(F.max(F.struct("published", "ident", "file")).alias("_n"))
        .select("_n.file", "_n.published", "_n.ident")
    )


def as_editions(rows: DataFrame) -> DataFrame:
    """Extracted rows as landed ones: each workbook is an edition with the id and the publication day in its file name."""
    name = r"(\d{8})_(\d+)\.xlsx$"
    landed = rows.withColumns(
        {
            "edition_id": F.regexp_extract("file", name, 2).try_cast("long"),
            "loaded_at": utc_midnight(F.try_to_date(F.regexp_extract("file", name, 1), "yyyyMMdd")),
        }
    )
    return landed.select(*MODERN_COLUMNS)


def refresh_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The weekly job: reload both modern raw tables from the newest workbook and rebuild the fact table.

    Every table is replaced atomically and rebuilt from its inputs, so running
    the job twice, or again after it stopped midway, gives the same tables.
    The legacy table and the lookup are only read.
    """
    p = Panel(spark, root)
    base = sinks.workspace(spark, root, "weekly")
    newest = newest_workbook(p.cells)
    # One file name: a literal filter reaches the Parquet reader's row-group statistics.
    newest_file = newest.first()
    if newest_file is None:
        raise ValueError("no history workbook in the cells")
    newest_cells = p.cells.where(F.col("file") == newest_file.file)
    for side in ("gross", "net"):
        rows, audit = sheets.extract_modern(newest_cells, side)
        sinks.publish_table(audit.where(~F.col("consistent")), f"{base}/quarantined_sheets_{side}")
        sinks.publish_table(as_editions(rows), f"{base}/modern_{side}")
    gross = sinks.read_published(spark, f"{base}/modern_gross")
    net = sinks.read_published(spark, f"{base}/modern_net")
    staged = {s: panel.stage_modern(editions.current_rows(df)) for s, df in (("gross", gross), ("net", net))}
    combined = panel.combine_modern(staged["gross"], staged["net"])
    harmonized = p.legacy_harmonized
    sinks.publish_views(
        {
            "stg_modern_gross": staged["gross"],
            "stg_modern_net": staged["net"],
            "stg_legacy_prices": p.legacy_staged,
            "harmonized_legacy_prices": harmonized,
            "combined_modern_prices": combined,
        }
    )
    sinks.publish_table(panel.fact_rows(harmonized, combined, p.lookup), f"{base}/prices_long")
    return panel.order_latest_first(sinks.read_published(spark, f"{base}/prices_long"))
