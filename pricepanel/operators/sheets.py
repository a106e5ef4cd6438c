"""Table extraction from the cell table ``(file, sheet, row, col, value)``.

DataFrames have no row order, so positions are explicit. The cells are read,
shuffled and sorted once, by ``(file, sheet)``, into partitions of a bounded number
of cells. Each sheet, whose size Excel bounds, then becomes table rows at once: its
labels and block starts tell which block a cell is in, and the block's headers what
it means.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricepanel.config import MODERN_HEADERS, NA_TOKEN, PRODUCTS, legacy_header_map
from pricepanel.functions import parse_cell_date, parse_flag, parse_int_strict
from pricepanel.functions.amounts import CELL_DATETIME
from pricepanel.operators.reshape import dealt_out, literal_map

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHEET = ["file", "sheet"]
RAW_MODERN_COLUMNS = ["date", "exchange_rate", *PRODUCTS]
EXTRACTED = ["file", "country_code", *RAW_MODERN_COLUMNS]
# Cells that a task sorts at a time: some 50 full sheets.
CELLS_PER_TASK = 500_000
LABEL_PATTERN = r"^[A-Z]{2}"


@dataclass(frozen=True)
class StackedLayout:
    """Where labels, dates and headers sit on a sheet that stacks one block per country."""

    sheet: str
    label_col: int
    label_pattern: str | None
    gap: int
    date_col: int = 2
    header_offset: int = 2


@dataclass(frozen=True)
class SingleLayout:
    """A sheet holding one country: fixed header row and data rows."""

    prefix: str
    header_row: int
    first_row: int
    max_rows: int = 790


# Net sheet: labels in column A, a block's data end 7 rows before the next start.
NET_STACKED = StackedLayout("Prices wo taxes, per CTR", label_col=1, label_pattern=None, gap=7)
# Gross sheet: labels in column B among the dates, one blank row fewer between blocks.
GROSS_STACKED = StackedLayout("Prices with taxes, per CTR", label_col=2, label_pattern=LABEL_PATTERN, gap=6)
NET_SINGLE = SingleLayout("Prices wo taxes, ", header_row=8, first_row=10)
GROSS_SINGLE = SingleLayout("Prices with taxes, ", header_row=6, first_row=8)
LAYOUTS = {"net": (NET_STACKED, NET_SINGLE), "gross": (GROSS_STACKED, GROSS_SINGLE)}


def history_cells(cells: DataFrame) -> DataFrame:
    return cells.where(F.col("file").startswith("history/"))


def side_cells(cells: DataFrame, side: str) -> DataFrame:
    """The cells of history workbooks from which :func:`extract_modern` takes one side."""
    return history_cells(cells).where(F.col("sheet").startswith(LAYOUTS[side][1].prefix))


def null_tokens(c: Column, tokens: tuple[str, ...] = (NA_TOKEN,)) -> Column:
    """The cell text, or NULL for a missing-value token."""
    return F.when(~c.isin(*tokens), c)


def is_cell_date(c: Column) -> Column:
    return c.rlike(CELL_DATETIME)


def _label(layout: StackedLayout) -> Column:
    """Whether a cell is a country label of a stacked sheet."""
    c = (F.col("row") > 1) & (F.col("col") == layout.label_col)
    return c & F.col("value").rlike(layout.label_pattern) if layout.label_pattern else c


def _dated(layout: StackedLayout) -> Column:
    """Whether a cell is the date of a row of a stacked sheet."""
    return (F.col("row") > 1) & (F.col("col") == layout.date_col) & is_cell_date(F.col("value"))


def layout_audit(cells: DataFrame, layout: StackedLayout) -> DataFrame:
    """Label and block counts of each stacked sheet: ``(file, sheet, labels, blocks, consistent, anchor_date)``.

    A block starts wherever the sheet's first date recurs.
    """
    dates = cells.where(F.col("sheet") == layout.sheet).groupBy(*SHEET, F.when(_dated(layout), F.col("value")).alias("date"))
    counted = dates.agg(F.count_if(_label(layout)).alias("labels"), F.min(F.when(_dated(layout), F.col("row"))).alias("first"), F.count("*").alias("n"))
    sheets = counted.groupBy(*SHEET).agg(
        F.sum("labels").alias("labels"), F.coalesce(F.min_by("n", "first"), F.lit(0)).cast("long").alias("blocks"), F.min_by("date", "first").alias("anchor")
    )
    return sheets.select(*SHEET, "labels", "blocks", (F.col("labels") == F.col("blocks")).alias("consistent"), parse_cell_date(F.col("anchor")).alias("anchor_date"))


def _mapped_header(value: Column) -> Column:
    return literal_map(MODERN_HEADERS)[value]


def _pivot_rows(data: DataFrame, keys: list[str], names: list[str]) -> DataFrame:
    """One row per ``keys`` with one text column per name; unnamed cells only keep the row."""
    return data.groupBy(*keys).agg(*[F.max(F.when(F.col("name") == n, F.col("value"))).alias(n) for n in names])


def block_rows(sheet: pa.Table, labels: list[str], starts: list[int], ends: list[int], header_offset: int) -> pa.Table:
    """One row of text for each sheet row within a block.

    Block i is named ``labels[i]`` and has the rows ``starts[i]`` to ``ends[i]``. Its headers stand
    ``header_offset`` rows above its start. Cells without a known header only keep the row; of
    several cells with the same header, the greatest text counts.
    """
    row, col = sheet["row"].to_numpy(), sheet["col"].to_numpy()
    block = np.searchsorted(np.array(starts, np.int64) - header_offset, row, "right") - 1
    first, last = np.array([*starts, 0])[block], np.array([*ends, -1])[block]
    headers = np.flatnonzero((block >= 0) & (row == first - header_offset))
    columns = {
        (b, c): RAW_MODERN_COLUMNS.index(name)
        for b, c, name in zip(block[headers].tolist(), col[headers].tolist(), sheet["header"].take(pa.array(headers)).to_pylist())
        if name
    }
    data = np.flatnonzero((block >= 0) & (row >= first) & (row <= last))
    rows: dict[tuple[int, int], list[str | None]] = {}
    for b, r, c, value in zip(block[data].tolist(), row[data].tolist(), col[data].tolist(), sheet["value"].take(pa.array(data)).to_pylist()):
        texts = rows.setdefault((b, r), [None] * len(RAW_MODERN_COLUMNS))
        at = columns.get((b, c))
        if at is not None and (texts[at] is None or value > texts[at]):
            texts[at] = value
    file = sheet["file"][0].as_py() if sheet.num_rows else None
    found = [[file] * len(rows), [labels[b] for b, _ in rows], *(zip(*rows.values()) if rows else [[]] * len(RAW_MODERN_COLUMNS))]
    return pa.table([pa.array(texts, pa.string()) for texts in found], names=EXTRACTED)


def split_stacked(cells: DataFrame, layout: StackedLayout, table_rows: int) -> DataFrame:
    """Rows of every block of consistent stacked sheets: ``(file, country_code, date, rate, products)``.

    The n-th label belongs to the n-th block. A block starts wherever the sheet's first
    date recurs. It ends ``gap`` rows before the next start, the last one at the sheet's
    last dated row.
    """
    gap, header_offset = layout.gap, layout.header_offset

    def split(sheet: pa.Table) -> pa.Table:
        label, date = (sorted(zip(found["row"].to_pylist(), found["value"].to_pylist())) for found in (sheet.filter(sheet["is_label"]), sheet.filter(sheet["is_date"])))
        starts = [row for row, value in date if value == date[0][1]]
        if not starts or len(starts) != len(label):
            return block_rows(sheet.slice(0, 0), [], [], [], header_offset)
        return block_rows(sheet, [value for _, value in label], starts, [*(row - gap for row in starts[1:]), date[-1][0]], header_offset)

    dealt = dealt_out(cells.where(F.col("sheet") == layout.sheet), SHEET, table_rows, CELLS_PER_TASK)
    marked = dealt.withColumns({"header": _mapped_header(F.col("value")), "is_label": _label(layout), "is_date": _dated(layout)})
    return marked.groupBy(*SHEET).applyInArrow(split, ", ".join(f"{c} string" for c in EXTRACTED))


def split_single(cells: DataFrame, layout: SingleLayout, stacked_sheet: str, table_rows: int) -> DataFrame:
    """Rows of single-country sheets named ``<prefix><code>``."""
    prefix, start, end, header_offset = layout.prefix, layout.first_row, layout.first_row + layout.max_rows - 1, layout.first_row - layout.header_row

    def split(sheet: pa.Table) -> pa.Table:
        return block_rows(sheet, [sheet["sheet"][0].as_py()[len(prefix) :]], [start], [end], header_offset)

    single = cells.where(F.col("sheet").startswith(prefix) & (F.col("sheet") != stacked_sheet))
    marked = dealt_out(single, SHEET, table_rows, CELLS_PER_TASK).withColumn("header", _mapped_header(F.col("value")))
    return marked.groupBy(*SHEET).applyInArrow(split, ", ".join(f"{c} string" for c in EXTRACTED))


def extract_modern(cells: DataFrame, side: str) -> tuple[DataFrame, DataFrame]:
    """Raw modern rows of one side from history workbooks, and the stacked-sheet audit.

    Returns ``(rows, audit)``; sheets whose label and block counts differ give
    no rows and are listed in ``audit`` with ``consistent`` false.
    """
    stacked, single = LAYOUTS[side]
    hist = history_cells(cells)
    audit = layout_audit(hist, stacked)
    n = cells.count()  # needs no more than the files' footers
    parts = split_stacked(hist, stacked, n).unionByName(split_single(hist, single, stacked.sheet, n))
    out = parts.select(
        "file",
        parse_cell_date(F.col("date")).alias("date"),
        null_tokens(F.col("exchange_rate")).alias("exchange_rate"),
        "country_code",
        *[null_tokens(F.col(p)).alias(p) for p in PRODUCTS],
    )
    return out, audit


# ----------------------------------------------------------- legacy sheets

LEGACY_SHEET = "extraction"


def extraction_headers(cells: DataFrame) -> DataFrame:
    """Mapped header cells of extraction sheets: ``(file, col, name)``."""
    mapping = legacy_header_map()
    return (
        cells.where((F.col("sheet") == LEGACY_SHEET) & (F.col("row") == 1))
        .select("file", "col", literal_map(mapping)[F.col("value")].alias("name"))
        .where(F.col("name").isNotNull())
    )


def files_missing_headers(headers: DataFrame, cells: DataFrame) -> DataFrame:
    """Extraction files lacking one of the listed headers."""
    needed = len(set(legacy_header_map().values()))
    files = cells.where(F.col("sheet") == LEGACY_SHEET).select("file").distinct()
    found = headers.groupBy("file").agg(F.count_distinct("name").alias("_found"))
    return files.join(found, "file", "left").where(F.coalesce("_found", F.lit(0)) < needed).select("file")


def extract_legacy(cells: DataFrame) -> DataFrame:
    """The 29-column raw legacy table from extraction sheets; repeats kept."""
    from pricepanel.config import LEGACY_RAW_COLUMNS

    headers = extraction_headers(cells)
    data = cells.where((F.col("sheet") == LEGACY_SHEET) & (F.col("row") > 1)).join(headers, ["file", "col"], "left")
    text_cols = [c for c in LEGACY_RAW_COLUMNS]
    wide = _pivot_rows(data, ["file", "row"], text_cols)
    typed = {
        "bulletin_number": parse_int_strict(F.col("bulletin_number"), "bulletin number"),
        "date": parse_cell_date(F.col("date")),
        "price_in_euros": parse_flag(F.col("price_in_euros")),
    }
    return wide.select(*[typed.get(c, F.col(c)).alias(c) for c in LEGACY_RAW_COLUMNS])
