"""Extraction of tables from workbook cells: a minimal sheet, a broken sheet and a brute-force check."""

from __future__ import annotations

import re
from collections import Counter

import pandas as pd
import pytest
from conftest import data_dir, pieces_read, sf_dir
from pyspark.sql import functions as F

from pricepanel.config import MODERN_HEADERS, PRODUCTS, legacy_header_map
from pricepanel.operators import sheets
from pricepanel.plans import rebuilds, workbooks
from pricepanel.sources.tables import CELLS_SCHEMA

RATE = "Exchange\rRate\rTo €"
SUPER = "Euro-super 95  (I)"
DIESEL = " Gas oil automobile Automotive gas oil Dieselkraftstoff (I)"


def _net_sheet(b15: str = "2005-01-10 00:00:00"):
    # A made-up two-country net sheet.
    s = "Prices wo taxes, per CTR"
    f = "history/bulletin_history_20050110_1.xlsx"
    cells = [
        (1, 1, "title"),
        (3, 1, "AT"),
        (5, 2, "Date"), (5, 3, RATE), (5, 4, SUPER),
        (6, 4, "1000L"),
        (7, 2, "2005-01-10 00:00:00"), (7, 3, "1"), (7, 4, "350.10"), (7, 5, "stray"),
        (8, 2, "2005-01-03 00:00:00"), (8, 3, "1"), (8, 4, "N.A"),
        (11, 1, "DK"),
        (13, 2, "Date"), (13, 3, RATE), (13, 4, DIESEL),
        (14, 4, "1000L"),
        (15, 2, b15), (15, 3, "0.1342"), (15, 4, "1,010.00"),
        (16, 2, "2005-01-03 00:00:00"), (16, 3, "0.1344"), (16, 4, "990.50"),
    ]
    return [(f, s, r, c, v) for r, c, v in cells]


def test_minimal_net_sheet(spark):
    cells = spark.createDataFrame(_net_sheet(), CELLS_SCHEMA)
    rows, audit = sheets.extract_modern(cells, "net")
    got = sorted((r.country_code, str(r.date), r.exchange_rate, r.euro_super, r.diesel) for r in rows.collect())
    assert got == [
        ("AT", "2005-01-03", "1", None, None),
        ("AT", "2005-01-10", "1", "350.10", None),
        ("DK", "2005-01-03", "0.1344", None, "990.50"),
        ("DK", "2005-01-10", "0.1342", None, "1,010.00"),
    ]
    assert [tuple(r)[2:5] for r in audit.collect()] == [(2, 2, True)]


def test_label_block_mismatch_gives_no_rows(spark):
    cells = spark.createDataFrame(_net_sheet(b15="2005-01-09 00:00:00"), CELLS_SCHEMA)
    rows, audit = sheets.extract_modern(cells, "net")
    assert rows.count() == 0
    a = audit.first()
    assert (a.labels, a.blocks, a.consistent) == (2, 1, False)


# ------------------------------------------------------------- brute force

CELL_DATE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def na(text):
    return None if text == "N.A" else text


def _extract_sheet_rows(cells: pd.DataFrame, side: str) -> Counter:
    """Straightforward per-sheet extraction, one sheet at a time in row order."""
    stacked = "Prices wo taxes, per CTR" if side == "net" else "Prices with taxes, per CTR"
    prefix = "Prices wo taxes, " if side == "net" else "Prices with taxes, "
    gap = 7 if side == "net" else 6
    out = Counter()
    hist = cells[cells["file"].str.startswith("history/")]
    for (file, sheet), g in hist.groupby(["file", "sheet"]):
        grid = {(r, c): v for r, c, v in zip(g["row"], g["col"], g["value"])}
        rows_present = sorted(set(g["row"]))

        def emit(code, header_row, data_rows):
            names = {c: MODERN_HEADERS.get(v) for (r, c), v in grid.items() if r == header_row}
            for r in data_rows:
                if r not in rows_present:
                    continue
                rec = {}
                for (rr, c), v in grid.items():
                    if rr == r and names.get(c):
                        rec[names[c]] = v
                d = rec.get("date")
                date = d[:10] if d and CELL_DATE.match(d) else None
                out[(file, date, na(rec.get("exchange_rate")), code) + tuple(na(rec.get(p)) for p in PRODUCTS)] += 1

        if sheet == stacked:
            lc = 1 if side == "net" else 2
            labels = [grid[(r, lc)] for r in rows_present if r > 1 and (r, lc) in grid and (side == "net" or re.match(r"^[A-Z]{2}", grid[(r, lc)]))]
            dated = [r for r in rows_present if r > 1 and (r, 2) in grid and CELL_DATE.match(grid[(r, 2)])]
            if not dated:
                continue
            anchor = grid[(dated[0], 2)]
            starts = [r for r in dated if grid[(r, 2)] == anchor]
            if len(starts) != len(labels):
                continue
            for i, (s, code) in enumerate(zip(starts, labels)):
                end = starts[i + 1] - gap if i + 1 < len(starts) else dated[-1]
                emit(code, s - 2, range(s, end + 1))
        elif sheet.startswith(prefix):
            code = sheet[len(prefix):]
            header = 8 if side == "net" else 6
            first = 10 if side == "net" else 8
            emit(code, header, range(first, first + 790))
    return out


@pytest.mark.parametrize("side", ["net", "gross"])
def test_extraction_matches_brute_force(spark, side):
    root = f"{data_dir()}/odd"
    pdf = pd.read_parquet(f"{root}/bulletin_cells.parquet")
    pdf["file"] = pdf["file"].astype(str)
    pdf["sheet"] = pdf["sheet"].astype(str)
    want = _extract_sheet_rows(pdf, side)
    cells = spark.read.schema(CELLS_SCHEMA).parquet(f"{root}/bulletin_cells.parquet")
    rows, _ = sheets.extract_modern(cells, side)
    got = Counter(
        (r.file, None if r.date is None else str(r.date), r.exchange_rate, r.country_code) + tuple(r[p] for p in PRODUCTS) for r in rows.collect()
    )
    assert got == want


@pytest.mark.parametrize("side", ["net", "gross"])
def test_cells_are_read_once_for_each_kind_of_sheet(spark, side):
    cells = spark.read.schema(CELLS_SCHEMA).parquet(f"{data_dir()}/odd/bulletin_cells.parquet")
    rows, audit = sheets.extract_modern(cells, side)
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (rows, audit)]
    assert [p.count("FileScan") for p in plans] == [2, 1]
    assert plans[0].count("Exchange hashpartitioning") == 2


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("side", ["net", "gross"])
def test_cells_are_sorted_once(spark, side):
    cells = spark.read.schema(CELLS_SCHEMA).parquet(f"{data_dir()}/odd/bulletin_cells.parquet")
    plan = _plan(sheets.extract_modern(cells, side)[0])
    assert (plan.count("Sort ["), plan.count("Window"), plan.count("Aggregate")) == (2, 0, 0)


def _parts(spark, monkeypatch, side) -> list[int]:
    monkeypatch.setattr(sheets, "CELLS_PER_TASK", 1_000)
    cells = spark.read.schema(CELLS_SCHEMA).parquet(f"{sf_dir('sf0.01')}/bulletin_cells.parquet")
    assert cells.count() == 213_675
    return [int(n) for n in re.findall(r"hashpartitioning\(file#\d+, sheet#\d+, (\d+)\)", _plan(sheets.extract_modern(cells, side)[0]))]


def test_more_cells_without_taxes_make_more_parts_not_larger_ones(spark, monkeypatch):
    assert _parts(spark, monkeypatch, "net") == [214, 214]


def test_more_cells_with_taxes_make_more_parts_not_larger_ones(spark, monkeypatch):
    assert _parts(spark, monkeypatch, "gross") == [214, 214]


def test_cells_without_taxes_are_read_in_small_pieces(spark, monkeypatch):
    assert min(pieces_read(spark, monkeypatch, workbooks.ingest_modern_net_sheets)) > 5


def test_cells_with_taxes_are_read_in_small_pieces(spark, monkeypatch):
    assert min(pieces_read(spark, monkeypatch, workbooks.ingest_modern_gross_sheets)) > 5


@pytest.mark.parametrize("load", [workbooks.ingest_modern_net_sheets, workbooks.ingest_modern_gross_sheets, rebuilds.rebuild_from_workbooks])
def test_cells_are_dealt_out_from_small_files_however_large_the_row_groups_are(spark, monkeypatch, load):
    most, extract = [], sheets.extract_modern

    def counted(cells, side):
        most.append(cells.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0])
        return extract(cells, side)

    monkeypatch.setattr(sheets, "CELLS_PER_TASK", 20_000)
    monkeypatch.setattr(sheets, "extract_modern", counted)
    load(spark, sf_dir("sf0.01"))  # one row group of 213,675 cells
    assert most and max(most) <= 20_000


def test_legacy_extraction_headers(spark):
    cells = spark.read.schema(CELLS_SCHEMA).parquet(f"{sf_dir('sf0.001')}/bulletin_cells.parquet")
    legacy = sheets.extract_legacy(cells)
    n_rows = cells.where((F.col("sheet") == "extraction") & (F.col("row") > 1)).select("file", "row").distinct().count()
    assert legacy.count() == n_rows
    assert len(set(legacy_header_map().values())) == 29
    # A made-up sheet missing a header must be refused.
    from pricepanel.plans.workbooks import load_legacy_extractions

    broken = spark.createDataFrame([("x.xls", "extraction", 1, 1, "BulNum"), ("x.xls", "extraction", 2, 1, "7")], CELLS_SCHEMA)
    with pytest.raises(ValueError, match="lack listed headers"):
        load_legacy_extractions(broken)
