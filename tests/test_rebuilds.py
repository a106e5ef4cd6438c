"""Rebuilds of the fact table: against real rebuilds and hand-written rows. All rows written here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from compare import assert_same_rows, duck
from conftest import data_dir, pieces_read, sf_dir
from pyspark.sql import functions as F

from pricepanel.operators.quality import nonnegative, not_null
from pricepanel.plans import rebuilds, series, workbooks
from pricepanel.plans.reference_sql import FACT_ROWS_SQL
from pricepanel.sources import sinks
from pricepanel.sources.tables import load_lookup


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_dir(), "odd")


def test_history_equals_real_rebuilds(spark, odd):
    history = rebuilds.fact_table_history(spark, odd).orderBy("version").collect()
    con = duck(odd)
    con.execute("CREATE TABLE landed_gross AS SELECT * FROM modern_gross; CREATE TABLE landed_net AS SELECT * FROM modern_net")
    before: set = set()
    for i, row in enumerate(history):
        assert row.version == i + 1 and row.committed_at.weekday() == 1
        if 2 < i < len(history) - 2:
            continue  # the first and last rebuilds are enough
        for side in ("gross", "net"):
            con.execute(f"CREATE OR REPLACE VIEW modern_{side} AS SELECT * FROM landed_{side} WHERE loaded_at < TIMESTAMPTZ '{row.committed_at}+00'")
        now = set(con.execute(FACT_ROWS_SQL).fetchall())
        assert row.rows == len(now)
        if i in (1, 2, len(history) - 1):
            assert (row.added_rows, row.removed_rows) == (len(now - before), len(before - now))
        before = now
    assert (history[0].added_rows, history[0].removed_rows) == (history[0].rows, 0)


def test_withdrawn_edition_stays_away(spark, odd):
    newest = rebuilds.withdraw_edition(spark, odd)
    assert_same_rows(newest, rebuilds.WITHDRAW_EDITION_SQL, odd)
    served = rebuilds.ServedFact(spark, odd)
    (gone,) = served.withdrawn()
    rows = newest.count()
    assert rebuilds.withdraw_edition(spark, odd, gone).exceptAll(newest).isEmpty()
    assert rebuilds.withdraw_edition(spark, odd, -5).count() == served.rebuild().count() == rows
    assert served.withdrawn() == [-5, gone]


def test_fact_from_workbooks(spark, odd, tmp_path):
    got = rebuilds.rebuild_from_workbooks(spark, odd)
    con = duck(odd)
    for name, df in (
        ("legacy_prices", workbooks.ingest_legacy_extractions(spark, odd)),
        ("modern_gross", workbooks.as_editions(workbooks.ingest_modern_gross_sheets(spark, odd))),
        ("modern_net", workbooks.as_editions(workbooks.ingest_modern_net_sheets(spark, odd))),
    ):
        df.write.parquet(str(tmp_path / name))
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{tmp_path / name}/*.parquet')")
    want = con.execute(f"SELECT count(*), sum(price), sum(euro_exch_rate), count(DISTINCT date) FROM ({FACT_ROWS_SQL})").fetchone()
    assert tuple(got.agg(F.count("*"), F.sum("price"), F.sum("euro_exch_rate"), F.count_distinct("date")).first()) == want


def test_tables_of_a_release_change_together(spark, tmp_path):
    first = sinks.Release(spark, str(tmp_path))
    first.write("a", spark.range(1))
    first.write("b", spark.range(2))
    first.commit()
    stopped = sinks.Release(spark, str(tmp_path))
    stopped.write("a", spark.range(10))
    assert (first.current("a").count(), first.current("b").count()) == (1, 2)
    stopped.write("b", spark.range(20))
    stopped.commit()
    assert (first.current("a").count(), first.current("b").count()) == (10, 20)


def test_failing_rows_keep_the_published_version(spark, tmp_path):
    target, checks = str(tmp_path / "t"), [not_null("a"), nonnegative("b")]
    good = spark.createDataFrame([("x", 1), ("y", None)], "a string, b int")
    assert rebuilds.publish_checked(good, target, checks).isEmpty()
    bad = spark.createDataFrame([("z", 1), (None, -1), (None, -1), ("z", -2)], "a string, b int")
    found = sorted(map(tuple, rebuilds.publish_checked(bad, target, checks).collect()), key=str)
    assert found == sorted([(None, -1, "a", "not_null"), (None, -1, "b", "nonnegative")] * 2 + [("z", -2, "b", "nonnegative")], key=str)
    assert sinks.read_published(spark, target).count() == 2


def test_differing_amounts(spark):
    day, schema = dt.date(2020, 1, 6), "taxes boolean, date date, country_code string, euro_super string, diesel string"
    rest = [F.lit(None).cast("string").alias(p) for p in ("heating_gasoil", "fueloil_sulfur_lt_1", "fueloil_sulfur_ht_1", "lpg")]
    landed = [(True, day, "AA", "1,000.50", "7"), (True, day, "AA", "1000.5", "7"), (True, day, "BB", "5", "n.a."), (False, day, "CC", None, "3")]
    books = [(True, day, "AA", "1000.500", "8"), (True, day, "DD", "2", None), (False, day, "CC", "-", "3.0")]
    frames = [spark.createDataFrame(rows, schema).select("*", *rest) for rows in (landed, books)]
    got = {(r.country_code, r["product"], r.amount, r.found_in, r.key_in_both) for r in rebuilds.differing_amounts(*frames).collect()}
    assert got == {
        ("AA", "diesel", Decimal(7), "landed", True),
        ("AA", "diesel", Decimal(8), "workbooks", True),
        ("BB", "euro_super", Decimal(5), "landed", False),
        ("DD", "euro_super", Decimal(2), "workbooks", False),
    }


def test_lookup_file(spark, tmp_path):
    header = "country_code,country_name,currency_code,euro_year\n"
    (tmp_path / "a.csv").write_text(header + 'NA," Île, ""B""\nC ","",2002\n ab ,x,,\n', encoding="utf-8", newline="")
    assert [tuple(r) for r in load_lookup(spark, str(tmp_path / "a.csv")).collect()] == [("NA", ' Île, "B"\nC ', "", 2002), (" ab ", "x", None, None)]
    target = str(tmp_path / "lookup")
    assert rebuilds.load_country_lookup(spark, str(tmp_path / "a.csv"), target).count() == 2
    for bad in ("AA,a,b,20x2\n", "AA,a,b,2002.5\n", "AA,a\n"):
        (tmp_path / "bad.csv").write_text(header + bad)
        with pytest.raises(Exception):
            rebuilds.load_country_lookup(spark, str(tmp_path / "bad.csv"), target)
    assert sinks.read_published(spark, target).count() == 2


def test_backtest(spark, odd):
    assert_same_rows(series.forecast_backtest(spark, odd), series.FORECAST_BACKTEST_SQL, odd)


def test_gap_before_a_last_date_off_the_grid(spark):
    first = dt.date(2020, 1, 6)
    rows = [("AA", "p", True, first + dt.timedelta(days=d), 1.0) for d in (0, 7, 24)]
    gaps = series.gaps_of(spark.createDataFrame(rows, "country_code string, product_name string, taxes boolean, date date, price double"))
    assert [(r.gap_start, r.gap_end, r.weeks) for r in gaps.collect()] == [(first + dt.timedelta(days=14), first + dt.timedelta(days=21), 2)]


def test_only_history_sheets_are_quarantined(spark, tmp_path):
    cells = [(f, "Prices wo taxes, per CTR", 2, 1, "AA") for f in ("history/a.xlsx", "other/b.xlsx")]
    spark.createDataFrame(cells, "file string, sheet string, row int, col int, value string").write.parquet(str(tmp_path / "bulletin_cells.parquet"))
    assert [r.file for r in workbooks.quarantined_sheets(spark, str(tmp_path)).collect()] == ["history/a.xlsx"]


def test_rebuild_from_workbooks_is_the_same_in_smaller_parts(spark, monkeypatch):
    from pricepanel.operators import sheets

    root = sf_dir("sf0.001")
    rows = [sorted(map(str, rebuilds.rebuild_from_workbooks(spark, root).collect()))]
    monkeypatch.setattr(sheets, "CELLS_PER_TASK", 500)
    rows.append(sorted(map(str, rebuilds.rebuild_from_workbooks(spark, root).collect())))
    assert rows[0] and rows[0] == rows[1]


def test_rebuild_from_workbooks_reads_cells_in_small_pieces(spark, monkeypatch):
    # Two tables and two lists of sheets come from the cells, and the legacy table; the fact table and the release don't.
    assert [n > 5 for n in pieces_read(spark, monkeypatch, rebuilds.rebuild_from_workbooks)] == [True] * 5 + [False] * 2
