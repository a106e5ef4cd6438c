"""Queries against their DuckDB reference SQL, on the odd tables and at sf0.01."""

from __future__ import annotations

import re

import pytest
from compare import assert_same_rows
from conftest import data_dir, sf_dir
from pyspark.sql import functions as F

from pricepanel.operators.quality import expression, not_null
from pricepanel.plans import editions, fact, legacy, models, quality, series, workbooks
from pricepanel.sources import sinks

# Each query with its reference SQL; the odd tables hold NULLs, repeats and repeated keys.
CASES = [
    (models.stage_legacy_prices, models.STAGE_LEGACY_PRICES_SQL),
    (models.stage_modern_gross, models.STAGE_MODERN_GROSS_SQL),
    (models.harmonize_legacy_prices, models.HARMONIZE_LEGACY_PRICES_SQL),
    (models.combine_modern_prices, models.COMBINE_MODERN_PRICES_SQL),
    (models.prices_long, models.PRICES_LONG_SQL),
    (editions.merge_latest_editions, editions.MERGE_LATEST_EDITIONS_SQL),
    (editions.unmatched_tax_variants, editions.UNMATCHED_TAX_VARIANTS_SQL),
    (editions.changes_since, editions.CHANGES_SINCE_SQL),
    (editions.revision_history, editions.REVISION_HISTORY_SQL),
    (editions.revision_stats_by_edition, editions.REVISION_STATS_BY_EDITION_SQL),
    (editions.price_validity_intervals, editions.PRICE_VALIDITY_INTERVALS_SQL),
    (editions.freshness_by_country, editions.FRESHNESS_BY_COUNTRY_SQL),
    (quality.amount_parse_failures, quality.AMOUNT_PARSE_FAILURES_SQL),
    (quality.decimal_comma_suspects, quality.DECIMAL_COMMA_SUSPECTS_SQL),
    (quality.unknown_country_rows, quality.UNKNOWN_COUNTRY_ROWS_SQL),
    (quality.exact_duplicate_rows, quality.EXACT_DUPLICATE_ROWS_SQL),
    (quality.quality_report, quality.QUALITY_REPORT_SQL),
    (legacy.imputed_gross_rows, legacy.IMPUTED_GROSS_ROWS_SQL),
    (fact.key_conflicts, fact.KEY_CONFLICTS_SQL),
    (series.weekly_price_change, series.WEEKLY_PRICE_CHANGE_SQL),
    (series.moving_average_prices, series.MOVING_AVERAGE_PRICES_SQL),
    (series.price_as_of, series.PRICE_AS_OF_SQL),
    (series.missing_weeks, series.MISSING_WEEKS_SQL),
    (series.stale_price_runs, series.STALE_PRICE_RUNS_SQL),
    (series.latest_prices, series.LATEST_PRICES_SQL),
    (series.price_convergence, series.PRICE_CONVERGENCE_SQL),
    (workbooks.sheet_layout_audit, workbooks.SHEET_LAYOUT_AUDIT_SQL),
    (workbooks.quarantined_sheets, workbooks.QUARANTINED_SHEETS_SQL),
    (workbooks.header_inventory, workbooks.HEADER_INVENTORY_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_odd_tables(spark, query, sql):
    root = f"{data_dir()}/odd"
    assert_same_rows(query(spark, root), sql, root)


@pytest.mark.parametrize(
    "query,sql",
    [(models.prices_long, models.PRICES_LONG_SQL), (series.weekly_grid_fill_forward, series.WEEKLY_GRID_FILL_FORWARD_SQL)],
    ids=["prices_long", "weekly_grid_fill_forward"],
)
def test_sf001(spark, query, sql):
    root = sf_dir("sf0.01")
    assert assert_same_rows(query(spark, root), sql, root) > 0


def test_quality_report_has_every_check(spark):
    rows = quality.quality_report(spark, sf_dir("sf0.001")).collect()
    assert len(rows) == 87
    assert len({(r.model, r.column_name, r.check_name) for r in rows}) == 87


def test_prices_long_is_sorted_and_republished(spark):
    root = sf_dir("sf0.001")
    first = models.prices_long(spark, root).collect()
    again = models.prices_long(spark, root).collect()
    assert first == again
    keys = [(-r.date.toordinal(), r.country_code or "") for r in first]
    assert keys == sorted(keys)


def test_weekly_refresh_is_repeatable_and_reads_only(spark):
    import hashlib
    import os

    root = sf_dir("sf0.001")

    def digest(name):
        with open(os.path.join(root, f"{name}.parquet"), "rb") as f:
            return hashlib.sha256(f.read()).hexdigest()

    before = {t: digest(t) for t in ("legacy_prices", "country_codes")}
    first = sorted(map(tuple, workbooks.refresh_weekly(spark, root).collect()), key=repr)
    again = sorted(map(tuple, workbooks.refresh_weekly(spark, root).collect()), key=repr)
    assert first == again and len(first) > 0
    assert {t: digest(t) for t in before} == before
    newest = workbooks.newest_workbook(workbooks.Panel(spark, root).cells).first()
    modern = [r for r in first if r[0] is not None and str(r[0]) >= "2005-01-01"]
    assert modern, newest.file


def test_failing_check_keeps_the_previous_fact_table(spark, small_root):
    complete = [not_null("date"), not_null("price")]
    rows = models.prices_long(spark, small_root, complete).count()
    target = sinks.workspace(spark, small_root, "prices_long")
    before = sinks.committed_versions(spark, target)
    impossible = expression("price", F.col("price") < 0, "below_zero")
    with pytest.raises(sinks.FailedChecks, match="price below_zero"):
        models.prices_long(spark, small_root, [*complete, impossible])
    assert sinks.committed_versions(spark, target) == before
    assert sinks.read_published(spark, target).count() == rows > 0


def test_copies_are_counted_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_PER_TASK", 1_000)
    plan = quality.exact_duplicate_rows(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    parts = re.findall(r"hashpartitioning\((\w+)#\d+L?[^()]*, (\d+)\)", plan)
    assert ("file", "214") in parts and len(parts) == 5
