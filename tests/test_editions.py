"""Merging editions into the current tables: order, parts of editions, and stops."""

from __future__ import annotations

import re
import uuid

import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from pricepanel.config import MODERN_COLUMNS
from pricepanel.operators.editions import current_rows
from pricepanel.plans import editions
from pricepanel.sources import sinks
from pricepanel.sources.tables import read_modern


def _rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.select(*MODERN_COLUMNS).collect())


def test_merge_takes_editions_in_any_order_and_in_parts(spark):
    root = sf_dir("sf0.01")
    landed = read_modern(spark, root, "gross")
    table = editions.current_table(spark, sinks.workspace(spark, root, "test", uuid.uuid4().hex))
    cut = landed.select(F.percentile_approx(F.unix_micros("loaded_at"), 0.5)).first()[0]
    late = landed.where(F.unix_micros("loaded_at") > cut)
    # Newer editions first, split within each edition; then the older ones.
    half = F.pmod(F.xxhash64("date", "country_code"), F.lit(2))
    editions.merge_editions(late.where(half == 0), table, ["a"])
    editions.merge_editions(late.where(half == 1), table, ["a", "b"])
    editions.merge_editions(landed.where(F.unix_micros("loaded_at") <= cut), table, ["a", "b", "c"])
    assert _rows(table.read()) == _rows(current_rows(landed))
    assert table.manifest()[1] == ["a", "b", "c"]


def test_stopped_merge_leaves_the_table_as_it_was(spark, monkeypatch):
    landed = read_modern(spark, sf_dir("sf0.001"), "net")
    table = editions.current_table(spark, sinks.workspace(spark, "stopped", uuid.uuid4().hex))
    first = landed.where("edition_id % 2 = 0")
    editions.merge_editions(first, table, ["a"])

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(sinks, "publish_table", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            editions.merge_editions(landed.where("edition_id % 2 = 1"), table, ["a", "b"])
    assert table.manifest()[1] == ["a"] and _rows(table.read()) == _rows(current_rows(first))
    editions.merge_editions(landed.where("edition_id % 2 = 1"), table, ["a", "b"])
    assert _rows(table.read()) == _rows(current_rows(landed))


def test_merging_again_applies_only_new_files(spark, tmp_path):
    landed = read_modern(spark, sf_dir("sf0.001"), "net")
    for side in editions.SIDES:
        landed.where("edition_id % 2 = 0").write.parquet(f"{tmp_path}/modern_{side}.parquet")
    assert editions.merge_latest_editions(spark, str(tmp_path)).count() == 2 * current_rows(landed.where("edition_id % 2 = 0")).count()
    for side in editions.SIDES:
        landed.where("edition_id % 2 = 1").write.mode("append").parquet(f"{tmp_path}/modern_{side}.parquet")
    want = _rows(current_rows(landed))
    for _ in range(2):
        assert _rows(editions.merge_latest_editions(spark, str(tmp_path)).where("taxes")) == want


def test_review_sample_is_the_same_in_every_time_zone(spark):
    root, samples = sf_dir("sf0.01"), []
    for zone in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            samples.append(editions.sample_for_review(spark, root).select(F.unix_micros("loaded_at"), "date", "country_code").collect())
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert samples[0] and sorted(map(str, samples[0])) == sorted(map(str, samples[1]))


def test_current_rows_keep_exact_repeats_of_the_newest_edition(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2020, 1, 7), dt.datetime(2020, 1, 14)
    d = dt.date(2020, 1, 6)
    # Made-up landed rows: two editions of one key, the newer one doubled.
    rows = [
        (1, t1, d, "1", "QU", "10", None, None, None, None, None),
        (2, t2, d, "1", "QU", "11", None, None, None, None, None),
        (2, t2, d, "1", "QU", "11", None, None, None, None, None),
        (3, t1, d, "1", "qu", "12", None, None, None, None, None),
    ]
    from pricepanel.sources.tables import MODERN_PRICES_SCHEMA

    df = spark.createDataFrame(rows, MODERN_PRICES_SCHEMA)
    got = sorted((r.edition_id, r.country_code) for r in current_rows(df).collect())
    assert got == [(2, "QU"), (2, "QU"), (3, "qu")]


def test_sample_is_reproducible_and_near_one_percent(spark):
    root = sf_dir("sf0.1")
    a = editions.sample_for_review(spark, root)
    b = editions.sample_for_review(spark, root)
    assert _rows(a.drop("side")) == _rows(b.drop("side"))
    p = editions.Panel(spark, root)
    totals = {r.country_code: r["count"] for r in p.side_tagged("modern_current_raw").groupBy("country_code").count().collect()}
    sampled = {r.country_code: r["count"] for r in a.groupBy("country_code").count().collect()}
    for code, n in totals.items():
        k = sampled.get(code, 0)
        mean, sd = 0.01 * n, (0.01 * 0.99 * n) ** 0.5
        assert abs(k - mean) <= 3.3 * sd + 1, (code, n, k)


def test_approx_distinct_within_two_percent(spark):
    root = sf_dir("sf0.1")
    got = {(r.side, r.year): (r["keys"], r.rows) for r in editions.approx_distinct_series(spark, root).collect()}
    p = editions.Panel(spark, root)
    for side in ("gross", "net"):
        exact = (
            p.modern_raw(side)
            .where(F.col("date").isNotNull() & F.col("country_code").isNotNull())
            .groupBy(F.year("date").alias("year"))
            .agg(F.count_distinct("date", "country_code").alias("k"), F.count("*").alias("n"))
            .collect()
        )
        for r in exact:
            keys, rows = got[(side, r.year)]
            assert rows == r.n
            assert abs(keys - r.k) <= 0.02 * r.k


def test_lateness_does_not_depend_on_the_session_time_zone(spark):
    from compare import assert_same_rows

    root = sf_dir("sf0.01")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert_same_rows(editions.late_rows_by_edition(spark, root), editions.LATE_ROWS_BY_EDITION_SQL, root)
        assert_same_rows(
            editions.revision_stats_by_edition(spark, root).drop("loaded_at"),
            editions.REVISION_STATS_BY_EDITION_SQL.replace("c.loaded_at, c.rows", "c.rows"),
            root,
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def _parts_by_key(spark, monkeypatch, query) -> tuple[int, int]:
    """How many exchanges deal out landed rows by their key, and how many others there are, with parts of 100 rows."""
    monkeypatch.setattr(editions, "ROWS_PER_TASK", 100)
    plan = query(spark, sf_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    by_key = re.findall(r"hashpartitioning\(date#\d+, country_code#\d+, (\d+)\)", plan)
    assert all(int(n) > 140 for n in by_key)
    return len(by_key), plan.count("Exchange ") - len(by_key)


def test_revision_history_moves_landed_rows_once(spark, monkeypatch):
    assert _parts_by_key(spark, monkeypatch, editions.revision_history) == (2, 0)


def test_revisions_skip_editions_that_disagree_and_count_null(spark, tmp_path):
    import datetime as dt

    from pricepanel.sources.tables import MODERN_PRICES_SCHEMA

    # Made-up editions of one week: 10, then 11 and 12 at once, then NULL twice, then 10 in two spellings.
    texts = [(1, "10"), (2, "11"), (2, "12"), (3, None), (4, None), (5, "10"), (5, "10.0")]
    rows = [(n, dt.datetime(2020, 1, n), dt.date(2020, 1, 6), "1", "QU", text, None, None, None, None, None) for n, text in texts]
    for side in editions.SIDES:
        spark.createDataFrame(rows if side == "net" else [], MODERN_PRICES_SCHEMA).write.parquet(f"{tmp_path}/modern_{side}.parquet")
    got = [(r.side, r.product, r.edition_id, r.old_value, r.new_value) for r in editions.revision_history(spark, str(tmp_path)).orderBy("edition_id").collect()]
    assert got == [("net", "euro_super", 3, 10, None), ("net", "euro_super", 5, None, 10)]


def test_price_versions_move_landed_rows_once(spark, monkeypatch):
    assert _parts_by_key(spark, monkeypatch, editions.price_validity_intervals) == (2, 0)


def test_revision_stats_move_landed_rows_once(spark, monkeypatch):
    # The other two exchanges move sums by edition.
    assert _parts_by_key(spark, monkeypatch, editions.revision_stats_by_edition) == (2, 2)
