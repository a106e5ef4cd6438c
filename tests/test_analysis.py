"""Models over the series: k-means tiers, approximate quantiles, correlations and breaks."""

from __future__ import annotations

import math

import numpy as np
from conftest import sf_dir
import pytest
from pyspark.sql import functions as F

from pricepanel.operators.grouped import kmeans_1d
from pricepanel.plans import analysis, series


def _kmeans_by_hand(values):
    """The tiering rule written out plainly, point by point."""
    s = sorted(values)
    centres = [s[0], s[(len(s) - 1) // 2], s[-1]]
    assign = None
    while True:
        new = []
        for v in values:
            best = None
            for k in sorted(range(3), key=lambda k: (centres[k], k)):
                if best is None or abs(v - centres[k]) < abs(v - centres[best]):
                    best = k
            new.append(best)
        if new == assign:
            return assign, centres
        assign = new
        for k in range(3):
            members = [v for v, a in zip(values, assign) if a == k]
            if members:
                centres[k] = sum(members) / len(members)


def test_kmeans_matches_plain_rule():
    rng = np.random.default_rng(7)
    for n in (3, 4, 5, 8, 13, 28):
        for _ in range(40):
            values = list(np.round(rng.normal(1000, 200, n), 0))
            a, c = kmeans_1d(np.array(values))
            b, d = _kmeans_by_hand(values)
            assert list(a) == b
            assert np.allclose(c, d)


def test_price_tiers_cover_every_country_once(spark):
    root = sf_dir("sf0.01")
    tiers = analysis.price_tiers(spark, root)
    annual = series.annual_average_prices(spark, root).where(~F.col("taxes"))
    groups = annual.groupBy("product_name", "year").count().where("count >= 3")
    expected = annual.join(groups, ["product_name", "year"], "left_semi").count()
    assert tiers.count() == expected
    assert tiers.select("product_name", "year", "country_code").distinct().count() == expected
    assert {r.tier for r in tiers.select("tier").distinct().collect()} <= {1, 2, 3}


def test_quantiles_are_values_within_one_percent_of_rank(spark):
    root = sf_dir("sf0.01")
    sv = series._series(spark, root)
    q = {(r.product_name, r.taxes, r.year): r for r in series.approx_price_quantiles(spark, root).collect()}
    grouped = sv.groupBy("product_name", "taxes", F.year("date").alias("year")).agg(F.sort_array(F.collect_list("price")).alias("v")).collect()
    for g in grouped:
        r = q[(g.product_name, g.taxes, g.year)]
        n = len(g.v)
        assert r["values"] == n
        for qq, got in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            target = math.ceil(qq * n)
            ranks = [i + 1 for i, v in enumerate(g.v) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(0.01 * n, 1)


def test_correlation_matches_reference_sql(spark):
    from compare import assert_same_rows

    root = sf_dir("sf0.01")
    assert assert_same_rows(analysis.country_change_correlation(spark, root), analysis.COUNTRY_CHANGE_CORRELATION_SQL, root) > 0


@pytest.mark.parametrize("noise", [0.0, 0.5])
def test_changepoints_find_a_planted_step(spark, noise):
    import datetime as dt

    from pricepanel.plans.panel import Panel

    # Made-up series: flat at 100 with a little noise or none, then a step to 130.
    rows = []
    for i in range(60):
        rows.append((dt.date(2010, 1, 4) + dt.timedelta(days=7 * i), "QM", "Euro-super 95", False, (130.0 if i >= 30 else 100.0) + (i % 3) * noise))
    df = spark.createDataFrame(rows, "date date, country_code string, product_name string, taxes boolean, price double")

    class Fixed(Panel):
        series = df

    orig = analysis.Panel
    analysis.Panel = lambda spark, root: Fixed(spark, root)
    try:
        got = analysis.changepoints(spark, "unused").collect()
    finally:
        analysis.Panel = orig
    assert [str(r.change_date) for r in got] == [str(dt.date(2010, 1, 4) + dt.timedelta(days=7 * 30))]
    assert noise or (got[0].before_mean, got[0].after_mean) == (100, 130)


def test_comovement_clusters_find_planted_groups(spark, monkeypatch):
    import datetime as dt

    from pricepanel.plans.panel import Panel

    # Made-up prices: QA and QB share one random walk, QC and QD another; QE never moves.
    rng = np.random.default_rng(5)
    walks = 1000 * np.exp(np.cumsum(rng.normal(0, 0.02, (2, 80)), axis=1))
    prices = {"QA": walks[0], "QB": 2 * walks[0], "QC": walks[1], "QD": 3 * walks[1], "QE": np.full(80, 500.0)}
    weeks = [dt.date(2010, 1, 4) + dt.timedelta(days=7 * i) for i in range(80)]
    rows = [(day, code, "Diesel", False, float(v)) for code, values in prices.items() for day, v in zip(weeks, values)]

    class Fixed(Panel):
        series = spark.createDataFrame(rows, "date date, country_code string, product_name string, taxes boolean, price double")

    monkeypatch.setattr(analysis, "Panel", Fixed)
    pairs = {(r.country_a, r.country_b): r.correlation for r in analysis.country_change_correlation(spark, "unused").collect()}
    assert len(pairs) == 10 and pairs["QA", "QB"] == pytest.approx(1) and pairs["QA", "QE"] is None
    found = {r.country_code: r.cluster for r in analysis.country_comovement_clusters(spark, "unused").collect()}
    assert found["QA"] == found["QB"] != found["QC"] == found["QD"]
    assert list(found.values()).count(found["QE"]) == 1


def test_anomalies_of_new_editions_against_earlier_history(spark, tmp_path):
    import datetime as dt

    source = sf_dir("sf0.001")
    landed = {side: spark.read.parquet(f"{source}/modern_{side}.parquet") for side in ("gross", "net")}
    newest = landed["gross"].where("euro_super is not null and diesel is not null and country_code is not null").orderBy(F.desc("date"), "country_code").first()
    day = newest.date + dt.timedelta(days=21)

    def edition(number, loaded, euro_super, diesel):
        # A made-up edition of one week, three weeks after the last known one.
        row = spark.createDataFrame([(number, loaded, day, euro_super, diesel)], "edition_id long, loaded_at timestamp, date date, euro_super string, diesel string")
        return row.select(*row.columns, F.lit(newest.country_code).alias("country_code"), F.lit("1").alias("exchange_rate"))

    since = dt.datetime(2031, 1, 1)
    new = edition(1, since, "99,999", "-5")
    later = edition(2, since + dt.timedelta(days=7), newest.euro_super, newest.diesel)

    def scored(name, *editions):
        root = str(tmp_path / name)
        for table in ("legacy_prices", "country_codes"):
            spark.read.parquet(f"{source}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
        gross = landed["gross"]
        for rows in editions:
            gross = gross.unionByName(rows, allowMissingColumns=True)
        gross.write.parquet(f"{root}/modern_gross.parquet")
        landed["net"].write.parquet(f"{root}/modern_net.parquet")
        return {(r.edition_id, r.product_name): r for r in analysis.price_anomaly_model(spark, root, new_since=since).collect()}

    first = scored("first", new)
    spike, negative = first[1, "Euro-super 95"], [r for (_, product), r in first.items() if product != "Euro-super 95"][0]
    assert len(first) == 2
    assert spike.is_anomaly and spike.score > 6 and spike.previous_date < day
    assert negative.price == -5 and negative.is_anomaly and negative.score is None
    both = scored("both", new, later)
    assert len(both) == 4 and {k: v for k, v in both.items() if k[0] == 1} == first
    assert not both[2, "Euro-super 95"].is_anomaly


def test_every_landed_amount_is_scored_by_earlier_years(spark):
    import datetime as dt

    from pricepanel.config import PRODUCTS
    from pricepanel.plans.panel import Panel

    root = sf_dir("sf0.001")
    landed = Panel(spark, root).side_tagged("modern_staged")
    found = analysis.price_anomaly_model(spark, root).cache()
    assert found.count() == landed.select(F.explode(F.array(*PRODUCTS)).alias("price")).where("price is not null").count()
    year = sorted(r[0] for r in landed.select(F.year("loaded_at")).distinct().collect() if r[0])[-2]
    editions = [r[0] for r in landed.where(F.year("loaded_at") == year).select("edition_id").distinct().collect()]
    alone = analysis.price_anomaly_model(spark, root, new_since=dt.datetime(year, 1, 1, tzinfo=dt.timezone.utc))
    rows = [sorted(map(str, x.where(F.col("edition_id").isin(editions)).collect())) for x in (found, alone)]
    assert rows[0] == rows[1] != []
