"""Statistical models over the price series: correlation, tiers, clusters, breaks, anomalies.

Where a model needs iteration (k-means, hierarchical clustering), Spark first
reduces the data to one row per country or pair of countries. Their number does
not grow with the data, so neither does an ``applyInPandas`` group; all work
before that (fact table, series values, changes, correlations) is distributed.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.config import PRODUCT_NAMES, PRODUCTS
from pricepanel.operators.editions import EDITION, KEY, keyed_rows, latest_edition_per_key
from pricepanel.operators.panel import long_prices
from pricepanel.operators.reshape import label_products, unpivot_prices
from pricepanel.plans.panel import Panel
from pricepanel.plans.reference_sql import with_series
from pricepanel.plans.series import SERIES, annual_average_prices, value_days_before, weekly_change_rows
from pricepanel.operators.grouped import average_linkage_clusters, price_tiers_of_group

def country_change_correlation(spark: SparkSession, root: str, min_weeks: int = 20) -> DataFrame:
    """Pearson correlation of weekly net price changes for every pair of countries, per product.

    NULL where one side never changes its rate. Countries meet by product and week,
    so no task sees more than one week's countries before the sums are combined.
    """
    changes = weekly_change_rows(Panel(spark, root).series).where(~F.col("taxes") & F.col("change_pct").isNotNull())
    side = lambda x: changes.select("product_name", "date", F.col("country_code").alias(f"country_{x}"), F.col("change_pct").alias(x))
    spread = F.stddev_samp("a") * F.stddev_samp("b")
    return (
        side("a")
        .join(side("b"), ["product_name", "date"])
        .where("country_a < country_b")
        .groupBy("product_name", "country_a", "country_b")
        .agg(F.count("*").alias("weeks"), F.try_divide(F.covar_samp("a", "b"), spread).alias("correlation"))
        .where(F.col("weeks") >= min_weeks)
    )


COUNTRY_CHANGE_CORRELATION_SQL = with_series(
    ", c AS (SELECT s.date, s.country_code, s.product_name, 100 * (s.price - p.price) / p.price AS chg FROM sv s JOIN sv p "
    "ON p.country_code = s.country_code AND p.product_name = s.product_name AND p.taxes = s.taxes AND p.date = s.date - 7 "
    "WHERE NOT s.taxes AND p.price <> 0) "
    "SELECT a.product_name, a.country_code AS country_a, b.country_code AS country_b, count(*) AS weeks, "
    "CASE WHEN var_samp(a.chg) = 0 OR var_samp(b.chg) = 0 THEN NULL ELSE corr(a.chg, b.chg) END AS correlation "
    "FROM c a JOIN c b ON a.product_name = b.product_name AND a.date = b.date AND a.country_code < b.country_code "
    "GROUP BY ALL HAVING count(*) >= 20"
)


# ------------------------------------------------------------------ tiers


def price_tiers(spark: SparkSession, root: str) -> DataFrame:
    """Three price tiers of countries per product and year by 1-D k-means on yearly mean net prices.

    Each group holds one row per lookup country.
    """
    annual = annual_average_prices(spark, root).where(~F.col("taxes")).select("product_name", "year", "country_code", "avg_price")
    return annual.groupBy("product_name", "year").applyInPandas(
        price_tiers_of_group, "product_name string, year int, country_code string, avg_price double, tier int, centre double"
    )


# --------------------------------------------------------------- clusters


def country_comovement_clusters(spark: SparkSession, root: str, threshold: float = 0.5, min_weeks: int = 20) -> DataFrame:
    """Groups of countries whose weekly net price changes move together, per product.

    Weekly changes in percent are each country's normalized series; countries
    are merged by average-linkage clustering on their pairwise Pearson
    correlation while the mean correlation between two groups is at least
    ``threshold``. ``mean_correlation`` is a country's mean correlation with
    the other members of its cluster.
    """
    pairs = country_change_correlation(spark, root, min_weeks)
    return pairs.groupBy("product_name").applyInPandas(
        average_linkage_clusters(threshold), "product_name string, country_code string, cluster int, cluster_size bigint, mean_correlation double"
    )


# ------------------------------------------------------------ changepoints


def changepoints(spark: SparkSession, root: str, window: int = 8, min_score: float = 3.0, min_shift_pct: float = 5.0) -> DataFrame:
    """Level shifts in each series: dates where the mean of the next ``window`` values
    departs from the mean of the previous ``window`` values.

    ``score`` is the shift over the pooled standard deviation of the two
    windows, infinite between two flat ones. A break is reported where the score is
    at least ``min_score``, the shift at least ``min_shift_pct`` percent, and the
    shift the largest within half a window on either side. All windows are row frames over one
    series, bounded by its number of weeks.
    """
    s = Panel(spark, root).series
    w = Window.partitionBy(*SERIES).orderBy("date")
    before, after = w.rowsBetween(-window, -1), w.rowsBetween(0, window - 1)
    stats = s.select(
        *SERIES, "date", "price",
        F.avg("price").over(before).alias("before_mean"), F.count("*").over(before).alias("_nb"), F.var_samp("price").over(before).alias("_vb"),
        F.avg("price").over(after).alias("after_mean"), F.count("*").over(after).alias("_na"), F.var_samp("price").over(after).alias("_va"),
    ).where((F.col("_nb") == window) & (F.col("_na") == window))
    pooled = F.sqrt((F.col("_vb") + F.col("_va")) / 2)
    shift = F.col("after_mean") - F.col("before_mean")
    scored = stats.select(
        *SERIES, "date", "before_mean", "after_mean", shift.alias("shift"),
        F.when(F.col("before_mean") != 0, F.try_divide(100 * shift, F.col("before_mean"))).alias("shift_pct"),
        F.when(pooled > 0, F.try_divide(F.abs(shift), pooled)).when(shift != 0, F.lit(float("inf"))).alias("score"),
    )
    local = Window.partitionBy(*SERIES).orderBy("date").rowsBetween(-(window // 2), window // 2)
    return (
        scored.withColumn("_peak", F.max(F.abs("shift")).over(local))
        .where((F.col("score") >= min_score) & (F.abs("shift_pct") >= min_shift_pct) & (F.abs("shift") == F.col("_peak")))
        .select(*SERIES, F.col("date").alias("change_date"), "before_mean", "after_mean", "shift", "shift_pct", "score")
    )


# ---------------------------------------------------------------- anomalies


def _load_years(p: Panel) -> list[Column]:
    """The starts (UTC) of the calendar years in which editions were loaded."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86_400).cast("int"))
    years = p.side_tagged("modern_raw").where("loaded_at is not null").select(F.year(day)).distinct().collect()
    return [F.lit(datetime(year, 1, 1, tzinfo=timezone.utc)) for (year,) in years] or [F.timestamp_micros(F.lit(0))]


def _period(starts: list[Column]) -> Column:
    """How many of ``starts`` an edition's load has reached; one without a load time counts as new and has reached all."""
    return sum(F.coalesce(F.col("loaded_at") >= start, F.lit(True)).cast("int") for start in starts)


def _landed_amounts(p: Panel, starts: list[Column]) -> DataFrame:
    """One row per amount of the editions loaded from the first of ``starts`` on, with their ``period``."""
    cells = F.array(*[F.struct(F.lit(PRODUCT_NAMES[x]).alias("product_name"), F.col(x).cast("double").alias("price")) for x in PRODUCTS])
    new = p.side_tagged("modern_staged").withColumn("period", _period(starts)).where("period > 0")
    rows = new.select("period", "edition_id", "side", "date", "country_code", (F.col("side") == "gross").alias("taxes"), F.explode(cells).alias("_c"))
    return rows.select("period", "edition_id", "side", "date", "country_code", "taxes", "_c.*").where("price is not null")


def _known_before(p: Panel, starts: list[Column]) -> DataFrame:
    """The series values (``known``) as they were before each ``period``: from editions of earlier periods only.

    An edition's row stands from the period after its load until a later period has a
    newer edition of the same week and country, so each is copied only to those periods.
    """
    last, ids = len(starts), ["period", *KEY]

    def side(name: str, suffix: str) -> DataFrame:
        rows = keyed_rows(p.modern_staged(name)).where("loaded_at is not null").withColumn("loaded", _period(starts)).where(F.col("loaded") < last)
        until = F.lead("loaded", 1, last).over(Window.partitionBy(*KEY).orderBy("loaded"))
        newest = latest_edition_per_key(rows, [*KEY, "loaded"]).withColumn("until", until)
        standing = newest.select(*KEY, *EDITION, F.explode(F.sequence(F.col("loaded") + 1, "until")).alias("period"))
        return rows.join(standing, KEY + EDITION).select(*ids, "exchange_rate", *[F.col(x).alias(x + suffix) for x in PRODUCTS])

    modern = side("gross", "_with_taxes").join(side("net", "_wo_taxes").drop("exchange_rate"), ids)
    legacy = long_prices(p.legacy_harmonized).withColumn("period", F.explode(F.sequence(F.lit(1), F.lit(last))))
    prices = label_products(unpivot_prices(modern, [*ids, "exchange_rate"]).unionByName(legacy)).join(p.lookup, "country_code", "left_semi")
    values = prices.select("period", *SERIES, "date", "exchange_rate", "price").distinct().groupBy("period", *SERIES, "date")
    return values.agg(F.avg("price").cast("double").alias("known")).where("known > 0")


def price_anomaly_model(spark: SparkSession, root: str, threshold: float = 6.0, new_since: datetime | None = None) -> DataFrame:
    """Every landed amount, scored against what its series did before the amount's edition came.

    The editions of each calendar year of loads (UTC) are scored by a model of those
    loaded before that year; later ones never change what is learned. With
    ``new_since``, only editions loaded from then on are scored, all by a model of
    those loaded before. An edition without a load time counts as new. The model is the
    median and the median absolute deviation of a series' weekly log changes. An
    amount is compared with the last known value of an earlier week: over a gap of
    n weeks the median counts n times, the deviation (1.4826 x MAD) root n times.

    ``is_anomaly`` marks ``|score| > threshold`` and all amounts of zero or less.
    Those, amounts without a date or country, and those of a series without earlier
    values or weekly changes have no score.
    In a series whose changes never vary, any other change scores infinite.
    """
    p = Panel(spark, root)
    starts = _load_years(p) if new_since is None else [F.lit(new_since)]
    rows, keys = _landed_amounts(p, starts), ["period", *SERIES]
    asked = keyed_rows(rows).select(*keys, "date").distinct().withColumn("asked", F.lit(True))
    whole = Window.partitionBy(*keys)
    earlier = whole.orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    model = (
        _known_before(p, starts).join(asked, [*keys, "date"], "full")
        .withColumn("_last", F.last(F.when(F.col("known").isNotNull(), F.struct("date", "known")), ignorenulls=True).over(earlier))
        .withColumn("_change", F.log(F.col("known") / value_days_before(7, keys, "known")))
        .withColumn("_median", F.median("_change").over(whole))
        .withColumn("_mad", F.median(F.abs(F.col("_change") - F.col("_median"))).over(whole))
        .where("asked")
        .select(*keys, "date", F.col("_last.date").alias("previous_date"), F.col("_last.known").alias("previous_price"), "_median", "_mad")
    )
    weeks = F.datediff("date", "previous_date") / 7
    expected = F.col("previous_price") * F.exp(F.col("_median") * weeks)
    departure = F.log(F.when(F.col("price") > 0, F.col("price")) / expected)
    spread = 1.4826 * F.col("_mad") * F.sqrt(weeks)
    flat = F.when(F.abs(departure) < 1e-9, 0.0).when(departure > 0, float("inf")).when(departure < 0, float("-inf"))
    score = F.when(spread > 0, F.try_divide(departure, spread)).when(spread == 0, flat)
    return (
        rows.join(model, [*keys, "date"], "left")
        .withColumn("score", score)
        .select(
            "edition_id", "side", "date", "country_code", "product_name", "taxes", "price", "previous_date", "previous_price",
            expected.alias("expected_price"),
            "score",
            ((F.col("price") <= 0) | F.coalesce(F.abs("score") > threshold, F.lit(False))).alias("is_anomaly"),
        )
    )
