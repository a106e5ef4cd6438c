"""Analytics over the weekly price series of the fact table.

A *series* is one (country_code, product_name, taxes); its *value* at a date
is the mean of the fact prices of that key (see
:func:`pricepanel.operators.panel.series_values`). Series values hold at most
one row per week, so windows partitioned by series are bounded by the
calendar, not by data volume. Values a fixed lag earlier (one week, one
year) come from a range frame of exactly that offset, and per-series
statistics (medians, yearly means, base values) are window aggregates over
the same partitioning, so a query makes one pass instead of joining the
series back to itself.

Every division goes through ``try_divide`` or a zero guard: under ANSI mode a
double divided by zero raises.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.config import MODERN_ERA_START, PRODUCT_NAMES, PRODUCTS
from pricepanel.plans.panel import Panel
from pricepanel.plans.reference_sql import with_series

SERIES = ["country_code", "product_name", "taxes"]


def _series(spark: SparkSession, root: str) -> DataFrame:
    return Panel(spark, root).series


def _days(c: Column | str) -> Column:
    return F.unix_date(F.col(c) if isinstance(c, str) else c)


def _ratio(num: Column, den: Column) -> Column:
    """``num / den``, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, F.try_divide(num, den))


def _by_series(order: str = "date") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


# ---------------------------------------------------------------- calendars


def annual_average_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean price per series and calendar year, with the year's first and last values."""
    return (
        _series(spark, root)
        .groupBy(*SERIES, F.year("date").alias("year"))
        .agg(
            F.avg("price").alias("avg_price"),
            F.count("*").alias("weeks"),
            F.min(F.struct("date", "price")).alias("_first"),
            F.max(F.struct("date", "price")).alias("_last"),
        )
        .select(*SERIES, "year", "avg_price", "weeks", F.col("_first.price").alias("first_price"), F.col("_last.price").alias("last_price"))
    )


ANNUAL_AVERAGE_PRICES_SQL = with_series(
    "SELECT country_code, product_name, taxes, CAST(year(date) AS INT) AS year, avg(price) AS avg_price, "
    "count(*) AS weeks, arg_min(price, date) AS first_price, arg_max(price, date) AS last_price FROM sv GROUP BY ALL"
)


def monthly_average_prices(spark: SparkSession, root: str) -> DataFrame:
    """Mean, count and extremes of each series per calendar month."""
    return (
        _series(spark, root)
        .groupBy(*SERIES, F.trunc("date", "month").alias("month"))
        .agg(F.avg("price").alias("avg_price"), F.count("*").alias("weeks"), F.min("price").alias("min_price"), F.max("price").alias("max_price"))
    )


MONTHLY_AVERAGE_PRICES_SQL = with_series(
    "SELECT country_code, product_name, taxes, CAST(date_trunc('month', date) AS DATE) AS month, avg(price) AS avg_price, "
    "count(*) AS weeks, min(price) AS min_price, max(price) AS max_price FROM sv GROUP BY ALL"
)


def approx_price_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per product, tax flag and year.

    ``percentile_approx`` keeps a mergeable sketch per group, so the aggregate
    combines map-side; ``accuracy`` 10,000 bounds the rank error to 0.01% of
    the group's size, well inside the 1% asked for.
    """
    q = F.percentile_approx("price", [0.05, 0.5, 0.95], accuracy)
    return (
        _series(spark, root)
        .groupBy("product_name", "taxes", F.year("date").alias("year"))
        .agg(F.count("*").alias("values"), q.alias("_q"))
        .select("product_name", "taxes", "year", "values", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p05", "p50", "p95"))])
    )


def price_histogram(spark: SparkSession, root: str, width: float = 50.0) -> DataFrame:
    """Count of series values per product, tax flag and fixed-width price bin."""
    return (
        _series(spark, root)
        .groupBy("product_name", "taxes", (F.floor(F.col("price") / width) * width).cast("double").alias("bin_start"))
        .agg(F.count("*").alias("values"))
    )


PRICE_HISTOGRAM_SQL = with_series(
    "SELECT product_name, taxes, CAST(floor(price / 50) * 50 AS DOUBLE) AS bin_start, count(*) AS values FROM sv GROUP BY ALL"
)


# ------------------------------------------------------- cross-country views

_WEEK_GROUP = ["date", "product_name", "taxes"]


def cheapest_country_weekly(spark: SparkSession, root: str) -> DataFrame:
    """The country or countries with the lowest price per week, product and tax flag.

    The window holds one row per country of a (week, product, tax flag),
    bounded by the size of the country lookup.
    """
    w = Window.partitionBy(*_WEEK_GROUP)
    return (
        _series(spark, root)
        .withColumns({"_min": F.min("price").over(w), "countries": F.count("*").over(w)})
        .where(F.col("price") == F.col("_min"))
        .select("date", "product_name", "taxes", "country_code", "price", "countries")
    )


CHEAPEST_COUNTRY_WEEKLY_SQL = with_series(
    "SELECT date, product_name, taxes, country_code, price, countries FROM ("
    "SELECT *, min(price) OVER (PARTITION BY date, product_name, taxes) AS m, count(*) OVER (PARTITION BY date, product_name, taxes) AS countries FROM sv"
    ") WHERE price = m"
)


def country_rank_weekly(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of countries by price per week, product and tax flag, cheapest first."""
    w = Window.partitionBy(*_WEEK_GROUP)
    return _series(spark, root).select(
        "date",
        *SERIES,
        "price",
        F.dense_rank().over(w.orderBy("price")).cast("long").alias("price_rank"),
        F.count("*").over(w).alias("countries"),
    )


COUNTRY_RANK_WEEKLY_SQL = with_series(
    "SELECT date, country_code, product_name, taxes, price, dense_rank() OVER (PARTITION BY date, product_name, taxes ORDER BY price) AS price_rank, "
    "count(*) OVER (PARTITION BY date, product_name, taxes) AS countries FROM sv"
)


def eu_weekly_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean, sample standard deviation, extremes and variation of national prices per week."""
    return (
        _series(spark, root)
        .groupBy(*_WEEK_GROUP)
        .agg(
            F.count("*").alias("countries"),
            F.avg("price").alias("avg_price"),
            F.stddev_samp("price").alias("stddev_price"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .withColumn("cv", _ratio(F.col("stddev_price"), F.col("avg_price")))
    )


EU_WEEKLY_AVERAGE_SQL = with_series(
    "SELECT *, CASE WHEN avg_price <> 0 THEN stddev_price / avg_price END AS cv FROM ("
    "SELECT date, product_name, taxes, count(*) AS countries, avg(price) AS avg_price, stddev_samp(price) AS stddev_price, "
    "min(price) AS min_price, max(price) AS max_price FROM sv GROUP BY ALL)"
)


def _value_of(product_name: str) -> Column:
    return F.max(F.when(F.col("product_name") == product_name, F.col("price")))


def diesel_petrol_spread(spark: SparkSession, root: str) -> DataFrame:
    """Diesel minus petrol price per week, country and tax flag, with their ratio."""
    diesel, petrol = PRODUCT_NAMES["diesel"], PRODUCT_NAMES["euro_super"]
    return (
        _series(spark, root)
        .where(F.col("product_name").isin(diesel, petrol))
        .groupBy("date", "country_code", "taxes")
        .agg(_value_of(diesel).alias("diesel"), _value_of(petrol).alias("petrol"))
        .where(F.col("diesel").isNotNull() & F.col("petrol").isNotNull())
        .withColumns({"spread": F.col("diesel") - F.col("petrol"), "ratio": _ratio(F.col("diesel"), F.col("petrol"))})
    )


DIESEL_PETROL_SPREAD_SQL = with_series(
    "SELECT *, diesel - petrol AS spread, CASE WHEN petrol <> 0 THEN diesel / petrol END AS ratio FROM ("
    f"SELECT date, country_code, taxes, max(price) FILTER (WHERE product_name = '{PRODUCT_NAMES['diesel']}') AS diesel, "
    f"max(price) FILTER (WHERE product_name = '{PRODUCT_NAMES['euro_super']}') AS petrol FROM sv GROUP BY ALL"
    ") WHERE diesel IS NOT NULL AND petrol IS NOT NULL"
)


def tax_wedge_rows(series: DataFrame) -> DataFrame:
    """Gross minus net price, and its share of the gross, per week, country and product."""
    return (
        series.groupBy("date", "country_code", "product_name")
        .agg(F.max(F.when(F.col("taxes"), F.col("price"))).alias("gross"), F.max(F.when(~F.col("taxes"), F.col("price"))).alias("net"))
        .where(F.col("gross").isNotNull() & F.col("net").isNotNull())
        .withColumn("wedge", F.col("gross") - F.col("net"))
        .withColumn("tax_share", _ratio(F.col("wedge"), F.col("gross")))
    )


def tax_wedge(spark: SparkSession, root: str) -> DataFrame:
    """Taxes paid per week, country and product: gross minus net and its share of gross."""
    return tax_wedge_rows(_series(spark, root))


_TAX_WEDGE_BODY = (
    "SELECT *, gross - net AS wedge, CASE WHEN gross <> 0 THEN (gross - net) / gross END AS tax_share FROM ("
    "SELECT date, country_code, product_name, max(price) FILTER (WHERE taxes) AS gross, max(price) FILTER (WHERE NOT taxes) AS net "
    "FROM sv GROUP BY ALL) WHERE gross IS NOT NULL AND net IS NOT NULL"
)
TAX_WEDGE_SQL = with_series(_TAX_WEDGE_BODY)


def tax_share_annual(spark: SparkSession, root: str) -> DataFrame:
    """Mean yearly tax share of the consumer price per country and product."""
    return (
        tax_wedge_rows(_series(spark, root))
        .groupBy("country_code", "product_name", F.year("date").alias("year"))
        .agg(F.avg("tax_share").alias("avg_tax_share"), F.count("*").alias("weeks"), F.avg("gross").alias("avg_gross"), F.avg("net").alias("avg_net"))
    )


TAX_SHARE_ANNUAL_SQL = with_series(
    "SELECT country_code, product_name, CAST(year(date) AS INT) AS year, avg(tax_share) AS avg_tax_share, count(*) AS weeks, "
    f"avg(gross) AS avg_gross, avg(net) AS avg_net FROM ({_TAX_WEDGE_BODY}) GROUP BY ALL"
)


def wide_week_matrix(spark: SparkSession, root: str) -> DataFrame:
    """One wide row per week, country and tax flag with one price column per product."""
    return (
        _series(spark, root)
        .groupBy("date", "country_code", "taxes")
        .agg(*[_value_of(PRODUCT_NAMES[p]).alias(p) for p in PRODUCTS])
    )


WIDE_WEEK_MATRIX_SQL = with_series(
    "SELECT date, country_code, taxes, "
    + ", ".join(f"max(price) FILTER (WHERE product_name = '{PRODUCT_NAMES[p]}') AS {p}" for p in PRODUCTS)
    + " FROM sv GROUP BY ALL"
)


# ------------------------------------------------------------- per series


def era_boundary_jump(spark: SparkSession, root: str) -> DataFrame:
    """Last legacy week against first modern week of every series present in both eras."""
    legacy = F.col("date") < F.lit(MODERN_ERA_START).cast("date")
    return (
        _series(spark, root)
        .groupBy(*SERIES)
        .agg(
            F.max(F.when(legacy, F.struct("date", "price"))).alias("_l"),
            F.min(F.when(~legacy, F.struct("date", "price"))).alias("_m"),
        )
        .where(F.col("_l").isNotNull() & F.col("_m").isNotNull())
        .select(
            *SERIES,
            F.col("_l.date").alias("last_legacy_date"),
            F.col("_l.price").alias("legacy_price"),
            F.col("_m.date").alias("first_modern_date"),
            F.col("_m.price").alias("modern_price"),
            _ratio(100 * (F.col("_m.price") - F.col("_l.price")), F.col("_l.price")).alias("jump_pct"),
        )
    )


ERA_BOUNDARY_JUMP_SQL = with_series(
    "SELECT *, CASE WHEN legacy_price <> 0 THEN 100 * (modern_price - legacy_price) / legacy_price END AS jump_pct FROM ("
    "SELECT country_code, product_name, taxes, max(date) FILTER (WHERE date < DATE '2005-01-01') AS last_legacy_date, "
    "arg_max(price, date) FILTER (WHERE date < DATE '2005-01-01') AS legacy_price, "
    "min(date) FILTER (WHERE date >= DATE '2005-01-01') AS first_modern_date, "
    "arg_min(price, date) FILTER (WHERE date >= DATE '2005-01-01') AS modern_price FROM sv GROUP BY ALL"
    ") WHERE last_legacy_date IS NOT NULL AND first_modern_date IS NOT NULL"
)


def latest_prices_of(series: DataFrame) -> DataFrame:
    """Latest date and value of each series, and its lag in weeks behind the newest series."""
    per_series = series.groupBy(*SERIES).agg(F.max(F.struct("date", "price")).alias("_l"))
    # One row per series: a global window over this small result finds the newest date.
    newest = F.max("_l.date").over(Window.partitionBy())
    return per_series.select(
        *SERIES,
        F.col("_l.date").alias("latest_date"),
        F.col("_l.price").alias("price"),
        F.floor(F.datediff(newest, F.col("_l.date")) / 7).cast("long").alias("weeks_behind"),
    )


def latest_prices(spark: SparkSession, root: str) -> DataFrame:
    """The most recent value of every series and how many weeks it lags the newest."""
    return latest_prices_of(_series(spark, root))


LATEST_PRICES_SQL = with_series(
    "SELECT country_code, product_name, taxes, max(date) AS latest_date, arg_max(price, date) AS price, "
    "CAST(floor(((SELECT max(date) FROM sv) - max(date)) / 7) AS BIGINT) AS weeks_behind FROM sv GROUP BY ALL"
)


def price_as_of(spark: SparkSession, root: str, first_month: str = "1994-01-01", last_month: str = "2026-12-01") -> DataFrame:
    """Latest value on or before every month end, per series.

    An as-of join without a join: each value answers the month ends from its
    own date up to the day before the series' next value, so each value row
    expands into the month ends it covers.
    """
    lo, hi = F.lit(first_month).cast("date"), F.lit(last_month).cast("date")
    start = F.greatest(F.trunc("date", "month"), lo)
    end = F.least(F.coalesce(F.add_months(F.trunc("_next", "month"), -1), hi), hi)
    months = F.when(start <= end, F.sequence(start, end, F.expr("INTERVAL 1 MONTH"))).otherwise(F.array())
    return (
        _series(spark, root)
        .withColumn("_next", F.lead("date").over(_by_series()))
        .select(*SERIES, "date", "price", F.explode(months).alias("_month"))
        .select(
            *SERIES,
            F.last_day("_month").alias("request_day"),
            F.col("date").alias("as_of_date"),
            "price",
            F.datediff(F.last_day("_month"), F.col("date")).alias("age_days"),
        )
    )


PRICE_AS_OF_SQL = with_series(
    "SELECT s.country_code, s.product_name, s.taxes, r.d AS request_day, max(s.date) AS as_of_date, arg_max(s.price, s.date) AS price, "
    "CAST(r.d - max(s.date) AS INT) AS age_days FROM "
    "(SELECT CAST(last_day(m) AS DATE) AS d FROM range(DATE '1994-01-01', DATE '2027-01-01', INTERVAL 1 MONTH) t(m)) r "
    "JOIN sv s ON s.date <= r.d GROUP BY s.country_code, s.product_name, s.taxes, r.d"
)


def value_days_before(days: int, keys: list[str] = SERIES, value: str = "price") -> Column:
    """The same series' value exactly ``days`` days earlier, NULL if none.

    A range frame of exactly one day offset over the series ordered by day
    number: one pass, no self-join, and at most one row per day in the frame.
    """
    w = Window.partitionBy(*keys).orderBy(_days("date")).rangeBetween(-days, -days)
    return F.max(value).over(w)


def weekly_change_rows(series: DataFrame) -> DataFrame:
    """Each value against the same series 7 days earlier."""
    return (
        series.select("date", *SERIES, "price", value_days_before(7).alias("previous_price"))
        .withColumn("change", F.col("price") - F.col("previous_price"))
        .withColumn("change_pct", _ratio(100 * F.col("change"), F.col("previous_price")))
    )


def weekly_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Week-over-week change of every series value."""
    return weekly_change_rows(_series(spark, root))


_WEEKLY_CHANGE_BODY = (
    "SELECT s.date, s.country_code, s.product_name, s.taxes, s.price, p.price AS previous_price, s.price - p.price AS change, "
    "CASE WHEN p.price <> 0 THEN 100 * (s.price - p.price) / p.price END AS change_pct FROM sv s LEFT JOIN sv p "
    "ON p.country_code = s.country_code AND p.product_name = s.product_name AND p.taxes = s.taxes AND p.date = s.date - 7"
)
WEEKLY_PRICE_CHANGE_SQL = with_series(_WEEKLY_CHANGE_BODY)


def yoy_price_change(spark: SparkSession, root: str) -> DataFrame:
    """Each value against the same series 364 days (52 weeks) earlier."""
    return (
        _series(spark, root)
        .select("date", *SERIES, "price", value_days_before(364).alias("year_ago_price"))
        .withColumn("change_pct", _ratio(100 * (F.col("price") - F.col("year_ago_price")), F.col("year_ago_price")))
    )


YOY_PRICE_CHANGE_SQL = with_series(
    "SELECT s.date, s.country_code, s.product_name, s.taxes, s.price, p.price AS year_ago_price, "
    "CASE WHEN p.price <> 0 THEN 100 * (s.price - p.price) / p.price END AS change_pct FROM sv s LEFT JOIN sv p "
    "ON p.country_code = s.country_code AND p.product_name = s.product_name AND p.taxes = s.taxes AND p.date = s.date - 364"
)


def price_spikes(spark: SparkSession, root: str, threshold: float = 20.0) -> DataFrame:
    """Weekly moves larger than ``threshold`` percent in either direction."""
    return (
        weekly_change_rows(_series(spark, root))
        .where(F.col("change_pct").isNotNull() & (F.abs("change_pct") > threshold))
        .select(
            "date", *SERIES, "price", "previous_price", "change_pct",
            F.when(F.col("change_pct") > 0, "up").otherwise("down").alias("direction"),
        )
    )


PRICE_SPIKES_SQL = with_series(
    "SELECT date, country_code, product_name, taxes, price, previous_price, change_pct, "
    f"CASE WHEN change_pct > 0 THEN 'up' ELSE 'down' END AS direction FROM ({_WEEKLY_CHANGE_BODY}) WHERE abs(change_pct) > 20"
)


def moving_average_prices(spark: SparkSession, root: str) -> DataFrame:
    """Trailing 4-week and 52-week means of each series; missing weeks are skipped."""
    w = Window.partitionBy(*SERIES).orderBy(_days("date"))
    w4, w52 = w.rangeBetween(-21, 0), w.rangeBetween(-357, 0)
    return _series(spark, root).select(
        "date", *SERIES, "price",
        F.avg("price").over(w4).alias("avg_4w"), F.count("*").over(w4).alias("weeks_4w"),
        F.avg("price").over(w52).alias("avg_52w"), F.count("*").over(w52).alias("weeks_52w"),
    )


MOVING_AVERAGE_PRICES_SQL = with_series(
    "SELECT date, country_code, product_name, taxes, price, "
    "avg(price) OVER w4 AS avg_4w, count(*) OVER w4 AS weeks_4w, avg(price) OVER w52 AS avg_52w, count(*) OVER w52 AS weeks_52w FROM sv "
    "WINDOW w4 AS (PARTITION BY country_code, product_name, taxes ORDER BY date RANGE BETWEEN INTERVAL 21 DAYS PRECEDING AND CURRENT ROW), "
    "w52 AS (PARTITION BY country_code, product_name, taxes ORDER BY date RANGE BETWEEN INTERVAL 357 DAYS PRECEDING AND CURRENT ROW)"
)


def robust_outliers(spark: SparkSession, root: str, k: float = 5.0) -> DataFrame:
    """Values more than ``k`` median absolute deviations from their series' median."""
    whole = Window.partitionBy(*SERIES)
    dev = (
        _series(spark, root)
        .withColumn("median", F.median("price").over(whole))
        .withColumn("_dev", F.abs(F.col("price") - F.col("median")))
    )
    return (
        dev.withColumn("mad", F.median("_dev").over(whole))
        .where((F.col("mad") > 0) & (F.col("_dev") > k * F.col("mad")))
        .select("date", *SERIES, "price", "median", "mad", ((F.col("price") - F.col("median")) / F.col("mad")).alias("score"))
    )


ROBUST_OUTLIERS_SQL = with_series(
    ", m AS (SELECT country_code, product_name, taxes, median(price) AS median FROM sv GROUP BY ALL), "
    "d AS (SELECT sv.*, m.median, abs(sv.price - m.median) AS dev FROM sv JOIN m USING (country_code, product_name, taxes)), "
    "a AS (SELECT country_code, product_name, taxes, median(dev) AS mad FROM d GROUP BY ALL) "
    "SELECT date, country_code, product_name, taxes, price, median, mad, (price - median) / mad AS score FROM d JOIN a USING (country_code, product_name, taxes) "
    "WHERE mad > 0 AND dev > 5 * mad"
)


def price_index_rebased(spark: SparkSession, root: str, base_date: str = "2005-01-03") -> DataFrame:
    """Every series indexed to 100 at ``base_date``; series without a base value drop."""
    at_base = F.max(F.when(F.col("date") == F.lit(base_date).cast("date"), F.col("price"))).over(Window.partitionBy(*SERIES))
    return (
        _series(spark, root)
        .withColumn("_base", at_base)
        .where(F.col("_base").isNotNull())
        .select("date", *SERIES, "price", _ratio(100 * F.col("price"), F.col("_base")).alias("price_index"))
    )


PRICE_INDEX_REBASED_SQL = with_series(
    "SELECT s.date, s.country_code, s.product_name, s.taxes, s.price, CASE WHEN b.price <> 0 THEN 100 * s.price / b.price END AS price_index "
    "FROM sv s JOIN (SELECT * FROM sv WHERE date = DATE '2005-01-03') b USING (country_code, product_name, taxes)"
)


def seasonal_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean deviation from the yearly mean per ISO week of the year, per series."""
    yearly = Window.partitionBy(*SERIES, F.year("date"))
    return (
        _series(spark, root)
        .withColumn("_mean", F.avg("price").over(yearly))
        .withColumn("_deviation", _ratio(F.col("price"), F.col("_mean")) - 1)
        .groupBy(*SERIES, F.weekofyear("date").alias("iso_week"))
        .agg(F.avg("_deviation").alias("avg_deviation"), F.count("*").alias("years"))
    )


SEASONAL_PROFILE_SQL = with_series(
    ", y AS (SELECT country_code, product_name, taxes, year(date) AS yr, avg(price) AS mean FROM sv GROUP BY ALL) "
    "SELECT country_code, product_name, taxes, CAST(weekofyear(date) AS INT) AS iso_week, "
    "avg(CASE WHEN mean <> 0 THEN price / mean END - 1) AS avg_deviation, count(*) AS years "
    "FROM (SELECT sv.*, year(date) AS yr FROM sv) s JOIN y USING (country_code, product_name, taxes, yr) GROUP BY ALL"
)


# ----------------------------------------------------------- gaps and runs


def _with_grid(series: DataFrame) -> DataFrame:
    """Series values with the series' first date and the next value's date."""
    w = _by_series()
    return series.withColumns(
        {"_first": F.min("date").over(Window.partitionBy(*SERIES)), "_next": F.lead("date").over(w), "_next_price": F.lead("price").over(w)}
    )


def _grid_after(first: Column, d: Column) -> Column:
    """First date of the 7-day grid anchored at ``first`` that is on or after ``d``."""
    return F.date_add(first, (F.ceil(F.datediff(d, first) / 7) * 7).cast("int"))


def weekly_grid_fill_forward(spark: SparkSession, root: str) -> DataFrame:
    """Complete weekly grid of every series, gaps filled with the last known value."""
    g = _with_grid(_series(spark, root))
    start = _grid_after(F.col("_first"), F.col("date"))
    # Grid dates covered by this value: from the first grid date on or after it
    # up to the last grid date before the next value (or the value itself if last).
    stop = F.coalesce(F.date_sub("_next", 1), F.col("date"))
    dates = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 7 DAYS"))).otherwise(F.array())
    return g.select(*SERIES, "date", "price", F.explode(dates).alias("_d")).select(
        F.col("_d").alias("date"), *SERIES, "price", (F.col("_d") != F.col("date")).alias("filled")
    )


WEEKLY_GRID_FILL_FORWARD_SQL = with_series(
    ", b AS (SELECT country_code, product_name, taxes, min(date) AS f, max(date) AS l FROM sv GROUP BY ALL), "
    "g AS (SELECT country_code, product_name, taxes, CAST(d AS DATE) AS date FROM b, LATERAL (SELECT unnest(generate_series(f, l, INTERVAL 7 DAY)) AS d)) "
    "SELECT g.date, g.country_code, g.product_name, g.taxes, "
    "(SELECT arg_max(s.price, s.date) FROM sv s WHERE s.country_code = g.country_code AND s.product_name = g.product_name AND s.taxes = g.taxes AND s.date <= g.date) AS price, "
    "NOT EXISTS (SELECT 1 FROM sv s WHERE s.country_code = g.country_code AND s.product_name = g.product_name AND s.taxes = g.taxes AND s.date = g.date) AS filled FROM g"
)


def interpolate_missing_weeks(spark: SparkSession, root: str, max_gap: int = 4) -> DataFrame:
    """Straight-line fill of gaps of at most ``max_gap`` missing weeks between known values."""
    g = _with_grid(_series(spark, root)).where(F.col("_next").isNotNull())
    span = F.datediff("_next", "date")
    g = g.where(span / 7 - 1 <= max_gap)
    start = _grid_after(F.col("_first"), F.date_add("date", 1))
    stop = F.date_sub("_next", 1)
    dates = F.when(start <= stop, F.sequence(start, stop, F.expr("INTERVAL 7 DAYS"))).otherwise(F.array())
    return g.select(*SERIES, "date", "price", "_next", "_next_price", F.explode(dates).alias("_d")).select(
        F.col("_d").alias("date"),
        *SERIES,
        (F.col("price") + (F.col("_next_price") - F.col("price")) * F.datediff("_d", "date") / F.datediff("_next", "date")).alias("price"),
    )


INTERPOLATE_MISSING_WEEKS_SQL = with_series(
    ", n AS (SELECT *, min(date) OVER (PARTITION BY country_code, product_name, taxes) AS f, "
    "lead(date) OVER (PARTITION BY country_code, product_name, taxes ORDER BY date) AS nd, "
    "lead(price) OVER (PARTITION BY country_code, product_name, taxes ORDER BY date) AS np FROM sv) "
    "SELECT CAST(d AS DATE) AS date, country_code, product_name, taxes, price + (np - price) * (CAST(d AS DATE) - date) / (nd - date) AS price "
    "FROM n, LATERAL (SELECT unnest(generate_series(f + 7 * CAST(floor((date - f) / 7) + 1 AS INT), nd - 1, INTERVAL 7 DAY)) AS d) "
    "WHERE nd IS NOT NULL AND (nd - date) / 7 - 1 <= 4 AND CAST(d AS DATE) > date"
)


def missing_weeks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of missing weeks inside each series, on the 7-day grid from its first date."""
    return gaps_of(_series(spark, root))


def gaps_of(s: DataFrame) -> DataFrame:
    """The gaps of series values: first and last missing date of each and their number."""
    whole = Window.partitionBy(*SERIES)
    s = s.withColumns({"_first": F.min("date").over(whole), "_last": F.max("date").over(whole)})
    on_grid = s.where(F.datediff("date", "_first") % 7 == 0)
    # The last date may lie off the grid; the grid ends with the week before it.
    beyond = F.date_add("_last", 7 - F.datediff("_last", "_first") % 7)
    nxt = on_grid.withColumn("_next", F.coalesce(F.lead("date").over(_by_series()), beyond))
    gaps = nxt.where(F.datediff("_next", "date") > 7)
    return gaps.select(
        *SERIES,
        F.date_add("date", 7).alias("gap_start"),
        F.date_sub("_next", 7).alias("gap_end"),
        (F.datediff("_next", "date") / 7 - 1).cast("long").alias("weeks"),
    )


MISSING_WEEKS_SQL = with_series(
    ", g AS (SELECT *, coalesce(lead(date) OVER (PARTITION BY country_code, product_name, taxes ORDER BY date), l + CAST(7 - (l - f) % 7 AS INTEGER)) AS nd FROM "
    "(SELECT *, min(date) OVER (PARTITION BY country_code, product_name, taxes) AS f, max(date) OVER (PARTITION BY country_code, product_name, taxes) AS l FROM sv) "
    "WHERE (date - f) % 7 = 0) "
    "SELECT country_code, product_name, taxes, CAST(date + 7 AS DATE) AS gap_start, CAST(nd - 7 AS DATE) AS gap_end, "
    "CAST((nd - date) / 7 - 1 AS BIGINT) AS weeks FROM g WHERE nd - date > 7"
)


def stale_price_runs(spark: SparkSession, root: str, min_weeks: int = 4) -> DataFrame:
    """Maximal runs of at least ``min_weeks`` consecutive weeks with exactly the same value."""
    w = _by_series()
    s = _series(spark, root)
    starts = s.withColumn(
        "_new",
        F.when(
            (F.datediff("date", F.lag("date").over(w)) == 7) & (F.col("price") == F.lag("price").over(w)), 0
        ).otherwise(1),
    )
    runs = starts.withColumn("_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (
        runs.groupBy(*SERIES, "_run")
        .agg(F.min("date").alias("run_start"), F.max("date").alias("run_end"), F.count("*").alias("weeks"), F.first("price").alias("price"))
        .where(F.col("weeks") >= min_weeks)
        .drop("_run")
    )


STALE_PRICE_RUNS_SQL = with_series(
    ", a AS (SELECT *, CASE WHEN date - lag(date) OVER w = 7 AND price = lag(price) OVER w THEN 0 ELSE 1 END AS nw FROM sv "
    "WINDOW w AS (PARTITION BY country_code, product_name, taxes ORDER BY date)), "
    "b AS (SELECT *, sum(nw) OVER (PARTITION BY country_code, product_name, taxes ORDER BY date ROWS UNBOUNDED PRECEDING) AS run FROM a) "
    "SELECT country_code, product_name, taxes, min(date) AS run_start, max(date) AS run_end, count(*) AS weeks, any_value(price) AS price "
    "FROM b GROUP BY country_code, product_name, taxes, run HAVING count(*) >= 4"
)


# -------------------------------------------------------------- forecasts


def next_week_forecast(spark: SparkSession, root: str, window_weeks: int = 26, min_points: int = 8) -> DataFrame:
    """Next week's value of each series from a least-squares line over its latest 26 weeks.

    ``x`` is weeks relative to the latest date, so the forecast is ``a + b``.
    The fit is closed-form sums in one aggregate: no Python, no per-series task.
    """
    pts = (
        _series(spark, root)
        .withColumn("_latest", F.max("date").over(Window.partitionBy(*SERIES)))
        .where(F.col("date") >= F.date_sub("_latest", (window_weeks - 1) * 7))
        .withColumn("_x", F.datediff("date", "_latest") / 7.0)
    )
    fit = pts.groupBy(*SERIES, "_latest").agg(
        F.count("*").alias("points"),
        F.sum("_x").alias("_sx"),
        F.sum("price").alias("_sy"),
        F.sum(F.col("_x") * F.col("_x")).alias("_sxx"),
        F.sum(F.col("_x") * F.col("price")).alias("_sxy"),
    )
    n = F.col("points")
    slope = F.try_divide(n * F.col("_sxy") - F.col("_sx") * F.col("_sy"), n * F.col("_sxx") - F.col("_sx") * F.col("_sx"))
    return (
        fit.where(n >= min_points)
        .withColumn("slope", slope)
        .withColumn("_a", (F.col("_sy") - F.col("slope") * F.col("_sx")) / n)
        .select(*SERIES, F.date_add("_latest", 7).alias("forecast_date"), (F.col("_a") + F.col("slope")).alias("forecast"), "slope", "points")
    )


NEXT_WEEK_FORECAST_SQL = with_series(
    ", p AS (SELECT sv.*, l.latest, (sv.date - l.latest) / 7.0 AS x FROM sv JOIN "
    "(SELECT country_code, product_name, taxes, max(date) AS latest FROM sv GROUP BY ALL) l USING (country_code, product_name, taxes) "
    "WHERE sv.date >= l.latest - 175) "
    "SELECT country_code, product_name, taxes, CAST(latest + 7 AS DATE) AS forecast_date, "
    "regr_intercept(price, x) + regr_slope(price, x) AS forecast, regr_slope(price, x) AS slope, count(*) AS points "
    "FROM p GROUP BY country_code, product_name, taxes, latest HAVING count(*) >= 8"
)


def forecast_backtest(spark: SparkSession, root: str, window_weeks: int = 26, min_points: int = 8) -> DataFrame:
    """How far off :func:`next_week_forecast` would have been on every past date of each series.

    Each date gets the line through the values of the weeks up to it, from a sliding window,
    and is compared with the value seven days later; ``naive_abs_error`` is that of keeping
    the date's own value. Dates without a value seven days later are left out.
    """
    day = F.unix_date("date")
    by_day = Window.partitionBy(*SERIES).orderBy("_day")
    seen = by_day.rangeBetween(-(window_weeks - 1) * 7, 0)
    s = _series(spark, root).withColumn("_day", day).withColumn("_x", F.col("_day") / 7)
    slope = F.try_divide(F.covar_pop("price", "_x").over(seen), F.var_pop("_x").over(seen))
    tried = s.select(
        *SERIES,
        "price",
        F.first("price").over(by_day.rangeBetween(7, 7)).alias("_actual"),
        F.count("*").over(seen).alias("_points"),
        (F.avg("price").over(seen) + slope * (F.col("_x") + 1 - F.avg("_x").over(seen))).alias("_forecast"),
    ).where(F.col("_actual").isNotNull() & (F.col("_points") >= min_points))
    error = F.col("_forecast") - F.col("_actual")
    return tried.groupBy(*SERIES).agg(
        F.count("*").alias("forecasts"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("price") - F.col("_actual"))).alias("naive_abs_error"),
    )


FORECAST_BACKTEST_SQL = with_series(
    ", f AS (SELECT a.country_code, a.product_name, a.taxes, a.date, any_value(a.price) AS now, any_value(n.price) AS actual, "
    "regr_intercept(b.price, (b.date - a.date) / 7.0) + regr_slope(b.price, (b.date - a.date) / 7.0) AS forecast "
    "FROM sv a JOIN sv n ON n.country_code = a.country_code AND n.product_name = a.product_name AND n.taxes = a.taxes AND n.date = a.date + 7 "
    "JOIN sv b ON b.country_code = a.country_code AND b.product_name = a.product_name AND b.taxes = a.taxes AND b.date BETWEEN a.date - 175 AND a.date "
    "GROUP BY a.country_code, a.product_name, a.taxes, a.date HAVING count(*) >= 8) "
    "SELECT country_code, product_name, taxes, count(*) AS forecasts, avg(abs(forecast - actual)) AS mean_abs_error, avg(forecast - actual) AS bias, "
    "avg(abs(now - actual)) AS naive_abs_error FROM f GROUP BY ALL"
)


# ------------------------------------------------------------ convergence


def price_convergence(spark: SparkSession, root: str) -> DataFrame:
    """Whether national prices converge: the yearly mean of the weekly cross-country
    coefficient of variation, per product and tax flag, with its change from the year before.

    Weeks with fewer than two countries or a zero mean carry no variation and are left out.
    The year-over-year change is a lag over one row per year of a (product, tax flag).
    """
    weekly = (
        _series(spark, root)
        .groupBy(*_WEEK_GROUP)
        .agg(F.count("*").alias("_n"), F.avg("price").alias("_mean"), F.stddev_samp("price").alias("_sd"))
        .where((F.col("_n") >= 2) & (F.col("_mean") != 0))
        .withColumn("_cv", F.try_divide(F.col("_sd"), F.col("_mean")))
    )
    yearly = weekly.groupBy("product_name", "taxes", F.year("date").alias("year")).agg(
        F.avg("_cv").alias("avg_cv"), F.count("*").alias("weeks"), F.avg("_n").alias("avg_countries")
    )
    w = Window.partitionBy("product_name", "taxes").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("avg_cv").over(w))
    return yearly.withColumn("cv_change", F.col("avg_cv") - prev)


PRICE_CONVERGENCE_SQL = with_series(
    ", wk AS (SELECT date, product_name, taxes, count(*) AS n, stddev_samp(price) / avg(price) AS cv FROM sv GROUP BY ALL "
    "HAVING count(*) >= 2 AND avg(price) <> 0), "
    "yr AS (SELECT product_name, taxes, CAST(year(date) AS INT) AS year, avg(cv) AS avg_cv, count(*) AS weeks, avg(n) AS avg_countries FROM wk GROUP BY ALL) "
    "SELECT a.*, a.avg_cv - b.avg_cv AS cv_change FROM yr a LEFT JOIN yr b ON b.product_name = a.product_name AND b.taxes = a.taxes AND b.year = a.year - 1"
)
