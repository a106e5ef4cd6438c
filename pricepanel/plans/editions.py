"""Queries over landed editions of the modern tables: current state, revisions, lateness.

The *current* rows of a side are the rows of the newest edition of each
(date, country) key (:func:`pricepanel.operators.editions.current_rows`).
The current tables are kept by merge: applying editions rewrites only the
year partitions their keys fall in, and what has been applied is committed with
them, so nothing is merged twice and load order doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.config import MODERN_COLUMNS, PRODUCTS
from pricepanel.functions import utc_date, utc_timestamp
from pricepanel.operators import panel
from pricepanel.operators.editions import current_rows, keyed_rows
from pricepanel.operators.reshape import bounded_broadcast, dealt_out, stack_by_name
from pricepanel.plans.panel import Panel
from pricepanel.plans.reference_sql import COMBINED_MODERN_SQL, current_rows_sql, staged_modern_sql
from pricepanel.sources import sinks
from pricepanel.sources.tables import MODERN_PRICES_SCHEMA

SIDES = ("gross", "net")
KEY = ["date", "country_code"]
CONTENT = ["exchange_rate", *PRODUCTS]
PARTITION = "year"
# Landed rows whose editions a task compares at a time.
ROWS_PER_TASK = 50_000
# Current tables hold about one row per week and country, so they grow with the
# calendar, not with the landed volume; year partitions stay small.


def partition_value(date_col: str = "date"):
    return F.year(date_col)


MODERN_PRICES_SQL_COLUMNS = ", ".join(MODERN_COLUMNS)


# ------------------------------------------------------------ current state


def current_table(spark: SparkSession, target: str) -> sinks.MergedTable:
    """The current rows of one side, kept by year."""
    return sinks.MergedTable(spark, target, MODERN_PRICES_SCHEMA, PARTITION)


def touched_years(rows: DataFrame) -> list[int]:
    """The years of the keys of ``rows``: a few dozen at most."""
    return sorted(r[0] for r in keyed_rows(rows).select(partition_value()).distinct().collect())


def merge_editions(incoming: DataFrame, table: sinks.MergedTable, applied: list[str], afresh: bool = False) -> None:
    """Upsert landed rows of one side into its current table.

    Only years holding a key of ``incoming`` are read and rewritten. An edition may
    land in parts: its rows add up. ``applied`` names what the table then holds, by
    which callers leave out what has been merged. ``afresh`` starts from an empty table.
    """
    rows = keyed_rows(incoming).select(*MODERN_COLUMNS)
    years = touched_years(incoming)
    gone = list((table.manifest() or ({}, []))[0]) if afresh else []
    if not afresh:
        rows = table.read(years).select(*MODERN_COLUMNS).unionByName(rows)
    table.commit(current_rows(rows, KEY).withColumn(PARTITION, partition_value()), [*years, *gone], applied)


def merge_latest_editions(spark: SparkSession, root: str) -> DataFrame:
    """Merge the landed files not yet merged into the current tables of both sides and return them.

    ``taxes`` is true for the gross side and false for the net side. If a file that
    was merged has changed or gone, the table is built anew from all files.
    """
    p = Panel(spark, root)
    out = []
    for side in SIDES:
        table = current_table(spark, sinks.workspace(spark, root, "current", f"modern_{side}"))
        landed = p.modern_raw(side)
        files = sinks.file_versions(landed)
        merged = (table.manifest() or ({}, []))[1]
        afresh = not set(merged) <= set(files)
        new = [name for version, name in files.items() if afresh or version not in merged]
        if new:
            merge_editions(spark.read.schema(MODERN_PRICES_SCHEMA).parquet(*new), table, list(files), afresh)
        out.append(table.read().withColumn("taxes", F.lit(side == "gross")))
    return out[0].unionByName(out[1]).select("taxes", *MODERN_COLUMNS)


MERGE_LATEST_EDITIONS_SQL = (
    f"SELECT true AS taxes, {MODERN_PRICES_SQL_COLUMNS} FROM ({current_rows_sql('modern_gross')}) "
    f"UNION ALL SELECT false AS taxes, {MODERN_PRICES_SQL_COLUMNS} FROM ({current_rows_sql('modern_net')})"
)


def unmatched_tax_variants(spark: SparkSession, root: str) -> DataFrame:
    """Current keys present on only one side, which the pairing of sides drops."""
    p = Panel(spark, root)

    def counted(side: str) -> DataFrame:
        return p.modern_current_raw(side).groupBy(*KEY).agg(F.count("*").alias(f"{side}_rows"), F.max("edition_id").alias(f"{side}_edition"))

    both = counted("gross").join(counted("net"), KEY, "full")
    gross_only = F.col("net_rows").isNull()
    return both.where(F.col("gross_rows").isNull() != F.col("net_rows").isNull()).select(
        *KEY,
        F.when(gross_only, "gross").otherwise("net").alias("side"),
        F.coalesce("gross_rows", "net_rows").alias("rows"),
        F.coalesce("gross_edition", "net_edition").alias("edition_id"),
    )


UNMATCHED_TAX_VARIANTS_SQL = (
    f"WITH g AS (SELECT date, country_code, count(*) AS n, max(edition_id) AS e FROM ({current_rows_sql('modern_gross')}) GROUP BY ALL), "
    f"n AS (SELECT date, country_code, count(*) AS n, max(edition_id) AS e FROM ({current_rows_sql('modern_net')}) GROUP BY ALL) "
    "SELECT date, country_code, 'gross' AS side, n AS rows, e AS edition_id FROM g WHERE NOT EXISTS (SELECT 1 FROM n WHERE n.date = g.date AND n.country_code = g.country_code) "
    "UNION ALL SELECT date, country_code, 'net', n, e FROM n WHERE NOT EXISTS (SELECT 1 FROM g WHERE n.date = g.date AND n.country_code = g.country_code)"
)


def gross_below_net(spark: SparkSession, root: str) -> DataFrame:
    """Paired current weeks where a product's price with taxes is below its price without."""
    combined = Panel(spark, root).modern_combined
    cells = F.array(*[F.struct(F.lit(p).alias("product"), F.col(f"{p}_with_taxes").alias("gross"), F.col(f"{p}_wo_taxes").alias("net")) for p in PRODUCTS])
    return combined.select(*KEY, F.explode(cells).alias("_p")).where(F.col("_p.gross") < F.col("_p.net")).select(*KEY, "_p.product", "_p.gross", "_p.net")


GROSS_BELOW_NET_SQL = " UNION ALL ".join(
    f"SELECT date, country_code, '{p}' AS product, {p}_with_taxes AS gross, {p}_wo_taxes AS net FROM ({COMBINED_MODERN_SQL}) WHERE {p}_with_taxes < {p}_wo_taxes"
    for p in PRODUCTS
)


def euro_adoption_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Current gross rates against each country's single-currency year: rate 1 from that year on."""
    p = Panel(spark, root)
    lookup = bounded_broadcast(p.lookup.where(F.col("euro_year").isNotNull()).select("country_code", "euro_year"))
    rows = p.modern_current("gross").where(F.col("exchange_rate").isNotNull()).join(lookup, "country_code")
    one = F.col("exchange_rate") == 1
    year = F.year("date")
    return (
        rows.groupBy("country_code", year.alias("year"), "euro_year")
        .agg(F.count_if(one).alias("rate_one"), F.count_if(~one).alias("rate_other"))
        .withColumn(
            "consistent",
            ((F.col("year") >= F.col("euro_year")) & (F.col("rate_other") == 0)) | ((F.col("year") < F.col("euro_year")) & (F.col("rate_one") == 0)),
        )
        .select("country_code", "year", "euro_year", "rate_one", "rate_other", "consistent")
    )


EURO_ADOPTION_CONSISTENCY_SQL = (
    "SELECT *, (year >= euro_year AND rate_other = 0) OR (year < euro_year AND rate_one = 0) AS consistent FROM ("
    "SELECT g.country_code, CAST(year(g.date) AS INT) AS year, c.euro_year, count(*) FILTER (WHERE g.exchange_rate = 1) AS rate_one, "
    "count(*) FILTER (WHERE g.exchange_rate <> 1) AS rate_other "
    f"FROM ({staged_modern_sql('(' + current_rows_sql('modern_gross') + ')')}) g JOIN country_codes c ON c.country_code = g.country_code "
    "WHERE c.euro_year IS NOT NULL AND g.exchange_rate IS NOT NULL GROUP BY ALL)"
)


def freshness_by_country(spark: SparkSession, root: str) -> DataFrame:
    """Per lookup country: latest current price week, latest load and weeks behind the newest week."""
    p = Panel(spark, root)
    current = p.modern_current_raw("gross").select(*KEY, "loaded_at").unionByName(p.modern_current_raw("net").select(*KEY, "loaded_at"))
    per_country = current.groupBy("country_code").agg(F.max("date").alias("latest_date"), F.max("loaded_at").alias("latest_load"))
    # One row per country code seen: a global window over this small result finds the newest week.
    newest = F.max("latest_date").over(Window.partitionBy())
    return (
        p.lookup.select("country_code")
        .join(per_country.withColumn("_newest", newest), "country_code", "left")
        .select("country_code", "latest_date", "latest_load", F.floor(F.datediff("_newest", "latest_date") / 7).cast("long").alias("weeks_behind"))
    )


FRESHNESS_BY_COUNTRY_SQL = (
    f"WITH c AS (SELECT date, country_code, loaded_at FROM ({current_rows_sql('modern_gross')}) UNION ALL "
    f"SELECT date, country_code, loaded_at FROM ({current_rows_sql('modern_net')})) "
    "SELECT l.country_code, max(c.date) AS latest_date, max(c.loaded_at) AS latest_load, "
    "CAST(floor(((SELECT max(date) FROM c) - max(c.date)) / 7) AS BIGINT) AS weeks_behind "
    "FROM country_codes l LEFT JOIN c ON c.country_code = l.country_code GROUP BY l.country_code"
)


def sample_for_review(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """A reproducible ~1% sample of current rows of both sides, for manual review.

    Each row is kept when a hash of its content and ``seed`` falls below
    ``fraction`` of the hash range: no shuffle, the same seed gives the same
    rows, and the per-country sample size is binomial.
    """
    p = Panel(spark, root)
    rows = p.side_tagged("modern_current_raw")
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), "side", *MODERN_COLUMNS), F.lit(buckets))
    return rows.where(h < int(fraction * buckets)).select("side", *MODERN_COLUMNS)


# ---------------------------------------------------------------- revisions


def _null_safe_equal(cols: list[str], left: str, right: str) -> Column:
    cond = None
    for c in cols:
        e = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = e if cond is None else cond & e
    return cond


def changes_since(spark: SparkSession, root: str, cutoff: str = "2020-01-01 00:00:00") -> DataFrame:
    """Current rows inserted or updated by editions loaded after ``cutoff``.

    Both current states (over all editions, and over editions loaded by the
    cutoff) use the aggregate-plus-semi-join rule; a current row changed when a
    NULL-safe anti-join on key and content finds no equal row before the cutoff.
    ``cutoff`` is read as UTC.
    """
    p = Panel(spark, root)
    limit = utc_timestamp(cutoff)
    parts = []
    for side in SIDES:
        raw = p.modern_raw(side)
        now = current_rows(raw).where(F.col("loaded_at") > limit).alias("now")
        before = current_rows(raw.where(F.col("loaded_at") <= limit)).select(*KEY, *CONTENT).alias("before")
        known = before.select(*KEY).distinct().withColumn("_known", F.lit(True))
        flagged = (
            now.join(before, _null_safe_equal(KEY + CONTENT, "now", "before"), "left_anti")
            .join(known, KEY, "left")
            .select(F.lit(side).alias("side"), F.when(F.col("_known"), "update").otherwise("insert").alias("change"), *MODERN_COLUMNS)
        )
        parts.append(flagged)
    return stack_by_name(*parts)


def _changes_sql(table: str, side: str) -> str:
    cur = current_rows_sql(table)
    before = current_rows_sql(f"(SELECT * FROM {table} WHERE loaded_at <= TIMESTAMPTZ '2020-01-01 00:00:00+00')")
    same = " AND ".join(f"b.{c} IS NOT DISTINCT FROM n.{c}" for c in KEY + CONTENT)
    return (
        f"SELECT '{side}' AS side, CASE WHEN EXISTS (SELECT 1 FROM ({before}) k WHERE k.date = n.date AND k.country_code = n.country_code) THEN 'update' ELSE 'insert' END AS change, "
        f"{', '.join('n.' + c for c in MODERN_COLUMNS)} FROM ({cur}) n WHERE n.loaded_at > TIMESTAMPTZ '2020-01-01 00:00:00+00' "
        f"AND NOT EXISTS (SELECT 1 FROM ({before}) b WHERE {same})"
    )


CHANGES_SINCE_SQL = _changes_sql("modern_gross", "gross") + " UNION ALL " + _changes_sql("modern_net", "net")


def editions_by_key(p: Panel, side: str) -> DataFrame:
    """Staged rows of one side that have a key, all editions of a key in one partition.

    The landed texts are dealt out before they are parsed, since they are shorter than decimals.
    """
    landed = p.modern_raw(side)
    return panel.stage_modern(dealt_out(keyed_rows(landed), KEY, landed.count(), ROWS_PER_TASK))


def revision_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a published amount between consecutive editions of a week and country.

    Products stay side by side until a change is found. An edition whose rows disagree on a
    product has no value for it, which is not the same as the value NULL.
    """
    p = Panel(spark, root)
    earlier = Window.partitionBy(*KEY).orderBy("loaded_at", "edition_id").rowsBetween(Window.unboundedPreceding, -1)
    agreed = [F.when(F.min(c).eqNullSafe(F.max(c)) & F.count(c).isin(F.lit(0), F.count("*")), F.struct(F.max(c).alias("value"))).alias(c) for c in PRODUCTS]
    out = []
    for side in SIDES:
        per_edition = editions_by_key(p, side).groupBy(*KEY, "edition_id", "loaded_at").agg(*agreed)
        before = per_edition.withColumns({f"old_{c}": F.last(c, ignorenulls=True).over(earlier) for c in PRODUCTS})
        changes = [
            F.when(
                F.col(c).isNotNull() & F.col(f"old_{c}").isNotNull() & ~F.col(f"old_{c}.value").eqNullSafe(F.col(f"{c}.value")),
                F.struct(F.lit(c).alias("product"), F.col(f"old_{c}.value").alias("old_value"), F.col(f"{c}.value").alias("new_value")),
            )
            for c in PRODUCTS
        ]
        changed = before.select(*KEY, "edition_id", "loaded_at", F.explode(F.array_compact(F.array(*changes))).alias("_c"))
        out.append(changed.select(F.lit(side).alias("side"), *KEY, "_c.product", "edition_id", "loaded_at", "_c.old_value", "_c.new_value"))
    return stack_by_name(*out)


def _revision_sql(table: str, side: str) -> str:
    melted = " UNION ALL ".join(
        f"SELECT date, country_code, '{p}' AS product, edition_id, loaded_at, {p} AS value FROM ({staged_modern_sql(table)}) WHERE date IS NOT NULL AND country_code IS NOT NULL"
        for p in PRODUCTS
    )
    return (
        f"SELECT '{side}' AS side, date, country_code, product, edition_id, loaded_at, old_value, value AS new_value FROM ("
        "SELECT *, lag(value) OVER w AS old_value, row_number() OVER w AS rn FROM ("
        "SELECT date, country_code, product, edition_id, loaded_at, max(value) AS value FROM (" + melted + ") "
        "GROUP BY ALL HAVING count(DISTINCT value) + max(CASE WHEN value IS NULL THEN 1 ELSE 0 END) = 1) "
        "WINDOW w AS (PARTITION BY date, country_code, product ORDER BY loaded_at, edition_id)) "
        "WHERE rn > 1 AND old_value IS DISTINCT FROM value"
    )


REVISION_HISTORY_SQL = _revision_sql("modern_gross", "gross") + " UNION ALL " + _revision_sql("modern_net", "net")


def revision_stats_by_edition(spark: SparkSession, root: str, late_days: int = 364) -> DataFrame:
    """Per edition and side: rows, keys, first-seen keys, revised keys and late rows.

    One scan per side: rows are first reduced to one row per (key, edition)
    holding its row count, late-row count and the set of its amount tuples
    (as JSON, so NULL equals NULL). A lag over the key's editions, ordered by
    load, gives the previous edition's set; the key is revised when one of its
    tuples is missing from that set. An edition whose rows carry more than one
    load time is reported once, at its earliest.
    """
    p = Panel(spark, root)
    out = []
    for side in SIDES:
        rows = editions_by_key(p, side)
        late = F.datediff(utc_date("loaded_at"), F.col("date")) > late_days
        per_key = rows.groupBy(*KEY, "edition_id", "loaded_at").agg(
            F.count("*").alias("_rows"),
            F.count_if(late).alias("_late"),
            F.collect_set(F.to_json(F.struct(*PRODUCTS))).alias("_tuples"),
        )
        w = Window.partitionBy(*KEY).orderBy("loaded_at", "edition_id")
        prev = F.lag("_tuples").over(w)
        flagged = per_key.withColumn("_prev", prev).withColumn(
            "_revised",
            F.col("_prev").isNotNull() & F.exists("_tuples", lambda t: ~F.array_contains(F.col("_prev"), t)),
        )
        # A key is counted once for an edition, whatever its load times.
        once = flagged.groupBy(*KEY, "edition_id").agg(
            F.min("loaded_at").alias("loaded_at"),
            F.sum("_rows").alias("_rows"),
            F.max(F.col("_prev").isNull()).alias("_new"),
            F.max("_revised").alias("_revised"),
            F.sum("_late").alias("_late"),
        )
        out.append(
            once.groupBy("edition_id").agg(
                F.min("loaded_at").alias("loaded_at"),
                F.sum("_rows").alias("rows"),
                F.count("*").alias("keys"),
                F.count_if("_new").alias("new_keys"),
                F.count_if("_revised").alias("revised_keys"),
                F.sum("_late").alias("late_rows"),
            ).select("edition_id", F.lit(side).alias("side"), "loaded_at", "rows", "keys", "new_keys", "revised_keys", "late_rows")
        )
    return stack_by_name(*out)


def _revision_stats_sql(table: str, side: str) -> str:
    rows = f"(SELECT * FROM ({staged_modern_sql(table)}) WHERE date IS NOT NULL AND country_code IS NOT NULL)"
    same = " AND ".join(f"e.{p} IS NOT DISTINCT FROM a.{p}" for p in PRODUCTS)
    return (
        f"(WITH r AS {rows}, "
        "ek AS (SELECT date, country_code, edition_id, loaded_at, lag(edition_id) OVER (PARTITION BY date, country_code ORDER BY loaded_at, edition_id) AS prev "
        "FROM (SELECT DISTINCT date, country_code, edition_id, loaded_at FROM r)), "
        f"a AS (SELECT DISTINCT date, country_code, edition_id, {', '.join(PRODUCTS)} FROM r), "
        "rv AS (SELECT a.edition_id, count(DISTINCT (a.date, a.country_code)) AS revised_keys FROM a JOIN ek USING (date, country_code, edition_id) "
        f"WHERE ek.prev IS NOT NULL AND NOT EXISTS (SELECT 1 FROM a e WHERE e.date = a.date AND e.country_code = a.country_code AND e.edition_id = ek.prev AND {same}) GROUP BY 1), "
        "k AS (SELECT edition_id, count(DISTINCT (date, country_code)) AS keys, count(DISTINCT (date, country_code)) FILTER (WHERE prev IS NULL) AS new_keys FROM ek GROUP BY 1), "
        "c AS (SELECT edition_id, min(loaded_at) AS loaded_at, count(*) AS rows, count(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 364) AS late_rows FROM r GROUP BY ALL) "
        f"SELECT c.edition_id, '{side}' AS side, c.loaded_at, c.rows, k.keys, k.new_keys, coalesce(rv.revised_keys, 0) AS revised_keys, c.late_rows "
        "FROM c LEFT JOIN k USING (edition_id) LEFT JOIN rv USING (edition_id))"
    )


REVISION_STATS_BY_EDITION_SQL = _revision_stats_sql("modern_gross", "gross") + " UNION ALL " + _revision_stats_sql("modern_net", "net")


def price_validity_intervals(spark: SparkSession, root: str) -> DataFrame:
    """Versioned history of each week's published row: valid from its load until replaced.

    An edition's content is the set of distinct parsed tuples of its rows for
    the key; a new version starts whenever the content changes.
    """
    p = Panel(spark, root)
    out = []
    for side in SIDES:
        tuples = F.array_sort(F.collect_set(F.struct(*CONTENT)))
        ed = editions_by_key(p, side).groupBy(*KEY, "edition_id", "loaded_at").agg(tuples.alias("_content"))
        w = Window.partitionBy(*KEY).orderBy("loaded_at", "edition_id")
        starts = ed.withColumn("_prev", F.lag("_content").over(w)).where(~F.col("_prev").eqNullSafe(F.col("_content"))).drop("_prev")
        versions = starts.withColumn("valid_to", F.lead("loaded_at").over(w))
        out.append(
            versions.select(
                F.lit(side).alias("side"), *KEY, "edition_id", F.col("loaded_at").alias("valid_from"), "valid_to",
                F.col("valid_to").isNull().alias("is_current"), F.explode("_content").alias("_t"),
            ).select("side", *KEY, "edition_id", "valid_from", "valid_to", "is_current", *[F.col(f"_t.{c}").alias(c) for c in CONTENT])
        )
    return stack_by_name(*out)


def _validity_sql(table: str, side: str) -> str:
    tup = ", ".join(CONTENT)
    return (
        f"(WITH r AS (SELECT DISTINCT date, country_code, edition_id, loaded_at, {tup} FROM ({staged_modern_sql(table)}) WHERE date IS NOT NULL AND country_code IS NOT NULL), "
        f"e AS (SELECT date, country_code, edition_id, loaded_at, list_sort(list(CAST(({tup}) AS VARCHAR))) AS sig FROM r GROUP BY ALL), "
        "s AS (SELECT *, lag(sig) OVER (PARTITION BY date, country_code ORDER BY loaded_at, edition_id) AS ps FROM e), "
        "v AS (SELECT *, lead(loaded_at) OVER (PARTITION BY date, country_code ORDER BY loaded_at, edition_id) AS valid_to FROM s WHERE ps IS DISTINCT FROM sig) "
        f"SELECT '{side}' AS side, v.date, v.country_code, v.edition_id, v.loaded_at AS valid_from, v.valid_to, v.valid_to IS NULL AS is_current, {', '.join('r.' + c for c in CONTENT)} "
        "FROM v JOIN r USING (date, country_code, edition_id))"
    )


PRICE_VALIDITY_INTERVALS_SQL = _validity_sql("modern_gross", "gross") + " UNION ALL " + _validity_sql("modern_net", "net")


def late_rows_by_edition(spark: SparkSession, root: str, late_days: int = 364) -> DataFrame:
    """Per edition over both sides: rows, rows landing more than a year after their week, lateness range."""
    p = Panel(spark, root)
    rows = stack_by_name(*[p.modern_raw(s).where(F.col("date").isNotNull()).select("edition_id", "loaded_at", "date") for s in SIDES])
    lateness = F.datediff(utc_date("loaded_at"), F.col("date"))
    return (
        rows.withColumn("_late", lateness)
        .groupBy("edition_id")
        .agg(
            F.count("*").alias("rows"),
            F.count_if(F.col("_late") > late_days).alias("late_rows"),
            F.max("_late").alias("max_lateness_days"),
            F.min("_late").alias("min_lateness_days"),
        )
    )


LATE_ROWS_BY_EDITION_SQL = (
    "SELECT edition_id, count(*) AS rows, count(*) FILTER (WHERE l > 364) AS late_rows, CAST(max(l) AS INT) AS max_lateness_days, CAST(min(l) AS INT) AS min_lateness_days FROM ("
    "SELECT edition_id, CAST(loaded_at AS DATE) - date AS l FROM modern_gross WHERE date IS NOT NULL UNION ALL "
    "SELECT edition_id, CAST(loaded_at AS DATE) - date FROM modern_net WHERE date IS NOT NULL) GROUP BY edition_id"
)


def approx_distinct_series(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """Approximate distinct (date, country) keys per side and year, with exact row counts.

    HyperLogLog++ sketches merge map-side, so the aggregate never gathers a
    year's keys in one task.
    """
    p = Panel(spark, root)
    rows = stack_by_name(*[keyed_rows(p.modern_raw(s)).select(F.lit(s).alias("side"), *KEY) for s in SIDES])
    return rows.groupBy("side", F.year("date").alias("year")).agg(
        F.approx_count_distinct(F.struct(*KEY), rsd).alias("keys"), F.count("*").alias("rows")
    )
