"""Jobs that rebuild the published fact table, and the history of its rebuilds.

Each job replaces what it publishes at once: readers see the old tables until the new
ones are whole, and a job that stopped midway can simply run again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.config import PRODUCTS
from pricepanel.functions import parse_amount
from pricepanel.operators import panel
from pricepanel.operators.editions import KEY, current_rows, keyed_rows, latest_edition_per_key
from pricepanel.operators.quality import Check, failing_rows
from pricepanel.operators.reshape import stack_by_name
from pricepanel.plans.editions import PARTITION, SIDES, merge_latest_editions, partition_value
from pricepanel.plans.panel import Panel
from pricepanel.plans.quality import fact_checks
from pricepanel.plans.reference_sql import FACT_ROWS_SQL, current_rows_sql
from pricepanel.plans.workbooks import as_editions, extracted_modern, ingest_modern_gross_sheets, ingest_modern_net_sheets, load_legacy_extractions
from pricepanel.sources import sinks
from pricepanel.sources.tables import load_lookup, small_splits
from pricepanel.streaming.jobs import FACT_TABLE_SCHEMA

# ------------------------------------------------------------ from workbooks


def rebuild_from_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Load all extraction sheets and history workbooks and build the fact table from nothing else.

    The raw tables, the lists of quarantined sheets and the fact table are one release:
    they become current together.
    """
    p = Panel(spark, root)
    release = sinks.Release(spark, sinks.workspace(spark, root, "from_workbooks"))
    with small_splits(spark):
        loaded = {"legacy_prices": release.write("legacy_prices", load_legacy_extractions(p.cells))}
    for side in SIDES:
        with extracted_modern(p.cells, side, release.target) as (rows, audit):
            release.write(f"quarantined_sheets_{side}", audit.where(~F.col("consistent")))
            loaded[f"modern_{side}"] = release.write(f"modern_{side}", as_editions(rows))
    fact = release.write("prices_long", Panel(spark, root, loaded).fact)
    release.commit()
    return panel.order_latest_first(fact)


# ------------------------------------------------------------ checked publish


def publish_checked(df: DataFrame, target: str, checks: Sequence[Check]) -> DataFrame:
    """Publish ``df`` if none of its rows fails a check; returns the failing rows, once for each check.

    The rows are written first and checked as written, so what is checked is what readers would get.
    """
    spark = df.sparkSession
    path = sinks.write_version(df, target)
    failed = failing_rows(spark.read.schema(df.schema).parquet(path), checks)
    if failed.isEmpty():
        sinks.commit_version(spark, path)
    return failed


def publish_checked_fact(spark: SparkSession, root: str) -> DataFrame:
    """Build the fact table and publish it only if it passes its declared checks; returns the rows in the way."""
    return publish_checked(Panel(spark, root).fact, sinks.workspace(spark, root, "checked_prices_long"), fact_checks())


PUBLISH_CHECKED_FACT_SQL = f"WITH f AS ({FACT_ROWS_SQL}) " + " UNION ALL ".join(
    [f"SELECT *, '{c}' AS column_name, 'not_null' AS check_name FROM f WHERE {c} IS NULL" for c in panel.FACT_COLUMNS]
    + [f"SELECT *, '{c}' AS column_name, 'nonnegative' AS check_name FROM f WHERE {c} < 0" for c in ("euro_exch_rate", "price")]
)


# ------------------------------------------------------------ withdrawn editions


class ServedFact:
    """The fact table without the editions that were withdrawn.

    One manifest names the table's folders and the withdrawn editions, so both change at
    once, and every later rebuild leaves those editions out. Landed tables stay as they are.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.table = sinks.MergedTable(spark, sinks.workspace(spark, root, "served_prices_long"), FACT_TABLE_SCHEMA, PARTITION)

    def withdrawn(self) -> list[int]:
        return [int(name) for name in (self.table.manifest() or ({}, []))[1]]

    def rebuild(self, withdraw: Sequence[int] = ()) -> DataFrame:
        """Rebuild the table, from now on without the editions ``withdraw``: their keys fall back to the edition before."""
        gone = sorted({*self.withdrawn(), *withdraw})
        landed, kept = Panel(self.spark, self.root), F.coalesce(~F.col("edition_id").isin(gone), F.lit(True))
        rest = Panel(self.spark, self.root, {f"modern_{side}": landed.modern_raw(side).where(kept) for side in SIDES})
        years = list((self.table.manifest() or ({}, []))[0])
        self.table.commit(rest.fact.withColumn(PARTITION, partition_value()), years, [str(e) for e in gone])
        return self.table.read().select(*panel.FACT_COLUMNS)


def withdraw_edition(spark: SparkSession, root: str, edition_id: int | None = None) -> DataFrame:
    """Take a landed edition, by default the newest, out of the served fact table for good."""
    if edition_id is None:
        p = Panel(spark, root)
        landed = p.modern_raw("gross").select("loaded_at", "edition_id").union(p.modern_raw("net").select("loaded_at", "edition_id"))
        newest = landed.agg(F.max(F.struct("loaded_at", "edition_id")).alias("e")).first().e
        edition_id = newest and newest.edition_id
    return panel.order_latest_first(ServedFact(spark, root).rebuild([] if edition_id is None else [edition_id]))


_NEWEST = "(SELECT edition_id FROM (SELECT loaded_at, edition_id FROM modern_gross UNION ALL SELECT loaded_at, edition_id FROM modern_net) ORDER BY loaded_at DESC, edition_id DESC LIMIT 1)"
WITHDRAW_EDITION_SQL = FACT_ROWS_SQL
for _side in SIDES:
    WITHDRAW_EDITION_SQL = WITHDRAW_EDITION_SQL.replace(
        current_rows_sql(f"modern_{_side}"), current_rows_sql(f"(SELECT * FROM modern_{_side} WHERE edition_id <> {_NEWEST})")
    )


# ------------------------------------------------------------ history of rebuilds

# Rebuilds run on Tuesdays at 00:00 UTC; the first Tuesday of the epoch is its sixth day.
_DAY = 86_400
_FIRST_TUESDAY = 5 * _DAY
_OPEN = 2**31 - 1


def _rebuild_after(loaded_at: str | Column = "loaded_at") -> Column:
    """Number of the first weekly rebuild after a load; a load at the very moment is for the next one."""
    seconds = F.floor(F.unix_micros(loaded_at) / 1_000_000).cast("long") - _FIRST_TUESDAY
    return (F.floor(seconds / (7 * _DAY)) + 1).cast("int")


def joined_spans(df: DataFrame) -> DataFrame:
    """Equal rows with their spans ``since`` to ``until`` (not included), spans that touch or overlap made one."""
    columns = [c for c in df.columns if c not in ("since", "until")]
    earlier = Window.partitionBy(*columns).orderBy("since", "until")
    reach = F.max("until").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    parted = df.withColumn("_new", F.when(reach >= F.col("since"), 0).otherwise(1))
    numbered = parted.withColumn("_n", F.sum("_new").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*columns, "_n").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("_n")


def current_spans(landed: DataFrame) -> DataFrame:
    """Staged contents of one side with the rebuilds, ``since`` to ``until``, in which they are the current ones of their key."""
    rows = keyed_rows(landed).withColumn("since", _rebuild_after())
    newest = latest_edition_per_key(rows, [*KEY, "since"])
    until = F.coalesce(F.lead("since").over(Window.partitionBy(*KEY).orderBy("since")), F.lit(_OPEN))
    spans = rows.join(newest.withColumn("until", until), [*KEY, "since", "loaded_at", "edition_id"])
    amounts = [parse_amount(c).alias(c) for c in ("exchange_rate", *PRODUCTS)]
    return joined_spans(spans.select(*KEY, *amounts, "since", "until").distinct())


def fact_table_history(spark: SparkSession, root: str) -> DataFrame:
    """Every weekly rebuild of the fact table with its row count and the rows it added and removed.

    No rebuild is repeated. Each current row of either side has a span of rebuilds; a pair of
    both sides exists while both spans last, and so do its fact rows. The counts then follow
    from where the spans of equal fact rows begin and end.
    """
    p = Panel(spark, root)
    loads = p.modern_raw("gross").select(_rebuild_after().alias("rebuild")).union(p.modern_raw("net").select(_rebuild_after().alias("rebuild"))).distinct()
    gross = current_spans(p.modern_raw("gross")).withColumnsRenamed({"since": "_since", "until": "_until"})
    net = current_spans(p.modern_raw("net")).drop("exchange_rate")
    pairs = gross.withColumnsRenamed({c: f"{c}_with_taxes" for c in PRODUCTS}).join(net.withColumnsRenamed({c: f"{c}_wo_taxes" for c in PRODUCTS}), KEY)
    both = pairs.withColumns({"since": F.greatest("since", "_since"), "until": F.least("until", "_until")}).where("since < until")
    always = p.legacy_harmonized.withColumns({"since": F.lit(-_OPEN), "until": F.lit(_OPEN)})
    long = panel.long_prices(both, "since", "until").unionByName(panel.long_prices(always, "since", "until"))
    spans = joined_spans(panel.labelled_prices(long, p.lookup, "since", "until"))
    edges = spans.select(F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("n")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("n")))).alias("e"))
    steps = edges.groupBy("e.at").agg(F.count_if(F.col("e.n") > 0).alias("added"), F.count_if(F.col("e.n") < 0).alias("removed"))
    # One row a week from here on. What exists from the start counts for the first rebuild.
    weeks = loads.select(F.col("rebuild").alias("at"), F.lit(True).alias("is_rebuild")).join(steps, "at", "full").where(F.col("at") < _OPEN)
    order = Window.orderBy("at")
    total = F.sum(F.coalesce("added", F.lit(0)) - F.coalesce("removed", F.lit(0))).over(order.rowsBetween(Window.unboundedPreceding, 0))
    counted = weeks.withColumn("rows", total).where("is_rebuild").withColumn("version", F.row_number().over(order).cast("long"))
    first = F.col("version") == 1
    return counted.select(
        "version",
        F.timestamp_seconds(F.col("at").cast("long") * (7 * _DAY) + _FIRST_TUESDAY).alias("committed_at"),
        "rows",
        F.when(first, F.col("rows")).otherwise(F.coalesce("added", F.lit(0))).alias("added_rows"),
        F.when(first, F.lit(0)).otherwise(F.coalesce("removed", F.lit(0))).cast("long").alias("removed_rows"),
    )


# ------------------------------------------------------------ reconciliation


def differing_amounts(landed: DataFrame, workbooks: DataFrame) -> DataFrame:
    """Amounts that only one of two sets of raw rows has for a key, from one aggregate over both.

    Both have ``taxes``, ``date``, ``country_code`` and the products' amount texts.
    """
    key = ["taxes", *KEY]
    cells = F.array(*[F.when(parse_amount(p).isNotNull(), F.struct(F.lit(p).alias("product"), parse_amount(p).alias("amount"))) for p in PRODUCTS])
    tagged = [df.select(*key, F.lit(name).alias("found_in"), F.array_compact(cells).alias("cells")) for name, df in (("landed", landed), ("workbooks", workbooks))]
    has = {name: F.col("found_in") == name for name in ("landed", "workbooks")}
    each = tagged[0].unionByName(tagged[1]).select(*key, "found_in", F.explode_outer("cells").alias("cell"))
    sets = each.groupBy(*key).agg(*[F.collect_set(F.when(own, F.col("cell"))).alias(name) for name, own in has.items()], *[F.max(own).alias(f"has_{name}") for name, own in has.items()])

    def only(here: str, there: str) -> Column:
        return F.transform(F.array_except(here, there), lambda x: F.struct(x["product"].alias("product"), x["amount"].alias("amount"), F.lit(here).alias("found_in")))

    differing = F.concat(only("landed", "workbooks"), only("workbooks", "landed"))
    found = sets.select(*key, (F.col("has_landed") & F.col("has_workbooks")).alias("key_in_both"), F.explode(differing).alias("d"))
    return found.select(*key, "d.product", "d.amount", "d.found_in", "key_in_both")


def reconcile_landed_with_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Current amounts that only the landed tables or only the workbooks have."""
    extracted = {True: ingest_modern_gross_sheets(spark, root), False: ingest_modern_net_sheets(spark, root)}
    newest = [current_rows(as_editions(rows)).withColumn("taxes", F.lit(taxes)) for taxes, rows in extracted.items()]
    return differing_amounts(merge_latest_editions(spark, root), stack_by_name(*newest))


# ------------------------------------------------------------ lookup


def load_country_lookup(spark: SparkSession, path: str, target: str) -> DataFrame:
    """Load the country lookup from a CSV file and replace the published one at ``target`` with it."""
    sinks.publish_table(load_lookup(spark, path), target)
    return sinks.read_published(spark, target)
