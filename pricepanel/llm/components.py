"""Connected components of links between rows, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.tables import spread_join, stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """The smallest id, ``component``, that each ``id`` of ``links`` (``a``, ``b``) is connected with. That id itself has no row.

    Every step hangs the neighbours of a node on the smallest of them, first the
    larger and then the smaller ones, until nothing changes. That takes about as many
    steps as the logarithm of the longest chain. A node with very many links is
    spread over tasks.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    state = _state(edges)
    while True:
        ways = edges.union(edges.select("v", "u").toDF("u", "v"))
        smallest = ways.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = stored(spread_join(ways.where("v > u"), smallest, ["u"], "v").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = spread_join(larger, smallest, ["u"], "v").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        edges, before = stored(smaller), state
        state = _state(edges)
        if state == before:
            return edges.groupBy("u").agg(F.min("v").alias("v")).select(F.col("u").alias("id"), F.col("v").alias("component"))
