"""Exact deduplication by a tree of merges over sorted runs of text digests.

Rows are dealt into runs by a hash of their id. Within a run, equal digests
become one entry with the id to keep and the number of copies. Then groups of
``fan_in`` runs merge, round by round, until one run is left. An entry's state
is a struct, for which Spark sorts each run by digest and merges the sorted
streams. Every level reduces copies before the next exchange, so a text that a
third of all rows repeat reaches the last round as at most ``fan_in`` entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import slice_count, spread_join, stored

#: What tells texts apart: SHA-256, checked at every merge by an independent hash and the length.
_IDENTITY = ["digest", "check", "n_bytes"]


def text_digests(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id and the digest, check hash and length of its whole text; NULL counts as empty."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(
        F.col(id_col).alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.xxhash64(text).alias("check"),
        F.octet_length(text).alias("n_bytes"),
    )


def merge_runs(digests: DataFrame, fan_in: int = 16, keep: str = "largest") -> DataFrame:
    """One row a text: ``keep_id``, its largest (or smallest) id, and ``group_size``."""
    best = (lambda c: F.max(c)) if keep == "largest" else (lambda c: F.min(c))
    known = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    runs = slice_count(digests.sparkSession)
    level = digests.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(runs)).alias("run"), *_IDENTITY, F.struct(known.alias("known"), "doc_id").alias("best"), F.lit(1).cast("long").alias("n")
    )
    while True:
        level = level.groupBy("run", *_IDENTITY).agg(best("best").alias("best"), F.sum("n").alias("n"))
        if runs == 1:
            return level.select(*_IDENTITY, F.col("best.doc_id").alias("keep_id"), F.col("n").alias("group_size"))
        runs = -(-runs // fan_in)
        level = level.withColumn("run", F.floor(F.col("run") / fan_in))


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "largest") -> DataFrame:
    """One row per input row: which row of its group of equal texts stays.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    NULL texts count as empty and are equal to each other. A row without an id
    stays only if no row of its group has one. Rows that repeat both id and text
    get the same verdict. Other columns are ignored; an empty table gives none.
    """
    digests = stored(text_digests(docs, id_col, text_col))
    joined = spread_join(digests, merge_runs(digests, keep=keep), _IDENTITY, "doc_id")
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def exact_text_groups(spark: SparkSession, root: str) -> DataFrame:
    """Which document of each group of equal texts stays, for all documents."""
    return exact_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
