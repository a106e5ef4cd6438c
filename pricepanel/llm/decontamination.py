"""Benchmark decontamination by winnowing.

Of every ``WINNOW`` consecutive runs of ``GRAM`` words, the one with the smallest
hash is a fingerprint. Two texts that share ``GRAM + WINNOW - 1`` words in a row
therefore share a fingerprint, and that is the length of a benchmark window. Only
documents that share a fingerprint with the benchmark are looked at again: each
hit extends to the windows around it, whose words are compared as text.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import stored
from pricepanel.operators.reshape import bounded_broadcast

GRAM, WINNOW = 5, 6
WINDOW = GRAM + WINNOW - 1

#: Everything in ASCII but digits and letters.
_BETWEEN = r"[\x00-/:-@\[-`{-\x7F]+"


def _let(value: Column, then) -> Column:
    """``then(value)`` with the value computed once a row, however often it is used."""
    return F.element_at(F.transform(F.array(value), then), 1)


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BETWEEN), "")


def _each(last: Column, then) -> Column:
    """``then(i)`` for i from 0 to ``last``; empty if that is below 0."""
    return F.transform(F.when(last >= 0, F.sequence(F.lit(0), last)).otherwise(F.array().cast("array<int>")), then)


def _grams(words: Column) -> Column:
    return _each(F.size(words) - GRAM, lambda i: F.xxhash64(F.slice(words, i + 1, GRAM)))


def _fingerprints(text: Column, short: bool) -> Column:
    """Distinct winnowed hashes of a text; with ``short``, also those of its words, by which short items are found.

    Upper case maps each character alone, so texts that are equal but for A-Z stay equal.
    """

    def chosen(words: Column) -> Column:
        smallest = _let(_grams(words), lambda g: _each(F.size(g) - WINNOW, lambda i: F.array_min(F.slice(g, i + 1, WINNOW))))
        return F.array_distinct(F.concat(smallest, F.transform(words, lambda w: F.xxhash64(F.array(w)))) if short else smallest)

    return _let(_words(F.upper(text)), chosen)


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _window(words: Column, start: Column, length) -> Column:
    return F.array_join(F.slice(words, start + 1, length), " ")


def _windows_from(words: Column, starts: Column, length: int) -> Column:
    return F.transform(starts, lambda s: F.struct(s.alias("start"), F.lit(length).alias("length"), _window(words, s, length).alias("window")))


def _windows_at_hits(text: Column, hits: Column, lengths: list[int]) -> Column:
    """(start, length, words) of the windows around the places of a document's shared fingerprints."""

    def found(words: Column, upper: Column) -> Column:
        last = F.size(words) - WINDOW
        near = _let(_grams(upper), lambda g: F.filter(_each(F.size(g) - 1, lambda i: F.when(F.array_contains(hits, F.get(g, i)), i)), lambda i: i.isNotNull()))
        starts = F.array_distinct(F.flatten(F.transform(near, lambda i: F.when(last >= 0, F.filter(F.sequence(i - (WINNOW - 1), i), lambda s: (s >= 0) & (s <= last))).otherwise(F.array().cast("array<int>")))))
        parts = [_windows_from(words, starts, WINDOW)]
        for n in (n for n in lengths if n < WINDOW):
            at = _each(F.size(words) - n, lambda i: F.when(F.array_contains(hits, F.xxhash64(F.array(F.get(upper, i)))), i))
            parts.append(_windows_from(words, F.filter(at, lambda i: i.isNotNull()), n))
        return F.concat(*parts)

    return _let(_words(_ascii_lower(text)), lambda words: _let(_words(F.upper(text)), lambda upper: found(words, upper)))


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Each distinct ``window`` of the items, its ``length``, and the ``items`` that have it. An item shorter than a window is one window; one without words has none."""
    words = benchmark.select(F.col(id_col).alias("item_id"), _words(_ascii_lower(F.coalesce(F.col(text_col), F.lit("")))).alias("words")).where(F.size("words") > 0)
    length = F.least(F.lit(WINDOW), F.size("words"))
    windows = words.select("item_id", length.alias("length"), F.explode(_each(F.size("words") - length, lambda i: _window(F.col("words"), i, length))).alias("window"))
    return windows.groupBy("window", "length").agg(F.collect_set(F.col("item_id").cast("string")).alias("items"))


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``n_words``, ``n_hit`` (words inside benchmark windows) and ``items``, the ids found, sorted as text.

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    NULL and empty texts have no words. Rows with the same id are taken as one
    document when hits are counted; rows without an id are never hit. Benchmark
    rows without an id are left out of ``items``. Other columns are ignored.
    """
    items = stored(benchmark_windows(benchmark))
    lengths = [r[0] for r in items.select("length").distinct().collect()]
    short = any(n < WINDOW for n in lengths)
    first_word = F.xxhash64(F.slice(_words(F.upper("window")), 1, 1))
    marks = items.select(F.explode(F.when(F.col("length") < WINDOW, F.array(first_word)).otherwise(_fingerprints(F.col("window"), False))).alias("mark")).distinct()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    hits = (
        texts.select("doc_id", F.explode(_fingerprints(F.col("text"), short)).alias("mark"))
        .join(bounded_broadcast(marks), "mark")
        .groupBy("doc_id")
        .agg(F.collect_set("mark").alias("hits"))
    )
    none = F.array().cast("array<struct<start:int,length:int,window:string>>")
    seen = stored(
        texts.join(hits, "doc_id", "left").select(
            "doc_id",
            F.size(_words(F.col("text"))).cast("long").alias("n_words"),
            F.when(F.col("hits").isNull(), none).otherwise(_windows_at_hits(F.col("text"), F.col("hits"), lengths)).alias("windows"),
        )
    )
    covered = F.flatten(F.transform("starts", lambda s: F.sequence(s["start"], s["start"] + s["length"] - 1)))
    found = (
        seen.select("doc_id", F.explode("windows").alias("w"))
        .select("doc_id", "w.*")
        .join(bounded_broadcast(items), ["window", "length"])
        .groupBy("doc_id")
        .agg(F.collect_set(F.struct("start", "length")).alias("starts"), F.collect_set("items").alias("items"))
        .select("doc_id", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    )
    return seen.select("doc_id", "n_words").join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    found = contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
