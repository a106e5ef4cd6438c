"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before kept. The first four return documents with
all their columns; the last returns the pieces of documents in sequences. Rows
without an id can't be named by a stage that compares documents, so such stages
keep them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.decontamination import contamination
from pricepanel.llm.exact_dedup import exact_duplicates
from pricepanel.llm.near_dedup import near_duplicates
from pricepanel.llm.packing import packed_sequences
from pricepanel.llm.tables import stored
from pricepanel.llm.toxicity import trained_on_labels, without_toxic
from pricepanel.operators.reshape import bounded_broadcast


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose id ``dropped`` has. A short list goes to all tasks, so the texts stay where they are."""
    ids = bounded_broadcast(stored(dropped.select("doc_id").where("doc_id is not null").distinct()))
    return docs.join(ids, "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model trained on the labels doesn't take as toxic."""
    return without_toxic(docs, trained_on_labels(spark, docs, root))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts.

    Rows are told apart by id and text: an id with two texts loses neither unless another
    row has it, and of rows that repeat both, one stays.
    """
    row = lambda digest: F.concat_ws(":", digest, F.col("doc_id").cast("string")).alias("_row")
    groups = exact_duplicates(docs).select(row(F.col("text_sha256")), "kept").groupBy("_row").agg(F.first("kept").alias("kept"), F.count("*").alias("n"))
    listed = stored(groups.where("not kept or n > 1"))
    keyed = docs.select("*", row(F.sha2(F.coalesce("text", F.lit("")), 256)))
    single = keyed.join(bounded_broadcast(listed.select("_row")), "_row", "left_anti")
    repeated = keyed.join(bounded_broadcast(listed.where("kept").select("_row")), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return _without(docs, near_duplicates(docs).where(~F.col("kept")))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    return _without(docs, contamination(docs, spark.read.parquet(f"{root}/benchmark.parquet")).where("n_hit > 0"))


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Sequences of 2048 tokens, similar documents next to each other."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return packed_sequences(docs, file.read())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents under ``root``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
