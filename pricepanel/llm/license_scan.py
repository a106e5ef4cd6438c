"""License notices found by diagonal voting over word k-grams.

The hash of every run of ``K`` words of a text is joined to the places of the
same run in license templates. A match votes for a diagonal: the text's position
less the template's. Votes on one diagonal mean that the template stands there
word for word. Edits shift the rest of a notice by a few words, so neighbouring
diagonals merge to one span, which counts if enough of the template matched
within about the template's length.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricepanel.llm.words import Words, portions
from pricepanel.operators.reshape import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in a hashed run; no phrase or template may have fewer.
K = 3

#: Short phrases that name a license; each place of one counts.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: The opening of notices as their authors publish them; found also with small edits.
NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "apache-2": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License",
}


def _template_rows(phrases: dict[str, str], notices: dict[str, str]) -> list[tuple]:
    """(gram, template number, label, whether a phrase, grams of the template, position) for each run of the templates."""
    templates = [(text, label, True) for text, label in phrases.items()] + [(text, label, False) for label, text in notices.items()]
    words = Words(pa.array([t[0] for t in templates], pa.large_string()))
    at, grams = words.phrases(K)
    text = words.texts[at]
    rows = zip(grams.view(np.int64).tolist(), text.tolist(), (at - words.first[text]).tolist(), np.bincount(text)[text].tolist())
    return [(gram, t, templates[t][1], templates[t][2], n, place) for gram, t, place, n in rows]


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of K words, and one more for each text, at -1, with its number of words."""
    for batch in batches:
        for part in portions(batch):
            words, ids = Words(part.column("text")), part.column("doc_id")
            at, grams = words.phrases(K)
            text = words.texts[at]
            n = pa.array(np.diff(words.first), pa.int64())
            none = pa.nulls(len(ids), pa.int64())
            yield pa.record_batch([ids, pa.array(np.full(len(ids), -1)), none, n], names=["doc_id", "place", "gram", "n_words"])
            yield pa.record_batch([ids.take(pa.array(text)), pa.array(at - words.first[text]), pa.array(grams.view(np.int64)), pa.nulls(len(at), pa.int64())], names=["doc_id", "place", "gram", "n_words"])


def license_spans(
    docs: DataFrame,
    phrases: dict[str, str] = PHRASES,
    notices: dict[str, str] = NOTICES,
    least: float = 0.6,
    slack: int = 6,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """One row per document with ``n_words`` and ``spans``, an array of (label, phrase, first, last, score).

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased.
    A phrase counts only word for word (score 1); a notice if at least the share
    ``least`` of its runs matches on diagonals at most ``slack`` apart. NULL and
    empty texts have no words and no spans. Rows with the same id are taken as one
    document, and their words add up. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    grams = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_grams, f"doc_id {id_type}, place long, gram long, n_words long")
    templates = docs.sparkSession.createDataFrame(_template_rows(phrases, notices), "gram long, template int, label string, phrase boolean, n_grams long, at long")
    votes = (
        grams.join(bounded_broadcast(templates), "gram", "left")
        .where("place = -1 or template is not null")
        .groupBy("doc_id", "template", "label", "phrase", "n_grams", (F.col("place") - F.col("at")).alias("diagonal"))
        .agg(F.size(F.collect_set("at")).alias("votes"), F.min("place").alias("first"), F.max("place").alias("last"), F.sum("n_words").alias("n_words"))
    )
    along = Window.partitionBy("doc_id", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("phrase") | (F.col("diagonal") - F.lag("diagonal").over(along) > slack), F.lit(True))
    spans = (
        votes.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(along))
        .groupBy("doc_id", "template", "label", "phrase", "n_grams", "span")
        .agg(F.sum("votes").alias("votes"), F.min("first").alias("first"), (F.max("last") + K - 1).alias("last"), F.sum("n_words").alias("n_words"))
        .withColumn("score", F.least(F.lit(1.0), F.col("votes") / F.col("n_grams")))
    )
    verified = F.when(F.col("phrase"), F.col("votes") == F.col("n_grams")).otherwise((F.col("score") >= least) & (F.col("last") - F.col("first") < 1.5 * (F.col("n_grams") + K)))
    return spans.groupBy("doc_id").agg(
        F.coalesce(F.sum("n_words"), F.lit(0)).alias("n_words"),
        F.collect_list(F.when(verified, F.struct("label", "phrase", "first", "last", "score"))).alias("spans"),
    )


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """Places of license phrases and the licenses found in every document."""
    found = license_spans(spark.read.parquet(f"{root}/documents.parquet"))
    places = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(places).cast("long").alias("n_base"),
        F.array_min(F.transform(places, lambda s: s["first"])).alias("first_word"),
        F.array_max(F.transform(places, lambda s: s["first"])).alias("last_word"),
        labels(places).alias("base_labels"),
        labels(F.col("spans")).alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"),
    )
