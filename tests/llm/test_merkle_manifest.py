"""Proofs of rows against a tree that is hashed level by level. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from pricepanel.llm.merkle_manifest import manifest, proof_digest, row_digest, verified


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def root_of(nodes: list[str], fanout: int) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i : i + fanout])) for i in range(0, len(nodes), fanout)]
    return nodes[0]


def row_text(*values) -> str:
    return "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)


@pytest.mark.parametrize("fanout, height", [(2, 1), (3, 1), (2, 10)])
def test_every_row_is_proved(spark, fanout, height):
    sizes = {None: 3, "": 1, "de": 14, "z": 9, "é": 2}
    rows = [(n * 100 + i, lang, f"text {i}" if i % 4 else None, "x", 1) for n, (lang, size) in enumerate(sizes.items()) for i in range(size)]
    rows += [(None, "de", "no id", "x", 1), (205, "de", "text 5", "x", 1)]  # a row without an id, and a repeated one
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, tree string, block int").repartition(3)
    received = row_digest("doc_id", F.when(F.col("doc_id") % 2 == 0, F.upper("text")).otherwise(F.col("text")))
    proofs = verified(manifest(docs, row_digest("doc_id", "text"), received=received, fanout=fanout, height=height))
    found = proofs.withColumn("digest", proof_digest(F.col("proof"))).collect()
    assert len(found) == len(rows)
    leaves = {lang: [digest(row_text(r[0], r[2])) for r in sorted((r for r in rows if r[1] == lang), key=lambda r: (r[0] is not None, r[0] or 0))] for lang in sizes}
    subroots = [root_of(x, fanout) for x in leaves.values()]
    assert {r.root for r in found} == {root_of(subroots, fanout)}
    assert {r.subroot for r in found} == set(subroots)
    assert sorted(r.leaf for r in found) == sorted(x for y in leaves.values() for x in y)
    for r in found:
        tampered = r.id is not None and r.id % 2 == 0 and r.id % 100 % 4 != 0
        assert r.verified == (not tampered)
        assert r.digest == digest("".join(level.before + level.behind for level in r.proof))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, lang string, text string")
    assert manifest(docs, row_digest("doc_id", "text")).count() == 0
