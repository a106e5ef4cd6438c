"""Secrets in text, including those that only their surroundings give away.

Assignments of passwords, access keys and long hexadecimal runs count wherever
they stand. A user name, an opaque token or an address alone says little. Such a
weak part is reported only when the parts that complete a credential stand within
the same scope, a number of characters: an identifier needs a secret, a secret an
identifier, and an endpoint both. The parts of all texts are linked by an
interval join: each document is divided into cells as long as the scope, of which
only the outermost parts of each role matter to the neighbouring cells.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.tables import stored
from pricepanel.llm.words import portions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_KEYWORD = re.compile(r"(?i:password|passwd|secret|token|api_?key)", re.ASCII)
_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{24,}")
_USER = re.compile(r"""\b(?i:user|username|user_id|login|client_id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@+-]{3,}""", re.ASCII)
_OPAQUE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}")
_ENDPOINT = re.compile(r"""\b[a-z][a-z0-9+]*://[^\s"'<>]+""")

#: Kinds in the order in which spans at one place are listed, with their role in a credential.
KINDS = {"assign": "secret", "access": "identifier", "hex": "secret", "user": "identifier", "opaque": "secret", "endpoint": "endpoint"}
#: Kinds that count alone.
STRONG = ("assign", "access", "hex")
_NEEDS = {"identifier": ["secret"], "secret": ["identifier"], "endpoint": ["identifier", "secret"]}


def _strong_parts(text: str) -> Iterator[tuple[str, int, int]]:
    """Kind, start and end of each part that counts alone; ends are exclusive."""
    if _KEYWORD.search(text):
        for m in _ASSIGN.finditer(text):
            if len(m[1]) >= 6:
                yield "assign", *m.span()
    if "AKIA" in text:
        for m in _ACCESS.finditer(text):
            if m.end() - m.start() >= 20:
                yield "access", *m.span()
    yield from (("hex", *m.span()) for m in _HEX.finditer(text))


def _weak_parts(text: str) -> Iterator[tuple[str, int, int]]:
    if "://" in text:
        yield from (("endpoint", *m.span()) for m in _ENDPOINT.finditer(text))
    if ":" in text or "=" in text:
        yield from (("user", *m.span()) for m in _USER.finditer(text))
    for m in _OPAQUE.finditer(text):
        if re.search("[0-9]", m[0]) and re.search("[a-z]", m[0]) and re.search("[A-Z]", m[0]):
            yield "opaque", *m.span()


def _parts(text: str) -> list[tuple[str, int, int]]:
    """All parts of credentials. The same characters are one part only, so that no weak part completes itself."""
    found, weak = list(_strong_parts(text)), list(_weak_parts(text))
    if weak:
        taken = bytearray(len(text))
        for _, start, end in found:
            taken[start:end] = b"\1" * (end - start)
        for kind, start, end in weak:
            if 1 not in taken[start:end]:
                taken[start:end] = b"\1" * (end - start)
                found.append((kind, start, end))
    return found


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch):
            rows = [_parts(text or "") for text in part.column("text").to_pylist()]
            kinds = pa.struct([("kind", pa.string()), ("first", pa.int64()), ("last", pa.int64())])
            found = pa.array([[dict(zip(("kind", "first", "last"), x)) for x in row] for row in rows], pa.list_(kinds))
            yield pa.record_batch([part.column("doc_id"), found], names=["doc_id", "parts"])


def secret_spans(docs: DataFrame, scope: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with ``spans``, an array of (first, kind, last): code points, the end exclusive.

    Kinds are those of ``KINDS``; those not in ``STRONG`` appear only with the
    parts that they need at most ``scope`` characters away. NULL and empty texts
    have no spans. Rows with the same id are taken as one document; equal spans
    then count once for each row. A row without an id has no linked parts. Other columns are ignored.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    parts = stored(texts.mapInArrow(_find, f"doc_id {id_type}, parts array<struct<kind:string,first:long,last:long>>"))
    role = F.create_map(*[F.lit(x) for pair in KINDS.items() for x in pair])
    each = parts.select("doc_id", F.explode("parts").alias("part")).select("doc_id", "part.*").withColumn("role", role[F.col("kind")]).withColumn("cell", F.floor(F.col("first") / scope))
    weak = each.where(~F.col("kind").isin(*STRONG))
    edges = each.groupBy("doc_id", "role", "cell").agg(F.min("first").alias("lowest"), F.max("first").alias("highest"))
    near = edges.select("doc_id", F.col("role").alias("other"), "lowest", "highest", F.explode(F.array(F.col("cell") - 1, F.col("cell"), F.col("cell") + 1)).alias("cell"), F.col("cell").alias("own"))
    within = F.when(F.col("own") < F.col("cell"), F.col("first") - F.col("highest")).when(F.col("own") > F.col("cell"), F.col("lowest") - F.col("first")).otherwise(0) <= scope
    needs = F.create_map(*[x for k, v in _NEEDS.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    linked = (
        weak.join(near, ["doc_id", "cell"])
        .where(within)
        .groupBy("doc_id", "kind", "first", "last", "role")
        .agg(F.collect_set("other").alias("others"))
        .where(F.size(F.array_except(needs[F.col("role")], F.col("others"))) == 0)
    )
    reported = linked.groupBy("doc_id").agg(F.collect_list(F.struct("first", "kind", "last")).alias("linked"))
    strong = F.transform(F.filter("parts", lambda p: p["kind"].isin(*STRONG)), lambda p: F.struct(p["first"].alias("first"), p["kind"].alias("kind"), p["last"].alias("last")))
    return parts.join(reported, "doc_id", "left").select("doc_id", F.concat(strong, F.coalesce("linked", F.array().cast("array<struct<first:bigint,kind:string,last:bigint>>"))).alias("spans"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets of every document: how many of each strong kind, and where all of them are."""
    found = secret_spans(spark.read.parquet(f"{root}/documents.parquet"))
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    strong = F.filter("spans", lambda s: s["kind"].isin(*STRONG))
    number = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans):
        placed = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("first"), order[s["kind"]].alias("order"), s["kind"].alias("kind"), s["last"].alias("last"))))
        return F.array_join(F.transform(placed, lambda s: F.concat_ws(":", s["kind"], s["first"], s["last"])), ",")

    return found.select(
        "doc_id",
        number("assign").alias("n_assign"),
        number("access").alias("n_access"),
        number("hex").alias("n_hex"),
        F.sha2(listed(strong), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )
