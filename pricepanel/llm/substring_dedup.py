"""Removal of long passages that occur more than once, found through difference-cover anchors.

A passage counts as repeated if the same ``window`` consecutive words start at
two places. Hashing every window of the corpus would move more data than the
texts have, so short anchors are hashed first, and only at word positions whose
remainder modulo a period is in a difference cover. For any two places there is
then a shift below the period that puts both on such positions: two equal
windows always share an aligned anchor. Only windows that hold a shared anchor
are then hashed in full, which extends the match to the whole window.

Documents are dealt into blocks of a bounded size. A block sends each distinct
hash once, to the bucket of that hash, and gets back the shared ones. So a
passage in a third of all documents costs one entry a block, and no pairs of
documents are ever formed.
"""

from __future__ import annotations

import sys
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.words import UNSPACED, Words, portions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_HASHES = "block long, bucket long, hashes binary, often binary"
_SHARED = "block long, hashes binary"


def difference_cover(period: int) -> list[int]:
    """A smallest set of remainders whose differences give every remainder modulo ``period``."""
    for size in count(1):
        for rest in combinations(range(1, period), size - 1):
            cover = (0, *rest)
            if len({(a - b) % period for a in cover for b in cover}) == period:
                return list(cover)


def _period(window: int) -> int:
    """A window has room for a shift below the period and then an anchor."""
    return max(1, min(21, window * 3 // 5))


def _anchors(words: Words, window: int, cover: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of the anchors at cover positions, counted from each text's first word."""
    period = _period(window)
    at, hashes = words.phrases(window - period + 1)
    place = at - words.first[:-1][words.texts[at]]
    chosen = np.isin(place % period, cover)
    return at[chosen], hashes[chosen]


def _held(at: np.ndarray, n: int, before: int) -> np.ndarray:
    """For each of n positions, whether one of ``at`` lies on it or up to ``before`` positions after it."""
    steps = np.bincount(np.maximum(at - before, 0), minlength=n + 1) - np.bincount(at + 1, minlength=n + 1)
    return np.cumsum(steps[:n]) > 0


def _candidates(words: Words, window: int, cover: list[int], shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers and hashes of the windows that hold a shared anchor."""
    at, hashes = _anchors(words, window, cover)
    held = _held(at[np.isin(hashes, shared)], len(words), _period(window) - 1)
    at, hashes = words.phrases(window)
    return at[held[at]], hashes[held[at]]


def _to_buckets(block: int, hashes: list[np.ndarray], buckets: int) -> pa.Table:
    """A block's distinct hashes by bucket, with a bit for those that it has more than once."""
    found, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_counts=True)
    bucket = (found >> np.uint64(40)) % np.uint64(buckets)
    order = np.argsort(bucket, kind="stable")
    found, n, bucket = found[order], n[order], bucket[order]
    starts = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets))) if len(bucket) else []
    rows = [(block, int(bucket[a]), found[a:b].tobytes(), np.packbits(n[a:b] > 1).tobytes()) for a, b in zip(starts, [*starts[1:], len(found)])]
    return _table(rows, ["block", "bucket", "hashes", "often"], [pa.int64(), pa.int64(), pa.binary(), pa.binary()])


def _table(rows: list[tuple], names: list[str], types: list[pa.DataType]) -> pa.Table:
    columns = list(zip(*rows)) or [[] for _ in names]
    return pa.table([pa.array(c, t) for c, t in zip(columns, types)], names=names)


def _read(hashes: pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(x, np.uint64) for x in hashes.to_pylist()]


def _shared_hashes(group: pa.Table) -> pa.Table:
    """Of one bucket's hashes, those in two blocks or twice in one, sent back to each block that has them."""
    sent = _read(group["hashes"])
    every = np.concatenate(sent)
    often = np.concatenate([np.unpackbits(np.frombuffer(b, np.uint8), count=len(h)) for b, h in zip(group["often"].to_pylist(), sent)])
    found, where = np.unique(every, return_inverse=True)
    shared = np.bincount(where, weights=1 + often) > 1
    mine = np.split(shared[where], np.cumsum([len(h) for h in sent])[:-1])
    rows = [(block, h[m].tobytes()) for block, h, m in zip(group["block"].to_pylist(), sent, mine) if m.any()]
    return _table(rows, ["block", "hashes"], [pa.int64(), pa.binary()])


def repeated_passages_removed(docs: DataFrame, window: int = 35, id_col: str = "doc_id", text_col: str = "text", block_bytes: int = 16_000_000) -> DataFrame:
    """Each document without the words of repeated windows: ``doc_id``, ``n_words``, ``n_removed``, ``text`` (kept words, one space between).

    Words are runs of anything but ASCII white space. A window is judged on the
    input, also against others of the same document. Every row counts as a
    document, so a repeated row repeats its windows. NULL and empty texts have no
    words and an empty result; other columns are ignored.

    A window is wrongly taken as repeated only if its 64-bit hash equals that of
    another candidate, a chance of their number over 2**64.
    """
    text = F.col(text_col)
    cover = difference_cover(_period(window))
    n_bytes = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    blocks = int(n_bytes // block_bytes) + 1
    by_block = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), F.pmod(F.xxhash64(id_col, text_col), F.lit(blocks)).alias("block")).groupBy("block")

    def anchors(group: pa.Table) -> pa.Table:
        hashes = [_anchors(Words(part.column("text"), UNSPACED), window, cover)[1] for part in portions(group)]
        return _to_buckets(group["block"][0].as_py(), hashes, blocks)

    def windows(group: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.concatenate([np.zeros(0, np.uint64), *_read(answers["hashes"])])
        hashes = [_candidates(Words(part.column("text"), UNSPACED), window, cover, shared)[1] for part in portions(group)]
        return _to_buckets(group["block"][0].as_py() if group.num_rows else 0, hashes, blocks)

    def kept(group: pa.Table, answers: pa.Table) -> pa.Table:
        shared = np.concatenate([np.zeros(0, np.uint64), *_read(answers["hashes"])])
        parts = []
        for part in portions(group):
            words = Words(part.column("text"), UNSPACED)
            at, hashes = words.phrases(window)
            gone = _held(at[np.isin(hashes, shared)] + window - 1, len(words), window - 1)
            parts.append(pa.table([part.column("doc_id"), *_without(words, gone)], names=["doc_id", "n_words", "n_removed", "text"]))
        return pa.concat_tables(parts) if parts else _table([], ["doc_id", "n_words", "n_removed", "text"], [group.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.string()])

    def answered(sent: DataFrame) -> DataFrame:
        return sent.groupBy("bucket").applyInArrow(_shared_hashes, _SHARED).groupBy("block")

    shared_anchors = answered(by_block.applyInArrow(anchors, _HASHES))
    shared_windows = answered(by_block.cogroup(shared_anchors).applyInArrow(windows, _HASHES))
    id_type = docs.schema[id_col].dataType.simpleString()
    return by_block.cogroup(shared_windows).applyInArrow(kept, f"doc_id {id_type}, n_words long, n_removed long, text string")


def _without(words: Words, gone: np.ndarray) -> tuple[pa.Array, pa.Array, pa.Array]:
    """Per text: its words, how many are gone, and the rest joined by one space."""
    total = np.concatenate([[0], np.cumsum(gone)])
    removed = total[words.first[1:]] - total[words.first[:-1]]
    starts, ends, texts = words.starts[~gone], words.ends[~gone], words.texts[~gone]
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    left = np.cumsum(edges[:-1], dtype=np.int8) > 0
    data = words.data.copy()
    spaces = ends[:-1][texts[:-1] == texts[1:]]
    data[spaces] = 0x20
    left[spaces] = True
    offsets = np.concatenate([[0], np.cumsum(left)])[words.bounds]
    kept = pa.LargeStringArray.from_buffers(len(offsets) - 1, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[left]))
    return pa.array(np.diff(words.first), pa.int64()), pa.array(removed, pa.int64()), kept.cast(pa.string())


def repeated_passage_report(spark: SparkSession, root: str, window: int = 35) -> DataFrame:
    """How many words of each document lie in repeated passages, and a digest of what is left."""
    left = repeated_passages_removed(spark.read.parquet(f"{root}/documents.parquet"), window)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
