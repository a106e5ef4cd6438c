"""Runs of words that repeat at least four times over, found by internal pattern matching.

The suffixes of all texts of a batch are sorted by prefix doubling, which also tells
for each power of two which stretches of that many words are equal. A text is then
parted into dyadic blocks. A run whose period is at most a block's length and more
than half of it contains a whole block, and that block occurs again exactly one
period further on or back. So each block asks for its nearest occurrences in the
neighbouring windows: the suffixes that begin with it are an interval of the suffix
array, and a wavelet tree over that array finds the next position in an interval.
Two neighbouring occurrences give a candidate period, which is extended both ways.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.llm.words import UNSPACED, Words, portions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
#: Queries that pass through the wavelet tree together.
_TOGETHER = 1 << 16


class EqualStretches:
    """The suffix array of some texts' words. ``classes[k]`` tells equal stretches of 2 ** k words of one text by the place of the first suffix that begins with them, and ``sizes[k]`` how many there are."""

    def __init__(self, words: np.ndarray, texts: np.ndarray):
        n = len(words)
        order = np.lexsort((words, texts))
        new = np.ones(n, bool)
        new[1:] = (words[order[1:]] != words[order[:-1]]) | (texts[order[1:]] != texts[order[:-1]])
        self.suffixes, self.classes, self.sizes = order, [], []
        self._add(np.zeros(n, np.int64), np.zeros(n, np.int64), np.arange(n), order, new)
        while (self.sizes[-1] > 1).any():
            k, last = 1 << len(self.classes) - 1, self.classes[-1]
            behind = np.append(last, -1)[np.minimum(np.arange(n) + k, n)]
            slots = np.flatnonzero(self.sizes[-1][self.suffixes] > 1)
            rows = self.suffixes[slots]
            same_text = texts[np.minimum(rows + k, n - 1)] == texts[rows]
            key = last[rows] * (n + 1) + np.where(same_text, behind[rows], -1) + 1
            order = np.argsort(key, kind="stable")
            rows, key = rows[order], key[order]
            self.suffixes[slots] = rows
            new = np.ones(len(rows), bool)
            new[1:] = key[1:] != key[:-1]
            self._add(last.copy(), np.ones(n, np.int64), slots, rows, new)

    def _add(self, classes: np.ndarray, sizes: np.ndarray, slots: np.ndarray, rows: np.ndarray, new: np.ndarray) -> None:
        first = np.flatnonzero(new)
        lengths = np.diff(np.append(first, len(rows)))
        classes[rows], sizes[rows] = np.repeat(slots[first], lengths), np.repeat(lengths, lengths)
        self.classes.append(classes)
        self.sizes.append(sizes)

    def common(self, a: np.ndarray, b: np.ndarray, back: bool) -> np.ndarray:
        """How many words are equal from positions ``a`` and ``b`` on, or up to them."""
        total = np.zeros(len(a), np.int64)
        for k in range(len(self.classes) - 1, -1, -1):
            x, y = (a - total - (1 << k), b - total - (1 << k)) if back else (a + total, b + total)
            inside = (np.minimum(x, y) >= 0) & (np.maximum(x, y) < len(self.classes[k]))
            x, y = np.where(inside, x, 0), np.where(inside, y, 0)
            total += (inside & (self.classes[k][x] == self.classes[k][y])).astype(np.int64) << k
        return total


class WaveletTree:
    """Finds the next larger or smaller value within any interval of an array of different numbers from 0 on."""

    def __init__(self, values: np.ndarray):
        self.levels = []
        for bit in range(max(len(values) - 1, 1).bit_length() - 1, -1, -1):
            ones = (values >> bit & 1).astype(bool)
            zeros = np.concatenate([[0], np.cumsum(~ones)]).astype(np.int32)
            self.levels.append((bit, zeros, int(zeros[-1])))
            values = np.concatenate([values[~ones], values[ones]])

    def _below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many numbers of each interval are smaller than ``value``."""
        count = np.zeros(len(low), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[low], zeros[high]
            one = (value >> bit & 1).astype(bool)
            count += np.where(one, b - a, 0)
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return count

    def _nth(self, low: np.ndarray, high: np.ndarray, n: np.ndarray) -> np.ndarray:
        """The number of each interval that has ``n`` smaller ones there."""
        found = np.zeros(len(low), np.int64)
        for bit, zeros, total in self.levels:
            a, b = zeros[low], zeros[high]
            one = n >= b - a
            n = np.where(one, n - (b - a), n)
            found |= one.astype(np.int64) << bit
            low, high = np.where(one, total + low - a, a), np.where(one, total + high - b, b)
        return found

    def neighbours(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The next smaller and the next larger number than ``value``, which is in the interval itself; -1 where there is none."""
        place = self._below(low, high, value)
        out = []
        for n, there in ((place - 1, place > 0), (place + 1, place + 1 < high - low)):
            found = np.full(len(value), -1)
            found[there] = self._nth(low[there], high[there], n[there])
            out.append(found)
        return out[0], out[1]


def runs_of(words: np.ndarray, texts: np.ndarray, least_length: int, least_repeats: int) -> np.ndarray:
    """All runs, as rows of start, length and period, by start and period. Words are numbers, and so are the texts they are in."""
    if not len(words):
        return np.zeros((0, 3), np.int64)
    equal = EqualStretches(words, texts)
    tree, found = WaveletTree(equal.suffixes), [np.zeros((2, 0), np.int64)]
    for k, (classes, sizes) in enumerate(zip(equal.classes, equal.sizes)):
        blocks = np.arange(0, len(words), 1 << k)
        blocks = blocks[sizes[blocks] > 1]
        for start in range(0, len(blocks), _TOGETHER):
            block = blocks[start : start + _TOGETHER]
            before, behind = tree.neighbours(classes[block], classes[block] + sizes[block], block)
            for a, b, there in ((before, block, before >= 0), (block, behind, behind >= 0)):
                near = there & (b - a <= 1 << k) & (2 * (b - a) > 1 << k)
                found.append(np.stack([a[near], b[near]]))
    a, b = np.concatenate(found, axis=1)
    first = a - equal.common(a, b, back=True)
    period = b - a
    length = b + equal.common(a, b, back=False) - first
    long = length >= np.maximum(least_length, least_repeats * period)
    return np.unique(np.stack([first[long], period[long], length[long]], axis=1), axis=0)[:, [0, 2, 1]]


def _collapsed(words: Words, dropped: np.ndarray) -> list[str]:
    """Each text's words but for the dropped ones, with one blank between them."""
    data, edge = words.data.copy(), np.zeros(len(words.data) + 2, np.int32)
    kept = np.flatnonzero(~dropped)
    texts = words.texts[kept]
    more = np.append(texts[1:] == texts[:-1], False)[: len(kept)]  # a kept word follows in the text, so white space follows this one
    edge[words.starts[kept]] += 1
    edge[words.ends[kept] + more] -= 1
    data[words.ends[kept][more]] = 0x20
    inside = np.cumsum(edge)[: len(data)] > 0
    out, ends = data[inside].tobytes(), np.concatenate([[0], np.cumsum(inside)])[words.bounds].tolist()
    return [out[a:b].decode() for a, b in zip(ends, ends[1:])]


def periodic_runs(docs: DataFrame, least_length: int = 6, least_repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` and ``collapsed`` of every row.

    A run is a stretch of words, numbered from 0, in which words one period apart are equal
    and which no neighbouring word extends; it is listed with its smallest period if it has
    ``least_length`` words and ``least_repeats`` (at least 4) periods. ``collapsed`` is the
    text with each run cut down to its first period, words joined by one blank. NULL and
    empty texts have no runs and collapse to an empty text. Other columns are ignored.
    """
    if least_repeats < 4:
        raise ValueError("runs of fewer than four periods may have no whole block that occurs again")

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, most_bytes=500_000):
                words = Words(part.column("text").fill_null(""), UNSPACED)
                runs = runs_of(words.hashes.view(np.int64), words.texts, least_length, least_repeats)
                steps = np.zeros(len(words) + 1, np.int64)
                np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
                np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
                text = np.searchsorted(words.first, runs[:, 0], "right") - 1
                fields = [pa.array(runs[:, 0] - words.first[text]), pa.array(runs[:, 1]), pa.array(runs[:, 2])]
                lists = pa.ListArray.from_arrays(pa.array(np.searchsorted(runs[:, 0], words.first), pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUNS.value_type)))
                yield pa.record_batch([part.column("doc_id"), lists, pa.array(_collapsed(words, np.cumsum(steps)[:-1] > 0), pa.string())], names=["doc_id", "runs", "collapsed"])

    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {id_type}, runs array<struct<start:long,length:long,period:long>>, collapsed string"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(find, schema)


def run_report(docs: DataFrame) -> DataFrame:
    """Per row the number of runs, the one with the most periods (the first of several), and digests of the runs and the collapsed text."""
    more = lambda x, best: best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"])
    best = F.aggregate("runs", F.lit(None).cast("struct<start:long,length:long,period:long>"), lambda best, x: F.when(more(x, best), x).otherwise(best))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    found = periodic_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"best.{c}").alias(c) for c in ("start", "length", "period")],
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.concat_ws("", F.transform(lines, lambda x: F.concat(x, F.lit("\n")))), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
