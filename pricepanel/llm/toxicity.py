"""Toxicity scores from a recurrent network over all overlapping windows of a text.

A document is as toxic as its most toxic window. Labels are on whole documents,
so training alternates: it first takes any window of a toxic document as toxic,
then only those that the network so far finds most so. The fitted parameters,
of a fixed size, go to all tasks; each text is scored where it is read.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.gated_network import Adam, GatedNetwork, sigmoid
from pricepanel.llm.words import Words, portions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Words in a window, and from one window's start to the next.
WINDOW, STRIDE = 48, 12
_GRAM_BITS = 16


def _grams(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers of the 4-grams of bytes that end at each byte of the chosen words (with the word's edge), and where each word's begin."""
    lengths = words.ends[chosen] - words.starts[chosen]
    starts = np.concatenate([[0], np.cumsum(lengths)])
    place = np.arange(starts[-1]) - np.repeat(starts[:-1], lengths)
    at = place + np.repeat(words.starts[chosen], lengths)
    data = words.data + np.uint8(32) * ((words.data >= 65) & (words.data <= 90))
    code = data[at].astype(np.uint32)
    for back, factor in ((1, 0x01000193), (2, 0x85EBCA6B), (3, 0xC2B2AE35)):
        code += np.where(place >= back, data[at - back], np.uint8(1)) * np.uint32(factor)
    code = (code ^ (code >> np.uint32(15))) * np.uint32(0x9E3779B1)
    return (code >> np.uint32(32 - _GRAM_BITS)).astype(np.int64), starts[:-1]


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Windows as rows of word numbers (the number of words pads), and the text of each. They cover every word; a text without words has none."""
    n = np.diff(words.first)
    count = np.where(n > 0, 1 + np.maximum(0, -(-(n - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(n)), count)
    number = np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count)
    index = (words.first[text] + number * STRIDE)[:, None] + np.arange(WINDOW)
    return np.where(index < words.first[text + 1][:, None], index, len(words)), text


class ToxicityModel:
    """A trained network with its vocabulary, the sorted hashes of known words."""

    def __init__(self, vocabulary: np.ndarray, steps: int, batch: int = 64):
        self.vocabulary, self.steps, self.batch = vocabulary, steps, batch
        self.network = GatedNetwork(len(vocabulary) + 1, 1 << _GRAM_BITS)

    def features(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Of each distinct word: its place in the vocabulary from 1 (0: unknown), its n-grams and where they begin; then each word's number among the distinct ones, and theirs for padding."""
        distinct, chosen, number = np.unique(words.hashes, return_index=True, return_inverse=True)
        known = np.append(self.vocabulary, np.uint64(0))
        at = np.searchsorted(self.vocabulary, distinct)
        return np.where(known[at] == distinct, at + 1, 0), *_grams(words, chosen), np.append(number, len(distinct))

    def window_logits(self, features: tuple, index: np.ndarray) -> np.ndarray:
        inputs = self.network.word_inputs(*features[:3])
        return np.concatenate([np.zeros(0, np.float32), *(self.network.logits(inputs, features[3][index[i : i + 1024]]) for i in range(0, len(index), 1024))])

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The highest chance of any window of each text; 0 for a text without words."""
        words = Words(texts)
        index, text = _windows(words)
        out = np.zeros(len(texts))
        np.maximum.at(out, text, sigmoid(self.window_logits(self.features(words), index).astype(np.float64)))
        return out

    def fit(self, texts: list[str], labels: np.ndarray, rounds: int = 4, seed: int = 3) -> None:
        words = Words(pa.array(texts, pa.large_string()))
        features = word_ids, grams, gram_starts, number = self.features(words)
        gram_ends = np.append(gram_starts[1:], len(grams))
        index, text = _windows(words)
        truth, random, adam = labels[text], np.random.default_rng(seed), Adam(self.network.p)
        pools = [np.flatnonzero(truth == y) for y in (0, 1)]
        if not len(pools[0]) or not len(pools[1]):
            return
        hard = pools
        for part in range(rounds):
            for _ in range(self.steps // rounds):
                quarter = self.batch // 4
                rows = np.concatenate([random.choice(x, n) for x, n in ((pools[0], quarter), (hard[0], 2 * quarter), (hard[1], quarter))])
                used, place = np.unique(number[index[rows]], return_inverse=True)
                used = used[used < len(word_ids)]
                n = gram_ends[used] - gram_starts[used]
                starts = np.cumsum(n) - n
                own = grams[np.repeat(gram_starts[used] - starts, n) + np.arange(n.sum())]
                _, gradients = self.network.gradients(word_ids[used], own, starts, place.reshape(len(rows), -1), truth[rows])
                adam.step(gradients)
            logits = self.window_logits(features, index)
            best = np.full(len(texts), -np.inf)
            np.maximum.at(best, text, logits)
            top = np.flatnonzero(logits == best[text])
            hard = [top[truth[top] == y] for y in (0, 1)]
        self._calibrate(best[np.unique(text)], labels[np.unique(text)])

    def _calibrate(self, best: np.ndarray, labels: np.ndarray) -> None:
        """Move the logits so that 0 splits the sample's documents with the fewest errors, both classes weighing the same."""
        order = np.argsort(best)
        toxic = labels[order] == 1
        errors = np.concatenate([[0], np.cumsum(toxic)]) / toxic.sum() + np.append(np.cumsum(~toxic[::-1])[::-1], 0) / (~toxic).sum()
        edges = np.concatenate([[best[order[0]] - 1], best[order], [best[order[-1]] + 1]])
        fewest = np.flatnonzero(errors == errors.min())
        middle = fewest[len(fewest) // 2]
        self.network.p["shift"] -= np.float32((edges[middle] + edges[middle + 1]) / 2)


def train(docs: DataFrame, labels: DataFrame, per_class: int = 1000, steps: int = 600, most_chars: int = 50_000) -> ToxicityModel:
    """Fit a model on at most ``per_class`` toxic and as many other documents.

    Texts longer than ``most_chars`` are not learned from, which bounds what the
    driver holds; they are scored like any other. ``labels`` has ``doc_id`` and ``toxic``. The sample goes by a hash of the id, so
    it is the same in every run. Rows without an id, text or label are left out.
    """
    known = labels.where("doc_id is not null and toxic is not null").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == y).orderBy(order, "doc_id").limit(per_class) for y in (0, 1)]
    sample = docs.select("doc_id", "text").where(F.length("text") <= most_chars).join(F.broadcast(chosen[0].union(chosen[1])), "doc_id").collect()
    sample.sort(key=lambda r: (r.doc_id, r.text))
    texts, truth = [r.text for r in sample], np.array([r.toxic for r in sample], np.int64)
    words = Words(pa.array(texts, pa.large_string()))
    in_text = np.unique(np.stack([words.hashes, words.texts.astype(np.uint64)]), axis=1)[0]
    found, n = np.unique(in_text, return_counts=True)
    model = ToxicityModel(found[n >= 5], steps)
    model.fit(texts, truth)
    return model


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) for every row, from its whole text.

    NULL texts and texts without words score 0. Other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, most_bytes=1_000_000):
                yield pa.record_batch([part.column("doc_id"), pa.array(shared.value.scores(part.column("text")))], names=["doc_id", "score"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(score, f"doc_id {id_type}, score double")


def without_toxic(docs: DataFrame, model: ToxicityModel, least: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text scores below ``least``, with all their columns. NULL and empty texts stay."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, text_col, 1_000_000):
                yield part.filter(pa.array(shared.value.scores(part.column(text_col)) < least))

    return docs.mapInArrow(keep, docs.schema)


def held_out(doc_id: str = "doc_id"):
    """Whether a document's label is kept from training: a fifth of all, by a checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def trained_on_labels(spark: SparkSession, docs: DataFrame, root: str) -> ToxicityModel:
    """A model of those labels of ``docs`` that aren't held out."""
    return train(docs, spark.read.parquet(f"{root}/labels.parquet").where(~held_out()))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, by a model trained on the labels that aren't held out."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = trained_on_labels(spark, docs, root)
    return toxicity_scores(docs, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
