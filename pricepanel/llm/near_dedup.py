"""Near-duplicate groups by improved consistent weighted sampling.

A document is the set of its five-word shingles, each weighted by how often it has
it and, mildly, by how rare it is in the corpus. Consistent weighted sampling draws
shingles so that two documents draw the same one with a chance equal to their
weighted Jaccard similarity. Bands of draws bring similar documents together.

Equal texts are taken as one. Each text is first compared with one representative:
of those that stand for its buckets, the one whose draws agree most with its own.
That links most groups. Members of a bucket that are still in different groups are
then compared with each other in blocks of bounded size, first by their draws alone;
only texts that may have a partner there are sent as whole shingle sets. What is
reported has been verified on the whole sets.

The rarity weight stays between 1 and 1 + ``RARITY``: the copies of a text raise the
counts of its own shingles, and a steeper weight would part large groups of copies.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.components import components
from pricepanel.llm.tables import spread_join, stored
from pricepanel.llm.words import Words, mix, portions
from pricepanel.operators.reshape import bounded_broadcast

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE, BANDS, ROWS = 5, 10, 3
RARITY = 0.25
#: Shingles are counted in this many cells; only those far more frequent than a cell's mean stand out.
_CELL_BITS = 16
#: Of how many groups of a bucket the foremost member represents it, and how many texts are compared with one copy of it.
_SEATS, _STAR = 3, 500
#: Bytes of shingles in a block of a bucket's texts; a text counts as ``_LEAST`` more, which bounds their number.
_BLOCK, _LEAST = 2_000_000, 4_000


def _shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 32-bit shingle and number of its places, sorted. A text of fewer than five words is one shingle."""
    words = Words(texts)
    at, hashes = words.phrases(SHINGLE)
    text = words.texts[at]
    n = np.diff(words.first)
    for k in range(1, SHINGLE):
        if np.any(n == k):
            few_at, few = words.phrases(k)
            only = n[words.texts[few_at]] == k
            text, hashes = np.concatenate([text, words.texts[few_at][only]]), np.concatenate([hashes, few[only]])
    found, times = np.unique(text.astype(np.uint64) << np.uint64(32) | hashes >> np.uint64(32), return_counts=True)
    return (found >> np.uint64(32)).astype(np.int64), found.astype(np.uint32), times


def _count_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << _CELL_BITS, np.int64)
    for batch in batches:
        for part in portions(batch):
            total += np.bincount(_shingles(part.column("text"))[1] >> np.uint32(32 - _CELL_BITS), minlength=len(total))
    cells = np.flatnonzero(total)
    yield pa.record_batch([pa.array(cells), pa.array(total[cells])], names=["cell", "n"])


def shingle_weights(texts: DataFrame) -> np.ndarray:
    """A weight for each cell of shingles, from counts over all ``texts``; of a fixed size, whatever the corpus."""
    n_docs = texts.count()
    counts = np.zeros(1 << _CELL_BITS)
    for cell, n in texts.select("text").mapInArrow(_count_cells, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect():
        counts[cell] = n
    documents = np.clip(counts - np.median(counts), 1, max(n_docs, 1))
    return (1 + RARITY * np.log(max(n_docs, 1) / documents) / np.log(max(n_docs, 2))).astype(np.float32)


class WeightedSampler:
    """Draws of consistent weighted sampling; their random variates come from tables, chosen by hashes of the shingle."""

    def __init__(self, draws: int = BANDS * ROWS, seed: int = 11):
        r = np.random.default_rng(seed)
        self.factors = r.integers(1, 2**63, draws, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.slope = r.gamma(2, 1, 4096).astype(np.float32)
        self.log_gamma = np.log(r.gamma(2, 1, 4096)).astype(np.float32)
        self.shift = r.random(4096).astype(np.float32)

    def draw(self, shingles: np.ndarray, weights: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One row a text, whose shingles begin at ``starts``; a column for each draw."""
        log_weight, spread = np.log(weights), mix(shingles.astype(np.uint64))
        sizes = np.diff(np.append(starts, len(shingles)))
        out = np.empty((len(starts), len(self.factors)), np.uint64)
        for j, factor in enumerate(self.factors):
            h = spread * factor
            r, b = self.slope[h >> np.uint64(52)], self.shift[h >> np.uint64(40) & np.uint64(4095)]
            level = np.floor(log_weight / r + b)
            value = self.log_gamma[h >> np.uint64(28) & np.uint64(4095)] - r * (level - b + 1)
            at = np.flatnonzero(value == np.repeat(np.minimum.reduceat(value, starts), sizes))
            first = at[np.searchsorted(at, starts)]
            out[:, j] = mix(spread[first] + level[first].astype(np.int64).astype(np.uint64))
        return out


def _similarity(a: bytes, b: bytes, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted lists of shingles, each as often as it occurs."""
    both, n = np.unique(np.concatenate([np.frombuffer(x, np.uint32) for x in (a, b)]), return_inverse=True)
    cut = len(a) // 4
    times = np.bincount(n[:cut], minlength=len(both)), np.bincount(n[cut:], minlength=len(both))
    w = weights[both >> np.uint32(32 - _CELL_BITS)]
    return float((np.minimum(*times) * w).sum() / (np.maximum(*times) * w).sum())


def _near_pairs(sets: list[bytes], weights: np.ndarray, similarity: float) -> tuple[list[int], list[int]]:
    """Numbers of similar texts, as pairs that connect all that any pairs of ``sets`` connect: at most one for each text."""
    n = len(sets)
    text = np.repeat(np.arange(n), [len(x) // 4 for x in sets])
    shingles = np.frombuffer(b"".join(sets), np.uint32)
    begins = np.flatnonzero(np.append(True, (shingles[1:] != shingles[:-1]) | (text[1:] != text[:-1])))
    nth = np.arange(len(text)) - np.repeat(begins, np.diff(np.append(begins, len(text))))
    found, number, texts = np.unique(shingles.astype(np.uint64) << np.uint64(32) | nth.astype(np.uint64), return_inverse=True, return_counts=True)
    w = weights[found >> np.uint64(64 - _CELL_BITS)].astype(np.float64)
    total = np.bincount(text, w[number], n)
    shared = np.flatnonzero(texts > 1)
    order = np.argsort(number, kind="stable")
    ends = np.cumsum(texts)
    common = np.zeros((n, n))
    for part in (shared[i : i + 2048] for i in range(0, len(shared), 2048)):
        places = order[ends[part[0]] - texts[part[0]] : ends[part[-1]]]
        places = places[texts[number[places]] > 1]
        has = np.zeros((n, len(part)))
        has[text[places], np.searchsorted(part, number[places])] = 1
        common += (has * w[part]) @ has.T
    near = common / (total[:, None] + total - common) >= similarity
    a, b, left = [], [], np.ones(n, bool)
    for i in range(n):
        reached = np.array([i] if left[i] else [], np.int64)
        left[i] = False
        while len(reached):
            rows = near[reached]
            following = np.flatnonzero(rows.any(0) & left)
            a += following.tolist()
            b += reached[rows[:, following].argmax(0)].tolist()
            left[following] = False
            reached = following
    return a, b


def least_agreeing(similarity: float) -> int:
    """How many draws two texts must share to be compared: four standard deviations less than texts so similar do on average."""
    n = BANDS * ROWS
    return max(1, int(n * similarity - 4 * (n * similarity * (1 - similarity)) ** 0.5))


def _may_have_partner(draws: np.ndarray, groups: np.ndarray, blocks: np.ndarray, band: int, least: int) -> np.ndarray:
    """Which texts share ``least`` draws with one of another group.

    A pair counts only in the first band that its texts share, and texts of one block
    only where no other block is present, so that each pair is looked at once.
    """
    open_pairs = groups[:, None] != groups
    if len(np.unique(blocks)) > 1:
        open_pairs &= blocks[:, None] != blocks
    shared = np.zeros(open_pairs.shape, np.uint8)
    for i in range(BANDS):
        same = [draws[:, j, None] == draws[:, j] for j in range(i * ROWS, (i + 1) * ROWS)]
        if i < band:
            open_pairs &= ~np.logical_and.reduce(same)
        for equal in same:
            shared += equal
    return (open_pairs & (shared >= least)).any(1)


def signatures(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """Of each text with words: ``doc_id``, ``digest`` (of all shingles), ``keys`` (one a band), ``draws`` (16 bits of each), ``shingles`` and their ``size`` in bytes."""
    shared = texts.sparkSession.sparkContext.broadcast(weights)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler()
        for batch in batches:
            for part in portions(batch, most_bytes=2_000_000):
                text, shingles, times = _shingles(part.column("text"))
                if not len(text):
                    continue
                present, starts = np.unique(text, return_index=True)
                drawn = sampler.draw(shingles, shared.value[shingles >> np.uint32(32 - _CELL_BITS)] * times.astype(np.float32), starts)
                bands = drawn.reshape(-1, BANDS, ROWS) * np.array([1, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], np.uint64)
                keys = mix(bands.sum(2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
                digest = np.add.reduceat(mix(mix(shingles.astype(np.uint64)) + times.astype(np.uint64)), starts).view(np.int64)
                ends = np.append(starts[1:], len(text))
                sets = [np.repeat(shingles[a:b], times[a:b]).tobytes() for a, b in zip(starts, ends)]
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, BANDS, dtype=np.int32)), pa.array(keys.ravel()))
                yield pa.record_batch([part.column("doc_id").take(pa.array(present)), pa.array(digest), lists, pa.array([x.tobytes() for x in drawn.astype(np.uint16)], pa.binary()), pa.array(sets, pa.binary()), pa.array([len(x) for x in sets], pa.int64())], names=["doc_id", "digest", "keys", "draws", "shingles", "size"])

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {id_type}, digest long, keys array<long>, draws binary, shingles binary, size long")


def _bucket_members(texts: DataFrame) -> DataFrame:
    """``texts`` that share a bucket, one row for each bucket (``key``, and its ``band``), with their ``company``: how many texts their buckets have in all."""
    keys = texts.select("digest", F.posexplode("keys").alias("band", "key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    sharing = spread_join(keys, shared, ["key"], "digest").groupBy("digest").agg(F.sum("n").alias("company"), F.collect_list(F.struct("band", "key")).alias("buckets"))
    return stored(texts.drop("keys").join(sharing, "digest")).select("*", F.explode("buckets").alias("bucket")).select("doc_id", "digest", "draws", "size", "company", "bucket.*")


def _nearest_representatives(members: DataFrame, least: int) -> DataFrame:
    """For each text ``a`` the representative ``b`` of its buckets with which it shares the most draws, if at least ``least``; both as ``doc_id`` and ``digest``."""
    foremost = members.groupBy("key", F.pmod(F.xxhash64("digest", F.col("key") % 2), F.lit(_SEATS))).agg(F.max(F.struct("company", "digest", "doc_id", "draws")).alias("b"))
    seats = foremost.groupBy("key").agg(F.collect_list("b").alias("b"))
    met = spread_join(members.select("key", "doc_id", "digest", "draws", "company"), seats, ["key"], "digest").select("doc_id", "digest", "draws", "company", F.explode("b").alias("b"))
    # Of two representatives only the one with less company looks to the other.
    met = met.where(F.struct("b.company", "b.digest") > F.struct("company", "digest"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint16).reshape(-1, BANDS * ROWS) for c in ("draws", "b_draws"))
            shared = (x == y).sum(1)
            yield batch.select(["doc_id", "digest", "b_id", "b_digest"]).append_column("shared", pa.array(shared)).filter(pa.array(shared >= least))

    id_type = members.schema["doc_id"].dataType.simpleString()
    pairs = met.select("doc_id", "digest", "draws", F.col("b.doc_id").alias("b_id"), F.col("b.digest").alias("b_digest"), F.col("b.draws").alias("b_draws"))
    counted = pairs.mapInArrow(count, f"doc_id {id_type}, digest long, b_id {id_type}, b_digest long, shared long")
    best = F.max(F.struct("shared", F.col("b_digest").alias("digest"), F.col("b_id").alias("doc_id"))).alias("b")
    return counted.groupBy("doc_id", "digest").agg(best).select(F.struct("doc_id", "digest").alias("a"), F.struct("b.doc_id", "b.digest").alias("b"))


def _blocks(members: DataFrame, groups: DataFrame) -> DataFrame:
    """Texts to compare in each ``cell``: a block of a bucket, two of them, or a whole small bucket.

    Any two texts of a bucket that are in different groups meet in a cell. Those of
    its largest group don't meet each other for their own sake, so a few texts beside
    a large group take few cells.
    """
    grouped = members.join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left").withColumn("group", F.xxhash64(F.coalesce("component", "doc_id")))
    parts = stored(grouped.select("key", "band", "doc_id", "digest", "draws", "group", (F.col("size") + _LEAST).alias("size")))
    by_group = parts.groupBy("key", "group").agg(F.sum("size").alias("size"))
    buckets = by_group.groupBy("key").agg(F.count("*").alias("n"), F.sum("size").alias("all"), F.max(F.struct("size", "group")).alias("main")).where("n > 1")
    count = lambda size: F.ceil(size / _BLOCK)
    small = F.col("all") <= _BLOCK
    buckets = buckets.select(
        "key",
        F.col("main.group").alias("main"),
        F.when(small, 1).otherwise(count(F.col("all") - F.col("main.size"))).alias("n_open"),
        F.when(small, 0).otherwise(count(F.col("main.size"))).alias("n_main"),
    )
    hashed, in_main = F.xxhash64("digest"), (F.col("group") == F.col("main")) & (F.col("n_main") > 0)
    block = F.when(in_main, F.col("n_open") + F.pmod(hashed, F.greatest("n_main", F.lit(1)))).otherwise(F.pmod(hashed, "n_open"))
    others = F.sequence(F.lit(0).cast("long"), F.when(in_main, F.col("n_open")).otherwise(F.col("n_open") + F.col("n_main")) - 1)
    return (
        spread_join(parts, buckets, ["key"], "digest")
        .select("*", block.alias("block"), F.explode(others).alias("other"))
        .select(F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("cell"), "band", "block", "group", "doc_id", "digest", "draws")
    )


def near_duplicate_links(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Links (``a``, ``b``) that connect the documents of each group.

    They connect what all pairs of documents would that share a bucket and have at
    least that weighted Jaccard similarity; a pair at the very threshold is missed
    about once in 50,000 times because its draws agree too seldom.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    weights = shingle_weights(texts)
    signed = stored(signatures(texts, weights))
    shared = docs.sparkSession.sparkContext.broadcast(weights)
    id_type = texts.schema["doc_id"].dataType.simpleString()
    least = least_agreeing(similarity)

    def compare_with_first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = None
        for batch in batches:
            near = []
            for is_first, shingles in zip(batch.column("is_first").to_pylist(), batch.column("shingles").to_pylist()):
                if is_first:
                    first = shingles
                near.append(not is_first and _similarity(first, shingles, shared.value) >= similarity)
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    def choose(cell: pa.Table) -> pa.Table:
        draws = np.frombuffer(b"".join(cell.column("draws").to_pylist()), np.uint16).reshape(-1, BANDS * ROWS)
        groups, blocks = (cell.column(c).to_numpy() for c in ("group", "block"))
        return cell.select(["cell", "doc_id", "digest"]).filter(pa.array(_may_have_partner(draws, groups, blocks, cell.column("band")[0].as_py(), least)))

    def compare(cell: pa.Table) -> pa.Table:
        a, b = _near_pairs(cell.column("shingles").to_pylist(), shared.value, similarity)
        ids = cell.column("doc_id")
        return pa.table({"a": ids.take(pa.array(a, pa.int64())), "b": ids.take(pa.array(b, pa.int64()))})

    distinct = stored(signed.groupBy("digest").agg(F.min(F.struct("doc_id", "keys", "draws", "size")).alias("text")).select("digest", "text.*"))
    equal = spread_join(signed.select("digest", F.col("doc_id").alias("a")), distinct.select("digest", F.col("doc_id").alias("b")), ["digest"], "a").where("a != b").select("a", "b")
    members = _bucket_members(distinct)
    sets = signed.select("doc_id", "digest", "shingles")

    nearest = stored(_nearest_representatives(members, least))
    stars = spread_join(nearest, nearest.groupBy("b").agg(F.count("*").alias("n")), ["b"], "a")
    stars = stars.withColumn("part", F.pmod(F.xxhash64("a"), F.ceil(F.col("n") / _STAR)))
    # A short list of texts goes to all tasks, so that the shingle sets of all others stay where they are.
    rows = bounded_broadcast(stored(stars.select("b", "part", F.lit(False).alias("is_first"), "a.*").union(stars.select("b", "part", F.lit(True), "b.*").distinct())))
    with_sets = rows.join(sets, ["doc_id", "digest"]).select(F.col("doc_id").alias("a"), F.col("b.doc_id").alias("b"), F.col("b.digest").alias("star"), "part", "is_first", "shingles")
    in_order = with_sets.repartition("b", "star", "part").sortWithinPartitions("b", "star", "part", F.desc("is_first"))
    groups = stored(components(in_order.mapInArrow(compare_with_first, f"a {id_type}, b {id_type}")))

    chosen = bounded_broadcast(stored(_blocks(members, groups).groupBy("cell").applyInArrow(choose, f"cell long, doc_id {id_type}, digest long")))
    more = chosen.join(sets, ["doc_id", "digest"]).select("cell", "doc_id", "shingles").groupBy("cell").applyInArrow(compare, f"a {id_type}, b {id_type}")
    return equal.union(groups.toDF("a", "b")).union(more)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``doc_id``, ``class_id`` (the smallest id of its group) and ``kept`` (whether that is its own).

    Documents are in one group if links of the given similarity connect them. Texts
    without words, NULL ones among them, are similar to nothing. Rows with the same
    id share a group; a row without an id is its own. Other columns are ignored.
    """
    groups = components(near_duplicate_links(docs, similarity, id_col, text_col))
    joined = docs.select(F.col(id_col).alias("doc_id")).join(groups.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    class_id = F.coalesce("component", "doc_id")
    return joined.select("doc_id", class_id.alias("class_id"), class_id.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_classes(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
