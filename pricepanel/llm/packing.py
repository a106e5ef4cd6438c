"""Packing of documents into training sequences along a space-filling curve.

A document's words are hashed to a vector, which is projected to a few
dimensions. The Hilbert curve through those dimensions gives one sort key, under
which documents with similar words are neighbours. Spark range-sorts the
documents by that key, and each task packs its stretch of the curve: documents
follow each other without a gap and are cut where a sequence is full. What is
left at the end of a stretch is cut into sequences of a power of two, so no
sequence needs padding.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricepanel.llm.words import Words, portions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Hashed word counts, the dimensions they are projected to, and the bits kept of each.
_BUCKETS, _DIMENSIONS, _BITS = 256, 4, 12


def hilbert_key(points: np.ndarray, bits: int) -> np.ndarray:
    """Position along the Hilbert curve of points with whole coordinates below 2 ** bits."""
    x = points.astype(np.int64).T.copy()
    for b in range(bits - 1, 0, -1):
        low = (1 << b) - 1
        for i in range(len(x)):
            flip = (x[i] >> b & 1).astype(bool)
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(flip, low, swap)
            x[i] ^= swap
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    turn = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    x ^= turn
    key = np.zeros(x.shape[1], np.int64)
    for b in range(bits - 1, -1, -1):
        for row in x:
            key = key << 1 | (row >> b & 1)
    return key


def _curve_keys(texts: pa.Array) -> np.ndarray:
    words = Words(texts)
    cell = words.texts * _BUCKETS + (words.hashes >> np.uint64(56)).astype(np.int64)
    vectors = np.log1p(np.bincount(cell, minlength=len(texts) * _BUCKETS).reshape(len(texts), _BUCKETS))
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    projection = np.random.default_rng(7).standard_normal((_BUCKETS, _DIMENSIONS))
    places = np.clip((vectors @ projection + 4) / 8, 0, 1) * (2**_BITS - 1)
    return hilbert_key(places, _BITS)


def _add_curve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in portions(batch):
            yield part.append_column("curve", pa.array(_curve_keys(part.column("text"))))


def _gathered(values: np.ndarray, lengths: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Entries ``rows`` of lists that lie behind each other in ``values``, and where each begins (one more ends the last)."""
    n = lengths[rows]
    edges = np.concatenate([[0], np.cumsum(n)])
    starts = np.cumsum(lengths) - lengths
    return values[np.repeat(starts[rows] - edges[:-1], n) + np.arange(edges[-1])], edges


#: New words that are encoded at a time. As Python lists, ids take many times the memory that they do in arrays.
_WORDS_AT_A_TIME = 20_000

#: A word of letters up to the Latin ones, all but one of which have one lower-case letter each, and signs behind it.
_LETTERS_AND_SIGNS = r"^(?P<letters>[A-Za-z\x{AA}\x{B5}\x{BA}\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{24F}]*)(?P<signs>[!-&(-/:-@\[-`{-~]*)$"


class _Spelling(dict):
    """How the tokenizer's model spells each character, by code point."""

    def __init__(self, tokenizer):
        self.split = tokenizer.pre_tokenizer.pre_tokenize_str

    def __missing__(self, code: int) -> str:
        self[code] = "".join(part for part, _ in self.split(chr(code)))
        return self[code]


class WordEncoder:
    """Token ids of whole texts, where each word between blanks is encoded once.

    The tokenizer ignores case, parts words at white space and letters from signs,
    and no rule of it looks across. So a text's ids are those of its words in a row, and a
    word's are those of its letters and of the signs behind them. Letters go straight to
    the tokenizer's model; words of any other form it encodes whole.
    """

    def __init__(self, tokenizer_json: str, most_words: int = 200_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.most_words = Tokenizer.from_str(tokenizer_json), most_words
        self.spelling = _Spelling(self.tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.known = pa.array([], pa.large_string())
        self.ids, self.lengths = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def _encode_letters(self, words: list[str]) -> list[list[int]]:
        tokenize, spelling = self.tokenizer.model.tokenize, self.spelling
        return [[token.id for token in tokenize(w if w.isascii() else w.translate(spelling))] for w in words]

    def _encode_whole(self, words: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]

    def _learn(self, words: pa.Array) -> None:
        parts = pc.extract_regex(words, _LETTERS_AND_SIGNS)
        other = parts.is_null().to_numpy(zero_copy_only=False)
        letters, signs = (pc.struct_field(parts.drop_null(), i).dictionary_encode() for i in (0, 1))
        lower = pc.utf8_lower(letters.dictionary).dictionary_encode()
        found = self._encode_letters(lower.dictionary.to_pylist())
        number = np.zeros((len(words), 2), np.int64)
        number[~other, 0] = lower.indices.to_numpy()[letters.indices.to_numpy()]
        number[~other, 1] = signs.indices.to_numpy() + len(found)
        found += self._encode_whole(signs.dictionary.to_pylist())
        number[other, 0] = np.arange(other.sum()) + len(found)
        found += self._encode_whole(words.filter(parts.is_null()).to_pylist())
        number[other, 1] = len(found)
        found.append([])
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        ids, edges = _gathered(np.fromiter(chain.from_iterable(found), np.uint32, lengths.sum()), lengths, number.ravel())
        self.known = pa.concat_arrays([self.known, words])
        self.ids, self.lengths = np.concatenate([self.ids, ids]), np.concatenate([self.lengths, np.diff(edges[::2])])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each followed by ``end_id``, and where each text's ids begin (one more entry ends the last)."""
        lines = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), "\n", " ")
        split = pc.split_pattern(lines, " ")
        bounds = split.offsets.to_numpy() - split.offsets[0].as_py()
        coded = split.flatten().dictionary_encode()
        if len(self.known) > self.most_words:
            self._forget()
        number = pc.index_in(coded.dictionary, value_set=self.known)
        new = number.is_null()
        number = pc.fill_null(number, -1).to_numpy().astype(np.int64)
        if (number < 0).any():
            number[number < 0] = len(self.known) + np.arange((number < 0).sum())
            words = coded.dictionary.filter(new)
            for start in range(0, len(words), _WORDS_AT_A_TIME):
                self._learn(words.slice(start, _WORDS_AT_A_TIME))
        row = np.insert(number[coded.indices.to_numpy()], bounds[1:], len(self.lengths))
        ids, edges = _gathered(np.append(self.ids, np.uint32(end_id)), np.append(self.lengths, 1), row)
        return ids, edges[bounds + np.arange(len(bounds))]


def _powers_of_two(n: int) -> list[int]:
    return [1 << b for b in range(n.bit_length() - 1, -1, -1) if n >> b & 1]


def _pieces(docs: list[tuple], lengths: list[int], number: int) -> tuple[list[tuple], list[tuple]]:
    """Cut ``docs``, rows of (id, start, ids, all tokens), into sequences of the given lengths, numbered from ``number``. Returns the pieces and the rows that are left."""
    edges = np.concatenate([[0], np.cumsum([len(d[2]) for d in docs])])
    ends = np.cumsum(lengths)
    cuts = np.unique(np.concatenate([edges[edges < ends[-1]], ends]))
    doc = np.searchsorted(edges, cuts[:-1], "right") - 1
    sequence = np.searchsorted(ends, cuts[:-1], "right")
    out = []
    for a, b, d, s in zip(cuts[:-1].tolist(), cuts[1:].tolist(), doc.tolist(), sequence.tolist()):
        doc_id, start, ids, n = docs[d]
        first = a - int(edges[d])
        out.append((doc_id, start + first, b - a, ids[first : first + b - a].tobytes(), n, number + s, a - int(ends[s] - lengths[s])))
    last = int(doc[-1])
    doc_id, start, ids, n = docs[last]
    used = int(ends[-1] - edges[last])
    return out, [(doc_id, start + used, ids[used:].copy(), n)][: len(ids) - used] + docs[last + 1 :]


def packed_sequences(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document in a sequence.

    Columns: ``doc_id``, ``start`` (the document's ids before the piece),
    ``length``, ``ids`` (unsigned little-endian 32-bit integers), ``doc_tokens``
    (with the end id), ``sequence_id`` and ``offset`` (within the sequence).
    NULL and empty texts are packed as their end id alone. Every row is packed,
    repeated ones too; other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer = spark.sparkContext.broadcast(tokenizer_json)
    id_type = docs.schema[id_col].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, open_docs, number = WordEncoder(tokenizer.value), [], TaskContext.get().partitionId() << 36
        types: list[pa.DataType] = []

        def rows(found: list[tuple]) -> pa.RecordBatch:
            return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*found), types)], names=names)

        for batch in batches:
            types = [batch.schema.field("doc_id").type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            for part in portions(batch):
                ids, at = encoder.encode(part.column("text"), end_id)
                pa.default_memory_pool().release_unused()  # workers of an executor share its memory
                open_docs += [(d, 0, ids[a:b], b - a) for d, a, b in zip(part.column("doc_id").to_pylist(), at[:-1].tolist(), at[1:].tolist())]
                full = sum(len(d[2]) for d in open_docs) // length
                if full:
                    found, open_docs = _pieces(open_docs, [length] * full, number)
                    number += full
                    yield rows(found)
        if open_docs:
            yield rows(_pieces(open_docs, _powers_of_two(sum(len(d[2]) for d in open_docs)), number)[0])

    keyed = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(_add_curve, f"doc_id {id_type}, text string, curve long")
    along = keyed.repartitionByRange("curve", "doc_id").sortWithinPartitions("curve", "doc_id").select("doc_id", "text")
    return along.mapInArrow(pack, f"doc_id {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; each piece's ids as a checksum."""
    return packing_report(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_dir)


def packing_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of the documents lies, with the CRC-32 of its ids instead of the ids."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = packed_sequences(docs, file.read())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
