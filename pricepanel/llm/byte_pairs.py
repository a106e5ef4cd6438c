"""Byte-pair encoding as a streaming transducer, and decoding back to text.

Byte-pair encoding merges neighbouring tokens in the order of a list. A later
byte can change an earlier token only through a chain of merges, each of which
comes later in the list than the one before it and reaches one token further to
the left. The longest such chain bounds how far ahead an encoder has to look. So
tokens that end before that many last bytes are final: they are emitted, and the
encoder holds no more than the bytes behind them, however long a text is.
"""

from __future__ import annotations

import codecs
import heapq
import json
import os
import sys
import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pricepanel.llm.words import portions

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: How a byte-level tokenizer parts a text before it merges bytes.
PIECES = r" ?\p{L}+|'(?:[stmd]|re|ve|ll)| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Bytes of a long piece given to the encoder at once; bytes of a short piece, how many of them are encoded together, and how many are remembered.
_STEP, _SHORT, _TOGETHER, _MOST = 1024, 32, 20_000, 600_000
_NO_MERGE = 1 << 40
#: Bytes with which no white space begins, visible ASCII characters, and first bytes of two-byte characters that are no white space.
_BYTES = np.arange(256)
_NO_SPACE_BEGINS = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])
_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_TWO_BYTES = (_BYTES >= 0xC3) & (_BYTES < 0xE0)
_STOPS, _LETTERS = (np.isin(_BYTES, list(x.encode())) for x in (".,;:!?", "abcdefghijklmnopqrstuvwxyz"))


def _letters() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for: visible Latin-1 characters are their own byte, the others follow from 256 on."""
    visible = [b for b in range(256) if 0x21 <= b <= 0x7E or b >= 0xA1 and b != 0xAD]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairs:
    """The merges of a byte-level tokenizer file: bytes to ids in a stream, and ids to bytes."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        split, model = config["pre_tokenizer"], config["model"]
        if config["normalizer"] or split["type"] != "ByteLevel" or split["add_prefix_space"] or not split["use_regex"] or model["type"] != "BPE" or model["ignore_merges"]:
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        if any(" " in t["content"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in config["added_tokens"]):
            raise ValueError("special tokens must be plain and have no blanks")
        letters, vocab = _letters(), model["vocab"]
        self.special = {t["content"]: t["id"] for t in config["added_tokens"]}
        self.bytes_of: list[bytes] = [b""] * (1 + max([*vocab.values(), *self.special.values()]))
        for token, i in vocab.items():
            self.bytes_of[i] = token.encode() if token in self.special else bytes(letters[c] for c in token)
        for token, i in self.special.items():
            self.bytes_of[i] = token.encode()
        self.first = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.merges = {(vocab[a], vocab[b]): (rank, vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        table = np.array(sorted((a << 32 | b, rank, both) for (a, b), (rank, both) in self.merges.items()), np.int64).reshape(-1, 3)
        self.keys, self.ranks, self.results = table[:, 0], table[:, 1], table[:, 2]
        self.lookahead = self._sufficient_lookahead()

    def _sufficient_lookahead(self) -> int:
        """How many bytes before the end of a text may still be merged otherwise when more follows.

        Where two texts differ from some border on, only a merge across that border can
        move it to the left, by the merge's left token. Its right token then begins with the
        left token of the merge that moved the border before, which is earlier in the list.
        """
        begins: dict[int, list[int]] = {}
        reach: dict[int, int] = {}
        for (left, right), (_, both) in self.merges.items():
            at, far = [right], 0
            while at:
                token = at.pop()
                far = max(far, reach.get(token, 0))
                at += begins.get(token, [])
            reach[left] = max(reach.get(left, 0), far + len(self.bytes_of[left]))
            begins.setdefault(both, []).append(left)
        return max(reach.values(), default=0)

    def merged(self, data: bytes) -> list[int]:
        """Ids of ``data`` as a whole: always the earliest merge in the list, the leftmost first."""
        ids = [self.first[b] for b in data]
        n = len(ids)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        merges = self.merges
        queue = [(m[0], i, pair, m[1]) for i, pair in enumerate(zip(ids, ids[1:])) if (m := merges.get(pair))]
        heapq.heapify(queue)
        while queue:
            _, i, (a, b), both = heapq.heappop(queue)
            j = after[i]
            if ids[i] != a or j >= n or ids[j] != b:
                continue
            ids[i], ids[j] = both, -1
            k = after[i] = after[j]
            if k < n:
                before[k] = i
                if m := merges.get((both, ids[k])):
                    heapq.heappush(queue, (m[0], i, (both, ids[k]), m[1]))
            h = before[i]
            if h >= 0 and (m := merges.get((ids[h], both))):
                heapq.heappush(queue, (m[0], h, (ids[h], both), m[1]))
        return [i for i in ids if i >= 0]

    def _looked_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank (a very large one where there is no merge) and result of each pair of ids."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], _NO_MERGE), self.results[at]

    def merged_short(self, pieces: list[bytes]) -> list[bytes]:
        """The ids of many short pieces, as little-endian integers. All pieces take their next merge at the same time."""
        n, rows = np.array([len(p) for p in pieces]), np.arange(len(pieces))
        width = max(n.max(initial=0), 1)
        data = np.frombuffer(b"".join(p.ljust(width + 1, b"\0") for p in pieces), np.uint8).reshape(len(pieces), width + 1)
        ids = np.where(np.arange(width + 1) < n[:, None], np.array(self.first)[data], -1)
        after = np.tile(np.arange(1, width + 2), (len(pieces), 1))
        before = after - 2
        rank, both = self._looked_up(ids[:, :-1], ids[:, 1:])
        while True:
            i = rank[rows].argmin(1)
            going = rank[rows, i] < _NO_MERGE
            rows, i = rows[going], i[going]
            if not len(rows):
                break
            j = after[rows, i]
            k = after[rows, j]
            ids[rows, i], ids[rows, j] = both[rows, i], -1
            after[rows, i], before[rows, k], rank[rows, j] = k, i, _NO_MERGE
            rank[rows, i], both[rows, i] = self._looked_up(ids[rows, i], ids[rows, k])
            inner = i > 0
            r, h, i = rows[inner], before[rows, i][inner], i[inner]
            rank[r, h], both[r, h] = self._looked_up(ids[r, h], ids[r, i])
        left = ids >= 0
        flat, ends = ids[left].astype("<u4").tobytes(), np.cumsum(left.sum(1) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def stream(self, parts: Iterable[bytes]) -> Iterator[list[int]]:
        """Ids of all parts together, emitted as soon as no later byte can change them."""
        held = b""
        for part in parts:
            held += part
            final = len(held) - self.lookahead
            if final <= 0:
                continue
            ids = self.merged(held)
            ends = np.cumsum([len(self.bytes_of[i]) for i in ids])
            n = int(np.searchsorted(ends, final, "right"))
            if n:
                yield ids[:n]
                held = held[int(ends[n - 1]) :]
        yield self.merged(held)

    def text(self, ids: Iterable[int]) -> Iterator[str]:
        """The text of ``ids`` in parts. A character's bytes may be spread over tokens; bytes that are no character give U+FFFD."""
        state, ids = codecs.getincrementaldecoder("utf-8")("replace"), list(ids)
        for start in range(0, len(ids), 4096):
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, ids[start : start + 4096])))
        yield state.decode(b"", True)


class TextEncoder:
    """Token ids of many texts at once. It encodes each distinct word once and remembers those of recent texts.

    A blank between two characters that are no white space always begins a new piece, so the
    text from one such blank to the next has the same ids wherever it stands. So has that from a
    full stop, comma or the like after a letter.
    """

    def __init__(self, tokenizer_json: str):
        import regex
        from tokenizers import Tokenizer

        self.pairs, self.known = BytePairs(tokenizer_json), {}
        self.splitter = Tokenizer.from_str(tokenizer_json).pre_tokenizer
        self.pieces = regex.compile(PIECES).findall
        special = "|".join(regex.escape(t) for t in sorted(self.pairs.special, key=len, reverse=True))
        self.special = regex.compile(f"({special})" if special else "(?!)()")

    def _split(self, word: str) -> list[str]:
        """The pieces of a word, special tokens among them."""
        found = []
        for i, part in enumerate(self.special.split(word) if self.special.search(word) else [word]):
            if i % 2:
                found.append(part)
            elif part.isascii() or not any(unicodedata.category(c) == "Cn" for c in part if c > "\u0370"):
                found += self.pieces(part)
            else:  # which characters of newer Unicode versions are letters, only the tokenizer knows
                found += [part[a:b] for _, (a, b) in self.splitter.pre_tokenize_str(part)]
        return found

    def _learn(self, words: list[bytes]) -> None:
        split = [self._split(w.decode()) for w in words]
        ids = {t: np.array([i], "<u4").tobytes() for t, i in self.pairs.special.items()}
        coded = {p: p.encode() for pieces in split for p in pieces if p not in ids}
        short = sorted((p for p, data in coded.items() if len(data) <= _SHORT), key=len)
        for start in range(0, len(short), _TOGETHER):
            part = short[start : start + _TOGETHER]
            ids.update(zip(part, self.pairs.merged_short([coded[p] for p in part])))
        for p, data in coded.items():
            if len(data) > _SHORT:
                ids[p] = b"".join(np.array(x, "<u4").tobytes() for x in self.pairs.stream(data[a : a + _STEP] for a in range(0, len(data), _STEP)))
        self.known.update((w, b"".join(map(ids.__getitem__, pieces))) for w, pieces in zip(words, split))

    def encode(self, texts: pa.Array) -> pa.Array:
        """The ids of each text as little-endian 32-bit integers; NULL has none."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8)[: bounds[-1]] if data is not None and data.size else np.zeros(0, np.uint8)
        at = bounds[0] + np.flatnonzero(raw[bounds[0] :] == 0x20)
        at = at[(at > bounds[0]) & (at + 1 < bounds[-1])]
        at = at[_NO_SPACE_BEGINS[raw[at + 1]] & (_VISIBLE[raw[at - 1]] | _TWO_BYTES[raw[at - 2]] & (raw[at - 1] >= 0x80))]
        stops = 1 + bounds[0] + np.flatnonzero(_STOPS[raw[bounds[0] + 1 :]] & _LETTERS[raw[bounds[0] : -1]])
        cut = np.zeros(bounds[-1] + 1, bool)
        cut[bounds] = cut[at] = cut[stops] = True
        cuts = np.flatnonzero(cut)
        words = pa.Array.from_buffers(pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]).dictionary_encode()
        distinct = words.dictionary.to_pylist()
        if new := [w for w in distinct if w not in self.known]:
            self._learn(new)
        taken = pa.array([self.known[w] for w in distinct], pa.large_binary()).take(words.indices)
        ends = np.frombuffer(taken.buffers()[1], np.int64)[np.searchsorted(cuts, bounds)] if len(taken) else np.zeros(len(bounds), np.int64)
        if len(self.known) > _MOST:
            self.known = {}
        for w in new:
            if len(w) > _SHORT:
                self.known.pop(w, None)
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(ends), taken.buffers()[2] or pa.py_buffer(b"")])


def encoded_texts(docs: DataFrame, tokenizer_json: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``ids`` of every row: its whole text's token ids as little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Repeated rows stay, other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in batches:
            for part in portions(batch, most_bytes=4_000_000):
                yield pa.record_batch([part.column("doc_id"), encoder.encode(part.column("text")).cast(pa.binary())], names=["doc_id", "ids"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(encode, f"doc_id {id_type}, ids binary")


def decoded_texts(encoded: DataFrame, tokenizer_json: str) -> DataFrame:
    """The rows of ``encoded`` with the ``text`` that their ``ids`` stand for; special tokens are written out. NULL ids give an empty text."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer_json)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = BytePairs(shared.value)
        for batch in batches:
            for part in portions(batch, "ids", 2_000_000):
                texts = ["".join(pairs.text(np.frombuffer(i.as_py() or b"", "<u4").tolist())) for i in part.column("ids")]
                yield part.append_column("text", pa.array(texts, pa.string()))

    return encoded.mapInArrow(decode, StructType([*encoded.schema, StructField("text", StringType())]))


def token_report(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """Number and digest of each text's token ids, and the digest of the text that they decode to."""
    both = decoded_texts(encoded_texts(docs, tokenizer_json), tokenizer_json)
    return both.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents encoded with the byte-level vocabulary and decoded again."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return token_report(spark.read.parquet(f"{root}/documents.parquet"), file.read())
