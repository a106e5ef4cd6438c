"""Word and phrase hashes of whole batches of texts, computed with numpy on Arrow's buffers.

Texts are taken as UTF-8 bytes. A word is a run of word bytes; each word and each
phrase of k words gets a 64-bit hash that depends on its bytes alone, so equal
phrases have equal hashes in every task.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RANDOM = np.random.default_rng(20240229)
_BYTE_CODES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)


class _Cache(dict):
    """Tables that each process makes for itself: sent to another one, it arrives empty."""

    def __reduce__(self):
        return _Cache, ()


_powers = _Cache()
#: Longest table that a process keeps; one for a longer text is made anew.
_KEPT = 1 << 21


def _power_table(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64; grown by doubling."""
    table = _powers.get(base)
    if table is None or len(table) <= n:
        table = np.ones(1, np.uint64)
        while len(table) <= n:
            table = np.concatenate([table, table * np.uint64(pow(base, len(table), 2**64))])
        if len(table) <= _KEPT:
            _powers[base] = table
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all others (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _word_bytes(letters_and_digits: bool) -> np.ndarray:
    """The code of each byte, 0 for one that parts words."""
    codes = _BYTE_CODES.copy()
    if letters_and_digits:  # digits, letters (A-Z as a-z) and all beyond ASCII
        codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
        for first, last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
            codes[first : last + 1] = 0
    else:
        codes[0x20] = 0
        codes[0x09:0x0E] = 0
    return codes


#: Runs of anything but ASCII white space, case kept.
UNSPACED = _word_bytes(False)
#: Runs of letters, digits and characters beyond ASCII; A-Z count as a-z.
ALPHANUMERIC = _word_bytes(True)


class Words:
    """The words of some texts: ``hashes``, byte positions ``starts`` and ``ends`` in ``data``, and ``first``, the number of each text's first word (one more entry ends the last text)."""

    def __init__(self, texts: pa.Array, codes: np.ndarray = ALPHANUMERIC):
        texts = texts.cast(pa.large_string())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(texts) + 1 + texts.offset)[texts.offset :] if len(texts) else np.zeros(1, np.int64)
        raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
        self.data = raw[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]
        inside = (codes != 0)[self.data]
        n = len(inside)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        edges = self.bounds[:-1][self.bounds[:-1] < n]
        begins[edges] = inside[edges]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        edges = self.bounds[1:][self.bounds[1:] > 0] - 1
        last[edges] = inside[edges]
        self.starts = np.flatnonzero(begins)
        self.ends = np.flatnonzero(last) + 1
        self.first = np.searchsorted(self.starts, self.bounds)
        self.hashes = np.empty(len(self.starts), np.uint64)
        # Some texts at a time: this takes many times the memory of their bytes.
        cuts = np.unique(np.append(np.searchsorted(self.bounds, np.arange(0, n, 1 << 20)), len(self.bounds) - 1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            begin, size = self.bounds[a], self.bounds[b] - self.bounds[a]
            sums = np.zeros(size + 1, np.uint64)
            np.cumsum(codes[self.data[begin : begin + size]] * _power_table(_BASE, size)[:size], out=sums[1:])
            own = slice(self.first[a], self.first[b])
            starts, ends = self.starts[own] - begin, self.ends[own] - begin
            self.hashes[own] = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, size)[starts])

    def __len__(self) -> int:
        return len(self.starts)

    @property
    def texts(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def phrases(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Where a phrase of ``k`` words of one text begins, as word numbers, and the phrases' hashes."""
        n = len(self.hashes)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.hashes * _power_table(_BASE, n)[:n], out=sums[1:])
        at = np.flatnonzero(np.arange(n) + k <= np.repeat(self.first[1:], np.diff(self.first)))
        return at, mix((sums[at + k] - sums[at]) * _power_table(_BASE_INVERSE, n)[at] + np.uint64(k))


def portions(batch: pa.RecordBatch | pa.Table, column: str = "text", most_bytes: int = 1_000_000) -> Iterator[pa.RecordBatch]:
    """Cut a batch into consecutive ones of about ``most_bytes`` of text, to bound memory; a longer text comes alone."""
    for part in [batch] if isinstance(batch, pa.RecordBatch) else batch.to_batches():
        sizes = pa.compute.fill_null(pa.compute.binary_length(part.column(column)), 0).to_numpy(zero_copy_only=False)
        cuts, total = [0], 0
        for i, size in enumerate(sizes):
            if total and total + size > most_bytes:
                cuts.append(i)
                total = 0
            total += int(size)
        for start, end in zip(cuts, [*cuts[1:], part.num_rows]):
            if end > start:
                yield part.slice(start, end - start)
