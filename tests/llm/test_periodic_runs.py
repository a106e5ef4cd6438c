"""Runs of repeated words against a search by definition. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest

from pricepanel.llm.periodic_runs import periodic_runs, run_report, runs_of


def runs_by_definition(words: list) -> list[tuple[int, int, int]]:
    """Start, length and period of all runs, from every period's longest stretches."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = None
        for i in range(len(words) - period + 1):
            same = i + period < len(words) and words[i] == words[i + period]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i + period - start
                shorter = any(all(words[x] == words[x + q] for x in range(start, start + length - q)) for q in range(1, period))
                if length >= max(6, 4 * period) and not shorter:
                    found.append((start, length, period))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_random_words():
    rng = random.Random(4)
    for _ in range(400):
        texts, letters = [], rng.randint(1, 4)
        for _ in range(rng.randint(1, 4)):
            words = rng.choices(range(letters), k=rng.randint(0, 15))
            for _ in range(rng.randint(0, 3)):
                unit = rng.choices(range(letters), k=rng.randint(1, 11))
                words += (unit * 8)[: rng.randint(1, 7 * len(unit))]
            texts.append(words)
        want, first = [], 0
        for words in texts:
            want += [(start + first, length, period) for start, length, period in runs_by_definition(words)]
            first += len(words)
        got = runs_of(np.array([w for t in texts for w in t], np.int64), np.repeat(np.arange(len(texts)), [len(t) for t in texts]), 6, 4)
        assert [tuple(r) for r in got.tolist()] == want, texts


def test_texts(spark):
    tail = " ".join(["one two three"] * 5)
    texts = [
        (1, f"start  {tail}\tone end "),
        (2, f"start  {tail}\tone end "),
        (3, None),
        (4, ""),
        (5, " \n "),
        (6, "no " * 5),
        (7, "no " * 6 + "É" * 3),
        (8, " ".join(f"w{i % 4001}" for i in range(50_000))),
        (None, "a b " * 4),
    ]
    docs = spark.createDataFrame([(i, t, "x", "x") for i, t in texts], "doc_id long, text string, runs string, collapsed string").repartition(2)
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    reports = {r.doc_id: r for r in run_report(docs).collect()}
    assert len(found) == len(reports) == len(texts)
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = [(0, 50_000, 4001)] if doc_id == 8 else runs_by_definition(words)
        dropped = {i for start, length, period in want for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in dropped)
        assert [tuple(r) for r in found[doc_id].runs] == want
        assert found[doc_id].collapsed == kept
        report = reports[doc_id]
        assert (report.n_runs, report.collapsed_sha256) == (len(want), hashlib.sha256(kept.encode()).hexdigest())
        assert report.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in want).encode()).hexdigest()
    assert (reports[1].start, reports[1].length, reports[1].period, reports[1].exponent_milli) == (1, 16, 3, 5333)
    assert reports[4].start is None and reports[4].exponent_milli is None
    assert periodic_runs(docs.limit(0)).count() == 0


def test_fewer_repeats_are_refused(spark):
    with pytest.raises(ValueError):
        periodic_runs(spark.createDataFrame([(1, "a")], "doc_id long, text string"), least_repeats=3)
