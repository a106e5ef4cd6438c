"""The streaming encoder against the tokenizers library, and exact round trips. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from pricepanel.llm.byte_pairs import BytePairs, TextEncoder, decoded_texts, encoded_texts, token_report

TEXTS = [
    (1, "The price isn't 12,50 €; it's 1.234!"),
    (2, "The price isn't 12,50 €; it's 1.234!"),
    (3, None),
    (4, ""),
    (5, "  two  blanks \n\n\t and　wide ones \r\n "),
    (6, "before<|endoftext|> after <|endoftext|>"),
    (7, "ab" * 40_000 + " " * 3_000 + "=" * 5_000),
    (8, "letters of new scripts: a՘b \U000323b0x Ᲊ été Ärger 北京 😀👍🏽 é"),
    (None, "no id"),
]


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_ids_and_texts_equal_those_of_the_library(spark, tokenizer_json):
    library = Tokenizer.from_str(tokenizer_json)
    docs = spark.createDataFrame([(i, t, "x") for i, t in TEXTS], "doc_id long, text string, ids string").repartition(3)
    rows = decoded_texts(encoded_texts(docs, tokenizer_json), tokenizer_json).collect()
    found = {r.doc_id: (np.frombuffer(r.ids, "<u4").tolist(), r.text) for r in rows}
    assert len(rows) == len(TEXTS)
    for doc_id, text in TEXTS:
        want = library.encode(text or "", add_special_tokens=False).ids
        assert found[doc_id] == (want, library.decode(want, skip_special_tokens=False)), doc_id
        assert found[doc_id][1] == (text or "")
    assert token_report(docs.limit(0), tokenizer_json).count() == 0


def test_random_texts(tokenizer_json):
    library, encoder, rng = Tokenizer.from_str(tokenizer_json), TextEncoder(tokenizer_json), random.Random(1)
    parts = [*map(chr, range(32, 127)), " ", " ", "the", "ing", "é", "à", "ß", " ", "\x85", "\x1c", "<|endoftext|>", "'ll", "\n", "北", "😀"]
    texts = ["".join(rng.choices(rng.sample(parts, rng.randint(1, 8)), k=rng.randint(0, 60))) for _ in range(3000)]
    got = encoder.encode(pa.array(texts)).to_pylist()
    assert [np.frombuffer(x, "<u4").tolist() for x in got] == [x.ids for x in library.encode_batch(texts, add_special_tokens=False)]


def test_emitted_ids_never_change_and_little_is_held(tokenizer_json):
    pairs, rng = BytePairs(tokenizer_json), random.Random(2)
    assert 0 < pairs.lookahead < 1000
    for _ in range(60):
        data = "".join(rng.choices(rng.sample(["a", "aa", "==", "=", "----", "-", "ab", "ing", "in", "the", "  "], 3), k=700)).encode()
        step, used, emitted = rng.randint(1, 300), 0, 0
        out = []

        def chunks():
            nonlocal used
            for i in range(0, len(data), step):
                used = min(i + step, len(data))
                yield data[i : i + step]

        for ids in pairs.stream(chunks()):
            out += ids
            emitted += sum(len(pairs.bytes_of[i]) for i in ids)
            assert used - emitted <= pairs.lookahead + max(map(len, pairs.bytes_of))
        assert out == pairs.merged(data)


def test_bytes_that_are_no_text(tokenizer_json):
    library, pairs, rng = Tokenizer.from_str(tokenizer_json), BytePairs(tokenizer_json), random.Random(3)
    for _ in range(500):
        ids = [rng.randrange(256) if rng.random() < 0.7 else rng.randrange(50_257) for _ in range(rng.randint(0, 12))]
        assert "".join(pairs.text(ids)) == library.decode(ids, skip_special_tokens=False)
