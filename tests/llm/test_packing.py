from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotepanel.llm import packing as pk
from tests.conftest import data_dir
from tests.llm.texts import documents, prose


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(pk.default_tokenizer())


def check(rows, texts, tokenizer, capacity):
    """Pieces are the documents' ids in order, and fill each sequence from 0 without a gap."""
    by_text, sequences = {}, {}
    for r in rows:
        by_text.setdefault(r.doc_id, []).append(r)
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for key, text in texts.items():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        parts = [ids[i:i + capacity] for i in range(0, len(ids), capacity)]
        got = sorted(by_text[key], key=lambda r: r.piece)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in got] == [
            (i, i * capacity, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in enumerate(parts)], key
    for held in sequences.values():
        held.sort()
        ends = np.cumsum([n for _, n in held])
        assert [at for at, _ in held] == [0, *ends[:-1]] and ends[-1] <= capacity
    return len(sequences)


def test_the_sample_is_packed_tightly(spark, tokenizer):
    docs = spark.read.parquet(data_dir("sf0.01") + "/documents.parquet").select("doc_id", "text")
    rows = pk.pack(pk.token_pieces(docs, pk.default_tokenizer())).collect()
    number = check(rows, {r.doc_id: r.text for r in docs.collect()}, tokenizer, pk.CAPACITY)
    assert number <= 1.02 * sum(r.length for r in rows) / pk.CAPACITY + 1


def test_odd_texts(spark, tokenizer):
    rng = random.Random(9)
    texts = ["", None, "", " \t\r\n ", "It's don't DON'T 'S", "a\x1cb\x85c\xa0d", "Ünï ß ÀÉ. ªº, x.. ,. 1,5.", "éa ́b Å İI ΣΣ",
             "<|endoftext|> x<|startoftext|>", "\U0001f600 漢字 кот.", "x" * 5000, prose(rng, 30_000), *[prose(rng, 5)] * 50]
    docs = documents(spark, texts, extra=[(None, "null id", None, None, None)]).drop("n_chars")
    rows = pk.pack(pk.token_pieces(docs, pk.default_tokenizer(), capacity=512), capacity=512).collect()
    assert {r.lang for r in rows if r.doc_id is None} == {None}
    check(rows, {**dict(enumerate(texts)), None: "null id"}, tokenizer, 512)


def test_plans_use_every_document_once():
    rng = np.random.default_rng(1)
    for capacity in (16, 300, 4096):
        for high in (2, 50, 5000):
            counts = np.where(rng.random(capacity + 1) < 0.3, rng.integers(0, high, capacity + 1), 0)
            counts[0] = 0
            places = pk.plan_places(counts)
            tokens, used = int(counts @ np.arange(capacity + 1)), np.zeros(capacity + 1, np.int64)
            plan = pk.Plan(counts)
            plan.fit()
            plan.fill()
            plan.places()
            for number, held in plan.groups:
                assert sum(n * k for n, k in held) <= capacity
                for n, k in held:
                    used[n] += number * k
            assert (used == counts).all() and len(places) >= np.count_nonzero(counts)
            least = max(tokens / capacity, counts[capacity // 2 + 1:].sum())
            assert sum(n for n, _ in plan.groups) <= 1.1 * least + 3


def test_least_squares_has_no_better_direction():
    rng = np.random.default_rng(2)
    a, b = rng.random((12, 30)), rng.random(12)
    x = pk.non_negative_least_squares(a, b)
    slope = a.T @ (a @ x - b)
    assert (x >= 0).all() and (slope > -1e-6).all() and np.abs(slope[x > 0]).max(initial=0) < 1e-6


def test_no_rows(spark):
    assert pk.pack(pk.token_pieces(documents(spark, []), pk.default_tokenizer())).count() == 0
