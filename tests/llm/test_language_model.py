from __future__ import annotations

import random
from collections import Counter
from math import log10

import pytest

from quotepanel.llm import language_model as lm
from tests.llm.texts import DOCUMENTS, documents


def split(text):
    return (text or "").encode().lower().split() + [b"\n"]  # for bytes, both know ASCII only


class Plain:
    """The same model from dictionaries."""

    def __init__(self, texts):
        self.words = Counter(w for t in texts for w in split(t))
        self.pairs = Counter(p for t in texts for p in zip([b"\n", *split(t)], split(t)))
        self.total = sum(self.words.values())
        self.preceding, self.following = Counter(w for _, w in self.pairs), {}
        for (u, _), n in self.pairs.items():
            self.following.setdefault(u, Counter())[min(n, 3)] += 1
        self.d, self.e = (lm._discounts([list(x.values()).count(i) for i in (1, 2, 3, 4)]) for x in (self.pairs, self.preceding))
        self.left = sum(self.e[min(n, 3)] for n in self.preceding.values()) / len(self.pairs) if self.pairs else 1

    def chance(self, u, w):
        a = self.preceding[w]
        alone = (a - self.e[min(a, 3)]) / max(len(self.pairs), 1) + self.left / (len(self.words) + 1)
        if u not in self.words:
            return alone
        n = self.pairs[u, w]
        passed = sum(self.d[i] * k for i, k in self.following[u].items())
        return (n - self.d[min(n, 3)] + passed * alone) / self.words[u]

    def figures(self, text):
        ws = split(text)
        base = sum(log10((self.words[w] + .1) / (self.total + .1 * (len(self.words) + 1))) for w in ws)
        return len(ws), sum(w in self.words for w in ws), base, sum(log10(self.chance(*p)) for p in zip([b"\n", *ws], ws))


def made(n, seed=2):
    """Texts with a pattern between neighbours and one word that is a third of all."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words = [rng.randrange(60)]
        for _ in range(rng.randrange(80)):
            words.append(rng.choice([0, (words[-1] * 7 + 1) % 60, rng.randrange(400)]))
        texts.append(" ".join(f"W{w}" for w in words))
    return texts + ["", None, "  ", "\n W1\t w1\x0b", "é é É", "x\x1cy", texts[0], "a " * 5000]


@pytest.mark.parametrize("piece", [lm.PIECE, 300])
def test_scores_equal_a_plain_version(spark, monkeypatch, piece):
    texts, others = made(300), ["never seen", "w1 w2 never w3", *made(20, 9)]
    model = lm.train(documents(spark, texts))
    plain = Plain(texts)
    assert (model.tokens, model.words, model.pairs) == (plain.total, len(plain.words), len(plain.pairs)) and model.hot
    monkeypatch.setattr(lm, "PIECE", piece)
    made_here = [x for p in lm._pieces(texts + others) for x in zip(*lm._logs(model, p))]
    got = {r.doc_id: tuple(r[c] for c in ("n_tokens", "n_known", "base_score", "score")) for r in
           lm.score(documents(spark, texts + others), model).collect()}
    for i, text in enumerate(texts + others):
        assert got[i] == pytest.approx(plain.figures(text), rel=1e-6)
        assert got[i] == pytest.approx(made_here[i], rel=1e-6)


def test_probabilities_add_up_to_one(spark):
    plain = Plain(made(100))
    for u in [b"w0", b"w7", b"\n", b"never"]:
        assert sum(plain.chance(u, w) for w in [*plain.words, b"never"]) == pytest.approx(1)


def test_pairs_help_on_held_out_texts(spark):
    model = lm.train(documents(spark, made(400, 1)[:400]))
    rows = lm.score(documents(spark, made(50, 8)[:50]), model).collect()
    assert sum(r.score for r in rows) > 0.9 * sum(r.base_score for r in rows)


def test_nothing_to_learn_from_and_nothing_to_score(spark):
    docs = documents(spark, ["a b", None])
    model = lm.train(docs.limit(0))
    assert {(r.n_tokens, r.n_known, r.base_score, r.score) for r in lm.score(docs, model).collect()} == {(3, 0, 0, 0), (1, 0, 0, 0)}
    assert lm.score(docs.limit(0), lm.train(docs)).count() == 0


def test_job(spark, tmp_path):
    from zlib import crc32
    texts = made(200)
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    out = [crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    plain = Plain([t for t, x in zip(texts, out) if not x])
    for r in lm.language_model_job(spark, str(tmp_path)).collect():
        n, known, base, score = plain.figures(texts[r.doc_id])
        assert tuple(r)[1:5] == (out[r.doc_id], n, known, plain.total) and (r.base_score, r.score) == pytest.approx((base, score), rel=1e-6)
