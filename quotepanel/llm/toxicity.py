"""Toxicity scores from a small recurrent network over overlapping windows of words.

A word enters with what the labels say about it: how much more often it
stands in toxic than in clean documents, and the same for its character
trigrams, on average and at most.  A bidirectional gated recurrent network
reads windows of words, attention pools its states, and a document's score is
that of its worst window, calibrated on the labelled documents.

The network is trained in numpy on at most ``SAMPLE_PER_CLASS`` labelled
documents of each class.  Everything else covers all documents and all their
words.  A null or empty text is one empty window; labels that are null or
have no document are left out, and without labels of both classes every
score is the share of toxic labels; no rows give no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.shared import python_columns, read

SAMPLE_PER_CLASS = 2_000
WINDOW, STRIDE = 32, 16
HIDDEN = 8
INPUTS = 3
TRIGRAMS = 1 << 14
TOXIC_FROM = 0.3
#: Words whose inputs a worker keeps at a time, and windows that it scores at once.
KNOWN_WORDS = 200_000
BATCH = 4_096
WORD = re.compile(r"\w+")


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(np.clip(-x, -60, 60)))


def trigram_buckets(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of all words' character trigrams (with a blank at either end), and where each word's start."""
    body = np.frombuffer("".join(f" {w} " for w in words).encode("utf-32-le"), np.uint32)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    starts = np.cumsum(sizes + 2) - (sizes + 2)
    places = np.arange(int(sizes.sum())) + np.repeat(2 * np.arange(len(words)), sizes)
    mix = (body[places] * np.uint32(0x9E3779B1) ^ body[places + 1] * np.uint32(0x85EBCA77) ^ body[places + 2] * np.uint32(0xC2B2AE3D))
    return (mix * np.uint32(0x27D4EB2F) >> np.uint32(18)).astype(np.int64), starts - 2 * np.arange(len(words))


@dataclass
class Network:
    """Word statistics and the weights of the recurrent network."""

    word_odds: dict[str, float]
    trigram_odds: np.ndarray
    prior: float
    weights: dict[str, np.ndarray] = field(default_factory=dict)
    scale: tuple[float, float] = (1.0, 0.0)

    def __post_init__(self):
        rng = np.random.default_rng(3)
        if not self.weights:
            for way in "fb":
                self.weights |= {f"W{way}": rng.normal(0, 0.4, (INPUTS, 3 * HIDDEN)), f"c{way}": np.zeros(3 * HIDDEN),
                                 f"U{way}": rng.normal(0, 0.3, (HIDDEN, 3 * HIDDEN))}
            self.weights |= {"v": rng.normal(0, 0.3, 2 * HIDDEN), "w": rng.normal(0, 0.3, 2 * HIDDEN), "b": np.zeros(1)}

    @cached_property
    def scorer(self) -> "Scorer":
        return Scorer(self)

    def inputs(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros((0, INPUTS))
        buckets, starts = trigram_buckets(words)
        odds = self.trigram_odds[buckets]
        sizes = np.diff(np.append(starts, len(buckets)))
        own = np.fromiter((self.word_odds.get(w, 0.0) for w in words), float, len(words))
        return np.stack([own, np.add.reduceat(odds, starts) / sizes, np.maximum.reduceat(odds, starts)], axis=1)

    def run(self, x: np.ndarray, live: np.ndarray, kept: list | None = None) -> np.ndarray:
        """Logits of windows: x (windows, words, inputs), live (windows, words). ``kept`` gets what ``learn`` needs."""
        states = np.zeros((*live.shape, 2 * HIDDEN))
        for n, way in enumerate("fb"):
            gates, h = x @ self.weights[f"W{way}"] + self.weights[f"c{way}"], np.zeros((len(x), HIDDEN))
            for t in range(live.shape[1])[:: -1 if n else 1]:
                h = step(gates[:, t], h, self.weights[f"U{way}"], live[:, t, None], kept, (way, t))
                states[:, t, n * HIDDEN: (n + 1) * HIDDEN] = h
        share = np.exp(np.where(live, states @ self.weights["v"], -60))
        share /= share.sum(axis=1, keepdims=True)
        pooled = (share[:, :, None] * states).sum(axis=1)
        if kept is not None:
            kept.append((states, share, pooled))
        return pooled @ self.weights["w"] + self.weights["b"][0]

    def slopes(self, x: np.ndarray, live: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        """Gradient of the weighted log loss, back through attention and both directions in time."""
        kept: list = []
        off = (sigmoid(self.run(x, live, kept)) - toxic) * weight / weight.sum()
        states, share, pooled = kept.pop()
        out = {k: np.zeros_like(v) for k, v in self.weights.items()}
        out["w"], out["b"] = off @ pooled, off.sum(keepdims=True)
        to_pool = off[:, None] * self.weights["w"]
        to_share = states @ to_pool[:, :, None]
        to_logit = share * (to_share[:, :, 0] - (share * to_share[:, :, 0]).sum(axis=1, keepdims=True)) * live
        out["v"] = np.einsum("bt,bth->h", to_logit, states)
        to_states = share[:, :, None] * to_pool[:, None] + to_logit[:, :, None] * self.weights["v"]
        back = {way: np.zeros((len(x), HIDDEN)) for way in "fb"}
        for (way, t), h, z, r, c, u, on in reversed(kept):
            n = "fb".index(way)
            d = back[way] + to_states[:, t, n * HIDDEN: (n + 1) * HIDDEN]
            fresh = d * on
            new = fresh * (1 - z) * (1 - c * c)
            gate = np.concatenate([fresh * (h - c) * z * (1 - z), new * u * r * (1 - r), new], axis=1)
            inner = np.concatenate([gate[:, : 2 * HIDDEN], new * r], axis=1)
            back[way] = d * (1 - on) + fresh * z + inner @ self.weights[f"U{way}"].T
            out[f"U{way}"] += h.T @ inner
            out[f"W{way}"] += x[:, t].T @ gate
            out[f"c{way}"] += gate.sum(axis=0)
        return out


def step(gates: np.ndarray, h: np.ndarray, u: np.ndarray, live: np.ndarray, kept: list | None = None, at=None) -> np.ndarray:
    """One gated recurrent step; windows whose words have ended keep their state."""
    inner = h @ u
    both = sigmoid(gates[:, : 2 * HIDDEN] + inner[:, : 2 * HIDDEN])
    z, r, own = both[:, :HIDDEN], both[:, HIDDEN:], inner[:, 2 * HIDDEN:]
    c = 2 * sigmoid(2 * (gates[:, 2 * HIDDEN:] + r * own)) - 1
    if kept is not None:
        kept.append((at, h, z, r, c, own, live))
    return np.where(live, z * h + (1 - z) * c, h)


def windows_of(length: int) -> np.ndarray:
    """First words of the overlapping windows of a text; one for a short or empty text."""
    return np.arange(0, max(length - STRIDE, 1), STRIDE)


def _odds(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log odds of standing in toxic documents, drawn towards 0 by two standard errors."""
    raw = np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1))
    return np.sign(raw) * np.maximum(np.abs(raw) - 2 * np.sqrt(1 / (toxic + 0.5) + 1 / (clean + 0.5)), 0)


def train(texts: list[str | None], toxic: np.ndarray, weight: np.ndarray, epochs: int = 8) -> Network:
    """A network for labelled texts; ``weight`` is what each stands for among all labelled ones."""
    prior = float(toxic @ weight / weight.sum()) if len(texts) else 0.0
    docs = [words_of(t) for t in texts]
    by_word = [Counter(), Counter()]
    by_trigram = np.zeros((2, TRIGRAMS))
    for words, label in zip(docs, toxic):
        own = sorted(set(words))
        by_word[int(label)].update(own)
        by_trigram[int(label), np.unique(trigram_buckets(own)[0]) if own else []] += 1
    n_toxic, n_clean = int(toxic.sum()), int(len(toxic) - toxic.sum())
    seen = [w for w, n in (by_word[0] + by_word[1]).items() if n > 2]
    odds = _odds(np.array([by_word[1][w] for w in seen], float), np.array([by_word[0][w] for w in seen], float), n_toxic, n_clean)
    model = Network({w: o for w, o in zip(seen, odds.tolist()) if o}, _odds(by_trigram[1], by_trigram[0], n_toxic, n_clean), prior)
    if not n_toxic or not n_clean:
        return model

    rng, memory, count = np.random.default_rng(5), {k: (0.0, 0.0) for k in model.weights}, 0
    table, first = [], []
    for words in docs:  # the window to learn from: at first the one with the most telling words
        x = model.inputs(words)
        at = max(windows_of(len(words)), key=lambda i: np.abs(x[i: i + WINDOW, 0]).sum())
        first.append(int(at))
        table.append(x.astype(np.float32))
    for epoch in range(epochs):
        order = rng.permutation(len(docs))
        for part in np.array_split(order, max(1, len(order) // 100)):
            x, live = _batch(table, part, [first[i] for i in part])
            for k, slope in model.slopes(x, live, toxic[part], weight[part]).items():
                m, s = memory[k]
                memory[k] = m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope * slope
                model.weights[k] = model.weights[k] - 0.02 * (m / (1 - 0.9 ** (count + 1))) / (np.sqrt(s / (1 - 0.99 ** (count + 1))) + 1e-8)
            count += 1
        if epoch in (1, 4):  # then the one that the network finds worst
            first = [int(windows_of(len(t))[np.argmax(_all_windows(model, t))]) for t in table]
    worst = np.array([_all_windows(model, t).max() for t in table])
    model.scale = _calibrated(worst, toxic, weight)
    return model


def _batch(table: list[np.ndarray], docs, starts) -> tuple[np.ndarray, np.ndarray]:
    x, live = np.zeros((len(starts), WINDOW, INPUTS)), np.zeros((len(starts), WINDOW), bool)
    for row, (i, at) in enumerate(zip(docs, starts)):
        part = table[i][at: at + WINDOW]
        x[row, : len(part)], live[row, : len(part)] = part, True
    return x, live


def _all_windows(model: Network, x: np.ndarray) -> np.ndarray:
    starts = windows_of(len(x))
    return np.concatenate([model.run(*_batch([x], [0] * len(part), part)) for part in np.array_split(starts, -(-len(starts) // BATCH))])


def _calibrated(logits: np.ndarray, toxic: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression of the labels on the worst windows (Newton's method, slightly damped)."""
    x, at = np.stack([logits, np.ones(len(logits))], axis=1), np.array([1.0, 0.0])
    for _ in range(50):
        p = sigmoid(x @ at)
        slope = x.T @ ((p - toxic) * weight) + 1e-2 * (at - [1, 0])
        bend = (x * (weight * p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        at = at - np.clip(np.linalg.solve(bend, slope), -1, 1)
    return float(max(at[0], 0.05)), float(at[1])


class Scorer:
    """Scores texts in large batches of windows; words' inputs to the gates are computed once and kept."""

    def __init__(self, model: Network):
        self.model = model
        self.weights = {k: v.astype(np.float32) for k, v in model.weights.items()}
        self.clear()

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.gates = np.zeros((1, 6 * HIDDEN), np.float32)  # the last row is that of no word
        self.size = 0

    def learn(self, words: list[str]) -> None:
        fresh = list(dict.fromkeys(w for w in words if w not in self.known))
        if not fresh:
            return
        gates = np.concatenate([self.model.inputs(fresh) @ self.model.weights[f"W{way}"] + self.model.weights[f"c{way}"] for way in "fb"], axis=1)
        if self.size + len(fresh) >= len(self.gates):
            self.gates = np.concatenate([self.gates[: self.size], np.zeros((len(fresh) + self.size + 1000, 6 * HIDDEN), np.float32)])
        self.gates[self.size: self.size + len(fresh)] = gates
        self.known.update(zip(fresh, range(self.size, self.size + len(fresh))))
        self.size += len(fresh)

    def logits(self, numbers: np.ndarray) -> np.ndarray:
        """Of windows given as word numbers, -1 behind a text's end."""
        live, w = numbers >= 0, self.weights
        states = np.zeros((numbers.shape[1], len(numbers), 2 * HIDDEN), np.float32)
        for n, way in enumerate("fb"):
            h = np.zeros((len(numbers), HIDDEN), np.float32)
            own = np.ascontiguousarray(self.gates[:, n * 3 * HIDDEN: (n + 1) * 3 * HIDDEN])
            for t in range(numbers.shape[1])[:: -1 if n else 1]:
                h = step(own[numbers[:, t]], h, w[f"U{way}"], live[:, t, None])
                states[t, :, n * HIDDEN: (n + 1) * HIDDEN] = h
        share = np.exp(np.where(live.T, states @ w["v"], np.float32(-60)))
        return (share * (states @ w["w"])).sum(axis=0) / share.sum(axis=0) + w["b"][0]

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """One score per text: the calibrated logit of its worst window."""
        worst = np.full(len(texts), -np.inf)
        rows, owners, held = [], [], 0

        def flush() -> None:
            nonlocal held
            if rows:
                of = np.concatenate(owners)
                np.maximum.at(worst, of, self.logits(np.concatenate(rows)))
            rows.clear(), owners.clear()
            held = 0

        for i, text in enumerate(texts):
            words = words_of(text)
            for at in range(0, max(len(words) - STRIDE, 1), BATCH * STRIDE):  # long texts in parts that overlap like windows
                part = words[at: at + BATCH * STRIDE + STRIDE]
                if self.size > KNOWN_WORDS:
                    flush()
                    self.clear()
                self.learn(part)
                starts = windows_of(len(part))
                numbers = np.full(int(starts[-1]) + WINDOW, -1)
                numbers[: len(part)] = np.fromiter(map(self.known.__getitem__, part), np.int64, len(part))
                rows.append(numbers[starts[:, None] + np.arange(WINDOW)])
                owners.append(np.full(len(starts), i))
                held += len(starts)
                if held >= BATCH:
                    flush()
        flush()
        slope, offset = self.model.scale
        return sigmoid(slope * worst + offset)


def held_out(id: str = "doc_id") -> Column:
    """Rows whose labels are never learnt from: a quarter of all ids."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 4 == 2, F.lit(False))


def fit(docs: DataFrame, labels: DataFrame, sample_per_class: int = SAMPLE_PER_CLASS) -> Network:
    """A network from ``labels`` (doc_id, toxic) of documents (doc_id, text) that aren't held out."""
    labels = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out()).select("doc_id", "toxic").dropDuplicates(["doc_id"])
    total = {r["toxic"]: r["n"] for r in labels.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    sample = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id")).limit(sample_per_class) for k in (0, 1)]
    rows = docs.select("doc_id", "text").join(F.broadcast(sample[0].unionByName(sample[1])), "doc_id").dropDuplicates(["doc_id"]).collect()
    toxic = np.array([r["toxic"] for r in rows], float)
    weight = np.array([total[r["toxic"]] for r in rows], float) / np.where(toxic == 1, max(toxic.sum(), 1), max((1 - toxic).sum(), 1))
    return train([r["text"] for r in rows], toxic, weight)


def score(docs: DataFrame, model: Network, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``score`` and ``predicted``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts):
        found = shared.value.scorer.scores(texts) if 0 < shared.value.prior < 1 else np.full(len(texts), shared.value.prior)
        return [found.tolist(), (found >= TOXIC_FROM).astype(int).tolist()]
    return python_columns(docs, text, "score double, predicted int", compute)


def toxicity_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The toxicity score of every document."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = fit(docs, read(spark, source_dir, "labels"))
    return score(docs.withColumn("held_out", held_out()), model).select("doc_id", "held_out", "score", "predicted")
