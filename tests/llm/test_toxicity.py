from __future__ import annotations

import random
import zlib

import numpy as np

from quotepanel.llm import toxicity as tx
from tests.conftest import data_dir
from tests.llm.texts import documents, prose


def test_slopes_equal_finite_differences():
    rng = np.random.default_rng(0)
    model = tx.Network({}, np.zeros(tx.TRIGRAMS), 0.1)
    x, toxic, weight = rng.normal(size=(5, tx.WINDOW, tx.INPUTS)), np.array([1.0, 0, 1, 0, 1]), np.array([1, 2, 1, 1, 0.5])
    live = np.arange(tx.WINDOW) < np.array([32, 5, 1, 0, 20])[:, None]

    def loss():
        p = tx.sigmoid(model.run(x, live))
        return -(weight * (toxic * np.log(p) + (1 - toxic) * np.log(1 - p))).sum() / weight.sum()

    for name, slope in model.slopes(x, live, toxic, weight).items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        ends = []
        for change in (1e-5, -2e-5):
            model.weights[name][at] += change
            ends.append(loss())
        model.weights[name][at] += 1e-5
        assert abs((ends[0] - ends[1]) / 2e-5 - slope[at]) < 1e-6


def test_scores_in_batches_equal_those_of_each_window():
    rng = np.random.default_rng(1)
    model = tx.Network({"w1": 2.0, "w2": -1.0}, rng.normal(size=tx.TRIGRAMS), 0.5, scale=(1.3, 0.2))
    texts = [prose(random.Random(2), n, 50) for n in (1, 15, 16, 17, 32, 33, 500, 90_000)] + ["", None, "..", "É\U0001f600 ü"]
    one = [tx.sigmoid(1.3 * tx._all_windows(model, model.inputs(tx.words_of(t))).max() + 0.2) for t in texts]
    assert np.allclose(model.scorer.scores(texts), one, atol=1e-4)


def test_unseen_labels_are_predicted(spark):
    """Held-out accuracy on the sample, whose labels are partly noise."""
    docs, labels = (spark.read.parquet(f"{data_dir('sf0.01')}/{t}.parquet") for t in ("documents", "labels"))
    model = tx.fit(docs, labels)
    rows = tx.score(docs.select("doc_id", "text").withColumn("held_out", tx.held_out()), model).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 4 == 2 for r in rows)
    toxic, clean = [r.score for r in rows if r.toxic], [r.score for r in rows if not r.toxic]
    assert np.mean([(a > b) + 0.5 * (a == b) for a in toxic for b in clean]) > 0.75
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.9


def test_without_labels_or_rows(spark):
    none = spark.createDataFrame([(None, 1), (3, None), (99, 1)], "doc_id long, toxic int")
    docs = documents(spark, ["a b", None, ""])
    assert {r.score for r in tx.score(docs, tx.fit(docs, none)).collect()} == {0.0}
    assert tx.score(documents(spark, []), tx.fit(docs, none)).count() == 0
