from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from quotepanel.llm import host_quality as hq
from tests.conftest import data_dir
from tests.llm.texts import documents, prose

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text):
    text = text or ""
    words = WORD.findall(text)
    lines = [x for x in text.split("\n") if WORD.search(x)]
    grams = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
    covered = {j for i in range(len(words) - 4) if grams[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 10 or 100 * len(covered) > 20 * n)


def measured(df):
    return df.select("doc_id", *hq.MEASURES, "base_failed").collect()


def test_measures_equal_a_plain_count(spark):
    rng = random.Random(5)
    texts = [prose(rng, n, v) for n, v in ((40, 9), (300, 12), (12, 4000), (9, 50), (5, 2), (4, 2), (2000, 30))]
    texts += ["", None, " \t\n", "a b c d e " * 7, "x\ny\nx\n\n \nx ", "## $5 a|b <i> é ü &&", "\x0b a\x0cb \r\n", "a" * 100_000]
    rows = measured(hq.measure(documents(spark, texts).withColumn("n_words", F.lit(1))))
    for row in rows:
        assert tuple(row[1:]) == expected(texts[row.doc_id]), texts[row.doc_id]



def test_measures_of_the_sample(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet")
    texts = {r.doc_id: r.text for r in docs.collect()}
    for row in measured(hq.measure(docs)):
        assert tuple(row[1:]) == expected(texts[row.doc_id])


def test_a_bad_host_takes_its_documents_along_and_small_hosts_are_shrunk(spark):
    rng = random.Random(1)
    good, bad = [prose(rng, 60) for _ in range(200)], ["too short"] * 95 + [prose(rng, 60) for _ in range(5)]
    docs = documents(spark, good + bad + ["short"], source=lambda i: "good" if i < 200 else "bad" if i < 300 else "tiny")
    docs = docs.unionByName(documents(spark, [good[0]], source=lambda i: None))
    m = hq.measure(docs)
    rates = {r.host: r for r in hq.host_verdicts(m).collect()}
    assert rates["bad"].host_failed and not rates["good"].host_failed
    assert rates["tiny"].n_failed == 1 and rates["tiny"].failure_rate < 1
    kept = {(r.source, r.kept) for r in hq.judge(m).where("not base_failed").collect()}
    assert kept == {("good", True), ("bad", False), (None, True)}


def test_no_rows(spark):
    assert hq.judge(hq.measure(documents(spark, []))).count() == 0


def test_alike_hosts_get_the_common_rate(spark):
    rng = random.Random(3)
    rows = [(f"host{h}", rng.random() < 0.3) for h in range(2000) for _ in range(5)]
    found = hq.host_verdicts(spark.createDataFrame(rows, "source string, base_failed boolean")).collect()
    assert max(r.n_failed for r in found) == 5
    assert all(abs(r.failure_rate - 0.3) < 0.06 for r in found)
