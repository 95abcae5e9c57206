from __future__ import annotations

import random
from itertools import accumulate

from pyspark.sql import functions as F

from quotepanel.llm.shared import BLOCK, joined_spans, python_columns, running


def test_running_values_over_several_blocks(spark):
    rng = random.Random(4)
    rows = [(n, [rng.randrange(-9, 100) for _ in range(n)]) for n in (0, 1, 2, BLOCK, BLOCK + 1, 5 * BLOCK - 1)]
    found = spark.createDataFrame(rows, "n int, x array<int>").select(
        "x", running(F.col("x"), lambda a, b: a + b).alias("sums"), running(F.col("x"), F.greatest).alias("most"))
    for row in found.collect():
        assert row.sums == list(accumulate(row.x))
        assert row.most == list(accumulate(row.x, max))


def test_spans_are_joined_where_they_meet(spark):
    rng = random.Random(5)
    rows = [([],), ([(3, 5), (0, 3), (6, 7), (6, 7)],)]
    rows += [([(a, a + rng.randrange(1, 30)) for a in rng.sample(range(20_000), n)],) for n in (1, 50, 2_000)]
    found = spark.createDataFrame(rows, "spans array<struct<start:int,end:int>>").select("spans", joined_spans(F.col("spans")).alias("joined"))
    for row in found.collect():
        expected = []
        for start, end in sorted(row.spans):
            if expected and start <= expected[-1][1]:
                expected[-1][1] = max(expected[-1][1], end)
            else:
                expected.append([start, end])
        assert [list(x) for x in row.joined] == expected


def test_long_texts_reach_a_worker_in_parts(spark):
    texts = ["", "a" * 30_000, None, *("b" * n for n in range(700, 1_000))]
    docs = spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1)

    def together(found):
        size = sum(len(t or "") for t in found)
        return [[len(t or "") for t in found], [size] * len(found), [len(found)] * len(found)]

    rows = python_columns(docs, "text", "length int, size int, n int", together, part_bytes=10_000).collect()
    assert [(row.i, row.length) for row in rows] == [(i, len(t or "")) for i, t in enumerate(texts)]
    assert all(row.size <= 10_000 or row.n == 1 for row in rows)
    assert max(row.n for row in rows) > 1
