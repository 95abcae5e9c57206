"""Operators against direct Python computations on small made-up inputs."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest
from pyspark.sql import functions as F

from quotepanel.functions.ordering import global_row_number
from quotepanel.operators import history, intervals
from quotepanel.plans.rolling import trailing_stats

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 1, 1, tzinfo=UTC)


def _ts(h):
    return T0 + dt.timedelta(hours=h)


def test_interval_coverage(spark):
    rng = random.Random(11)
    windows, queries = [], []
    for key in "abc":
        for _ in range(25):
            s = rng.randint(0, 200)
            windows.append((key, _ts(s), _ts(s + rng.randint(0, 30))))
        for i in range(40):
            s = rng.randint(-10, 230)
            queries.append((key, i, _ts(s), _ts(s + rng.randint(-2, 40))))
    w = spark.createDataFrame(windows, "k STRING, date_from TIMESTAMP, date_to TIMESTAMP")
    q = spark.createDataFrame(queries, "k STRING, qid INT, a TIMESTAMP, b TIMESTAMP")
    got = {(r.k, r.qid): r.covered for r in intervals.covered(q, intervals.merge_windows(w, ["k"]), ["k"], "a", "b").collect()}

    def brute(key, a, b):
        if b <= a:
            return True
        hours = int((b - a).total_seconds() // 3600)
        return all(any(s <= a + dt.timedelta(hours=h) < e for k, s, e in windows if k == key) for h in range(hours))

    assert len(got) == len(queries)
    for key, qid, a, b in queries:
        assert got[(key, qid)] == brute(key, a, b), (key, a, b)


def test_series_gaps(spark):
    rng = random.Random(5)
    days = sorted({dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 120)) for _ in range(50)})
    df = spark.createDataFrame([("F", d) for d in days], "figi STRING, dt DATE")
    got = sorted((r.gap_from, r.gap_to, r.missing_weekdays) for r in history.series_gaps(df).collect())
    want = []
    for a, b in zip(days, days[1:]):
        missing = [a + dt.timedelta(days=i) for i in range(1, (b - a).days) if (a + dt.timedelta(days=i)).weekday() < 5]
        if missing:
            want.append((missing[0], missing[-1], len(missing)))
    assert got == want


def _stats_of(closes):
    ratios = [1.0]
    for prev, cur in zip(closes, closes[1:]):
        if prev is None or cur is None:
            ratios.append(1.0)
        elif prev == 0:
            ratios.append(1.0 if cur == 0 else float("inf"))
        else:
            ratios.append(cur / prev)
    prod = 1.0
    for r in ratios:
        prod *= r
    std = None if any(r == float("inf") for r in ratios) else statistics.stdev(ratios)
    return std, (None if prod != prod else prod), len(ratios)


def test_trailing_stats(spark):
    rng = random.Random(9)
    days = sorted({dt.date(2024, 1, 1) + dt.timedelta(days=rng.randint(0, 90)) for _ in range(40)})
    closes = {d: (None if rng.random() < 0.1 else round(rng.uniform(0, 5), 2)) for d in days}
    df = spark.createDataFrame([("n", "F", "usd", closes[d], d) for d in days],
                               "name STRING, figi STRING, currency STRING, closed DOUBLE, dt DATE")
    got = {r.dt: (r.std_incr_rate, r.total_incr, r["count"]) for r in trailing_stats(df, 10).collect()}
    for d in days:
        window = [x for x in days if d - dt.timedelta(days=10) < x <= d]
        if len(window) < 2:
            assert d not in got
            continue
        std, prod, n = _stats_of([closes[x] for x in window])
        g_std, g_prod, g_n = got[d]
        assert g_n == n
        assert (g_std is None) == (std is None) and (std is None or g_std == pytest.approx(std, abs=1e-9))
        assert (g_prod is None) == (prod is None) and (prod is None or g_prod == pytest.approx(prod, rel=1e-9))


def test_global_row_number(spark):
    rng = random.Random(2)
    rows = [(rng.randint(0, 20), f"k{i:03d}") for i in range(300)]
    df = spark.createDataFrame(rows, "v INT, k STRING").repartition(7)
    got = [(r.row_no, r.v, r.k) for r in global_row_number(df, [F.col("v"), F.col("k")], partitions=5).collect()]
    want = [(i, v, k) for i, (v, k) in enumerate(sorted(rows), 1)]
    assert sorted(got) == want
