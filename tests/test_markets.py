"""Corrections, running statistics, sessions, twins and comparisons on built inputs, against plain versions."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from quotepanel import schemas
from quotepanel.operators import regimes, running_stats, sessions, twins
from quotepanel.session import scratch_dir
from tests import builders as b

PRICES = "figi STRING, dt DATE, closed DOUBLE"
MINUTE = dt.timedelta(minutes=1)


def _series(spark, **closes):
    rows = [(figi, b.DAY0 + dt.timedelta(days=i), None if c is None else float(c)) for figi, cs in closes.items() for i, c in enumerate(cs)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, PRICES)


# ---- share splits and outliers ----


# ---- running statistics ----

def _log(deliveries):
    """The log from all deliveries up to the end of each month."""
    out = []
    months = sorted({(r[9].year, r[9].month) for r in deliveries})
    for month in months:
        days = {}
        for r in sorted((r for r in deliveries if r[1] == "day" and (r[9].year, r[9].month) <= month), key=lambda r: (r[9], r[8])):
            days.setdefault(r[0], {})[r[2].date()] = r[5]
        for figi in {r[0] for r in deliveries if r[1] == "day" and (r[9].year, r[9].month) == month}:
            closes = [None if c is None or math.isnan(c) else c for _, c in sorted(days[figi].items())]
            ratios = [1.0] + [1.0 if a is None or c is None or a == c == 0 else math.inf if a == 0 else c / a for a, c in zip(closes, closes[1:])]
            total = math.prod(ratios)
            out.append((figi, dt.date(*month, 1), None if len(ratios) < 2 or math.inf in ratios else round(statistics.stdev(ratios), 9),
                        None if math.isnan(total) else round(total, 9), len(ratios), max(days[figi])))
    return sorted(out, key=repr)


@pytest.mark.parametrize("cuts", [[], [3, 7], list(range(1, 11))])
def test_running_statistics_for_any_division_into_runs(spark, cuts):
    rng, rows = random.Random(9), []
    for n in range(400):
        day = b.DAY0 + dt.timedelta(days=rng.randrange(200))
        late = dt.timedelta(days=rng.choice([0, 0, 1, 40, 150]), seconds=n)
        rows.append(b.candle(rng.choice("ABCD"), day, rng.choice([None, float("nan"), 0, 5, 6, 7.5, 8]), n, b.at(day) + late, rng.choice(["day"] * 4 + ["1min"])))
    rows.append(b.candle("one", b.DAY0, 5, 999))
    state = scratch_dir(spark, "test-running")
    def month(r):
        return r[9].year * 12 + r[9].month - 2024 * 12 - 1
    runs = [[r for r in rows if a <= month(r) < z] for a, z in zip([0, *cuts], [*cuts, 99])]
    for no, run in enumerate(runs):
        for _ in range(2 if no == 1 else 1):  # as after a stop
            running_stats.add_deliveries(spark, b.candles(spark, run + run[:5]), state, no)
    got = [(r.figi, r.month, r.std_incr_rate and round(r.std_incr_rate, 9), r.total_incr and round(r.total_incr, 9), r["count"], r.last_dt)
           for r in running_stats.read_log(spark, state).collect()]
    assert sorted(got, key=repr) == _log(rows)


def test_running_statistics_keep_instruments_apart(spark):
    state = scratch_dir(spark, "test-running")
    running_stats.add_deliveries(spark, b.candles(spark, [b.candle(f"F{n}", b.DAY0, 5, n) for n in range(40)]), state, 0)
    assert len(spark.read.parquet(f"{state}/log/batches/batch=0").inputFiles()) > 1  # one for each task with instruments


# ---- sessions and request rates ----

def test_sessions_go_on_over_midnight_and_end_at_a_gap(spark):
    start = b.at(b.DAY0, 23, 50)
    offsets = [*range(0, 20), 50, 81, 82, 3000]  # minutes: gaps of 31 after 19 and 50
    rows = [("A", start + i * MINUTE, None if i == 1 else 10.0 + i, None if i == 2 else 0 if i == 3 else 2) for i in offsets]
    rows += [("B", start, None, None)]
    found = sessions.trading_sessions(spark.createDataFrame(rows, "figi STRING, time TIMESTAMP, c DOUBLE, v BIGINT")).collect()
    priced = [10.0 + i for i in range(20) if i not in (1, 2, 3)]
    expected = [("A", 0, 19, 20, 36, statistics.mean(priced)), ("A", 50, 50, 1, 2, 60.0), ("A", 81, 82, 2, 4, 91.5), ("A", 3000, 3000, 1, 2, 3010.0), ("B", 0, 0, 1, None, None)]
    naive = start.replace(tzinfo=None)
    got = sorted((r.figi, (r.session_start - naive) // MINUTE, (r.session_end - naive) // MINUTE, r.candles, r.v, r.avg_price) for r in found)
    assert got == [pytest.approx(x) for x in expected]


def test_request_rates_equal_a_plain_count(spark):
    rng, start = random.Random(2), b.at(b.DAY0, 23, 58)
    times = [start + dt.timedelta(seconds=rng.choice([rng.uniform(0, 300), rng.randrange(0, 300, 60)])) for _ in range(400)]
    rows = [(i, "A", "day", None, None, t, "refresh", rng.choice(["ok", "rate_limited"]), None) for i, t in enumerate(times)]
    found = sessions.request_rates(spark.createDataFrame(rows, schemas.LOADS)).collect()
    minute = dt.timedelta(seconds=60)
    assert {r.requested_at.replace(tzinfo=b.UTC): r.rate for r in found} == {t: sum(t - minute < x <= t for x in times) for t in times}


@pytest.mark.parametrize("n, over", [(90, 0), (91, 1)])
def test_the_request_beyond_the_limit(spark, n, over):
    rows = [(i, "A", "day", None, None, b.at(b.DAY0) + dt.timedelta(milliseconds=600 * i), "refresh", "ok", None) for i in range(n)]
    day, = sessions.daily_bursts(sessions.request_rates(spark.createDataFrame(rows, schemas.LOADS))).collect()
    assert (day.requests, day.peak, day.over_limit, day.rate_limited) == (n, n, over, 0)


# ---- twins ----

def _edits(a, c):
    line = list(range(len(c) + 1))
    for i, x in enumerate(a, 1):
        last, line[0] = line[0], i
        for j, y in enumerate(c, 1):
            last, line[j] = line[j], min(line[j] + 1, line[j - 1] + 1, last + (x != y))
    return line[-1]


@pytest.mark.parametrize("edits", [0, 1, 2])
def test_twins_equal_a_comparison_of_all_pairs(spark, edits):
    rng, rows = random.Random(3), []
    for i in range(160):
        name = rng.choice(["Фонд роста", "Growth fund", "ab", "a", "Bond  fund ÄÖ", "long name " * 30])
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name = name[:at] + rng.choice(["", "x", "ё", " "]) + name[at + rng.randrange(2):]
        isin = rng.choice([None, "", None, None, None, f"US{i // 5}", f" us{i // 5} "])
        rows.append((f"F{i:03}", "T", isin, rng.choice([name, name.upper(), f" {name}"]) if i % 20 else None, "usd", rng.choice(["etf", "Etf ", "stock"]), 1, None))
    listed = {r[0]: (r[5].strip().lower(), " ".join(r[3].lower().split()), (r[2] or "").strip().upper()) for r in rows if r[3] and r[3].strip()}
    expected = {}
    for figi, (kind, name, isin) in listed.items():
        found = [(isin != i or not i, _edits(name, n), other) for other, (k, n, i) in listed.items() if other != figi and k == kind]
        found = [x for x in found if not x[0] or x[1] <= edits]
        if found:
            other, n, twin = min(found)
            expected[figi] = (twin, n, not other)
    got = twins.listing_twins(spark.createDataFrame(rows, schemas.INSTRUMENTS), edits).collect()
    assert {r.figi: (r.twin, r.edits, r.same_isin) for r in got} == expected and len(got) == len(expected)


# ---- comparisons ----

def _walks(n, days, seed=6):
    """(figi, currency, [(day, growth)]) of made-up instruments that follow a few common movements and miss some days."""
    rng = np.random.default_rng(seed)
    common = rng.normal(0, 0.01, (4, days))
    return [(f"F{i:03}", "rub" if i % 3 else "usd", [(d, float(1 + common[i % 4, d] * (i % 7) + rng.normal(0, 0.01))) for d in range(days) if rng.random() > 0.2])
            for i in range(n)]


# ---- regimes ----

def test_segments_are_the_cheapest_of_all_divisions():
    rng = np.random.default_rng(3)
    changes, least, penalty = np.concatenate([rng.normal(0, s, n) for s, n in ((0.01, 6), (0.2, 5), (0.001, 4))]), 3, 2.0

    def cost(ends):
        return sum((z - a) * math.log(max(np.mean(changes[a:z] ** 2), 1e-12)) + penalty for a, z in zip([0, *ends], ends))

    def divisions(n):
        return [[n]] * (n >= least) + [[*d, n] for cut in range(least, n - least + 1) for d in divisions(cut)]
    assert cost(regimes.segment_ends(changes, least, penalty)) == pytest.approx(min(map(cost, divisions(len(changes)))))


def test_a_change_of_volatility_is_found(spark):
    rng = np.random.default_rng(1)
    changes = np.concatenate([rng.normal(0, 0.01, 300), rng.normal(0, 0.03, 300)])
    rows = [("A", b.DAY0 + dt.timedelta(days=i), 1 + float(x)) for i, x in enumerate(changes)] + [("few", b.DAY0, 1.1)]
    first, second = regimes.price_regimes(spark.createDataFrame(rows, "figi STRING, dt DATE, ratio DOUBLE")).orderBy("segment").collect()
    assert abs(first.days - 300) <= 30 and first.days + second.days == 600 and second.date_from == first.date_to + dt.timedelta(days=1)
    assert first.volatility == pytest.approx(0.01, rel=0.1) and second.volatility == pytest.approx(0.03, rel=0.1)
