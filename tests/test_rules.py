"""Rules of the statistics and boards on a hand-worked panel of made-up series."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from quotepanel.operators import history, ranking, returns
from tests.builders import DAY0, at, candle, candles, consecutive, instruments

AS_OF = at(dt.date(2024, 2, 1), 5)

PANEL = {
    "A": ("usd", [100, 110, 99, 108.9]),
    "B": ("usd", [50, 50, 50]),
    "C": ("usd", [10, 20]),
    "D": ("usd", [100, 101, 102.01]),
    "E": ("rub", [200, 100]),
    "F": ("rub", [7]),
    "G": ("eur", [10, 11]),
    "H": ("usd", [1, 2]),
    "I": ("usd", []),
    "N": ("rub", [10, None, 20]),
    "O": ("rub", [0, 0]),
    "Y": ("rub", [0, 5]),
    "Z": ("rub", [10, 0, 5]),
}

EXPECTED = {
    "A": (0.095743, 1.089, 4), "B": (0.0, 1.0, 3), "C": (0.707107, 2.0, 2), "D": (0.005774, 1.0201, 3),
    "E": (0.353553, 0.5, 2), "G": (0.070711, 1.1, 2), "N": (0.0, 1.0, 3), "O": (0.0, 1.0, 2),
    "Y": (None, math.inf, 2), "Z": (None, None, 3),
}


@pytest.fixture(scope="module")
def panel(spark):
    inst = instruments(spark, [(f, None if f == "H" else f"Fund {f}", cur, " Etf ") for f, (cur, _) in PANEL.items()]
                       + [("S1", "A stock", "usd", "Stock")])
    rows = [r for f, (_, closes) in PANEL.items() for r in consecutive(f, closes)]
    # A provisional close of A's last day, later replaced; an exact copy; an unlisted figi; a stock.
    rows.append(candle("A", DAY0 + dt.timedelta(days=3), 999.0, load_id=0, fetched=at(DAY0 + dt.timedelta(days=3), 8)))
    rows.append(rows[0])
    rows += consecutive("X", [1, 2, 3]) + consecutive("S1", [5, 6])
    rows.append(candle("A", DAY0 + dt.timedelta(days=1), float("nan"), resolution="1min"))
    return inst, candles(spark, rows)


def _stats(inst, cand):
    prices = history.price_history(inst, cand, "etf", AS_OF, 60)
    return returns.period_stats(prices)


def test_period_stats_follow_the_rules(panel):
    got = {r.figi: (r.std_incr_rate, r.total_incr, r["count"]) for r in _stats(*panel).collect()}
    assert set(got) == set(EXPECTED)
    for figi, (std, total, count) in EXPECTED.items():
        g_std, g_total, g_count = got[figi]
        assert g_count == count, figi
        assert (g_std is None) == (std is None), figi
        if std is not None:
            assert g_std == pytest.approx(std, abs=1e-6), figi
        assert (g_total is None) == (total is None), figi
        if total is not None:
            assert g_total == pytest.approx(total, rel=1e-9), figi


def test_boards_order(panel):
    stats = _stats(*panel)

    def order(df, currency):
        return [r.figi for r in df.where(f"currency = '{currency}'").orderBy("rank").collect()]

    assert order(ranking.top_growth(stats, 2), "usd") == ["C", "A"]
    assert order(ranking.top_growth(stats, 5), "rub") == ["Y", "N", "O", "E", "Z"]
    assert order(ranking.low_volatility_top_growth(stats, pool=2, k=1), "usd") == ["D"]
    assert order(ranking.high_volatility_top_growth(stats, pool=2, k=1), "usd") == ["C"]
    assert ranking.top_growth(stats, 0).count() == 0


def test_two_stage_is_subset_of_its_pool(panel):
    stats = _stats(*panel)
    pool = {(r.currency, r.figi) for r in ranking.top_volatility(stats, 2, True).collect()}
    picked = {(r.currency, r.figi) for r in ranking.low_volatility_top_growth(stats, pool=2, k=1).collect()}
    assert picked <= pool


def test_history_rules(panel):
    inst, cand = panel
    prices = history.price_history(inst, cand, "etf", AS_OF, 60)
    rows = {(r.figi, r.dt): r.closed for r in prices.collect()}
    assert rows[("A", DAY0 + dt.timedelta(days=3))] == 108.9           # later delivery wins
    assert not any(f in {"F", "H", "I", "X", "S1"} for f, _ in rows)     # short, unnamed, empty, unlisted, other kind
    assert rows[("N", DAY0 + dt.timedelta(days=1))] is None
    assert len(rows) == prices.count()


def test_results_do_not_depend_on_input_order(spark, panel):
    inst, cand = panel
    shuffled = candles(spark, [tuple(r) for r in cand.collect()], seed=99).repartition(5)
    a = {tuple(r) for r in _stats(inst, cand).collect()}
    b = {tuple(r) for r in _stats(inst, shuffled).collect()}
    assert a == b


def test_scaling_closes_changes_nothing(spark):
    inst = instruments(spark, [("P", "Fund P", "usd", "etf")])
    base = [100, 103, 99, None, 7, 8]
    one = returns.period_stats(history.price_history(inst, candles(spark, consecutive("P", base)), "etf", AS_OF, 60))
    two = returns.period_stats(history.price_history(
        inst, candles(spark, consecutive("P", [None if c is None else 3.5 * c for c in base])), "etf", AS_OF, 60))
    (a,), (b,) = one.collect(), two.collect()
    assert a["count"] == b["count"] == 6
    assert a.std_incr_rate == pytest.approx(b.std_incr_rate)
    assert a.total_incr == pytest.approx(b.total_incr)


def test_growth_is_last_over_first_without_gaps(spark):
    inst = instruments(spark, [("Q", "Fund Q", "rub", "etf")])
    closes = [10.0, 12.5, 11.0, 13.75, 14.0]
    (row,) = returns.period_stats(history.price_history(
        inst, candles(spark, consecutive("Q", closes)), "etf", AS_OF, 60)).collect()
    assert row.total_incr == pytest.approx(closes[-1] / closes[0])


def test_cumulative_growth_ends_at_total(panel):
    inst, cand = panel
    prices = history.price_history(inst, cand, "etf", AS_OF, 60)
    last = {r.figi: r.cum_incr for r in returns.cumulative_growth(prices).orderBy("dt").collect()}
    total = {r.figi: r.total_incr for r in returns.period_stats(prices).collect()}
    for figi, t in total.items():
        assert (t is None and last[figi] is None) or last[figi] == pytest.approx(t)


def test_nested_route_equals_long_history(panel):
    inst, cand = panel
    nested = history.explode_series(history.asset_series(inst, cand, "etf", AS_OF, 60))
    long = history.price_history(inst, cand, "etf", AS_OF, 60)
    assert sorted(map(tuple, nested.collect()), key=str) == sorted(map(tuple, long.collect()), key=str)
    empty = history.asset_series(inst, cand, "etf", AS_OF, 60).where("figi = 'I'").collect()
    assert empty[0].closed == []
