"""Boards as they were known at their ticks, and forecasts from past cutoffs."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from quotepanel.operators import forecast, windows
from quotepanel.plans import backtest, forecasting, schedule
from quotepanel.sources import tables
from tests.builders import at, candle, candles, consecutive, instruments

SPAN = (dt.date(2024, 1, 2), dt.date(2024, 1, 20))


def _known(spark, listing, rows):
    found = schedule.scheduled_stats(listing, candles(spark, rows), "stock", *SPAN, closes_of=windows.known_closes)
    return {(f"{r.end}", r.figi): (round(r.total_incr, 9), r["count"]) for r in
            found.select(F.date_format("window_end", "MM-dd").alias("end"), "figi", "total_incr", "count").collect()}


def test_a_tick_knows_only_what_had_arrived(spark):
    listing = instruments(spark, [("A", "Share", "usd", "stock")])
    first = consecutive("A", [10, 11, 12, 13])                         # days 1 to 4, each delivered the same evening
    revised = candle("A", dt.date(2024, 1, 2), 22, load_id=2, fetched=at(dt.date(2024, 1, 5), 3))
    late = candle("A", dt.date(2024, 1, 3), 6, load_id=3, fetched=at(dt.date(2024, 1, 30)))
    before, after = _known(spark, listing, first), _known(spark, listing, [*first, revised, revised, late])
    assert before["01-03", "A"] == after["01-03", "A"] == (1.1, 2)    # days 1 and 2
    assert before["01-04", "A"] == after["01-04", "A"] == (1.2, 3)
    assert before["01-07", "A"] == (round(13 / 11, 9), 3)             # days 2 to 4
    assert after["01-07", "A"] == (round(13 / 22, 9), 3)              # the revision had arrived, the late one had not


def test_both_versions_of_a_window_come_from_one_shuffle(spark, sample_dir):
    def both_versions(listing, deliveries):
        return schedule.scheduled_stats(listing, deliveries, "stock", *SPAN, closes_of=windows.known_and_current_closes,
                                        keys=["version", *schedule.WINDOW])
    stored = both_versions(tables.instruments(spark, sample_dir), tables.candles(spark, sample_dir))
    assert stored._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1

    listing = instruments(spark, [("A", "Share", "usd", "stock"), ("B", "Other", "usd", "stock")])
    rows = [*consecutive("A", [10, 11, 12, 13]), *consecutive("B", [5, 4, 3]),
            candle("A", dt.date(2024, 1, 2), 22, load_id=2, fetched=at(dt.date(2024, 1, 5), 3)),
            candle("A", dt.date(2024, 1, 3), 6, load_id=3, fetched=at(dt.date(2024, 1, 30)))]
    deliveries = candles(spark, rows + rows[-1:])
    both = both_versions(listing, deliveries)
    for version, alone in (("known", windows.known_closes), ("now", windows.windowed_closes)):
        expected = schedule.scheduled_stats(listing, deliveries, "stock", *SPAN, closes_of=alone).collect()
        found = both.where(F.col("version") == version).drop("version").collect()
        assert sorted(map(tuple, found), key=repr) == sorted(map(tuple, expected), key=repr) != []


def test_known_and_current_boards_cover_the_same_ticks(spark, sample_dir):
    both = backtest.boards_as_known_job(spark, sample_dir).checkpoint(eager=True)
    now = schedule.tick_boards_job(spark, sample_dir)
    place = ["job", "as_of", "caption", "figi"]
    shown = both.where(F.col("rank_now").isNotNull())
    assert both.count() == both.select(*place).distinct().count() > shown.count() > 0
    assert shown.select(*place, "rank_now").exceptAll(now.select(*place, "rank")).count() == 0 and shown.count() == now.count()
    assert both.where(F.col("rank_known").isNull() & F.col("rank_now").isNull()).count() == 0


def test_forecasts_from_past_cutoffs(spark):
    start = dt.date(2020, 1, 1)
    days = [n for n in range(1460) if (start + dt.timedelta(days=n)).weekday() < 5]
    wave = [("W", start + dt.timedelta(days=n), 100 + 0.05 * n + 5 * math.sin(2 * math.pi * n / 365.25)) for n in days]
    short = [("S", d, y) for _, d, y in wave[:300]]
    series = spark.createDataFrame(wave + short, "figi STRING, ds DATE, y DOUBLE")
    found = forecasting.cross_validate(spark, series, 730, 180, 90).checkpoint(eager=True)
    last = wave[-1][1]
    cutoffs = sorted(r.cutoff for r in found.select("figi", "cutoff").distinct().collect())
    assert cutoffs == sorted(last - dt.timedelta(days=90 + 180 * k) for k in range(4))
    expected = {(c, d) for c in cutoffs for _, d, _ in wave if c < d <= c + dt.timedelta(days=90)}
    rows = found.collect()
    assert {(r.cutoff, r.ds) for r in rows} == expected and len(rows) == len(expected)
    assert all(r.yhat_lower <= r.yhat <= r.yhat_upper for r in rows)
    # Closes after a cutoff never change its predictions, and the seasonal model beats a straight line.
    changed = series.withColumn("y", F.when(F.col("ds") > cutoffs[0], F.col("y") * 3).otherwise(F.col("y")))
    again = {r.ds: r.yhat for r in forecasting.cross_validate(spark, changed, 730, 180, 90).where(F.col("cutoff") == cutoffs[0]).collect()}
    assert all(abs(again[r.ds] - r.yhat) < 1e-6 for r in rows if r.cutoff == cutoffs[0])
    line_error = 0.0
    for cutoff in cutoffs:
        lines = forecast.trend_lines(series.where((F.col("figi") == "W") & (F.col("ds") <= cutoff)))
        ahead = found.where(F.col("cutoff") == cutoff).select("figi", "ds", "y")
        line_error += forecast.trend_predict(ahead, lines).agg(F.sum(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    assert sum(abs(r.y - r.yhat) for r in rows) < line_error


def test_growth_takes_the_last_closes_before_both_ends(spark):
    closes = spark.createDataFrame([("A", 1, 10.0), ("A", 3, 20.0), ("A", 5, 50.0), ("B", 1, 7.0)], "figi string, time long, price double")
    spans = [("A", 1, 3), ("A", 2, 3), ("A", 2, 4), ("A", 2, 4), ("A", 4, 9), ("B", 2, 9), ("C", 2, 9)]
    found = backtest.with_growth(spark.createDataFrame(spans, "figi string, start long, end long"), closes).collect()
    assert sorted(map(tuple, found), key=str) == [
        ("A", 1, 3, None), ("A", 2, 3, 1.0), ("A", 2, 4, 2.0), ("A", 2, 4, 2.0), ("A", 4, 9, 2.5), ("B", 2, 9, 1.0), ("C", 2, 9, None)]
