"""Forecast laws on a planted signal (made-up closes)."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from quotepanel.operators import forecast, split

START = dt.date(2020, 1, 6)


def _weekdays(spark, f, days=1460, figi="P"):
    rows = []
    for t in range(days):
        d = START + dt.timedelta(days=t)
        if d.weekday() < 5:
            rows.append((figi, d, f(t)))
    return spark.createDataFrame(rows, "figi STRING, dt DATE, closed DOUBLE")


def _planted(t):
    return 100 + 0.05 * t + 5 * math.sin(2 * math.pi * t / 365.25)


def test_trend_only_recovers_the_slope(spark):
    series = _weekdays(spark, lambda t: 100 + 0.05 * t).select("figi", F.col("dt").alias("ds"), F.col("closed").alias("y"))
    (line,) = forecast.trend_lines(series).collect()
    assert line.slope == pytest.approx(0.05, rel=1e-9) and line.intercept == pytest.approx(100, rel=1e-9)


def test_full_model_beats_trend_on_held_out_days(spark):
    rows = split.split_by_share(_weekdays(spark, _planted), 0.2).select(
        "figi", F.col("dt").alias("ds"), "split", F.col("closed").alias("y"))
    train = rows.where("split = 'train'").select("figi", "ds", "y")
    models = forecast.fit_models(train)
    test = rows.where("split = 'test'")
    full = forecast.predict(test, models).select(F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    trend = forecast.trend_predict(test, forecast.trend_lines(train)).select(
        F.avg(F.abs(F.col("y") - F.col("yhat")))).first()[0]
    assert full < trend
    (model,) = models.collect()
    assert len(model.coef) == forecast.N_COEF and model.sigma >= 0 and model.n_train == train.count()


def test_band_holds_about_eighty_percent_of_training_closes(spark):
    import random
    rng = random.Random(3)
    noisy = _weekdays(spark, lambda t: _planted(t) + rng.gauss(0, 2))
    train = noisy.select("figi", F.col("dt").alias("ds"), F.col("closed").alias("y"))
    out = forecast.predict(train, forecast.fit_models(train))
    inside = out.select(F.avg(((F.col("y") >= F.col("yhat_lower")) & (F.col("y") <= F.col("yhat_upper"))).cast("double"))).first()[0]
    assert 0.7 <= inside <= 0.9
    assert out.where("yhat_lower > yhat OR yhat_upper < yhat").count() == 0


def test_short_series_get_no_model(spark):
    rows = spark.createDataFrame([("S", START, 1.0), ("S", START + dt.timedelta(days=1), None),
                                  ("S", START + dt.timedelta(days=2), 2.0)], "figi STRING, ds DATE, y DOUBLE")
    assert forecast.fit_models(rows).count() == 0


def test_future_days_are_calendar_days(spark):
    last = spark.createDataFrame([("A", START, 3), ("B", START, 0)], "figi STRING, last DATE, h INT")
    days = sorted((r.figi, r.ds) for r in forecast.future_days(last, "h").collect())
    assert days == [("A", START + dt.timedelta(days=k)) for k in (1, 2, 3)]
