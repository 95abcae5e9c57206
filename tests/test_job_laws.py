"""Laws of the jobs whose results are approximate or not stated by one statement."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F
from quotepanel.plans import defaults as D
from quotepanel.plans import forecasting, panel


def test_future_frame_shape(spark, sample_dir):
    frame = forecasting.future_frame_job(spark, sample_dir)
    split = forecasting.split_by_share_job(spark, sample_dir)
    fitted = {r.figi for r in forecasting.forecast_fit_job(spark, sample_dir).collect()}
    rows = {}
    for r in frame.collect():
        rows.setdefault(r.figi, []).append((r.ds, r.is_future))
    assert set(rows) == fitted
    tests = {r.figi: r["count"] for r in split.where("split = 'test'").groupBy("figi").count().collect()}
    for figi, days in rows.items():
        past = sorted(d for d, fut in days if not fut)
        ahead = sorted(d for d, fut in days if fut)
        assert ahead == [past[-1] + dt.timedelta(days=k) for k in range(1, tests.get(figi, 0) + 1)]


def test_forecast_all_instruments_shape(spark, sample_dir):
    out = forecasting.forecast_all_instruments_job(spark, sample_dir, horizon=7)
    per = {r.figi: r["count"] for r in out.groupBy("figi").count().collect()}
    assert per and set(per.values()) == {7}
    assert out.where("yhat_lower > yhat OR yhat > yhat_upper").count() == 0


def test_forecast_vs_actual_labels(spark, sample_dir):
    out = forecasting.forecast_vs_actual_job(spark, sample_dir)
    assert {r.split for r in out.select("split").distinct().collect()} <= {"train", "test", "future"}
    assert out.where("split = 'future' AND (y IS NOT NULL OR yhat IS NULL)").count() == 0
    assert out.where("split = 'train' AND yhat IS NULL").count() == 0
    keys = out.select("figi", "ds")
    assert keys.count() == keys.distinct().count()


def test_forecast_input_is_one_series(spark, sample_dir):
    series = forecasting._prices(spark, sample_dir, "stock", D.STOCK_AS_OF, D.FORECAST_DAYS)
    figi = series.groupBy("figi").count().orderBy(F.col("count").desc(), "figi").first().figi
    got = sorted(map(tuple, panel.forecast_input_job(spark, sample_dir).collect()))
    want = sorted((r.dt, r.closed) for r in series.where(F.col("figi") == figi).collect())
    assert got == want
    assert panel.forecast_input_job(spark, sample_dir, figi="no-such-figi").count() == 0
