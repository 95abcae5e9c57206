"""Period chunks, tick calendars and train/test splits on made-up series."""

from __future__ import annotations

import datetime as dt

import pytest

from quotepanel.functions import calendar
from quotepanel.operators import split

UTC = dt.timezone.utc
START = dt.datetime(2020, 1, 1, tzinfo=UTC)


def test_tick_calendars(spark):
    etf = calendar.tick_list(dt.date(2019, 1, 1), dt.date(2019, 1, 31), calendar.ETF_TICK)
    assert [t.day for t in etf] == [7, 14, 21, 28] and all(t.weekday() == 0 and t.hour == 5 for t in etf)
    stock = calendar.ticks(spark, "s", dt.date(2019, 1, 1), dt.date(2019, 1, 3), calendar.STOCK_TICK).collect()
    assert [(r.tick.day, r.tick.hour, r.tick.minute) for r in stock] == [(1, 5, 30), (2, 5, 30), (3, 5, 30)]


def _series(spark, n, with_null=False):
    rows = [("F", dt.date(2024, 1, 1) + dt.timedelta(days=i), None if with_null and i == 3 else float(i)) for i in range(n)]
    return spark.createDataFrame(rows, "figi STRING, dt DATE, closed DOUBLE")


def _counts(df):
    got = {r.split: r["count"] for r in df.groupBy("split").count().collect()}
    return got.get("train", 0), got.get("test", 0)


@pytest.mark.parametrize("n, split_dt, share, expected", [
    (10, 7, None, (7, 3)),
    (10, None, 0.2, (8, 2)),
    (4, None, 0.2, (4, 0)),
    (100, None, 0.29, (72, 28)),
    (10, 7, 0.2, (7, 3)),
])
def test_splits(spark, n, split_dt, share, expected):
    day = dt.date(2024, 1, 1) + dt.timedelta(days=split_dt - 1) if split_dt else None
    out = split.split_series(_series(spark, n, with_null=True), day, share)
    assert _counts(out) == expected
    train = [r.dt for r in out.where("split = 'train'").collect()]
    test = [r.dt for r in out.where("split = 'test'").collect()]
    assert not test or max(train) < min(test)


def test_split_needs_a_rule(spark):
    with pytest.raises(ValueError):
        split.split_series(_series(spark, 3), None, None)
