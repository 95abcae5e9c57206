"""Tick calendars of the report scheduler.

ETF reports tick every Monday at 05:00 UTC and stock reports every day at
05:30 UTC.  A calendar is a small table whose size is set by the span (one
row per tick), never by the data, so joining it is a broadcast.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = _dt.timezone.utc

ETF_TICK = dict(weekday=0, hour=5, minute=0, step_days=7, window_days=60,
                slide="7 days", offset="5 hours")
STOCK_TICK = dict(weekday=None, hour=5, minute=30, step_days=1, window_days=5,
                  slide="1 day", offset="330 minutes")


def first_tick(date_from: _dt.date, weekday, hour: int, minute: int) -> _dt.datetime:
    day = date_from
    if weekday is not None:
        day = date_from + _dt.timedelta(days=(weekday - date_from.weekday()) % 7)
    return _dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def tick_list(date_from: _dt.date, date_to: _dt.date, spec: dict) -> list[_dt.datetime]:
    out, t = [], first_tick(date_from, spec["weekday"], spec["hour"], spec["minute"])
    while t.date() <= date_to:
        out.append(t)
        t += _dt.timedelta(days=spec["step_days"])
    return out


def ticks(spark: SparkSession, job: str, date_from: _dt.date, date_to: _dt.date, spec: dict) -> DataFrame:
    """(job, tick) rows of one job's calendar between two inclusive dates."""
    start = first_tick(date_from, spec["weekday"], spec["hour"], spec["minute"])
    stop = _dt.datetime(date_to.year, date_to.month, date_to.day, 23, 59, 59, tzinfo=UTC)
    if start > stop:
        return spark.createDataFrame([], "job STRING, tick TIMESTAMP")
    # Exact durations in hours, so no session time zone's daylight rules shift a tick.
    seq = F.sequence(F.lit(start), F.lit(stop), F.expr(f"INTERVAL {24 * spec['step_days']} HOURS"))
    return spark.range(1).select(F.lit(job).alias("job"), F.explode(seq).alias("tick"))
