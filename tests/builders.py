"""Small input tables built in tests.  All names and prices are made up."""

from __future__ import annotations

import datetime as dt
import random

from quotepanel import schemas

UTC = dt.timezone.utc
DAY0 = dt.date(2024, 1, 1)


def instruments(spark, rows):
    """rows: (figi, name, currency, kind)."""
    data = [(f, f"T{f}", None, n, c, k, 1, 0.01) for f, n, c, k in rows]
    return spark.createDataFrame(data, schemas.INSTRUMENTS)


def at(day: dt.date, hour: int = 7, minute: int = 0) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, hour, minute, tzinfo=UTC)


def candle(figi, day, c, load_id=1, fetched=None, resolution="day"):
    t = at(day)
    c = None if c is None else float(c)
    return (figi, resolution, t, c, c, c, c, 100, load_id, fetched or t + dt.timedelta(hours=12))


def candles(spark, rows, seed: int = 7):
    rows = list(rows)
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, schemas.CANDLES)


def consecutive(figi, closes, start: dt.date = DAY0, load_id: int = 1):
    return [candle(figi, start + dt.timedelta(days=i), c, load_id) for i, c in enumerate(closes)]
