"""Raw candle deliveries to the clean daily candle table.

The feed repeats itself: backfill chunks overlap by a day, refreshes overlap,
retries repeat windows, and a candle fetched while its session was open is
later delivered again with final values.  The trusted candle of an
instrument-day is the delivery with the latest ``fetched_at``, ties broken by
the larger ``load_id``.  The pick is one ``max`` over a struct that leads with
those two fields, so Spark combines map-side before the shuffle: a hot
instrument sends at most one row per day and map task across the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotepanel.functions.columns import nan_to_null, utc_date

DAY = "day"
PRICE_COLUMNS = ("o", "h", "l", "c")
CLEAN_COLUMNS = ("figi", "dt", "time", "o", "h", "l", "c", "v", "load_id", "fetched_at")


def rows_of_resolution(candles: DataFrame, resolution: str) -> DataFrame:
    """Deliveries of one resolution with NaN prices as NULL."""
    out = candles.where(F.col("resolution") == resolution)
    for c in PRICE_COLUMNS:
        if c in out.columns:
            out = out.withColumn(c, nan_to_null(c))
    return out


def day_rows(candles: DataFrame) -> DataFrame:
    """Day-resolution deliveries with their UTC date and NaN prices as NULL."""
    return rows_of_resolution(candles, DAY).withColumn("dt", utc_date("time"))


def latest_delivery(rows: DataFrame, keys, payload) -> DataFrame:
    """Keep the latest delivery per key by (fetched_at, load_id).

    ``payload`` lists the columns carried along.  Exact copies collapse into one.
    """
    keys = list(keys)
    carried = [c for c in payload if c not in ("fetched_at", "load_id")]
    best = F.max(F.struct(F.col("fetched_at"), F.col("load_id"), *[F.col(c) for c in carried]))
    picked = rows.groupBy(*keys).agg(best.alias("_best"))
    return picked.select(*keys, *[F.col("_best")[c].alias(c) for c in ["fetched_at", "load_id", *carried]])


def latest_days(day_candles: DataFrame) -> DataFrame:
    """The latest delivery of every (figi, UTC date), as rows of the clean daily table."""
    payload = [c for c in CLEAN_COLUMNS if c not in ("figi", "dt")]
    return latest_delivery(day_candles, ["figi", "dt"], payload).select(*CLEAN_COLUMNS)


def trusted_day_candles(candles: DataFrame) -> DataFrame:
    """One trusted day candle per (figi, UTC date): the clean daily table."""
    return latest_days(day_rows(candles))


def trusted_day_closes(candles: DataFrame) -> DataFrame:
    """(figi, dt, closed) of the trusted day candles; only the columns a close needs."""
    picked = latest_delivery(day_rows(candles).select("figi", "dt", "time", "c", "fetched_at", "load_id"),
                             ["figi", "dt"], ["time", "c"])
    return picked.select("figi", "dt", "time", F.col("c").alias("closed"))


def upsert_daily(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of raw deliveries into a clean daily table.

    A batch row replaces the stored row of its (figi, dt) only when it is
    later by (fetched_at, load_id); new keys are inserted and keys absent from
    the batch are untouched.  Merging the same batch again, or batches in any
    order, gives the same table, because the result is the latest delivery
    over the union.
    """
    return latest_days(existing.select(*CLEAN_COLUMNS).unionByName(trusted_day_candles(batch)))


def distinct_days(day_candles: DataFrame) -> DataFrame:
    """(figi, days) where days counts the distinct UTC dates of its day candles."""
    return (day_candles.select("figi", "dt").distinct()
            .groupBy("figi").agg(F.count(F.lit(1)).alias("days")))


def with_faults(daily: DataFrame) -> DataFrame:
    """Add ``reasons``: why a clean daily candle cannot be right, in alphabetical order; empty for a sound one."""
    o, h, l, c, v = (F.col(name) for name in (*PRICE_COLUMNS, "v"))
    faults = {
        "bad volume": v.isNull() | (v < 0),
        "missing price": o.isNull() | h.isNull() | l.isNull() | c.isNull(),
        "outside range": (o > h) | (o < l) | (c > h) | (c < l) | (l > h),
        "price not positive": F.least(o, h, l, c) <= 0,
    }
    return daily.withColumn("reasons", F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in faults.items()])))


def _instant(day) -> F.Column:
    """The first instant of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86400)


def rollup(candles: DataFrame) -> DataFrame:
    """Hourly candles from trusted minute candles, weekly and monthly ones from trusted day candles.

    Trusted candles are labelled with their periods and combined map-side, so
    an instrument sends one row per period and task across the network.
    """
    values = [*PRICE_COLUMNS, "v"]
    minutes = latest_delivery(rows_of_resolution(candles, "1min"), ["figi", "time"], values)
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("time") / 3600) * 3600)
    hourly = minutes.select("figi", "time", *values, F.lit("hour").alias("period"), hour.alias("period_start"))
    periods = F.array(*[F.struct(F.lit(p).alias("period"), _instant(F.trunc("dt", p)).alias("period_start")) for p in ("week", "month")])
    daily = trusted_day_candles(candles).select("figi", "time", *values, F.inline(periods))
    first = F.min_by("o", F.when(F.col("o").isNotNull(), F.col("time")))
    last = F.max_by("c", F.when(F.col("c").isNotNull(), F.col("time")))
    return hourly.unionByName(daily).groupBy("figi", "period", "period_start").agg(
        first.alias("o"), F.max("h").alias("h"), F.min("l").alias("l"), last.alias("c"),
        F.sum("v").alias("v"), F.count(F.lit(1)).alias("candles"))
