"""Runs and rates of events in time, without giving one task a whole timeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.functions.columns import INF, utc_date


def _numbered_runs(rows: DataFrame, keys: list[str], start: str, end: str, gap_seconds: int) -> DataFrame:
    """``rows`` with ``run``, which counts up where more than the gap lies between a row's start and the end before it."""
    ordered = Window.partitionBy(*keys).orderBy(start)
    pause = F.unix_micros(start) - F.unix_micros(F.lag(end).over(ordered))
    return rows.withColumn("fresh", F.coalesce((pause > gap_seconds * 1_000_000).cast("int"), F.lit(0))).withColumn("run", F.sum("fresh").over(ordered))


def trading_sessions(minutes: DataFrame, gap_seconds: int = 1800) -> DataFrame:
    """Sessions of every instrument: candles that follow each other within the gap.

    ``minutes`` holds one candle for each (figi, time).  Each day's runs are
    found first and joined over midnight afterwards, so an instrument with
    very many candles is spread over as many tasks as it has days.
    """
    priced = (F.col("c") > 0) & (F.col("c") < INF) & (F.col("v") > 0)
    sums = {"start": F.min("start"), "end": F.max("end"), "candles": F.sum("candles"), "v": F.sum("v"),
            "paid": F.sum("paid"), "weight": F.sum("weight")}
    rows = minutes.select("figi", utc_date("time").alias("dt"), F.col("time").alias("start"), F.col("time").alias("end"),
                          F.lit(1).cast("long").alias("candles"), F.col("v").cast("long").alias("v"),
                          F.when(priced, F.col("c") * F.col("v")).alias("paid"), F.when(priced, F.col("v")).alias("weight"))
    for keys in (["figi", "dt"], ["figi"]):
        rows = _numbered_runs(rows, keys, "start", "end", gap_seconds).groupBy(*keys, "run").agg(*(c.alias(n) for n, c in sums.items()))
    return rows.select("figi", F.col("start").alias("session_start"), F.col("end").alias("session_end"), "candles", "v",
                       (F.col("paid") / F.col("weight")).alias("avg_price"))


def request_rates(loads: DataFrame, seconds: int = 60) -> DataFrame:
    """(requested_at, requests, rate_limited, rate) for every instant with requests.

    ``rate`` counts the requests of the ``seconds`` up to the instant.  The
    timeline is cut into slices of that length; each slice also sees the one
    before it, which is all that its rates can depend on.
    """
    length = seconds * 1_000_000
    instants = loads.groupBy("requested_at").agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "rate_limited").alias("rate_limited"))
    at = F.unix_micros("requested_at")
    seen = instants.withColumns({"at": at, "own": F.floor(at / length)}).withColumn("slice", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    up_to_now = Window.partitionBy("slice").orderBy("at").rangeBetween(1 - length, 0)
    return (seen.withColumn("rate", F.sum("requests").over(up_to_now)).where(F.col("slice") == F.col("own"))
            .select("requested_at", "requests", "rate_limited", "rate"))


def daily_bursts(rates: DataFrame, limit: int = 90) -> DataFrame:
    """One row per UTC date: its requests, the highest rate and when it was first reached, and requests beyond the limit."""
    highest = F.max(F.struct("rate", (-F.unix_micros("requested_at")).alias("earliest"), "requested_at"))
    found = rates.groupBy(utc_date("requested_at").alias("dt")).agg(
        F.sum("requests").alias("requests"), highest.alias("peak"), F.sum(F.when(F.col("rate") > limit, F.col("requests")).otherwise(0)).alias("over_limit"),
        F.sum("rate_limited").alias("rate_limited"))
    return found.select("dt", "requests", F.col("peak.rate").alias("peak"), F.col("peak.requested_at").alias("peak_at"), "over_limit", "rate_limited")
