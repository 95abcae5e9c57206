"""Statistics over many overlapping windows in one pass.

A tick's window holds the candles whose time lies in its half-open range,
and within a window a day counts once, by its latest delivery.  Deliveries
are dealt out by figi and reduced to one per (figi, candle time); each
surviving candle is then tagged with every window that holds it (a bounded
fan-out: duration / slide windows per candle) and the latest per window-day
is picked.  Dealing out by figi serves all of this, the ratio window and the
final aggregate: a delivery is shuffled once, the tagged rows never.
"""

from __future__ import annotations

import datetime as _dt

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.functions.columns import utc_date
from quotepanel.operators.ingest import day_rows, latest_delivery
from quotepanel.operators.returns import series_stats
from quotepanel.operators.universe import universe


def timed_closes(candles: DataFrame) -> DataFrame:
    """The day candles with what a window needs of them: (figi, time, dt, c, fetched_at, load_id)."""
    return day_rows(candles).select("figi", "time", "dt", "c", "fetched_at", "load_id")


def by_instrument(rows: DataFrame) -> DataFrame:
    """``rows`` dealt out by figi, over as many tasks as the session shuffles to.

    The number is fixed because the tagged rows are several times as many as
    those that Spark would merge small partitions by.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "figi")


def windowed_closes(instruments: DataFrame, candles: DataFrame, kind: str, tag, keys) -> DataFrame:
    """Trusted closes per window: (keys..., figi, closed, dt) of the universe's figis.

    ``tag`` maps the per-time candles to rows with the window ``keys`` added
    (one row per window holding the candle).  Names are not carried here; they
    join the per-window statistics, which are far fewer rows.
    """
    keys = list(keys)
    figis = universe(instruments, kind).select("figi")
    wanted = by_instrument(timed_closes(candles).join(figis, "figi", "left_semi"))  # other universes go before the shuffle
    return latest_per_window_day(tag(latest_delivery(wanted, ["figi", "time"], ["dt", "c"])), keys)


def _deliveries(instruments: DataFrame, candles: DataFrame, kind: str, tag) -> tuple[DataFrame, Column, Column]:
    """All deliveries tagged with their windows, which of them a window knew at its end, and which are the last.

    A delivery of a candle stands from its arrival until the next one's, so
    each window knows one delivery per candle, however often it came.
    """
    figis = universe(instruments, kind).select("figi")
    rows = timed_closes(candles).join(figis, "figi", "left_semi")
    arrivals = Window.partitionBy("figi", "time").orderBy("fetched_at", "load_id", "c")
    tagged = tag(by_instrument(rows).distinct().withColumn("_next", F.lead(F.struct("fetched_at")).over(arrivals)))
    last = F.col("_next").isNull()
    return tagged, (F.col("fetched_at") < F.col("window_end")) & (last | (F.col("_next.fetched_at") >= F.col("window_end"))), last


def known_closes(instruments: DataFrame, candles: DataFrame, kind: str, tag, keys) -> DataFrame:
    """``windowed_closes`` from only the deliveries that had arrived before each window's end."""
    tagged, known, _ = _deliveries(instruments, candles, kind, tag)
    return latest_per_window_day(tagged.where(known), keys)


def known_and_current_closes(instruments: DataFrame, candles: DataFrame, kind: str, tag, keys) -> DataFrame:
    """``known_closes`` and ``windowed_closes`` from one shuffle; the key ``version`` is 'known' or 'now'."""
    tagged, known, last = _deliveries(instruments, candles, kind, tag)
    versions = F.array_compact(F.array(F.when(known, F.lit("known")), F.when(last, F.lit("now"))))
    return latest_per_window_day(tagged.withColumn("version", F.explode(versions)), keys)


def latest_per_window_day(tagged: DataFrame, keys, carry=()) -> DataFrame:
    """(keys..., figi, dt, closed, carry...): each day of a window once, by the latest delivery the window holds."""
    latest = Window.partitionBy(*keys, "figi", "dt").orderBy(F.col("fetched_at").desc(), F.col("load_id").desc())
    return (tagged.withColumn("_rn", F.row_number().over(latest)).where(F.col("_rn") == 1)
            .select(*keys, "figi", "dt", F.col("c").alias("closed"), *carry))


def windowed_stats(closes: DataFrame, keys, instruments: DataFrame, kind: str) -> DataFrame:
    """period_stats per (window, figi), after the more-than-one-day test, with names joined last."""
    keys = list(keys)
    stats = series_stats(closes, [*keys, "figi"], carry=()).where(F.col("count") > 1)
    return stats.join(universe(instruments, kind), "figi")


def sliding_ticks(duration_days: int, slide: str, offset: str, date_from: _dt.date | None = None, date_to: _dt.date | None = None):
    """Tag candles with every window [T - duration, T) whose tick T falls in the span, if one is given.

    Window starts are aligned to the epoch plus ``offset``; a start of
    T - duration for every tick T makes the windows end on the ticks
    themselves.  The starts come from ``explode``, which leaves rows where
    they were dealt to; Spark takes those of its own sliding ``window`` for
    dealt out anew.
    """
    length, step, first = (int(pd.Timedelta(x).total_seconds()) for x in (f"{duration_days} days", slide, offset))

    def tag(df: DataFrame) -> DataFrame:
        at = F.unix_seconds("time")
        starts = F.sequence(at - F.pmod(at - first, F.lit(step)), at - (length - 1), F.lit(-step).cast("long"))
        out = df.withColumn("_start", F.explode(starts)).select(
            "*", F.timestamp_seconds("_start").alias("window_start"),
            F.timestamp_seconds(F.col("_start") + length).alias("window_end")).drop("_start")
        end_day = utc_date("window_end")
        out = out.where(end_day >= F.lit(date_from)) if date_from else out
        return out.where(end_day <= F.lit(date_to)) if date_to else out
    return tag


def horizon_tags(as_of: _dt.datetime, horizons) -> callable:
    """Tag candles with every lookback [as_of - h days, as_of) that holds them."""
    def tag(df: DataFrame) -> DataFrame:
        flags: list[Column] = [F.when(F.col("time") >= F.lit(as_of - _dt.timedelta(days=int(h))), F.lit(int(h)))
                               for h in horizons]
        inside = df.where(F.col("time") < F.lit(as_of))
        return inside.withColumn("horizon_days", F.explode(F.array_compact(F.array(*flags))))
    return tag
