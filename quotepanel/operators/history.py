"""Clean price histories: the long (figi, dt, closed) panel and its nested form."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel import schemas
from quotepanel.functions.ordering import global_row_number
from quotepanel.operators.ingest import trusted_day_closes
from quotepanel.operators.universe import universe

PRICE_COLUMNS = ("name", "figi", "currency", "closed", "dt")


def period_bounds(as_of: _dt.datetime, days: int) -> tuple[_dt.datetime, _dt.datetime]:
    """Half-open period [as_of - days, as_of) on candle time."""
    return as_of - _dt.timedelta(days=int(days)), as_of


def candles_in_period(candles: DataFrame, date_from, date_to) -> DataFrame:
    """Candles with date_from <= time < date_to; the bounds reach the Parquet scan."""
    return candles.where((F.col("time") >= F.lit(date_from)) & (F.col("time") < F.lit(date_to)))


def universe_closes(instruments: DataFrame, candles: DataFrame, kind: str) -> DataFrame:
    """Trusted day closes of one universe: (name, figi, currency, closed, dt).

    Deliveries are de-duplicated first: the map-side partial aggregate cuts a
    hot instrument to one row per day and task before anything is shuffled,
    whichever join the listing gets.  The listing then joins one row per
    instrument-day (a broadcast when AQE measures it small, a sort-merge join
    otherwise).
    """
    uni = universe(instruments, kind)
    return trusted_day_closes(candles).join(uni, "figi").select(*PRICE_COLUMNS)


def keep_multi_day(prices: DataFrame, keys=("figi",)) -> DataFrame:
    """Keep series with more than one day (days with a null close count)."""
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    return prices.withColumn("_n", n).where(F.col("_n") > 1).drop("_n")


def price_history(instruments: DataFrame, candles: DataFrame, kind: str,
                  as_of: _dt.datetime, days: int, min_days_test: bool = True) -> DataFrame:
    """Clean long history of a universe over the ``days`` before ``as_of``.

    One row per (figi, dt): the latest delivery of that day's candle, NaN as
    NULL.  Instruments outside the universe drop out, and so do series with a
    single day unless ``min_days_test`` is off.
    """
    date_from, date_to = period_bounds(as_of, days)
    prices = universe_closes(instruments, candles_in_period(candles, date_from, date_to), kind)
    return keep_multi_day(prices) if min_days_test else prices


def trim_to_trailing_days(prices: DataFrame, as_of: _dt.datetime, days: int) -> DataFrame:
    """Keep rows with dt >= UTC date of as_of minus ``days`` days (no upper bound)."""
    cutoff = as_of.astimezone(_dt.timezone.utc).date() - _dt.timedelta(days=int(days))
    return prices.where(F.col("dt") >= F.lit(cutoff))


def asset_series(instruments: DataFrame, candles: DataFrame, kind: str,
                 as_of: _dt.datetime, days: int) -> DataFrame:
    """Nested history: one row per universe instrument with its sorted points.

    A series holds at most one point per day of the period, so each list is
    bounded by the period length, not by the feed size.  Instruments without
    a candle in the period get an empty list.
    """
    uni = universe(instruments, kind)
    date_from, date_to = period_bounds(as_of, days)
    closes = (trusted_day_closes(candles_in_period(candles, date_from, date_to))
              .join(uni.select("figi"), "figi", "left_semi"))
    points = (closes
              .groupBy("figi")
              .agg(F.array_sort(F.collect_list(
                  F.struct(F.col("dt").alias("dttm"), F.col("closed").alias("value")))).alias("closed")))
    empty = F.lit([]).cast(schemas.SERIES)
    return (uni.join(points, "figi", "left")
            .select("name", "figi", "currency", F.coalesce("closed", empty).alias("closed")))


def explode_series(assets: DataFrame) -> DataFrame:
    """Long history from nested series: drop lists of fewer than two points, then one row per point."""
    return (assets.where(F.size("closed") > 1)
            .select("name", "figi", "currency", F.explode("closed").alias("p"))
            .select("name", "figi", "currency", F.col("p.value").alias("closed"), F.col("p.dttm").alias("dt")))


def series_position(prices: DataFrame) -> DataFrame:
    """Number each figi's days from 0 in date order."""
    w = Window.partitionBy("figi").orderBy("dt")
    return prices.select("figi", "dt", "closed", (F.row_number().over(w) - 1).cast("int").alias("pos"))


def series_tail(prices: DataFrame, n: int) -> DataFrame:
    """The n latest days of every figi (all when it has fewer)."""
    w = Window.partitionBy("figi").orderBy(F.col("dt").desc())
    return (prices.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") <= int(n)).select(*PRICE_COLUMNS))


def history_coverage(prices: DataFrame) -> DataFrame:
    """Non-null counts per (name, figi), numbered shortest history first."""
    counts = prices.groupBy("name", "figi").agg(
        F.count("currency").alias("currency_count"),
        F.count("closed").alias("closed_count"),
        F.count(F.lit(1)).alias("dt_count"))
    return global_row_number(counts, [F.col("dt_count").asc(), F.col("figi").asc()], "coverage_rank")


def forecast_input(prices: DataFrame, figi: str) -> DataFrame:
    """One instrument's series as (ds, y)."""
    return (prices.where(F.col("figi") == F.lit(figi))
            .select(F.col("dt").alias("ds"), F.col("closed").alias("y")))


def history_bounds(daily: DataFrame) -> DataFrame:
    """First and last day, days held, null and zero closes per figi of the clean table."""
    return daily.groupBy("figi").agg(
        F.min("dt").alias("first_dt"), F.max("dt").alias("last_dt"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("c").isNull(), 1)).alias("null_closes"),
        F.count(F.when(F.col("c") == 0, 1)).alias("zero_closes"))


def series_gaps(daily: DataFrame) -> DataFrame:
    """Runs of missing weekdays between consecutive days of each figi.

    For consecutive days a < b, the weekdays strictly between them are counted
    with whole-week arithmetic on day numbers (no calendar is exploded).
    """
    w = Window.partitionBy("figi").orderBy("dt")
    pairs = daily.select("figi", F.col("dt").alias("b"), F.lag("dt").over(w).alias("a")).where(F.col("a").isNotNull())
    # Monday-based day number: 1970-01-05 was a Monday.
    a_n = F.datediff("a", F.lit("1970-01-05"))
    b_n = F.datediff("b", F.lit("1970-01-05"))

    def weekdays_before(n):
        """Weekdays in day numbers [0, n)."""
        return F.floor(n / 7) * 5 + F.least(F.pmod(n, F.lit(7)), F.lit(5))

    missing = weekdays_before(b_n) - weekdays_before(a_n + 1)
    # First weekday after a, last weekday before b.
    a_dow = F.pmod(a_n, F.lit(7))  # 0 = Monday
    first_gap = F.when(a_dow >= 4, F.date_add("a", (7 - a_dow).cast("int"))).otherwise(F.date_add("a", 1))
    b_dow = F.pmod(b_n, F.lit(7))
    last_gap = (F.when(b_dow == 0, F.date_sub("b", 3)).when(b_dow == 6, F.date_sub("b", 2))
                .otherwise(F.date_sub("b", 1)))
    return (pairs.withColumn("missing_weekdays", missing.cast("int"))
            .where(F.col("missing_weekdays") > 0)
            .select("figi", first_gap.alias("gap_from"), last_gap.alias("gap_to"), "missing_weekdays"))


def loads_by_cutoff(candles: DataFrame, cutoff) -> tuple[DataFrame, DataFrame]:
    """Split deliveries into load 1 (fetched_at < cutoff) and load 2 (the rest)."""
    first = candles.where(F.col("fetched_at") < F.lit(cutoff))
    second = candles.where(F.col("fetched_at") >= F.lit(cutoff))
    return first, second


def append_history(instruments: DataFrame, candles: DataFrame, kind: str, cutoff,
                   dedupe: bool = False) -> DataFrame:
    """Stack two loads of closes onto the same series.

    Each load is de-duplicated on its own (latest delivery per figi and day).
    Without ``dedupe`` a day present in both loads appears twice, once per
    ``load_no``; with it the later load's row wins.
    """
    first, second = loads_by_cutoff(candles, cutoff)
    one = universe_closes(instruments, first, kind).withColumn("load_no", F.lit(1))
    two = universe_closes(instruments, second, kind).withColumn("load_no", F.lit(2))
    stacked = one.unionByName(two)
    if not dedupe:
        return stacked
    w = Window.partitionBy("figi", "dt").orderBy(F.col("load_no").desc())
    return (stacked.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))
