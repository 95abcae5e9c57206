"""Daily ratios, running growth and per-series statistics.

Every series is an instrument's days in date order (optionally within a
window or a month, given by extra key columns).  The ratio of a day is its
close over the previous close; the statistics are the sample deviation of
those ratios, their product and the day count.  A series holds at most one
row per calendar day, so a window over one series is bounded by its length
whatever the feed's skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.functions.columns import INF, incr_ratio, null_if_nan

STAT_COLUMNS = ("figi", "name", "currency", "std_incr_rate", "total_incr", "count")


def with_incr_rate(prices: DataFrame, keys=("figi",)) -> DataFrame:
    """Add incr_rate: close over the previous day's close within each series."""
    w = Window.partitionBy(*keys).orderBy("dt")
    return prices.withColumn("incr_rate", incr_ratio(F.col("closed"), F.lag("closed").over(w)))


def std_of_ratios(r) -> F.Column:
    """Sample deviation of the ratios, NULL when any is infinite or only one exists."""
    r = F.col(r) if isinstance(r, str) else r
    return F.when(F.max(F.abs(r)) == F.lit(INF), F.lit(None).cast("double")).otherwise(F.stddev_samp(r))


def product_of_ratios(r) -> F.Column:
    """Compounded growth; NULL when undefined (0 x infinity)."""
    r = F.col(r) if isinstance(r, str) else r
    return null_if_nan(F.product(r))


def series_stats(prices: DataFrame, keys=("figi",), carry=("name", "currency")) -> DataFrame:
    """One row per series with std_incr_rate, total_incr and count.

    The ratio window and the aggregate share the shuffle on ``keys``: the
    grouping keys extend the window's partition keys, so no second exchange.
    """
    keys, carry = list(keys), list(carry)
    rated = with_incr_rate(prices, keys)
    return rated.groupBy(*keys, *carry).agg(
        std_of_ratios("incr_rate").alias("std_incr_rate"),
        product_of_ratios("incr_rate").alias("total_incr"),
        F.count(F.lit(1)).alias("count"))


def period_stats(prices: DataFrame) -> DataFrame:
    """Statistics of every figi of a price history."""
    return series_stats(prices).select(*STAT_COLUMNS)


def daily_returns(prices: DataFrame) -> DataFrame:
    """Every history row with its ratio and the series' total growth on each row."""
    rated = with_incr_rate(prices)
    total = null_if_nan(F.product("incr_rate").over(Window.partitionBy("figi")))
    return rated.select("name", "figi", "currency", "closed", "dt", "incr_rate", total.alias("total_incr"))


def cumulative_growth(prices: DataFrame) -> DataFrame:
    """Running product of the ratios; once undefined it stays NULL."""
    rated = with_incr_rate(prices)
    w = Window.partitionBy("figi").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rated.select("figi", "dt", "closed", "incr_rate", null_if_nan(F.product("incr_rate").over(w)).alias("cum_incr"))


def max_drawdown(prices: DataFrame) -> DataFrame:
    """The deepest fall of every figi from an earlier high, with its peak, trough and recovery days.

    Only finite closes above 0 count.  Drawdowns are compared rounded to 9
    places, ties go to the earliest day; a figi that never fell has 0 and no
    dates.  All steps share one partitioning by figi.
    """
    so_far = Window.partitionBy("figi").orderBy("dt").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    high = F.max("closed").over(so_far)
    falls = (prices.where((F.col("closed") > 0) & (F.col("closed") < F.lit(INF))).withColumn("high", high)
             .withColumn("peak_dt", F.max(F.when(F.col("closed") == F.col("high"), F.col("dt"))).over(so_far))
             .withColumn("fall", 1 - F.col("closed") / F.col("high")))
    deepest = F.max(F.struct(F.round("fall", 9).alias("rounded"), (-F.unix_date("dt")).alias("_earliest"),
                             "fall", "peak_dt", F.col("dt").alias("trough_dt"), "high")).over(Window.partitionBy("figi"))
    recovered = (F.col("dt") > F.col("worst.trough_dt")) & (F.col("closed") >= F.col("worst.high"))
    found = falls.withColumn("worst", deepest).groupBy("figi", "name", "currency").agg(
        F.first("worst").alias("worst"), F.min(F.when(recovered, F.col("dt"))).alias("recovered_dt"))
    fell = F.col("worst.rounded") > 0
    return found.select("figi", "name", "currency", F.when(fell, F.col("worst.fall")).otherwise(0.0).alias("max_drawdown"),
                        *[F.when(fell, F.col(c)).alias(c.removeprefix("worst."))
                          for c in ("worst.peak_dt", "worst.trough_dt", "recovered_dt")])


def falls_from_highs(daily: DataFrame, share: float) -> DataFrame:
    """The first day after each high, and before the next one, on which a figi stood at least ``share`` below it.

    ``daily`` is the clean daily table.  Only finite closes above 0 count, and
    the first of them is a high.
    """
    days = Window.partitionBy("figi").orderBy("dt")
    before = F.max("closed").over(days.rowsBetween(Window.unboundedPreceding, -1))
    rows = (daily.select("figi", "dt", F.col("c").alias("closed")).where((F.col("closed") > 0) & (F.col("closed") < F.lit(INF)))
            .withColumn("is_high", before.isNull() | (F.col("closed") > before)).withColumn("no", F.count_if("is_high").over(days))
            .withColumn("top", F.max(F.when(F.col("is_high"), F.struct("dt", "closed"))).over(days))
            .withColumn("fall", 1 - F.col("closed") / F.col("top.closed")))
    first = F.min(F.struct("dt", "closed", "fall", "top"))
    return rows.where(F.round("fall", 9) >= share).groupBy("figi", "no").agg(first.alias("a")).select(
        "figi", F.col("a.top.dt").alias("high_dt"), F.col("a.top.closed").alias("high"), "a.dt", "a.closed", "a.fall")
