"""Statistics over trailing day windows and calendar months of the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.functions.columns import INF, null_if_nan
from quotepanel.operators import history, returns
from quotepanel.sources import tables


def whole_history(spark: SparkSession, source_dir: str, kind: str) -> DataFrame:
    return history.universe_closes(tables.instruments(spark, source_dir), tables.candles(spark, source_dir), kind)


def trailing_stats(prices: DataFrame, days: int = 60) -> DataFrame:
    """For each figi and day d, period statistics over its days in (d - days, d].

    A window's first ratio is 1 and its others are the next ratios of all its
    days but the last, so they are plain aggregates over a frame that ends the
    day before.  The 1 joins the deviation as one more value.
    """
    by_day = Window.partitionBy("figi").orderBy("_day")
    frame = by_day.rangeBetween(-(int(days) - 1), -1)
    rated = returns.with_incr_rate(prices).withColumn("_day", F.datediff("dt", F.lit("1970-01-01")))
    after = rated.select("figi", "dt", "_day", F.lead("incr_rate").over(by_day).alias("_next"))
    seen = after.select("figi", "dt", F.count("_next").over(frame).alias("_n"), F.max(F.abs("_next")).over(frame).alias("_largest"),
                        F.avg("_next").over(frame).alias("_mean"), F.var_pop("_next").over(frame).alias("_spread"),
                        F.product("_next").over(frame).alias("_growth")).where("_n > 0")
    spread = F.sqrt(F.col("_spread") + (F.col("_mean") - 1) * (F.col("_mean") - 1) / (F.col("_n") + 1))
    return seen.select("figi", "dt",
                       F.when(F.col("_largest") == F.lit(INF), F.lit(None).cast("double")).otherwise(spread).alias("std_incr_rate"),
                       null_if_nan("_growth").alias("total_incr"), (F.col("_n") + 1).alias("count"))


def trailing_stats_daily_job(spark: SparkSession, source_dir: str, kind: str = "etf", days: int = 60) -> DataFrame:
    """Rolling volatility and growth over the trailing N calendar days of every day."""
    return trailing_stats(whole_history(spark, source_dir, kind), days)


def monthly_growth_job(spark: SparkSession, source_dir: str, kind: str = "etf") -> DataFrame:
    """Statistics of every instrument in each calendar month with more than one day."""
    prices = whole_history(spark, source_dir, kind).withColumn("month", F.date_format("dt", "yyyy-MM"))
    multi = history.keep_multi_day(prices, ["figi", "month"])
    stats = returns.series_stats(multi, ["figi", "month"])
    return stats.select("figi", "month", "name", "currency", "std_incr_rate", "total_incr", "count")
