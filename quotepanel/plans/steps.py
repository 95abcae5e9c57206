"""Jobs for the single steps of the screener: scans, projections, filters and
single statistics, each over the input tables with the report defaults.

They expose the building blocks the reports are made of, so each step can be
inspected on its own data.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.functions.columns import utc_date
from quotepanel.operators import history, ingest, returns, universe
from quotepanel.plans import defaults as D
from quotepanel.plans.reports import etf_layout
from quotepanel.sources import tables


def instruments_scan_job(spark: SparkSession, source_dir: str, kind: str = "etf") -> DataFrame:
    """The listing rows of one universe, read with the declared schema."""
    inst = tables.instruments(spark, source_dir)
    return inst.where(universe.norm_text("kind") == kind)


def candles_scan_job(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.ETF_AS_OF,
                     days: int = D.ETF_DAYS) -> DataFrame:
    """Day candles of a period, half-open on candle time; the bounds reach the scan."""
    date_from, date_to = history.period_bounds(as_of, days)
    return history.candles_in_period(tables.candles(spark, source_dir), date_from, date_to).where(
        F.col("resolution") == ingest.DAY)


def asset_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Name, identifier and normalised currency of every listing row."""
    return tables.instruments(spark, source_dir).select("name", "figi", universe.norm_text("currency").alias("currency"))


def close_projection_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every day delivery as (figi, UTC day, close), NaN as NULL."""
    return ingest.day_rows(tables.candles(spark, source_dir)).select("figi", "dt", F.col("c").alias("closed"))


def drop_incomplete_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Listing rows with a name, an identifier and a currency."""
    return (asset_projection_job(spark, source_dir)
            .na.drop(subset=["name", "figi", "currency"]))


def min_history_filter_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                           as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Closes of the series with more than one day in the period."""
    instruments, candles = tables.instruments(spark, source_dir), tables.candles(spark, source_dir)
    return history.price_history(instruments, candles, kind, as_of, days, min_days_test=True)


def currency_filter_job(spark: SparkSession, source_dir: str, currency: str = "usd") -> DataFrame:
    """The statistics of one currency."""
    from quotepanel.plans.panel import period_stats_job
    return period_stats_job(spark, source_dir).where(F.col("currency") == currency.strip().lower())


def figi_filter_job(spark: SparkSession, source_dir: str, figi: str | None = None) -> DataFrame:
    """One instrument's history (default: the one with the most days)."""
    from quotepanel.plans.panel import prices
    panel = prices(spark, source_dir)
    if figi is None:
        top = (panel.groupBy("figi").agg(F.count(F.lit(1)).alias("n"))
               .orderBy(F.col("n").desc(), F.col("figi")).limit(1))
        return panel.join(top.select("figi"), "figi", "left_semi").select(*history.PRICE_COLUMNS)
    return panel.where(F.col("figi") == figi)


def trailing_days_filter_job(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.ETF_AS_OF,
                             days: int = D.SCREEN_TRIM_DAYS) -> DataFrame:
    """A year of ETF history kept from the UTC date of as_of minus ``days`` on."""
    from quotepanel.plans.panel import prices
    return history.trim_to_trailing_days(prices(spark, source_dir, "etf", as_of, D.SCREEN_YEAR_DAYS), as_of, days)


def distinct_figi_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct instruments of the history."""
    from quotepanel.plans.panel import prices
    return prices(spark, source_dir).select("figi").distinct()


def _rated(spark, source_dir) -> DataFrame:
    from quotepanel.plans.panel import prices
    return returns.with_incr_rate(prices(spark, source_dir))


def volatility_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sample deviation of each instrument's daily ratios."""
    return _rated(spark, source_dir).groupBy("figi").agg(returns.std_of_ratios("incr_rate").alias("std_incr_rate"))


def total_growth_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compounded growth of each instrument."""
    return _rated(spark, source_dir).groupBy("figi").agg(returns.product_of_ratios("incr_rate").alias("total_incr"))


def observation_count_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Days per instrument."""
    from quotepanel.plans.panel import prices
    return prices(spark, source_dir).groupBy("figi").agg(F.count("dt").alias("count"))


def incr_rate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each day's close over the previous close."""
    return _rated(spark, source_dir).select("figi", "dt", "closed", "incr_rate")


def total_incr_per_row_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each history row with its instrument's total growth."""
    from quotepanel.plans.panel import prices
    return returns.daily_returns(prices(spark, source_dir)).select("figi", "dt", "total_incr")


def month_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every clean day of the feed with its 'yyyy-MM' month."""
    daily = ingest.trusted_day_closes(tables.candles(spark, source_dir))
    return daily.select("figi", "dt", F.date_format("dt", "yyyy-MM").alias("month"))


def lookback_period_job(spark: SparkSession, source_dir: str, days: int = D.ETF_DAYS) -> DataFrame:
    """For every scheduled ETF run in the log, the period its report covers."""
    runs = tables.job_runs(spark, source_dir).where(F.col("job") == D.ETF_JOB)
    return runs.select("run_id", F.col("scheduled_for").alias("as_of"),
                       (F.col("scheduled_for") - F.expr(f"INTERVAL {24 * int(days)} HOURS")).alias("date_from"),
                       utc_date(F.col("scheduled_for") - F.expr(f"INTERVAL {24 * int(days)} HOURS")).alias("day_from"),
                       utc_date("scheduled_for").alias("day_to"))


def report_captions_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Board numbers and captions of the weekly report, with the boards' sizes."""
    from quotepanel.plans.reports import etf_report
    report = etf_report(tables.instruments(spark, source_dir), tables.candles(spark, source_dir), D.ETF_AS_OF)
    labels = spark.createDataFrame([(i, f"{c.upper()} {b.title}") for i, (c, b) in enumerate(etf_layout(), 1)],
                                   "board_no INT, caption STRING")
    sizes = report.groupBy("board_no").agg(F.count(F.lit(1)).alias("rows"))
    return labels.join(sizes, "board_no", "left").select("board_no", "caption",
                                                         F.coalesce("rows", F.lit(0)).alias("rows"))


def scheduled_stats_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statistics every tick of both jobs would see."""
    from quotepanel.plans import schedule
    inst, cand = tables.instruments(spark, source_dir), tables.candles(spark, source_dir)
    etf = schedule.scheduled_stats(inst, cand, "etf").select(F.lit("etf").alias("kind"), "*")
    stock = schedule.scheduled_stats(inst, cand, "stock").select(F.lit("stock").alias("kind"), "*")
    return etf.unionByName(stock)
