"""Jobs over one universe's clean price history and its statistics."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.operators import history, ranking, returns
from quotepanel.plans import defaults as D
from quotepanel.session import scratch_dir
from quotepanel.sources import tables


def _inputs(spark: SparkSession, source_dir: str):
    return tables.instruments(spark, source_dir), tables.candles(spark, source_dir)


def prices(spark: SparkSession, source_dir: str, kind: str = "etf", as_of: _dt.datetime = D.ETF_AS_OF,
           days: int = D.ETF_DAYS) -> DataFrame:
    instruments, candles = _inputs(spark, source_dir)
    return history.price_history(instruments, candles, kind, as_of, days)


def price_history_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                      as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Clean long history: one close per instrument and day over the lookback."""
    return prices(spark, source_dir, kind, as_of, days)


def period_stats_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                     as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Volatility, compounded growth and day count per instrument."""
    return returns.period_stats(prices(spark, source_dir, kind, as_of, days))


def daily_returns_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                      as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """History rows with each day's ratio and the series' total growth."""
    return returns.daily_returns(prices(spark, source_dir, kind, as_of, days))


def cumulative_growth_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                          as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Running compounded growth day by day."""
    return returns.cumulative_growth(prices(spark, source_dir, kind, as_of, days))


def series_position_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                        as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Each instrument's days numbered from 0."""
    return history.series_position(prices(spark, source_dir, kind, as_of, days))


def series_tail_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                    as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS, n: int = 5) -> DataFrame:
    """The last n days of every instrument."""
    return history.series_tail(prices(spark, source_dir, kind, as_of, days), n)


def history_coverage_job(spark: SparkSession, source_dir: str, kind: str = "stock",
                         as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Per instrument, days and non-null values held, shortest history first."""
    return history.history_coverage(prices(spark, source_dir, kind, as_of, days))


def active_instruments_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                           as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Distinct instruments with a usable history in the period, with their day count."""
    return (prices(spark, source_dir, kind, as_of, days)
            .groupBy("figi").agg(F.count(F.lit(1)).alias("days")))


def forecast_input_job(spark: SparkSession, source_dir: str, figi: str | None = None, kind: str = "stock",
                       as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """One instrument's series as (ds, y).

    Without a figi, the instrument with the most days in the period is used
    (ties by the smallest figi), found by one aggregate and a top-1.
    """
    panel = prices(spark, source_dir, kind, as_of, days)
    if figi is None:
        longest = (panel.groupBy("figi").agg(F.count(F.lit(1)).alias("n"))
                   .orderBy(F.col("n").desc(), F.col("figi").asc()).limit(1))
        return panel.join(longest.select("figi"), "figi", "left_semi").select(
            F.col("dt").alias("ds"), F.col("closed").alias("y"))
    return history.forecast_input(panel, figi)


def asset_series_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                     as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Nested form: one row per instrument with its sorted daily points."""
    instruments, candles = _inputs(spark, source_dir)
    return history.asset_series(instruments, candles, kind, as_of, days)


def explode_series_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                       as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS) -> DataFrame:
    """Nested series flattened back to the long history."""
    return history.explode_series(asset_series_job(spark, source_dir, kind, as_of, days))


def append_history_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                       cutoff: _dt.datetime = D.LOAD_CUTOFF) -> DataFrame:
    """Two loads of closes stacked, duplicates kept."""
    instruments, candles = _inputs(spark, source_dir)
    return history.append_history(instruments, candles, kind, cutoff, dedupe=False)


def append_history_dedupe_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                              cutoff: _dt.datetime = D.LOAD_CUTOFF) -> DataFrame:
    """Two loads of closes merged, the later load winning on a shared day."""
    instruments, candles = _inputs(spark, source_dir)
    return history.append_history(instruments, candles, kind, cutoff, dedupe=True)


def _stats(spark, source_dir, kind, as_of, days):
    return returns.period_stats(prices(spark, source_dir, kind, as_of, days))


def top_growth_job(spark: SparkSession, source_dir: str, kind: str = "etf", as_of: _dt.datetime = D.ETF_AS_OF,
                   days: int = D.ETF_DAYS, k: int = D.ETF_TOP, ascending: bool = False,
                   currencies=None) -> DataFrame:
    """Top k by compounded growth within each currency."""
    out = ranking.top_growth(_stats(spark, source_dir, kind, as_of, days), k, ascending, currencies)
    return out.select(*ranking.RANKED_COLUMNS)


def top_volatility_job(spark: SparkSession, source_dir: str, kind: str = "etf", as_of: _dt.datetime = D.ETF_AS_OF,
                       days: int = D.ETF_DAYS, k: int = D.ETF_TOP, ascending: bool = True,
                       currencies=None) -> DataFrame:
    """Top k by volatility within each currency."""
    out = ranking.top_volatility(_stats(spark, source_dir, kind, as_of, days), k, ascending, currencies)
    return out.select(*ranking.RANKED_COLUMNS)


def low_volatility_top_growth_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                                  as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS,
                                  pool: int = D.ETF_POOL, k: int = D.ETF_TOP, ascending_incr: bool = False,
                                  currencies=None) -> DataFrame:
    """Calm gainers: the k best growers among the p calmest of each currency."""
    out = ranking.low_volatility_top_growth(_stats(spark, source_dir, kind, as_of, days), pool, k,
                                            ascending_incr, currencies)
    return out.select(*ranking.RANKED_COLUMNS)


def high_volatility_top_growth_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                                   as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS,
                                   pool: int = D.ETF_POOL, k: int = D.ETF_TOP, ascending_incr: bool = False,
                                   currencies=None) -> DataFrame:
    """Volatile gainers: the k best growers among the p wildest of each currency."""
    out = ranking.high_volatility_top_growth(_stats(spark, source_dir, kind, as_of, days), pool, k,
                                             ascending_incr, currencies)
    return out.select(*ranking.RANKED_COLUMNS)


def multi_horizon_stats_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                            as_of: _dt.datetime = D.ETF_AS_OF, horizons=(5, 35, 60, 365)) -> DataFrame:
    """Statistics over several lookbacks side by side.

    The candles of the longest lookback are read once; each candle is tagged
    with every horizon that holds it, and one window and aggregate keyed by
    (horizon, figi) compute all horizons in one pass.
    """
    from quotepanel.operators import windows
    instruments, candles = _inputs(spark, source_dir)
    date_from, date_to = history.period_bounds(as_of, max(horizons))
    period = history.candles_in_period(candles, date_from, date_to)
    closes = windows.windowed_closes(instruments, period, kind, windows.horizon_tags(as_of, horizons),
                                     ["horizon_days"])
    stats = windows.windowed_stats(closes, ["horizon_days"], instruments, kind)
    return stats.select(F.col("horizon_days").cast("int"), *returns.STAT_COLUMNS)


def prices_csv_export_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                          as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS,
                          target_dir: str | None = None) -> DataFrame:
    """Write the history as CSV with a header and no index, and read it back."""
    from quotepanel.sources import csv_export
    target = target_dir or scratch_dir(spark, "prices-csv")
    csv_export.write_prices_csv(prices(spark, source_dir, kind, as_of, days), target)
    return csv_export.read_prices_csv(spark, target)


def max_drawdown_job(spark: SparkSession, source_dir: str, kind: str = "etf") -> DataFrame:
    """Worst loss an investor could have sat through in each instrument, over its whole history."""
    return returns.max_drawdown(history.universe_closes(
        tables.instruments(spark, source_dir), tables.candles(spark, source_dir), kind))
