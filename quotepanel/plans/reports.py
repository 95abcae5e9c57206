"""Ranked reports: the weekly ETF report, the daily stock report, the screen.

A report is data: a statistics table and a layout of (currency, board)
pairs.  Each distinct board is ranked once for all currencies of the layout
and the rows are then labelled with their board number and caption, so the
statistics are computed once and feed every board.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel import schemas
from quotepanel.operators import history, returns
from quotepanel.operators.ranking import Board, screening_boards
from quotepanel.plans import defaults as D
from quotepanel.session import scratch_dir
from quotepanel.sources import sinks, tables

BOARD_COLUMNS = ("board_no", "caption", "rank", "figi", "name", "currency", "std_incr_rate", "total_incr", "count")


def caption(currency: str, board: Board) -> str:
    return f"{currency.upper()} {board.title}"


def etf_layout(pool: int = D.ETF_POOL, k: int = D.ETF_TOP, currencies=D.REPORT_CURRENCIES):
    """Currency-major: all boards of the first currency, then the next."""
    return [(cur, b) for cur in currencies for b in screening_boards(pool, k)]


def screen_layout(pool: int = D.SCREEN_POOL, k: int = D.SCREEN_TOP, currencies=D.REPORT_CURRENCIES):
    """Board-major: each board for every currency in turn."""
    return [(cur, b) for b in screening_boards(pool, k) for cur in currencies]


def stock_layout(k: int = D.STOCK_TOP, currencies=D.REPORT_CURRENCIES):
    return [(cur, Board("Max incr", k)) for cur in currencies]


def build_boards(stats: DataFrame, layout, groups=()) -> DataFrame:
    """Rank every board of a layout; one row per (groups, board_no, rank).

    ``groups`` are extra keys (such as a tick) that split the statistics into
    separate reports.  The board labels are a literal table of one row per
    board, so joining them is a broadcast of a parameter-sized table.
    """
    spark = stats.sparkSession
    groups = list(groups)
    currencies = sorted({cur for cur, _ in layout})
    scoped = stats.where(F.col("currency").isin(currencies))
    labels = spark.createDataFrame(
        [(i, cur, b.title, caption(cur, b)) for i, (cur, b) in enumerate(layout, 1)],
        "board_no INT, currency STRING, title STRING, caption STRING")
    parts = []
    for board in dict.fromkeys(b for _, b in layout):
        ranked = board.rank(scoped, [*groups, "currency"]).withColumn("title", F.lit(board.title))
        parts.append(ranked)
    ranked_all = parts[0]
    for p in parts[1:]:
        ranked_all = ranked_all.unionByName(p)
    return (ranked_all.join(F.broadcast(labels), ["currency", "title"])
            .select(*groups, *BOARD_COLUMNS))


def _utc_date(ts: _dt.datetime) -> _dt.date:
    return ts.astimezone(D.UTC).date()


def dated_report(boards: DataFrame, date_from: _dt.date, date_to: _dt.date) -> DataFrame:
    return boards.select(F.lit(date_from).alias("date_from"), F.lit(date_to).alias("date_to"), *BOARD_COLUMNS)


def etf_report(instruments: DataFrame, candles: DataFrame, as_of: _dt.datetime,
               days: int = D.ETF_DAYS, pool: int = D.ETF_POOL, k: int = D.ETF_TOP) -> DataFrame:
    prices = history.price_history(instruments, candles, "etf", as_of, days)
    boards = build_boards(returns.period_stats(prices), etf_layout(pool, k))
    return dated_report(boards, _utc_date(as_of - _dt.timedelta(days=days)), _utc_date(as_of))


def stock_report(instruments: DataFrame, candles: DataFrame, as_of: _dt.datetime,
                 days: int = D.STOCK_DAYS, k: int = D.STOCK_TOP) -> DataFrame:
    prices = history.price_history(instruments, candles, "stock", as_of, days)
    boards = build_boards(returns.period_stats(prices), stock_layout(k))
    return dated_report(boards, _utc_date(as_of - _dt.timedelta(days=days)), _utc_date(as_of))


def screen_report(instruments: DataFrame, candles: DataFrame, as_of: _dt.datetime,
                  year_days: int = D.SCREEN_YEAR_DAYS, trim_days: int = D.SCREEN_TRIM_DAYS,
                  pool: int = D.SCREEN_POOL, k: int = D.SCREEN_TOP) -> DataFrame:
    """A year of ETF history (the length test applies to the year) trimmed to the last days."""
    year = history.price_history(instruments, candles, "etf", as_of, year_days)
    trimmed = history.trim_to_trailing_days(year, as_of, trim_days)
    boards = build_boards(returns.period_stats(trimmed), screen_layout(pool, k))
    trim_date = _utc_date(as_of) - _dt.timedelta(days=trim_days)
    return dated_report(boards, trim_date, _utc_date(as_of))


def publish_report(spark: SparkSession, report: DataFrame, report_dir: str, date_to: _dt.date) -> DataFrame:
    """Write a report into its date_to partition and return that partition as stored."""
    sinks.write_partition(report, report_dir, {"date_to": date_to})
    stored = sinks.read_back(spark, report_dir, schemas.REPORT)
    return stored.where(F.col("date_to") == F.lit(date_to)).select(*schemas.REPORT.fieldNames())


def etf_weekly_report_job(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.ETF_AS_OF,
                          report_dir: str | None = None) -> DataFrame:
    """Weekly ETF report: six boards of at most five ETFs over the 60 days before as_of."""
    report = etf_report(tables.instruments(spark, source_dir), tables.candles(spark, source_dir), as_of)
    return publish_report(spark, report, report_dir or scratch_dir(spark, "etf-report"), _utc_date(as_of))


def stock_daily_report_job(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.STOCK_AS_OF,
                           report_dir: str | None = None) -> DataFrame:
    """Daily stock report: the ten best-growing stocks of the last five days, RUB then USD."""
    report = stock_report(tables.instruments(spark, source_dir), tables.candles(spark, source_dir), as_of)
    return publish_report(spark, report, report_dir or scratch_dir(spark, "stock-report"), _utc_date(as_of))


def heuristics_screen_report_job(spark: SparkSession, source_dir: str,
                                 as_of: _dt.datetime = D.ETF_AS_OF) -> DataFrame:
    """Screening variant over 35 trailing days of a year of ETF history; six boards of ten."""
    return screen_report(tables.instruments(spark, source_dir), tables.candles(spark, source_dir), as_of)


def currency_boards_job(spark: SparkSession, source_dir: str, kind: str = "etf",
                        as_of: _dt.datetime = D.ETF_AS_OF, days: int = D.ETF_DAYS,
                        pool: int = D.ETF_POOL, k: int = D.ETF_TOP) -> DataFrame:
    """The three screening boards for every currency present in the statistics."""
    prices = history.price_history(tables.instruments(spark, source_dir), tables.candles(spark, source_dir),
                                   kind, as_of, days)
    stats = returns.period_stats(prices)
    names = {True: "min_std", False: "max_std", None: "max_incr"}
    parts = [b.rank(stats, ["currency"]).withColumn("board", F.lit(names[b.pool_calm]))
             for b in screening_boards(pool, k)]
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select("currency", "board", "rank", "figi", "name", "std_incr_rate", "total_incr", "count")
