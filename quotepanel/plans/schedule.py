"""What every scheduled tick would see and publish, and how the scheduler fared.

The scheduled statistics of all ticks are computed in one batch: every
candle is tagged with each sliding window that holds it (at most 9 windows
for the weekly ETF report, 5 for the daily stock report), and statistics are
computed per (window, figi).  Boards are then ranked per (tick, currency).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel import schemas
from quotepanel.functions import calendar
from quotepanel.functions.columns import utc_date, utc_month, whole_seconds_between
from quotepanel.operators import returns, windows
from quotepanel.plans import defaults as D
from quotepanel.plans.reports import build_boards, etf_layout, stock_layout
from quotepanel.session import scratch_dir
from quotepanel.streaming.tables import table_exists
from quotepanel.sources import sinks, tables

WINDOW = ("window_start", "window_end")
TICK_COLUMNS = tuple(schemas.TICK_REPORT.fieldNames())
JOBS = {
    "etf": (D.ETF_JOB, calendar.ETF_TICK),
    "stock": (D.STOCK_JOB, calendar.STOCK_TICK),
}


def scheduled_stats(instruments: DataFrame, candles: DataFrame, kind: str,
                    date_from: _dt.date = D.SPAN_FROM, date_to: _dt.date = D.SPAN_TO,
                    only_ticks: DataFrame | None = None, closes_of=windows.windowed_closes,
                    keys=WINDOW) -> DataFrame:
    """period_stats of every tick of a job's calendar, keyed by its window.

    ``only_ticks`` (a column ``tick``) restricts the work to some ticks;
    ``closes_of`` picks the deliveries that a window sees, and can give
    several versions of a window by more ``keys``.
    """
    _, spec = JOBS[kind]
    tag = windows.sliding_ticks(spec["window_days"], spec["slide"], spec["offset"], date_from, date_to)
    span = calendar.tick_list(date_from, date_to, spec)
    if only_ticks is not None:
        wanted = F.broadcast(only_ticks.select(F.col("tick").alias("window_end")))
        every_tick, ends = tag, only_ticks.agg(F.min("tick"), F.max("tick")).first()
        span = [] if ends[0] is None else [end.astimezone(D.UTC) for end in ends]

        def tag(df):
            return every_tick(df).join(wanted, "window_end", "left_semi")
    if span:  # only candles inside some tick's window can matter; the bounds reach the scan
        earliest = span[0] - _dt.timedelta(days=spec["window_days"])
        candles = candles.where((F.col("time") >= F.lit(earliest)) & (F.col("time") < F.lit(span[-1])))
    else:
        candles = candles.where(F.lit(False))
    closes = closes_of(instruments, candles, kind, tag, keys)
    return windows.windowed_stats(closes, keys, instruments, kind).select(*keys, *returns.STAT_COLUMNS)


def scheduled_etf_stats_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                            date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    """ETF statistics of every Monday 05:00 tick: 60-day windows ending on the ticks."""
    return scheduled_stats(tables.instruments(spark, source_dir), tables.candles(spark, source_dir),
                           "etf", date_from, date_to)


def scheduled_stock_stats_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                              date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    """Stock statistics of every daily 05:30 tick: 5-day windows ending on the ticks."""
    return scheduled_stats(tables.instruments(spark, source_dir), tables.candles(spark, source_dir),
                           "stock", date_from, date_to)


def boards_of_ticks(etf_stats: DataFrame, stock_stats: DataFrame, keys=()) -> DataFrame:
    """Boards of every tick from the per-window statistics of both jobs, apart for each value of further ``keys``."""
    etf = build_boards(etf_stats.withColumnRenamed("window_end", "as_of"), etf_layout(), [*keys, "as_of"])
    stock = build_boards(stock_stats.withColumnRenamed("window_end", "as_of"), stock_layout(), [*keys, "as_of"])
    return (etf.withColumn("job", F.lit(D.ETF_JOB)).unionByName(stock.withColumn("job", F.lit(D.STOCK_JOB)))
            .select(*keys, *TICK_COLUMNS))


def tick_boards(instruments: DataFrame, candles: DataFrame, date_from: _dt.date = D.SPAN_FROM,
                date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    return boards_of_ticks(scheduled_stats(instruments, candles, "etf", date_from, date_to),
                           scheduled_stats(instruments, candles, "stock", date_from, date_to))


def materialized_tick_boards(spark: SparkSession, instruments: DataFrame, candles: DataFrame,
                             date_from: _dt.date = D.SPAN_FROM, date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    """Tick boards computed once and checkpointed to the shared checkpoint folder.

    The per-tick statistics are stored first, so the board branches
    read them instead of recomputing them; the boards themselves (at most a
    few dozen rows per tick) are checkpointed so callers that read them
    several times, or write and return them, do not recompute the plan.
    """
    from quotepanel.session import checkpoint_root
    checkpoint_root(spark)
    etf = sinks.kept(scheduled_stats(instruments, candles, "etf", date_from, date_to), "etf-tick-stats")
    stock = sinks.kept(scheduled_stats(instruments, candles, "stock", date_from, date_to), "stock-tick-stats")
    return boards_of_ticks(etf, stock).checkpoint(eager=True)


def publish_tick_boards(spark: SparkSession, boards: DataFrame, report_dir: str) -> None:
    """Write boards into (job, tick_date) partitions, replacing only those."""
    sinks.write_partitions(boards.withColumn("tick_date", utc_date("as_of")), report_dir, ["job", "tick_date"],
                           cluster_by=["board_no", "rank"])


def read_tick_boards(spark: SparkSession, report_dir: str) -> DataFrame:
    schema = schemas.with_field(schemas.TICK_REPORT, "tick_date", "date")
    return sinks.read_back(spark, report_dir, schema).select(*TICK_COLUMNS)


def tick_boards_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                    date_to: _dt.date = D.SPAN_TO, report_dir: str | None = None) -> DataFrame:
    """Every scheduled report of the span, written partitioned by tick date.

    Returns the rows written (from their checkpoint, not by listing the
    thousands of tick partitions again).
    """
    boards = materialized_tick_boards(spark, tables.instruments(spark, source_dir),
                                      tables.candles(spark, source_dir), date_from, date_to)
    target = report_dir or scratch_dir(spark, "tick-boards")
    publish_tick_boards(spark, boards, target)
    if report_dir:  # ticks of the span that had boards before and have none now
        stored = sinks.read_back(spark, target, schemas.with_field(schemas.TICK_REPORT, "tick_date", "date"))
        span = stored.where(F.col("tick_date").between(F.lit(date_from), F.lit(date_to)))
        sinks.empty_stale_partitions(boards.withColumn("tick_date", utc_date("as_of")), target, ["job", "tick_date"], span)
    return boards


def _tick_boards_for_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    return materialized_tick_boards(spark, tables.instruments(spark, source_dir), tables.candles(spark, source_dir))


def board_membership_history_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How often each instrument sat on each board, first and last tick, best rank."""
    boards = _tick_boards_for_analysis(spark, source_dir)
    return boards.groupBy("job", "caption", "figi").agg(
        F.count(F.lit(1)).alias("appearances"), F.min("as_of").alias("first_as_of"),
        F.max("as_of").alias("last_as_of"), F.min("rank").cast("int").alias("best_rank"))


def calendars(spark: SparkSession, date_from: _dt.date, date_to: _dt.date) -> DataFrame:
    """(job, tick) of both jobs."""
    parts = [calendar.ticks(spark, job, date_from, date_to, spec) for job, spec in JOBS.values()]
    return parts[0].unionByName(parts[1])


def board_turnover_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                       date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    """Instruments entering and leaving each board from one tick to the next."""
    boards = materialized_tick_boards(spark, tables.instruments(spark, source_dir), tables.candles(spark, source_dir),
                                      date_from, date_to).select("job", "caption", "as_of", "figi", "rank")
    cal = calendars(spark, date_from, date_to)
    order = Window.partitionBy("job").orderBy("tick")
    steps = cal.select("job", F.col("tick").alias("as_of"), F.lag("tick").over(order).alias("prev_as_of"),
                       F.lead("tick").over(order).alias("next_as_of"))
    steps = F.broadcast(steps)
    cur = boards.join(steps, ["job", "as_of"])
    entered = (cur.where(F.col("prev_as_of").isNotNull())
               .join(boards.select("job", "caption", F.col("as_of").alias("prev_as_of"), "figi"),
                     ["job", "caption", "prev_as_of", "figi"], "left_anti")
               .select("job", "caption", "as_of", "figi", F.lit("entered").alias("change"), "rank"))
    left = (cur.where(F.col("next_as_of").isNotNull())
            .join(boards.select("job", "caption", F.col("as_of").alias("next_as_of"), "figi"),
                  ["job", "caption", "next_as_of", "figi"], "left_anti")
            .select("job", "caption", F.col("next_as_of").alias("as_of"), "figi",
                    F.lit("left").alias("change"), "rank"))
    return entered.unionByName(left)


def runs_per_tick(job_runs: DataFrame) -> DataFrame:
    """One row per (job, scheduled_for) of the log with its run summary."""
    last = F.max(F.struct("started_at", "run_id", "status"))
    return job_runs.groupBy("job", F.col("scheduled_for").alias("tick")).agg(
        F.count(F.lit(1)).alias("runs"),
        F.max((F.col("status") == "success").cast("int")).alias("has_success"),
        F.count(F.when(F.col("status") == "failed", 1)).alias("failed_runs"),
        F.max(whole_seconds_between("started_at", "scheduled_for")).alias("max_start_delay_s"),
        last["status"].alias("last_status"))


def tick_outcomes(spark: SparkSession, job_runs: DataFrame, date_from: _dt.date, date_to: _dt.date) -> DataFrame:
    """Every calendar tick with its runs; runs off the calendar are ignored."""
    return calendars(spark, date_from, date_to).join(runs_per_tick(job_runs), ["job", "tick"], "left")


def missed_ticks(spark: SparkSession, job_runs: DataFrame, date_from: _dt.date = D.SPAN_FROM,
                 date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    out = tick_outcomes(spark, job_runs, date_from, date_to)
    return (out.where(F.coalesce(F.col("has_success"), F.lit(0)) == 0)
            .select("job", F.col("tick").alias("scheduled_for"),
                    F.coalesce("runs", F.lit(0)).cast("long").alias("runs"), "last_status"))


def missed_report_ticks_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                            date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    """Scheduled ticks that never got a successful run."""
    return missed_ticks(spark, tables.job_runs(spark, source_dir), date_from, date_to)


def run_health_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                   date_to: _dt.date = D.SPAN_TO) -> DataFrame:
    """Monthly scheduler health per job."""
    out = tick_outcomes(spark, tables.job_runs(spark, source_dir), date_from, date_to)
    return out.groupBy("job", utc_month("tick").alias("month")).agg(
        F.count(F.lit(1)).alias("ticks"),
        F.count(F.when(F.col("has_success") == 1, 1)).alias("succeeded"),
        (F.count(F.lit(1)) - F.count(F.when(F.col("has_success") == 1, 1))).alias("missed"),
        F.coalesce(F.sum("failed_runs"), F.lit(0)).cast("long").alias("failed_runs"),
        F.count(F.when(F.col("runs") > 1, 1)).alias("reruns"),
        F.max("max_start_delay_s").alias("max_start_delay_s"))


def catch_up_reports_job(spark: SparkSession, source_dir: str, date_from: _dt.date = D.SPAN_FROM,
                         date_to: _dt.date = D.SPAN_TO, report_dir: str | None = None) -> DataFrame:
    """Rebuild the reports of every missed tick and add them to the report table.

    Only the partitions of the ticks rebuilt in this run are written, and each
    rebuilt tick is recorded in a log beside the table, so a second run finds
    nothing left to do and writes nothing.  Returns the stored rows of all
    missed ticks.
    """
    target = report_dir or scratch_dir(spark, "catch-up")
    boards_dir, done_dir = f"{target}/boards", f"{target}/rebuilt_ticks"
    instruments, candles = tables.instruments(spark, source_dir), tables.candles(spark, source_dir)
    missed = missed_ticks(spark, tables.job_runs(spark, source_dir), date_from, date_to)
    missed = missed.select("job", F.col("scheduled_for").alias("tick"))
    done = _read_or_empty(spark, done_dir, "job STRING, tick TIMESTAMP")
    todo = missed.join(done, ["job", "tick"], "left_anti").cache()
    if todo.limit(1).count() > 0:
        etf_ticks = todo.where(F.col("job") == D.ETF_JOB)
        stock_ticks = todo.where(F.col("job") == D.STOCK_JOB)
        boards = boards_of_ticks(
            scheduled_stats(instruments, candles, "etf", date_from, date_to, etf_ticks),
            scheduled_stats(instruments, candles, "stock", date_from, date_to, stock_ticks))
        publish_tick_boards(spark, boards, boards_dir)
        todo.write.mode("append").parquet(done_dir)
    todo.unpersist()
    stored = _read_tick_boards_or_empty(spark, boards_dir)
    return stored.join(F.broadcast(missed.withColumnRenamed("tick", "as_of")), ["job", "as_of"],
                       "left_semi").select(*TICK_COLUMNS)


def _read_or_empty(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """A stored table, or no rows before its first write; any other trouble with it is an error."""
    return spark.read.schema(ddl).parquet(path) if table_exists(spark, path) else spark.createDataFrame([], ddl)


def _read_tick_boards_or_empty(spark: SparkSession, path: str) -> DataFrame:
    """Stored boards, or none if no tick was ever missed; any other trouble with them is an error."""
    return read_tick_boards(spark, path) if table_exists(spark, path) else spark.createDataFrame([], schemas.TICK_REPORT)
