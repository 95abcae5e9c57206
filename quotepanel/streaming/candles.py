"""Streaming jobs: the clean daily table and per-window statistics kept current.

The candle stream is read with the declared schema in arrival order.  Every
micro-batch adds its rows to tables that are read by rules which do not
depend on batch boundaries (the latest delivery of a day wins), so any batch
sizes, a replay of a batch, or a stop and restart from the checkpoint give the
same final tables, and late rows, however late, still land.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel import schemas
from quotepanel.functions import calendar
from quotepanel.functions.columns import utc_date
from quotepanel.operators import ingest, returns, windows
from quotepanel.operators.universe import universe
from quotepanel.plans import defaults as D
from quotepanel.plans.reports import build_boards, etf_layout, stock_layout
from quotepanel.streaming import tables

SPECS = {"etf": calendar.ETF_TICK, "stock": calendar.STOCK_TICK}
JOB_OF = {"etf": D.ETF_JOB, "stock": D.STOCK_JOB}
BATCH_BYTES = 64 * 1024 ** 3  # new files that one micro-batch takes on
WINDOW = ["window_start", "window_end"]


def candle_stream(spark: SparkSession, stream_dir: str, max_bytes_per_trigger: int = BATCH_BYTES) -> DataFrame:
    """Raw deliveries as a stream, declared schema, a bounded amount of new files per batch."""
    return (spark.readStream.schema(schemas.CANDLES)
            .option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(stream_dir).select(*schemas.CANDLES.fieldNames()))


def _run(stream: DataFrame, handler, checkpoint_dir: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint_dir)
             .trigger(availableNow=True).start())
    query.awaitTermination()


# ---- clean daily table ----------------------------------------------------------------

def ingest_stream(spark: SparkSession, stream_dir: str, table_dir: str, checkpoint_dir: str,
                  max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Keep the clean daily table current from the candle stream (runs until caught up)."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        tables.add_batch(ingest.trusted_day_candles(batch), table_dir, batch_id)
    _run(candle_stream(spark, stream_dir, max_bytes_per_trigger), merge, checkpoint_dir)


def read_clean_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The clean daily table that ``ingest_stream`` keeps."""
    return ingest.latest_days(tables.read_rows(spark, table_dir, schemas.DAILY_CANDLES))


def write_clean_table(spark: SparkSession, table_dir: str, target: str) -> None:
    """Store the clean daily table as it stands now as a plain Parquet table in the new folder ``target``."""
    tables.write_plain(read_clean_table(spark, table_dir), target, ["dt", "figi"])


# ---- window statistics revised by late rows ---------------------------------------------

def _newest_stats(rows: DataFrame) -> DataFrame:
    return tables.newest(rows, ["kind", "window_end", "figi"])


def _newest_boards(rows: DataFrame) -> DataFrame:
    return tables.newest(rows, ["job", "as_of"])


def _month(ts) -> F.Column:
    """Months since year 0 of a timestamp's UTC date, by which stored candles are laid out."""
    return 12 * F.year(utc_date(ts)) + F.month(utc_date(ts))


def _revised_stats(arrived: DataFrame, stored: DataFrame, instruments: DataFrame, kind: str, batch_id: int,
                   date_from: _dt.date, date_to: _dt.date) -> DataFrame:
    """Statistics of every (window, figi) that the arrived candles change, from the stored candles."""
    spec = SPECS[kind]
    tag = windows.sliding_ticks(spec["window_days"], spec["slide"], spec["offset"], date_from, date_to)
    figis = universe(instruments, kind).select("figi")
    reach = F.expr(f"INTERVAL {spec['window_days']} DAYS")
    around = F.explode(F.sequence(_month(F.col("time") - reach), _month(F.col("time") + reach)))
    touched = arrived.join(figis, "figi", "left_semi").select("figi", around.alias("month")).distinct()
    months = [row[0] for row in touched.select("month").distinct().collect()]  # at most those of the whole history
    near = windows.by_instrument(stored.where(F.col("month").isin(months)).join(figis, "figi", "left_semi"))
    # Joined by figi alone, the candles stay where they were dealt to.
    near = near.join(touched.groupBy("figi").agg(F.collect_set("month").alias("months")), "figi")
    candles = ingest.latest_delivery(near.where(F.array_contains("months", F.col("month"))), ["figi", "time"], ["dt", "c", "batch"])
    closes = windows.latest_per_window_day(tag(candles), WINDOW, ["batch"])
    newest = F.max("batch").over(Window.partitionBy(*WINDOW, "figi"))
    changed = closes.withColumn("_newest", newest).where(F.col("_newest") == batch_id).drop("batch", "_newest")
    stats = windows.windowed_stats(changed, WINDOW, instruments, kind)
    return stats.select(F.lit(kind).alias("kind"), *WINDOW, *returns.STAT_COLUMNS)


def _revised_boards(ticks: DataFrame, stats: DataFrame, kind: str) -> DataFrame:
    """The boards of some ticks from their stored statistics.

    Each tick also gets a row without a board, so that a tick whose boards
    have become empty replaces its old ones too.
    """
    theirs = stats.where(F.col("kind") == kind).join(ticks.where(F.col("kind") == kind), "window_end", "left_semi")
    boards = build_boards(theirs.withColumnRenamed("window_end", "as_of"),
                          etf_layout() if kind == "etf" else stock_layout(), ["as_of"])
    rows = boards.unionByName(ticks.where(F.col("kind") == kind).select(F.col("window_end").alias("as_of")),
                              allowMissingColumns=True)
    return rows.select(F.lit(JOB_OF[kind]).alias("job"), *schemas.TICK_REPORT.fieldNames()[1:])


def window_stats_stream(spark: SparkSession, stream_dir: str, instruments: DataFrame, out_dir: str,
                        checkpoint_dir: str, boards_dir: str | None = None, date_from: _dt.date = D.SPAN_FROM,
                        date_to: _dt.date = D.SPAN_TO, max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Keep ETF and stock window statistics (and optionally the tick boards) current.

    Per micro-batch: store its candles by month, find the (window, figi) pairs
    that they change, and recompute exactly those from the stored candles of the
    months around them; a late candle brings in its own months only.  With
    ``boards_dir``, the boards of every revised tick are rebuilt from its
    stored statistics and replace that tick's boards.
    """
    by_time, stats_dir = f"{out_dir}/candles_by_time", f"{out_dir}/stats"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.add_batch(windows.timed_closes(batch).withColumn("month", _month("time")), by_time, batch_id, ["month"])
        arrived = tables.read_batch(spark, by_time, schemas.CANDLES_BY_TIME, batch_id)
        stored = tables.read_rows(spark, by_time, schemas.CANDLES_BY_TIME).where(F.col("batch") <= batch_id)
        revised = [_revised_stats(arrived, stored, instruments, kind, batch_id, date_from, date_to) for kind in SPECS]
        tables.add_batch(reduce(DataFrame.unionByName, revised), stats_dir, batch_id)
        if boards_dir:
            ticks = tables.read_batch(spark, stats_dir, schemas.WINDOW_STATS, batch_id).select("kind", "window_end").distinct()
            ends = F.unix_seconds("window_end")
            span = ticks.agg(F.min(ends), F.max(ends)).first()
            near = F.col("window_end").between(*[F.timestamp_seconds(F.lit(end).cast("long")) for end in span])
            stats = _newest_stats(tables.read_rows(spark, stats_dir, schemas.WINDOW_STATS).where(near))
            boards = [_revised_boards(ticks, stats, kind) for kind in SPECS]
            tables.add_batch(reduce(DataFrame.unionByName, boards), boards_dir, batch_id)

    _run(candle_stream(spark, stream_dir, max_bytes_per_trigger), handle, checkpoint_dir)


def read_window_stats(spark: SparkSession, out_dir: str) -> DataFrame:
    """The window statistics that ``window_stats_stream`` keeps."""
    stored = tables.read_rows(spark, f"{out_dir}/stats", schemas.WINDOW_STATS)
    return _newest_stats(stored).select(*schemas.WINDOW_STATS.fieldNames())


def write_window_stats(spark: SparkSession, out_dir: str, target: str) -> None:
    """Store the window statistics as they stand now as a plain Parquet table in the new folder ``target``."""
    tables.write_plain(read_window_stats(spark, out_dir), target, ["window_end", "figi"])


def read_stream_boards(spark: SparkSession, boards_dir: str) -> DataFrame:
    """The boards that ``window_stats_stream`` keeps, each tick as last rebuilt."""
    stored = tables.read_rows(spark, boards_dir, schemas.TICK_REPORT)
    return _newest_boards(stored).where(F.col("board_no").isNotNull()).select(*schemas.TICK_REPORT.fieldNames())


def write_stream_boards(spark: SparkSession, boards_dir: str, target: str) -> None:
    """Store the boards as they stand now as a plain Parquet table in the new folder ``target``."""
    tables.write_plain(read_stream_boards(spark, boards_dir), target, ["as_of", "job"])


# ---- alerts on falling prices ---------------------------------------------------------------

def price_fall_stream(spark: SparkSession, stream_dir: str, out_dir: str, checkpoint_dir: str, share: float = 0.2,
                      max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Keep one alert for each time an instrument has fallen by ``share`` from a high.

    Per micro-batch: store its closes, and find the alerts of the instruments
    among them anew from their stored days.  So a late or revised candle adds,
    changes or withdraws alerts, and others stay as they are.
    """
    days_dir, alerts_dir = f"{out_dir}/days", f"{out_dir}/alerts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        tables.add_batch(windows.timed_closes(batch), days_dir, batch_id)
        touched = tables.read_batch(spark, days_dir, schemas.TIMED_CLOSES, batch_id).select("figi").distinct()
        stored = tables.read_rows(spark, days_dir, schemas.TIMED_CLOSES).where(F.col("batch") <= batch_id).drop("batch")
        ours = windows.by_instrument(stored).join(touched, "figi", "left_semi")  # dealt out once for all that follows
        alerts = returns.falls_from_highs(ingest.latest_delivery(ours, ["figi", "dt"], ["time", "c"]), share)
        # The row without an alert replaces those of an instrument that has none left.
        tables.add_batch(alerts.unionByName(touched, allowMissingColumns=True), alerts_dir, batch_id)

    _run(candle_stream(spark, stream_dir, max_bytes_per_trigger), handle, checkpoint_dir)


def read_price_falls(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts that ``price_fall_stream`` keeps."""
    stored = tables.newest(tables.read_rows(spark, f"{out_dir}/alerts", schemas.PRICE_FALLS), ["figi"])
    return stored.where(F.col("dt").isNotNull()).select(*schemas.PRICE_FALLS.fieldNames())


# ---- watermarked windows: emitted once, late rows dropped ---------------------------------

def _behind(newest, delay: str) -> F.Column:
    """The watermark ``delay`` behind the newest candle; before any candle, the epoch."""
    return F.greatest(F.timestamp_seconds(F.lit(0)), newest - F.expr(f"INTERVAL {delay}"))


def watermarked_window_stats(spark: SparkSession, stream_dir: str, instruments: DataFrame, kind: str,
                             out_dir: str, checkpoint_dir: str, delay: str = "1 day",
                             max_bytes_per_trigger: int = BATCH_BYTES) -> None:
    """Window statistics behind an event-time watermark, each window emitted once.

    The watermark trails the newest candle by ``delay``.  A micro-batch emits
    the windows whose end it passes, from the batch and the candles kept for
    them, and keeps the latest deliveries that windows still open can hold: a
    candle is kept once, however many windows hold it.  Candles of windows
    already emitted are discarded.
    """
    spec = SPECS[kind]
    figis = universe(instruments, kind).select("figi")
    tag = windows.sliding_ticks(spec["window_days"], spec["slide"], spec["offset"])
    open_dir, stats_dir = f"{out_dir}/open", f"{out_dir}/stats"

    def latest(rows: DataFrame) -> DataFrame:
        return ingest.latest_delivery(windows.by_instrument(rows), ["figi", "time"], ["dt", "c"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = windows.timed_closes(batch).join(figis, "figi", "left_semi")
        kept = (tables.read_batch(spark, open_dir, schemas.TIMED_CLOSES, batch_id - 1) if batch_id
                else spark.createDataFrame([], schemas.TIMED_CLOSES))
        marks = kept.agg(F.max("time").alias("old")).crossJoin(rows.agg(F.max("time").alias("new")))
        passed, reached = marks.select(*[F.unix_seconds(_behind(newest, delay)) for newest in (F.col("old"), F.greatest("old", "new"))]).first()
        passed, reached = (F.timestamp_seconds(F.lit(second).cast("long")) for second in (passed, reached))
        rows = rows.unionByName(kept)
        closed = tag(latest(rows)).where((F.col("window_end") > passed) & (F.col("window_end") <= reached))
        days = ingest.latest_delivery(closed, [*WINDOW, "figi", "dt"], ["c"]).withColumnRenamed("c", "closed")
        stats = returns.series_stats(days, [*WINDOW, "figi"], carry=()).where(F.col("count") > 1)
        tables.add_batch(stats, stats_dir, batch_id)
        still_open = F.col("time") > reached - F.expr(f"INTERVAL {spec['window_days']} DAYS")
        tables.add_batch(latest(rows.where(still_open)), open_dir, batch_id)

    _run(candle_stream(spark, stream_dir, max_bytes_per_trigger), handle, checkpoint_dir)


def read_watermarked(spark: SparkSession, out_dir: str, instruments: DataFrame, kind: str) -> DataFrame:
    """The windows that ``watermarked_window_stats`` has emitted."""
    stored = tables.read_rows(spark, f"{out_dir}/stats", schemas.EMITTED_STATS)
    return stored.join(universe(instruments, kind), "figi").select(
        F.lit(kind).alias("kind"), "window_start", "window_end", *returns.STAT_COLUMNS)
