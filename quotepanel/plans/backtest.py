"""Looking back at the scheduled boards: what was known at the time, and did they pay."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.functions.columns import INF
from quotepanel.operators import ingest, windows
from quotepanel.plans import schedule
from quotepanel.sources import sinks, tables


def boards_as_known_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every board from the deliveries that had arrived by its tick, beside the one that today's data gives."""
    instruments, candles = tables.instruments(spark, source_dir), tables.candles(spark, source_dir)
    stats = [sinks.kept(schedule.scheduled_stats(instruments, candles, kind, closes_of=windows.known_and_current_closes,
                                                 keys=["version", *schedule.WINDOW]), f"{kind}-version-stats")
             for kind in schedule.JOBS]
    boards = schedule.boards_of_ticks(*stats, keys=["version"])
    return boards.groupBy("job", "as_of", "caption", "figi").agg(*[
        F.max(F.when(F.col("version") == version, F.col(value))).alias(f"{value}_{version}")
        for value in ("rank", "total_incr") for version in ("known", "now")])


def with_growth(spans: DataFrame, closes: DataFrame) -> DataFrame:
    """``spans`` (figi, start, end and others) with ``growth``: the last close before the end over that before the start.

    Closes (figi, time, price) and spans are merged into one timeline per
    figi, read once in order of the starts and once of the ends, so nothing
    is paired up and all rows are dealt out once.
    """
    timeline = spans.withColumn("_close", F.lit(False)).unionByName(closes.select(
        "figi", F.col("time").alias("start"), F.col("time").alias("end"), "price", F.lit(True).alias("_close")), allowMissingColumns=True)

    def before(moment: str):
        so_far = Window.partitionBy("figi").orderBy(moment, "_close").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.last("price", ignorenulls=True).over(so_far)

    priced = windows.by_instrument(timeline).withColumns({"_bought": before("start"), "_sold": before("end")})
    return priced.where(~F.col("_close")).select(*spans.columns, (F.col("_sold") / F.col("_bought")).alias("growth"))


def board_backtest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Growth of every board until its next tick, beside its market's, compounded over the span."""
    instruments, candles = tables.instruments(spark, source_dir), tables.candles(spark, source_dir)
    stats = {kind: sinks.kept(schedule.scheduled_stats(instruments, candles, kind), f"{kind}-tick-stats") for kind in schedule.JOBS}
    boards = sinks.kept(schedule.boards_of_ticks(stats["etf"], stats["stock"]), "boards")
    closes = ingest.trusted_day_closes(candles).where((F.col("closed") > 0) & (F.col("closed") < F.lit(INF))).select(
        "figi", "time", F.col("closed").alias("price"))

    listed = None
    for kind, (job, spec) in schedule.JOBS.items():
        until = F.col("window_end") + F.expr(f"INTERVAL {24 * spec['step_days']} HOURS")
        rows = stats[kind].select(F.lit(job).alias("job"), "figi", "currency", F.col("window_end").alias("start"), until.alias("end"))
        listed = rows if listed is None else listed.unionByName(rows)
    growth = sinks.kept(with_growth(listed, closes).select("job", F.col("start").alias("as_of"), "figi", "currency", "growth"), "growth")

    market = growth.groupBy("job", "as_of", "currency").agg(F.avg("growth").alias("market_growth"))
    place = ["job", "as_of", "figi"]
    on_boards = growth.drop("currency").join(F.broadcast(boards.select(*place).distinct()), place, "left_semi")  # a few dozen rows a tick
    board = boards.join(on_boards, place, "left").groupBy("job", "caption", "as_of", "currency").agg(
        F.count("growth").alias("members"), F.avg("growth").alias("board_growth"))
    so_far = Window.partitionBy("job", "caption").orderBy("as_of").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return board.join(market, ["job", "as_of", "currency"], "left").select(
        "job", "caption", "as_of", "members", "board_growth", "market_growth",
        F.product(F.coalesce("board_growth", F.lit(1.0))).over(so_far).alias("value"))
