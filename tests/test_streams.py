"""Stream jobs over a small feed that arrives in parts, with late, repeated and missing rows."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from quotepanel import schemas
from quotepanel.functions import calendar
from quotepanel.operators import ingest
from quotepanel.plans import schedule
from quotepanel.session import scratch_dir
from quotepanel.streaming import candles as streams
from quotepanel.streaming import tables

UTC = dt.timezone.utc
START = dt.datetime(2024, 1, 1, 7, tzinfo=UTC)
PARTS = 4
SPAN = dict(date_from=dt.date(2023, 12, 1), date_to=dt.date(2024, 12, 31))


@pytest.fixture(scope="module")
def listing(spark):
    rows = [("E1", "T1", None, "Fund one", "usd", "etf", 1, None), ("E2", "T2", None, "Fund two", "rub", "etf", 1, None),
            ("S1", "T3", None, "Share one", "usd", "stock", 1, None), ("S2", "T4", None, None, "usd", "stock", 1, None)]
    return spark.createDataFrame(rows, schemas.INSTRUMENTS)


@pytest.fixture(scope="module")
def parts():
    """Four deliveries of 30 days each, every one with late rows, exact copies and revised closes."""
    rng, out = random.Random(7), []
    for part in range(PARTS):
        rows = []
        for n in range(240):
            back = rng.choice([0, 0, 0, 0, rng.randrange(0, 30 * part + 1)])
            day = max(0, 30 * part + rng.randrange(30) - back)
            close = rng.choice([None, float("nan"), 0.0, 10.0, 11.0, 12.5, 9.0, 10.5])
            row = (rng.choice(["E1", "E2", "S1", "S2", "gone"]), rng.choice(["day", "day", "day", "1min"]),
                   START + dt.timedelta(days=day, hours=rng.choice([0, 0, 1])), 1.0, 2.0, 0.5, close, 5,
                   1000 * part + n, START + dt.timedelta(days=30 * (part + 1), seconds=n // 2))
            rows += [row] * rng.choice([1, 1, 2])
        out.append(rows)
    return out


def _arrive(spark, parts, run):
    """Write one part after the other to a new stream folder; ``run`` after each."""
    stream = scratch_dir(spark, "test-stream")
    for n, rows in enumerate(parts):
        spark.createDataFrame(rows, schemas.CANDLES).write.parquet(f"{stream}/part={n}")
        run(stream)


def _rows(df):
    df = df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _all(spark, parts):
    return spark.createDataFrame([row for rows in parts for row in rows], schemas.CANDLES)


def _scheduled(listing, candles, kind):
    return schedule.scheduled_stats(listing, candles, kind, **SPAN).select(F.lit(kind).alias("kind"), "*")


def test_daily_table_equals_one_load_of_everything(spark, parts):
    table, progress = scratch_dir(spark, "test-daily"), scratch_dir(spark, "test-progress")
    _arrive(spark, parts, lambda stream: streams.ingest_stream(spark, stream, table, progress))
    expected = _rows(ingest.trusted_day_candles(_all(spark, parts)))
    assert _rows(streams.read_clean_table(spark, table)) == expected
    plain = f"{scratch_dir(spark, 'test-plain')}/daily"
    streams.write_clean_table(spark, table, plain)
    assert _rows(spark.read.parquet(plain)) == expected


def test_a_batch_stopped_halfway_is_applied_again(spark, parts):
    table, progress = scratch_dir(spark, "test-stopped"), scratch_dir(spark, "test-progress")
    folders = []

    def run(stream):
        folders.append(stream)
        streams.ingest_stream(spark, stream, table, progress)
    _arrive(spark, parts, run)
    # As after a stop while the last batch replaced its folder: no rows there, and the batch not marked as done.
    last = Path(table.removeprefix("file:"), "batches", f"batch={PARTS - 1}")
    done = Path(progress.removeprefix("file:"), "commits")
    for path in [*last.glob("*"), *last.glob(".*.crc"), done / str(PARTS - 1), done / f".{PARTS - 1}.crc"]:
        path.unlink(missing_ok=True)
    run(folders[-1])
    assert list(last.glob("*.parquet"))
    assert _rows(streams.read_clean_table(spark, table)) == _rows(ingest.trusted_day_candles(_all(spark, parts)))


def test_window_statistics_and_boards_equal_the_scheduled_ones(spark, listing, parts):
    out, progress = scratch_dir(spark, "test-windows"), scratch_dir(spark, "test-progress")
    _arrive(spark, parts, lambda stream: streams.window_stats_stream(
        spark, stream, listing, out, progress, boards_dir=f"{out}/boards", **SPAN))
    candles = _all(spark, parts)
    expected = _scheduled(listing, candles, "etf").unionByName(_scheduled(listing, candles, "stock"))
    assert _rows(streams.read_window_stats(spark, out)) == _rows(expected) != []
    boards = streams.read_stream_boards(spark, f"{out}/boards")
    assert boards.count() > 0
    plain = scratch_dir(spark, "test-plain")
    streams.write_window_stats(spark, out, f"{plain}/stats")
    streams.write_stream_boards(spark, f"{out}/boards", f"{plain}/boards")
    assert _rows(spark.read.parquet(f"{plain}/stats")) == _rows(expected)
    assert _rows(spark.read.parquet(f"{plain}/boards")) == _rows(boards)
    on_boards = boards.select("as_of", "figi", *expected.columns[-3:]).distinct()
    assert on_boards.exceptAll(expected.select(F.col("window_end").alias("as_of"), "figi", *expected.columns[-3:])).count() == 0


def test_newest_rows_are_shuffled_once(spark):
    path = scratch_dir(spark, "test-newest")
    for batch, rows in enumerate([[("a", 1), ("a", 2), ("b", 3)], [("a", 4)], []]):
        tables.add_batch(spark.createDataFrame(rows, "key string, value int"), path, batch)
    stored = tables.read_rows(spark, path, spark.createDataFrame([], "key string, value int").schema)
    found = tables.newest(stored, ["key"])
    assert _rows(found.select("key", "value")) == [("a", 4), ("b", 3)]
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1


@pytest.mark.parametrize("kind", ["etf", "stock"])
def test_watermarked_windows_ignore_candles_behind_the_watermark(spark, listing, parts, kind):
    out, progress = scratch_dir(spark, "test-watermark"), scratch_dir(spark, "test-progress")
    _arrive(spark, parts, lambda stream: streams.watermarked_window_stats(spark, stream, listing, kind, out, progress))
    found = streams.read_watermarked(spark, out, listing, kind)

    # The same by hand: a candle counts for the windows that were still open when its part arrived.
    spec, ours = calendar.ETF_TICK if kind == "etf" else calendar.STOCK_TICK, {"etf": {"E1", "E2"}, "stock": {"S1"}}[kind]
    first = calendar.first_tick(dt.date(2023, 12, 1), spec["weekday"], spec["hour"], spec["minute"])
    ticks = [first + dt.timedelta(days=spec["step_days"] * n) for n in range(400)]
    watermark, windows = dt.datetime(1970, 1, 1, tzinfo=UTC), {}
    for rows in parts:
        seen = [r for r in rows if r[1] == "day" and r[0] in ours]
        for r in seen:
            for tick in ticks:
                if watermark < tick and tick - dt.timedelta(days=spec["window_days"]) <= r[2] < tick:
                    days = windows.setdefault((tick, r[0]), {})
                    days[r[2].date()] = max(days.get(r[2].date(), (START, -1)), (r[9], r[8]))
        watermark = max([watermark, *(r[2] - dt.timedelta(days=1) for r in seen)])
    expected = {(tick.replace(tzinfo=None), figi, len(days)) for (tick, figi), days in windows.items()
                if tick <= watermark and len(days) > 1}
    got = [(r[0], r[1], r[2]) for r in found.select(F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"), "figi", "count").collect()]
    assert sorted(got) == sorted((f"{tick:%Y-%m-%d %H:%M:%S}", figi, n) for tick, figi, n in expected) != []

    # A window whose candles all came in time has the statistics of the scheduled report.
    scheduled = _scheduled(listing, _all(spark, parts[:1]), kind)
    early = found.where(F.col("window_end") < F.lit(START + dt.timedelta(days=25)))
    assert early.count() > 0
    assert set(_rows(early)) <= set(_rows(scheduled))


def test_watermarked_windows_keep_each_open_candle_once(spark, listing, parts):
    out, progress = scratch_dir(spark, "test-watermark"), scratch_dir(spark, "test-progress")
    _arrive(spark, parts[:2], lambda stream: streams.watermarked_window_stats(spark, stream, listing, "etf", out, progress))
    ours = [r for rows in parts[:2] for r in rows if r[1] == "day" and r[0] in ("E1", "E2")]
    open_from = max(r[2] for r in ours) - dt.timedelta(days=61)  # one day of delay, 60 of the window
    kept = tables.read_batch(spark, f"{out}/open", schemas.TIMED_CLOSES, 1)
    got = [(r[0], r[1]) for r in kept.select("figi", F.unix_seconds("time")).collect()]
    assert sorted(got) == sorted({(r[0], int(r[2].timestamp())) for r in ours if r[2] > open_from}) != []


def test_price_fall_alerts_follow_late_and_revised_candles(spark, parts):
    out, progress = scratch_dir(spark, "test-falls"), scratch_dir(spark, "test-progress")
    seen = []

    def run(stream):
        streams.price_fall_stream(spark, stream, out, progress, share=0.15)
        seen.append({tuple(r) for r in streams.read_price_falls(spark, out).collect()})
    _arrive(spark, parts, run)
    for no, found in enumerate(seen, 1):
        expected, highs = set(), {}
        daily = ingest.trusted_day_candles(_all(spark, parts[:no])).where("c > 0").orderBy("figi", "dt").collect()
        for r in daily:
            high = highs.get(r.figi)
            if high is None or r.c > high[1]:
                highs[r.figi] = [r.dt, r.c, False]
            elif not high[2] and round(1 - r.c / high[1], 9) >= 0.15:
                high[2] = True
                expected.add((r.figi, high[0], high[1], r.dt, r.c, 1 - r.c / high[1]))
        assert found == expected != set()
    assert seen[0] - seen[-1]  # a later delivery withdrew or changed an alert


def test_price_falls_store_only_what_closes_need(spark, parts):
    out, progress = scratch_dir(spark, "test-falls"), scratch_dir(spark, "test-progress")
    _arrive(spark, parts[:1], lambda stream: streams.price_fall_stream(spark, stream, out, progress))
    assert spark.read.parquet(f"{out}/days/batches/batch=0").columns == schemas.TIMED_CLOSES.fieldNames()
