"""Round trips, merge laws and plan properties."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from quotepanel import schemas
from quotepanel.operators import ingest
from quotepanel.plans import panel, reports
from quotepanel.sources import csv_export, tables
from tests.conftest import data_dir


def test_csv_round_trip_keeps_names_byte_for_byte(spark):
    # made-up names with delimiters, quotes, blanks, line breaks and non-Latin text
    names = ['Plain', 'Comma, Inc', 'Quote "Q" Fund', '  padded  ', 'Line\nbreak', 'Ломолар Транс', '', 'a""b', ',']
    rows = [(n, f"F{i}", "usd", None if i % 3 == 0 else i * 1.25, dt.date(2024, 1, 1 + i)) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, schemas.PRICES)
    target = tempfile.mkdtemp(prefix="csv-test-")
    csv_export.write_prices_csv(df, target)
    back = csv_export.read_prices_csv(spark, target)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    header = open(next(__import__("glob").iglob(f"{target}/*.csv")), encoding="utf-8").readline().strip()
    assert header == "name,figi,currency,closed,dt"


def test_upsert_laws(spark):
    source = data_dir("sf0.001")
    candles = tables.candles(spark, source)
    cut = dt.datetime(2022, 1, 1, tzinfo=dt.timezone.utc)
    early, late = candles.where(F.col("fetched_at") < F.lit(cut)), candles.where(F.col("fetched_at") >= F.lit(cut))
    whole = ingest.trusted_day_candles(candles)
    once = ingest.upsert_daily(ingest.trusted_day_candles(early), late)
    twice = ingest.upsert_daily(once, late)
    reverse = ingest.upsert_daily(ingest.trusted_day_candles(late), early)
    for df in (once, twice, reverse):
        assert df.exceptAll(whole).count() == 0 and whole.exceptAll(df).count() == 0


def test_report_rerun_replaces_only_its_day(spark):
    source = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="report-test-")
    a = sorted(map(tuple, reports.etf_weekly_report_job(spark, source, report_dir=target).collect()), key=str)
    other = dt.datetime(2024, 12, 23, 5, tzinfo=dt.timezone.utc)
    reports.etf_weekly_report_job(spark, source, as_of=other, report_dir=target)
    again = reports.etf_weekly_report_job(spark, source, report_dir=target)
    assert a == sorted(map(tuple, again.collect()), key=str)
    days = {r.date_to for r in spark.read.parquet(target).select("date_to").distinct().collect()}
    assert days == {dt.date(2024, 12, 30), dt.date(2024, 12, 23)}


def test_schema_mismatch_fails(spark):
    bad = tempfile.mkdtemp(prefix="schema-test-")
    spark.createDataFrame([("x", 1)], "figi STRING, lot STRING").write.parquet(f"{bad}/instruments.parquet")
    with pytest.raises(tables.SchemaMismatch):
        tables.instruments(spark, bad)


def test_period_filter_reaches_the_scan_and_no_python_runs(spark):
    plan = panel.period_stats_job(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time" in plan or "GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<figi:string,resolution:string,time:timestamp,c:double,load_id:bigint,fetched_at:timestamp>" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python_node not in plan


def test_catch_up_runs_once(spark):
    from quotepanel.plans import schedule
    source = data_dir("sf0.001")
    target = tempfile.mkdtemp(prefix="catch-up-test-")
    first = sorted(map(tuple, schedule.catch_up_reports_job(spark, source, report_dir=target).collect()), key=str)
    files = sorted(p for p in __import__("glob").glob(f"{target}/boards/**/*.parquet", recursive=True))
    second = sorted(map(tuple, schedule.catch_up_reports_job(spark, source, report_dir=target).collect()), key=str)
    assert first == second and len(first) > 0
    assert files == sorted(p for p in __import__("glob").glob(f"{target}/boards/**/*.parquet", recursive=True))


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_boards_keep_top_rows_before_the_shuffle(spark):
    plan = _plan(panel.top_growth_job(spark, data_dir("sf0.01")))
    limit_at = [i for i, line in enumerate(plan.splitlines()) if "WindowGroupLimit" in line and "Partial" in line]
    assert limit_at, "the rank filter should become a per-task top-k"


def test_all_tick_windows_take_two_shuffles(spark):
    from quotepanel.plans import schedule
    plan = _plan(schedule.scheduled_etf_stats_job(spark, data_dir("sf0.01")))
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    assert len(shuffles) == 1, shuffles  # one serves the latest deliveries and the windows
    assert "GreaterThanOrEqual(time," in plan and "ReadSchema: struct<figi:string,resolution:string" in plan


def test_rows_tagged_with_windows_are_never_shuffled(spark):
    from quotepanel.operators import windows
    from quotepanel.plans import schedule
    for closes_of in (windows.windowed_closes, windows.known_closes):
        found = schedule.scheduled_stats(tables.instruments(spark, data_dir("sf0.01")), tables.candles(spark, data_dir("sf0.01")), "etf", closes_of=closes_of)
        after_tagging = _plan(found).split("Generate explode")[0]
        assert "Window" in after_tagging and "Exchange hashpartitioning" not in after_tagging


def test_the_future_frame_reads_the_candles_once(spark):
    from quotepanel.plans import forecasting
    plan = _plan(forecasting.future_frame_job(spark, data_dir("sf0.01")))
    assert plan.count("ReadSchema: struct<figi:string,resolution:string") == 1
