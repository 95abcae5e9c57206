"""Reruns whose results became smaller, and numbering at a size where range bounds are sampled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quotepanel import schemas
from quotepanel.functions.ordering import global_row_number
from quotepanel.plans import forecasting, reports
from quotepanel.sources import sinks


def test_ranks_of_many_rows_have_no_gaps(spark):
    rows = spark.range(200_000).select((F.hash("id") % 50).alias("n"), "id")
    ranked = global_row_number(rows, [F.col("n"), F.col("id")], "rank", partitions=16)
    assert ranked.agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()[:] == (200_000, 1, 200_000)


def test_an_empty_report_replaces_the_old_one_of_its_date_only(spark, sample_dir, tmp_path):
    target, first, second = str(tmp_path / "r"), dt.date(2024, 3, 4), dt.date(2024, 3, 11)
    report = reports.etf_weekly_report_job(spark, sample_dir).drop("date_to")
    for day in (first, second):
        assert reports.publish_report(spark, report.withColumn("date_to", F.lit(day)), target, day).count() == report.count() > 0
    assert reports.publish_report(spark, report.limit(0).withColumn("date_to", F.lit(first)), target, first).count() == 0
    assert sinks.read_back(spark, target, schemas.REPORT).select("date_to").distinct().collect() == [(second,)]


def test_partitions_that_a_rebuild_lacks_are_emptied(spark, tmp_path):
    target, ddl = str(tmp_path / "t"), "v long, month string"
    rows = spark.createDataFrame([(1, "2024-01"), (2, "2024-02"), (3, "2024-03")], ddl)
    sinks.write_partitions(rows, target, ["month"])
    sinks.empty_stale_partitions(rows.where("v != 2"), target, ["month"], sinks.read_back(spark, target, ddl))
    assert sorted(r.v for r in sinks.read_back(spark, target, ddl).collect()) == [1, 3]


def test_kinds_keep_their_own_forecasts(spark, sample_dir, tmp_path):
    stock = forecasting.forecast_all_instruments_job(spark, sample_dir, "stock", forecast_dir=str(tmp_path / "f")).count()
    etf = forecasting.forecast_all_instruments_job(spark, sample_dir, "etf", forecast_dir=str(tmp_path / "f"))
    assert etf.count() > 0 and sinks.read_back(spark, str(tmp_path / "f"), etf.schema).count() == stock + etf.count()
