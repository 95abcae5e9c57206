"""Forecast jobs: splits, per-instrument fits, predictions, bands and hold-out checks."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel import schemas
from quotepanel.functions.columns import sort_key
from quotepanel.operators import forecast, history, split, universe, windows
from quotepanel.plans import defaults as D
from quotepanel.session import checkpoint_root, scratch_dir
from quotepanel.sources import sinks, tables

SHARE = 0.2


def _prices(spark, source_dir, kind, as_of, days):
    return history.price_history(tables.instruments(spark, source_dir), tables.candles(spark, source_dir),
                                 kind, as_of, days)


def split_by_date_job(spark: SparkSession, source_dir: str, split_dt: _dt.date | None = None,
                      test_share: float | None = None, kind: str = "stock",
                      as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Label each day train (on or before the split date) or test."""
    if split_dt is None and test_share is None:
        split_dt = as_of.astimezone(D.UTC).date() - _dt.timedelta(days=days // 5)
    out = split.split_series(_prices(spark, source_dir, kind, as_of, days), split_dt, test_share)
    return out.select("figi", "dt", "closed", "split")


def split_by_share_job(spark: SparkSession, source_dir: str, share: float = SHARE, kind: str = "stock",
                       as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Hold out the last share of each instrument's days."""
    out = split.split_series(_prices(spark, source_dir, kind, as_of, days), None, share)
    return out.select("figi", "dt", "closed", "split")


def _train_rows(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("split") == "train").select("figi", F.col("dt").alias("ds"), F.col("closed").alias("y"))


def _train(spark, source_dir, share, kind, as_of, days) -> DataFrame:
    return _train_rows(split_by_share_job(spark, source_dir, share, kind, as_of, days))


def _split_once(spark, source_dir, share, kind, as_of, days) -> DataFrame:
    """The labelled history from one pass over the candles, for jobs that fit and predict."""
    checkpoint_root(spark)
    return split_by_share_job(spark, source_dir, share, kind, as_of, days).checkpoint(eager=True)


def trend_fit_job(spark: SparkSession, source_dir: str, share: float = SHARE, kind: str = "stock",
                  as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Least-squares line per instrument through its training closes."""
    return forecast.trend_lines(_train(spark, source_dir, share, kind, as_of, days))


def _stored_models(spark: SparkSession, train: DataFrame, models_dir: str | None = None) -> DataFrame:
    """Models fitted once and kept as a table, however often a job reads them."""
    target = models_dir or scratch_dir(spark, "forecast-models")
    sinks.write_table(forecast.fit_models(train), target)
    return spark.read.schema(forecast.MODEL_DDL).parquet(target)


def forecast_fit_job(spark: SparkSession, source_dir: str, share: float = SHARE, kind: str = "stock",
                     as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Trend-plus-seasonality model per instrument, kept as rows."""
    return forecast.fit_models(_train(spark, source_dir, share, kind, as_of, days)).select(
        "figi", "origin", "span_days", "n_train", "coef", "sigma")


def _future_frame(split_rows: DataFrame, models: DataFrame) -> DataFrame:
    fitted = split_rows.join(models.select("figi"), "figi", "left_semi")
    train = fitted.where(F.col("split") == "train")
    past = train.select("figi", F.col("dt").alias("ds"), F.lit(False).alias("is_future"))
    tests = fitted.groupBy("figi").agg(F.max(F.when(F.col("split") == "train", F.col("dt"))).alias("last"),
                                       F.count(F.when(F.col("split") == "test", 1)).alias("m"))
    ahead = forecast.future_days(tests, "m").withColumn("is_future", F.lit(True))
    return past.unionByName(ahead)


def future_frame_job(spark: SparkSession, source_dir: str, share: float = SHARE, kind: str = "stock",
                     as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Training days plus as many calendar days as each instrument has test rows.

    Everything about an instrument comes from windows over its days, so they
    are dealt out and sorted once; its last training day brings the days ahead.
    """
    prices = history.price_history(tables.instruments(spark, source_dir), tables.candles(spark, source_dir), kind, as_of, days, False)
    rows = split.split_series(history.keep_multi_day(windows.by_instrument(prices)), None, share)
    train, whole = F.col("split") == "train", Window.partitionBy("figi")
    counted = rows.withColumns({"n": F.count(F.when(train, F.col("closed"))).over(whole),
                                "m": F.count(F.when(~train, 1)).over(whole).cast("int")}).where(train & (F.col("n") >= forecast.MIN_ROWS))
    counted = counted.withColumn("back", F.row_number().over(whole.orderBy(F.col("dt").desc())))
    steps = F.when((F.col("back") == 1) & (F.col("m") > 0), F.sequence(F.lit(0), F.col("m"))).otherwise(F.array(F.lit(0)))
    return counted.select("figi", "dt", F.explode(steps).alias("k")).select(
        "figi", F.date_add("dt", F.col("k")).alias("ds"), (F.col("k") > 0).alias("is_future"))


def _predictions(spark, source_dir, share, kind, as_of, days, mode="full") -> DataFrame:
    rows = _split_once(spark, source_dir, share, kind, as_of, days)
    models = _stored_models(spark, _train_rows(rows))
    frame = _future_frame(rows, models).select("figi", "ds")
    if mode == "trend":
        lines = forecast.trend_lines(_train_rows(rows))
        return forecast.trend_predict(frame, lines).withColumn("yhat_lower", F.lit(None).cast("double")) \
            .withColumn("yhat_upper", F.lit(None).cast("double"))
    if mode != "full":
        raise ValueError("mode is 'full' or 'trend'")
    return forecast.predict(frame, models)


def forecast_predict_job(spark: SparkSession, source_dir: str, mode: str = "full", share: float = SHARE,
                         kind: str = "stock", as_of: _dt.datetime = D.STOCK_AS_OF,
                         days: int = D.FORECAST_DAYS) -> DataFrame:
    """Predicted close on each date of every instrument's future frame."""
    return _predictions(spark, source_dir, share, kind, as_of, days, mode).select("figi", "ds", "yhat")


def forecast_interval_job(spark: SparkSession, source_dir: str, share: float = SHARE, kind: str = "stock",
                          as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """The 80% band around every predicted close."""
    return _predictions(spark, source_dir, share, kind, as_of, days).select(
        "figi", "ds", "yhat", "yhat_lower", "yhat_upper")


def forecast_vs_actual_job(spark: SparkSession, source_dir: str, share: float = SHARE, kind: str = "stock",
                           as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS) -> DataFrame:
    """Training closes, held-out closes and predictions lined up by date."""
    rows = _split_once(spark, source_dir, share, kind, as_of, days)
    models = _stored_models(spark, _train_rows(rows))
    preds = forecast.predict(_future_frame(rows, models).select("figi", "ds"), models).select("figi", "ds", "yhat")
    actual = rows.join(models.select("figi"), "figi", "left_semi").select(
        "figi", F.col("dt").alias("ds"), "split", F.col("closed").alias("y"))
    out = actual.join(preds, ["figi", "ds"], "full")
    return out.select("figi", "ds", F.coalesce("split", F.lit("future")).alias("split"), "y", "yhat")


def forecast_all_instruments_job(spark: SparkSession, source_dir: str, kind: str = "stock",
                                 as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS,
                                 horizon: int = 30, forecast_dir: str | None = None) -> DataFrame:
    """Every instrument forecast for the next h calendar days from its whole history."""
    series = _prices(spark, source_dir, kind, as_of, days).select(
        "figi", F.col("dt").alias("ds"), F.col("closed").alias("y"))
    models = _stored_models(spark, series)
    last = series.groupBy("figi").agg(F.max("ds").alias("last")) \
        .withColumn("h", F.lit(int(horizon)))
    frame = forecast.future_days(last.join(models.select("figi"), "figi", "left_semi"), "h")
    out = forecast.predict(frame, models).select(*schemas.FORECAST.fieldNames())
    target = forecast_dir or scratch_dir(spark, "forecasts")
    as_of_date = as_of.astimezone(D.UTC).date()
    sinks.write_partition(out, target, {"kind": kind, "as_of_date": as_of_date})
    stored = sinks.read_back(spark, target, schemas.with_field(schemas.with_field(schemas.FORECAST, "kind", "string"), "as_of_date", "date"))
    return stored.where((F.col("kind") == kind) & (F.col("as_of_date") == F.lit(as_of_date))).select(*schemas.FORECAST.fieldNames())


def holdout_rows(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.STOCK_AS_OF,
                 days: int = D.FORECAST_DAYS, n: int = 80, share: float = SHARE) -> DataFrame:
    """Non-null closes of the first n stocks, labelled train or test."""
    inst = tables.instruments(spark, source_dir)
    first = universe.universe_limit(inst, "stock", n).select("figi")
    candles = tables.candles(spark, source_dir).join(first, "figi", "left_semi")
    rows = history.price_history(inst, candles, "stock", as_of, days).where(F.col("closed").isNotNull())
    return split.split_by_share(rows, share).select(
        "figi", F.col("dt").alias("ds"), "split", F.col("closed").alias("y"))


def stock_forecast_holdout_job(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.STOCK_AS_OF,
                               days: int = D.FORECAST_DAYS, n: int = 80, share: float = SHARE,
                               models_dir: str | None = None) -> DataFrame:
    """Forecast study: fit on the train days of the first n stocks, predict train and held-out days.

    The fitted models are kept as a table of rows (figi, origin, span,
    coefficients, residual deviation, band offsets); predictions read the
    stored models, so each instrument is fitted exactly once.
    """
    checkpoint_root(spark)
    # The study's rows (at most n series) feed both the fit and the prediction; materialise them once.
    rows = holdout_rows(spark, source_dir, as_of, days, n, share).checkpoint(eager=True)
    return _study(spark, rows, models_dir)


def _study(spark: SparkSession, rows: DataFrame, models_dir: str | None = None) -> DataFrame:
    models = _stored_models(spark, rows.where(F.col("split") == "train").select("figi", "ds", "y"), models_dir)
    return forecast.predict(rows, models).select("figi", "ds", "split", "y", "yhat", "yhat_lower", "yhat_upper")


def forecast_holdout_error_job(spark: SparkSession, source_dir: str, as_of: _dt.datetime = D.STOCK_AS_OF,
                               days: int = D.FORECAST_DAYS, n: int = 80, share: float = SHARE) -> DataFrame:
    """Hold-out mean absolute error of the full model against a straight line through the same train days."""
    checkpoint_root(spark)
    rows = holdout_rows(spark, source_dir, as_of, days, n, share).checkpoint(eager=True)
    lines = forecast.trend_lines(rows.where(F.col("split") == "train").select("figi", "ds", "y"))
    test = _study(spark, rows).where(F.col("split") == "test").join(lines, "figi", "left")
    t = F.datediff("ds", "origin").cast("double")
    line = F.col("intercept") + F.col("slope") * t
    return test.groupBy("figi").agg(
        F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(F.col("y") - F.col("yhat"))).alias("mae_full"),
        F.avg(F.abs(F.col("y") - line)).alias("mae_trend")).withColumn(
        "full_beats_trend", F.col("mae_full") < F.col("mae_trend"))


def forecast_cross_validation_job(spark: SparkSession, source_dir: str, kind: str = "stock",
                                  as_of: _dt.datetime = D.STOCK_AS_OF, days: int = D.FORECAST_DAYS,
                                  initial: int = 730, period: int = 180, horizon: int = 90) -> DataFrame:
    """Every instrument refitted at several past cutoffs, with predictions for the days that followed each."""
    series = _prices(spark, source_dir, kind, as_of, days).where(F.col("closed").isNotNull()).select(
        "figi", F.col("dt").alias("ds"), F.col("closed").alias("y"))
    return cross_validate(spark, series, initial, period, horizon)


def forecast_boards_job(spark: SparkSession, source_dir: str, kind: str = "stock", as_of: _dt.datetime = D.STOCK_AS_OF,
                        days: int = D.FORECAST_DAYS, horizon: int = 30, k: int = 10, boards_dir: str | None = None) -> DataFrame:
    """Boards of the instruments whose forecasts promise the most growth over the next ``horizon`` days.

    Instruments without a close in the five days before ``as_of`` are left
    out: their forecasts start too long ago.  Each day's boards replace that
    day's partition of the table.
    """
    ahead = forecast_all_instruments_job(spark, source_dir, kind, as_of, days, horizon)
    final = ahead.groupBy("figi").agg(F.max_by(F.struct(*[c for c in ahead.columns if c != "figi"]), "ds").alias("f"))
    prices = _prices(spark, source_dir, kind, as_of, days).where(F.col("closed").isNotNull())
    latest = prices.groupBy("figi", "name", "currency").agg(F.max(F.struct("dt", "closed")).alias("last"))
    as_of_date = as_of.astimezone(D.UTC).date()
    usable = latest.where((F.col("last.closed") > 0) & (F.col("last.closed") < float("inf"))
                          & (F.col("last.dt") >= F.lit(as_of_date - _dt.timedelta(days=5))) & F.col("currency").isin(*D.REPORT_CURRENCIES))
    grown = usable.join(final, "figi").withColumn("expected_growth", F.col("f.yhat") / F.col("last.closed"))
    best = Window.partitionBy("currency").orderBy(sort_key("expected_growth", False), "figi")
    boards = grown.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "currency", "rank", "figi", "name", F.col("last.dt").alias("last_dt"), F.col("last.closed").alias("last_close"),
        F.col("f.ds").alias("target_dt"), "f.yhat", "f.yhat_lower", "f.yhat_upper", "expected_growth")
    target = boards_dir or scratch_dir(spark, "forecast-boards")
    sinks.write_partition(boards, target, {"as_of_date": as_of_date})
    stored = sinks.read_back(spark, target, schemas.with_field(boards.schema, "as_of_date", "date"))
    return stored.where(F.col("as_of_date") == F.lit(as_of_date)).drop("as_of_date")


def cross_validate(spark: SparkSession, series: DataFrame, initial: int, period: int, horizon: int) -> DataFrame:
    """Predictions of (figi, ds, y) rows from models that saw only the days up to a cutoff.

    Cutoffs run back from ``horizon`` days before a series' end, ``period``
    days apart, while ``initial`` days precede them.  Each (figi, cutoff) is
    fitted as a series of its own.
    """
    whole = Window.partitionBy("figi")
    room = F.datediff(F.max("ds").over(whole), F.min("ds").over(whole)) - F.lit(horizon + initial)
    steps = F.when(room >= 0, F.sequence(F.lit(0), F.greatest(F.floor(room / period), F.lit(0)).cast("int")))
    dealt = (series.withColumn("_last", F.max("ds").over(whole)).withColumn("_steps", steps).withColumn("_step", F.explode("_steps"))
             .withColumn("cutoff", F.date_sub("_last", F.lit(horizon) + F.col("_step") * period))
             .where(F.col("ds") <= F.date_add("cutoff", horizon))
             .select(F.concat_ws(" ", "cutoff", "figi").alias("figi"), "cutoff", F.col("figi").alias("_figi"), "ds", "y"))
    models = _stored_models(spark, dealt.where(F.col("ds") <= F.col("cutoff")).select("figi", "ds", "y"))
    return forecast.predict(dealt.where(F.col("ds") > F.col("cutoff")), models).select(
        F.col("_figi").alias("figi"), "cutoff", "ds", "y", "yhat", "yhat_lower", "yhat_upper")
