"""One forecast model per instrument, fitted in parallel and held as rows.

The model is the additive form of a decomposable forecaster: a
piecewise-linear trend with changepoints evenly placed in the first 80% of
the training span, plus yearly Fourier terms when the span covers at least
two years.  The design row of a day is one Spark array expression; the fit
receives it with the closes, one instrument per group, and solves a ridge
least-squares problem in NumPy (the ridge stands in for a sparse prior on
the changepoint slopes).  A group holds one row per training day, so it is
bounded by the period length.  Prediction is a dot product in Spark.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8
FOURIER_ORDER = 10
YEAR = 365.25
YEARLY_MIN_SPAN = 2 * 365  # days
BAND_Z = 1.2815515655446004  # two-sided 80% normal quantile
N_COEF = 2 + CHANGEPOINTS + 2 * FOURIER_ORDER
MIN_ROWS = 3

# The grouped fit runs in Python workers; shipping this module's functions by
# value means executors need numpy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MODEL_DDL = ("figi STRING, origin DATE, span_days INT, n_train BIGINT, coef ARRAY<DOUBLE>, sigma DOUBLE, "
             "res_lo DOUBLE, res_hi DOUBLE")


def design(t: Column, span: Column, yearly: Column) -> Column:
    """Design row for day offset t of a series with training span ``span`` (days).

    [1, t/T, ((t - s_j)/T)+ for the changepoints s_j, sin and cos of the
    yearly harmonics (zeros when the series has no yearly term)].
    """
    scale = F.greatest(span.cast("double"), F.lit(1.0))
    tt = t.cast("double")
    hinge = F.transform(F.sequence(F.lit(1), F.lit(CHANGEPOINTS)), lambda j: F.greatest(
        (tt - F.lit(CHANGEPOINT_RANGE) * scale * j / F.lit(CHANGEPOINTS)) / scale, F.lit(0.0)))
    harmonics = F.transform(F.sequence(F.lit(1), F.lit(FOURIER_ORDER)), lambda k: F.array(
        F.sin(F.lit(2 * math.pi) * k * tt / F.lit(YEAR)), F.cos(F.lit(2 * math.pi) * k * tt / F.lit(YEAR))))
    seasonal = F.when(yearly, F.flatten(harmonics)).otherwise(F.array_repeat(F.lit(0.0), 2 * FOURIER_ORDER))
    return F.concat(F.array(F.lit(1.0), tt / scale), hinge, seasonal)


def dot(coef: Column, x: Column) -> Column:
    return F.aggregate(F.zip_with(coef, x, lambda a, b: a * b), F.lit(0.0), lambda acc, v: acc + v)


def with_design(rows: DataFrame, origin: str = "origin", span: str = "span_days") -> DataFrame:
    t = F.datediff("ds", origin)
    return rows.withColumn("x", design(t, F.col(span), F.col(span) >= F.lit(YEARLY_MIN_SPAN)))


def _ridge_fit(pdf: pd.DataFrame) -> pd.DataFrame:
    """Ridge least squares of one series; closes are scaled by their largest magnitude."""
    x = np.vstack(pdf["x"].to_numpy()).astype(float)
    y = pdf["y"].to_numpy(dtype=float)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale
    penalty = np.zeros(N_COEF)
    penalty[2:2 + CHANGEPOINTS] = 1.0          # changepoint slopes shrink toward zero
    penalty[2 + CHANGEPOINTS:] = 1e-4          # harmonics barely
    gram = x.T @ x + np.diag(penalty)
    coef = np.linalg.lstsq(gram, x.T @ ys, rcond=None)[0] * scale
    resid = y - x @ coef
    sigma = float(np.sqrt(np.mean(resid ** 2)))
    lo, hi = np.quantile(resid, [0.1, 0.9])
    return pd.DataFrame({
        "figi": [pdf["figi"].iloc[0]], "origin": [pdf["origin"].iloc[0]],
        "span_days": [int(pdf["span_days"].iloc[0])], "n_train": [len(pdf)],
        "coef": [coef.tolist()], "sigma": [sigma],
        "res_lo": [float(min(lo, 0.0))], "res_hi": [float(max(hi, 0.0))],
    })


def fit_models(train: DataFrame) -> DataFrame:
    """One model row per figi from (figi, ds, y) rows; NULL closes and short series are skipped.

    The origin and the span are those of all train days, with a close or not.
    Origin, span and count come from windows over the figi partitioning, and
    the grouped fit reuses that partitioning, so the rows are shuffled once.
    """
    whole = Window.partitionBy("figi")
    prepared = (train.withColumn("origin", F.min("ds").over(whole))
                .withColumn("span_days", F.datediff(F.max("ds").over(whole), F.min("ds").over(whole)))
                .withColumn("_n", F.count("y").over(whole))
                .where((F.col("_n") >= MIN_ROWS) & F.col("y").isNotNull()))
    designed = with_design(prepared).select("figi", "origin", "span_days", "x", "y")
    return designed.groupBy("figi").applyInPandas(_ridge_fit, MODEL_DDL)


def predict(frame: DataFrame, models: DataFrame) -> DataFrame:
    """yhat and the 80% band for (figi, ds) rows, in Spark expressions."""
    joined = frame.join(models, "figi")
    with_x = with_design(joined)
    yhat = dot(F.col("coef"), F.col("x"))
    return (with_x.withColumn("yhat", yhat)
            .withColumn("yhat_lower", F.col("yhat") + F.col("res_lo"))
            .withColumn("yhat_upper", F.col("yhat") + F.col("res_hi"))
            .drop("x", "coef", "origin", "span_days", "n_train", "sigma", "res_lo", "res_hi"))


def trend_lines(train: DataFrame) -> DataFrame:
    """Least-squares straight line per figi through its non-null (ds, y) rows."""
    rows = train.where(F.col("y").isNotNull())
    origin = F.min("ds").over(Window.partitionBy("figi"))
    timed = rows.withColumn("origin", origin).withColumn("t", F.datediff("ds", "origin").cast("double"))
    g = timed.groupBy("figi", "origin").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("t").alias("_distinct_t"),
        F.regr_slope("y", "t").alias("_slope"), F.regr_intercept("y", "t").alias("_intercept"))
    enough = F.col("_distinct_t") >= 2
    return g.select("figi", "origin", "n",
                    F.when(enough, F.col("_slope")).alias("slope"),
                    F.when(enough, F.col("_intercept")).alias("intercept"))


def trend_predict(frame: DataFrame, lines: DataFrame) -> DataFrame:
    t = F.datediff("ds", "origin").cast("double")
    return (frame.join(lines, "figi")
            .withColumn("yhat", F.col("intercept") + F.col("slope") * t)
            .drop("origin", "n", "slope", "intercept"))


def future_days(last: DataFrame, horizon_col: str) -> DataFrame:
    """(figi, ds) for the ``horizon_col`` calendar days after each figi's ``last`` day."""
    h = F.col(horizon_col).cast("int")
    days = F.when(h > 0, F.sequence(F.lit(1), F.greatest(h, F.lit(1)))).otherwise(F.array().cast("array<int>"))
    return last.select("figi", F.explode(days).alias("_k"), "last").select(
        "figi", F.date_add("last", F.col("_k")).alias("ds"))
