"""Lifetime statistics of every instrument, kept current as deliveries arrive.

Each run takes the deliveries of one or more months and the days stored
before, and never reads a delivery again.  It adds two folders: the days that
it brought, and one log row for each instrument and month with deliveries.  A
run that is repeated after a stop writes the same folders again.  Deliveries and
stored days are dealt out by figi over a fixed number of tasks, so that more
data doesn't end in fewer, larger ones.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel import schemas
from quotepanel.functions.columns import utc_date
from quotepanel.operators import ingest, windows
from quotepanel.streaming import tables


def _statistics(closes: np.ndarray) -> tuple[float | None, float | None]:
    """Deviation and product of the ratios of a series, by the rules of ``returns``."""
    before, after = closes[:-1], closes[1:]
    with np.errstate(all="ignore"):
        from_zero = np.where(after == 0, 1.0, np.copysign(np.inf, after))
        ratios = np.where(np.isnan(before) | np.isnan(after), 1.0, np.where(before == 0, from_zero, after / before))
        total = np.prod(ratios)
    deviation = None if len(ratios) < 1 or np.isinf(ratios).any() else float(np.std(np.append(ratios, 1.0), ddof=1))
    return deviation, None if np.isnan(total) else float(total)


def _replay(stored: pd.DataFrame, arrived: pd.DataFrame) -> pd.DataFrame:
    """Log rows of one instrument, month after month on top of its stored days."""
    stored = stored.sort_values("batch", ascending=False)  # the last run to bring a day comes first
    days, closes = stored["dt"].to_numpy("datetime64[D]"), stored["closed"].to_numpy(float)
    rows = []
    for month, new in arrived.groupby("month", sort=True):
        days = np.concatenate([new["dt"].to_numpy("datetime64[D]"), days])
        closes = np.concatenate([new["closed"].to_numpy(float), closes])
        days, first = np.unique(days, return_index=True)  # the first of a day is the latest delivery
        closes = closes[first]
        rows.append((arrived["figi"].iloc[0], month, *_statistics(closes), len(days), days[-1].item()))
    return pd.DataFrame(rows, columns=schemas.RUNNING_STATS.names)


def add_deliveries(spark: SparkSession, deliveries: DataFrame, state_dir: str, run: int) -> None:
    """Bring the statistics up to date with the deliveries of whole months; ``run`` counts up from one call to the next."""
    closes = windows.timed_closes(deliveries).select("figi", "dt", "c", "fetched_at", "load_id")
    dealt = windows.by_instrument(closes).withColumn("month", F.trunc(utc_date("fetched_at"), "month"))
    latest = ingest.latest_delivery(dealt, ["figi", "month", "dt"], ["c"]).select("figi", "month", "dt", F.col("c").alias("closed"))
    days = ingest.latest_delivery(dealt, ["figi", "dt"], ["c"]).select("figi", "dt", F.col("c").alias("closed"))
    before = windows.by_instrument(tables.read_rows(spark, f"{state_dir}/days", schemas.RUNNING_DAYS).where(F.col("batch") < run))
    known = before.join(closes.select("figi").distinct(), "figi", "left_semi")
    log = known.groupBy("figi").cogroup(latest.groupBy("figi")).applyInPandas(_replay, schemas.RUNNING_STATS)
    tables.add_batch(log, f"{state_dir}/log", run)
    tables.add_batch(days, f"{state_dir}/days", run)


def read_log(spark: SparkSession, state_dir: str) -> DataFrame:
    """How the statistics stood after each month that brought an instrument candles."""
    return tables.read_rows(spark, f"{state_dir}/log", schemas.RUNNING_STATS).select(*schemas.RUNNING_STATS.names)
