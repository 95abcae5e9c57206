"""Train/test splits of every series."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def split_by_date(prices: DataFrame, split_dt: _dt.date) -> DataFrame:
    """'train' on or before split_dt, 'test' after it."""
    return prices.withColumn("split", F.when(F.col("dt") <= F.lit(split_dt), "train").otherwise("test"))


def split_by_share(prices: DataFrame, share: float, keys=("figi",)) -> DataFrame:
    """The last floor(share x n) days of each series are 'test', the rest 'train'.

    The product is taken in double arithmetic (0.29 x 100 gives 28).
    """
    if not 0.0 <= float(share) <= 1.0:
        raise ValueError("share must lie in [0, 1]")
    n = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    back = F.row_number().over(Window.partitionBy(*keys).orderBy(F.col("dt").desc()))
    n_test = F.floor(F.lit(float(share)) * n)
    return prices.withColumn("split", F.when(back <= n_test, "test").otherwise("train"))


def split_series(prices: DataFrame, split_dt: _dt.date | None = None, test_share: float | None = None) -> DataFrame:
    """A split date wins over a share; with neither the split is undefined."""
    if split_dt is not None:
        return split_by_date(prices, split_dt)
    if test_share is not None:
        return split_by_share(prices, test_share)
    raise ValueError("give split_dt or test_share")
