"""Calm and wild stretches of a price history."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

LEAST_SQUARE = 1e-12


def segment_ends(changes: np.ndarray, least: int, penalty: float) -> list[int]:
    """Where the segments end that describe the changes at the least total cost.

    A segment of m changes costs m times the logarithm of their mean square,
    and ``penalty``.  The best division up to each place follows from those
    up to all places before it.
    """
    n = len(changes)
    squares = np.append(0.0, np.cumsum(changes ** 2))
    cost, start = np.full(n + 1, np.inf), np.zeros(n + 1, int)
    cost[0] = 0
    for end in range(least, n + 1):
        starts = np.arange(end - least + 1)
        m = end - starts
        totals = cost[starts] + m * np.log(np.maximum((squares[end] - squares[starts]) / m, LEAST_SQUARE)) + penalty
        start[end] = totals.argmin()
        cost[end] = totals[start[end]]
    ends = [n]
    while start[ends[-1]]:
        ends.append(start[ends[-1]])
    return ends[::-1]


def price_regimes(ratios: DataFrame, least: int = 20, weight: float = 3) -> DataFrame:
    """Segments of steady volatility of every instrument, from (figi, dt, ratio).

    ``least`` is a segment's shortest length in days.  A larger ``weight``
    gives fewer segments.  Instruments with fewer ratios have none.
    """
    def divide(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("dt")
        days, changes = series["dt"].to_numpy(), series["ratio"].to_numpy(float) - 1
        ends = segment_ends(changes, least, weight * np.log(len(changes))) if len(changes) >= least else []
        rows = [(series["figi"].iloc[0], no, days[a], days[b - 1], b - a, float(np.sqrt(max((changes[a:b] ** 2).mean(), LEAST_SQUARE))))
                for no, (a, b) in enumerate(zip([0, *ends], ends), 1)]
        return pd.DataFrame(rows, columns=["figi", "segment", "date_from", "date_to", "days", "volatility"])

    return ratios.select("figi", "dt", "ratio").groupBy("figi").applyInPandas(
        divide, "figi string, segment int, date_from date, date_to date, days bigint, volatility double")
