"""Top-k boards within each currency.

Every sort compares values rounded to 9 places, puts NULLs last in both
directions and breaks ties by figi.  A rank filter directly over a
``row_number`` window lets Spark keep only the top rows of each group inside
every task before the shuffle, so a currency holding most instruments never
sends more than k rows per task to the task that ranks it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.functions.columns import sort_key

STD = "std_incr_rate"
INCR = "total_incr"
RANKED_COLUMNS = ("figi", "name", "currency", STD, INCR, "count", "rank")


def _ranked(df: DataFrame, groups, metric: str, ascending: bool, k: int, name: str) -> DataFrame:
    w = Window.partitionBy(*groups).orderBy(sort_key(metric, ascending), F.col("figi").asc())
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= int(k))


def restrict_currencies(stats: DataFrame, currencies=None) -> DataFrame:
    if currencies is None:
        return stats
    return stats.where(F.col("currency").isin([c.strip().lower() for c in currencies]))


def top_by(stats: DataFrame, metric: str, ascending: bool, k: int, groups=("currency",)) -> DataFrame:
    """The k first rows of each group by one metric, numbered ``rank`` from 1."""
    ranked = _ranked(stats, list(groups), metric, ascending, k, "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def top_growth(stats: DataFrame, k: int = 5, ascending: bool = False, currencies=None,
               groups=("currency",)) -> DataFrame:
    return top_by(restrict_currencies(stats, currencies), INCR, ascending, k, groups)


def top_volatility(stats: DataFrame, k: int = 5, ascending: bool = True, currencies=None,
                   groups=("currency",)) -> DataFrame:
    return top_by(restrict_currencies(stats, currencies), STD, ascending, k, groups)


def pool_then_growth(stats: DataFrame, pool: int, k: int, calm: bool, ascending_incr: bool = False,
                     currencies=None, groups=("currency",)) -> DataFrame:
    """Two-stage board: cut the p calmest (or wildest) first, then rank the pool by growth.

    Two rank filters, never one composite sort.  The second window partitions
    like the first, so it reuses its shuffle.
    """
    pool_rows = _ranked(restrict_currencies(stats, currencies), list(groups), STD, calm, pool, "_pool_rank")
    return top_by(pool_rows.drop("_pool_rank"), INCR, ascending_incr, k, groups)


def low_volatility_top_growth(stats: DataFrame, pool: int = 20, k: int = 5, ascending_incr: bool = False,
                              currencies=None, groups=("currency",)) -> DataFrame:
    return pool_then_growth(stats, pool, k, True, ascending_incr, currencies, groups)


def high_volatility_top_growth(stats: DataFrame, pool: int = 20, k: int = 5, ascending_incr: bool = False,
                               currencies=None, groups=("currency",)) -> DataFrame:
    return pool_then_growth(stats, pool, k, False, ascending_incr, currencies, groups)


@dataclass(frozen=True)
class Board:
    """One board of a report: a name, an optional volatility pool and a size.

    ``pool_calm`` is True for the calmest pool, False for the wildest and
    None for a single-stage growth board.
    """

    title: str
    k: int
    pool: int = 0
    pool_calm: bool | None = None

    def rank(self, stats: DataFrame, groups) -> DataFrame:
        if self.pool_calm is None:
            return top_by(stats, INCR, False, self.k, groups)
        return pool_then_growth(stats, self.pool, self.k, self.pool_calm, False, None, groups)


def screening_boards(pool: int, k: int) -> list[Board]:
    """The three screens: calm gainers, volatile gainers, top gainers."""
    # Board titles as the reports print them, in report order.
    return [
        Board(f"Min std {pool}, max incr", k, pool, True),
        Board(f"Max std {pool}, max incr", k, pool, False),
        Board("Max incr", k),
    ]
