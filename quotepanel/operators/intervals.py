"""Interval coverage without pairwise joins.

Half-open windows [start, end) of one key are merged by a sort: a window
opens a new run when it starts after every earlier window ended.  Whether a
query range lies inside the union is then an as-of lookup: the only merged
run that can hold [a, b) is the one with the largest start <= a, found with a
running maximum over one sorted stream, never by pairing rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def merge_windows(windows: DataFrame, keys, start: str = "date_from", end: str = "date_to") -> DataFrame:
    """Disjoint runs (keys..., run_start, run_end) covering the union of the windows."""
    keys = list(keys)
    w = windows.where(F.col(end) > F.col(start)).select(*keys, F.col(start).alias("_s"), F.col(end).alias("_e"))
    order = Window.partitionBy(*keys).orderBy("_s", "_e")
    reach = F.max("_e").over(order.rowsBetween(Window.unboundedPreceding, -1))
    flagged = w.withColumn("_new", F.when(reach.isNull() | (F.col("_s") > reach), 1).otherwise(0))
    runs = flagged.withColumn("_run", F.sum("_new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return runs.groupBy(*keys, "_run").agg(F.min("_s").alias("run_start"), F.max("_e").alias("run_end")).drop("_run")


def covered(queries: DataFrame, runs: DataFrame, keys, start: str, end: str) -> DataFrame:
    """Add ``covered``: whether [start, end) of each query row lies inside one merged run.

    Runs and queries go into one stream sorted by start (runs first on a tie);
    each query carries its whole row and takes the end of the last run at or
    before its start, so nothing is joined back.  An empty range is covered.
    """
    keys = list(keys)
    row_type = queries.schema
    q_rows = queries.select(*keys, F.col(start).alias("_pos"), F.lit(1).alias("_is_q"),
                            F.struct(*[F.col(c) for c in queries.columns]).alias("_row"),
                            F.lit(None).cast("timestamp").alias("_run_end"))
    r_rows = runs.select(*keys, F.col("run_start").alias("_pos"), F.lit(0).alias("_is_q"),
                         F.lit(None).cast(row_type).alias("_row"), F.col("run_end").alias("_run_end"))
    order = Window.partitionBy(*keys).orderBy("_pos", "_is_q").rowsBetween(Window.unboundedPreceding, 0)
    stream = q_rows.unionByName(r_rows).withColumn("_reach", F.max("_run_end").over(order))
    hits = stream.where(F.col("_is_q") == 1).select("_row.*", "_reach")
    is_covered = (F.col(end) <= F.col(start)) | (F.col("_reach").isNotNull() & (F.col("_reach") >= F.col(end)))
    return hits.withColumn("covered", is_covered).drop("_reach")
