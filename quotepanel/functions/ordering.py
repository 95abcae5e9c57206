"""Global numbering without a single-task window.

``Window.orderBy`` with no partition moves every row into one task.  Here the
rows are range-partitioned and sorted across tasks instead; each task counts
its rows, the per-task counts (one row per task) give running offsets, and a
row's number is its task's offset plus its place within the task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.session import checkpoint_root


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_no",
                      partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number over a total order, computed in parallel.

    ``order`` must be a total order (end it with a key) for stable numbers.
    """
    n = partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    checkpoint_root(df.sparkSession)
    # The range bounds come from a sample, which may differ between two runs of
    # the plan; both the counts and the numbers must come from one dealing.
    ranged = df.repartitionByRange(int(n), *order).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select("_part", (F.sum("_size").over(Window.orderBy("_part")) - F.col("_size")).alias("_offset"))
    return (local.join(F.broadcast(offsets), "_part")
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_part", "_local", "_offset"))
