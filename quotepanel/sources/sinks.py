"""Writers for published tables.

Reports are written partitioned by their date with dynamic partition
overwrite: a run replaces only the partitions it produces, so a rerun for
the same date leaves the table unchanged and other dates are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quotepanel.session import scratch_dir


def write_partitions(df: DataFrame, path: str, partition_by, cluster_by=None, tasks: int | None = None) -> None:
    """Replace exactly the partitions present in ``df``.

    With ``cluster_by`` (for tables of many or large partitions), rows are
    first range-partitioned on the partition columns and then those keys, so
    each task writes one contiguous slice: a small partition lands in one
    file, and a large one (a busy month of candles) is split across tasks
    instead of piling into one.  The task count is the shuffle partition
    count; left to AQE, a small result would collapse into one task that
    writes every file in turn.  ``tasks`` overrides that count.  Without
    ``cluster_by`` (a report of one date) the rows are written as they are.
    """
    out = df
    if cluster_by is not None:
        n = tasks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = df.repartitionByRange(n, *partition_by, *cluster_by)
    (out.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by)
     .parquet(path))


def write_partition(df: DataFrame, path: str, partition: dict) -> None:
    """Replace one partition, also where ``df`` has no rows.

    ``partition`` names the partition columns in order with their values;
    ``df`` may hold these columns or not.
    """
    folder = "/".join(f"{name}={value}" for name, value in partition.items())
    df.drop(*partition).write.mode("overwrite").parquet(f"{path.rstrip('/')}/{folder}")


def empty_stale_partitions(written: DataFrame, path: str, partition_by, stored: DataFrame) -> None:
    """Empty the partitions of ``stored`` that a rebuild with the rows ``written`` no longer has.

    Dynamic overwrite leaves them alone.  ``stored`` holds the part of the
    table that was rebuilt, with its partition columns.
    """
    old = stored.select(*partition_by).distinct().join(written.select(*partition_by).distinct(), list(partition_by), "left_anti")
    for row in old.collect():
        write_partition(stored.limit(0), path, row.asDict())


def write_table(df: DataFrame, path: str) -> None:
    """Replace a whole (unpartitioned) table."""
    df.write.mode("overwrite").parquet(path)


def read_back(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a written table with its declared schema (partition columns included)."""
    return spark.read.schema(schema).parquet(path)


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once: written as a table below the shared checkpoint folder and read back.

    Parquet takes a fraction of the space of a checkpoint's rows.
    """
    path = scratch_dir(df.sparkSession, name)
    write_table(df, path)
    return read_back(df.sparkSession, path, df.schema)
