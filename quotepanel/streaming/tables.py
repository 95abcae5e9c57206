"""Tables that micro-batches keep current without touching what is stored.

Every micro-batch adds one folder of its own, ``batches/batch=N``, and readers
pick the newest row of each key.  A replay after a failure writes the same
folder again with the same rows, so a stop at any point loses nothing.
``write_plain`` stores what readers pick as a plain table for other uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.window import Window

from quotepanel import schemas


def table_exists(spark: SparkSession, path: str) -> bool:
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and len(fs.listStatus(folder)) > 0


def add_batch(rows: DataFrame, path: str, batch_id: int, partition_by=()) -> None:
    """Store the rows of one micro-batch; again for the same batch changes nothing."""
    rows.write.mode("overwrite").partitionBy(*partition_by).parquet(f"{path}/batches/batch={batch_id}")


def read_batch(spark: SparkSession, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """The rows that one micro-batch stored."""
    return spark.read.schema(schema).parquet(f"{path}/batches/batch={batch_id}")


def read_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All stored rows with the ``batch`` that brought them."""
    numbered = schemas.with_field(schema, "batch", "bigint")
    if not table_exists(spark, f"{path}/batches"):
        return spark.createDataFrame([], numbered)
    return spark.read.schema(numbered).parquet(f"{path}/batches")


def write_plain(rows: DataFrame, target: str, cluster_by) -> None:
    """Write what a reader picked as an ordinary Parquet table in a new folder.

    Rows are laid out by ``cluster_by``, so that scans of a range skip files.
    """
    rows.repartitionByRange(*cluster_by).write.parquet(target)


def newest(rows: DataFrame, keys) -> DataFrame:
    """The rows that the last batch to write a key brought for it; each row is shuffled once."""
    last = F.max("batch").over(Window.partitionBy(*keys))
    return rows.withColumn("_last", last).where(F.col("batch") == F.col("_last")).drop("_last")
