"""Clusters of vectors by Lloyd's algorithm, with the dimensions dealt over tasks.

The vectors are stored as column blocks.  A task holds one block of many
vectors and the same columns of the centroids, and adds up exact squared
differences; the sums of a vector's blocks are its distances, of which the
smallest decides.  Each block's columns of a centroid are then averaged from
that block alone.  So no task needs a whole vector or a whole centroid, and
only distances to the centroids cross the network, however long the vectors.

Components are integers, ``scale`` times the original ones rounded down, so
results don't depend on the order of additions.  They have to lie within
2**26, which keeps all sums exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.shared import read, stored
from quotepanel.session import scratch_dir

DIMENSIONS = 64
CENTROIDS = 16
ROUNDS = 3
SCALE = 64
#: Columns in a block.
BLOCK = 32
LARGEST = 1 << 24


def is_complete(vector: str, dimensions: int) -> Column:
    """Whether a vector has this many components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce((F.size(vector) == dimensions) & finite, F.lit(False))


def column_blocks(vectors: DataFrame, dimensions: int, block: int = BLOCK) -> DataFrame:
    """(row, values, block) of ``vectors`` (row, values), each block in files of its own."""
    slices = F.array(*(F.slice("values", at + 1, block) for at in range(0, dimensions, block)))
    blocks, path = vectors.select("row", F.posexplode(slices).alias("block", "values")), scratch_dir(vectors.sparkSession, "column-blocks")
    blocks.write.partitionBy("block").parquet(path)
    return vectors.sparkSession.read.schema("row long, values array<int>, block int").parquet(path)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(np.int64)


def partial_distances(blocks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """(row, partial): what a block adds to the squared distances from a vector to all centroids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers = batch.column(0), batch.column(2).to_numpy()
            for number in np.unique(numbers):
                own = np.flatnonzero(numbers == number)
                values, centre = _matrix(batch.column(1).take(pa.array(own))), centroids[:, number * block:(number + 1) * block]
                sums = np.stack([((values - c) ** 2).sum(axis=1) for c in centre], axis=1)
                offsets = pa.array(np.arange(len(own) + 1, dtype=np.int32) * len(centre))
                yield pa.RecordBatch.from_arrays([rows.take(pa.array(own)), pa.ListArray.from_arrays(offsets, pa.array(sums.ravel()))],
                                                 names=["row", "partial"])
    return blocks.mapInArrow(run, "row long, partial array<long>")


def nearest(blocks: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> DataFrame:
    """(row, cluster, distance): the nearest centroid of every vector; of equally near ones the first."""
    sums = [F.sum(F.col("partial")[i]).alias(f"d{i}") for i in range(len(centroids))]
    added = partial_distances(blocks, centroids, block).groupBy("row").agg(*sums)
    added = added.select("row", F.array(*(f"d{i}" for i in range(len(centroids)))).alias("all")).withColumn("distance", F.array_min("all"))
    return added.select("row", (F.array_position("all", F.col("distance")) - 1).cast("int").alias("cluster"), "distance")


def moved(blocks: DataFrame, assigned: DataFrame, centroids: np.ndarray, block: int = BLOCK) -> np.ndarray:
    """The centroids after each block has averaged its own columns, rounded down; one without vectors stays."""
    width = min(block, centroids.shape[1])
    sums = (blocks.join(assigned.select("row", "cluster"), "row").groupBy("block", "cluster")
            .agg(F.count(F.lit(1)).alias("n"), F.array(*(F.sum(F.get("values", F.lit(i))) for i in range(width))).alias("sums")))
    after = centroids.copy()
    for r in sums.collect():  # one row for each centroid and block
        own = after[r["cluster"], r["block"] * block:(r["block"] + 1) * block]
        own[:] = [x // r["n"] for x in r["sums"][:len(own)]]
    return after


def cluster(vectors: DataFrame, vector: str = "embedding", id: str = "vec_id", dimensions: int = DIMENSIONS, centroids: int = CENTROIDS,
            rounds: int = ROUNDS, scale: float = SCALE, block: int = BLOCK) -> tuple[DataFrame, np.ndarray]:
    """``vectors`` without the vector, with ``cluster`` and squared ``distance``; and the final centroids.

    Vectors with missing, surplus, null or non-finite components are left
    out.  The first centroids are the vectors with the smallest SHA-256 of
    ``1:<id>``, so they are a random but repeatable choice; a null id comes
    last, of equal ids the smaller vector first.  With fewer vectors than
    ``centroids`` each is one.  Repeated rows count as often as they occur.
    """
    others = [c for c in vectors.columns if c not in (vector, "cluster", "distance")]
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    kept = vectors.where(is_complete(vector, dimensions)).select(
        F.monotonically_increasing_id().alias("row"), F.struct(F.lit(0).alias("_"), *others).alias("others"), whole.alias("values"))
    too_large = F.exists("values", lambda x: (x > LARGEST) | (x < -LARGEST))
    kept = stored(kept.withColumn("values", F.when(too_large, F.raise_error(F.lit("a vector component is too large to be added up exactly")))
                                  .otherwise(F.col("values").cast("array<int>"))), "whole-vectors")
    order = F.sha2(F.concat(F.lit("1:"), F.col("others")[id].cast("string")), 256)
    first = kept.orderBy(order.asc_nulls_last(), "values").select("values").limit(centroids).collect()
    centre = np.array([r["values"] for r in first], np.int64).reshape(-1, dimensions)
    blocks = column_blocks(kept.select("row", "values"), dimensions, block)
    for _ in range(rounds if first else 0):
        centre = moved(blocks, stored(nearest(blocks, centre, block), "assigned-vectors"), centre, block)
    found = nearest(blocks, centre, block) if first else kept.select("row", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance"))
    return kept.select("row", "others").join(found, "row").select(*(F.col("others")[c].alias(c) for c in others), "cluster", "distance"), centre


def cluster_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster and squared distance of every complete vector, with the sums over its cluster and over all, and its centroid's digest."""
    found, centre = cluster(read(spark, source_dir, "embeddings").select("vec_id", "embedding"))
    found = stored(found, "vector-clusters")
    sums = dict(found.groupBy("cluster").agg(F.sum("distance")).collect())  # one row for each centroid
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centre.tolist()]
    centres = spark.createDataFrame([(i, sums.get(i), sum(sums.values()), x) for i, x in enumerate(digests)],
                                    "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(centres), "cluster").select("vec_id", *found.columns[1:], *centres.columns[1:])
