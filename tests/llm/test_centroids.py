from __future__ import annotations

import math
import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from quotepanel.llm import centroids

VECTORS = "vec_id long, embedding array<float>, label int"


def expected(rows, dimensions, k, rounds, scale=64):
    """Plain Lloyd: (id, cluster, distance) of each complete vector, sorted, and the centroids."""
    kept = [(i, [math.floor(scale * x) for x in v]) for i, v, _ in rows
            if v is not None and len(v) == dimensions and all(x is not None and math.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (r[0] is None, sha256(f"1:{r[0]}".encode()).hexdigest() if r[0] is not None else "", r[1]))
    centre = [v for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centre))
    for _ in range(rounds):
        own = [[] for _ in centre]
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centre = [[sum(x) // len(x) for x in zip(*vs)] if vs else c for vs, c in zip(own, centre)]
    return sorted(((i, *nearest(v)[::-1]) for i, v in kept), key=repr), centre


def made(n, dimensions, seed=5):
    rng = random.Random(seed)
    middles = [[rng.choice([-1, 1]) * rng.random() for _ in range(dimensions)] for _ in range(5)]
    rows = [(i, [float(round(16 * (x + rng.gauss(0, .2))) / 16) for x in rng.choice(middles)], i % 3) for i in range(n)]
    odd = [None, [], [1.0] * (dimensions + 1), [None] + [0.0] * (dimensions - 1), [float("nan")] * dimensions,
           [float("-inf")] + [0.0] * (dimensions - 1)]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)] + rows[:5] + [(None, [0.25] * dimensions, 1)]


@pytest.mark.parametrize("dimensions, block, k", [(10, 4, 6), (8, 32, 3), (6, 2, 1)])
def test_clusters_equal_a_plain_version(spark, dimensions, block, k):
    rows = made(300, dimensions)
    vectors = spark.createDataFrame(rows, VECTORS).withColumn("row", F.lit("kept")).withColumn("block", F.lit(7))
    found, centre = centroids.cluster(vectors, dimensions=dimensions, centroids=k, rounds=3, block=block)
    want, centres = expected(rows, dimensions, k, 3)
    assert sorted(((r.vec_id, r.cluster, r.distance) for r in found.collect()), key=repr) == want
    assert centre.tolist() == centres
    assert found.columns == ["vec_id", "label", "row", "block", "cluster", "distance"]


def test_fewer_vectors_than_centroids_and_none(spark):
    rows = [(1, [0.5, 1.0], 0), (2, [0.5, 1.0], 0)]
    vectors = spark.createDataFrame(rows, VECTORS)
    found, centre = centroids.cluster(vectors, dimensions=2)
    assert [(r.cluster, r.distance) for r in found.collect()] == [(0, 0)] * 2 and len(centre) == 2
    assert centroids.cluster(vectors.limit(0), dimensions=2)[0].count() == 0


def test_components_that_cannot_be_added_exactly_are_an_error(spark):
    with pytest.raises(Exception, match="too large"):
        centroids.cluster(spark.createDataFrame([(1, [1e30, 0.0], 0)], VECTORS), dimensions=2)


def test_job(spark, tmp_path):
    rows = made(200, 64)
    spark.createDataFrame(rows, VECTORS).write.parquet(f"{tmp_path}/embeddings.parquet")
    want, centres = expected(rows, 64, 16, 3)
    got = centroids.cluster_job(spark, str(tmp_path)).collect()
    sums = {c: sum(d for _, x, d in want if x == c) for _, c, _ in want}
    digests = [sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    assert sorted((tuple(r) for r in got), key=repr) == sorted(((i, c, d, sums[c], sum(sums.values()), digests[c]) for i, c, d in want), key=repr)
