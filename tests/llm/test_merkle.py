from __future__ import annotations

import random
from hashlib import sha256

from pyspark.sql import functions as F

from quotepanel.llm import merkle
from tests.llm.texts import DOCUMENTS


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (row[0], row[3], row[2], row[4], row[1])))


def fold(nodes, proofs):
    """The root of a list of (digest, rows below); adds each level's siblings to the proofs of the rows."""
    while len(nodes) > 1:
        pairs = [nodes[i:i + 2] for i in range(0, len(nodes), 2)]
        for pair in pairs:
            for own in pair:
                for row in own[1]:
                    proofs[row] += [x[0] for x in pair if x is not own]
        nodes = [(h(*(d for d, _ in pair)), [r for _, rows in pair for r in rows]) for pair in pairs]
    return nodes[0]


def expected(rows):
    """(leaf, subroot, root, siblings) of each row, in the order of the rows."""
    proofs, groups = {i: [] for i in range(len(rows))}, {}
    for i, row in enumerate(rows):
        groups.setdefault(row[2], []).append(i)
    trees = {lang: fold([(leaf(rows[i]), [i]) for i in sorted(own, key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf(rows[i])))], proofs)
             for lang, own in groups.items()}
    order = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    root = fold([trees[x] for x in order], proofs)[0]
    return sorted((leaf(r), trees[r[2]][0], root, h(*proofs[i])) for i, r in enumerate(rows))


def made(sizes, seed=1):
    rng = random.Random(seed)
    rows = [(i, f"text {i} é", lang, rng.choice(["a", None]), i) for i, lang in enumerate(x for x, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    return rows


def test_proofs_equal_a_plain_tree(spark):
    """Trees of one leaf, of a whole bucket, of one leaf more, and of several bands."""
    rows = made({"en": 4500, "de": 1, None: 64, "é": 65, "": 3, "z": 129})
    rows += [(None, None, None, None, None), (5, "other text", "en", "a", None), rows[0], rows[0]]
    found = merkle.manifest(spark.createDataFrame(rows, DOCUMENTS).withColumn("tree", F.lit(1)).withColumn("leaf", F.lit("x")))
    got = found.select("leaf", "subroot", "root", F.sha2(merkle.siblings(F.col("steps")), 256), merkle.folded(F.col("leaf"), F.col("steps"))).collect()
    assert sorted(tuple(r[:4]) for r in got) == expected(rows)
    assert all(r[4] == r[2] for r in got)


def test_job_finds_exactly_the_changed_rows(spark, tmp_path):
    from zlib import crc32
    rows = made({"en": 100, None: 3}) + [(1000 + i, "x", "fr", None, None) for i in range(20)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    got = merkle.manifest_job(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    false = {r[0] for r in rows if crc32(str(r[0]).encode()) % 7 == 0 and r[4] is not None}
    assert {r.doc_id for r in got if not r.verified} == false and false
    assert all((r.folded_root == r.root) == r.verified for r in got)


def test_single_row_and_no_rows(spark):
    docs = spark.createDataFrame([(1, "a", "en", "s", 1)], DOCUMENTS)
    row = merkle.manifest(docs).first()
    assert row.leaf == row.subroot == row.root == leaf((1, "a", "en", "s", 1)) and row.steps == []
    assert merkle.manifest(docs.limit(0)).count() == 0
