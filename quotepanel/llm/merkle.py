"""A Merkle manifest of a table: a hash tree over the rows of each group, and one over the groups.

Every node is labelled with the interval of leaf ranks that it covers.  A node
is an ancestor of a row if its interval holds the row's rank, and what the
parent's interval covers beyond the child's belongs to the sibling.  Trees are
built and searched in bands of levels: the nodes of a band that can be related
share a bucket, a few dozen of them, so a join on the bucket attaches a row to
its ancestors, and a bucket's own root to those above it.  No task ever sees a
whole tree, and the number of jobs grows with the depth over ``BAND``.

Rows with the same group and key are ordered by their digests; null groups and
keys come first.  An empty table gives an empty manifest.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.llm.shared import read, stored

#: Levels of a tree that are built and joined together; a bucket holds up to two to this power of nodes below.
BAND = 6
STEPS = "array<struct<before:string,after:string>>"
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts: Column) -> Column:
    """SHA-256 of strings put together, in lower-case hexadecimal digits."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*fields: Column) -> Column:
    """The digest of a row: each field as its length in bytes and its value, ``-`` for a null."""
    texts = [x.cast("string") for x in fields]
    return digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def labelled(leaves: DataFrame) -> DataFrame:
    """``leaves`` (tree, key, leaf and others) with the interval [first, last) of their rank and their tree's size.

    The rows are dealt by range and numbered within each part, so a tree that
    holds most rows is numbered by many tasks.
    """
    dealt = stored(leaves.repartitionByRange("tree", "key", "leaf").withColumn("part", F.spark_partition_id()), "merkle-leaves")
    parts = dealt.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    parts = parts.select("tree", "part", (F.sum("n").over(whole.orderBy("part")) - F.col("n")).alias("before"),
                         F.sum("n").over(whole).alias("size"))
    place = F.row_number().over(Window.partitionBy("tree", "part").orderBy("key", "leaf"))
    return (dealt.withColumn("place", place).join(parts, ["tree", "part"])
            .withColumn("last", F.col("before") + F.col("place")).withColumn("first", F.col("last") - 1)
            .drop("part", "place", "before"))


def _bucket(level: int) -> Column:
    return F.shiftright("first", level + BAND)


def _parents(nodes: Column, level: int) -> Column:
    """The nodes over each two consecutive ``nodes``, the last one alone if their number is odd."""
    def parent(left: Column, right: Column) -> Column:
        other = F.coalesce(right["digest"], F.lit(""))
        return F.struct(left["first"].alias("first"), F.coalesce(right["last"], left["last"]).alias("last"),
                        digest(left["digest"], other).alias("digest"), F.lit(level).alias("level"),
                        F.coalesce(right["first"], left["last"]).alias("middle"), left["digest"].alias("left"), other.alias("right"))
    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), lambda i: parent(F.get(nodes, i), F.get(nodes, i + 1)))


def _of_level(nodes: Column, level: int) -> Column:
    return F.filter(nodes, lambda x: x["level"] == level)


def _band(nodes: DataFrame, level: int) -> DataFrame:
    """(tree, size, bucket, root, ancestors): what lies over the ``nodes`` of each bucket, up to ``BAND`` levels above ``level``.

    An ancestor carries its interval, where its second child begins, and both
    children's digests.  A tree stops growing when one node is left.
    """
    unknown = F.lit(None)
    node = F.struct("first", "last", "digest", F.lit(level).alias("level"), unknown.cast("long").alias("middle"),
                    unknown.cast("string").alias("left"), unknown.cast("string").alias("right"))
    made = nodes.groupBy("tree", "size", _bucket(level).alias("bucket")).agg(F.sort_array(F.collect_list(node)).alias("over0"))
    for i in range(BAND):
        grows = F.col("size") > (1 << level + i)
        made = made.withColumn(f"over{i + 1}", F.when(grows, _parents(F.col(f"over{i}"), level + i + 1)).otherwise(F.col(f"over{i}")))
    ancestors = F.flatten(F.array(*(_of_level(F.col(f"over{i}"), level + i) for i in range(1, BAND + 1))))
    return made.select("tree", "size", "bucket", F.col(f"over{BAND}")[0].alias("root"), ancestors.alias("ancestors"))


def _steps_within(nodes: DataFrame, band: DataFrame, level: int) -> DataFrame:
    """``nodes`` with ``steps``: for each ancestor in the band, lowest first, the sibling's digest before or after their own."""
    def step(over: Column) -> Column:
        second = F.col("first") >= over["middle"]
        return F.struct(F.when(second, over["left"]).otherwise("").alias("before"),
                        F.when(second, "").otherwise(over["right"]).alias("after"))
    around = F.filter("ancestors", lambda x: (x["first"] <= F.col("first")) & (F.col("last") <= x["last"]))
    return (nodes.withColumn("bucket", _bucket(level)).join(band.select("tree", "bucket", "ancestors"), ["tree", "bucket"])
            .withColumn("steps", F.transform(around, step)).drop("ancestors"))


def grow(leaves: DataFrame) -> tuple[list, DataFrame]:
    """The bands of all trees over labelled ``leaves``, lowest first, and (tree, subroot) of each tree."""
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes, level, bands = leaves.select("tree", "size", "first", "last", F.col("leaf").alias("digest")), 0, []
    while not bands or 1 << level < largest:
        bands.append((level, nodes, stored(_band(nodes, level), "merkle-band")))
        nodes, level = bands[-1][2].select("tree", "size", "root.first", "root.last", "root.digest"), level + BAND
    return bands, nodes.select("tree", F.col("digest").alias("subroot"))


def climb(leaves: DataFrame, bands: list, above: DataFrame) -> DataFrame:
    """``leaves`` with ``steps`` up to their tree's root and on, as ``above`` (tree, higher and others) has them for the tree."""
    above = above.withColumn("bucket", F.lit(0).cast("long"))
    for level, nodes, band in reversed(bands[1:]):
        rows = _steps_within(nodes, band, level).join(above, ["tree", "bucket"])
        above = stored(rows.select("tree", F.shiftright("first", level).alias("bucket"), F.concat("steps", "higher").alias("higher"),
                                   *(c for c in above.columns if c not in ("tree", "bucket", "higher"))), "merkle-steps")
    return (_steps_within(leaves, bands[0][2], 0).join(above, ["tree", "bucket"])
            .withColumn("steps", F.concat("steps", "higher")).drop("higher", "bucket"))


def manifest(docs: DataFrame, fields: tuple[str, ...] = DOCUMENT_FIELDS, group: str = "lang", key: str = "doc_id",
             others: dict[str, Column] | None = None) -> DataFrame:
    """(key, leaf, subroot, root, steps and ``others``) for every row of ``docs``.

    ``leaf`` is the digest of the row's ``fields``, ``subroot`` that of its
    group's tree, ``root`` that of the tree over all groups.  ``steps`` lead
    from the leaf to the root; ``folded`` follows them.
    """
    others = others or {}
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # sorts as the group does, nulls first
    leaves = stored(docs.select(tree.alias("tree"), F.col(key).alias("key"), row_digest(*map(F.col, fields)).alias("leaf"),
                                F.struct(F.lit(0).alias("_"), *(c.alias(n) for n, c in others.items())).alias("others")), "row-digests")
    leaves = stored(labelled(leaves), "merkle-ranks")
    bands, subroots = grow(leaves)
    groups = stored(labelled(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("key"), F.col("subroot").alias("leaf"))), "merkle-ranks")
    top, root = grow(groups)
    above = climb(groups, top, root.select("tree", F.col("subroot").alias("root"), F.array().cast(STEPS).alias("higher")))
    above = stored(above.select(F.col("key").alias("tree"), F.col("leaf").alias("subroot"), "root", F.col("steps").alias("higher")), "merkle-steps")
    return climb(leaves, bands, above).select(F.col("key").alias(key), "leaf", "subroot", "root", "steps",
                                              *(F.col("others")[n].alias(n) for n in others))


def siblings(steps: Column) -> Column:
    """The digests of all siblings on the way, put together."""
    return F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), "")


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its steps."""
    return F.aggregate(steps, leaf, lambda own, s: digest(s["before"], own, s["after"]))


def manifest_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Leaf, roots and proof of every document, and whether it still verifies after a change to some.

    Documents whose id has a checksum divisible by 7 claim one character more
    than they have, which their proofs must expose.
    """
    docs = read(spark, source_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    claimed = [F.when(changed, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in DOCUMENT_FIELDS]
    rows = manifest(docs, others={"claimed": F.when(changed, row_digest(*claimed))})
    root = folded(F.coalesce("claimed", "leaf"), F.col("steps"))
    return (rows.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(F.col("steps")), 256).alias("proof_sha256"),
                        root.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root")))
