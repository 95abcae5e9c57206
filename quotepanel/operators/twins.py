"""Listings that are probably one security under several names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotepanel.operators.universe import norm_text


def plain_name(name: str = "name") -> Column:
    """A name in lower case, without blanks around it and with single blanks inside."""
    return F.trim(F.regexp_replace(F.lower(name), r"\s+", " "))


def _pieces(length: Column, edits: int) -> list[tuple[Column, Column]]:
    """(start, length) of the ``edits + 1`` pieces, nearly equally long, of a name with ``length`` characters."""
    cuts = [F.floor(length * i / (edits + 1)).cast("int") for i in range(edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def similar_names(names: DataFrame, edits: int) -> DataFrame:
    """(kind, plain, other, edits) for all pairs of different names of a kind up to ``edits`` single-character edits apart.

    So few edits leave one of ``edits + 1`` pieces of a name whole, at most
    that many places away.  Names are found by such pieces; only those pairs
    are compared.
    """
    size = F.length("plain")
    stored = F.array(*[F.struct(size.alias("size"), F.lit(i).alias("no"), F.substring(F.col("plain"), a + 1, n).alias("piece"))
                       for i, (a, n) in enumerate(_pieces(size, edits))])
    probes = []
    for more in range(-edits, edits + 1):
        for i, (a, n) in enumerate(_pieces(size + more, edits)):
            for shift in range(-edits, edits + 1):
                inside = (size + more > 0) & (a + shift >= 0) & (a + shift + n <= size)
                probes.append(F.when(inside, F.struct((size + more).alias("size"), F.lit(i).alias("no"),
                                                      F.substring(F.col("plain"), a + shift + 1, n).alias("piece"))))
    left = names.select("kind", F.col("plain").alias("other"), F.inline(stored))
    right = names.select("kind", "plain", F.explode(F.array_distinct(F.array_compact(F.array(*probes)))).alias("p")).select("kind", "plain", "p.*")
    pairs = right.join(left, ["kind", "size", "no", "piece"]).where(F.col("plain") != F.col("other")).select("kind", "plain", "other").distinct()
    return pairs.withColumn("edits", F.levenshtein("plain", "other", edits)).where(F.col("edits") >= 0)


def listing_twins(instruments: DataFrame, edits: int = 2) -> DataFrame:
    """(figi, twin, edits, same_isin) of every listing that another one of its kind matches.

    Listings match by an equal ISIN or by names up to ``edits`` edits apart.
    The twin is the best match: equal ISIN first, then fewest edits, then
    smallest figi.  Listings of one name stand for each other by their two
    smallest figis, so a name that many share is no group of pairs.
    """
    listed = (instruments.select("figi", norm_text("kind").alias("kind"), plain_name().alias("plain"), F.upper(F.trim("isin")).alias("isin"))
              .where(F.col("plain") != "").withColumn("isin", F.when(F.col("isin") != "", F.col("isin"))).distinct())

    def firsts(*keys: str) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*keys).orderBy("figi"))
        return listed.withColumn("place", place).where(F.col("place") <= 2).groupBy(*keys).agg(F.collect_list("figi").alias("figis"))

    def offered(found: DataFrame, same: bool) -> DataFrame:
        twin = F.explode("figis")
        return found.withColumn("twin", twin).where(F.col("twin") != F.col("figi")).select("figi", "twin", "edits", F.lit(same).alias("same_isin"))

    by_isin = firsts("kind", "isin", "plain").where(F.col("isin").isNotNull()).withColumnRenamed("plain", "other")
    by_name = firsts("kind", "plain")
    near = similar_names(by_name.select("kind", "plain"), edits)
    near = near.join(by_name.withColumnRenamed("plain", "other"), ["kind", "other"]).select("kind", "plain", "edits", "figis")
    near = near.unionByName(by_name.select("kind", "plain", F.lit(0).alias("edits"), "figis"))
    matches = offered(listed.join(by_isin, ["kind", "isin"]).withColumn("edits", F.levenshtein("plain", "other")), True).unionByName(
        offered(listed.join(near, ["kind", "plain"]), False))
    best = F.min(F.struct((~F.col("same_isin")).alias("by_name"), "edits", "twin"))
    return matches.groupBy("figi").agg(best.alias("best")).select("figi", "best.twin", "best.edits", (~F.col("best.by_name")).alias("same_isin"))
