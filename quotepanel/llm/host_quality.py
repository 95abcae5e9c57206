"""Quality rules for documents, with verdicts on the hosts they come from.

Every document gets base measures and a base verdict.  Failures are then
counted by host, each host's failure rate is shrunk towards the rate of all
hosts with a beta prior estimated from the hosts themselves, and documents
of hosts whose shrunken rate is too high are rejected as well.  A host with
few documents thus stays near the common rate, whatever its own says.

Only built-in column functions are used.  A null text has no words and fails
the base rule; a null host gets no host verdict; repeated rows each count;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.shared import SPACES, let, read, stored, text_of, words_of

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
GRAM = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
#: A host is rejected when this share of its documents, after shrinking, fails the base rule.
MAX_HOST_FAILURE = 0.8


def _repeated_words(words: Column) -> Column:
    """Words inside ``GRAM``-word windows that occur twice or more in the text.

    Texts without a repeated window (most of them) stop at a hash set; the
    others sort (window, place) pairs and add up what the repeated windows
    cover, so the cost never grows with the square of a text's length.
    """
    def covered(grams: Column) -> Column:
        pairs = F.sort_array(F.transform(grams, lambda g, i: F.struct(g.alias("g"), i.alias("i"))))
        places = let(pairs, lambda p: F.transform(
            F.filter(p, lambda x, i: (x["g"] == F.get(p, i - 1)["g"]).eqNullSafe(True)
                     | (x["g"] == F.get(p, i + 1)["g"]).eqNullSafe(True)), lambda x: x["i"]))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
        return F.aggregate(F.sort_array(places), start, lambda a, i: F.struct(
            (a["n"] + i + GRAM - F.greatest(i, a["end"])).alias("n"), (i + GRAM).alias("end")))["n"]

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = let(hashes, lambda h: F.when(F.size(h) < GRAM, F.array().cast("array<bigint>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - GRAM, F.lit(0))),
                    lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(GRAM)]))))
    return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), 0).otherwise(covered(g)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the base measures (see ``MEASURES``) and ``base_failed``.

    Columns of ``docs`` that carry one of these names are replaced.
    """
    body = text_of(text)
    lines = F.filter(F.split(body, "\n"), lambda x: x.rlike(SPACES.replace("[", "[^", 1)))
    out = docs.drop(*(c for c in (*MEASURES, "base_failed") if c != text)).select(
        "*", words_of(body).alias("_words"), lines.alias("_lines"))
    measures = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.length(body) - F.length(F.regexp_replace(body, "[#*$%&|<>]", "")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
    }
    out = out.withColumns({k: v.cast("long") for k, v in measures.items()}).drop("_words", "_lines")
    return out.withColumn("base_failed", (F.col("n_words") < MIN_WORDS)
                          | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def host_verdicts(measured: DataFrame, host: str = "source", max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """(host, n_docs, n_failed, failure_rate, host_failed) for every host of measured documents.

    The beta prior has the mean of all documents.  Its precision follows from
    how much more the hosts' rates differ than chance makes those of alike
    hosts differ (method of moments); alike hosts all get the common rate.
    One row of totals comes to the driver.
    """
    hosts = stored(measured.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("host"))
                   .agg(F.count(F.lit(1)).alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")),
                   "host-failures")
    n, f = F.col("n_docs"), F.col("n_failed")
    docs, failed, squares, sizes, others = hosts.agg(F.sum(n), F.sum(f), F.sum(f * f / n), F.sum(n * n.cast("double")), F.count(n) - 1).first()
    mean = failed / docs if docs else 0.0
    chance = mean * (1 - mean)
    room = docs - sizes / docs - others if docs else 0.0
    alike = ((squares - docs * mean * mean) / chance - others) / room if chance and room > 0 else 0.0
    precision = max(1.0, 1 / alike - 1) if alike > 1e-12 else 1e12
    rate = (f + mean * precision) / (n + precision)
    return hosts.select("host", "n_docs", "n_failed", rate.alias("failure_rate"), (rate > max_failure).alias("host_failed"))


def judge(measured: DataFrame, host: str = "source", max_failure: float = MAX_HOST_FAILURE) -> DataFrame:
    """Measured documents with ``kept``: neither the document nor its host failed."""
    bad = host_verdicts(measured, host, max_failure).where("host_failed").select(F.col("host").alias("_host"))
    joined = measured.drop("kept").join(stored(bad, "failed-hosts"), F.col(host) == F.col("_host"), "left")
    return joined.withColumn("kept", ~F.col("base_failed") & F.col("_host").isNull()).drop("_host")


def host_quality_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Base measures and the final verdict of every document."""
    docs = read(spark, source_dir, "documents").select("doc_id", "source", "text")
    measured = stored(measure(docs).drop("text"), "document-measures")
    return judge(measured).select("doc_id", *MEASURES, "base_failed", "kept")
