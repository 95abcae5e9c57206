"""Secret scanning with a ledger of what has been scanned before.

Texts are addressed by their content hash, so a text that many documents or
versions share is scanned once.  The ledger is a table of (blob,
rule_version, findings); a run scans only the pairs it doesn't hold yet,
adds them, and joins the findings back to every document.

Only built-in column functions are used.  A null text counts as empty and
has no findings; repeated rows each get theirs; an empty table gives an
empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.shared import in_blocks, joined_spans, let, read, running, stored, text_of
from quotepanel.session import scratch_dir
from quotepanel.streaming.tables import table_exists

#: kind: (pattern, group that is measured, its least length).  A match that is too short is dropped.
RULES = {
    "assign": ("((?i:password|passwd|secret|token|api_?key))[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
    "pem": ("-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\\s]*-----END [A-Z ]*PRIVATE KEY-----", 0, 1),
}
#: What the rules above are; raise it with any change to them, and every blob is scanned anew.
RULE_VERSION = 1
BASE_KINDS = ("assign", "access", "hex")
FINDINGS = "array<struct<start:int,kind_no:int,end:int,kind:string>>"
LEDGER = f"blob binary, rule_version int, findings {FINDINGS}"


def _matches(text: Column, kind_no: int, kind: str) -> Column:
    """The spans of one rule, leftmost first and without overlap.

    The pieces between matches and the matches themselves alternate, so their
    lengths add up to the places of the matches.
    """
    pattern, group, least = RULES[kind]
    if group == 0 and least > 1:  # a maximal run of one character class: ask for the length at once
        pattern = pattern[:-1] + "{%d,}" % (least - (4 if kind == "access" else 0))

    def located(found: Column) -> Column:
        pieces = F.split(text, pattern, -1)
        measured = found if group == 0 else F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
        rows = F.arrays_zip(F.transform(F.slice(pieces, F.lit(1), F.size(found)), F.length).alias("gap"),
                            F.transform(found, F.length).alias("all"), F.transform(measured, F.length).alias("part"))
        return let(rows, lambda rows: let(
            running(F.transform(rows, lambda r: r["gap"] + r["all"]), lambda a, b: a + b), lambda ends: F.transform(
                F.filter(F.transform(rows, lambda r, i: F.struct(r["all"].alias("all"), r["part"].alias("part"), F.get(ends, i).alias("end"))),
                         lambda r: r["part"] >= least),
                lambda r: F.struct((r["end"] - r["all"]).alias("start"), F.lit(kind_no).alias("kind_no"), r["end"].alias("end"),
                                   F.lit(kind).alias("kind")))))

    return let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
               lambda found: F.when(F.size(found) == 0, F.array().cast(FINDINGS)).otherwise(located(found)))


def findings_of(text: Column) -> Column:
    """All findings of a text by start, then rule: places count code points, the end is exclusive."""
    found = [_matches(text, i, kind) for i, kind in enumerate(RULES)]
    return F.sort_array(F.concat(*found)).cast(FINDINGS)


def scan(docs: DataFrame, text: str = "text", ledger: str | None = None, rule_version: int = RULE_VERSION,
         keep_text: bool = False) -> DataFrame:
    """``docs`` with ``blob`` and ``findings`` (see ``findings_of``), without its text unless ``keep_text`` is set.

    ``ledger`` is a folder that later runs share: blobs it holds for this
    rule version aren't scanned again, and the new ones are appended to it.
    Without one, a ledger of this run alone is made.
    """
    spark = docs.sparkSession
    path = ledger or scratch_dir(spark, "secret-ledger")
    blobs = docs.select(F.unhex(F.sha2(text_of(text), 256)).alias("blob"), text_of(text).alias("_text"))
    if ledger and table_exists(spark, path):
        known = spark.read.schema(LEDGER).parquet(path).where(F.col("rule_version") == rule_version)
        blobs = blobs.join(known.select("blob").distinct(), "blob", "left_anti")
    fresh = blobs.dropDuplicates(["blob"])
    (fresh.select("blob", F.lit(rule_version).alias("rule_version"), findings_of(F.col("_text")).alias("findings"))
     .write.mode("append").parquet(path))
    found = (spark.read.schema(LEDGER).parquet(path)
             .where((F.col("rule_version") == rule_version) & (F.size("findings") > 0))
             .dropDuplicates(["blob"]).select(F.col("blob").alias("_blob"), F.col("findings").alias("_findings")))
    paths = docs.withColumn("blob", F.unhex(F.sha2(text_of(text), 256))).drop("findings")
    paths = paths if keep_text else paths.drop(text)
    return (paths.join(stored(found, "secret-findings"), F.col("blob") == F.col("_blob"), "left")
            .withColumn("findings", F.coalesce("_findings", F.array().cast(FINDINGS))).drop("_blob", "_findings"))


def redact(docs: DataFrame, text: str = "text", ledger: str | None = None, mark: str = "[REDACTED]") -> DataFrame:
    """``docs`` with ``mark`` in place of every finding; those that overlap or meet get one. Other texts stay as they are."""
    def without(body: Column, gaps: Column) -> Column:
        """The text of the gaps, each with a mark behind it; places are looked up in a short part of the text at a time."""
        def part(block: Column) -> Column:
            first, last = F.get(block, 0)["start"], F.get(block, F.size(block) - 1)["end"]
            return let(F.substring(body, first + 1, last - first), lambda own: F.array_join(F.transform(
                block, lambda g: F.concat(F.substring(own, g["start"] - first + 1, g["end"] - g["start"]), F.lit(mark))), ""))
        return F.array_join(F.transform(in_blocks(gaps), part), "")

    def cut(spans: Column) -> Column:
        gaps = F.transform(spans, lambda x, i: F.struct(
            F.coalesce(F.get(spans, i - 1)["end"], F.lit(0)).alias("start"), x["start"].alias("end")))
        rest = F.get(spans, F.size(spans) - 1)["end"]
        return F.concat(without(F.col(text), gaps), F.substring(F.col(text), rest + 1, F.length(text)))

    found = scan(docs, text, ledger, keep_text=True)
    return found.withColumn(text, F.when(F.size("findings") > 0, let(joined_spans(F.col("findings")), cut)).otherwise(F.col(text))).select(*docs.columns)


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long")


def secret_scan_job(spark: SparkSession, source_dir: str, ledger: str | None = None) -> DataFrame:
    """Findings of every document: counts and a digest of the base kinds, and all spans."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = scan(docs, ledger=ledger)
    base = F.filter("findings", lambda x: x["kind"].isin(*BASE_KINDS))
    counts = [_count(k).alias(f"n_{k}") for k in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(_listed(base), 256).alias("base_sha256"),
                        _listed(F.col("findings")).alias("spans"))
