"""The training-text pipeline: from raw documents to packed token sequences.

Five stages, each over all that the one before kept.  Every stage but the
last returns the columns of its input, so stages can be left out or moved.
``run`` writes each stage's result as a table and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm import decontaminate, host_quality, packing, secret_ledger, simhash
from quotepanel.llm.shared import read, stored


WORKED_ON = ("doc_id", "text", "source")


def _carry(docs: DataFrame) -> DataFrame:
    """The columns that the stages work on; all others travel in one, out of the way of what operators add."""
    others = [F.col(c) for c in docs.columns if c not in WORKED_ON]
    return docs.select(*WORKED_ON, F.struct(F.lit(True).alias("_"), *others).alias("_carried"))


def _restore(worked: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, from the rows of ``worked``."""
    return worked.select(*(F.col(c) if c in WORKED_ON else F.col("_carried")[c].alias(c) for c in docs.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents that neither fail the quality rules nor come from a host that does."""
    measured = stored(host_quality.measure(_carry(docs)), "measured-documents")
    return _restore(host_quality.judge(measured).where("kept"), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest doc_id, a null only if all are."""
    return simhash.first_of_groups(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents without more benchmark text than the contamination rule allows."""
    found = decontaminate.find_passages(_carry(docs), read(spark, source_dir, "benchmark"), keep_text=True)
    return _restore(found.where("not contaminated"), docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with every secret in their texts replaced by a placeholder."""
    safe = _restore(secret_ledger.redact(_carry(docs)), docs)
    return safe.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """The place of every document's pieces in token sequences."""
    return packing.pack(packing.token_pieces(docs.select("doc_id", "text"), packing.default_tokenizer()))


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``."""
    docs = read(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
