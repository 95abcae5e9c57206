"""Near-duplicate documents by SimHash, matched through Golay-code keys.

A document's fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Fingerprints that differ in few bits are linked,
and linked documents form groups.

The candidates come from the binary Golay code, in which every 23-bit word
lies within three bits of exactly one codeword.  A fingerprint is cut into
three segments.  Of at most three differing bits, two of the segments hold
one or none each.  Two words one bit apart always share a codeword among
the nearest one and those four bits away (five of them, and only for words
three bits from the nearest).  So every fingerprint is stored under the
nearest codewords of each pair of segments and looked up under all of theirs:
no link is lost, each key has two codeword numbers, and equal fingerprints
are a single row before any of this.  A bit count then verifies each pair.

A null text has no words; documents without words have fingerprint zero and
link like any others; repeated rows share a group; no rows give no rows.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.components import connected_components
from quotepanel.llm.shared import python_columns, read, stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
SEGMENTS = ((0, 22), (22, 21), (43, 21))  # (first bit, bits)
GENERATOR = 0b110001110101  # x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's lower-case word shingles, repeats counted."""
    words = (text or "").encode().lower().split()  # for bytes, both know ASCII only
    if not words:
        return 0
    parts = [words[i:] for i in range(shingle_words)] if len(words) > shingle_words else [[w] for w in words]
    digest, join = xxhash.xxh64_digest, b" ".join
    hashes = np.frombuffer(b"".join([digest(join(x), SEED) for x in zip(*parts)]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at: at + (1 << 16)], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` without its text, with ``fingerprint`` (the 64 bits as a signed long)."""
    def compute(texts):
        made = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return [pa.array(made.view(np.int64))]
    return python_columns(docs, text, "fingerprint long", compute)


@lru_cache(1)
def _golay() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of the 12 upper bits, and by remainder the error patterns to the codewords around a word.

    Column 0 is the pattern to the nearest codeword; the other five are those
    of weight four, where the nearest one has weight three, and else repeat it.
    """
    def rest(v: int) -> int:
        for i in range(22, 10, -1):
            if v >> i & 1:
                v ^= GENERATOR << (i - 11)
        return v
    bits = [rest(1 << i) for i in range(23)]
    upper = np.zeros(4096, np.int32)
    for i in range(12):
        upper[np.arange(4096) >> i & 1 == 1] ^= bits[11 + i]
    near, far = {}, {}
    for weight in range(5):
        for places in combinations(range(23), weight):
            remainder = 0
            for i in places:
                remainder ^= bits[i]
            pattern = sum(1 << i for i in places)
            near[remainder] = pattern if weight < 4 else near[remainder]
            if weight == 4:
                far.setdefault(remainder, []).append(pattern)
    around = np.array([[near[r], *(far[r] if near[r].bit_count() == 3 else [near[r]] * 5)] for r in range(2048)], np.int32)
    return upper, around


def codeword_numbers(words: np.ndarray) -> np.ndarray:
    """Numbers of the codewords around each 23-bit word, nearest first (six columns, with repeats)."""
    upper, around = _golay()
    return (words[:, None] ^ around[(words & 2047) ^ upper[words >> 11]]) >> 11


def _keys(batches):
    """(key, stored, fingerprint): one stored row and all looked-up rows for each pair of segments."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False)
        bits = prints.view(np.uint64)
        numbers = [codeword_numbers((bits >> np.uint64(at) & np.uint64((1 << n) - 1)).astype(np.int32)) for at, n in SEGMENTS]
        for no, (a, b) in enumerate(combinations(numbers, 2)):
            keys = (no << 24 | a[:, :, None] << 12 | b[:, None, :]).reshape(len(bits), -1)
            fresh = ((a[:, 1:2] != a[:, :1]) | (np.arange(6) == 0))[:, :, None] & ((b[:, 1:2] != b[:, :1]) | (np.arange(6) == 0))[:, None, :]
            row, column = np.nonzero(fresh.reshape(len(bits), -1))
            for kept, key, own in ((True, keys[:, 0], prints), (False, keys[row, column], prints[row])):
                yield pa.RecordBatch.from_arrays([pa.array(key.astype(np.int32)), pa.array(np.full(len(key), kept)), pa.array(own)],
                                                 names=["key", "stored", "fingerprint"])


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """(u, v) for all pairs of different fingerprints that differ in at most ``max_bits`` (three at most) bits.

    A fingerprint becomes dozens of rows here, which Catalyst can't foresee
    from its size; the merge join keeps them from being sent to the driver.
    """
    if max_bits > 3:
        raise ValueError("the keys find pairs of up to three differing bits")
    keys = prints.select("fingerprint").distinct().mapInArrow(_keys, "key int, stored boolean, fingerprint long")
    kept = keys.where("stored").select("key", F.col("fingerprint").alias("u"))
    probes = keys.where("not stored").select("key", F.col("fingerprint").alias("v"))
    near = (F.col("u") < F.col("v")) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits)
    return kept.join(probes.hint("merge"), "key").where(near).select("u", "v").distinct()


def near_duplicates(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` without its text, with its fingerprint and group.

    ``group`` is the group's smallest fingerprint, ``component_id`` its
    smallest id (null if all are).
    """
    marked = stored(fingerprints(docs, text, shingle_words), "fingerprints")
    prints = stored(marked.groupBy("fingerprint").agg(F.min(id).alias("_first")), "distinct-fingerprints")
    groups = connected_components(links(prints, max_bits)).withColumnRenamed("node", "fingerprint")
    grouped = stored(prints.join(groups, "fingerprint", "left")
                     .select("fingerprint", "_first", F.coalesce("component", "fingerprint").alias("group")), "fingerprint-groups")
    least = grouped.groupBy("group").agg(F.min("_first").alias("component_id"))
    return marked.drop("group", "component_id").join(
        grouped.join(least, "group").select("fingerprint", "group", "component_id"), "fingerprint")


def first_of_groups(docs: DataFrame, text: str = "text", id: str = "doc_id", shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id, nulls last.

    Between different texts with this id the one with the smaller content
    hash stays; of equal rows any one.
    """
    content = F.xxhash64(text)
    found = near_duplicates(docs.select(id, text, content.alias("_content")), text, id, shingle_words, max_bits)
    first = found.groupBy("group").agg(F.min(F.struct(F.col(id).isNull(), F.col(id).alias("_id"), "_content")).alias("_kept"))
    first = stored(first.select("_kept._id", "_kept._content"), "group-firsts")
    same = F.col(id).eqNullSafe(F.col("_id")) & (content == F.col("_content"))
    return docs.join(first, same).dropDuplicates(["_id", "_content"]).select(*docs.columns)


def near_duplicate_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and group of every document."""
    found = near_duplicates(read(spark, source_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")
