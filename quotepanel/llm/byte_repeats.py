"""Long byte strings that occur more than once are removed everywhere.

The matches come from enhanced suffix arrays, one for each group of suffixes
that start alike (see ``repeats``).  Neighbours in a sorted array share a
common prefix; a scan with a stack turns these lengths into intervals, each
of which stands for one repeated string and all its places.  An interval
counts where its members' left contexts differ late enough, so that left and
right part together reach the window length.

``repeat_places`` lists the repeats themselves, with every place of each.

A null text counts as empty; matches never cross documents; repeated rows
are matches of each other; no rows give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotepanel.llm import repeats
from quotepanel.llm.shared import discard, python_columns, read, stored

WINDOW = 400
GRAM_STEPS = 5
BASE = 0x9E3779B97F4A7C15
BYTE_VALUES = np.random.default_rng(7).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)


def byte_symbols(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    body = np.frombuffer(text, np.uint8)
    return BYTE_VALUES[body], body


def prefix_intervals(suffixes: list[bytes], unit: int) -> Iterator[tuple[int, int, int]]:
    """(common prefix, start, end) of every interval of sorted suffixes, inner ones first."""
    open_intervals = [(0, 0)]  # (common prefix, start), prefixes rise
    for i in range(1, len(suffixes) + 1):
        common = repeats.shared(suffixes[i - 1], suffixes[i]) // unit if i < len(suffixes) else -1
        start = i - 1
        while open_intervals and open_intervals[-1][0] > common:
            depth, start = open_intervals.pop()
            yield depth, start, i
        if common >= 0 and (not open_intervals or open_intervals[-1][0] < common):
            open_intervals.append((common, start))


def repeated_bytes(docs: DataFrame, window: int = WINDOW, text: str = "text", id: str = "doc_id", group_rows: int = repeats.GROUP_ROWS) -> DataFrame:
    """(_a, _b, spans) of the bytes to remove; see ``repeats.repeated_spans``."""
    return repeats.repeated_spans(docs, byte_symbols, 1, window, GRAM_STEPS, prefix_intervals, False, text, id, group_rows)


def remove_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", id: str = "doc_id",
                   group_rows: int = repeats.GROUP_ROWS, digest: bool = False) -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and the remaining bytes as ``kept``.

    With ``digest`` their SHA-256 (``kept_sha256``) takes their place.  A cut
    may part the bytes of one character, so ``kept`` is binary.
    """
    def cut(texts, spans):
        out = []
        for t, own in zip(texts, spans):
            body = (t or "").encode()
            gone = repeats.covered(own, len(body))
            kept = np.frombuffer(body, np.uint8)[~gone].tobytes() if own else body
            runs = int(np.count_nonzero(np.diff(gone, prepend=False) & gone)) if own else 0
            out.append((len(body), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest() if digest else kept))
        return list(zip(*out)) or [[], [], [], []]

    spans = repeated_bytes(docs, window, text, id, group_rows)
    marked = docs.select("*", *repeats.row_key(id, text)).join(spans.withColumnRenamed("spans", "_spans"), ["_a", "_b"], "left").drop("_a", "_b")
    return python_columns(marked, (text, "_spans"), f"n_bytes long, n_removed long, n_spans long, {'kept_sha256 string' if digest else 'kept binary'}", cut,
                          part_bytes=repeats.PART_BYTES)


def _window_classes(fragments: list[bytes], window: int) -> list[np.ndarray]:
    """For each fragment one number per window; equal windows have equal numbers."""
    longest = max(map(len, fragments))
    powers = np.cumprod(np.full(longest, BASE, np.uint64))
    inverse = np.cumprod(np.full(longest, pow(BASE, -1, 1 << 64), np.uint64))
    out = []
    for fragment in fragments:
        sums = np.cumsum(np.append(np.uint64(0), BYTE_VALUES[np.frombuffer(fragment, np.uint8)] * powers[:len(fragment)]))
        out.append((sums[window:] - sums[:-window]) * inverse[:len(fragment) - window + 1])
    return out


def stretches(rows: list[tuple], window: int) -> list[tuple[int, int, int, int]]:
    """(row, first window, windows, places) of each stretch of repeated windows that always occur together.

    ``rows`` holds (fragment, number of its places).  A stretch ends where some
    place goes on differently, and begins where some place came from elsewhere.
    """
    hashes = _window_classes([fragment for fragment, _ in rows], window)
    sizes = np.array([len(x) for x in hashes])
    _, kind = np.unique(np.concatenate(hashes), return_inverse=True)
    places = np.bincount(kind, np.repeat([n for _, n in rows], sizes)).astype(np.int64)
    starts = np.cumsum(sizes) - sizes
    following = np.append(kind[1:], -1)
    following[starts[1:] - 1] = -1
    order = np.argsort(kind, kind="stable")
    heads = np.flatnonzero(np.diff(kind[order], prepend=-1))
    least, most = np.minimum.reduceat(following[order], heads), np.maximum.reduceat(following[order], heads)
    goes_on = (least == most) & (least >= 0) & (places[most] == places)
    begins = np.append(True, ~goes_on[kind[:-1]])
    begins[starts] = True
    first = np.flatnonzero(begins)
    row = np.searchsorted(starts, first, "right") - 1
    found = zip(row.tolist(), (first - starts[row]).tolist(), np.diff(np.append(first, len(kind))).tolist(), places[kind[first]].tolist())
    return [x for x in found if x[3] > 1]


def _stretches_of_groups(window: int):
    """``stretches`` of one key after another, from batches that are sorted by it."""
    schema = pa.schema([("gram", pa.int64()), ("fragment_id", pa.int64()), ("before", pa.int32()), ("windows", pa.int32()), ("places", pa.int64()), ("head", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def close() -> Iterator[pa.RecordBatch]:
            out = []
            for i, first, windows, places in stretches([row[3:5] for row in group], window):
                _, gram, fragment_id, fragment, _, far = group[i]
                out.append((gram, fragment_id, far - first, windows, places, hashlib.md5(fragment[first:first + window]).digest()))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), schema)], schema=schema)

        group: list[tuple] = []
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if group and group[0][0] != row[0]:
                    yield from close()
                    group = []
                group.append(row)
        if group:
            yield from close()
    return run


def repeat_places(docs: DataFrame, window: int = WINDOW, text: str = "text", id: str = "doc_id", group_rows: int = repeats.GROUP_ROWS) -> DataFrame:
    """Every repeated string with all its places: (repeat_id, doc_id, start, end), in bytes, end exclusive.

    A repeat has at least ``window`` bytes and is as long as it can be without
    losing or gaining a place: one byte more on either side and it would stand
    in fewer places, one less and it might stand in more.  Where a passage is
    part of a longer one that fewer texts share, both are listed, the longer
    one without what only repeats the shorter.  So each repeated window belongs
    to one repeat, and there are never more rows than windows, however many
    texts share them.  ``repeat_id`` is the MD5 of the repeat's first
    ``window`` bytes and stays the same from one collection to the next.

    Repeated rows have places of their own; a null text has none; a run of one
    character has a place for each window in it.
    """
    pieces, once = repeats.shared_fragments(docs, byte_symbols, window, GRAM_STEPS, text, id)
    grouped, whole = repeats.part_large_groups(once, window, 1, 1 << GRAM_STEPS, group_rows)
    groups = grouped.select("key", "gram", "fragment_id", "fragment", "n", "far").repartition("key").sortWithinPartitions("key")
    parts = groups.mapInArrow(_stretches_of_groups(window), "gram long, fragment_id long, before int, windows int, places long, head binary")
    if whole is not None:
        of_key = whole.groupBy("key").agg(F.sum("n").alias("places"))
        parts = parts.unionByName(whole.join(of_key, "key").select("gram", "fragment_id", F.col("far").alias("before"), F.lit(1).alias("windows"),
                                                                   "places", F.unhex(F.md5("fragment")).alias("head")))
    parts = stored(parts, "repeated-stretches")
    discard(once)

    steps = F.when(F.col("times") > 1, F.sequence(F.lit(0), "more", (F.col("more") / (F.col("times") - 1)).cast("int"))).otherwise(F.array(F.lit(0)))
    found = (pieces.select("_row", "_id", "gram", "fragment_id", "at", F.explode(steps).alias("step")).join(parts, ["gram", "fragment_id"])
             .select("_row", "_id", (F.col("at") + F.col("step") - F.col("before")).alias("start"), "windows", "places", "head"))
    in_text = Window.partitionBy("_row").orderBy("start")
    touches = F.lead("start").over(in_text) == F.col("start") + F.col("windows")
    found = stored(found.withColumn("next", F.when(touches & (F.lead("places").over(in_text) == F.col("places")), F.lead("head").over(in_text))), "stretch-places")
    discard(parts, pieces)

    # Stretches were cut at the ends of fragments; those that always follow each other are one repeat.
    goes_on = stored(found.groupBy("head").agg(F.count("next").alias("n"), F.count(F.lit(1)).alias("all"), F.min("next").alias("a"), F.max("next").alias("b"))
                     .where("n = all and a = b").select("head", F.lit(True).alias("goes_on")), "joined-stretches")
    begins = F.when(F.lag("goes_on").over(in_text), 0).otherwise(1)
    joined = found.join(goes_on, "head", "left").withColumn("begins", begins).withColumn("repeat", F.sum("begins").over(in_text))
    return (joined.groupBy("_row", "repeat").agg(F.min_by("head", "start").alias("head"), F.first("_id").alias("doc_id"), F.min("start").alias("start"),
                                                 F.max(F.col("start") + F.col("windows") - 1 + window).alias("end"))
            .select(F.lower(F.hex("head")).alias("repeat_id"), "doc_id", "start", "end"))


def repeated_string_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document also stands elsewhere, and a digest of the rest."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, digest=True).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
