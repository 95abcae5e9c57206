"""Passages of a fixed length that occur more than once in a collection of texts.

Both substring de-duplicators build on this module.  A text is a row of
symbols (bytes or words); a window is a run of ``window`` symbols.

1. Each window is represented by one of its short grams, the one with the
   smallest hash.  Equal windows choose equal grams, and neighbouring windows
   mostly the same one, so a text has few of these anchors.  Where a text
   repeats itself at a fixed step, one anchor stands for all that follow it.
2. Anchors whose gram occurs once are dropped.  Around each other anchor, the
   text of the windows that it stands for is cut out as a fragment.
3. Equal fragments become one row with a count before anything is gathered
   by gram.  Groups that are still too large for a task are parted: windows
   further left and right of the anchor go apart, and each part is keyed by
   the longer text that its windows share, down to whole windows.
4. Within a group, a tree over the fragments' continuations gives the common
   stretches of right context, and the left contexts below each node the
   rest of the match.
5. The matches return to all places of each fragment.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotepanel.llm.shared import discard, python_columns, stored

#: Different fragments that one task holds together.
GROUP_ROWS = 20_000
#: Bytes of rows that a worker cuts up together; fragments and anchors take many times as much.
PART_BYTES = 2 << 20
PLACE_BITS = np.uint64(28)
ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xFF51AFD7ED558CCD)]
ANCHORS = "array<struct<gram:long,at:int,first:int,last:int,times:int,more:int>>"


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * ODD[4]
    return x ^ (x >> np.uint64(29))


def anchors(symbols: np.ndarray, window: int, gram_steps: int) -> tuple[np.ndarray, ...]:
    """(gram hash, place, first window, last window, times, more) of each anchor; grams have 2 ** ``gram_steps`` symbols.

    The sliding minimum comes from running minima within blocks of its width.
    Between equal hashes the leftmost wins.  An anchor stands for ``times``
    equal ones, of which the last lies ``more`` symbols further on.
    """
    count = len(symbols) - window + 1
    if count < 1:
        return (np.zeros(0, np.int64),) * 6
    grams = symbols
    for i in range(gram_steps):
        grams = grams[: -(1 << i)] * ODD[i % 4] + grams[1 << i:]
    grams = mixed(grams)
    width = window - (1 << gram_steps) + 1
    blocks = -(-len(grams) // width)
    keys = np.full(blocks * width, np.iinfo(np.uint64).max)
    keys[: len(grams)] = grams >> PLACE_BITS << PLACE_BITS | np.arange(len(grams), dtype=np.uint64)
    keys = keys.reshape(blocks, width)
    ahead = np.minimum.accumulate(keys, axis=1).ravel()
    back = np.minimum.accumulate(keys[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(back[:count], ahead[width - 1: width - 1 + count]) & np.uint64((1 << 28) - 1)
    first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
    at = least[first].astype(np.int64)
    return _periods_as_one(symbols, window, grams[at].view(np.int64), at, first, np.append(first[1:], count) - 1)


def _periods_as_one(symbols: np.ndarray, window: int, gram: np.ndarray, at: np.ndarray, first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchors without those whose windows are the ones of the anchor before, all moved by the same step."""
    step = np.diff(at, prepend=at[:1])
    again = (np.diff(gram, prepend=gram[:1] + 1) == 0) & (np.diff(first, prepend=first[:1]) == step) & (np.diff(last, prepend=last[:1]) == step)
    runs = np.flatnonzero(again & ~(np.append(False, again[:-1]) & (np.append(0, step[:-1]) == step)))  # where a run of one step begins
    ends = np.flatnonzero(again & ~(np.append(again[1:], False) & (np.append(step[1:], 0) == step))) + 1
    for a, b in zip(runs, ends):
        start, end, by = first[a - 1], last[b - 1] + window, step[a]
        changed = np.cumsum(symbols[start:end - by] != symbols[start + by:end])
        before = np.append(0, changed)
        again[a:b] = before[last[a - 1:b - 1] + window - start] == before[first[a - 1:b - 1] - start]
    heads = np.flatnonzero(~again | np.append(False, again[:-1] & (step[1:] != step[:-1])))
    times = np.diff(np.append(heads, len(at)))
    return gram[heads], at[heads], first[heads], last[heads], times, at[heads + times - 1] - at[heads]


def shared(a: bytes, b: bytes) -> int:
    """Bytes that a and b have in common from their start."""
    low, high = 0, min(len(a), len(b))
    if a[:high] == b[:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle)
    return low


def _nearest_smaller(members: list[int], gaps: list[int], ids: list[int], best: dict[int, int]) -> None:
    """What each member has in common with the nearest one before it that has a smaller id."""
    path: list[list[int]] = []  # [member, what it has in common with the next on the path]; ids rise
    for i, common in zip(members, [0, *gaps]):
        while path and ids[path[-1][0]] >= ids[i]:
            path.pop()
            common = min(common, path[-1][1]) if path else 0
        if path:
            path[-1][1] = common
            best[i] = max(best.get(i, 0), common)
        path.append([i, 0])


def match_group(rows: list[tuple], window: int, unit: int, nodes: Callable, earlier: bool) -> list[tuple[int, int]]:
    """(before, after) of each fragment: how far around its anchor a match with another reaches, 0 and 0 if none does.

    ``rows`` holds (fragment, anchor's place in it, smallest id).  ``nodes``
    gives (depth, start, end) for every inner node of the tree over the sorted
    right contexts.  With ``earlier``, only fragments of a smaller id count.
    """
    reach = [(0, 0)] * len(rows)
    right = [text[at * unit:] for text, at, _ in rows]
    left = [text[:at * unit][::-1] for text, at, _ in rows]
    ids = [row[2] for row in rows]
    order = sorted(range(len(rows)), key=right.__getitem__)
    by_left = {i: n for n, i in enumerate(sorted(order, key=left.__getitem__))}
    for depth, start, end in nodes([right[i] for i in order], unit):
        need = window - depth
        members = sorted((i for i in order[start:end] if len(left[i]) >= need * unit and not (earlier and ids[i] is None)), key=by_left.__getitem__)
        gaps = [shared(left[a], left[b]) // unit for a, b in zip(members, members[1:])]
        best: dict[int, int] = {}
        if earlier:
            _nearest_smaller(members, gaps, ids, best)
            _nearest_smaller(members[::-1], gaps[::-1], ids, best)
        else:
            for a, b, common in zip(members, members[1:], gaps):
                best[a], best[b] = max(best.get(a, 0), common), common
        for i, common in best.items():
            if common >= need:
                reach[i] = (max(reach[i][0], common), max(reach[i][1], depth))
    return reach


def _matched(window: int, unit: int, nodes: Callable, earlier: bool) -> Callable:
    """Groups of one key after another, from batches that are sorted by it."""
    def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []

        def close(group: list[tuple]) -> None:
            if len(group) > 1:
                reach = match_group([row[3:] for row in group], window, unit, nodes, earlier)
                out.extend((*row[1:3], *r) for row, r in zip(group, reach) if r[1])

        def batch_out() -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int32(), pa.int32()))]
            out.clear()
            return pa.RecordBatch.from_arrays(columns, names=["gram", "fragment_id", "before", "after"])

        group: list[tuple] = []
        for row in rows_of(batches):
            if group and group[0][0] != row[0]:
                close(group)
                group = []
                if len(out) > 10_000:
                    yield batch_out()
            group.append(row)
        close(group)
        if out:
            yield batch_out()
    return run


def part_large_groups(rows: DataFrame, window: int, unit: int, gram: int, group_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """Rows in groups (``key``) of at most ``group_rows``, and those of larger groups that share a whole window.

    ``low`` and ``high`` bound how far before its anchor a window of the group
    starts, ``near`` and ``far`` those of the fragment itself.
    """
    rows = rows.withColumns({"key": F.col("gram"), "low": F.lit(0), "high": F.lit(window - gram)})
    done: list[DataFrame] = []
    whole: DataFrame | None = None
    while True:
        large = stored(rows.groupBy("key").agg(F.count(F.lit(1)).alias("n_rows")).where(F.col("n_rows") > group_rows).select("key"), "large-groups")
        if large.isEmpty():
            done.append(rows)
            break
        done.append(rows.join(large, "key", "left_anti"))
        rows = rows.join(large, "key", "left_semi")
        equal = rows.where("low = high")
        whole = equal if whole is None else whole.unionByName(equal)
        middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
        halves = F.explode(F.array(F.struct(F.col("low").alias("a"), middle.alias("b")), F.struct((middle + 1).alias("a"), F.col("high").alias("b"))))
        rows = rows.where("low < high").withColumn("half", halves).withColumns({"low": F.col("half.a"), "high": F.col("half.b")})
        rows = rows.where("near <= high and far >= low").drop("half")
        near, far = F.greatest("near", "low"), F.least("far", "high")
        common = F.substring(F.col("fragment"), (F.col("far") - F.col("low")) * unit + 1, (F.col("low") + window - F.col("high")) * unit)
        cut = F.substring(F.col("fragment"), (F.col("far") - far) * unit + 1, (far - near + window) * unit)
        rows = stored(rows.withColumns({"key": F.xxhash64("key", "low", common), "fragment": cut, "near": near, "far": far}), "parted-groups")
    for more in done[1:]:
        done[0] = done[0].unionByName(more)
    return done[0], whole


def shared_fragments(docs: DataFrame, symbols: Callable[[bytes], tuple[np.ndarray, np.ndarray]], window: int, gram_steps: int,
                     text: str = "text", id: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """The fragments around all anchors whose gram occurs again: one row per place, and one per different fragment.

    A place has the ``row_key`` of its text as ``_a`` and ``_b``, and as
    ``_row`` a number that also tells equal rows of ``docs`` apart.
    """
    keyed = docs.select(F.col(id).cast("long").alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"), *row_key(id, text))

    def find(texts: list[str]) -> list:
        made = [anchors(symbols(t.encode())[0], window, gram_steps) for t in texts]
        gram, *places = (np.concatenate(x) for x in zip(*made))
        rows = pa.StructArray.from_arrays([pa.array(gram), *(pa.array(x.astype(np.int32)) for x in places)], ["gram", "at", "first", "last", "times", "more"])
        return [pa.ListArray.from_arrays(np.cumsum([0, *(len(x[0]) for x in made)]).astype(np.int32), rows)]

    found = python_columns(keyed.drop("_id"), "_text", f"anchors {ANCHORS}", find, part_bytes=PART_BYTES)
    found = stored(found.select("_a", "_b", F.inline("anchors")), "anchors")
    # Read back as a table, so that both sides of the join are dealt out for it and Spark can split a very common gram.
    again = stored(found.groupBy("gram").agg(F.sum("times").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    hits = found.join(again, "gram").groupBy("_a", "_b").agg(F.collect_set(F.struct("gram", "at", "first", "last", "times", "more")).alias("anchors"))

    def cut(texts: list[str], places: list[list[dict]]) -> list:
        out = []
        for t, own in zip(texts, places):
            body = symbols(t.encode())[1]
            out.append([{**x, "fragment": body[x["first"]: x["last"] + window].tobytes()} for x in own])
        return [out]

    pieces = python_columns(keyed.join(hits, ["_a", "_b"]), ("_text", "anchors"),
                            f"pieces {ANCHORS.replace('last:int', 'last:int,fragment:binary')}", cut, part_bytes=PART_BYTES)
    pieces = pieces.withColumn("_row", F.monotonically_increasing_id()).select("_row", "_a", "_b", "_id", F.inline("pieces"))
    pieces = stored(pieces.withColumn("fragment_id", F.xxhash64("fragment", F.col("at") - F.col("first"))), "fragments")
    discard(found, again)

    once = (pieces.groupBy("gram", "fragment_id", "fragment", (F.col("at") - F.col("first")).alias("far"), (F.col("at") - F.col("last")).alias("near"))
            .agg(F.sum("times").alias("n"), F.min("_id").alias("least")))
    return pieces, stored(once, "distinct-fragments")


def repeated_spans(docs: DataFrame, symbols: Callable[[bytes], tuple[np.ndarray, np.ndarray]], unit: int, window: int, gram_steps: int,
                   nodes: Callable, earlier: bool, text: str = "text", id: str = "doc_id", group_rows: int = GROUP_ROWS) -> DataFrame:
    """(_a, _b, spans) for each text with repeated windows: what they cover, in symbols, in no order.

    ``symbols`` turns a text's bytes into one 64-bit value per symbol and the
    symbols themselves as rows of ``unit`` bytes.  With ``earlier`` a window
    counts if it also starts in a text of a smaller id, otherwise if it starts
    anywhere else.  ``_a`` and ``_b`` are the ``row_key`` of the text.
    """
    pieces, once = shared_fragments(docs, symbols, window, gram_steps, text, id)
    grouped, whole = part_large_groups(once, window, unit, 1 << gram_steps, group_rows)
    sorted_groups = (grouped.select("key", "gram", "fragment_id", "fragment", "far", "least")
                     .repartition("key").sortWithinPartitions("key"))
    reach = sorted_groups.mapInArrow(_matched(window, unit, nodes, earlier), "gram long, fragment_id long, before int, after int")
    if whole is not None:
        of_key = whole.groupBy("key").agg(F.min("least").alias("first_id"))
        also = whole.join(of_key, "key").where(F.col("least") > F.col("first_id") if earlier else F.lit(True))
        reach = reach.unionByName(also.select("gram", "fragment_id", F.col("far").alias("before"), (window - F.col("far")).alias("after")))
    reach = reach.groupBy("gram", "fragment_id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
    known = once.select("gram", "fragment_id", "n", "least").join(reach, ["gram", "fragment_id"], "left")
    known = stored(known.where((F.col("n") > 1) | F.col("after").isNotNull()), "matched-fragments")
    discard(once)

    all_of_it = F.col("_id") > F.col("least") if earlier else F.col("n") > 1
    partly = F.col("after").isNotNull() & (F.col("_id").isNotNull() if earlier else F.lit(True))
    span = F.when(all_of_it, F.struct(F.col("first").alias("start"), (F.col("last") + window + F.col("more")).alias("end"))).when(
        partly, F.struct((F.col("at") - F.col("before")).alias("start"), (F.col("at") + F.col("after") + F.col("more")).alias("end")))
    return (pieces.drop("fragment", "_row").join(known, ["gram", "fragment_id"]).select("_a", "_b", span.alias("span")).where("span is not null")
            .groupBy("_a", "_b").agg(F.collect_set("span").alias("spans")))


def row_key(id: str, text: str) -> list[Column]:
    """Two hashes that tell rows with different ids or texts apart."""
    return [F.xxhash64(id, text).alias("_a"), F.xxhash64(text, id).alias("_b")]


def covered(spans: list[dict] | None, length: int) -> np.ndarray:
    """Which of ``length`` symbols the spans cover."""
    edges = np.zeros(length + 1, np.int64)
    for span in spans or ():
        edges[span["start"]] += 1
        edges[span["end"]] -= 1
    return np.cumsum(edges[:-1]) > 0
