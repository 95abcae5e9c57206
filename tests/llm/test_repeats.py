"""Both removers of repeated passages against a table of all windows."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from pyspark.sql import functions as F

from quotepanel.llm import byte_repeats, repeats, word_repeats
from tests.conftest import data_dir
from tests.llm.texts import documents, prose


def expected_words(rows, window):
    first, out = {}, []
    texts = [(i, (t or "").encode().split()) for i, t in rows]
    for i, words in texts:
        for at in range(len(words) - window + 1):
            key = tuple(words[at:at + window])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    for i, words in texts:
        gone = set()
        for at in range(len(words) - window + 1):
            if i is not None and first[tuple(words[at:at + window])] < i:
                gone.update(range(at, at + window))
        out.append((i, len(words), len(gone), b" ".join(w for n, w in enumerate(words) if n not in gone).decode()))
    return sorted(out, key=str)


def expected_bytes(rows, window):
    count, out = {}, []
    texts = [(i, (t or "").encode()) for i, t in rows]
    for _, body in texts:
        for at in range(len(body) - window + 1):
            count[body[at:at + window]] = count.get(body[at:at + window], 0) + 1
    for i, body in texts:
        gone = bytearray(len(body))
        for at in range(len(body) - window + 1):
            if count[body[at:at + window]] > 1:
                gone[at:at + window] = b"\1" * window
        kept = bytes(b for b, g in zip(body, gone) if not g)
        out.append((i, len(body), sum(gone), bytes(gone).lstrip(b"\0").replace(b"\0\1", b"\0!").count(b"!") + (1 in gone), kept))
    return sorted(out, key=str)


def rows_of(rng, join):
    """Passages of several lengths, in many contexts, with edits, periods, copies and odd rows."""
    shared = [prose(rng, n) for n in (14, 25, 40, 90)]
    texts = []
    for i in range(70):
        middle = rng.choice(shared).split()
        if i % 3 == 0:
            middle[rng.randrange(len(middle))] = "edited"
        texts.append(join([prose(rng, rng.randrange(0, 30)), " ".join(middle[rng.randrange(5):]), prose(rng, rng.randrange(0, 9))]))
    texts += ["a b " * 60, "b a " * 40, "x" * 900, "x" * 300, "", None, " \n\t", texts[0], texts[0], shared[3], shared[3] + " " + shared[3], "é\u00a0ü " * 50, "y" * 200 + " z"]
    order = rng.sample(range(1000), len(texts))
    rows = list(zip(order, texts))
    return [*rows, (None, texts[1]), (None, shared[3]), rows[2], (rows[3][0], texts[5] + " " + shared[2])]


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_words(spark, group_rows):
    rows = rows_of(random.Random(5), " \n".join)
    docs = documents(spark, [], extra=[(i, t, "en", None, None) for i, t in rows]).select("doc_id", "text", "lang")
    got = word_repeats.remove_repeats(docs, window=12, group_rows=group_rows).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == expected_words(rows, 12)


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_bytes(spark, group_rows):
    rows = rows_of(random.Random(6), " ".join)
    docs = documents(spark, [], extra=[(i, t, "en", None, None) for i, t in rows]).select("doc_id", "text", "lang")
    got = byte_repeats.remove_repeats(docs, window=60, group_rows=group_rows).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected_bytes(rows, 60)


def test_the_sample(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    got = word_repeats.remove_repeats(docs).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == expected_words(rows, word_repeats.WINDOW)
    rows = [(i, t) for i, t in rows if len(t) < 4000]
    got = byte_repeats.remove_repeats(docs.where("length(text) < 4000")).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got), key=str) == expected_bytes(rows, byte_repeats.WINDOW)


def expected_places(rows, window):
    """Repeats from a table of all windows: neighbours belong together if neither ever occurs without the other."""
    texts = [(i, (t or "").encode()) for i, t in rows]
    count, pairs = Counter(), Counter()
    for _, body in texts:
        count.update(body[at:at + window] for at in range(len(body) - window + 1))
        pairs.update(body[at:at + window + 1] for at in range(len(body) - window))
    out = []
    for i, body in texts:
        start = 0
        for at in range(len(body) - window + 1):
            here, both = body[at:at + window], body[at:at + window + 1]
            if at + window < len(body) and count[here] == count[both[1:]] == pairs[both]:
                continue
            if count[here] > 1:
                out.append((hashlib.md5(body[start:start + window]).hexdigest(), i, start, at + window))
            start = at + 1
    return sorted(out, key=str)


@pytest.mark.parametrize("group_rows", [20_000, 3])
def test_places_of_repeats(spark, group_rows):
    rng = random.Random(9)
    rows = rows_of(rng, " ".join)
    for period in (2, 7, 61):
        unit = "".join(rng.choice("abc") for _ in range(period))
        rows += [(2000 + period, (unit * 900)[:700]), (3000 + period, (unit * 400)[1:300] + "!" + (unit * 400)[:250])]
    got = byte_repeats.repeat_places(documents(spark, [], extra=[(i, t, "en", None, None) for i, t in rows]), window=60, group_rows=group_rows)
    assert sorted((tuple(r) for r in got.collect()), key=str) == expected_places(rows, 60)


def test_places_cover_what_is_removed(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("doc_id", "text")
    gone = {}
    for r in byte_repeats.repeat_places(docs).collect():
        gone.setdefault(r.doc_id, set()).update(range(r.start, r.end))
    removed = {r.doc_id: r.n_removed for r in byte_repeats.remove_repeats(docs, digest=True).collect() if r.n_removed}
    assert removed and removed == {i: len(places) for i, places in gone.items()}


def test_no_rows(spark):
    assert byte_repeats.repeat_places(documents(spark, [])).count() == 0
    assert word_repeats.remove_repeats(documents(spark, [])).count() == 0
    assert byte_repeats.remove_repeats(documents(spark, [])).count() == 0


def test_texts_that_repeat_themselves(spark):
    """Periods of several lengths, broken in places, against all windows."""
    rng = random.Random(8)
    texts = []
    for period in (1, 2, 3, 7, 30, 61):
        unit = "".join(rng.choice("abc") for _ in range(period))
        texts += [(unit * 900)[:900], (unit * 400)[1:300] + "!" + (unit * 400)[:250], "?" + (unit * 99)[:59], (unit * 99)[:59] + "."]
    rows = list(enumerate(texts))
    got = byte_repeats.remove_repeats(documents(spark, texts).select("doc_id", "text", F.lit(1).alias("spans")), window=60)
    assert "spans" in got.columns
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got.collect()), key=str) == expected_bytes(rows, 60)
    words = [" ".join(t) for t in texts]
    got = word_repeats.remove_repeats(documents(spark, words), window=12).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.text) for r in got), key=str) == expected_words(list(enumerate(words)), 12)


def test_a_long_run_of_one_character_has_few_anchors():
    found = repeats.anchors(byte_repeats.byte_symbols(b"x" * 1_000_000 + b"y")[0], 400, 5)
    assert len(found[0]) < 1000 and sum(found[4]) > 999_000
