from __future__ import annotations

import random
import re

from quotepanel.llm import decontaminate as dc
from tests.conftest import data_dir
from tests.llm.texts import documents, prose


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items):
    windows = {}
    for name, text in items:
        w = words(text)
        for i in range(max(len(w) - 12, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 13]), set()).add(name)
    sizes, out = {len(x) for x in windows}, []
    for text in texts:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found |= windows[tuple(w[i:i + size])]
        out.append((len(w), len(hit), sorted(str(x) for x in found if x is not None), bool(hit) and 20 * len(hit) >= len(w)))
    return out


def check(spark, texts, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: r for r in dc.find_passages(documents(spark, texts), table).collect()}
    assert [(got[i].n_words, got[i].n_hit, got[i].item_ids, got[i].contaminated) for i in range(len(texts))] == expected(texts, items)


def cases():
    rng = random.Random(6)
    items = [(i, prose(rng, rng.randrange(13, 60), 12)) for i in range(30)] + [(90, prose(rng, 40)), (91, "Only four words, here"), (92, "b b b b")]
    items += [(93, None), (94, " -- "), (95, items[0][1]), (None, items[1][1]), (96, "é" * 3 + " Ünï 42 " + prose(rng, 20))]
    texts = [prose(rng, 300, 12) for _ in range(25)] + [t for _, t in items]
    texts += [f"{prose(rng, 500)} {items[30][1][:90]} {prose(rng, 9)}", items[30][1].upper().replace(" ", "-!-"), "only FOUR words here",
              "b " * 50, "", None, prose(rng, 60_000) + " only four words here"]
    return texts, items


def test_hits_equal_a_search_for_every_window(spark):
    check(spark, *cases())


def test_several_shards_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(dc, "SHARD_CHARS", 900)
    check(spark, *cases())


def test_passages_over_a_limit_are_cut(spark):
    """Made-up words: a passage of 20, one of 13, and texts that they cover to different degrees."""
    long, short = (" ".join(f"{c}{i}" for i in range(n)) for c, n in (("l", 20), ("s", 13)))
    rest = "Größe, " * 100
    texts = [f"{rest}({long.upper()}) — and {short}!", f"{rest}{short}.", f"A {short}, b.", short, "none here", "", None]
    found = dc.find_passages(documents(spark, texts), spark.createDataFrame([(1, long), (2, short)], "item_id long, text string"), keep_text=True)
    got = {r.doc_id: r for r in dc.cut_passages(found, max_words=15, max_share=0.5).collect()}
    assert [(got[i].text, got[i].n_cut) for i in range(len(texts))] == [
        (f"{rest}() — and {short}!", 20), (texts[1], 0), ("A , b.", 13), ("", 13), ("none here", 0), ("", 0), (None, 0)]
    got = {r.doc_id: r.text for r in dc.cut_passages(found, max_words=0, max_share=1.0).collect()}
    assert [got[0], got[1]] == [f"{rest}() — and !", f"{rest}."]


def test_the_sample(spark):
    docs = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").orderBy("doc_id").collect()
    items = spark.read.parquet(data_dir("sf0.001") + "/benchmark.parquet").collect()
    check(spark, [r.text for r in docs], [(r.item_id, r.text) for r in items])


def test_no_rows_and_no_items(spark):
    check(spark, [], [(1, "a b")])
    check(spark, ["a b c", None], [])


def test_repetitive_items_take_linear_time():
    words = [b"a"] * 100_000
    automaton = dc.ItemAutomaton([("long", words), ("short", [b"a", b"a"])])
    assert automaton.match(words) == ([(0, 100_000)], {"long", "short"})


def test_shards_are_searched_only_where_they_have_a_window(spark):
    """Each of 40 items stands in one text of its own; two texts hold none."""
    rng = random.Random(8)
    items = [" ".join(f"i{n}w{i}" for i in range(rng.choice((3, 13, 30)))) for n in range(40)]
    texts = [f"{prose(rng, 200)} {item.upper()}, {prose(rng, 50)}" for item in items] + [prose(rng, 300), None]
    shards = spark.createDataFrame([(n % 7, item) for n, item in enumerate(items)], "shard int, text string")
    pairs = dc._texts_by_shard(documents(spark, texts), shards, "text", dc.WINDOW).collect()
    assert sorted((r.text, r.shard) for r in pairs) == sorted((texts[n], n % 7) for n in range(40))
