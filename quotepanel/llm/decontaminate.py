"""Benchmark passages in training documents, found with a suffix automaton.

The benchmark's items, as lower-case words, go into one generalised suffix
automaton.  Each document's words stream through it; the automaton keeps the
longest item passage that ends at the current word.  Where that reaches the
window length (or a whole item that is shorter), the words it spans are hit.
``cut_passages`` removes hit passages over given limits from the texts.

Items are taken in shards of ``SHARD_CHARS`` characters, and a shard's automaton
is all of the benchmark that the driver and a task hold at a time.  The first
shard is searched in all texts.  For the others, one more pass over the texts
looks up the hashes of all passages of a window's length, and each shard is
then searched only in the texts that have a window of it.  So the benchmark may
be of any size: the number of passes over all texts stays the same.

Null texts and items have no words and match nothing; repeated items each
count under their own id, null ids are left out of the lists; repeated rows
each get their result; an empty table gives an empty result.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.repeats import mixed
from quotepanel.llm.shared import discard, joined_spans, python_columns, read, stored
from quotepanel.llm.word_repeats import word_hashes

WINDOW = 13
#: A document is contaminated if at least one word in so many is hit.
MAX_CLEAN_WORDS_PER_HIT = 20
SHARD_CHARS = 1_000_000
#: Bits of the table in which texts look up their passages before the exact join: 32 MB in each worker.
LOOKUP_BITS = 28
SPANS = "array<struct<start:int,end:int>>"
#: Bytes of words as they count (A-Z in lower case), all others as blanks; beyond ASCII all count.
FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(FOLD).split()


class ItemAutomaton:
    """Suffix automaton of all items, with the items that each window-long passage comes from."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window, self.number = window, {}
        self.step, self.link, self.longest = [{}], [-1], [0]
        self.items: list[set] = [set()]
        self.whole: list[list[tuple[int, str | None]]] = [[]]
        self.shortest = window
        for name, words in items:
            at = 0
            for word in words:
                at = self._extend(at, self.number.setdefault(word, len(self.number)))
        self._index_suffixes()
        for name, words in items:
            at = 0
            for length, word in enumerate(words, 1):
                at = self.step[at][self.number[word]]
                if length >= window:
                    self.items[self.holder[at]].add(name)
            if 0 < len(words) < window:
                self.whole[at].append((len(words), name))
                self.shortest = min(self.shortest, len(words))
        self.ending = list(range(len(self.step)))  # the nearest state, on the way from it to the root, where a short item ends
        for at in self.by_length:
            if at and not self.whole[at]:
                self.ending[at] = self.ending[self.link[at]]

    def _new(self, longest: int, step: dict, link: int) -> int:
        self.step.append(step), self.link.append(link), self.longest.append(longest)
        self.items.append(set()), self.whole.append([])
        return len(self.step) - 1

    def _index_suffixes(self) -> None:
        """For each state, the state of the last ``window`` words of what it stands for."""
        self.by_length = sorted(range(len(self.step)), key=self.longest.__getitem__)
        self.holder = list(range(len(self.step)))
        for at in self.by_length:
            if at and self.longest[self.link[at]] >= self.window:
                self.holder[at] = self.holder[self.link[at]]

    def _split(self, at: int, word: int, following: int) -> int:
        """A state for exactly the passages of ``at`` plus ``word``, parted from longer ones."""
        parted = self._new(self.longest[at] + 1, dict(self.step[following]), self.link[following])
        self.link[following] = parted
        while at >= 0 and self.step[at].get(word) == following:
            self.step[at][word] = parted
            at = self.link[at]
        return parted

    def _extend(self, last: int, word: int) -> int:
        following = self.step[last].get(word)
        if following is not None:
            return following if self.longest[following] == self.longest[last] + 1 else self._split(last, word, following)
        new, at = self._new(self.longest[last] + 1, {}, 0), last
        while at >= 0 and word not in self.step[at]:
            self.step[at][word] = new
            at = self.link[at]
        if at >= 0:
            following = self.step[at][word]
            self.link[new] = following if self.longest[following] == self.longest[at] + 1 else self._split(at, word, following)
        return new

    def match(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Spans of hit words (joined where they meet) and the items they come from."""
        numbers = np.fromiter(map(self.number.get, words, repeat(-1)), np.int64, len(words))
        edges = np.flatnonzero(np.diff(np.concatenate(([False], numbers >= 0, [False])).astype(np.int8)))
        spans, found = [], set()
        for start, end in edges.reshape(-1, 2):
            if end - start >= self.shortest:
                self._stream(numbers[start:end].tolist(), int(start), spans, found)
        return spans, found

    def _stream(self, numbers: list[int], start: int, spans: list, found: set) -> None:
        step, link, longest, at, length = self.step, self.link, self.longest, 0, 0
        for i, word in enumerate(numbers, start + 1):
            while at and word not in step[at]:
                at = link[at]
                length = longest[at]
            if word in step[at]:
                at, length = step[at][word], length + 1
            hit = 0
            if length >= self.window:
                hit = self.window
                found |= self.items[self.holder[at]]
            if self.shortest < self.window:
                above = self.ending[at]
                while above > 0:
                    for size, name in self.whole[above]:
                        if size <= length:
                            hit = max(hit, size)
                            found.add(name)
                    above = self.ending[link[above]]
            if hit:
                first = i - hit
                while spans and spans[-1][1] >= first:
                    first = min(first, spans.pop()[0])
                spans.append((first, i))


def _in_shards(items: DataFrame, id: str, text: str) -> tuple[DataFrame, int]:
    """The items (id, text, shard), about ``SHARD_CHARS`` characters in each shard, and the number of shards."""
    items = items.select(F.col(id).cast("string").alias("id"), F.col(text).alias("text"))
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    count = -(-total // SHARD_CHARS) or 1
    items = items.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(count)).cast("int"))
    return (_by_shard(items, "items-in-shards") if count > 1 else items), count


def _by_shard(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` stored in the order of their shards, so that reading one skips the files of the others."""
    return stored(rows.repartitionByRange("shard", F.xxhash64("text")).sortWithinPartitions("shard"), name)


def passage_keys(text: str | None, sizes: list[int]) -> np.ndarray:
    """Hashes of all passages of a text that have one of the given numbers of words."""
    hashes = word_hashes((text or "").encode().translate(FOLD))[0]
    keys, found = np.zeros(len(hashes), np.uint64), [np.zeros(0, np.uint64)]
    for size in range(1, min(max(sizes, default=0), len(hashes)) + 1):
        keys = mixed(keys[: len(hashes) - size + 1] + hashes[size - 1:])
        if size in sizes:
            found.append(keys)
    return np.concatenate(found).view(np.int64)


def _texts_by_shard(texts: DataFrame, items: DataFrame, text: str, window: int) -> DataFrame:
    """(text, shard) for each different text and each shard of which it has a window; other pairs are rare, and none is missing."""
    def of_item(found):
        counts = [min(len(words_of(x)), window) for x in found]
        return counts, [np.unique(passage_keys(x, [n])) for x, n in zip(found, counts)]

    windows = python_columns(items.select("shard", "text"), "text", "size int, keys array<long>", of_item)
    windows = stored(windows.select("shard", "size", F.explode("keys").alias("key")).distinct(), "benchmark-windows")
    sizes = [row["size"] for row in windows.select("size").distinct().collect()]
    bit = F.col("key").bitwiseAND(F.lit((1 << LOOKUP_BITS) - 1))
    bits = windows.select(F.shiftright(bit, 6).alias("at"), F.call_function("shiftleft", F.lit(1).cast("long"), bit.bitwiseAND(F.lit(63)).cast("int")).alias("bit"))
    cells = bits.groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << LOOKUP_BITS - 6, np.int64)
    table[cells["at"].to_numpy()] = cells["bits"].to_numpy()
    lookup = texts.sparkSession.sparkContext.broadcast(table)

    def of_text(found):
        out = []
        for keys in (passage_keys(x, sizes) for x in found):
            low = keys & ((1 << LOOKUP_BITS) - 1)
            out.append(np.unique(keys[lookup.value[low >> 6] >> (low & 63) & 1 == 1]))
        return [out]

    maybe = python_columns(texts.select(F.col(text).alias("text")), "text", "keys array<long>", of_text, keep_source=True)
    maybe = stored(maybe.where(F.size("keys") > 0).dropDuplicates(["text"]), "texts-to-search")
    text_key = [F.xxhash64(F.lit(no), "text").alias(f"_text{no}") for no in (0, 1)]
    pairs = (maybe.select(*text_key, F.explode("keys").alias("key")).join(windows.select("key", "shard").distinct(), "key")
             .select("_text0", "_text1", "shard").distinct())
    out = _by_shard(maybe.select("text", *text_key).join(pairs, ["_text0", "_text1"]).select("text", "shard"), "texts-by-shard")
    discard(windows, maybe)
    return out


def _search(texts: DataFrame, shard: DataFrame, text: str, window: int) -> DataFrame:
    """``texts`` with n_words, hit_spans and item_ids from the items of one shard."""
    found = [(row["id"], words_of(row["text"])) for row in shard.toLocalIterator()]
    automaton = texts.sparkSession.sparkContext.broadcast(ItemAutomaton(found, window))

    def compute(found):
        rows = [(words, *automaton.value.match(words)) for words in map(words_of, found)]
        return ([len(words) for words, _, _ in rows], [[{"start": a, "end": b} for a, b in spans] for _, spans, _ in rows],
                [[x for x in names if x is not None] for _, _, names in rows])

    return python_columns(texts, text, f"n_words long, hit_spans {SPANS}, item_ids array<string>", compute, keep_source=True)


def find_passages(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text",
                  window: int = WINDOW, keep_text: bool = False) -> DataFrame:
    """``docs`` with n_words, hit_spans, n_hit, item_ids and contaminated.

    ``hit_spans`` has the places of hit words, counted from 0 with the end
    exclusive; ``item_ids`` the items, as sorted strings.  The text stays
    only if ``keep_text`` is set.
    """
    shards, count = _in_shards(items, item_id, item_text)
    out = _search(docs, shards.where("shard = 0"), text, window)
    key = [F.xxhash64(F.lit(no), text).alias(f"_text{no}") for no in (0, 1)]
    others = []
    if count > 1:
        text_key = [F.xxhash64(F.lit(no), "text").alias(f"_text{no}") for no in (0, 1)]
        texts = _texts_by_shard(docs, shards.where("shard > 0"), text, window)
        others = [stored(_search(texts.where(F.col("shard") == no).select("text"), shards.where(F.col("shard") == no), "text", window)
                         .where(F.size("hit_spans") > 0).select(*text_key, F.col("hit_spans").alias("_spans"), F.col("item_ids").alias("_items")),
                         "benchmark-passages")
                  for no in range(1, count)]
    if others:
        more = reduce(DataFrame.unionByName, others).groupBy("_text0", "_text1").agg(
            F.flatten(F.collect_list("_spans")).alias("_spans"), F.flatten(F.collect_list("_items")).alias("_items"))
        out = out.select("*", *key).join(more, ["_text0", "_text1"], "left").withColumns({
            "hit_spans": F.when(F.col("_spans").isNull(), F.col("hit_spans")).otherwise(joined_spans(F.concat("hit_spans", "_spans"))),
            "item_ids": F.concat("item_ids", F.coalesce("_items", F.array().cast("array<string>")))})
        out = out.drop("_text0", "_text1", "_spans", "_items")
    out = (out if keep_text else out.drop(text)).withColumn("item_ids", F.sort_array(F.array_distinct("item_ids")))
    n_hit = F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    out = out.withColumn("n_hit", n_hit)
    return out.withColumn("contaminated", (F.col("n_hit") > 0) & (MAX_CLEAN_WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words")))


def cut_passages(found: DataFrame, max_words: int, max_share: float, text: str = "text") -> DataFrame:
    """``found`` (from ``find_passages`` with ``keep_text``) without the passages over a limit in its texts, and with ``n_cut``, the words removed.

    A passage goes if it has more than ``max_words`` words; all of a text's
    passages go if they cover more than ``max_share`` of its words.  What stands
    around them stays as it is, and a null text stays null.  The other columns,
    ``hit_spans`` too, still describe the text before.
    """
    def cut(texts, spans, hits, totals):
        out, removed = [], []
        for t, own, n_hit, n_words in zip(texts, spans, hits, totals):
            gone = own if n_hit > max_share * n_words else [x for x in own if x["end"] - x["start"] > max_words]
            if gone:
                body, kept, at = t.encode(), [], 0
                places = [m.span() for m in re.finditer(rb"[^ ]+", body.translate(FOLD))]
                for x in gone:
                    kept.append(body[at:places[x["start"]][0]])
                    at = places[x["end"] - 1][1]
                t = b"".join([*kept, body[at:]]).decode()
            out.append(t)
            removed.append(sum(x["end"] - x["start"] for x in gone))
        return out, removed

    return python_columns(found, (text, "hit_spans", "n_hit", "n_words"), f"`{text}` string, n_cut long", cut, keep_source=True).select(*found.columns, "n_cut")


def contamination_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document stands in the benchmark, and which items it comes from."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, source_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
