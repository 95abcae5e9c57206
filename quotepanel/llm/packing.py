"""Documents packed into sequences of a fixed number of tokens.

Only the histogram of lengths decides the packing, so its cost doesn't
depend on the number of documents.  Patterns of up to three lengths that fill
a sequence are enumerated on a coarse grid, non-negative least squares fits
how often to repeat each so that together they use up the histogram, and the
counts are rounded down.  What is left, short documents above all, goes
where it fits best: into the free ends of these sequences, then into new
ones.  Every document then finds its place from its rank among those of its
length.

A null text counts as empty; it still has its end token.  Only documents
longer than a sequence are cut.  Repeated rows are packed each on its own;
no rows give no sequences.
"""

import os
import struct
import zlib
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from quotepanel.llm.shared import python_columns, read, stored

CAPACITY = 4096
END_TOKEN = 1
#: Words whose tokens a worker keeps at a time.
KNOWN_WORDS = 500_000
GRID = 128
#: Documents of up to this share of a sequence aren't fitted but fill gaps.
FILLER_SHARE = 1 / 16
PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"


class WordTokens(dict):
    """The token ids of each white-space separated word, as little-endian unsigned 32-bit integers.

    The vocabulary's rules never join tokens across white space, so a text's
    ids are those of its words in a row.  They split a word at every change
    between letters and others only, so a word of Latin letters can go to the
    merge table at once, as the characters that stand for its bytes there.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        bytewise = ByteLevel(add_prefix_space=False, use_regex=False)
        self.latin = {i: bytewise.pre_tokenize_str(chr(i))[0][0] for i in range(256) if chr(i).isalpha()}

    def __missing__(self, word: str) -> bytes:
        if len(self) >= KNOWN_WORDS:
            self.clear()
        if word.isalpha() and max(word) <= "\xff":
            found = self.tokenizer.model.tokenize(word.lower().translate(self.latin))
            ids = struct.pack("<%dI" % len(found), *[x.id for x in found])
        elif len(word) > 1 and word[-1] in ",." and word[-2].isalpha() and word[-2] <= "\xff":
            ids = self[word[:-1]] + self[word[-1]]
        else:
            found = self.tokenizer.encode(word, add_special_tokens=False).ids
            ids = struct.pack("<%dI" % len(found), *found)
        if len(word) < 100:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


@lru_cache(1)
def known_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer: str, text: str = "text", capacity: int = CAPACITY, end_token: int = END_TOKEN) -> DataFrame:
    """One row per piece of every document: its other columns, piece, start, length and ids_crc32."""
    end = struct.pack("<I", end_token)

    def compute(texts):
        out = []
        for t in texts:
            ids = memoryview(known_tokens(tokenizer).ids(t or "") + end)
            out.append([{"piece": i, "start": i * capacity, "length": len(part) // 4, "ids_crc32": zlib.crc32(part)}
                        for i in range(-(-len(ids) // (4 * capacity))) for part in [ids[4 * capacity * i: 4 * capacity * (i + 1)]]])
        return [out]

    pieces = python_columns(docs.drop("piece", "start", "length", "ids_crc32"), text, f"_pieces {PIECES}", compute)
    return pieces.select("*", F.inline("_pieces")).drop("_pieces")


def non_negative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 with the least ``|a x - b|``, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[1]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        if used.all() or gain.max() <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        used[gain.argmax()] = True
        while True:
            solved = np.zeros_like(x)
            solved[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if (solved[used] > 0).all():
                x = solved
                break
            worse = used & (solved <= 0)
            step = np.min(x[worse] / np.maximum(x[worse] - solved[worse], 1e-300))
            x = x + step * (solved - x)
            used &= x > 1e-12
            x[~used] = 0
            if not used.any():
                break
    return x


def fill_patterns(units: int, least: int) -> np.ndarray:
    """Columns that count the lengths (1 to ``units``, ``least`` or more each) of one to three documents that fill ``units``."""
    found = [(units,)] + [(a, units - a) for a in range(least, units // 2 + 1)]
    found += [(a, b, units - a - b) for a in range(least, units // 3 + 1) for b in range(a, (units - a) // 2 + 1)]
    out = np.zeros((units + 1, len(found)))
    for i, lengths in enumerate(found):
        for n in lengths:
            out[n, i] += 1
    return out


class Plan:
    """Groups of like sequences.  Each holds [copies of a length, ...] and stands for a number of sequences."""

    def __init__(self, counts: np.ndarray):
        self.capacity = len(counts) - 1
        self.left = counts.astype(np.int64).copy()
        self.groups: list[tuple[int, tuple]] = []  # (sequences, ((length, copies), ...)) that are full or closed
        self.open: dict[int, list[tuple[int, tuple]]] = {}  # by free tokens
        self.free: list[int] = []

    def add(self, number: int, held: tuple) -> None:
        room = self.capacity - sum(n * k for n, k in held)
        if not room:
            self.groups.append((number, held))
            return
        if not self.open.get(room):
            insort(self.free, room)
        self.open.setdefault(room, []).append((number, held))

    def take(self, room: int) -> tuple[int, tuple]:
        group = self.open[room].pop()
        if not self.open[room]:
            self.free.pop(bisect_left(self.free, room))
        return group

    def fit(self) -> None:
        """Patterns by least squares over the longer documents, rounded down."""
        unit = -(-self.capacity // GRID)
        grid, least = self.capacity // unit, max(1, int(self.capacity * FILLER_SHARE) // unit)
        sizes = np.arange(self.capacity + 1)
        bins = np.minimum(-(-sizes // unit), grid)
        long = sizes > self.capacity * FILLER_SHARE
        wanted = np.bincount(bins[long], self.left[long], grid + 1)
        patterns = fill_patterns(grid, least)
        repeats = non_negative_least_squares(patterns, wanted).astype(np.int64)
        runs = {b: [n for n in sizes[long & (bins == b)][::-1] if self.left[n]] for b in range(grid + 1)}
        for i in np.argsort(-repeats, kind="stable"):
            slots = [b for b in np.flatnonzero(patterns[:, i]) for _ in range(int(patterns[b, i]))]
            while repeats[i] > 0:
                held: dict[int, int] = {}
                for b in slots:
                    n = next((n for n in runs[b] if self.left[n] > held.get(n, 0)), None)
                    if n is not None:
                        held[n] = held.get(n, 0) + 1
                if len(slots) != sum(held.values()) or sum(n * k for n, k in held.items()) > self.capacity:
                    break
                number = int(min(repeats[i], *(self.left[n] // k for n, k in held.items())))
                for n, k in held.items():
                    self.left[n] -= number * k
                self.add(number, tuple(held.items()))
                repeats[i] -= number
                for b in slots:
                    runs[b] = [n for n in runs[b] if self.left[n]]

    def fill(self) -> None:
        """All that is left, longest first, each where the least room remains."""
        for n in range(self.capacity, 0, -1):
            while count := int(self.left[n]):
                at = bisect_left(self.free, n)
                number, held = self.take(self.free[at]) if at < len(self.free) else (count, ())
                copies = min(count, (self.capacity - sum(a * k for a, k in held)) // n)
                used = min(number, count // copies)
                self.add(used, (*held, (n, copies)))
                if held and number > used:
                    self.add(number - used, held)
                self.left[n] -= used * copies

    def places(self) -> np.ndarray:
        """Rows (length, first rank, copies, first sequence, offset) by length and rank."""
        self.groups += [group for groups in self.open.values() for group in groups]
        rank, sequence, rows = np.zeros(self.capacity + 1, np.int64), 0, []
        for number, held in self.groups:
            offset = 0
            for n, copies in held:
                rows.append((n, rank[n], copies, sequence, offset))
                rank[n] += number * copies
                offset += n * copies
            sequence += number
        return np.array(sorted(rows), np.int64).reshape(-1, 5)


def plan_places(counts: np.ndarray) -> np.ndarray:
    """Where each rank of each length goes; ``counts[n]`` documents have length n, the last n is the capacity."""
    plan = Plan(counts)
    plan.fit()
    plan.fill()
    return plan.places()


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` (lengths in ``length``, none above ``capacity``) with sequence_id and offset.

    Only the histogram, at most ``capacity`` rows, comes to the driver, and
    the plan made from it, some thousand rows, goes back.  Ranks within a
    length are counted in as many parts as there are shuffle partitions, so
    one very common length is no bottleneck.
    """
    spark = pieces.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    others = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    pieces = stored(pieces.select(*others, F.pmod(F.xxhash64(*others), F.lit(parts)).alias("_part")), "pieces")
    sizes = stored(pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_size")), "piece-counts")
    counts = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("_size").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places = spark.sparkContext.broadcast(plan_places(counts))
    before = F.sum("_size").over(Window.partitionBy("length").orderBy("_part")) - F.col("_size")
    within = F.row_number().over(Window.partitionBy("length", "_part").orderBy(F.xxhash64(*others)))
    ranked = (pieces.withColumn("_rank", within - 1).join(sizes.select("length", "_part", before.alias("_before")), ["length", "_part"])
              .select(*others, (F.col("_rank") + F.col("_before")).alias("_rank")))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        plan = places.value
        key = lambda n, r: n.astype(np.int64) << 48 | r
        row = plan[np.searchsorted(key(plan[:, 0], plan[:, 1]), key(length.to_numpy(), rank.to_numpy()), "right") - 1]
        at = rank.to_numpy() - row[:, 1]
        return pd.DataFrame({"sequence_id": row[:, 3] + at // row[:, 2], "offset": row[:, 4] + at % row[:, 2] * row[:, 0]})

    return ranked.withColumn("_place", place("length", "_rank")).select(*others, "_place.*")


def packing_job(spark: SparkSession, source_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of ``CAPACITY`` tokens.

    ``tokenizer`` is a vocabulary file of the tokenizers library; by default
    ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    return pack(token_pieces(docs, tokenizer or default_tokenizer()))


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
