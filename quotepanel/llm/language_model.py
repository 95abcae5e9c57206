"""Scores of texts under a word-pair language model with interpolated modified Kneser-Ney smoothing.

Spark counts all words and word pairs of the training texts.  The counts are
kept as sorted arrays in files, dealt by hash, which the workers map into
memory when they score: pages are shared and loaded on demand, so a worker's
own memory doesn't grow with the model.

* Words are arrays of 64-bit hashes in order; a word's number is its place in
  them.  Beside its count stands how many different words precede it, and how
  many follow it once, twice and more often.
* Pairs are arrays of both numbers in one 64-bit key, with their counts.

A text is its words and one end.  The end of a text also stands before the
first word of each.  A word that training has not seen gets an equal share of
what smoothing takes from the known ones, so probabilities add up to one over
all known words and one unknown.

The model's folder must be mounted on all workers under the same path.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.shared import python_columns, read
from quotepanel.session import scratch_dir

END = xxhash.xxh64_intdigest("\n")  # no word, as words hold no white space
#: Characters of text that a worker handles together.
PIECE = 1 << 23
#: A word with at least this share of all tokens has its pairs dealt by the second word.
HOT_SHARE = 1 / 1000
LEAST_DISCOUNT = 0.1
WORD_FILE, FOLLOW_FILE, PAIR_FILE = ("words", "<u8", "<i8"), ("followers", "<u4", "<u4", "<u4", "<u4"), ("pairs", "<u8", "<f4")


@dataclass(frozen=True)
class Model:
    """Where the arrays are, how many words each part has, and the figures that hold for all of them."""
    folder: str
    sizes: tuple[int, ...]
    tokens: int
    hot: tuple[int, ...] = ()
    pair_parts: frozenset[int] = frozenset()
    pair_discounts: tuple[float, ...] = (0, 0, 0, 0)
    word_discounts: tuple[float, ...] = (0, 0, 0, 0)
    pairs: int = 0
    spared: float = 1.0  # probability left to all words alike

    @property
    def words(self) -> int:
        return sum(self.sizes)


def _mounted(path: str) -> str:
    where = urlparse(path)
    if where.scheme not in ("", "file"):
        raise ValueError(f"the model needs a folder that is mounted on all workers, not {path}")
    return where.path


def _write(folder: str, kind: tuple, part: int, *arrays: np.ndarray) -> None:
    """One file with the arrays one after another; it appears whole, so a task can be run again at any time."""
    os.makedirs(folder, exist_ok=True)
    path = f"{folder}/{kind[0]}-{part}"
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with open(unfinished, "wb") as out:
        for array, dtype in zip(arrays, kind[1:]):
            out.write(np.ascontiguousarray(array, dtype).data)
    os.replace(unfinished, path)


def _map(folder: str, kind: tuple, part: int) -> list[np.ndarray]:
    """The arrays of one file, mapped into memory."""
    whole, widths = np.memmap(f"{folder}/{kind[0]}-{part}", np.uint8, "r"), [np.dtype(t).itemsize for t in kind[1:]]
    n = len(whole) // sum(widths)
    starts = np.cumsum([0, *widths]) * n
    return [whole[a:b].view(t) for a, b, t in zip(starts, starts[1:], kind[1:])]


def _pieces(texts: list) -> Iterator[list]:
    """Consecutive texts of together up to ``PIECE`` characters, or a longer one alone."""
    piece, size = [], 0
    for text in texts:
        if piece and size + len(text or "") > PIECE:
            yield piece
            piece, size = [], 0
        piece.append(text or "")
        size += len(piece[-1])
    if piece:
        yield piece


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hashes of the different tokens in order, each token's place among them, and each token's text."""
    split = pc.ascii_split_whitespace(pc.ascii_lower(pa.array(texts, pa.large_string())))
    coded = split.flatten().dictionary_encode()
    owner = np.repeat(np.arange(len(texts)), np.diff(split.offsets.to_numpy()))
    names = coded.dictionary.to_pylist()
    hashes = np.array([*map(xxhash.xxh64_intdigest, names), END], np.uint64)
    codes = coded.indices.to_numpy()
    if "" in names:  # around white space at the ends
        real = codes != names.index("")
        codes, owner = codes[real], owner[real]
    owner = np.concatenate([owner, np.arange(len(texts))])
    order = np.argsort(owner, kind="stable")  # puts each end behind its text
    codes = np.concatenate([codes, np.full(len(texts), len(names))])[order]
    used, codes = np.unique(codes, return_inverse=True)
    order = np.argsort(hashes[used])
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    return hashes[used][order], rank[codes], owner[np.argsort(owner, kind="stable")]


def _with_previous(codes: np.ndarray, owner: np.ndarray, end: int) -> np.ndarray:
    """For each token the one before it; the end for the first of a text."""
    first = np.concatenate([[True], owner[1:] != owner[:-1]])
    return np.where(first, end, np.concatenate([[end], codes[:-1]]))


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different keys in order, with the sum of their counts."""
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])[:len(keys)])
    return keys[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(starts, len(values)).astype(np.int32)), pa.array(values))


def _dealt(parts: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """One row for each part with its keys and counts."""
    order = np.argsort(parts, kind="stable")
    parts, keys, counts = parts[order], keys[order], counts[order]
    starts = np.flatnonzero(np.concatenate([[True], parts[1:] != parts[:-1]])[:len(parts)])
    return pa.RecordBatch.from_arrays([pa.array(parts[starts].astype(np.int32)), _lists(keys.view(np.int64), starts),
                                       _lists(counts.astype(np.int64), starts)], names=["part", "keys", "counts"])


DEALT = "part int, keys array<long>, counts array<long>"


def _flat(table: pa.Table, column: str) -> np.ndarray:
    return table.column(column).combine_chunks().flatten().to_numpy(zero_copy_only=False)


def _count_words(docs: DataFrame, text: str, folder: str, parts: int) -> Model:
    """Write the words of ``docs`` and their counts."""
    shift = np.uint64(64 - (parts - 1).bit_length())

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch.column(0).to_pylist()):
                hashes, codes, _ = tokens(piece)
                yield _dealt(hashes >> shift if parts > 1 else np.zeros(len(hashes), np.int64), hashes, np.bincount(codes))

    def merge(table: pa.Table) -> pa.Table:
        hashes, counts = _summed(_flat(table, "keys").view(np.uint64), _flat(table, "counts"))
        part = table.column("part")[0].as_py()
        _write(folder, WORD_FILE, part, hashes, counts)
        hot = np.flatnonzero(counts >= HOT_SHARE * counts.sum())
        return pa.table({"part": pa.array([part], pa.int32()), "words": [len(hashes)], "tokens": [int(counts.sum())],
                         "hot": [hot.tolist()], "hot_counts": [counts[hot].tolist()]})

    found = docs.select(text).mapInArrow(count, DEALT).groupBy("part").applyInArrow(
        merge, "part int, words long, tokens long, hot array<long>, hot_counts array<long>").collect()  # one row for each part
    sizes, total = [0] * parts, sum(r["tokens"] for r in found)
    for r in found:
        sizes[r["part"]] = r["words"]
    if sum(sizes) >= 1 << 32:
        raise ValueError("more different words than 32-bit numbers")
    bases = np.cumsum([0, *sizes])
    hot = [int(bases[r["part"]]) + i for r in found for i, n in zip(r["hot"], r["hot_counts"]) if n >= HOT_SHARE * total]
    return Model(folder, tuple(sizes), total, tuple(sorted(hot)))


def _look_up(model: Model, hashes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Numbers of words (-1: unknown), counts, and the four figures of ``FOLLOW_FILE`` where it is written; ``hashes`` in order."""
    parts, bases = len(model.sizes), np.cumsum([0, *model.sizes])
    bounds = np.arange(1, parts, dtype=np.uint64) << np.uint64(64 - (parts - 1).bit_length()) if parts > 1 else []
    cuts = [0, *np.searchsorted(hashes, bounds), len(hashes)]
    numbers, counts, follow = np.full(len(hashes), -1), np.zeros(len(hashes), np.int64), np.zeros((4, len(hashes)))
    for part, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b or not model.sizes[part]:
            continue
        own, own_counts = _map(model.folder, WORD_FILE, part)
        at = np.searchsorted(own, hashes[a:b])
        known = np.flatnonzero(own[np.minimum(at, len(own) - 1)] == hashes[a:b])
        at = at[known]
        numbers[a + known], counts[a + known] = bases[part] + at, own_counts[at]
        if model.pairs:
            follow[:, a + known] = [x[at] for x in _map(model.folder, FOLLOW_FILE, part)]
    return numbers, counts, follow


def _pair_parts(model: Model, keys: np.ndarray) -> np.ndarray:
    """The part of each pair: by its first word, for very frequent ones by the second."""
    first, second = keys >> np.uint64(32), keys & np.uint64(0xFFFFFFFF)
    by = np.where(np.isin(first, np.array(model.hot, np.uint64)), second, first)
    return (by * np.uint64(len(model.sizes)) // np.uint64(model.words)).astype(np.int64)


def _discounts(n: np.ndarray) -> tuple[float, ...]:
    """What is taken from counts of 1, 2 and more, from how many things were counted 1 to 4 times."""
    y = n[0] / (n[0] + 2 * n[1]) if n[0] else 0.5
    return (0.0, *(min(max(i - (i + 1) * y * n[i] / n[i - 1] if n[i - 1] else y * i, LEAST_DISCOUNT), i) for i in (1, 2, 3)))


def _how_often(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64), minlength=6)[1:5]


def _count_pairs(docs: DataFrame, text: str, model: Model) -> Model:
    """Write the pairs of ``docs`` and what words follow and precede each other."""
    bases, parts = np.cumsum([0, *model.sizes]), len(model.sizes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in _pieces(batch.column(0).to_pylist()):
                hashes, codes, owner = tokens(piece)
                numbers = _look_up(model, hashes)[0].astype(np.uint64)
                before = _with_previous(codes, owner, np.searchsorted(hashes, np.uint64(END)))
                keys, counts = _summed(numbers[before] << np.uint64(32) | numbers[codes], np.ones(len(codes), np.int64))
                yield _dealt(_pair_parts(model, keys), keys, counts)

    def merge(table: pa.Table) -> pa.Table:
        """Rows of word parts: words as keys, how many pairs of a kind they have as counts."""
        keys, counts = _summed(_flat(table, "keys").view(np.uint64), _flat(table, "counts"))
        part = table.column("part")[0].as_py()
        _write(model.folder, PAIR_FILE, part, keys, counts)
        first, second = (keys >> np.uint64(32)).astype(np.int64), (keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
        made = []
        for kind, words in enumerate((second, first[counts == 1], first[counts == 2], first[counts > 2])):
            words, n = np.unique(words, return_counts=True)
            rows = pa.Table.from_batches([_dealt(np.searchsorted(bases, words, "right") - 1, words, n)])
            made.append(rows.append_column("kind", pa.array(np.full(len(rows), kind, np.int32))))
        often = pa.table({"part": pa.array([-1], pa.int32()), "keys": [[part]], "counts": [_how_often(counts).tolist()],
                          "kind": pa.array([-1], pa.int32())})
        return pa.concat_tables([*made, often.cast(made[0].schema)])

    def follow(table: pa.Table) -> pa.Table:
        part, kinds = table.column("part")[0].as_py(), table.column("kind").to_pylist()
        if part < 0:
            often = np.array(table.column("counts").to_pylist()).sum(axis=0)
            return pa.table({"pairs": [0], "often": [[]], "pair_often": [often.tolist()], "pair_parts": [_flat(table, "keys").tolist()]})
        figures = np.zeros((4, model.sizes[part]), np.uint32)
        for kind, words, n in zip(kinds, table.column("keys"), table.column("counts")):
            figures[kind, words.values.to_numpy() - bases[part]] += n.values.to_numpy().astype(np.uint32)
        _write(model.folder, FOLLOW_FILE, part, *figures)
        return pa.table({"pairs": [int(figures[0].sum(dtype=np.int64))], "often": [_how_often(figures[0]).tolist()], "pair_often": [[]],
                         "pair_parts": [[]]})

    def typed(run):
        schema = pa.schema([("pairs", pa.int64()), *((x, pa.list_(pa.int64())) for x in ("often", "pair_often", "pair_parts"))])
        return lambda table: run(table).cast(schema)

    found = (docs.select(text).mapInArrow(count, DEALT).groupBy("part").applyInArrow(merge, DEALT + ", kind int").groupBy("part").applyInArrow(
        typed(follow), "pairs long, often array<long>, pair_often array<long>, pair_parts array<long>").collect())  # one row for each part
    often = np.array([r["often"] for r in found if r["often"]]).sum(axis=0)
    total, of_all = sum(r["pairs"] for r in found), next(r for r in found if r["pair_often"])
    discounts = _discounts(often)
    taken = often[0] * discounts[1] + often[1] * discounts[2] + (model.words - often[0] - often[1]) * discounts[3]
    return Model(model.folder, model.sizes, model.tokens, model.hot, frozenset(of_all["pair_parts"]), _discounts(np.array(of_all["pair_often"])),
                 discounts, total, float(taken) / total)


def train(docs: DataFrame, text: str = "text", folder: str | None = None) -> Model:
    """A model of all texts of ``docs``, written to a new ``folder`` below the checkpoint folder unless one is given.

    The arrays have as many parts as the session's shuffles (rounded up to a
    power of two).  A null text is empty.  Without texts all tokens are
    unknown, with probability one.
    """
    spark = docs.sparkSession
    parts = 1 << (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()
    model = _count_words(docs, text, _mounted(folder or scratch_dir(spark, "language-model")), parts)
    return _count_pairs(docs, text, model) if model.words else model


def _pair_counts(model: Model, keys: np.ndarray) -> np.ndarray:
    """How often each pair occurs in training."""
    different, place = np.unique(keys, return_inverse=True)
    counts, parts = np.zeros(len(different)), _pair_parts(model, different)
    order = np.argsort(parts, kind="stable")
    cuts = np.searchsorted(parts[order], np.arange(len(model.sizes) + 1))
    for part in model.pair_parts:
        own = order[cuts[part]:cuts[part + 1]]
        if len(own):
            known, n = _map(model.folder, PAIR_FILE, part)
            at = np.minimum(np.searchsorted(known, different[own]), len(known) - 1)
            counts[own] = np.where(known[at] == different[own], n[at], 0)
    return counts[place]


def _logs(model: Model, texts: list[str]) -> tuple[np.ndarray, ...]:
    """Tokens, known tokens, base score and score of each text."""
    hashes, codes, owner = tokens(texts)
    numbers, counts, (preceding, once, twice, more) = _look_up(model, hashes)
    base = np.log10((counts + 0.1) / (model.tokens + 0.1 * (model.words + 1)))
    alone = np.full(len(hashes), model.spared / (model.words + 1))
    logs = np.log10(alone)[codes]
    if model.pairs:
        alone += (preceding - np.array(model.word_discounts)[np.minimum(preceding, 3).astype(int)]) / model.pairs
        _, one, two, three = model.pair_discounts
        passed = np.where(numbers < 0, 1, (one * once + two * twice + three * more) / np.maximum(counts, 1))
        before = _with_previous(codes, owner, np.searchsorted(hashes, np.uint64(END)))
        chance, both = passed[before] * alone[codes], np.flatnonzero((numbers[before] >= 0) & (numbers[codes] >= 0))
        first = before[both]
        n = _pair_counts(model, numbers[first].astype(np.uint64) << np.uint64(32) | numbers[codes[both]].astype(np.uint64))
        chance[both] += (n - np.array(model.pair_discounts)[np.minimum(n, 3).astype(int)]) / counts[first]
        logs = np.log10(chance)
    return (np.bincount(owner), np.bincount(owner, counts[codes] > 0).astype(np.int64), np.bincount(owner, base[codes]), np.bincount(owner, logs))


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """``docs`` without the text, with the log10 probability of each.

    ``n_tokens`` counts words and the end, ``n_known`` those that training
    has, ``base_score`` is the log10 probability under word frequencies alone
    (0.1 added to each count).  Perplexity is ``10 ** (-score / n_tokens)``.
    """
    def compute(texts: list) -> list[np.ndarray]:
        made = [_logs(model, piece) for piece in _pieces(texts)]
        return [pa.array(np.concatenate(x)) for x in zip(*made)] if made else [[]] * 4
    return python_columns(docs, text, "n_tokens long, n_known long, base_score double, score double", compute)


def held_out(id: str = "doc_id") -> Column:
    """A tenth of the documents, by a checksum of their id; a null id is never held out."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 10 == 0, F.lit(False))


def language_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probability of every document under a model of nine tenths of them."""
    docs = read(spark, source_dir, "documents").select("doc_id", "text")
    model = train(docs.where(~held_out()))
    return score(docs, model).select("doc_id", held_out().alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
                                     "base_score", "score")
