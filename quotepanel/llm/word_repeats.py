"""Passages of many words that an earlier document already has are removed.

The matches come from suffix trees that are built in parts.  All suffixes
that matter start at an anchor; what they begin with is the prefix that
deals them out to groups, and groups too large for a task get longer
prefixes (see ``repeats``).  Each group's sorted suffixes are split from the
top into a tree, whose deep inner nodes are the repeated passages.

A null text has no words; a text of fewer words than the window loses none;
of rows with one id neither is the earlier; a null id neither removes nor
loses anything; no rows give no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from quotepanel.llm import repeats
from quotepanel.llm.shared import python_columns, read

WINDOW = 50
GRAM_STEPS = 3
#: Bytes of a word's hash by which words are compared.
WORD_BYTES = 6
SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BYTE_VALUES = np.random.default_rng(11).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = np.uint64(0x9E3779B97F4A7C15)
BLOCK = 1 << 16


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and its first bytes."""
    body = np.frombuffer(text, np.uint8)
    space = np.concatenate(([True], SPACE[body], [True]))
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[::2], edges[1::2]
    hashes = np.zeros(len(starts), np.uint64)
    live, step = np.arange(len(starts)), 0
    while len(live):  # one letter of all words at a time
        hashes[live] = (hashes[live] + BYTE_VALUES[body[starts[live] + step]]) * BASE
        step += 1
        live = live[starts[live] + step < ends[live]]
        if len(live) and step >= 64:
            for i in live:
                digest = hashlib.blake2b(text[starts[i]: ends[i]], digest_size=8).digest()
                hashes[i] = np.frombuffer(digest, np.uint64)[0]
            break
    hashes = repeats.mixed(hashes)
    return hashes, hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]


def tree_nodes(suffixes: list[bytes], unit: int) -> Iterator[tuple[int, int, int]]:
    """(depth, start, end) of the inner nodes of the tree over sorted suffixes, from the top."""
    open_nodes = [(0, len(suffixes))]
    while open_nodes:
        start, end = open_nodes.pop()
        depth = repeats.shared(suffixes[start], suffixes[end - 1]) // unit
        yield depth, start, end
        at, nexts = start, [x[depth * unit: (depth + 1) * unit] for x in suffixes[start:end]]
        for i in range(start + 1, end + 1):
            if i == end or nexts[i - start] != nexts[at - start]:
                if i - at > 1 and nexts[at - start]:
                    open_nodes.append((at, i))
                at = i


def repeated_words(docs: DataFrame, window: int = WINDOW, text: str = "text", id: str = "doc_id", group_rows: int = repeats.GROUP_ROWS) -> DataFrame:
    """(_a, _b, spans) of the words to remove; see ``repeats.repeated_spans``."""
    return repeats.repeated_spans(docs, word_hashes, WORD_BYTES, window, GRAM_STEPS, tree_nodes, True, text, id, group_rows)


def remove_repeats(docs: DataFrame, window: int = WINDOW, text: str = "text", id: str = "doc_id",
                   group_rows: int = repeats.GROUP_ROWS, digest: bool = False) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and the text's remaining words, joined by blanks.

    With ``digest`` their SHA-256 (``kept_sha256``) takes the text's place.
    """
    def cut(texts, spans):
        out = []
        for t, own in zip(texts, spans):
            words = (t or "").encode().split()
            gone = repeats.covered(own, len(words)) if own else None
            kept = b" ".join(words if gone is None else [w for w, g in zip(words, gone.tolist()) if not g])
            out.append((len(words), 0 if gone is None else int(gone.sum()), hashlib.sha256(kept).hexdigest() if digest else kept.decode()))
        return list(zip(*out)) or [[], [], []]

    spans = repeated_words(docs, window, text, id, group_rows)
    marked = docs.select("*", *repeats.row_key(id, text)).join(spans.withColumnRenamed("spans", "_spans"), ["_a", "_b"], "left").drop("_a", "_b")
    return python_columns(marked, (text, "_spans"), f"n_words long, n_removed long, {'kept_sha256' if digest else text} string", cut,
                          part_bytes=repeats.PART_BYTES)


def repeated_passage_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document an earlier one already has, and a digest of the rest."""
    return remove_repeats(read(spark, source_dir, "documents").select("doc_id", "text"), digest=True).select("doc_id", "n_words", "n_removed", "kept_sha256")
