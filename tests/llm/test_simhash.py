from __future__ import annotations

import random

import numpy as np
import xxhash

from quotepanel.llm import simhash as sh
from tests.llm.texts import documents, prose


def expected_print(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ")
    words = [w for w in words if w]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_groups(prints, ids):
    root = list(range(len(prints)))
    def find(x):
        while root[x] != x:
            x = root[x]
        return x
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 3:
                root[find(i)] = find(j)
    least = {}
    for i, x in enumerate(ids):
        least[find(i)] = min(x, least.get(find(i), x))
    return [least[find(i)] for i in range(len(prints))]


def test_words_one_bit_apart_share_a_codeword():
    rng = np.random.default_rng(2)
    words = rng.integers(0, 1 << 23, 3000).astype(np.int32)
    own = sh.codeword_numbers(words)
    for bit in range(23):
        other = sh.codeword_numbers(words ^ np.int32(1 << bit))
        assert all(a[0] in set(b) for a, b in zip(own.tolist(), other.tolist()))


def test_links_equal_all_pairs(spark):
    rng = random.Random(4)
    prints = [rng.getrandbits(64) for _ in range(60)]
    for base in prints[:40]:
        for _ in range(8):
            changed = base
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                changed ^= 1 << b
            prints.append(changed)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    got = {tuple(r) for r in sh.links(spark.createDataFrame([(p,) for p in signed + signed[:9]], "fingerprint long")).collect()}
    assert got == {(min(a, b), max(a, b)) for i, a in enumerate(signed) for b in signed[:i]
                   if a != b and ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_keys_are_never_broadcast(spark):
    plan = sh.links(spark.createDataFrame([(1,), (2,)], "fingerprint long"))._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_fingerprints_and_groups_equal_all_pairs(spark):
    rng = random.Random(8)
    base = [prose(rng, n) for n in (400, 700, 30, 2)]
    near = [" ".join(w if i != k else "Changed" for i, w in enumerate(t.split())) for t in base for k in (0, 9, 200, 300)]
    texts = [*base, *near, base[0].upper(), base[1], "", None, " \n", "One", "one", "ß Ä é", prose(rng, 70_000)]
    got = {r.doc_id: r for r in sh.near_duplicates(documents(spark, texts)).collect()}
    prints = [expected_print(t) for t in texts]
    assert [got[i].fingerprint % (1 << 64) for i in range(len(texts))] == prints
    assert [got[i].component_id for i in range(len(texts))] == expected_groups(prints, range(len(texts)))


def test_no_rows(spark):
    assert sh.near_duplicates(documents(spark, [])).count() == 0
