"""What the text jobs return from tables, digests included, against plain versions.

The texts, among them what looks like credentials, are made up for these tests.
"""

from __future__ import annotations

import random
import re
from hashlib import sha256
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer

from quotepanel.llm import byte_repeats, decontaminate, host_quality, packing, simhash, url_rules, word_repeats
from tests.llm import test_decontaminate, test_host_quality, test_repeats, test_simhash
from tests.llm.texts import documents, prose


def digest(text):
    return sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(12)
    shared = [prose(rng, n, 300) for n in (60, 120, 200)]
    out = [" ".join([prose(rng, rng.randrange(40), 300), rng.choice(shared), prose(rng, rng.randrange(40), 300)]) for _ in range(30)]
    out += [prose(rng, rng.randrange(5, 90)) for _ in range(30)]
    out += ["", None, "One", " \n\t", "a " * 300, "é ü ß " * 90, out[0], out[1].upper(), "password = hunter2hunter2, " + "0a" * 20 + " AKIA" + "Q7" * 10]
    return out


@pytest.fixture(scope="module")
def items(texts):
    return [(3, texts[0][:400]), (11, "One"), (12, None), (20, texts[35]), (100, texts[40])]


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = tmp_path_factory.mktemp("texts")
    documents(spark, texts).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def by_id(df):
    return [tuple(r)[1:] for r in sorted(df.collect(), key=lambda r: r[0])]


def test_removed_repeats(spark, folder, texts):
    rows = list(enumerate(texts))
    words = {i: (n, gone, digest(kept)) for i, n, gone, kept in test_repeats.expected_words(rows, 50)}
    assert by_id(word_repeats.repeated_passage_job(spark, folder)) == [words[i] for i, _ in rows]
    strings = {i: (n, gone, runs, digest(kept)) for i, n, gone, runs, kept in test_repeats.expected_bytes(rows, 400)}
    assert by_id(byte_repeats.repeated_string_job(spark, folder)) == [strings[i] for i, _ in rows]
    assert any(x[1] for x in words.values()) and any(x[1] for x in strings.values())


def test_near_duplicates(spark, folder, texts):
    prints = [test_simhash.expected_print(t) for t in texts]
    group = list(range(len(texts)))
    for _ in texts:  # until the smallest ids have spread
        group = [min(group[j] for j in range(len(texts)) if (prints[i] ^ prints[j]).bit_count() <= 3) for i in range(len(texts))]
    assert by_id(simhash.near_duplicate_job(spark, folder)) == [(f"{p:016x}", g) for p, g in zip(prints, group)]


def test_contamination(spark, folder, texts, items):
    expected = [(n, hit, len(found), digest(",".join(found)), bad) for n, hit, found, bad in test_decontaminate.expected(texts, items)]
    assert by_id(decontaminate.contamination_job(spark, folder)) == expected
    assert {x[-1] for x in expected} == {True, False}


def test_quality(spark, folder, texts):
    got = by_id(host_quality.host_quality_job(spark, folder))
    measures = [test_host_quality.expected(t) for t in texts]
    names = host_quality.host_quality_job(spark, folder).columns[1:]
    assert names == [*host_quality.MEASURES, "base_failed", "kept"]
    assert [r[:6] for r in got] == measures
    assert all(not r[-1] for r in got if r[-2])


def test_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(packing.default_tokenizer())
    rows = packing.packing_job(spark, folder).orderBy("doc_id", "piece").collect()
    places = {}
    for i, text in enumerate(texts):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        own = [r for r in rows if r.doc_id == i]
        cuts = range(0, len(ids), 4096)
        assert [(r.piece, r.start, r.length) for r in own] == [(n, at, len(ids[at:at + 4096])) for n, at in enumerate(cuts)]
        assert [r.ids_crc32 for r in own] == [crc32(np.array(ids[at:at + 4096], "<u4").tobytes()) for at in cuts]
        for r in own:
            places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for pieces in places.values():
        end = 0
        for offset, length in sorted(pieces):
            assert offset == end
            end += length
        assert end <= 4096


def test_url_verdicts(spark, tmp_path):
    rng = random.Random(4)
    hosts = ["a.org", "Shop.NET", "example.com", "www.example.com", "x.www.example.com", "b.net", "com", "net", "notnet"]
    urls = [None, "no address", "://", *(f"http{rng.choice(['', 's'])}://{rng.choice(hosts)}{rng.choice(['', '/', '/en/', f'/es/{n}', f'/fr/{n}', f'/{n}', f'/{n}'])}"
                                        f"{rng.choice(['', '/', '?utm_source=1', '?q=2', '#top'])}" for n in range(1500))]
    links = [rng.choice(urls[3:]) if rng.random() < 0.1 else None for _ in urls]
    rows = [(i, u, f'<link rel="canonical" href="{x}">' if x else "<p>") for i, (u, x) in enumerate(zip(urls, links))]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")

    def parts(url):
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        return (found[1].lower(), found[2]) if found else ("", "")

    def own(url):
        host, path = parts(url)
        fit = [(len(h + p), h + p, v) for v, h, p in url_rules.RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return max(fit)[1:] if fit else (None, None)

    def key(url):
        host, path = parts(url)
        query = re.match(r"(?s)[^?#]*\??([^#]*)", url or "")[1]
        return host and host + path.removesuffix("/") + ("" if not query or query.startswith("utm") else "?" + query)
    group = {key(u): key(u) for u in urls}
    for u, x in zip(urls, links):
        if key(u) and x:
            old, new = group[key(u)], group[key(x)]
            group = {k: new if g == old else g for k, g in group.items()}
    verdicts = {}
    for u in urls:
        verdicts.setdefault(group[key(u)], set()).add(own(u)[1])
    expected = [(*parts(u), own(u)[0], own(u)[1] or ("block" if key(u) and "block" in verdicts[group[key(u)]] and "allow" not in verdicts[group[key(u)]] else "allow"))
                for u in urls]
    assert by_id(url_rules.url_verdict_job(spark, str(tmp_path))) == expected
    assert sum(e[2] is None and e[3] == "block" for e in expected) > 3
