"""The pipeline's stages on made-up documents; the secrets in them are made up too."""

from __future__ import annotations

import random

import corpus_pipeline as cp
from tests.llm.texts import documents, prose


def stage(name):
    return dict(cp.STAGES)[name]


def source(spark, tmp_path, docs, items):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def ids(df):
    return sorted((r.doc_id for r in df.collect()), key=lambda x: (x is None, x))


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(3)
    long = [prose(rng, 400) for _ in range(6)]
    texts = [*long, long[0], long[1] + " more", "too short", None, f"{long[2][:99]} password=hunter2hunter2 0123456789abcdef01234567 end"]
    item = prose(rng, 40)
    texts.append(f"{prose(rng, 60)} {item.upper()}")
    docs = documents(spark, texts, extra=[(0, long[0], "en", "x", 1), (None, long[3], None, None, None), (None, prose(rng, 90), None, None, None)])
    docs = docs.selectExpr("*", "'kept' as n_words", "1 as fingerprint", "2 as findings", "3 as piece")
    where = source(spark, tmp_path, docs, [(1, item)])

    good = stage("quality rules")(spark, docs, where)
    assert good.columns == docs.columns and ids(good) == [0, 0, 1, 2, 3, 4, 5, 6, 7, 10, 11, None, None]
    single = stage("near-duplicates")(spark, good, where)
    assert single.columns == docs.columns and ids(single) == [0, 1, 2, 3, 4, 5, 10, 11, None]
    clean = stage("benchmark decontamination")(spark, single, where)
    assert clean.columns == docs.columns and ids(clean) == [0, 1, 2, 3, 4, 5, 10, None]
    safe = stage("secret scan")(spark, clean, where)
    assert safe.columns == docs.columns and safe.schema["n_chars"].dataType == docs.schema["n_chars"].dataType
    text = {r.doc_id: r for r in safe.collect()}
    assert text[10].text == f"{long[2][:99]} [REDACTED] [REDACTED] end" and text[10].n_chars == len(text[10].text)
    assert text[0].text == long[0] and text[0].n_words == "kept"
    assert set(ids(stage("packing")(spark, safe, where))) == {0, 1, 2, 3, 4, 5, 10, None}
    assert set(ids(cp.run(spark, where))) == {0, 1, 2, 3, 4, 5, 10, None}


def test_no_rows(spark, tmp_path):
    assert cp.run(spark, source(spark, tmp_path, documents(spark, []), [])).count() == 0
