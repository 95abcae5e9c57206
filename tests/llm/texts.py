"""Small made-up documents that the text operators are tested on, odd rows included."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int, vocabulary: int = 4000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def documents(spark, texts, source=lambda i: f"site{i % 3}", extra=()):
    """One row per text, numbered from 0; ``extra`` rows are appended as they are."""
    rows = [(i, t, "en", source(i), None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, *extra], DOCUMENTS)
