"""Small tables of documents for the corpus operators. All texts in these tests are made up."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="host"):
    """One document per text, numbered from 0; a (doc_id, text) pair sets the id."""
    pairs = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, "en", source, len(t or "")) for i, t in pairs], SCHEMA)


def prose(seed: int, n: int = 120) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioumnrstlk") for _ in range(rng.randint(4, 9))) for _ in range(n)]


def by_id(df, key="doc_id"):
    return {r[key]: r.asDict(recursive=True) for r in df.collect()}
