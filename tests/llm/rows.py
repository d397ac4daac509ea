"""Small made-up corpora for tests."""

from __future__ import annotations

import random

DOCUMENT = "doc_id long, text string, lang string, source string, n_words string"


def documents(spark, texts, lang="en", source="s"):
    """Documents numbered from 0. An extra column has a name that results use too."""
    rows = [(i, text, lang, source, "extra") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENT)


def sentences(seed: int, words: int, vocabulary: int = 3000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary):04d}" for _ in range(words))


#: Missing, empty, blank and odd texts that every operator must take.
ODD = [None, "", " \n\t ", "x", "  ", "漢字 😀 é", "!!! ### 123", "a " * 3000]
