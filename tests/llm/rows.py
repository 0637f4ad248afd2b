"""Small document tables for the corpus tests; all texts are made up."""

from __future__ import annotations

import random

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
# Odd rows every operator must accept: null and empty texts, only spaces, and null in the other columns.
ODD = [(9001, None, None, None, None), (9002, "", "en", "a", 0), (9003, " \n\t ", "en", None, 4), (9004, "é", None, "b", 1)]


def prose(rng: random.Random, n: int, words: int = 400) -> str:
    return " ".join(f"w{rng.randrange(words)}" for _ in range(n))


def documents(spark, texts, first: int = 0, odd: bool = True):
    rows = [(first + i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + (ODD if odd else []), DOCUMENTS)


def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)
