"""Ranking, pagination and relevance scores checked against brute force in Python."""

from __future__ import annotations

import math
import random
import re

from pyspark.sql import functions as F

from shopflow.operators import search
from shopflow.operators.common import number_rows

WORDS = ["red", "sea", "blue", "手", "机", "pro", "Red", "x1"]


def py_tokens(text):
    return re.findall(r"[一-鿿]|[^\W_一-鿿]+", text.lower())


def test_number_rows_is_a_total_order(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, score long").repartition(7)
    got = {r["id"]: r["position"] for r in number_rows(df, [F.desc("score"), F.asc("id")]).collect()}
    expected = sorted(rows, key=lambda r: (-r[1], r[0]))
    assert got == {r[0]: i + 1 for i, r in enumerate(expected)}


def scores(lines, q):
    """Scores of ``lines`` as those of one day."""
    of_day = lines.withColumn("day", F.lit(1))
    words, statistics = search.word_table(of_day, "sku_name", "day", "detail_id"), search.day_statistics(of_day, "sku_name", "day")
    return search.bm25_scores(words, statistics, q, "detail_id")


def test_bm25_scores_and_ranks(spark):
    rnd = random.Random(3)
    # Product names made up for the test.
    names = [" ".join(rnd.choice(WORDS) for _ in range(rnd.randint(1, 6))) for _ in range(60)] + ["", "!!!"]
    df = spark.createDataFrame(list(enumerate(names)), "detail_id long, sku_name string")
    q = ["red", "red", "手"]
    scored = search.ranked(scores(df, q), "detail_id").collect()
    toks = {i: py_tokens(n) for i, n in enumerate(names)}
    n = len(names)
    avgdl = sum(len(t) for t in toks.values()) / n
    df_t = {t: sum(1 for x in toks.values() if t in x) for t in set(q)}
    expected = {}
    for i, t in toks.items():
        if all(x in t for x in q):
            s = 0.0
            for x in q:
                tf = t.count(x)
                idf = math.log(1 + (n - df_t[x] + 0.5) / (df_t[x] + 0.5))
                s += idf * tf * 2.2 / (tf + 1.2 * (0.25 + 0.75 * len(t) / avgdl))
            expected[i] = s
    assert {r["detail_id"] for r in scored} == set(expected)
    for r in scored:
        assert abs(r["score"] - expected[r["detail_id"]]) < 1e-9
    order = sorted(expected, key=lambda i: (-round(expected[i], 6), i))
    assert {r["detail_id"]: r["rank"] for r in scored} == {i: k + 1 for k, i in enumerate(order)}


def test_pages_partition_the_order(spark):
    df = spark.createDataFrame([(str(i), float(i % 7) if i % 5 else None) for i in range(53)], "id string, doubanScore double")
    seen = []
    for page in range(1, 5):
        rows = search.films_page(df, page, 20).collect()
        seen.extend((r["position"], r["id"]) for r in rows)
    assert [p for p, _ in seen] == list(range(1, 54))
    assert len({i for _, i in seen}) == 53
    assert search.films_page(df, 9, 20).count() == 0
    for bad in [(0, 20), (1, 0)]:
        try:
            search.films_page(df, *bad)
        except ValueError:
            continue
        raise AssertionError(f"page {bad} accepted")
