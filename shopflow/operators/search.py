"""Text search over order lines and films: matching, BM25 relevance, highlighting, top-k.

Relevance is scored from a written word table: for each day and word, the lines
that hold it. A search reads the rows of its own words and two figures about
the day; it neither reads nor splits the texts again. Ranks are
numbered with a range-partitioned sort, never a single-partition window, and
pages keep only the leading rows they need.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import (
    highlight,
    match_all,
    match_any,
    matched_count,
    query_tokens,
    tokenize,
)
from shopflow.operators.common import number_rows, top_rows

# BM25 parameters (term-frequency saturation and length normalisation).
K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


def query_token_list(spark: SparkSession, query: str | None) -> list[str]:
    """The query's tokens as a Python list, evaluated by the same Spark tokenizer."""
    row = spark.range(1).select(query_tokens(query).alias("t")).first()
    return list(row["t"]) if row and row["t"] else []


def check_page(page_no: int, page_size: int) -> None:
    """Raises ValueError unless page number and page size are integers of at least 1."""
    if not isinstance(page_no, int) or not isinstance(page_size, int) or page_no < 1 or page_size < 1:
        raise ValueError(f"page_no and page_size must be integers >= 1, got {page_no!r}, {page_size!r}")


def matching(df: DataFrame, query: str | None, text_col: str) -> DataFrame:
    """Rows whose text contains every token of ``query``."""
    return df.where(match_all(tokenize(F.col(text_col)), query_tokens(query)))


def word_table(lines: DataFrame, text_col: str, day: str, key: str) -> DataFrame:
    """One row per day, word and line: how often the line has the word, and how many words it has in all."""
    tokens = lines.select(day, key, tokenize(F.col(text_col)).alias("_tokens"))
    words = tokens.select(day, key, F.size("_tokens").alias("line_words"), F.explode("_tokens").alias("word"))
    return words.groupBy(day, "word", key, "line_words").agg(F.count(F.lit(1)).alias("times"))


def day_statistics(lines: DataFrame, text_col: str, day: str) -> DataFrame:
    """Number and mean length in words of each day's lines, those without words included."""
    return lines.groupBy(day).agg(F.count(F.lit(1)).alias("lines"), F.avg(F.size(tokenize(F.col(text_col)))).alias("mean_words"))


def bm25_scores(words: DataFrame, statistics: DataFrame, q_tokens: list[str], key: str) -> DataFrame:
    """``key, score`` of the lines of one day that hold all query tokens.

    ``words`` and ``statistics`` are that day's rows of the tables above. The score
    sums, over the query tokens with repeats,
    ln(1 + (N - df + 0.5) / (df + 0.5)) * tf * (k1 + 1) / (tf + k1 * (1 - b + b * dl / avgdl)).
    """
    distinct = sorted(set(q_tokens))
    found = words.where(F.col("word").isin(distinct))
    # A row of the table is a line with the word, so counting rows gives the word's document frequency.
    held = found.agg(F.struct(*[F.count(F.when(F.col("word") == t, 1)).cast("double").alias(f"df{i}") for i, t in enumerate(distinct)], F.lit(0))).scalar()
    stats = statistics.agg(F.struct(F.max("lines").cast("double").alias("n"), F.max("mean_words").alias("avgdl"))).scalar()
    times = [F.max(F.when(F.col("word") == t, F.col("times"))).cast("double").alias(f"tf{i}") for i, t in enumerate(distinct)]
    hits = found.groupBy(key).agg(F.max("line_words").cast("double").alias("dl"), *times).dropna()
    norm = F.lit(K1) * (F.lit(1 - B) + F.lit(B) * F.col("dl") / stats["avgdl"])
    score = F.lit(0.0)
    for t in q_tokens:
        i = distinct.index(t)
        idf = F.log(F.lit(1.0) + (stats["n"] - held[f"df{i}"] + F.lit(0.5)) / (held[f"df{i}"] + F.lit(0.5)))
        score = score + idf * F.col(f"tf{i}") * F.lit(K1 + 1) / (F.col(f"tf{i}") + norm)
    return hits.select(key, score.alias("score"))


def rank_order(key: str) -> list[Column]:
    """Relevance order: score rounded to 6 decimals descending, then ``key`` ascending."""
    return [F.desc(F.round("score", SCORE_DECIMALS)), F.asc(key)]


def ranked(scored: DataFrame, key: str) -> DataFrame:
    """Adds ``rank`` from 1: score (rounded) descending, then key ascending."""
    return number_rows(scored, rank_order(key), "rank").withColumn("rank", F.col("rank").cast("int"))


def page_of(df: DataFrame, order: list[Column], page_no: int, page_size: int, name: str = "position") -> DataFrame:
    """Positions (page_no - 1) * page_size + 1 .. page_no * page_size of ``order``."""
    check_page(page_no, page_size)
    return top_rows(df, order, (page_no - 1) * page_size + 1, page_size, name)


def highlighted(df: DataFrame, query: str | None, text_col: str, out: str) -> DataFrame:
    """Adds ``out``: ``text_col`` with the query's tokens wrapped in emphasis tags."""
    return df.withColumn(out, highlight(F.col(text_col), query_tokens(query)))


# Films -------------------------------------------------------------------

def score_order() -> list[Column]:
    """Films by score descending, nulls last, then id ascending."""
    return [F.desc_nulls_last("doubanScore"), F.asc("id")]


def films_matching_any(films: DataFrame, query: str | None) -> DataFrame:
    """Films whose name shares at least one token with ``query``, with the distinct tokens found."""
    qt = query_tokens(query)
    toks = tokenize(F.col("name"))
    return films.where(match_any(toks, qt)).select("id", "name", matched_count(toks, qt).cast("int").alias("matched"))


def films_equal(films: DataFrame, value) -> DataFrame:
    """Films whose name equals ``value`` exactly (case and spaces kept); a value or a column expression."""
    target = value if isinstance(value, Column) else F.lit(value)
    return films.where(F.col("name") == target).select("id", "name")


def films_in_range(films: DataFrame, min_score: float, query: str | None = None) -> DataFrame:
    """Films scored at least ``min_score`` (null fails) and, with a query, matching any token."""
    cond = F.coalesce(F.col("doubanScore") >= F.lit(float(min_score)), F.lit(False))
    if query is not None:
        cond = cond & match_any(tokenize(F.col("name")), query_tokens(query))
    return films.where(cond).select("id", "name", "doubanScore")


def films_filtered_search(films: DataFrame, query: str, min_score: float, size: int) -> DataFrame:
    """Best-scored hits (score >= min_score, any token matches), highlighted, with the total hit count."""
    hits = films_in_range(films, min_score, query)
    total = hits.agg(F.count(F.lit(1)).cast("long")).scalar()
    top = top_rows(hits, score_order(), 1, size)
    return top.select(
        F.col("position").cast("int").alias("position"),
        "id",
        "name",
        "doubanScore",
        highlight(F.col("name"), query_tokens(query)).alias("highlighted"),
        total.alias("total"),
    )


def films_top_k(films: DataFrame, k: int) -> DataFrame:
    """The ``k`` highest-scored films (nulls last, ties by id) with their position."""
    if k < 1:
        raise ValueError(f"k must be >= 1, got {k}")
    top = top_rows(films, score_order(), 1, k)
    return top.select(F.col("position").cast("int").alias("position"), "id", "name", "doubanScore")


def films_page(films: DataFrame, page_no: int = 1, page_size: int = 20) -> DataFrame:
    """One page of films in score order, with absolute positions."""
    page = page_of(films, score_order(), page_no, page_size)
    return page.select(F.col("position").cast("long").alias("position"), "id", "doubanScore")


def _actors_by(films: DataFrame, field: str) -> DataFrame:
    values = F.array_distinct(F.transform(F.col("actorList"), lambda a: a[field]))
    return films.select(F.explode(values).alias("actor"), "doubanScore").where(F.col("actor").isNotNull())


def actor_id_stats(films: DataFrame) -> DataFrame:
    """Per actor id: films listing it (once per film) and their mean score."""
    return _actors_by(films, "id").groupBy(F.col("actor").alias("actor_id")).agg(
        F.count(F.lit(1)).cast("long").alias("films"), F.avg("doubanScore").alias("avg_score")
    )


def top_actors_by_average(films: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` actor names with the highest mean film score, with their film counts."""
    stats = _actors_by(films, "name").groupBy(F.col("actor").alias("actor_name")).agg(
        F.count(F.lit(1)).cast("long").alias("film_count"), F.avg("doubanScore").alias("avg_score")
    )
    return stats.orderBy(F.desc_nulls_last("avg_score"), F.asc("actor_name")).limit(n)


def top_actor_names(films: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` actor names in the most films, ties by ascending name."""
    stats = _actors_by(films, "name").groupBy(F.col("actor").alias("actor_name")).agg(
        F.count(F.lit(1)).cast("long").alias("films")
    )
    return stats.orderBy(F.desc("films"), F.asc("actor_name")).limit(n)
