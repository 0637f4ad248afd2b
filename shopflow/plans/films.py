"""Queries over the keyed film collection: write requests, lookups, search and actor statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.time import timestamp_date
from shopflow.operators import keyed, search
from shopflow.plans import defaults
from shopflow.session import materialize, new_work_dir
from shopflow.sources.collection import StoredCollection
from shopflow.sources.tables import read_table, read_table_if_exists


def _films(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "films")


def _writes(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "film_writes")


def apply_film_writes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the collection as it is after all write requests, in request order, and returns it."""
    # Written once, the generated ids stay the same for every reader.
    return materialize(keyed.apply_writes(_films(spark, base_dir), _writes(spark, base_dir)), "films")


def films_after_each_day(spark: SparkSession, base_dir: str, parts: int | None = None) -> DataFrame:
    """Stores the collection, applies the write requests day by day, and counts requests and documents after each day.

    A day's requests rewrite only the stored parts of the documents they name.
    """
    writes = _writes(spark, base_dir)
    day = timestamp_date(F.col("issued_at"))
    stored = StoredCollection.create(_films(spark, base_dir), f"{new_work_dir(spark, 'stored_films')}/films", parts)
    days = writes.where("write_seq IS NOT NULL").groupBy(day.alias("day")).agg(F.countDistinct("write_seq").alias("requests"))
    rows = []
    for row in days.orderBy("day").collect():
        stored.apply(writes.where(day == F.lit(row.day)))
        rows.append((row.day, row.requests, stored.read().count()))
    return spark.createDataFrame(rows, "day date, requests long, documents long")


def upsert_films(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after its put requests (insert or replace by id)."""
    return keyed.upsert(_films(spark, base_dir), _writes(spark, base_dir))


def append_auto_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection plus one new document per create request, with generated ids."""
    return keyed.append_created(_films(spark, base_dir), _writes(spark, base_dir))


def update_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection after its partial updates by id."""
    return keyed.update_by_id(_films(spark, base_dir), _writes(spark, base_dir))


def _first_name(films: DataFrame):
    """The name of the film with the smallest id that has one, as a scalar subquery."""
    return films.where("name IS NOT NULL").orderBy("id").select("name").limit(1).scalar()


def update_where(spark: SparkSession, base_dir: str, old_name: str | None = None, new_name: str = "renamed") -> DataFrame:
    """Renames every film whose name equals ``old_name`` exactly.

    Without ``old_name`` the name of the film with the smallest id is used,
    so the query always exercises a real match.
    """
    films = _films(spark, base_dir)
    return keyed.update_where(films, "name", _first_name(films) if old_name is None else old_name, new_name)


def delete_by_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """The collection without the documents named by delete requests."""
    return keyed.delete_by_id(_films(spark, base_dir), _writes(spark, base_dir))


def get_by_id(spark: SparkSession, base_dir: str, doc_id: str | None = None) -> DataFrame:
    """One document by id; without ``doc_id``, the smallest id."""
    films = _films(spark, base_dir)
    smallest = films.agg(F.min("id")).scalar()
    return keyed.get_by_id(films, smallest if doc_id is None else doc_id)


def field_scan(spark: SparkSession, base_dir: str, field: str = "doubanScore", table: str = "films") -> DataFrame:
    """Every value of one field of a keyed table, uncapped; an absent table gives no rows."""
    docs = read_table_if_exists(spark, base_dir, table)
    if docs is None:
        return spark.createDataFrame([], "id string, value string")
    return keyed.field_values(docs, field)


def film_filtered_search(
    spark: SparkSession, base_dir: str, text: str = defaults.FILM_QUERY, min_score: float = defaults.MIN_SCORE, size: int = 1
) -> DataFrame:
    """Best-scored films matching any query word above a minimum score, highlighted, with the hit total."""
    return search.films_filtered_search(_films(spark, base_dir), text, min_score, size)


def match_any_films(spark: SparkSession, base_dir: str, text: str = defaults.FILM_QUERY) -> DataFrame:
    """Films whose title shares a word with the query."""
    return search.films_matching_any(_films(spark, base_dir), text)


def term_filter_films(spark: SparkSession, base_dir: str, value: str | None = None) -> DataFrame:
    """Films whose title equals a value exactly; without ``value``, the title of the smallest id."""
    films = _films(spark, base_dir)
    return search.films_equal(films, _first_name(films) if value is None else value)


def range_filter_films(
    spark: SparkSession, base_dir: str, min_score: float = defaults.MIN_SCORE, text: str | None = defaults.FILM_QUERY
) -> DataFrame:
    """Films scored at least ``min_score`` whose title matches the query."""
    return search.films_in_range(_films(spark, base_dir), min_score, text)


def sort_top_k(spark: SparkSession, base_dir: str, k: int = defaults.TOP_K) -> DataFrame:
    """The k highest-scored films."""
    return search.films_top_k(_films(spark, base_dir), k)


def paginate(spark: SparkSession, base_dir: str, page_no: int = defaults.PAGE_NO, page_size: int = defaults.PAGE_SIZE) -> DataFrame:
    """One page of films in score order."""
    return search.films_page(_films(spark, base_dir), page_no, page_size)


def avg_by_array_field(spark: SparkSession, base_dir: str) -> DataFrame:
    """Film count and mean score per actor id."""
    return search.actor_id_stats(_films(spark, base_dir))


def top_actors_by_average(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """The ten actors with the highest mean film score."""
    return search.top_actors_by_average(_films(spark, base_dir), n)


def top_groups(spark: SparkSession, base_dir: str, n: int = defaults.TOP_K) -> DataFrame:
    """Actor names in the most films."""
    return search.top_actor_names(_films(spark, base_dir), n)
