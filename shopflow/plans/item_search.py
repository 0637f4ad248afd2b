"""Item search over the wide order table: matching, relevance, highlighting and sales splits.

Queries about a day read that day's folders of the written day tables. They can
be given as ``tables``; otherwise those of the changes under ``base_dir`` are
used, and written first if there are none yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import tokenize
from shopflow.operators import orders, reports, search
from shopflow.plans import defaults
from shopflow.plans.changes import changes
from shopflow.plans.day_tables import DayTables, day_tables
from shopflow.session import materialize


def _matching(spark: SparkSession, base_dir: str, q: str, day: str, tables: DayTables | None) -> DataFrame:
    return reports.item_lines((tables or day_tables(spark, base_dir)).wide, q, day)


def item_sales_by_age_band(
    spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY, day: str = defaults.DAY, tables: DayTables | None = None
) -> DataFrame:
    """An item's sales on a day in three buyer age bands."""
    return reports.sales_by_age_band(_matching(spark, base_dir, q, day, tables))


def item_sales_by_gender(
    spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY, day: str = defaults.DAY, tables: DayTables | None = None
) -> DataFrame:
    """An item's sales on a day by buyer gender."""
    return reports.sales_by_gender(_matching(spark, base_dir, q, day, tables))


def amount_by_field(
    spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY, day: str = defaults.DAY, field: str = "province_id",
    tables: DayTables | None = None,
) -> DataFrame:
    """An item's sales on a day grouped by any column of the wide order table."""
    return reports.amount_by_field(_matching(spark, base_dir, q, day, tables), field)


def item_hit_total(
    spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY, day: str = defaults.DAY, tables: DayTables | None = None
) -> DataFrame:
    """Number of an item's matching lines on a day, regardless of paging."""
    return _matching(spark, base_dir, q, day, tables).agg(F.count(F.lit(1)).cast("long").alias("total"))


def _scores(spark: SparkSession, of_day: DayTables, q: str) -> DataFrame:
    return search.bm25_scores(of_day.words, of_day.statistics, search.query_token_list(spark, q), "detail_id")


def bm25_rank(
    spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY, day: str = defaults.DAY, tables: DayTables | None = None
) -> DataFrame:
    """An item's matching lines on a day, scored and ranked by relevance."""
    scored = _scores(spark, (tables or day_tables(spark, base_dir)).on(day), q)
    return search.ranked(materialize(scored, "bm25_scores"), "detail_id")


def item_detail_page(
    spark: SparkSession,
    base_dir: str,
    q: str = defaults.ITEM_QUERY,
    day: str = defaults.DAY,
    page_no: int = defaults.PAGE_NO,
    page_size: int = defaults.PAGE_SIZE,
    tables: DayTables | None = None,
) -> DataFrame:
    """One page of an item's lines on a day, most relevant first, matched words highlighted."""
    search.check_page(page_no, page_size)
    of_day = (tables or day_tables(spark, base_dir)).on(day)
    page = search.page_of(_scores(spark, of_day, q), search.rank_order("detail_id"), page_no, page_size)
    page = search.highlighted(of_day.wide.join(page, "detail_id"), q, "sku_name", "sku_name")
    return page.select(
        F.col("position").cast("int").alias("position"),
        "detail_id",
        "create_time",
        "order_price",
        "province_name",
        "sku_name",
        "sku_num",
        "total_amount",
        "user_age",
        "user_gender",
    )


def tokenize_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Search tokens of every order line's product name."""
    lns = orders.lines(changes(spark, base_dir))
    return lns.select("detail_id", "sku_name", tokenize(F.col("sku_name")).alias("tokens"))


def match_all_items(spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY) -> DataFrame:
    """Order lines whose product name contains every query word."""
    lns = orders.lines(changes(spark, base_dir))
    return search.matching(lns, q, "sku_name").select("detail_id", "sku_name")


def highlight_matches(spark: SparkSession, base_dir: str, q: str = defaults.ITEM_QUERY) -> DataFrame:
    """Matching order lines with every query word occurrence wrapped in emphasis tags."""
    lns = search.matching(orders.lines(changes(spark, base_dir)), q, "sku_name")
    return search.highlighted(lns, q, "sku_name", "highlighted").select("detail_id", "highlighted")
