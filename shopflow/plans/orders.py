"""Order queries: typed headers and lines, their joins, the wide order table and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopflow.operators import dims, insights, logs, orders, reports
from shopflow.operators.common import drop_copies
from shopflow.plans import defaults
from shopflow.plans.app_log import records
from shopflow.plans.changes import changes


def order_header_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order headers as first inserted."""
    return orders.headers(changes(spark, base_dir))


def order_line_inserts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed order lines as inserted."""
    return orders.lines(changes(spark, base_dir))


def order_header_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current state of every order after all changes."""
    return orders.header_snapshot(changes(spark, base_dir))


def text_day_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Day and hour of each header's create time, as written."""
    return orders.header_day_hour(changes(spark, base_dir))


def order_full_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headers and lines paired, unmatched ones kept, with match flags."""
    chg = changes(spark, base_dir)
    return orders.full_outer(orders.headers(chg), orders.lines(chg))


def order_interval_join(spark: SparkSession, base_dir: str, bound=orders.DEFAULT_BOUND) -> DataFrame:
    """Line-header pairs within the time bound."""
    chg = changes(spark, base_dir)
    return orders.interval_join(orders.headers(chg), orders.lines(chg), bound)


def orphan_order_lines(spark: SparkSession, base_dir: str, bound=orders.DEFAULT_BOUND) -> DataFrame:
    """Lines that never pair with a header, and why."""
    chg = changes(spark, base_dir)
    return orders.orphan_lines(orders.headers(chg), orders.lines(chg), bound)


def order_wide_join(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF, bound=orders.DEFAULT_BOUND) -> DataFrame:
    """The wide order-line table."""
    chg = changes(spark, base_dir)
    hdr = orders.enriched_headers(orders.headers(chg), dims.user_dimension(chg, as_of), dims.province_dimension(chg))
    return orders.wide(hdr, orders.lines(chg), bound)


def enrich_user(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Each header with its user's current gender and age."""
    chg = changes(spark, base_dir)
    hdr = orders.headers(chg).select("id", "user_id")
    return dims.enrich_user(hdr, dims.user_dimension(chg, as_of)).select("id", "user_id", "user_gender", "user_age")


def enrich_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each header with its province's current name and codes."""
    chg = changes(spark, base_dir)
    hdr = orders.headers(chg).select("id", "province_id")
    return dims.enrich_province(hdr, dims.province_dimension(chg)).select(
        "id", "province_id", "province_name", "province_area_code", "province_3166_2_code", "province_iso_code"
    )


def enrich_as_of_arrival(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each header with the user attributes known when it arrived."""
    chg = changes(spark, base_dir)
    hdr = orders.header_rows(chg).select("id", "user_id", "arrival_ts")
    return dims.enrich_user_as_of_arrival(hdr, chg)


def order_status_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per header day, orders by current status after all updates and deletes."""
    chg = changes(spark, base_dir)
    return reports.status_by_day(orders.headers(chg), orders.header_snapshot(chg))


def daily_sales_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and province: lines, orders and sales of the wide order table."""
    return reports.sales_by_province(order_wide_join(spark, base_dir))


def hourly_item_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, hour and SKU: lines, units and sales."""
    return reports.hourly_item_sales(order_wide_join(spark, base_dir))


def approx_item_buyers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct buyers per SKU."""
    return reports.approx_buyers(order_wide_join(spark, base_dir))


def reconcile_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's total against its lines and its payments."""
    chg = changes(spark, base_dir)
    return insights.reconcile_orders(orders.headers(chg), orders.lines(chg), orders.payments(chg), orders.header_snapshot(chg))


def item_funnel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and product: impressions, page views, actions, order lines and units."""
    rec, chg = records(spark, base_dir), changes(spark, base_dir)
    pages = logs.pages(rec, dedupe=False).select(*logs.RECORD_KEY, "ts", "page_item_type", "page_item")
    shown = logs.displays(rec, dedupe=False).select(*logs.RECORD_KEY, "display_seq", "ts", "display_item_type", "display_item")
    acted = logs.actions(rec, dedupe=False).select(*logs.RECORD_KEY, "action_seq", "ts", "action_ts", "action_item_type", "action_item")
    return insights.item_funnel(drop_copies(pages), drop_copies(shown), drop_copies(acted), orders.headers(chg), orders.lines(chg))
