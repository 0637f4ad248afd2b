"""Daily active device queries: visit entries, first entries per day, dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import dau, dims, insights, logs
from shopflow.operators.common import drop_copies
from shopflow.plans import defaults
from shopflow.plans.app_log import log_pages, records
from shopflow.plans.changes import changes


def session_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Page rows that start a visit."""
    return dau.session_entries(log_pages(spark, base_dir))


def _entries_with_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    # Repeated deliveries cannot change a first entry or a distinct count, so they are not removed first.
    return dau.session_entries(logs.pages(records(spark, base_dir), dedupe=False))


def _first(spark: SparkSession, base_dir: str, payload: list[str] | None = None) -> DataFrame:
    return dau.first_entries(_entries_with_repeats(spark, base_dir), payload)


def daily_first_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's first visit entry of each UTC day."""
    return dau.daily_first_entry(_first(spark, base_dir))


def daily_active_devices(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """The daily active device table, enriched with user and province attributes."""
    first = _first(spark, base_dir, dau.dau_payload())
    chg = changes(spark, base_dir)
    return dau.daily_active_devices(first, dims.user_dimension(chg, as_of), dims.province_dimension(chg))


def dau_stage_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day: page rows, visit entries and first entries."""
    # Copies are removed from the few columns that are counted.
    pages = logs.pages(records(spark, base_dir), dedupe=False).select(*logs.RECORD_KEY, "ts", "mid", "last_page_id")
    return dau.stage_counts(drop_copies(pages))


def dau_total(spark: SparkSession, base_dir: str, day: str = defaults.DAY) -> DataFrame:
    """Active devices on one day."""
    return dau.dau_total(_first(spark, base_dir), day)


def dau_by_hour(spark: SparkSession, base_dir: str, day: str = defaults.DAY) -> DataFrame:
    """Active devices on one day by the hour of their first visit."""
    return dau.dau_by_hour(_first(spark, base_dir), day)


def dau_realtime(spark: SparkSession, base_dir: str, day: str = defaults.DAY) -> DataFrame:
    """Dashboard: today's total and hourly counts for today and yesterday."""
    return dau.dau_realtime(_first(spark, base_dir), day)


def approx_daily_devices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct active devices per day from mergeable sketches."""
    return dau.approx_devices(_entries_with_repeats(spark, base_dir))


def day_scan(spark: SparkSession, base_dir: str, day: str = defaults.DAY, table: DataFrame | None = None) -> DataFrame:
    """One day of the daily active device table; a day without data is empty."""
    dau_table = table if table is not None else daily_active_devices(spark, base_dir)
    return dau_table.where(F.col("dt") == F.lit(day).cast("date")).select(
        "dt", "mid", "hr", "ts", "user_id", "province_id"
    )


def actives_by_province(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per day and province."""
    table = daily_active_devices(spark, base_dir)
    return table.groupBy("dt", "province_id").agg(
        F.max("province_name").alias("province_name"), F.count(F.lit(1)).cast("long").alias("devices")
    )


def actives_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per day and install channel."""
    return dau.by_group(_first(spark, base_dir, ["channel"]), "channel")


def new_vs_returning_actives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Active devices per day split by the new-device flag of the first entry."""
    return dau.by_group(_first(spark, base_dir, ["is_new"]), "is_new")


def device_visits(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each device's visits: times, length, entry page and exit page."""
    pages = logs.pages(records(spark, base_dir), dedupe=False)
    return insights.device_visits(drop_copies(pages.select(*logs.RECORD_KEY, "mid", "ts", "last_page_id", "page_id", "during_time")))


def device_retention(spark: SparkSession, base_dir: str) -> DataFrame:
    """Devices first seen on a day that are active again on each later day."""
    return insights.device_retention(_entries_with_repeats(spark, base_dir))
