"""Daily active devices: visit entries, each device's first entry per day, and counts.

A visit entry is a page row without a previous page (``last_page_id`` null;
an empty string is a real value). A device is active on a UTC day when it
has an entry that day, and its first entry is the one with the smallest
``ts``, ties broken by the smallest record key, so the answer does not
depend on input order or batching. Devices are counted by ``mid``, not by
user.

The first entry per (day, device) is a grouped minimum: the partial
aggregate runs before the shuffle, so a device that sends a large share of
all records is reduced map-side and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.functions.time import epoch_ms_date, epoch_ms_hour, previous_day
from shopflow.operators.common import conform, earliest_by
from shopflow.operators.dims import enrich_province, enrich_user
from shopflow.operators.logs import PAGE_ROW_COLUMNS

FIRST_ORDER = ["ts", "topic_partition", "log_offset"]

# The daily active device table.
DAU_SCHEMA = """
    mid string, user_id string, province_id string, channel string, is_new string, model string, operate_system string,
    version_code string, brand string, page_id string, page_item string, page_item_type string, during_time long, sourceType string,
    user_gender string, user_age int,
    province_name string, province_iso_code string, province_3166_2 string, province_area_code string,
    dt date, hr string, ts long"""
DAU_COLUMNS = [field.split()[0] for field in DAU_SCHEMA.split(",")]


def _day(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def session_entries(pages: DataFrame) -> DataFrame:
    """Page rows that start a visit: ``last_page_id`` is null."""
    return pages.where(F.col("last_page_id").isNull())


def first_entries(entries: DataFrame, payload: list[str] | None = None) -> DataFrame:
    """One row per (dt, mid): the first entry's record key, ``ts``, ``hr`` and ``payload`` columns."""
    payload = [c for c in (payload or []) if c not in ("mid", *FIRST_ORDER)]
    dated = entries.withColumn("dt", epoch_ms_date(F.col("ts")))
    first = earliest_by(dated, ["dt", "mid"], FIRST_ORDER, payload)
    return first.withColumn("hr", epoch_ms_hour(F.col("ts")))


def daily_first_entry(first: DataFrame) -> DataFrame:
    """The record key, time and hour of each (dt, mid) first entry."""
    return first.select("dt", "mid", "hr", "ts", "topic_partition", "log_offset")


def stage_counts(pages: DataFrame) -> DataFrame:
    """Per day: page rows, visit entries and first entries (distinct devices with an entry)."""
    dated = pages.select(
        epoch_ms_date(F.col("ts")).alias("dt"), "mid", F.col("last_page_id").isNull().alias("entry")
    )
    per_device = dated.groupBy("dt", "mid").agg(
        F.count(F.lit(1)).alias("pages"), F.sum(F.col("entry").cast("long")).alias("entries")
    )
    return per_device.groupBy("dt").agg(
        F.sum("pages").cast("long").alias("page_rows"),
        F.sum("entries").cast("long").alias("entry_rows"),
        F.count(F.when(F.col("entries") > 0, F.lit(1))).cast("long").alias("first_rows"),
    )


def dau_total(first: DataFrame, day) -> DataFrame:
    """Exactly one row: active devices on ``day`` (0 when the day has no data)."""
    return first.where(F.col("dt") == _day(day)).agg(F.count(F.lit(1)).cast("long").alias("dau_total"))


def dau_by_hour(first: DataFrame, day) -> DataFrame:
    """Active devices on ``day`` by the hour of their first entry; empty hours absent."""
    return (
        first.where(F.col("dt") == _day(day))
        .groupBy("hr")
        .agg(F.count(F.lit(1)).cast("long").alias("devices"))
    )


def dau_realtime(first: DataFrame, day) -> DataFrame:
    """Dashboard rows (series, hr, value): today's total, hourly counts today and yesterday.

    One rollup over the two days gives the hourly counts and the day
    subtotal in a single pass over the first entries (a separate total
    branch would have its day filter pushed below the grouping and compute
    the first entries again). A zero total row is merged in, so the total is
    present even for a day without data.
    """
    td = _day(day)
    yd = previous_day(td)
    rolled = (
        first.where((F.col("dt") == td) | (F.col("dt") == yd))
        .rollup("dt", "hr")
        .agg(F.count(F.lit(1)).cast("long").alias("value"), F.grouping_id().alias("level"))
    )
    hourly = F.col("level") == 0
    series = (
        F.when(hourly & (F.col("dt") == td), F.lit("dauTd"))
        .when(hourly & (F.col("dt") == yd), F.lit("dauYd"))
        .when((F.col("level") == 1) & (F.col("dt") == td), F.lit("dauTotal"))
    )
    rows = rolled.select(series.alias("series"), F.when(hourly, F.col("hr")).alias("hr"), "value")
    zero = first.sparkSession.range(1).select(
        F.lit("dauTotal").alias("series"), F.lit(None).cast("string").alias("hr"), F.lit(0).cast("long").alias("value")
    )
    merged = rows.where(F.col("series").isNotNull()).unionByName(zero)
    return merged.groupBy("series", "hr").agg(F.sum("value").cast("long").alias("value"))


def approx_devices(entries: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices with an entry per day, from mergeable HLL sketches.

    Each task builds a sketch per day and only sketches cross the shuffle;
    sketches stay exact while small and are within about 1% beyond.
    """
    dated = entries.select(epoch_ms_date(F.col("ts")).alias("dt"), "mid")
    return dated.groupBy("dt").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("mid", lg_k)).cast("double").alias("approx_devices")
    )


def daily_active_devices(
    first_with_payload: DataFrame, users: DataFrame, provinces: DataFrame, extra: list[str] | None = None
) -> DataFrame:
    """The daily active device table: first entries enriched with user and province attributes.

    ``extra`` columns of the first entries (such as the record key) are kept after the table's own.
    """
    enriched = enrich_province(enrich_user(first_with_payload, users), provinces, wide_names=False)
    # Page rows, users and provinces are bound to the table by name.
    return conform(enriched, StructType([*StructType.fromDDL(DAU_SCHEMA), *[enriched.schema[c] for c in extra or []]]))


def dau_payload() -> list[str]:
    """Page-row columns the daily active device table keeps from a first entry."""
    return [c for c in PAGE_ROW_COLUMNS if c not in ("last_page_id", "mid", "ts")]


def by_group(first_with_payload: DataFrame, group: str, name: str = "devices") -> DataFrame:
    """First entries counted per (dt, group); a null group value is its own group."""
    return first_with_payload.groupBy("dt", group).agg(F.count(F.lit(1)).cast("long").alias(name))
