"""Dashboard aggregates over the wide order table and the split log outputs.

All are grouped aggregations with a partial aggregate before the shuffle;
the few group limits (the 100 largest sales groups) are top-k over grouped
rows, which stay small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.text import match_all, query_tokens, tokenize
from shopflow.functions.time import epoch_ms_date, text_date, timestamp_date

GROUP_LIMIT = 100
# Display names of gender codes.
GENDER_NAMES = {"F": "女", "M": "男"}
# Age bands: label, lower bound (inclusive), upper bound (exclusive).
AGE_BANDS = [("20岁以下", None, 20), ("20到29岁", 20, 30), ("30岁以上", 30, None)]
AMOUNT_TYPE = "decimal(26,2)"


def _day(d) -> Column:
    return d if isinstance(d, Column) else F.lit(d).cast("date")


def item_lines(wide: DataFrame, query: str | None, day) -> DataFrame:
    """Wide order lines of one day whose product name contains every query token."""
    return wide.where(F.col("create_date") == _day(day)).where(
        match_all(tokenize(F.col("sku_name")), query_tokens(query))
    )


def _largest_groups(lines: DataFrame, field: str, limit: int = GROUP_LIMIT) -> DataFrame:
    grouped = lines.where(F.col(field).isNotNull()).groupBy(field).agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("split_total_amount").cast(AMOUNT_TYPE).alias("amount"),
    )
    return grouped.orderBy(F.desc("lines"), F.asc(field)).limit(limit)


def amount_by_field(lines: DataFrame, field: str, limit: int = GROUP_LIMIT) -> DataFrame:
    """Lines and sales per value of ``field``: the ``limit`` largest groups, null forming none."""
    if field not in lines.columns:
        raise ValueError(f"unknown field {field!r}")
    top = _largest_groups(lines, field, limit)
    return top.select(F.col(field).cast("string").alias("group_value"), "lines", "amount")


def sales_by_gender(lines: DataFrame) -> DataFrame:
    """Sales per buyer gender, codes shown as display names."""
    top = _largest_groups(lines, "user_gender")
    name = F.col("user_gender")
    for code, label in GENDER_NAMES.items():
        name = F.when(F.col("user_gender") == code, F.lit(label)).otherwise(name)
    return top.select(name.alias("name"), F.col("amount").alias("value"))


def sales_by_age_band(lines: DataFrame) -> DataFrame:
    """Sales per buyer age band: three rows when any age group exists, none otherwise."""
    top = _largest_groups(lines, "user_age")

    def in_band(lo, hi) -> Column:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("user_age") >= lo)
        if hi is not None:
            cond = cond & (F.col("user_age") < hi)
        return cond

    zero = F.lit(0).cast(AMOUNT_TYPE)
    sums = top.agg(
        F.count(F.lit(1)).alias("groups"),
        *[
            F.coalesce(F.sum(F.when(in_band(lo, hi), F.col("amount"))), zero).cast(AMOUNT_TYPE).alias(f"b{i}")
            for i, (_, lo, hi) in enumerate(AGE_BANDS)
        ],
    )
    rows = F.array(
        *[F.struct(F.lit(label).alias("name"), F.col(f"b{i}").alias("value")) for i, (label, _, _) in enumerate(AGE_BANDS)]
    )
    return sums.where(F.col("groups") > 0).select(F.inline(rows))


def sales_by_province(wide: DataFrame) -> DataFrame:
    """Per day and province: lines, distinct orders and sales."""
    per_order = wide.groupBy("create_date", "province_id", "order_id").agg(
        F.max("province_name").alias("province_name"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("split_total_amount").alias("amount"),
    )
    return per_order.groupBy("create_date", "province_id").agg(
        F.max("province_name").alias("province_name"),
        F.sum("lines").cast("long").alias("lines"),
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.sum("amount").cast(AMOUNT_TYPE).alias("amount"),
    )


def hourly_item_sales(wide: DataFrame) -> DataFrame:
    """Per header day, header hour and SKU: lines, units and sales."""
    return wide.groupBy("create_date", "create_hour", "sku_id").agg(
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("sku_num").cast("long").alias("units"),
        F.sum("split_total_amount").cast(AMOUNT_TYPE).alias("amount"),
    )


def approx_buyers(wide: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct buyers per SKU from mergeable HLL sketches."""
    return wide.groupBy("sku_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("approx_buyers")
    )


def impressions_by_item(displays: DataFrame) -> DataFrame:
    """Per day and displayed item: impressions and distinct viewing devices."""
    dated = displays.select(epoch_ms_date(F.col("ts")).alias("dt"), "display_item_type", "display_item", "mid")
    per_device = dated.groupBy("dt", "display_item_type", "display_item", "mid").agg(
        F.count(F.lit(1)).alias("n")
    )
    return per_device.groupBy("dt", "display_item_type", "display_item").agg(
        F.sum("n").cast("long").alias("impressions"),
        F.count("mid").cast("long").alias("devices"),
    )


def actions_by_type(actions: DataFrame) -> DataFrame:
    """Per day (of the action's own time, else the page's) and action type: action count."""
    dated = actions.select(epoch_ms_date(F.coalesce(F.col("action_ts"), F.col("ts"))).alias("dt"), "action_id")
    return dated.groupBy("dt", "action_id").agg(F.count(F.lit(1)).cast("long").alias("actions"))


def errors_by_version(valid_records: DataFrame) -> DataFrame:
    """Per day and app version: valid records, error records and distinct devices with errors."""
    per_device = valid_records.groupBy("dt", "version_code", "mid").agg(
        F.count(F.lit(1)).alias("records"), F.sum(F.col("has_err").cast("long")).alias("errors")
    )
    return per_device.groupBy("dt", "version_code").agg(
        F.sum("records").cast("long").alias("records"),
        F.sum("errors").cast("long").alias("error_records"),
        F.count(F.when(F.col("errors") > 0, F.col("mid"))).cast("long").alias("error_devices"),
    )


def loading_by_entry(starts: DataFrame) -> DataFrame:
    """Per launch entry point: launches, mean and maximum loading time."""
    return starts.groupBy("entry").agg(
        F.count(F.lit(1)).cast("long").alias("starts"),
        F.avg("loading_time_ms").alias("avg_loading_ms"),
        F.max("loading_time_ms").cast("long").alias("max_loading_ms"),
    )


def late_arrivals(valid_records: DataFrame) -> DataFrame:
    """Per UTC arrival day: valid records and how late they arrived relative to their event time."""
    # Decimals, since an event time far out overflows a long once it counts microseconds.
    lateness_us = F.unix_micros(F.col("arrival_ts")).cast("decimal(20,0)") - F.col("ts").cast("decimal(20,0)") * F.lit(1000)
    return valid_records.select(
        timestamp_date(F.col("arrival_ts")).alias("arrival_date"),
        lateness_us.alias("late_us"),
    ).groupBy("arrival_date").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count(F.when(F.col("late_us") > 3_600_000_000, 1)).cast("long").alias("late_over_1h"),
        F.count(F.when(F.col("late_us") > 86_400_000_000, 1)).cast("long").alias("late_over_1d"),
        F.count(F.when(F.col("late_us") < 0, 1)).cast("long").alias("early"),
        F.floor(F.max("late_us") / F.lit(1_000_000)).cast("long").alias("max_lateness_s"),
    )


def page_transitions(pages: DataFrame) -> DataFrame:
    """Per UTC day, moves from one page to the next: count and distinct devices.

    A move is a page row whose previous page is known (``last_page_id`` set
    and not empty); visit entries start a visit and are no move.
    """
    moves = pages.where(F.col("last_page_id").isNotNull() & (F.col("last_page_id") != "")).select(
        epoch_ms_date(F.col("ts")).alias("dt"),
        F.col("last_page_id").alias("from_page"),
        F.col("page_id").alias("to_page"),
        "mid",
    )
    per_device = moves.groupBy("dt", "from_page", "to_page", "mid").agg(F.count(F.lit(1)).alias("n"))
    return per_device.groupBy("dt", "from_page", "to_page").agg(
        F.sum("n").cast("long").alias("moves"), F.count(F.lit(1)).cast("long").alias("devices")
    )


def status_by_day(headers: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per header day (as first inserted), orders by their current status; deleted ones counted apart."""
    current = snapshot.select(F.col("id").alias("s_id"), F.col("order_status").alias("status"), "op")
    joined = headers.select("id", text_date(F.col("create_time")).alias("create_date")).join(
        current, F.col("id") == F.col("s_id"), "left"
    )
    return joined.groupBy("create_date", F.col("status").alias("order_status")).agg(
        F.count(F.lit(1)).cast("long").alias("orders"),
        F.count(F.when(F.col("op") == "D", 1)).cast("long").alias("deleted"),
    )


def replayed_lines(app_log: DataFrame) -> DataFrame:
    """Non-empty lines held by more than one row: copies, distinct records, first offset.

    Grouping by the line itself keeps the comparison exact; the partial
    aggregate folds copies within each task before the shuffle.
    """
    per_record = app_log.where(F.col("line").isNotNull() & (F.col("line") != "")).groupBy(
        "line", "topic_partition", "log_offset"
    ).agg(F.count(F.lit(1)).alias("n"))
    grouped = per_record.groupBy("line").agg(
        F.sum("n").cast("long").alias("copies"),
        F.count(F.lit(1)).cast("long").alias("records"),
        F.min(F.struct("log_offset", "topic_partition")).alias("first"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "line",
        "copies",
        "records",
        F.col("first.topic_partition").alias("first_partition"),
        F.col("first.log_offset").alias("first_offset"),
    )


def daily_shop_report(actives: DataFrame, wide: DataFrame, day=None) -> DataFrame:
    """Per day: active devices and users, order lines, orders, buyers, buyers who were active, and sales.

    Takes the written daily active device table and wide order table. With
    ``day``, only that day's partitions are read. Days in neither table give
    no row.
    """
    actives, wide = actives.withColumnRenamed("dt", "day"), wide.withColumnRenamed("create_date", "day")
    actives, wide = (t.where(F.col("day").isNotNull() if day is None else F.col("day") == _day(day)) for t in (actives, wide))
    visits = actives.groupBy("day").agg(F.count(F.lit(1)).alias("devices"), F.count_distinct("user_id").alias("active_users"))
    sales = wide.groupBy("day").agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("order_id").alias("orders"), F.count_distinct("user_id").alias("buyers"),
        F.sum("split_total_amount").alias("amount"))
    buyers = wide.select("day", F.col("user_id").cast("string").alias("user_id")).distinct()
    both = buyers.join(actives.select("day", "user_id").distinct(), ["day", "user_id"]).groupBy("day").agg(F.count(F.lit(1)).alias("active_buyers"))
    counts = ["devices", "active_users", "lines", "orders", "buyers", "active_buyers"]
    return visits.join(sales, "day", "full").join(both, "day", "left").select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], F.coalesce("amount", F.lit(0)).cast(AMOUNT_TYPE).alias("amount"))


def backlog_by_day(arrivals: DataFrame) -> DataFrame:
    """Per arrival day: headers, lines and completed pairs, and the lines that still waited for their header at its end.

    ``arrivals`` has an ``event`` ('header', 'line' or 'pair') and its
    ``arrival_ts``. A line has one pair at most, so those waiting are all lines
    so far less all pairs so far. That running sum sees one row a day.
    """
    counts = [F.count(F.when(F.col("event") == event, 1)).alias(f"{event}s") for event in ("header", "line", "pair")]
    by_day = arrivals.groupBy(timestamp_date(F.col("arrival_ts")).alias("arrival_date")).agg(*counts)
    so_far = Window.orderBy("arrival_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return by_day.withColumn("waiting_lines", F.sum(F.col("lines") - F.col("pairs")).over(so_far))
