"""Analyses across the log and change streams: visits, retention, item funnel, late changes, order checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.functions.time import epoch_ms_date, text_date, timestamp_date
from shopflow.operators.common import running
from shopflow.operators.logs import RECORD_KEY
from shopflow.operators.orders import within

# One window task covers at most an hour of a device's pages, or this span of change numbers of a row.
VISIT_RUN_MS = 3_600_000
CHANGE_RUN = 100_000
AMOUNT_TYPE = "decimal(26,2)"


def device_visits(pages: DataFrame) -> DataFrame:
    """One row per visit of a device; a page without a previous page starts one.

    ``visit_no`` counts from 1; pages before a device's first start are visit 0.
    """
    place = ["ts", *RECORD_KEY]
    numbered = running(
        pages.select("mid", *place, "last_page_id", "page_id", "during_time"), ["mid"], F.floor(F.col("ts") / VISIT_RUN_MS),
        [F.col(c) for c in place], F.col("last_page_id").isNull().cast("long"), F.sum,
        lambda before, inside: F.coalesce(before, F.lit(0)) + inside, "visit_no",
    )
    page = F.struct(*place, "page_id")
    visits = numbered.groupBy("mid", "visit_no").agg(
        F.min(page).alias("first"), F.max(page).alias("last"), F.count(F.lit(1)).alias("pages"), F.sum("during_time").alias("during_time"))
    return visits.select(
        "mid", "visit_no", F.col("first.ts").alias("start_ts"), F.col("last.ts").alias("end_ts"), "pages", "during_time",
        F.col("first.page_id").alias("entry_page"), F.col("last.page_id").alias("exit_page"),
    )


def device_retention(entries: DataFrame) -> DataFrame:
    """Per day of first activity and later day: how many of those devices are active again.

    Takes visit entries, repeats included. A device's days are gathered in
    one row, which the calendar bounds. Times without a date are left out.
    """
    days = entries.select("mid", epoch_ms_date(F.col("ts")).alias("dt")).where("dt is not null").distinct()
    devices = days.groupBy("mid").agg(F.min("dt").alias("cohort_dt"), F.collect_set("dt").alias("days"))
    active = devices.select("cohort_dt", F.explode("days").alias("dt")).groupBy("cohort_dt", "dt").agg(F.count(F.lit(1)).alias("devices"))
    # Every device of a cohort is active on the cohort's own day.
    whole = F.max(F.when(F.col("dt") == F.col("cohort_dt"), F.col("devices"))).over(Window.partitionBy("cohort_dt"))
    return active.select("cohort_dt", "dt", F.date_diff("dt", "cohort_dt").alias("days_since"), "devices", whole.alias("cohort_devices"))


def item_funnel(pages: DataFrame, displays: DataFrame, actions: DataFrame, headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Per day and product: impressions, page views, actions, order lines and units; 0 where there are none."""
    measures = ["impressions", "views", "actions", "order_lines", "units"]

    def counted(rows: DataFrame, day: Column, item: Column, **values: Column) -> DataFrame:
        rows = rows.select(day.alias("day"), item.alias("item"), *[values.get(m, F.lit(0)).cast("long").alias(m) for m in measures])
        return rows.where("item is not null").groupBy("day", "item").agg(*[F.sum(m).alias(m) for m in measures])

    def products(rows: DataFrame, kind: str) -> DataFrame:
        return rows.where(F.col(f"{kind}_item_type") == "sku_id")

    hdr = headers.select(F.col("id").alias("h_id"), F.col("create_ts").alias("header_ts"), text_date(F.col("create_time")).alias("day"))
    sold = lines.select("order_id", "create_ts", "sku_id", "sku_num").join(
        hdr, (F.col("order_id") == F.col("h_id")) & within(F.col("header_ts"), F.col("create_ts")))
    one, ts = F.lit(1), F.col("ts")
    parts = [
        counted(products(displays, "display"), epoch_ms_date(ts), F.col("display_item"), impressions=one),
        counted(products(pages, "page"), epoch_ms_date(ts), F.col("page_item"), views=one),
        counted(products(actions, "action"), epoch_ms_date(F.coalesce("action_ts", ts)), F.col("action_item"), actions=one),
        counted(sold, F.col("day"), F.col("sku_id").cast("string"), order_lines=one, units=F.col("sku_num")),
    ]
    return reduce(DataFrame.unionByName, parts).groupBy("day", "item").agg(*[F.sum(m).alias(m) for m in measures])


def late_changes(changes: DataFrame) -> DataFrame:
    """Per arrival day and table: changes that arrived after a later change of the same row.

    Takes parsed changes with a ``source`` column, as change numbers order the
    changes of one source only.
    """
    rows = changes.where("op is not null and has_data and data_id is not null").select(
        "source", "table", F.col("data_id").alias("id"), "change_seq", "arrival_ts").distinct()
    # A change's own arrival may count among the later ones, as it is not before itself.
    seen = running(
        rows, ["source", "table", "id"], -F.floor(F.col("change_seq") / CHANGE_RUN), [F.desc("change_seq")],
        F.col("arrival_ts"), F.min, F.least, "earliest",
    )
    late = F.col("earliest") < F.col("arrival_ts")
    waited = F.floor((F.unix_micros("arrival_ts") - F.unix_micros("earliest")) / 1_000_000)
    return seen.groupBy(timestamp_date(F.col("arrival_ts")).alias("arrival_date"), "table").agg(
        F.count(F.lit(1)).alias("changes"), F.count(F.when(late, 1)).alias("late_changes"), F.max(F.when(late, waited)).alias("max_late_s"))


def reconcile_orders(headers: DataFrame, lines: DataFrame, payments: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Each order's total against the sums of its lines and of its payments.

    All rows meet in one grouped sum by order id, so an order with very many
    lines is summed up before the shuffle. Gaps are null without an order.
    """
    due = F.col("total_amount") - F.col("feight_fee") + F.col("feight_fee_reduce")
    parts = [
        headers.select(F.col("id").alias("order_id"), F.lit(True).alias("has_order"), F.col("total_amount").alias("total"), due.alias("due")),
        lines.select("order_id", F.lit(False).alias("has_order"), F.col("split_total_amount").alias("line")),
        payments.select("order_id", F.lit(False).alias("has_order"), F.col("total_amount").alias("paid")),
        snapshot.select(F.col("id").alias("order_id"), "order_status"),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    sums = rows.groupBy("order_id").agg(
        F.max("has_order").alias("has_order"), F.max("order_status").alias("order_status"), F.max("total").alias("total"), F.max("due").alias("due"),
        *[F.coalesce(F.sum(c), F.lit(0)).cast(AMOUNT_TYPE).alias(f"{n}_amount") for c, n in (("line", "lines"), ("paid", "paid"))])
    return sums.where("has_order is not null").select(
        "order_id", "has_order", "order_status", "lines_amount", "paid_amount",
        (F.col("due") - F.col("lines_amount")).cast(AMOUNT_TYPE).alias("line_gap"),
        (F.col("total") - F.col("paid_amount")).cast(AMOUNT_TYPE).alias("paid_gap"),
    )
