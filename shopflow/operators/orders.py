"""Order headers and lines from the change stream, their joins and the wide order table.

Headers are inserts of ``order_info`` and lines inserts of ``order_detail``
(exact table names), one per id: the insert with the highest ``change_seq``
(a maximum, so repeated deliveries need no separate pass).
Ids and counts are longs and money is decimal(16,2), quoted numbers
included; absent or null numbers read as 0. ``create_time`` is UTC text;
rows whose time does not parse are left out of the joins.

A header and a line pair when the line's ``order_id`` is the header's id and
their create times differ by at most the bound (24 hours by default, both
ends inclusive): an equi-join on the order id with a range condition, which
a stream-stream join evaluates the same way with watermarks bounding state.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import text_date, text_hour, utc_text_timestamp
from shopflow.operators.cdc import table_changes
from shopflow.operators.common import latest_by
from shopflow.operators.dims import enrich_province, enrich_user

HEADER_MONEY = [
    "total_amount",
    "activity_reduce_amount",
    "coupon_reduce_amount",
    "original_total_amount",
    "feight_fee",
    "feight_fee_reduce",
]
HEADER_TEXT = ["order_status", "expire_time", "refundable_time", "operate_time"]
# The twelve header fields the wide table carries, besides id and create_time.
HEADER_FIELDS = ["province_id", "user_id", *HEADER_TEXT, *HEADER_MONEY]
HEADER_COLUMNS = ["id", *HEADER_FIELDS, "create_time", "create_ts", "change_seq"]

LINE_MONEY = ["order_price", "split_total_amount", "split_activity_amount", "split_coupon_amount"]
LINE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount", "create_ts", "change_seq",
]

WIDE_COLUMNS = [
    "detail_id", "order_id", "sku_id", "sku_name", "order_price", "sku_num", "create_time",
    "split_total_amount", "split_activity_amount", "split_coupon_amount",
    *HEADER_FIELDS,
    "create_date", "create_hour",
    "province_name", "province_area_code", "province_3166_2_code", "province_iso_code",
    "user_age", "user_gender",
]

DEFAULT_BOUND = _dt.timedelta(hours=24)


def _long(path: str) -> Column:
    return F.coalesce(J.as_long(F.col("v"), path), F.lit(0).cast("long"))


def _money(path: str) -> Column:
    return F.coalesce(J.as_money(F.col("v"), path), F.lit(0).cast("decimal(16,2)"))


def _text(path: str) -> Column:
    return J.text(F.col("v"), path)


def header_inserts(changes: DataFrame) -> DataFrame:
    """Typed fields of every order-header insert, one row per delivered change.

    No grouping or dedup here, so streams can use it before a join.
    """
    return table_changes(changes, "order_info", ["I"]).select(
        _long("$.data.id").alias("id"),
        _long("$.data.province_id").alias("province_id"),
        _long("$.data.user_id").alias("user_id"),
        *[_text(f"$.data.{c}").alias(c) for c in HEADER_TEXT],
        *[_money(f"$.data.{c}").alias(c) for c in HEADER_MONEY],
        _text("$.data.create_time").alias("create_time"),
        "change_seq",
        "arrival_ts",
    )


def line_inserts(changes: DataFrame) -> DataFrame:
    """Typed fields of every order-line insert, one row per delivered change."""
    return table_changes(changes, "order_detail", ["I"]).select(
        _long("$.data.id").alias("detail_id"),
        _long("$.data.order_id").alias("order_id"),
        _long("$.data.sku_id").alias("sku_id"),
        _text("$.data.sku_name").alias("sku_name"),
        _money("$.data.order_price").alias("order_price"),
        _long("$.data.sku_num").alias("sku_num"),
        _text("$.data.create_time").alias("create_time"),
        *[_money(f"$.data.{c}").alias(c) for c in LINE_MONEY if c != "order_price"],
        "change_seq",
        "arrival_ts",
    )


def header_rows(changes: DataFrame, keep_unparsed_time: bool = False) -> DataFrame:
    """Typed order headers as first inserted, one per order id."""
    rows = header_inserts(changes)
    values = [c for c in rows.columns if c not in ("id", "change_seq")]
    latest = latest_by(rows, ["id"], "change_seq", values)
    typed = latest.withColumn("create_ts", utc_text_timestamp(F.col("create_time")))
    if not keep_unparsed_time:
        typed = typed.where(F.col("create_ts").isNotNull())
    return typed


def headers(changes: DataFrame) -> DataFrame:
    """Typed order headers as first inserted, rows without a parsable create time left out."""
    return header_rows(changes).select(*HEADER_COLUMNS)


def lines(changes: DataFrame) -> DataFrame:
    """Typed order lines as inserted, one per line id; a line delivered twice gives one row."""
    rows = line_inserts(changes).drop("arrival_ts")
    values = [c for c in rows.columns if c not in ("detail_id", "change_seq")]
    latest = latest_by(rows, ["detail_id"], "change_seq", values)
    typed = latest.withColumn("create_ts", utc_text_timestamp(F.col("create_time")))
    return typed.where(F.col("create_ts").isNotNull()).select(*LINE_COLUMNS)


def payments(changes: DataFrame) -> DataFrame:
    """Current payments with their order and amount: per id the latest change, unless that is a delete."""
    rows = table_changes(changes, "payment_info").select(
        F.col("data_id").alias("id"), "change_seq", "op", _long("$.data.order_id").alias("order_id"), _money("$.data.total_amount").alias("total_amount"))
    latest = latest_by(rows, ["id"], "change_seq", ["op", "order_id", "total_amount"])
    return latest.where("op <> 'D'").select("id", "order_id", "total_amount")


def header_snapshot(changes: DataFrame) -> DataFrame:
    """Current state of every order: its change with the highest change_seq, deletes kept."""
    rows = (
        table_changes(changes, "order_info")
        .select(
            _long("$.data.id").alias("id"),
            "change_seq",
            "op",
            _text("$.data.order_status").alias("order_status"),
            _text("$.data.operate_time").alias("operate_time"),
            _money("$.data.total_amount").alias("total_amount"),
        )
    )
    latest = latest_by(rows, ["id"], "change_seq", ["op", "order_status", "operate_time", "total_amount"])
    return latest.select("id", "op", "order_status", "operate_time", "total_amount", "change_seq")


def header_day_hour(changes: DataFrame) -> DataFrame:
    """Each header's create_time split into day and hour as written, no zone shift."""
    hdr = header_rows(changes, keep_unparsed_time=True)
    t = F.col("create_time")
    return hdr.select("id", "create_time", text_date(t).alias("create_date"), text_hour(t).alias("create_hour"))


def full_outer(hdr: DataFrame, lns: DataFrame) -> DataFrame:
    """Headers paired with their lines, keeping unmatched headers and lines, with match flags.

    Written as lines left-joined to headers plus headers with no line, not
    as one full outer join: adaptive execution can split a hot order's
    partition of a left join but not of a full outer join, and the
    no-line check runs against the distinct order ids of the lines, which
    the partial aggregate shrinks before the shuffle.
    """
    h = hdr.select(F.col("id").alias("h_id"))
    ln = lns.select("order_id", "detail_id")
    with_lines = ln.join(h, F.col("order_id") == F.col("h_id"), "left").select(
        "order_id", "detail_id", F.col("h_id").isNotNull().alias("has_header"), F.lit(True).alias("has_line")
    )
    line_orders = ln.select(F.col("order_id").alias("l_order_id")).distinct()
    without_lines = h.join(line_orders, F.col("h_id") == F.col("l_order_id"), "left_anti").select(
        F.col("h_id").alias("order_id"),
        F.lit(None).cast("long").alias("detail_id"),
        F.lit(True).alias("has_header"),
        F.lit(False).alias("has_line"),
    )
    return with_lines.unionByName(without_lines)


def _bound(bound: _dt.timedelta | str) -> Column:
    if isinstance(bound, _dt.timedelta):
        return F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(bound.total_seconds()))
    return F.expr(f"INTERVAL {bound}")


def within(header_ts: Column, line_ts: Column, bound=DEFAULT_BOUND) -> Column:
    """The pairing window: the two create times at most ``bound`` apart, both ends inclusive."""
    b = _bound(bound)
    return (line_ts >= header_ts - b) & (line_ts <= header_ts + b)


def interval_join(hdr: DataFrame, lns: DataFrame, bound=DEFAULT_BOUND) -> DataFrame:
    """Line-header pairs within the time bound, whatever their arrival order."""
    h = hdr.select(F.col("id").alias("h_id"), F.col("create_ts").alias("header_ts"))
    ln = lns.select("detail_id", "order_id", F.col("create_ts").alias("line_ts"))
    cond = (F.col("order_id") == F.col("h_id")) & within(F.col("header_ts"), F.col("line_ts"), bound)
    return ln.join(h, cond, "inner").select("order_id", "detail_id", "header_ts", "line_ts")


def orphan_lines(hdr: DataFrame, lns: DataFrame, bound=DEFAULT_BOUND) -> DataFrame:
    """Lines that pair with no header: 'no_header', or 'out_of_window' when the header is too far apart.

    Headers are unique per id, so a left join never multiplies lines.
    """
    h = hdr.select(F.col("id").alias("h_id"), F.col("create_ts").alias("header_ts"))
    ln = lns.select("detail_id", "order_id", F.col("create_ts").alias("line_ts"))
    joined = ln.join(h, F.col("order_id") == F.col("h_id"), "left")
    reason = F.when(F.col("h_id").isNull(), F.lit("no_header")).when(
        ~within(F.col("header_ts"), F.col("line_ts"), bound), F.lit("out_of_window")
    )
    return joined.select("detail_id", "order_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def enriched_headers(hdr: DataFrame, users: DataFrame, provinces: DataFrame) -> DataFrame:
    """Headers with user and province attributes and the header's create day and hour.

    Headers are enriched before the one-to-many join with lines, so the
    dimension joins shuffle one row per order rather than one per line.
    """
    t = F.col("create_time")
    with_time = hdr.withColumn("create_date", text_date(t)).withColumn("create_hour", text_hour(t))
    return enrich_province(enrich_user(with_time, users), provinces)


def wide(enriched_hdr: DataFrame, lns: DataFrame, bound=DEFAULT_BOUND) -> DataFrame:
    """The wide order-line table: each line joined to its header within the bound.

    ``create_time`` is the line's; ``create_date`` and ``create_hour`` are the header's.
    """
    h = enriched_hdr.select(
        F.col("id").alias("h_id"),
        F.col("create_ts").alias("header_ts"),
        *HEADER_FIELDS,
        "create_date",
        "create_hour",
        "province_name",
        "province_area_code",
        "province_3166_2_code",
        "province_iso_code",
        "user_age",
        "user_gender",
    )
    cond = (F.col("order_id") == F.col("h_id")) & within(F.col("header_ts"), F.col("create_ts"), bound)
    return lns.join(h, cond, "inner").select(*WIDE_COLUMNS)
