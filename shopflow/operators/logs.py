"""Split raw app-log records into typed page, display, action, start and error rows.

A record is one row of the log stream; rows with the same
``(topic_partition, log_offset)`` are copies of one record and count once.
A record is valid when its line is a JSON object whose ``common`` object has
a non-empty ``mid`` and whose ``ts`` is a JSON integer (epoch milliseconds).
Invalid records are rejected with a reason; valid records carrying an error
report go to the error output only; other valid records give a page row when
they have a page (plus one row per display and per action), and a start row
when they have a start.

Each line is parsed once (``parse_records``); the outputs read fields from
the parsed VARIANT. Copies are removed after projecting an output's columns,
so the shuffle that removes them carries only what the output needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import epoch_ms_date, epoch_ms_hour
from shopflow.operators.common import drop_copies

RECORD_KEY = ["topic_partition", "log_offset"]

# Output column <- JSON path, for the nine device fields of every record.
COMMON_FIELDS = [
    ("mid", "$.common.mid"),
    ("user_id", "$.common.uid"),
    ("province_id", "$.common.ar"),
    ("channel", "$.common.ch"),
    ("is_new", "$.common.is_new"),
    ("model", "$.common.md"),
    ("operate_system", "$.common.os"),
    ("version_code", "$.common.vc"),
    ("brand", "$.common.ba"),
]
COMMON_COLUMNS = [name for name, _ in COMMON_FIELDS]

PAGE_COLUMNS = ["page_id", "last_page_id", "page_item", "page_item_type", "during_time", "sourceType"]
PAGE_ROW_COLUMNS = COMMON_COLUMNS + PAGE_COLUMNS + ["ts"]

OUTPUTS = ["page", "display", "action", "start", "error", "reject"]


def parse_records(app_log: DataFrame) -> DataFrame:
    """Parse each raw row once and classify it; copies are not removed here.

    Adds ``v`` (the parsed VARIANT), ``valid``, ``ts``, ``mid``, ``reason``
    (why an invalid record is rejected) and the ``has_page``/``has_start``/
    ``has_err`` flags, which are false for invalid records.
    """
    df = J.with_parsed(app_log.select("topic_partition", "log_offset", "arrival_ts", "line"), "line", exact="exact")
    v = F.col("v")
    is_obj = v.isNotNull() & J.looks_like_object(F.col("line"))
    mid = J.text(v, "$.common.mid")
    has_mid = mid.isNotNull() & (mid != F.lit(""))
    int_ts = J.is_integer(v, "$.ts")
    valid = is_obj & has_mid & int_ts
    reason = (
        F.when(~is_obj, F.lit("parse"))
        .when(~has_mid, F.lit("no_common"))
        .when(~int_ts, F.lit("no_ts"))
    )
    return df.select(
        "topic_partition",
        "log_offset",
        "arrival_ts",
        "line",
        "v",
        "exact",
        valid.alias("valid"),
        reason.alias("reason"),
        F.when(valid, J.as_long(v, "$.ts")).alias("ts"),
        F.when(is_obj, mid).alias("mid"),
        (valid & J.is_object(v, "$.page")).alias("has_page"),
        (valid & J.is_object(v, "$.start")).alias("has_start"),
        (valid & J.is_present(v, "$.err")).alias("has_err"),
    )


def _common(v: Column) -> list[Column]:
    return [J.text(v, path).alias(name) for name, path in COMMON_FIELDS]


def _page(v: Column) -> list[Column]:
    return [
        J.text(v, "$.page.page_id").alias("page_id"),
        J.text(v, "$.page.last_page_id").alias("last_page_id"),
        J.text(v, "$.page.item").alias("page_item"),
        J.text(v, "$.page.item_type").alias("page_item_type"),
        F.coalesce(J.as_long(v, "$.page.during_time"), F.lit(0).cast("long")).alias("during_time"),
        J.text(v, "$.page.source_type").alias("sourceType"),
    ]


def _page_records(records: DataFrame) -> DataFrame:
    return records.where(F.col("valid") & ~F.col("has_err") & F.col("has_page"))


def parsed_log(records: DataFrame) -> DataFrame:
    """One row per record with its validity and shape, copies removed."""
    v = F.col("v")
    n_displays = F.coalesce(F.size(J.elements(v, "$.displays")), F.lit(0))
    n_actions = F.coalesce(F.size(J.elements(v, "$.actions")), F.lit(0))
    return records.select(
        "topic_partition",
        "log_offset",
        "valid",
        "ts",
        "mid",
        "has_page",
        "has_start",
        "has_err",
        F.greatest(n_displays, F.lit(0)).cast("int").alias("n_displays"),
        F.greatest(n_actions, F.lit(0)).cast("int").alias("n_actions"),
        "line",
    ).transform(drop_copies)


def _once(df: DataFrame, dedupe: bool) -> DataFrame:
    return drop_copies(df) if dedupe else df


def rejects(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Invalid records with the reason and the raw line, for quarantine."""
    rows = records.where(~F.col("valid")).select(
        "topic_partition", "log_offset", "arrival_ts", "reason", F.col("line").alias("raw")
    )
    return _once(rows, dedupe)


def errors(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """Valid records with an error report: the error as JSON text and the whole raw line."""
    rows = records.where(F.col("valid") & F.col("has_err")).select(
        "topic_partition",
        "log_offset",
        "mid",
        "ts",
        J.compact(F.col("v"), "$.err", F.col("exact")).alias("err"),
        F.col("line").alias("raw"),
    )
    return _once(rows, dedupe)


def pages(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One flat row per page view: device fields, page fields and ``ts``.

    ``dedupe=False`` (on every output here) keeps repeated deliveries, for
    consumers that are unaffected by them (first entries, distinct counts)
    or remove them later (stream sinks, whose readers keep one row per key),
    and so saves a shuffle.
    """
    v = F.col("v")
    rows = _page_records(records).select("topic_partition", "log_offset", *_common(v), *_page(v), "ts")
    return _once(rows, dedupe)


def displays(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per displayed item of a page view, with its 1-based position."""
    v = F.col("v")
    exploded = _page_records(records).select(
        "topic_partition",
        "log_offset",
        *_common(v),
        *_page(v),
        "ts",
        F.posexplode(J.elements(v, "$.displays")).alias("pos", "d"),
    )
    d = F.col("d")
    return exploded.select(
        "topic_partition",
        "log_offset",
        (F.col("pos") + 1).cast("int").alias("display_seq"),
        *COMMON_COLUMNS,
        *PAGE_COLUMNS,
        J.text(d, "$.display_type").alias("display_type"),
        J.text(d, "$.item").alias("display_item"),
        J.text(d, "$.item_type").alias("display_item_type"),
        J.text(d, "$.order").alias("display_order"),
        J.text(d, "$.pos_id").alias("display_pos_id"),
        "ts",
    ).transform(lambda df: _once(df, dedupe))


def actions(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per user action on a page view; keeps the action's and the page's time."""
    v = F.col("v")
    exploded = _page_records(records).select(
        "topic_partition",
        "log_offset",
        *_common(v),
        *_page(v),
        "ts",
        F.posexplode(J.elements(v, "$.actions")).alias("pos", "a"),
    )
    a = F.col("a")
    return exploded.select(
        "topic_partition",
        "log_offset",
        (F.col("pos") + 1).cast("int").alias("action_seq"),
        *COMMON_COLUMNS,
        *PAGE_COLUMNS,
        J.text(a, "$.action_id").alias("action_id"),
        J.text(a, "$.item").alias("action_item"),
        J.text(a, "$.item_type").alias("action_item_type"),
        J.as_long(a, "$.ts").alias("action_ts"),
        "ts",
    ).transform(lambda df: _once(df, dedupe))


def starts(records: DataFrame, dedupe: bool = True) -> DataFrame:
    """One row per app launch, whether or not the record also has a page."""
    v = F.col("v")

    def num(path: str) -> Column:
        return F.coalesce(J.as_long(v, path), F.lit(0).cast("long"))

    return (
        records.where(F.col("valid") & ~F.col("has_err") & F.col("has_start"))
        .select(
            "topic_partition",
            "log_offset",
            *_common(v),
            J.text(v, "$.start.entry").alias("entry"),
            J.text(v, "$.start.open_ad_id").alias("open_ad_id"),
            num("$.start.loading_time").alias("loading_time_ms"),
            num("$.start.open_ad_ms").alias("open_ad_ms"),
            num("$.start.open_ad_skip_ms").alias("open_ad_skip_ms"),
            "ts",
        )
        .transform(lambda df: _once(df, dedupe))
    )


def page_json(page_rows: DataFrame) -> DataFrame:
    """The JSON message of each page row: its sixteen fields, nulls left out."""
    value = F.to_json(F.struct(*[F.col(c) for c in PAGE_ROW_COLUMNS]))
    return page_rows.select("topic_partition", "log_offset", value.alias("value"))


def page_messages(page_rows: DataFrame, topic: str = "DWD_PAGE_LOG_TOPIC") -> DataFrame:
    """Keyed messages for the page-log stream: topic, key = mid, value = page JSON."""
    value = F.to_json(F.struct(*[F.col(c) for c in PAGE_ROW_COLUMNS]))
    return page_rows.select(
        "topic_partition",
        "log_offset",
        F.lit(topic).alias("topic"),
        F.col("mid").alias("key"),
        value.alias("value"),
    )


def with_day_hour(df: DataFrame, ts_col: str = "ts") -> DataFrame:
    """Adds ``dt`` (UTC date) and ``hr`` (two-digit UTC hour) of an epoch-ms column."""
    ts = F.col(ts_col)
    return df.withColumn("dt", epoch_ms_date(ts)).withColumn("hr", epoch_ms_hour(ts))


def output_counts(records: DataFrame) -> DataFrame:
    """Rows each split output receives, in one pass over the records.

    Copies are removed on the record key first; only flags and array sizes
    cross the shuffle.
    """
    v = F.col("v")
    flags = records.select(
        "topic_partition",
        "log_offset",
        "valid",
        "has_err",
        "has_page",
        "has_start",
        F.coalesce(F.size(J.elements(v, "$.displays")), F.lit(0)).alias("nd"),
        F.coalesce(F.size(J.elements(v, "$.actions")), F.lit(0)).alias("na"),
    ).transform(drop_copies)
    ok = F.col("valid") & ~F.col("has_err")
    page = ok & F.col("has_page")

    def total(cond: Column, weight: Column | None = None) -> Column:
        w = F.lit(1) if weight is None else F.greatest(weight, F.lit(0))
        return F.coalesce(F.sum(F.when(cond, w).otherwise(0)), F.lit(0)).cast("long")

    sums = flags.agg(
        total(page).alias("page"),
        total(page, F.col("nd")).alias("display"),
        total(page, F.col("na")).alias("action"),
        total(ok & F.col("has_start")).alias("start"),
        total(F.col("valid") & F.col("has_err")).alias("error"),
        total(~F.col("valid")).alias("reject"),
    )
    stack = ", ".join(f"'{o}', `{o}`" for o in OUTPUTS)
    return sums.selectExpr(f"stack({len(OUTPUTS)}, {stack}) AS (output, record_count)")
