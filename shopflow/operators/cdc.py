"""Route database change envelopes to fact streams and dimension tables.

A change is one row of the change stream; rows with the same ``change_seq``
are copies of one change. It parses when its line is a JSON object whose
``table`` and ``type`` are strings. Types map to operations: insert and
bootstrap-insert to 'I', update to 'U', delete to 'D'; other types (the
bootstrap markers, unknown ones) have no operation and are dropped.

Routes come from a small config table ``(table_name, kind, added_at)``. A
route applies to a change when the names are equal (case-sensitive) and the
route was added at or before the change arrived, so routes added while a
stream runs take effect from the next change on without a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.operators.common import broadcast_if_small, drop_copies, latest_by

CHANGE_KEY = ["change_seq"]
ROUTE_LIMIT_ROWS = 100_000
# Topic partitions that a change number made of offset and partition leaves room for.
MAX_PARTITIONS = 100_000


def op_code(change_type: Column) -> Column:
    """'I', 'U' or 'D' for the change types that carry a row; null otherwise."""
    return (
        F.when(change_type.isin("insert", "bootstrap-insert"), F.lit("I"))
        .when(change_type == F.lit("update"), F.lit("U"))
        .when(change_type == F.lit("delete"), F.lit("D"))
    )


def parse_changes(db_changes: DataFrame) -> DataFrame:
    """Parse each envelope once; copies are not removed here.

    Rows straight from a broker carry no ``change_seq``; theirs is made of
    offset and partition, which orders the changes of a row, since a row's
    changes share a partition.

    Adds ``v`` (parsed VARIANT), ``parsed``, ``table``, ``type``, ``op``,
    ``commit_ts``, ``has_data`` (data is an object), ``data`` (that object as
    JSON text, every digit kept) and ``data_id`` (data.id as text).
    """
    if "change_seq" not in db_changes.columns:
        order = F.col("log_offset") * MAX_PARTITIONS + F.col("topic_partition")
        db_changes = db_changes.withColumn("change_seq", order)
    df = J.with_parsed(db_changes.select("change_seq", "topic_partition", "log_offset", "arrival_ts", "line"), "line", exact="exact")
    v = F.col("v")
    parsed = (
        v.isNotNull()
        & J.looks_like_object(F.col("line"))
        & F.coalesce(J.kind(v, "$.table") == F.lit("STRING"), F.lit(False))
        & F.coalesce(J.kind(v, "$.type") == F.lit("STRING"), F.lit(False))
    )
    has_data = parsed & J.is_object(v, "$.data")
    ctype = F.when(parsed, J.text(v, "$.type"))
    return df.select(
        "change_seq",
        "topic_partition",
        "log_offset",
        "arrival_ts",
        "line",
        "v",
        parsed.alias("parsed"),
        F.when(parsed, J.text(v, "$.table")).alias("table"),
        ctype.alias("type"),
        op_code(ctype).alias("op"),
        F.when(parsed, J.as_long(v, "$.ts")).alias("commit_ts"),
        has_data.alias("has_data"),
        F.when(has_data, J.compact(v, "$.data", F.col("exact"))).alias("data"),
        F.when(has_data, J.text(v, "$.data.id", F.col("exact"))).alias("data_id"),
    )


def parsed_changes(changes: DataFrame) -> DataFrame:
    """One row per change with its parsed envelope fields."""
    return changes.select(
        "change_seq", "parsed", "table", "type", "commit_ts", "data", "data_id"
    ).transform(drop_copies)


def classified(changes: DataFrame) -> DataFrame:
    """Parsed changes that carry an operation: change_seq, table, type, op."""
    return (
        changes.where(F.col("parsed") & F.col("op").isNotNull())
        .select("change_seq", "table", "type", "op")
        .transform(drop_copies)
    )


def route_windows(routes: DataFrame) -> DataFrame:
    """One row per table name: from when a fact route and a dim route apply.

    Collapsing the config this way makes the route lookup a plain equi-join
    that never multiplies change rows; duplicate routes change nothing.
    """
    def since(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("added_at")))

    def listed(kind: str) -> Column:
        return F.max(F.col("kind") == kind)

    def always(kind: str) -> Column:
        return F.max((F.col("kind") == kind) & F.col("added_at").isNull())

    return routes.groupBy(F.col("table_name").alias("route_table")).agg(
        listed("fact").alias("fact_listed"),
        always("fact").alias("fact_always"),
        since("fact").alias("fact_since"),
        listed("dim").alias("dim_listed"),
        always("dim").alias("dim_always"),
        since("dim").alias("dim_since"),
    )


def with_routes(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Adds ``as_fact`` and ``as_dim``: whether a route of each kind applied on arrival."""
    windows = broadcast_if_small(route_windows(routes), ROUTE_LIMIT_ROWS)
    joined = changes.join(windows, changes["table"] == windows["route_table"], "left")

    def applies(kind: str) -> Column:
        listed = F.coalesce(F.col(f"{kind}_listed"), F.lit(False))
        in_time = F.coalesce(F.col(f"{kind}_always"), F.lit(False)) | F.coalesce(
            F.col(f"{kind}_since") <= F.col("arrival_ts"), F.lit(False)
        )
        return listed & in_time

    return (
        joined.withColumn("as_fact", applies("fact"))
        .withColumn("as_dim", applies("dim"))
        .drop(*windows.columns)
    )


def live_routing(routed: DataFrame) -> DataFrame:
    """Per parsed change with an operation: which route kinds applied when it arrived."""
    return (
        routed.where(F.col("parsed") & F.col("op").isNotNull())
        .select("change_seq", "table", "arrival_ts", "as_fact", "as_dim")
        .transform(drop_copies)
    )


def fact_topic(table: Column, op: Column) -> Column:
    """Destination stream of a fact change: 'DWD_' + upper-cased table + '_' + op."""
    return F.concat(F.lit("DWD_"), F.upper(table), F.lit("_"), op)


def dim_key(table: Column) -> Column:
    """Dimension destination of a table: 'DIM:' + upper-cased table."""
    return F.concat(F.lit("DIM:"), F.upper(table))


def fact_changes(routed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Fact changes forwarded as their row data, named by destination stream.

    ``dedupe=False`` keeps repeated deliveries for sinks whose readers remove them.
    """
    rows = routed.where(F.col("parsed") & F.col("op").isNotNull() & F.col("has_data") & F.col("as_fact")).select(
        "change_seq", fact_topic(F.col("table"), F.col("op")).alias("topic"), "data"
    )
    return drop_copies(rows) if dedupe else rows


def dimension_rows(routed: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Dimension changes as delivered (repeats kept), for consumers that take a latest row; ``extra`` columns follow."""
    return routed.where(
        F.col("parsed") & F.col("op").isNotNull() & F.col("has_data") & F.col("as_dim") & F.col("data_id").isNotNull()
    ).select("change_seq", "table", F.col("data_id").alias("id"), "op", "data", *(extra or []))


def dimension_changes(routed: DataFrame) -> DataFrame:
    """Dimension changes with their table, row id, operation and data, one row per change."""
    return drop_copies(dimension_rows(routed))


def dimension_snapshot(dim_changes: DataFrame) -> DataFrame:
    """Current row per (table, id): the change with the highest change_seq; deletes stay, marked 'D'."""
    return latest_by(dim_changes, ["table", "id"], "change_seq", ["op", "data"]).select(
        "table", "id", "op", "change_seq", "data"
    )


def destinations(routed: DataFrame, dedupe: bool = True) -> DataFrame:
    """Each change with the destinations it reaches (one row per destination).

    Unparsable lines and changes without a data object go to 'reject',
    changes without an operation to 'dropped', routed ones to
    'DWD_<TABLE>_<op>' and/or 'DIM:<TABLE>', the rest to 'unrouted'.
    """
    routed_to = F.array_compact(
        F.array(
            F.when(F.col("as_fact"), fact_topic(F.col("table"), F.col("op"))),
            F.when(F.col("as_dim"), dim_key(F.col("table"))),
        )
    )
    dests = (
        F.when(~F.col("parsed"), F.array(F.lit("reject")))
        .when(F.col("op").isNull(), F.array(F.lit("dropped")))
        .when(~F.col("has_data"), F.array(F.lit("reject")))
        .when(F.size(routed_to) > 0, routed_to)
        .otherwise(F.array(F.lit("unrouted")))
    )
    one = routed.select("change_seq", dests.alias("dests"))
    return (drop_copies(one) if dedupe else one).select("change_seq", F.explode("dests").alias("destination"))


def destination_counts(routed: DataFrame) -> DataFrame:
    """Changes sent to each destination reached."""
    return destinations(routed).groupBy("destination").agg(F.count(F.lit(1)).alias("changes"))


def table_changes(changes: DataFrame, table: str, ops: list[str] | None = None) -> DataFrame:
    """Parsed changes of one table (exact name) with an operation and a data object with id."""
    cond = (
        F.col("parsed")
        & (F.col("table") == F.lit(table))
        & F.col("op").isNotNull()
        & F.col("has_data")
        & F.col("data_id").isNotNull()
    )
    if ops:
        cond = cond & F.col("op").isin(*ops)
    return changes.where(cond)
