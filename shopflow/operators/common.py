"""Small building blocks shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from shopflow.session import materialize

# Bits of monotonically_increasing_id that hold the row number within a partition.
_ROW_BITS = 33
# Leading rows that one task may sort for a page.
TOP_ROWS = 10_000


def conform(df: DataFrame, target: StructType) -> DataFrame:
    """``df`` reshaped to ``target``: same-named columns of the same type are copied.

    Every other target field takes its default, 0 for numbers and null
    otherwise, so records of one shape can be bound to another by name.
    """
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in target.fields:
        if have.get(field.name) == field.dataType:
            cols.append(F.col(field.name))
        elif isinstance(field.dataType, NumericType):
            cols.append(F.lit(0).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def drop_copies(df: DataFrame) -> DataFrame:
    """Removes repeated deliveries of a record from a projection that keeps its key.

    The sources promise that rows equal on their key (record offset, change
    or request sequence) are identical copies, so whole-row duplicates are
    exactly the copies; a distinct plans as a hash aggregate with a map-side
    partial step, cheaper than a sort-based keep-first per key.
    """
    return df.distinct()


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint only when it has at most ``max_rows`` rows.

    Meant for config-sized inputs (routes, parameters); the check runs one
    small job. Beyond the bound the frame is returned unhinted, so the join
    falls back to a shuffle join and adaptive execution decides at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def latest_by(df: DataFrame, keys: list[str], order_col: str, value_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the values of the row with the largest ``order_col``.

    A grouped max over a struct led by ``order_col``; the partial aggregate
    runs before the shuffle, so a hot key is reduced map-side first.
    """
    latest = F.max(F.struct(F.col(order_col), *[F.col(c) for c in value_cols])).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(
        *keys, *[F.col(f"_latest.{c}").alias(c) for c in [order_col, *value_cols]]
    )


def earliest_by(df: DataFrame, keys: list[str], order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """One row per ``keys``: the row that sorts first by ``order_cols`` (a total order)."""
    first = F.min(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias("_first")
    return df.groupBy(*keys).agg(first).select(
        *keys, *[F.col(f"_first.{c}").alias(c) for c in order_cols + value_cols]
    )


def number_rows(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Adds a 1-based row number in a total ``order``, without a single-task window.

    The frame is range-partitioned and sorted by ``order``; each row takes its
    place within its partition from ``monotonically_increasing_id`` and adds
    the row count of all earlier partitions. Only one count per partition
    reaches the small running-sum window. The sorted rows are written once, so
    that counts and places come from the same partitions. ``order`` must end
    with a unique key so the numbering is deterministic.
    """
    ranked = materialize(df.orderBy(*order).withColumn("_rid", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    counts = ranked.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    local = F.col("_rid").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_offset") + local + F.lit(1))
        .drop("_rid", "_part", "_offset")
    )


def top_rows(df: DataFrame, order: list[Column], first: int, count: int, name: str = "position") -> DataFrame:
    """Rows at positions ``first``..``first + count - 1`` of ``order`` (1-based), with the position.

    Only the leading ``first + count - 1`` rows are kept (a top-k per
    partition, then one merge), so the numbering window sees a bounded set.
    Pages beyond ``TOP_ROWS`` are cut from a distributed numbering instead.
    """
    last = first + count - 1
    if last > TOP_ROWS:
        return number_rows(df, order, name).where(F.col(name).between(first, last))
    head = df.orderBy(*order).limit(last)
    w = Window.orderBy(*order)
    return head.withColumn(name, F.row_number().over(w)).where(F.col(name) >= first)


def running(
    df: DataFrame, keys: list[str], run: Column, order: list[Column], value: Column,
    total: Callable[[Column], Column], combine: Callable[[Column, Column], Column], name: str,
) -> DataFrame:
    """Adds ``name``: ``total`` of ``value`` over the rows of the same ``keys`` up to and including each row.

    ``run`` cuts the order into stretches. Rows are summed up within their
    stretch and take over one total from the earlier ones, so that a key with
    very many rows is spread over many tasks. Keys must not be null. The rows
    are written once, since both steps read them.
    """
    rows = materialize(df.withColumn("_run", run), "running")
    earlier = Window.partitionBy(*keys).orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy(*keys, "_run").agg(total(value).alias("_total")).select(
        *keys, "_run", total(F.col("_total")).over(earlier).alias("_before"))
    inside = Window.partitionBy(*keys, "_run").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = rows.withColumn("_inside", total(value).over(inside)).join(totals, [*keys, "_run"])
    return joined.withColumn(name, combine(F.col("_before"), F.col("_inside"))).drop("_run", "_before", "_inside")
