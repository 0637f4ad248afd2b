"""Working off a backlog of order changes in steps of bounded size, whatever the order in which they are read.

The live order job keeps waiting rows in memory-bound state and drops them by
a watermark, which suits changes that arrive roughly in time order. A backlog
can come in any order, so here every header and line that has been read waits
in a written table, by day of its create time. A step appends its own inserts,
joins them with those that wait on the same and the neighbouring days, and
appends the pairs. Each pair is thus found in the step that reads the later
of its two halves, and a step costs its own input and the days around it.

Paired rows go on waiting: a header can have further lines, and an order that
is inserted anew pairs again. Days that no change can reach any more are never
read, so their folders can be archived. Nothing is overwritten; a step that is
repeated after a stop adds copies, which readers resolve.
"""

from __future__ import annotations

import datetime as _dt
import math
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopflow.functions.time import text_date, utc_text_timestamp
from shopflow.operators import cdc, orders
from shopflow.operators.common import latest_by
from shopflow.sources import sinks
from shopflow.sources.stream import stream_table
from shopflow.streaming.order_wide import DimsLoader, current_pairs, enrich_pairs, header_side, line_side, pair

KEYS = {"header": "id", "line": "detail_id"}


def _inserts(changes: DataFrame) -> dict[str, DataFrame]:
    """Typed header and line inserts with the instant and day of their create time, null where that does not parse."""
    time = F.col("create_time")
    found = {"header": orders.header_inserts(changes), "line": orders.line_inserts(changes)}
    return {side: rows.select("*", utc_text_timestamp(time).alias("create_ts"), text_date(time).alias("day")) for side, rows in found.items()}


def _near(days: list[_dt.date], bound: _dt.timedelta) -> list[_dt.date]:
    """``days`` and those that a time of theirs can reach within ``bound``."""
    reach = math.ceil(bound / _dt.timedelta(days=1))
    found = {day.toordinal() + n for day in days for n in range(-reach, reach + 1)}
    return [_dt.date.fromordinal(n) for n in sorted(found) if _dt.date.min.toordinal() <= n <= _dt.date.max.toordinal()]


def write_step(
    batch: DataFrame, step: int, out_dir: str, users: DataFrame, provinces: DataFrame, bound: _dt.timedelta = orders.DEFAULT_BOUND
) -> None:
    """Adds the inserts of one step to the waiting rows, and their pairs to the wide table."""
    own, new, waiting = f"{step:012d}-", {}, {}
    for side, rows in _inserts(cdc.parse_changes(batch)).items():
        sinks.append_batch(rows, f"{out_dir}/{side}", step, ["day"])
        stored = sinks.read_batches(batch.sparkSession, f"{out_dir}/{side}", rows.schema)
        new[side] = stored.where(F.col(sinks.BATCH_COLUMN).startswith(own) & F.col("day").isNotNull())
        waiting[side] = stored.where(F.col(sinks.BATCH_COLUMN) < own)
    # One date for each day of the step, so that only folders of days near them are read.
    days = {side: _near([r.day for r in rows.select("day").distinct().collect()], bound) for side, rows in new.items()}
    headers = new["header"].unionByName(waiting["header"].where(F.col("day").isin(days["line"])))
    lines = waiting["line"].where(F.col("day").isin(days["header"]))
    pairs = pair(header_side(headers), line_side(new["line"]), bound).unionByName(pair(header_side(new["header"]), line_side(lines), bound))
    complete = pairs.withColumn("paired_ts", F.greatest("header_arrival", "line_arrival"))
    sinks.append_batch(enrich_pairs(complete, users, provinces, ["paired_ts"]), f"{out_dir}/wide", step, ["create_date"])


def start_order_backlog(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    dims: DimsLoader,
    bound: _dt.timedelta = orders.DEFAULT_BOUND,
    max_files_per_step: int | None = None,
) -> StreamingQuery:
    """Starts a run over all changes that have arrived and not been read; it ends once they are worked off.

    A step reads so many files, or ``sources.stream.BATCH_BYTES``. The
    dimensions that ``dims`` returns are read once, when the run starts. Run it again for
    later changes, from the same checkpoint.
    """
    stream = source if isinstance(source, DataFrame) else stream_table(spark, source, max_files_per_trigger=max_files_per_step)
    users, provinces = dims()
    return (
        stream.writeStream.foreachBatch(lambda df, step: write_step(df, step, out_dir, users, provinces, bound))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


class OrderBacklog:
    """What the runs have written under ``out_dir``. ``raw_schema`` is the schema of the changes."""

    def __init__(self, spark: SparkSession, out_dir: str, raw_schema: StructType, dims: DimsLoader):
        nothing = _inserts(cdc.parse_changes(spark.createDataFrame([], raw_schema)))
        self._stored = {side: sinks.read_batches(spark, f"{out_dir}/{side}", rows.schema) for side, rows in nothing.items()}
        pairs = pair(header_side(nothing["header"]), line_side(nothing["line"]), orders.DEFAULT_BOUND)
        schema = enrich_pairs(pairs.withColumn("paired_ts", F.col("line_arrival")), *dims(), ["paired_ts"]).schema
        versions = reduce(DataFrame.union, (
            rows.select(F.lit(side).alias("side"), F.col(KEYS[side]).alias("id"), F.col("change_seq").alias("seq")) for side, rows in self._stored.items()))
        self._pairs = current_pairs(sinks.read_batches(spark, f"{out_dir}/wide", schema), versions)

    def wide(self) -> DataFrame:
        """The wide order table, one row per line."""
        return self._pairs.select(*orders.WIDE_COLUMNS)

    def arrivals(self) -> DataFrame:
        """``event, arrival_ts`` of every header and line as last inserted, and of every pair as its later half arrived."""
        rows = self._pairs.select(F.lit("pair").alias("event"), F.col("paired_ts").alias("arrival_ts"))
        for side, stored in self._stored.items():
            newest = latest_by(stored, [KEYS[side]], "change_seq", ["arrival_ts", "create_ts"]).where("create_ts IS NOT NULL")
            rows = rows.union(newest.select(F.lit(side), "arrival_ts"))
        return rows
