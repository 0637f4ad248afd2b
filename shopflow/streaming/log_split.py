"""Streaming split of the raw app log into page, display, action, start, error and reject outputs.

Each micro-batch is parsed once and kept in memory while the six outputs
are written from it. Outputs are appended per batch; readers remove copies on
the record key, so replays and re-read records change nothing.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopflow.operators import logs
from shopflow.sources import sinks
from shopflow.sources.stream import stream_table
from shopflow.streaming import trigger_of

OUTPUT_FUNCTIONS = {
    "page": logs.pages,
    "display": logs.displays,
    "action": logs.actions,
    "start": logs.starts,
    "error": logs.errors,
    "reject": logs.rejects,
}
OUTPUT_KEYS = {
    "page": logs.RECORD_KEY,
    "display": logs.RECORD_KEY + ["display_seq"],
    "action": logs.RECORD_KEY + ["action_seq"],
    "start": logs.RECORD_KEY,
    "error": logs.RECORD_KEY,
    "reject": logs.RECORD_KEY,
}


def write_split_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Writes the six outputs of one micro-batch of raw log rows.

    Copies are not removed here: a copy may arrive in any later batch, so the
    readers remove them anyway, and each write stays a map-only pass over
    the parsed batch.
    """
    records = logs.parse_records(batch).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        records.count()
        # The six writes read the same cached batch; running them as concurrent jobs keeps all cores busy.
        with ThreadPoolExecutor(max_workers=len(OUTPUT_FUNCTIONS)) as pool:
            futures = [
                pool.submit(sinks.append_batch, fn(records, dedupe=False), f"{out_dir}/{name}", batch_id)
                for name, fn in OUTPUT_FUNCTIONS.items()
            ]
            for future in futures:
                future.result()
    finally:
        records.unpersist()


def start_log_split(
    spark: SparkSession,
    source: str | DataFrame,
    out_dir: str,
    checkpoint_dir: str,
    trigger: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the split job over a log table path (or a streaming DataFrame of raw rows)."""
    stream = source if isinstance(source, DataFrame) else stream_table(spark, source, max_files_per_trigger=max_files_per_trigger)
    return (
        stream.writeStream.foreachBatch(lambda df, bid: write_split_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(trigger))
        .start()
    )


def output_schema(spark: SparkSession, name: str, raw_schema: StructType) -> StructType:
    """Schema of one split output, derived from the operators on an empty input."""
    empty = spark.createDataFrame([], raw_schema)
    return OUTPUT_FUNCTIONS[name](logs.parse_records(empty)).schema


def read_output(spark: SparkSession, out_dir: str, name: str, raw_schema: StructType) -> DataFrame:
    """One split output with copies removed."""
    rows = sinks.read_batches(spark, f"{out_dir}/{name}", output_schema(spark, name, raw_schema))
    return sinks.one_per_key(rows, OUTPUT_KEYS[name])
