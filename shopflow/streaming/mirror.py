"""Current rows of every changed table, kept from broker messages that carry no commit sequence.

A row's last message is the one with the latest commit time; equal times are
settled by arrival, offset, partition and text, so that reading order and
repeated messages do not matter. Each micro-batch appends the last message of
each row it changes, and the reader takes the last of those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from shopflow.functions import json as J
from shopflow.operators import cdc
from shopflow.sources import sinks
from shopflow.streaming import trigger_of

MESSAGE_COLUMNS = ["topic_partition", "log_offset", "arrival_ts", "line"]
ROW_KEY = ["table", "id"]
MESSAGE_ORDER = ["commit_ts", "arrival_ts", "log_offset", "topic_partition", "line"]
REJECT_SCHEMA = "topic_partition int, log_offset long, arrival_ts timestamp, line string"
ROW_SCHEMA = f"table string, id string, commit_ts long, op string, {REJECT_SCHEMA}"


def last_messages(rows: DataFrame) -> DataFrame:
    """The last message of each table row; a missing commit time counts as the earliest."""
    last = F.max(F.struct(*MESSAGE_ORDER, "op")).alias("_last")
    return rows.groupBy(*ROW_KEY).agg(last).select(*ROW_KEY, "_last.*")


def write_mirror_batch(batch: DataFrame, batch_id: int, out_dir: str) -> None:
    """Appends the last message of each row in the batch, and the messages that do not parse."""
    changes = cdc.parse_changes(batch)
    usable = changes.where("parsed and op is not null and has_data and data_id is not null")
    sinks.append_batch(last_messages(usable.withColumnRenamed("data_id", "id")), f"{out_dir}/rows", batch_id)
    sinks.append_batch(changes.where("not parsed").select(MESSAGE_COLUMNS), f"{out_dir}/rejects", batch_id)


def start_mirror(messages: DataFrame, out_dir: str, checkpoint_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Starts the job over a stream of messages with ``MESSAGE_COLUMNS``."""
    return (
        messages.select(MESSAGE_COLUMNS).writeStream.foreachBatch(lambda df, bid: write_mirror_batch(df, bid, out_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_of(trigger))
        .start()
    )


def read_mirror(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current rows of every table, without deleted ones; ``data`` is the row as JSON text."""
    last = last_messages(sinks.read_batches(spark, f"{out_dir}/rows", StructType.fromDDL(ROW_SCHEMA))).where("op <> 'D'")
    return J.with_parsed(last, "line", exact="exact").select(*ROW_KEY, "commit_ts", J.compact(F.col("v"), "$.data", F.col("exact")).alias("data"))


def read_rejects(spark: SparkSession, out_dir: str) -> DataFrame:
    """Messages that are no change envelopes, each once."""
    return sinks.read_batches(spark, f"{out_dir}/rejects", StructType.fromDDL(REJECT_SCHEMA)).drop(sinks.BATCH_COLUMN).distinct()
