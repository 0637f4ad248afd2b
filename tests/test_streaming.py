"""Streaming jobs equal their batch answers in any batching, and survive restarts and replays."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Window
from pyspark.sql import functions as F

from shopflow.operators import dims, logs
from shopflow.plans import app_log, changes
from shopflow.sources.tables import read_table
from shopflow.streaming import  log_split
from tests.compare import diff, rows_of_spark

ONCE = {"availableNow": True}


def slices(df, folder: str, parts: int, order_col: str | None = None, seed: int = 11) -> str:
    """Writes ``df`` as ``parts`` files: in ``order_col`` order, or shuffled."""
    if order_col:
        ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col)))
    else:
        ranked = df.withColumn("_slice", (F.rand(seed) * parts).cast("int"))
    for i in range(parts + 1):
        part = ranked.where(F.col("_slice") == i).drop("_slice")
        part.coalesce(1).write.mode("append").parquet(f"{folder}/part-{i:03d}")
    return folder


def run(query) -> None:
    query.awaitTermination()
    assert query.exception() is None


def same(a, b) -> None:
    only_a, only_b = diff(rows_of_spark(a), rows_of_spark(b.select(*a.columns)))
    assert not only_a and not only_b, (only_a, only_b)


def test_log_split_stream_equals_batch_and_ignores_replays(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "app_log")
    src = slices(raw, f"{scratch}/src", 4)
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    run(log_split.start_log_split(spark, f"{src}/*", out, ck, ONCE, max_files_per_trigger=1))
    records = logs.parse_records(raw)
    for name, fn in log_split.OUTPUT_FUNCTIONS.items():
        same(log_split.read_output(spark, out, name, raw.schema), fn(records))
    # Restart: nothing new to read, nothing written twice.
    run(log_split.start_log_split(spark, f"{src}/*", out, ck, ONCE))
    # The source re-delivers a block of records already read.
    raw.limit(40).write.parquet(f"{src}/part-replay")
    run(log_split.start_log_split(spark, f"{src}/*", out, ck, ONCE))
    counts = {r["output"]: r["record_count"] for r in app_log.split_counts(spark, sf0001).collect()}
    for name in log_split.OUTPUT_FUNCTIONS:
        assert log_split.read_output(spark, out, name, raw.schema).count() == counts[name]


def test_same_batch_written_twice_changes_nothing(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "app_log")
    out = f"{scratch}/out"
    log_split.write_split_batch(raw, 3, out)
    before = {n: rows_of_spark(log_split.read_output(spark, out, n, raw.schema)) for n in log_split.OUTPUT_FUNCTIONS}
    log_split.write_split_batch(raw, 3, out)
    for name, rows in before.items():
        assert sorted(rows_of_spark(log_split.read_output(spark, out, name, raw.schema)), key=repr) == sorted(rows, key=repr)


def test_command_line_job_runs_once(spark, sf0001, scratch):
    from shopflow import jobs

    jobs.main(["split-logs", "--base", sf0001, "--out", f"{scratch}/out", "--checkpoint", f"{scratch}/ck", "--once"])
    raw = read_table(spark, sf0001, "app_log")
    counts = {r["output"]: r["record_count"] for r in app_log.split_counts(spark, sf0001).collect()}
    assert log_split.read_output(spark, f"{scratch}/out", "page", raw.schema).count() == counts["page"]
