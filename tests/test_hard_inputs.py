"""Valid but extreme or damaged input, and replays under changed settings. All records are made up."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shopflow.operators import cdc, keyed, logs, reports, search
from shopflow.operators.common import number_rows, top_rows
from tests.test_search import scores

LOG = "topic_partition int, log_offset long, arrival_ts timestamp, line string"
ARRIVAL = dt.datetime(2025, 6, 10, 12)


def log_rows(spark, lines):
    return spark.createDataFrame([(0, i, ARRIVAL, line) for i, line in enumerate(lines)], LOG)


def page(ts: int) -> str:
    return json.dumps({"common": {"mid": "m"}, "page": {"page_id": "home"}, "ts": ts})


def test_text_after_the_object_makes_a_reject(spark):
    good = page(1_750_000_000_000)
    lines = [good, f" {good}\n", good + " x", good + good, good + ',{"a":1}', good + '{"common":', good[:-1], "", None, "[1]", "7"]
    rows = {r.log_offset: r.valid for r in logs.parse_records(log_rows(spark, lines)).select("log_offset", "valid").collect()}
    assert [i for i, ok in rows.items() if ok] == [0, 1]


def test_event_times_far_out_keep_the_query_alive(spark):
    stamps = [1_750_000_000_000, 1_750_000_000_000_000_000, -(1 << 63) + 1, (1 << 63) - 1]
    records = logs.parse_records(log_rows(spark, [page(t) for t in stamps]))
    late = reports.late_arrivals(records.where("valid")).collect()
    assert [(r.records, r.early) for r in late] == [(4, 3)]
    from shopflow.functions.time import epoch_ms_date

    days = [r.d for r in records.orderBy("log_offset").select(epoch_ms_date(F.col("ts")).alias("d")).collect()]
    assert days == [dt.date(2025, 6, 15), None, None, None]


def test_query_without_tokens_finds_nothing(spark):
    lines = spark.createDataFrame([(1, "red phone")], "detail_id long, sku_name string")
    for q in ("!!!", "", None):
        assert scores(lines, search.query_token_list(spark, q)).count() == 0


def test_rows_are_numbered_without_gaps_beside_other_columns(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.col("id").alias("extra"), F.lit("x").alias("more"))
    numbered = number_rows(rows, [F.asc("k")], "n")
    assert numbered.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 1_000_000, 1_000_000)
    deep = top_rows(rows, [F.asc("k")], 500_001, 3, "n")
    expected = sorted(i * 7919 % 1_000_003 for i in range(1_000_000))[500_000:500_003]
    assert [(r.n, r.k) for r in deep.orderBy("n").collect()] == list(zip(range(500_001, 500_004), expected))


def test_unreadable_score_keeps_the_old_one(spark):
    docs = spark.createDataFrame([("a", "n", 5.0, None)], "id string, name string, doubanScore double, actorList array<struct<id:bigint,name:string>>")
    writes = spark.createDataFrame([(1, "update", "a", '{"doubanScore": "n/a", "name": "new"}')], "write_seq long, op string, doc_id string, doc string")
    assert [(r.name, r.doubanScore) for r in keyed.update_by_id(docs, writes).collect()] == [("new", 5.0)]
    assert [(r.name, r.doubanScore) for r in keyed.apply_writes(docs, writes).collect()] == [("new", 5.0)]


def test_changes_straight_from_a_broker(spark):
    line = json.dumps({"table": "user_info", "type": "insert", "ts": 1, "data": {"id": 1}})
    parsed = cdc.parse_changes(spark.createDataFrame([(p, o, ARRIVAL, line) for p in (0, 1) for o in (5, 6)], LOG))
    rows = parsed.orderBy("change_seq").select("log_offset", "topic_partition", "parsed", "change_seq").collect()
    assert [(r.log_offset, r.topic_partition) for r in rows] == [(5, 0), (5, 1), (6, 0), (6, 1)]
    assert all(r.parsed for r in rows) and len({r.change_seq for r in rows}) == 4
