"""Log split edge cases on small records built here (all made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from shopflow.operators import dau, logs

ARRIVAL = dt.datetime(2025, 6, 1, 12, 0, 0)
COMMON = {"ar": "3", "ba": "B", "ch": "web", "is_new": "1", "md": "M1", "mid": "m1", "os": "iOS", "uid": "7", "vc": "v1"}


def line(**fields) -> str:
    return json.dumps({"common": COMMON, **fields}, ensure_ascii=False)


def frame(spark, lines):
    rows = [(i, 0, ARRIVAL, text) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "log_offset long, topic_partition int, arrival_ts timestamp, line string")


def split(spark, lines):
    records = logs.parse_records(frame(spark, lines))
    return {name: fn(records).collect() for name, fn in [
        ("page", logs.pages), ("display", logs.displays), ("action", logs.actions),
        ("start", logs.starts), ("error", logs.errors), ("reject", logs.rejects)]}


def test_page_with_displays_and_action(spark):
    out = split(spark, [line(page={"page_id": "home", "during_time": 5}, displays=[{"item": 1, "pos_id": 2, "order": 1}, {"item": "x"}],
                             actions=[{"action_id": "a", "ts": 9}], ts=1000)])
    assert [len(out[k]) for k in ("page", "display", "action", "start", "error", "reject")] == [1, 2, 1, 0, 0, 0]
    first = sorted(out["display"], key=lambda r: r["display_seq"])[0]
    assert (first["display_item"], first["display_pos_id"], first["display_order"]) == ("1", "2", "1")
    assert out["action"][0]["action_ts"] == 9 and out["action"][0]["ts"] == 1000


def test_error_record_reaches_only_the_error_output(spark):
    raw = line(page={"page_id": "home"}, displays=[{"item": 1}], err={}, ts=1)
    out = split(spark, [raw, line(start={"entry": "icon"}, err={"error_code": 1}, ts=2)])
    assert len(out["error"]) == 2 and sum(len(out[k]) for k in ("page", "display", "action", "start")) == 0
    err = {r["ts"]: r for r in out["error"]}
    assert err[1]["err"] == "{}" and err[1]["raw"] == raw


def test_null_error_is_no_error(spark):
    out = split(spark, [line(page={"page_id": "home"}, err=None, ts=3)])
    assert len(out["page"]) == 1 and len(out["error"]) == 0


def test_start_without_page_and_displays_without_page(spark):
    out = split(spark, [line(start={"entry": "icon", "loading_time": "250", "open_ad_id": 4}, displays=[{"item": 1}], ts=5)])
    assert len(out["start"]) == 1 and len(out["display"]) == 0
    s = out["start"][0]
    assert (s["loading_time_ms"], s["open_ad_ms"], s["open_ad_id"]) == (250, 0, "4")


def test_during_time_quoted_missing_or_unreadable(spark):
    out = split(spark, [line(page={"page_id": "a", "during_time": "42"}, ts=1), line(page={"page_id": "b"}, ts=2),
                        line(page={"page_id": "c", "during_time": "soon"}, ts=3)])
    assert {r["page_id"]: r["during_time"] for r in out["page"]} == {"a": 42, "b": 0, "c": 0}


def test_rejects_and_their_reasons(spark):
    bad = ["", "not json", '{"common":{"mid":"m1"},"ts":1', line(ts=1).replace('"mid": "m1"', '"mid": ""'),
           json.dumps({"page": {}, "ts": 1}), line(page={}), line(page={}, ts="2025-06-01 00:00:00"), line(page={}, ts=1.5), "[1, 2]"]
    reasons = [r["reason"] for r in sorted(split(spark, bad)["reject"], key=lambda r: r["log_offset"])]
    assert reasons == ["parse", "parse", "parse", "no_common", "no_common", "no_ts", "no_ts", "no_ts", "parse"]


def test_copies_of_a_record_count_once(spark):
    raw = line(page={"page_id": "home"}, displays=[{"item": 1}], ts=10)
    df = spark.createDataFrame([(1, 0, ARRIVAL, raw), (1, 0, ARRIVAL, raw), (2, 0, ARRIVAL, raw)],
                               "log_offset long, topic_partition int, arrival_ts timestamp, line string")
    records = logs.parse_records(df)
    assert logs.pages(records).count() == 2
    assert logs.displays(records).count() == 2
    counts = {r["output"]: r["record_count"] for r in logs.output_counts(records).collect()}
    assert counts == {"page": 2, "display": 2, "action": 0, "start": 0, "error": 0, "reject": 0}


def test_page_json_leaves_out_nulls(spark):
    records = logs.parse_records(frame(spark, [line(page={"page_id": "home"}, ts=10)]))
    value = json.loads(logs.page_json(logs.pages(records)).first()["value"])
    assert value["page_id"] == "home" and value["ts"] == 10 and value["during_time"] == 0
    assert "last_page_id" not in value and "sourceType" not in value


def test_first_entry_per_device_and_day(spark):
    day = 1_749_513_600_000  # 2025-06-10 00:00:00 UTC
    lines = [
        line(page={"page_id": "home"}, ts=day + 15 * 3600_000),
        line(page={"page_id": "home"}, ts=day + 9 * 3600_000 + 600_000),
        line(page={"page_id": "home", "last_page_id": ""}, ts=day + 1000),
        line(page={"page_id": "home"}, ts=day - 1),
        line(page={"page_id": "home"}, ts=day),
    ]
    records = logs.parse_records(frame(spark, lines))
    first = dau.first_entries(dau.session_entries(logs.pages(records)))
    got = sorted((r["dt"].isoformat(), r["hr"], r["ts"]) for r in first.collect())
    assert got == [("2025-06-09", "23", day - 1), ("2025-06-10", "00", day)]
    assert dau.dau_total(first, "2025-06-11").first()["dau_total"] == 0
    assert dau.dau_by_hour(first, "2025-06-11").count() == 0
    realtime = {(r["series"], r["hr"]): r["value"] for r in dau.dau_realtime(first, "2025-06-10").collect()}
    assert realtime == {("dauTotal", None): 1, ("dauTd", "00"): 1, ("dauYd", "23"): 1}


def test_conform_copies_matching_fields_and_defaults_the_rest(spark):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from shopflow.operators.common import conform

    # A page row with only a few fields set, bound to a wider target shape.
    src = spark.createDataFrame([("tablet-7", 4200, "search", 1_750_000_000_000)], "mid string, during_time long, page_id string, ts long")
    target = StructType([StructField("mid", StringType()), StructField("during_time", LongType()), StructField("ts", LongType()),
                         StructField("brand", StringType()), StructField("user_age", LongType())])
    row = conform(src, target).first()
    assert tuple(row) == ("tablet-7", 4200, 1_750_000_000_000, None, 0)
