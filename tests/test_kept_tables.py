"""Snapshots, the table mirror, dimension versions and the daily report on small tables with expected rows. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from shopflow.operators import history, reports
from shopflow.streaming import mirror

NOON = dt.datetime(2025, 6, 10, 12)


def test_mirror_takes_the_last_message(spark, scratch):
    def message(offset, kind, ts, data, late=0, table="shop"):
        ts = "" if ts is None else f'"ts":{ts},'
        return (0, offset, NOON + dt.timedelta(seconds=late), f'{{"table":"{table}","type":"{kind}",{ts}"data":{data}}}')

    rows = [
        message(1, "insert", 10, '{"id":1,"v":"old"}'), message(2, "update", 12, '{"id":"1","v":"new"}'), message(3, "update", 11, '{"id":1,"v":"late"}'),
        message(4, "insert", None, '{"id":2,"v":1}'), message(5, "insert", 5, '{"id":3}'), message(6, "delete", 5, '{"id":3}'),
        message(7, "update", 7, '{"id":4,"v":"b"}', late=9), message(8, "update", 7, '{"id":4,"v":"a"}'),
        message(9, "insert", 1, '{"id":1}', table="SHOP"), message(10, "insert", 1, '{"v":1}'), (0, 11, NOON, '{"table":'),
    ]
    batches = [rows[6:], rows[:6], rows[:8], rows[10:]]
    for number, batch in enumerate(batches):
        mirror.write_mirror_batch(spark.createDataFrame(batch, mirror.REJECT_SCHEMA), number, scratch)
    found = sorted(tuple(r) for r in mirror.read_mirror(spark, scratch).collect())
    assert found == [
        ("SHOP", "1", 1, '{"id":1}'), ("shop", "1", 12, '{"id":"1","v":"new"}'), ("shop", "2", None, '{"id":2,"v":1}'),
        ("shop", "4", 7, '{"id":4,"v":"b"}'),
    ]
    assert [r["log_offset"] for r in mirror.read_rejects(spark, scratch).collect()] == [11]


def test_late_change_corrects_written_versions(spark, monkeypatch):
    schema = "source string, table string, id string, change_seq long, op string, valid_from long, data string"
    changes = [
        ("shop", "t", "1", 1, "I", 10, "a"), ("shop", "t", "1", 5, "D", 50, "a"), ("shop", "t", "1", 9, "I", None, "b"),
        ("shop", "t", "2", 2, "I", 20, "c"), ("members", "t", "1", 2, "U", 30, "d"),
    ]
    late = [("shop", "t", "1", 3, "U", 30, "z"), ("shop", "t", "1", 10, "U", 90, "b"), changes[0]]

    def versions(rows):
        return {(r["source"], r["id"], r["change_seq"]): (r["valid_to"], r["is_current"]) for r in rows.collect()}

    for run in (2, 100_000):
        monkeypatch.setattr(history, "CHANGE_RUN", run)
        written = history.dimension_versions(spark.createDataFrame(changes, schema))
        assert versions(written) == {
            ("shop", "1", 1): (50, False), ("shop", "1", 5): (None, False), ("shop", "1", 9): (None, True),
            ("shop", "2", 2): (None, True), ("members", "1", 2): (None, True),
        }
        corrected = versions(history.dimension_versions(written.select(history.CHANGE_COLUMNS).union(spark.createDataFrame(late, schema))))
        assert corrected == versions(written) | {
            ("shop", "1", 1): (30, False), ("shop", "1", 3): (50, False), ("shop", "1", 9): (90, False), ("shop", "1", 10): (None, True)}


def test_daily_report(spark):
    first, second, third = (NOON.date() + dt.timedelta(days=n) for n in range(3))
    actives = spark.createDataFrame(
        [(first, "a", "1"), (first, "b", "1"), (first, "c", None), (second, "a", "0"), (None, "a", "1")], "dt date, mid string, user_id string")
    wide = spark.createDataFrame(
        [(first, 1, 1, Decimal(5)), (first, 1, 1, Decimal(6)), (first, 2, 7, None), (third, 3, 0, None)],
        "create_date date, order_id long, user_id long, split_total_amount decimal(16,2)")
    expected = [(first, 3, 1, 3, 2, 2, 1, 11), (second, 1, 1, 0, 0, 0, 0, 0), (third, 0, 0, 1, 1, 1, 0, 0)]
    assert sorted(tuple(r) for r in reports.daily_shop_report(actives, wide).collect()) == expected
    for day, row in zip((first, second, third), expected):
        assert [tuple(r) for r in reports.daily_shop_report(actives, wide, day.isoformat()).collect()] == [row]
    assert reports.daily_shop_report(actives, wide, "2024-01-01").count() == 0
