"""Visits, late changes and order checks on small tables with expected rows written by hand. All rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from shopflow.operators import insights

NOON = dt.datetime(2025, 6, 10, 12)


@pytest.mark.parametrize("run", [2, 10_000])
def test_visits_number_on_across_runs(spark, monkeypatch, run):
    monkeypatch.setattr(insights, "VISIT_RUN_MS", run)
    pages = spark.createDataFrame([
        ("a", 1, 0, 9, "cart", "home", 5), ("a", 2, 0, 1, None, "home", 5), ("a", 2, 0, 2, "", "list", None), ("a", 7, 0, 0, "list", None, 1),
        ("a", 9, 1, 0, None, "item", 2), ("b", 4, 0, 3, None, "home", None),
    ], "mid string, ts long, topic_partition int, log_offset long, last_page_id string, page_id string, during_time long")
    rows = sorted(tuple(r) for r in insights.device_visits(pages).collect())
    assert rows == [
        ("a", 0, 1, 1, 1, 5, "home", "home"), ("a", 1, 2, 7, 3, 6, "home", None), ("a", 2, 9, 9, 1, 2, "item", "item"),
        ("b", 1, 4, 4, 1, None, "home", "home"),
    ]


@pytest.mark.parametrize("run", [1, 100_000])
def test_late_changes_look_past_runs(spark, monkeypatch, run):
    monkeypatch.setattr(insights, "CHANGE_RUN", run)
    # Change number and seconds after noon: 1 comes 50 s after 3, 2 and 4 come at the same time as a later one.
    arrivals = [("x", 1, 60), ("x", 2, 10), ("x", 3, 10), ("x", 4, 70), ("x", 5, 70), ("y", 1, 500), ("x", 1, 60)]
    changes = spark.createDataFrame(
        [("shop", "t", "I", True, i, n, NOON + dt.timedelta(seconds=s)) for i, n, s in arrivals],
        "source string, table string, op string, has_data boolean, data_id string, change_seq long, arrival_ts timestamp")
    assert [tuple(r) for r in insights.late_changes(changes).collect()] == [(NOON.date(), "t", 6, 1, 50)]


def test_order_gaps(spark):
    money = "decimal(16,2)"
    headers = spark.createDataFrame([(1, Decimal(30), Decimal(5), Decimal(1)), (2, Decimal(8), Decimal(0), Decimal(0))],
                                    f"id long, total_amount {money}, feight_fee {money}, feight_fee_reduce {money}")
    lines = spark.createDataFrame([(1, Decimal(20)), (1, Decimal(6)), (3, Decimal(4))], f"order_id long, split_total_amount {money}")
    payments = spark.createDataFrame([(1, Decimal(29))], f"order_id long, total_amount {money}")
    snapshot = spark.createDataFrame([(1, "1002"), (9, "1001")], "id long, order_status string")
    rows = sorted(tuple(r) for r in insights.reconcile_orders(headers, lines, payments, snapshot).collect())
    assert rows == [(1, True, "1002", 26, 29, 0, 1), (2, True, None, 0, 0, 8, 8), (3, False, None, 4, 0, None, None)]
