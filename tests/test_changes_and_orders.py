"""Change routing, dimensions and the order joins on small change streams built here (made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

from shopflow.operators import cdc, dims, orders

T0 = dt.datetime(2025, 6, 1, 0, 0, 0)


def change(seq, table, ctype, data=None, arrival=T0, extra=None):
    env = {"database": "shop", "table": table, "type": ctype, "ts": 1}
    if data is not None:
        env["data"] = data
    env.update(extra or {})
    return (seq, 0, seq, arrival, json.dumps(env))


def frame(spark, rows):
    return spark.createDataFrame(rows, "change_seq long, topic_partition int, log_offset long, arrival_ts timestamp, line string")


def routes(spark, rows):
    return spark.createDataFrame(rows, "table_name string, kind string, added_at timestamp")


def test_op_codes_and_dropped_types(spark):
    rows = [change(1, "t", "insert", {"id": 1}), change(2, "t", "bootstrap-insert", {"id": 2}), change(3, "t", "update", {"id": 1}),
            change(4, "t", "delete", {"id": 1}), change(5, "t", "bootstrap-start", {}), change(6, "t", "INSERT", {"id": 3})]
    got = {r["change_seq"]: r["op"] for r in cdc.classified(cdc.parse_changes(frame(spark, rows))).collect()}
    assert got == {1: "I", 2: "I", 3: "U", 4: "D"}


def test_routing_destinations(spark):
    later = T0 + dt.timedelta(days=1)
    rows = [
        change(1, "order_info", "insert", {"id": 1}),
        change(2, "ORDER_INFO", "update", {"id": 1}),
        change(3, "both", "insert", {"id": 5}),
        change(4, "cart", "insert", {"id": 9}),
        change(5, "cart", "insert", {"id": 10}, arrival=later),
        change(6, "order_info", "insert", None, extra={"payload": {"id": 2}}),
        change(7, "order_info", "bootstrap-complete", {}),
        change(8, "nobody", "insert", {"id": 1}),
        (9, 0, 9, T0, '{"table":"order_info","type":"insert","data":{"id":'),
        change(3, "both", "insert", {"id": 5}),
    ]
    cfg = routes(spark, [("order_info", "fact", None), ("both", "fact", None), ("both", "dim", None), ("both", "dim", None),
                         ("cart", "fact", T0 + dt.timedelta(hours=12))])
    routed = cdc.with_routes(cdc.parse_changes(frame(spark, rows)), cfg)
    got = {r["destination"]: r["changes"] for r in cdc.destination_counts(routed).collect()}
    assert got == {"DWD_ORDER_INFO_I": 1, "unrouted": 3, "DWD_BOTH_I": 1, "DIM:BOTH": 1, "DWD_CART_I": 1, "reject": 2, "dropped": 1}
    facts = {r["change_seq"]: r["topic"] for r in cdc.fact_changes(routed).collect()}
    assert facts == {1: "DWD_ORDER_INFO_I", 3: "DWD_BOTH_I", 5: "DWD_CART_I"}


def test_dimension_snapshot_keeps_highest_seq_and_deletes(spark):
    rows = [change(5, "user_info", "update", {"id": 1, "gender": "F", "birthday": "2000-02-29"}),
            change(3, "user_info", "insert", {"id": "1", "gender": "M", "birthday": "2000-02-29"}),
            change(8, "user_info", "delete", {"id": 2, "gender": "U", "birthday": "0000-00-00"}),
            change(2, "user_info", "insert", {"id": 2, "gender": "M", "birthday": "1990-01-01"})]
    changes = cdc.parse_changes(frame(spark, rows))
    snap = {(r["id"], r["op"], r["change_seq"]) for r in cdc.dimension_snapshot(
        cdc.dimension_changes(cdc.with_routes(changes, routes(spark, [("user_info", "dim", None)])))).collect()}
    assert snap == {("1", "U", 5), ("2", "D", 8)}
    users = {r["user_id"]: r for r in dims.user_dimension(changes, "2023-02-28").collect()}
    assert (users["1"]["gender"], users["1"]["user_age"]) == ("F", 22)
    assert (users["2"]["op"], users["2"]["birthday"], users["2"]["user_age"]) == ("D", None, None)


def header(seq, oid, created, user=1, province=1, arrival=T0):
    return change(seq, "order_info", "insert", {"id": oid, "user_id": user, "province_id": province, "total_amount": "10.50",
                                                "create_time": created}, arrival=arrival)


def line(seq, did, oid, created, arrival=T0):
    return change(seq, "order_detail", "insert", {"id": did, "order_id": oid, "sku_id": 7, "sku_name": "red sea",
                                                  "split_total_amount": 3.25, "sku_num": "2", "create_time": created}, arrival=arrival)


def test_interval_join_bounds_and_orphans(spark):
    rows = [
        header(1, 1, "2025-06-01 12:00:00"),
        line(2, 10, 1, "2025-06-02 12:00:00"),
        line(3, 11, 1, "2025-06-02 12:00:01"),
        line(4, 12, 1, "2025-05-31 12:00:00"),
        line(5, 13, 1, "2025-06-01 11:59:00"),
        line(6, 14, 2, "2025-06-01 12:00:00"),
        line(6, 14, 2, "2025-06-01 12:00:00"),
        header(7, 3, "2025-06-01 23:59:00"),
        line(8, 30, 3, "2025-06-02 00:01:00"),
        header(9, 4, "2025-13-01 00:00:00"),
    ]
    changes = cdc.parse_changes(frame(spark, rows))
    hdr, lns = orders.headers(changes), orders.lines(changes)
    pairs = {r["detail_id"] for r in orders.interval_join(hdr, lns).collect()}
    assert pairs == {10, 12, 13, 30}
    orphans = {r["detail_id"]: r["reason"] for r in orders.orphan_lines(hdr, lns).collect()}
    assert orphans == {11: "out_of_window", 14: "no_header"}
    users = dims.user_dimension(changes, "2025-06-15")
    provinces = dims.province_dimension(changes)
    wide = {r["detail_id"]: r for r in orders.wide(orders.enriched_headers(hdr, users, provinces), lns).collect()}
    assert wide[30]["create_time"] == "2025-06-02 00:01:00"
    assert (wide[30]["create_date"], wide[30]["create_hour"]) == (dt.date(2025, 6, 1), "23")
    assert wide[30]["user_gender"] is None and float(wide[30]["total_amount"]) == 10.5 and wide[30]["sku_num"] == 2
    outer = {(r["order_id"], r["detail_id"], r["has_header"], r["has_line"]) for r in orders.full_outer(hdr, lns).collect()}
    assert (2, 14, False, True) in outer and len(outer) == 6 and not any(r[0] == 4 for r in outer)


def test_as_of_arrival_enrichment(spark):
    rows = [
        change(1, "user_info", "insert", {"id": 1, "gender": "M"}, arrival=T0),
        header(2, 100, "2025-06-01 10:00:00", arrival=T0 + dt.timedelta(hours=1)),
        change(3, "user_info", "update", {"id": 1, "gender": "F"}, arrival=T0 + dt.timedelta(hours=2)),
        header(4, 101, "2025-06-01 12:00:00", arrival=T0 + dt.timedelta(hours=3)),
        header(5, 102, "2025-06-01 12:00:00", user=2, arrival=T0 + dt.timedelta(hours=3)),
    ]
    changes = cdc.parse_changes(frame(spark, rows))
    hdr = orders.header_rows(changes).select("id", "user_id", "arrival_ts")
    got = {r["id"]: (r["user_gender"], r["user_change_seq"]) for r in dims.enrich_user_as_of_arrival(hdr, changes).collect()}
    assert got == {100: ("M", 1), 101: ("F", 3), 102: (None, None)}


def test_as_of_arrival_with_a_hot_user_matches_brute_force(spark):
    import random

    rnd = random.Random(5)
    rows, headers, changes_seen = [], [], []
    seq = 0
    for _ in range(40):
        seq += 1
        user = rnd.choice([1, 1, 1, 2, 3])
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        gender = rnd.choice(["F", "M", "U"])
        rows.append(change(seq, "user_info", rnd.choice(["insert", "update"]), {"id": user, "gender": gender}, arrival=at))
        changes_seen.append((str(user), seq, at, gender))
    for oid in range(100, 400):
        seq += 1
        user = 1 if oid % 3 else rnd.choice([2, 3, 4])
        at = T0 + dt.timedelta(minutes=rnd.randint(0, 600))
        rows.append(header(seq, oid, "2025-06-01 10:00:00", user=user, arrival=at))
        headers.append((oid, str(user), at))
    changes = cdc.parse_changes(frame(spark, rows))
    hdr = orders.header_rows(changes).select("id", "user_id", "arrival_ts")
    got = {r["id"]: (r["user_gender"], r["user_change_seq"]) for r in dims.enrich_user_as_of_arrival(hdr, changes).collect()}
    expected = {}
    for oid, user, at in headers:
        known = [(s, g) for u, s, a, g in changes_seen if u == user and a <= at]
        best = max(known) if known else (None, None)
        expected[oid] = (best[1], best[0])
    assert got == expected
