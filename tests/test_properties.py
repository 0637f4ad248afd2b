"""Properties that must hold on the real tables, whatever their contents."""

from __future__ import annotations

from pyspark.sql import functions as F

from shopflow.plans import daily_actives, orders
from tests.conftest import data_root


def test_approximate_counts_within_bounds(spark):
    base = f"{data_root()}/sf0.1"
    approx = daily_actives.approx_daily_devices(spark, base)
    exact = daily_actives.daily_first_entry(spark, base).groupBy("dt").agg(F.count(F.lit(1)).alias("n"))
    buyers = orders.approx_item_buyers(spark, base)
    exact_buyers = orders.order_wide_join(spark, base).groupBy("sku_id").agg(F.countDistinct("user_id").alias("n"))
    for est, ex, key, col in [(approx, exact, "dt", "approx_devices"), (buyers, exact_buyers, "sku_id", "approx_buyers")]:
        rows = est.join(ex, key, "full_outer").collect()
        assert rows and all(r[col] is not None and r["n"] is not None for r in rows)
        for r in rows:
            if r["n"] < 100:
                assert r[col] == r["n"], r
            assert abs(r[col] - r["n"]) <= 0.05 * r["n"], r


def test_hours_sum_to_the_total_and_stages_shrink(spark, sf001):
    for day in ["2025-06-01", "2025-06-10", "2025-06-14", "2030-01-01"]:
        total = daily_actives.dau_total(spark, sf001, day).first()["dau_total"]
        hours = daily_actives.dau_by_hour(spark, sf001, day).collect()
        assert sum(r["devices"] for r in hours) == total
        realtime = daily_actives.dau_realtime(spark, sf001, day).collect()
        assert [r["value"] for r in realtime if r["series"] == "dauTotal"] == [total]
    for r in daily_actives.dau_stage_counts(spark, sf001).collect():
        assert r["first_rows"] <= r["entry_rows"] <= r["page_rows"]


def test_pairs_are_inside_the_full_outer_pairing(spark, sf001):
    pairs = orders.order_interval_join(spark, sf001).select("order_id", "detail_id")
    outer = orders.order_full_outer(spark, sf001).where("has_header AND has_line").select("order_id", "detail_id")
    assert pairs.subtract(outer).count() == 0
    orphans = orders.orphan_order_lines(spark, sf001).select("detail_id")
    lines = orders.order_line_inserts(spark, sf001).select("detail_id")
    assert pairs.select("detail_id").union(orphans).distinct().count() == lines.count()
