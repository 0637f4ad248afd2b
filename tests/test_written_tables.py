"""Item dashboards read one day of the written tables; a search reads the rows of its own words."""

from __future__ import annotations

import datetime as dt
import math

from shopflow.plans import day_tables, item_search
from tests.plans import plan_text


def test_sales_queries_scan_one_day_once(spark, sf0001):
    for name in ("item_sales_by_age_band", "item_sales_by_gender", "amount_by_field", "item_hit_total"):
        plan = getattr(item_search, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
        assert plan.count("FileScan") == 1 and "PartitionFilters: [isnotnull(create_date" in plan, name


def test_ranking_reads_words_not_texts(spark, sf0001):
    tables = day_tables.day_tables(spark, sf0001).on("2025-06-10")
    plan = plan_text(item_search._scores(spark, tables, "red 红"))
    assert "sku_name" not in plan and "In(word, [red,红])" in plan
    page = plan_text(item_search.item_detail_page(spark, sf0001))
    assert page.count("change_seq") == 0


def test_scores_by_hand(spark, scratch):
    # Made-up lines: product names, one without words, and one of another day.
    day, names = dt.date(2025, 6, 10), ["Red red box", "red BOX 大", "box", None, "red"]
    lines = [(day, n, name) for n, name in enumerate(names)] + [(dt.date(2025, 6, 11), 9, "red box")]
    wide = spark.createDataFrame(lines, "create_date date, detail_id long, sku_name string")
    tables = day_tables.write_day_tables(wide, f"{scratch}/tables")
    mean = (3 + 3 + 1 + 0 + 1) / 5

    def part(found, times, length):
        return math.log(1 + (5 - found + 0.5) / (found + 0.5)) * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * length / mean))

    expected = {0: 2 * part(3, 2, 3) + part(3, 1, 3), 1: 2 * part(3, 1, 3) + part(3, 1, 3)}
    for given in (tables, day_tables.read_day_tables(spark, f"{scratch}/tables")):
        ranked = item_search.bm25_rank(spark, "", "red Box RED", "2025-06-10", given).orderBy("rank").collect()
        assert [(r.detail_id, r.rank) for r in ranked] == [(0, 1), (1, 2)]
        assert all(math.isclose(r.score, expected[r.detail_id]) for r in ranked)
        assert item_search.bm25_rank(spark, "", "?!", "2025-06-10", given).count() == 0
        assert item_search.bm25_rank(spark, "", "red", "2025-01-01", given).count() == 0


def test_new_changes_give_new_tables(spark, sf0001, scratch):
    raw = spark.read.parquet(f"{sf0001}/db_changes.parquet")
    raw.orderBy("change_seq").limit(raw.count() // 2).write.parquet(f"{scratch}/db_changes.parquet")
    before = day_tables.day_tables(spark, scratch).wide.count()
    assert day_tables.day_tables(spark, scratch).wide.count() == before
    raw.write.mode("append").parquet(f"{scratch}/db_changes.parquet")
    assert day_tables.day_tables(spark, scratch).wide.count() > before
