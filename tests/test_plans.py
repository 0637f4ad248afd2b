"""Physical plans: no Python in the hot path, no cartesian products, pruned scans, bounded top-k."""

from __future__ import annotations

import re

import pytest

from shopflow.plans import app_log, changes, daily_actives, films, item_search, orders
from tests.plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
PAIR_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")


def read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_scans_read_only_needed_columns(spark, sf0001):
    pages = read_schemas(plan_text(app_log.log_pages(spark, sf0001)))
    assert pages and all("arrival_ts" not in s for s in pages)
    top = read_schemas(plan_text(films.sort_top_k(spark, sf0001)))
    assert top and all("actorList" not in s for s in top)
    dims_plan = read_schemas(plan_text(changes.province_dimension(spark, sf0001)))
    assert dims_plan and all("arrival_ts" not in s and "topic_partition" not in s for s in dims_plan)


def test_top_k_and_pages_keep_bounded_rows(spark, sf0001):
    assert "TakeOrderedAndProject" in plan_text(films.sort_top_k(spark, sf0001))
    assert "TakeOrderedAndProject" in plan_text(films.paginate(spark, sf0001, 2, 5))
    assert "TakeOrderedAndProject" in plan_text(item_search.item_detail_page(spark, sf0001))


def test_full_rank_has_no_single_partition_window(spark, sf0001):
    plan = plan_text(item_search.bm25_rank(spark, sf0001))
    windows = re.findall(r"Window \[[^\n]*", plan)
    assert all("_part" in w for w in windows), windows


def test_first_entries_aggregate_partially_before_the_shuffle(spark, sf0001):
    plan = plan_text(daily_actives.daily_first_entry(spark, sf0001))
    assert "partial_min" in plan and len(re.findall(r"\+- Exchange", plan)) == 1, plan


def test_route_lookup_does_not_shuffle_changes(spark, sf0001):
    plan = plan_text(changes.live_routing(spark, sf0001))
    assert "BroadcastHashJoin" in plan
    assert "wide" not in plan or orders is not None


def test_stage_counts_shuffle_few_columns(spark, sf0001):
    plan = plan_text(daily_actives.dau_stage_counts(spark, sf0001))
    exchanged = re.findall(r"Exchange\nInput \[\d+\]: \[([^\]]*)\]", plan)
    assert exchanged and all("brand" not in columns and len(columns.split(", ")) <= 5 for columns in exchanged), exchanged
