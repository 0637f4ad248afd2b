"""Search and message queries checked against plain Python over the same tables."""

from __future__ import annotations

import json

import pytest
import regex

from shopflow.plans import app_log, films, item_search, orders
from shopflow.sources.tables import read_table
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]

TOKEN = regex.compile(r"\p{Han}|[\p{L}\p{N}--\p{Han}]+", regex.V1)
WORD = regex.compile(r"[\p{L}\p{N}--\p{Han}]+", regex.V1)


def tokens(text):
    return TOKEN.findall((text or "").lower())


def highlight(text, q):
    """Wraps Han query characters anywhere and whole word runs equal to a word token."""
    qs = set(q)
    out, i = [], 0
    while i < len(text):
        ch = text[i]
        if regex.match(r"\p{Han}", ch, regex.V1):
            out.append(f"<em>{ch}</em>" if ch.lower() in qs else ch)
            i += 1
            continue
        m = WORD.match(text, i)
        if m:
            run = m.group(0)
            out.append(f"<em>{run}</em>" if run.lower() in qs else run)
            i = m.end()
        else:
            out.append(ch)
            i += 1
    return "".join(out)


@pytest.mark.parametrize("scale", SCALES)
def test_film_filtered_search_by_brute_force(spark, scale):
    sf001 = f"{data_root()}/{scale}"
    rows = read_table(spark, sf001, "films").collect()
    for text, min_score, size in [("red sea", 5.0, 1), ("红 night", 3.0, 4), ("!!", 0.0, 2)]:
        q = tokens(text)
        hits = [r for r in rows if r["doubanScore"] is not None and r["doubanScore"] >= min_score and set(q) & set(tokens(r["name"]))]
        hits.sort(key=lambda r: (-r["doubanScore"], r["id"]))
        expected = [(i + 1, r["id"], highlight(r["name"], q), len(hits)) for i, r in enumerate(hits[:size])]
        got = [(r["position"], r["id"], r["highlighted"], r["total"])
               for r in films.film_filtered_search(spark, sf001, text, min_score, size).orderBy("position").collect()]
        assert got == expected, text


@pytest.mark.parametrize("scale", SCALES)
def test_highlight_matches_by_brute_force(spark, scale):
    sf001 = f"{data_root()}/{scale}"
    for q in ["red", "手机 pro", "RED 8gb"]:
        qt = tokens(q)
        lines = orders.order_line_inserts(spark, sf001).select("detail_id", "sku_name").collect()
        expected = {r["detail_id"]: highlight(r["sku_name"], qt) for r in lines if qt and set(qt) <= set(tokens(r["sku_name"]))}
        got = {r["detail_id"]: r["highlighted"] for r in item_search.highlight_matches(spark, sf001, q).collect()}
        assert got == expected, q


@pytest.mark.parametrize("scale", SCALES)
def test_keyed_messages_carry_the_page_rows(spark, scale):
    sf001 = f"{data_root()}/{scale}"
    pages = {(r["topic_partition"], r["log_offset"]): r.asDict() for r in app_log.log_pages(spark, sf001).collect()}
    msgs = app_log.keyed_json_sink(spark, sf001).collect()
    assert len(msgs) == len(pages)
    for m in msgs:
        page = pages[(m["topic_partition"], m["log_offset"])]
        assert m["topic"] == "DWD_PAGE_LOG_TOPIC" and m["key"] == page["mid"]
        fields = {k: v for k, v in page.items() if k not in ("topic_partition", "log_offset") and v is not None}
        assert json.loads(m["value"]) == fields
