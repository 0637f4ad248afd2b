"""Column functions: tokens, matching, highlighting, UTC day/hour and ages."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopflow.functions import text as T
from shopflow.functions import time as TM


def one(spark, expr):
    return spark.range(1).select(expr.alias("x")).first()["x"]


def test_tokenize_mixes_han_characters_and_words(spark):
    got = one(spark, T.tokenize(F.lit("Lumo X10 游戏手机 RED")))
    assert got == ["lumo", "x10", "游", "戏", "手", "机", "red"]


def test_tokenize_full_width_letters_and_punctuation(spark):
    assert one(spark, T.tokenize(F.lit("Ｘ27，RED-sea!!"))) == ["ｘ27", "red", "sea"]
    assert one(spark, T.tokenize(F.lit("  ,.;  "))) == []
    assert one(spark, T.tokenize(F.lit(None).cast("string"))) == []


def test_match_all_and_any(spark):
    rows = spark.createDataFrame([("Sea, RED",), ("red sky",), ("reddish",), (None,)], "name string")
    q = T.query_tokens("red sea")
    toks = T.tokenize(F.col("name"))
    got = {r["name"]: (r["all"], r["any"]) for r in rows.select("name", T.match_all(toks, q).alias("all"), T.match_any(toks, q).alias("any")).collect()}
    assert got == {"Sea, RED": (True, True), "red sky": (False, True), "reddish": (False, False), None: (False, False)}


def test_query_without_tokens_matches_nothing(spark):
    q = T.query_tokens("!!! ...")
    assert one(spark, T.match_all(T.tokenize(F.lit("anything")), q)) is False
    assert one(spark, T.match_any(T.tokenize(F.lit("anything")), q)) is False


def test_highlight_han_and_words(spark):
    got = one(spark, T.highlight(F.lit("小米10 游戏手机 Red reddish RED"), T.query_tokens("小米手机 red")))
    assert got == "<em>小</em><em>米</em>10 游戏<em>手</em><em>机</em> <em>Red</em> reddish <em>RED</em>"


def test_highlight_without_tokens_keeps_text(spark):
    assert one(spark, T.highlight(F.lit("a b"), T.query_tokens("!!"))) == "a b"


@settings(max_examples=30, deadline=None)
@given(st.text(alphabet="abcRED 红海山, 1-x", max_size=30), st.sampled_from(["red", "红 a", "x1", "海山 c"]))
def test_removing_tags_gives_the_text_back(spark, text, query):
    got = one(spark, T.highlight(F.lit(text), T.query_tokens(query)))
    assert re.sub("</?em>", "", got) == text


def test_epoch_day_hour_ignores_session_zone(spark):
    cases = [(0, "1970-01-01", "00"), (-1, "1969-12-31", "23"), (1748736396428, "2025-06-01", "00"), (1749599999999, "2025-06-10", "23")]
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Shanghai", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            for ms, day, hour in cases:
                got = spark.range(1).select(TM.epoch_ms_date(F.lit(ms)).alias("d"), TM.epoch_ms_hour(F.lit(ms)).alias("h")).first()
                assert (got["d"].isoformat(), got["h"]) == (day, hour)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_text_day_hour_and_utc_instant(spark):
    df = spark.createDataFrame(
        [("2025-06-01 23:59:59",), ("2025-02-30 10:00:00",), ("2025-06-01 24:00:00",), ("2025-6-1 01:02:03",), ("",), (None,)],
        "t string",
    )
    rows = df.select("t", TM.text_date(F.col("t")).alias("d"), TM.text_hour(F.col("t")).alias("h"), TM.utc_text_timestamp(F.col("t")).alias("ts")).collect()
    got = {r["t"]: (r["d"], r["h"]) for r in rows}
    assert got["2025-06-01 23:59:59"] == (dt.date(2025, 6, 1), "23")
    for bad in ("2025-02-30 10:00:00", "2025-06-01 24:00:00", "2025-6-1 01:02:03", "", None):
        assert got[bad] == (None, None)
    ts = [r["ts"] for r in rows if r["t"] == "2025-06-01 23:59:59"][0]
    assert ts == dt.datetime(2025, 6, 1, 23, 59, 59)


def test_age_in_completed_years(spark):
    cases = [
        ("2000-02-29", "2023-02-28", 22),
        ("2000-02-29", "2023-03-01", 23),
        ("2000-02-29", "2024-02-29", 24),
        ("1976-03-22", "2025-03-21", 48),
        ("1976-03-22", "2025-03-22", 49),
        ("2030-05-01", "2025-06-15", -5),
    ]
    for born, as_of, age in cases:
        got = one(spark, TM.age_years(F.lit(born).cast("date"), F.lit(as_of).cast("date")))
        assert got == age, (born, as_of)
