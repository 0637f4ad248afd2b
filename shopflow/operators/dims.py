"""User and province dimensions from the change stream, and fact enrichment.

A dimension row is the change with the highest ``change_seq`` for its id,
whatever the arrival order (repeated deliveries of a change leave that
maximum unchanged, so they need no separate pass); a row whose last change is a delete stays, so a
fact referring to it still finds its attributes. Facts join dimensions on
the id as text (ids are numbers in some streams and text in others). Joins
are left joins: a fact with an unknown or null key keeps its row with null
attributes. No broadcast hint is given for users, which grow with the shop;
adaptive execution switches to a broadcast join when a side is measured
small at run time and splits a hot key's partition when one is skewed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import age_years
from shopflow.operators.cdc import table_changes
from shopflow.operators.common import latest_by, running

# Seconds of a user's orders and changes that one window task covers.
ARRIVAL_RUN_S = 3600
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"


def _as_of(as_of) -> Column:
    return as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")


def parse_birthday(text: Column) -> Column:
    """A 'yyyy-MM-dd' birthday as a date; null if absent or not a real date."""
    ok = F.coalesce(text.rlike(DATE_TEXT), F.lit(False))
    return F.when(ok, F.try_to_date(text, "yyyy-MM-dd"))


def user_dimension(changes: DataFrame, as_of) -> DataFrame:
    """Current user attributes with the age in completed years as of ``as_of``."""
    v = F.col("v")
    rows = (
        table_changes(changes, "user_info")
        .select(
            F.col("data_id").alias("user_id"),
            "change_seq",
            "op",
            J.text(v, "$.data.gender").alias("gender"),
            J.text(v, "$.data.birthday").alias("birthday_text"),
        )
    )
    latest = latest_by(rows, ["user_id"], "change_seq", ["op", "gender", "birthday_text"])
    birthday = parse_birthday(F.col("birthday_text"))
    return latest.select(
        "user_id",
        "gender",
        birthday.alias("birthday"),
        age_years(birthday, _as_of(as_of)).alias("user_age"),
        "op",
        "change_seq",
    )


def province_dimension(changes: DataFrame) -> DataFrame:
    """Current province name and codes per province id."""
    v = F.col("v")
    rows = (
        table_changes(changes, "base_province")
        .select(
            F.col("data_id").alias("province_id"),
            "change_seq",
            J.text(v, "$.data.name").alias("province_name"),
            J.text(v, "$.data.iso_code").alias("iso_code"),
            J.text(v, "$.data.iso_3166_2").alias("iso_3166_2"),
            J.text(v, "$.data.area_code").alias("area_code"),
        )
    )
    latest = latest_by(rows, ["province_id"], "change_seq", ["province_name", "iso_code", "iso_3166_2", "area_code"])
    return latest.select("province_id", "province_name", "iso_code", "iso_3166_2", "area_code", "change_seq")


def from_snapshot(snapshot: DataFrame, as_of) -> tuple[DataFrame, DataFrame]:
    """Users and provinces from a dimension table of (table, id, op, change_seq, data) rows.

    That table already holds one row per record (the routing job keeps it),
    so a streaming job can re-read it every micro-batch without going back
    to the change history; only the small ``data`` texts are parsed.
    """
    rows = J.with_parsed(snapshot.where(F.col("table").isin("user_info", "base_province")), "data")
    v = F.col("v")
    users = rows.where(F.col("table") == "user_info")
    birthday = parse_birthday(J.text(v, "$.birthday"))
    user_rows = users.select(
        F.col("id").alias("user_id"),
        J.text(v, "$.gender").alias("gender"),
        birthday.alias("birthday"),
        age_years(birthday, _as_of(as_of)).alias("user_age"),
        "op",
        "change_seq",
    )
    province_rows = rows.where(F.col("table") == "base_province").select(
        F.col("id").alias("province_id"),
        J.text(v, "$.name").alias("province_name"),
        J.text(v, "$.iso_code").alias("iso_code"),
        J.text(v, "$.iso_3166_2").alias("iso_3166_2"),
        J.text(v, "$.area_code").alias("area_code"),
        "change_seq",
    )
    return user_rows, province_rows


def enrich_user(facts: DataFrame, users: DataFrame, key: str = "user_id") -> DataFrame:
    """Adds ``user_gender`` and ``user_age`` of the user whose id equals ``key`` as text."""
    u = users.select(
        F.col("user_id").alias("_user_key"), F.col("gender").alias("user_gender"), F.col("user_age")
    )
    joined = facts.join(u, F.col(key).cast("string") == F.col("_user_key"), "left")
    return joined.drop("_user_key")


def enrich_province(facts: DataFrame, provinces: DataFrame, key: str = "province_id", wide_names: bool = True) -> DataFrame:
    """Adds the province name and codes of the province whose id equals ``key`` as text.

    ``wide_names`` picks the column names of the wide order table
    (``province_3166_2_code``); otherwise those of the daily-actives table
    (``province_3166_2``).
    """
    code_3166 = "province_3166_2_code" if wide_names else "province_3166_2"
    p = provinces.select(
        F.col("province_id").alias("_province_key"),
        "province_name",
        F.col("area_code").alias("province_area_code"),
        F.col("iso_3166_2").alias(code_3166),
        F.col("iso_code").alias("province_iso_code"),
    )
    joined = facts.join(p, F.col(key).cast("string") == F.col("_province_key"), "left")
    return joined.drop("_province_key")


def enrich_user_as_of_arrival(headers: DataFrame, changes: DataFrame) -> DataFrame:
    """Per header (id, user_id), the user's gender as known when the header arrived.

    Among the user's changes that arrived at or before the header, the one
    with the highest ``change_seq`` wins; later changes never revise a row.
    Headers and user changes are merged into one time line per user and a
    running maximum is carried along it, in stretches of ``ARRIVAL_RUN_S``, so
    that a user with a large share of all orders does not land in one task.
    """
    change = F.struct("change_seq", J.text(F.col("v"), "$.data.gender").alias("gender"))
    no_id = F.lit(None).cast("long")
    user_rows = table_changes(changes, "user_info").where("data_id IS NOT NULL").select(
        F.col("data_id").alias("user_key"), "arrival_ts", F.lit(0).alias("_side"), change.alias("_change"), no_id.alias("id"), no_id.alias("user_id"))
    hdr = headers.select(
        F.coalesce(F.col("user_id").cast("string"), F.lit("no user")).alias("user_key"), "arrival_ts", F.lit(1).alias("_side"),
        F.lit(None).cast("struct<change_seq:bigint,gender:string>").alias("_change"), "id", F.col("user_id").cast("long").alias("user_id"))
    known = running(
        user_rows.unionByName(hdr), ["user_key"], F.floor(F.unix_seconds("arrival_ts") / ARRIVAL_RUN_S),
        [F.col(c) for c in ("arrival_ts", "_side", "id")], F.col("_change"), F.max, F.greatest, "_known")
    return known.where(F.col("_side") == 1).select(
        "id", "user_id", F.col("_known.gender").alias("user_gender"), F.col("_known.change_seq").alias("user_change_seq"))
