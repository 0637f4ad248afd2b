"""A collection stored in parts: small writes leave most files alone and give the same documents."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shopflow.operators import keyed
from shopflow.sources.collection import StoredCollection
from shopflow.sources.tables import read_table
from tests.compare import diff, rows_of_spark

REQUEST = "write_seq long, op string, doc_id string, doc string"


def folders(path: str) -> dict[str, int]:
    """Versions of each part on disk."""
    return {p.name: len(list(p.glob("version=*"))) for p in Path(path, "documents").glob("part=*")}


def test_ten_writes_touch_ten_folders_at_most(spark, scratch):
    docs = spark.range(5000).select(
        F.concat(F.lit("f"), "id").alias("id"), F.lit("film").alias("name"), F.lit(5.0).alias("doubanScore"),
        F.expr("cast(null as array<struct<id:bigint,name:string>>)").alias("actorList"))
    stored = StoredCollection.create(docs, f"{scratch}/films", 64)
    before = folders(stored.path)
    assert len(before) == 64 and set(before.values()) == {1}
    requests = [(n, "update", f"f{n}", '{"name":"new"}') for n in range(7)] + [
        (7, "delete", "f100", None), (8, "create", None, '{"name":"made"}'), (9, "index", "g1", '{"name":"put"}'), (10, "update", "none", '{"name":"x"}')]
    writes = spark.createDataFrame(requests, REQUEST)
    touched = stored.apply(writes)
    after = folders(stored.path)
    assert {p for p in after if after[p] > 1} <= {f"part={p}" for p in touched} and len(touched) <= 11
    expected = keyed.apply_writes(docs, writes).where("not created").select(*keyed.COLUMNS)
    found = stored.read()
    assert found.where("id like 'auto-%' and name = 'made'").count() == 1
    assert diff(rows_of_spark(found.where("id not like 'auto-%'")), rows_of_spark(expected)) == ([], [])
    assert [r.name for r in stored.get("g1").collect()] == ["put"] and stored.get("f100").count() == 0


def test_emptied_parts_and_stopped_writes(spark, scratch, monkeypatch):
    docs = spark.createDataFrame([("a", "one", 1.0, None), ("b", "two", None, None)], "id string, name string, doubanScore double, actorList array<struct<id:bigint,name:string>>")
    stored = StoredCollection.create(docs, f"{scratch}/films", 5)
    delete = spark.createDataFrame([(1, "delete", "a", None)], REQUEST)
    with monkeypatch.context() as stopped:
        # The list of versions cannot be written: the batch must not show.
        stopped.setattr(type(spark), "createDataFrame", lambda *_: (_ for _ in ()).throw(OSError("disk lost")))
        with pytest.raises(OSError, match="disk lost"):
            stored.apply(delete)
    assert sorted(r.id for r in stored.read().collect()) == ["a", "b"]
    stored.apply(delete)
    assert [r.id for r in stored.read().collect()] == ["b"]
    stored.apply(spark.createDataFrame([(1, "delete", "b", None)], REQUEST))
    assert stored.read().count() == 0 and stored.apply(delete.where("false")) == []
    nothing = StoredCollection.create(docs.where("false"), f"{scratch}/none")
    nothing.apply(spark.createDataFrame([(1, "index", "c", '{"name":"put"}')], REQUEST))
    assert [tuple(r)[:2] for r in nothing.read().collect()] == [("c", "put")]


def test_days_add_up_to_all_writes(spark, sf0001, scratch):
    films, writes = read_table(spark, sf0001, "films"), read_table(spark, sf0001, "film_writes")
    stored = StoredCollection.create(films, f"{scratch}/films", 8)
    half = writes.agg(F.expr("percentile_approx(write_seq, 0.5)")).first()[0]
    for part in (writes.where(F.col("write_seq") <= half), writes.where(F.col("write_seq") > half)):
        stored.apply(part)
    known = "id not like 'auto-%'"
    expected = keyed.apply_writes(films, writes).where(known).select(*keyed.COLUMNS)
    assert diff(rows_of_spark(stored.read().where(known)), rows_of_spark(expected)) == ([], [])
