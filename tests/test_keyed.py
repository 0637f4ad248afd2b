"""Keyed collection writes checked against a plain sequential application of the requests."""

from __future__ import annotations

import json

import pytest

from shopflow.operators import keyed
from tests.conftest import data_root

SCHEMA = "id string, name string, doubanScore double, actorList array<struct<id:bigint,name:string>>"
WRITES = "write_seq long, op string, doc_id string, doc string, issued_at timestamp"

DOCS = [("a", "red sea", 7.0, [(1, "Kai")]), ("b", "night", None, []), ("c", "sky", 5.0, None)]
# Requests in issue order, with a retried one (same write_seq) and unknown ids; made up for the test.
REQUESTS = [
    (1, "update", "a", json.dumps({"doubanScore": "7.5", "extra": 1})),
    (2, "index", "d", json.dumps({"name": "new", "doubanScore": 3})),
    (3, "delete", "b", None),
    (3, "delete", "b", None),
    (4, "update", "b", json.dumps({"name": "ghost"})),
    (5, "index", "b", json.dumps({"name": "back"})),
    (6, "update", "b", json.dumps({"doubanScore": 9.1})),
    (7, "create", None, json.dumps({"name": "made", "actorList": [{"id": 2, "name": "Vey"}]})),
    (8, "update", "zz", json.dumps({"name": "nobody"})),
    (9, "delete", "zz", None),
    (10, "update", "c", json.dumps({"name": None, "actorList": [{"id": 3, "name": "Ono"}]})),
    (11, "index", "a", json.dumps({"name": "replaced"})),
    (12, "update", "a", json.dumps({"name": "renamed"})),
    (13, "create", None, json.dumps({"name": "made"})),
]


def simulate(docs, requests):
    state = {d[0]: {"name": d[1], "doubanScore": d[2], "actorList": d[3]} for d in docs}
    created = []
    seen = set()
    for seq, op, doc_id, doc in sorted(requests, key=lambda r: r[0]):
        if seq in seen:
            continue
        seen.add(seq)
        body = json.loads(doc) if doc else {}
        fields = {k: body[k] for k in ("name", "doubanScore", "actorList") if k in body}
        if "doubanScore" in fields and fields["doubanScore"] is not None:
            fields["doubanScore"] = float(fields["doubanScore"])
        if "actorList" in fields and fields["actorList"] is not None:
            fields["actorList"] = [(a["id"], a["name"]) for a in fields["actorList"]]
        if op in ("update", "delete") and doc_id is None:
            continue
        if op == "index" and doc_id is None:
            op = "create"
        if op == "index":
            state[doc_id] = {"name": None, "doubanScore": None, "actorList": None, **fields}
        elif op == "delete":
            state.pop(doc_id, None)
        elif op == "update" and doc_id in state:
            state[doc_id].update(fields)
        elif op == "create":
            created.append({"name": None, "doubanScore": None, "actorList": None, **fields})
    return state, created


def as_tuple(name, score, actors):
    return (name, score, None if actors is None else [tuple(a) for a in actors])


def test_apply_writes_matches_sequential_application(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    writes = spark.createDataFrame([(*r, None) for r in REQUESTS], WRITES)
    rows = keyed.apply_writes(docs, writes, token="t1").collect()
    state, created = simulate(DOCS, REQUESTS)
    kept = {r["id"]: as_tuple(r["name"], r["doubanScore"], r["actorList"]) for r in rows if not r["created"]}
    assert kept == {k: as_tuple(v["name"], v["doubanScore"], v["actorList"]) for k, v in state.items()}
    new = [r for r in rows if r["created"]]
    assert sorted((as_tuple(r["name"], r["doubanScore"], r["actorList"]) for r in new), key=repr) == sorted(
        (as_tuple(c["name"], c["doubanScore"], c["actorList"]) for c in created), key=repr)
    ids = [r["id"] for r in rows]
    assert len(ids) == len(set(ids))


def test_reapplying_changes_nothing_but_creates(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    writes = spark.createDataFrame([(*r, None) for r in REQUESTS], WRITES)
    once = keyed.apply_writes(docs, writes, token="t1").drop("created")
    twice = keyed.apply_writes(once, writes, token="t2")
    old = {r["id"]: tuple(r) for r in once.collect()}
    again = {r["id"]: tuple(r)[:4] for r in twice.collect() if not r["created"]}
    assert again == old
    assert twice.where("created").count() == 2


def test_upsert_update_delete_and_get(spark):
    docs = spark.createDataFrame(DOCS, SCHEMA)
    writes = spark.createDataFrame([(*r, None) for r in REQUESTS], WRITES)
    up = {r["id"]: (r["name"], r["doubanScore"]) for r in keyed.upsert(docs, writes).collect()}
    assert up == {"a": ("replaced", None), "b": ("back", None), "c": ("sky", 5.0), "d": ("new", 3.0)}
    assert keyed.upsert(keyed.upsert(docs, writes), writes).count() == 4
    upd = {r["id"]: (r["name"], r["doubanScore"]) for r in keyed.update_by_id(docs, writes).collect()}
    assert upd == {"a": ("renamed", 7.5), "b": ("ghost", 9.1), "c": (None, 5.0)}
    assert sorted(r["id"] for r in keyed.delete_by_id(docs, writes).collect()) == ["a", "c"]
    assert keyed.get_by_id(docs, "c").first()["name"] == "sky" and keyed.get_by_id(docs, "C").count() == 0
    appended = keyed.append_created(docs, writes, token="t3").collect()
    assert len(appended) == 5 and len({r["id"] for r in appended}) == 5
    renamed = {r["id"]: r["name"] for r in keyed.update_where(docs, "name", "night", "day").collect()}
    assert renamed == {"a": "red sea", "b": "day", "c": "sky"}
    assert keyed.field_values(None, "name") is None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_real_requests_match_sequential_application(spark, scale):
    from shopflow.plans import films as film_queries
    from shopflow.sources.tables import read_table

    sf001 = f"{data_root()}/{scale}"
    docs = [(r["id"], r["name"], r["doubanScore"], None if r["actorList"] is None else [(a["id"], a["name"]) for a in r["actorList"]])
            for r in read_table(spark, sf001, "films").collect()]
    requests = [(r["write_seq"], r["op"], r["doc_id"], r["doc"]) for r in read_table(spark, sf001, "film_writes").collect()]

    def numeric(v):
        try:
            return float(v)
        except (TypeError, ValueError):
            return None

    def parse(doc):
        try:
            body = json.loads(doc) if doc else {}
        except json.JSONDecodeError:
            body = {}
        return body if isinstance(body, dict) else {}

    # Bring text scores to numbers the way the collection reads them, then apply in order.
    cleaned = []
    for seq, op, doc_id, doc in requests:
        body = parse(doc)
        if "doubanScore" in body:
            body["doubanScore"] = numeric(body["doubanScore"])
            if body["doubanScore"] is None:
                del body["doubanScore"]
        cleaned.append((seq, op, doc_id, json.dumps(body) if doc is not None else None))
    state, created = simulate(docs, cleaned)
    rows = film_queries.apply_film_writes(spark, sf001).collect()
    kept = {r["id"]: as_tuple(r["name"], r["doubanScore"], r["actorList"]) for r in rows if not r["created"]}
    assert kept == {k: as_tuple(v["name"], v["doubanScore"], v["actorList"]) for k, v in state.items()}
    assert sum(1 for r in rows if r["created"]) == len(created)
    appended = film_queries.append_auto_id(spark, sf001).collect()
    assert len(appended) == len(docs) + len({r[0] for r in requests if r[1] == "create"})
    assert len({r["id"] for r in appended}) == len(appended)
    assert {r["id"]: (r["name"], r["doubanScore"]) for r in appended if r["write_seq"] is None} == {d[0]: (d[1], d[2]) for d in docs}
