"""Keyed document collection: put, create, partial update, delete, get and scans.

Write requests arrive as ``(write_seq, op, doc_id, doc)``; rows with the same
``write_seq`` are one retried request and apply once, in ``write_seq``
order. Only the collection's own fields are read from a request's JSON
document; numeric text is accepted for numbers and unknown fields are
ignored.

Applying a batch of requests is one grouped pass per document id: the last
``index`` or ``delete`` resets the document, and for each field the last
``update`` after that reset wins. The per-id maxima are computed with a
partial aggregate before the shuffle, so a document hit by a large share of
all requests is reduced map-side. The new state is then a single join of
the old collection with one summary row per touched id.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.operators.common import drop_copies

KEY = "id"
# The collection's fields and their types, in column order.
FIELDS = [
    ("name", "string"),
    ("doubanScore", "double"),
    ("actorList", "array<struct<id:bigint,name:string>>"),
]
FIELD_NAMES = [name for name, _ in FIELDS]
COLUMNS = [KEY, *FIELD_NAMES]


def parse_requests(writes: DataFrame) -> DataFrame:
    """Each request with, for each field, whether the doc gives it and its value.

    Retried copies are kept: every consumer takes a per-id maximum, which a
    copy cannot change, except creates, which remove them.
    """
    df = J.with_parsed(writes.select("write_seq", "op", "doc_id", "doc").where(F.col("write_seq").isNotNull()), "doc")
    cols = []
    for name, dtype in FIELDS:
        path = f"$.{name}"
        value = F.try_variant_get(F.col("v"), path, dtype)
        # A score counts as given only if it can be read as a number.
        given = value if dtype == "double" else J.node(F.col("v"), path)
        cols.append(given.isNotNull().alias(f"has_{name}"))
        cols.append(value.alias(name))
    return df.select("write_seq", "op", "doc_id", *cols)


def _new_ids(token: str | None) -> Column:
    token = token or uuid.uuid4().hex
    return F.concat(F.lit(f"auto-{token}-"), F.col("write_seq").cast("string"))


def target_id(token: str) -> Column:
    """Id of the document that a request changes or, with ``token``, creates."""
    return F.when((F.col("op") == "create") | F.col("doc_id").isNull(), _new_ids(token)).otherwise(F.col("doc_id"))


def _doc() -> list[Column]:
    return [F.col(c) for c in FIELD_NAMES]


def apply_writes(docs: DataFrame, writes: DataFrame, token: str | None = None) -> DataFrame:
    """New collection state after all requests; ``created`` marks documents that were given a new id.

    These come from create requests and from puts that name no document.

    ``token`` makes generated ids unique per application (a fresh one is
    drawn when omitted), so applying the same creates again adds new
    documents, as it would against a live store.
    """
    unnamed = (F.col("op") == "index") & F.col("doc_id").isNull()
    req = parse_requests(writes).withColumn("op", F.when(unnamed, "create").otherwise(F.col("op")))
    touched = req.where(F.col("op").isin("index", "delete", "update") & F.col("doc_id").isNotNull())
    is_reset = F.col("op").isin("index", "delete")
    reset = F.max(
        F.when(is_reset, F.struct(F.col("write_seq"), (F.col("op") == "index").alias("is_index"), *_doc()))
    ).alias("reset")
    updates = [
        F.max(
            F.when((F.col("op") == "update") & F.col(f"has_{name}"), F.struct(F.col("write_seq"), F.col(name).alias("value")))
        ).alias(f"upd_{name}")
        for name in FIELD_NAMES
    ]
    summary = touched.groupBy(F.col("doc_id")).agg(reset, *updates)

    old = docs.select(F.col(KEY).alias("old_id"), *[F.col(c).alias(f"old_{c}") for c in FIELD_NAMES])
    joined = old.join(summary, F.col("old_id") == F.col("doc_id"), "full_outer")
    reset_seq = F.coalesce(F.col("reset.write_seq"), F.lit(None).cast("long"))
    has_reset = F.col("reset").isNotNull()
    exists = F.when(has_reset, F.col("reset.is_index")).otherwise(F.col("old_id").isNotNull())

    def field(name: str) -> Column:
        base = F.when(has_reset, F.col(f"reset.{name}")).otherwise(F.col(f"old_{name}"))
        upd = F.col(f"upd_{name}")
        newer = upd.isNotNull() & (reset_seq.isNull() | (upd["write_seq"] > reset_seq))
        return F.when(newer, upd["value"]).otherwise(base).alias(name)

    kept = joined.where(exists).select(
        F.coalesce(F.col("old_id"), F.col("doc_id")).alias(KEY),
        *[field(n) for n in FIELD_NAMES],
        F.lit(False).alias("created"),
    )
    return kept.unionByName(created_documents(req, token).select(*COLUMNS, F.lit(True).alias("created")))


def created_documents(req: DataFrame, token: str | None = None) -> DataFrame:
    """Documents of create requests, each with a newly generated id, and its write_seq."""
    creates = drop_copies(req.where(F.col("op") == "create"))
    return creates.select(_new_ids(token).alias(KEY), *_doc(), "write_seq")


def upsert(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Insert or replace whole documents by id from ``index`` requests; the latest request per id wins."""
    req = parse_requests(writes).where((F.col("op") == "index") & F.col("doc_id").isNotNull())
    latest = req.groupBy("doc_id").agg(F.max(F.struct("write_seq", *FIELD_NAMES)).alias("d"))
    new = latest.select(F.col("doc_id").alias(KEY), *[F.col(f"d.{c}").alias(c) for c in FIELD_NAMES])
    kept = docs.join(new.select(KEY), KEY, "left_anti")
    return kept.select(*COLUMNS).unionByName(new)


def append_created(docs: DataFrame, writes: DataFrame, token: str | None = None) -> DataFrame:
    """Every document unchanged (write_seq null) plus one new document per create request."""
    created = created_documents(parse_requests(writes), token)
    return docs.select(*COLUMNS, F.lit(None).cast("long").alias("write_seq")).unionByName(created)


def update_by_id(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Named fields of existing documents replaced by ``update`` requests; unknown ids do nothing."""
    req = parse_requests(writes).where((F.col("op") == "update") & F.col("doc_id").isNotNull())
    summary = req.groupBy("doc_id").agg(
        *[
            F.max(F.when(F.col(f"has_{n}"), F.struct(F.col("write_seq"), F.col(n).alias("value")))).alias(f"upd_{n}")
            for n in FIELD_NAMES
        ]
    )
    joined = docs.join(summary, docs[KEY] == summary["doc_id"], "left")
    return joined.select(
        KEY,
        *[
            F.when(F.col(f"upd_{n}").isNotNull(), F.col(f"upd_{n}.value")).otherwise(F.col(n)).alias(n)
            for n in FIELD_NAMES
        ],
    )


def _value(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def update_where(docs: DataFrame, field: str, equals, set_to) -> DataFrame:
    """``field`` set to ``set_to`` on every document whose ``field`` equals ``equals`` exactly.

    ``equals`` may be a value or a column expression such as a scalar subquery.
    """
    match = F.coalesce(F.col(field) == _value(equals), F.lit(False))
    return docs.select(
        *[F.when(match, F.lit(set_to)).otherwise(F.col(c)).alias(c) if c == field else F.col(c) for c in COLUMNS]
    )


def delete_by_id(docs: DataFrame, writes: DataFrame) -> DataFrame:
    """Documents without any id named by a ``delete`` request."""
    ids = writes.where((F.col("op") == "delete") & F.col("doc_id").isNotNull()).select(F.col("doc_id").alias(KEY))
    # Distinct first: many deletes of one id shrink map-side instead of landing in one task.
    return docs.join(ids.distinct(), KEY, "left_anti").select(*COLUMNS)


def get_by_id(docs: DataFrame, doc_id) -> DataFrame:
    """The document with exactly this id (a value or a column expression); no row when absent."""
    return docs.where(F.col(KEY) == _value(doc_id)).select(*COLUMNS)


def field_values(docs: DataFrame | None, field: str) -> DataFrame | None:
    """Every value of one field as text (doubles as their shortest decimal text), uncapped."""
    if docs is None:
        return None
    return docs.select(KEY, F.col(field).cast("string").alias("value"))
