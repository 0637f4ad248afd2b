"""Packing, vector codes and conversation repair against brute force."""

from __future__ import annotations

import os
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopflow.llm import conversation_repair as repair
from shopflow.llm import packing, tokens, vector_codes
from tests.llm.rows import ODD, documents, empty, prose

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@cache
def whole_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(TOKENIZER)


@settings(deadline=None)
@given(st.text(st.characters(max_codepoint=0x2FFF, exclude_categories=["Cs"]), max_size=40) | st.text("İΣςA'sS 's\x1c\x7f<|endoftext|>1é́\n", max_size=30))
def test_words_have_the_ids_of_the_whole_text(text):
    ids = np.frombuffer(tokens.word_ids(TOKENIZER).of(text), "<u4").tolist()
    assert ids == whole_tokenizer().encode(text, add_special_tokens=False).ids


def used(plan, size: int) -> np.ndarray:
    counts = np.zeros(size + 1, dtype=np.int64)
    for filling, times in plan:
        assert times > 0 and sum(x * n for x, n in filling) <= size
        for x, n in filling:
            counts[x] += n * times
    return counts


def fewest(lengths: list[int], size: int) -> int:
    """Sequences needed, by trying every open sequence for every piece."""
    best = len(lengths)

    def place(k: int, rooms: tuple[int, ...]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in set(rooms):
            if room >= lengths[k]:
                at = rooms.index(room)
                place(k + 1, tuple(sorted(rooms[:at] + rooms[at + 1:] + (room - lengths[k],))))
        place(k + 1, tuple(sorted((*rooms, size - lengths[k]))))

    place(0, ())
    return best


@settings(deadline=None)
@given(st.integers(1, 24).flatmap(lambda size: st.tuples(st.just(size), st.lists(st.integers(1, size), max_size=9))))
def test_small_packings_are_optimal(case):
    size, lengths = case
    counts = np.bincount(np.array(lengths, dtype=np.int64), minlength=size + 1)
    plan = packing.plan_sequences(counts, size)
    assert (used(plan, size) == counts).all() and (used(packing.best_fit(counts, size), size) == counts).all()
    least = fewest(sorted(lengths, reverse=True), size)
    assert sum(t for _, t in plan) == least >= packing.fewest_sequences(counts, size)


def test_large_packings_waste_next_to_nothing():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(rng.lognormal(6, 1, 200_000).astype(int) + 1, 2048), minlength=2049)
    plan = packing.plan_sequences(counts, 2048)
    assert (used(plan, 2048) == counts).all()
    assert sum(t for _, t in plan) <= 1.001 * packing.fewest_sequences(counts, 2048)


def test_packed_pieces_hold_every_document(spark):
    rng = random.Random(1)
    texts = [prose(rng, rng.randrange(60)) for _ in range(60)] + [prose(rng, 900), "Ça, l'été!"]
    docs = documents(spark, texts).withColumn("length", F.lit(1)).withColumn("ids", F.lit("x"))
    docs = docs.union(docs.where("doc_id = 3"))
    out = packing.pack(tokens.token_pieces(docs, TOKENIZER, 100), ["doc_id", "piece"], 100).collect()
    encode = whole_tokenizer().encode
    expected = []
    for doc_id, text in [*enumerate(texts), (3, texts[3]), *[o[:2] for o in ODD]]:
        ids = [*encode(text or "", add_special_tokens=False).ids, 0]
        expected += [(doc_id, n, at, ids[at:at + 100]) for n, at in enumerate(range(0, len(ids), 100))]
    found = [(r.doc_id, r.piece, r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in out]
    assert sorted(found) == sorted(expected) and all(r.length == len(r.ids) // 4 for r in out)
    ends: dict[int, int] = {}
    for r in sorted(out, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 100
    assert packing.pack(tokens.token_pieces(empty(spark), TOKENIZER, 100), ["doc_id", "piece"], 100).count() == 0


def slow_codes(vectors: dict[int, list[float]], parts: int, entries: int, rounds: int):
    """Plain k-means on each part, with every distance worked out."""
    ids = sorted(vectors)
    x = np.floor(np.array([vectors[i] for i in ids], dtype=np.float64) * 256).astype(np.int64).reshape(len(ids), parts, -1)
    books = x[:entries].swapaxes(0, 1).copy()
    for left in range(rounds, -1, -1):
        apart = ((x[:, :, None] - books[None]) ** 2).sum(3)
        own = apart.argmin(2)
        for p, book in enumerate(books if left else []):
            for e in set(own[:, p].tolist()):
                book[e] = np.floor_divide(x[own[:, p] == e, p].sum(0), (own[:, p] == e).sum())
    return books, {i: (own[k].tolist(), int(apart[k].min(1).sum())) for k, i in enumerate(ids)}


@pytest.mark.parametrize(("spread", "rows"), [(1.0, 400), (0.02, 400), (1.0, 5)])
def test_vector_codes_match_plain_k_means(spark, spread, rows):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(12, 8))
    vectors = {i: (centres[i % 12] + spread * rng.normal(size=8)).astype(np.float32).tolist() for i in range(3, rows)}
    vectors[rows] = vectors[3]
    odd = [(-1, None, 1), (-2, [1.0] * 7 + [None], 1), (-3, [float("nan")] * 8, 1), (-4, [float("-inf")] * 8, None), (900, [1.0] * 4, 1), (901, [], 2), (902, [3e38] * 8, 2)]
    table = spark.createDataFrame([(i, v, i % 3 or None) for i, v in vectors.items()] + odd, "vec_id long, embedding array<float>, label int")
    books, coded = vector_codes.compress(table.withColumn("codes", F.lit(1)).withColumn("steps", F.lit(2)), 4, 20, 3)
    slow_books, slow = slow_codes(vectors, 4, 20, 3)
    assert (books == slow_books).all()
    assert {r.vec_id: (list(r.codes), r.error) for r in coded.collect()} == slow
    none, nothing = vector_codes.compress(table.where("vec_id < 0"), 4, 20, 3)
    assert none.size == 0 and nothing.count() == 0


def slow_repair(rows: list[tuple[str, str | None]]) -> tuple[int, str]:
    """Cheapest edits, and of those the least in ASCII order, by trying all of them."""
    n = len(rows)

    @cache
    def best(at: int, last: str, inserted: int) -> tuple[int, str] | None:
        found = [(0, "")] if at == n and last in ("", "a") else []
        to = "a" if last == "u" else "u"
        steps = [(2, "I", at, to, inserted + 1)] if inserted < 3 else []
        if at < n:
            role, fault = rows[at]
            steps.append((3, "D", at + 1, last, 0))
            if fault not in ("blank", "duplicate"):
                extra = fault == "truncated"
                steps.append((2 + extra, "R", at + 1, to, 0))
                if role in {"": ("s", "u"), "s": ("u",), "u": ("a",), "a": ("u",)}[last]:
                    steps.append((extra, "K", at + 1, role, 0))
        for cost, edit, *state in steps:
            rest = best(*state)
            if rest:
                found.append((cost + rest[0], edit + rest[1]))
        return min(found, default=None)

    return best(0, "", 0)


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("ssuuuaaax "), st.sampled_from([None, None, None, "truncated", "blank", "duplicate"])), max_size=14), st.sampled_from([1, 64]))
def test_repairs_are_the_cheapest_and_first(rows, few):
    repair.FEW_EDITS = few
    one = repair.Repair()
    edits = [e for role, fault in rows for e in one.add(role, fault)] + one.end()
    repair.FEW_EDITS = 64
    cost = sum(repair.COSTS[e] for e in edits)
    faults = iter([f for _, f in rows])
    cost += sum(next(faults) == "truncated" and e != "D" for e in edits if e != "I")
    assert (cost, "".join(edits)) == slow_repair(rows)


def test_long_conversations_are_decided_as_they_pass():
    one, given_out = repair.Repair(), 0
    for n in range(20_000):
        given_out += len(one.add("ua"[n % 2] if n % 50 else "u", "truncated" if n % 7 == 0 else None))
    assert given_out > 19_000 and one.undecided < 200


def test_repaired_conversations(spark):
    # Made-up messages: a missing answer, a repeated one, a blank one, a lone system message, and no ids.
    rows = [
        (1, None, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 2, "user", "Are you there?"), (1, 5, "assistant", "Yes"),
        (2, 1, "user", "Hi!"), (2, 2, "assistant", "Hi!"), (2, 2, "assistant", "Hi!"), (2, 3, "user", " \n"), (2, 4, "user", "Hi!"), (2, 4, None, None),
        (3, 1, "system", "Be kind."), (None, 1, "user", "Who?"), (None, 2, "assistant", "Me."),
    ]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id long, turn long, role string, text string, repeated int")
    out = repair.repair_conversations(table)
    found = {r.conv_id: r for r in repair.audit_repairs(out).collect()}
    assert {i: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for i, r in found.items()} == {
        1: (2, 0, 0, 1, 1, 3, "KKIKK"), 2: (0, 2, 2, 0, 3, 12, "KKDDDD"), 3: (0, 0, 0, 0, 0, 3, "D"), None: (0, 0, 0, 0, 0, 0, "KK")}
    texts = [f"{r.role}:{r.text}" for r in out.where("conv_id = 1 and edit <> 'D'").collect()]
    assert texts == ["system:Be kind.", "user:Hello.", "assistant:", "user:Are you there?", "assistant:Yes"]
    assert found[1].repaired_sha256 == repair.sha256("\n".join(texts).encode()).hexdigest()
    assert repair.audit_repairs(repair.repair_conversations(table.where("false"))).count() == 0
