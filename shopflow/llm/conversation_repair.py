"""Repairing the turn structure of conversations with the cheapest edits.

A well-formed conversation is empty, or holds user and assistant messages in
turn, from a user's to an assistant's, after at most one system message.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
ROLES = {"u": "user", "a": "assistant"}
# What the last message kept allows next: nothing kept yet, or a system, user or assistant message.
NEXT = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
LEGAL = ("su", "ua", "au")
SPACES = " \t\n\x0b\x0c\r"
# Undecided edits of a conversation that are not worth a look at what has been decided.
FEW_EDITS = 64
BATCH_ROWS = 5_000

MESSAGES = "conv_id long, turn long, role string, text string"
REPAIRED = MESSAGES + ", edit string, fault string, former_role string"


class Edit:
    """One edit in the tree of edits that lead to the surviving states; ``uses`` counts survivors and later edits."""

    __slots__ = ("before", "kind", "uses")

    def __init__(self, before: Edit | None, kind: str):
        self.before, self.kind, self.uses = before, kind, 0
        if before:
            before.uses += 1


def _release(edit: Edit | None) -> None:
    while edit:
        edit.uses -= 1
        if edit.uses:
            return
        edit = edit.before


class Repair:
    """Cheapest edits of one conversation, message by message, by the Viterbi algorithm.

    Of all ways to edit the messages so far, one survives for each state: the
    cheapest, and of equally cheap ones the one whose edits read first in
    ASCII order. Survivors share their edits as a tree; once all go back to one
    edit, no later message can change what leads to it, and it is given out.
    Memory therefore holds undecided edits only, however long the
    conversation is. ``place`` ranks survivors by all of their edits up to the
    last message, so undecided ties compare in one step at any length.
    """

    def __init__(self) -> None:
        self.root, self.undecided, self.look_at = Edit(None, ""), 0, FEW_EDITS
        self.root.uses = 1
        # State -> cost, (place, insertions after the last message), last edit.
        self.survivors = {"": (0, (0, ""), self.root)}
        self._insert()

    def _insert(self) -> None:
        """Lets each state be reached from another by inserted messages."""
        for _ in ROLES:
            for state in list(self.survivors):
                cost, (place, tail), edit = self.survivors[state]
                to = "a" if state == "u" else "u"
                way = (cost + COSTS[INSERT], (place, tail + INSERT))
                if to not in self.survivors or way < self.survivors[to][:2]:
                    self._survive(self.survivors, to, way, edit, INSERT)

    def _survive(self, survivors: dict, state: str, way: tuple, before: Edit, kind: str) -> None:
        edit = Edit(before, kind)
        edit.uses += 1
        if state in survivors:
            _release(survivors[state][2])
        survivors[state] = (*way, edit)

    def add(self, initial: str, fault: str | None) -> list[str]:
        """Takes the next message by its role's initial and its fault; gives the edits that are now decided."""
        best: dict[str, tuple] = {}

        def offer(state: str, cost: int, order: tuple, before: Edit, kind: str) -> None:
            way = (cost + COSTS[kind], (order[0], order[1] + kind))
            if state not in best or way < best[state][:2]:
                best[state] = (*way, before, kind)

        extra = TRUNCATED_COST if fault == TRUNCATED else 0
        for state, (cost, order, edit) in self.survivors.items():
            offer(state, cost, order, edit, DELETE)
            if fault not in (BLANK, DUPLICATE):
                if initial and initial in NEXT[state]:
                    offer(initial, cost + extra, order, edit, KEEP)
                offer("a" if state == "u" else "u", cost + extra, order, edit, REROLE)
        # Any state can go on as any other after one deletion and two insertions at most, so dearer ones never win.
        limit = min(way[0] for way in best.values()) + COSTS[DELETE] + 2 * COSTS[INSERT]
        places = {order: n for n, order in enumerate(sorted({way[1] for way in best.values()}))}
        old, self.survivors = self.survivors, {}
        for state, (cost, order, before, kind) in best.items():
            if cost <= limit:
                self._survive(self.survivors, state, (cost, (places[order], "")), before, kind)
        for _, _, edit in old.values():
            _release(edit)
        self._insert()
        self.undecided += 1
        return self._decided() if self.undecided >= self.look_at else []

    def _path(self, state: str) -> list[Edit]:
        """Undecided edits that lead to a state, oldest first."""
        path, edit = [], self.survivors[state][2]
        while edit is not self.root:
            path.append(edit)
            edit = edit.before
        return path[::-1]

    def _decided(self) -> list[str]:
        """Edits that all survivors share.

        The next look waits until as many edits again are undecided, so long
        open runs cost no more per message than short ones.
        """
        path, shared = self._path(next(iter(self.survivors))), []
        for edit in path:
            if self.root.uses > 1:
                break
            shared.append(edit.kind)
            edit.before, self.root = None, edit
        self.undecided = len(path) - len(shared)
        self.look_at = max(FEW_EDITS, 2 * self.undecided)
        return shared

    def end(self) -> list[str]:
        """The remaining edits, once there are no more messages."""
        best = min((s for s in COMPLETE if s in self.survivors), key=lambda s: self.survivors[s][:2])
        return [edit.kind for edit in self._path(best)]


def _faults(messages: list[tuple] | Iterator[tuple]) -> Iterator[tuple]:
    """Messages of a conversation in order, with the first fault of each."""
    last = None
    for _, turn, role, text, repeated in messages:
        seen = text.rstrip(SPACES)
        if not seen:
            fault = BLANK
        elif repeated or last == (turn, role, text):
            fault = DUPLICATE
        else:
            fault = None if seen[-1] in ".!?" else TRUNCATED
        last = (turn, role, text)
        yield turn, role, text, fault


def repair_messages(messages: Iterator[tuple]) -> Iterator[tuple]:
    """Rows of ``REPAIRED`` without the conversation, for the ordered messages of one conversation."""
    repair, waiting, last = Repair(), deque(), ""

    def apply(edits: list[str]) -> Iterator[tuple]:
        nonlocal last
        for edit in edits:
            turn, former, text, fault = waiting.popleft() if edit != INSERT else (None, None, "", None)
            role = former if edit in (KEEP, DELETE) else ROLES["a" if last == "u" else "u"]
            if edit != DELETE:
                last = role[0]
            yield turn, role, text, edit, fault, former

    for message in _faults(messages):
        waiting.append(message)
        yield from apply(repair.add(message[1][:1], message[3]))
    yield from apply(repair.end())


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, which are never held all at once."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) >= BATCH_ROWS:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)
            held = []
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r)) for r in held], schema)


def _schema(fields: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in map(str.split, fields.split(", "))])


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Every message of ``conversations`` with the edit it needs, and the messages to insert.

    ``conversations`` has the columns ``conv_id, turn, role, text``; others are
    ignored. Messages are ordered by turn, nulls first, then by role and text.
    Keeping a message costs nothing, giving it the role of a user or assistant
    2, deleting it 3 and inserting an empty one 2; messages that are blank or
    repeat an earlier one must go, and a truncated one that stays costs 1. Of
    equally cheap repairs, the one whose edits (K, R, D, I) read first in ASCII
    order is taken. ``role`` is the new role and ``former_role`` the old one,
    null for insertions. A null role or text counts as empty; rows without a
    conv_id form one conversation. Rows come in order within a partition, and
    a conversation never leaves its partition: its repair depends on its order,
    but is worked out as its messages pass by.
    """
    names = [f.split()[0] for f in MESSAGES.split(", ")]
    rows = conversations.select(
        *[F.col(n).cast("long").alias(n) for n in names[:2]], *[F.coalesce(F.col(n).cast("string"), F.lit("")).alias(n) for n in names[2:]])
    # Messages repeated in a later turn; copies within a turn meet in the order below.
    turn, content = F.struct("turn"), F.md5("text").alias("_content")
    first = rows.groupBy(F.col("conv_id").alias("_conv"), F.col("role").alias("_role"), content).agg(
        F.min(turn).alias("_first"), F.max(turn).alias("_last")).where("_first <> _last")
    same = F.col("conv_id").eqNullSafe(F.col("_conv")) & (F.col("role") == F.col("_role")) & (F.md5("text") == F.col("_content"))
    repeated = F.coalesce(turn != F.col("_first"), F.lit(False))
    ordered = rows.join(first, same, "left").select(*names, repeated.alias("repeated")).repartition("conv_id").sortWithinPartitions(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = ((conv_id, *row) for conv_id, messages in groupby(_rows(batches), lambda r: r[0]) for row in repair_messages(messages))
        return _batches(found, _schema(REPAIRED))

    return ordered.mapInArrow(run, REPAIRED)


AUDIT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def _audit(rows: Iterator[tuple]) -> tuple:
    """One row of ``AUDIT`` without the conversation, from its repaired messages in order."""
    faults, illegal, cost, edits, digest = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, [], sha256()
    low = turn_before = role_before = None
    turns, kept = 0, 0
    for _, turn, role, text, edit, fault, former in rows:
        edits.append(edit)
        cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if fault:
            faults[fault] += 1
        if edit != INSERT:
            illegal += role_before is not None and role_before + former[:1] not in LEGAL
            role_before = former[:1]
            if turn is not None and turn != turn_before:
                low, turn_before, turns = turn if low is None else low, turn, turns + 1
        if edit != DELETE:
            digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
            kept += 1
    gaps = turn_before - low + 1 - turns if turns else 0
    return gaps, *faults.values(), illegal, cost, "".join(edits), digest.hexdigest()


def audit_repairs(repaired: DataFrame) -> DataFrame:
    """Faults, costs and edits of each conversation in the result of ``repair_conversations``, and a hash of what it became.

    ``gaps`` counts the turns missing between the first and the last; ``illegal``
    the neighbours whose roles do not follow each other. Conversations are read
    message by message, in the order and partitions in which they were repaired.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((conv_id, *_audit(rows)) for conv_id, rows in groupby(_rows(batches), lambda r: r[0])), _schema(AUDIT))

    return repaired.mapInArrow(run, AUDIT)
