"""Packing pieces of documents into as few training sequences as possible.

How many pieces have each length decides how they can be packed, and there are
no more lengths than a sequence has tokens. The packing is therefore planned
on that small table, as fillings and how often each is used; Spark then numbers
all pieces by length and looks up the place of each number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.operators.common import number_rows
from shopflow.session import materialize

SEQUENCE_TOKENS = 2048
# Fillings that the search tries before it settles for the best packing found.
MAX_FILLINGS = 10_000

# A filling is a tuple of (length, pieces); a plan lists fillings with the number of sequences of each.
Filling = tuple[tuple[int, int], ...]
Plan = list[tuple[Filling, int]]


def fewest_sequences(counts: np.ndarray, size: int) -> int:
    """A lower bound on the sequences needed for ``counts[length]`` pieces of each length.

    Pieces over half a sequence never share one. With pieces below some length
    left out, the rest must fit into what those leave free: the bound L2 of
    Martello and Toth, "Lower Bounds and Reduction Procedures for the Bin
    Packing Problem" (1990).
    """
    number, total = np.cumsum(counts), np.cumsum(counts * np.arange(size + 1))
    least = np.arange(1, size // 2 + 1)
    alone = number[-1] - number[size - least]
    halves, in_halves = number[size - least] - number[size // 2], total[size - least] - total[size // 2]
    small = total[size // 2] - total[least - 1]
    return int((alone + halves + np.maximum(0, -((halves * size - in_halves - small) // size))).max(initial=-(-total[-1] // size)))


def best_fit(counts: np.ndarray, size: int) -> Plan:
    """The packing that puts each piece, longest first, where it leaves least room.

    Sequences with equal contents are handled together.
    """
    open_at: dict[int, list[tuple[Filling, int]]] = {}
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in sorted(r for r in open_at if r >= length):
            each, kept = room // length, []
            for filling, times in open_at.pop(room):
                whole = min(times, left // each)
                last = min(left - whole * each, each - 1) if whole < times else 0
                left -= whole * each + last
                for n, used in ((each, whole), (last, min(last, 1)), (0, times - whole - min(last, 1))):
                    if used:
                        kept.append((room - n * length, filling + ((length, n),) if n else filling, used))
            for now, filling, times in kept:
                open_at.setdefault(now, []).append((filling, times))
            if not left:
                break
        each = size // length
        for times, n in ((left // each, each), (1, left % each)):
            if times and n:
                open_at.setdefault(size - n * length, []).append((((length, n),), times))
    return [group for groups in open_at.values() for group in groups]


def _spread(sums: int, width: int) -> int:
    """``sums`` with every set bit repeated at the next ``width`` places above it."""
    done = 0
    while done < width:
        step = min(done + 1, width - done)
        sums, done = sums | sums << step, done + step
    return sums


def fillings(counts: np.ndarray, room: int) -> Iterator[Filling | None]:
    """Undominated ways to fill ``room`` with the pieces of ``counts``, least waste first.

    A filling is dominated if some of its pieces could make way for one unused
    piece that is at least as long and still fits: using that one instead
    never costs a sequence. None stands for each of those, so that a caller can
    count the effort. Bit ``s`` of ``sums[k]`` tells whether the ``k``
    shortest lengths can add up to ``s``, so no search runs into a dead end.
    """
    lengths = np.flatnonzero(counts[:room + 1]).tolist()
    sums, full = [1], (2 << room) - 1
    for length in lengths:
        bits, left, step = sums[-1], min(int(counts[length]), room // length), 1
        while left:
            step = min(step, left)
            bits, left, step = (bits | bits << step * length) & full, left - step, 2 * step
        sums.append(bits)

    def exactly(total: int, kinds: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        for k in range(kinds - 1, -1, -1):
            length = lengths[k]
            for n in range(min(int(counts[length]), total // length), 0, -1):
                if sums[k] >> (total - n * length) & 1:
                    yield from (((length, n), *rest) for rest in exactly(total - n * length, k))
            if not sums[k] >> total & 1:
                return

    def dominated(filling: Filling, waste: int) -> bool:
        used = dict(filling)
        unused = sum(1 << x for x in lengths if counts[x] > used.get(x, 0))
        one = several = 0
        for length, n in filling:
            for _ in range(n):
                one, several = one | 1 << length, several | (one | several) << length
        return bool(unused & _spread(several, waste)) or bool(waste and unused & _spread(one << 1, waste - 1))

    for waste in range(room + 1):
        if sums[-1] >> (room - waste) & 1:
            yield from (None if dominated(f, waste) else f for f in exactly(room - waste, len(lengths)))


def plan_sequences(counts: np.ndarray, size: int, max_fillings: int = MAX_FILLINGS) -> Plan:
    """Fillings for all pieces, by branch and bound over the ways to complete a sequence.

    Each step fills a sequence around the longest piece left, as Korf, "A New
    Algorithm for Optimal Bin Packing" (2002), and repeats the filling as often
    as the pieces allow; going back also tries it once. Branches that cannot
    beat the best packing known, at first best fit, are cut. The result is
    optimal if the search ends before ``max_fillings``, or meets the bound.
    """
    best = best_fit(counts, size)
    found, bound = sum(t for _, t in best), fewest_sequences(counts, size)
    left, path, used = counts.copy(), [], 0

    def choices() -> Iterator[tuple[Filling, int] | None]:
        longest = int(np.flatnonzero(left)[-1])
        others = left.copy()
        others[longest] -= 1
        for rest in fillings(others, size - longest):
            if rest is None:
                yield None
                continue
            again = rest[0][1] if rest and rest[0][0] == longest else 0
            filling = ((longest, 1 + again), *rest[again > 0:])
            times = min(int(left[x]) // n for x, n in filling)
            yield from ((filling, t) for t in ((times, 1) if times > 1 else (1,)))

    # One more set of choices than steps taken; each set is used up before the step above it is taken back.
    open_choices, tried = [choices()], 0
    while open_choices and found > bound and tried < max_fillings:
        step = next(open_choices[-1], "none left")
        tried += 1
        if step == "none left":
            open_choices.pop()
            if path:
                filling, times = path.pop()
                used -= times
                for x, n in filling:
                    left[x] += n * times
        elif step:
            filling, times = step
            for x, n in filling:
                left[x] -= n * times
            path.append(step)
            used += times
            if not left.any() and used < found:
                best, found = list(path), used
            open_choices.append(choices() if left.any() and used + fewest_sequences(left, size) < found else iter(()))
    return best


def pack(pieces: DataFrame, order: list[str], size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with the ``sequence_id`` and ``offset`` at which each is placed.

    ``length`` must lie between 1 and ``size``. Pieces of one length take their
    places in the ``order`` of the given columns, which should tell them
    apart. Sequences have no gaps but at their end. An empty table stays empty.
    """
    pieces = materialize(pieces, "pieces")
    counts = np.zeros(size + 1, dtype=np.int64)
    for length, rows in pieces.groupBy("length").count().collect():
        counts[length] = rows
    places = _places(plan_sequences(counts, size), counts)
    numbered = number_rows(pieces, [F.col("length"), *[F.col(c) for c in order]], "_place")

    names = pieces.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, each, sequence, offset, length = places
        for batch in batches:
            number = batch.column("_place").to_numpy() - 1
            at = np.searchsorted(first, number, "right") - 1
            nth = number - first[at]
            added = [sequence[at] + nth // each[at], offset[at] + nth % each[at] * length[at]]
            yield pa.RecordBatch.from_arrays([*batch.select(names).columns, *map(pa.array, added)], [*names, "sequence_id", "offset"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return numbered.mapInArrow(run, f"{fields}, sequence_id long, offset long")


def _places(plan: Plan, counts: np.ndarray) -> np.ndarray:
    """Where runs of pieces, numbered from 0 by length, go: first number, pieces a sequence, first sequence, offset, length."""
    following = np.concatenate([[0], np.cumsum(counts)[:-1]]).tolist()
    runs, sequence = [], 0
    for filling, times in plan:
        offset = 0
        for length, n in filling:
            runs.append((following[length], n, sequence, offset, length))
            following[length] += n * times
            offset += n * length
        sequence += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5).T
