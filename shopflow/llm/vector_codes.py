"""Compressing vectors to short codes: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize

PARTS = 16
ENTRIES = 64
ROUNDS = 2
# Components are counted in steps of 1/256, so that all sums and distances are exact.
STEPS = 256
# Beyond this, distances would not fit a 64-bit number.
MAX_COMPONENT = 65_536.0


def usable(vector: Column) -> Column:
    """Whether a vector is there, has components, and all of them are finite and below ``MAX_COMPONENT``."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: F.coalesce(F.abs(x) < MAX_COMPONENT, F.lit(False))), F.lit(False))


class Balls:
    """The codebooks of all parts as balls: entries, and for each the others that its members could be nearer to.

    As in Xia et al., "Ball k-means: Fast Adaptive Clustering with No Bounds"
    (2020). A part at distance d from its entry can only be nearer to entries
    within 2d of that entry. ``reach`` is the radius of each ball, so others
    beyond twice that are no neighbours; without it the balls are unlimited.
    Entries of all codebooks are numbered in one sequence.
    """

    def __init__(self, books: np.ndarray, reach: np.ndarray | None = None):
        n_parts, n, width = books.shape
        apart = ((books[:, :, None] - books[:, None]) ** 2).sum(3)
        apart[:, np.arange(n), np.arange(n)] = -1
        order = np.argsort(apart, axis=2, kind="stable")[:, :, 1:]
        far = np.take_along_axis(apart, order, 2)
        if reach is not None:
            order = order[:, :, :int((far <= 4 * reach[:, :, None]).sum(2).max(initial=0))]
        self.books, self.entries, self.size = books, books.reshape(-1, width), n
        self.others = (order + np.arange(n_parts)[:, None, None] * n).reshape(n_parts * n, -1)
        self.far = far.reshape(n_parts * n, -1)

    def first(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry of each part, by comparison with all, and the squared distance to it."""
        near = [((parts[:, p, None] - book) ** 2).sum(2) for p, book in enumerate(self.books)]
        own = np.stack([d.argmin(1) for d in near], 1)
        return own, np.stack([d.min(1) for d in near], 1)

    def again(self, parts: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The same for parts that had the entries ``own`` before these moved.

        A part in the stable core of its ball, nearer to the entry than half
        way to any neighbour, keeps it. The others lie in rings around the
        core; each ring out adds one neighbour to compare with.
        """
        flat = parts.reshape(-1, parts.shape[2])
        start = (own + np.arange(own.shape[1]) * self.size).ravel()
        best, least = start.copy(), ((flat - self.entries[start]) ** 2).sum(1)
        bound, ring = 4 * least, np.arange(len(flat))
        for k in range(self.others.shape[1]):
            ring = ring[self.far[start[ring], k] <= bound[ring]]
            if not len(ring):
                break
            other = self.others[start[ring], k]
            apart = ((flat[ring] - self.entries[other]) ** 2).sum(1)
            # Of equally near entries the first counts.
            better = (apart < least[ring]) | ((apart == least[ring]) & (other < best[ring]))
            best[ring[better]], least[ring[better]] = other[better], apart[better]
        return best.reshape(own.shape) % self.size, least.reshape(own.shape)


def _assign(rows: DataFrame, balls: Balls, n_parts: int) -> DataFrame:
    """``rows`` with new ``codes`` and ``error``, and one row per task and entry with its members' number, sums and radius."""
    n, width = balls.size, balls.books.shape[2]
    fields = "vec_id long, label string, steps array<int>, codes binary, error long, entry int, members long, sums array<long>, reach long"
    coded = "codes" in rows.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, reach = np.zeros((2, n_parts * n), dtype=np.int64)
        sums = np.zeros((n_parts * n, width), dtype=np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = batch.column(2)
            parts = steps.flatten().to_numpy().astype(np.int64).reshape(-1, n_parts, width)
            if coded:
                old = np.frombuffer(b"".join(batch.column(3).to_pylist()), np.uint8).reshape(-1, n_parts).astype(np.int64)
                own, apart = balls.again(parts, old)
            else:
                own, apart = balls.first(parts)
            at = (own + np.arange(n_parts) * n).ravel()
            np.add.at(members, at, 1)
            np.add.at(sums, at, parts.reshape(-1, width))
            np.maximum.at(reach, at, apart.ravel())
            codes = pa.array([c.tobytes() for c in own.astype(np.uint8)], pa.binary())
            yield table([batch.column(0), batch.column(1), steps, codes, pa.array(apart.sum(1)), None, None, None, None], len(own))
        used = np.flatnonzero(members)
        tallies = [used.astype(np.int32), members[used], pa.array(sums[used].tolist(), pa.list_(pa.int64())), reach[used]]
        yield table([None] * 5 + tallies, len(used))

    types = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.binary(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.int64()]
    names = [f.split()[0] for f in fields.split(", ")]

    def table(columns: list, size: int) -> pa.RecordBatch:
        filled = [pa.nulls(size, t) if c is None else pa.array(c, t) if isinstance(c, np.ndarray) else c.cast(t) for c, t in zip(columns, types)]
        return pa.RecordBatch.from_arrays(filled, names)

    return materialize(rows.mapInArrow(run, fields), "coded_vectors")


def _moved(books: np.ndarray, assigned: DataFrame) -> Balls:
    """Balls around the means of the members, with radii that hold all members; entries without members stay."""
    n_parts, n, width = books.shape
    totals = assigned.where("entry is not null").groupBy("entry").agg(
        F.sum("members"), F.max("reach"), *[F.sum(F.get("sums", F.lit(i))) for i in range(width)]).collect()
    moved, reach = books.copy(), np.zeros((n_parts, n))
    for entry, members, radius, *sums in totals:
        moved[entry // n, entry % n] = [s // members for s in sums]
        reach[entry // n, entry % n] = radius
    # A member is at most as far from the new place as from the old one plus the way between them.
    way = np.sqrt(((moved - books) ** 2).sum(2))
    return Balls(moved, (np.sqrt(reach) + way + 1) ** 2)


def compress(
    vectors: DataFrame, n_parts: int = PARTS, n_entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[np.ndarray, DataFrame]:
    """Codebooks, as an array (part, entry, component in steps), and ``vec_id, label, codes, error`` of every usable vector.

    ``vectors`` has the columns ``vec_id``, ``embedding`` and ``label``; others
    are ignored. Vectors that are not ``usable``, or differ in length from that
    of the smallest vec_id, are left out. Codebooks start with the parts of the
    ``n_entries`` smallest ids, or of all if there are fewer, and move to the
    rounded-down means of their members in each round. ``codes`` has one byte
    for each part; ``error`` is the squared distance in steps. Rows that repeat a
    vec_id are all coded and each may start an entry; a null vec_id starts none.
    Without usable vectors both results are empty. The length must be divisible by ``n_parts``.
    """
    if not 0 < n_entries <= 256:
        raise ValueError("a code has one byte, so a codebook has 1 to 256 entries")
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * STEPS).cast("int"))
    kept = vectors.where(usable(F.col("embedding")))
    length = kept.select(F.min_by(F.size("embedding"), "vec_id")).first()[0] or 0
    if length % n_parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {n_parts} equal parts")
    rows = kept.where(F.size("embedding") == length).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), steps.alias("steps"))
    first = rows.where("vec_id is not null").orderBy("vec_id", "steps").limit(n_entries).select("steps").collect()
    if not first:
        return np.zeros((n_parts, 0, 0), dtype=np.int64), rows.where("false").selectExpr("vec_id", "label", "binary('') codes", "0L error")
    balls = Balls(np.array([r.steps for r in first], dtype=np.int64).reshape(len(first), n_parts, -1).swapaxes(0, 1))
    coded = _assign(rows, balls, n_parts)
    for _ in range(rounds):
        balls = _moved(balls.books, coded)
        coded = _assign(coded.where("entry is null").select("vec_id", "label", "steps", "codes"), balls, n_parts)
    return balls.books, coded.where("entry is null").select("vec_id", "label", "codes", "error")
