"""SimHash fingerprints, and groups of documents whose fingerprints nearly agree."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.components import connected_components
from shopflow.session import materialize

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
# Rows of one comparison tile, and the largest group that is compared row against shifted row.
TILE_ROWS = 4096
SMALL_GROUP = 8
# Shingles whose bits are counted at once, which bounds the memory a very long text needs.
_CHUNK = 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64-bit SimHash of a UTF-8 text: each bit is set if over half of the shingle hashes have it set."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1])).tolist()
    last = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(64, dtype=np.int64)
    for first in range(0, len(last), _CHUNK):
        part = last[first:first + _CHUNK]
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[first:], part)], dtype=">u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(last)).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, bits`` for every row; ``bits`` is the fingerprint as a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(run, "doc_id long, bits long")


def near_groups(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every document.

    Two documents link when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest doc_id reachable over links. Equal
    fingerprints are one node, so groups of exact copies of any size cost one
    row. Null and empty texts have fingerprint zero and link like others. A
    row with a null doc_id keeps its fingerprint's component but never names
    one; repeated rows return repeated rows.
    """
    prints = materialize(fingerprints(documents, shingle_words), "fingerprints")
    nodes = materialize(prints.groupBy("bits").agg(F.min("doc_id").alias("node")), "nodes")
    groups = connected_components(_links(nodes.where("node is not null"), max_bits))
    named = nodes.join(groups, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def _links(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that connect all nodes within ``max_bits`` bits of each other.

    The 64 bits are cut into ``max_bits + 2`` segments. Fingerprints within the
    radius agree on at least two of them, so comparing every block of nodes
    that share two segments finds every link. Blocks above one tile are cut
    into tiles of one bit count each, and only tile pairs whose bit counts
    differ by at most the radius are compared.
    """
    blocks = nodes.select(
        "node", "bits", F.bit_count("bits").alias("ones"),
        F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("bits").bitwiseAND(F.lit(m))) for i, m in enumerate(_masks(max_bits))])).alias("block"),
    )
    sizes = blocks.groupBy("block").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    shared = materialize(blocks.join(sizes, "block"), "blocks")
    whole = shared.where(F.col("rows") <= TILE_ROWS).select(F.col("block").alias("unit"), "node", "bits")
    large = shared.where(F.col("rows") > TILE_ROWS)
    cuts = large.groupBy("block", "ones").agg(F.ceil(F.count(F.lit(1)) / TILE_ROWS).alias("cuts"))
    tiles = cuts.select("block", "ones", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("cut"))
    other = tiles.select("block", F.col("ones").alias("ones2"), F.col("cut").alias("cut2"))
    pairs = tiles.join(other, "block").where(
        (F.struct("ones", "cut") <= F.struct(F.col("ones2"), F.col("cut2"))) & (F.col("ones2") - F.col("ones") <= max_bits)
    ).withColumn("unit", F.xxhash64("block", "ones", "cut", "ones2", "cut2"))
    sides = pairs.select("block", "ones", "cut", "unit").union(pairs.select("block", "ones2", "cut2", "unit")).distinct()
    placed = large.join(cuts, ["block", "ones"]).withColumn("cut", F.pmod(F.xxhash64("bits"), F.col("cuts")))
    tiled = placed.join(sides, ["block", "ones", "cut"]).select("unit", "node", "bits")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = [np.empty(0, dtype=np.int64)] * 3
        for batch in batches:
            cols = [np.concatenate((r, c.to_numpy(zero_copy_only=False))) for r, c in zip(rest, batch.columns)]
            done = int(np.searchsorted(cols[0], cols[0][-1])) if len(cols[0]) else 0
            rest = [c[done:] for c in cols]
            yield _compare(*[c[:done] for c in cols], max_bits)
        yield _compare(*rest, max_bits)

    units = whole.union(tiled).repartition("unit").sortWithinPartitions("unit")
    return units.mapInArrow(run, "a long, b long").distinct()


def _masks(max_bits: int) -> list[int]:
    """Bit masks, as signed longs, of every pair among ``max_bits + 2`` segments of the fingerprint."""
    edges = np.linspace(0, 64, max_bits + 3).astype(int).tolist()
    parts = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [(m := p | q) - (1 << 64 if m >> 63 else 0) for p, q in combinations(parts, 2)]


def _compare(unit: np.ndarray, node: np.ndarray, bits: np.ndarray, max_bits: int) -> pa.RecordBatch:
    """Links within each run of equal ``unit``: every link of small runs, a spanning forest of large ones."""
    left, right = [node[:0]], [node[:0]]
    bits = bits.view(np.uint64)
    starts = np.flatnonzero(np.diff(unit, prepend=unit[:1] - 1)) if len(unit) else np.empty(0, dtype=int)
    sizes = np.diff(starts, append=len(unit))
    small = np.repeat(sizes <= SMALL_GROUP, sizes)
    for shift in range(1, min(SMALL_GROUP, len(unit))):
        near = small[shift:] & (unit[shift:] == unit[:-shift]) & (np.bitwise_count(bits[shift:] ^ bits[:-shift]) <= max_bits)
        at = np.flatnonzero(near)
        left.append(node[at])
        right.append(node[at + shift])
    for first, size in zip(starts[sizes > SMALL_GROUP], sizes[sizes > SMALL_GROUP]):
        a, b = _forest(node[first:first + size], bits[first:first + size], max_bits)
        left.append(a)
        right.append(b)
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(left)), pa.array(np.concatenate(right))], ["a", "b"])


def _forest(node: np.ndarray, bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within one tile, grown from each row not yet reached."""
    left, right = [], []
    open_node, open_bits = node, bits
    while len(open_node):
        frontier = [(open_node[0], open_bits[0])]
        open_node, open_bits = open_node[1:], open_bits[1:]
        while frontier and len(open_node):
            at, value = frontier.pop()
            near = np.bitwise_count(open_bits ^ value) <= max_bits
            if near.any():
                found = open_node[near]
                left.append(np.full(len(found), at))
                right.append(found)
                frontier += zip(found, open_bits[near])
                open_node, open_bits = open_node[~near], open_bits[~near]
    empty = node[:0]
    return np.concatenate([empty, *left]), np.concatenate([empty, *right])
