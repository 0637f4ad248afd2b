"""Removing lines that repeat an earlier line, exactly or but for a few words or one typed character."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import groupby
from operator import itemgetter
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.text import split_by_ids, unused_name
from shopflow.session import materialize

# A line may differ from an earlier one in one of so many words, up to ``MAX_EDITS`` words in all.
WORDS_PER_EDIT = 12
MAX_EDITS = 5
MIN_WORDS = 8
# Characters that count as much as ``MIN_WORDS`` words in scripts that set no spaces between words.
MIN_CHARACTERS = 20
# How a character of these scripts starts in UTF-8: Thai, Lao, Burmese, Khmer, Chinese and Japanese.
UNSPACED = re.compile(rb"\xe0[\xb8-\xbb]|\xe1[\x80-\x82\x9e\x9f]|[\xe3-\xe9]|\xf0[\xa0-\xb3]")
# Shortest lines, in words, of each layout of segments.
LAYOUTS = (12, 16, 24, 36, 48, 60)
# Lines of one comparison tile; longer groups are compared tile by tile in different tasks.
TILE_LINES = 2000


def words_of(line: bytes) -> list[bytes]:
    """The words of a line; each character of a script without spaces starts one."""
    return (line if line.isascii() else UNSPACED.sub(rb" \g<0>", line)).split()


def is_long(line: bytes, min_words: int = MIN_WORDS) -> bool:
    """Whether a line is too long to repeat another by chance."""
    return len(line.split(None, min_words)) >= min_words or (not line.isascii() and len(UNSPACED.findall(line)) >= MIN_CHARACTERS)


def edits_allowed(words: int) -> int:
    """How many words of a line may be inserted, removed or replaced."""
    return min(words // WORDS_PER_EDIT, MAX_EDITS)


@cache
def windows(words: int) -> tuple[tuple[int, int], ...]:
    """First and last word of the segments that a line of so many words shares with a near line.

    A line with ``e`` edits allowed has ``e + 1`` segments, so one of them
    stays whole. Going from the left, the first segment ``j`` with no more
    than ``j`` edits up to its end is whole and has exactly ``j`` edits before
    it and at most ``e - j`` after it. A longer near line holds it at most ``j``
    words away from its place, and at most ``e - j`` words to the left. The
    longer line probes these places, under the layout of any line that may be
    that much shorter. A place of one word between two segments keeps a typed
    space from changing both.
    """
    found = set()
    for least, following in zip(LAYOUTS, (*LAYOUTS[1:], words + 1)):
        edits = edits_allowed(least)
        if not least <= words < following + edits:
            continue
        step = least // (edits + 1)
        width = step - (edits == 1)
        for j in range(edits + 1):
            for start in range(j * step - min(j, edits - j), j * step + j + 1):
                if start + width <= words:
                    found.add((start, start + width))
    return tuple(sorted(found))


def line_keys(line: bytes) -> list[int]:
    """Search keys of a line; two lines that ``are_near`` share at least one.

    Short lines may differ in one character only: half of the characters,
    counted from the start or the end of the shorter line, stays whole.
    """
    words = words_of(line)
    segments = {b" ".join(words[a:b]) for a, b in windows(min(len(words), LAYOUTS[-1] + 2 * MAX_EDITS))}
    if len(words) <= WORDS_PER_EDIT:
        text = line.decode(errors="replace")
        for length in (len(text) - 1, len(text)):
            half = length // 2
            segments |= {text[:half].encode(), text[half - length:].encode()}
    return [xxhash.xxh3_64_intdigest(s) - (1 << 63) for s in segments]


def sketch(words: list[bytes]) -> int:
    """64 bits, of which each word flips one; an edit changes two of them at most."""
    bits = 0
    for number in map(crc32, words):
        bits ^= 1 << (number & 63)
    return bits


def are_near(a: bytes, b: bytes) -> bool:
    """Whether two lines differ in few words (see ``edits_allowed``), or in one character."""
    x, y = words_of(a), words_of(b)
    return within_edits(x, y, edits_allowed(min(len(x), len(y)))) or (
        abs(len(a) - len(b)) <= 4 and within_edits(a.decode(errors="replace"), b.decode(errors="replace"), 1))


def within_edits(a: Sequence, b: Sequence, max_edits: int) -> bool:
    """Whether two sequences are at most ``max_edits`` insertions, removals and replacements apart.

    The common ends are cut off. The rest goes through the bit-parallel
    recurrence of Hyyrö, "A Bit-Vector Algorithm for Computing Levenshtein and
    Damerau Edit Distances" (2003), in its banded form: a few edits never lead
    further than ``max_edits`` places from the diagonal, so an integer of
    twice that many bits moves down along it. Bit ``t`` stands for row
    ``column - max_edits + t``.
    """
    if len(a) < len(b):
        a, b = b, a
    if len(a) - len(b) > max_edits:
        return False
    a, b = _cut_prefix(a, b)
    a, b = _cut_prefix(a[::-1], b[::-1])
    if not b or max_edits < 2:
        # Rests without a common end are one edit apart only if neither is longer than that.
        return len(a) <= max_edits
    places: dict = {}
    for row, x in enumerate(a):
        places[x] = places.get(x, 0) | 1 << (row + max_edits)
    band = (2 << 2 * max_edits) - 1
    up, down = band ^ ((1 << max_edits) - 1), 0
    # The distance is followed along the lower edge of the band, then along the last row.
    row, score = min(max_edits, len(a)), min(max_edits, len(a))
    for column, x in enumerate(b):
        match = places.get(x, 0) >> column & band
        diagonal = ((((match & up) + up) ^ up) | match | down) & band
        rise, fall = down | (band & ~(diagonal | up)), diagonal & up
        if row < len(a):
            row += 1
            score += not diagonal >> 2 * max_edits & 1
        else:
            bit = row - column - 1 + max_edits
            score += (rise >> bit & 1) - (fall >> bit & 1)
        if score > max_edits + len(b) - column - 1:
            return False
        lower = diagonal >> 1
        up, down = fall | (band & ~(lower | rise)), lower & rise
    return score <= max_edits


def _cut_prefix(a: Sequence, b: Sequence) -> tuple[Sequence, Sequence]:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return a[low:], b[low:]


def long_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """One row per long line: its place, a 128-bit hash, and its search keys where the task first meets it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[bytes] = set()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for at, line in enumerate(text.split(b"\n")):
                    line = line.strip()
                    if is_long(line, min_words):
                        name = xxhash.xxh3_128_digest(line)
                        rows.append((doc_id, at, name, None if name in met else line_keys(line)))
                        met.add(name)
            if len(met) > 1_000_000:
                met.clear()
            columns = [list(c) for c in zip(*rows)] or [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("at", pa.int32()), ("name", pa.binary()), ("keys", pa.list_(pa.int64()))])
    texts = documents.where("doc_id is not null and text is not null")
    return texts.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text")).mapInArrow(
        run, "doc_id long, at int, name binary, keys array<long>"
    )


def repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, at`` of every long line that an earlier line equals or is near to.

    Lines are ordered by document id and place. Equal lines are one entry of
    the search, so a line that many documents share costs no more than
    another; only lines that share a search key are read again and compared.
    """
    lines = materialize(long_lines(documents, min_words), "lines")
    found = lines.groupBy("name").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count(F.lit(1)).alias("copies"))
    found = materialize(found, "distinct_lines")
    copies = lines.select("doc_id", "at", "name").join(found.where("copies > 1").select("name", "first"), "name")
    copies = copies.where(F.struct("doc_id", "at") != F.col("first")).select("doc_id", "at")

    line = F.xxhash64("name").alias("line")
    meeting = _meeting_lines(lines.where("keys is not null").select(F.explode("keys").alias("key"), line))
    places = found.select(line, F.col("first.doc_id").alias("doc_id"), F.col("first.at").alias("at"))
    wanted = materialize(meeting.join(places, "line").select("unit", "side", "doc_id", "at"), "meeting_lines")
    return copies.union(_later_neighbours(documents, wanted)).distinct()


def _meeting_lines(keys: DataFrame) -> DataFrame:
    """``unit, side, line`` of lines that share a key; a unit is a tile of lines to compare, or two tiles, one on each ``side``.

    Near lines share most of their keys, so equal sets are kept once.
    """
    of_key = Window.partitionBy("key")
    # All steps up to the tiles use this one exchange by key.
    numbered = keys.repartition("key").groupBy("key", "line").count().select(
        "key", "line", F.count(F.lit(1)).over(of_key).alias("lines"), F.row_number().over(of_key.orderBy("line")).alias("number"))
    tiles = F.ceil(F.col("lines") / TILE_LINES)
    tiled = numbered.where("lines > 1").withColumn("tile", F.floor((F.col("number") - 1) / TILE_LINES)).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), tiles - 1)))
    member = F.struct((F.col("tile") > F.col("other")).alias("side"), "line")
    units = tiled.groupBy("key", F.least("tile", "other").alias("a"), F.greatest("tile", "other").alias("b")).agg(
        F.array_sort(F.collect_set(member)).alias("set"))
    sets = units.groupBy(F.xxhash64("set").alias("unit")).agg(F.any_value("set").alias("set"))
    return sets.select("unit", F.inline("set"))


def _later_neighbours(documents: DataFrame, wanted: DataFrame) -> DataFrame:
    """Lines of ``wanted(unit, side, doc_id, at)`` with a near earlier line in the same unit."""
    by_document = wanted.groupBy(F.col("doc_id").alias("id")).agg(F.collect_list(F.struct("unit", "side", "at")).alias("places"))
    holding, _ = split_by_ids(documents.select("doc_id", "text"), wanted.select("doc_id"))
    read = holding.join(by_document.hint("shuffle_hash"), F.col("doc_id") == F.col("id"))
    split = read.select("doc_id", F.split("text", "\n").alias("lines"), "places")
    units = split.select("doc_id", F.inline(F.transform("places", lambda p: F.struct(
        p["unit"].alias("unit"), p["side"].alias("side"), p["at"].alias("at"), F.get(F.col("lines"), p["at"]).cast("binary").alias("line")))))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        later: set[tuple[int, int]] = set()
        for _, unit in groupby(rows(batches), itemgetter(0)):
            # Rows that repeat a doc_id may lack a line that the others have.
            _find_later([((doc_id, at), side, line.strip()) for _, doc_id, at, side, line in unit if line is not None], later)
            if len(later) >= 1_000_000:
                yield batch_of(later)
                later.clear()
        yield batch_of(later)

    def batch_of(places: set[tuple[int, int]]) -> pa.RecordBatch:
        ids, ats = zip(*places) if places else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(ats, pa.int32())], ["doc_id", "at"])

    ordered = units.select("unit", "doc_id", "at", "side", "line").repartition("unit").sortWithinPartitions("unit", "doc_id", "at")
    return ordered.mapInArrow(run, "doc_id long, at int")


def _find_later(lines: list[tuple[tuple[int, int], bool, bytes]], later: set[tuple[int, int]]) -> None:
    """Adds to ``later`` the places of lines near to an earlier one, on the other side where there are two.

    Lines already in ``later`` are not looked up again. Sketches rule out most others at once.
    """
    bits = np.array([sketch(words_of(line)) for *_, line in lines], dtype=np.uint64)
    sides = np.array([side for _, side, _ in lines], dtype=bool)
    two_sides = sides.any() and not sides.all()
    for n, (place, side, line) in enumerate(lines):
        if place not in later:
            alike = np.bitwise_count(bits[:n] ^ bits[n]) <= 2 * MAX_EDITS
            if two_sides:
                alike &= sides[:n] != side
            if any(lines[k][0] != place and are_near(line, lines[k][2]) for k in np.flatnonzero(alike).tolist()):
                later.add(place)


def drop_repeated_lines(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The documents without their repeated lines, and ``n_dropped``, how many each lost.

    Every document stays, with empty text if all of its lines were repeats;
    ``n_chars``, where there is such a column, follows the new text. Lines
    below ``min_words`` words stay, unless they have ``MIN_CHARACTERS`` in a
    script without spaces; so do texts that are null or have no id.
    Rows that repeat a doc_id lose the same lines. Other columns stay as they
    are; one named ``n_dropped`` is replaced.
    """
    gone, places = unused_name(documents, "gone_id"), unused_name(documents, "gone_places")
    repeated = materialize(repeated_lines(documents, min_words), "repeated_lines")
    dropped = repeated.groupBy(F.col("doc_id").alias(gone)).agg(F.collect_set("at").alias(places))
    # Only documents that may lose a line have to move.
    losing, whole = split_by_ids(documents, repeated.select("doc_id"))
    joined = losing.join(dropped.hint("shuffle_hash"), F.col("doc_id") == F.col(gone), "left")
    kept = F.filter(F.split("text", "\n"), lambda _, at: ~F.array_contains(F.col(places), at))
    out = joined.withColumn("text", F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(kept, "\n")))
    if "n_chars" in documents.columns:
        count = F.length("text").cast(documents.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col(places).isNull(), F.col("n_chars")).otherwise(count))
    out = out.withColumn("n_dropped", F.coalesce(F.size(places), F.lit(0)).cast("long")).drop(gone, places)
    return out.unionByName(whole.withColumn("n_dropped", F.lit(0).cast("long")))
