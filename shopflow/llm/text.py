"""Words, folds and labelled samples shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Words end at the space and at the ASCII controls tab to carriage return only.
SPACES = r"[\x20\x09-\x0D]+"
# Rows of the table that tells which documents may take part in a join: 8 MB of bits.
ID_SLOTS = 1 << 20


def split_words(text: Column, gap: str = SPACES) -> Column:
    """The words of a text between matches of ``gap``; a null text has none.

    Splitting costs a fifth of matching the words themselves.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), gap), "")


def count_words(text: Column) -> Column:
    """Number of words in a text; a null text has none."""
    return F.size(split_words(text)).cast("long")


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, held_out: Column, max_rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``max_rows`` labelled documents outside the held-out fold.

    The rows are those with the smallest id hashes, so reruns agree. Ids and
    labels are picked first; texts are then read for the picked ids only. Of
    rows that repeat an id, the last text in order is taken.
    """
    known = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
    picked = (
        known.groupBy("doc_id").agg(F.max(F.col(label)).cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    # At most ``max_rows`` pairs of an id and a label, so the texts need not move to meet them.
    texts = documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
    return texts.groupBy("doc_id").agg(F.max("text").alias("text"), F.max("label").alias("label"))


def unused_name(frame: DataFrame, name: str) -> str:
    """``name``, or a longer one if ``frame`` has such a column."""
    taken = {c.lower() for c in frame.columns}
    while name in taken:
        name += "_"
    return name


def split_by_ids(documents: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``documents`` in two parts: those whose doc_id may be among ``ids(doc_id)``, and those where it surely is not.

    Each id sets one of ``64 * ID_SLOTS`` bits by its hash. The bits reach every
    task as a table of at most ``ID_SLOTS`` rows, so a join that concerns few
    documents need not move the others. The first part also holds some
    documents with other ids, and more of them the more ids there are.
    """
    slot, bits = unused_name(documents, "id_slot"), unused_name(documents, "id_bits")

    def place(doc_id: Column) -> tuple[Column, Column]:
        number = F.xxhash64(doc_id.cast("long"))
        return F.pmod(F.shiftright(number, 6), F.lit(ID_SLOTS)), F.pmod(number, F.lit(64)).cast("int")

    at, bit = place(F.col("doc_id"))
    taken = ids.where("doc_id is not null").select(at.alias(slot), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
    table = taken.groupBy(slot).agg(F.bit_or("bit").alias(bits))
    marked = documents.join(F.broadcast(table), at == F.col(slot), "left")
    there = F.coalesce(F.call_function("getbit", F.col(bits), bit) == 1, F.lit(False))
    return marked.where(there).drop(slot, bits), marked.where(~there).drop(slot, bits)
