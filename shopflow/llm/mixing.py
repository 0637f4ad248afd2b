"""Mixing sources to target weights with a low-discrepancy schedule of equal-token blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.text import count_words
from shopflow.session import materialize

# Weights of the sources in name order, repeating; the mix holds this share of all words.
WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
# Times that a source may be read in full.
MAX_PASSES = 2
BLOCK_WORDS = 1024
# Rows (documents or slots) that one running sum covers; longer sums add up the totals of such runs.
RUN_ROWS = 4096
CELLS = 1024
# Golden-ratio steps on a ring of 2^31 points: round(2^31 / 1.6180339887), made odd so that every point comes up once.
RING = 1 << 31
STEP = 1_327_217_885


def source_targets(sizes: DataFrame) -> DataFrame:
    """One row per source of ``sizes(source, size)``: its size, documents and target words.

    Sources share the mix by weight. A source whose share exceeds
    ``MAX_PASSES`` times its size stops there and the excess goes to the
    others by weight: sources fill up in the order of size to weight, so
    running sums in that order tell which of them are full. The windows run
    over one row per source.
    """
    named = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    weights = F.array(*[F.lit(float(w)) for w in WEIGHTS])
    rows = named.withColumn("number", number).withColumn("weight", F.get(weights, (F.col("number") - 1) % len(WEIGHTS)))
    rows = rows.withColumn("cap", F.col("source_size") * float(MAX_PASSES))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), "number")
    rows = (
        rows.withColumn("mix", F.sum("source_size").over(everything) * MIX_SHARE)
        .withColumn("filled", F.sum("cap").over(filling.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("open_weight", F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing)))
    )
    left = F.col("mix") - F.coalesce("filled", F.lit(0.0))
    full = F.col("cap") * F.col("open_weight") <= F.col("weight") * left
    rows = rows.withColumn("full", full)
    open_mix = F.first("mix").over(everything) - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    open_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    target = F.when(F.col("full"), F.col("cap")).otherwise(F.col("weight") * open_mix / open_weight)
    return rows.select("source", "source_size", "documents", "number", target.alias("target"))


def _with_start(rows: DataFrame, order: list[str], amount: str, name: str) -> DataFrame:
    """Adds the sum of ``amount`` over all earlier rows of the same source number, by ``run`` and then ``order``."""
    inside = Window.partitionBy("number", "run").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    runs = Window.partitionBy("number").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    totals = rows.groupBy("number", "run").agg(F.sum(amount).alias("total"))
    before = totals.select("number", "run", F.coalesce(F.sum("total").over(runs), F.lit(0)).alias("before"))
    summed = rows.withColumn("inside", F.coalesce(F.sum(amount).over(inside), F.lit(0)))
    return summed.join(before, ["number", "run"]).withColumn(name, F.col("before") + F.col("inside")).drop("before", "inside")


def schedule(targets: DataFrame) -> DataFrame:
    """``slot, number, rank``: which source fills each slot of the mix, and how many of its slots came before.

    Slot k sits at k golden-ratio steps around the ring and belongs to the
    source whose stretch of the cumulative targets covers that point, so
    every stretch of the mix is close to the target shares.
    """
    order = Window.orderBy("number").rowsBetween(Window.unboundedPreceding, 0)
    shares = targets.where("target > 0").withColumn("upto", F.sum("target").over(order))
    shares = shares.withColumn("all", F.sum("target").over(Window.partitionBy()))
    low, high = (F.col("upto") - F.col("target")) / F.col("all"), F.col("upto") / F.col("all")
    shares = shares.select("number", (low * RING).cast("long").alias("low"), (high * RING).cast("long").alias("high"))
    cell = RING // CELLS
    covered = shares.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / cell), F.floor(F.col("high") / cell))))
    slots = targets.agg(F.ceil(F.coalesce(F.sum("target"), F.lit(0.0)) / BLOCK_WORDS)).first()[0]
    points = targets.sparkSession.range(slots).select(F.col("id").alias("slot"), ((F.col("id") % RING) * STEP % RING).alias("point"))
    placed = points.withColumn("cell", F.floor(F.col("point") / cell)).join(covered, "cell").where("point >= low and point < high")
    runs = placed.select("slot", "number", F.floor(F.col("slot") / RUN_ROWS).alias("run"), F.lit(1).alias("one"))
    return _with_start(runs, ["slot"], "one", "rank").select("slot", "number", "rank")


def mix(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mix, and every document with its size and its source's target.

    The first frame holds ``slot, rank, source, doc_id, row, first_word, end_word``:
    in slot order, the stretches of documents to read. Each source is one
    shuffled stream of its documents' words, cut into blocks of
    ``BLOCK_WORDS``, and its r-th slot takes its r-th block; a second pass
    follows where the target asks for it. A source's last blocks have no slot
    where rounding gave it a few slots too few; they come after all others.
    The second frame holds ``doc_id, row, source, size, source_size, target``;
    ``row`` tells rows apart that repeat a doc_id.
    Null texts have no words; a null source is a source; repeated rows are
    documents of their own.
    """
    sized = documents.select("doc_id", "source", count_words(F.col("text")).alias("size"))
    sized = materialize(sized.withColumn("row", F.monotonically_increasing_id()), "sizes")
    targets = materialize(source_targets(sized), "targets")
    t = targets.withColumnRenamed("source", "name")
    known = sized.join(t, F.col("source").eqNullSafe(F.col("name"))).drop("name")
    ring = F.pmod(F.xxhash64("doc_id"), F.lit(RING))
    runs = known.withColumn("ring", ring).withColumn(
        "run", F.floor(F.col("ring") * F.ceil(F.col("documents") / RUN_ROWS) / RING)
    )
    streams = _with_start(runs, ["ring", "doc_id", "size", "row"], "size", "start")
    quota = F.floor(F.col("target") + 0.5)
    passes = streams.withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(MAX_PASSES - 1))))
    begin = F.col("pass") * F.col("source_size") + F.col("start")
    read = passes.withColumn("begin", begin).withColumn("end", F.least(begin + F.col("size"), quota)).where("begin < end")
    blocks = F.sequence(F.floor(F.col("begin") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))
    cut = read.withColumn("rank", F.explode(blocks))
    pieces = cut.select(
        "number", "rank", "source", "doc_id", "row",
        (F.greatest("begin", F.col("rank") * BLOCK_WORDS) - F.col("begin")).alias("first_word"),
        (F.least("end", (F.col("rank") + 1) * BLOCK_WORDS) - F.col("begin")).alias("end_word"),
    )
    mixed = pieces.join(schedule(targets), ["number", "rank"], "left").drop("number")
    return mixed, known.select("doc_id", "row", "source", "size", "source_size", "target")


def words_taken(documents: DataFrame) -> DataFrame:
    """Per document: its size, its source's size and target, and the words of it that the mix takes.

    ``first_slot`` is where the mix first reads the document, null if nowhere
    or only after all numbered slots. Rows that repeat a doc_id each have their own total.
    """
    mixed, known = mix(documents)
    taken = mixed.groupBy("row").agg(
        F.sum(F.col("end_word") - F.col("first_word")).alias("taken"), F.min("slot").alias("first_slot")
    )
    return known.join(taken, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot"
    )
