"""Finding benchmark passages inside documents, word for word."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import split_words
from shopflow.operators.common import broadcast_if_small
from shopflow.session import materialize

WINDOW_WORDS = 13
SHINGLE_WORDS = 3
# A document counts as contaminated from this share of words inside benchmark windows: one in twenty.
MIN_HIT_SHARE = 20
# Benchmark shingles are sent to every task up to this many rows (16 bytes each); beyond it Spark joins by key.
BROADCAST_ROWS = 1_000_000

# Words are runs of ASCII letters and digits and of any characters beyond ASCII; this is what lies between them.
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _lower(text: Column) -> Column:
    return F.translate(text, CAPITALS, CAPITALS.lower())


def _shingles(frame: DataFrame, words: str, length: int, *kept: str) -> DataFrame:
    """The columns ``kept``, and ``at, gram`` of every run of ``length`` words, hashed."""
    shifted = [F.slice(words, k + 1, F.size(words)) for k in range(length)]
    runs = frame.select(*kept, F.posexplode(F.arrays_zip(*[c.alias(f"w{k}") for k, c in enumerate(shifted)])).alias("at", "run"))
    # Runs that start too close to the end lack their last word.
    return runs.where(F.col("run").getField(f"w{length - 1}").isNotNull()).select(
        *kept, "at", F.xxhash64(*[F.col("run").getField(f"w{k}") for k in range(length)]).alias("gram"))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """``item_id, window, words``: every window of each item; a short item is one window."""
    words = benchmark.select(F.col("item_id").cast("string").alias("item_id"), split_words(_lower(F.col("text")), GAP).alias("words"))
    words = words.where(F.size("words") > 0)
    last = F.greatest(F.size("words") - WINDOW_WORDS, F.lit(0))
    windows = words.select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(F.col("words"), i + 1, WINDOW_WORDS))).alias("words"))
    return windows.select("item_id", F.array_join("words", " ").alias("window"), "words").distinct()


def find_windows(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, n_items, items_sha256, contaminated`` for every document.

    A prefix-filtered join: a window can only occur where all of its shingles
    do, so it is looked up by the one that is rarest in the corpus. Positions
    and lengths rule out windows that would not fit, and the rest are compared
    word for word. Shingles ignore case in all alphabets, which can only add
    lookups; the comparison itself lowers A to Z alone. Null and empty texts
    have no words, null item ids name no item, and repeated rows return
    repeated rows. Rows that repeat a doc_id, or have none, look up the
    windows of all of them and are each judged by their own text.
    """
    items = materialize(benchmark_windows(benchmark), "windows")
    windows = items.select("window", "words").distinct()
    folded = windows.select("window", F.size("words").alias("length"), F.transform("words", F.lower).alias("words"))
    texts = documents.where("text is not null").select("doc_id", split_words(F.lower("text"), GAP).alias("words"))
    # Items of one or two words need shingles of their own length, which are read only if there are such items.
    lengths = [r[0] for r in folded.select(F.least("length", F.lit(SHINGLE_WORDS)).alias("n")).distinct().orderBy("n").collect()]
    lengths = lengths or [SHINGLE_WORDS]
    of_length = {n: folded.where(F.least("length", F.lit(SHINGLE_WORDS)) == n) for n in lengths}
    needed = materialize(reduce(DataFrame.union, [_shingles(f, "words", n, "window", "length") for n, f in of_length.items()]), "shingles")
    grams = broadcast_if_small(needed.select("gram").distinct(), BROADCAST_ROWS)
    runs = reduce(DataFrame.union, [_shingles(texts, "words", n, "doc_id") for n in lengths])
    hits = materialize(runs.join(grams, "gram", "left_semi"), "hits")

    common = hits.groupBy("gram").agg(F.count(F.lit(1)).alias("hits"))
    rarest = (
        needed.join(common, "gram", "left").groupBy("window", "length")
        .agg(F.min(F.struct("hits", "at", "gram")).alias("r"), F.count(F.when(F.col("hits").isNull(), 1)).alias("absent"))
        .where("absent = 0").select("window", "length", F.col("r.at").alias("offset"), F.col("r.gram").alias("gram"))
    )
    found = hits.join(rarest, "gram").withColumn("start", F.col("at") - F.col("offset")).where("start >= 0")
    lookups = found.groupBy(F.col("doc_id").alias("id")).agg(F.collect_set(F.struct("start", "length", "window")).alias("lookups"))

    text = documents.select("doc_id", F.explode(F.array(split_words(F.col("text"), GAP))).alias("words"))
    joined = text.join(lookups.hint("shuffle_hash"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
    real = F.filter("lookups", lambda c: (c["start"] + c["length"] <= F.size("words")) & (
        _lower(F.array_join(F.slice(F.col("words"), c["start"] + 1, c["length"]), " ")) == c["window"]))
    checked = joined.select("doc_id", F.size("words").cast("long").alias("n_words"), F.explode(F.array(F.coalesce(real, F.array().cast(
        "array<struct<start:int,length:int,window:string>>")))).alias("real"))
    covered = F.flatten(F.transform("real", lambda c: F.sequence(c["start"], c["start"] + c["length"] - 1)))
    hit = materialize(checked.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "n_words", F.size(F.array_distinct(covered)).cast("long").alias("n_hit"),
        F.array_distinct(F.transform("real", lambda c: c["window"])).alias("windows"),
    ), "matches")

    names = hit.select("row", F.explode("windows").alias("window")).join(items.where("item_id is not null"), "window")
    named = names.groupBy("row").agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    ids = F.coalesce("items", F.array().cast("array<string>"))
    return hit.join(named, "row", "left").select(
        "doc_id", "n_words", "n_hit", F.size(ids).cast("long").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (MIN_HIT_SHARE * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )
