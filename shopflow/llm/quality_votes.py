"""Quality filtering by rules that vote, weighted by accuracies learnt without labels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.session import materialize

WINDOW_WORDS = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\r\x0b\x0c"
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
KEEP_AT = 0.5
# Belief, before any data, in a document that some rule calls bad, and in one that none does.
DOUBTED, UNDOUBTED = 0.2, 0.95

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
# Further counts that only the rules read: ASCII capitals, and exclamation and question marks.
EXTRA = ["n_capitals", "n_marks"]
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def repeated_words(words: list[bytes], size: int = WINDOW_WORDS) -> int:
    """Words lying in a window of ``size`` words that occurs at least twice."""
    windows = list(zip(*[words[i:] for i in range(size)]))
    if len(set(windows)) == len(windows):
        return 0
    first: dict[tuple[bytes, ...], int] = {}
    starts = np.zeros(len(windows) + 1, dtype=bool)
    for at, window in enumerate(windows):
        earlier = first.setdefault(window, at)
        if earlier != at:
            starts[at] = starts[earlier] = True
    covered = np.zeros(len(words) + 1, dtype=np.int64)
    at = np.flatnonzero(starts)
    np.add.at(covered, at, 1)
    np.add.at(covered, at + size, -1)
    return int((np.cumsum(covered) > 0).sum())


def text_counts(text: str | None) -> tuple[int, ...]:
    """The counts of ``COUNTS`` and ``EXTRA`` over one whole text."""
    text = text or ""
    # Splitting bytes ends words at ASCII spaces only, where str.split() would also take others.
    data = text.encode()
    words = data.split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    in_words = len(text) - sum(map(text.count, SPACES))
    return (
        len(words), in_words, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated_words(words),
        len(data) - len(data.translate(None, CAPITALS)), text.count("!") + text.count("?"),
    )


def count_all(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every row, from whole texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_counts(t) for t in batch.column(1).to_pylist()]
            counts = np.array(rows, dtype=np.int64).reshape(-1, len(names))
            yield pa.RecordBatch.from_arrays([batch.column(0), *[pa.array(c) for c in counts.T]], ["doc_id", *names])

    names = COUNTS + EXTRA
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, " + ", ".join(f"{c} long" for c in names))


def rule_votes() -> dict[str, Column]:
    """Votes by rule: 1 for good, -1 for bad, 0 where the rule has no opinion.

    Most rules know one kind of bad text each and abstain on all others;
    ``prose`` speaks for texts that look like running text in every respect.
    """
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    symbols, marks = F.col("n_symbols") / words, F.col("n_marks") / words
    capitals, repeats, length = F.col("n_capitals") / letters, F.col("n_repeat_words") / words, F.col("word_chars") / words
    prose = (symbols < 0.02) & (marks < 0.1) & (capitals < 0.15) & (repeats < 0.05) & length.between(3, 10) & (F.col("n_dup_lines") < 2)

    def bad(when: Column) -> Column:
        return F.when(when, -1).otherwise(0)

    return {
        "symbols": bad(symbols > 0.1),
        "marks": bad(marks > 0.3),
        "capitals": bad(capitals > 0.4),
        "repeats": bad(100 * repeats > MAX_REPEAT_PERCENT),
        "lines": bad((F.col("n_dup_lines") >= 3) & (repeats > 0.1)),
        "word_length": bad((length < 2) | (length > 14)),
        "prose": F.when(prose, 1).otherwise(0),
    }


def vote_evidence(votes: np.ndarray, rows: np.ndarray, rounds: int = 100) -> tuple[float, np.ndarray]:
    """Log-odds of a good document before any vote, and those each vote adds, by expectation-maximisation.

    ``votes`` holds the distinct vote patterns and ``rows`` how many documents
    show each. As in Dawid and Skene (1979), every rule has its own rate of
    each vote among good and among bad documents; abstaining says nothing. The
    second result has a row per rule and a column per vote, bad and good.
    """
    chosen = np.stack([votes == v for v in (-1, 1)], axis=2).astype(float)
    good = np.where((votes == -1).any(axis=1), DOUBTED, UNDOUBTED)
    for _ in range(rounds):
        share = np.clip((rows @ good + 1) / (rows.sum() + 2), 0.001, 0.999)
        rates = [(np.tensordot(rows * belief, chosen, 1) + 0.5) / (rows @ belief + 1) for belief in (good, 1 - good)]
        start, evidence = float(np.log(share / (1 - share))), np.log(rates[0] / rates[1])
        good = 1 / (1 + np.exp(-np.clip(start + (chosen * evidence).sum(axis=(1, 2)), -30, 30)))
    return start, evidence


def filter_by_votes(documents: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, the probability ``good`` and ``kept`` for every row.

    ``base_failed`` marks texts of fewer than ``MIN_WORDS`` words or with more
    than ``MAX_REPEAT_PERCENT`` percent of repeated words; they are never
    kept. The others are kept by the rules' weighted vote, whose weights are
    learnt from the vote patterns of all documents, of which there are at most
    3 to the number of rules. Null and empty texts have zero counts.
    """
    counted = materialize(count_all(documents), "counts")
    rules = rule_votes()
    voted = counted.select("*", *[v.alias(f"vote_{n}") for n, v in rules.items()])
    names = [f"vote_{n}" for n in rules]
    patterns = voted.groupBy(*names).agg(F.count(F.lit(1)).alias("rows")).orderBy(*names).collect()
    table = np.array([list(p) for p in patterns], dtype=float).reshape(-1, len(names) + 1)
    start, evidence = vote_evidence(table[:, :-1], table[:, -1])
    odds = F.lit(start)
    for name, (bad, good) in zip(names, evidence.tolist()):
        odds = odds + F.when(F.col(name) == 1, good).when(F.col(name) == -1, bad).otherwise(0.0)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (
        voted.withColumn("base_failed", failed).withColumn("good", 1 / (1 + F.exp(-odds)))
        .select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("good") >= KEEP_AT)).alias("kept"), "good")
    )
