"""Toxicity scores from many weak voters whose reliability is learnt, not set."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import in_fold, labelled_sample

FOLDS, HELD_OUT_FOLD = 5, 0
THRESHOLD = 0.5
MAX_TRAINING_ROWS = 20_000
# Letters of a word that a pattern voter looks at: it fires on any word that begins with them.
PATTERN_LETTERS = 6
# A term becomes a voter if this many labelled toxic texts hold it, at this many times the rate of the others.
MIN_SUPPORT, MIN_LIFT, MAX_VOTERS = 4, 20.0, 400
MIN_TELLING = 4.0
# Distinct hashed term ids.
TERMS = 1 << 18
RIDGE, RATE = 0.00001, 0.3


def term_ids(text: str | None) -> np.ndarray:
    """Hashed ids of a text's distinct lower-case words, and of the beginnings (marked ``*``) of its longer words."""
    text = (text or "").lower()
    words = set(_WORD.findall(text))
    words |= {w[:PATTERN_LETTERS] + "*" for w in words if len(w) > PATTERN_LETTERS}
    if not text.isascii():
        words |= set(_UNSPACED.findall(text))
    return np.unique(np.fromiter((zlib.crc32(w.encode()) & (TERMS - 1) for w in words), dtype=np.int32, count=len(words)))


# Words, and pairs of neighbouring characters in scripts that set no spaces between words.
_WORD = re.compile(r"(?:(?![\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff])[^\W\d_]){3,}")
_UNSPACED = re.compile(r"(?=([\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff]{2}))")


class Terms:
    """Term ids of many texts, end to end, with the text each belongs to."""

    def __init__(self, ids: np.ndarray, row: np.ndarray, texts: int):
        self.ids, self.row, self.texts = ids, row, texts

    def only(self, chosen: np.ndarray) -> Terms:
        """The same texts with no other than the chosen terms."""
        kept = chosen[self.ids]
        return Terms(self.ids[kept], self.row[kept], self.texts)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Per text, the sum of its terms' weights."""
        return np.bincount(self.row, weights=weights[self.ids], minlength=self.texts)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per term, the sum of its texts' values."""
        return np.bincount(self.ids, weights=values[self.row], minlength=TERMS)


def find_voters(terms: Terms, toxic: np.ndarray) -> np.ndarray:
    """Terms that labelled toxic texts hold far more often than others, the most frequent first."""
    bad, good = terms.totals(toxic), terms.totals(1 - toxic)
    lift = (bad / (toxic.sum() + 1)) / ((good + 0.5) / ((1 - toxic).sum() + 1))
    found = np.flatnonzero((bad >= MIN_SUPPORT) & (lift >= MIN_LIFT))
    return found[np.argsort(-bad[found], kind="stable")][:MAX_VOTERS]


def label_model(votes: np.ndarray, share: float, rounds: int = 8) -> np.ndarray:
    """Probability of toxicity per row of ``votes`` (0 or 1 per voter), given only the ``share`` of toxic texts.

    Expectation-maximisation over two hidden classes gives each voter's rate of
    firing in either class; a silent voter abstains, since toxic texts of one
    language do not hold the insults of another. Voters that fire together more
    often than the classes explain are correlated: where several of them fire,
    each one's evidence shrinks by the share of its variance that the others explain.
    """
    share = float(np.clip(share, 1e-4, 0.5))
    belief = np.where(votes.any(axis=1), 0.9, 0.01)
    for _ in range(rounds):
        weight = np.stack([1 - belief, belief])
        rates = (weight @ votes + 0.05) / (weight.sum(axis=1, keepdims=True) + 1)
        rest = votes - np.where(belief[:, None] > 0.5, rates[1], rates[0])
        spread = np.sqrt((rest**2).sum(axis=0)) + 1e-9
        alike = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1) ** 2
        np.fill_diagonal(alike, 1)
        evidence = (votes * np.log(rates[1] / rates[0]) / np.maximum(votes @ alike, 1)).sum(axis=1)
        # The start is where the mean belief meets the known share of toxic texts.
        low, high = -50.0, 50.0
        for _ in range(40):
            start = (low + high) / 2
            belief = 1 / (1 + np.exp(-np.clip(evidence + start, -30, 30)))
            low, high = (start, high) if belief.mean() < share else (low, start)
    return belief


def fit_linear(terms: Terms, belief: np.ndarray, steps: int = 300) -> tuple[np.ndarray, float]:
    """Weights and base of a logistic regression on probabilities, by gradient steps scaled per weight.

    Only terms at least ``MIN_TELLING`` times as frequent in texts judged toxic
    get a weight: the others could only add the noise of long texts.
    """
    bad, good = terms.totals(belief), terms.totals(1 - belief)
    telling = (bad >= 2) & (bad / (belief.sum() + 1) >= MIN_TELLING * (good + 0.5) / ((1 - belief).sum() + 1))
    terms = terms.only(telling)
    weights, base = np.zeros(TERMS), float(np.log(belief.mean() / (1 - belief.mean())))
    seen = np.full(TERMS, 1e-9)
    for _ in range(steps):
        error = 1 / (1 + np.exp(-(terms.sums(weights) + base))) - belief
        slope = terms.totals(error) / terms.texts + RIDGE * weights
        seen += slope**2
        weights -= RATE * slope / np.sqrt(seen)
        base -= error.mean()
    return weights, base


def score_toxicity(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    Labels (``labels(doc_id, toxic)``, at most ``max_training_rows`` outside the
    held-out fold) only pick the voters. The label model then judges the
    sampled texts by their votes, and a linear classifier over hashed terms
    learns those judgements and scores every whole text. Null and empty texts
    have no terms and get the classifier's base score. Without any voter, as
    with labels of one kind only, the score is the share of toxic labels
    throughout, or 0 without labels. Repeated rows return repeated rows.
    """
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    texts = labelled_sample(documents, labels, "toxic", held_out, max_training_rows)

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = pa.array([term_ids(t) for t in batch.column(2).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), ids], ["doc_id", "label", "ids"])

    rows = texts.select(F.col("doc_id").cast("long").alias("doc_id"), "label", F.col("text").cast("string").alias("text"))
    sample = rows.mapInArrow(collect, "doc_id long, label double, ids array<int>").toArrow().sort_by("doc_id").combine_chunks()
    toxic = sample["label"].to_numpy()
    ids = sample["ids"].combine_chunks()
    terms = Terms(ids.flatten().to_numpy(), np.repeat(np.arange(len(ids)), ids.value_lengths().to_numpy()), len(ids))
    voters = find_voters(terms, toxic)
    with np.errstate(divide="ignore"):
        share = toxic.mean() if len(toxic) else 0.0
        weights, base = np.zeros(TERMS), float(np.log(share) - np.log1p(-share))
    if len(voters):
        place = np.full(TERMS, -1)
        place[voters] = np.arange(len(voters))
        fired = place[terms.ids] >= 0
        votes = np.zeros((terms.texts, len(voters)), dtype=np.float32)
        votes[terms.row[fired], place[terms.ids[fired]]] = 1
        weights, base = fit_linear(terms, label_model(votes, toxic.mean()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.array([weights[term_ids(t)].sum() for t in batch.column(1).to_pylist()], dtype=float) + base
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(np.exp(-np.logaddexp(0, -sums)))], ["doc_id", "score"])

    scored = documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
