"""A document quality classifier made of readable rules over text statistics."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopflow.llm.text import in_fold, labelled_sample
from shopflow.session import materialize

FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
TREES, DEPTH = 16, 3
# Cut points tried per statistic; rare kinds of bad text need fine ones.
BINS = 256
LASSO = 0.0002
# Log-odds given to a corpus whose labels are all alike.
CERTAIN = 4.0

STATISTICS = [
    "words", "bytes_per_word", "symbol_share", "mark_share", "capital_share", "digit_share", "repeat_share", "repeated_line_share",
]
SYMBOLS = b"#*$%&|<>{}[]\\^~=_"
CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
DIGITS = b"0123456789"

Rule = tuple[tuple[str, str, float], ...]


def statistics(text: str | None) -> tuple[float, ...]:
    """The values of ``STATISTICS`` over one whole text; all are zero for a null or empty one."""
    data = (text or "").encode()
    words, lines = data.split(), data.split(b"\n")
    n, size = max(1, len(words)), max(1, len(data))
    return (
        math.log1p(len(words)), len(data) / n, (size - len(data.translate(None, SYMBOLS))) / size if data else 0.0,
        (data.count(b"!") + data.count(b"?")) / n, (len(data) - len(data.translate(None, CAPITALS))) / size,
        (len(data) - len(data.translate(None, DIGITS))) / size, sum(map(eq, words, words[1:])) / n, 1 - len(set(lines)) / len(lines),
    )


def measure(documents: DataFrame, *kept: str) -> DataFrame:
    """The columns ``kept`` and the statistics of every row's whole ``text``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.array([statistics(t) for t in batch.column(len(kept)).to_pylist()], dtype=float).reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, values.T)], [*kept, *STATISTICS])

    rows = documents.select(*kept, F.col("text").cast("string").alias("text"))
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + [f"{c} double" for c in STATISTICS])
    return rows.mapInArrow(run, schema)


def tree_rules(description: str, names: list[str]) -> list[Rule]:
    """Every path from a root to an inner or leaf node of Spark's printed trees, as a conjunction."""
    rules: set[Rule] = set()
    path: list[tuple[str, str, float]] = []
    for line in description.splitlines():
        found = re.match(r"( *)(?:If|Else) \(feature (\d+) (<=|>) ([-+.\dEe]+)\)", line)
        if line.lstrip().startswith("Tree"):
            path, base = [], None
        elif found:
            indent = len(found[1])
            base = indent if base is None else base
            path = path[: indent - base] + [(names[int(found[2])], found[3], float(found[4]))]
            rules.add(tuple(path))
    return sorted(rules)


def rule_column(rule: Rule) -> Column:
    """1.0 where all conditions of the rule hold, else 0.0."""
    holds = F.lit(True)
    for name, sign, bound in rule:
        holds = holds & ((F.col(name) <= bound) if sign == "<=" else (F.col(name) > bound))
    return holds.cast("double")


def fit_rules(sample: DataFrame) -> tuple[float, list[tuple[Rule, float]]]:
    """Intercept and weighted rules learnt from ``text, label`` rows.

    A small forest proposes rules, its tree paths; a lasso logistic regression
    on the rules keeps few of them. With labels of one kind only, or none,
    there are no rules and the intercept alone gives the share of label 1
    (a half without labels).
    """
    # The written sample is bounded, so one task reads it; more would only slow the many short training steps.
    stats = materialize(measure(sample, "label"), "quality").coalesce(1)
    rows, good = stats.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if good in (0, rows):
        return CERTAIN * (2 * good / rows - 1) if rows else 0.0, []
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, maxBins=BINS, seed=7, featuresCol="x").fit(
        VectorAssembler(inputCols=STATISTICS, outputCol="x").transform(stats)
    )
    rules = tree_rules(forest.toDebugString, STATISTICS)
    flags = stats.select("label", *[rule_column(r).alias(f"r{i}") for i, r in enumerate(rules)])
    model = LogisticRegression(elasticNetParam=1.0, regParam=LASSO, featuresCol="x", maxIter=50).fit(
        VectorAssembler(inputCols=flags.columns[1:], outputCol="x").transform(flags)
    )
    kept = [(r, float(w)) for r, w in zip(rules, model.coefficients.toArray()) if w]
    return float(model.intercept), kept


def score_quality(documents: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``labels(doc_id, quality)`` teaches the rules, from at most
    ``max_training_rows`` labelled documents outside the held-out fold; the
    score is a plain column expression over whole texts. Null and empty texts
    are scored by their zero statistics. Repeated rows return repeated rows.
    """
    held_out = in_fold(F.col("doc_id"), FOLDS, HELD_OUT_FOLD)
    intercept, rules = fit_rules(labelled_sample(documents, labels, "quality", held_out, max_training_rows))
    logit = F.lit(intercept)
    for rule, weight in rules:
        logit = logit + weight * rule_column(rule)
    scored = measure(documents, "doc_id").select("doc_id", held_out.alias("held_out"), (1 / (1 + F.exp(-logit))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
