"""Turns raw documents into a training mix, stage by stage.

Each stage takes ``(spark, docs, base_dir)`` and returns a DataFrame; all but
the last return the columns of ``docs``. ``run`` writes every stage's result
as Parquet in the shared checkpoint folder and hands the next stage that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import decontamination, line_dedup, mixing, quality_model, simhash
from shopflow.llm.text import unused_name
from shopflow.session import materialize


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` but for those whose id is in ``dropped(doc_id)``."""
    gone = unused_name(docs, "gone_id")
    return docs.join(dropped.select(F.col("doc_id").alias(gone)), F.col("doc_id") == F.col(gone), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = quality_model.score_quality(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return _without(docs, scored.where("predicted = 0"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line."""
    return line_dedup.drop_repeated_lines(docs).select(docs.columns)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return _without(docs, simhash.near_groups(docs).where("component_id <> doc_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that do not hold benchmark passages."""
    found = decontamination.find_windows(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))
    return _without(docs, found.where("contaminated"))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Words that the training mix takes of each remaining document."""
    return mixing.words_taken(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", keep_one_per_group),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages in order over ``documents``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir), name.replace(" ", "_"))
    return docs
