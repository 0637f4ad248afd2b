"""The corpus operators applied to whole tables: functions of ``(spark, base_dir)``."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.llm import (
    decontamination, html_text, licences, line_dedup, mixing, packing, quality_model, quality_votes, simhash, tokens, toxicity, vector_codes,
)
from shopflow.operators.common import broadcast_if_small

# Labels up to which a total of each is sent to all tasks.
FEW_LABELS = 10_000


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_groups(_table(spark, base_dir, "documents"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's quality score from the rule ensemble."""
    return quality_model.score_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def page_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of each web page."""
    return html_text.extract_text(_table(spark, base_dir, "pages"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of each document that the training mix takes."""
    return mixing.words_taken(_table(spark, base_dir, "documents"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's toxicity score."""
    return toxicity.score_toxicity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def documents_kept_by_votes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text counts of each document and whether the voting rules keep it."""
    return quality_votes.filter_by_votes(_table(spark, base_dir, "documents")).drop("good")


def licence_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    return licences.scan_licences(_table(spark, base_dir, "documents"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return decontamination.find_windows(_table(spark, base_dir, "documents"), _table(spark, base_dir, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    return line_dedup.drop_repeated_lines(_table(spark, base_dir, "documents"))


def packed_documents(spark: SparkSession, base_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into as few training sequences as possible."""
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = tokens.token_pieces(_table(spark, base_dir, "documents"), tokenizer_file, packing.SEQUENCE_TOKENS)
    pieces = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.pack(pieces, ["doc_id", "piece"])


def coded_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """All embeddings as codes of 16 parts, with the error of each vector and of its label."""
    books, coded = vector_codes.compress(_table(spark, base_dir, "embeddings"))
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(broadcast_if_small(by_label, FEW_LABELS), F.col("label").eqNullSafe(F.col("of_label")))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return joined.select("vec_id", F.lower(F.hex("codes")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
