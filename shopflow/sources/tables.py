"""Batch reads of the warehouse tables, one Parquet table per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def table_path(base_dir: str, name: str) -> str:
    """Path of table ``name`` under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The table ``name`` under ``base_dir``; columns are pruned and filters pushed by the scan."""
    return spark.read.parquet(table_path(base_dir, name))


def read_table_if_exists(spark: SparkSession, base_dir: str, name: str) -> DataFrame | None:
    """The table, or None when it does not exist."""
    try:
        return read_table(spark, base_dir, name)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return None
        raise
