"""The tables that item dashboards read: wide order lines, the words of their products, and statistics, all by day.

They are written by a job and then serve any number of questions, each of
which reads the folder of one day.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopflow.operators import search
from shopflow.plans import defaults
from shopflow.plans.orders import order_wide_join
from shopflow.session import new_work_dir
from shopflow.sources.tables import read_table

DAY = "create_date"
# Application, folder, state of its changes and reference date -> folder of the tables written for it.
_written: dict[tuple, str] = {}


@dataclass
class DayTables:
    """The written tables."""

    wide: DataFrame
    words: DataFrame
    statistics: DataFrame

    def on(self, day: str) -> DayTables:
        """The rows of one day."""
        return DayTables(*(t.where(F.col(DAY) == F.lit(day).cast("date")) for t in (self.wide, self.words, self.statistics)))


def write_by_day(rows: DataFrame, path: str, sort: list[str] | None = None) -> DataFrame:
    """Writes ``rows`` in a folder for each day, in few files, and reads them back."""
    placed = rows.hint("rebalance", DAY)
    if sort:
        placed = placed.sortWithinPartitions(DAY, *sort)
    placed.write.partitionBy(DAY).parquet(path)
    schema = StructType([f for f in rows.schema.fields if f.name != DAY] + [rows.schema[DAY]])
    return rows.sparkSession.read.schema(schema).parquet(path).select(*rows.columns)


def write_day_tables(wide: DataFrame, out_dir: str) -> DayTables:
    """Writes all three tables under ``out_dir``. Words are sorted, so that a search skips the others of its day."""
    stored = write_by_day(wide, f"{out_dir}/wide")
    words = write_by_day(search.word_table(stored, "sku_name", DAY, "detail_id"), f"{out_dir}/words", ["word"])
    return DayTables(stored, words, write_by_day(search.day_statistics(stored, "sku_name", DAY), f"{out_dir}/statistics"))


def read_day_tables(spark: SparkSession, out_dir: str) -> DayTables:
    """The tables that ``write_day_tables`` wrote under ``out_dir``."""
    return DayTables(*(spark.read.parquet(f"{out_dir}/{name}") for name in ("wide", "words", "statistics")))


def day_tables(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DayTables:
    """The day tables of the changes under ``base_dir``, written when first asked for and again once the changes differ."""
    files = read_table(spark, base_dir, "db_changes").select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    state = files.distinct().agg(F.bit_xor(F.xxhash64(*files.columns))).first()[0]
    known = (spark.sparkContext.applicationId, base_dir, state, as_of)
    if known not in _written:
        out_dir = f"{new_work_dir(spark, 'day_tables')}/tables"
        tables = write_day_tables(order_wide_join(spark, base_dir, as_of), out_dir)
        _written[known] = out_dir
        return tables
    return read_day_tables(spark, _written[known])
