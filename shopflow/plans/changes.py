"""Queries over the database change stream: parsing, routing and dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators import cdc, dims, history, insights
from shopflow.plans import defaults
from shopflow.session import materialize
from shopflow.sources.tables import read_table


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed change rows (copies not yet removed)."""
    return cdc.parse_changes(read_table(spark, base_dir, "db_changes"))


def routed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed changes with the route kinds that applied on arrival."""
    return cdc.with_routes(changes(spark, base_dir), read_table(spark, base_dir, "table_routes"))


def parse_db_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per change with its envelope fields and untyped row data."""
    return cdc.parsed_changes(changes(spark, base_dir))


def classify_change_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes with an operation code; other change types dropped."""
    return cdc.classified(changes(spark, base_dir))


def live_routing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which route kinds applied to each change when it arrived."""
    return cdc.live_routing(routed(spark, base_dir))


def fact_change_topics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fact changes as row data with their destination stream."""
    return cdc.fact_changes(routed(spark, base_dir))


def dimension_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dimension changes with table, id, operation and data."""
    return cdc.dimension_changes(routed(spark, base_dir))


def dimension_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current row of every dimension record."""
    return cdc.dimension_snapshot(cdc.dimension_rows(routed(spark, base_dir)))


def route_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Changes sent to each destination, computed without writing the outputs."""
    return cdc.destination_counts(routed(spark, base_dir))


def user_dimension(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Current user attributes with age."""
    return dims.user_dimension(changes(spark, base_dir), as_of)


def province_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current province attributes."""
    return dims.province_dimension(changes(spark, base_dir))


def age_years(spark: SparkSession, base_dir: str, as_of: str = defaults.AS_OF) -> DataFrame:
    """Completed years of age of every user with a known birthday."""
    users = user_dimension(spark, base_dir, as_of)
    return users.where(F.col("birthday").isNotNull()).select("user_id", "birthday", F.col("user_age").alias("age"))


def late_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day and table of both databases: changes that arrived after a later change of the same row."""
    shop, members = (
        cdc.parse_changes(read_table(spark, base_dir, name)).select(F.lit(name).alias("source"), "table", "op", "has_data", "data_id", "change_seq", "arrival_ts")
        for name in ("db_changes", "member_changes")
    )
    return insights.late_changes(shop.union(members))


def dimension_history(spark: SparkSession, base_dir: str, written: DataFrame | None = None) -> DataFrame:
    """Every version of each dimension row of both databases, with the time it was valid.

    The versions are written with their row data. ``written``, an earlier
    result of ``history.dimension_versions``, is merged in, so that the tables
    need to hold new and late changes only.
    """
    shop = cdc.dimension_rows(routed(spark, base_dir), extra=["commit_ts"])
    members = cdc.dimension_rows(
        cdc.parse_changes(read_table(spark, base_dir, "member_changes")).withColumn("as_dim", F.lit(True)), extra=["commit_ts"])
    found = shop.withColumn("source", F.lit("shop")).unionByName(members.withColumn("source", F.lit("members")))
    found = found.withColumnRenamed("commit_ts", "valid_from").select(history.CHANGE_COLUMNS)
    if written is not None:
        found = found.unionByName(written.select(history.CHANGE_COLUMNS))
    versions = materialize(history.dimension_versions(found), "dimension_history")
    return versions.where("op <> 'D'").select("table", "id", "change_seq", "op", "valid_from", "valid_to", "is_current")
