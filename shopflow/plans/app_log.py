"""Queries over the raw app-log stream: parsing, the split outputs and log diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions import json as J
from shopflow.functions.time import epoch_ms_date, epoch_ms_hour
from shopflow.operators import logs, reports
from shopflow.operators.common import drop_copies
from shopflow.session import new_work_dir
from shopflow.sources import sinks
from shopflow.sources.tables import read_table


def records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed app-log rows (copies not yet removed)."""
    return logs.parse_records(read_table(spark, base_dir, "app_log"))


def parse_app_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per record: validity, event time, device and the shape of the record."""
    return logs.parsed_log(records(spark, base_dir))


def log_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be processed, with the reason and the raw line."""
    return logs.rejects(records(spark, base_dir))


def log_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid records carrying an error report, with the error and the raw line."""
    return logs.errors(records(spark, base_dir))


def log_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """One flat row per page view."""
    return logs.pages(records(spark, base_dir))


def log_displays(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per item shown on a page."""
    return logs.displays(records(spark, base_dir))


def log_actions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user action on a page."""
    return logs.actions(records(spark, base_dir))


def log_starts(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per app launch, with or without a page."""
    return logs.starts(records(spark, base_dir))


def record_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page row as the JSON message of the page output."""
    return logs.page_json(log_pages(spark, base_dir))


def keyed_json_sink(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes page rows as keyed messages (topic, key, value) of the page-log stream and returns what was written."""
    path = f"{new_work_dir(spark, 'page_messages')}/out"
    messages = logs.page_messages(log_pages(spark, base_dir))
    sinks.publish(messages, path)
    return sinks.read_batches(spark, path, messages.schema).select(messages.columns)


def split_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows each split output receives, computed in one pass without writing the outputs."""
    return logs.output_counts(records(spark, base_dir))


def epoch_day_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """UTC day and hour of each page row's event time."""
    pages = drop_copies(logs.pages(records(spark, base_dir), dedupe=False).select(*logs.RECORD_KEY, "ts"))
    return pages.select(
        "topic_partition", "log_offset", "ts", epoch_ms_date(F.col("ts")).alias("dt"), epoch_ms_hour(F.col("ts")).alias("hr")
    )


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    recs = records(spark, base_dir).where(F.col("valid"))
    return recs.select(
        "topic_partition",
        "log_offset",
        "arrival_ts",
        "ts",
        "mid",
        "has_err",
        J.text(F.col("v"), "$.common.vc").alias("version_code"),
    ).distinct()


def late_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival day: how late valid records arrive relative to their event time."""
    return reports.late_arrivals(_valid(spark, base_dir))


def replayed_log_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines delivered more than once, by offset replay or repeated send."""
    return reports.replayed_lines(read_table(spark, base_dir, "app_log"))


def errors_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and app version: valid records, error records and devices with errors."""
    valid = _valid(spark, base_dir).withColumn("dt", epoch_ms_date(F.col("ts")))
    return reports.errors_by_version(valid)


def display_impressions_by_item(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and displayed item: impressions and distinct viewing devices."""
    return reports.impressions_by_item(drop_copies(
        logs.displays(records(spark, base_dir), dedupe=False).select(
            *logs.RECORD_KEY, "display_seq", "ts", "display_item_type", "display_item", "mid")
    ))


def action_counts_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and action type: number of actions."""
    return reports.actions_by_type(drop_copies(
        logs.actions(records(spark, base_dir), dedupe=False).select(*logs.RECORD_KEY, "action_seq", "ts", "action_ts", "action_id")
    ))


def page_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, page-to-page moves and the devices making them, for funnel dashboards."""
    return reports.page_transitions(drop_copies(
        logs.pages(records(spark, base_dir), dedupe=False).select(*logs.RECORD_KEY, "ts", "last_page_id", "page_id", "mid")
    ))


def start_loading_by_entry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per launch entry point: launches and loading times."""
    return reports.loading_by_entry(drop_copies(
        logs.starts(records(spark, base_dir), dedupe=False).select(*logs.RECORD_KEY, "entry", "loading_time_ms")
    ))
