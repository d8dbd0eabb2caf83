"""Application analytics derived from logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlog.analytics import log_content, requests, templates
from shardlog.operators.decode import decode_logs
from shardlog.operators.json_text import prefilter_by_keyword
from shardlog.plans.learning import train_and_predict_log_levels
from shardlog.queries.capture import (
    FULL_TABLE_LOAD,
    YEAR,
    read_decoded_lines,
    read_syslog_entries,
)
from shardlog.sinks.tables import Table
from shardlog.sources.tables import read_table
from shardlog.workspace import new_work_folder


def app_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each app's hourly error rate and its rate over the preceding 24 hours."""
    return log_content.app_error_rates(read_decoded_lines(spark, data_dir))


def frequent_log_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find message patterns that account for at least 0.5% of all logs."""
    return log_content.frequent_log_messages(
        read_decoded_lines(spark, data_dir)
    ).withColumnRenamed("n_logs", "approx_count")


def slow_query_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate slow query time by database, user and normalized statement."""
    return log_content.slow_query_digest(read_table(spark, data_dir, "syslog_entries"))


def search_logs_with_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find logs containing "timed out", with two context lines before and after from the same program."""
    return log_content.search_logs_with_context(
        read_table(spark, data_dir, "syslog_entries"), "timed out"
    )


def function_invocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct serverless function invocations from their bundled events."""
    return requests.function_invocations(read_table(spark, data_dir, "log_bundles"))


def request_call_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each request to the root of its call tree."""
    return requests.request_call_trees(read_syslog_entries(spark, data_dir))


def service_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily call volume, failures and duration per caller and callee app from raw log lines."""
    lines = prefilter_by_keyword(
        read_table(spark, data_dir, "log_lines"), "request_id", "raw_line"
    )
    return requests.service_dependencies(decode_logs(lines, year=YEAR))


def sample_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a roughly 10% log sample, keeping all errors and sampling by request."""
    table = Table(spark, new_work_folder(spark, "sample"))
    table.write_once(
        requests.sample_logs(read_syslog_entries(spark, data_dir)), FULL_TABLE_LOAD
    )
    return table.read().select("entry_id", "request_id", "weight")


def predict_log_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict log levels for plain-text logs and the labelled holdout set."""
    return train_and_predict_log_levels(
        read_syslog_entries(spark, data_dir), new_work_folder(spark, "levels")
    )


def mine_log_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates and return the template for each log."""
    return templates.mine_log_templates(read_syslog_entries(spark, data_dir))
