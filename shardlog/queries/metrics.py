"""Time series computed from the logs' metrics and alert routes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlog.analytics import metrics
from shardlog.queries.capture import YEAR, read_syslog_entries
from shardlog.sources.tables import read_table


def app_series_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute metric event counts and total values per app and series from raw log lines."""
    return metrics.app_series_totals(read_table(spark, data_dir, "log_lines"), YEAR)


def metric_minute_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, sum, minimum and maximum per series, label set and minute."""
    return metrics.metric_minute_rollup(read_syslog_entries(spark, data_dir))


def alert_series_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-minute series values used to evaluate alerts."""
    return metrics.alert_series_values(read_syslog_entries(spark, data_dir))


def metric_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily median and tail percentiles of each series."""
    return metrics.metric_percentiles(read_syslog_entries(spark, data_dir))


def series_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct label sets and hosts per series to detect high-cardinality dimensions."""
    return metrics.series_cardinality(read_syslog_entries(spark, data_dir))


def flag_metric_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each point with its series' previous-day baseline and flag outliers."""
    return metrics.flag_metric_anomalies(read_syslog_entries(spark, data_dir))
