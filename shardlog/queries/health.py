"""Reports on the health of the stream, its consumers and the logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlog.analytics import forecast, log_health, stream_health
from shardlog.queries.capture import YEAR, read_decoded_lines
from shardlog.sources.tables import read_table
from shardlog.workspace import materialize


def shard_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each shard's hourly load, peak rate and top partition key by bytes."""
    return stream_health.shard_load_report(read_table(spark, data_dir, "shard_records"))


def forecast_shard_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast records, bytes and required shards for each hour of the next day."""
    hourly_load = materialize(
        forecast.hourly_load(read_table(spark, data_dir, "shard_records"))
    )
    return forecast.forecast_next_day(hourly_load).withColumn(
        "backtest_error", forecast.backtest_error(hourly_load)
    )


def unbundling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report redelivered records, corrupt records and payload expansion per shard and wire format."""
    return stream_health.unbundling_report(read_table(spark, data_dir, "shard_records"))


def consumer_lag_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report consumer lag and rejected checkpoint counts per shard and hour."""
    return stream_health.consumer_lag_report(
        read_table(spark, data_dir, "shard_actions")
    )


def consumer_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's consumer sessions with their end reason and records read but not checkpointed."""
    return stream_health.consumer_sessions(read_table(spark, data_dir, "shard_actions"))


def producer_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect producer retries: duplicate payloads written at a new position within one minute."""
    return stream_health.producer_retries(read_table(spark, data_dir, "shard_records"))


def sink_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the intervals in which the sink was unreachable, per shard and tag."""
    return stream_health.sink_outages(read_table(spark, data_dir, "send_receipts"))


def decode_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the decode failure rate per shard, day and reason."""
    return log_health.decode_failure_report(
        read_table(spark, data_dir, "log_lines"), YEAR
    )


def log_field_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each app's log fields with their types and type conflicts."""
    return log_health.log_field_catalog(read_decoded_lines(spark, data_dir))


def ingest_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion delay and future timestamps (clock skew) per host and day."""
    return log_health.ingest_delay_report(read_table(spark, data_dir, "syslog_entries"))


def log_stream_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of at least 15 minutes between consecutive events in a log stream."""
    return log_health.log_stream_silences(read_table(spark, data_dir, "log_bundles"))


def drop_resent_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate log entries that were redelivered under a new ID."""
    return log_health.deduplicate_logs(read_table(spark, data_dir, "syslog_entries"))
