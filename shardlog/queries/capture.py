"""Shared constants and readers for the captured tables used by the queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlog.operators.decode import decode_logs
from shardlog.sources.tables import read_table

# Deployment environment of the captured logs, and the default year for timestamps that omit it.
ENV = "production"
YEAR = 2024

# The example sink rejects messages above this size.
SINK_MESSAGE_LIMIT = 1024

# Load ID used when an entire captured table is written in a single load.
FULL_TABLE_LOAD = "capture"


def read_syslog_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured syslog entries for queries that parse their message bodies."""
    return read_table(spark, data_dir, "syslog_entries")


def read_decoded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the captured log lines and add all decoded columns."""
    return decode_logs(read_table(spark, data_dir, "log_lines"), ENV, YEAR)
