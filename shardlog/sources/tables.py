"""Schemas and readers for the source tables. Each table is the input to one pipeline stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlog.session import configure

SCHEMAS = {
    "shard_records": """
        shard_id string, sequence_number string, sub_sequence_number bigint, partition_key string,
        data_b64 string, arrival_ts timestamp""",
    "shard_leases": """
        shard_id string, checkpoint_sequence string, checkpoint_sub bigint,
        parent_shard_ids array<string>, leased_at timestamp""",
    "shard_actions": "action_id bigint, shard_id string, received_at timestamp, raw_line string",
    "log_bundles": """
        bundle_id bigint, arrival_ts timestamp, message_type string, owner_account string,
        log_group string, log_stream string, subscription_filters array<string>,
        log_events array<struct<event_id: string, epoch_ms: bigint, message: string>>""",
    "log_lines": "line_id bigint, shard_id string, arrival_ts timestamp, raw_line string",
    "syslog_entries": """
        entry_id bigint, arrival_ts timestamp, logged_at timestamp, hostname string,
        programname string, rawlog string""",
    "processed_messages": """
        message_id bigint, shard_id string, sequence_number string, sub_sequence_number bigint,
        processed_at timestamp, msg binary, tags array<string>, error_text string""",
    "tagged_messages": """
        copy_id bigint, shard_id string, sequence_number string, sub_sequence_number bigint,
        queued_at timestamp, tag string, msg binary""",
    "send_receipts": """
        receipt_id bigint, shard_id string, tag string, sent_at timestamp, first_sequence string,
        first_sub bigint, last_sequence string, last_sub bigint, send_status string,
        error_text string, failed_messages array<binary>""",
    "consumer_stats": """
        stat_id bigint, run_id bigint, shard_id string, emitted_at timestamp, stat_name string,
        category string, stat_value bigint""",
}

MAX_BYTES_PER_TRIGGER = 8 << 30


def read_files(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read the Parquet files under ``path`` with the schema of ``table``."""
    return configure(spark).read.load(
        path, "parquet", SCHEMAS[table], recursiveFileLookup=True
    )


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``<data_dir>/<table>.parquet``."""
    return read_files(spark, table_path(data_dir, table), table)


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def stream_files(
    spark: SparkSession,
    path: str,
    table: str,
    max_bytes_per_trigger: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files as they arrive under ``path``, limiting the bytes read per micro-batch."""
    read_options = (
        {"maxBytesPerTrigger": max_bytes_per_trigger} if max_bytes_per_trigger else {}
    )
    return configure(spark).readStream.load(
        path, "parquet", SCHEMAS[table], recursiveFileLookup=True, **read_options
    )
