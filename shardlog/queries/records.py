"""Queries for validating, ordering, checkpointing and unpacking stream records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join

from shardlog.operators import bundles, checkpoints, records, resharding, unbundle
from shardlog.operators.records import RECORD_KEY
from shardlog.plans import records as record_jobs
from shardlog.queries.capture import FULL_TABLE_LOAD
from shardlog.sources.tables import read_table, table_path
from shardlog.workspace import new_work_folder


def _read_validated_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.validate_records(read_table(spark, data_dir, "shard_records"))


def _read_valid_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_validated_records(spark, data_dir).where("payload is not null")


def _size_and_md5_exprs(column: str, md5_alias: str) -> tuple[str, str]:
    return f"bigint(octet_length({column})) as n_bytes", f"md5({column}) as {md5_alias}"


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each record's normalized sequence number and decoded payload size and MD5, or its validation error."""
    return _read_validated_records(spark, data_dir).selectExpr(
        *RECORD_KEY,
        "position.sequence as clean_sequence",
        *_size_and_md5_exprs("payload", "payload_md5"),
        "error",
    )


def order_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each shard's records in position order and add the previous record's position."""
    ordered = records.order_records(
        read_table(spark, data_dir, "shard_records").select(*RECORD_KEY)
    )
    return ordered.select(*RECORD_KEY, "record_no", "prev_sequence", "prev_sub")


def shard_high_water(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's high-water mark, the starting position for consuming only new records."""
    high_water_marks = checkpoints.high_water_marks(
        read_table(spark, data_dir, "shard_records")
    )
    return high_water_marks.selectExpr(
        "shard_id", "mark.sequence as high_sequence", "mark.sub as high_sub"
    )


def replay_order_across_reshards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the replay order of each partition key's records across shard splits and merges."""
    ordered = resharding.replay_order_across_reshards(
        read_table(spark, data_dir, "shard_records"),
        read_table(spark, data_dir, "shard_leases"),
    )
    return ordered.select(*RECORD_KEY, "partition_key", "generation", "replay_no")


def resume_from_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records left to read when a consumer resumes from the lease checkpoints."""
    leases = read_table(spark, data_dir, "shard_leases")
    source_path = table_path(data_dir, "shard_records")
    return record_jobs.resume_from_checkpoints(
        spark, source_path, leases, new_work_folder(spark, "quarantine")
    )


def advance_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each shard's high-water mark into the stored leases and return the resulting checkpoints."""
    table = record_jobs.store_high_water_marks(
        read_table(spark, data_dir, "shard_records"),
        read_table(spark, data_dir, "shard_leases"),
        new_work_folder(spark, "checkpoints"),
        FULL_TABLE_LOAD,
    )
    return table.read().select(
        "shard_id", "checkpoint_sequence", "checkpoint_sub", "merge_action"
    )


def read_action_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records parsed from a fetcher's JSON action lines, along with the quarantined lines."""
    lines = read_table(spark, data_dir, "shard_actions")
    tables = record_jobs.store_action_records(
        lines, new_work_folder(spark, "actions"), FULL_TABLE_LOAD
    )
    return tables.files.read().select(
        "action_id", "record_idx", *RECORD_KEY, "partition_key", "data_b64", "error"
    )


def classify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wire format and payload size of each valid record."""
    classified = records.classify_payloads(_read_valid_records(spark, data_dir))
    return classified.selectExpr(
        *RECORD_KEY, "kind", "bigint(octet_length(payload)) as n_bytes"
    )


def unpack_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode producer aggregates into their members, passing other valid records through unchanged."""
    return unbundle.unpack_aggregates(_read_valid_records(spark, data_dir)).selectExpr(
        *RECORD_KEY,
        "member_idx",
        "was_aggregate",
        *_size_and_md5_exprs("payload", "data_md5"),
        "error",
    )


def inflate_zlib(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompress zlib payloads, passing other valid records through unchanged."""
    return unbundle.inflate_zlib(_read_valid_records(spark, data_dir)).selectExpr(
        *RECORD_KEY, "was_zlib", *_size_and_md5_exprs("payload", "data_md5"), "error"
    )


def unpack_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract log events from gzipped subscription bundles."""
    return unbundle.unpack_bundles(_read_valid_records(spark, data_dir)).select(
        *RECORD_KEY,
        "msg_idx",
        "message_type",
        "owner_account",
        "log_group",
        "log_stream",
        array_join("subscription_filters", ",", "").alias("filters"),
        "event_id",
        "event_ts",
        "message",
        "error",
    )


def attribute_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the source service, host, program, environment, app and task of each bundled event."""
    events = bundles.attribute_sources(read_table(spark, data_dir, "log_bundles"))
    return events.select(
        "bundle_id",
        "event_idx",
        "service",
        "hostname",
        "programname",
        "env",
        "app",
        "task",
    )


def render_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each bundled event as a syslog line."""
    events = bundles.attribute_sources(read_table(spark, data_dir, "log_bundles"))
    return bundles.render_syslog(events).select("bundle_id", "event_idx", "syslog_line")


def split_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split plain, zlib and bundle records into the messages the batch consumer receives."""
    messages = unbundle.split_records(_read_validated_records(spark, data_dir))
    return messages.selectExpr(
        *RECORD_KEY, "msg_idx", *_size_and_md5_exprs("message", "msg_md5"), "error"
    )


def deaggregate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract messages from all records, including producer aggregates."""
    messages = unbundle.deaggregate_records(_read_validated_records(spark, data_dir))
    return messages.selectExpr(
        *RECORD_KEY, "msg_idx", *_size_and_md5_exprs("message", "msg_md5"), "error"
    )


def unwrap_nested_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract messages from valid records, unwrapping any nested payload layers added by relays."""
    messages = unbundle.unwrap_nested_payloads(_read_valid_records(spark, data_dir))
    return messages.selectExpr(
        *RECORD_KEY,
        "msg_idx",
        "depth",
        *_size_and_md5_exprs("message", "msg_md5"),
        "error",
    )
