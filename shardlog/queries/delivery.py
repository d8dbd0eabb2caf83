"""Queries for the individual consumer stages: transform, tagging, batching, delivery and metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, md5

from shardlog.functions.payloads import byte_length, null_to_empty_bytes
from shardlog.operators import batching, progress, stats, transform
from shardlog.operators.batching import QUEUE_KEY
from shardlog.plans import delivery as delivery_jobs
from shardlog.queries.capture import SINK_MESSAGE_LIMIT, FULL_TABLE_LOAD, YEAR
from shardlog.sinks.batch_sinks import FolderSink
from shardlog.sources.tables import read_table
from shardlog.workspace import new_work_folder


def _lines_to_messages(lines: DataFrame) -> DataFrame:
    return lines.select(
        "line_id",
        "shard_id",
        null_to_empty_bytes(col("raw_line").cast("binary")).alias("message"),
    )


def _with_size_and_md5(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {"n_bytes": byte_length("msg"), "msg_md5": md5(null_to_empty_bytes("msg"))}
    )


def process_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the transform that tags logs by metric series and return the result for each line."""
    messages = _lines_to_messages(read_table(spark, data_dir, "log_lines"))
    processed_df = transform.process_messages(messages, transform.tag_by_series(YEAR))
    return processed_df.selectExpr(
        "line_id",
        "outcome",
        "string(msg) as msg",
        "array_join(tags, ',') as tags",
        "coalesce(array_size(tags), 0) as n_tags",
        "if(outcome = 'failed', error_text, null) as error_text",
    )


def tag_by_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the example transform that tags by byte length and return the result for each line."""
    messages = _lines_to_messages(read_table(spark, data_dir, "log_lines"))
    processed_df = transform.process_messages(messages, transform.tag_by_length)
    return processed_df.selectExpr(
        "line_id", "outcome", "tags[0] as tag", "string(msg) as msg"
    )


def split_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted, ignored and failed messages to separate tables and return their union."""
    processed_df = read_table(spark, data_dir, "processed_messages")
    tables = delivery_jobs.store_outcomes(
        processed_df, new_work_folder(spark, "outcomes"), FULL_TABLE_LOAD
    )
    return _with_size_and_md5(tables.files.read()).select(
        "message_id", "outcome", "n_bytes", "record_ignored"
    )


def fan_out_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each accepted message into one row per tag, or report an error if its tag list is invalid."""
    exploded_df = _with_size_and_md5(
        transform.fan_out_tags(read_table(spark, data_dir, "processed_messages"))
    )
    return exploded_df.select(
        "message_id", "tag_idx", "shard_id", "tag", "n_bytes", "msg_md5", "error"
    )


def assign_idle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize tagged messages using a ten-second inactivity gap."""
    sessions = batching.assign_idle_sessions(
        read_table(spark, data_dir, "tagged_messages")
    )
    return sessions.select("copy_id", *QUEUE_KEY, "session_no", "idx_in_session")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each tagged message to a batch using the default count, byte and idle limits."""
    batched_df = batching.assign_batches(read_table(spark, data_dir, "tagged_messages"))
    return batched_df.select(
        "copy_id", *QUEUE_KEY, "batch_no", "idx_in_batch", "oversize"
    )


def collect_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batches and return their sizes and position ranges."""
    tagged_df = read_table(spark, data_dir, "tagged_messages")
    return (
        delivery_jobs.store_batches(
            tagged_df, new_work_folder(spark, "batches"), FULL_TABLE_LOAD
        )
        .read()
        .drop("messages")
    )


def deliver_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send batches to a sink that rejects oversized messages and return each batch's receipt."""
    output = new_work_folder(spark, "delivery")
    sink = FolderSink(spark, f"{output}/sink", SINK_MESSAGE_LIMIT)
    tagged_df = read_table(spark, data_dir, "tagged_messages")
    receipts = delivery_jobs.deliver_tagged_messages(
        tagged_df, sink, output, FULL_TABLE_LOAD
    )
    return receipts.read().selectExpr(
        *QUEUE_KEY,
        "batch_no",
        "send_status",
        "n_sent",
        "sent_bytes",
        "n_messages - n_sent as n_failed",
        "get(refused.idx_in_batch, 0) as first_failed_idx",
    )


def write_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the dead-letter table of messages that failed during transformation, tagging or sending."""
    table = delivery_jobs.store_dead_letters(
        read_table(spark, data_dir, "processed_messages"),
        read_table(spark, data_dir, "send_receipts"),
        new_work_folder(spark, "dead-letters"),
        FULL_TABLE_LOAD,
    )
    return _with_size_and_md5(table.read()).select(
        "stage", "source_id", "item_idx", *QUEUE_KEY, "reason", "n_bytes", "msg_md5"
    )


def replay_failed_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay previously rejected messages to a sink and return its contents."""
    output = new_work_folder(spark, "resend")
    sink = FolderSink(spark, f"{output}/sink")
    delivery_jobs.replay_failed_messages(
        read_table(spark, data_dir, "send_receipts"), sink, f"{output}/ledger"
    )
    replayed_df = _with_size_and_md5(
        sink.read(spark, delivery_jobs.REPLAYED_KEY_SCHEMA)
    )
    return replayed_df.select(
        "receipt_id", "item_idx", "tag", "batch_no", "idx_in_batch", "msg_md5"
    ).distinct()


def delivery_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position in each shard up to which every message has a final delivery outcome."""
    return progress.compute_delivery_progress(
        read_table(spark, data_dir, "tagged_messages"),
        read_table(spark, data_dir, "send_receipts"),
    )


def checkpoint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shard's checkpoints at one-minute intervals, including what would be replayed after a crash at each."""
    return progress.compute_checkpoint_history(
        read_table(spark, data_dir, "tagged_messages"),
        read_table(spark, data_dir, "send_receipts"),
    )


def delivery_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivery latency and counts of duplicate and unsent messages per tag."""
    return progress.compute_delivery_latency(
        read_table(spark, data_dir, "tagged_messages"),
        read_table(spark, data_dir, "send_receipts"),
    )


def minute_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counters by consumer process and minute."""
    return stats.minute_counters(read_table(spark, data_dir, "consumer_stats"))


def minute_gauges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate gauges by consumer process and minute."""
    return stats.minute_gauges(read_table(spark, data_dir, "consumer_stats"))


def derive_consumer_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive consumer counters per shard and minute from the processed messages."""
    return stats.derive_consumer_counters(
        read_table(spark, data_dir, "processed_messages")
    )
