"""Jobs for the downstream stages of a consumer. Each reads the stored output of the previous stage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, octet_length, transform

from shardlog.operators import batching, delivery
from shardlog.operators.frames import with_sql_columns
from shardlog.operators.packing import BatchLimits
from shardlog.operators.transform import split_outcomes
from shardlog.sinks.batch_sinks import Sink
from shardlog.sinks.tables import Table, TableSet

REPLAYED_KEY_SCHEMA = "receipt_id bigint, item_idx int"


def store_outcomes(processed: DataFrame, output_dir: str, load_id: str) -> TableSet:
    """Write transformed messages to the ``accepted``, ``ignored`` and ``failed`` tables."""
    outcomes = split_outcomes(processed)
    tables = TableSet(
        processed.sparkSession,
        output_dir,
        dict.fromkeys(("accepted", "ignored", "failed"), outcomes.columns),
    )
    tables.write_once(outcomes.withColumn("table", col("outcome")), load_id)
    return tables


def store_batches(
    tagged: DataFrame, path: str, load_id: str, limits: BatchLimits = BatchLimits()
) -> Table:
    """Write one row per batch, with its ordered messages, sizes, position range and checksum."""
    table = Table(tagged.sparkSession, path)
    table.write_once(batching.collect_batches(tagged, limits), load_id)
    return table


def deliver_tagged_messages(
    tagged: DataFrame,
    sink: Sink,
    output_dir: str,
    load_id: str,
    limits: BatchLimits = BatchLimits(),
) -> Table:
    """Batch and send tagged messages, and return the ``receipts`` table under ``output_dir``.

    Rejected and oversize messages are written to ``dead_letters`` in the same directory. A load whose
    receipts are already stored is not sent again.
    """
    spark = tagged.sparkSession
    receipts = Table(spark, f"{output_dir}/receipts")
    sent_batches = delivery.deliver_batches(
        batching.pack_tagged_messages(tagged, limits), sink, load_no=receipts.n_writes()
    )
    receipts.write_once(
        batching.with_position_range(sent_batches).drop("messages"), load_id
    )
    oversize = batching.get_queued_messages(
        delivery.oversize_messages(tagged, limits.max_bytes)
    ).distinct()
    rejected = delivery.refused_messages(receipts.read(load_id))
    Table(spark, f"{output_dir}/dead_letters").write_once(
        rejected.union(oversize.select(*rejected.columns)), load_id
    )
    return receipts


def store_dead_letters(
    processed: DataFrame, receipts: DataFrame, path: str, load_id: str
) -> Table:
    """Write every message that failed during transformation, tagging or sending, partitioned by ``stage``."""
    table = Table(processed.sparkSession, path, partition_by=["stage"])
    table.write_once(delivery.dead_letters(processed, receipts), load_id)
    return table


def replay_failed_messages(
    receipts: DataFrame,
    sink: Sink,
    replay_log_path: str,
    limits: BatchLimits = BatchLimits(),
) -> Table:
    """Retry rejected messages once, in new batches per tag, oldest first.

    The new receipts are written to the table at ``replay_log_path`` and list their messages in ``replayed``.
    Later runs skip those messages regardless of the sink's response, so the job is safe to rerun.
    """
    key_columns = ["receipt_id", "item_idx"]
    table = Table(receipts.sparkSession, replay_log_path)
    messages = delivery.messages_to_replay(receipts).where(
        octet_length("msg") <= limits.max_bytes
    )
    if table.exists():
        messages = messages.join(
            table.read().select(inline("replayed")), key_columns, "left_anti"
        )
    # A replay batch mixes messages from all shards, so its shard_id is null.
    messages = with_sql_columns(messages, shard_id="string(null)")
    all_failed_items = with_sql_columns(
        delivery.failed_items(receipts), shard_id="string(null)"
    )
    batches = batching.pack_batches(
        messages,
        limits,
        batching.QUEUE_KEY,
        ["sent_at", *key_columns],
        key_columns,
        like=all_failed_items,
    )
    sent_batches = delivery.deliver_batches(
        batches, sink, load_no=table.n_writes(), list_all=True
    )
    replayed = transform("messages", lambda message: message.dropFields("idx_in_batch"))
    table.write(
        sent_batches.withColumn("replayed", replayed).drop("messages"),
        f"replay-{uuid.uuid4().hex}",
    )
    return table
