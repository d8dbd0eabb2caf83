"""Group tagged messages into sessions and batches.

A *queue* is the set of messages with the same shard and tag, ordered by position and then ``copy_id``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    element_at,
    lit,
    md5,
    unix_micros,
)

from shardlog.functions.payloads import byte_length, null_to_empty_bytes
from shardlog.functions.times import to_micros
from shardlog.operators import packing
from shardlog.operators.ordering import OrderedGroups
from shardlog.operators.packing import (
    CLOCK_COLUMN,
    SIZE_COLUMN,
    BatchLimits,
    PackedBatches,
)
from shardlog.operators.records import with_position

QUEUE_KEY = ("shard_id", "tag")
QUEUE_ORDER = ("position", "copy_id")
# Metadata columns that a batch stores for each tagged message, alongside the payload.
COPY_COLUMNS = ("copy_id", "sequence_number", "sub_sequence_number", "queued_at")

# Replaces a null timestamp. It is large enough that no subsequent timestamp counts as an idle gap.
_NULL_CLOCK_SENTINEL = 2**62


def get_queued_messages(tagged_df: DataFrame) -> DataFrame:
    """Return the tagged messages that have a ``position``, adding their size as ``n_bytes``.

    The size is computed before any shuffle, so jobs that don't read ``msg`` never shuffle it.
    """
    return with_position(tagged_df).withColumn(SIZE_COLUMN, byte_length("msg"))


def assign_idle_sessions(
    tagged_df: DataFrame, idle_timeout: timedelta = BatchLimits.idle
) -> DataFrame:
    """Deduplicate :func:`get_queued_messages` and add 1-based ``session_no`` and 0-based ``idx_in_session``.

    A message starts a new session if it was queued at least ``idle_timeout`` after the previous one.
    Every message resets the timeout, so an active tag's session has no maximum duration.
    """
    queues = OrderedGroups.of(
        get_queued_messages(tagged_df), QUEUE_KEY, QUEUE_ORDER, drop_copies=True
    )

    def is_new_session(previous: Column) -> Column:
        return unix_micros("queued_at") - unix_micros(
            previous["queued_at"]
        ) >= to_micros(idle_timeout)

    sessions = queues.runs(is_new_session, ["queued_at"])
    return sessions.result().withColumnsRenamed(
        {"run_no": "session_no", "idx_in_run": "idx_in_session"}
    )


def assign_batches(
    tagged_df: DataFrame, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Deduplicate :func:`get_queued_messages` and assign each message to a batch. Drops ``msg``.

    The current batch closes after an idle gap, or before a message that would exceed a limit; reaching a
    limit exactly is allowed. Adds ``batch_no``, consecutive from 1, and ``idx_in_batch``. A message that
    exceeds the byte limit on its own is flagged ``oversize``: it closes the current batch and is left unassigned.
    """
    sizes_df = (
        get_queued_messages(tagged_df)
        .drop("msg")
        .withColumn(CLOCK_COLUMN, unix_micros("queued_at"))
    )
    return packing.assign_batch_numbers(
        OrderedGroups.of(sizes_df, QUEUE_KEY, QUEUE_ORDER, drop_copies=True), limits
    )


def pack_batches(
    messages_df: DataFrame,
    limits: BatchLimits,
    queue: Sequence[str],
    order_by: Sequence[str],
    metadata_cols: Sequence[str],
    timestamp_col: str | None = None,
    like: DataFrame | None = None,
    drop_copies: bool = False,
) -> PackedBatches:
    """Pack messages into one row per batch, grouped by the ``queue`` columns and sorted by a unique ``order_by`` key.

    Follows the rules of :func:`assign_batches`. Idle gaps apply only if ``timestamp_col`` is given; its values
    may be null at the start of a queue. Each batch has ``batch_no``, ``n_messages``, ``n_bytes`` and an ordered
    ``messages`` array whose elements hold ``idx_in_batch``, the ``metadata_cols`` and ``msg``. The
    messages are shuffled once. See ``OrderedGroups.of`` for ``like`` and ``drop_copies``.
    """
    timestamp_micros = (
        coalesce(unix_micros(timestamp_col), lit(_NULL_CLOCK_SENTINEL))
        if timestamp_col
        else lit(_NULL_CLOCK_SENTINEL)
    )
    sized_df = messages_df.withColumns(
        {
            "msg": null_to_empty_bytes("msg"),
            SIZE_COLUMN: byte_length("msg"),
            CLOCK_COLUMN: timestamp_micros,
        }
    )
    return packing.collect(
        OrderedGroups.of(sized_df, queue, order_by, like, drop_copies),
        limits,
        [*metadata_cols, "msg"],
    )


def pack_tagged_messages(
    tagged_df: DataFrame, limits: BatchLimits = BatchLimits()
) -> PackedBatches:
    """Apply :func:`pack_batches` to the deduplicated tagged messages of each queue."""
    return pack_batches(
        with_position(tagged_df),
        limits,
        QUEUE_KEY,
        QUEUE_ORDER,
        COPY_COLUMNS,
        "queued_at",
        drop_copies=True,
    )


def collect_batches(
    tagged_df: DataFrame, limits: BatchLimits = BatchLimits()
) -> DataFrame:
    """Return the :func:`pack_tagged_messages` batches with their position range, ``last_updated`` and ``batch_md5``."""
    summary_cols = {
        "last_updated": last_message_field("queued_at"),
        "batch_md5": batch_md5(),
    }
    return with_position_range(
        pack_tagged_messages(tagged_df, limits).frame()
    ).withColumns(summary_cols)


def first_message_field(field_name: str) -> Column:
    """Return a metadata field of the first message in a collected batch."""
    return element_at(col("messages")[field_name], 1)


def last_message_field(field_name: str) -> Column:
    """Return a metadata field of the last message in a collected batch."""
    return element_at(col("messages")[field_name], -1)


def with_position_range(batches_df: DataFrame) -> DataFrame:
    """Add ``first_sequence``, ``first_sub``, ``last_sequence`` and ``last_sub`` to collected batches."""
    return batches_df.withColumns(
        {
            "first_sequence": first_message_field("sequence_number"),
            "first_sub": first_message_field("sub_sequence_number"),
            "last_sequence": last_message_field("sequence_number"),
            "last_sub": last_message_field("sub_sequence_number"),
        }
    )


def batch_md5() -> Column:
    """Return the MD5 of a collected batch's concatenated messages. The casts preserve every byte."""
    return md5(array_join(col("messages.msg").cast("array<string>"), "").cast("binary"))
