"""Match tagged messages with the send receipts that cover them.

A receipt covers a range of positions in one queue, and ranges may overlap. A range join would
pair every message in a queue with every receipt. Instead, a sweep line visits messages and range
boundaries once in position order, using a running sum to count the open ranges.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, unix_micros, when

from shardlog.functions.positions import position
from shardlog.functions.times import MINUTE, to_micros
from shardlog.operators.batching import QUEUE_KEY, get_queued_messages
from shardlog.operators.frames import explode_range, union_all
from shardlog.operators.ordering import OrderedGroups, running_max, running_sum
from shardlog.operators.packing import BatchLimits
from shardlog.operators.records import with_position
from shardlog.operators.skew import broadcast_if_small, salted_join
from shardlog.workspace import materialize, scratch

# Sort order of sweep events at the same position. Ranges are inclusive at both ends.
_OPENS, _MESSAGE, _CLOSES = -1, 0, 1
_NEVER_SENT_US = 2**63 - 1


def _sweep_receipt_ranges(tagged: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return messages and range boundaries with ``n_covering`` (open ranges) and ``segment`` (boundaries so far)."""
    ranges = receipts.where(col("send_status").isin("ok", "partial")).select(
        *QUEUE_KEY,
        col("receipt_id").alias("id"),
        unix_micros("sent_at").alias("time_us"),
        position("first_sequence", "first_sub").alias("first"),
        position("last_sequence", "last_sub").alias("last"),
    )
    boundaries = ranges.where("first <= last").selectExpr(
        *QUEUE_KEY,
        "id",
        "time_us",
        f"stack(2, first, {_OPENS}, last, {_CLOSES}) as (position, phase)",
    )
    messages = get_queued_messages(tagged).selectExpr(
        *QUEUE_KEY,
        "position",
        f"{_MESSAGE} as phase",
        "copy_id as id",
        "unix_micros(queued_at) as time_us",
        "n_bytes",
    )
    queue_groups = OrderedGroups.of(
        union_all(messages, boundaries),
        QUEUE_KEY,
        ("position", "phase", "id"),
        drop_copies=True,
    )
    return queue_groups.scan(
        n_covering=running_sum(-col("phase")), segment=running_sum(F.abs("phase"))
    ).result()


def compute_delivery_progress(
    tagged: DataFrame, receipts: DataFrame, max_bytes: int = BatchLimits.max_bytes
) -> DataFrame:
    """Return the latest position in each shard that is safe to checkpoint.

    A message is pending if no successful or partial send covers it, unless it is too large to
    send. ``safe_sequence`` and ``safe_sub`` give the largest message position below every pending
    message across all tags, and are null if the shard's first position is pending.
    """
    is_pending = (col("n_covering") == 0) & (col("n_bytes") <= max_bytes)
    shard_stats = (
        _sweep_receipt_ranges(tagged, receipts)
        .where(col("phase") == _MESSAGE)
        .groupBy("shard_id")
        .agg(
            count("*").alias("n_messages"),
            count_if(is_pending).alias("n_pending"),
            F.min(when(is_pending, col("position"))).alias("first_pending"),
        )
    )
    return (
        with_position(tagged)
        .join(broadcast_if_small(shard_stats), "shard_id")
        .groupBy("shard_id", "n_messages", "n_pending")
        .agg(
            expr(
                "max(if(first_pending is null or position < first_pending, position, null)) as safe"
            )
        )
        .selectExpr(
            "shard_id",
            "n_messages",
            "n_pending",
            "safe.sequence as safe_sequence",
            "safe.sub as safe_sub",
        )
    )


def _find_earliest_sends(segments: DataFrame) -> DataFrame:
    """Return ``sent_us`` for each covered segment: the earliest send time among its covering receipts.

    Each receipt's span is split into aligned blocks of 2^k segments, at most two per k, and identical
    blocks are merged before being exploded. Each segment is therefore emitted at most once per k,
    regardless of how many receipts overlap.
    """
    spans = (
        segments.where("receipt_id is not null")
        .groupBy(*QUEUE_KEY, "receipt_id", "sent_us")
        .agg(F.min("segment").alias("start"), F.max("segment").alias("stop"))
    )
    blocks = (
        spans.selectExpr(
            "*", "explode(sequence(0, length(bin(stop - start)) - 1)) as k"
        )
        .selectExpr(
            "*", "shiftright(start - 1, k) + 1 as low", "shiftright(stop, k) as high"
        )
        .where("low < high")
        .selectExpr(
            "*",
            "explode(array(if(low & 1 = 1, low, null), if(high & 1 = 1, high - 1, null))) as block",
        )
        .where("block is not null")
        .groupBy(*QUEUE_KEY, "k", "block")
        .agg(F.min("sent_us").alias("sent_us"))
    )
    covered_segments = explode_range(
        blocks,
        "segment",
        expr("shiftleft(block, k)"),
        expr("shiftleft(block + 1, k) - 1"),
    )
    return covered_segments.groupBy(*QUEUE_KEY, "segment").agg(
        F.min("sent_us").alias("sent_us")
    )


def compute_checkpoint_history(
    tagged: DataFrame,
    receipts: DataFrame,
    period: timedelta = MINUTE,
    max_bytes: int = BatchLimits.max_bytes,
) -> DataFrame:
    """Simulate checkpointing each shard once per ``period``, returning one row each time the checkpoint advances.

    A message completes at the earliest send that covers it, or when it is queued if it is oversize. A checkpoint
    is the largest position up to which all messages had completed. ``n_passed`` counts the newly checkpointed
    messages, and ``n_ahead`` counts the completed messages beyond it, which would be reprocessed after a crash.
    """
    period_us = to_micros(period)
    if period_us < 1:
        raise ValueError("the period must be positive")
    completed_us = f"if(n_bytes > {max_bytes}, time_us, sent_us)"
    tick = expr(
        f"coalesce({completed_us} + pmod(-{completed_us}, {period_us}), {_NEVER_SENT_US}) as tick"
    )
    with scratch(tagged.sparkSession) as cache:
        sweep_events = cache(_sweep_receipt_ranges(tagged, receipts))
        boundaries = sweep_events.where(col("phase") != _MESSAGE).withColumnsRenamed(
            {"id": "receipt_id", "time_us": "sent_us"}
        )
        messages = sweep_events.where(col("phase") == _MESSAGE)
        with_send_times = salted_join(
            messages,
            _find_earliest_sends(boundaries),
            [*QUEUE_KEY, "segment"],
            "left",
            "id",
        )
        completion_counts = materialize(
            with_send_times.groupBy("shard_id", "position", tick).count()
        )
    # Sort the latest tick first within a position, so that all its messages are checkpointed together.
    shard_groups = OrderedGroups.of(
        completion_counts.withColumn("lateness", -col("tick")),
        ["shard_id"],
        ["position", "lateness"],
    )
    unpivot_sql = "stack(2, tick, null, count, 0L, passed_tick, position, -count, count) as (tick, mark, ahead, passed)"
    deltas = shard_groups.scan(passed_tick=running_max(col("tick"))).rows.selectExpr(
        "shard_id", unpivot_sql
    )
    cumulative_window = Window.partitionBy("shard_id").orderBy("tick")
    return (
        deltas.where(col("tick") != _NEVER_SENT_US)
        .groupBy("shard_id", "tick")
        .agg(
            F.max("mark").alias("mark"),
            F.sum("passed").alias("n_passed"),
            F.sum("ahead").alias("ahead"),
        )
        .withColumn("n_ahead", F.sum("ahead").over(cumulative_window))
        .where("n_passed > 0")
        .selectExpr(
            "shard_id",
            "timestamp_micros(tick) as checkpoint_at",
            "mark.sequence as checkpoint_sequence",
            "mark.sub as checkpoint_sub",
            "n_passed",
            "n_ahead",
        )
    )


def compute_delivery_latency(tagged: DataFrame, receipts: DataFrame) -> DataFrame:
    """Return per-tag counts of unsent and resent messages, and the mean and maximum latency of sent messages.

    Latency is measured from a message's ``queued_at`` to the earliest send that covers it.
    """
    is_message = col("phase") == _MESSAGE
    queued_us = when(is_message, col("time_us"))
    # Messages between two range boundaries share the same receipts, so pre-aggregate them by segment.
    segments = materialize(
        _sweep_receipt_ranges(tagged, receipts)
        .groupBy(*QUEUE_KEY, "segment", "n_covering")
        .agg(
            F.max(when(~is_message, col("id"))).alias("receipt_id"),
            F.max(when(~is_message, col("time_us"))).alias("sent_us"),
            count(queued_us).alias("n"),
            F.sum(queued_us.cast("decimal(28,0)")).alias("total_queued_us"),
            F.min(queued_us).alias("first_queued_us"),
        )
    )
    return (
        segments.where("n > 0")
        .drop("sent_us")
        .join(_find_earliest_sends(segments), [*QUEUE_KEY, "segment"], "left")
        .groupBy("tag")
        .agg(
            F.sum("n").alias("n_messages"),
            expr("sum(if(n_covering = 0, n, 0)) as n_unsent"),
            expr("sum(if(n_covering > 1, n, 0)) as n_resent"),
            expr(
                "sum(cast(sent_us as decimal(18,0)) * n - total_queued_us) as total_wait_us"
            ),
            expr("max(sent_us - first_queued_us) / 1e6 as max_wait_s"),
        )
        .withColumn(
            "mean_wait_s",
            expr("try_divide(double(total_wait_us), n_messages - n_unsent) / 1e6"),
        )
        .select(
            "tag", "n_messages", "n_unsent", "n_resent", "mean_wait_s", "max_wait_s"
        )
    )
