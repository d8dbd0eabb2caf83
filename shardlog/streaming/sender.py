"""Deliver a stream of tagged messages, sending each batch once it is full or hits a wall-clock idle timeout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_zip, inline
from pyspark.sql.streaming import StreamingQuery

from shardlog.functions.positions import position
from shardlog.operators import batching, delivery
from shardlog.operators.checkpoints import marks_below_waiting
from shardlog.operators.frames import union_all
from shardlog.operators.packing import BatchLimits
from shardlog.sinks.batch_sinks import Sink
from shardlog.sinks.checkpoints import CheckpointTable
from shardlog.sinks.tables import Table
from shardlog.streaming.batches import StreamBatcher
from shardlog.streaming.runner import Trigger


def _explode_positions(batches: DataFrame, output_col: str) -> DataFrame:
    sequence_cols = inline(
        arrays_zip("messages.sequence_number", "messages.sub_sequence_number")
    )
    return batches.select("shard_id", sequence_cols).select(
        "shard_id", position().alias(output_col)
    )


class StreamSender:
    """Deduplicates a message stream that is ordered within each shard and sends it to ``sink``.

    A batch is sent when it is full or has received no messages for ``limits.idle`` of wall-clock time. The timeout
    fires without further input or a shutdown, and ``close_reason`` tells the sink which condition applied. Open
    batches are persisted, so they survive a restart and their idle timers keep running. Tables under ``output``:

    ``receipts``     one row per batch sent
    ``checkpoints``  a position per shard that precedes all unsent messages, written after each send
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        sink: Sink,
        limits: BatchLimits = BatchLimits(),
    ):
        self._sink = sink
        self._batcher = StreamBatcher(
            spark, f"{output}/batches", limits, wall_clock=True
        )
        self.receipts = Table(spark, f"{output}/receipts")
        self.checkpoints = CheckpointTable(spark, f"{output}/checkpoints")
        self.is_at_rest = False
        """True if no messages were pending after the last send."""

    def start(
        self, tagged_messages: DataFrame, trigger: Trigger = None
    ) -> StreamingQuery:
        # The previous run may have crashed after closing batches but before sending them.
        self._send(self._batcher.last_load())
        return self._batcher.start(tagged_messages, trigger, then=self._send)

    def drain(self) -> None:
        """Flush the remaining open batches. Call only after the query has stopped permanently."""
        self._send(self._batcher.last_load())
        self._send(self._batcher.flush())

    def dead_letters(self) -> DataFrame:
        """Return messages that were oversized, out of order or rejected by the sink, with ``stage`` and ``reason``."""
        return union_all(
            self._batcher.dead_letters(),
            delivery.refused_messages(self.receipts.read()),
        )

    def _send(self, load_id: str | None) -> None:
        if load_id is not None and not self.checkpoints.has(load_id):
            batches = self._batcher.closed(load_id)
            sent_batches = delivery.deliver_batches(
                batches, self._sink, load_no=self.receipts.n_writes()
            )
            self.receipts.write_once(
                batching.with_position_range(sent_batches).drop("messages"), load_id
            )
            latest_positions = self._batcher.queue_ends().selectExpr(
                "shard_id", "newest.position as passed"
            )
            positions = union_all(
                _explode_positions(self._batcher.still_open(), "waiting"),
                _explode_positions(batches, "passed"),
                latest_positions,
            )
            self.checkpoints.advance(marks_below_waiting(positions), load_id)
        self.is_at_rest = (
            load_id is not None and not self._batcher.awaits_idle_batches()
        )
