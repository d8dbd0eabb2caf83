"""Consumers of a record stream."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardlog.operators.checkpoints import high_water_marks
from shardlog.operators.records import RECORD_KEY, UNREADABLE_COLUMNS, without_position
from shardlog.plans.consumer import Consumer
from shardlog.session import run_concurrently
from shardlog.sinks.checkpoints import CheckpointTable
from shardlog.sinks.tables import Table
from shardlog.streaming.runner import Trigger, start_foreach_batch


def start_batch_consumer(
    records: DataFrame, consumer: Consumer, trigger: Trigger = None, once: bool = False
) -> StreamingQuery:
    """Run a :class:`Consumer` over a stream of records.

    Each micro-batch flushes all of its batches, including partial ones, before Spark commits its progress, so
    ``stop_in_order`` leaves no open batches. Any sink error other than a partial failure stops the query,
    and that micro-batch is replayed on restart. The trigger interval bounds how long a message waits.

    Records already processed by a backfill into the same output are skipped. A record redelivered in a later
    micro-batch is resent with the same identity unless ``once`` is set, which also deduplicates against
    previously streamed records. For batches that stay open until they are full or idle, see ``OrderedConsumer``.
    """
    consume = partial(consumer.consume, after=consumer.stream_origin(), once=once)
    return start_foreach_batch(records, consumer.output, consume, trigger)


class PositionConsumer:
    """Minimal consumer that tracks each shard's high-water mark without reading payloads.

    Unparseable lines and records with a non-numeric sequence number are written to ``skipped``.
    """

    def __init__(self, spark: SparkSession, output: str):
        self._output = output
        self.checkpoints = CheckpointTable(spark, f"{output}/checkpoints")
        self.skipped = Table(spark, f"{output}/skipped")

    def start(self, records: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start a query that checkpoints after every micro-batch, so the table is up to date whenever it stops."""
        input_cols = [
            name
            for name in (*RECORD_KEY, *UNREADABLE_COLUMNS)
            if name in records.columns
        ]
        return start_foreach_batch(
            records.select(*input_cols), self._output, self._advance, trigger
        )

    def _advance(self, records: DataFrame, load_id: str) -> None:
        run_concurrently(
            records.sparkSession,
            lambda: self.skipped.write_once(without_position(records), load_id),
            lambda: self.checkpoints.advance(high_water_marks(records), load_id),
        )
