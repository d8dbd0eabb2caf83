"""Shared utilities for streaming jobs."""

from __future__ import annotations

import functools
import json
import time
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shardlog.operators.frames import union_all
from shardlog.session import configure
from shardlog.workspace import Folder

Trigger = Mapping[str, object] | None

# Per-record state outgrows the executor heap, so store it on disk with RocksDB.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], None],
    trigger: Trigger = None,
) -> StreamingQuery:
    """Call ``process_batch(batch_df, load_id)`` for each micro-batch, checkpointing under ``output``.

    After a failure, Spark replays the last micro-batch with the same rows and load ID, which allows
    output tables to commit it exactly once. The load ID includes the query ID, so new micro-batches
    are not mistaken for committed ones after the checkpoint is reset.
    """
    spark = configure(stream.sparkSession)
    for name, value in _STATE_SETTINGS.items():
        spark.conf.set(name, spark.conf.get(name, value))
    checkpoint_dir = Folder(spark, f"{output}/_stream")

    @functools.cache
    def get_query_id() -> str:
        return json.loads(checkpoint_dir.read("metadata"))["id"][:8]

    writer = stream.writeStream.foreachBatch(
        lambda batch_df, epoch_id: process_batch(
            batch_df, f"{get_query_id()}-epoch-{epoch_id}"
        )
    )
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint_dir.path)


def with_heartbeat(stream: DataFrame) -> DataFrame:
    """Force a micro-batch every second or trigger interval without adding rows.

    Spark otherwise runs no micro-batches while the source is idle.
    """
    rate_stream = stream.sparkSession.readStream.format("rate").load(
        rowsPerSecond=1, numPartitions=1
    )
    return union_all(stream, rate_stream.where("value < 0").select())


def await_micro_batch(
    query: StreamingQuery, condition: Callable[[], bool] = lambda: True
) -> None:
    """Block until a micro-batch started after this call has completed and ``condition`` returns true.

    Intended for queries that use :func:`with_heartbeat`, where ``processAllAvailable`` may never return.
    """
    called_at = datetime.now(UTC)
    while not query.awaitTermination(0.05):
        progress = query.lastProgress
        if (
            progress
            and datetime.fromisoformat(progress.timestamp) > called_at
            and condition()
        ):
            return


def stop_in_order(query: StreamingQuery) -> None:
    """Stop gracefully after the in-flight micro-batch completes. A plain ``stop`` would cause it to be replayed."""

    def get_last_progress_ts() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_progress_ts = get_last_progress_ts()
    while (
        query.isActive
        and query.status["isTriggerActive"]
        and get_last_progress_ts() == initial_progress_ts
    ):
        time.sleep(0.05)
    query.stop()
