"""Tables maintained incrementally by daily loads or streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, md5

from shardlog.functions.positions import position
from shardlog.functions.text import null_to_empty
from shardlog.operators import batching
from shardlog.operators.records import RECORD_KEY
from shardlog.plans.daily import EventArchive, TaskInventory, iter_daily_loads
from shardlog.plans.ingest import get_log_tables
from shardlog.queries.capture import ENV, YEAR
from shardlog.sinks.batch_sinks import FolderSink
from shardlog.sinks.tables import Table
from shardlog.sources.replay import Replay
from shardlog.sources.tables import read_table, table_path
from shardlog.streaming.batches import StreamBatcher
from shardlog.streaming.ingest import start_dedupe, start_ingest
from shardlog.streaming.metrics import FleetStats, MetricWindows
from shardlog.streaming.notifications import NotificationThrottle
from shardlog.streaming.requests import RequestPairs
from shardlog.streaming.sender import StreamSender
from shardlog.workspace import materialize, new_work_folder

_ARRIVAL_ORDER = ("arrival_ts", "entry_id")


def _create_replay(spark: SparkSession, data_dir: str, table: str, **options) -> Replay:
    return Replay(spark, table_path(data_dir, table), table, **options)


def merge_bundle_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily loads of bundles into the event archive and return its contents."""
    archive = EventArchive(spark, new_work_folder(spark, "events"))
    for bundles, day in iter_daily_loads(read_table(spark, data_dir, "log_bundles")):
        archive.load(bundles, day)
    archive.events.compact()
    return archive.events.read().select(
        "log_group",
        "log_stream",
        "event_id",
        "event_ts",
        "event_date",
        "message",
        "first_bundle_id",
        "n_copies",
    )


def upsert_task_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert container tasks from daily loads of log lines and return the inventory."""
    inventory = TaskInventory(spark, new_work_folder(spark, "tasks"), YEAR)
    for lines, day in iter_daily_loads(read_table(spark, data_dir, "log_lines")):
        inventory.load(lines, day)
    return inventory.tasks.read()


def stream_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch a stream of tagged messages, flushing any open batches when the stream ends."""
    batcher = StreamBatcher(spark, new_work_folder(spark, "batcher"))
    sort_keys = [position(), "copy_id"]
    _create_replay(
        spark, data_dir, "tagged_messages", min_slices=3, order=sort_keys
    ).play(batcher.start)
    batcher.flush()
    return batcher.closed().select(
        *batching.QUEUE_KEY,
        "batch_no",
        "n_messages",
        "n_bytes",
        batching.first_message_field("copy_id").alias("first_copy_id"),
        batching.last_message_field("copy_id").alias("last_copy_id"),
        batching.batch_md5().alias("batch_md5"),
    )


def flush_quiet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages in a running job's sink after the stream has been idle for ten seconds."""
    output_dir = new_work_folder(spark, "sender")
    sink = FolderSink(spark, f"{output_dir}/sink")
    sender = StreamSender(spark, output_dir, sink)
    replay = _create_replay(
        spark, data_dir, "tagged_messages", min_slices=3, order=[position()]
    )
    with replay.left_open(sender.start(replay.stream), until=lambda: sender.is_at_rest):
        delivered = sink.read(spark, "copy_id bigint").withColumn("msg_md5", md5("msg"))
        columns = (
            "copy_id",
            *batching.QUEUE_KEY,
            "msg_md5",
            "batch_no",
            "idx_in_batch",
            "close_reason",
        )
        return materialize(delivered.select(*columns).distinct())


def stream_dedupe_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the record stream and return the stored records."""
    path = new_work_folder(spark, "distinct-records")
    _create_replay(spark, data_dir, "shard_records", min_slices=3).play(
        lambda records: start_dedupe(records, path)
    )
    return Table(spark, path).read()


def stream_ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stream into the log table, then count logs and records per date, app and decoder."""
    output_dir = new_work_folder(spark, "logs")
    _create_replay(spark, data_dir, "shard_records").play(
        lambda records: start_ingest(records, output_dir, ENV, YEAR)
    )
    return (
        get_log_tables(spark, output_dir)
        .read("logs")
        .groupBy(
            "log_date", null_to_empty("container_app").alias("app"), "decoder_msg_type"
        )
        .agg(
            count("*").alias("n_logs"),
            count_distinct(*RECORD_KEY).alias("n_records"),
            F.min("logged_at").alias("first_logged_at"),
            F.max("logged_at").alias("last_logged_at"),
        )
    )


def stream_minute_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all consumer statistics and return the final fleet-wide counters and gauges per minute."""
    fleet_stats = FleetStats(spark, new_work_folder(spark, "fleet-stats"))
    _create_replay(
        spark, data_dir, "consumer_stats", order=["emitted_at", "stat_id"]
    ).play(fleet_stats.start)
    return fleet_stats.minutes.read().select(
        "minute_start", "category", "stat_name", "total", "n_runs"
    )


def stream_metric_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metric points over five-minute windows sliding every minute, dropping late data."""
    metrics = MetricWindows(spark, new_work_folder(spark, "windows"))
    _create_replay(spark, data_dir, "syslog_entries", order=_ARRIVAL_ORDER).play(
        metrics.start
    )
    return metrics.windows()


def stream_throttle_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posted notifications, suppressing duplicates for five minutes after each post."""
    throttle = NotificationThrottle(spark, new_work_folder(spark, "notifications"))
    _create_replay(spark, data_dir, "syslog_entries", order=_ARRIVAL_ORDER).play(
        throttle.start
    )
    return throttle.outbox.read().select(
        "entry_id",
        "route_idx",
        "channel",
        "message",
        "icon",
        "post_user",
        "posted_at",
        "n_suppressed_before",
    )


def stream_request_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match request begin and end events, marking requests with no end within one minute as timed out."""
    requests = RequestPairs(spark, new_work_folder(spark, "requests"))
    _create_replay(spark, data_dir, "syslog_entries", order=_ARRIVAL_ORDER).play(
        requests.start
    )
    return requests.pairs()
