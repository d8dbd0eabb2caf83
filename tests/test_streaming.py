"""Tests for streaming state recovery across restarts and for late or invalid records. All input is synthetic."""

from __future__ import annotations

import json
import random
import threading
import time
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from shardlog.plans.ingest import get_log_tables
from shardlog.sinks.tables import Table
from shardlog.sources.tables import stream_files
from shardlog.streaming.ingest import start_dedupe, start_ingest
from shardlog.streaming.metrics import FleetStats, MetricWindows
from shardlog.streaming.notifications import NotificationThrottle, compact_hot_topics
from shardlog.streaming.requests import RequestPairs
from shardlog.streaming.runner import start_foreach_batch, stop_in_order
from shardlog.workspace import scratch
from tests.odd_tables import NOTIFICATION_ROUTE, METRIC_ROUTE
from tests.plain import incremental
from tests.support import (
    make_arrow_table,
    assert_rows,
    at,
    frame,
    make_record,
    make_routed_log,
    write_parquet_atomically,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def feed(spark, tmp_path):
    """Run a job on each batch of rows in turn, replaying each after a simulated crash before the checkpoint commit."""

    def run_batches(table_name, start_query, *batches):
        for batch_index, rows in enumerate(batches):
            write_parquet_atomically(
                tmp_path / f"in/{batch_index}.parquet", table_name, rows
            )
            for simulate_crash in (True, False):
                start_query(
                    stream_files(spark, f"{tmp_path}/in", table_name),
                    trigger={"availableNow": True},
                ).awaitTermination()
                commits_dir = tmp_path / "out/_stream/commits"
                last_batch_id = max(
                    int(path.name) for path in commits_dir.glob("[0-9]*")
                )
                for path in (
                    [
                        commits_dir / str(last_batch_id),
                        commits_dir / f".{last_batch_id}.crc",
                    ]
                    if simulate_crash
                    else []
                ):
                    path.unlink(missing_ok=True)

    return run_batches


def make_syslog_entry(entry_id, event_seconds, body, delay_seconds=0):
    return (
        entry_id,
        at(event_seconds + delay_seconds),
        at(event_seconds),
        "web",
        "app",
        body,
    )


@pytest.mark.parametrize("horizon", [None, "1 day"])
def test_dedupe_emits_records_once_regardless_of_lateness(spark, feed, output, horizon):
    late_record = make_record(1, b"a", seconds=-1e8)
    null_ts_record = ("s", "2", 0, None, None, None)

    def start_query(records_df, trigger):
        return start_dedupe(records_df, output, horizon, trigger)

    feed(
        "shard_records",
        start_query,
        [make_record(3, b"a"), null_ts_record, null_ts_record],
        [late_record, null_ts_record, make_record("03", b"a")],
    )
    assert_rows(
        Table(spark, output).read(),
        [late_record, null_ts_record, make_record(3, b"a"), make_record("03", b"a")],
    )


def test_streaming_ingest_quarantines_invalid_records_once(spark, feed, output):
    rows = [
        make_record(1, b"Feb 29 12:00:00 web app: fine"),
        make_record(2, b"no header"),
    ]
    rows += [make_record(f"7\0{n}", b"") for n in range(30)]
    feed(
        "shard_records",
        lambda records_df, trigger: start_ingest(
            records_df, output, "test", 2024, trigger=trigger
        ),
        rows * 2,
    )
    assert_rows(
        get_log_tables(spark, output).read("logs").select("rawlog"), [("fine",)]
    )
    quarantine_df = get_log_tables(spark, output).read("quarantine")
    assert_rows(
        quarantine_df.select("error"), [("unparsable",)] + [("bad_sequence",)] * 30
    )


def test_stats_are_counted_once_and_unknown_categories_are_reported(
    spark, feed, output
):
    def make_stat(stat_id, seconds, category, value):
        return stat_id, 1, "s", at(seconds), "custom", category, value

    fleet_stats = FleetStats(spark, output)
    first_batch = [make_stat(1, 30, "counter", 5), make_stat(2, 30, "gauge", 7)]
    late_rows = [make_stat(3, 1, "counter", 2), make_stat(4, 1, "gauge", 9)]
    feed(
        "consumer_stats",
        fleet_stats.start,
        first_batch,
        [*late_rows, make_stat(5, 90, "Gauge", 1)],
    )
    assert_rows(
        fleet_stats.minutes.read().where("n_runs > 0").select("category", "total"),
        [("counter", 7), ("gauge", 7)],
    )
    assert_rows(fleet_stats.unknown.read().select("stat_id"), [(5,)])


def test_stats_load_rewrites_only_affected_hours(spark, output):
    fleet_stats = FleetStats(spark, output)
    output_sizes = [0]
    for hour in range(4):
        rows = [
            (n, n % 9, "s", at(hour * 3600 + n), "custom", "counter", 1)
            for n in range(3600)
        ]
        fleet_stats.load(frame(spark, "consumer_stats", rows), str(hour))
        output_sizes.append(
            sum(path.stat().st_size for path in Path(output).rglob("*.parquet"))
        )
    assert output_sizes[4] - output_sizes[3] < 1.1 * output_sizes[1]
    assert fleet_stats.minutes.read().where("total = 60").count() == 4 * 60


def test_future_event_time_does_not_mark_other_points_late(spark, feed, output):
    metrics = MetricWindows(spark, output, length="1 minute")
    metric_log = make_routed_log(METRIC_ROUTE, value=2)
    feed(
        "syslog_entries",
        metrics.start,
        [make_syslog_entry(1, 90_000, metric_log, -90_000)],
        [
            make_syslog_entry(2, 0, metric_log, 600),
            make_syslog_entry(3, 0, metric_log, 601),
        ],
    )
    assert_rows(
        metrics.windows().select("window_start", "n_points"),
        [(at(0), 1), (at(90_000), 1)],
    )
    assert_rows(metrics.late_points.read().select("entry_id"), [(3,)])


def test_throttle_state_survives_restarts_without_duplicate_notifications(
    spark, feed, output
):
    throttle = NotificationThrottle(spark, output)
    notifications = [
        make_syslog_entry(n, seconds, make_routed_log(NOTIFICATION_ROUTE))
        for n, seconds in enumerate([0, 0, 299, 299.999999, 300, 599])
    ]
    feed("syslog_entries", throttle.start, notifications[:3], notifications[3:])
    assert_rows(
        throttle.outbox.read().select("entry_id", "n_suppressed_before"),
        [(0, 0), (4, 3)],
    )


def test_burst_throttling_matches_sequential_reference(spark, feed, output):
    rng = random.Random(0)
    burst_times = [
        start + rng.uniform(0, 4)
        for start in (0, 298, 599, 905, 1204)
        for _ in range(200)
    ]
    event_times = sorted([*burst_times, *(rng.uniform(0, 1800) for _ in range(30))])
    notifications = [
        make_syslog_entry(n, seconds, make_routed_log(NOTIFICATION_ROUTE))
        for n, seconds in enumerate(event_times)
    ]
    throttle = NotificationThrottle(spark, output)
    feed("syslog_entries", throttle.start, notifications[:250], notifications[250:])
    entries = [
        SimpleNamespace(**row)
        for row in make_arrow_table("syslog_entries", notifications).to_pylist()
    ]
    expected = incremental.stream_throttle_notifications(
        SimpleNamespace(syslog_entries=entries)
    )
    assert_rows(
        throttle.outbox.read().select("entry_id", "n_suppressed_before"),
        [(row[0], row[-1]) for row in expected],
    )


def test_hot_topic_compaction_reduces_rows_and_preserves_total_count(spark):
    burst_df = spark.range(100_000).selectExpr(
        "'c' as channel", "'m' as message", "id * 997 + id % 9 as at_us", "1 as n"
    )
    cooldowns_df = frame(spark, "channel string, message string, at_us bigint", [])
    with scratch(spark) as materialize:
        compacted_df = compact_hot_topics(
            burst_df.selectExpr("*", "at_us div 1000000 as stretch"),
            cooldowns_df,
            timedelta(seconds=9),
            materialize,
        )
        n_rows, n_notifications = compacted_df.selectExpr("count(*)", "sum(n)").first()
    assert n_rows < 200 and n_notifications == 100_000


def test_late_begin_event_updates_request_pair_with_many_end_events(
    spark, feed, output, tiny_slices
):
    def make_request_event(request_id, event_type, seconds):
        return make_syslog_entry(
            int(seconds * 1000),
            seconds,
            json.dumps({"title": f"request-{event_type}", "request_id": request_id}),
        )

    requests = RequestPairs(spark, output, folder_per=timedelta(minutes=1))
    first_batch = [
        make_request_event("a", "end", 70),
        make_request_event("b", "begin", 100),
        make_request_event("b", "end", 110),
    ]
    first_batch += [
        make_request_event("a", "end", start + n / 1000)
        for start in (9, 70)
        for n in range(1000)
    ]
    feed(
        "syslog_entries",
        requests.start,
        first_batch,
        [make_request_event("a", "begin", 10), make_request_event("b", "begin", 20)],
    )
    assert_rows(
        requests.pairs(),
        [
            ("a", at(10), at(70), 60_000_000, "finished"),
            ("b", at(20), None, None, "timed_out"),
        ],
    )


def test_graceful_shutdown_completes_current_micro_batch(spark, tmp_path, output):
    write_parquet_atomically(
        tmp_path / "in/0.parquet", "shard_records", [make_record(1, b"")]
    )
    batch_started = threading.Event()

    def process_batch_slowly(batch_df, load_id):
        batch_started.set()
        time.sleep(1)

    query = start_foreach_batch(
        stream_files(spark, f"{tmp_path}/in", "shard_records"),
        output,
        process_batch_slowly,
    )
    assert batch_started.wait(120)
    stop_in_order(query)
    assert not query.isActive and (tmp_path / "out/_stream/commits/0").exists()


def test_streams_with_separate_checkpoints_can_share_a_table(spark, tmp_path, output):
    table = Table(spark, output)
    for stream_id in ("1", "2"):
        write_parquet_atomically(
            tmp_path / f"in{stream_id}/0.parquet",
            "shard_records",
            [make_record(stream_id, b"")],
        )
        records_df = stream_files(spark, f"{tmp_path}/in{stream_id}", "shard_records")
        start_foreach_batch(
            records_df,
            f"{tmp_path}/job{stream_id}",
            table.write_once,
            {"availableNow": True},
        ).awaitTermination()
    assert_rows(table.read().select("sequence_number"), [("1",), ("2",)])
