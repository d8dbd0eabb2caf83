from __future__ import annotations

from datetime import timedelta
from statistics import fmean

from tests.plain import (
    MICROSECOND,
    decoding,
    delivery,
    group_by_key,
    insights,
    from_epoch_ms,
    logs,
    truncate_to_minute,
    record_key,
    records,
)


def merge_bundle_events(tables):
    sorted_events = sorted(
        (
            (b.log_group or "", b.log_stream or "", e["event_id"]),
            b.arrival_ts,
            b.bundle_id,
            index,
            e,
        )
        for b, index, e in records.events(tables)
        if b.message_type != "CONTROL_MESSAGE"
        and e
        and e["event_id"]
        and e["epoch_ms"] is not None
    )
    for key, rows in group_by_key(sorted_events, lambda row: row[0]).items():
        _, _, bundle_id, _, event = rows[0]
        event_time = from_epoch_ms(event["epoch_ms"])
        yield *key, event_time, event_time.date(), event[
            "message"
        ] or "", bundle_id, len(rows)


def upsert_task_inventory(tables):
    task_logs = sorted(
        (task_key, log.logged_at, line.line_id, log.hostname)
        for line, log in logs.decode_valid_lines(tables)
        if all(task_key := (log.container_env, log.container_app, log.container_task))
    )
    for task_key, rows in group_by_key(task_logs, lambda row: row[0]).items():
        _, last_seen, line_id, host = rows[-1]
        yield *task_key, rows[0][1], last_seen, len(rows), host, line_id


def stream_batches(tables):
    for key, batch in delivery.build_batches(tables.tagged_messages):
        count, size, checksum = delivery.summary(batch)
        yield *key, count, size, batch[0].copy_id, batch[-1].copy_id, checksum


def stream_dedupe_records(tables):
    return {tuple(vars(record).values()) for record in tables.shard_records}


def stream_ingest_logs(tables):
    valid_logs = [
        (
            (log.logged_at.date(), log.container_app or "", log.decoder_msg_type),
            log.logged_at,
            record_key(record),
        )
        for record, _, log, error in decoding.decode_distinct_messages(tables)
        if not error
    ]
    for key, rows in group_by_key(valid_logs, lambda row: row[0]).items():
        yield *key, len(rows), len({row[2] for row in rows}), min(rows)[1], max(rows)[1]


def stream_minute_stats(tables):
    valid_stats = [
        row for row in tables.consumer_stats if row.category in ("counter", "gauge")
    ]
    valid_stats.sort(key=lambda row: (row.emitted_at, row.stat_id))
    stats = group_by_key(
        valid_stats,
        lambda row: (truncate_to_minute(row.emitted_at), row.category, row.stat_name),
    )
    for key in {
        *stats,
        *(
            (minute, "counter", name)
            for minute, _, _ in stats
            for name in delivery.CORE_COUNTERS
        ),
    }:
        latest = {(row.shard_id, row.run_id): row.stat_value for row in stats[key]}
        yield *key, sum(
            latest.values()
            if key[1] == "gauge"
            else (row.stat_value for row in stats[key])
        ), len(latest)


def stream_metric_windows(tables):
    windowed_points = [
        (
            point.series,
            truncate_to_minute(point.logged_at) - timedelta(minutes=offset),
            point.value,
        )
        for point in logs.get_metric_points(tables)
        if point.arrival_ts - point.logged_at <= timedelta(minutes=10)
        for offset in range(5)
    ]
    for key, rows in group_by_key(windowed_points, lambda row: row[:2]).items():
        yield *key, len(rows), fmean(row[2] for row in rows), max(rows)[2]


def stream_throttle_notifications(tables):
    throttle_state = {}
    for entry in sorted(
        tables.syslog_entries, key=lambda entry: (entry.arrival_ts, entry.entry_id)
    ):
        for route in logs.parse_routes(entry.rawlog, "notifications"):
            throttle_key = route.channel, route.message
            last_sent_at, n_suppressed = throttle_state.get(throttle_key, (None, 0))
            if last_sent_at is None or entry.arrival_ts - last_sent_at >= timedelta(
                seconds=300
            ):
                yield entry.entry_id, route.idx, *throttle_key, route.icon, route.user, entry.arrival_ts, n_suppressed
                throttle_state[throttle_key] = entry.arrival_ts, 0
            else:
                throttle_state[throttle_key] = last_sent_at, n_suppressed + 1


def stream_request_pairs(tables):
    request_entries = [
        entry
        for entry in tables.syslog_entries
        if entry.logged_at and insights.request_id(entry)
    ]
    for req_id, entries in group_by_key(request_entries, insights.request_id).items():
        by_title = group_by_key(
            entries,
            lambda entry: logs.as_string(
                logs.embedded(entry.rawlog).fields.get("title")
            ),
        )
        if start_time := min(
            (entry.logged_at for entry in by_title["request-begin"]), default=None
        ):
            end_times = [
                e.logged_at
                for e in by_title["request-end"]
                if start_time <= e.logged_at <= start_time + timedelta(seconds=60)
            ]
            if end_times:
                yield req_id, start_time, min(end_times), (
                    min(end_times) - start_time
                ) // MICROSECOND, "finished"
            else:
                yield req_id, start_time, None, None, "timed_out"
