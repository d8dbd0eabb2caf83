from __future__ import annotations

from collections import Counter
from contextlib import suppress
from itertools import groupby, pairwise

from tests.plain import (
    MICROSECOND,
    delivery,
    group_by_key,
    hour,
    from_epoch_ms,
    logs,
    position,
    record_key,
    records,
    dedupe_by_key,
    wire,
)


def shard_load_report(tables):
    timestamped_records = [
        (record, len(data))
        for record, data in wire.decode_valid_records(
            records.get_unique_sequenced_records(tables)
        )
        if record.arrival_ts
    ]
    for key, rows in group_by_key(
        timestamped_records, lambda pair: (pair[0].shard_id, hour(pair[0].arrival_ts))
    ).items():
        records_per_second, bytes_by_key = (
            Counter(record.arrival_ts.replace(microsecond=0) for record, _ in rows),
            Counter(),
        )
        for record, size in rows:
            bytes_by_key[record.partition_key or ""] += size
        top_key = min(
            bytes_by_key,
            key=lambda partition_key: (-bytes_by_key[partition_key], partition_key),
        )
        yield *key, len(rows), bytes_by_key.total(), max(
            records_per_second.values()
        ), len(bytes_by_key), top_key, bytes_by_key[top_key]


def unbundling_report(tables):
    def get_shard_and_format(record):
        data, error = wire.decode_payload(record)
        return record.shard_id, "invalid" if error else wire.detect_payload_format(data)

    for key, rows in group_by_key(tables.shard_records, get_shard_and_format).items():
        unique_records = dedupe_by_key(rows, record_key)
        deaggregated = [
            (record, list(wire.extract_messages([record], wire.deaggregate)))
            for record in unique_records
        ]
        valid_records = [
            (record, messages)
            for record, messages in deaggregated
            if not any(error for *_, error in messages)
        ]
        message_sizes = [
            len(message)
            for _, messages in valid_records
            for _, _, message, _ in messages
        ]
        wire_bytes = sum(
            len(wire.decode_payload(record)[0]) for record, _ in valid_records
        )
        counts = (
            len(unique_records),
            len(rows) - len(unique_records),
            len(unique_records) - len(valid_records),
        )
        yield *key, *counts, wire_bytes, len(message_sizes), sum(message_sizes), max(
            (len(messages) for _, messages in valid_records), default=0
        )


def consumer_lag_report(tables):
    lines = sorted(
        tables.shard_actions, key=lambda line: (line.received_at, line.action_id)
    )
    for key, rows in group_by_key(
        lines, lambda line: (line.shard_id, hour(line.received_at))
    ).items():
        fetches = []
        for line in rows:
            with suppress(wire.DecodeError):
                fetches += filter(None, [wire.parse_fetch_action(line.raw_line)])
        actions = [logs.parse_json_object(line.raw_line) or {} for line in rows]
        checkpoint_error_flags = [
            isinstance(action.get("error"), str)
            for action in actions
            if action.get("action") == "checkpoint"
        ]
        lags = [lag for lag, _ in fetches]
        if fetches or checkpoint_error_flags:
            lag_stats = (max(lags), lags[-1]) if lags else (None, None)
            yield *key, len(fetches), sum(
                len(fetched_records) for _, fetched_records in fetches
            ), *lag_stats, len(checkpoint_error_flags), sum(checkpoint_error_flags)


def consumer_sessions(tables):
    lines = sorted(
        tables.shard_actions, key=lambda line: (line.received_at, line.action_id)
    )
    session_numbers, events = Counter(), []
    for line in lines:
        with suppress(wire.DecodeError):
            _, fetched_records = wire.parse_fetch_action(line.raw_line) or (0, [])
            action = logs.parse_json_object(line.raw_line)
            session_numbers[line.shard_id] += action["action"] == "initialize"
            events.append(
                (
                    line.shard_id,
                    session_numbers[line.shard_id],
                    line.received_at,
                    action,
                    len(fetched_records),
                )
            )
    for key, rows in group_by_key(events, lambda event: event[:2]).items():
        n_checkpoints = 0
        n_uncheckpointed = 0
        shutdown_reasons = []
        for *_, action, n_fetched in rows:
            n_uncheckpointed += n_fetched
            if action["action"] == "checkpoint" and not isinstance(
                action.get("error"), str
            ):
                n_checkpoints = n_checkpoints + 1
                n_uncheckpointed = 0
            elif action["action"] == "shutdown":
                shutdown_reasons.append(logs.as_string(action.get("reason")) or "")
            elif action["action"] == "shutdownRequested":
                shutdown_reasons.append("SHUTDOWN_REQUESTED")
        yield *key, rows[0][2], rows[-1][2], sum(
            row[4] for row in rows
        ), n_checkpoints, n_uncheckpointed, [*shutdown_reasons, None][0]


def producer_retries(tables):
    timestamped_records = [
        pair
        for pair in wire.decode_valid_records(
            records.get_unique_sequenced_records(tables)
        )
        if pair[0].arrival_ts
    ]
    for attempts in group_by_key(
        timestamped_records,
        lambda pair: (pair[0].shard_id, pair[0].partition_key, pair[1]),
    ).values():
        sorted_records = sorted(
            (record for record, _ in attempts),
            key=lambda r: (r.arrival_ts, position(r), r.sequence_number),
        )
        for previous, current in pairwise(sorted_records):
            if (
                delay_us := (current.arrival_ts - previous.arrival_ts) // MICROSECOND
            ) <= 60_000_000:
                yield *record_key(current), current.partition_key, *record_key(
                    previous
                )[1:], delay_us


def sink_outages(tables):
    receipts = sorted(
        tables.send_receipts, key=lambda receipt: (receipt.sent_at, receipt.receipt_id)
    )
    for key, rows in group_by_key(receipts, delivery.queue).items():
        runs = [
            list(run)
            for _, run in groupby(
                rows, lambda receipt: receipt.send_status == "catastrophic"
            )
        ]
        for run, next_run in pairwise([*runs, None]):
            if run[0].send_status == "catastrophic":
                recovered_at = next_run and next_run[0].sent_at
                yield run[0].receipt_id, *key, run[0].sent_at, recovered_at, len(
                    run
                ), run[-1].error_text


def decode_failure_report(tables):
    lines = sorted(tables.log_lines, key=lambda line: (line.arrival_ts, line.line_id))
    for key, rows in group_by_key(
        lines, lambda line: (line.shard_id, line.arrival_ts.date())
    ).items():
        for error, failed_lines in group_by_key(
            rows, lambda line: logs.decode(line.raw_line).error
        ).items():
            if error:
                yield *key, error, len(failed_lines), len(rows), len(
                    failed_lines
                ) / len(rows), failed_lines[0].line_id


def log_field_catalog(tables):
    for app, app_logs in group_by_key(
        (log for _, log in logs.decode_valid_lines(tables)),
        lambda log: log.container_app or "",
    ).items():
        occurrences = [
            (name, logs.get_json_type_name(value), log.logged_at)
            for log in app_logs
            for name, value in log.fields.items()
        ]
        by_name_and_type = group_by_key(occurrences, lambda occurrence: occurrence[:2])
        n_types = Counter(
            name for name, json_type in by_name_and_type if json_type != "null"
        )
        for (name, json_type), rows in by_name_and_type.items():
            yield app, name, json_type, len(rows), len(rows) / len(app_logs), min(rows)[
                2
            ], max(rows)[2], n_types[name] > 1


def ingest_delay_report(tables):
    for key, rows in group_by_key(
        tables.syslog_entries, lambda e: (e.hostname or "", e.arrival_ts.date())
    ).items():
        delays_us = sorted(
            (entry.arrival_ts - entry.logged_at) // MICROSECOND
            for entry in rows
            if entry.logged_at
        )
        percentiles = (
            delays_us[-(-len(delays_us) * percent // 100) - 1] if delays_us else None
            for percent in (50, 99, 100)
        )
        n_early = sum(delay < 0 for delay in delays_us)
        n_late = sum(delay > 600_000_000 for delay in delays_us)
        yield *key, len(rows), len(rows) - len(delays_us), n_early, n_late, *percentiles


def log_stream_silences(tables):
    event_times = {
        (bundle.log_group or "", bundle.log_stream or "", event["epoch_ms"])
        for bundle, _, event in records.events(tables)
        if bundle.message_type != "CONTROL_MESSAGE"
        and event
        and event["epoch_ms"] is not None
    }
    for (*source, start_ms), (*next_source, end_ms) in pairwise(sorted(event_times)):
        if source == next_source and end_ms - start_ms >= 900_000:
            yield *source, from_epoch_ms(start_ms), from_epoch_ms(
                end_ms
            ), end_ms - start_ms


def drop_resent_logs(tables):
    entries = sorted(
        tables.syslog_entries, key=lambda entry: (entry.arrival_ts, entry.entry_id)
    )
    for rows in group_by_key(
        entries,
        lambda e: (e.logged_at or e.entry_id, e.hostname, e.programname, e.rawlog),
    ).values():
        first_entry = rows[0]
        log_fields = (
            first_entry.logged_at,
            first_entry.hostname,
            first_entry.programname,
            first_entry.rawlog,
        )
        yield first_entry.entry_id, *log_fields, first_entry.arrival_ts, len(
            rows
        ), rows[-1].arrival_ts
