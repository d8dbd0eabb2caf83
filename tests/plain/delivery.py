from __future__ import annotations

from collections import Counter
from datetime import timedelta
from statistics import fmean
from types import SimpleNamespace

from tests.plain import (
    MICROSECOND,
    digest,
    group_by_key,
    is_number,
    logs,
    md5,
    truncate_to_minute,
    position,
    record_key,
    dedupe_by_key,
)

MAX_COUNT = 500
MAX_BYTES = 4_194_304
IDLE = timedelta(seconds=10)
SINK_MAX_MESSAGE_BYTES = 1024
CORE_COUNTERS = (
    "batches-sent checkpoints-sent msg-batched batch-log-failures unknown-error processed-messages no-tags blank-tag"
).split()


def content(message) -> bytes:
    return message.msg or b""


def queue(row) -> tuple:
    return row.shard_id, row.tag


def pack_batches_greedily(messages, max_count=MAX_COUNT, max_bytes=MAX_BYTES):
    batches, batch_bytes = [[]], 0
    for message in messages:
        size = len(content(message))
        if len(batches[-1]) == max_count or batch_bytes + size > max_bytes:
            batches.append([])
            batch_bytes = 0
        if size <= max_bytes:
            batches[-1].append(message)
            batch_bytes += size
    return [batch for batch in batches if batch]


def summary(batch) -> tuple:
    payload = b"".join(map(content, batch))
    return len(batch), len(payload), md5(payload)


def dedupe_queued_messages(tagged_messages):
    return [
        row
        for row in dedupe_by_key(tagged_messages, lambda row: row.copy_id)
        if is_number(row.sequence_number)
    ]


def sessionize(tagged_messages, idle_timeout=IDLE):
    for key, rows in group_by_key(
        dedupe_queued_messages(tagged_messages), queue
    ).items():
        sessions = []
        for row in sorted(rows, key=lambda row: (position(row), row.copy_id)):
            if (
                not sessions
                or row.queued_at - sessions[-1][-1].queued_at >= idle_timeout
            ):
                sessions.append([])
            sessions[-1].append(row)
        yield key, sessions


def build_batches(
    tagged_messages, max_count=MAX_COUNT, max_bytes=MAX_BYTES, idle_timeout=IDLE
):
    for key, sessions in sessionize(tagged_messages, idle_timeout):
        batches = [
            batch
            for session in sessions
            for batch in pack_batches_greedily(session, max_count, max_bytes)
        ]
        for batch_number, batch in enumerate(batches, 1):
            yield (*key, batch_number), batch


def by_length(message: bytes) -> tuple[bytes | None, list[str]]:
    tag = f"tag-{len(message) % 5}"
    return (None, []) if tag == "tag-2" else (f"{tag}: ".encode() + message, [tag])


def by_series(message: bytes) -> tuple[bytes | None, list[str]]:
    log = logs.decode(message.decode(errors="replace"))
    tags = (
        []
        if log.error
        else [route.series for route in logs.parse_routes(log.rawlog, "metrics")]
    )
    return (log.rawlog.encode() if tags else None), tags


def fate(message) -> str:
    if message.error_text is not None:
        return "ignored" if message.error_text == "ignored" else "failed"
    if not message.tags:
        return "no_tags"
    return "tagged" if all(message.tags) else "blank_tag"


def process_messages(tables):
    for line in tables.log_lines:
        msg, tags = by_series((line.raw_line or "").encode())
        error = logs.decode(line.raw_line).error
        if tags:
            yield line.line_id, "accepted", msg.decode(), ",".join(tags), len(
                tags
            ), None
        else:
            yield line.line_id, "failed" if error else "ignored", None, None, 0, error


def tag_by_length(tables):
    for line in tables.log_lines:
        msg, tags = by_length((line.raw_line or "").encode())
        yield (
            (line.line_id, "accepted", tags[0], msg.decode())
            if tags
            else (line.line_id, "ignored", None, None)
        )


def split_outcomes(tables):
    deliverable_keys = {
        record_key(row) for row in tables.processed_messages if row.error_text is None
    }
    for row in tables.processed_messages:
        outcome = "accepted" if row.error_text is None else fate(row)
        yield row.message_id, outcome, len(content(row)), record_key(
            row
        ) not in deliverable_keys


def fan_out_tags(tables):
    for row in tables.processed_messages:
        if fate(row) == "tagged":
            for index, tag in enumerate(row.tags):
                yield row.message_id, index, row.shard_id, tag, *digest(
                    content(row)
                ), None
        elif row.error_text is None:
            yield row.message_id, 0, row.shard_id, None, *digest(content(row)), fate(
                row
            )


def assign_idle_sessions(tables):
    for key, sessions in sessionize(tables.tagged_messages):
        for session_number, session in enumerate(sessions, 1):
            for index, row in enumerate(session):
                yield row.copy_id, *key, session_number, index


def assign_batches(tables):
    for key, batch in build_batches(tables.tagged_messages):
        for index, row in enumerate(batch):
            yield row.copy_id, *key, index, False
    for row in dedupe_queued_messages(tables.tagged_messages):
        if len(content(row)) > MAX_BYTES:
            yield row.copy_id, *queue(row), None, None, True


def collect_batches(tables):
    for key, batch in build_batches(tables.tagged_messages):
        count, size, checksum = summary(batch)
        yield *key, count, size, *record_key(batch[0])[1:], *record_key(batch[-1])[
            1:
        ], batch[-1].queued_at, checksum


def deliver_batches(tables):
    for key, batch in build_batches(tables.tagged_messages):
        rejected_indices = [
            index
            for index, row in enumerate(batch)
            if len(content(row)) > SINK_MAX_MESSAGE_BYTES
        ]
        sent_sizes = [
            len(content(row))
            for row in batch
            if len(content(row)) <= SINK_MAX_MESSAGE_BYTES
        ]
        yield *key, "partial" if rejected_indices else "ok", len(sent_sizes), sum(
            sent_sizes
        ), len(rejected_indices), min(rejected_indices, default=None)


def write_dead_letters(tables):
    for row in tables.processed_messages:
        if fate(row) not in ("ignored", "tagged"):
            stage, reason = (
                ("process", row.error_text)
                if fate(row) == "failed"
                else ("tag", fate(row))
            )
            yield stage, row.message_id, 0, row.shard_id, None, reason, *digest(
                content(row)
            )
    for receipt in tables.send_receipts:
        for index, msg in enumerate(
            receipt.send_status == "partial" and receipt.failed_messages or []
        ):
            yield "send", receipt.receipt_id, index, *queue(
                receipt
            ), receipt.error_text or "", *digest(msg or b"")


def replay_failed_messages(tables):
    partial_receipts = sorted(
        (r for r in tables.send_receipts if r.send_status == "partial"),
        key=lambda r: -r.receipt_id,
    )
    unique_receipts = dedupe_by_key(
        partial_receipts,
        lambda r: (
            *queue(r),
            r.first_sequence,
            r.first_sub,
            r.last_sequence,
            r.last_sub,
        ),
    )
    failed_messages = [
        SimpleNamespace(id=receipt.receipt_id, index=index, tag=receipt.tag, msg=msg)
        for receipt in sorted(unique_receipts, key=lambda r: (r.sent_at, r.receipt_id))
        for index, msg in enumerate(receipt.failed_messages or [])
        if len(msg or b"") <= MAX_BYTES
    ]
    for tag, rows in group_by_key(failed_messages, lambda message: message.tag).items():
        for batch_number, batch in enumerate(pack_batches_greedily(rows), 1):
            for index_in_batch, message in enumerate(batch):
                yield message.id, message.index, tag, batch_number, index_in_batch, md5(
                    content(message)
                )


def _match_send_times(tables):
    """Yield each message with the send times of the ok or partial receipts whose range includes it."""
    receipt_ranges = [
        (
            queue(r),
            (int(r.first_sequence), r.first_sub),
            (int(r.last_sequence), r.last_sub),
            r.sent_at,
        )
        for r in tables.send_receipts
        if r.send_status in ("ok", "partial")
        and is_number(r.first_sequence)
        and is_number(r.last_sequence)
    ]
    ranges_by_queue = group_by_key(receipt_ranges, lambda item: item[0])
    for row in dedupe_queued_messages(tables.tagged_messages):
        pos = position(row)
        yield row, [
            sent_at
            for _, first, last, sent_at in ranges_by_queue[queue(row)]
            if first <= pos <= last
        ]


def delivery_progress(tables):
    for shard_id, rows in group_by_key(
        _match_send_times(tables), lambda pair: pair[0].shard_id
    ).items():
        pending_positions = [
            position(row)
            for row, send_times in rows
            if not send_times and len(content(row)) <= MAX_BYTES
        ]
        first_pending = min(pending_positions, default=(float("inf"), 0))
        checkpoint = max(
            (position(row) for row, _ in rows if position(row) < first_pending),
            default=None,
        )
        yield shard_id, len(rows), len(pending_positions), *(
            (str(checkpoint[0]), checkpoint[1]) if checkpoint else (None, None)
        )


def checkpoint_history(tables):
    for shard_id, rows in group_by_key(
        _match_send_times(tables), lambda pair: pair[0].shard_id
    ).items():
        completion_times = [
            (
                row.queued_at
                if len(content(row)) > MAX_BYTES
                else min(send_times, default=None)
            )
            for row, send_times in rows
        ]
        positions, n_previous = [position(row) for row, _ in rows], 0
        for checkpoint_ts in sorted(
            {
                truncate_to_minute(ts - MICROSECOND) + timedelta(minutes=1)
                for ts in completion_times
                if ts
            }
        ):
            pending_positions = [
                pos
                for pos, ts in zip(positions, completion_times)
                if not ts or ts > checkpoint_ts
            ]
            first_pending = min(pending_positions, default=(float("inf"), 0))
            if (
                len(checkpointed := [pos for pos in positions if pos < first_pending])
                > n_previous
            ):
                n_ahead = len(positions) - len(pending_positions) - len(checkpointed)
                yield shard_id, checkpoint_ts, str(max(checkpointed)[0]), max(
                    checkpointed
                )[1], len(checkpointed) - n_previous, n_ahead
                n_previous = len(checkpointed)


def delivery_latency(tables):
    for tag, rows in group_by_key(
        _match_send_times(tables), lambda pair: pair[0].tag
    ).items():
        latencies = [
            (min(send_times) - row.queued_at).total_seconds()
            for row, send_times in rows
            if send_times
        ]
        n_resent = sum(len(send_times) > 1 for _, send_times in rows)
        yield tag, len(rows), len(rows) - len(latencies), n_resent, (
            fmean(latencies) if latencies else None
        ), max(latencies, default=None)


def _run_minutes(tables):
    """Yield each run's stats in consecutive one-minute windows, including empty windows."""
    for run_key, rows in group_by_key(
        tables.consumer_stats, lambda row: (row.shard_id, row.run_id)
    ).items():
        rows_by_minute = group_by_key(
            sorted(rows, key=lambda row: (row.emitted_at, row.stat_id)),
            lambda row: truncate_to_minute(row.emitted_at),
        )
        first_minute, span_minutes = min(rows_by_minute), (
            max(rows_by_minute) - min(rows_by_minute)
        ) // timedelta(minutes=1)
        yield run_key, [
            (
                window_start := first_minute + timedelta(minutes=offset),
                rows_by_minute[window_start],
            )
            for offset in range(span_minutes + 1)
        ]


def minute_counters(tables):
    for run_key, windows in _run_minutes(tables):
        for window_start, rows in windows:
            counters = [row for row in rows if row.category == "counter"]
            for name in {*CORE_COUNTERS, *(row.stat_name for row in counters)}:
                yield *run_key, window_start, name, sum(
                    row.stat_value for row in counters if row.stat_name == name
                )


def minute_gauges(tables):
    for run_key, windows in _run_minutes(tables):
        latest_values = {}
        for window_start, rows in windows:
            updates = {
                row.stat_name: row.stat_value for row in rows if row.category == "gauge"
            }
            latest_values |= updates
            for name, value in latest_values.items():
                yield *run_key, window_start, name, value, name not in updates


def derive_consumer_counters(tables):
    for shard_id, rows in group_by_key(
        tables.processed_messages, lambda row: row.shard_id
    ).items():
        seen_tags = set()
        for window_start, window_rows in sorted(
            group_by_key(rows, lambda row: truncate_to_minute(row.processed_at)).items()
        ):
            outcome_counts = Counter(map(fate, window_rows))
            tags = [
                tag for row in window_rows if fate(row) == "tagged" for tag in row.tags
            ]
            seen_tags.update(tags)
            counts = (
                outcome_counts[outcome]
                for outcome in ("ignored", "failed", "no_tags", "blank_tag", "tagged")
            )
            yield shard_id, window_start, len(window_rows), *counts, len(tags), len(
                seen_tags
            )
