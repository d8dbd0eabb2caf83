from __future__ import annotations

from types import SimpleNamespace

from tests.plain import (
    delivery,
    digest,
    group_by_key,
    position,
    record_key,
    records,
    wire,
)


def fan_out_messages(tables, transform):
    """Return one row per accepted message and tag, ordered by position in the shard."""
    tagged_messages = []
    for record, msg_idx, message, error in wire.extract_deduplicated_messages(
        tables, wire.split
    ):
        msg, tags = (None, []) if error else transform(message)
        tagged_messages += [
            SimpleNamespace(**vars(record), msg_idx=msg_idx, tag=tag, msg=msg)
            for tag in tags
        ]
    return sorted(
        tagged_messages,
        key=lambda row: (position(row), row.sequence_number, row.msg_idx),
    )


def _sendable_messages(tables, transform):
    return [
        row
        for row in fan_out_messages(tables, transform)
        if len(row.msg) <= delivery.MAX_BYTES
    ]


def _batch_rows(key, batches):
    for batch_number, batch in enumerate(batches, 1):
        count, size, checksum = delivery.summary(batch)
        yield *key, batch_number, count, size, batch[0].sequence_number, batch[
            -1
        ].sequence_number, checksum


def backfill_batch_consumer(tables):
    for key, rows in group_by_key(
        fan_out_messages(tables, delivery.by_length), delivery.queue
    ).items():
        yield from _batch_rows(key, delivery.pack_batches_greedily(rows))


def resume_batch_consumer(tables):
    pending_keys = {row[:3] for row in records.resume_from_checkpoints(tables)}
    records_by_shard = group_by_key(
        (
            r
            for r in records.get_unique_sequenced_records(tables)
            if record_key(r) in pending_keys
        ),
        lambda r: r.shard_id,
    )
    for (
        shard_id,
        sequence_number,
        sub_sequence_number,
        _,
    ) in records.advance_checkpoints(tables):
        n_failed = sum(
            bool(error)
            for *_, error in wire.extract_messages(
                records_by_shard[shard_id], wire.split
            )
        )
        batches = list(
            backfill_batch_consumer(
                SimpleNamespace(shard_records=records_by_shard[shard_id])
            )
        )
        totals = (
            len(batches),
            sum(batch[3] for batch in batches),
            sum(batch[4] for batch in batches),
        )
        yield shard_id, len(
            records_by_shard[shard_id]
        ), n_failed, *totals, sequence_number, sub_sequence_number


def run_ordered_consumer(tables):
    record_timestamps, max_ts_by_shard = {}, {}
    for record in sorted(
        records.get_unique_sequenced_records(tables),
        key=lambda r: (position(r), r.sequence_number),
    ):
        non_null_timestamps = filter(
            None, (max_ts_by_shard.get(record.shard_id), record.arrival_ts)
        )
        record_timestamps[record_key(record)] = max_ts_by_shard[record.shard_id] = max(
            non_null_timestamps, default=None
        )
    for key, rows in group_by_key(
        fan_out_messages(tables, delivery.by_length), delivery.queue
    ).items():
        sessions, previous_ts = [[]], None
        for row in rows:
            if (
                previous_ts
                and record_timestamps[record_key(row)] - previous_ts >= delivery.IDLE
            ):
                sessions.append([])
            sessions[-1].append(row)
            previous_ts = record_timestamps[record_key(row)]
        yield from _batch_rows(
            key,
            [
                batch
                for session in sessions
                for batch in delivery.pack_batches_greedily(session)
            ],
        )


def run_batch_consumer(tables):
    return [
        (*record_key(row), row.msg_idx, row.tag, *digest(row.msg))
        for row in _sendable_messages(tables, delivery.by_length)
    ]


def run_series_consumer(tables):
    for key, rows in group_by_key(
        _sendable_messages(tables, delivery.by_series), delivery.queue
    ).items():
        yield *key, *delivery.summary(rows)[:2], len(set(map(record_key, rows)))


def outage_totals(tables):
    """Yield counts of delivered, rejected and oversized messages per shard and tag."""
    for key, rows in group_by_key(
        fan_out_messages(tables, delivery.by_length), delivery.queue
    ).items():
        n_delivered = sum(
            len(row.msg) <= delivery.SINK_MAX_MESSAGE_BYTES for row in rows
        )
        n_oversized = sum(len(row.msg) > delivery.MAX_BYTES for row in rows)
        yield *key, n_delivered, len(rows) - n_delivered - n_oversized, n_oversized


def run_position_consumer(tables):
    return records.shard_high_water(tables)
