from __future__ import annotations

from tests.plain import (
    digest,
    group_by_key,
    from_epoch_ms,
    is_number,
    position,
    record_key,
    dedupe_by_key,
    wire,
)


def get_unique_sequenced_records(tables):
    return [
        record
        for record in dedupe_by_key(tables.shard_records, record_key)
        if is_number(record.sequence_number)
    ]


def get_high_water_marks(tables):
    return {
        shard: max(map(position, rows))
        for shard, rows in group_by_key(
            get_unique_sequenced_records(tables), lambda r: r.shard_id
        ).items()
    }


def events(tables):
    return [
        (bundle, *indexed_event)
        for bundle in tables.log_bundles
        for indexed_event in enumerate(bundle.log_events or [])
    ]


def validate_records(tables):
    for record in tables.shard_records:
        data, error = wire.decode_payload(record)
        normalized_sequence = (
            str(int(record.sequence_number))
            if is_number(record.sequence_number)
            else None
        )
        yield *record_key(record), normalized_sequence, *digest(data), error


def order_records(tables):
    for rows in group_by_key(
        get_unique_sequenced_records(tables), lambda r: r.shard_id
    ).values():
        previous_position = None, None
        for row_number, record in enumerate(
            sorted(rows, key=lambda r: (position(r), r.sequence_number)), 1
        ):
            yield *record_key(record), row_number, *previous_position
            previous_position = record_key(record)[1:]


def shard_high_water(tables):
    return [
        (shard, str(sequence), sub_sequence)
        for shard, (sequence, sub_sequence) in get_high_water_marks(tables).items()
    ]


def replay_order_across_reshards(tables):
    parents_by_shard = {
        lease.shard_id: {p for p in lease.parent_shard_ids or [] if p is not None}
        for lease in tables.shard_leases
    }

    def get_generation(shard, visited=()):
        if shard in visited:
            return float("inf")
        return 1 + max(
            (
                get_generation(parent, (*visited, shard))
                for parent in parents_by_shard.get(shard, ())
            ),
            default=-1,
        )

    generations = {
        shard: get_generation(shard)
        for shard in {record.shard_id for record in tables.shard_records}
    }
    for partition_key, rows in group_by_key(
        get_unique_sequenced_records(tables), lambda r: r.partition_key
    ).items():
        rows.sort(
            key=lambda r: (
                generations[r.shard_id],
                r.shard_id,
                position(r),
                r.sequence_number,
            )
        )
        for row_number, record in enumerate(
            rows if partition_key is not None else [], 1
        ):
            generation = generations[record.shard_id]
            yield *record_key(record), partition_key, (
                generation if isinstance(generation, int) else None
            ), row_number


def resume_from_checkpoints(tables):
    leases = {lease.shard_id: lease for lease in tables.shard_leases}
    for record in get_unique_sequenced_records(tables):
        lease = leases.get(record.shard_id)
        checkpoint = lease and lease.checkpoint_sequence
        if is_number(checkpoint):
            should_process = position(record) > (
                int(checkpoint),
                lease.checkpoint_sub or 0,
            )
        elif checkpoint == "LATEST":
            should_process = record.arrival_ts and record.arrival_ts >= lease.leased_at
        else:
            should_process = checkpoint != "SHARD_END"
        if should_process:
            yield tuple(vars(record).values())


def advance_checkpoints(tables):
    pending_marks = get_high_water_marks(tables)
    for lease in tables.shard_leases:
        high_water_mark = pending_marks.pop(lease.shard_id, None)
        checkpoint = lease.checkpoint_sequence
        if (
            not high_water_mark
            or checkpoint == "SHARD_END"
            or (
                is_number(checkpoint)
                and (int(checkpoint), lease.checkpoint_sub or 0) >= high_water_mark
            )
        ):
            yield lease.shard_id, checkpoint, lease.checkpoint_sub, "kept"
        else:
            yield lease.shard_id, str(high_water_mark[0]), high_water_mark[
                1
            ], "advanced"
    for shard, high_water_mark in pending_marks.items():
        yield shard, str(high_water_mark[0]), high_water_mark[1], "inserted"


def read_action_records(tables):
    for line in tables.shard_actions:
        try:
            _, records = wire.parse_fetch_action(line.raw_line) or (0, [])
        except wire.DecodeError as exc:
            yield line.action_id, 0, line.shard_id, None, None, None, None, str(exc)
            continue
        for index, record in enumerate(records):
            yield line.action_id, index, line.shard_id, *record, None


def classify_payloads(tables):
    return [
        (*record_key(record), wire.detect_payload_format(data), len(data))
        for record, data in wire.decode_valid_records(tables.shard_records)
    ]


def unpack_aggregates(tables):
    for record, data in wire.decode_valid_records(tables.shard_records):
        try:
            user_records = wire.members(data)
        except wire.DecodeError as exc:
            yield *record_key(record), 0, True, None, None, str(exc)
            continue
        for index, user_record in enumerate(
            [data] if user_records is None else user_records
        ):
            yield *record_key(record), index, user_records is not None, *digest(
                user_record
            ), None


def inflate_zlib(tables):
    for record, data in wire.decode_valid_records(tables.shard_records):
        ((_, _, decompressed, error),) = wire.extract_messages(
            [record], lambda data: [wire.inflate(data)]
        )
        yield *record_key(record), wire.detect_payload_format(data) == "zlib", *digest(
            decompressed
        ), error


def unpack_bundles(tables):
    for record, data in wire.decode_valid_records(tables.shard_records):
        try:
            header, log_events = (
                wire.parse_bundle(data)
                if wire.detect_payload_format(data) == "gzip"
                else ([], [])
            )
        except wire.DecodeError as exc:
            yield *record_key(record), 0, *[None] * 8, str(exc)
            continue
        for index, (event_id, epoch_ms, message) in enumerate(log_events):
            yield *record_key(record), index, *header, event_id, from_epoch_ms(
                epoch_ms
            ), message, None


def attribute_sources(tables):
    for bundle, index, event in events(tables):
        yield bundle.bundle_id, index, *wire.source(
            bundle.log_group, bundle.log_stream, event and event["message"]
        )


def render_syslog(tables):
    for bundle, index, event in events(tables):
        has_timestamp = event and event["epoch_ms"] is not None
        line = (
            wire.render_syslog_line(
                bundle.log_group, bundle.log_stream, event["epoch_ms"], event["message"]
            )
            if has_timestamp
            else None
        )
        yield bundle.bundle_id, index, line


def _summarize_messages(messages):
    return [
        (*record_key(record), index, *digest(message), error)
        for record, index, message, error in messages
    ]


def split_records(tables):
    return _summarize_messages(wire.extract_messages(tables.shard_records, wire.split))


def deaggregate_records(tables):
    return _summarize_messages(
        wire.extract_messages(tables.shard_records, wire.deaggregate)
    )


def unwrap_nested_payloads(tables):
    for record, data in wire.decode_valid_records(get_unique_sequenced_records(tables)):
        for index, (depth, message, error) in enumerate(wire.unwrap(data)):
            yield *record_key(record), index, depth, *digest(message), error
