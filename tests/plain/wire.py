"""Pure-Python reference decoders for Kinesis records, CloudWatch Logs bundles and KCL action lines."""

from __future__ import annotations

import base64
import functools
import gzip
import hashlib
import io
import re
import zlib

from tests.plain import MICROSECOND, from_epoch_ms, is_number, record_key, dedupe_by_key
from tests.plain.logs import NAME_PATTERN, UUID_PATTERN, parse_json_object

KPL_MAGIC = b"\xf3\x89\x9a\xc2"
PLACEHOLDER_TASK_ID = "12345678-1234-1234-1234-555566667777"


class DecodeError(Exception):
    pass


def decode_payload(record) -> tuple[bytes | None, str | None]:
    if not is_number(record.sequence_number):
        return None, "bad_sequence"
    encoded = (
        "?"
        if record.data_b64 is None
        else record.data_b64.replace("\r", "").replace("\n", "")
    )
    if len(encoded) % 4 or not re.fullmatch("[A-Za-z0-9+/]*={0,2}", encoded):
        return None, "bad_base64"
    return base64.b64decode(encoded), None


def decode_valid_records(records) -> list[tuple]:
    return [
        (record, data)
        for record in records
        if (data := decode_payload(record)[0]) is not None
    ]


def detect_payload_format(data: bytes) -> str:
    if data.startswith(KPL_MAGIC):
        return "kpl"
    if data.startswith(b"\x1f\x8b"):
        return "gzip"
    is_zlib = (
        len(data) > 1
        and data[0] & 0x8F == 8
        and int.from_bytes(data[:2]) % 31 == 0
        and not data[1] & 0x20
    )
    return "zlib" if is_zlib else "plain"


def _parse_protobuf_fields(data: bytes) -> list[tuple[int, int, object]]:
    stream, fields = io.BytesIO(data), []

    def read_bytes(count):
        if count > len(data) - stream.tell():
            raise DecodeError("bad_protobuf")
        return stream.read(count)

    def read_varint():
        byte = read_bytes(1)[0]
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    readers = {
        0: read_varint,
        1: lambda: read_bytes(8),
        2: lambda: read_bytes(read_varint()),
        5: lambda: read_bytes(4),
    }
    while stream.tell() < len(data):
        tag = read_varint()
        if tag < 8 or tag & 7 not in readers:
            raise DecodeError("bad_protobuf")
        fields.append((tag >> 3, tag & 7, readers[tag & 7]()))
    return fields


def members(data: bytes) -> list[bytes] | None:
    if (
        detect_payload_format(data) != "kpl"
        or len(data) < 20
        or hashlib.md5(data[4:-16]).digest() != data[-16:]
    ):
        return None
    user_records = []
    for field_number, wire_type, value in _parse_protobuf_fields(data[4:-16]):
        if (field_number, wire_type) == (3, 2):
            record_fields = {
                (inner_number, inner_type): content
                for inner_number, inner_type, content in _parse_protobuf_fields(value)
            }
            if not {(1, 0), (3, 2)} <= record_fields.keys():
                raise DecodeError("bad_protobuf")
            user_records.append(record_fields[3, 2])
    return user_records


def inflate(data: bytes) -> bytes:
    try:
        return zlib.decompress(data) if detect_payload_format(data) == "zlib" else data
    except zlib.error:
        raise DecodeError("bad_zlib") from None


def _get_typed_field(holder: dict, key: str, empty, error: str):
    value = holder.get(key)
    if value is not None and (
        type(value) is not type(empty) or (type(value) is int and abs(value) >= 2**63)
    ):
        raise DecodeError(error)
    return empty if value is None else value


def parse_bundle(data: bytes) -> tuple[list, list]:
    """Parse a gzipped CloudWatch Logs bundle into ``(header, events)``.

    The header holds the message type, owner, log group, log stream and subscription filters.
    Each event is an ``(id, epoch_ms, message)`` tuple.
    """
    try:
        bundle = parse_json_object(gzip.decompress(data).decode(errors="replace"))
    except (OSError, EOFError, zlib.error):
        raise DecodeError("bad_gzip") from None
    if bundle is None:
        raise DecodeError("bad_bundle")
    get_field = functools.partial(_get_typed_field, error="bad_bundle")
    header = [
        get_field(bundle, key, "")
        for key in ("messageType", "owner", "logGroup", "logStream")
    ]
    header.append(
        ",".join(
            get_field({"name": name}, "name", "")
            for name in get_field(bundle, "subscriptionFilters", [])
        )
    )
    events = get_field(bundle, "logEvents", [])
    if not all(
        isinstance(event, dict) and type(event.get("timestamp")) is int
        for event in events
    ):
        raise DecodeError("bad_bundle")
    return header, [
        (
            get_field(event, "id", ""),
            get_field(event, "timestamp", 0),
            get_field(event, "message", ""),
        )
        for event in events
    ]


def source(group: str | None, stream: str | None, message: str | None) -> tuple:
    """Identify a log event's source and return ``(service, host, program, env, app, task)``."""
    group, stream = group or "", stream or ""
    if match := re.fullmatch(f"/aws/lambda/({NAME_PATTERN})--({NAME_PATTERN})", group):
        source_fields = (
            "lambda",
            *match.groups(),
            [*re.findall(UUID_PATTERN, message or ""), PLACEHOLDER_TASK_ID][0],
        )
    elif (
        match := re.fullmatch(f"/ecs/({NAME_PATTERN})--({NAME_PATTERN})", group)
    ) and (
        task := re.fullmatch(
            f"fargate/{NAME_PATTERN}--{NAME_PATTERN}/([a-z0-9]+)", stream
        )
    ):
        source_fields = "fargate", *match.groups(), task[1]
    elif match := re.search(
        f"({NAME_PATTERN})--({NAME_PATTERN})/default/({UUID_PATTERN})", stream
    ):
        source_fields = "batch", *match.groups()
    elif match := re.fullmatch(f"/aws/rds/cluster/({NAME_PATTERN})/slowquery", group):
        return "rds", "aws-rds", match[1], None, match[1], None
    elif (
        match := re.fullmatch(
            f"/aws-glue/jobs/({NAME_PATTERN})/({NAME_PATTERN})/{NAME_PATTERN}", group
        )
    ) and (task := re.fullmatch(f"(jr_{NAME_PATTERN})-.*", stream)):
        source_fields = "glue", *match.groups(), task[1]
    else:
        source_fields = "default", group, stream, PLACEHOLDER_TASK_ID
    service, env, app, task = source_fields
    program = f"{env}--{app}/arn%3Aaws%3Aecs%3Aus-east-1%3A999988887777%3Atask%2F{task}"
    return (
        service,
        stream if service == "default" else f"aws-{service}",
        program,
        env,
        app,
        task,
    )


def render_syslog_line(
    group: str | None, stream: str | None, epoch_ms: int, message: str | None
) -> str:
    _, host, program, *_ = source(group, stream, message)
    return f"{(from_epoch_ms(epoch_ms) + MICROSECOND).isoformat()} {host} {program}: {message or ''}"


def split(data: bytes) -> list[bytes]:
    if detect_payload_format(data) != "gzip":
        return [inflate(data)]
    header, events = parse_bundle(data)
    return [
        render_syslog_line(header[2], header[3], epoch_ms, message).encode()
        for _, epoch_ms, message in events
    ]


def deaggregate(data: bytes) -> list[bytes]:
    user_records = members(data)
    return (
        split(data)
        if user_records is None
        else [inflate(user_record) for user_record in user_records]
    )


def extract_messages(records, unpack):
    """Yield ``(record, msg_idx, message, error)`` for each message, or once for a record that fails to decode."""
    for record in records:
        data, error = decode_payload(record)
        try:
            messages = [None] if error else unpack(data)
        except DecodeError as exc:
            messages, error = [None], str(exc)
        for index, message in enumerate(messages):
            yield record, index, message, error


def extract_deduplicated_messages(tables, unpack):
    return extract_messages(dedupe_by_key(tables.shard_records, record_key), unpack)


def unwrap(data: bytes, depth: int = 0) -> list[tuple]:
    try:
        if detect_payload_format(data) == "gzip":
            return [(depth + 1, line, None) for line in split(data)]
        payloads = (
            [inflate(data)] if detect_payload_format(data) == "zlib" else members(data)
        )
    except DecodeError as exc:
        return [(depth, None, str(exc))]
    return (
        [(depth, data, None)]
        if payloads is None
        else [row for payload in payloads for row in unwrap(payload, depth + 1)]
    )


def parse_fetch_action(line: str | None) -> tuple[int, list] | None:
    """Return ``(lag_ms, records)`` for a ``processRecords`` action, or None for other known actions."""
    payload = parse_json_object(line)
    if payload is None:
        raise DecodeError("bad_json")
    if payload.get("action") in (
        "initialize",
        "checkpoint",
        "shutdown",
        "shutdownRequested",
    ):
        return None
    if payload.get("action") != "processRecords":
        raise DecodeError("unknown_action")
    get_field = functools.partial(_get_typed_field, error="bad_json")
    defaults = {
        "sequenceNumber": "",
        "subSequenceNumber": 0,
        "partitionKey": "",
        "data": "",
    }
    records = [
        get_field({"item": record}, "item", {})
        for record in get_field(payload, "records", [])
    ]
    return get_field(payload, "millisBehindLatest", 0), [
        [get_field(record, *pair) for pair in defaults.items()] for record in records
    ]
