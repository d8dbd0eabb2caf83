from __future__ import annotations

import json
from datetime import UTC

from tests.plain import logs, md5, record_key, wire


def decode_distinct_messages(tables):
    """Yield ``(record, msg_idx, log, error)`` for each message in the deduplicated records."""
    for record, msg_idx, message, error in wire.extract_deduplicated_messages(
        tables, wire.deaggregate
    ):
        log = logs.decode(None if error else message.decode(errors="replace"))
        yield record, msg_idx, log, error or log.error


def parse_syslog(tables):
    for line in tables.log_lines:
        header = logs.parse_syslog_line(line.raw_line)
        yield line.line_id, *(header or [None] * 4), None if header else "not_syslog"


def extract_embedded_json(tables):
    for entry in tables.syslog_entries:
        body = logs.embedded(entry.rawlog)
        fields_json = json.dumps(body.fields) if body.has_json else None
        yield entry.entry_id, body.has_json, body.prefix, body.postfix, len(
            body.fields
        ), fields_json


def flatten_log_fields(tables):
    for entry in tables.syslog_entries:
        for name, value in logs.embedded(entry.rawlog).fields.items():
            bool_value = value if isinstance(value, bool) else None
            n_children = len(value) if isinstance(value, dict | list) else None
            yield entry.entry_id, name, logs.get_json_type_name(value), logs.as_string(
                value
            ), logs.number(value), bool_value, n_children


def extract_slowquery_users(tables):
    return [
        (e.entry_id, *logs.parse_slow_query_user(e.rawlog))
        for e in tables.syslog_entries
        if e.hostname == "aws-rds"
    ]


def add_container_meta(tables):
    return [
        (entry.entry_id, *logs.get_container_fields(entry.programname, entry.rawlog))
        for entry in tables.syslog_entries
    ]


def decode_syslog(tables):
    return [
        (line.line_id, *logs.decode(line.raw_line).row)
        for line in tables.log_lines
        if logs.parse_syslog_line(line.raw_line)
    ]


def decode_fluentbit(tables):
    field_names = (
        "logged_at",
        "hostname",
        "rawlog",
        "decoder_msg_type",
        "env",
        *logs.CONTAINER_FIELDS,
        "error",
    )
    for line in tables.log_lines:
        if logs.parse_json_object(line.raw_line) is not None:
            yield line.line_id, *(
                getattr(logs.decode(line.raw_line), name, None) for name in field_names
            )


def decode_logs(tables):
    for line in tables.log_lines:
        log = logs.decode(line.raw_line)
        yield line.line_id, *log.row, log.error


def ingest_logs(tables):
    field_names = (
        "logged_at",
        "hostname",
        "programname",
        "decoder_msg_type",
        *logs.CONTAINER_FIELDS,
        "db_user",
        "user_id",
        "n_fields",
    )
    for record, msg_idx, log, error in decode_distinct_messages(tables):
        rawlog_md5 = None if error else md5(log.rawlog.encode())
        yield *record_key(record), msg_idx, *(
            getattr(log, name, None) for name in field_names
        ), rawlog_md5, error


def reprocess_quarantine(tables):
    for record, msg_idx, message, error in wire.extract_deduplicated_messages(
        tables, wire.deaggregate
    ):
        if (
            original_error := error
            or logs.decode(message.decode(errors="replace")).error
        ):
            payload = wire.decode_payload(record)[0] if error else message
            for part_idx, (_, data, unwrap_error) in enumerate(
                [(0, None, error)] if payload is None else wire.unwrap(payload)
            ):
                log = logs.decode(
                    None if unwrap_error else data.decode(errors="replace")
                )
                field_values = (
                    getattr(log, name, None)
                    for name in ("logged_at", "hostname", "container_app")
                )
                rawlog_md5 = None if log.error else md5(log.rawlog.encode())
                yield *record_key(
                    record
                ), msg_idx, part_idx, original_error, unwrap_error or log.error, *field_values, rawlog_md5


def export_log_documents(tables):
    field_names = (
        "hostname",
        "programname",
        "rawlog",
        "prefix",
        "postfix",
        "decoder_msg_type",
        "env",
        "user_id",
    )
    for record, msg_idx, log, error in decode_distinct_messages(tables):
        if not error:
            decoded_fields = {
                name: getattr(log, name)
                for name in (*field_names, *logs.CONTAINER_FIELDS)
            }
            timestamp = (
                log.logged_at.astimezone(UTC)
                .isoformat(timespec="microseconds")
                .replace("+00:00", "Z")
            )
            decoded_fields |= {"user": log.db_user, "timestamp": timestamp}
            document = log.fields | {
                key: value for key, value in decoded_fields.items() if value is not None
            }
            document_columns = (
                ",".join(sorted(document)),
                logs.as_string(document.get("container_app")),
                json.dumps(document),
            )
            yield *record_key(record), msg_idx, log.logged_at, *document_columns
