from __future__ import annotations

import re
from collections import Counter
from datetime import timedelta

from tests.plain import group_by_key, hour, from_epoch_ms, logs, records, wire


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def request_id(entry) -> str | None:
    return logs.as_string(logs.embedded(entry.rawlog).fields.get("request_id")) or None


def app_error_rates(tables):
    decoded_logs = [log for _, log in logs.decode_valid_lines(tables)]
    for app_key, app_logs in group_by_key(
        decoded_logs, lambda log: (log.container_env or "", log.container_app or "")
    ).items():
        flags_by_hour = {
            hour_start: [
                _ascii_lower(logs.as_string(log.fields.get("level")) or "")
                in ("error", "critical")
                for log in rows
            ]
            for hour_start, rows in group_by_key(
                app_logs, lambda log: hour(log.logged_at)
            ).items()
        }
        for hour_start, error_flags in flags_by_hour.items():
            prior_flags = [
                flag
                for offset in range(1, 25)
                for flag in flags_by_hour.get(hour_start - timedelta(hours=offset), [])
            ]
            prior_rate = sum(prior_flags) / len(prior_flags) if prior_flags else None
            yield *app_key, hour_start, len(error_flags), sum(error_flags), sum(
                error_flags
            ) / len(error_flags), prior_rate


def frequent_log_messages(tables):
    pattern_counts = Counter()
    for _, log in logs.decode_valid_lines(tables):
        message = next(
            text
            for text in (log.fields.get("msg"), log.fields.get("title"), log.rawlog)
            if isinstance(text, str)
        )
        pattern_counts[re.sub("[0-9]+", "#", message.split("\n")[0])] += 1
    total = pattern_counts.total()
    return [
        (pattern, count, total)
        for pattern, count in pattern_counts.items()
        if count * 200 >= total
    ]


def slow_query_digest(tables):
    queries = []
    for entry in tables.syslog_entries:
        lines = (entry.rawlog or "").split("\n")
        duration_match = re.search(
            r"# Query_time: ([0-9]+\.[0-9]+)", entry.rawlog or ""
        )
        timestamp_indices = [
            index
            for index, line in enumerate(lines)
            if line.startswith("SET timestamp=")
        ]
        if entry.hostname == "aws-rds" and duration_match and timestamp_indices:
            fingerprint = re.sub(
                r"[0-9]+(\.[0-9]+)?",
                "?",
                re.sub(
                    "'([^']|'')*'", "?", "\n".join(lines[timestamp_indices[0] + 1 :])
                ),
            )
            fingerprint = _ascii_lower(
                re.sub("[ \t\r\n]+", " ", fingerprint).strip(" ")
            )
            key = (
                entry.programname or "",
                logs.parse_slow_query_user(entry.rawlog)[0] or "",
                fingerprint,
            )
            queries.append((key, -float(duration_match[1]), entry.entry_id))
    for key, rows in group_by_key(sorted(queries), lambda row: row[0]).items():
        yield *key, len(rows), -sum(row[1] for row in rows), -rows[0][1], rows[0][2]


def search_logs_with_context(tables):
    sorted_entries = sorted(
        (e for e in tables.syslog_entries if e.logged_at),
        key=lambda e: (e.logged_at, e.entry_id),
    )
    for rows in group_by_key(
        sorted_entries, lambda entry: (entry.hostname or "", entry.programname or "")
    ).values():
        match_indices = {
            index
            for index, entry in enumerate(rows)
            if "timed out" in _ascii_lower(entry.rawlog or "")
        }
        for index, entry in enumerate(rows):
            for offset in [
                offset
                for offset in (0, -1, 1, -2, 2)
                if index + offset in match_indices
            ][:1]:
                yield entry.entry_id, rows[index + offset].entry_id, abs(
                    offset
                ), entry.logged_at, entry.rawlog


def function_invocations(tables):
    unique_events = set()
    for bundle, _, event in records.events(tables):
        if event and event["epoch_ms"] is not None:
            service, _, _, *invocation_key = wire.source(
                bundle.log_group, bundle.log_stream, event["message"]
            )
            if service == "lambda" and invocation_key[2] != wire.PLACEHOLDER_TASK_ID:
                unique_events.add(
                    (
                        tuple(invocation_key),
                        event["epoch_ms"],
                        event["event_id"] or "",
                        event["message"] or "",
                    )
                )
    for key, rows in group_by_key(sorted(unique_events), lambda row: row[0]).items():
        yield *key, len(rows), sum(len(row[3].encode()) for row in rows), from_epoch_ms(
            rows[0][1]
        ), rows[-1][1] - rows[0][1]


def service_dependencies(tables):
    sorted_logs = [
        log
        for _, log in sorted(
            logs.decode_valid_lines(tables),
            key=lambda p: (p[1].logged_at, p[0].line_id),
        )
    ]
    logs_by_request = dict(
        group_by_key(
            sorted_logs, lambda log: logs.as_string(log.fields.get("request_id"))
        )
    )
    calls = []
    for req_id, request_logs in logs_by_request.items():
        parent_id = next(
            filter(
                None,
                (logs.as_string(log.fields.get("parent_id")) for log in request_logs),
            ),
            None,
        )
        if req_id and parent_id:
            caller = (
                parent_id in logs_by_request
                and logs_by_request[parent_id][0].container_app
                or ""
            )
            end_event = next(
                (
                    log.fields
                    for log in request_logs
                    if log.fields.get("title") == "request-end"
                ),
                None,
            )
            calls.append(
                (
                    (
                        request_logs[0].logged_at.date(),
                        caller,
                        request_logs[0].container_app or "",
                    ),
                    parent_id,
                    end_event,
                )
            )
    for key, rows in group_by_key(calls, lambda call: call[0]).items():
        end_events = [end_event for _, _, end_event in rows if end_event]
        durations = [
            duration
            for end_event in end_events
            if (duration := logs.number(end_event.get("duration_ms"))) is not None
        ]
        counts = (
            len(rows),
            sum(row[1] not in logs_by_request for row in rows),
            len(rows) - len(end_events),
        )
        n_failed = sum(
            (logs.number(end_event.get("status")) or 0) >= 500
            for end_event in end_events
        )
        yield *key, *counts, n_failed, (
            sum(durations) / len(durations) if durations else None
        ), max(durations, default=None)


def request_call_trees(tables):
    parent_by_request = {}
    for req_id, entries in group_by_key(
        filter(request_id, tables.syslog_entries), request_id
    ).items():
        parent_ids = (
            logs.as_string(logs.embedded(entry.rawlog).fields.get("parent_id"))
            for entry in entries
        )
        parent_by_request[req_id] = min(filter(None, parent_ids), default=None)
    paths_to_root = {}
    for req_id in parent_by_request:
        path = [req_id]
        while (
            parent_by_request[path[-1]] in parent_by_request
            and parent_by_request[path[-1]] not in path
        ):
            path.append(parent_by_request[path[-1]])
        if parent_by_request[path[-1]] in parent_by_request:
            yield req_id, "cyclic", None, None, None
        else:
            paths_to_root[req_id] = path
    tree_sizes = Counter(path[-1] for path in paths_to_root.values())
    for req_id, (*non_root_ids, root_id) in paths_to_root.items():
        yield req_id, (
            "orphaned" if parent_by_request[root_id] else "rooted"
        ), root_id, len(non_root_ids), tree_sizes[root_id]
