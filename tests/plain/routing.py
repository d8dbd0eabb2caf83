from __future__ import annotations

import json
from collections import Counter
from itertools import groupby

from tests.plain import decoding, group_by_key, logs, record_key


def _extract_route_rows(tables, route_type, *field_names):
    for entry in tables.syslog_entries:
        for route in logs.parse_routes(entry.rawlog, route_type):
            yield entry.entry_id, route.idx, *(
                getattr(route, name) for name in field_names
            )


def extract_route_meta(tables):
    for entry in tables.syslog_entries:
        metadata_values = (
            logs.as_string(logs.get_routing_metadata(entry.rawlog).get(key)) or ""
            for key in ("team", "kv_version", "kv_language")
        )
        yield entry.entry_id, *metadata_values, len(logs.parse_routes(entry.rawlog))


def rule_names(tables):
    return _extract_route_rows(tables, None, "rule", "type")


def metrics_routes(tables):
    return _extract_route_rows(
        tables, "metrics", "series", "dimensions", "value_field", "rule"
    )


def analytics_routes(tables):
    return _extract_route_rows(tables, "analytics", "series", "rule")


def notification_routes(tables):
    return _extract_route_rows(
        tables, "notifications", "channel", "message", "icon", "user", "rule"
    )


def alert_routes(tables):
    return _extract_route_rows(
        tables, "alerts", "series", "dimensions", "stat_type", "value_field", "rule"
    )


def route_logs(tables):
    fields_by_type = {
        "metrics": {"dimensions", "value_field"},
        "analytics": set(),
        "notifications": {"message", "icon", "user"},
        "alerts": {"dimensions", "value_field", "stat_type"},
    }
    detail_fields = (
        "dimensions",
        "value_field",
        "stat_type",
        "message",
        "icon",
        "user",
    )
    for record, index, log, error in decoding.decode_distinct_messages(tables):
        for route in (
            []
            if error
            else [route for route in logs.parse_routes(log.rawlog) if route.kept]
        ):
            target = route.channel if route.type == "notifications" else route.series
            common_values = (
                *record_key(record),
                index,
                route.idx,
                log.logged_at,
                log.container_app,
                logs.get_team(log.rawlog),
            )
            detail_values = (
                getattr(route, name) if name in fields_by_type[route.type] else None
                for name in detail_fields
            )
            yield *common_values, route.type, target, route.rule, *detail_values


stream_route_logs = route_logs


def export_analytics_events(tables):
    for line, log in logs.decode_valid_lines(tables):
        event = {name: value for name, value in log.fields.items() if name != "_kvmeta"}
        for series in {
            route.series for route in logs.parse_routes(log.rawlog, "analytics")
        }:
            event_time = log.logged_at
            yield series, line.line_id, event_time.date(), event_time, log.container_app, len(
                event
            ), json.dumps(
                event
            )


def _get_route_status(route):
    if not route.kept:
        return "dropped" if route.known else "unknown_type"
    return (
        "no_value"
        if route.type in ("metrics", "alerts") and route.value is None
        else "ok"
    )


def audit_routing_rules(tables):
    rule_matches = [
        (
            (
                logs.get_team(entry.rawlog),
                route.rule,
                route.type,
                _get_route_status(route),
            ),
            entry.entry_id,
        )
        for entry in tables.syslog_entries
        for route in logs.parse_routes(entry.rawlog)
    ]
    for key, rows in group_by_key(rule_matches, lambda row: row[0]).items():
        yield *key, len(rows), len(set(rows)), min(rows)[1]


def routing_rule_history(tables):
    rule_matches = sorted(
        (
            (app, route.rule),
            entry.logged_at,
            entry.entry_id,
            route.idx,
            (route.series, route.dimensions, route.value_field),
        )
        for entry in tables.syslog_entries
        if entry.logged_at
        and (app := logs.get_container_fields(entry.programname, entry.rawlog)[1])
        is not None
        for route in logs.parse_routes(entry.rawlog, "metrics")
    )
    for rule_key, rows in group_by_key(rule_matches, lambda row: row[0]).items():
        versions = [
            list(version_rows) for _, version_rows in groupby(rows, lambda row: row[-1])
        ]
        start_times = [version_rows[0][1] for version_rows in versions] + [None]
        for index, version_rows in enumerate(versions):
            yield *rule_key, index + 1, *version_rows[0][-1], len(
                version_rows
            ), start_times[index], start_times[index + 1]


def log_volume_by_team(tables):
    rows = [
        (
            e.arrival_ts.date(),
            logs.get_team(e.rawlog),
            logs.get_container_fields(e.programname, e.rawlog)[1] or "",
            e.rawlog or "",
        )
        for e in tables.syslog_entries
    ]
    app_team_counts = Counter((app, team) for _, team, app, _ in rows if team and app)
    team_by_app = {}
    for app, team in sorted(
        app_team_counts, key=lambda pair: (-app_team_counts[pair], pair)
    ):
        team_by_app.setdefault(app, team)
    log_counts = Counter()
    byte_counts = Counter()
    daily_bytes = Counter()
    for day, team, app, body in rows:
        key = day, team or team_by_app.get(app, ""), app
        log_counts[key] += 1
        byte_counts[key] += len(body.encode())
        daily_bytes[day] += len(body.encode())
    return [
        (
            *key,
            n,
            byte_counts[key],
            byte_counts[key] / daily_bytes[key[0]] if daily_bytes[key[0]] else None,
        )
        for key, n in log_counts.items()
    ]
