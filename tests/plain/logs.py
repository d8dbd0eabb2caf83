"""Pure-Python reference implementation of log line and route parsing."""

from __future__ import annotations

import functools
import json
import re
from datetime import UTC, datetime
from types import SimpleNamespace

# Reserved fields, container columns, and regex patterns for the IDs and names used in the log formats.
RESERVED_FIELDS = {
    "prefix",
    "postfix",
    "decoder_msg_type",
    "timestamp",
    "hostname",
    "rawlog",
}
CONTAINER_FIELDS = ("container_env", "container_app", "container_task")
UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
NAME_PATTERN = "[a-z0-9-]+"
TASK_ID_PATTERN = f"{UUID_PATTERN}|[a-z0-9]{{32}}|jr_{NAME_PATTERN}"

_SYSLOG_RE = re.compile(
    r"([A-Z][a-z]{2} [ \d]\d \d\d:\d\d:\d\d|\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?(?:Z|[+-]\d\d:[0-5]\d))"
    r" ([^ ]*) ([^ \[:]*)(?:\[[^\]]*\])?:? ?(.*)",
    re.DOTALL | re.ASCII,
)
_PROGRAM_NAME_RE = re.compile(
    rf"({NAME_PATTERN})--({NAME_PATTERN})/arn%3Aaws%3Aecs%3Aus-(?:west|east)-[12]%3A[0-9]{{12}}%3Atask%2F({TASK_ID_PATTERN})"
)
_WHITESPACE_PATTERN = "[ \t\n\f\r]"
_SLOW_QUERY_USER_RE = re.compile(
    rf"#{_WHITESPACE_PATTERN}User@Host:{_WHITESPACE_PATTERN}([a-zA-Z]+\[[a-zA-Z]+\]){_WHITESPACE_PATTERN}@{_WHITESPACE_PATTERN}.*Id:{_WHITESPACE_PATTERN}+([0-9]+)"
)


def _reject_json_constant(name):
    raise ValueError(name)


def parse_json_object(text: str | None) -> dict | None:
    try:
        value = json.loads(text or "", parse_constant=_reject_json_constant)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def as_string(value) -> str | None:
    return value if isinstance(value, str) else None


def number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def get_json_type_name(value) -> str:
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }
    return type_names.get(type(value), "null")


@functools.cache
def embedded(rawlog: str | None) -> SimpleNamespace:
    text = rawlog or ""
    start, end = text.find("{"), text.rfind("}")
    payload = parse_json_object(text[start : end + 1]) if 0 <= start < end else None
    if not payload:
        return SimpleNamespace(has_json=False, prefix=None, postfix=None, fields={})
    fields = {
        key: value for key, value in payload.items() if key not in RESERVED_FIELDS
    }
    return SimpleNamespace(
        has_json=True, prefix=text[:start], postfix=text[end + 1 :], fields=fields
    )


def parse_syslog_line(line: str | None) -> tuple | None:
    match = _SYSLOG_RE.fullmatch(line or "")
    if not match:
        return None
    try:
        if match[1][0].isdigit():
            logged_at = datetime.fromisoformat(match[1]).astimezone(UTC)
        else:
            logged_at = datetime.strptime(
                f"2024 {match[1]}", "%Y %b %d %H:%M:%S"
            ).replace(tzinfo=UTC)
    except ValueError:
        return None
    return logged_at, match[2], match[3], match[4]


def parse_envelope(line: str | None) -> tuple[str | None, dict | None, datetime | None]:
    """Parse a Fluent Bit JSON envelope and return ``(error, envelope, logged_at)``."""
    envelope = parse_json_object(line)
    keys = ("log", "fluent_ts", "ecs_task_arn", "ecs_task_definition")
    if envelope is None or any(
        not isinstance(envelope.get(key), str | None) for key in keys
    ):
        return "unparsable", envelope, None
    if not envelope.get("fluent_ts"):
        return "no_timestamp", envelope, None
    try:
        if not re.fullmatch(
            r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?[+-]\d\d[0-5]\d",
            envelope["fluent_ts"],
            re.ASCII,
        ):
            raise ValueError
        logged_at = datetime.fromisoformat(envelope["fluent_ts"]).astimezone(UTC)
    except ValueError:
        return "bad_timestamp", envelope, None
    return ("no_log" if envelope.get("log") is None else None), envelope, logged_at


def parse_slow_query_user(rawlog: str | None) -> tuple:
    match = _SLOW_QUERY_USER_RE.search(rawlog or "")
    return match.groups() if match else (None, None)


def get_container_fields(programname: str | None, rawlog: str | None) -> tuple:
    fields = embedded(rawlog).fields
    match = _PROGRAM_NAME_RE.search(
        as_string(fields.get("programname", programname)) or ""
    )
    overrides = [as_string(fields.get(name)) for name in CONTAINER_FIELDS]
    return (
        tuple(override or parsed for override, parsed in zip(overrides, match.groups()))
        if match
        else tuple(overrides)
    )


@functools.cache
def decode(line: str | None) -> SimpleNamespace:
    """Decode a syslog or Fluent Bit line, exposing its column values in order as ``row``.

    On failure, the result holds only ``error`` and an all-null ``row``.
    """
    if header := parse_syslog_line(line):
        logged_at, host, program, rawlog = header
        log_format, container_values = "syslog", get_container_fields(program, rawlog)
    else:
        error, envelope, logged_at = parse_envelope(line)
        if error:
            return SimpleNamespace(error=error, row=(None,) * 14)
        log_format, host, program, rawlog = (
            "fluentbit",
            "aws-fargate",
            None,
            envelope["log"],
        )
        parts = (envelope.get("ecs_task_definition") or "").split("--")
        arn = envelope.get("ecs_task_arn") or ""
        container_values = (
            *(parts[:2] if len(parts) > 2 else (None, None)),
            arn.rpartition("/")[2] if "/" in arn else None,
        )
        container_values = tuple(
            as_string(embedded(rawlog).fields.get(name, default))
            for name, default in zip(CONTAINER_FIELDS, container_values)
        )
    body = embedded(rawlog)
    user = parse_slow_query_user(rawlog) if host == "aws-rds" else (None, None)
    columns = {
        "logged_at": logged_at,
        "hostname": host,
        "programname": as_string(body.fields.get("programname", program)),
        "rawlog": rawlog,
        "prefix": body.prefix,
        "postfix": body.postfix,
        "n_fields": len(body.fields),
        "decoder_msg_type": "Kayvee" if body.has_json else log_format,
        "env": "production",
        **dict(zip(CONTAINER_FIELDS, container_values)),
        "db_user": user[0] or as_string(body.fields.get("user")),
        "user_id": user[1] or as_string(body.fields.get("user_id")),
    }
    return SimpleNamespace(
        error=None, fields=body.fields, row=tuple(columns.values()), **columns
    )


def decode_valid_lines(tables):
    return [
        (line, log)
        for line in tables.log_lines
        if not (log := decode(line.raw_line)).error
    ]


def get_routing_metadata(rawlog: str | None) -> dict:
    metadata = embedded(rawlog).fields.get("_kvmeta")
    return metadata if isinstance(metadata, dict) else {}


def get_team(rawlog: str | None) -> str:
    return as_string(get_routing_metadata(rawlog).get("team")) or ""


def _parse_route(index: int, raw_route: dict, fields: dict) -> SimpleNamespace:
    defaults = {
        "value_field": "value",
        "stat_type": "counter",
        "icon": ":ghost:",
        "user": "logging-pipeline",
    }
    keys = ("type", "rule", "series", "channel", "message", *defaults)
    route = SimpleNamespace(
        idx=index,
        **{key: as_string(raw_route.get(key)) or defaults.get(key, "") for key in keys},
    )
    dimensions = raw_route.get("dimensions")
    dimensions = (
        dimensions
        if isinstance(dimensions, list)
        and all(isinstance(name, str) for name in dimensions)
        else []
    )
    route.dimensions = ",".join(dimensions)
    route.labels = ",".join(
        f"{name}={as_string(fields.get(name)) or ''}"
        for name in sorted(set(dimensions))
    )
    route.value = number(fields.get(route.value_field))
    route.known = route.type in ("metrics", "analytics", "notifications", "alerts")
    route.kept = route.known and bool(
        route.channel and route.message
        if route.type == "notifications"
        else route.series
    )
    return route


def parse_routes(
    rawlog: str | None, route_type: str | None = None
) -> list[SimpleNamespace]:
    routes_field = get_routing_metadata(rawlog).get("routes")
    raw_routes = (
        [item for item in routes_field if isinstance(item, dict)]
        if isinstance(routes_field, list)
        else []
    )
    routes = [
        _parse_route(index, raw_route, embedded(rawlog).fields)
        for index, raw_route in enumerate(raw_routes)
    ]
    return [
        route
        for route in routes
        if route_type is None or (route.kept and route.type == route_type)
    ]


def get_metric_points(tables, route_type: str = "metrics") -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**vars(entry), **vars(route))
        for entry in tables.syslog_entries
        for route in parse_routes(entry.rawlog, route_type)
        if entry.logged_at and route.value is not None
    ]
