"""Small, skewed edge-case tables in which at least a third of the rows share one key.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import base64
import gzip
import json
import random
import zlib

from tests.support import (
    aggregate,
    at,
    make_bundle,
    checksummed,
    encode_length_delimited,
    make_record,
    make_routed_log,
)

UUID = "0a1b2c3d-0000-4000-8000-00000000abcd"
ARN = "/arn%3Aaws%3Aecs%3Aus-west-2%3A000000000000%3Atask%2F"
PROGRAM = f"prod--shop{ARN}{UUID}"
MEBIBYTE = 1 << 20
SECONDS_PER_DAY = 86_400

PROGRAMS = [
    PROGRAM,
    f"a--b--c{ARN}{'f' * 32}",
    f"a---b{ARN}jr_1-x tail",
    f"a--b--{ARN}{UUID}",
    f"vpn_flow_logs--eni{ARN}{UUID}",
    f"x--y{ARN}short and p--q{ARN}{UUID}",
    PROGRAM.replace("us-west-2", "eu-west-1"),
    PROGRAM.upper(),
    "cron",
    "",
    None,
]
METRIC_ROUTE = {
    "type": "metrics",
    "rule": "timing",
    "series": "latency",
    "dimensions": ["path", "hostname", "path"],
}
NOTIFICATION_ROUTE = {
    "type": "notifications",
    "rule": "tell",
    "channel": "#ops",
    "message": "down",
}
SLOW_QUERY_LOG = "# User@Host: shop[shop] @ [192.0.2.9] Id: 1 Id:\t0042\n# Query_time: 1.50 x\nSET timestamp=1;\n"

LOG_BODIES = [
    None,
    "",
    "no JSON here",
    "request Timed Out after 30 ms\n  at frame 1\n  at frame 2",
    "t\u0131med out, timed  out",
    "} backwards {",
    "left {open",
    "a {} b",
    "{ }",
    '{"a":1} and {"b":2}',
    '{"a":1},{"b":2}',
    '{"a":1}}',
    '{"a":{"b":1}',
    '{"a":1,}',
    '{"a":"cut}',
    "{'a':1}",
    '{"a":NaN}',
    '{"a":01}',
    '{"a":"raw\ttab"}',
    '{"decoder_msg_type":1} {"b":2}',
    '{"hostname":"x","decoder_msg_type":"y"}',
    ' é {"a" : 1, "a" : {"b": 1, "b": [1, null]}, "": null, "x.y": -2.5e1, "A": true}\n ü ',
    '[{"title":"caf\\u00e9 \\ud83d\\ude9a","msg":"brace } and \\"quote\\"","big":12345678901234567890}]',
    '{"huge":-1e400,"word":"Infinity","in":[1e999]}',
    f'{{"{"k" * 50_001}":1,"in":{{"{"k" * 50_002}":2}}}}',
    '{"level":"ERROR","user":"kiosk","user_id":7,"env":"moon"}',
    '{"level":"error\\n","user":null,"user_id":"7"}',
    '{"programname":null,"container_env":"","container_app":12}',
    json.dumps(
        {
            "programname": f"dev--other{ARN}{UUID}",
            "container_task": "forced",
            "container_app": "",
        }
    ),
    '{"_kvmeta":"none"}',
    '{"request\\u005Fid":"escaped","\\u005fkvmeta":{"routes":[{"type":"\\u006detrics","series":"escaped"}]}}',
    '{"_kvmeta":{"team":7,"kv_version":"1","routes":{"type":"metrics"}}}',
    make_routed_log(
        "text",
        None,
        [],
        {},
        METRIC_ROUTE,
        METRIC_ROUTE,
        value=3,
        path="/a",
        hostname="reserved",
    ),
    make_routed_log(
        {**METRIC_ROUTE, "series": 5},
        {**METRIC_ROUTE, "type": "Metrics"},
        {**METRIC_ROUTE, "dimensions": ["a", 1]},
        value="3",
    ),
    make_routed_log(
        {**METRIC_ROUTE, "dimensions": [None]},
        {**METRIC_ROUTE, "dimensions": "path"},
        team="",
        value=True,
    ),
    make_routed_log(
        {**METRIC_ROUTE, "value_field": "timestamp"},
        {**METRIC_ROUTE, "value_field": "decoder_msg_type"},
        timestamp=5,
    ),
    make_routed_log(
        {**METRIC_ROUTE, "value_field": 'it\'s.a "key"', "dimensions": ["", "é", "Z"]},
        **{'it\'s.a "key"': 1.5, "": "x"},
    ),
    make_routed_log(METRIC_ROUTE, value={"nested": 1}),
    make_routed_log(
        *(
            {"type": "analytics", "series": name}
            for name in ("a/b c", "A/b c", "..", "Süd", "x" * 300, "Süd")
        ),
        n=None,
    ),
    make_routed_log(
        {**NOTIFICATION_ROUTE, "icon": ":x:", "user": "bot"},
        {**NOTIFICATION_ROUTE, "channel": ""},
        {**NOTIFICATION_ROUTE, "message": " "},
        team="ember",
    ),
    make_routed_log(
        *(
            {"type": "alerts", "series": "heap", "stat_type": stat_type}
            for stat_type in ("", "gauge", "gauge", "other", 4)
        ),
        value=2,
    ),
    SLOW_QUERY_LOG + "SELECT 'it''s',  t1.A, 2.5, 'open \r\n FROM Ünits; ",
    SLOW_QUERY_LOG + "SET timestamp=2;\nselect 1",
    SLOW_QUERY_LOG.replace("shop[shop]", "app_rw[app_rw]").rstrip("\n"),
    SLOW_QUERY_LOG.replace("] @ ", "]\x0b@ ").replace("SET", " SET"),
]

VALID_TIMESTAMPS = [
    "2024-02-29T12:00:00Z",
    "2024-03-01T01:02:03.123456789+05:30",
    "2024-02-29T23:59:59.5-00:30",
    "2024-02-29T12:00:00+23:59",
    "Feb 29 12:00:00",
    "Mar  1 00:00:00",
    "Mar 01 00:00:00",
]
INVALID_TIMESTAMPS = [
    "2024-02-30T12:00:00Z",
    "2024-02-29T25:00:00Z",
    "2024-02-29T12:00:60Z",
    "2024-02-29T12:00:00",
    "2024-02-29T12:00:00.1234567890Z",
    "2024-02-29T12:00:00+24:00",
    "0000-02-28T12:00:00Z",
    "Feb 30 12:00:00",
    "Feb  0 12:00:00",
    "Foo 12 12:00:00",
    "Mar 1 00:00:00",
]
LOG_SOURCES = [
    ("/aws/lambda/prod--a--shop", "run"),
    ("/aws/lambda/prod--shop\n", "run"),
    ("/ecs/prod--shop", "fargate/dev--shop/0a1b"),
    ("/ecs/prod--shop", "other"),
    ("/ecs/prod--shop", f"X_prod--job/default/{UUID}/more"),
    ("/aws/rds/cluster/orders-db/slowquery", None),
    ("/aws-glue/jobs/prod/shop/p1", "jr_a-progress-bar"),
    ("/aws-glue/jobs/prod/shop/p1", "jr_a"),
    (None, "Süd [1]"),
    ("", ""),
]


def _make_envelope(**overrides) -> str:
    defaults = {
        "log": "hello",
        "fluent_ts": "2024-02-29T12:00:00.1234567891-0130",
        "ecs_task_arn": "arn:task/cluster/abc",
        "ecs_task_definition": "prod--shop--main--x:1",
    }
    return json.dumps(
        {
            key: value
            for key, value in {**defaults, **overrides}.items()
            if value is not ...
        }
    )


def _make_log_lines() -> list[str | None]:
    suffixes = [
        "h",
        "h ",
        " p: x",
        "h p",
        "h p[1]x",
        "h p[a b]:  x",
        "h p[open: x",
        "h :x",
        "h  p: x",
        "h p\n: x",
        "hö pé:ü",
    ]
    return [
        None,
        "",
        "null",
        "[1]",
        "{}",
        f" \n{_make_envelope()}\t",
        _make_envelope() + " x",
        "x " + _make_envelope(),
        _make_envelope() * 2,
        *(
            f"{timestamp} web-1 {PROGRAM}[9]: started"
            for timestamp in VALID_TIMESTAMPS + INVALID_TIMESTAMPS
        ),
        *(f"{VALID_TIMESTAMPS[0]} {suffix}" for suffix in suffixes),
        *(
            f"{VALID_TIMESTAMPS[n % 7]} {('web', 'aws-rds')[n % 2]} {PROGRAM}: {body}"
            for n, body in enumerate(LOG_BODIES[1:] * 2)
        ),
        *(f"{VALID_TIMESTAMPS[4]} web-2 {program}: x" for program in PROGRAMS),
        *(_make_envelope(log=body) for body in (*LOG_BODIES, ..., 5, {"a": 1})),
        *(
            _make_envelope(fluent_ts=timestamp)
            for timestamp in (
                ...,
                None,
                "",
                5,
                VALID_TIMESTAMPS[0],
                "2024-02-30T12:00:00+0000",
            )
        ),
        *(
            _make_envelope(ecs_task_definition=name)
            for name in (..., "prod--shop", "----", [])
        ),
        *(_make_envelope(ecs_task_arn=arn) for arn in (None, "no slash", "ends/")),
        *_make_service_call_lines(),
    ]


def _make_service_call_lines() -> list[str]:
    logs = [
        ("gate", "root", {}),
        ("late", "root", {"title": "request-end"}),
        ("loop", "self", {"parent_id": "self"}),
    ]
    logs += [
        ("shop", "lost", {"parent_id": parent_id})
        for parent_id in ("", 5, "gone", "root")
    ]
    for n, (status, duration) in enumerate(
        [(500, 1.5), ("500", "9"), (499.5, 4), (None, True)] * 3
    ):
        end_fields = {"title": "request-end", "status": status, "duration_ms": duration}
        logs += [
            ("shop", f"call{n}", {"parent_id": "root"}),
            ("other", f"call{n}", end_fields),
        ][: 1 + (n < 9)]
    logs.append(("shop", "call2", {"title": "request-end", "status": 503}))
    return [
        f"2024-02-29T23:59:{n // 2:02d}Z web prod--{app}{ARN}{UUID}: {json.dumps({'request_id': request_id, **fields})}"
        for n, (app, request_id, fields) in enumerate(logs)
    ]


def _make_payloads() -> list[bytes]:
    line = f"{VALID_TIMESTAMPS[0]} web-1 {PROGRAM}: {make_routed_log(METRIC_ROUTE, METRIC_ROUTE, NOTIFICATION_ROUTE, value=1)}".encode()
    event_cases = [
        [{"timestamp": 1}],
        [{"id": "1"}],
        [None],
        [5],
        {},
        None,
        [{"timestamp": 1, "message": 5}],
    ]
    event_cases += [
        [{"timestamp": timestamp}] for timestamp in (1.0, "1", True, 2**70, -1)
    ]
    return [
        *(
            b"",
            b"\x1f",
            b"x",
            b"x^ looks like zlib",
            b"\xf3\x89\x9a\xc2",
            line + b"\xe2\x82 \xff",
            line + b"x" * 1100,
        ),
        *(
            zlib.compress(line),
            zlib.compress(line) + b"tail",
            zlib.compress(line)[:-2],
            zlib.compress(b""),
        ),
        *(
            zlib.compress(b"y" * size)
            for size in (
                4 * MEBIBYTE - 8,
                4 * MEBIBYTE - 3,
                3 * MEBIBYTE - 2,
                3 * MEBIBYTE - 2,
            )
        ),
        *(
            make_bundle(f"START {UUID}", LOG_BODIES[31], "", group=group, stream=stream)
            for group, stream in LOG_SOURCES
        ),
        *(make_bundle(logEvents=events) for events in event_cases),
        *(
            make_bundle("m", subscriptionFilters=filters)
            for filters in (["a", None, "b"], ["a", 1], "a", None)
        ),
        *(
            make_bundle(),
            make_bundle("m", owner=5),
            make_bundle("m")[:-3],
            make_bundle("m") + b"junk",
            make_bundle(*["many"] * 1100),
        ),
        *map(
            gzip.compress,
            (
                b"text",
                b"null",
                b" { } ",
                b'{"logEvents":[{"timestamp":0,"message":"\xff"}]}',
                b"{} {}",
            ),
        ),
        gzip.compress(b'{"logEvents":') + gzip.compress(b'[{"timestamp":0}]}'),
        *(
            aggregate(),
            aggregate(line, b"", zlib.compress(line)),
            aggregate(line)[:-1] + b"?",
            aggregate(line, b"x^bad"),
        ),
        aggregate(
            make_bundle("a", "b"),
            aggregate(),
            aggregate(line, b"\x1f\x8b"),
            make_bundle(),
            gzip.compress(b"text"),
            line,
        ),
        zlib.compress(zlib.compress(aggregate(zlib.compress(make_bundle("deep"))))),
        *map(
            checksummed,
            (
                b"",
                b"\x1a\x05ab",
                b"\x00\x00",
                b"\x0f",
                encode_length_delimited(3, encode_length_delimited(3, b"no key index")),
            ),
        ),
        checksummed(
            b"\x18\x01\x2d1234"
            + encode_length_delimited(
                3,
                encode_length_delimited(3, b"old")
                + b"\x08\x01"
                + encode_length_delimited(3, b"new"),
            )
        ),
    ]


def _make_shard_records(rng: random.Random) -> list[tuple]:
    payloads = _make_payloads() + [line.encode() for line in _make_log_lines()[1::3]]
    rows = [
        make_record(
            10**55 - 30 + n // 2,
            payload,
            rng.choice("aaabcdefg"),
            n % 2,
            rng.choice(["hot", "hot", "K", "k", "", None]),
            n * 700 // 3,
        )
        for n, payload in enumerate(payloads)
    ]
    rows += [
        make_record(sequence_number, b"four", "a")
        for sequence_number in (
            "9",
            "10",
            "009",
            "0",
            "000",
            "",
            " 1",
            "1\n",
            "-1",
            "1.0",
            "٣",
        )
    ]
    rows += [make_record(f"7\0{n}", b"four", "a") for n in range(30)]
    multiline_base64 = base64.encodebytes(b"wrapped " * 20).decode()
    base64_cases = [
        None,
        multiline_base64,
        "QQ=\r\n=",
        "QQ",
        "QQ= ",
        "Q Q=",
        "QUJD QUJD   ",
        "QQ==QQ==",
        "====",
        "Q===",
        "QU-_",
        "QUJé",
        "QR==",
    ]
    rows += [
        ("b", str(100 + n), 0, "k", encoded, None)
        for n, encoded in enumerate(base64_cases)
    ]
    return rows + [make_record("x", b"", "only-bad")] + rows[::7] + [rows[5]] * 40


def _make_shard_leases() -> list[tuple]:
    ancestor_leases = [
        (f"old-{n}", "SHARD_END", None, [f"old-{n - 1}"], at(0)) for n in range(1, 12)
    ]
    return ancestor_leases + [
        ("a", "0009", None, ["old-11", "b"], at(0)),
        ("b", "LATEST", 3, [None], at(4200)),
        ("c", "SHARD_END", None, ["d"], at(0)),
        ("d", "TRIM_HORIZON", None, ["c"], at(0)),
        ("e", "9" * 60, 0, ["d", "b"], at(0)),
        ("f", None, None, None, at(0)),
        ("unused", "latest", None, [], at(0)),
    ]


def _make_shard_actions() -> list[tuple]:
    valid_record = {
        "sequenceNumber": "1",
        "subSequenceNumber": 2,
        "partitionKey": "k",
        "data": "QQ==",
        "extra": [1],
    }
    overrides = (
        {"data": 5},
        {"subSequenceNumber": "2"},
        {"subSequenceNumber": 2.0},
        {"subSequenceNumber": None},
    )
    record_cases = [
        [valid_record, {}],
        [],
        None,
        {},
        "x",
        [5],
        [[]],
        [None],
        *([valid_record, {**valid_record, **override}] for override in overrides),
    ]
    actions = [
        {"action": "processRecords", "millisBehindLatest": 7 - n, "records": records}
        for n, records in enumerate(record_cases)
    ]
    actions += [
        {"action": "processRecords", "millisBehindLatest": lag}
        for lag in (None, "1", 1.5, True, 2**70)
    ]
    actions += [
        {"action": "checkpoint", "error": error} for error in (None, "", "Throttled", 5)
    ]
    actions += [
        {"action": name, "records": 5}
        for name in ("initialize", "shutdown", "shutdownRequested", "other", 5, None)
    ]
    lines = [
        *map(json.dumps, actions),
        None,
        "",
        "{}",
        "[]",
        '{"action":"shutdown"} x',
        '{"Action":"shutdown"}',
        '{"action":',
    ]
    return [
        (n, "ab"[n % 3 == 0], at(n // 4 * 1500), line)
        for n, line in enumerate(lines * 2)
    ]


def _make_log_bundles(rng: random.Random) -> list[tuple]:
    base_ms = int(at(0).timestamp()) * 1000
    offsets_ms = [
        0,
        1,
        900_001,
        1_800_000,
        2_699_999,
        9_000_000,
        SECONDS_PER_DAY * 1000,
        -SECONDS_PER_DAY * 1000,
    ]

    def make_event():
        epoch_ms = rng.choice([None, *(base_ms + offset for offset in offsets_ms)])
        return (
            rng.choice([None, "", *"12345"]),
            epoch_ms,
            rng.choice([None, "", f"é {UUID} b{UUID[1:]}", UUID.upper()]),
        )

    rows = []
    for n, (group, stream) in enumerate(LOG_SOURCES * 3 + LOG_SOURCES[:1] * 15):
        events = (
            [None, [], [None]][n % 3]
            if n % 7 == 6
            else [make_event() for _ in range(5)]
        )
        message_type = rng.choice(["DATA_MESSAGE"] * 4 + ["CONTROL_MESSAGE", None])
        rows.append(
            (
                n,
                at(rng.randrange(3) * SECONDS_PER_DAY),
                message_type,
                None,
                group,
                stream,
                None,
                events,
            )
        )
    return rows


def _make_syslog_entries(rng: random.Random) -> list[tuple]:
    logs = [
        (n * 30, rng.choice(["aws-rds", "web", "", None]), rng.choice(PROGRAMS), body)
        for n, body in enumerate(LOG_BODIES * 3)
    ]
    logs += [(0, "aws-rds", "db", body) for body in LOG_BODIES[-4:]]
    for n in range(90):
        metric_route = {**METRIC_ROUTE, "dimensions": ["path"] * (n // 20 % 2)}
        fields = {
            "value": rng.choice([1, 2, 2, 2.5, 900]),
            "path": rng.choice("ab"),
            "msg": rng.choice(["ok"] * 6 + ["timed out"]),
        }
        logs.append(
            (
                n % 2 * SECONDS_PER_DAY + n // 4 * 100,
                "hot",
                PROGRAM,
                make_routed_log(
                    metric_route,
                    NOTIFICATION_ROUTE,
                    team=rng.choice(["", "a", "b"]),
                    **fields,
                ),
            )
        )
    parent_ids = {f"r{n}": f"r{n - 1}" for n in range(1, 20)} | {
        f"leaf{n}": "r3" for n in range(12)
    }
    parent_ids |= {
        "r0": "",
        "lost": "gone",
        "kid": "lost",
        "self": "self",
        "x": "y",
        "y": "x",
        "z": "x",
        "typed": 5,
        "": "r0",
    }
    for n, (request_id, parent_id) in enumerate(
        [*parent_ids.items(), ("r5", "zz"), ("r6", "r1")]
    ):
        request_events = [
            ("request-begin", 0),
            ("request-end", rng.choice([-1, 0, 30, 60, 60.000001])),
            ("request-end", 59 + n % 3),
        ]
        for title, delay in request_events[: 1 + n % 3]:
            fields = {
                "title": title,
                "request_id": request_id,
                "parent_id": parent_id,
                "level": rng.choice(["info"] * 9 + ["error"]),
            }
            logs.append((n * 17 + delay, "api", "api", json.dumps(fields)))
    rows = []
    for n, (seconds, host, program, body) in enumerate(logs + logs[::9]):
        delay = rng.choice([0, 0, 0, 100, -5, 600, 600.000001, 9000])
        rows.append(
            (
                n * 7 % 1009,
                at(seconds + delay),
                None if n % 23 == 22 else at(seconds),
                host,
                program,
                body,
            )
        )
    return rows


def _make_processed_messages(rng: random.Random) -> list[tuple]:
    tags = [None, [], [""], ["a", None], ["a", "a"], [" "], ["A"], ["b", "c"], ["a"]]
    errors = [None, None, None, "ignored", "Ignored", "", "broken"]
    return [
        (
            n,
            rng.choice("aab"),
            rng.choice(["1", "01", "x", str(n)]),
            0,
            at(n * 9),
            rng.choice([None, b"", b"\xff"]),
            rng.choice(tags),
            rng.choice(errors),
        )
        for n in range(120)
    ]


def _make_tagged_messages(rng: random.Random) -> list[tuple]:
    rows, offset_seconds = [], 0.0
    for n in range(1500):
        offset_seconds += (
            0.001 if n < 1300 else rng.choice([0, -3, 9.999999, 10, 10.000001])
        )
        shard_id, tag = (
            ("a", "hot")
            if n % 8
            else (rng.choice("abc"), rng.choice(["hot", "Hot", "a/b é"]))
        )
        sequence_number = rng.choice(["", "", "00"]) + str(n // 3) if n % 97 else "bad"
        rows.append(
            (
                n,
                shard_id,
                sequence_number,
                n % 3 // 2,
                at(offset_seconds),
                tag,
                rng.choice([None, b"", b"\xff\xfe", b"m" * 1025]),
            )
        )
    sizes = [
        3 * MEBIBYTE,
        MEBIBYTE,
        0,
        1,
        4 * MEBIBYTE + 1,
        0,
        4 * MEBIBYTE,
        4 * MEBIBYTE + 1,
    ]
    rows += [
        (5000 + n, "d", str(n * 70), 0, at(0), "big", b"z" * size)
        for n, size in enumerate(sizes)
    ]
    return rows + rows[:1500:11]


def _make_send_receipts(rng: random.Random) -> list[tuple]:
    rows = [
        (1000, "a", "hot", at(900), "0", 0, "400", 0, "ok", None, None),
        (1001, "d", "big", at(1), "0", 0, "420", 0, "ok", None, []),
    ]
    for n in range(150):
        shard_id, tag = (
            ("a", "hot")
            if n % 2
            else (rng.choice("abc"), rng.choice(["hot", "Hot", "a/b é"]))
        )
        first_sequence = rng.randrange(0, 500, 25)
        last_sequence = rng.choice(
            [str(first_sequence + length) for length in (0, 0, 3, 40, 200)] + ["0", "x"]
        )
        status = rng.choice(
            [
                "ok",
                "partial",
                "partial",
                "catastrophic",
                "catastrophic",
                "catastrophic",
                "OK",
            ]
        )
        failed_messages = rng.choice([None, [], [None, b"a", b"a"], [b"many"] * 90])
        rows.append(
            (
                n,
                shard_id,
                tag,
                at(rng.randrange(40)),
                str(first_sequence),
                n % 4 // 3,
                last_sequence,
                1,
                status,
                rng.choice([None, "", "no"]),
                failed_messages,
            )
        )
    return [
        *rows,
        (
            1002,
            "d",
            "big",
            at(2),
            "9",
            0,
            "9",
            0,
            "partial",
            "big",
            [b"z" * (size * MEBIBYTE) for size in (3, 5, 1, 1)],
        ),
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    tables = {
        "shard_records": _make_shard_records(rng),
        "shard_leases": _make_shard_leases(),
        "shard_actions": _make_shard_actions(),
        "log_bundles": _make_log_bundles(rng),
        "log_lines": [
            (n, "aab"[n % 3], at(rng.randrange(3) * SECONDS_PER_DAY), line)
            for n, line in enumerate(_make_log_lines())
        ],
        "syslog_entries": _make_syslog_entries(rng),
        "processed_messages": _make_processed_messages(rng),
        "tagged_messages": _make_tagged_messages(rng),
        "send_receipts": _make_send_receipts(rng),
        "consumer_stats": [
            (
                n,
                rng.choice([1, 1, 2]),
                rng.choice("aab"),
                at(43_000 + rng.randrange(30) ** 2),
                rng.choice(["no-tags", "tag-count", "custom"]),
                rng.choice(["counter", "counter", "gauge", "Gauge"]),
                rng.choice([0, -4, 1, 3_000_000_000]),
            )
            for n in range(200)
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
