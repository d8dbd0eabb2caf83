"""DuckDB reference SQL for testing the queries in ``decoding``."""

from shardlog.functions.variants import RESERVED_KEYS
from shardlog.operators.decode import (
    CONTAINER_ARN_PATTERN,
    CONTAINER_TASK_PATTERN,
    JSON_LOG_TYPE,
    SLOW_QUERY_USER_PATTERN,
)

_CONTAINER_PROGRAM_PATTERN = (
    f"([a-z0-9-]+)--([a-z0-9-]+){CONTAINER_ARN_PATTERN}({CONTAINER_TASK_PATTERN})"
)


def is_json_object(text: str) -> str:
    """Build a predicate for a valid JSON object, rejecting the NaN, infinities and trailing commas that DuckDB accepts."""
    return rf"""coalesce(json_valid({text}) and regexp_matches({text}, '^\s*\{{') and not regexp_matches(
        regexp_replace({text}, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]'), false)"""


def extract_json_string(value: str) -> str:
    return f"case when json_type({value}) = 'VARCHAR' then json_extract_string({value}, '$') end"


def number(value: str) -> str:
    return f"case when json_type({value}) in ('BIGINT', 'UBIGINT', 'DOUBLE') then try_cast({value} as double) end"


def type_name(value: str) -> str:
    return f"""case when json_type({value}) = 'VARCHAR' then 'string'
        when {number(value)} is not null then 'number' else lower(json_type({value})) end"""


def with_json_fields(logs_sql: str) -> str:
    """Add ``has_json``, ``prefix``, ``postfix`` and the ``fields`` map, keeping the last value for duplicate keys."""
    return rf"""
        with cut as (
            select *, regexp_extract(rawlog, '(?s)^([^{{]*)(\{{.*\}})(.*)$', ['head', 'body', 'tail']) as parts
            from ({logs_sql})),
        listed as (
            select *, if({is_json_object("parts.body")}, parts.body, '{{}}') as object,
                json_keys(object) as all_keys, json_extract(object, '$.*') as all_values
            from cut)
        select * exclude (parts, object, all_keys, all_values), len(all_keys) > 0 as has_json,
            if(has_json, parts.head, null) as prefix, if(has_json, parts.tail, null) as postfix,
            map_from_entries([
                (all_keys[i], all_values[i]) for i in range(1, len(all_keys) + 1)
                if not list_contains(all_keys[i + 1:], all_keys[i]) and all_keys[i] not in {RESERVED_KEYS}
            ]) as fields
        from listed"""


def field(name: str) -> str:
    """Build an expression that returns the named log field if it is a string, otherwise null."""
    return extract_json_string(f"fields['{name}']")


def _field_or_default(name: str, default: str) -> str:
    return f"if(map_contains(fields, '{name}'), {field(name)}, {default})"


def _container_field(name: str, group: int) -> str:
    program = _field_or_default("programname", "logs.programname")
    matched = f"nullif(regexp_extract({program}, '{_CONTAINER_PROGRAM_PATTERN}', {group}), '')"
    return f"coalesce(nullif({field(name)}, ''), {matched}, {field(name)})"


def _slow_query_user(group: int) -> str:
    return f"case when hostname = 'aws-rds' then nullif(regexp_extract(rawlog, '{SLOW_QUERY_USER_PATTERN}', {group}), '') end"


def _parse_utc_timestamp(local_ts: str, offset: str) -> str:
    return f"""case when {local_ts} not like '0000%' and {local_ts} not like '%T24%' then try_cast({local_ts} as timestamp) end
        - to_minutes(coalesce(try_cast({offset}[:3] as int) * 60 + try_cast({offset}[1] || {offset}[-2:] as int), 0))"""


_CONTAINER_REGEX_GROUPS = {"container_env": 1, "container_app": 2, "container_task": 3}
_ISO_DATETIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"

ENTRIES = """
    select * replace (timezone('UTC', arrival_ts) as arrival_ts, timezone('UTC', logged_at) as logged_at)
    from syslog_entries"""

ENTRY_FIELDS = f"""
    select *, {", ".join(f"{_container_field(name, group)} as {name}" for name, group in _CONTAINER_REGEX_GROUPS.items())}
    from ({with_json_fields(ENTRIES)}) as logs"""

_SYSLOG_LINES = rf"""
    with cut as (
        select *, regexp_extract(raw_line,
            '(?s)^(?:([A-Z][a-z]{{2}} [ \d]\d \d\d:\d\d:\d\d)'
            || '|({_ISO_DATETIME_PATTERN}(?:\.\d{{1,9}})?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d))'
            || ' ([^ ]*) ([^ \[:]*)(?:\[[^\]]*\])?:? ?(.*)$',
            ['yearless', 'clock', 'zone', 'host', 'program', 'body']) as header
        from log_lines)
    select * exclude (header), coalesce(
            try_strptime('2024 ' || replace(header.yearless, '  ', ' 0'), '%Y %b %d %H:%M:%S'),
            {_parse_utc_timestamp("header.clock[:26]", "header.zone")}) as logged_at,
        if(logged_at is null, null, header) as header
    from cut"""

_UNWRAPPED_LINES = rf"""
    with enveloped as (
        select *, if({is_json_object("raw_line")}, raw_line, null) as envelope,
            json_extract(envelope, ['$.log', '$.fluent_ts', '$.ecs_task_arn', '$.ecs_task_definition']) as given
        from ({_SYSLOG_LINES})),
    typed as (select *, [{extract_json_string("item")} for item in given] as texts from enveloped),
    stamped as (
        select *, string_split(texts[4], '--') as pieces, regexp_extract(texts[2],
            '^({_ISO_DATETIME_PATTERN}(?:\.\d+)?)([+-](?:[01]\d|2[0-3])[0-5]\d)$', ['clock', 'zone']) as stamp,
            len([item for item in given if json_type(item) not in ('VARCHAR', 'NULL')]) > 0 as is_mistyped
        from typed),
    judged as (
        select *, {_parse_utc_timestamp("stamp.clock[:26]", "stamp.zone")} as sent_at, case
            when header is not null then null
            when envelope is null or is_mistyped then 'unparsable'
            when coalesce(texts[2], '') = '' then 'no_timestamp'
            when sent_at is null then 'bad_timestamp'
            when texts[1] is null then 'no_log' end as error
        from stamped)
    select line_id, shard_id, timezone('UTC', arrival_ts) as arrival_ts, error,
        header is not null as is_syslog, envelope is not null as is_object, header.program as programname,
        if(error is null, coalesce(logged_at, sent_at), null) as logged_at,
        if(error is null, coalesce(header.host, 'aws-fargate'), null) as hostname,
        if(error is null, coalesce(header.body, texts[1]), null) as rawlog,
        if(error is null, [if(len(pieces) > 2, pieces[1], null), if(len(pieces) > 2, pieces[2], null),
            if(contains(texts[3], '/'), string_split(texts[3], '/')[-1], null)], null) as task
    from judged"""

_LINE_CONTAINER_COLUMNS = ", ".join(
    f"if(is_syslog, {_container_field(name, group)}, {_field_or_default(name, f'task[{group}]')}) as {name}"
    for name, group in _CONTAINER_REGEX_GROUPS.items()
)

DECODED_LINES = f"""
    select * replace ({_field_or_default("programname", "logs.programname")} as programname), {_LINE_CONTAINER_COLUMNS},
        if(error is null, cardinality(fields)::int, null) as n_fields, if(error is null, 'production', null) as env,
        case when has_json then '{JSON_LOG_TYPE}' when is_syslog then 'syslog' when error is null then 'fluentbit' end
            as decoder_msg_type,
        coalesce({_slow_query_user(1)}, {field("user")}) as db_user,
        coalesce({_slow_query_user(2)}, {field("user_id")}) as user_id
    from ({with_json_fields(_UNWRAPPED_LINES)}) as logs"""

_LOG_COLUMNS = """line_id, logged_at, hostname, programname, rawlog, prefix, postfix, n_fields, decoder_msg_type, env,
    container_env, container_app, container_task, db_user, user_id"""

PARSE_SYSLOG = f"""
    select line_id, logged_at, header.host as hostname, header.program as programname, header.body as rawlog,
        if(header is null, 'not_syslog', null) as error
    from ({_SYSLOG_LINES})"""

EXTRACT_EMBEDDED_JSON = f"""
    select entry_id, has_json, prefix, postfix, cardinality(fields)::int as n_fields,
        if(has_json, to_json(fields)::varchar, null) as fields_json
    from ({ENTRY_FIELDS})"""

FLATTEN_LOG_FIELDS = f"""
    with pairs as (
        select entry_id, unnest(map_keys(fields)) as field_name, unnest(map_values(fields)) as item
        from ({ENTRY_FIELDS}))
    select entry_id, field_name, {type_name("item")} as json_type, {extract_json_string("item")} as string_value,
        {number("item")} as number_value, case when json_type(item) = 'BOOLEAN' then item::boolean end as bool_value,
        case json_type(item) when 'OBJECT' then list_unique(json_keys(item)) when 'ARRAY' then json_array_length(item)
            end::int as n_children
    from pairs"""

EXTRACT_SLOWQUERY_USERS = f"""
    select entry_id, {_slow_query_user(1)} as db_user, {_slow_query_user(2)} as user_id
    from syslog_entries where hostname = 'aws-rds'"""

ADD_CONTAINER_META = f"select entry_id, container_env, container_app, container_task from ({ENTRY_FIELDS})"

DECODE_SYSLOG = f"select {_LOG_COLUMNS} from ({DECODED_LINES}) where is_syslog"

DECODE_FLUENTBIT = f"""
    select line_id, logged_at, hostname, rawlog, decoder_msg_type, env, container_env, container_app, container_task,
        error
    from ({DECODED_LINES}) where is_object"""

DECODE_LOGS = f"select {_LOG_COLUMNS}, error from ({DECODED_LINES})"
