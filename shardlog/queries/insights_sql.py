"""DuckDB reference SQL used to test the queries in ``insights`` that have exact results."""

from string import ascii_lowercase, ascii_uppercase

from shardlog.operators.bundles import PLACEHOLDER_TASK_ID
from shardlog.queries.decoding_sql import (
    DECODED_LINES,
    ENTRIES,
    ENTRY_FIELDS,
    EXTRACT_SLOWQUERY_USERS,
    field,
)
from shardlog.queries.records_sql import ATTRIBUTED_EVENTS


def _ascii_lower(expr: str) -> str:
    return f"translate({expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


APP_ERROR_RATES = f"""
    with hours as (
        select coalesce(container_env, '') as container_env, coalesce(container_app, '') as container_app,
            date_trunc('hour', logged_at) as hour_start, count(*) as n_logs,
            count(*) filter ({_ascii_lower(field("level"))} in ('error', 'critical')) as n_errors
        from ({DECODED_LINES}) where error is null group by 1, 2, 3)
    select *, n_errors / n_logs as error_rate, sum(n_errors) over earlier / sum(n_logs) over earlier as prior_rate
    from hours
    window earlier as (partition by container_env, container_app order by hour_start
        range between interval 24 hours preceding and interval 1 hour preceding)"""

FREQUENT_LOG_MESSAGES = f"""
    with patterns as (
        select regexp_replace(
            split_part(coalesce({field("msg")}, {field("title")}, rawlog), chr(10), 1), '[0-9]+', '#', 'g') as pattern
        from ({DECODED_LINES}) where error is null)
    select pattern, count(*) as approx_count, (sum(count(*)) over ())::bigint as n_total
    from patterns group by pattern qualify approx_count * 200 >= n_total"""

SLOW_QUERY_DIGEST = rf"""
    with reports as (
        select *, try_cast(regexp_extract(rawlog, '# Query_time: ([0-9]+\.[0-9]+)', 1) as double) as took,
            regexp_extract(rawlog, '(?ms)^SET timestamp=[^\n]*(.*)', 1) as query
        from syslog_entries join ({EXTRACT_SLOWQUERY_USERS}) using (entry_id)
        where regexp_matches(rawlog, '(?m)^SET timestamp=')),
    masked as (
        select *, regexp_replace(regexp_replace(regexp_replace(
            query, $$'([^']|'')*'$$, '?', 'g'), '[0-9]+(\.[0-9]+)?', '?', 'g'), '[ \t\r\n]+', ' ', 'g') as bare
        from reports where took is not null)
    select coalesce(programname, '') as db_name, coalesce(db_user, '') as db_user,
        {_ascii_lower("trim(bare, ' ')")} as shape, count(*) as n_queries, sum(took) as total_seconds,
        max(took) as max_seconds, first(entry_id order by took desc, entry_id) as slowest_entry_id
    from masked group by 1, 2, 3"""

SEARCH_LOGS_WITH_CONTEXT = f"""
    with written as (
        select *, [coalesce(hostname, ''), coalesce(programname, '')] as writer
        from ({ENTRIES}) where logged_at is not null),
    placed as (select *, row_number() over (partition by writer order by logged_at, entry_id) as place from written),
    reach as (
        select writer, entry_id as hit_entry_id, place as hit_place, unnest(range(place - 2, place + 3)) as place
        from placed where contains({_ascii_lower("rawlog")}, 'timed out'))
    select entry_id, hit_entry_id, abs(place - hit_place)::int as distance, logged_at, rawlog
    from placed join reach using (writer, place)
    qualify row_number() over (partition by entry_id order by distance, hit_place) = 1"""

FUNCTION_INVOCATIONS = f"""
    with sent as (
        select distinct env, app, task as request_id, event_id, epoch_ms, message
        from ({ATTRIBUTED_EVENTS}) where service = 'lambda' and task != '{PLACEHOLDER_TASK_ID}' and epoch_ms is not null)
    select env, app, request_id, count(*) as n_events, sum(strlen(message))::bigint as n_bytes,
        make_timestamp(min(epoch_ms) * 1000) as started_at, max(epoch_ms) - min(epoch_ms) as duration_ms
    from sent group by all"""

REQUEST_CALL_TREES = f"""
    with recursive requests as materialized (
        select {field("request_id")} as request_id, min(nullif({field("parent_id")}, '')) as parent
        from ({ENTRY_FIELDS}) where request_id != '' group by all),
    trees as (
        select request_id, if(parent is null, 'rooted', 'orphaned') as state, request_id as root_id, 0 as depth
        from requests where parent is null or parent not in (select request_id from requests)
        union all
        select requests.request_id, state, root_id, depth + 1
        from trees join requests on requests.parent = trees.request_id)
    select request_id, coalesce(state, 'cyclic') as state, root_id, depth,
        nullif(count(root_id) over (partition by root_id), 0) as tree_size
    from requests left join trees using (request_id)"""
