"""DuckDB reference SQL used to test queries in ``incremental`` against a single full load."""

from shardlog.queries.decoding_sql import DECODED_LINES, ENTRY_FIELDS, field
from shardlog.queries.delivery_sql import (
    BATCH_MD5,
    UNNEST_CORE_COUNTERS,
    BATCHED_MESSAGES,
    STATS,
)
from shardlog.queries.metrics_sql import METRIC_POINTS
from shardlog.queries.records_sql import BUNDLE_EVENTS
from shardlog.queries.routing_sql import NOTIFICATIONS

MERGE_BUNDLE_EVENTS = f"""
    select log_group, log_stream, event_id, make_timestamp(epoch_ms * 1000) as event_ts, event_ts::date as event_date,
        message, bundle_id as first_bundle_id, count(*) over (partition by log_group, log_stream, event_id) as n_copies
    from ({BUNDLE_EVENTS})
    where message_type is distinct from 'CONTROL_MESSAGE' and event_id != '' and epoch_ms is not null
    qualify row_number() over (
        partition by log_group, log_stream, event_id order by arrival_ts, bundle_id, event_idx) = 1"""

UPSERT_TASK_INVENTORY = f"""
    select container_env, container_app, container_task, min(logged_at) as first_seen, max(logged_at) as last_seen,
        count(*) as n_logs, last(hostname order by logged_at, line_id) as last_hostname,
        last(line_id order by logged_at, line_id) as last_line_id
    from ({DECODED_LINES}) where container_env != '' and container_app != '' and container_task != '' group by all"""

STREAM_BATCHES = f"""
    select shard_id, tag, batch_no, count(*) as n_messages, sum(size)::bigint as n_bytes,
        arg_min(copy_id, place) as first_copy_id, arg_max(copy_id, place) as last_copy_id, {BATCH_MD5} as batch_md5
    from ({BATCHED_MESSAGES}) where not oversize group by all"""

STREAM_DEDUPE_RECORDS = "select distinct * replace (timezone('UTC', arrival_ts) as arrival_ts) from shard_records"

STREAM_MINUTE_STATS = f"""
    with runs as (
        select minute_start, category, stat_name, run_id,
            if(category = 'counter', sum(stat_value), last(stat_value order by emitted_at, stat_id)) as amount
        from ({STATS}) where category in ('counter', 'gauge')
        group by minute_start, category, stat_name, shard_id, run_id),
    filled as (
        from runs
        union all by name
        select {UNNEST_CORE_COUNTERS}, minute_start, 'counter' as category, 0 as amount from runs)
    select minute_start, category, stat_name, sum(amount)::bigint as total, count(run_id) as n_runs
    from filled group by all"""

STREAM_METRIC_WINDOWS = f"""
    with spread as (
        select series, point_value, date_trunc('minute', logged_at) - to_minutes(unnest(range(5))) as window_start
        from ({METRIC_POINTS}) where arrival_ts <= logged_at + interval 10 minutes)
    select series, window_start, count(*) as n_points, avg(point_value) as mean_value, max(point_value) as max_value
    from spread group by all"""

STREAM_THROTTLE_NOTIFICATIONS = f"""
    with recursive ordered as materialized (
        select entry_id, route_idx, channel, message, icon, post_user, arrival_ts as posted_at,
            row_number() over (partition by channel, message order by arrival_ts, entry_id, route_idx) as place
        from ({NOTIFICATIONS})),
    posts as (
        select channel, message, place, posted_at as previous_at, 0::bigint as n_suppressed_before
        from ordered where place = 1
        union all
        select channel, message, min(ordered.place), min(posted_at), min(ordered.place) - posts.place - 1
        from posts join ordered using (channel, message)
        where posted_at >= previous_at + interval 300 seconds group by channel, message, posts.place)
    select entry_id, route_idx, channel, message, icon, post_user, posted_at, n_suppressed_before
    from ordered join posts using (channel, message, place)"""

STREAM_REQUEST_PAIRS = f"""
    with marks as (
        select {field("request_id")} as request_id, {field("title")} as title, logged_at
        from ({ENTRY_FIELDS}) where request_id != '' and logged_at is not null),
    begins as (select request_id, min(logged_at) as began_at from marks where title = 'request-begin' group by all),
    pairs as (
        select request_id, began_at, min(logged_at) filter (
            title = 'request-end' and logged_at between began_at and began_at + interval 60 seconds) as ended_at
        from begins join marks using (request_id) group by request_id, began_at)
    select *, epoch_us(ended_at) - epoch_us(began_at) as elapsed_us,
        if(ended_at is null, 'timed_out', 'finished') as state
    from pairs"""
