"""DuckDB reference SQL that the tests use to verify the queries in ``records``."""

from shardlog.functions.text import UUID
from shardlog.operators.bundles import PLACEHOLDER_TASK_ID, TASK_ARN_PREFIX


def position(
    sequence_col: str = "sequence_number", sub_sequence_col: str = "sub_sequence_number"
) -> str:
    """Build a SQL expression for a sortable position struct, which is null if the sequence is not numeric."""
    return f"""case when regexp_full_match({sequence_col}, '[0-9]+') then {{
        digits: length(ltrim({sequence_col}, '0')),
        sequence: coalesce(nullif(ltrim({sequence_col}, '0'), ''), '0'),
        sub: coalesce({sub_sequence_col}, 0)}} end"""


RECORD_KEY = "shard_id, sequence_number, sub_sequence_number"

POSITIONED_RECORDS = (
    f"select distinct *, {position()} as pos from shard_records where pos is not null"
)

VALIDATED_RECORDS = f"""
    select *, {position()} as pos, translate(data_b64, chr(13) || chr(10), '') as unwrapped,
        case when pos is not null and length(unwrapped) % 4 = 0
            and regexp_full_match(unwrapped, '[A-Za-z0-9+/]*={{0,2}}') then from_base64(unwrapped) end as payload
    from shard_records"""

BUNDLE_EVENTS = """
    select bundle_id, arrival_ts, message_type, coalesce(log_group, '') as log_group,
        coalesce(log_stream, '') as log_stream, (place - 1)::int as event_idx,
        coalesce(event.event_id, '') as event_id, event.epoch_ms, coalesce(event.message, '') as message
    from (select *, unnest(log_events) as event, generate_subscripts(log_events, 1) as place from log_bundles)"""

_NAME_PATTERN = "([a-z0-9-]+)"

ATTRIBUTED_EVENTS = f"""
    with matched as (
        select *,
            regexp_extract(log_group, '^/aws/lambda/{_NAME_PATTERN}--{_NAME_PATTERN}$', ['env', 'app']) as func,
            regexp_extract(log_group, '^/ecs/{_NAME_PATTERN}--{_NAME_PATTERN}$', ['env', 'app']) as ecs,
            regexp_extract(log_stream, '^fargate/{_NAME_PATTERN}--{_NAME_PATTERN}/([a-z0-9]+)$', 3) as ecs_task,
            regexp_extract(log_stream, '{_NAME_PATTERN}--{_NAME_PATTERN}/default/({UUID})', ['env', 'app', 'task']) as job,
            regexp_extract(log_group, '^/aws/rds/cluster/{_NAME_PATTERN}/slowquery$', 1) as db,
            regexp_extract(log_group, '^/aws-glue/jobs/{_NAME_PATTERN}/{_NAME_PATTERN}/{_NAME_PATTERN}$', ['env', 'app']) as etl,
            regexp_extract(log_stream, '^(jr_[a-z0-9-]+)-.*$', 1) as etl_run,
            coalesce(nullif(regexp_extract(message, '{UUID}'), ''), '{PLACEHOLDER_TASK_ID}') as request
        from ({BUNDLE_EVENTS})),
    ruled as (
        select *, case
            when func.env != '' then ['lambda', func.env, func.app, request]
            when ecs.env != '' and ecs_task != '' then ['fargate', ecs.env, ecs.app, ecs_task]
            when job.env != '' then ['batch', job.env, job.app, job.task]
            when db != '' then ['rds', null, db, null]
            when etl.env != '' and etl_run != '' then ['glue', etl.env, etl.app, etl_run]
            else ['default', log_group, log_stream, '{PLACEHOLDER_TASK_ID}'] end as found
        from matched)
    select *, found[1] as service, found[2] as env, found[3] as app, found[4] as task,
        if(service = 'default', log_stream, 'aws-' || service) as hostname,
        if(service = 'rds', app, env || '--' || app || '{TASK_ARN_PREFIX}' || task) as programname
    from ruled"""

VALIDATE_RECORDS = f"""
    select {RECORD_KEY}, pos.sequence as clean_sequence, octet_length(payload) as n_bytes, md5(payload) as payload_md5,
        case when pos is null then 'bad_sequence' when payload is null then 'bad_base64' end as error
    from ({VALIDATED_RECORDS})"""

ORDER_RECORDS = f"""
    select {RECORD_KEY}, row_number() over shard as record_no,
        lag(sequence_number) over shard as prev_sequence, lag(sub_sequence_number) over shard as prev_sub
    from ({POSITIONED_RECORDS})
    window shard as (partition by shard_id order by pos, sequence_number)"""

SHARD_HIGH_WATER = f"""
    select shard_id, max(pos).sequence as high_sequence, max(pos).sub as high_sub
    from ({POSITIONED_RECORDS}) group by shard_id"""

REPLAY_ORDER_ACROSS_RESHARDS = f"""
    with recursive
    parents as (select shard_id, unnest(parent_shard_ids) as parent from shard_leases),
    ancestors as (
        select shard_id, parent, 1 as steps from parents where parent is not null
        union
        select ancestors.shard_id, parents.parent, steps + 1
        from ancestors join parents on parents.shard_id = ancestors.parent
        where parents.parent is not null and steps <= (select count(*) from shard_leases)),
    depths as (select shard_id, max(steps) as steps from ancestors group by shard_id),
    placed as (
        select *, if(steps > (select count(*) from shard_leases), null, coalesce(steps, 0)) as generation
        from ({POSITIONED_RECORDS}) left join depths using (shard_id) where partition_key is not null)
    select {RECORD_KEY}, partition_key, generation, row_number() over (
        partition by partition_key order by generation nulls last, shard_id, pos, sequence_number) as replay_no
    from placed"""

_LEASES = f"select *, {position('checkpoint_sequence', 'checkpoint_sub')} as stored from shard_leases"

RESUME_FROM_CHECKPOINTS = f"""
    select {RECORD_KEY}, partition_key, data_b64, timezone('UTC', arrival_ts) as arrival_ts
    from ({POSITIONED_RECORDS}) as records left join ({_LEASES}) using (shard_id)
    where case
        when stored is not null then pos > stored
        when checkpoint_sequence = 'LATEST' then records.arrival_ts >= leased_at
        else checkpoint_sequence is distinct from 'SHARD_END' end"""

ADVANCE_CHECKPOINTS = f"""
    with marks as (select shard_id, max(pos) as mark from ({POSITIONED_RECORDS}) group by shard_id),
    merged as (
        select *, case
            when leased_at is null then 'inserted'
            when mark is null or checkpoint_sequence = 'SHARD_END' or stored >= mark then 'kept'
            else 'advanced' end as merge_action
        from ({_LEASES}) full join marks using (shard_id))
    select shard_id, if(merge_action = 'kept', checkpoint_sequence, mark.sequence) as checkpoint_sequence,
        if(merge_action = 'kept', checkpoint_sub, mark.sub) as checkpoint_sub, merge_action
    from merged"""

CLASSIFY_PAYLOADS = f"""
    with headed as (
        select *, hex(payload) as digits, case when length(digits) >= 4 then ('0x' || digits[:4])::int end as head
        from ({VALIDATED_RECORDS}) where payload is not null)
    select {RECORD_KEY}, case
        when starts_with(digits, 'F3899AC2') then 'kpl'
        when starts_with(digits, '1F8B') then 'gzip'
        when head < 32768 and (head >> 8) % 16 = 8 and head % 31 = 0 and head & 32 = 0 then 'zlib'
        else 'plain' end as kind, octet_length(payload) as n_bytes
    from headed"""

ATTRIBUTE_SOURCES = f"""
    select bundle_id, event_idx, service, hostname, programname, env, app, task from ({ATTRIBUTED_EVENTS})"""

RENDER_SYSLOG = f"""
    select bundle_id, event_idx, strftime(make_timestamp(epoch_ms * 1000 + 1), '%Y-%m-%dT%H:%M:%S.%f+00:00')
        || ' ' || hostname || ' ' || programname || ': ' || message as syslog_line
    from ({ATTRIBUTED_EVENTS})"""
