"""DuckDB reference SQL used to test the queries in ``delivery``."""

from shardlog.operators.stats import CORE_COUNTERS
from shardlog.queries.decoding_sql import DECODED_LINES
from shardlog.queries.metrics_sql import LINE_METRICS_ROUTES
from shardlog.queries.records_sql import position

UNNEST_CORE_COUNTERS = f"unnest({list(CORE_COUNTERS)}) as stat_name"

STATS = "select *, date_trunc('minute', timezone('UTC', emitted_at)) as minute_start from consumer_stats"

BATCH_MD5 = "md5(unhex(string_agg(hex(content), '' order by place)))"

_PROCESSED = """
    select *, coalesce(msg, ''::blob) as content,
        case when error_text is null then 'accepted' when error_text = 'ignored' then 'ignored' else 'failed' end
            as outcome,
        case when error_text is not null then null when coalesce(len(tags), 0) = 0 then 'no_tags'
            when len([tag for tag in tags if tag != '']) < len(tags) then 'blank_tag' end as tag_error
    from processed_messages"""

_QUEUED = f"""
    select distinct * exclude (msg) replace (timezone('UTC', queued_at) as queued_at),
        coalesce(msg, ''::blob) as content, octet_length(content) as size, {position()} as pos
    from tagged_messages where pos is not null"""

_SESSIONS = f"""
    with gaps as (
        select *, row_number() over queue as place,
            coalesce(queued_at >= lag(queued_at) over queue + interval 10 seconds, true) as opens
        from ({_QUEUED}) window queue as (partition by shard_id, tag order by pos, copy_id))
    select *, count_if(opens) over (partition by shard_id, tag order by place)::bigint as session_no from gaps"""


def _pack_batches(messages_sql: str, queue: str) -> str:
    """Build a recursive query that assigns each session's messages to batches.

    ``messages_sql`` must return the ``place``, ``size`` and ``opens`` columns.
    """
    return f"""
        with recursive messages as materialized ({messages_sql}),
        walk as (
            select {queue}, place, 0 as idx, size as held from messages where opens
            union all
            select {queue}, place, if(idx = 499 or held + size > 4194304, 0, idx + 1),
                if(idx = 499 or held + size > 4194304, size, held + size)
            from (select * replace (place + 1 as place) from walk) join messages using ({queue}, place)
            where not opens)
        select *, size > 4194304 as oversize, if(size > 4194304, null, idx) as idx_in_batch,
            if(size > 4194304, null,
                count_if(idx = 0 and size <= 4194304) over (partition by {queue} order by place))::bigint as batch_no
        from messages join walk using ({queue}, place)"""


BATCHED_MESSAGES = _pack_batches(_SESSIONS, "shard_id, tag")

_MESSAGE_COVERAGE = f"""
    with ranges as (
        select shard_id, tag, timezone('UTC', sent_at) as sent_at,
            {position("first_sequence", "first_sub")} as low, {position("last_sequence", "last_sub")} as high
        from send_receipts where send_status in ('ok', 'partial'))
    select m.shard_id, m.tag, copy_id, pos, size, count(sent_at) as n_sends,
        min(epoch_us(sent_at) - epoch_us(queued_at)) as wait_us
    from ({_QUEUED}) as m
    left join ranges as r on r.shard_id = m.shard_id and r.tag = m.tag and pos >= low and pos <= high
    group by all"""

_FAILED_ITEMS = """
    select *, (generate_subscripts(failed_messages, 1) - 1)::int as item_idx,
        unnest([coalesce(item, ''::blob) for item in failed_messages]) as content
    from send_receipts where send_status = 'partial'"""

PROCESS_MESSAGES = f"""
    with tagged as (
        select line_id, string_agg(series, ',' order by route_idx) as tags, count(*)::int as n_tags
        from ({LINE_METRICS_ROUTES}) group by line_id)
    select line_id,
        case when error is not null then 'failed' when tags is null then 'ignored' else 'accepted' end as outcome,
        if(tags is null, null, rawlog) as msg, tags, coalesce(n_tags, 0) as n_tags, error as error_text
    from ({DECODED_LINES}) left join tagged using (line_id)"""

TAG_BY_LENGTH = """
    with tagged as (select *, 'tag-' || nullif(strlen(coalesce(raw_line, '')) % 5, 2) as tag from log_lines)
    select line_id, if(tag is null, 'ignored', 'accepted') as outcome, tag, tag || ': ' || coalesce(raw_line, '') as msg
    from tagged"""

SPLIT_OUTCOMES = f"""
    select message_id, outcome, octet_length(content) as n_bytes, bool_and(outcome != 'accepted') over (
        partition by shard_id, sequence_number, sub_sequence_number) as record_ignored
    from ({_PROCESSED})"""

FAN_OUT_TAGS = f"""
    with targeted as (
        select *, if(tag_error is null, tags, [null]) as targets from ({_PROCESSED}) where outcome = 'accepted')
    select message_id, (generate_subscripts(targets, 1) - 1)::int as tag_idx, shard_id, unnest(targets) as tag,
        octet_length(content) as n_bytes, md5(content) as msg_md5, tag_error as error
    from targeted"""

ASSIGN_IDLE_SESSIONS = f"""
    select copy_id, shard_id, tag, session_no,
        place - min(place) over (partition by shard_id, tag, session_no) as idx_in_session
    from ({_SESSIONS})"""

ASSIGN_BATCHES = f"select copy_id, shard_id, tag, batch_no, idx_in_batch, oversize from ({BATCHED_MESSAGES})"

COLLECT_BATCHES = f"""
    select shard_id, tag, batch_no, count(*) as n_messages, sum(size)::bigint as n_bytes,
        arg_min(sequence_number, place) as first_sequence, arg_min(sub_sequence_number, place) as first_sub,
        arg_max(sequence_number, place) as last_sequence, arg_max(sub_sequence_number, place) as last_sub,
        arg_max(queued_at, place) as last_updated, {BATCH_MD5} as batch_md5
    from ({BATCHED_MESSAGES}) where not oversize group by all"""

DELIVER_BATCHES = f"""
    select shard_id, tag, batch_no, if(max(size) > 1024, 'partial', 'ok') as send_status,
        count(*) filter (size <= 1024) as n_sent, sum(if(size <= 1024, size, 0))::bigint as sent_bytes,
        count(*) filter (size > 1024) as n_failed, min(idx_in_batch) filter (size > 1024) as first_failed_idx
    from ({BATCHED_MESSAGES}) where not oversize group by all"""

WRITE_DEAD_LETTERS = f"""
    select if(outcome = 'failed', 'process', 'tag') as stage, message_id as source_id, 0 as item_idx, shard_id,
        null as tag, coalesce(tag_error, error_text) as reason,
        octet_length(content) as n_bytes, md5(content) as msg_md5
    from ({_PROCESSED}) where outcome = 'failed' or tag_error is not null
    union all
    select 'send', receipt_id, item_idx, shard_id, tag, coalesce(error_text, ''), octet_length(content), md5(content)
    from ({_FAILED_ITEMS})"""

_MESSAGES_TO_REPLAY = f"""
    select receipt_id, item_idx, tag, content, octet_length(content) as size,
        row_number() over queue as place, row_number() over queue = 1 as opens
    from ({_FAILED_ITEMS})
    where size <= 4194304 and receipt_id in (
        select min(receipt_id) from send_receipts where send_status = 'partial'
        group by shard_id, tag, first_sequence, first_sub, last_sequence, last_sub)
    window queue as (partition by tag order by sent_at, receipt_id, item_idx)"""

REPLAY_FAILED_MESSAGES = f"""
    select receipt_id, item_idx, tag, batch_no, idx_in_batch, md5(content) as msg_md5
    from ({_pack_batches(_MESSAGES_TO_REPLAY, "tag")})"""

DELIVERY_PROGRESS = f"""
    with flagged as (select *, n_sends = 0 and size <= 4194304 as is_pending from ({_MESSAGE_COVERAGE})),
    marked as (
        select *, if(bool_or(is_pending) over (partition by shard_id order by pos), null, pos) as settled from flagged)
    select shard_id, count(*) as n_messages, count(*) filter (is_pending) as n_pending,
        max(settled).sequence as safe_sequence, max(settled).sub as safe_sub
    from marked group by shard_id"""

DELIVERY_LATENCY = f"""
    select tag, count(*) as n_messages, count(*) filter (n_sends = 0) as n_unsent,
        count(*) filter (n_sends > 1) as n_resent,
        sum(wait_us) / count(wait_us) / 1e6 as mean_wait_s, max(wait_us) / 1e6 as max_wait_s
    from ({_MESSAGE_COVERAGE}) group by tag"""

MINUTE_COUNTERS = f"""
    with minutes as (
        select shard_id, run_id,
            unnest(generate_series(min(minute_start), max(minute_start), interval 1 minute)) as minute_start
        from ({STATS}) group by shard_id, run_id),
    amounts as (
        select shard_id, run_id, minute_start, stat_name, stat_value from ({STATS}) where category = 'counter'
        union all by name
        select {UNNEST_CORE_COUNTERS}, *, 0 as stat_value from minutes)
    select shard_id, run_id, minute_start, stat_name, sum(stat_value)::bigint as total from amounts group by all"""

MINUTE_GAUGES = f"""
    with gauges as (
        select *, max(minute_start) over (partition by shard_id, run_id) as run_end
        from ({STATS}) qualify category = 'gauge'),
    minutes as (
        select shard_id, run_id, stat_name,
            unnest(generate_series(min(minute_start), max(run_end), interval 1 minute)) as minute_start
        from gauges group by shard_id, run_id, stat_name)
    select shard_id, run_id, minutes.minute_start, stat_name,
        last(stat_value order by emitted_at, stat_id) as gauge_value,
        max(gauges.minute_start) < minutes.minute_start as carried
    from minutes join gauges using (shard_id, run_id, stat_name)
    where gauges.minute_start <= minutes.minute_start group by 1, 2, 3, 4"""

DERIVE_CONSUMER_COUNTERS = f"""
    with fates as (select *, coalesce(tag_error, outcome) as fate from ({_PROCESSED})),
    minutes as (
        select shard_id, date_trunc('minute', timezone('UTC', processed_at)) as minute_start,
            count(*) as n_processed, count(*) filter (fate = 'ignored') as n_ignored,
            count(*) filter (fate = 'failed') as n_unknown_error, count(*) filter (fate = 'no_tags') as n_no_tags,
            count(*) filter (fate = 'blank_tag') as n_blank_tag, count(*) filter (fate = 'accepted') as n_tagged,
            flatten(list(if(fate = 'accepted', tags, []))) as copies
        from fates group by all)
    select * exclude (copies), len(copies) as n_batched,
        list_unique(flatten(list(copies) over (partition by shard_id order by minute_start)))::bigint as tag_count
    from minutes"""
