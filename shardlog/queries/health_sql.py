"""DuckDB reference SQL used to test queries in ``health``."""

from shardlog.queries.decoding_sql import DECODED_LINES, ENTRIES, type_name
from shardlog.queries.records_sql import BUNDLE_EVENTS, VALIDATED_RECORDS, RECORD_KEY

_ARRIVALS = f"""
    select distinct * replace (timezone('UTC', arrival_ts) as arrival_ts)
    from ({VALIDATED_RECORDS}) where payload is not null and arrival_ts is not null"""

SHARD_LOAD_REPORT = f"""
    with sized as (
        select shard_id, date_trunc('hour', arrival_ts) as hour_start, coalesce(partition_key, '') as producer,
            octet_length(payload) as size,
            count(*) over (partition by shard_id, date_trunc('second', arrival_ts)) as in_second
        from ({_ARRIVALS})),
    producers as (
        select shard_id, hour_start, producer, count(*) as n, sum(size)::bigint as size, max(in_second) as peak
        from sized group by all)
    select shard_id, hour_start, sum(n)::bigint as n_records, sum(size)::bigint as n_bytes, max(peak) as peak_records,
        count(*) as n_keys, first(producer order by size desc, producer) as top_key, max(size) as top_key_bytes
    from producers group by all"""

PRODUCER_RETRIES = f"""
    select {RECORD_KEY}, partition_key, lag(sequence_number) over puts as prev_sequence,
        lag(sub_sequence_number) over puts as prev_sub,
        epoch_us(arrival_ts) - lag(epoch_us(arrival_ts)) over puts as delay_us
    from ({_ARRIVALS})
    window puts as (partition by shard_id, partition_key, payload order by arrival_ts, pos, sequence_number)
    qualify delay_us <= 60000000"""

SINK_OUTAGES = """
    with attempts as (
        select * replace (timezone('UTC', sent_at) as sent_at),
            count(*) filter (send_status != 'catastrophic') over queue as n_answered,
            timezone('UTC', lead(sent_at) over queue) as next_sent_at, row_number() over queue as place
        from send_receipts window queue as (partition by shard_id, tag order by sent_at, receipt_id))
    select arg_min(receipt_id, place) as first_receipt_id, shard_id, tag, min(sent_at) as started_at,
        last(next_sent_at order by place) as recovered_at, count(*) as n_attempts,
        last(error_text order by place) as last_error
    from attempts where send_status = 'catastrophic' group by shard_id, tag, n_answered"""

DECODE_FAILURE_REPORT = f"""
    with counted as (
        select *, count(*) over (partition by shard_id, arrival_ts::date) as n_lines from ({DECODED_LINES}))
    select shard_id, arrival_ts::date as arrival_date, error, count(*) as n_failed, n_lines,
        count(*) / n_lines as failure_share, first(line_id order by arrival_ts, line_id) as first_line_id
    from counted where error is not null group by shard_id, arrival_date, error, n_lines"""

LOG_FIELD_CATALOG = f"""
    with counted as (
        select *, coalesce(container_app, '') as app,
            count(*) over (partition by coalesce(container_app, '')) as n_app_logs
        from ({DECODED_LINES}) where error is null),
    pairs as (
        select app, n_app_logs, logged_at, unnest(map_keys(fields)) as field_name, unnest(map_values(fields)) as item
        from counted),
    typed as (
        select app, field_name, {type_name("item")} as json_type, count(*) as n_logs,
            count(*) / max(n_app_logs) as coverage, min(logged_at) as first_seen, max(logged_at) as last_seen
        from pairs group by all)
    select *, count(*) filter (json_type != 'null') over (partition by app, field_name) > 1 as has_conflict
    from typed"""

INGEST_DELAY_REPORT = f"""
    with delays as (select *, epoch_us(arrival_ts) - epoch_us(logged_at) as delay from ({ENTRIES}))
    select coalesce(hostname, '') as hostname, arrival_ts::date as arrival_date, count(*) as n_entries,
        count(*) - count(delay) as n_untimed, count(*) filter (delay < 0) as n_ahead,
        count(*) filter (delay > 600000000) as n_late,
        list(delay order by delay nulls last)[(count(delay) + 1) // 2] as median_delay_us,
        list(delay order by delay nulls last)[(99 * count(delay) + 99) // 100] as p99_delay_us,
        max(delay) as max_delay_us
    from delays group by 1, 2"""

LOG_STREAM_SILENCES = f"""
    with neighbours as (
        select log_group, log_stream, epoch_ms as later,
            lag(epoch_ms) over (partition by log_group, log_stream order by epoch_ms) as earlier
        from ({BUNDLE_EVENTS}) where message_type is distinct from 'CONTROL_MESSAGE')
    select log_group, log_stream, make_timestamp(earlier * 1000) as silent_from,
        make_timestamp(later * 1000) as silent_until, later - earlier as gap_ms
    from neighbours where gap_ms >= 900000"""

DROP_RESENT_LOGS = f"""
    select first(entry_id order by arrival_ts, entry_id) as entry_id, logged_at, hostname, programname, rawlog,
        min(arrival_ts) as arrival_ts, count(*) as n_copies, max(arrival_ts) as last_arrival_ts
    from ({ENTRIES}) as entries
    group by logged_at, hostname, programname, rawlog, if(logged_at is null, entries.entry_id, null)"""
