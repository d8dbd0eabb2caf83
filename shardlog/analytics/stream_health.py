"""Stream and consumer health reports: shard load, corrupt records, consumer lag and sink outages."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    expr,
    first,
    lit,
    max_by,
    sha2,
    struct,
    when,
)

from shardlog.functions.payloads import byte_length
from shardlog.functions.text import null_to_empty
from shardlog.functions.times import HOUR, MINUTE, SECOND, period_start
from shardlog.operators.batching import QUEUE_KEY
from shardlog.operators.ordering import OrderedGroups, running_sum, with_run_successors
from shardlog.operators.records import (
    RECORD_KEY,
    SHARD_ORDER,
    classify_payloads,
    deduplicate_records,
    validate_records,
)
from shardlog.operators.unbundle import deaggregate_records
from shardlog.sources.actions import parse_actions
from shardlog.workspace import materialize


def record_arrivals(records: DataFrame) -> DataFrame:
    """Return deduplicated valid records that have an arrival time, with ``n_bytes``, ``hour_start`` and ``second``.

    Payload sizes are computed before deduplication to avoid shuffling the payloads.
    """
    valid_df = validate_records(records.where("arrival_ts is not null")).where(
        "payload is not null"
    )
    return deduplicate_records(
        valid_df.select(
            *RECORD_KEY,
            null_to_empty("partition_key").alias("partition_key"),
            byte_length("payload").alias("n_bytes"),
            period_start("arrival_ts", HOUR).alias("hour_start"),
            period_start("arrival_ts", SECOND).alias("second"),
        )
    )


def shard_load_report(records: DataFrame) -> DataFrame:
    """Report record and byte counts, peak records per second and the top partition key by bytes, per shard and hour."""
    group_cols = ["shard_id", "hour_start"]
    # Compute both breakdowns in one aggregation. Rows with a null partition key are per-second totals.
    subtotals_df = (
        record_arrivals(records)
        .groupingSets(
            [[*group_cols, "second"], [*group_cols, "partition_key"]],
            *group_cols,
            "second",
            "partition_key",
        )
        .agg(count("*").alias("n"), F.sum("n_bytes").alias("size"))
    )
    return subtotals_df.groupBy(*group_cols).agg(
        expr("sum(n) filter (where partition_key is null) as n_records"),
        expr("sum(size) filter (where partition_key is null) as n_bytes"),
        expr("max(n) filter (where partition_key is null) as peak_records"),
        count("partition_key").alias("n_keys"),
        expr(
            "min_by(partition_key, struct(-size, partition_key)) filter (where second is null) as top_key"
        ),
        expr("max(size) filter (where second is null) as top_key_bytes"),
    )


def unbundling_report(records: DataFrame) -> DataFrame:
    """Report redelivered and corrupt record counts, and encoded versus decoded sizes, per shard and wire format."""
    deduped_df = records.groupBy(*RECORD_KEY).agg(
        first("data_b64").alias("data_b64"), count("*").alias("n_copies")
    )
    classified_df = classify_payloads(validate_records(deduped_df)).withColumn(
        "n_wire", byte_length("payload")
    )
    is_first_message = "coalesce(msg_idx, 0) = 0"
    return (
        deaggregate_records(classified_df, keep_empty=True)
        .selectExpr(
            "*", f"{is_first_message} as is_first", "octet_length(message) as size"
        )
        .groupBy("shard_id", "kind")
        .agg(
            expr("count_if(is_first) as n_records"),
            expr("sum(if(is_first, n_copies - 1, 0)) as n_redelivered"),
            count("error").alias("n_failed"),
            expr("sum(if(is_first and error is null, n_wire, 0)) as wire_bytes"),
            count("size").alias("n_messages"),
            expr("coalesce(sum(size), 0) as message_bytes"),
            expr("bigint(max(if(size is null, 0, msg_idx + 1))) as max_messages"),
        )
    )


def consumer_lag_report(lines: DataFrame) -> DataFrame:
    """Report fetches, lag, and attempted and rejected checkpoints per shard and hour from a fetcher's action lines."""
    is_fetch = col("lag_ms").isNotNull()
    return (
        parse_actions(lines)
        .where(is_fetch | (col("action") == "checkpoint"))
        .groupBy("shard_id", period_start("received_at", HOUR).alias("hour_start"))
        .agg(
            count("lag_ms").alias("n_fetches"),
            coalesce(F.sum(array_size("records")), lit(0)).alias("n_records"),
            F.max("lag_ms").alias("max_lag_ms"),
            max_by("lag_ms", when(is_fetch, struct("received_at", "action_id"))).alias(
                "last_lag_ms"
            ),
            count_if(~is_fetch).alias("n_checkpoints"),
            count("refusal").alias("n_refused"),
        )
    )


def consumer_sessions(lines: DataFrame) -> DataFrame:
    """Sessionize each shard's consumer actions to expose crashes and failovers, returning one row per session.

    Each ``initialize`` action starts a new session; lines before the first one belong to session 0.
    ``shutdown_reason`` comes from the session's first shutdown, and is null if there was none.
    ``n_unsaved_records`` counts the records fetched after the last accepted checkpoint, which the next
    session reads again.
    """
    actions_df = parse_actions(lines).where("error is null")
    flagged_df = materialize(
        actions_df.selectExpr(
            "shard_id",
            "received_at",
            "action_id",
            "shutdown_reason",
            "int(action = 'initialize') as starts",
            "int(action = 'checkpoint' and refusal is null) as saves",
            "coalesce(array_size(records), 0) as n_records",
        )
    )
    sessionized = OrderedGroups.of(
        flagged_df, ["shard_id"], ["received_at", "action_id"]
    ).scan(session_no=running_sum(col("starts")), n_saves=running_sum(col("saves")))
    checkpoint_intervals_df = sessionized.rows.groupBy(
        "shard_id", "session_no", "n_saves"
    ).agg(
        F.sum("n_records").alias("n_records"),
        F.sum("saves").alias("saves"),
        F.min("received_at").alias("started_at"),
        F.max("received_at").alias("last_action_at"),
        expr(
            "min(if(shutdown_reason is null, null, struct(received_at, action_id, shutdown_reason))) as shutdown"
        ),
    )
    return checkpoint_intervals_df.groupBy("shard_id", "session_no").agg(
        F.min("started_at").alias("started_at"),
        F.max("last_action_at").alias("last_action_at"),
        F.sum("n_records").alias("n_records"),
        F.sum("saves").alias("n_checkpoints"),
        max_by("n_records", "n_saves").alias("n_unsaved_records"),
        F.min("shutdown")["shutdown_reason"].alias("shutdown_reason"),
    )


def producer_retries(records: DataFrame, within: timedelta = MINUTE) -> DataFrame:
    """Find duplicates caused by producer retries, which deduplication by sequence number cannot detect.

    A retry has the same shard, partition key and payload as a record that arrived at most ``within``
    earlier. ``prev_sequence`` and ``prev_sub`` identify that earlier record.
    """
    valid_df = validate_records(records.where("arrival_ts is not null")).where(
        "payload is not null"
    )
    hashed_df = valid_df.select(
        *RECORD_KEY,
        "partition_key",
        "arrival_ts",
        "position",
        sha2("payload", 256).alias("digest"),
    )
    payload_groups = OrderedGroups.of(
        materialize(deduplicate_records(hashed_df)),
        ["shard_id", "partition_key", "digest"],
        ["arrival_ts", *SHARD_ORDER],
    )
    lagged_df = payload_groups.scan(
        previous=payload_groups.previous(
            "sequence_number", "sub_sequence_number", "arrival_ts"
        )
    ).rows
    return lagged_df.where(
        col("arrival_ts") <= col("previous.arrival_ts") + lit(within)
    ).selectExpr(
        *RECORD_KEY,
        "partition_key",
        "previous.sequence_number as prev_sequence",
        "previous.sub_sequence_number as prev_sub",
        "unix_micros(arrival_ts) - unix_micros(previous.arrival_ts) as delay_us",
    )


def sink_outages(receipts: DataFrame) -> DataFrame:
    """Return one row per outage: a run of consecutive ``catastrophic`` sends for the same shard and tag.

    ``recovered_at`` is the time of the next send with any other status, or null if the outage is ongoing.
    """
    attempts_df = receipts.withColumn("is_down", col("send_status") == "catastrophic")
    queues = OrderedGroups.of(attempts_df, QUEUE_KEY, ["sent_at", "receipt_id"])
    status_runs = queues.runs(
        lambda previous: previous["is_down"] != col("is_down"), ["is_down"]
    )
    return (
        with_run_successors(status_runs.result())
        .where("is_down != is_successor")
        .groupBy(*QUEUE_KEY, "run_no")
        .agg(
            expr(
                "min(receipt_id) filter (where is_down and idx_in_run = 0) as first_receipt_id"
            ),
            F.min("sent_at").alias("started_at"),
            expr("min(sent_at) filter (where is_successor) as recovered_at"),
            count_if("is_down").alias("n_attempts"),
            expr("max_by(error_text, idx_in_run) filter (where is_down) as last_error"),
        )
        .select(
            "first_receipt_id",
            *QUEUE_KEY,
            "started_at",
            "recovered_at",
            "n_attempts",
            "last_error",
        )
    )
