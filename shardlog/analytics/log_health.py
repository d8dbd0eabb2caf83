"""Data quality reports for logs: decode failures, type conflicts, ingestion delays, gaps and duplicates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    min_by,
    posexplode_outer,
    struct,
    to_date,
    try_add,
    try_subtract,
    unix_micros,
    when,
)

from shardlog.functions.text import null_to_empty
from shardlog.functions.times import epoch_ms_to_timestamp, to_micros
from shardlog.functions.variants import to_field_map, json_type
from shardlog.operators.bundles import explode_data_events
from shardlog.operators.headers import parse_headers
from shardlog.operators.ordering import compute_exact_quantiles
from shardlog.operators.skew import broadcast_if_small
from shardlog.workspace import materialize


def decode_failure_report(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Report the failure count, failure rate and first failed line per shard, arrival date and decode ``error``."""
    group_keys = ("shard_id", "arrival_date")
    failure_order = when(col("error").isNotNull(), struct("arrival_ts", "line_id"))
    return (
        parse_headers(lines, year=year)
        .groupBy("shard_id", to_date("arrival_ts").alias("arrival_date"), "error")
        .agg(
            count("*").alias("n_failed"),
            min_by("line_id", failure_order).alias("first_line_id"),
        )
        .withColumn("n_lines", F.sum("n_failed").over(Window.partitionBy(*group_keys)))
        .where("error is not null")
        .selectExpr(
            *group_keys,
            "error",
            "n_failed",
            "n_lines",
            "n_failed / n_lines as failure_share",
            "first_line_id",
        )
    )


def log_field_catalog(logs: DataFrame) -> DataFrame:
    """List each app's log fields by JSON type, with the fraction of the app's logs that contain them.

    ``has_conflict`` flags fields seen with multiple types, which a store with a fixed schema would reject.
    """
    fields_df = logs.where("error is null").select(
        null_to_empty("container_app").alias("app"),
        "logged_at",
        posexplode_outer(to_field_map("embedded")).alias(
            "place", "field_name", "value"
        ),
    )
    # Each log has exactly one row with position 0 (or null if it has no fields), so the same pass counts the logs.
    field_stats_df = materialize(
        fields_df.groupBy(
            "app", "field_name", json_type("value").alias("json_type")
        ).agg(
            count("*").alias("n_logs"),
            expr("count_if(coalesce(place, 0) = 0) as n_first"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )
    app_totals_df = field_stats_df.groupBy("app").agg(
        F.sum("n_first").alias("n_app_logs")
    )
    n_types = count_if(col("json_type") != "null").over(
        Window.partitionBy("app", "field_name")
    )
    return (
        field_stats_df.where("field_name is not null")
        .join(broadcast_if_small(app_totals_df), "app")
        .withColumns(
            {"coverage": col("n_logs") / col("n_app_logs"), "has_conflict": n_types > 1}
        )
        .select(
            "app",
            "field_name",
            "json_type",
            "n_logs",
            "coverage",
            "first_seen",
            "last_seen",
            "has_conflict",
        )
    )


def ingest_delay_report(
    entries: DataFrame, late_threshold: timedelta = timedelta(minutes=10)
) -> DataFrame:
    """Report exact ingestion delay percentiles per host and arrival date.

    Also counts entries that have no timestamp, have a negative delay, or arrived late.
    """
    group_keys = ["hostname", "arrival_date"]
    delays_df = entries.select(
        null_to_empty("hostname").alias("hostname"),
        to_date("arrival_ts").alias("arrival_date"),
        (unix_micros("arrival_ts") - unix_micros("logged_at")).alias("delay_us"),
    )
    delay = col("delay_us")
    counts_df = delays_df.groupBy(*group_keys).agg(
        count("*").alias("n_entries"),
        count_if(delay.isNull()).alias("n_untimed"),
        count_if(delay < 0).alias("n_ahead"),
        count_if(delay > to_micros(late_threshold)).alias("n_late"),
    )
    percentiles_df = compute_exact_quantiles(
        delays_df,
        group_keys,
        "delay_us",
        median_delay_us=50,
        p99_delay_us=99,
        max_delay_us=100,
    )
    return counts_df.join(percentiles_df.drop("n_values"), group_keys, "left")


def log_stream_silences(
    bundles: DataFrame, min_gap: timedelta = timedelta(minutes=15)
) -> DataFrame:
    """Find gaps of at least ``min_gap`` between consecutive events from a log source.

    Such a gap cannot fit inside a time bucket of that length, so only each bucket's first and last event
    are needed. Each source's window partition therefore has one row per bucket, regardless of log volume.
    """
    source_keys = ("log_group", "log_stream")
    min_gap_ms = max(-(-to_micros(min_gap) // 1000), 1)
    buckets_df = (
        explode_data_events(bundles)
        .where("epoch_ms is not null")
        .groupBy(*source_keys, expr("epoch_ms < 0"), expr(f"epoch_ms div {min_gap_ms}"))
        .agg(F.min("epoch_ms").alias("until_ms"), F.max("epoch_ms").alias("last_ms"))
        .withColumn(
            "from_ms",
            lag("last_ms").over(Window.partitionBy(*source_keys).orderBy("last_ms")),
        )
    )
    return buckets_df.where(
        col("until_ms") >= try_add("from_ms", lit(min_gap_ms))
    ).select(
        *source_keys,
        epoch_ms_to_timestamp(col("from_ms")).alias("silent_from"),
        epoch_ms_to_timestamp(col("until_ms")).alias("silent_until"),
        try_subtract("until_ms", "from_ms").alias("gap_ms"),
    )


def deduplicate_logs(entries: DataFrame) -> DataFrame:
    """Deduplicate logs, keeping the earliest arrival and adding ``n_copies`` and ``last_arrival_ts``.

    Duplicates have the same timestamp, host, program and body. Entries without a timestamp are always
    kept, because a redelivery cannot be distinguished from a message that was logged twice.
    """
    dedup_keys = ("logged_at", "hostname", "programname", "rawlog")
    return (
        entries.groupBy(*dedup_keys, expr("if(logged_at is null, entry_id, null)"))
        .agg(
            F.min(struct("arrival_ts", "entry_id")).alias("first"),
            count("*").alias("n_copies"),
            F.max("arrival_ts").alias("last_arrival_ts"),
        )
        .select(
            "first.entry_id",
            *dedup_keys,
            "first.arrival_ts",
            "n_copies",
            "last_arrival_ts",
        )
    )
