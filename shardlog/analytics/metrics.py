"""Time series derived from the metrics and alert routes in logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    max_by,
    percentile_approx,
    struct,
    to_date,
    when,
    xxhash64,
)

from shardlog.functions.text import null_to_empty
from shardlog.functions.times import MINUTE, period_start
from shardlog.operators.decode import decode_logs
from shardlog.operators.json_text import prefilter_by_keyword
from shardlog.operators.ordering import compute_exact_quantiles
from shardlog.operators.routes import (
    alert_routes,
    extract_metrics_routes,
    resolve_route_values,
)
from shardlog.operators.skew import broadcast_if_small
from shardlog.workspace import materialize

# Tolerance that prevents floating-point noise in a constant series from being flagged as an anomaly.
_ANOMALY_FLOOR = 1e-6
# 2^14 HyperLogLog buckets give distinct counts a standard error of 0.8%.
_SKETCH_BITS = 14


def metric_points(logs: DataFrame) -> DataFrame:
    """Return one row per metrics route that has a timestamp and a numeric value, with ``value`` and ``labels``."""
    return resolve_route_values(
        extract_metrics_routes(logs.where("logged_at is not null"))
    ).where("value is not null")


def app_series_totals(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Aggregate raw log lines by app and series into a metric event count, non-null value count and value sum."""
    logs = decode_logs(prefilter_by_keyword(lines, "metrics", "raw_line"), year=year)
    return (
        resolve_route_values(extract_metrics_routes(logs))
        .groupBy(null_to_empty("container_app").alias("app"), "series")
        .agg(
            count("*").alias("n_routes"),
            count("value").alias("n_values"),
            F.sum("value").alias("total_value"),
        )
    )


def metric_minute_rollup(logs: DataFrame) -> DataFrame:
    """Compute the count, sum, minimum and maximum per series, label set and minute."""
    return (
        metric_points(logs)
        .groupBy(
            "series", "labels", period_start("logged_at", MINUTE).alias("minute_start")
        )
        .agg(
            count("*").alias("n_points"),
            F.sum("value").alias("sum_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def alert_series_values(entries: DataFrame) -> DataFrame:
    """Compute per-minute values for alerting: the sum for counters and the latest value for gauges."""
    alerts_df = alert_routes(entries.where("logged_at is not null")).where(
        "stat_type in ('counter', 'gauge')"
    )
    latest_value = max_by("value", struct("logged_at", "entry_id", "route_idx"))
    return (
        resolve_route_values(alerts_df)
        .where("value is not null")
        .groupBy(
            "series",
            "labels",
            "stat_type",
            period_start("logged_at", MINUTE).alias("minute_start"),
        )
        .agg(
            count("*").alias("n_points"),
            when(col("stat_type") == "counter", F.sum("value"))
            .otherwise(latest_value)
            .alias("alert_value"),
        )
    )


def metric_percentiles(logs: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Approximate daily p50, p95 and p99 per series using mergeable, bounded-size quantile sketches."""
    return (
        metric_points(logs)
        .groupBy("series", to_date("logged_at").alias("log_date"))
        .agg(
            count("*").alias("n_points"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            percentile_approx("value", [0.5, 0.95, 0.99], int(1 / rank_error)).alias(
                "p"
            ),
        )
        .selectExpr("*", "p[0] as p50", "p[1] as p95", "p[2] as p99")
        .drop("p")
    )


def series_cardinality(logs: DataFrame) -> DataFrame:
    """Estimate each series' distinct label sets and hosts, per day and overall (period ``all``).

    The overall estimates merge the daily HyperLogLog sketches, so the data is scanned only once.
    """
    # Hash strings first because the sketch ignores empty strings.
    host_hash = when(col("hostname").isNotNull(), xxhash64("hostname"))
    daily_sketches_df = (
        metric_points(logs)
        .groupBy("series", to_date("logged_at").alias("log_date"))
        .agg(
            count("*").alias("n_points"),
            hll_sketch_agg(xxhash64("labels"), _SKETCH_BITS).alias("labels"),
            hll_sketch_agg(host_hash, _SKETCH_BITS).alias("hosts"),
        )
    )
    return (
        daily_sketches_df.selectExpr(
            "*", "explode(array(string(log_date), 'all')) as period"
        )
        .groupBy("series", "period")
        .agg(
            F.sum("n_points").alias("n_points"),
            hll_sketch_estimate(hll_union_agg("labels")).alias("approx_labels"),
            hll_sketch_estimate(hll_union_agg("hosts")).alias("approx_hosts"),
        )
    )


def flag_metric_anomalies(
    entries: DataFrame, mad_threshold: float = 6.0, min_points: int = 10
) -> DataFrame:
    """Compare each point with its series' previous-day baseline, if that day had at least ``min_points`` points.

    ``center`` is that day's median and ``spread`` its median absolute deviation (MAD), which are robust to
    outliers. ``is_anomaly`` is true for points more than ``mad_threshold`` MADs from the median.
    """
    group_keys = ["series", "log_date"]
    points_df = materialize(
        metric_points(entries).selectExpr(
            "entry_id",
            "route_idx",
            "series",
            "to_date(logged_at) as log_date",
            "value as point_value",
        )
    )
    medians_df = compute_exact_quantiles(
        points_df, group_keys, "point_value", center=50
    ).where(col("n_values") >= min_points)
    deviation = expr("abs(point_value - center)")
    deviations_df = points_df.join(
        broadcast_if_small(medians_df), group_keys
    ).withColumn("deviation", deviation)
    baselines_df = compute_exact_quantiles(
        deviations_df, [*group_keys, "center"], "deviation", spread=50
    )
    is_anomaly = deviation > col("spread") * mad_threshold + _ANOMALY_FLOOR
    return points_df.join(
        broadcast_if_small(
            baselines_df.withColumn("log_date", date_add("log_date", 1))
        ),
        group_keys,
    ).select(
        "entry_id",
        "route_idx",
        "series",
        "point_value",
        "center",
        "spread",
        is_anomaly.alias("is_anomaly"),
    )
