"""Forecast a stream's hourly load for planning shard counts and consumer rate limits.

Log traffic has daily seasonality, so each hour is forecast from the same hour on all previous days,
with recent days weighted more heavily. ``hourly_load`` reduces the history to at most 24 rows per day.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_trunc,
    expr,
    lit,
    percentile,
    timestamp_micros,
    to_date,
    try_divide,
    unix_micros,
)

from shardlog.analytics.stream_health import record_arrivals

# Per-shard throughput limits.
SHARD_RECORDS_PER_SECOND = 1000
SHARD_BYTES_PER_SECOND = 1 << 20

_PEAK_COLUMNS = ("peak_records", "peak_bytes", "peak_shard_records")
_METRIC_COLUMNS = ("n_records", "n_bytes", *_PEAK_COLUMNS)
_NORMAL_95TH_PERCENTILE = 1.645
# A day is active if it reaches this fraction of a typical day's records, or has records in at least this many hours.
_ACTIVE_DAY_MIN_SHARE = 0.05
_ACTIVE_DAY_MIN_HOURS = 12


def hourly_load(records: DataFrame) -> DataFrame:
    """Aggregate stream-wide record and byte counts by hour, with the per-second peak of each.

    ``peak_shard_records`` is the highest per-second record count on any single shard.
    """
    return (
        record_arrivals(records)
        .groupBy("hour_start", "second", "shard_id")
        .agg(count("*").alias("n"), F.sum("n_bytes").alias("size"))
        .groupBy("hour_start", "second")
        .agg(
            F.sum("n").alias("n"),
            F.sum("size").alias("size"),
            F.max("n").alias("on_one_shard"),
        )
        .groupBy("hour_start")
        .agg(
            F.sum("n").alias("n_records"),
            F.sum("size").alias("n_bytes"),
            F.max("n").alias("peak_records"),
            F.max("size").alias("peak_bytes"),
            F.max("on_one_shard").alias("peak_shard_records"),
        )
    )


def _active_time_range(hourly_df: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` hour across active days, ignoring outlier arrival timestamps."""
    daily_df = hourly_df.groupBy(to_date("hour_start")).agg(
        F.sum("n_records").alias("n"),
        count("*").alias("n_hours"),
        F.min("hour_start").alias("first"),
        F.max("hour_start").alias("last"),
    )
    # Weight the median by record count so that nearly empty days cannot lower the typical daily volume.
    median_count = daily_df.agg(percentile("n", 0.5, col("n"))).scalar()
    active_df = daily_df.where(
        (col("n") >= _ACTIVE_DAY_MIN_SHARE * median_count)
        | (col("n_hours") >= _ACTIVE_DAY_MIN_HOURS)
    )
    return active_df.agg(
        F.min("first").alias("first"), F.max("last").alias("last")
    ).where("last is not null")


def _daily_profile(
    hourly_df: DataFrame, half_life_days: float, as_of: date | None
) -> DataFrame:
    """Compute the historical weighted mean, weighted variance and peaks for each hour of the next day."""
    if as_of is not None:
        hourly_df = hourly_df.where(to_date("hour_start") <= as_of)
    history_df = (
        _active_time_range(hourly_df)
        .withColumn("today", coalesce(lit(as_of), to_date("last")))
        .selectExpr("*", "explode(sequence(0, 23)) as hour")
        .selectExpr("*", "explode(sequence(0, date_diff(last, first))) as age")
        .selectExpr(
            "*", "date_trunc('day', last) + make_dt_interval(-age, hour) as hour_start"
        )
        .join(hourly_df, "hour_start", "left")
        .selectExpr(
            "timestamp(today) + make_dt_interval(1, hour) as target",
            f"if(hour_start between first and last, pow(0.5, age / {half_life_days}), null) as weight",
            *(
                f"if(hour_start between first and last, coalesce({name}, 0), null) as {name}"
                for name in _METRIC_COLUMNS
            ),
        )
    )

    def weighted_variance(name: str) -> Column:
        sum_squares = f"sum(weight * {name} * {name}) - pow(sum(weight * {name}), 2) / sum(weight)"
        return expr(
            f"if(count(weight) > 1, ({sum_squares}) / (sum(weight) - sum(weight * weight) / sum(weight)), null)"
        )

    return history_df.groupBy(col("target").alias("hour_start")).agg(
        expr("sum(weight * n_records) / sum(weight) as records"),
        expr("sum(weight * n_bytes) / sum(weight) as bytes"),
        weighted_variance("n_records").alias("records_variance"),
        weighted_variance("n_bytes").alias("bytes_variance"),
        expr("coalesce(pow(sum(weight), 2) / sum(weight * weight), 1) as n_days"),
        *(F.max(name).alias(name) for name in _PEAK_COLUMNS),
    )


def forecast_next_day(
    hourly_df: DataFrame, half_life_days: float = 7.0, as_of: date | None = None
) -> DataFrame:
    """Forecast each hour of the day after ``as_of`` from ``hourly_df``, the output of :func:`hourly_load`.

    ``as_of`` defaults to the last active day. All history up to and including that day is used.

    ``forecast_records`` and ``forecast_bytes`` are the expected load. ``high_records`` and
    ``high_bytes`` are 95% upper prediction bounds based on day-to-day variance.
    ``shard_peak_per_second`` is the peak per-second record count of any shard in that hour of the day, a lower
    bound for a consumer's rate limit. ``shards_needed`` covers peak throughput, assuming evenly distributed keys.

    Hours with no records count as zero load. Hours of the day not covered by the history are imputed
    with the average of the other hours.
    """
    profile_df = _daily_profile(hourly_df, half_life_days, as_of)
    day_window = Window.partitionBy(to_date("hour_start"))
    impute_cols = ("records", "bytes", *_PEAK_COLUMNS)
    imputed_df = profile_df.withColumns(
        {name: coalesce(name, avg(name).over(day_window)) for name in impute_cols}
    )
    shards_sql = f"greatest(1, peak_records / {SHARD_RECORDS_PER_SECOND}, peak_bytes / {SHARD_BYTES_PER_SECOND})"
    # Variance estimates from a short history are unreliable, so use the Poisson variance as a lower bound.
    margin_sql = f"{_NORMAL_95TH_PERCENTILE} * sqrt(1 + 1 / n_days)"
    return imputed_df.selectExpr(
        "hour_start",
        "records as forecast_records",
        "bytes as forecast_bytes",
        f"records + {margin_sql} * sqrt(greatest(records_variance, records)) as high_records",
        f"bytes + {margin_sql} * sqrt(greatest(bytes_variance, try_divide(bytes * bytes, records), 0)) as high_bytes",
        "ceil(peak_shard_records) as shard_peak_per_second",
        f"int(ceil({shards_sql})) as shards_needed",
    )


def backtest_error(hourly_df: DataFrame) -> Column:
    """Return the forecast error on the last active day, using only earlier days; null with one day of history.

    The metric is WAPE: the sum of absolute hourly errors in record count, divided by that day's total records.
    """
    last_hour_row = _active_time_range(hourly_df).select(unix_micros("last")).first()
    last_hour = timestamp_micros(lit(last_hour_row[0] if last_hour_row else 0))
    forecast_df = forecast_next_day(
        hourly_df.where(col("hour_start") < date_trunc("day", last_hour))
    )
    comparison_df = forecast_df.where(col("hour_start") <= last_hour).join(
        hourly_df, "hour_start", "left"
    )
    total_abs_error = F.sum(
        F.abs(col("forecast_records") - coalesce("n_records", lit(0)))
    )
    return comparison_df.agg(try_divide(total_abs_error, F.sum("n_records"))).scalar()
