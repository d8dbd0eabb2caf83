"""Incrementally updated time series tables.

Each micro-batch is reduced to partial aggregates and merged into a persisted table, rewriting only the
affected partitions. The table itself holds the state, so rows can arrive arbitrarily late and nothing
accumulates in a state store. The partition interval, ``folder_per``, should be somewhat longer than the
time range of one micro-batch and must not change once the table exists.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, lit, window
from pyspark.sql.streaming import StreamingQuery

from shardlog.analytics.metrics import metric_points
from shardlog.functions.times import HOUR, MINUTE, format_period_start, period_start
from shardlog.operators.stats import CORE_COUNTERS, RUN
from shardlog.session import run_concurrently
from shardlog.sinks.tables import PeriodPartitionedTable, Table
from shardlog.streaming.runner import Trigger, start_foreach_batch
from shardlog.workspace import scratch

_STAT_KEY = ("period", "minute_start", "category", "stat_name")


def _folder(time_col: str, folder_per: timedelta) -> Column:
    return format_period_start(time_col, folder_per).alias("period")


def _merge_run_minutes(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*_STAT_KEY, *RUN).agg(
        F.sum("sum").alias("sum"), F.max("last").alias("last")
    )


class FleetStats:
    """Aggregates consumer statistics per minute across all shards into the ``minutes`` table.

    ``total`` is the sum of all values for a counter, or the sum of each run's latest value for a gauge.
    Missing core counters are zero-filled for every minute that has a statistic. Rows with any other
    category are written to ``unknown``.
    """

    def __init__(self, spark: SparkSession, output: str, folder_per: timedelta = HOUR):
        self._output = output
        self._folder_per = folder_per
        self._run_minutes = PeriodPartitionedTable(
            spark, f"{output}/run_minutes", "period"
        )
        self.minutes = PeriodPartitionedTable(spark, f"{output}/minutes", "period")
        self.unknown = Table(spark, f"{output}/unknown")

    def start(self, stats: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        return start_foreach_batch(stats, self._output, self.load, trigger)

    def load(self, stats: DataFrame, load: str) -> None:
        is_known_category = coalesce(
            col("category").isin("counter", "gauge"), lit(False)
        )
        run_concurrently(
            stats.sparkSession,
            lambda: self.unknown.write_once(stats.where(~is_known_category), load),
            lambda: self._merge(stats.where(is_known_category), load),
        )

    def _merge(self, stats: DataFrame, load: str) -> None:
        samples = stats.select(
            _folder("emitted_at", self._folder_per),
            period_start("emitted_at", MINUTE).alias("minute_start"),
            "category",
            "stat_name",
            *RUN,
            expr("if(category = 'counter', stat_value, null) as sum"),
            expr(
                "if(category = 'gauge', struct(emitted_at, stat_id, stat_value), null) as last"
            ),
        )
        self._run_minutes.merge(samples, load, _merge_run_minutes)
        updated_partitions = self._run_minutes.read(load)
        run_totals = updated_partitions.selectExpr(
            *_STAT_KEY, "coalesce(sum, last.stat_value) as total", "1 as n_runs"
        )
        minutes = updated_partitions.select("period", "minute_start").distinct()
        zero_counters = minutes.withColumn(
            "stat_name", explode(lit(list(CORE_COUNTERS)))
        ).selectExpr("*", "'counter' as category", "0 as total", "0 as n_runs")
        sum_exprs = (F.sum(name).alias(name) for name in ("total", "n_runs"))
        totals = (
            run_totals.unionByName(zero_counters).groupBy(*_STAT_KEY).agg(*sum_exprs)
        )
        self.minutes.write_once(totals, load)


def _merge_windows(rows: DataFrame) -> DataFrame:
    return rows.groupBy("period", "series", "window_start").agg(
        F.sum("n_points").alias("n_points"),
        F.sum("sum_value").alias("sum_value"),
        F.max("max_value").alias("max_value"),
    )


class MetricWindows:
    """Computes sliding-window aggregates per metric series from a stream of syslog entries.

    A point that arrives more than ``tolerance`` after it was logged is written to ``late_points`` instead.
    Lateness depends only on the point's own timestamps. A watermark would make it depend on micro-batch
    boundaries, and one source with a fast clock could cause points from all other sources to be dropped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "5 minutes",
        slide: str = "1 minute",
        tolerance: timedelta = timedelta(minutes=10),
        folder_per: timedelta = HOUR,
    ):
        self._output = output
        self._length = length
        self._slide = slide
        self._tolerance = tolerance
        self._folder_per = folder_per
        self._windows = PeriodPartitionedTable(spark, f"{output}/windows", "period")
        self.late_points = Table(spark, f"{output}/late_points")

    def start(self, entries: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        points = metric_points(entries).select(
            "entry_id", "route_idx", "arrival_ts", "logged_at", "series", "value"
        )
        return start_foreach_batch(points, self._output, self._merge, trigger)

    def windows(self) -> DataFrame:
        """Return all non-empty windows, including those that are still open."""
        return self._windows.read().selectExpr(
            "series",
            "window_start",
            "n_points",
            "sum_value / n_points as mean_value",
            "max_value",
        )

    def _merge(self, points: DataFrame, load: str) -> None:
        is_late = coalesce(
            col("arrival_ts") > col("logged_at") + lit(self._tolerance), lit(False)
        )
        with scratch(points.sparkSession) as materializer:
            points = materializer(points)
            windows = (
                points.where(~is_late)
                .withColumn(
                    "window_start",
                    window("logged_at", self._length, self._slide)["start"],
                )
                .select(
                    "series",
                    "window_start",
                    _folder("window_start", self._folder_per),
                    "value",
                )
                .selectExpr(
                    "*",
                    "bigint(1) as n_points",
                    "value as sum_value",
                    "value as max_value",
                )
            )
            run_concurrently(
                points.sparkSession,
                lambda: self._windows.merge(windows, load, _merge_windows),
                lambda: self.late_points.write_once(points.where(is_late), load),
            )
