"""Match request begin and end events in a stream, regardless of arrival order.

Events are stored as rows, partitioned by event time, and aggregated with ``min``. As a result, late events are
never dropped, nothing accumulates in a state store, and a skewed request ID is spread across tasks. Each
micro-batch reads only the affected partitions. An end event is written to every partition that could contain
its begin event, so each partition is self-contained.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    explode,
    isnull,
    lit,
    struct,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from shardlog.analytics.requests import BEGIN, END
from shardlog.functions.times import HOUR, MINUTE, format_period_start
from shardlog.functions.variants import string_field
from shardlog.operators.frames import with_column_once, union_all
from shardlog.operators.json_text import ensure_embedded_json, prefilter_by_keyword
from shardlog.operators.skew import salted_join
from shardlog.sinks.tables import MergedTable, PeriodPartitionedTable
from shardlog.streaming.runner import Trigger, start_foreach_batch
from shardlog.workspace import scratch


def extract_request_events(entries: DataFrame) -> DataFrame:
    """Return ``request_id``, ``logged_at`` and ``is_end`` for each begin or end log that has a timestamp."""
    logs = ensure_embedded_json(
        prefilter_by_keyword(entries, "request_id").where("logged_at is not null")
    )
    event = struct(
        string_field("request_id").alias("request_id"),
        string_field("title").alias("title"),
    )
    events = with_column_once(logs, "mark", event).where(
        f"mark.request_id != '' and mark.title in ('{BEGIN}', '{END}')"
    )
    return events.selectExpr(
        "mark.request_id", "logged_at", f"mark.title = '{END}' as is_end"
    )


def _keep_earliest_pairs(pairs: DataFrame) -> DataFrame:
    """Keep the earliest pair per request. New logs can only move its timestamps earlier, so that pair is current."""
    earliest_pair = F.min(
        struct("began_at", isnull("ended_at").alias("is_open"), "ended_at")
    )
    return (
        pairs.groupBy("request_id")
        .agg(earliest_pair.alias("pair"))
        .select("request_id", "pair.began_at", "pair.ended_at")
    )


class RequestPairs:
    """Maintains a table of requests, each ``timed_out`` until an end event within the timeout marks it ``finished``.

    The partition interval, ``folder_per``, should be somewhat longer than the time range of one micro-batch
    and must not change.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        timeout: timedelta = MINUTE,
        folder_per: timedelta = HOUR,
    ):
        if folder_per < timeout:
            raise ValueError("folder_per must be at least the timeout")
        self._output = output
        self._timeout = timeout
        self._folder_per = folder_per
        self._marks = PeriodPartitionedTable(spark, f"{output}/marks", "period")
        self.table = MergedTable(spark, f"{output}/pairs", _keep_earliest_pairs)

    def start(self, entries: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        event_time = col("logged_at")
        earliest_begin = when(col("is_end"), event_time - lit(self._timeout)).otherwise(
            event_time
        )
        periods = array_distinct(
            array(
                *(
                    format_period_start(ts, self._folder_per)
                    for ts in (earliest_begin, event_time)
                )
            )
        )
        events = extract_request_events(entries).withColumn("period", explode(periods))
        return start_foreach_batch(events, self._output, self._pair, trigger)

    def pairs(self) -> DataFrame:
        """Return one row per request that has a begin event."""
        return self.table.read().selectExpr(
            "*",
            "unix_micros(ended_at) - unix_micros(began_at) as elapsed_us",
            "if(ended_at is null, 'timed_out', 'finished') as state",
        )

    def _pair(self, events: DataFrame, load_id: str) -> None:
        if self.table.has(load_id):
            return
        with scratch(events.sparkSession) as materializer:
            events = materializer(events)
            self._marks.merge(events, load_id, lambda df: df.distinct())
            updated_partitions = self._marks.read(load_id)
            begin_events = materializer(
                union_all(
                    updated_partitions.where("not is_end"),
                    events.selectExpr("request_id", "true as is_touched"),
                )
                .groupBy("request_id")
                .agg(
                    F.min("logged_at").alias("began_at"),
                    bool_or("is_touched").alias("is_touched"),
                )
                .where("is_touched and began_at is not null")
            )
            end_events = updated_partitions.where("is_end").selectExpr(
                "request_id", "logged_at as ended_at"
            )
            is_within_timeout = col("ended_at").between(
                col("began_at"), col("began_at") + lit(self._timeout)
            )
            matched_pairs = salted_join(
                end_events, begin_events, ["request_id"], "inner", "ended_at"
            ).where(is_within_timeout)
            self.table.merge(union_all(begin_events, matched_pairs), load_id)
