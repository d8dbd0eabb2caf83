"""Post routed notifications, throttling duplicate messages within a channel.

Each post depends on the time of the previous one, so each topic (a channel and message pair) must be scanned
sequentially. This job exists to handle alert storms, so the scan avoids reading individual notifications:
they are first counted per timestamp and grouped into one row per interval of up to a second (the ``stretch``
column), and the scan takes one step per interval.

Hot topics are compacted further. The first timestamp, last timestamp and maximum gap of each interval narrow
each post down to a few candidate timestamps. Only those are kept individually; the rest are aggregated into counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    lag,
    lit,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from shardlog.functions.times import SECOND, to_micros
from shardlog.operators.frames import create_empty_df, union_all
from shardlog.operators.routes import extract_notification_routes
from shardlog.session import ship_package
from shardlog.sinks.tables import SnapshotTable, Table
from shardlog.streaming.runner import Trigger, start_foreach_batch
from shardlog.workspace import ScratchMaterializer, scratch

_TOPIC_KEY = ("channel", "message")
_INTERVAL_KEY = (*_TOPIC_KEY, "stretch")
_HOT_TOPIC_THRESHOLD = 8
_NEVER_US = 2**62
_POST_BOUNDS_DDL = (
    "channel string, message string, stretch bigint, open_from bigint, open_to bigint"
)
_THROTTLE_EVENT_DDL = (
    "channel string, message string, at_us bigint, n_suppressed bigint, is_post boolean"
)
_THROTTLE_EVENT_TYPE = pa.struct(
    {
        "channel": pa.string(),
        "message": pa.string(),
        "at_us": pa.int64(),
        "n_suppressed": pa.int64(),
        "is_post": pa.bool_(),
    }
)


def _iter_intervals(chunks: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield each row's topic, saved throttle state (set only on state rows), sorted timestamps and counts."""
    for chunk in chunks:
        arrivals = chunk["arrivals"]
        timestamps, counts = (
            arrivals.values.field(name).to_numpy() for name in ("at_us", "n")
        )
        offsets = arrivals.offsets.to_pylist()
        columns = (
            chunk[name].to_pylist() for name in (*_TOPIC_KEY, "at_us", "n_suppressed")
        )
        for row_idx, (channel, message, *saved_state) in enumerate(
            zip(*columns, strict=True)
        ):
            row_slice = slice(offsets[row_idx], offsets[row_idx + 1])
            yield (channel, message), saved_state, timestamps[row_slice], counts[
                row_slice
            ]


def _iter_throttle_events(intervals: Iterable[tuple], pause_us: int) -> Iterator[tuple]:
    """Yield each topic's posts, followed by its final throttle state. An interval contains at most one post."""
    for topic, rows in groupby(intervals, itemgetter(0)):
        last_post_us, n_suppressed = None, 0
        for _, saved_state, timestamps, counts in rows:
            if saved_state[0] is not None:
                last_post_us, n_suppressed = saved_state
            next_post_idx = (
                0
                if last_post_us is None
                else int(timestamps.searchsorted(last_post_us + pause_us))
            )
            n_suppressed += int(counts[:next_post_idx].sum())
            if next_post_idx < len(timestamps):
                last_post_us = int(timestamps[next_post_idx])
                yield *topic, last_post_us, n_suppressed, True
                n_suppressed = int(counts[next_post_idx:].sum()) - 1
        yield *topic, last_post_us, n_suppressed, False


def _throttle_partition(
    chunks: Iterable[pa.RecordBatch], pause_us: int
) -> Iterator[pa.RecordBatch]:
    for events in batched(
        _iter_throttle_events(_iter_intervals(chunks), pause_us), 10_000
    ):
        yield pa.RecordBatch.from_struct_array(pa.array(events, _THROTTLE_EVENT_TYPE))


def _compute_post_bounds(intervals: pa.Table, pause_us: int) -> pa.Table:
    """Compute the time range in which a post can occur for each interval of a topic.

    ``lower`` and ``upper`` bound the time of each successive post. From any point between an interval's first
    and last timestamps, the earliest timestamp at or after it is less than the interval's maximum gap away.
    """
    intervals = intervals.sort_by("stretch")
    first_us, last_us, max_gap_us = (
        intervals[name].to_numpy() for name in ("first_us", "last_us", "widest_gap_us")
    )
    last_post_us = intervals["at_us"][0].as_py()
    lower = upper = first_us[0] if last_post_us is None else last_post_us + pause_us
    lower_bounds, upper_bounds = [], []
    while lower <= last_us[-1]:
        lower = max(lower, first_us[last_us.searchsorted(lower)])
        if (idx := last_us.searchsorted(upper)) < len(last_us):
            upper = (
                first_us[idx]
                if upper <= first_us[idx]
                else min(upper + max_gap_us[idx] - 1, last_us[idx])
            )
        lower_bounds.append(lower)
        upper_bounds.append(upper)
        lower, upper = lower + pause_us, upper + pause_us
    open_from = np.array([*lower_bounds, _NEVER_US])[
        np.searchsorted(upper_bounds, first_us)
    ]
    open_to = np.array([-_NEVER_US, *upper_bounds])[
        np.searchsorted(lower_bounds, last_us, side="right")
    ]
    return (
        intervals.select(_INTERVAL_KEY)
        .append_column("open_from", [open_from])
        .append_column("open_to", [open_to])
    )


def compact_hot_topics(
    arrival_counts: DataFrame,
    throttle_state: DataFrame,
    cooldown: timedelta,
    materializer: ScratchMaterializer,
) -> DataFrame:
    """Aggregate hot-topic timestamps that cannot produce a post into at most two rows per interval."""
    if (
        arrival_counts.groupBy(*_INTERVAL_KEY)
        .count()
        .where(col("count") > _HOT_TOPIC_THRESHOLD)
        .isEmpty()
    ):
        return arrival_counts
    gap = col("at_us") - lag("at_us").over(
        Window.partitionBy(*_INTERVAL_KEY).orderBy("at_us")
    )
    interval_stats = materializer(
        arrival_counts.withColumn("gap", coalesce(gap, lit(0)))
        .groupBy(*_INTERVAL_KEY)
        .agg(
            F.min("at_us").alias("first_us"),
            F.max("at_us").alias("last_us"),
            F.max("gap").alias("widest_gap_us"),
            (count("*") > _HOT_TOPIC_THRESHOLD).alias("is_flood"),
        )
    )
    hot_topic_stats = interval_stats.join(
        interval_stats.where("is_flood"), list(_TOPIC_KEY), "semi"
    ).join(throttle_state, list(_TOPIC_KEY), "left")
    pause_us = to_micros(cooldown)
    post_bounds = hot_topic_stats.groupBy(*_TOPIC_KEY).applyInArrow(
        lambda intervals: _compute_post_bounds(intervals, pause_us), _POST_BOUNDS_DDL
    )
    bucket = expr(
        f"case when at_us < open_from then {-_NEVER_US} when at_us > open_to then {_NEVER_US} else at_us end"
    )
    by_bucket = arrival_counts.join(post_bounds, list(_INTERVAL_KEY), "left").groupBy(
        *_INTERVAL_KEY, bucket
    )
    return by_bucket.agg(F.min("at_us").alias("at_us"), F.sum("n").alias("n"))


class NotificationThrottle:
    """Appends a notification to ``outbox`` if it arrives at least ``cooldown`` after its topic's last post.

    Suppressed notifications do not extend the cooldown, and the next post reports how many were suppressed.
    Entries must arrive in ``arrival_ts`` order; out-of-order entries are counted as suppressed.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        cooldown: timedelta = timedelta(minutes=5),
    ):
        self._output, self._pause = output, cooldown
        self.outbox = Table(spark, f"{output}/outbox")
        # Throttle state per topic: last post time and count suppressed since. Written last in each micro-batch.
        self._pauses = SnapshotTable(spark, f"{output}/pauses")

    def start(self, entries: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        ship_package(entries.sparkSession)
        notifications = extract_notification_routes(entries).selectExpr(
            *_TOPIC_KEY,
            "unix_micros(arrival_ts) as at_us",
            "struct(entry_id, route_idx, icon, post_user) as post",
        )
        return start_foreach_batch(notifications, self._output, self._throttle, trigger)

    def _throttle(self, notifications: DataFrame, load_id: str) -> None:
        if self._pauses.has(load_id):
            return
        with scratch(notifications.sparkSession) as materializer:
            by_timestamp = notifications.groupBy(*_TOPIC_KEY, "at_us")
            arrival_counts = materializer(
                by_timestamp.agg(count("*").alias("n"), F.min("post").alias("post"))
            )
            events = materializer(self._walk_topics(arrival_counts, materializer))
            posts = arrival_counts.join(
                events.where("is_post"), [*_TOPIC_KEY, "at_us"]
            ).selectExpr(
                *_TOPIC_KEY,
                "post.*",
                "timestamp_micros(at_us) as posted_at",
                "n_suppressed as n_suppressed_before",
            )
            self.outbox.write_once(posts, load_id)
            # Evict state whose cooldown has expired with nothing suppressed, since it cannot affect the next post.
            is_in_cooldown = (
                col("at_us") + to_micros(self._pause)
                > events.agg(F.max("at_us")).scalar()
            )
            throttle_state = events.where("not is_post").where(
                is_in_cooldown | (col("n_suppressed") > 0)
            )
            self._pauses.write(throttle_state.drop("is_post"), load_id)

    def _walk_topics(
        self, arrival_counts: DataFrame, materializer: ScratchMaterializer
    ) -> DataFrame:
        throttle_state = (
            self._pauses.read()
            if self._pauses.exists()
            else create_empty_df(arrival_counts.sparkSession, _THROTTLE_EVENT_DDL)
        )
        interval_start = expr(
            f"at_us - pmod(at_us, {to_micros(min(SECOND, self._pause))})"
        )
        compacted = compact_hot_topics(
            arrival_counts.withColumn("stretch", interval_start),
            throttle_state,
            self._pause,
            materializer,
        )
        arrivals = sort_array(collect_list(struct("at_us", "n"))).alias("arrivals")
        combined = union_all(
            compacted.groupBy(*_INTERVAL_KEY).agg(arrivals), throttle_state
        )
        ordered = combined.repartition(*_TOPIC_KEY).sortWithinPartitions(
            *_TOPIC_KEY, asc_nulls_first("stretch")
        )
        return ordered.mapInArrow(
            partial(_throttle_partition, pause_us=to_micros(self._pause)),
            _THROTTLE_EVENT_DDL,
        )
