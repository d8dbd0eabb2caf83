"""Tables that are updated incrementally, with one load per arrival date.

Loads are idempotent and may run in any order: the result is always the same as that of a single
full load.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct, to_date

from shardlog.operators.bundles import explode_data_events
from shardlog.operators.decode import CONTAINER_COLUMNS, decode_logs
from shardlog.session import run_concurrently
from shardlog.sinks.tables import MergedTable, SnapshotTable, Table

_EVENT_KEY = ("log_group", "log_stream", "event_id")
# The first three columns determine which duplicate of an event is the earliest.
_FIRST_COPY_COLUMNS = (
    "first_arrival_ts",
    "first_bundle_id",
    "first_event_idx",
    "event_ts",
    "event_date",
    "message",
)


def iter_daily_loads(df: DataFrame) -> Iterator[tuple[DataFrame, str]]:
    """Yield the rows for each UTC date of ``arrival_ts``, oldest first, with the date as the load ID.

    An empty input yields one empty load, so that the target tables are still created.
    """
    dates = (
        df.select(to_date("arrival_ts").alias("day"))
        .distinct()
        .selectExpr("string(day)")
        .collect()
    )
    if not dates:
        yield df, "empty"
    for (day,) in sorted(dates):
        # A range predicate on the raw column is pushed down to the file scan; a filter on its date would not be.
        yield df.where(
            f"arrival_ts >= timestamp '{day}' and arrival_ts < timestamp '{day}' + interval 1 day"
        ), day


def _deduplicate_events(events: DataFrame) -> DataFrame:
    return (
        events.groupBy(*_EVENT_KEY)
        .agg(
            F.min(struct(*_FIRST_COPY_COLUMNS)).alias("first"),
            F.sum("n_copies").alias("n_copies"),
        )
        .select(*_EVENT_KEY, "first.*", "n_copies")
    )


class EventArchive:
    """Bundled log events, deduplicated by source and event ID and partitioned by event date.

    The earliest arrival is kept and ``n_copies`` counts all occurrences. Events without an ID or a
    timestamp cannot be merged and are written to ``quarantine``.

    The cost of a load depends on its own size, not the size of the archive. Call ``events.compact()``
    periodically, and before other tools read the files.
    """

    def __init__(self, spark: SparkSession, output: str):
        self.events = MergedTable(
            spark, f"{output}/events", _deduplicate_events, ["event_date"]
        )
        self.quarantine = Table(spark, f"{output}/quarantine")

    def load(self, bundles: DataFrame, load: str) -> None:
        events = explode_data_events(bundles).withColumn(
            "error",
            expr(
                "case when event_id = '' then 'no_event_id' when epoch_ms is null then 'no_time' end"
            ),
        )
        valid_events = events.where("error is null").selectExpr(
            *_EVENT_KEY,
            "arrival_ts as first_arrival_ts",
            "bundle_id as first_bundle_id",
            "event_idx as first_event_idx",
            "event_ts",
            "to_date(event_ts) as event_date",
            "message",
            "bigint(1) as n_copies",
        )
        run_concurrently(
            bundles.sparkSession,
            lambda: self.events.merge(valid_events, load),
            lambda: self.quarantine.write_once(events.where("error is not null"), load),
        )


class TaskInventory:
    """One row per container task: when it was first and last seen, its latest host and its log count."""

    def __init__(self, spark: SparkSession, path: str, year: int | None = None):
        self.tasks = SnapshotTable(spark, path)
        self._year = year

    def load(self, lines: DataFrame, load: str) -> None:
        updates = decode_logs(lines, year=self._year).selectExpr(
            *CONTAINER_COLUMNS,
            "logged_at as first_seen",
            "logged_at as last_seen",
            "bigint(1) as n_logs",
            "hostname as last_hostname",
            "line_id as last_line_id",
        )
        combined = (
            updates.unionByName(self.tasks.read()) if self.tasks.exists() else updates
        )
        has_task_key = " and ".join(f"{name} != ''" for name in CONTAINER_COLUMNS)
        # Drop tasks with an incomplete key via the aggregate filter; a plain filter would repeat the decoding.
        tasks = combined.groupBy(*CONTAINER_COLUMNS).agg(
            F.min("first_seen").alias("first_seen"),
            expr(f"sum(n_logs) filter (where {has_task_key}) as n_logs"),
            F.max(struct("last_seen", "last_line_id", "last_hostname")).alias("last"),
        )
        self.tasks.write_once(
            tasks.where("n_logs > 0").select("*", "last.*").select(*updates.columns),
            load,
        )
