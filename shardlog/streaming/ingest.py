"""Exactly-once streaming ingestion of records, or of the logs, routes or documents they contain.

The log, route and document jobs share their output's key ledger with the batch jobs. A backfill and an overlapping
stream can therefore run in either order, and losing the streaming checkpoint does not produce duplicates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, current_timestamp, struct
from pyspark.sql.streaming import StreamingQuery

from shardlog.operators.records import RECORD_KEY, deduplicate_records, get_fallback_id
from shardlog.plans.documents import create_document_intake, get_document_tables
from shardlog.plans.ingest import create_log_intake, get_log_tables
from shardlog.plans.routing import create_route_intake, get_route_tables
from shardlog.session import ship_package
from shardlog.sinks.tables import Table
from shardlog.streaming.runner import Trigger, start_foreach_batch


def _first_occurrence_mask(keys: pa.Array) -> pa.Array:
    indexed_keys = pa.Table.from_struct_array(keys).append_column(
        "row", pa.array(np.arange(len(keys)))
    )
    is_first = np.zeros(len(keys), bool)
    is_first[
        indexed_keys.group_by(keys.type.names, use_threads=False).aggregate(
            [("row", "min")]
        )["row_min"]
    ] = True
    return pa.array(is_first)


def _dedupe_within_arrow_batches(records: DataFrame) -> DataFrame:
    """Drop duplicates within each Arrow batch. Only the keys are serialized to Python.

    Streaming deduplication has no map-side combine, so without this step every duplicate of a record
    stuck in a redelivery loop would be shuffled to a single task.
    """
    ship_package(records.sparkSession)
    is_first_udf = arrow_udf(_first_occurrence_mask, "boolean").asNondeterministic()
    return records.where(is_first_udf(struct(*RECORD_KEY, get_fallback_id(records))))


def dedupe_records(records: DataFrame, state_ttl: str | None = None) -> DataFrame:
    """Keep the first occurrence of each record key, persisting seen keys across restarts.

    By default, keys are retained indefinitely. With a ``state_ttl`` such as ``"7 days"``, they expire
    that long after they were read, which bounds the state size. The TTL uses processing time rather
    than ``arrival_ts``, so a first occurrence is never dropped for being late or missing a timestamp.
    """
    records = _dedupe_within_arrow_batches(records)
    if state_ttl is None:
        return deduplicate_records(records)
    timestamped = records.withColumns(
        {"_read_at": current_timestamp(), "_stray": get_fallback_id(records)}
    )
    deduplicated = timestamped.withWatermark(
        "_read_at", state_ttl
    ).dropDuplicatesWithinWatermark([*RECORD_KEY, "_stray"])
    return deduplicated.drop("_read_at", "_stray")


def start_dedupe(
    records: DataFrame, path: str, state_ttl: str | None = None, trigger: Trigger = None
) -> StreamingQuery:
    """Append each record exactly once to the ``Table`` at ``path``."""
    return start_foreach_batch(
        dedupe_records(records, state_ttl),
        path,
        Table(records.sparkSession, path).write,
        trigger,
    )


def start_ingest(
    records: DataFrame,
    output: str,
    env: str,
    year: int | None = None,
    state_ttl: str | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each message exactly once to the log or quarantine table under ``output`` (see ``get_log_tables``).

    ``state_ttl`` only affects performance: duplicates within the TTL are dropped by Spark's state store
    without reading any ledger files.
    """
    intake = create_log_intake(get_log_tables(records.sparkSession, output), env, year)
    input_records = records if state_ttl is None else dedupe_records(records, state_ttl)
    return start_foreach_batch(input_records, output, intake.add_micro_batch, trigger)


def start_routing(
    records: DataFrame, output: str, year: int | None = None, trigger: Trigger = None
) -> StreamingQuery:
    """Append each record's valid routes exactly once to the tables under ``output`` (see ``get_route_tables``)."""
    intake = create_route_intake(get_route_tables(records.sparkSession, output), year)
    return start_foreach_batch(records, output, intake.add_micro_batch, trigger)


def start_export(
    records: DataFrame,
    output: str,
    env: str,
    year: int | None = None,
    trigger: Trigger = None,
) -> StreamingQuery:
    """Append each message exactly once to the document or quarantine table under ``output``.

    See ``get_document_tables`` for the output tables.
    """
    intake = create_document_intake(
        get_document_tables(records.sparkSession, output), env, year
    )
    return start_foreach_batch(records, output, intake.add_micro_batch, trigger)
