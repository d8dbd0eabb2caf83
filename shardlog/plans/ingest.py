"""Ingest raw stream records into a table of structured logs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from shardlog.functions.payloads import decode_utf8
from shardlog.operators.decode import LOG_COLUMNS, decode_logs
from shardlog.operators.frames import with_sql_columns
from shardlog.operators.json_text import with_fields
from shardlog.operators.records import (
    RECORD_KEY,
    FALLBACK_ID,
    validate_records,
    with_fallback_columns,
)
from shardlog.operators.unbundle import deaggregate_records, unwrap_payloads
from shardlog.plans.intake import Intake
from shardlog.sinks.tables import TableSet
from shardlog.sources.records import RecordFiles

MESSAGE_KEY = (*RECORD_KEY, "msg_idx")
# Quarantined rows retain their original content: data_b64 for records that fail deaggregation, raw_message for
# messages that fail decoding, and source_file and raw_line for unreadable lines.
QUARANTINE_COLUMNS = (
    *MESSAGE_KEY,
    "partition_key",
    "arrival_ts",
    "error",
    "data_b64",
    "raw_message",
    "source_file",
    "raw_line",
    FALLBACK_ID,
)
# Null except on rows produced by retrying a quarantined row.
RETRY_COLUMNS = ("part_idx", "first_error")


def _decode_messages(
    messages: DataFrame, env: str | None, year: int | None
) -> DataFrame:
    messages = messages.withColumnsRenamed(
        {"error": "_record_error", "message": "raw_message"}
    )
    logs = decode_logs(
        messages.withColumn("_line", decode_utf8("raw_message")), env, year, "_line"
    )
    return logs.withColumn("error", coalesce("_record_error", "error")).drop(
        "_record_error", "_line"
    )


def decode_records(
    records: DataFrame, env: str | None = None, year: int | None = None
) -> DataFrame:
    """Validate, deaggregate and decode records in a single stage, returning one log or error row per message."""
    return _decode_messages(deaggregate_records(validate_records(records)), env, year)


def get_log_tables(spark: SparkSession, output: str) -> TableSet:
    """Return the ``logs`` (partitioned by log date) and ``quarantine`` tables.

    Log fields are stored losslessly: in ``fields`` if representable as a variant, otherwise in ``raw_fields``.
    """
    log_columns = (
        *MESSAGE_KEY,
        "arrival_ts",
        *LOG_COLUMNS,
        "fields",
        "raw_fields",
        *RETRY_COLUMNS,
        "log_date",
    )
    quarantine_columns = (*QUARANTINE_COLUMNS, *RETRY_COLUMNS)
    return TableSet(
        spark,
        output,
        {"logs": log_columns, "quarantine": quarantine_columns},
        partition_by=["log_date"],
    )


def _assign_output_table(logs: DataFrame) -> DataFrame:
    return with_sql_columns(
        with_fields(logs),
        log_date="to_date(logged_at)",
        table="if(error is null, 'logs', 'quarantine')",
    )


def build_log_table_rows(
    records: DataFrame, env: str, year: int | None = None
) -> DataFrame:
    """Build the rows to append to :func:`get_log_tables` from deduplicated records."""
    logs = _assign_output_table(
        decode_records(with_fallback_columns(records), env, year)
    )
    return with_sql_columns(logs, part_idx="int(null)", first_error="string(null)")


def create_log_intake(tables: TableSet, env: str, year: int | None) -> Intake:
    """Create the :class:`Intake` for :func:`get_log_tables`, shared by batch and streaming jobs."""
    return Intake(
        tables.files,
        lambda records: tables.shaped(build_log_table_rows(records, env, year)),
    )


def ingest_logs(
    spark: SparkSession,
    source: str,
    output: str,
    env: str,
    year: int | None = None,
    file_format: str = "parquet",
) -> TableSet:
    """Ingest the records under ``source`` into :func:`get_log_tables` under ``output``.

    Redelivered records are deduplicated, even across source directories, and every message is written to
    exactly one of the two tables. Later changes to the source directory do not affect stored rows.
    """
    tables = get_log_tables(spark, output)
    create_log_intake(tables, env, year).add_files(
        RecordFiles.under(spark, source, file_format)
    )
    return tables


def retry_failures(
    quarantine_df: DataFrame, env: str, year: int | None = None
) -> DataFrame:
    """Recursively unwrap and decode each quarantined payload, returning one row per extracted part.

    Each part has a ``part_idx`` and its source row's ``first_error``. Parts that still fail keep their own bytes in
    ``raw_message``. A row with no usable payload yields a single part, as does a part from an earlier retry.
    """
    failed_df = with_sql_columns(
        quarantine_df,
        first_error="coalesce(first_error, error)",
        _error="error",
        _part_idx="part_idx",
    )
    payloads_df = with_sql_columns(
        validate_records(failed_df.drop("part_idx")),
        payload="coalesce(raw_message, payload)",
        error="if(coalesce(raw_message, payload) is null, _error, null)",
        data_b64="if(payload is null, data_b64, null)",
    )
    parts_df = unwrap_payloads(
        payloads_df.drop("raw_message"),
        (*MESSAGE_KEY, FALLBACK_ID, "_part_idx"),
        "_turn",
    )
    indexed_df = with_sql_columns(
        parts_df,
        part_idx="coalesce(_part_idx, _turn)",
        message="coalesce(message, failed_layer)",
    )
    return _decode_messages(
        indexed_df.drop("_error", "_part_idx", "_turn", "failed_layer"), env, year
    )


def reprocess_quarantine(tables: TableSet, env: str, year: int | None = None) -> None:
    """Move rows recovered by :func:`retry_failures` from ``quarantine`` to ``logs`` (see :func:`get_log_tables`).

    The quarantine is overwritten with the parts that still fail; existing logs are unchanged. Both tables are updated
    atomically, so an interrupted retry has no effect. Immediately repeating a retry with the same arguments is a no-op.
    """
    retry_prefix = (
        "retry-" + hashlib.sha256(repr((env, year)).encode()).hexdigest()[:16]
    )
    if (tables.files.last_load() or retry_prefix).startswith(retry_prefix):
        tables.files.tidy()
        return
    # A payload that unwraps to nothing produces no rows, so its record key must be in the ledger before the overwrite.
    create_log_intake(tables, env, year).ledger()
    parts_df = _assign_output_table(
        retry_failures(tables.read("quarantine"), env, year)
    )
    tables.write(
        parts_df, f"{retry_prefix}-{tables.files.n_writes()}", replacing="quarantine"
    )
