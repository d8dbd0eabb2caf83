"""Consolidate overlapping, partially corrupt directories of record files into one archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shardlog.operators.records import FALLBACK_ID
from shardlog.plans.intake import Intake, staged, take_new_files
from shardlog.session import run_concurrently
from shardlog.sinks.tables import Table
from shardlog.sources.records import RECORD_COLUMNS, RecordFiles
from shardlog.streaming.runner import Trigger, start_foreach_batch
from shardlog.workspace import scratch


def _select_record_columns(rows: DataFrame) -> DataFrame:
    return rows.select(*RECORD_COLUMNS)


def _select_unreadable_columns(rows: DataFrame) -> DataFrame:
    return rows.selectExpr(
        "source_file", "raw_line", "read_error as error", FALLBACK_ID
    )


def _select_null_record_key(lines: DataFrame) -> DataFrame:
    return lines.selectExpr(
        "string(null) as shard_id",
        "string(null) as sequence_number",
        "bigint(null) as sub_sequence_number",
        FALLBACK_ID,
    )


class RecordArchive:
    """Two append-only tables, so that no data is lost when a source directory changes.

    ``records``     one row per record key ever read, with its columns unchanged and unvalidated
    ``quarantine``  each unreadable line with its ``source_file``, its exact text ``raw_line`` and the ``error``;
                    identical lines are stored separately, but reloading a file does not add them again

    Batch loads and streams may write to the same archive, but not concurrently.
    """

    def __init__(self, spark: SparkSession, archive: str, quarantine: str):
        self.records = Table(spark, archive)
        self.quarantine = Table(spark, quarantine)

    def load(self, *sources: str, file_format: str = "json") -> None:
        """Ingest the new or modified files in each source directory."""
        for source in sources:
            files = RecordFiles.under(self.records.spark, source, file_format)
            take_new_files(
                files,
                self.records.path,
                lambda new_files: self._add(new_files.read(), new_files.name),
            )

    def start(self, records: DataFrame, trigger: Trigger = None) -> StreamingQuery:
        """Start a streaming query that archives the output of ``read_records``."""
        return start_foreach_batch(records, self.records.path, self._add, trigger)

    def _add(self, rows: DataFrame, load_id: str) -> None:
        records_intake = Intake(self.records, _select_record_columns)
        quarantine_intake = Intake(
            self.quarantine, _select_unreadable_columns, _select_null_record_key
        )
        is_readable = "read_error is null" if "read_error" in rows.columns else "true"
        with scratch(rows.sparkSession) as cache:
            rows = staged(rows, cache)
            run_concurrently(
                rows.sparkSession,
                lambda: records_intake.add(rows.where(is_readable), load_id),
                lambda: quarantine_intake.add(
                    rows.where(f"not ({is_readable})"), load_id
                ),
            )
