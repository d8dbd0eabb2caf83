"""Jobs that prepare consumer input and maintain checkpoints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from shardlog.operators.checkpoints import after_checkpoints, high_water_marks
from shardlog.operators.records import (
    deduplicate_records,
    with_position,
    without_position,
)
from shardlog.plans.intake import Intake
from shardlog.sinks.checkpoints import CheckpointTable
from shardlog.sinks.tables import Table, TableSet
from shardlog.sources.actions import read_action_records
from shardlog.sources.records import RECORD_COLUMNS, RecordFiles


def get_cached_file_ends(files: RecordFiles, path: str) -> DataFrame:
    """Return ``files.ends()`` from the index table at ``path``, indexing any new files first."""
    index_table = Table(files.spark, path)
    new_files = files.without(index_table.read()) if index_table.exists() else files
    if new_files.ids or not index_table.exists():
        index_table.write(new_files.ends(), new_files.name)
    return index_table.read()


def resume_from_checkpoints(
    spark: SparkSession,
    source: str,
    checkpoints: DataFrame,
    quarantine_path: str,
    file_format: str = "parquet",
) -> DataFrame:
    """Return the deduplicated records under ``source`` that come after the checkpoints.

    Unreadable lines and records with a non-numeric sequence number have no position and are written to the table at
    ``quarantine_path``. Each file's end positions are indexed once under that path, so only files with unprocessed
    records are scanned. To resume a stream from the same checkpoints, pass them to ``read_records``.
    """
    files = RecordFiles.under(spark, source, file_format)
    file_ends = get_cached_file_ends(files, f"{quarantine_path}/_file_ends")
    Intake(Table(spark, quarantine_path), without_position).add_files(
        files.among(without_position(file_ends))
    )
    records = (
        files.among(with_position(after_checkpoints(file_ends, checkpoints)))
        .read()
        .select(*RECORD_COLUMNS)
    )
    return deduplicate_records(
        with_position(after_checkpoints(records, checkpoints)).drop("position")
    )


def store_action_records(lines: DataFrame, output: str, load_id: str) -> TableSet:
    """Write a fetcher's records to the ``records`` table and its invalid lines to ``quarantine``.

    ``records`` includes the ``shard_records`` columns, so other jobs can use it as input.
    """
    common_columns = ("action_id", "record_idx", "shard_id", "arrival_ts")
    columns = {
        "records": (
            *common_columns,
            "sequence_number",
            "sub_sequence_number",
            "partition_key",
            "data_b64",
        ),
        "quarantine": (*common_columns, "raw_line", "error"),
    }
    output_df = read_action_records(lines).withColumns(
        {
            "arrival_ts": col("received_at"),
            "table": expr("if(error is null, 'records', 'quarantine')"),
        }
    )
    tables = TableSet(lines.sparkSession, output, columns)
    tables.write_once(output_df, load_id)
    return tables


def store_high_water_marks(
    records: DataFrame, leases: DataFrame, path: str, load_id: str
) -> CheckpointTable:
    """Advance the checkpoint table at ``path``, seeded from ``leases``, to the high-water marks of ``records``."""
    checkpoints = CheckpointTable(records.sparkSession, path).seeded(leases)
    checkpoints.advance(high_water_marks(records), load_id)
    return checkpoints
