"""Queries that decode log lines and raw records into structured logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, map_keys, sort_array

from shardlog.functions.variants import cast_lenient, cast_strict
from shardlog.operators import decode, headers, json_text
from shardlog.operators.decode import CONTAINER_COLUMNS, LOG_COLUMNS
from shardlog.plans import documents, ingest
from shardlog.queries.capture import ENV, YEAR, read_decoded_lines, read_syslog_entries
from shardlog.sources.tables import read_table, table_path
from shardlog.workspace import new_work_folder


def parse_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the timestamp, host, program and body from each syslog line."""
    parsed_df = headers.parse_syslog(
        read_table(spark, data_dir, "log_lines"), year=YEAR
    )
    return parsed_df.select(
        "line_id", "logged_at", "hostname", "programname", "rawlog", "error"
    )


def extract_embedded_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the embedded JSON object and its surrounding text from each log body."""
    logs = json_text.with_fields_json(
        json_text.extract_embedded_json(read_syslog_entries(spark, data_dir))
    )
    return logs.select(
        "entry_id", "has_json", "prefix", "postfix", "n_fields", "fields_json"
    )


def flatten_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all embedded fields into a typed key-value table for searching logs by any field."""
    return decode.flatten_fields(read_syslog_entries(spark, data_dir)).select(
        "entry_id",
        "field_name",
        "json_type",
        "string_value",
        "number_value",
        "bool_value",
        "n_children",
    )


def extract_slowquery_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the user and connection ID from each database log."""
    database_logs = read_table(spark, data_dir, "syslog_entries").where(
        col("hostname") == decode.DATABASE_HOST
    )
    return decode.extract_slowquery_users(database_logs).select(
        "entry_id", "db_user", "user_id"
    )


def add_container_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the container environment, app and task for each log."""
    return decode.add_container_meta(read_syslog_entries(spark, data_dir)).select(
        "entry_id", *CONTAINER_COLUMNS
    )


def decode_syslog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode syslog lines into structured logs."""
    return decode.decode_syslog(
        read_table(spark, data_dir, "log_lines"), ENV, YEAR
    ).select("line_id", *LOG_COLUMNS)


def decode_fluentbit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode Fluent Bit envelopes into structured logs, with an error reason for each rejected envelope."""
    return decode.decode_fluentbit(
        read_table(spark, data_dir, "log_lines"), ENV
    ).select(
        "line_id",
        "logged_at",
        "hostname",
        "rawlog",
        "decoder_msg_type",
        "env",
        *CONTAINER_COLUMNS,
        "error",
    )


def decode_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all lines into structured logs, with an error reason for each failure."""
    return read_decoded_lines(spark, data_dir).select("line_id", *LOG_COLUMNS, "error")


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records and return the union of the log and quarantine tables."""
    tables = ingest.ingest_logs(
        spark,
        table_path(data_dir, "shard_records"),
        new_work_folder(spark, "logs"),
        ENV,
        YEAR,
    )
    return tables.files.read().selectExpr(
        *ingest.MESSAGE_KEY,
        "logged_at",
        "hostname",
        "programname",
        "decoder_msg_type",
        *CONTAINER_COLUMNS,
        "db_user",
        "user_id",
        "n_fields",
        "md5(rawlog) as rawlog_md5",
        "error",
    )


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all records, retry the quarantined rows, and return the recovered logs and remaining failures."""
    tables = ingest.ingest_logs(
        spark,
        table_path(data_dir, "shard_records"),
        new_work_folder(spark, "logs"),
        ENV,
        YEAR,
    )
    ingest.reprocess_quarantine(tables, ENV, YEAR)
    retried_df = tables.files.read().where("part_idx is not null")
    detail_columns = (
        "error",
        "logged_at",
        "hostname",
        "container_app",
        "md5(rawlog) as rawlog_md5",
    )
    return retried_df.selectExpr(
        *ingest.MESSAGE_KEY, *ingest.RETRY_COLUMNS, *detail_columns
    )


def export_log_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logs as JSON documents for a search index and read each back with its timestamp, keys and app."""
    source = table_path(data_dir, "shard_records")
    output = new_work_folder(spark, "documents")
    exported_df = documents.read_log_documents(
        documents.export_log_documents(spark, source, output, ENV, YEAR)
    )
    document_fields = cast_strict(
        "embedded", "struct<timestamp: string, container_app: string>"
    )
    keys = map_keys(cast_lenient("embedded", "map<string, struct<_: binary>>"))
    return json_text.extract_embedded_json(exported_df, "document_json").select(
        *ingest.MESSAGE_KEY,
        document_fields["timestamp"].cast("timestamp").alias("logged_at"),
        array_join(sort_array(keys), ",").alias("key_names"),
        document_fields["container_app"].alias("container_app"),
        "document_json",
    )
