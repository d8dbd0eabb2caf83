"""Convert raw stream records to complete JSON log documents for loading into a search index."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, struct, to_date, to_json, when

from shardlog.functions import json_lines
from shardlog.functions.json_source import extract_key, build_object
from shardlog.operators.frames import with_sql_columns
from shardlog.operators.json_text import with_json_members
from shardlog.operators.records import FALLBACK_ID
from shardlog.plans.ingest import MESSAGE_KEY, QUARANTINE_COLUMNS, decode_records
from shardlog.plans.intake import Intake
from shardlog.sinks.tables import TableSet
from shardlog.sources.records import RecordFiles

# Maps each JSON key added during decoding to its source column.
DECODED_KEYS = {
    "timestamp": "logged_at",
    "hostname": "hostname",
    "programname": "programname",
    "rawlog": "rawlog",
    "prefix": "prefix",
    "postfix": "postfix",
    "decoder_msg_type": "decoder_msg_type",
    "env": "env",
    "container_env": "container_env",
    "container_app": "container_app",
    "container_task": "container_task",
    "user": "db_user",
    "user_id": "user_id",
}

_DOCUMENT_COLUMN = "document"
_HEADER_SCHEMA = f"shard_id string, sequence_number string, sub_sequence_number bigint, msg_idx int, {FALLBACK_ID} string"


def with_document_json(logs: DataFrame) -> DataFrame:
    """Add ``document_json``, a single-line JSON object merging each log's fields with :data:`DECODED_KEYS`.

    A non-null decoded value overrides the field with the same name. All other fields are copied verbatim from the
    log text, preserving their values regardless of nesting depth, key length or numeric size. Keys are unique.
    """
    decoded_struct = struct(
        *(col(column).alias(key) for key, column in DECODED_KEYS.items())
    )
    non_null_keys = ", ".join(
        f"if({column} is null, null, '{key}')" for key, column in DECODED_KEYS.items()
    )
    retained_members = f"filter(members, member -> ({extract_key('member')} in ({non_null_keys})) is not true)"
    decoded_members = (
        "string(substring(binary(_decoded), 2, octet_length(_decoded) - 2))"
    )
    return with_sql_columns(
        with_json_members(logs).withColumn(
            "_decoded", to_json(decoded_struct, json_lines.OPTIONS)
        ),
        document_json=build_object(
            f"array_prepend(coalesce({retained_members}, array()), {decoded_members})"
        ),
    ).drop("members", "_decoded")


def get_document_tables(spark: SparkSession, output: str) -> TableSet:
    """Return the newline-delimited JSON tables ``documents`` (partitioned by log date) and ``quarantine``."""
    columns = {"documents": ("value", "log_date"), "quarantine": ("value",)}
    return TableSet(
        spark, output, columns, partition_by=["log_date"], file_format="text"
    )


def create_document_intake(tables: TableSet, env: str, year: int | None) -> Intake:
    """Create the :class:`Intake` for :func:`get_document_tables`, shared by batch and streaming jobs."""

    def build_json_rows(records: DataFrame) -> DataFrame:
        document_line = json_lines.build_json_line(
            MESSAGE_KEY, _DOCUMENT_COLUMN, "document_json"
        )
        quarantine_line = to_json(struct(*QUARANTINE_COLUMNS), json_lines.OPTIONS)
        output_df = with_document_json(decode_records(records, env, year)).select(
            expr("if(error is null, 'documents', 'quarantine') as `table`"),
            to_date("logged_at").alias("log_date"),
            when(isnull("error"), document_line)
            .otherwise(quarantine_line)
            .alias("value"),
        )
        return tables.shaped(output_df)

    def extract_record_keys(stored_df: DataFrame) -> DataFrame:
        return stored_df.select(
            json_lines.parse_line_header(_DOCUMENT_COLUMN, _HEADER_SCHEMA).alias(
                "header"
            )
        ).select("header.*")

    return Intake(tables.files, build_json_rows, extract_record_keys)


def export_log_documents(
    spark: SparkSession,
    source: str,
    output: str,
    env: str,
    year: int | None = None,
    file_format: str = "parquet",
) -> TableSet:
    """Deduplicate the records under ``source`` and append them to :func:`get_document_tables` under ``output``.

    Each ``documents`` line contains the record key, ``msg_idx`` and the log as ``document``. Each ``quarantine``
    line contains the ``error`` and the original content, with binary values base64-encoded.
    """
    tables = get_document_tables(spark, output)
    create_document_intake(tables, env, year).add_files(
        RecordFiles.under(spark, source, file_format)
    )
    return tables


def read_log_documents(tables: TableSet) -> DataFrame:
    """Read the record key, ``msg_idx``, ``log_date`` and verbatim ``document_json`` of each exported document."""
    header = json_lines.parse_line_header(_DOCUMENT_COLUMN, _HEADER_SCHEMA)
    body = json_lines.extract_line_body(_DOCUMENT_COLUMN)
    parsed_df = tables.read("documents").select(
        header.alias("header"), "log_date", body.alias("document_json")
    )
    return parsed_df.select("header.*", "log_date", "document_json").drop(FALLBACK_ID)
