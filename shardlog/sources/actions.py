"""Read the newline-delimited JSON actions that a fetcher sends to a shard's consumer."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    forall,
    isnull,
    lit,
    posexplode_outer,
    when,
)

from shardlog.functions.text import null_to_empty
from shardlog.functions.variants import (
    is_missing_or_null,
    is_integer,
    is_object,
    cast_lenient,
    get_field,
    cast_strict,
)
from shardlog.operators.frames import with_column_once, with_sql_columns
from shardlog.operators.json_text import parse_json_object

# Supported action names. Only the fetch action contains records.
FETCH_ACTION = "processRecords"
CONTROL_ACTIONS = ("initialize", "checkpoint", "shutdown", "shutdownRequested")

_ACTION_SCHEMA = "struct<action: string, error: string, reason: string, millisBehindLatest: variant, records: variant>"
_RECORD_STRING_FIELDS_SCHEMA = (
    "struct<sequenceNumber: string, partitionKey: string, data: string>"
)
_RECORDS_SCHEMA = "array<struct<sequenceNumber: string, subSequenceNumber: bigint, partitionKey: string, data: string>>"


def read_action_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files partitioned by ``shard_id=<id>`` into the ``shard_actions`` schema.

    Lines have no timestamp, so ``received_at`` is the file modification time. ``action_id`` is unique
    within a single read.
    """
    lines = spark.read.schema("value string, shard_id string").text(path)
    return lines.selectExpr(
        "monotonically_increasing_id() as action_id",
        "shard_id",
        "_metadata.file_modification_time as received_at",
        "value as raw_line",
    )


def _is_integer_or_absent(value: Column) -> Column:
    return is_missing_or_null(value) | is_integer(value)


def _is_record_or_absent(item: Column) -> Column:
    has_valid_strings = cast_strict(item, _RECORD_STRING_FIELDS_SCHEMA) == cast_lenient(
        item, _RECORD_STRING_FIELDS_SCHEMA
    )
    has_valid_types = has_valid_strings & _is_integer_or_absent(
        get_field(item, "subSequenceNumber")
    )
    return when(is_object(item), has_valid_types).otherwise(is_missing_or_null(item))


def parse_actions(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse each line against the action schema.

    Adds ``action``, plus ``lag_ms`` and the ``records`` array for a fetch, ``refusal`` (the error
    message) for a checkpoint response, and ``shutdown_reason`` for a shutdown. ``error`` is ``bad_json``
    if the line is not a single JSON object or is a fetch with a type mismatch, ``unknown_action``
    if the action name is not recognized, and null otherwise.
    """
    parsed = parse_json_object(lines, col(line_col), "_json").withColumn(
        "_given", cast_strict("_json", _ACTION_SCHEMA)
    )
    action, lag, records = (
        col(f"_given.{key}") for key in ("action", "millisBehindLatest", "records")
    )
    has_valid_records = coalesce(
        forall(cast_lenient(records, "array<variant>"), _is_record_or_absent),
        is_missing_or_null(records),
    )
    error = (
        when(isnull("_given"), "bad_json")
        .when(
            action == FETCH_ACTION,
            when(~(_is_integer_or_absent(lag) & has_valid_records), "bad_json"),
        )
        .when(~null_to_empty(action).isin(*CONTROL_ACTIONS), "unknown_action")
    )
    is_valid_fetch = f"_given.action = '{FETCH_ACTION}' and error is null"
    return with_sql_columns(
        with_column_once(parsed, "error", error),
        action="_given.action",
        lag_ms=f"if({is_valid_fetch}, coalesce(try_cast(_given.millisBehindLatest as bigint), 0), null)",
        records=f"if({is_valid_fetch}, coalesce(try_cast(_given.records as {_RECORDS_SCHEMA}), array()), null)",
        refusal="if(_given.action = 'checkpoint', _given.error, null)",
        shutdown_reason="""case _given.action
            when 'shutdown' then coalesce(_given.reason, '')
            when 'shutdownRequested' then 'SHUTDOWN_REQUESTED'
            end""",
    ).drop("_json", "_given")


def read_action_records(lines: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Return one row per fetched record (not yet validated) and one per invalid line with its ``error``.

    ``record_idx`` is the record's index within its fetch. Missing values default to an empty string
    or 0. The raw line is retained only for invalid lines.
    """
    actions = parse_actions(lines, line_col).where(
        "error is not null or size(records) > 0"
    )
    record_fields = {
        "sequence_number": null_to_empty("_record.sequenceNumber"),
        "sub_sequence_number": coalesce("_record.subSequenceNumber", lit(0)),
        "partition_key": null_to_empty("_record.partitionKey"),
        "data_b64": null_to_empty("_record.data"),
    }
    is_valid = col("error").isNull()
    return (
        actions.withColumn(line_col, when(~is_valid, col(line_col)))
        .select(
            *lines.columns,
            "error",
            posexplode_outer("records").alias("record_idx", "_record"),
        )
        .select(
            *lines.columns,
            coalesce("record_idx", lit(0)).alias("record_idx"),
            *(
                when(is_valid, value).alias(name)
                for name, value in record_fields.items()
            ),
            "error",
        )
    )
