"""Validate, classify and order the records of a sharded stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    expr,
    isnull,
    lit,
    raise_error,
    sha2,
    when,
)

from shardlog.functions.payloads import detect_payload_format
from shardlog.functions.positions import (
    position_from_valid_sequence,
    is_sequence_number,
    position,
)
from shardlog.operators.frames import with_column_once
from shardlog.operators.ordering import OrderedGroups, row_number

RECORD_KEY = ("shard_id", "sequence_number", "sub_sequence_number")
# Identifies rows that have no record key, such as unreadable lines in a file. Null for all other rows.
FALLBACK_ID = "stray_id"
# Diagnostic columns that a reader populates for an unreadable line.
UNREADABLE_COLUMNS = ("source_file", "raw_line", "read_error")
# Sort order within a shard. The sequence string breaks ties between numbers that differ only in leading zeros.
SHARD_ORDER = ("position", "sequence_number")

# Spark's decoder ignores whitespace and tolerates missing padding. Input that decodes to exactly the
# expected length has neither problem, so only the remaining values need the regex check.
_STRIP_NEWLINES_SQL = r"replace(replace(data_b64, '\r'), '\n')"
_STRICT_BASE64_SQL = rf"""case
    when 4 * (octet_length(_decoded) + int(endswith(data_b64, '=')) + int(endswith(data_b64, '==')))
        = 3 * bigint(octet_length(data_b64)) then _decoded
    when octet_length({_STRIP_NEWLINES_SQL}) % 4 = 0 and {_STRIP_NEWLINES_SQL} rlike r'\A[A-Za-z0-9+/]*={{0,2}}\z'
        then unbase64({_STRIP_NEWLINES_SQL})
    end"""


def with_position(df: DataFrame) -> DataFrame:
    """Filter to rows with a valid sequence number and add ``position``."""
    return df.where(is_sequence_number()).withColumn(
        "position", position_from_valid_sequence()
    )


def _position_error(records: DataFrame) -> Column:
    """Return the error code for a row that has no position."""
    return expr(
        "coalesce(read_error, 'bad_sequence')"
        if "read_error" in records.columns
        else "'bad_sequence'"
    )


def without_position(records: DataFrame) -> DataFrame:
    """Return the rows that :func:`with_position` drops, with ``error`` set to the read error or ``bad_sequence``."""
    return records.where(~coalesce(is_sequence_number(), lit(False))).withColumn(
        "error", _position_error(records)
    )


def get_fallback_id(records: DataFrame) -> Column:
    """Return the :data:`FALLBACK_ID` column. If it is missing, hash the data of rows without a sequence number."""
    if FALLBACK_ID in records.columns:
        return col(FALLBACK_ID)
    data = col("data_b64") if "data_b64" in records.columns else lit("")
    return when(isnull("sequence_number"), sha2(data, 256)).alias(FALLBACK_ID)


def with_fallback_columns(records: DataFrame) -> DataFrame:
    """Add :data:`FALLBACK_ID` and :data:`UNREADABLE_COLUMNS` if the source did not provide them."""
    missing_columns = {
        name: lit(None).cast("string")
        for name in UNREADABLE_COLUMNS
        if name not in records.columns
    }
    return records.withColumns(
        {FALLBACK_ID: get_fallback_id(records), **missing_columns}
    )


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Deduplicate by record key and fallback ID. A streaming query keeps every key it has seen in its state."""
    return (
        records.withColumn("_stray", get_fallback_id(records))
        .dropDuplicates([*RECORD_KEY, "_stray"])
        .drop("_stray")
    )


def validate_records(records: DataFrame, strict: bool = False) -> DataFrame:
    """Add ``position``, the decoded ``payload`` and ``error``: ``bad_sequence``, ``bad_base64`` or null.

    The data must be standard, fully padded base64, apart from line breaks. An unreadable line keeps its read error.
    An invalid record gets a null payload and does not affect other records. If ``strict`` is set, it fails the job.
    """
    decoded = records.withColumns(
        {
            "_numbered": coalesce(is_sequence_number(), lit(False)),
            "_decoded": expr("try_to_binary(data_b64, 'base64')"),
        }
    )
    validated = with_column_once(
        decoded, "payload", expr(f"if(_numbered, {_STRICT_BASE64_SQL}, null)")
    ).withColumns(
        {
            "position": position(),
            "error": when(~col("_numbered"), _position_error(records)).when(
                isnull("payload"), "bad_base64"
            ),
        }
    )
    if strict:
        error_message = concat_ws(" ", "error", lit("in record"), *RECORD_KEY)
        validated = validated.where(
            when(col("error").isNull(), True).otherwise(raise_error(error_message))
        )
    return validated.drop("_numbered", "_decoded")


def classify_payloads(records: DataFrame) -> DataFrame:
    """Add ``kind`` to validated records: ``kpl``, ``gzip``, ``zlib``, ``plain`` or ``invalid``."""
    return records.withColumn(
        "kind",
        when(col("payload").isNull(), "invalid").otherwise(
            detect_payload_format("payload")
        ),
    )


def order_records(records: DataFrame) -> DataFrame:
    """Number each shard's distinct records in position order and add the previous record's position.

    Adds ``record_no`` (1-based), ``prev_sequence`` and ``prev_sub``. Records without a position are
    dropped.
    """
    shard_groups = OrderedGroups.of(
        with_position(records), ["shard_id"], SHARD_ORDER, drop_copies=True
    )
    numbered = shard_groups.scan(
        record_no=row_number(),
        _previous=shard_groups.previous("sequence_number", "sub_sequence_number"),
    )
    lag_columns = {
        "prev_sequence": col("_previous.sequence_number"),
        "prev_sub": col("_previous.sub_sequence_number"),
    }
    return numbered.result().withColumns(lag_columns).drop("_previous")
