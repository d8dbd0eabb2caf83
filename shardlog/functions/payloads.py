"""Detect the wire format of a record's payload from its bytes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    split,
    substring,
    when,
)

from shardlog.functions.codecs import AGGREGATE_MAGIC, GZIP_MAGIC, ZLIB_HEADERS


def detect_payload_format(payload: Column | str) -> Column:
    """Return ``kpl`` (a KPL aggregated record), ``gzip``, ``zlib`` or ``plain``, based only on the magic bytes."""
    header = substring(payload, 1, 2)
    zlib_headers = lit(" ".join(sorted(value.hex().upper() for value in ZLIB_HEADERS)))
    return (
        when(substring(payload, 1, len(AGGREGATE_MAGIC)) == lit(AGGREGATE_MAGIC), "kpl")
        .when(header == lit(GZIP_MAGIC), "gzip")
        .when(array_contains(split(zlib_headers, " "), F.hex(header)), "zlib")
        .otherwise("plain")
    )


def decode_utf8(data: str) -> Column:
    """Decode bytes as UTF-8, replacing each invalid sequence with U+FFFD."""
    return make_valid_utf8(col(data).cast("string"))


def null_to_empty_bytes(data: Column | str) -> Column:
    """Replace a null message with empty bytes."""
    return coalesce(data, lit(b""))


def byte_length(data: Column | str) -> Column:
    """Return the length in bytes of binary data or UTF-8 text, or 0 for null."""
    return coalesce(octet_length(data), lit(0)).cast("bigint")
