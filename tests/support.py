"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shardlog.sources.tables import SCHEMAS

START = datetime(2024, 2, 29, 12, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def make_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from tuples. ``schema`` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def frame(spark: SparkSession, schema: str, rows) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_parquet_atomically(path, schema: str, rows) -> None:
    """Write a Parquet file atomically so a running streaming query never reads a partial file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    temp_path = path.with_name(f"_{path.name}")
    pq.write_table(make_arrow_table(schema, rows), temp_path)
    temp_path.rename(path)


def make_record(
    sequence,
    data: bytes,
    shard: str = "s",
    sub: int = 0,
    key: str | None = "k",
    seconds: float = 0,
) -> tuple:
    return shard, str(sequence), sub, key, base64.b64encode(data).decode(), at(seconds)


def encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 128
        else bytes([value % 128 + 128]) + encode_varint(value // 128)
    )


def encode_length_delimited(field_number: int, content: bytes) -> bytes:
    return encode_varint(field_number * 8 + 2) + encode_varint(len(content)) + content


def checksummed(body: bytes) -> bytes:
    return b"\xf3\x89\x9a\xc2" + body + hashlib.md5(body).digest()


def aggregate(*user_records: bytes) -> bytes:
    return checksummed(
        encode_length_delimited(1, b"key")
        + b"".join(
            encode_length_delimited(3, b"\x08\x00" + encode_length_delimited(3, record))
            for record in user_records
        )
    )


def make_bundle(
    *messages: str, group: str = "edge_logs", stream: str = "eni-7", **overrides
) -> bytes:
    events = [
        {"id": str(i), "timestamp": 1_700_000_000_120 + i, "message": text}
        for i, text in enumerate(messages)
    ]
    bundle = {
        "messageType": "DATA_MESSAGE",
        "owner": "1",
        "logGroup": group,
        "logStream": stream,
        "logEvents": events,
    }
    return gzip.compress(
        json.dumps({**bundle, "subscriptionFilters": ["all"], **overrides}).encode(),
        mtime=0,
    )


def make_routed_log(*routes, team="harbor", **fields) -> str:
    return json.dumps(
        {**fields, "_kvmeta": {"team": team, "routes": list(routes)}},
        ensure_ascii=False,
    )


def collect_tuples(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, with timestamps in UTC regardless of the system time zone."""
    return [
        tuple(
            value.astimezone(UTC) if isinstance(value, datetime) else value
            for value in row
        )
        for row in df.collect()
    ]


def _parse_json_number(literal: str) -> int | float:
    """Parse whole-number floats as ints so ``2.0`` and ``2`` serialize identically.

    Converting ints to floats instead would lose precision for large integers.
    """
    return int(float(literal)) if float(literal).is_integer() else float(literal)


def _normalize_row(row, columns) -> tuple:
    def normalize_value(name, value):
        if isinstance(value, datetime):
            return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
        if name.endswith("_json") and isinstance(value, str):
            return json.dumps(
                json.loads(value, parse_float=_parse_json_number), sort_keys=True
            )
        return value

    return tuple(
        normalize_value(name, value) for name, value in zip(columns, row, strict=True)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right and isinstance(left, bool) == isinstance(right, bool)


def assert_same_rows(actual, expected, columns) -> None:
    """Assert that the rows match in any order, tolerating floating-point rounding error in sums."""

    def normalize_and_sort(rows):
        normalized_rows = [_normalize_row(row, columns) for row in rows]
        return sorted(
            normalized_rows,
            key=lambda row: repr(
                [value for value in row if not isinstance(value, float)]
            ),
        )

    actual_rows = normalize_and_sort(actual)
    expected_rows = normalize_and_sort(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if not all(map(_values_equal, actual_row, expected_row)):
            raise AssertionError(
                f"found {actual_row!r:.600}\nwanted {expected_row!r:.600}"
            )
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_rows(actual_df: DataFrame, expected) -> None:
    assert_same_rows(collect_tuples(actual_df), expected, actual_df.columns)
