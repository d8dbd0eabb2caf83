"""Generic DataFrame helpers that the other operators use to build their query plans."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    sequence,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.types import StructType

from shardlog.functions.times import to_micros

_MAX_SEQUENCE_LENGTH = 4096


def with_sql_columns(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add or replace columns from SQL expressions, all evaluated against the input columns."""
    return rows.withColumns(
        {name: expr(expression) for name, expression in expressions.items()}
    )


def with_column_once(rows: DataFrame, col_name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but evaluate the expensive ``value`` only once per row.

    Predicate pushdown inlines a projected expression into every filter pushed below the projection,
    so a parse would run once per reference. Catalyst never pushes such a filter below a generator. A
    generator also starts a new codegen method, and the JVM does not JIT-compile methods over 8,000 bytes.
    """
    return rows.withColumn(col_name, explode(array(value)))


def explode_items(
    rows: DataFrame,
    array_col: Column | str,
    index_col: str,
    item_col: str,
    keep_empty: bool = False,
) -> DataFrame:
    """Return one row per array element with its 0-based index. With ``keep_empty``, empty arrays also yield a row.

    A plain ``posexplode`` makes Catalyst infer a non-empty filter that recomputes the array.
    """
    exploded_df = rows.select(
        "*", posexplode_outer(array_col).alias(index_col, item_col)
    )
    return exploded_df if keep_empty else exploded_df.where(isnotnull(index_col))


def explode_range(
    rows: DataFrame, col_name: str, start: Column, end: Column, step: int = 1
) -> DataFrame:
    """Return one row per integer from ``start`` to ``end``, inclusive.

    Ranges are split into chunks and rebalanced, so a large range is distributed across tasks
    and never materialized as a single array.
    """
    chunk_span = step * _MAX_SEQUENCE_LENGTH
    chunks_df = rows.withColumn(
        col_name, explode(sequence(start, end, lit(chunk_span)))
    ).hint("rebalance")
    chunk_end = least(col(col_name) + (chunk_span - step), end)
    return chunks_df.withColumn(
        col_name, explode(sequence(col_name, chunk_end, lit(step)))
    )


def explode_periods(
    rows: DataFrame, col_name: str, start: Column, end: Column, period: timedelta
) -> DataFrame:
    """Return one row per ``period`` between the timestamps ``start`` and ``end``, inclusive."""
    periods_df = explode_range(
        rows, col_name, unix_micros(start), unix_micros(end), to_micros(period)
    )
    return periods_df.withColumn(col_name, timestamp_micros(col_name))


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def extend_schema(rows: DataFrame, added_ddl: str) -> StructType:
    """Return the DataFrame's schema with the columns declared in ``added_ddl`` appended."""
    return StructType([*rows.schema, *StructType.fromDDL(added_ddl)])


def get_passthrough_columns(rows: DataFrame, excluded_cols: Sequence[str]) -> list[str]:
    """Return the backtick-quoted names of all columns not in ``excluded_cols``."""
    return [f"`{name}`" for name in rows.columns if name not in excluded_cols]
