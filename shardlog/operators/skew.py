"""Detect hot keys and join on them without sending all of a key's rows to one task.

A key is hot if it has more rows than a *slice*: a fraction of the rows that one shuffle partition
would hold if the data were evenly distributed.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    count,
    expr,
    octet_length,
    struct,
    to_json,
    when,
)

# Session config key for the row count below which a key is not worth splitting.
MIN_SLICE_ROWS_SETTING = "spark.shardlog.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 20_000
MAX_SLICES = 16_384

MAX_LOOKUP_ROWS = 100_000
MAX_LOOKUP_ROW_BYTES = 640

_SLICES_PER_PARTITION = 4
_SAMPLES_PER_SLICE = 20


class SliceSample(NamedTuple):
    """A sample in which ``per_slice`` rows represent one slice. Its size is bounded regardless of input size."""

    rows: DataFrame
    per_slice: int


def sample_slices(rows: DataFrame, n_rows: int | None = None) -> SliceSample | None:
    """Sample ``rows``, counting them unless ``n_rows`` is given. Return None if there are too few to split."""
    conf = rows.sparkSession.conf
    n_rows = rows.count() if n_rows is None else n_rows
    n_partitions = conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    n_partitions = int(n_partitions or conf.get("spark.sql.shuffle.partitions"))
    n_slices = min(n_partitions * _SLICES_PER_PARTITION, MAX_SLICES)
    rows_per_slice = max(
        n_rows // n_slices,
        int(conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))),
        1,
    )
    if n_rows <= 2 * rows_per_slice:
        return None
    samples_per_slice = min(_SAMPLES_PER_SLICE, rows_per_slice)
    return SliceSample(
        rows.sample(fraction=samples_per_slice / rows_per_slice, seed=0),
        samples_per_slice,
    )


def collect_if_small(rows: DataFrame) -> DataFrame | None:
    """Collect the rows into a local DataFrame, or return None if they exceed either ``MAX_LOOKUP`` limit.

    These limits also bound the amount of data fetched to the driver.
    """
    # The cast makes every field nullable; otherwise Arrow rejects a null struct.
    row_struct = struct("*").cast(rows.schema.simpleString())
    size_limited = rows.select(
        when(
            octet_length(to_json(row_struct)) <= MAX_LOOKUP_ROW_BYTES, row_struct
        ).alias("row")
    )
    arrow_table = size_limited.limit(MAX_LOOKUP_ROWS + 1).toArrow()
    if arrow_table.num_rows > MAX_LOOKUP_ROWS or arrow_table["row"].null_count:
        return None
    return rows.sparkSession.createDataFrame(arrow_table, size_limited.schema).select(
        "row.*"
    )


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Prepare a join input that is usually small, such as one row per shard.

    The input is evaluated eagerly and broadcast if it is small enough. Otherwise it falls back to a
    shuffle join, where adaptive query execution (AQE) splits skewed partitions.
    """
    local_df = collect_if_small(rows)
    if local_df is not None:
        return broadcast(local_df)
    # Spark splits a skewed join only if both sides come directly from a shuffle. An aggregate on
    # the join key would not, so rebalance to discard its partitioning.
    return rows.hint("rebalance")


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_column: str,
    n_rows: int | None = None,
) -> DataFrame:
    """Perform a salted inner, left or semi join with a ``lookup`` that has one row per key and may be very large.

    Rows with a hot key are salted with a hash of ``salt_column``, and only the lookup rows for
    hot keys are replicated. ``rows`` is sampled first, so it should be cheap to read.
    """
    keys = list(keys)
    sample = sample_slices(rows.select(*keys), n_rows)
    if sample is None:
        return rows.join(lookup, keys, how)
    salt_counts = sample.rows.groupBy(*keys).agg(
        ceil(count("*") / sample.per_slice).alias("_n_salts")
    )
    # A retried task may sample different rows, so collect the hot keys once to keep both sides consistent.
    hot_keys_arrow = salt_counts.where("_n_salts > 1").limit(MAX_SLICES).toArrow()
    if not hot_keys_arrow.num_rows:
        return rows.join(lookup, keys, how)
    hot_keys = broadcast(
        rows.sparkSession.createDataFrame(hot_keys_arrow, salt_counts.schema)
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        return (
            df.join(hot_keys, keys, "left")
            .fillna({"_n_salts": 1})
            .withColumn("_salt", expr(salt_sql))
            .drop("_n_salts")
        )

    salted_rows = add_salt(rows, f"pmod(xxhash64({salt_column}), _n_salts)")
    replicated_lookup = add_salt(lookup, "explode(sequence(0, _n_salts - 1))")
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
