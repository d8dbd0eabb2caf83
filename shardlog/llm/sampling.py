"""Deterministic, size-bounded sampling for training classifiers."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

# Exceeds the number of languages. A column with higher cardinality is not a plausible class label.
MAX_CLASSES = 10_000

_NUM_HASH_BUCKETS = 1 << 52
_OVERSAMPLING_FACTOR = 2


def bounded_sample(df: DataFrame, limit: int, per: str | None = None) -> DataFrame:
    """Sample at most ``limit`` distinct rows, either overall or for each non-null value of the column ``per``.

    Rows are selected by a hash of their values, so the sample is stable across partitionings and retries.
    Each class is downsampled to about twice the limit before its rows are shuffled. The sampling rate is based
    on an approximate distinct count, so duplicates do not displace other rows.
    """
    label = col(per).cast("string") if per else lit("")
    row_hash = pmod(xxhash64(*df.columns), lit(_NUM_HASH_BUCKETS))
    class_sizes_df = (
        df.groupBy(label.alias("label")).agg(approx_count_distinct(row_hash)).dropna()
    )
    sizes = class_sizes_df.limit(MAX_CLASSES + 1).collect()
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"{per} has over {MAX_CLASSES} values")
    if not sizes:
        return df.limit(0)
    rates = pa.Table.from_pylist(
        [
            {"label": name, "rate": _OVERSAMPLING_FACTOR * limit / size}
            for name, size in sizes
        ]
    )
    hashed_df = df.select(
        struct("*").alias("row"), label.alias("label"), row_hash.alias("draw")
    )
    with_rates_df = hashed_df.join(
        broadcast(df.sparkSession.createDataFrame(rates)), "label"
    )
    sampled_df = with_rates_df.where(
        col("draw") < col("rate") * _NUM_HASH_BUCKETS
    ).distinct()
    ranked_df = sampled_df.withColumn(
        "place", row_number().over(Window.partitionBy("label").orderBy("draw"))
    )
    return ranked_df.where(col("place") <= limit).select("row.*")
