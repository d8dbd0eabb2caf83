"""Aggregate exact phrase counts, packing many phrases into each shuffle row and bounding memory per task.

Phrases are hash-partitioned into buckets, and a batch's phrases for one bucket are shuffled as a single row. Each
pass splits every bucket ``FANOUT`` ways, which keeps those rows large at any scale. Passes repeat until a bucket
fits in memory: one pass handles up to 200 million phrases, two up to 200 billion. Counts are pre-aggregated before
every shuffle, so even the most frequent phrase does not cause skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from shardlog.llm.arrays import run_start_mask, hash_strings, rebatch_by_key

FANOUT = 1024
PHRASES_PER_BUCKET = 200_000

# ``phrases`` is newline-delimited.
PACKED_COUNTS_SCHEMA = (
    "bucket bigint, lang string, phrases string, counts array<bigint>"
)


def sum_counts(rows: pa.Table) -> pa.Table:
    """Sum the last column, ``count``, grouped by all other columns."""
    totals = rows.group_by(rows.column_names[:-1], use_threads=False).aggregate(
        [("count", "sum")]
    )
    return totals.rename_columns({"count_sum": "count"}).select(rows.column_names)


def pack(
    buckets: np.ndarray,
    languages: pa.DictionaryArray,
    phrases: pa.Array,
    counts: np.ndarray,
) -> pa.RecordBatch:
    """Pack phrases and their counts into one :data:`PACKED_COUNTS_SCHEMA` row per bucket and language."""
    order = np.lexsort([languages.indices.to_numpy(), buckets])
    bounds = np.append(
        np.flatnonzero(
            run_start_mask(buckets[order], languages.indices.to_numpy()[order])
        ),
        len(order),
    )
    return pa.record_batch(
        {
            "bucket": buckets[order[bounds[:-1]]],
            "lang": languages.take(order[bounds[:-1]]).dictionary_decode(),
            "phrases": pc.binary_join(
                pa.ListArray.from_arrays(bounds, phrases.take(order)), "\n"
            ),
            "counts": pa.ListArray.from_arrays(bounds, counts[order]),
        }
    )


def aggregate_frequent_phrases(
    packed: DataFrame, n_buckets: int, n_phrases: int, min_count: int
) -> DataFrame:
    """Return ``lang``, ``phrase`` and ``count`` for phrases with a total count of at least ``min_count``.

    ``packed`` must have at most ``n_phrases`` entries across ``n_buckets``, with identical phrases in the same bucket.
    """
    while (n_salts := -(-n_phrases // (n_buckets * PHRASES_PER_BUCKET))) > 1:
        salted = packed.repartition("bucket", pmod(xxhash64("phrases"), lit(n_salts)))
        split_fn = partial(_split_buckets, n_buckets=n_buckets, fanout=FANOUT)
        packed = salted.sortWithinPartitions("bucket").mapInArrow(
            split_fn, PACKED_COUNTS_SCHEMA
        )
        n_buckets = n_buckets * FANOUT
    aggregate_fn = partial(
        _aggregate_sorted_buckets, min_count=min_count, max_rows=PHRASES_PER_BUCKET
    )
    buckets = packed.repartition("bucket").sortWithinPartitions("bucket")
    return buckets.mapInArrow(aggregate_fn, "lang string, phrase string, count bigint")


def _unpack_counts(packed: pa.RecordBatch) -> pa.Table:
    phrases = pc.split_pattern(packed["phrases"], "\n")
    entries = pa.table(
        packed.select(["bucket", "lang"]).take(pc.list_parent_indices(phrases))
    )
    return entries.append_column("phrase", phrases.flatten()).append_column(
        "count", packed["counts"].flatten()
    )


def _split_buckets(
    batches: Iterator[pa.RecordBatch], n_buckets: int, fanout: int
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        buckets, languages, phrases, counts = (
            column.combine_chunks()
            for column in sum_counts(_unpack_counts(batch)).columns
        )
        sub_buckets = (
            hash_strings(phrases) // np.uint64(n_buckets) % np.uint64(fanout)
        ).view(np.int64)
        yield pack(
            buckets.to_numpy() * fanout + sub_buckets,
            languages.dictionary_encode(),
            phrases,
            counts.to_numpy(),
        )


def _aggregate_sorted_buckets(
    batches: Iterator[pa.RecordBatch], min_count: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield the frequent phrases from rows sorted by bucket. Large buckets are aggregated incrementally."""

    def filter_frequent(totals: pa.Table) -> list[pa.RecordBatch]:
        return (
            totals.filter(pc.greater_equal(totals["count"], min_count))
            .drop_columns("bucket")
            .to_batches()
        )

    pending_totals: list[pa.Table] = []
    for packed in filter(len, rebatch_by_key(batches, "bucket", max_rows)):
        if pending_totals and pending_totals[0]["bucket"][0] != packed["bucket"][0]:
            yield from filter_frequent(pending_totals.pop())
        totals = sum_counts(pa.concat_tables([*pending_totals, _unpack_counts(packed)]))
        is_last_bucket = pc.equal(totals["bucket"], packed["bucket"][-1])
        pending_totals = [totals.filter(is_last_bucket)]
        yield from filter_frequent(totals.filter(pc.invert(is_last_bucket)))
    if pending_totals:
        yield from filter_frequent(pending_totals.pop())
