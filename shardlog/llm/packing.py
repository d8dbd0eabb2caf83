"""Batch token sequences by length to minimize padding.

Bucket boundaries are the exact optimum for the length histogram of the whole corpus. Texts are encoded
once, and their token ids are shuffled once, into batch order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    isnull,
    lit,
    monotonically_increasing_id,
    row_number,
    rpad,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from shardlog.llm.arrays import from_bytes, concat_ranges, chunk_text_batches
from shardlog.llm.columns import sanitized_text
from shardlog.llm.tokens import Encoding
from shardlog.workspace import materialize

MAX_LENGTH = 1 << 17
MAX_LANES = 1 << 20

_LANES_PER_PARTITION = 8
_ROW_COST_IN_TOKENS = 64
_SHUFFLE_KEY_BITS = 40
_MIN_HOT_KEY_ROWS = 1000


@dataclass(frozen=True)
class PackingLimits:
    max_length: int = 4096
    """Maximum tokens per sequence. Longer documents are split into multiple sequences."""
    token_budget: int = 65_536
    """Maximum tokens per batch, including padding."""
    n_buckets: int = 16

    def __post_init__(self) -> None:
        if self.n_buckets < 1 or not 1 <= self.max_length <= min(
            self.token_budget, MAX_LENGTH
        ):
            raise ValueError(
                f"n_buckets must be positive, and max_length from 1 to token_budget and {MAX_LENGTH}"
            )


def optimal_boundaries(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return at most ``n_buckets`` ascending bucket boundaries that minimize total padding.

    ``histogram`` maps each length to its sequence count, and each sequence is padded up to the next boundary.
    Ties are broken in favor of lower boundaries, comparing from last to first.
    """
    lengths = np.array(sorted(histogram), np.int64)
    cumulative_counts = np.cumsum([0, *(histogram[length] for length in lengths)])
    n_buckets = min(n_buckets, len(lengths))
    # min_cost[k, j] is the minimum padded size of the j shortest lengths in k buckets.
    min_cost = np.full((n_buckets + 1, len(lengths) + 1), np.iinfo(np.int64).max // 2)
    min_cost[0, 0] = 0
    best_start = np.zeros_like(min_cost)
    for end, length in enumerate(lengths, 1):
        candidate_costs = min_cost[:-1, :end] + length * (
            cumulative_counts[end] - cumulative_counts[:end]
        )
        best_start[1:, end] = candidate_costs.argmin(axis=1)
        min_cost[1:, end] = candidate_costs[np.arange(n_buckets), best_start[1:, end]]
    boundaries, end = [], len(lengths)
    for bucket in range(n_buckets, 0, -1):
        boundaries.append(int(lengths[end - 1]))
        end = best_start[bucket, end]
    return boundaries[::-1]


def pack_documents(
    docs: DataFrame,
    encoding: Encoding,
    limits: PackingLimits = PackingLimits(),
    seed: int = 0,
) -> DataFrame:
    """Encode every document and assign all of its tokens to batches. Return one row per sequence.

    ``doc_id``, ``piece_no``    the document id and the zero-based index of the sequence within the document
    ``n_tokens``, ``n_padding`` the sequence length and the padding needed to reach ``bucket_length``
    ``bucket_length``           the padded length of every sequence in the batch
    ``batch_id``, ``slot``      the batch and the position within it, both zero-based and contiguous
    ``token_bytes``             the token ids, stored as ``encoding.id_type``

    A batch has ``token_budget // bucket_length`` sequences; only the last batch of a bucket may have fewer. The
    order within a bucket is pseudorandom and depends only on ``seed`` and the rows, not on their partitioning. The
    exception is a hot key of over a thousand rows with the same id and text, which is salted by input position.

    A null or empty text becomes a sequence of just the end-of-text token. Duplicate rows and rows with null ids are
    packed like any other, each in its own slot. Other columns are ignored, and empty input gives empty output.
    """
    texts = docs.select(col("doc_id").cast("bigint"), sanitized_text().alias("text"))
    encode = partial(_encode_sequences, encoding=encoding, max_length=limits.max_length)
    encoded = texts.mapInArrow(
        encode, "doc_id bigint, piece_no int, n_tokens int, token_bytes binary"
    )
    shuffle_key = shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", "piece_no", "token_bytes"), 64 - _SHUFFLE_KEY_BITS
    )
    sequences = materialize(
        encoded.withColumns(
            {"draw": shuffle_key, "row_no": monotonically_increasing_id()}
        )
    )
    histogram = dict(sequences.groupBy("n_tokens").count().collect())

    # A bucket may hold most of the corpus, so its rows are numbered per lane: a range partition of the shuffle key.
    total_lanes = min(
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        * _LANES_PER_PARTITION,
        MAX_LANES,
    )
    buckets = _build_bucket_table(docs.sparkSession, histogram, limits, total_lanes)
    salted = _salt_hot_keys(
        sequences, max(sum(histogram.values()) // total_lanes, _MIN_HOT_KEY_ROWS)
    )
    with_lanes = salted.join(broadcast(buckets), "n_tokens").withColumn(
        "lane", shiftright(col("draw") * col("n_lanes"), _SHUFFLE_KEY_BITS)
    )
    preceding_rows = F.sum("count").over(
        Window.partitionBy("bucket_length").orderBy("lane")
    ) - col("count")
    lane_offsets = (
        with_lanes.groupBy("bucket_length", "lane")
        .count()
        .select("bucket_length", "lane", preceding_rows.alias("earlier"))
    )
    lane_window = Window.partitionBy("bucket_length", "lane").orderBy(
        "draw", "doc_id", "piece_no", "token_bytes"
    )
    numbered = with_lanes.withColumn("place", row_number().over(lane_window) - 1)
    return numbered.join(broadcast(lane_offsets), ["bucket_length", "lane"]).selectExpr(
        "doc_id",
        "piece_no",
        "n_tokens",
        "bucket_length - n_tokens as n_padding",
        "bucket_length",
        "first_batch + (earlier + place) div batch_size as batch_id",
        "int((earlier + place) % batch_size) as slot",
        "token_bytes",
    )


def padded_batches(
    sequences: DataFrame, encoding: Encoding, pad_id: int = 0
) -> DataFrame:
    """Pad and aggregate the output of :func:`pack_documents` into one row per training batch.

    ``token_bytes`` is a row-major matrix with ``bucket_length`` columns. ``doc_ids`` and ``lengths`` have
    one entry per matrix row.
    """
    row_bytes = col("bucket_length") * encoding.id_type.itemsize
    padding = lit(np.array(pad_id, encoding.id_type).tobytes())
    padded_sequence = struct(
        "slot",
        "doc_id",
        "n_tokens",
        rpad("token_bytes", row_bytes, padding).alias("padded"),
    )
    batches = sequences.groupBy("batch_id", "bucket_length").agg(
        sort_array(collect_list(padded_sequence)).alias("members")
    )
    return batches.select(
        "batch_id",
        "bucket_length",
        col("members.doc_id").alias("doc_ids"),
        col("members.n_tokens").alias("lengths"),
        unhex(
            array_join(transform("members.padded", lambda row: F.hex(row)), "")
        ).alias("token_bytes"),
    )


def _encode_sequences(
    batches: Iterator[pa.RecordBatch], encoding: Encoding, max_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_text_batches(batches):
        token_ids, doc_offsets = encoding.encode(chunk["text"])
        n_pieces = -(-np.diff(doc_offsets) // max_length)
        doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
        piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * max_length, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece_no": piece_indices.astype(np.int32),
                "n_tokens": np.diff(piece_offsets).astype(np.int32),
                "token_bytes": from_bytes(token_ids, piece_offsets),
            }
        )


def _salt_hot_keys(sequences: DataFrame, max_rows_per_key: int) -> DataFrame:
    """Salt each shuffle key (``draw``) with over ``max_rows_per_key`` rows. There are fewer such keys than lanes."""
    hot_keys = materialize(
        sequences.groupBy("draw").count().where(col("count") > max_rows_per_key)
    )
    salted_key = shiftrightunsigned(xxhash64("draw", "row_no"), 64 - _SHUFFLE_KEY_BITS)
    flagged = sequences.join(broadcast(hot_keys), "draw", "left")
    return flagged.withColumn(
        "draw", when(isnull("count"), col("draw")).otherwise(salted_key)
    ).drop("count")


def _build_bucket_table(
    spark: SparkSession,
    histogram: dict[int, int],
    limits: PackingLimits,
    total_lanes: int,
) -> DataFrame:
    """Build the length-to-bucket lookup table, with at most ``max_length`` rows and about ``total_lanes`` lanes."""
    costs = {
        length: count * (length + _ROW_COST_IN_TOKENS)
        for length, count in histogram.items()
    }
    rows, first_batch, previous_boundary = [], 0, 0
    for boundary in optimal_boundaries(histogram, limits.n_buckets):
        lengths = [
            length for length in histogram if previous_boundary < length <= boundary
        ]
        batch_size = limits.token_budget // boundary
        n_lanes = 1 + total_lanes * sum(map(costs.get, lengths)) // sum(costs.values())
        rows += [
            (length, boundary, batch_size, first_batch, n_lanes) for length in lengths
        ]
        first_batch += -(-sum(map(histogram.get, lengths)) // batch_size)
        previous_boundary = boundary
    schema = "n_tokens int, bucket_length int, batch_size bigint, first_batch bigint, n_lanes bigint"
    return spark.createDataFrame(rows, schema)
