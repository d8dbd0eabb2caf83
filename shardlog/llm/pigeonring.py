"""Connect 64-bit fingerprints within a given Hamming distance, using the pigeonring principle.

The bits are arranged in a ring of ``m`` segments. If two fingerprints differ in at most ``d`` bits, there
is a segment from which every chain of ``l`` consecutive segments contains at most ``l * d / m`` differing
bits (Qin and Xiao, "Pigeonring: A Principle for Faster Thresholded Similarity Search", 2018).
For short chains that budget is zero, so their bits serve as a bucket key. The longer chains prune a
bucket's candidate pairs, and only the remaining pairs get the full Hamming distance check.

Oversized buckets are split recursively rather than compared. Their members can differ only outside the key,
so those bits form a smaller ring, which the same principle partitions into smaller buckets. No match is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import accumulate
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, lit

from shardlog.llm.arrays import mix64, rebatch_by_key
from shardlog.llm.tasks import prepare_session
from shardlog.operators.frames import union_all
from shardlog.workspace import ScratchMaterializer

MAX_BUCKET_SIZE = 2048

_ALL_BITS = -1
_BUCKETED_SCHEMA = (
    "bucket bigint, fingerprint bigint, ring bigint, first_segment int, unkeyed bigint"
)


@lru_cache(maxsize=4096)
def _chain_masks(ring: int, n_segments: int) -> np.ndarray:
    """Return the bitmask of each segment chain over the set bits of ``ring``, indexed by ``[first_segment, length - 1]``."""
    bits = [1 << position for position in range(64) if ring >> position & 1]
    segments = [
        sum(bits[i * len(bits) // n_segments : (i + 1) * len(bits) // n_segments])
        for i in range(n_segments)
    ]
    return np.array(
        [list(accumulate(segments[i:] + segments[:i], or_)) for i in range(n_segments)],
        np.uint64,
    )


def _column_as_uint64(batch: pa.RecordBatch, name: str) -> np.ndarray:
    return batch[name].to_numpy().view(np.uint64)


def _merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union the sets of each pair in place. On entry and exit, ``roots`` maps each index to its set's smallest member."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


@dataclass(frozen=True)
class Pigeonring:
    """Similarity search for fingerprints that differ in at most ``max_distance`` bits."""

    max_distance: int
    max_bucket_size: int = MAX_BUCKET_SIZE

    def __post_init__(self) -> None:
        if not 0 <= self.max_distance <= 7:
            raise ValueError(
                "max_distance must be from 0 to 7; beyond that, 64 bits give no selective key"
            )

    @property
    def n_segments(self) -> int:
        """The minimum number of segments for which a two-segment chain must match exactly."""
        return 2 * self.max_distance + 1

    @property
    def budgets(self) -> list[int]:
        """The maximum number of differing bits for each chain length, starting at one segment."""
        return [
            length * self.max_distance // self.n_segments
            for length in range(1, self.n_segments + 1)
        ]

    def links(
        self, fingerprints: DataFrame, materializer: ScratchMaterializer
    ) -> DataFrame:
        """Return edges between distinct ``fingerprint`` values that give the same components as all matching pairs.

        Each bucket yields a spanning forest, so there are fewer edges than bucket entries. ``materializer``
        stores the entries and must stay open until the result has been read.
        """
        prepare_session(fingerprints.sparkSession)
        pending = fingerprints.select(
            "fingerprint", lit(_ALL_BITS).cast("bigint").alias("ring")
        )
        # A ring needs at least one bit per segment. A bucket with fewer non-key bits is necessarily small.
        is_oversized = (count("*") > self.max_bucket_size) & (
            F.min(bit_count("unkeyed")) >= self.n_segments
        )
        finalized = []
        while True:
            bucketed = materializer(pending.mapInArrow(self._deal, _BUCKETED_SCHEMA))
            oversized = materializer(
                bucketed.groupBy("bucket")
                .agg(is_oversized.alias("crowded"))
                .where("crowded")
            )
            if oversized.isEmpty():
                break
            finalized.append(bucketed.join(oversized, "bucket", "anti"))
            pending = bucketed.join(oversized, "bucket", "semi").selectExpr(
                "fingerprint", "unkeyed as ring"
            )
        buckets = (
            union_all(*finalized, bucketed)
            .drop("unkeyed")
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        return buckets.mapInArrow(self._link, "one bigint, other bigint")

    def _masks(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the chain masks of the batch's distinct rings, and each row's index into them."""
        rings, ring_indices = np.unique(
            _column_as_uint64(batch, "ring"), return_inverse=True
        )
        return (
            np.stack([_chain_masks(ring, self.n_segments) for ring in rings.tolist()]),
            ring_indices,
        )

    def _deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Assign each fingerprint to one bucket per starting segment."""
        key_length = self.budgets.count(0)
        for batch in filter(len, batches):
            fingerprints = _column_as_uint64(batch, "fingerprint")
            rings = _column_as_uint64(batch, "ring")
            masks, ring_indices = self._masks(batch)
            for first_segment in range(self.n_segments):
                non_key_bits = (
                    rings & ~masks[ring_indices, first_segment, key_length - 1]
                )
                bucket = mix64(
                    mix64(mix64(rings) + non_key_bits) + (fingerprints & ~non_key_bits)
                )
                yield pa.record_batch(
                    {
                        "bucket": bucket.view(np.int64),
                        "fingerprint": batch["fingerprint"],
                        "ring": batch["ring"],
                        "first_segment": np.full(len(batch), first_segment, np.int32),
                        "unkeyed": non_key_bits.view(np.int64),
                    }
                )

    def _link(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "bucket"):
            roots = np.arange(len(batch))
            for left, right in self._near_pairs(batch):
                _merge(roots, left, right)
            non_roots = np.flatnonzero(roots != np.arange(len(batch)))
            fingerprints = batch["fingerprint"]
            yield pa.record_batch(
                {
                    "one": fingerprints.take(non_roots),
                    "other": fingerprints.take(roots[non_roots]),
                }
            )

    def _near_pairs(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of matching pairs, comparing rows at increasing offsets, vectorized across all buckets."""
        buckets = batch["bucket"].to_numpy()
        fingerprints = _column_as_uint64(batch, "fingerprint")
        masks, ring_indices = self._masks(batch)
        chains = masks[ring_indices, batch["first_segment"].to_numpy()]
        chain_filters = [
            (chains[:, i], budget)
            for i, budget in enumerate(self.budgets[:-1])
            if budget
        ]
        bucket_ends = np.searchsorted(buckets, buckets, side="right")
        rows, offset = np.arange(len(batch)), 1
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            left = rows
            diff_bits = fingerprints[rows] ^ fingerprints[rows + offset]
            for chain, budget in chain_filters:
                within_budget = np.bitwise_count(diff_bits & chain[left]) <= budget
                left = left[within_budget]
                diff_bits = diff_bits[within_budget]
            matches = left[np.bitwise_count(diff_bits) <= self.max_distance]
            yield matches, matches + offset
            offset += 1
