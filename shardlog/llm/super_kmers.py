"""Map and reduce sides of the shuffle that co-locates identical word windows.

A window's *minimiser* is the smallest hash among its short phrases, so identical windows share a minimiser,
and adjacent windows usually do. A run of windows with the same minimiser, a *super-k-mer*, is shuffled to
that minimiser's bucket as one packed string, so each word is sent about three times rather than once per
window. Within each bucket, windows are sorted by their words to find exact duplicates (Li et al.,
"Memory Efficient Minimum Substring Partitioning", 2013; Deorowicz et al., "KMC 2", 2015).

Two measures limit bucket skew. Duplicates within a chunk are resolved before the shuffle, and known frequent
phrases are never used as minimisers. A *common* window, which contains only frequent phrases, is emitted as its
own row and deduplicated by a later aggregation. Buckets still too large for memory use the same fallback.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from shardlog.llm import arrays
from shardlog.llm.codebook import Codebook, unpack
from shardlog.llm.words import TokenizedTexts

# Each row is a run of windows in one document, beginning at word offset ``start``. REPEATED rows hold
# the number of duplicate windows; the other kinds hold the packed words.
RUNS_SCHEMA = "kind tinyint, n_repeated int, version bigint, doc bigint, start int, bucket int, packed binary"
SUPER_KMER, COMMON, REPEATED = range(3)

_NO_MINIMISER = np.uint64(2**64 - 1)


class _Windows:
    """Sliding windows over document segments. ``rows`` holds each segment's ``doc``, ``version`` and ``start``."""

    def __init__(self, rows: pa.RecordBatch, words: TokenizedTexts, width: int):
        self.codes, self.width = words.codes, width
        self.docs = rows["doc"].to_numpy()
        self.versions = rows["version"].to_numpy()
        self.first_words, self.owners = words.windows(width)
        self.starts = (
            self.first_words
            + (rows["start"].to_numpy() - words.bounds[:-1])[self.owners]
        )

    def judge(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks over the windows: first occurrences, and duplicates at a later position.

        A copy of a first occurrence at the same position, from a duplicate input row, is in neither mask.
        """
        is_first = np.ones(len(self.starts), bool)
        is_duplicate = np.zeros(len(self.starts), bool)
        candidates = self._sharing_a_hash()
        if len(candidates):
            words = sliding_window_view(self.codes, self.width)[
                self.first_words[candidates]
            ]
            window_keys = words.view(f"S{words.itemsize * self.width}").ravel()
            row_indices = self.owners[candidates]
            positions = (
                self.starts[candidates],
                self.versions[row_indices],
                self.docs[row_indices],
            )
            order = np.lexsort((*positions, window_keys))
            is_group_start = arrays.run_start_mask(window_keys[order])
            position_ids = np.cumsum(
                arrays.run_start_mask(*(column[order] for column in positions))
            )
            is_first[candidates[order]] = is_group_start
            is_duplicate[candidates[order]] = position_ids > np.maximum.accumulate(
                position_ids * is_group_start
            )
        return is_first, is_duplicate

    def _sharing_a_hash(self) -> np.ndarray:
        """Return the indices of windows with a non-unique hash. Only these need an exact comparison."""
        hashes = arrays.hash_windows(arrays.mix64(self.codes), self.width)[
            self.first_words
        ]
        sorted_hashes = np.sort(hashes)
        return np.flatnonzero(
            arrays.is_in(hashes, sorted_hashes[~arrays.run_start_mask(sorted_hashes)])
        )

    def runs(
        self, mask: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and length of each run of selected windows with the same segment and ``keys``."""
        run_starts = np.flatnonzero(arrays.run_start_mask(self.owners, mask, *keys))
        lengths = np.diff(run_starts, append=len(mask))
        return run_starts[mask[run_starts]], lengths[mask[run_starts]]

    def repeated_rows(self, is_duplicate: np.ndarray) -> pa.RecordBatch:
        run_starts, lengths = self.runs(is_duplicate)
        return self.rows(REPEATED, run_starts, n_repeated=lengths.astype(np.int32))

    def packed(
        self,
        data: np.ndarray,
        bounds: np.ndarray,
        run_starts: np.ndarray,
        lengths: np.ndarray | int,
    ) -> pa.Array:
        """Slice the words of each run of windows out of the packed byte buffer."""
        start_words = self.first_words[run_starts]
        sizes = bounds[start_words + lengths + self.width - 1] - bounds[start_words]
        return arrays.from_bytes(
            data[arrays.concat_ranges(bounds[start_words], sizes)],
            arrays.lengths_to_offsets(sizes),
        )

    def common_rows(
        self, data: np.ndarray, bounds: np.ndarray, mask: np.ndarray
    ) -> pa.RecordBatch:
        run_starts = np.flatnonzero(mask)
        return self.rows(
            COMMON, run_starts, packed=self.packed(data, bounds, run_starts, 1)
        )

    def rows(
        self, kind: int, run_starts: np.ndarray, **overrides: np.ndarray | pa.Array
    ) -> pa.RecordBatch:
        """Build a ``RUNS_SCHEMA`` row for each of ``run_starts``. By default, rows are hashed across all buckets."""
        docs = self.docs[self.owners[run_starts]]
        versions = self.versions[self.owners[run_starts]]
        starts = self.starts[run_starts]
        columns = {
            "kind": np.full(len(run_starts), kind, np.int8),
            "n_repeated": np.zeros(len(run_starts), np.int32),
            "version": versions,
            "doc": docs,
            "start": starts.astype(np.int32),
            "bucket": (arrays.mix64(docs ^ versions).view(np.int64) ^ starts).astype(
                np.int32
            ),
            "packed": pa.nulls(len(run_starts), pa.binary()),
        }
        return pa.record_batch(columns | overrides)


@dataclass(frozen=True)
class WindowPartitioner:
    """Packs windows and assigns them to buckets. The codebook and frequent phrases only affect performance."""

    window_words: int
    minimiser_words: int
    codebook: Codebook
    frequent_phrases: np.ndarray

    def deal(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Convert batches of ``doc``, ``version``, ``start`` and ``text`` to bucketed ``RUNS_SCHEMA`` rows."""
        for chunk in arrays.chunk_text_batches(batches):
            words = TokenizedTexts.of(chunk["text"])
            windows = _Windows(chunk, words, self.window_words)
            is_first, is_duplicate = windows.judge()
            yield windows.repeated_rows(is_duplicate)

            packed_words = self.codebook.pack(words)
            minimisers = self._minimisers(words)[windows.first_words]
            is_common = minimisers == _NO_MINIMISER
            run_starts, lengths = windows.runs(is_first & ~is_common, minimisers)
            packed = windows.packed(*packed_words, run_starts, lengths)
            yield windows.rows(
                SUPER_KMER,
                run_starts,
                packed=packed,
                bucket=minimisers[run_starts].astype(np.int32),
            )
            yield windows.common_rows(*packed_words, is_first & is_common)

    def _minimisers(self, words: TokenizedTexts) -> np.ndarray:
        phrase_hashes = arrays.hash_windows(words.hashes(), self.minimiser_words)
        phrase_hashes[arrays.is_in(phrase_hashes, self.frequent_phrases)] = (
            _NO_MINIMISER
        )
        return arrays.reduce_sliding_windows(
            phrase_hashes, self.window_words - self.minimiser_words + 1, np.minimum
        )


def settle_buckets(
    batches: Iterator[pa.RecordBatch], window_words: int, max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Replace super-k-mers with their runs of duplicate windows, passing other rows through unchanged.

    The input must be sorted by bucket. A bucket with more than ``max_rows`` rows is processed in slices,
    and the first occurrences in each slice are emitted as COMMON rows.
    """
    oversized_buckets = []
    for batch in arrays.rebatch_by_key(batches, "bucket", max_rows):
        buckets = batch["bucket"].to_numpy()
        is_super_kmer = batch["kind"].to_numpy() == SUPER_KMER
        yield batch.filter(~is_super_kmer)
        if np.count_nonzero(buckets == buckets[-1]) > max_rows:
            oversized_buckets = [*oversized_buckets[-1:], buckets[-1]]
        is_oversized = np.isin(buckets, oversized_buckets)
        is_bucket_start = arrays.run_start_mask(buckets)
        # A super-k-mer contains no duplicate windows, so it can be skipped if it is the only row in its bucket.
        is_candidate = is_super_kmer & (
            is_oversized | ~(is_bucket_start & np.roll(is_bucket_start, -1))
        )
        if is_candidate.any():
            words = unpack(batch["packed"].filter(is_candidate))
            windows = _Windows(batch.filter(is_candidate), words, window_words)
            is_first, is_duplicate = windows.judge()
            yield windows.repeated_rows(is_duplicate)
            if is_oversized.any():
                packed_words = arrays.to_bytes(words.vocabulary.take(words.codes))
                yield windows.common_rows(
                    *packed_words, is_first & is_oversized[is_candidate][windows.owners]
                )


def count_phrases(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count phrases of ``width`` words per chunk, yielding the phrase hash as ``value`` and its count as ``n``."""
    for chunk in arrays.chunk_text_batches(batches):
        words = TokenizedTexts.of(chunk["text"])
        first_words, _ = words.windows(width)
        values, counts = np.unique(
            arrays.hash_windows(words.hashes(), width)[first_words], return_counts=True
        )
        yield pa.record_batch({"value": values.view(np.int64), "n": counts})
