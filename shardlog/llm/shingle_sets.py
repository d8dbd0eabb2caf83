"""Exact shingle sets for a batch of texts, with min-max hash signatures, LSH banding and Jaccard similarity edges."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlog.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    from_bytes,
    concat_ranges,
    mix64,
)
from shardlog.llm.words import TokenizedTexts

MAX_MISS_PROBABILITY = 1e-9
BAND_BUDGET = 128

_PADDING_WORD_CODE = -1


@dataclass(frozen=True)
class ShingleSets:
    """Dictionary-encoded shingle sets. Text ``i`` has the shingle ids ``members[bounds[i]:bounds[i + 1]]``.

    Two shingles have the same id if and only if they consist of the same words.
    """

    members: np.ndarray
    bounds: np.ndarray
    hashes: np.ndarray
    """Hash of each shingle, indexed by id. Unlike the ids, hashes are stable across batches."""

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> ShingleSets:
        """Build each text's set of ``width``-word shingles, ASCII-lowercased.

        A text with at least one word but fewer than ``width`` forms a single shingle.
        """
        words = TokenizedTexts.of(pc.ascii_lower(texts))
        n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
        text_indices = np.repeat(np.arange(words.n_texts), n_windows)
        padded = np.insert(
            words.codes, np.repeat(words.bounds[1:], width), _PADDING_WORD_CODE
        )
        starts = concat_ranges(
            words.bounds[:-1] + width * np.arange(words.n_texts), n_windows
        )
        windows = np.lib.stride_tricks.sliding_window_view(padded, width)[starts]
        encoded = from_bytes(
            windows.ravel(), np.arange(len(starts) + 1) * width
        ).dictionary_encode()

        word_hashes = np.append(words.vocabulary_hashes, np.uint64(0))[padded]
        window_hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            window_hashes = mix64(window_hashes + word_hashes[starts + offset])
        hashes = np.zeros(len(encoded.dictionary), np.uint64)
        hashes[encoded.indices.to_numpy()] = window_hashes

        packed = np.sort(text_indices << 32 | encoded.indices.to_numpy())
        packed = packed[run_start_mask(packed)]
        return cls(
            packed & 0xFFFFFFFF,
            np.searchsorted(packed >> 32, np.arange(words.n_texts + 1)),
            hashes,
        )

    @cached_property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def spanning_links(
        self, start: int, end: int, threshold: Fraction
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the graph linking texts in ``[start, end)`` with Jaccard >= ``threshold``.

        The sets must be non-empty. A pair is compared only if it is not already connected and both texts share
        enough shingles with the rest of the range to reach the threshold.
        """
        _, members, doc_freqs = np.unique(
            self.members[self.bounds[start] : self.bounds[end]],
            return_inverse=True,
            return_counts=True,
        )
        is_shared = doc_freqs[members] > 1
        bounds = lengths_to_offsets(is_shared)[
            self.bounds[start : end + 1] - self.bounds[start]
        ]
        members = members[is_shared]
        n_shared = np.diff(bounds)
        sizes = self.sizes[start:end]

        def meets_threshold(overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (size_sum - overlap) * threshold.numerator
            )

        candidates = np.flatnonzero(meets_threshold(n_shared, sizes + n_shared))
        components = np.arange(end - start)
        in_probe = np.zeros(len(doc_freqs), bool)
        for next_index, probe in enumerate(candidates[:-1].tolist(), 1):
            others = candidates[next_index:][
                components[candidates[next_index:]] != components[probe]
            ]
            others = others[
                meets_threshold(
                    np.minimum(n_shared[others], n_shared[probe]),
                    sizes[others] + sizes[probe],
                )
            ]
            if not len(others):
                continue
            probe_shingles = members[bounds[probe] : bounds[probe + 1]]
            in_probe[probe_shingles] = True
            hits = in_probe[members[concat_ranges(bounds[others], n_shared[others])]]
            in_probe[probe_shingles] = False
            overlaps = np.add.reduceat(
                hits, lengths_to_offsets(n_shared[others])[:-1], dtype=np.int64
            )
            matches = others[meets_threshold(overlaps, sizes[others] + sizes[probe])]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            components[np.isin(components, matched_components)] = components[probe]
            yield from (
                (start + probe, start + other)
                for other in matches[first_indices].tolist()
            )


def compute_min_max_signatures(
    sets: ShingleSets, n_permutations: int, seed: int = 0
) -> np.ndarray:
    """Return each non-empty set's minimum and maximum hash under permutation ``p``, at ``[0, p]`` and ``[1, p]``.

    Two sets match on either value with probability equal to their Jaccard similarity, so each permutation gives two
    unbiased samples for one hash evaluation per shingle. The two are drawn without replacement, so their mean has
    lower variance than that of two minima (Ji et al., "Min-Max Hash for Jaccard Similarity", 2013).
    """
    shingles = (sets.hashes >> np.uint64(32)).astype(np.uint32)[sets.members]
    starts = sets.bounds[:-1][sets.sizes > 0]
    permuted = np.empty_like(shingles)
    signatures = np.empty((2, n_permutations, len(starts)), np.uint32)
    coefficients = np.random.default_rng(seed).integers(
        0, 2**32, (n_permutations, 2), np.uint32
    )
    for (multiplier, addend), minima, maxima in zip(coefficients, *signatures):
        np.add(
            np.multiply(shingles, multiplier | np.uint32(1), out=permuted),
            addend,
            out=permuted,
        )
        np.minimum.reduceat(permuted, starts, out=minima)
        np.maximum.reduceat(permuted, starts, out=maxima)
    return signatures


@dataclass(frozen=True)
class LshBanding:
    """LSH banding with a false negative rate of at most ``MAX_MISS_PROBABILITY`` at a similarity of ``threshold``.

    Each group of ``rows`` permutations gives two bands: its minima and its maxima. When one band does not match,
    the other is more likely to, so they miss fewer pairs than independent bands would.
    """

    threshold: Fraction
    rows: int

    @classmethod
    def affordable(cls, threshold: Fraction, max_rows: int) -> LshBanding:
        """Choose the most rows per band, from 1 to ``max_rows``, that need at most ``BAND_BUDGET`` bands.

        Using fewer rows does not increase the false negative rate.
        """
        rows = 1
        while rows < max_rows and cls(threshold, rows + 1).n_bands <= BAND_BUDGET:
            rows += 1
        return cls(threshold, rows)

    @property
    def n_bands(self) -> int:
        p_band_miss = max(1 - self.threshold**self.rows, MAX_MISS_PROBABILITY)
        return 2 * math.ceil(math.log(MAX_MISS_PROBABILITY, p_band_miss) / 2)

    @property
    def n_permutations(self) -> int:
        return self.n_bands * self.rows // 2

    def buckets(self, sets: ShingleSets) -> np.ndarray:
        """Return the bucket keys, with one row per non-empty set and one column per band."""
        shape = self.n_bands, self.rows, np.count_nonzero(sets.sizes)
        bands = compute_min_max_signatures(sets, self.n_permutations).reshape(shape)
        keys = mix64(np.arange(self.n_bands))[:, None]
        for row in range(self.rows):
            keys = mix64(keys + bands[:, row])
        return keys.T.view(np.int64)
