"""A MinHash index that finds short items contained in long texts.

MinHash estimates Jaccard similarity, which is nearly zero between a short item and a long text that
contains it. As in LSH Ensemble (Zhu et al., 2016), items are therefore partitioned by size, and the
containment threshold is converted for each partition. For the partition of items with up to ``u``
shingles, a text gets one signature per block of ``u`` shingles.

If a text contains a fraction ``t`` of an item's ``q`` shingles, then under one hash function the item's
MinHash equals that of one of the text's blocks with probability at least ``t * q / (q + u - 1)``,
regardless of the text's length or the shingles' positions. Each partition requires as many hash matches
as it can while keeping the false negative probability under ``MISS_PROBABILITY``. Candidates are then
verified against the actual words, so there are no false positives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from shardlog.llm.arrays import lengths_to_offsets, hash_windows, concat_ranges
from shardlog.llm.words import TokenizedTexts

MISS_PROBABILITY = 1e-9

# Signatures are sized so that an item at the threshold is expected to have this many hash matches.
_EXPECTED_HASH_MATCHES = 25
_FILTER_SLOTS_PER_ITEM = 64
_MAX_COLUMN_LENGTH = 64


def normalize_words(texts: pa.Array) -> TokenizedTexts:
    return TokenizedTexts.of(texts).folded(r"[^\p{L}\p{M}\p{N}]+")


def _shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    return set(zip(*(words[offset:] for offset in range(width))))


def _required_hash_matches(n_hashes: int, match_prob: float) -> int:
    """Return the highest match count that ``n_hashes`` trials miss with probability at most ``MISS_PROBABILITY``."""
    pmf = (
        math.comb(n_hashes, n) * match_prob**n * (1 - match_prob) ** (n_hashes - n)
        for n in range(_EXPECTED_HASH_MATCHES)
    )
    return sum(cdf <= MISS_PROBABILITY for cdf in accumulate(pmf))


@dataclass(frozen=True)
class _SizePartition:
    """Items of similar size. Row ``h`` of ``minima`` holds their sorted MinHash values for hash function ``h``."""

    block_size: int
    required: int
    minima: np.ndarray
    items: np.ndarray

    def probe(self, hash_idx: int, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``values`` and the items whose MinHash equals that value."""
        min_hashes = self.minima[hash_idx]
        slot_mask = np.uint32(
            (1 << (len(min_hashes) * _FILTER_SLOTS_PER_ITEM).bit_length()) - 1
        )
        is_occupied = np.zeros(int(slot_mask) + 1, bool)
        is_occupied[min_hashes & slot_mask] = True
        candidates = np.flatnonzero(is_occupied.take(values & slot_mask))
        starts = np.searchsorted(min_hashes, values[candidates])
        counts = np.searchsorted(min_hashes, values[candidates], side="right") - starts
        return (
            np.repeat(candidates, counts),
            self.items[hash_idx, concat_ranges(starts, counts)],
        )


class _ShingleBlocks:
    """Shingle hashes for a chunk of texts, in blocks of any power-of-two size from ``min_block_size`` up."""

    def __init__(self, words: TokenizedTexts, width: int, min_block_size: int):
        n_shingles = np.maximum(words.counts - width + 1, 0)
        self.smallest = min_block_size
        self.n_blocks = -(-n_shingles // min_block_size)
        text_indices = np.repeat(np.arange(words.n_texts), self.n_blocks)
        positions = (
            concat_ranges(np.zeros_like(n_shingles), self.n_blocks) * min_block_size
            + np.arange(min_block_size)[:, None]
        )
        # Pad each text's last block with its last shingle. There is one column per block.
        shingle_indices = words.bounds[text_indices] + np.minimum(
            positions, n_shingles[text_indices] - 1
        )
        self.shingles = hash_windows(words.hashes(), width).astype(np.uint32)[
            shingle_indices
        ]

    def merged(self, block_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start column and text index of each block of ``block_size`` shingles."""
        factor = block_size // self.smallest
        counts = -(-self.n_blocks // factor)
        text_indices = np.repeat(np.arange(len(counts)), counts)
        return (
            lengths_to_offsets(self.n_blocks)[text_indices]
            + concat_ranges(np.zeros_like(counts), counts) * factor,
            text_indices,
        )


class ContainmentIndex:
    """Finds items that have at least a ``threshold`` fraction of their distinct shingles in a text.

    Words are lowercased and compared by their letters and digits only. An item with fewer than
    ``shingle_words`` words is a single shingle, and one with fewer than ``min_words`` never matches.
    """

    def __init__(
        self, items: pa.Array, shingle_words: int, threshold: float, min_words: int = 1
    ):
        self.words = normalize_words(items)
        self.threshold = threshold
        self.widths = np.minimum(self.words.counts, shingle_words) * (
            self.words.counts >= min_words
        )
        hash_params = np.random.default_rng(0).integers(
            0, 2**32, (2, signature_length(threshold)), np.uint32
        )
        self.multipliers = hash_params[0] | np.uint32(1)
        self.addends = hash_params[1]

        items_by_partition = defaultdict(list)
        for item_idx in np.flatnonzero(self.widths):
            block_size = 1 << (len(self._shingles_of(item_idx)) - 1).bit_length()
            items_by_partition[int(self.widths[item_idx]), block_size].append(item_idx)
        word_hashes = self.words.hashes()
        self.partitions: dict[int, list[_SizePartition]] = {}
        for (width, block_size), item_indices in sorted(items_by_partition.items()):
            self.partitions.setdefault(width, []).append(
                self._partition(word_hashes, item_indices, width, block_size)
            )

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, float]]:
        """Yield ``(text index, item index, exact containment)`` for each match, ordered by text and then item."""
        words = normalize_words(texts)
        candidates = [
            pair
            for width in self.partitions
            for pair in self._candidates(words, width).tolist()
        ]
        items_by_text = defaultdict(list)
        for text_idx, item_idx in (
            divmod(pair, self.words.n_texts) for pair in sorted(candidates)
        ):
            items_by_text[text_idx].append(item_idx)
        for text_idx, item_indices in items_by_text.items():
            text_shingles = {
                width: _shingles(words.spelled(text_idx), width)
                for width in set(self.widths[item_indices])
            }
            for item_idx in item_indices:
                item_shingles = self._shingles_of(item_idx)
                containment = len(
                    item_shingles & text_shingles[self.widths[item_idx]]
                ) / len(item_shingles)
                if containment >= self.threshold:
                    yield text_idx, item_idx, containment

    def _shingles_of(self, item_idx: int) -> set[tuple[str, ...]]:
        return _shingles(self.words.spelled(item_idx), self.widths[item_idx])

    def _partition(
        self, word_hashes: np.ndarray, items: Sequence[int], width: int, block_size: int
    ) -> _SizePartition:
        items = np.array(items, np.int32)
        counts = self.words.counts[items] - width + 1
        shingles = hash_windows(word_hashes, width).astype(np.uint32)[
            concat_ranges(self.words.bounds[items], counts)
        ]
        starts = lengths_to_offsets(counts)[:-1]
        signatures = np.stack(
            [np.minimum.reduceat(hashes, starts) for hashes in self._hashed(shingles)]
        )
        order = np.argsort(signatures, axis=1)
        min_shingles = block_size // 2 + 1
        required_matches = _required_hash_matches(
            len(signatures),
            self.threshold * min_shingles / (min_shingles + block_size - 1),
        )
        return _SizePartition(
            block_size,
            required_matches,
            np.take_along_axis(signatures, order, axis=1),
            items[order],
        )

    def _hashed(self, shingles: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the shingle hashes for each hash function. The same buffer is reused on every iteration."""
        buffer = np.empty_like(shingles)
        for multiplier, addend in zip(self.multipliers, self.addends):
            yield np.add(
                np.multiply(shingles, multiplier, out=buffer), addend, out=buffer
            )

    def _candidates(self, words: TokenizedTexts, width: int) -> np.ndarray:
        """Return the pairs with enough hash matches, encoded as ``text_idx * n_items + item_idx``."""
        partitions = self.partitions[width]
        blocks = _ShingleBlocks(
            words, width, min(partitions[0].block_size, _MAX_COLUMN_LENGTH)
        )
        layouts = [blocks.merged(partition.block_size) for partition in partitions]
        matches_by_partition = [[] for _ in partitions]
        for hash_idx, hashes in enumerate(self._hashed(blocks.shingles)):
            min_hashes = hashes.min(axis=0)
            for partition, (starts, text_indices), matches in zip(
                partitions, layouts, matches_by_partition
            ):
                block_indices, item_indices = partition.probe(
                    hash_idx, np.minimum.reduceat(min_hashes, starts)
                )
                matches.append(
                    np.unique(
                        text_indices[block_indices] * self.words.n_texts + item_indices
                    )
                )
        pair_counts = [
            np.unique(np.concatenate(matches), return_counts=True)
            for matches in matches_by_partition
        ]
        return np.concatenate(
            [
                pairs[n >= partition.required]
                for partition, (pairs, n) in zip(partitions, pair_counts)
            ]
        )


def signature_length(threshold: float) -> int:
    """Return the number of hash functions to use.

    An item fills over half a block, so each hash function matches with probability above ``threshold / 3``.
    """
    return math.ceil(3 * _EXPECTED_HASH_MATCHES / threshold)
