"""Represent texts as hashed character n-gram counts, normalized by word count."""

from __future__ import annotations

import copy

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlog.llm.arrays import lengths_to_offsets, concat_ranges, mix64, to_bytes
from shardlog.llm.words import TokenizedTexts

FEATURE_BITS = 16
MAX_NGRAM_LENGTH = 4

# Sentinel feature for an n-gram that would extend past the end of its word. It is never counted, so its weight is zero.
_NULL_CHAR = 0


class CharNgrams:
    """Hashed character 1- to 4-grams for a chunk of texts, lowercased and including word boundaries.

    N-grams are extracted once per distinct word, and a text's linear score is the mean of its words' scores.
    """

    def __init__(self, texts: pa.Array, feature_bits: int = FEATURE_BITS):
        self.words = TokenizedTexts.of(texts).folded(r"^\PL+|[^\pL\pM]+")
        padded_words = pc.binary_join_element_wise("", self.words.vocabulary, "", " ")
        lengths = pc.utf8_length(padded_words).to_numpy()
        self._bounds = lengths_to_offsets(lengths)
        code_points = np.frombuffer(
            to_bytes(padded_words)[0].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        n_remaining = np.repeat(self._bounds[1:], lengths) - np.arange(len(code_points))
        # Row n holds the feature index of the (n + 1)-gram starting at each position.
        self._features = np.empty((MAX_NGRAM_LENGTH, len(code_points)), np.int64)
        hashes = np.zeros(len(code_points), np.uint64)
        for n in range(MAX_NGRAM_LENGTH):
            hashes = mix64(hashes + np.roll(code_points, -n))
            self._features[n] = np.where(
                n < n_remaining, hashes >> np.uint64(64 - feature_bits), _NULL_CHAR
            )

    def only(self, mask: np.ndarray) -> CharNgrams:
        """Return a copy filtered to the texts selected by ``mask``, with unused words dropped from the vocabulary."""
        words = self.words
        lengths = np.diff(self._bounds)
        subset = copy.copy(self)
        codes = words.codes[mask[words.owners]]
        is_used = np.bincount(codes, minlength=len(lengths)) > 0
        subset.words = TokenizedTexts(
            words.vocabulary.filter(is_used),
            lengths_to_offsets(is_used)[codes],
            lengths_to_offsets(words.counts[mask]),
        )
        subset._features, subset._bounds = self._features[
            :, np.repeat(is_used, lengths)
        ], lengths_to_offsets(lengths[is_used])
        return subset

    def vector(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sparse ``(features, values)`` vector for the chunk's words in ``[start, end)``."""
        codes, word_counts = np.unique(self.words.codes[start:end], return_counts=True)
        lengths = self._bounds[codes + 1] - self._bounds[codes]
        ngram_features = self._features[
            :, concat_ranges(self._bounds[codes], lengths)
        ].ravel()
        features, inverse = np.unique(ngram_features, return_inverse=True)
        values = np.bincount(
            inverse, np.tile(np.repeat(word_counts, lengths), MAX_NGRAM_LENGTH)
        ) / (end - start)
        is_valid = features != _NULL_CHAR
        return features[is_valid].astype(np.int32), values[is_valid].astype(np.float32)

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of ``weights`` with each full text's :meth:`vector`, or zero if it has no letters."""
        word_scores = np.add.reduceat(
            weights.take(self._features).sum(axis=0), self._bounds[:-1]
        )
        return self.words.totals(word_scores) / np.maximum(self.words.counts, 1)


def reduce_feature_bits(
    features: np.ndarray, values: np.ndarray, feature_bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a sparse vector's hash width from ``FEATURE_BITS`` to ``feature_bits``, summing colliding features."""
    reduced, inverse = np.unique(
        features >> FEATURE_BITS - feature_bits, return_inverse=True
    )
    return (
        reduced[reduced != _NULL_CHAR],
        np.bincount(inverse, values)[reduced != _NULL_CHAR],
    )
