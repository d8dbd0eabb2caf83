"""Surface-level text quality features, scaled to [0, 1] and independent of language and topic."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlog.llm.arrays import run_start_mask, hash_windows, mix64
from shardlog.llm.words import TokenizedTexts

# Each signal is piecewise-linearly encoded between consecutive knots, so a linear model can fit nonlinear effects.
_KNOTS = np.array([0, 0.05, 0.15, 0.3, 0.6, 1])
_MAX_LOG_LENGTH = 12
_DOC_INDEX_SHIFT = np.uint64(40)
_N_SIGNALS = 14

N_FEATURES = _N_SIGNALS * (len(_KNOTS) - 1)


def quality_features(words: TokenizedTexts) -> np.ndarray:
    """Return a vector of ``N_FEATURES`` features for each text, computed from all its words."""
    n_words = np.maximum(words.counts, 1)
    is_consecutive_repeat = ~run_start_mask(words.codes, words.owners)
    counts = [
        *(
            words.totals(mask.to_numpy(zero_copy_only=False))
            for mask in _word_type_masks(words.vocabulary)
        ),
        np.bincount(words.owners[is_consecutive_repeat], minlength=words.n_texts),
        _count_repeated_ngrams(words, 1),
        _count_repeated_ngrams(words, 3),
    ]
    signals = np.column_stack(
        [*(count / n_words for count in counts), np.log(n_words) / _MAX_LOG_LENGTH]
    )
    return np.clip((signals[:, :, None] - _KNOTS[:-1]) / np.diff(_KNOTS), 0, 1).reshape(
        words.n_texts, N_FEATURES
    )


def _word_type_masks(vocabulary: pa.Array) -> list[pa.Array]:
    """Return one boolean mask over the vocabulary per word type, such as alphabetic or title case."""
    trimmed = pc.utf8_trim(vocabulary, ".,;:()\"'“”‘’«»")
    length = pc.utf8_length(trimmed)
    return [
        pc.utf8_is_alpha(trimmed),
        pc.utf8_is_title(trimmed),
        pc.and_(pc.utf8_is_upper(trimmed), pc.greater(length, 1)),
        pc.less_equal(length, 3),
        pc.greater(length, 15),
        pc.not_equal(trimmed, vocabulary),
        pc.match_substring_regex(vocabulary, r"^\PL+$"),
        pc.match_substring_regex(vocabulary, r"[0-9]"),
        pc.match_substring_regex(vocabulary, r"[!?]"),
        pc.match_substring_regex(vocabulary, r"[#*$%&|<>{}\\^~=_]"),
    ]


def _count_repeated_ngrams(words: TokenizedTexts, width: int) -> np.ndarray:
    """Count, for each text, the n-grams of ``width`` words that duplicate an earlier one."""
    positions, doc_indices = words.windows(width)
    ngram_hashes = mix64(hash_windows(mix64(words.codes), width))[positions] >> (
        np.uint64(64) - _DOC_INDEX_SHIFT
    )
    sorted_keys = np.sort(
        doc_indices.astype(np.uint64) << _DOC_INDEX_SHIFT | ngram_hashes
    )
    return np.bincount(
        (sorted_keys[~run_start_mask(sorted_keys)] >> _DOC_INDEX_SHIFT).astype(
            np.int64
        ),
        minlength=words.n_texts,
    )
