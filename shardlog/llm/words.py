"""Tokenize and dictionary-encode a chunk of texts so that each distinct word is processed only once."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlog.llm.arrays import lengths_to_offsets, hash_strings, concat_ranges


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. The words of text ``i`` are ``vocabulary[codes[bounds[i]:bounds[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` on ASCII whitespace. The texts must not be null."""
        tokens = pc.ascii_split_whitespace(texts.cast(pa.string()))
        encoded = tokens.flatten().dictionary_encode()
        tokenized = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(tokens.value_lengths().to_numpy()),
        )
        return tokenized.respelled(tokenized.vocabulary)

    def respelled(self, vocabulary: pa.Array) -> TokenizedTexts:
        """Return a copy with each vocabulary entry replaced, dropping words that become empty."""
        is_empty = pc.equal(vocabulary, "").to_numpy(zero_copy_only=False)
        empty_indices = np.flatnonzero(is_empty[self.codes])
        return TokenizedTexts(
            vocabulary,
            np.delete(self.codes, empty_indices),
            self.bounds - np.searchsorted(empty_indices, self.bounds),
        )

    def folded(self, strip_pattern: str) -> TokenizedTexts:
        """Return a copy with the words lowercased and all matches of ``strip_pattern`` removed."""
        return self.respelled(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), strip_pattern, ""
            )
        )

    @property
    def n_texts(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(self.n_texts), self.counts)

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)

    def spelled(self, text_index: int) -> list[str]:
        codes = self.codes[self.bounds[text_index] : self.bounds[text_index + 1]]
        return self.vocabulary.take(codes).to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return the hash of each word. Unlike dictionary codes, hashes are stable across chunks."""
        return self.vocabulary_hashes[self.codes]

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which has one entry per vocabulary word, over the words of each text."""
        sums = np.zeros(self.n_texts)
        has_words = self.counts > 0
        sums[has_words] = np.add.reduceat(
            values.astype(np.float64)[self.codes], self.bounds[:-1][has_words]
        )
        return sums

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and text index of every sliding window of ``width`` words within a text."""
        n_windows = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], n_windows), np.repeat(
            np.arange(self.n_texts), n_windows
        )


class WordTable:
    """A word-to-bytes lookup table with vectorized reads and inserts, and no Python object per entry."""

    def __init__(self) -> None:
        self._words = pa.array([], pa.string())
        self._values = pa.array([], pa.binary())
        self._sorted_hashes = np.zeros(0, np.uint64)
        self._rows = np.zeros(0, np.int32)

    @property
    def n_bytes(self) -> int:
        return (
            self._words.nbytes
            + self._values.nbytes
            + self._sorted_hashes.nbytes
            + self._rows.nbytes
        )

    def add(self, words: pa.Array, values: pa.Array) -> None:
        hashes = hash_strings(words)
        sort_order = np.argsort(hashes)
        insert_positions = np.searchsorted(self._sorted_hashes, hashes[sort_order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, insert_positions, hashes[sort_order]
        )
        self._rows = np.insert(
            self._rows, insert_positions, sort_order + len(self._words)
        )
        self._words = pa.concat_arrays([self._words, words.cast(pa.string())])
        self._values = pa.concat_arrays([self._values, values])

    def get(self, words: pa.Array, hashes: np.ndarray) -> pa.Array:
        """Look up each word by its hash, returning null on a miss. If two entries collide, one reads as null."""
        if not len(self._words):
            return pa.nulls(len(words), pa.binary())
        sort_order = np.argsort(hashes)
        row_indices = np.empty(len(words), np.int32)
        row_indices[sort_order] = self._rows.take(
            np.searchsorted(self._sorted_hashes, hashes[sort_order]), mode="clip"
        )
        return self._values.take(
            pc.if_else(
                pc.equal(self._words.take(row_indices), words), row_indices, None
            )
        )
