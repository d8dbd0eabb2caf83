"""Encode word sequences as compact byte strings that are equal if and only if the sequences are equal.

A word in the codebook is encoded as a lead byte from 33 to 127 and up to two continuation bytes from 128 up, with the
shortest codes for the most frequent words. Any other word is stored as a literal between two spaces, which no word
contains. The choice of codebook therefore affects only the compression ratio.
"""

from __future__ import annotations

from itertools import chain, islice, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shardlog.llm.arrays import from_bytes, to_bytes
from shardlog.llm.words import TokenizedTexts, WordTable

MAX_WORDS = 1 << 18
MAX_WORD_BYTES = 32

_SPACE = 32
_LEAD_BYTES = range(33, 128)
_CONTINUATION_BYTES = range(128, 256)


class Codebook:
    def __init__(self, words: pa.Array):
        """Assign codes to at most ``MAX_WORDS`` distinct words, given in descending order of frequency."""
        codes = chain.from_iterable(
            product(_LEAD_BYTES, *[_CONTINUATION_BYTES] * n_continuations)
            for n_continuations in range(3)
        )
        self._codes = WordTable()
        self._codes.add(
            words, pa.array(map(bytes, islice(codes, len(words))), pa.binary())
        )

    def pack(self, words: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated packed bytes of all words and the offsets that delimit each word."""
        codes = self._codes.get(words.vocabulary, words.vocabulary_hashes)
        literals = pc.binary_join_element_wise("", words.vocabulary, "", " ").cast(
            pa.binary()
        )
        return to_bytes(pc.coalesce(codes, literals).take(words.codes))


def unpack(packed: pa.Array) -> TokenizedTexts:
    """Split packed strings into words. The words stay in their packed form, so no codebook is needed."""
    data, offsets = to_bytes(packed)
    is_space = data == _SPACE
    in_literal = np.logical_xor.accumulate(is_space)
    starts = np.flatnonzero(
        np.where(
            in_literal,
            is_space,
            (data >= _LEAD_BYTES.start) & (data < _LEAD_BYTES.stop),
        )
    )
    encoded = from_bytes(data, np.append(starts, len(data))).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), np.searchsorted(starts, offsets)
    )
