"""Count the phrases in a corpus using prefix-free parsing, so that repeated text is processed only once.

A window of ``w`` words slides over each text. Wherever its hash is a multiple of a modulus, it ends one
*chunk* and begins the next (Boucher et al., "Prefix-free parsing for building big BWTs", 2019). Boundaries are
content-defined, so a passage produces the same chunks wherever it occurs. The *dictionary* holds each distinct chunk
with its frequency in the parse, and phrases are counted in the dictionary, weighted by those frequencies.

Adjacent chunks overlap by ``w`` words. A chunk *owns* the positions before its last ``w`` words, so every position
has exactly one owner, and a phrase of up to ``w + 1`` words lies entirely in the chunk that owns its start position.

``BREAK_TOKEN`` separates the segments of a text and is a token of its own. Each text ends with ``w`` of them.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from shardlog.llm import tallies
from shardlog.llm.arrays import (
    lengths_to_offsets,
    run_start_mask,
    reduce_sliding_windows,
    from_bytes,
    hash_strings,
    hash_windows,
    concat_ranges,
    mix64,
    chunk_text_batches,
    to_bytes,
)
from shardlog.llm.tasks import prepare_session
from shardlog.llm.words import TokenizedTexts

# Characters that split a text into segments. Phrases never span a delimiter.
SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
BREAK_TOKEN = "."
MEAN_CHUNK_WORDS = 48
MAX_SIEVE_BITS = 1 << 27

_FILTER_BITS_PER_PHRASE = 32
_NORMALIZATION_TABLE = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + SEGMENT_DELIMITERS).encode(),
        (string.ascii_lowercase + BREAK_TOKEN * len(SEGMENT_DELIMITERS)).encode(),
    ),
    np.uint8,
)


@dataclass(frozen=True)
class PrefixFreeParse:
    """A parse whose chunks overlap by ``window`` words and own about ``modulus`` words each."""

    window: int
    modulus: int = MEAN_CHUNK_WORDS

    def __post_init__(self) -> None:
        if self.window < 1 or self.modulus < 1:
            raise ValueError("window and modulus must be positive")

    def dictionary(self, texts: DataFrame) -> DataFrame:
        """Return ``lang``, ``text``, ``n_words`` (owned words) and ``frequency`` for each distinct chunk per language.

        ``texts`` must have non-null ``lang`` and ``text`` columns. Identical chunks are aggregated before the shuffle.
        """
        prepare_session(texts.sparkSession)
        chunks = texts.mapInArrow(
            self._chunks, "lang string, text string, n_words bigint"
        )
        return chunks.groupBy("lang", "text", "n_words").agg(
            count("*").alias("frequency")
        )

    def frequent_phrases(
        self,
        dictionary: DataFrame,
        width: int,
        min_count: int,
        parts: DataFrame | None = None,
    ) -> DataFrame:
        """Return ``lang``, ``phrase`` and the exact ``count`` of ``width``-word phrases occurring at least ``min_count`` times.

        Pass the result for ``width - 1`` as ``parts`` to prune most infrequent phrases before the shuffle.
        """
        if not 1 <= width <= self.window + 1:
            raise ValueError(
                f"chunks that overlap by {self.window} words hold no whole phrases of {width}"
            )
        n_positions = dictionary.agg(F.sum("n_words")).collect()[0][0] or 0
        bloom_filter = None if parts is None else _build_bloom_filter(parts, width - 1)
        count_phrases = partial(
            self._deal, width=width, sieve=bloom_filter, n_buckets=tallies.FANOUT
        )
        return tallies.aggregate_frequent_phrases(
            dictionary.mapInArrow(count_phrases, tallies.PACKED_COUNTS_SCHEMA),
            tallies.FANOUT,
            n_positions,
            min_count,
        )

    def _marked_words(self, texts: pa.Array) -> TokenizedTexts:
        """Tokenize with A-Z lowercased, one ``BREAK_TOKEN`` after each segment and ``window`` of them at the end."""
        data, offsets = to_bytes(texts)
        normalized = pc.replace_substring(
            from_bytes(_NORMALIZATION_TABLE[data], offsets),
            BREAK_TOKEN,
            f" {BREAK_TOKEN} ",
        )
        words = TokenizedTexts.of(
            pc.binary_join_element_wise(normalized, BREAK_TOKEN.encode(), b" ")
        )
        is_word = _is_word(words)
        repeats = (is_word | np.roll(is_word, 1)).astype(np.int64)
        repeats[words.bounds[1:] - 1] += self.window - 1
        return TokenizedTexts(
            words.vocabulary,
            np.repeat(words.codes, repeats),
            lengths_to_offsets(repeats)[words.bounds],
        )

    def _chunks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            words = self._marked_words(batch["text"])
            positions, doc_indices = words.windows(self.window + 1)
            is_trigger = (
                mix64(hash_windows(words.hashes(), self.window))[positions]
                % np.uint64(self.modulus)
                == 0
            )
            boundaries = np.flatnonzero(is_trigger | run_start_mask(doc_indices))
            starts = positions[boundaries]
            n_owned = np.diff(np.append(boundaries, len(positions)))
            chunk_tokens = words.vocabulary.take(
                words.codes[concat_ranges(starts, n_owned + self.window)]
            )
            cumulative_words = lengths_to_offsets(_is_word(words))
            yield pa.record_batch(
                {
                    "lang": batch["lang"].take(doc_indices[boundaries]),
                    "text": pc.binary_join(
                        pa.ListArray.from_arrays(
                            lengths_to_offsets(n_owned + self.window), chunk_tokens
                        ),
                        " ",
                    ),
                    "n_words": cumulative_words[starts + n_owned]
                    - cumulative_words[starts],
                }
            )

    def _deal(
        self,
        batches: Iterator[pa.RecordBatch],
        width: int,
        sieve: Broadcast[np.ndarray] | None,
        n_buckets: int,
    ) -> Iterator[pa.RecordBatch]:
        """Count the phrases each chunk owns, weighted by chunk frequency, and pack the counts into hash buckets."""
        for batch in chunk_text_batches(batches):
            words, languages = (
                TokenizedTexts.of(batch["text"]),
                batch["lang"].dictionary_encode(),
            )
            positions, chunk_indices = words.windows(self.window + 1)
            is_candidate = reduce_sliding_windows(
                _is_word(words), width, np.logical_and
            )[positions]
            if sieve is not None:
                slots = _hash_to_slots(
                    words, languages, width - 1, 64 * len(sieve.value)
                )
                in_filter = (sieve.value[slots >> 6] >> (slots & 63) & 1).astype(bool)
                is_candidate &= in_filter[positions] & in_filter[positions + 1]
            positions, chunk_indices = (
                positions[is_candidate],
                chunk_indices[is_candidate],
            )
            bucket_ids = _hash_to_slots(words, languages, width, n_buckets)[positions]
            keys = {"bucket": bucket_ids, "lang": languages.indices.take(chunk_indices)}
            keys |= {f"word_{n}": words.codes[positions + n] for n in range(width)}
            totals = tallies.sum_counts(
                pa.table({**keys, "count": batch["frequency"].take(chunk_indices)})
            )
            buckets, lang_indices, *codes, counts = (
                column.to_numpy() for column in totals.columns
            )
            phrases = pc.binary_join_element_wise(
                *map(words.vocabulary.take, codes), " "
            )
            yield tallies.pack(
                buckets,
                pa.DictionaryArray.from_arrays(lang_indices, languages.dictionary),
                phrases,
                counts,
            )


def _is_word(words: TokenizedTexts) -> np.ndarray:
    return words.codes != pc.index(words.vocabulary, BREAK_TOKEN).as_py()


def _hash_to_slots(
    words: TokenizedTexts, languages: pa.DictionaryArray, width: int, n_slots: int
) -> np.ndarray:
    """Hash the ``width``-word window at each position into one of ``n_slots``, seeded by the language of its text."""
    seeds = hash_strings(languages.dictionary)[languages.indices.to_numpy()]
    hashes = mix64(hash_windows(words.hashes() ^ seeds[words.owners], width))
    return (hashes % np.uint64(n_slots)).view(np.int64)


def _build_bloom_filter(phrases: DataFrame, width: int) -> Broadcast[np.ndarray]:
    """Build and broadcast a single-hash Bloom filter of ``phrases``, with at most ``MAX_SIEVE_BITS`` bits.

    A saturated filter only produces more false positives.
    """
    n_bits = min(
        1 << (phrases.count() * _FILTER_BITS_PER_PHRASE | 63).bit_length(),
        MAX_SIEVE_BITS,
    )

    def hash_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunk_text_batches(batches):
            slots = _hash_to_slots(
                TokenizedTexts.of(batch["text"]),
                batch["lang"].dictionary_encode(),
                width,
                n_bits,
            )
            yield pa.record_batch({"slot": slots[::width]})

    nonzero_cells = (
        phrases.select("lang", col("phrase").alias("text"))
        .mapInArrow(hash_phrases, "slot bigint")
        .groupBy(expr("int(slot div 64) as cell"))
        .agg(expr("bit_or(shiftleft(1L, int(slot % 64))) as bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(n_bits // 64, np.int64)
    bloom_filter[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return phrases.sparkSession.sparkContext.broadcast(bloom_filter)
