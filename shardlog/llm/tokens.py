"""Tokenize texts using a tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

import json
import os
import re
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shardlog.llm.arrays import from_bytes, hash_strings, to_bytes
from shardlog.llm.tasks import prepare_session
from shardlog.llm.words import TokenizedTexts, WordTable

MAX_REMEMBERED_BYTES = 64 << 20

# A plain word is Latin letters with an optional trailing period or comma, so it is already NFC-normalized.
_PLAIN_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
_PLAIN_WORD_PATTERN = rf"^[{_PLAIN_LETTERS}]+[.,]?$"

# Pipeline steps, as serialized in the tokenizer file, of tokenizers that drop whitespace, lowercase and split on punctuation.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORDWISE_SPLIT_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@dataclass(frozen=True)
class Encoding:
    """A broadcast tokenizer definition and its end-of-document token id."""

    definition: Broadcast[str]
    end_id: int
    id_type: np.dtype
    """Little-endian unsigned integer type: 16-bit if every token id fits, otherwise 32-bit."""

    @classmethod
    def from_file(
        cls, spark: SparkSession, path: str, end_token: int | str
    ) -> Encoding:
        """Load a tokenizer file, which only needs to exist on the driver. ``end_token`` is a token id or string."""
        definition = Path(path).read_text(encoding="utf-8")
        vocabulary = Tokenizer.from_str(definition).get_vocab()
        end_id = vocabulary[end_token] if isinstance(end_token, str) else end_token
        id_type = np.dtype(
            "<u2" if max(end_id, *vocabulary.values()) < 1 << 16 else "<u4"
        )
        return cls(
            prepare_session(spark).sparkContext.broadcast(definition), end_id, id_type
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids, with ``end_id`` after each untruncated text, and each text's offsets."""
        data, byte_bounds = _get_encoder(self.definition.value, self.id_type).encode(
            texts
        )
        bounds = byte_bounds // self.id_type.itemsize
        return np.insert(
            data.view(self.id_type), bounds[1:], self.end_id
        ), bounds + np.arange(len(bounds))


def _supports_wordwise_encoding(definition: dict) -> bool:
    """Check whether encoding word by word gives the same ids as encoding the whole text.

    A plain word must also encode as its lowercase stem followed by its trailing punctuation.
    """

    def is_wordwise_safe(added_token: dict) -> bool:
        """Check that an added token can neither span words nor match inside a plain word."""
        return not added_token["normalized"] and not re.search(
            rf"\s|^[{_PLAIN_LETTERS}.,]*$", added_token["content"]
        )

    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and not definition["model"].get("dropout")
        and all(map(is_wordwise_safe, definition["added_tokens"]))
    )


class _Encoder:
    """Caches token ids per distinct word if the tokenizer allows it (10x faster), and otherwise encodes whole texts."""

    def __init__(self, definition: str, id_type: np.dtype):
        self.tokenizer = Tokenizer.from_str(definition)
        self.id_type = id_type
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.remembered = WordTable()
        self.encode = (
            self._by_word
            if _supports_wordwise_encoding(json.loads(definition))
            else self._by_text
        )

    def _by_text(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        return to_bytes(self._ids(texts))

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = TokenizedTexts.of(texts)
        vocabulary = words.vocabulary
        is_plain = pc.match_substring_regex(words.vocabulary, _PLAIN_WORD_PATTERN)
        stems = pc.if_else(
            is_plain, pc.ascii_lower(pc.ascii_rtrim(vocabulary, ".,")), vocabulary
        )
        suffix_masks = pc.make_struct(
            *(pc.and_(is_plain, pc.ends_with(vocabulary, suffix)) for suffix in ".,")
        )
        suffix_ids = pc.case_when(suffix_masks, *self._ids(pa.array([".", ",", ""])))
        data, word_bounds = to_bytes(
            pc.binary_join_element_wise(self._recall(stems), suffix_ids, b"").take(
                words.codes
            )
        )
        return data, word_bounds[words.bounds]

    def _recall(self, words: pa.Array) -> pa.Array:
        cached_ids = self.remembered.get(words, hash_strings(words))
        cache_misses = words.filter(cached_ids.is_null()).dictionary_encode()
        new_ids = self._ids(cache_misses.dictionary)
        if self.remembered.n_bytes > MAX_REMEMBERED_BYTES:
            self.remembered = WordTable()
        self.remembered.add(cache_misses.dictionary, new_ids)
        return pc.replace_with_mask(
            cached_ids, cached_ids.is_null(), new_ids.take(cache_misses.indices)
        )

    def _ids(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, packed into one binary value per text."""
        encoded = (
            self.tokenizer.encode(text, add_special_tokens=False)
            for text in texts.to_numpy(False)
        )
        ids = pa.array(
            (encoding.ids for encoding in encoded),
            pa.list_(pa.from_numpy_dtype(self.id_type)),
        )
        return from_bytes(ids.flatten().to_numpy(), ids.offsets.to_numpy())


_get_encoder = lru_cache(maxsize=1)(_Encoder)
