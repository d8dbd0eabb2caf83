"""Column expressions over documents."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    exp,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    translate,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Language code used when the language is unknown.
UNDETERMINED = "und"

_MAX_DOC_ID = 2**63 - 1


def sanitized_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with null replaced by an empty string."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def split_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def doc_key_columns() -> list[Column]:
    """Return the key columns ``doc`` and ``version``, which identify and order documents despite null or duplicate ids.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as the same document.
    """
    return [
        coalesce(col("doc_id").cast("bigint"), lit(_MAX_DOC_ID)).alias("doc"),
        xxhash64(col("text").cast("string")).alias("version"),
    ]


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. Null ids are in no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))
