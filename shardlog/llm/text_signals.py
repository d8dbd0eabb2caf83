"""Counts that describe a text, computed row by row with SQL functions alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    get,
    greatest,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
)

from shardlog.llm.columns import WORD_PATTERN, sanitized_text
from shardlog.operators.frames import with_column_once

REPEAT_WINDOW_WORDS = 5

# Signals that count the matches of a pattern. Java's \s is exactly the white space between words.
_COUNT_PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_non_letters": r"[^\p{L}\p{M}\s]",
    "n_capitals": r"\p{Lu}",
    "n_mark_runs": r"[!?#*$%&|<>]{2,}",
    "n_sentence_ends": r"[.!?](?!\S)",
    "n_letterless_words": r"(?<!\S)[^\p{L}\s]++(?!\S)",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """``doc_id`` and these bigints for every row, all zero for a null or empty text.

    ``n_words``, ``n_distinct_words``, ``word_chars`` (the code points in words)
    ``n_lines``         lines, split at line feeds, that have a word
    ``n_dup_lines``     those of them that equal an earlier line
    ``n_repeat_words``  words in five-word windows that the text has twice or more, the first included
    ``n_symbols``, ``n_non_letters``, ``n_capitals``, ``n_mark_runs``, ``n_sentence_ends``, ``n_letterless_words``

    Nothing is shuffled, and the work on a text of n words is at most n log n.
    """
    text = col("text")
    words = col("words")
    lines = col("lines")
    rows = with_column_once(
        docs.select("doc_id", sanitized_text().alias("text")),
        "pieces",
        split(text, r"\s"),
    )
    rows = rows.withColumn("word_chars", length(text) - (size("pieces") - 1))
    rows = with_column_once(rows, "words", array_remove("pieces", ""))
    rows = with_column_once(
        rows,
        "lines",
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    )
    signals = {
        "n_words": size(words),
        "n_distinct_words": size(array_distinct(words)),
        "word_chars": col("word_chars"),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        **{
            name: regexp_count(text, lit(pattern))
            for name, pattern in _COUNT_PATTERNS.items()
        },
    }
    counts = (value.cast("bigint").alias(name) for name, value in signals.items())
    rows = with_column_once(
        rows.select("doc_id", words, *counts), "windows", _windows(words)
    )
    rows = with_column_once(
        rows, "hashes", transform("windows", lambda window: xxhash64(window))
    )
    rows = with_column_once(
        rows, "ordered", _sort_windows_if_repeated(col("hashes"), col("windows"))
    )
    rows = with_column_once(rows, "starts", _find_repeated_starts(col("ordered")))
    return rows.select(
        "doc_id",
        *signals,
        _count_covered_words(col("starts")).cast("bigint").alias("n_repeat_words"),
    )


def _windows(words: Column) -> Column:
    """Each window as a struct of its words."""
    n_windows = greatest(size(words) - REPEAT_WINDOW_WORDS + 1, lit(0))
    return arrays_zip(
        *(F.slice(words, 1 + place, n_windows) for place in range(REPEAT_WINDOW_WORDS))
    )


def _sort_windows_if_repeated(hashes: Column, windows: Column) -> Column:
    """The windows with their starts, equal ones side by side. Null, to save the sort, if all hashes differ."""
    starts = sequence(lit(1), size(hashes))
    placed = arrays_zip(
        hashes.alias("hash"), windows.alias("window"), starts.alias("start")
    )
    return when(size(array_distinct(hashes)) < size(hashes), sort_array(placed))


def _find_repeated_starts(ordered: Column) -> Column:
    def has_twin(entry: Column, place: Column) -> Column:
        def is_twin(other: Column) -> Column:
            return (entry["hash"] == other["hash"]) & (
                entry["window"] == other["window"]
            )

        return is_twin(get(ordered, place - 1)) | is_twin(get(ordered, place + 1))

    return sort_array(F.filter(ordered, has_twin)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Each window covers the words up to the next one's start, or all its own."""
    gains = transform(
        starts,
        lambda start, n: least(get(starts, n + 1) - start, lit(REPEAT_WINDOW_WORDS)),
    )
    return coalesce(aggregate(gains, lit(0), lambda total, gain: total + gain), lit(0))
