"""Test substring deduplication against a single-pass reference that tracks all windows in a set."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from shardlog.llm import arrays, queries, queries_sql
from shardlog.llm.codebook import Codebook
from shardlog.llm.substrings import drop_repeated_substrings, trim_repeated_substrings
from shardlog.llm.super_kmers import (
    COMMON,
    REPEATED,
    SUPER_KMER,
    WindowPartitioner,
    count_phrases,
    settle_buckets,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, assert_same_rows, collect_tuples


def expected_retained_words(rows, width):
    seen, retained = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        words, removed = support.words(text), set()
        for start, window in enumerate(support.windows(words, width)):
            if window in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        retained[doc_id, text] = [
            word for position, word in enumerate(words) if position not in removed
        ]
    return retained


def test_query_matches_brute_force_and_sql(spark):
    expected = [
        (
            doc_id,
            n := len(support.words(text)),
            n - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for (doc_id, text), retained in expected_retained_words(
            support.read_sample_rows("documents", "doc_id", "text"), 20
        ).items()
    ]
    assert_rows(queries.repeated_substrings(spark, support.sample_data_dir()), expected)
    docs = duckdb.read_parquet(f"{support.sample_data_dir()}/documents.parquet")
    assert_same_rows(
        docs.query("documents", queries_sql.REPEATED_SUBSTRINGS).fetchall(),
        expected,
        "abcd",
    )


@pytest.mark.parametrize(("width", "minimiser_words"), [(20, 4), (6, 9)])
def test_handles_edge_cases_frequent_passages_and_small_vocabularies(
    spark, width, minimiser_words
):
    rng = random.Random(width)
    footer = generate_text(0, 45)
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 300,
        generate_text(1, 19),
        generate_text(1, 19),
        generate_text(2, 20),
        generate_text(2, 20),
    ]
    texts += [
        f"{generate_text(n, 30)}\n{footer}\n{generate_text(-n, n % 25)}"
        for n in range(10, 70)
    ] + [generate_text(3, 60)] * 40
    texts += [" ".join(rng.choices("ab", k=150)) for _ in range(20)]
    texts += [f"{generate_text(4, 15_000 * width)} {generate_text(4, 500)}"]
    rng.shuffle(texts)
    rows = [*enumerate(texts, -5)]
    rows += [*rows[::9], (None, footer)]
    expected = expected_retained_words(rows, width)
    trimmed_df = trim_repeated_substrings(
        make_documents_df(spark, rows), width, minimiser_words
    )
    actual = collect_tuples(
        trimmed_df.select("document.doc_id", "document.text", "kept_text", "n_removed")
    )
    assert Counter(row[:2] for row in actual) == Counter(rows)
    for doc_id, text, kept_text, n_removed in actual:
        assert support.words(kept_text) == expected[doc_id, text]
        assert n_removed == len(support.words(text)) - len(expected[doc_id, text])
        assert n_removed or kept_text == text


def test_oversized_buckets_are_deduplicated_exactly(spark, settings, monkeypatch):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    monkeypatch.setattr("shardlog.llm.substrings.MAX_BUCKET_ROWS", 9)
    monkeypatch.setattr("shardlog.llm.substrings.FREQUENT_IN_SAMPLE", 10**9)
    rng = random.Random(0)
    rows = [(n * 37 % 101, " ".join(rng.choices("abcde", k=40))) for n in range(101)]
    trimmed_df = trim_repeated_substrings(
        make_documents_df(spark, rows), window_words=6, minimiser_words=2
    )
    expected = [
        (doc_id, " ".join(retained))
        for (doc_id, _), retained in expected_retained_words(rows, 6).items()
    ]
    assert_rows(trimmed_df.select("document.doc_id", "kept_text"), expected)


def test_preserves_whitespace_and_columns_and_drops_fully_duplicated_documents(spark):
    rows = [
        (1, " a b  c\n"),
        (2, "x\ty\na b c\nz\n\nend"),
        (3, "a b c"),
        (4, None),
        (5, "p q r"),
        (5, "p  q r"),
    ]
    actual = sorted(
        collect_tuples(
            support.select_id_and_text(
                drop_repeated_substrings(make_documents_df(spark, rows), window_words=3)
            )
        )
    )
    assert actual[:3] == [(1, " a b  c\n"), (2, "x\ty\nz\n\nend"), (4, None)]
    assert actual[3:] in ([rows[4]], [rows[5]])


def test_empty_input_returns_no_rows(spark):
    assert_rows(trim_repeated_substrings(make_documents_df(spark, [])), [])


def simulate_map_output(texts, frequent_hashes=()):
    """Return the map-side shuffle output as if each text were processed by a separate task."""
    partitioner = WindowPartitioner(
        20,
        4,
        Codebook(pa.array(["ta", "ri"])),
        np.array(frequent_hashes, np.int64).view(np.uint64),
    )
    batches = [
        pa.record_batch({"doc": [n], "version": [0], "start": [0], "text": [t]})
        for n, t in enumerate(texts)
    ]
    return pa.concat_batches(list(partitioner.deal(batches)))


def test_consecutive_windows_are_grouped_into_super_kmers():
    assert 7 < (5000 - 19) / len(simulate_map_output([generate_text(1, 5000)])) < 11


def test_frequent_line_does_not_cause_bucket_skew():
    line = generate_text(0, 22)
    texts = [
        f"{generate_text(n, 40)} {line} {generate_text(-n - 1000, 40)}"
        for n in range(1, 100)
    ]
    (phrases,) = count_phrases([pa.record_batch({"text": [line]})], 4)

    def max_bucket_size(batch):
        return max(Counter(row["bucket"] for row in batch.to_pylist()).values())

    skew_aware_output = simulate_map_output(texts, phrases["value"].to_pylist())
    assert (
        max_bucket_size(simulate_map_output(texts))
        >= 99
        > 10
        > max_bucket_size(skew_aware_output)
    )
    assert Counter(skew_aware_output["kind"].to_pylist())[COMMON] == 3 * 99


def test_hash_collisions_are_not_treated_as_duplicates(monkeypatch):
    monkeypatch.setattr(
        arrays,
        "hash_windows",
        lambda hashes, width: np.zeros(len(hashes) - width + 1, np.uint64),
    )
    map_output = simulate_map_output(
        [generate_text(1, 60), generate_text(2, 60), generate_text(1, 25)]
    )
    assert set(map_output["kind"].to_pylist()) == {SUPER_KMER}
    reduce_output = pa.concat_batches(
        list(settle_buckets([map_output], 20, 100))
    ).select(["kind", "doc", "start", "n_repeated"])
    assert [tuple(row.values()) for row in reduce_output.to_pylist()] == [
        (REPEATED, 2, 0, 6)
    ]
