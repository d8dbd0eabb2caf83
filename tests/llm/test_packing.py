"""Test bucket boundaries against exhaustive search, and packed batches against their source documents."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shardlog.llm import queries
from shardlog.llm.packing import (
    PackingLimits,
    optimal_boundaries,
    pack_documents,
    padded_batches,
)
from shardlog.llm.tokens import Encoding, tokenizer_file
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.llm.test_tokens import expected_token_ids
from tests.plain import group_by_key
from tests.support import assert_rows, collect_tuples


def total_padding(histogram, boundaries):
    return sum(
        count * (min(b for b in boundaries if b >= length) - length)
        for length, count in histogram.items()
    )


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**9), min_size=1, max_size=9),
    st.integers(1, 5),
)
def test_optimal_boundaries_minimize_padding(histogram, n_buckets):
    *shorter_lengths, max_length = sorted(histogram)
    candidates = (
        [*subset, max_length]
        for n in range(n_buckets)
        for subset in combinations(shorter_lengths, n)
    )
    boundaries = optimal_boundaries(histogram, n_buckets)
    assert boundaries == sorted(set(boundaries)) and len(boundaries) <= n_buckets
    assert total_padding(histogram, boundaries) == min(
        total_padding(histogram, candidate) for candidate in candidates
    )


def test_ties_resolve_to_lower_boundary():
    assert optimal_boundaries({1: 1, 2: 1, 3: 1}, 2) == [1, 3]


def assert_well_packed(sequences, limits):
    histogram = Counter(row.n_tokens for row in sequences)
    boundaries = optimal_boundaries(histogram, limits.n_buckets)
    assert max(histogram) <= limits.max_length
    assert all(
        row.bucket_length == min(b for b in boundaries if b >= row.n_tokens)
        for row in sequences
    )
    assert sum(row.n_padding for row in sequences) == total_padding(
        histogram, boundaries
    )
    batches = group_by_key(sequences, lambda row: row.batch_id)
    partial_batch_buckets = []
    assert sorted(batches) == list(range(len(batches)))
    for batch in batches.values():
        (length,) = {row.bucket_length for row in batch}
        assert sorted(row.slot for row in batch) == list(range(len(batch)))
        assert len(batch) * length <= limits.token_budget
        partial_batch_buckets += [length] * (len(batch) < limits.token_budget // length)
    assert len(partial_batch_buckets) == len(set(partial_batch_buckets))


def test_query_packs_every_token_exactly_once(spark):
    sequences = queries.length_bucket_batches(
        spark, support.sample_data_dir()
    ).collect()
    assert_well_packed(sequences, PackingLimits())
    doc_ids, texts = zip(*support.read_sample_rows("documents", "doc_id", "text"))
    sequences_by_doc = group_by_key(sorted(sequences), lambda row: row.doc_id)
    for doc_id, ids in zip(doc_ids, expected_token_ids(texts)):
        assert (
            b"".join(row.token_bytes for row in sequences_by_doc[doc_id])
            == np.array([*ids[:-1], 49_407], "<u2").tobytes()
        )


def test_packs_edge_cases_and_skewed_lengths_regardless_of_partitioning(
    spark, settings
):
    encoding = Encoding.from_file(spark, tokenizer_file(queries.VOCABULARY), 2)
    limits = PackingLimits(64, 200, 3)
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *(generate_text(n, n) for n in range(40)),
                *["same text"] * 300,
            ]
        )
    ]
    rows += [rows[9], rows[9], (None, "no id"), (None, "nor this one")]
    packed_df = pack_documents(make_documents_df(spark, rows), encoding, limits)
    sequences = packed_df.collect()
    assert_well_packed(sequences, limits)

    expected = Counter(
        (doc_id, *ids[start : start + 64])
        for (doc_id, _), ids in zip(
            rows, expected_token_ids([text for _, text in rows])
        )
        for start in range(0, len(ids), 64)
    )
    actual = Counter()
    for _, width, doc_ids, lengths, data in collect_tuples(
        padded_batches(packed_df, encoding, pad_id=258)
    ):
        for doc_id, length, ids in zip(
            doc_ids, lengths, np.frombuffer(data, "<u2").reshape(-1, width), strict=True
        ):
            assert (ids[length:] == 258).all()
            actual[doc_id, *ids[:length].tolist()] += 1
    assert actual == expected

    settings("spark.sql.shuffle.partitions", 7)
    assert_rows(
        pack_documents(
            make_documents_df(spark, rows[::-1]).coalesce(1), encoding, limits
        ),
        sequences,
    )


def test_distributes_many_duplicate_rows_across_tasks(spark, settings):
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    packed_df = pack_documents(
        make_documents_df(spark, [(1, "same text")] * 9000),
        queries.training_encoding(spark),
    )
    sequences = packed_df.selectExpr("*", "spark_partition_id() as task").collect()
    assert_well_packed(sequences, PackingLimits())
    assert (
        len(sequences) == 9000
        and max(Counter(row.task for row in sequences).values()) < 6000
    )


def test_empty_input_returns_no_batches(spark):
    assert_rows(
        pack_documents(make_documents_df(spark, []), queries.training_encoding(spark)),
        [],
    )


def test_rejects_max_length_above_token_budget():
    with pytest.raises(ValueError, match="max_length"):
        PackingLimits(max_length=100, token_budget=99)
