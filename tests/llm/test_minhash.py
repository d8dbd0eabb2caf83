"""Test min-max signatures and near-duplicate groups against all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import duckdb
import pyarrow as pa
import pytest

from shardlog.llm import minhash, queries, queries_sql
from shardlog.llm.minhash import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from shardlog.llm.shingle_sets import (
    LshBanding,
    ShingleSets,
    compute_min_max_signatures,
)
from tests.llm import support
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    components,
    make_documents_df,
    generate_text,
)
from tests.support import assert_rows, assert_same_rows, collect_tuples


def shingles(text, width):
    words = support.words((text or "").encode().lower().decode())
    return set(support.windows(words, min(width, len(words)))) if words else set()


def groups(rows, width=5, percent=85):
    shingle_sets = [shingles(text, width) for _, text in rows]
    component_ids = {}

    def is_similar(left, right):
        if (
            not left
            or not right
            or 100 * min(len(left), len(right)) < percent * max(len(left), len(right))
        ):
            return False
        n_common = len(left & right)
        return 100 * n_common >= percent * (len(left) + len(right) - n_common)

    indices = range(len(rows))
    roots = components(
        indices,
        (
            pair
            for pair in combinations(indices, 2)
            if is_similar(shingle_sets[pair[0]], shingle_sets[pair[1]])
        ),
    )
    for doc_id, index in sorted(
        (row[0], index) for index, row in enumerate(rows) if row[0] is not None
    ):
        component_ids.setdefault(roots[index], doc_id)
    return [
        (doc_id, len(shingle_sets[index]), component_ids.get(roots[index]))
        for index, (doc_id, _) in enumerate(rows)
    ]


def numbered_words(prefix, start, end):
    return " ".join(f"{prefix}{n}" for n in range(start, end))


@pytest.fixture
def meetings(monkeypatch):
    """Record the number of documents per comparison group at each step of the LSH search."""
    group_sizes = []
    original_meet = minhash._LshSearch._meet

    def record_group_sizes(search, assignments_df, texts):
        group_sizes.append(
            [
                size
                for _, size in collect_tuples(assignments_df.groupBy("meeting").count())
            ]
        )
        return original_meet(search, assignments_df, texts)

    monkeypatch.setattr(minhash._LshSearch, "_meet", record_group_sizes)
    return group_sizes


def test_query_and_sql_match_brute_force(spark):
    expected = [
        (*row, row[0] == row[2])
        for row in groups(support.read_sample_rows("documents", "doc_id", "text"))
    ]
    assert_rows(queries.minhash_groups(spark, support.sample_data_dir()), expected)
    relation = duckdb.read_parquet(f"{support.sample_data_dir()}/documents.parquet")
    assert_same_rows(
        relation.query("documents", queries_sql.MINHASH_GROUPS).fetchall(),
        expected,
        "abcd",
    )


def test_handles_edge_cases_transitive_matches_and_threshold_boundary(spark):
    long_text = generate_text(1, 400_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} more",
        "la " * 9,
        "LA " * 300,
        "la la",
    ]
    texts += [
        numbered_words(prefix, 0, end + 4)
        for prefix, end in [("a", 100), ("a", 85), ("b", 100), ("b", 84)]
    ]
    rows = list(
        enumerate(
            [*texts, *(numbered_words("c", 6 * n, 6 * n + 100) for n in range(9))], -3
        )
    )
    rows += [
        rows[4],
        (None, "ONE"),
        (None, generate_text(3, 50)),
        (5, generate_text(4, 50)),
        (2**63 - 1, generate_text(3, 50)),
    ]
    assert_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(threshold=0.85)
        ),
        groups(rows),
    )


def test_empty_input_returns_no_groups(spark):
    assert_rows(find_near_duplicate_groups(make_documents_df(spark, [])), [])
    assert_rows(
        support.select_id_and_text(drop_near_duplicates(make_documents_df(spark, []))),
        [],
    )


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    first, second, third = (generate_text(seed, 100) for seed in range(3))
    expected = [
        (1, f"{first} more"),
        (7, second),
        (None, third),
        (7, "short"),
        (8, None),
        (8, None),
        (9, " "),
    ]
    duplicates = [
        (2, first),
        (2, first),
        (None, first.upper()),
        (7, second),
        (None, third),
        (10, "SHORT"),
    ]
    assert_rows(
        support.select_id_and_text(
            drop_near_duplicates(make_documents_df(spark, duplicates + expected))
        ),
        expected,
    )


@pytest.mark.parametrize(
    ("percent", "rows"), [(100, 5), (85, 5), (80, 5), (50, 2), (30, 1), (1, 1)]
)
def test_low_threshold_uses_shorter_bands_with_same_false_negative_bound(percent, rows):
    banding = LshBanding.affordable(Fraction(percent, 100), max_rows=5)
    assert (
        banding.rows == rows
        and (1 - (percent / 100) ** rows) ** banding.n_bands <= 1e-9
    )


def test_small_blocks_miss_no_matches_among_edited_variants(spark, meetings):
    rng = random.Random(0)

    def generate_variant():
        edit_positions = rng.sample(range(0, 60, 3), rng.randint(3, 6))
        return " ".join(f"w{n}" + "x" * (n in edit_positions) for n in range(60))

    rows = [(n, generate_variant()) for n in range(400)]
    expected = groups(rows, width=2, percent=90)
    assert 50 < len({row[2] for row in expected}) < 350
    assert_rows(
        find_near_duplicate_groups(
            make_documents_df(spark, rows), SimilarityConfig(2, 0.9), block_bytes=20_000
        ),
        expected,
    )
    assert len(meetings) == 2 and max(meetings[1]) < 100


def test_duplicates_and_shared_passage_have_bounded_fanout(spark, meetings):
    passage = generate_text(0, 120)
    original = generate_text(1, 200)
    rows = [(n, f"{passage} {numbered_words(f'{n}-', 0, 12)}") for n in range(1500)]
    rows += [(n, f"{original} {n}") for n in range(2000, 3500)] + [
        (2000, f"{original} 2000")
    ] * 1500
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows),
        SimilarityConfig(threshold=0.85),
        block_bytes=50_000,
    )
    assert_rows(
        groups_df.select("doc_id", "component_id"), [(n, min(n, 2000)) for n, _ in rows]
    )
    assert len(meetings) == 1 and sum(meetings[0]) < 2 * 3000 and max(meetings[0]) < 100


def test_min_max_hash_is_unbiased_with_lower_variance_than_two_minhashes():
    shingle_sets = ShingleSets.of(pa.array(["a b c", "b c d"]), 1)
    signatures = compute_min_max_signatures(shingle_sets, 20_000)
    collisions = signatures[..., 0] == signatures[..., 1]
    assert collisions.mean(axis=1) == pytest.approx([0.5, 0.5], abs=0.015)
    assert (
        collisions.mean(axis=0).var()
        < 0.75 * collisions[0].reshape(2, -1).mean(axis=0).var()
    )


def test_pairs_at_threshold_have_expected_bucket_collision_rate():
    texts = [numbered_words(f"{n}-", 0, size) for n in range(2000) for size in (17, 20)]
    bucket_keys = LshBanding(Fraction(17, 20), rows=5).buckets(
        ShingleSets.of(pa.array(texts), 1)
    )
    collisions = bucket_keys[::2] == bucket_keys[1::2]
    assert (
        collisions.mean() == pytest.approx(0.85**5, abs=0.01)
        and collisions.any(axis=1).all()
    )
    assert collisions.sum(axis=1).var() < 1.1 * bucket_keys.shape[1] * 0.85**5 * (
        1 - 0.85**5
    )
