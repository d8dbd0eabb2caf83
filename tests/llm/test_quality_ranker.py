"""Test the quality ranker on held-out labels and known pairwise preferences. Low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from shardlog.llm import queries
from shardlog.llm.quality_features import quality_features
from shardlog.llm.quality_ranker import (
    drop_low_quality,
    fit_bradley_terry,
    fit_ranker,
    low_quality_share,
    preferences_from_labels,
    score_documents,
)
from shardlog.llm.sampling import bounded_sample
from shardlog.llm.words import TokenizedTexts
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, frame, collect_tuples, write_parquet_atomically


def make_low_quality_text(seed):
    return generate_text(seed, 80).upper().replace(" ", "!! ")


def make_labels_df(spark, rows):
    return support.with_conflicting_columns(
        frame(spark, "doc_id bigint, quality int", rows)
    )


@pytest.fixture(scope="module")
def ranker(spark):
    rows = [
        (n, generate_text(n, 60 + n * 9) if n % 3 else make_low_quality_text(n))
        for n in range(45)
    ] + [(50, None), (1, generate_text(1, 69))]
    labels = [(n, int(n % 3 > 0)) for n in range(45)] + [
        (1, 1),
        (50, 1),
        (51, 0),
        (None, 0),
        (2, None),
        (4, 7),
    ]
    return fit_ranker(
        make_documents_df(spark, rows),
        preferences_from_labels(make_labels_df(spark, labels)),
    )


def test_query_is_accurate_on_held_out_labels(spark):
    scored_rows = collect_tuples(
        queries.quality_scores(spark, support.sample_data_dir())
    )
    assert sorted(row[:1] for row in scored_rows) == sorted(
        support.read_sample_rows("documents", "doc_id")
    )
    for doc_id, held_out, score, predicted in scored_rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= score <= 1 and predicted == (score >= 0.7)
    labels = dict(support.read_sample_rows("labels", "doc_id", "quality"))
    for label in (0, 1):
        predictions = [
            row[3] for row in scored_rows if row[1] and labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= 0.9 * len(predictions) > 0


def test_recovers_true_weights_from_noisy_preferences():
    rng = np.random.default_rng(0)
    true_weights = np.array([2.0, -1.0, 0.0])
    differences = rng.normal(size=(20_000, 3))
    first_wins = rng.random(20_000) < 1 / (1 + np.exp(-differences @ true_weights))
    assert fit_bradley_terry(
        np.where(first_wins[:, None], differences, -differences)
    ) == pytest.approx(true_weights, abs=0.08)


def make_graded_text(seed, noise):
    """Generate a text ending in ``noise`` symbol tokens. More noise means lower quality."""
    return generate_text(seed, 100) + " #!" * noise


def test_strengths_match_reference_pairwise_gradient_descent(spark):
    texts = [make_graded_text(n, n) for n in range(30)]
    rng = np.random.default_rng(0)
    pairs = {
        tuple(sorted(pair, reverse=n % 7 == 0))
        for n, pair in enumerate(rng.choice(30, (90, 2)).tolist())
    }
    features = np.vstack(
        [quality_features(TokenizedTexts.of(pa.array([text]))) for text in texts]
    )
    differences = np.array(
        [features[winner] - features[loser] for winner, loser in pairs]
    )
    weights = features[0] * 0
    for _ in range(5000):
        weights += (
            differences.T @ (1 / (1 + np.exp(differences @ weights))) - weights
        ) / 100
    docs_df = make_documents_df(spark, enumerate(texts))
    fitted_ranker = fit_ranker(
        docs_df, frame(spark, "winner_id bigint, loser_id bigint", pairs)
    )
    strengths = [
        row[1]
        for row in sorted(collect_tuples(score_documents(docs_df, fitted_ranker, 0.2)))
    ]
    assert strengths == pytest.approx(features @ weights, abs=1 / 500)


@pytest.mark.parametrize("least_noise", [0, 40], ids=["fair corpus", "poor corpus"])
def test_drops_same_fraction_regardless_of_corpus_quality(spark, ranker, least_noise):
    docs_df = make_documents_df(
        spark, [(n, make_graded_text(n, least_noise + n)) for n in range(100)]
    )
    assert 75 <= drop_low_quality(docs_df, ranker, 0.25).count() <= 77


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    def compute_scores(subdir, flipped):
        labels = [
            (n, int((n % 3 > 0) != (flipped and zlib.crc32(b"%d" % n) % 4 == 2)))
            for n in range(40)
        ]
        rows = [(n, make_graded_text(n, 0 if n % 3 else 50)) for n in range(40)]
        write_parquet_atomically(
            tmp_path / subdir / "labels.parquet", "doc_id bigint, quality int", labels
        )
        write_parquet_atomically(
            tmp_path / subdir / "documents.parquet", "doc_id bigint, text string", rows
        )
        return sorted(
            collect_tuples(queries.quality_scores(spark, str(tmp_path / subdir)))
        )

    assert compute_scores("true", flipped=False) == compute_scores(
        "false", flipped=True
    )


def test_drops_low_quality_and_blank_texts_and_preserves_other_rows(spark, ranker):
    good_rows = [
        (1, generate_text(100, 200)),
        (1, generate_text(100, 200)),
        (None, generate_text(101, 90)),
        (2, generate_text(102, 400_000)),
    ]
    bad_rows = [
        (3, make_low_quality_text(103)),
        (None, make_low_quality_text(104)),
        (4, None),
        (5, " \n"),
    ]
    assert_rows(
        support.select_id_and_text(
            drop_low_quality(
                make_documents_df(spark, good_rows + bad_rows), ranker, 0.5
            )
        ),
        good_rows,
    )


@pytest.mark.parametrize("share", [0, 0.3, 1])
def test_threshold_is_exact_quantile_and_keeps_ties(spark, ranker, share):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 30) + " #" * (n % 20) for n in range(60)),
        *[generate_text(0, 30) + " #" * 14] * 30,
    ]
    scored_rows = collect_tuples(
        score_documents(make_documents_df(spark, enumerate(texts)), ranker, share)
    )
    assert sorted(scored_rows)[:3] == [(n, None, 0.0, False) for n in range(3)]
    strengths = [strength for _, strength, _, _ in scored_rows if strength is not None]
    for _, strength, score, is_kept in sorted(scored_rows)[3:]:
        assert (
            is_kept
            == (score >= 0.7)
            == (
                3 + sum(other <= strength for other in strengths)
                > share * len(scored_rows)
            )
        )


@pytest.mark.parametrize("labels", [[], [(1, 1)]], ids=["no labels", "one side only"])
def test_keeps_all_non_blank_texts_without_preference_pairs(spark, labels):
    docs_df = make_documents_df(
        spark, [(1, generate_text(1, 20)), (2, make_low_quality_text(2)), (3, None)]
    )
    labels_df = make_labels_df(spark, labels)
    scored_df = score_documents(
        docs_df,
        fit_ranker(docs_df, preferences_from_labels(labels_df)),
        low_quality_share(labels_df),
    )
    assert_rows(scored_df.select("doc_id", "kept"), [(1, True), (2, True), (3, False)])


def test_empty_input_returns_no_scores(spark, ranker):
    assert_rows(score_documents(make_documents_df(spark, []), ranker, 0.1), [])


def test_sample_is_bounded_per_class_and_independent_of_partitioning(spark):
    df = spark.range(5000).selectExpr(
        "id", "case when id < 7 then 'rare' when id > 99 then 'hot' end as label"
    )
    sampled_rows = collect_tuples(bounded_sample(df, 50, per="label"))
    assert sorted(label for _, label in sampled_rows) == ["hot"] * 50 + ["rare"] * 7
    assert_rows(bounded_sample(df.repartition(5), 50, per="label"), sampled_rows)


def test_duplicate_rows_do_not_affect_sample(spark):
    df = spark.range(200_000).selectExpr("least(id, 300) as id", "'hot' as label")
    sampled_rows = collect_tuples(bounded_sample(df.distinct(), 50, per="label"))
    assert len(sampled_rows) == 50
    assert_rows(bounded_sample(df, 50, per="label"), sampled_rows)
