"""Test text signals against reference counts and the label model against known accuracies. Junk texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import col

from shardlog.llm import queries, queries_sql
from shardlog.llm.quality_rules import estimate_accuracies, score_by_rules, vote
from shardlog.llm.text_signals import compute_text_signals
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, assert_same_rows, frame, collect_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def expected_base_stats(doc_id, text):
    words = support.words(text)
    lines = [line for line in (text or "").split("\n") if support.words(line)]
    windows = support.windows(words, 5)
    counts = Counter(windows)
    repeated = {
        start + n
        for start, window in enumerate(windows)
        if counts[window] > 1
        for n in range(5)
    }
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
        failed,
    )


def test_query_matches_sql_and_held_out_labels(spark):
    scored_rows = collect_tuples(
        queries.quality_votes(spark, support.sample_data_dir())
    )
    docs = duckdb.read_parquet(f"{support.sample_data_dir()}/documents.parquet")
    assert_same_rows(
        [row[:7] for row in scored_rows],
        docs.query("documents", queries_sql.QUALITY_BASE).fetchall(),
        BASE_COLUMNS,
    )
    labels = dict(support.read_sample_rows("labels", "doc_id", "quality"))
    agreements = [
        kept == labels[doc_id]
        for doc_id, *_, failed, kept, _ in scored_rows
        if doc_id in labels and not failed
    ]
    assert sum(agreements) >= 0.98 * len(agreements)
    assert not any(failed and kept for *_, failed, kept, _ in scored_rows)


def test_base_stats_match_reference_on_edge_cases(spark):
    phrase, rng = "a b c d e", random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        "x\n\nx\n \n \nx\r\nx",
        "la " * 5,
        "la " * 6,
        "<b>#1</b> & 50%",
        "w" * 1_000_000,
    ]
    texts += [f"{phrase} {generate_text(1, n)} {phrase}" for n in (39, 40)]
    texts += [generate_text(2, 9), generate_text(2, 10), "ab c d e f a bc d e f"]
    texts += [" ".join(rng.choices("abc", k=60)) for _ in range(10)] + [
        f"{generate_text(3, 150_000)} {generate_text(3, 50_000)}"
    ]
    rows = [*enumerate(texts), (3, texts[3]), (None, phrase)]
    assert_rows(
        score_by_rules(make_documents_df(spark, rows)).select(*BASE_COLUMNS),
        [expected_base_stats(*row) for row in rows],
    )


def test_text_signals_plan_has_no_python_udf_or_shuffle(spark):
    plan = support.physical_plan(
        compute_text_signals(
            queries.read_corpus_table(spark, support.sample_data_dir(), "documents")
        )
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_accuracies_are_recovered_without_labels(spark):
    rng = random.Random(0)
    true_accuracies = {
        "sharp": 0.95,
        "fair": 0.8,
        "weak": 0.65,
        "coin": 0.5,
        "also_fair": 0.8,
    }
    vote_rows = [
        tuple(
            0 if rng.random() < 0.3 else label if rng.random() < accuracy else -label
            for accuracy in true_accuracies.values()
        )
        for label in rng.choices([1, -1], k=20_000)
    ]
    votes_df = frame(
        spark, ", ".join(f"{name} int" for name in true_accuracies), vote_rows
    )
    assert estimate_accuracies(votes_df) == pytest.approx(true_accuracies, abs=0.02)


def reference_posteriors(vote_rows):
    """Compute per-document posteriors by expectation-maximisation, with a prior of 7 correct votes in 10 per rule."""
    accuracies = [0.7] * len(vote_rows[0])
    for _ in range(300):
        posteriors = []
        for doc_votes in vote_rows:
            active_votes = [
                (label, accuracy)
                for label, accuracy in zip(doc_votes, accuracies)
                if label
            ]
            good, bad = (
                math.prod(
                    p if label == true_label else 1 - p for label, p in active_votes
                )
                for true_label in (1, -1)
            )
            posteriors.append(good / (good + bad))
        for rule_index, rule_votes in enumerate(zip(*vote_rows)):
            p_correct = [
                p_good if label == 1 else 1 - p_good
                for label, p_good in zip(rule_votes, posteriors)
                if label
            ]
            accuracies[rule_index] = max(
                (sum(p_correct) + 7) / (len(p_correct) + 10), 0.5
            )
    return posteriors


def test_posteriors_and_kept_flags_match_reference_em(spark):
    scored_df = score_by_rules(
        queries.read_corpus_table(spark, support.sample_data_dir(), "documents")
    )
    vote_rows, p_good, failed, kept = zip(
        *collect_tuples(scored_df.select("votes", "p_good", "base_failed", "kept"))
    )
    expected = reference_posteriors(vote_rows)
    assert p_good == pytest.approx(expected, abs=1e-6)
    assert list(kept) == [
        posterior >= 0.5 and not base_failed
        for posterior, base_failed in zip(expected, failed)
    ]


def test_keeps_document_at_posterior_threshold(spark):
    scored_df = score_by_rules(
        make_documents_df(spark, [(1, generate_text(1, 50))]), {"silent": vote()}
    )
    assert_rows(scored_df.select("p_good", "kept"), [(0.5, True)])


def test_noisy_rule_is_outvoted(spark):
    has_many_capitals = col("n_capitals") > 100
    rules = {
        name: vote(good=~has_many_capitals, bad=has_many_capitals)
        for name in ("first", "second", "count")
    }
    rules["noisy"] = vote(bad=col("n_words") % 2 == 0)
    rows = [
        (
            n,
            (
                generate_text(n, 50 + n).upper()
                if n % 5 == 0
                else generate_text(n, 50 + n)
            ),
        )
        for n in range(60)
    ]
    scored_df = score_by_rules(make_documents_df(spark, rows), rules)
    assert_rows(
        scored_df.select("doc_id", "votes.noisy", "kept"),
        [(n, n % 2 - 1, n % 5 != 0) for n in range(60)],
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(score_by_rules(make_documents_df(spark, [])), [])
