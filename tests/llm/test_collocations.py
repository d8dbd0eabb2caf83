"""Test phrase counts and scores against brute-force n-gram counting. All texts are synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter

import duckdb
import pyarrow as pa
import pytest

from shardlog.llm import collocations, prefix_free, queries, queries_sql, tallies
from shardlog.llm.collocations import CollocationRules, mine_collocations
from shardlog.llm.prefix_free import PrefixFreeParse
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, windows
from tests.plain import group_by_key
from tests.support import assert_rows, assert_same_rows, frame, collect_tuples


def count_phrases(rows, max_words):
    counts = Counter()
    for lang, text in rows:
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^ \t]+", segment)
            phrases = (
                phrase
                for width in range(1, max_words + 1)
                for phrase in windows(words, width)
            )
            counts.update(
                ("und" if lang is None else lang, phrase) for phrase in phrases
            )
    return counts


def expected_top_collocations(rows, rules=CollocationRules()):
    counts = count_phrases(rows, rules.max_words)
    n_words = Counter()
    subsumed = set()
    scored = []
    candidates = [
        (*key, count)
        for key, count in counts.items()
        if len(key[1]) > 1 and count >= rules.min_count
    ]
    for (lang, phrase), count in counts.items():
        n_words[lang] += count * (len(phrase) == 1)
    for lang, phrase, count in candidates:
        subphrase_keys = [
            (lang, subphrase)
            for width in range(2, len(phrase))
            for subphrase in windows(phrase, width)
        ]
        subsumed.update(
            key
            for key in subphrase_keys
            if 100 * count >= rules.absorbed_percent * counts[key]
        )
    for lang, phrase, count in candidates:
        split_counts = [
            (counts[lang, phrase[:split]], counts[lang, phrase[split:]])
            for split in range(1, len(phrase))
        ]
        score, _, side_counts = min(
            (10**6 * count**2 // (pair[0] * pair[1]), n, pair)
            for n, pair in enumerate(split_counts)
        )
        if (lang, phrase) not in subsumed:
            scored.append(
                (lang, " ".join(phrase), count, *side_counts, n_words[lang], score)
            )
    scored.sort(key=lambda row: (-row[-1], -row[2], row[1].encode()))
    language_groups = group_by_key(scored, lambda row: row[0]).values()
    return [
        (row[0], rank, *row[1:])
        for ranked in language_groups
        for rank, row in enumerate(ranked[: rules.top], 1)
    ]


def make_corpus_df(spark, rows):
    return support.with_conflicting_columns(
        frame(spark, "lang string, text string", rows)
    ).coalesce(3)


def test_query_and_sql_match_brute_force(spark):
    expected = expected_top_collocations(
        support.read_sample_rows("documents", "lang", "text")
    )
    assert_rows(queries.phrase_collocations(spark, support.sample_data_dir()), expected)
    relation = duckdb.read_parquet(f"{support.sample_data_dir()}/documents.parquet")
    assert_same_rows(
        relation.query("documents", queries_sql.PHRASE_COLLOCATIONS).fetchall(),
        expected,
        "abcdefgh",
    )


@pytest.mark.parametrize(
    ("rules", "chunk_words", "sieve_bits", "bucket_words"),
    [
        (CollocationRules(3, 2, 50, 40), 1, 1 << 20, 2000),
        (CollocationRules(5, 3, 80, 500), 4, 64, 10**9),
    ],
)
def test_handles_edge_cases_ties_overlaps_and_saturated_filter(
    spark, monkeypatch, rules, chunk_words, sieve_bits, bucket_words
):
    monkeypatch.setattr(tallies, "FANOUT", 4)
    monkeypatch.setattr(tallies, "PHRASES_PER_BUCKET", bucket_words)
    monkeypatch.setattr(prefix_free, "MAX_SIEVE_BITS", sieve_bits)
    rng = random.Random(0)
    texts = [*EDGE_CASE_TEXTS, "la " * 300, "...", "a.b,c d;e", "\uffff x. 🚚 y. É z"]
    texts += [
        "".join(
            rng.choices(
                ["a ", "B ", "c\t", "é", ".", "\r\n", "! "], [9, 9, 5, 1, 1, 1, 1], k=90
            )
        )
    ] * 2
    rows = [(lang, text) for text in texts for lang in ("en", "en", None, "und", "")]
    rows.append(("fr", generate_text(1, 200_000, "ta ri")))
    assert_rows(
        mine_collocations(make_corpus_df(spark, rows), rules, chunk_words),
        expected_top_collocations(rows, rules),
    )


def test_empty_or_wordless_input_returns_no_phrases(spark):
    for rows in ([], [("en", None), (None, "?")]):
        assert_rows(
            mine_collocations(
                make_corpus_df(spark, rows), CollocationRules(max_words=2)
            ),
            [],
        )


def test_returns_all_phrases_when_top_is_none(spark):
    result_df = mine_collocations(
        make_corpus_df(spark, [("en", "a b. a c")]), CollocationRules(2, 1, top=None)
    )
    assert_rows(
        result_df,
        [("en", None, phrase, 1, 2, 1, 4, 500_000) for phrase in ("a b", "a c")],
    )


def test_dictionary_deduplicates_passage_at_any_offset(spark):
    passage = generate_text(0, 2000)
    rows = [
        ("en", f"{generate_text(n, n)} {passage} {generate_text(-n, 3)}")
        for n in range(1, 51)
    ]
    chunks = collect_tuples(
        PrefixFreeParse(2, 16).dictionary(
            make_corpus_df(spark, rows).select("lang", "text")
        )
    )
    assert sum(n_words * frequency for *_, n_words, frequency in chunks) == sum(
        len(row[1].split()) for row in rows
    )
    assert sum(n_words for *_, n_words, _ in chunks) < 4 * 2000


def test_aggregates_bucket_spanning_multiple_batches():
    def make_batch(bucket, phrases, counts):
        return pa.record_batch(
            {
                "bucket": [bucket],
                "lang": ["en"],
                "phrases": [phrases],
                "counts": [counts],
            }
        )

    batches = [
        *(make_batch(1, f"hot\nrare {n}", [2, 1]) for n in range(9)),
        make_batch(2, "last", [10]),
    ]
    actual = pa.Table.from_batches(
        tallies._aggregate_sorted_buckets(iter(batches), min_count=10, max_rows=2)
    )
    assert actual.to_pydict() == {
        "lang": ["en", "en"],
        "phrase": ["hot", "last"],
        "count": [18, 10],
    }


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**15
    left_count = 3 * 10**15 + 1
    right_count = 3 * 10**15
    rows = [
        ("en", "a b", count, 2),
        ("en", "a", left_count, 1),
        ("en", "b", right_count, 1),
    ]
    frequent_df = frame(
        spark, "lang string, phrase string, count bigint, width int", rows
    )
    assert_rows(
        collocations._score_candidates(
            frequent_df.where("width = 2"), frequent_df
        ).select("score"),
        [(999_999,)],
    )
