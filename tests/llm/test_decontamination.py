"""Test containment search against brute-force intersection of all item-document pairs. All items are synthetic."""

from __future__ import annotations

import random
import unicodedata

import pyarrow as pa
import pytest

from shardlog.llm import queries
from shardlog.llm.containment import ContainmentIndex
from shardlog.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    find_short_items,
    with_excerpts,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, frame


def plain_words(text):
    valid_chars = (
        c
        for c in (text or "").lower()
        if unicodedata.category(c)[0] in "LMN" or c in " \t\n\v\f\r"
    )
    return support.words("".join(valid_chars))


def expected_contamination(texts, items, width=5, threshold=0.8):
    item_words = [plain_words(item) for item in items]
    item_shingles = [
        set(support.windows(words, min(width, len(words)))) for words in item_words
    ]
    for text_index, words in enumerate(map(plain_words, texts)):
        doc_shingles = {
            shingle
            for n in {min(width, len(w)) for w in item_words}
            for shingle in support.windows(words, n)
        }
        scores = [
            len(shingles & doc_shingles) / len(shingles) for shingles in item_shingles
        ]
        yield from (
            (text_index, n, score)
            for n, score in enumerate(scores)
            if item_words[n] and score >= threshold
        )


def make_items_df(spark, rows):
    return support.with_conflicting_columns(
        frame(spark, "item_id bigint, text string", rows)
    )


def test_query_matches_brute_force(spark):
    doc_ids, texts = zip(*support.read_sample_rows("documents", "doc_id", "text"))
    item_ids, items = zip(*support.read_sample_rows("benchmark", "item_id", "text"))
    matches = {doc_id: {} for doc_id in doc_ids}
    for text_index, item_index, containment in expected_contamination(texts, items):
        matches[doc_ids[text_index]][item_ids[item_index]] = containment
    assert any(matches.values())
    assert_rows(
        queries.benchmark_contamination(spark, support.sample_data_dir()),
        [
            (
                doc_id,
                bool(scores),
                len(scores),
                max(scores.values(), default=0.0),
                ",".join(map(str, sorted(scores))),
                0,
            )
            for doc_id, scores in matches.items()
        ],
    )


@pytest.mark.parametrize(("width", "threshold"), [(5, 0.8), (3, 0.5), (8, 1.0)])
def test_finds_full_partial_and_split_matches_across_item_lengths(width, threshold):
    rng = random.Random(width)
    items = [
        generate_text(n, length)
        for n, length in enumerate(
            [3, 5, 6, 9, 13, 20, 21, 36, 37, 68, 69, 150, 700] * 3
        )
    ]
    texts = []
    for n, words in enumerate(map(support.words, items * 4)):
        prefix = words[: round(len(words) * rng.uniform(0.5, 1.2))]
        split = rng.choice([0, len(prefix) // 2])
        segments = [
            generate_text(-n - 100, rng.randrange(50)),
            *prefix[:split],
            generate_text(n + 1000, 900),
            *prefix[split:],
        ]
        texts.append(" ".join(segments))
    matches = list(
        ContainmentIndex(pa.array(items), width, threshold).search(pa.array(texts))
    )
    assert matches == list(expected_contamination(texts, items, width, threshold))
    assert 10 < len(matches) < len(texts)


QUESTION = generate_text(1, 14)
ANSWER = generate_text(2, 30)
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (None, ANSWER),
    (3, None),
    (4, "?!"),
    (5, "Two words"),
]
AT_THRESHOLD, BELOW_THRESHOLD = (" ".join(QUESTION.split()[:n]) for n in (12, 11))
CONTAMINATED_DOCS = [
    (20, f"{generate_text(3, 400_000)} {QUESTION.upper()}, {ANSWER}"),
    (21, AT_THRESHOLD),
    (21, AT_THRESHOLD),
    (None, ANSWER.replace(" ", " |\n")),
    (4, EDGE_CASE_TEXTS[4]),
]
CLEAN_DOCS = [
    (n, text) for n, text in enumerate([*EDGE_CASE_TEXTS, BELOW_THRESHOLD]) if n != 4
]


def test_handles_edge_cases_with_multiple_index_blocks(spark):
    docs_df = make_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS)
    result_df = find_contamination(
        docs_df,
        make_items_df(spark, BENCHMARK_ITEMS),
        max_index_bytes=2000,
        min_item_words=2,
    )
    expected = [
        (20, [None, 1], [1, 1]),
        (21, [1], [0.8]),
        (21, [1], [0.8]),
        (None, [None], [1]),
        (4, [5], [1]),
    ]
    assert_rows(
        result_df.select("doc_id", "matches.item_id", "matches.containment"),
        expected + [(n, [], []) for n, _ in CLEAN_DOCS],
    )


def test_only_contaminated_rows_are_dropped(spark):
    clean_df = drop_contaminated(
        make_documents_df(spark, CONTAMINATED_DOCS + CLEAN_DOCS),
        make_items_df(spark, BENCHMARK_ITEMS),
        min_item_words=2,
    )
    assert_rows(support.select_id_and_text(clean_df), CLEAN_DOCS)


def test_short_items_are_reported_and_do_not_drop_documents(spark):
    items_df = make_items_df(
        spark,
        enumerate(["(A)", "- none of the above -", "one two three four five", None]),
    )
    rows = [(1, "A cat is none of the above."), (2, "One, two, three, four, five!")]
    assert_rows(
        support.select_id_and_text(
            drop_contaminated(make_documents_df(spark, rows), items_df)
        ),
        rows[:1],
    )
    assert_rows(find_short_items(items_df).select("item_id"), [(0,), (1,), (3,)])


def test_excerpts_match_all_long_spans_and_no_short_spans(spark):
    item = generate_text(7, 70)
    long_spans, short_spans = (
        [(n, " ".join(span)) for span in support.windows(item.split(), n)]
        for n in (20, 11)
    )
    items_df = with_excerpts(make_items_df(spark, [(1, item), (2, None)]), run_words=20)
    assert_rows(
        support.select_id_and_text(
            drop_contaminated(
                make_documents_df(spark, long_spans + short_spans), items_df
            )
        ),
        short_spans,
    )


def test_handles_empty_inputs(spark):
    assert_rows(
        find_contamination(
            make_documents_df(spark, []), make_items_df(spark, BENCHMARK_ITEMS)
        ),
        [],
    )
    assert_rows(
        find_contamination(
            make_documents_df(spark, [(1, QUESTION)]), make_items_df(spark, [])
        ),
        [(1, [])],
    )
    assert not list(
        ContainmentIndex(pa.array([""]), 5, 0.8).search(pa.array([QUESTION]))
    )
    assert not list(
        ContainmentIndex(pa.array([QUESTION]), 5, 0.8).search(pa.array([""]))
    )
