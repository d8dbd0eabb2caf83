"""Test each stage on targeted cases and the full pipeline on the sample tables. Low-quality texts are synthetic."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

import corpus_pipeline
from shardlog.workspace import materialize
from tests.llm import support
from tests.llm.support import make_documents_df, generate_text
from tests.llm.test_tokens import expected_token_ids
from tests.support import assert_rows, frame, collect_tuples, write_parquet_atomically

ITEM = generate_text(1000, 40)
PASSAGE = generate_text(1001, 55)
LONG = generate_text(1002, 60_000)
CLEAN_DOCS = [(n, generate_text(n, 100 + 7 * n)) for n in range(20)] + [
    (20, LONG),
    (None, generate_text(1003, 120)),
]
LOW_QUALITY_DOCS = [
    (n, generate_text(n, 90).replace(" ", "$$$ ")) for n in range(30, 40)
] + [(40, None), (41, "")]
DUPLICATE_DOCS = [
    (50, CLEAN_DOCS[0][1]),
    (51, f"{LONG} more"),
    CLEAN_DOCS[1],
    (None, CLEAN_DOCS[2][1]),
]
SHARED_PASSAGE_DOCS = [
    (60, f"{generate_text(60, 90)}\n{PASSAGE}"),
    (61, f"{PASSAGE}\n{generate_text(61, 90)}"),
]
CONTAMINATED_DOCS = [(70, f"{generate_text(70, 200)} {ITEM}")]


@pytest.fixture
def folder(spark, tmp_path):
    """Write the label and benchmark tables. 30% of the training labels are low quality, matching the test corpus."""
    good_ids, bad_ids = (
        [n for n in ids if zlib.crc32(b"%d" % n) % 4 != 2]
        for ids in (range(21), range(30, 40))
    )
    labels = (
        [(n, 1) for n in good_ids[:14]]
        + [(n, 0) for n in bad_ids[:6]]
        + [(None, 1), (60, None)]
    )
    write_parquet_atomically(
        tmp_path / "labels.parquet", "doc_id bigint, quality int", labels
    )
    write_parquet_atomically(
        tmp_path / "benchmark.parquet",
        "item_id bigint, text string",
        [(1, ITEM), (2, None)],
    )
    return str(tmp_path)


def test_each_stage_removes_only_its_target_cases(spark, folder):
    trimmed_rows = [SHARED_PASSAGE_DOCS[0], (61, generate_text(61, 90))]
    expected = [
        CLEAN_DOCS + rows
        for rows in (
            DUPLICATE_DOCS + SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
            SHARED_PASSAGE_DOCS + CONTAMINATED_DOCS,
            trimmed_rows + CONTAMINATED_DOCS,
            trimmed_rows,
        )
    ]
    docs_df = make_documents_df(
        spark,
        CLEAN_DOCS
        + LOW_QUALITY_DOCS
        + DUPLICATE_DOCS
        + SHARED_PASSAGE_DOCS
        + CONTAMINATED_DOCS,
    )
    for (_, stage), rows in zip(corpus_pipeline.STAGES, expected):
        docs_df = materialize(stage(spark, docs_df, folder))
        assert_rows(support.select_id_and_text(docs_df), rows)

    token_counts_df = (
        corpus_pipeline.pack(spark, docs_df, folder).groupBy("doc_id").sum("n_tokens")
    )
    doc_ids, texts = zip(*expected[-1])
    assert_rows(token_counts_df, zip(doc_ids, map(len, expected_token_ids(texts))))


def test_detects_benchmark_item_truncated_by_passage_deduplication(spark, folder):
    first_half = " ".join(ITEM.split()[:20])
    docs_df = make_documents_df(
        spark,
        [
            (1, f"{generate_text(1, 50)} {first_half}"),
            (2, f"{generate_text(2, 50)} {ITEM}"),
            (3, generate_text(3, 50)),
        ],
    )
    clean_df = corpus_pipeline.decontaminate(
        spark, corpus_pipeline.dedupe_passages(spark, docs_df, folder), folder
    )
    assert_rows(clean_df.select("doc_id"), [(3,)])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_returns_no_rows_for_empty_input(spark, folder, name, stage):
    assert_rows(stage(spark, make_documents_df(spark, []), folder), [])


def test_passage_deduplication_recomputes_n_chars(spark, folder):
    rows = [
        (1, PASSAGE, None, None, None),
        (2, f"{PASSAGE} é", "fr", "web", 999),
        (3, None, None, None, 5),
    ]
    docs_df = frame(
        spark,
        "doc_id bigint, text string, lang string, source string, n_chars bigint",
        rows,
    )
    trimmed_df = corpus_pipeline.dedupe_passages(spark, docs_df, folder)
    assert trimmed_df.dtypes == docs_df.dtypes
    assert_rows(
        trimmed_df,
        [(1, PASSAGE, None, None, len(PASSAGE)), (2, "é", "fr", "web", 1), rows[2]],
    )


def test_full_pipeline_packs_high_quality_documents_without_duplicates(spark):
    packed_rows = collect_tuples(
        corpus_pipeline.run(spark, support.sample_data_dir()).select(
            "doc_id", "token_bytes"
        )
    )
    texts = dict(support.read_sample_rows("documents", "doc_id", "text"))
    retained_texts = [texts[doc_id] for doc_id in {doc_id for doc_id, _ in packed_rows}]
    assert len(set(retained_texts)) == len(retained_texts)
    labels = support.read_sample_rows("labels", "doc_id", "quality")
    retention_rates = [
        np.mean(
            [
                texts[doc_id] in retained_texts
                for doc_id, label in labels
                if label == quality
            ]
        )
        for quality in (0, 1)
    ]
    assert retention_rates[0] < 0.05 and retention_rates[1] > 0.9
