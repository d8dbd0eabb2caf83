"""Test held-out accuracy of language identification on the sample tables and on synthetic languages."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shardlog.llm import queries
from shardlog.llm.language import (
    LanguageModel,
    fit_language_model,
    fit_svm,
    identify_languages,
)
from shardlog.llm.letter_grams import CharNgrams
from tests.llm import support
from tests.llm.support import make_documents_df, generate_text
from tests.support import assert_rows, frame, collect_tuples, write_parquet_atomically

# Languages in the same family differ in only one of their eight syllables.
SYLLABLES = {
    "hill": "ka ru mek ti son ga lo vin",
    "dale": "ka ru mek ti son ga lo wyn",
    "bay": "é la pou ci men za fé dio",
    "cape": "é la pou ci men za fé gio",
    "isle": "да ни мо ре ту ка",
}
FAMILIES = {"inland": ["hill", "dale"], "coastal": ["bay", "cape", "unseen"]}


def make_labelled_df(spark, rows):
    return support.with_conflicting_columns(
        frame(spark, "lang string, text string", rows)
    )


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (language, generate_text(n, 60, syllables))
        for language, syllables in SYLLABLES.items()
        for n in range(50)
    ]
    rows += [rows[0]] * 5 + [
        (None, generate_text(0, 9)),
        ("hill", None),
        ("digits", "1 2 3"),
    ]
    return fit_language_model(
        make_labelled_df(spark, rows), FAMILIES, max_docs_per_language=40
    )


def test_query_is_accurate_on_held_out_documents(spark):
    labels = dict(support.read_sample_rows("documents", "doc_id", "lang"))
    predictions = collect_tuples(
        queries.document_languages(spark, support.sample_data_dir())
    )
    assert sorted(row[0] for row in predictions) == sorted(labels)
    assert all(
        row[1] == (zlib.crc32(str(row[0]).encode()) % 3 == 1) and 0 <= row[3] <= 1
        for row in predictions
    )
    for language in set(labels.values()):
        held_out_predictions = [
            row[2] for row in predictions if row[1] and labels[row[0]] == language
        ]
        assert (
            held_out_predictions.count(language) >= 0.95 * len(held_out_predictions) > 0
        )


def test_trains_svms_only_for_family_pairs_and_related_languages(model):
    assert model.families == {
        "coastal": ["bay", "cape"],
        "inland": ["dale", "hill"],
        "like isle": ["isle"],
    }
    assert [scope for scope, _, _ in model.machines] == [
        "",
        "",
        "",
        "coastal",
        "inland",
    ]


def test_distinguishes_closely_related_languages(spark, model):
    cases = [
        (language, generate_text(n, 150, syllables))
        for language, syllables in SYLLABLES.items()
        for n in range(100, 120)
    ]
    predictions_df = identify_languages(
        make_documents_df(spark, enumerate(text for _, text in cases)), model
    )
    assert_rows(
        predictions_df.select("doc_id", "lang_pred"),
        enumerate(language for language, _ in cases),
    )


def test_handles_edge_cases_and_classifies_full_text(spark, model):
    mostly_isle_text = f"{generate_text(1, 20_000, SYLLABLES['bay'])} {generate_text(1, 300_000, SYLLABLES['isle'])}"
    non_alpha_rows = list(enumerate([None, "", " \n", "42 -- 7", "🚚 \u0301"]))
    rows = [(7, mostly_isle_text), *[(None, "ДАНИ, 9 МОРЕ!")] * 2]
    predictions_df = identify_languages(
        make_documents_df(spark, non_alpha_rows + rows), model
    )
    assert_rows(
        predictions_df.selectExpr("doc_id", "family", "lang_pred", "round(score)"),
        [(n, None, "und", 0.0) for n, _ in non_alpha_rows]
        + [(n, "like isle", "isle", 1.0) for n, _ in rows],
    )
    assert_rows(identify_languages(make_documents_df(spark, []), model), [])


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([("en", "word")], ("en", 1.0))]
)
def test_handles_models_with_zero_or_one_language(spark, rows, expected):
    predictions_df = identify_languages(
        make_documents_df(spark, [(1, "text")]),
        fit_language_model(make_labelled_df(spark, rows)),
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [expected])


def test_svm_maximizes_margin():
    points = [(2, 0), (9, -4), (0, 2), (-5, 7)]
    vectors = [(np.array([1, 2]), np.array(point, np.float32)) for point in points]
    assert fit_svm(vectors, [1, 1, -1, -1], n_features=3, cost=100)[
        1:
    ] == pytest.approx([0.5, -0.5], abs=0.02)


def test_svm_matches_projected_gradient_ascent_on_overlapping_classes():
    rng = np.random.default_rng(0)
    labels = rng.choice([1, -1], 120)
    points = rng.normal(size=(120, 6)) + 0.4 * labels[:, None]
    signed_points = points * labels[:, None]
    duals = np.zeros(120)
    for _ in range(50_000):
        duals = np.clip(
            duals + (1 - signed_points @ (duals @ signed_points)) / 300, 0, 0.5
        )
    weights = fit_svm(
        [(np.arange(6), point) for point in points],
        labels.tolist(),
        6,
        cost=0.5,
        tolerance=1e-7,
    )
    assert weights == pytest.approx(duals @ signed_points, abs=1e-4)


def test_predictions_match_reference_one_vs_one_voting(model):
    def predict_one_vs_one(scope, classes, indices, values):
        def margin(label, other):
            return (
                model.machines[scope, label, other][indices] @ values
                if label < other
                else -margin(other, label)
            )

        margins = {
            label: [margin(label, other) for other in classes if other != label]
            for label in classes
        }
        best = max(
            classes,
            key=lambda label: (
                sum(m > 0 for m in margins[label]),
                min(margins[label], default=0),
            ),
        )
        return best, (1 + np.tanh(3 * min(margins[best], default=np.inf))) / 2

    texts = [
        generate_text(n, 1 + n % 7, " ".join(SYLLABLES.values())) for n in range(200)
    ]
    for text, actual in zip(texts, model.predict(pa.array(texts)).to_pylist()):
        vector = CharNgrams(pa.array([text])).vector(0, len(text.split()))
        family, family_score = predict_one_vs_one("", list(model.families), *vector)
        language, score = predict_one_vs_one(family, model.families[family], *vector)
        assert actual == {
            "family": family,
            "lang": language,
            "score": pytest.approx(family_score * score, abs=1e-4),
        }


def test_ties_resolve_to_first_language():
    zero_weight_model = LanguageModel(
        {"f": ["a", "b"]}, {("f", "a", "b"): np.zeros(16, np.float32)}, feature_bits=4
    )
    assert zero_weight_model.predict(pa.array(["word"])).to_pylist() == [
        {"family": "f", "lang": "a", "score": 0.5}
    ]


def test_clusters_100_unlisted_languages_into_families(spark):
    rng = random.Random(0)

    def generate_syllables(n):
        return " ".join(
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=3)) for _ in range(n)
        )

    family_syllables = [generate_syllables(7) for _ in range(10)]
    languages = {
        f"x{n}{family}": f"{family_syllables[family]} {generate_syllables(2)}"
        for family in range(10)
        for n in range(10)
    }
    rows = [
        (language, generate_text(n, 40, syllables))
        for language, syllables in languages.items()
        for n in range(5)
    ]
    fitted_model = fit_language_model(
        make_labelled_df(spark, rows), max_model_bytes=16 << 20
    )
    assert list(fitted_model.families.values()) == [
        [f"x{member}{family}" for member in range(10)] for family in range(10)
    ]
    assert sum(weights.nbytes for weights in fitted_model.machines.values()) <= 16 << 20
    predictions = fitted_model.predict(
        pa.array(
            [generate_text(99, 200, syllables) for syllables in languages.values()]
        )
    )
    assert predictions.field("lang").to_pylist() == list(languages)


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    def compute_predictions(held_out_label):
        rows = [
            (n, generate_text(n, 30, SYLLABLES[language]), language)
            for n, language in enumerate(["hill", "bay"] * 15)
        ]
        rows = [
            (n, text, held_out_label if zlib.crc32(b"%d" % n) % 3 == 1 else lang)
            for n, text, lang in rows
        ]
        write_parquet_atomically(
            tmp_path / held_out_label / "documents.parquet",
            "doc_id bigint, text string, lang string",
            rows,
        )
        return sorted(
            collect_tuples(
                queries.document_languages(spark, str(tmp_path / held_out_label))
            )
        )

    assert compute_predictions("hill") == compute_predictions("isle")
