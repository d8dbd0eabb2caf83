"""Hierarchical language identification: predict the family, then the language within it.

Related languages share most of their character n-grams, and a flat classifier spends its weights on the
easy differences between families. Instead, a one-vs-one linear SVM is trained for each pair of families and
each pair of languages within a family, so it learns only what separates that pair. Each classifier is
trained to convergence in a single task, on a sample of bounded size. Prediction reads each text once and
needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from shardlog.llm.arrays import hash_strings, chunk_text_batches
from shardlog.llm.columns import UNDETERMINED, sanitized_text
from shardlog.llm.families import FAMILIES, group_languages
from shardlog.llm.letter_grams import FEATURE_BITS, CharNgrams, reduce_feature_bits
from shardlog.llm.sampling import bounded_sample
from shardlog.llm.tasks import apply_text_udf, prepare_session
from shardlog.operators.frames import with_column_once
from shardlog.workspace import scratch

MAX_DOCS_PER_LANGUAGE = 1_000
MAX_MODEL_BYTES = 64 << 20

# Each training text is augmented with excerpts of these word counts so the classifiers handle short texts.
_EXCERPT_WORDS = (1, 1, 2, 2, 4, 8)
_SVM_COST = 0.1
_SVM_TOLERANCE = 0.05
_SCORE_SLOPE = 3.0
_PROFILE_BITS = 12

_ALL_FAMILIES = ""
_EXAMPLES_SCHEMA = "lang string, draw double, features array<int>, values array<float>"

# A classifier is keyed by its scope (a family, or empty when comparing families) and its two classes.
# ClassifierLanguages lists the languages in each of those classes.
ClassifierKey = tuple[str, str, str]
ClassifierLanguages = tuple[list[str], list[str]]


@dataclass(frozen=True)
class LanguageModel:
    families: dict[str, list[str]]
    """The trained languages by family, with both families and languages sorted."""
    machines: dict[ClassifierKey, np.ndarray]
    """The weights of each pairwise classifier. A positive margin favours its first class."""
    feature_bits: int = FEATURE_BITS

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a struct of ``family``, ``lang`` and ``score`` for each text."""
        families = np.full(len(texts), None)
        languages = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if self.families:
            ngrams = CharNgrams(texts, self.feature_bits)
            best_families, family_scores = self._tournament(
                ngrams, _ALL_FAMILIES, list(self.families)
            )
            families = np.where(ngrams.words.counts > 0, best_families, None)
            for family in set(families) - {None}:
                mask = families == family
                languages[mask], language_scores = self._tournament(
                    ngrams.only(mask), family, self.families[family]
                )
                scores[mask] = family_scores[mask] * language_scores
        columns = [
            pa.array(families, pa.string()),
            pa.array(languages, pa.string()),
            pa.array(scores),
        ]
        return pa.StructArray.from_arrays(columns, ["family", "lang", "score"])

    def _tournament(
        self, ngrams: CharNgrams, scope: str, classes: list[str]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's class by one-vs-one voting, and a score from 0 to 1 for that class's lowest margin."""
        votes = np.zeros((len(classes), ngrams.words.n_texts))
        min_scores = np.ones_like(votes)
        for first, second in combinations(range(len(classes)), 2):
            margins = ngrams.margins(
                self.machines[scope, classes[first], classes[second]]
            )
            for class_idx, class_margins in ((first, margins), (second, -margins)):
                votes[class_idx] += class_margins > 0
                min_scores[class_idx] = np.minimum(
                    min_scores[class_idx],
                    (1 + np.tanh(_SCORE_SLOPE * class_margins)) / 2,
                )
        best = (2 * votes + min_scores).argmax(axis=0)
        return np.array(classes, object)[best], min_scores[best, np.arange(len(best))]


def fit_language_model(
    docs: DataFrame,
    families: Mapping[str, Sequence[str]] = FAMILIES,
    max_docs_per_language: int = MAX_DOCS_PER_LANGUAGE,
    max_model_bytes: int = MAX_MODEL_BYTES,
) -> LanguageModel:
    """Train on the ``text`` and ``lang`` of at most ``max_docs_per_language`` distinct full texts per language.

    Languages missing from ``families`` are clustered into new families. Character n-grams are hashed into the
    largest feature space for which all classifiers fit in ``max_model_bytes``. Rows with a null ``lang`` or no
    letters are ignored, and duplicates count once. If no rows remain, the model has no languages.
    """
    spark = prepare_session(docs.sparkSession)
    labelled_df = docs.select(
        col("lang").cast("string"), sanitized_text().alias("text")
    )
    sample_df = bounded_sample(labelled_df, max_docs_per_language, per="lang")
    with scratch(spark) as materialize_temp:
        examples = materialize_temp(
            sample_df.repartition("text").mapInArrow(_build_examples, _EXAMPLES_SCHEMA)
        )
        profiles = (
            examples.groupBy("lang")
            .applyInArrow(
                _build_language_profile, "lang string, n bigint, profile binary"
            )
            .collect()
        )
        model_families = group_languages(
            {row.lang: np.frombuffer(row.profile, np.float32) for row in profiles},
            families,
        )
        classifiers = _plan_pairwise_classifiers(model_families)
        bits = min(
            int(math.log2(max_model_bytes / 4 / max(len(classifiers), 1))), FEATURE_BITS
        )
        return LanguageModel(
            model_families,
            _train_classifiers(
                examples, {row.lang: row.n for row in profiles}, classifiers, bits
            ),
            bits,
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``family``, ``lang_pred`` and ``score`` for each row of ``docs``, using only its full text.

    ``score`` ranges from 0 to 1 and reflects the lowest pairwise margins of the predicted family and language;
    it is not a calibrated probability. Tied votes are broken by the larger margin, then by name. A text that is
    null or has no letters gets ``und``, a null family and a score of 0, as does every text if the model has no
    languages. Duplicate rows and null ids are preserved. Other columns are ignored; empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    prediction = apply_text_udf(
        docs.sparkSession,
        lambda texts: broadcast_model.value.predict(texts),
        "family string, lang string, score double",
    )
    predictions_df = with_column_once(docs.select("doc_id", "text"), "best", prediction)
    return predictions_df.selectExpr(
        "doc_id", "best.family", "best.lang as lang_pred", "best.score"
    )


def fit_svm(
    vectors: Sequence[tuple[np.ndarray, np.ndarray]],
    labels: Sequence[int],
    n_features: int,
    cost: float = _SVM_COST,
    tolerance: float = _SVM_TOLERANCE,
) -> np.ndarray:
    """Fit a linear SVM with hinge loss on sparse ``(features, values)`` vectors and return its weights.

    Uses dual coordinate descent (Hsieh et al., "A Dual Coordinate Descent Method for Large-scale Linear
    SVM", 2008). Shrinking removes examples well beyond the margin from the active set, and training stops when
    a full pass finds every example within ``tolerance`` of its optimal margin. There is no intercept: every
    word has two boundary markers, which makes one feature constant.
    """
    weights = np.zeros(n_features)
    duals = [0.0] * len(labels)
    rng = np.random.default_rng(0)
    squared_norms = [float(values @ values) for _, values in vectors]
    nonzero_indices = [
        i for i, squared_norm in enumerate(squared_norms) if squared_norm
    ]
    active = nonzero_indices
    shrink_threshold = math.inf
    while True:
        max_violation, next_active = 0.0, []
        for i in rng.permutation(active).tolist():
            features, values = vectors[i]
            gradient = 1 - labels[i] * float(weights.take(features) @ values)
            dual = min(max(duals[i] + gradient / squared_norms[i], 0), cost)
            if dual != duals[i]:
                weights[features] += (dual - duals[i]) * labels[i] * values
                duals[i], max_violation = dual, max(max_violation, abs(gradient))
            elif abs(gradient) > shrink_threshold:
                continue
            next_active.append(i)
        if max_violation < tolerance and len(active) == len(nonzero_indices):
            return weights
        active, shrink_threshold = (
            (nonzero_indices, tolerance)
            if max_violation < tolerance
            else (next_active, max_violation)
        )


def _build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature vectors for each full text and its excerpts. ``draw`` is random but reproducible across runs."""
    for chunk in chunk_text_batches(batches):
        ngrams, rows = CharNgrams(chunk["text"]), []
        offsets = ngrams.words.bounds.tolist()
        seeds = hash_strings(chunk["text"])
        for language, seed, start, end in zip(
            chunk["lang"].to_pylist(), seeds, offsets, offsets[1:]
        ):
            rng = np.random.default_rng(seed)
            for length in (
                n for n in (end - start, *_EXCERPT_WORDS) if 0 < n <= end - start
            ):
                excerpt_start = rng.integers(start, end - length + 1)
                features, values = ngrams.vector(excerpt_start, excerpt_start + length)
                rows.append(
                    {
                        "lang": language,
                        "draw": rng.random(),
                        "features": features,
                        "values": values,
                    }
                )
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _build_language_profile(examples: pa.Table) -> pa.Table:
    """Aggregate one language's examples into a count and the sum of their feature vectors."""
    features, values = (
        examples[name].combine_chunks().flatten().to_numpy()
        for name in ("features", "values")
    )
    profile = np.bincount(
        features >> FEATURE_BITS - _PROFILE_BITS, values, 1 << _PROFILE_BITS
    ).astype(np.float32)
    return pa.table(
        {
            "lang": examples["lang"][:1],
            "n": [len(examples)],
            "profile": [profile.tobytes()],
        }
    )


def _plan_pairwise_classifiers(
    families: dict[str, list[str]],
) -> dict[ClassifierKey, ClassifierLanguages]:
    """Map each pairwise classifier to the languages in its two classes."""
    classifiers = {
        (_ALL_FAMILIES, first, second): (families[first], families[second])
        for first, second in combinations(families, 2)
    }
    for family, languages in families.items():
        classifiers |= {
            (family, first, second): ([first], [second])
            for first, second in combinations(languages, 2)
        }
    return classifiers


def _train_classifiers(
    examples: DataFrame,
    example_counts: dict[str, int],
    classifiers: dict[ClassifierKey, ClassifierLanguages],
    feature_bits: int,
) -> dict[ClassifierKey, np.ndarray]:
    """Train each pairwise classifier, downsampling each class to about as many examples as a single language has."""
    if not classifiers:
        return {}
    max_count = max(example_counts.values())
    assignments = [
        {
            "machine": classifier_id,
            "lang": language,
            "sign": label,
            "share": max_count / len(languages) / example_counts[language],
        }
        for classifier_id, classes in enumerate(classifiers.values())
        for label, languages in zip((1, -1), classes)
        for language in languages
    ]

    def train_classifier(group: pa.Table) -> pa.Table:
        group = group.sort_by([("draw", "ascending"), ("sign", "ascending")])
        features, values = (
            (row.values.to_numpy() for row in group[name])
            for name in ("features", "values")
        )
        vectors = [
            reduce_feature_bits(*vector, feature_bits)
            for vector in zip(features, values)
        ]
        weights = fit_svm(vectors, group["sign"].to_pylist(), 1 << feature_bits).astype(
            np.float32
        )
        return pa.table(
            {"machine": group["machine"][:1], "weights": [weights.tobytes()]}
        )

    assigned_df = examples.join(
        broadcast(
            examples.sparkSession.createDataFrame(pa.Table.from_pylist(assignments))
        ),
        "lang",
    )
    weights_df = (
        assigned_df.where("draw < share")
        .groupBy("machine")
        .applyInArrow(train_classifier, "machine bigint, weights binary")
    )
    weights_by_id = dict(weights_df.collect())
    return {
        key: np.frombuffer(weights_by_id[classifier_id], np.float32)
        for classifier_id, key in enumerate(classifiers)
    }
