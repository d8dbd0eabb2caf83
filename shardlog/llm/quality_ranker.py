"""Rank documents with a quality model trained on pairwise preferences, and filter out the lowest-ranked fraction.

In the Bradley-Terry model each document has a *strength*, here a weighted sum of its text features,
and one document is preferred to another with probability ``sigmoid(difference of their strengths)``. The
weights therefore minimise the logistic loss on the feature differences of preference pairs. Strengths are
only relative, so the rejection threshold is a quantile of the strengths over the whole corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, isnotnull, lit, struct

from shardlog.llm.columns import sigmoid
from shardlog.llm.quality_features import N_FEATURES, quality_features
from shardlog.llm.sampling import bounded_sample
from shardlog.llm.tasks import apply_text_udf
from shardlog.llm.words import TokenizedTexts
from shardlog.operators.frames import with_column_once
from shardlog.workspace import materialize

MAX_DOCS_PER_LABEL = 5_000
PAIRS_PER_DOC = 8
MAX_PAIRS = 50_000
SCORE_AT_THRESHOLD = 0.7

# Strengths are quantized to multiples of 1 / _STEPS_PER_UNIT. Features lie between 0 and 1, so the weights
# bound the number of distinct strengths in any corpus, which keeps the exact histogram small.
_STEPS_PER_UNIT = 256
_RIDGE_PENALTY = 1.0
_NEWTON_STEPS = 50


@dataclass(frozen=True)
class QualityRanker:
    """Linear ranking model with one weight per feature of ``quality_features``."""

    weights: np.ndarray

    def strength(self, spark: SparkSession) -> Column:
        """Return a column with the strength of ``text``, or null if the text has no words."""
        weights = self.weights

        def predict_strengths(texts: pa.Array) -> pa.Array:
            words = TokenizedTexts.of(texts)
            return pa.array(
                _compute_strengths(quality_features(words), weights),
                mask=words.counts == 0,
            )

        return apply_text_udf(spark, predict_strengths, "double")


def preferences_from_labels(
    labels: DataFrame,
    max_docs_per_label: int = MAX_DOCS_PER_LABEL,
    pairs_per_doc: int = PAIRS_PER_DOC,
) -> DataFrame:
    """Build (``winner_id``, ``loser_id``) pairs from ``doc_id`` and a binary ``quality`` label.

    Samples at most ``max_docs_per_label`` documents per label, then pairs each document of the larger class with
    up to ``pairs_per_doc`` of the other class. Rows with a null id or a label other than 0 or 1 are ignored, and
    duplicate rows count once.
    """
    sample = bounded_sample(
        _filter_valid_labels(labels), max_docs_per_label, per="quality"
    ).collect()
    rng = np.random.default_rng(0)
    good, bad = (
        rng.permutation(sorted(row.doc_id for row in sample if row.quality == label))
        for label in (1, 0)
    )
    indices = np.arange(max(len(good), len(bad)) if len(good) and len(bad) else 0)
    shifts = np.arange(pairs_per_doc)[:, None]
    winners = np.tile(good[indices % len(good)], pairs_per_doc)
    losers = bad[(indices + shifts) % len(bad)].ravel()
    pairs = pa.table(
        {"winner_id": winners.astype(np.int64), "loser_id": losers.astype(np.int64)}
    )
    return labels.sparkSession.createDataFrame(pairs)


def low_quality_share(labels: DataFrame) -> float:
    """Return the fraction of labelled documents with ``quality`` 0, or 0.0 unless both labels are present.

    If the labelled documents are a random sample, this estimates the fraction of the corpus to reject.
    """
    counts = dict(
        _filter_valid_labels(labels).distinct().groupBy("quality").count().collect()
    )
    return counts[0] / (counts[0] + counts[1]) if len(counts) == 2 else 0.0


def _filter_valid_labels(labels: DataFrame) -> DataFrame:
    return labels.where(isnotnull("doc_id") & col("quality").isin(0, 1)).select(
        "doc_id", "quality"
    )


def fit_ranker(
    docs: DataFrame, preferences: DataFrame, max_pairs: int = MAX_PAIRS
) -> QualityRanker:
    """Fit a ranker on a hash-based sample of at most ``max_pairs`` distinct (``winner_id``, ``loser_id``) pairs.

    Features come only from the texts of the sampled documents. A pair is skipped if either id is null, unknown or
    has no words. If an id has several texts, only one is used. With no pairs, all texts get the same strength.
    """
    sample = bounded_sample(
        preferences.select("winner_id", "loser_id").dropna(), max_pairs
    ).toArrow()
    pairs = np.unique(
        np.column_stack([column.to_numpy() for column in sample.columns]).astype(
            np.int64
        ),
        axis=0,
    )
    ids, features = _features_by_id(docs, np.unique(pairs))
    winners, losers = np.searchsorted(ids, pairs[np.isin(pairs, ids).all(axis=1)]).T
    return QualityRanker(fit_bradley_terry(features[winners] - features[losers]))


def fit_bradley_terry(differences: np.ndarray) -> np.ndarray:
    """Return the weights that minimise the L2-regularised logistic loss on winner-minus-loser feature rows."""

    def loss(weights: np.ndarray) -> float:
        return (
            np.logaddexp(0, -differences @ weights).sum()
            + _RIDGE_PENALTY * weights @ weights / 2
        )

    weights = np.zeros(differences.shape[1])
    for _ in range(_NEWTON_STEPS):
        p_error = np.exp(-np.logaddexp(0, differences @ weights))
        hessian = (
            differences.T * (p_error * (1 - p_error))
        ) @ differences + _RIDGE_PENALTY * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, p_error @ differences - _RIDGE_PENALTY * weights
        )
        if np.abs(step).max() < 1e-6:
            break
        while loss(weights + step) > loss(weights):
            step /= 2
        weights += step
    return weights


def score_documents(
    docs: DataFrame, ranker: QualityRanker, reject_share: float
) -> DataFrame:
    """Return ``doc_id``, ``strength``, ``score`` and ``kept`` for every row of ``docs``.

    The threshold is the exact ``reject_share`` quantile of the strengths of all rows, for any corpus; documents
    tied at the quantile are kept. ``score`` increases with strength from 0 to 1 and equals 0.7 at the threshold.

    A text that is null or has no words gets a null strength, ranks lowest, scores 0 and is never kept. Duplicate
    rows and null ids are all counted and returned. Other columns are ignored. Empty input gives an empty result.
    """
    scored_df = materialize(
        docs.select("doc_id", ranker.strength(docs.sparkSession).alias("strength"))
    )
    margin = col("strength") - _quantile_threshold(scored_df, reject_share)
    score = coalesce(
        sigmoid(margin + math.log(SCORE_AT_THRESHOLD / (1 - SCORE_AT_THRESHOLD))),
        lit(0.0),
    )
    return scored_df.withColumns({"score": score, "kept": score >= SCORE_AT_THRESHOLD})


def drop_low_quality(
    docs: DataFrame, ranker: QualityRanker, reject_share: float
) -> DataFrame:
    """Return the rows :func:`score_documents` keeps, with all columns. Texts are scored once and never shuffled."""
    strength = ranker.strength(docs.sparkSession).alias("strength")
    scored_df = materialize(docs.select(struct("*").alias("document"), strength))
    return scored_df.where(
        col("strength") > _quantile_threshold(scored_df, reject_share)
    ).select("document.*")


def _compute_strengths(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return (
        np.round((features * weights).sum(axis=1) * _STEPS_PER_UNIT) / _STEPS_PER_UNIT
    )


def _features_by_id(
    docs: DataFrame, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted subset of ``doc_ids`` whose text has words, and a matrix with one feature row per id."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        return pa.array(
            list(quality_features(words)),
            pa.list_(pa.float64()),
            mask=words.counts == 0,
        )

    spark = docs.sparkSession
    ids_df = broadcast(spark.createDataFrame(pa.table({"doc_id": doc_ids})))
    matched_df = docs.select("doc_id", "text").join(ids_df, "doc_id")
    features_df = with_column_once(
        matched_df, "features", apply_text_udf(spark, extract_features, "array<double>")
    )
    table = (
        features_df.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .dropna()
        .toArrow()
        .sort_by("doc_id")
    )
    values = table["features"].combine_chunks().flatten().to_numpy()
    return table["doc_id"].to_numpy(), values.reshape(-1, N_FEATURES)


def _quantile_threshold(scored_df: DataFrame, reject_share: float) -> float:
    """Return the midpoint between the highest rejected strength and the lowest kept strength."""
    if not 0 <= reject_share <= 1:
        raise ValueError("reject_share must be from 0 to 1")
    histogram = dict(scored_df.groupBy("strength").count().collect())
    n_null = histogram.pop(None, 0)
    strengths = sorted(histogram)
    if not strengths:
        return 0.0
    cumulative_counts = n_null + np.cumsum(
        [histogram[strength] for strength in strengths]
    )
    n_rejected_bins = np.searchsorted(
        cumulative_counts / cumulative_counts[-1], reject_share, side="right"
    )
    padded = [strengths[0] - 1, *strengths, strengths[-1] + 1]
    return (padded[n_rejected_bins] + padded[n_rejected_bins + 1]) / 2
