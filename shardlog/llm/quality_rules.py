"""Filter documents by a weighted vote of heuristic rules, instead of requiring every rule to pass.

Each rule labels a document good or bad, or abstains. Rules are modelled as independent, each with its own
accuracy. Expectation-maximisation estimates these accuracies without labels, from the agreement between rules
across the corpus (Ratner et al., "Data Programming", 2016). Documents are filtered on their posterior
probability of being good, so a single noisy rule cannot override more accurate ones.

Documents are processed with SQL functions only. Fitting needs just the count of each combination of votes,
which is at most ``3 ** MAX_RULES`` values for any corpus.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    least,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from shardlog.llm.columns import sigmoid
from shardlog.llm.text_signals import compute_text_signals
from shardlog.workspace import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MAX_RULES = 12

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

# Prior on each rule's accuracy, as pseudo-counts: 7 correct votes out of 10.
_ASSUMED_RIGHT, _ASSUMED_VOTES = 7, 10
_TOLERANCE = 1e-9
_MAX_STEPS = 5000


def vote(good: Column | bool = False, bad: Column | bool = False) -> Column:
    """Build a rule's vote column from conditions on the text signals. The rule abstains if neither is true."""
    return when(lit(bad), BAD).when(lit(good), GOOD).otherwise(ABSTAIN)


def default_rules() -> dict[str, Column]:
    """Return the default rules, which suit prose in any language with space-separated words."""
    n_words = col("n_words")
    non_letter_ratio = try_divide("n_non_letters", "word_chars")
    uppercase_ratio = try_divide("n_capitals", "word_chars")
    word_length = try_divide("word_chars", n_words)
    sentence_length = try_divide(n_words, "n_sentence_ends")
    symbol_ratio = try_divide("n_symbols", n_words)
    mark_run_ratio = try_divide("n_mark_runs", n_words)
    return {
        "letters": vote(good=non_letter_ratio <= 0.1, bad=non_letter_ratio > 0.25),
        "sentences": vote(
            good=sentence_length.between(3, 40),
            bad=n_words > 200 * (col("n_sentence_ends") + 1),
        ),
        "symbols": vote(
            good=(symbol_ratio <= 0.05) & (mark_run_ratio <= 0.05),
            bad=symbol_ratio > 0.2,
        ),
        "mark_runs": vote(bad=mark_run_ratio > 0.2),
        "shouting": vote(bad=uppercase_ratio > 0.3),
        "letterless_words": vote(bad=try_divide("n_letterless_words", n_words) > 0.2),
        "word_length": vote(bad=~word_length.between(2.5, 12)),
        "repeated_lines": vote(bad=try_divide("n_dup_lines", "n_lines") > 0.3),
        "repeated_phrases": vote(bad=try_divide("n_repeat_words", n_words) > 0.15),
        "vocabulary": vote(
            bad=col("n_distinct_words") < least(n_words / 2, 2 * sqrt(n_words))
        ),
    }


def score_by_rules(
    docs: DataFrame,
    rules: Mapping[str, Column] | None = None,
    good_share: float = 0.5,
    min_probability: float = 0.5,
) -> DataFrame:
    """Score every row of ``docs`` by a weighted vote of ``rules``.

    Returns ``doc_id``, the :func:`compute_text_signals` columns, ``votes``, ``p_good``, ``base_failed`` and ``kept``.

    ``rules`` maps rule names to :func:`vote` columns. ``good_share`` is the prior probability that a document is
    good, which is also its ``p_good`` when all rules abstain. A document is kept if ``p_good >= min_probability``,
    unless it fails the base checks: fewer than 10 words, or over 20% of them repeated. Null and empty texts fail
    the base checks.

    Duplicate rows and null ids are all counted and returned. Other columns are ignored. Empty input gives an
    empty result.
    """
    rules = default_rules() if rules is None else rules
    if not 0 < len(rules) <= MAX_RULES or not 0 < good_share < 1:
        raise ValueError(
            f"there must be 1 to {MAX_RULES} rules, and good_share must be between 0 and 1"
        )
    votes_struct = struct(
        *(coalesce(rule, lit(ABSTAIN)).alias(name) for name, rule in rules.items())
    )
    votes_df = materialize(compute_text_signals(docs)).withColumn("votes", votes_struct)

    accuracies = estimate_accuracies(votes_df.select("votes.*"), good_share)
    evidence = sum(
        col("votes")[name] * _log_odds(accuracy)
        for name, accuracy in accuracies.items()
    )
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    scored_df = votes_df.withColumns(
        {
            "p_good": sigmoid(evidence + _log_odds(good_share)),
            "base_failed": base_failed,
        }
    )
    return scored_df.withColumn(
        "kept", ~col("base_failed") & (col("p_good") >= min_probability)
    )


def estimate_accuracies(votes: DataFrame, good_share: float = 0.5) -> dict[str, float]:
    """Estimate each vote column's accuracy from all rows. A rule no better than chance gets 0.5, i.e. zero weight."""
    patterns = sorted(
        map(
            tuple,
            votes.groupBy(*(votes[i] for i in range(len(votes.columns))))
            .count()
            .collect(),
        )
    )
    table = np.array(patterns, np.float64).reshape(-1, len(votes.columns) + 1)
    vote_matrix, counts = table[:, :-1], table[:, -1]
    n_votes = counts @ np.abs(vote_matrix)
    accuracies = np.full(len(votes.columns), _ASSUMED_RIGHT / _ASSUMED_VOTES)
    for _ in range(_MAX_STEPS):
        p_good = 1 / (
            1
            + np.exp(
                -_log_odds(good_share)
                - vote_matrix @ np.log(accuracies / (1 - accuracies))
            )
        )
        n_correct = (counts * p_good) @ (vote_matrix == GOOD) + (
            counts * (1 - p_good)
        ) @ (vote_matrix == BAD)
        previous = accuracies
        accuracies = np.maximum(
            (n_correct + _ASSUMED_RIGHT) / (n_votes + _ASSUMED_VOTES), 0.5
        )
        if np.abs(accuracies - previous).max() < _TOLERANCE:
            break
    return dict(zip(votes.columns, accuracies.tolist()))


def _log_odds(probability: float) -> float:
    return math.log(probability / (1 - probability))
