"""Train a log level classifier on structured logs and predict levels for plain-text logs."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    collect_set,
    count,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from shardlog.functions.variants import string_field
from shardlog.operators.frames import with_column_once
from shardlog.operators.json_text import ensure_embedded_json

LEVELS = ("debug", "info", "warning", "error", "critical")

_N_FEATURES = 1 << 16
_SMOOTHING = 0.001


def build_level_examples(entries: DataFrame, holdout_modulus: int = 5) -> DataFrame:
    """Select entries with usable ``text`` and assign each to a ``subset``.

    Entries with a ``msg`` and a ``true_level`` are split by id into ``train`` and ``holdout``. Entries
    without JSON are assigned to ``plain``.
    """
    text = string_field("msg")
    level = string_field("level")
    labelled_example = struct(
        when(col("entry_id") % holdout_modulus == 0, "holdout")
        .otherwise("train")
        .alias("subset"),
        text.alias("text"),
        level.alias("true_level"),
    )
    plain_example = expr(
        "named_struct('subset', 'plain', 'text', rawlog, 'true_level', string(null))"
    )
    is_labelled = text.isNotNull() & level.isin(*LEVELS)
    example = when(is_labelled, labelled_example).when(
        expr("not has_json and rawlog != ''"), plain_example
    )
    examples_df = with_column_once(ensure_embedded_json(entries), "example", example)
    return examples_df.where("example is not null").select("entry_id", "example.*")


def _with_words(df: DataFrame) -> DataFrame:
    """Tokenize the full text into lowercase ``words``. Numbers are dropped because they do not indicate severity."""
    return df.withColumn(
        "words", expr(r"regexp_extract_all(lower(text), r'\p{L}+', 0)")
    )


def _with_terms(df: DataFrame) -> DataFrame:
    """Add unigrams and bigrams as ``terms``, deduplicated so that a long stack trace cannot outweigh its first line."""
    bigrams_sql = "array_compact(transform(words, (word, place) -> word || ' ' || get(words, place + 1)))"
    return df.withColumn("terms", expr(f"array_union(words, {bigrams_sql})"))


def train_level_model(examples: DataFrame) -> PipelineModel | None:
    """Fit a naive Bayes model on rows with ``text`` and ``true_level``; return None for empty input.

    Training takes one pass and has no random initialization, so it is deterministic. Texts with the same
    words and level are first aggregated into one weighted row, since most log messages are repeats.
    """
    weighted_df = (
        _with_words(examples)
        .groupBy("words", "true_level")
        .agg(count("*").alias("weight"))
    )
    levels = examples.agg(sort_array(collect_set("true_level"))).first()[0]
    if not levels:
        return None
    stages = [
        HashingTF(inputCol="terms", outputCol="features", numFeatures=_N_FEATURES),
        NaiveBayes(
            smoothing=_SMOOTHING,
            weightCol="weight",
            rawPredictionCol="",
            probabilityCol="",
        ),
        IndexToString(
            inputCol="prediction", outputCol="predicted_level", labels=levels
        ),
    ]
    label = array_position(lit(levels), col("true_level")) - 1
    return Pipeline(stages=stages).fit(
        _with_terms(weighted_df).withColumn("label", label)
    )


def predict_levels(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add ``predicted_level`` based on the ``text`` column. The prediction is null if ``model`` is None."""
    if model is None:
        return df.withColumn("predicted_level", lit(None).cast("string"))
    return model.transform(_with_terms(_with_words(df))).select(
        *df.columns, "predicted_level"
    )


def holdout_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute holdout ``accuracy`` per ``true_level``, plus an overall row with a null ``true_level``."""
    return (
        predictions.where("subset = 'holdout'")
        .selectExpr("true_level", "int(predicted_level <=> true_level) as is_right")
        .rollup("true_level")
        .agg(count("*").alias("n_entries"), avg("is_right").alias("accuracy"))
    )
