"""From raw documents to batches of token ids for training.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
``labels`` and ``benchmark`` tables. All stages but the last preserve the input columns, regardless of their names.
Every stage tolerates null columns, processes long texts without truncation, and returns no rows for empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from shardlog.llm.decontamination import drop_contaminated, with_excerpts
from shardlog.llm.packing import pack_documents
from shardlog.llm.quality_ranker import drop_low_quality
from shardlog.llm.queries import (
    fit_ranker_from_labels,
    read_corpus_table,
    training_encoding,
)
from shardlog.llm.simhash import drop_near_duplicates
from shardlog.llm.substrings import drop_repeated_substrings
from shardlog.session import create_session
from shardlog.workspace import materialize, scratch

MIN_DUPLICATE_SUBSTRING_WORDS = 20


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents with the lowest quality scores, in the same proportion as negative labels.

    Null texts and texts with no words are always dropped; without usable labels, nothing else is. Documents tied
    at the cutoff are kept. Duplicate rows and rows with null ids are scored on their text like any other row.
    """
    return drop_low_quality(docs, *fit_ranker_from_labels(docs, sf_dir))


def dedupe_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row per group: the one with the smallest id, nulls last."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def dedupe_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeats of passages of 20 or more words, and drop documents left with no words.

    Null, empty and shorter texts are unchanged, and null ids sort last. ``n_chars`` is recomputed.
    """
    deduped_df = drop_repeated_substrings(
        docs, window_words=MIN_DUPLICATE_SUBSTRING_WORDS
    )
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing at least 80% of the five-word shingles of a benchmark item or a 13-word excerpt of one.

    The previous stage may leave an item split across two documents, so excerpts are matched too. Null and
    empty texts are kept, and duplicate rows are kept or dropped together.
    """
    benchmark_df = with_excerpts(
        read_corpus_table(spark, sf_dir, "benchmark"),
        run_words=MIN_DUPLICATE_SUBSTRING_WORDS,
    )
    return drop_contaminated(docs, benchmark_df, shingle_words=5, threshold=0.8)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per token sequence, with its batch assignment.

    Long texts produce several sequences; null and empty texts produce only the end token.
    """
    return pack_documents(docs, training_encoding(spark))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", dedupe_documents),
    ("substring_dedup", dedupe_passages),
    ("benchmark_decontamination", decontaminate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing intermediate results as Parquet on shared storage."""
    *initial_stages, last_cleaning_stage, packing_stage = (stage for _, stage in STAGES)
    docs = read_corpus_table(spark, sf_dir, "documents")
    with scratch(spark) as materialize_temp:
        for stage in initial_stages:
            docs = materialize_temp(stage(spark, docs, sf_dir))
        cleaned_df = materialize(last_cleaning_stage(spark, docs, sf_dir))
    return packing_stage(spark, cleaned_df, sf_dir)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "data_dir",
        help="folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output", help="new folder for the packed sequences")
    args = parser.parse_args()
    run(create_session(), args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
