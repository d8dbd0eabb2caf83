"""Deduplicate substrings across the corpus, keeping the first occurrence of each.

Windows are compared by their words, never by hash alone. See ``super_kmers`` for the partitioning scheme.
"""

from __future__ import annotations

import re
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    sort_array,
    struct,
    when,
)

from shardlog.llm import codebook
from shardlog.llm.columns import (
    WORD_PATTERN,
    doc_key_columns,
    sanitized_text,
    split_words,
)
from shardlog.llm.super_kmers import (
    COMMON,
    REPEATED,
    RUNS_SCHEMA,
    WindowPartitioner,
    count_phrases,
    settle_buckets,
)
from shardlog.llm.tasks import prepare_session, short_lived_shuffles
from shardlog.operators.frames import with_column_once
from shardlog.workspace import ScratchMaterializer, materialize, scratch

WINDOW_WORDS = 20
MINIMISER_WORDS = 4
MAX_BUCKET_ROWS = 50_000

# A sample determines which words get short codes and which phrases would cause bucket skew. Its size scales
# with the number of shuffle partitions, so a phrase it misses takes up only a small fraction of a partition.
MIN_SAMPLE_DOCS = 5_000
SAMPLE_DOCS_PER_PARTITION = 20
FREQUENT_IN_SAMPLE = 8
MAX_FREQUENT_PHRASES = 1 << 20

_WORD_WITH_SPACE = re.compile(rf"{WORD_PATTERN}[\x20\x09-\x0D]*")
_WHITE_SPACE = " \t\n\v\f\r"


def trim_repeated_substrings(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    minimiser_words: int = MINIMISER_WORDS,
) -> DataFrame:
    """Return each row of ``docs`` as a ``document`` struct, along with ``kept_text`` and ``n_removed``.

    A window is ``window_words`` consecutive words of one text. A word is removed if it falls in a window
    that duplicates an earlier one: under a smaller ``doc_id``, or at an earlier position in the same text.
    Duplicates are detected on the original input, not the trimmed output. Every retained word except the last
    keeps its trailing whitespace. Texts with nothing removed, including null, empty and short ones, are unchanged.

    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text
    count as one document and all get the same result. Other columns may have any name. Empty input gives
    empty output. ``minimiser_words`` only affects performance.
    """
    if window_words < 1 or minimiser_words < 1:
        raise ValueError("window_words and minimiser_words must be positive")
    texts = docs.select(
        *doc_key_columns(), lit(0).alias("start"), sanitized_text().alias("text")
    )
    with scratch(prepare_session(docs.sparkSession)) as materialize_temp:
        partitioner = _fit_partitioner(
            materialize_temp(_sample_texts(texts)),
            window_words,
            min(minimiser_words, window_words),
        )
        span = struct(
            "start", (col("start") + col("n_repeated") + window_words - 1).alias("end")
        )
        runs = _find_repeated_runs(texts, partitioner, materialize_temp)
        spans = materialize(
            runs.groupBy("doc", "version").agg(
                sort_array(collect_set(span)).alias("spans")
            )
        )

    joined = docs.select(*doc_key_columns(), struct("*").alias("document")).join(
        spans, ["doc", "version"], "left"
    )
    text = col("document.text").cast("string")
    affected_text = when(isnotnull("spans"), make_valid_utf8(text))
    trim_result = arrow_udf(_remove_spans_batch, "text string, n_removed bigint")(
        affected_text, "spans"
    )
    return with_column_once(joined, "cut", trim_result).select(
        "document", coalesce("cut.text", text).alias("kept_text"), "cut.n_removed"
    )


def drop_repeated_substrings(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Replace ``text`` using :func:`trim_repeated_substrings` and drop rows that had every word removed."""
    trimmed = trim_repeated_substrings(docs, window_words).where(
        (col("n_removed") == 0) | (col("kept_text") != "")
    )
    return trimmed.select(
        col("document").withField("text", col("kept_text")).alias("row")
    ).select("row.*")


def _sample_texts(texts: DataFrame) -> DataFrame:
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sample_size = max(MIN_SAMPLE_DOCS, SAMPLE_DOCS_PER_PARTITION * n_partitions)
    return texts.select("text").sample(
        fraction=sample_size / max(texts.count(), sample_size), seed=0
    )


def _collect_most_frequent(counts: DataFrame, min_count: int, limit: int) -> pa.Array:
    totals = (
        counts.groupBy("value").agg(F.sum("n").alias("n")).where(col("n") >= min_count)
    )
    return totals.orderBy(desc("n")).limit(limit).toArrow()["value"].combine_chunks()


def _fit_partitioner(
    sample: DataFrame, window_words: int, minimiser_words: int
) -> WindowPartitioner:
    words = sample.select(
        explode(split_words(col("text"))).alias("value"), lit(1).alias("n")
    )
    top_words = _collect_most_frequent(
        words.where(octet_length("value") <= codebook.MAX_WORD_BYTES),
        1,
        codebook.MAX_WORDS,
    )
    phrase_counts = sample.mapInArrow(
        partial(count_phrases, width=minimiser_words), "value bigint, n bigint"
    )
    top_phrases = _collect_most_frequent(
        phrase_counts, FREQUENT_IN_SAMPLE, MAX_FREQUENT_PHRASES
    )
    return WindowPartitioner(
        window_words,
        minimiser_words,
        codebook.Codebook(top_words),
        top_phrases.to_numpy().view(np.uint64),
    )


def _find_repeated_runs(
    texts: DataFrame,
    partitioner: WindowPartitioner,
    materialize_temp: ScratchMaterializer,
) -> DataFrame:
    """Return ``doc``, ``version``, ``start`` and ``n_repeated`` for each run of duplicate windows."""
    broadcast_partitioner = texts.sparkSession.sparkContext.broadcast(partitioner)
    bucketed_runs = texts.mapInArrow(
        lambda batches: broadcast_partitioner.value.deal(batches), RUNS_SCHEMA
    )
    sorted_runs = bucketed_runs.repartition("bucket").sortWithinPartitions("bucket")
    find_duplicates = partial(
        settle_buckets, window_words=partitioner.window_words, max_rows=MAX_BUCKET_ROWS
    )
    with short_lived_shuffles(texts.sparkSession):
        runs = materialize_temp(
            sorted_runs.mapInArrow(find_duplicates, RUNS_SCHEMA).drop("bucket")
        )

    position = struct("doc", "version", "start")
    common_windows = runs.where(col("kind") == COMMON)
    first_occurrences = materialize_temp(
        common_windows.groupBy("packed").agg(F.min(position).alias("earliest"))
    )
    duplicates = (
        common_windows.join(first_occurrences, "packed")
        .where(position > col("earliest"))
        .withColumn("n_repeated", lit(1))
    )
    columns = "doc", "version", "start", "n_repeated"
    return (
        runs.where(col("kind") == REPEATED)
        .select(*columns)
        .union(duplicates.select(*columns))
    )


def _remove_spans_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    results = map(_remove_spans, texts.to_pylist(), spans.to_pylist())
    return pa.array(results, pa.struct({"text": pa.string(), "n_removed": pa.int64()}))


def _remove_spans(
    text: str | None, spans: list[dict[str, int]] | None
) -> tuple[str | None, int]:
    """Remove sorted, possibly overlapping word spans. Return the remaining text and the number of words removed."""
    if spans is None:
        return None, 0
    words = _WORD_WITH_SPACE.findall(text)
    kept_words = []
    position = 0
    for span in spans:
        kept_words += words[position : span["start"]]
        position = max(position, span["end"])
    kept_words += words[position:]
    return "".join(kept_words).rstrip(_WHITE_SPACE), len(words) - len(kept_words)
