"""Detect benchmark items in training documents, so that a model is not evaluated on its training data.

The index is broadcast, so documents are searched without a shuffle. A benchmark too large for one index
is searched block by block, and only in that case are the matches joined back to the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    collect_set,
    concat,
    explode,
    floor,
    lit,
    octet_length,
    size,
    sort_array,
    struct,
)

from shardlog.llm.columns import doc_key_columns, sanitized_text, split_words
from shardlog.llm.containment import ContainmentIndex, normalize_words, signature_length
from shardlog.llm.tasks import apply_text_udf
from shardlog.operators.frames import union_all
from shardlog.operators.ordering import OrderedGroups, running_sum
from shardlog.workspace import materialize

SHINGLE_WORDS = 5
THRESHOLD = 0.8
MAX_INDEX_BYTES = 64 << 20
# Shorter items, such as a multiple-choice letter, also occur in clean text and would be false positives.
MIN_ITEM_WORDS = 5
# This many consecutive words of an item are very unlikely to occur by chance.
EXCERPT_WORDS = 13

_MATCHES_SCHEMA = "array<struct<item_id: bigint, containment: double>>"


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    max_index_bytes: int = MAX_INDEX_BYTES,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and ``matches``, a sorted array of ``item_id`` and ``containment``, for each row of ``docs``.

    ``items`` has a bigint ``item_id`` and a ``text`` column. An item matches if the document contains at
    least a ``threshold`` fraction of its distinct shingles, ignoring position, case and punctuation. An item
    with fewer than ``shingle_words`` words must appear in full. One with fewer than ``min_item_words`` never
    matches; use :func:`find_short_items` to list those.

    Documents and items whose text is null or has no words never match. Duplicate documents are all returned,
    duplicate items count once, and ids may be null. Other columns are ignored. If there are no items, every
    array is empty.

    If the items' text and signatures exceed ``max_index_bytes``, they are searched in blocks, one pass per block.
    """
    match_columns = _iter_match_columns(
        items, shingle_words, threshold, max_index_bytes, min_item_words
    )
    return _with_matches(docs, F.col("doc_id"), match_columns)


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    threshold: float = THRESHOLD,
    max_index_bytes: int = MAX_INDEX_BYTES,
    min_item_words: int = MIN_ITEM_WORDS,
) -> DataFrame:
    """Return the rows of ``docs`` that have no :func:`find_contamination` matches, keeping all columns."""
    match_columns = _iter_match_columns(
        items, shingle_words, threshold, max_index_bytes, min_item_words
    )
    matches_df = _with_matches(docs, struct("*").alias("document"), match_columns)
    return matches_df.where(size("matches") == 0).select("document.*")


def find_short_items(
    items: DataFrame, min_item_words: int = MIN_ITEM_WORDS
) -> DataFrame:
    """Return the rows of ``items`` that the search skips because they are too short to indicate contamination."""
    n_words = apply_text_udf(
        items.sparkSession,
        lambda texts: pa.array(normalize_words(texts).counts),
        "bigint",
    )
    return items.where(n_words < min_item_words)


def with_excerpts(
    items: DataFrame, run_words: int, excerpt_words: int = EXCERPT_WORDS
) -> DataFrame:
    """Return the ``item_id`` and ``text`` of each item, plus extra rows for its excerpts.

    Excerpts are spaced so that any ``run_words`` consecutive words of an item contain one. Searching for them
    also detects an item that was split up, or from which a document quotes only a long passage.
    """
    if not 0 < excerpt_words <= run_words:
        raise ValueError("excerpt_words must be from 1 to run_words")
    words_df = items.select(
        "item_id", split_words(sanitized_text()).alias("words")
    ).where(size("words") >= run_words)
    starts_expr = f"sequence(1, size(words) - {excerpt_words - 1}, {run_words - excerpt_words + 1})"
    starts_df = words_df.selectExpr("*", f"explode({starts_expr}) as start")
    excerpts_df = starts_df.selectExpr(
        "item_id", f"array_join(slice(words, start, {excerpt_words}), ' ')"
    )
    return items.select("item_id", sanitized_text().alias("text")).union(excerpts_df)


def _with_matches(
    docs: DataFrame, passthrough_col: Column, match_columns: Iterator[Column]
) -> DataFrame:
    """Return ``passthrough_col`` and ``matches`` for each row.

    Blocks after the first run as separate jobs, one index at a time.
    """
    empty_matches = array().cast(_MATCHES_SCHEMA)

    def search_block(match_col: Column) -> DataFrame:
        return docs.select(
            passthrough_col,
            *doc_key_columns(),
            explode(array(match_col)).alias("matches"),
        )

    result_df = search_block(next(match_columns, empty_matches))
    if block_dfs := [
        materialize(search_block(col).select("doc", "version", explode("matches")))
        for col in match_columns
    ]:
        extra_matches_df = materialize(
            union_all(*block_dfs)
            .groupBy("doc", "version")
            .agg(collect_set("col").alias("more"))
        )
        joined_df = result_df.join(extra_matches_df, ["doc", "version"], "left")
        result_df = joined_df.withColumn(
            "matches", concat("matches", coalesce("more", empty_matches))
        ).select(*result_df.columns)
    return result_df.select(
        result_df.columns[0], sort_array(array_distinct("matches")).alias("matches")
    )


def _iter_match_columns(
    items: DataFrame,
    shingle_words: int,
    threshold: float,
    max_index_bytes: int,
    min_item_words: int,
) -> Iterator[Column]:
    """Yield one column expression per block of items, computing that block's matches in ``text``."""
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "shingle_words must be positive, and threshold above 0 and at most 1"
        )
    items_df = items.select(
        F.col("item_id").cast("bigint"),
        sanitized_text().alias("text"),
        lit(0).alias("all"),
    )
    item_bytes = octet_length("text").cast("bigint") + 8 * signature_length(threshold)
    ordered = OrderedGroups.of(items_df.distinct(), ["all"], ["item_id", "text"]).scan(
        filled=running_sum(item_bytes)
    )
    blocks_df = materialize(
        ordered.result().withColumn(
            "block", floor((F.col("filled") - item_bytes) / max_index_bytes)
        )
    )
    for (block,) in blocks_df.select("block").distinct().collect():
        block_table = (
            blocks_df.where(F.col("block") == block).select("item_id", "text").toArrow()
        )
        index = ContainmentIndex(
            block_table["text"].combine_chunks(),
            shingle_words,
            threshold,
            min_item_words,
        )
        yield _build_match_column(
            items.sparkSession, index, block_table["item_id"].to_pylist()
        )


def _build_match_column(
    spark: SparkSession, index: ContainmentIndex, item_ids: list[int | None]
) -> Column:
    broadcast_index = spark.sparkContext.broadcast((index, item_ids))

    def find_matches(texts: pa.Array) -> pa.Array:
        block_index, ids = broadcast_index.value
        matches = [[] for _ in range(len(texts))]
        for text_idx, item_idx, containment in block_index.search(texts):
            matches[text_idx].append((ids[item_idx], containment))
        return pa.array(
            matches,
            pa.list_(pa.struct({"item_id": pa.int64(), "containment": pa.float64()})),
        )

    return apply_text_udf(spark, find_matches, _MATCHES_SCHEMA)
