"""Group near-duplicate documents by the Hamming distance between their SimHash fingerprints.

Texts are read once and never shuffled for comparison. Fingerprints are deduplicated before the search,
so its cost does not depend on how many exact duplicates a document has.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, struct

from shardlog.llm.arrays import hash_strings
from shardlog.llm.columns import doc_key_columns
from shardlog.llm.components import connected_components
from shardlog.llm.pigeonring import Pigeonring
from shardlog.llm.tasks import apply_text_udf
from shardlog.llm.words import TokenizedTexts
from shardlog.operators.skew import broadcast_if_small
from shardlog.workspace import materialize, scratch

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BYTE_TO_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (bigint) and ``component_id`` for every row of ``docs``.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half of the text's ASCII-lowercased
    shingles, counting duplicates. A text shorter than ``shingle_words`` forms a single shingle. A text that is
    null or has no words gets fingerprint zero, which is matched like any other. Fingerprints match at a Hamming
    distance of at most ``max_distance``, and ``component_id`` is the smallest id in the connected component.

    Duplicate rows are all returned. Rows with a null id are matched like any other, and ``component_id`` is
    null only if every id in the group is null. Other columns are ignored. Empty input gives an empty result.
    """
    fingerprints_df, roots_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    component_ids_df = materialize(
        roots_df.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    )
    components_df = roots_df.select("fingerprint", "root").join(
        component_ids_df, "root"
    )
    return fingerprints_df.join(components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per group from :func:`near_duplicate_groups`, with all its columns unchanged.

    The row with the smallest id is kept, with null ids sorted last and ties broken by a hash of the text. Among
    rows with the same id and text, an arbitrary one is kept. Texts that are null or have no words form one group.
    """
    fingerprints_df, roots_df = _cluster_fingerprints(docs, shingle_words, max_distance)
    canonical_df = (
        roots_df.groupBy("root")
        .agg(F.min("earliest").alias("earliest"))
        .selectExpr("earliest.*", "true as stays")
    )
    key_counts_df = (
        fingerprints_df.groupBy("doc", "version")
        .count()
        .join(canonical_df, ["doc", "version"], "left")
    )
    # All other rows pass through unchanged. If these keys can be broadcast, only exact duplicates' texts are shuffled.
    dup_keys_df = materialize(key_counts_df.where("stays is null or count > 1"))
    keyed_df = docs.select(*doc_key_columns(), struct("*").alias("document"))
    deduped_df = keyed_df.join(
        broadcast_if_small(dup_keys_df.select("doc", "version")),
        ["doc", "version"],
        "anti",
    )
    if not dup_keys_df.where("stays").isEmpty():
        exact_dups_df = keyed_df.join(
            broadcast_if_small(dup_keys_df.where("stays")), ["doc", "version"], "semi"
        )
        deduped_df = deduped_df.union(exact_dups_df.dropDuplicates(["doc", "version"]))
    return deduped_df.select("document.*")


def _cluster_fingerprints(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each distinct fingerprint's first document and component ``root``."""
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    search = Pigeonring(max_distance)
    fingerprint = apply_text_udf(
        docs.sparkSession, partial(_compute_fingerprints, width=shingle_words), "bigint"
    )
    fingerprints_df = materialize(
        docs.select("doc_id", *doc_key_columns(), fingerprint.alias("fingerprint"))
    )
    first_doc_aggs = F.min("doc_id").alias("doc_id"), F.min(
        struct("doc", "version")
    ).alias("earliest")
    with scratch(docs.sparkSession) as persist:
        distinct_df = persist(
            fingerprints_df.groupBy("fingerprint").agg(*first_doc_aggs)
        )
        components_df = connected_components(
            search.links(distinct_df, persist)
        ).withColumnRenamed("node", "fingerprint")
        roots_df = distinct_df.join(components_df, "fingerprint", "left").withColumn(
            "root", coalesce("root", "fingerprint")
        )
        return fingerprints_df, materialize(roots_df)


def _hash_shingles(words: TokenizedTexts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every shingle and the index of the text it belongs to."""
    tokens = words.vocabulary.take(words.codes)
    window_starts, text_indices = words.windows(width)
    n_windows = max(len(tokens) - width + 1, 0)
    shifted = [tokens[offset:][:n_windows] for offset in range(width)]
    hashes = hash_strings(pc.binary_join_element_wise(*shifted, " "))[window_starts]

    short_indices = np.flatnonzero((words.counts > 0) & (words.counts < width))
    short_texts = pa.array(
        [" ".join(words.spelled(index)) for index in short_indices], pa.string()
    )
    return np.concatenate([hashes, hash_strings(short_texts)]), np.concatenate(
        [text_indices, short_indices]
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    hashes, text_indices = _hash_shingles(
        TokenizedTexts.of(pc.ascii_lower(texts)), width
    )
    n_shingles = np.bincount(text_indices, minlength=len(texts))
    # Counting byte values takes 8 passes over the hashes, whereas counting individual bits would take 64.
    bin_offsets = text_indices * 256
    bit_counts = [
        np.bincount(bin_offsets + byte_values, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ _BYTE_TO_BITS
        for byte_values in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return pa.array(
        np.packbits(2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1)
        .view(np.int64)
        .ravel()
    )
