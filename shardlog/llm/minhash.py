"""Group near-duplicate documents by the Jaccard similarity of their shingle sets, using min-max hashing and LSH.

Documents whose signatures match in a band share a *bucket*. A bucket may hold a third of the corpus, so its
candidate pairs are never enumerated. Instead, texts are shuffled into bounded-size *comparison groups* (the
``meeting`` column), where full shingle sets are compared and only the edges of a spanning forest are kept.

1. A bucket's shortest document is its *leader*. Documents with the same shortest leader are split into blocks,
   and each block is compared with the leaders of its buckets. This resolves small buckets, and groups of
   duplicates of any size.
2. A bucket is *unresolved* if its members span multiple blocks and multiple components. Most such buckets are
   caused by a common passage, and are pruned because they share too few shingles with other components to reach
   the threshold. In the rest, every block outside the bucket's largest component is compared with every other
   block of the bucket.

Every pair in a bucket is therefore compared, connected or provably below the threshold. No bucket is truncated.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from shardlog.functions.payloads import byte_length
from shardlog.llm.arrays import (
    lengths_to_offsets,
    byte_lengths,
    run_start_mask,
    chunks,
    release_memory,
    chunk_text_batches,
    rebatch_by_key,
)
from shardlog.llm.columns import doc_key_columns, sanitized_text
from shardlog.llm.components import connected_components
from shardlog.llm.shingle_sets import LshBanding, ShingleSets
from shardlog.llm.tasks import prepare_session, short_lived_shuffles, hint_shuffle_join
from shardlog.operators.skew import broadcast_if_small
from shardlog.workspace import ScratchMaterializer, materialize, scratch

BLOCK_BYTES = 1 << 20

# Per-row overhead added to a document's text size, which bounds the number of short documents in a block.
_ROW_BYTES = 512
# A node identifies a document. Nodes sort by document id.
_NODE_SCHEMA = (
    "struct<doc: bigint, has_no_id: boolean, version: bigint, weight: bigint>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their sets of ``shingle_words``-word shingles reach a Jaccard similarity of ``threshold``."""

    shingle_words: int = 5
    threshold: float = 0.8
    band_rows: int = 5
    """Rows per LSH band. More rows give fewer false positives but need more bands. Reduced for low thresholds."""

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or self.band_rows < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingle_words and band_rows must be positive, and threshold above 0 and at most 1"
            )

    @property
    def ratio(self) -> Fraction:
        """The threshold as a ratio of small integers, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator()

    def sketches(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each ``node`` with the shingle count (``n_shingles``) and LSH ``buckets`` of its text."""
        banding = LshBanding.affordable(self.ratio, self.band_rows)
        for batch in chunk_text_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
            bucket_keys = banding.buckets(shingle_sets)
            buckets = pa.ListArray.from_arrays(
                lengths_to_offsets((shingle_sets.sizes > 0) * bucket_keys.shape[1]),
                bucket_keys.ravel(),
            )
            yield pa.record_batch(
                {
                    "node": batch["node"],
                    "n_shingles": shingle_sets.sizes,
                    "buckets": buckets,
                }
            )

    def shingles(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Replace the ``text`` column with a ``shingles`` column of shingle hashes."""
        for batch in chunk_text_batches(batches):
            shingle_sets = ShingleSets.of(batch["text"], self.shingle_words)
            hashes = pa.ListArray.from_arrays(
                shingle_sets.bounds,
                shingle_sets.hashes.view(np.int64)[shingle_sets.members],
            )
            yield batch.drop_columns("text").append_column("shingles", hashes)

    def links(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the verified edges within each comparison group. The input must be sorted by ``meeting``."""
        for batch in filter(len, rebatch_by_key(batches, "meeting")):
            group_starts = np.flatnonzero(run_start_mask(batch["meeting"].to_numpy()))
            for chunk in chunks(
                np.add.reduceat(
                    byte_lengths(batch["text"]).astype(np.int64), group_starts
                )
            ):
                offsets = np.append(group_starts, len(batch))[
                    chunk.start : chunk.stop + 1
                ]
                chunk_rows = batch[offsets[0] : offsets[-1]]
                shingle_sets = ShingleSets.of(chunk_rows["text"], self.shingle_words)
                spans = pairwise((offsets - offsets[0]).tolist())
                edges = [
                    pair
                    for span in spans
                    for pair in shingle_sets.spanning_links(*span, self.ratio)
                ]
                endpoints = np.array(edges, np.int64).reshape(-1, 2).T
                yield pa.record_batch(
                    [chunk_rows["node"].take(indices) for indices in endpoints],
                    ["node", "root"],
                )
            release_memory()


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in its component) for every row.

    Each document is represented by the distinct shingles of its full text, with A-Z lowercased. A text shorter than
    a shingle counts as one shingle. A null or wordless text has none and matches nothing. Every match is verified
    word for word on the two full sets. A pair exactly at the threshold is missed with a probability of at most one
    in a billion.

    Duplicate rows are all returned, and different texts with the same id are treated as separate documents. A row
    with a null id matches like any other, and ``component_id`` is null only if every id in the group is null. Other
    columns are ignored, and empty input gives empty output. ``block_bytes`` affects only performance.
    """
    return _join_roots(*_sketches_and_roots(docs, similarity, block_bytes)).selectExpr(
        "if(node.has_no_id, null, node.doc) as doc_id",
        "n_shingles",
        "if(root.has_no_id, null, root.doc) as component_id",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row per group from :func:`find_near_duplicate_groups`, with all its columns unchanged.

    The row with the smallest id is kept, with null ids last and ties broken by a hash of the text. Among rows with
    the same id and text, an arbitrary one is kept. Null and wordless texts match nothing, so they are all kept.
    Empty input gives empty output.
    """
    sketches, roots = _sketches_and_roots(docs, similarity, block_bytes)
    node_counts = _join_roots(
        sketches.where("n_shingles > 0").groupBy("node").count(), roots
    )
    duplicates = materialize(
        node_counts.where("node != root or count > 1").selectExpr(
            "node", "node = root as stays"
        )
    )
    keyed_docs = docs.select(_node_column(), struct("*").alias("document"))
    unique_docs = keyed_docs.join(broadcast_if_small(duplicates), "node", "anti")
    deduplicated_docs = keyed_docs.join(
        broadcast_if_small(duplicates.where("stays")), "node", "semi"
    ).dropDuplicates(["node"])
    return unique_docs.union(deduplicated_docs).select("document.*")


def _node_column() -> Column:
    doc, version = doc_key_columns()
    weight = byte_length(col("text").cast("string")) + _ROW_BYTES
    return (
        struct(doc, isnull("doc_id"), version, weight).cast(_NODE_SCHEMA).alias("node")
    )


def _sketches_and_roots(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Return one sketch per row, and the ``root`` of each ``node`` that is not the smallest in its component."""
    spark = prepare_session(docs.sparkSession)
    texts = docs.select(_node_column(), sanitized_text().alias("text"))
    sketches = texts.mapInArrow(
        similarity.sketches,
        f"node {_NODE_SCHEMA}, n_shingles bigint, buckets array<bigint>",
    )
    sketches = materialize(sketches)
    with scratch(spark) as materializer, short_lived_shuffles(spark):
        return sketches, _LshSearch(similarity, block_bytes, materializer).components(
            sketches, texts
        )


def _join_roots(df: DataFrame, roots: DataFrame) -> DataFrame:
    return df.join(hint_shuffle_join(roots), "node", "left").withColumn(
        "root", coalesce("root", "node")
    )


def _shortest_text_node(node_column: str) -> Column:
    """Return an aggregate that selects the node with the shortest text, which is the likeliest to match the others."""
    return F.min(struct(f"{node_column}.weight", col(node_column).alias("node")))[
        "node"
    ]


def _has_multiple_values(column: str) -> Column:
    return F.min(column) != F.max(column)


@dataclass(frozen=True)
class _LshSearch:
    """Resolves LSH buckets into connected components.

    Aggregates are materialized before they are joined, so that skewed join keys are split.
    """

    similarity: SimilarityConfig
    block_bytes: int
    keep: ScratchMaterializer

    def components(self, sketches: DataFrame, texts: DataFrame) -> DataFrame:
        """Return ``node`` and ``root`` for every document that is connected to a smaller node."""
        members = self._members(sketches)
        blocking_key = xxhash64(_shortest_text_node("leader"))
        leaders = collect_set("leader")
        blocks = self._blocks(
            members.groupBy("node").agg(
                blocking_key.alias("home"), leaders.alias("leaders")
            )
        )
        assignments = blocks.selectExpr(
            "block as meeting", "explode(array_append(leaders, node)) as node"
        )
        assignments = self.keep(assignments.distinct())
        texts = self.keep(
            texts.join(hint_shuffle_join(assignments), "node", "semi").distinct()
        )
        roots = connected_components(self._meet(assignments, texts))

        blocks_with_roots = _join_roots(blocks.select("node", "block"), roots)
        candidates = self._contested(
            self.keep(members.join(hint_shuffle_join(blocks_with_roots), "node")), texts
        )
        if candidates is None:
            return roots
        return connected_components(
            roots.union(self._meet(self._seats_across(candidates), texts))
        )

    def _members(self, sketches: DataFrame) -> DataFrame:
        """Return ``bucket``, ``node``, ``n_shingles`` and ``leader`` for each non-leader member of a bucket."""
        entries = sketches.distinct().select(
            "node", "n_shingles", explode("buckets").alias("bucket")
        )
        shared_buckets = self.keep(
            entries.groupBy("bucket").count().where("count > 1").select("bucket")
        )
        shared_entries = self.keep(
            entries.join(hint_shuffle_join(shared_buckets), "bucket")
        )
        leaders = self.keep(
            shared_entries.groupBy("bucket").agg(
                _shortest_text_node("node").alias("leader")
            )
        )
        return self.keep(
            shared_entries.join(hint_shuffle_join(leaders), "bucket").where(
                "node != leader"
            )
        )

    def _blocks(self, nodes: DataFrame) -> DataFrame:
        """Add ``block`` to distinct nodes, hash-partitioning each ``home`` key into blocks of about ``block_bytes``."""
        nodes = self.keep(nodes)
        block_counts = nodes.groupBy("home").agg(
            ceil(F.sum("node.weight") / self.block_bytes).alias("n_blocks")
        )
        with_block_counts = nodes.join(
            hint_shuffle_join(self.keep(block_counts)), "home"
        )
        return self.keep(
            with_block_counts.withColumn(
                "block", xxhash64("home", pmod(xxhash64("node"), "n_blocks"))
            )
        )

    def _meet(self, assignments: DataFrame, texts: DataFrame) -> DataFrame:
        """Compare the documents assigned to each comparison group (``meeting``) and return the verified edges."""
        grouped_texts = (
            assignments.join(hint_shuffle_join(texts), "node")
            .repartition("meeting")
            .sortWithinPartitions("meeting", "node")
        )
        return grouped_texts.mapInArrow(
            self.similarity.links, f"node {_NODE_SCHEMA}, root {_NODE_SCHEMA}"
        )

    def _contested(self, members: DataFrame, texts: DataFrame) -> DataFrame | None:
        """Return the members of unresolved buckets that could still match, or ``None`` if there are none.

        ``is_outside`` flags the members outside their bucket's largest component.
        """
        is_unresolved = _has_multiple_values("block") & _has_multiple_values("root")
        min_shingles = F.min("n_shingles").alias("fewest")
        unresolved_buckets = self.keep(
            members.groupBy("bucket")
            .agg(is_unresolved.alias("is_open"), min_shingles)
            .where("is_open")
        )
        if unresolved_buckets.isEmpty():
            return None
        members = self.keep(
            members.join(hint_shuffle_join(unresolved_buckets), "bucket")
        )
        with_overlap = members.join(
            hint_shuffle_join(
                self._n_foreign(members.select("node", "root").distinct(), texts)
            ),
            "node",
        )
        # Jaccard upper bound: at best, the other document has all n_foreign shingles, and only as many others as it
        # needs to reach the size of the bucket's smallest set.
        min_union_size = expr("n_shingles + greatest(fewest - n_foreign, 0)")
        ratio = self.similarity.ratio
        viable_members = self.keep(
            with_overlap.where(
                col("n_foreign") * ratio.denominator >= min_union_size * ratio.numerator
            )
        )
        largest_root = F.max(struct("count", "root"))["root"]
        is_split = _has_multiple_values("root").alias("is_split")
        split_buckets = (
            viable_members.groupBy("bucket", "root")
            .count()
            .groupBy("bucket")
            .agg(largest_root.alias("largest"), is_split)
        )
        split_buckets = self.keep(split_buckets.where("is_split"))
        if split_buckets.isEmpty():
            return None
        candidates = viable_members.join(hint_shuffle_join(split_buckets), "bucket")
        return self.keep(
            candidates.selectExpr(
                "bucket", "node", "leader", "root != largest as is_outside"
            )
        )

    def _n_foreign(self, nodes: DataFrame, texts: DataFrame) -> DataFrame:
        """Return an upper bound on the number of shingles each node shares with nodes of a different ``root``."""
        texts_with_roots = texts.join(hint_shuffle_join(nodes), "node")
        shingle_hashes = texts_with_roots.mapInArrow(
            self.similarity.shingles,
            f"node {_NODE_SCHEMA}, root {_NODE_SCHEMA}, shingles array<bigint>",
        )
        node_shingles = self.keep(shingle_hashes).select(
            "node", "root", explode("shingles").alias("shingle")
        )
        shared_shingles = (
            node_shingles.groupBy("shingle")
            .agg(_has_multiple_values("root").alias("is_foreign"))
            .where("is_foreign")
        )
        matches = node_shingles.join(
            hint_shuffle_join(self.keep(shared_shingles)), "shingle"
        )
        return self.keep(matches.groupBy("node").agg(count("*").alias("n_foreign")))

    def _seats_across(self, candidates: DataFrame) -> DataFrame:
        """Assign nodes to comparison groups, pairing each block that has ``is_outside`` nodes with each block in its buckets."""
        blocking_key = xxhash64(_shortest_text_node("leader"), F.max("is_outside"))
        blocks = self._blocks(
            candidates.groupBy("node").agg(blocking_key.alias("home"))
        ).select("node", "block")
        by_bucket_and_block = candidates.join(
            hint_shuffle_join(blocks), "node"
        ).groupBy("bucket", "block")
        bucket_blocks = self.keep(
            by_bucket_and_block.agg(F.max("is_outside").alias("has_outsiders"))
        )
        probe_blocks = bucket_blocks.where("has_outsiders").select(
            "bucket", col("block").alias("caller")
        )
        block_pair = array_distinct(sort_array(array("caller", "block"))).alias(
            "parties"
        )
        distinct_pairs = (
            bucket_blocks.join(hint_shuffle_join(probe_blocks), "bucket")
            .select(block_pair)
            .distinct()
        )
        block_assignments = distinct_pairs.select(
            xxhash64("parties").alias("meeting"), explode("parties").alias("block")
        )
        return block_assignments.join(hint_shuffle_join(blocks), "block").select(
            "meeting", "node"
        )
