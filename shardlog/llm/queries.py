"""Run each operator with production parameters on a directory containing these tables as ``<name>.parquet``.

``documents``   doc_id, text, lang, source, n_chars
``labels``      doc_id, quality (1 or 0), for a subset of the documents
``benchmark``   item_id, text
``pages``       page_id, url, html
``embeddings``  vec_id, embedding
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, crc32, lit, lower, lpad, posexplode

from shardlog.llm.collocations import mine_collocations
from shardlog.llm.columns import in_fold, split_words
from shardlog.llm.decontamination import find_contamination, find_short_items
from shardlog.llm.language import fit_language_model, identify_languages
from shardlog.llm.minhash import SimilarityConfig, find_near_duplicate_groups
from shardlog.llm.packing import pack_documents
from shardlog.llm.quality_ranker import (
    QualityRanker,
    fit_ranker,
    low_quality_share,
    preferences_from_labels,
    score_documents,
)
from shardlog.llm.quality_rules import score_by_rules
from shardlog.llm.sharding import build_lookup_table, write_shards
from shardlog.llm.simhash import near_duplicate_groups
from shardlog.llm.substrings import trim_repeated_substrings
from shardlog.llm.tasks import hint_shuffle_join
from shardlog.llm.token_records import read_token_records, write_token_records
from shardlog.llm.tokens import Encoding, tokenizer_file
from shardlog.llm.url_filter import ALLOW, BLOCK, classify_pages, create_rule_table
from shardlog.llm.whitening import (
    QuantizationGrid,
    fit_whitening,
    compute_identity_error,
    whiten,
)
from shardlog.operators.frames import with_column_once
from shardlog.operators.ordering import OrderedGroups, running_sum
from shardlog.session import configure
from shardlog.sources.tables import table_path
from shardlog.workspace import materialize, scratch, new_work_folder

VOCABULARY = "word_bpe_49k.json"
END_OF_TEXT = "<|endoftext|>"
RECORD_END_ID = 2
N_SHARDS = 64
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return configure(spark).read.parquet(table_path(data_dir, table))


def training_encoding(spark: SparkSession) -> Encoding:
    return Encoding.from_file(spark, tokenizer_file(VOCABULARY), END_OF_TEXT)


def fit_ranker_from_labels(
    docs: DataFrame, data_dir: str
) -> tuple[QualityRanker, float]:
    """Return a ranker and the fraction to reject, fitted on the labels of ``docs`` with a quarter held out."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels").select(
        "doc_id", "quality"
    )
    with scratch(docs.sparkSession) as persist:
        train_df = persist(
            labels.where(~_is_ranker_holdout()).join(
                hint_shuffle_join(docs.select("doc_id")), "doc_id", "semi"
            )
        )
        return fit_ranker(docs, preferences_from_labels(train_df)), low_quality_share(
            train_df
        )


def _is_ranker_holdout() -> Column:
    return in_fold(2, n_folds=4)


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all tokens into sequences of up to 4,096 and batches of up to 65,536, using 16 optimal length buckets."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), training_encoding(spark)
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are held out from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(1, n_folds=3)
    predictions_df = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each document, find the benchmark items with at least 80% of their five-word shingles contained in it."""
    docs, items = (
        read_corpus_table(spark, data_dir, table)
        for table in ("documents", "benchmark")
    )
    return find_contamination(docs, items).selectExpr(
        "doc_id",
        "size(matches) > 0 as contaminated",
        "bigint(size(matches)) as n_items",
        "coalesce(array_max(matches.containment), 0d) as containment",
        "array_join(matches.item_id, ',') as item_ids",
        f"bigint({find_short_items(items).count()}) as n_items_too_short",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as repeats of earlier 20-word windows, and hash the remaining text."""
    trimmed_df = trim_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return with_column_once(
        trimmed_df, "kept", split_words(coalesce("kept_text", lit("")))
    ).selectExpr(
        "document.doc_id",
        "size(kept) + n_removed as n_words",
        "n_removed",
        "sha2(array_join(kept, ' '), 256) as kept_sha256",
    )


def token_record_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token records, then read back each record's start offset, length and checksum."""
    path = new_work_folder(spark, "token-records")
    encoding = Encoding.from_file(spark, tokenizer_file(VOCABULARY), RECORD_END_ID)
    write_token_records(read_corpus_table(spark, data_dir, "documents"), path, encoding)
    records = read_token_records(spark, path).withColumn(
        "ids_crc32", crc32("token_bytes")
    )
    digests = materialize(records.drop("token_bytes").withColumn("corpus", lit(0)))
    cumsum = OrderedGroups.of(digests, ["corpus"], ["file", "offset"]).scan(
        end=running_sum(col("n_tokens"))
    )
    return cumsum.result().select(
        "doc_id", (col("end") - col("n_tokens")).alias("start"), "n_tokens", "ids_crc32"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to 64 shards, then read back each document's slot, shard and text size in bytes."""
    table = build_lookup_table(f"shard-{index:05d}" for index in range(N_SHARDS))
    sharded_df = write_shards(
        read_corpus_table(spark, data_dir, "documents"),
        new_work_folder(spark, "shards"),
        table,
    )
    return sharded_df.selectExpr(
        "doc_id", "slot", "shard", "bigint(coalesce(octet_length(text), 0)) as n_bytes"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its own URL, falling back to its alias URLs."""
    return classify_pages(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's learned quality score. Documents above the rejection quantile score at least 0.7."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_documents(docs, *fit_ranker_from_labels(docs, data_dir)).select(
        "doc_id",
        _is_ranker_holdout().alias("held_out"),
        "score",
        col("kept").cast("int").alias("predicted"),
    )


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the weighted vote of the quality rules."""
    scored_df = score_by_rules(read_corpus_table(spark, data_dir, "documents"))
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored_df.select("doc_id", *count_columns, "base_failed", "kept", "p_good")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component at Hamming distance <= 2."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language, with the counts used to score them."""
    phrases = mine_collocations(read_corpus_table(spark, data_dir, "documents"))
    return phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r", "n_words": "n"}
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first eight whitened components of each vector. ``deviation`` is null if it overflows 64 bits."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    whitening = fit_whitening(
        vectors, n_components=8, grid=QuantizationGrid(scale=1024, offset=100_000)
    )
    whitened_df = materialize(whiten(vectors, whitening))
    variance_ratios = whitening.explained.tolist()
    return whitened_df.select(
        "vec_id", "deviation", posexplode("whitened").alias("place", "value")
    ).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(whitening.n_vectors).cast("bigint").alias("n"),
        col("deviation").try_cast("bigint").alias("deviation"),
        col("value").alias("whitened"),
        lit(variance_ratios).cast("array<double>")[col("place")].alias("explained"),
        lit(compute_identity_error(whitened_df, len(variance_ratios))).alias(
            "identity_error"
        ),
    )


def minhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the smallest id in each document's connected component at five-word shingle Jaccard similarity >= 85%."""
    groups = find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"),
        SimilarityConfig(threshold=0.85),
    )
    return groups.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))
