"""Find collocations: phrases that occur far more often than the frequencies of their parts would suggest.

All counts are exact and cover the full corpus; see ``prefix_free`` for how they are computed. A phrase is never more
frequent than any of its subphrases, so phrases are counted in order of increasing length, and those with an
infrequent subphrase are pruned before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shardlog.llm.columns import UNDETERMINED, sanitized_text
from shardlog.llm.prefix_free import MEAN_CHUNK_WORDS, PrefixFreeParse
from shardlog.llm.tasks import short_lived_shuffles, hint_shuffle_join
from shardlog.operators.frames import union_all
from shardlog.workspace import ScratchMaterializer, materialize, scratch

SCORE_SCALE = 1_000_000

_MAX_RANK_BUCKETS = 1024


@dataclass(frozen=True)
class CollocationRules:
    max_words: int = 3
    """Maximum number of words in a candidate phrase. The minimum is two."""
    min_count: int = 10
    """Minimum number of occurrences of a candidate within its language."""
    absorbed_percent: int = 50
    """A candidate is dropped if a single longer candidate containing it has at least this percentage of its count."""
    top: int | None = 2000
    """Number of phrases to return per language. If None, all phrases are returned, unranked."""

    def __post_init__(self) -> None:
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("max_words must be at least 2, and min_count positive")


def mine_collocations(
    docs: DataFrame,
    rules: CollocationRules = CollocationRules(),
    chunk_words: int = MEAN_CHUNK_WORDS,
) -> DataFrame:
    """Return the top-scoring phrases for each ``lang`` in ``docs``.

    Texts are ASCII-lowercased and split into segments at ``. , ; : ! ?`` and line breaks. A phrase is a run of
    consecutive words within one segment, and overlapping occurrences are all counted.

    ``lang``, ``rank``, ``phrase``   ranked by score descending, then count descending, then the phrase's bytes
    ``count``                        number of occurrences of the phrase
    ``left_count``, ``right_count``  counts of its two parts at the lowest-scoring split (the first one on ties)
    ``n_words``                      total word count of the language
    ``score``                        a million times ``count ** 2 / (left_count * right_count)``, rounded down

    A null ``lang`` becomes ``und``. Null and empty texts contribute nothing, long texts are not truncated, and
    duplicate rows are counted each time. Other columns are ignored, and empty input gives empty output.
    ``chunk_words`` affects only performance.
    """
    parser = PrefixFreeParse(rules.max_words - 1, chunk_words)
    language = coalesce(make_valid_utf8(col("lang").cast("string")), lit(UNDETERMINED))
    with scratch(docs.sparkSession) as materializer:
        with short_lived_shuffles(docs.sparkSession):
            chunks = parser.dictionary(
                docs.select(language.alias("lang"), sanitized_text().alias("text"))
            )
            # Chunks in the same language share the most phrases, so sorting improves aggregation before the shuffle.
            dictionary = materializer(chunks.sortWithinPartitions("lang"))
            frequent = _frequent_phrases(parser, dictionary, rules, materializer)
        totals = dictionary.groupBy("lang").agg(
            expr("sum(n_words * frequency) as n_words")
        )
        ranked = _rank_top_phrases(
            _score_candidates(
                _drop_subsumed_phrases(frequent, rules.absorbed_percent), frequent
            ),
            rules.top,
        )
        columns = (
            "lang",
            "rank",
            "phrase",
            "count",
            "left_count",
            "right_count",
            "n_words",
            "score",
        )
        return materialize(ranked.join(materializer(totals), "lang").select(*columns))


def _frequent_phrases(
    parser: PrefixFreeParse,
    dictionary: DataFrame,
    rules: CollocationRules,
    materializer: ScratchMaterializer,
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``count`` and ``width`` of the phrases and single words that meet ``min_count``."""
    levels = []
    for width in range(1, rules.max_words + 1):
        phrases = parser.frequent_phrases(
            dictionary, width, rules.min_count, parts=levels[-1] if levels else None
        )
        levels.append(materializer(phrases).withColumn("width", lit(width)))
    return union_all(*levels)


def _drop_subsumed_phrases(frequent: DataFrame, threshold_percent: int) -> DataFrame:
    """Return the candidates, excluding those where one longer candidate has ``threshold_percent`` of their count."""
    subphrases = (
        frequent.where("width > 2")
        .selectExpr("*", "explode(sequence(2, width - 1)) as length")
        .selectExpr("*", "explode(sequence(length, width)) as last")
        .groupBy(
            "lang",
            expr(
                "substring_index(substring_index(phrase, ' ', last), ' ', -length) as phrase"
            ),
        )
        .agg(F.max("count").alias("longer_count"))
    )
    is_subsumed = 100 * _to_decimal("longer_count") >= threshold_percent * _to_decimal(
        "count"
    )
    candidates = frequent.where("width > 1").join(
        hint_shuffle_join(subphrases), ["lang", "phrase"], "left"
    )
    return candidates.where(~is_subsumed.eqNullSafe(True))


def _score_candidates(candidates: DataFrame, frequent: DataFrame) -> DataFrame:
    """Return each candidate with the counts and score of its lowest-scoring split."""
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, width - 1)) as cut"
    ).selectExpr(
        "*",
        "substring_index(phrase, ' ', cut) as left",
        "substring_index(phrase, ' ', cut - width) as right",
    )
    for side in ("left", "right"):
        part_counts = frequent.selectExpr(
            "lang", f"phrase as `{side}`", f"count as {side}_count"
        )
        splits = splits.join(hint_shuffle_join(part_counts), ["lang", side])
    numerator = _to_decimal("count") * _to_decimal("count")
    denominator = _to_decimal("left_count") * _to_decimal("right_count")
    score = call_function("div", numerator * SCORE_SCALE, denominator).alias("score")
    min_score_split = F.min(struct(score, "cut", "left_count", "right_count")).alias(
        "weakest"
    )
    return (
        splits.groupBy("lang", "phrase", "count")
        .agg(min_score_split)
        .select("lang", "phrase", "count", "weakest.*")
    )


def _to_decimal(count_col: str) -> Column:
    """Cast a count to decimal so that products are exact up to 38 digits."""
    return col(count_col).cast("decimal(19, 0)")


def _rank_top_phrases(phrases: DataFrame, top_k: int | None) -> DataFrame:
    """Add ``rank`` and keep the ``top_k`` phrases per language.

    Phrases are ranked within hash buckets first, so that no single task has to sort a whole language.
    """
    if top_k is None:
        return phrases.withColumn("rank", lit(None).cast("bigint"))
    n_buckets = min(
        int(phrases.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        _MAX_RANK_BUCKETS,
    )
    phrases = phrases.withColumn("heat", pmod(xxhash64("phrase"), lit(n_buckets)))
    for partition_cols in (["lang", "heat"], ["lang"]):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("count"), "phrase"
        )
        phrases = phrases.withColumn(
            "rank", row_number().over(window).cast("bigint")
        ).where(col("rank") <= top_k)
    return phrases
