"""Mine templates such as ``no label found for <*>`` from free-text logs.

Tokens that contain a digit are masked up front. Other variables are inferred: if several lines differ
in only one token, that position becomes a wildcard, which can then match any number of tokens.
Multiline messages are grouped by their first line, and lines missing from too many of a group's variants
become whole-line wildcards. Each group therefore gets one template, not one per combination of lines.

Pairwise line comparison is avoided by grouping each token on the hashes of its prefix and suffix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    bit_xor,
    bool_or,
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    explode,
    expr,
    lit,
    md5,
    regexp_replace,
    split,
    trim,
    xxhash64,
)

from shardlog.analytics.log_content import log_text
from shardlog.functions.text import null_to_empty
from shardlog.operators.json_text import ensure_embedded_json
from shardlog.operators.skew import salted_join
from shardlog.workspace import ScratchMaterializer, materialize, scratch

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT_PATTERN = r"(?<![\w.-])[A-Za-z_.-]*+[0-9][\w.-]*+"
# With this many fixed tokens, a wildcard can match a span of any length. With fewer, the span cannot outnumber them.
_MIN_CONTEXT_WORDS = 3
# Minimum fraction of a multiline message's variants that must contain a line for it to stay fixed.
_FIXED_LINE_SHARE = 2 / 3


def _masked_lines(text: Column) -> Column:
    """Split the text into distinct non-blank lines, masking tokens that contain a digit."""
    normalized = regexp_replace(
        regexp_replace(text, _TOKEN_WITH_DIGIT_PATTERN, WILDCARD), r"[^\S\n]+", " "
    )
    return array_distinct(array_remove(split(trim(normalized), " ?\n ?"), ""))


def _places(lines_df: DataFrame) -> DataFrame:
    """Return one row per token, with the hash and fixed-token count of its prefix (``before``) and suffix (``after``).

    Prefix tokens are hashed with their offset from the start of the line and suffix tokens with their offset
    from the end, so neither hash depends on the number of tokens in between.
    """
    tokens_df = lines_df.selectExpr(
        "line_id", "size(words) as n_words", "posexplode(words) as (place, word)"
    )
    tokens_df = tokens_df.where("n_words > 1").withColumn(
        "n_after", expr("n_words - place - 1")
    )
    for side, offset_col in (("before", "place"), ("after", "n_after")):
        window = (
            Window.partitionBy("line_id")
            .orderBy(offset_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        context_hash = coalesce(
            bit_xor(xxhash64("word", offset_col)).over(window), lit(0)
        )
        tokens_df = tokens_df.withColumns(
            {
                side: context_hash,
                f"fixed_{side}": count_if(col("word") != WILDCARD).over(window),
            }
        )
    return tokens_df


def _find_wildcard_candidates(
    tokens_df: DataFrame, contexts_df: DataFrame
) -> DataFrame:
    """Find spans of ``width`` tokens starting at ``place`` whose prefix and suffix match a row of ``contexts_df``."""
    prefixes_df = (
        contexts_df.groupBy("before")
        .agg(collect_set("n_after").alias("tails"))
        .hint("rebalance")
    )
    starts_df = tokens_df.join(prefixes_df, "before").withColumn(
        "tail", explode(expr("filter(tails, n -> n <= n_after)"))
    )
    ends_df = tokens_df.selectExpr("line_id", "n_after as tail", "after", "fixed_after")
    return (
        starts_df.drop("after", "fixed_after")
        .join(ends_df, ["line_id", "tail"])
        .withColumn("width", expr("n_after - tail + 1"))
        .where(
            f"if(width = 1, word != '{WILDCARD}', fixed_before + fixed_after >= least(width, {_MIN_CONTEXT_WORDS}))"
        )
        .join(contexts_df, ["before", "after"], "semi")
    )


def _insert_wildcards(
    lines_df: DataFrame, min_variants: int, materializer: ScratchMaterializer
) -> DataFrame:
    """Replace variable ``words`` with wildcards, unless the new wildcards would outnumber the remaining fixed tokens."""
    tokens_df = materializer(_places(lines_df))
    is_variable = (count_distinct("word") >= min_variants) | bool_or(
        col("word") == WILDCARD
    )
    contexts_df = materializer(
        tokens_df.groupBy("before", "after", "n_after")
        .agg(is_variable.alias("varies"))
        .where("varies")
    )
    wildcards_df = (
        _find_wildcard_candidates(tokens_df, contexts_df)
        .selectExpr(
            "line_id", "place", "explode(sequence(place, place + width - 1)) as covered"
        )
        .groupBy("line_id")
        .agg(
            expr("collect_set(place) as starts"),
            expr("collect_set(nullif(covered, place)) as absorbed"),
        )
    )
    generalized_tokens = f"""array_compact(transform(words, (word, place) -> case
        when array_contains(absorbed, place) then null
        when array_contains(starts, place) then '{WILDCARD}'
        else word
        end))"""
    n_fixed_new, n_fixed_old = (
        f"size(array_remove({col_name}, '{WILDCARD}'))"
        for col_name in ("opened", "words")
    )
    n_new_wildcards = f"(size(opened) - {n_fixed_new}) - (size(words) - {n_fixed_old})"
    return (
        lines_df.select("line_id", "words")
        .join(wildcards_df, "line_id", "left")
        .selectExpr("*", f"{generalized_tokens} as opened")
        .selectExpr(
            "*",
            f"opened != words and {n_fixed_new} >= greatest({n_new_wildcards}, 1) as changed",
        )
        .selectExpr("line_id", "if(changed, opened, words) as words", "changed")
    )


def _generalize_until_stable(
    lines_df: DataFrame, min_variants: int, materializer: ScratchMaterializer
) -> DataFrame:
    """Insert wildcards until no line changes, since one pass can reveal further candidates.

    The loop terminates because every change reduces the number of tokens or of fixed tokens.
    """
    lines_df = materializer(lines_df)
    while True:
        with scratch(lines_df.sparkSession) as pass_materializer:
            lines_df = materializer.replace(
                lines_df, _insert_wildcards(lines_df, min_variants, pass_materializer)
            )
        if lines_df.where("changed").isEmpty():
            return lines_df


def _build_multiline_templates(
    shapes_df: DataFrame, min_variants: int, materializer: ScratchMaterializer
) -> DataFrame:
    """Build each shape's ``template`` from its ``lines``, collapsing consecutive variable lines into one wildcard."""
    variants_df = shapes_df.select("lines").where("size(lines) > 1").distinct()
    counts_df = materializer(
        variants_df.selectExpr("lines[0] as head", "explode(lines) as line")
        .groupBy("head", "line")
        .count()
    )
    groups_df = counts_df.where(f"line = head and count >= {min_variants}").selectExpr(
        "head", "count as n_variants"
    )
    variable_lines_df = counts_df.join(groups_df, "head").where(
        col("count") < _FIXED_LINE_SHARE * col("n_variants")
    )
    ordered_lines = f"sort_array(collect_list(struct(place, if(count is null, line, '{WILDCARD}') as line))).line"
    is_repeated_wildcard = f"line = '{WILDCARD}' and get(lines, n - 1) <=> '{WILDCARD}'"
    return (
        shapes_df.selectExpr(
            "shape_id",
            "get(lines, 0) as head",
            "posexplode_outer(lines) as (place, line)",
        )
        .join(variable_lines_df, ["head", "line"], "left")
        .groupBy("shape_id")
        .agg(expr(f"{ordered_lines} as lines"))
        .selectExpr(
            "shape_id",
            rf"array_join(filter(lines, (line, n) -> not ({is_repeated_wildcard})), '\n') as template",
        )
    )


def mine_log_templates(entries: DataFrame, min_variants: int = 3) -> DataFrame:
    """Return each entry's ``template``, its hash (``template_id``) and its wildcard count (``n_slots``).

    A position becomes a wildcard once ``min_variants`` distinct tokens, or variants of a multiline message, are
    seen. Lines with the same template are deduplicated within a message, so stack trace frames collapse into
    one line. The first line identifies the message and never becomes a whole-line wildcard.
    """
    logs_df = ensure_embedded_json(entries).select(
        "entry_id", _masked_lines(null_to_empty(log_text())).alias("lines")
    )
    logs_df = materialize(
        logs_df.selectExpr("*", r"md5(array_join(lines, '\n')) as shape_id")
    )
    shapes_df = logs_df.dropDuplicates(["shape_id"]).selectExpr(
        "shape_id", "posexplode_outer(lines) as (place, line)"
    )
    with scratch(entries.sparkSession) as materializer:
        shapes_df = materializer(shapes_df.withColumn("line_id", md5("line")))
        lines_df = (
            shapes_df.select("line_id", "line")
            .distinct()
            .selectExpr("line_id", "split(line, ' ') as words")
        )
        ordered_lines = "sort_array(collect_list(struct(place, array_join(words, ' ') as line))).line"
        generalized_df = materializer(
            shapes_df.join(
                _generalize_until_stable(lines_df, min_variants, materializer),
                "line_id",
                "left",
            )
            .groupBy("shape_id")
            .agg(expr(f"array_distinct(array_compact({ordered_lines})) as lines"))
        )
        templates_df = materialize(
            _build_multiline_templates(generalized_df, min_variants, materializer)
        )
    return salted_join(
        logs_df.drop("lines"), templates_df, ["shape_id"], "inner", "entry_id"
    ).selectExpr(
        "entry_id",
        "xxhash64(template) as template_id",
        "template",
        r"regexp_count(template, r'<\*>') as n_slots",
    )
