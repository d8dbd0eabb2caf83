"""Classify pages by URL rules and propagate blocks to every alias of a blocked URL.

A blocked site can be reached through other URLs: a shortener redirects to it, or a mirror declares it
canonical. Treating these links as undirected edges, each connected component of URLs forms one
*alias group*. Only DataFrame operations are used, and the HTML is read once and never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    greatest,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    size,
    split,
    startswith,
    struct,
    substring_index,
    when,
)

from shardlog.llm.columns import ascii_lower
from shardlog.llm.components import connected_components
from shardlog.llm.tasks import hint_shuffle_join
from shardlog.llm.urls import (
    normalize_url,
    extract_alias_targets,
    extract_host,
    extract_path,
)
from shardlog.workspace import materialize

ALLOW, BLOCK = "allow", "block"
MAX_BROADCAST_RULE_BYTES = 32 << 20

_RULE_OVERHEAD_BYTES = 64


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a short list of ``(verdict, host, path)`` tuples. Read long lists from files instead."""
    rule_array = array(*(struct(*map(lit, rule)) for rule in rules))
    typed_rules = rule_array.cast(
        "array<struct<verdict: string, host: string, path: string>>"
    )
    return spark.range(0, 1, numPartitions=1).select(inline(typed_rules))


def classify_pages(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``alias_group`` and ``blocked_alias`` for each page.

    ``pages`` has ``page_id``, ``url`` and ``html``. Alias edges come from its canonical links and refresh tags,
    and from the ``url`` and ``target`` columns of ``redirects``, such as a crawler's HTTP redirect log.

    A row of ``rules`` (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a
    prefix of the URL's path. The longest match wins, and ties go to ``allow``. A direct match is final, so an
    explicit allow takes precedence over any alias. Allows do not propagate, since a mirror could then bypass a
    block by pointing at an allowed page. A page with no matching rule is blocked if any URL in its alias group,
    crawled or not, is blocked by a rule; ``blocked_alias`` then holds the smallest such URL. Otherwise it is allowed.

    A null URL, or one without ``://``, has an empty host and path and no aliases. Null HTML adds no edges,
    and links of any length are resolved without truncation.
    A null rule path matches every path; rules with no host or an unknown verdict are ignored. Duplicate rows
    and null ids are preserved. Other columns are ignored. Empty input gives empty output.
    """
    url = col("url").cast("string")
    targets = extract_alias_targets(url, col("html").cast("string"))
    crawled = materialize(pages.select("page_id", url, targets.alias("targets")))
    edges = crawled.select("url", explode("targets").alias("target"))
    if redirects is not None:
        edges = edges.union(redirects.select("url", "target"))
    groups = connected_components(
        edges.select(
            *(normalize_url(col(column)).alias(column) for column in edges.columns)
        )
    )

    match_rules = _build_rule_matcher(rules)
    all_urls = crawled.select("url").union(
        edges.select(explode(array("url", "target")))
    )
    aliases = _resolve_aliases(
        match_rules(all_urls).where(col("verdict") == BLOCK), groups
    )
    annotated_pages = (
        match_rules(crawled)
        .withColumn("node", normalize_url(url))
        .join(hint_shuffle_join(aliases), "node", "left")
    )
    return annotated_pages.select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce(
            "verdict", when(isnull("blocked_alias"), ALLOW).otherwise(BLOCK)
        ).alias("verdict"),
        coalesce("root", "node").alias("alias_group"),
        when(isnull("rule"), col("blocked_alias")).alias("blocked_alias"),
    )


def _resolve_aliases(blocked_urls: DataFrame, groups: DataFrame) -> DataFrame:
    """Return ``node``, ``root`` and ``blocked_alias`` for each URL that is blocked or is not the root of its group."""
    blocked_nodes = blocked_urls.select(
        "url", normalize_url(col("url")).alias("node")
    ).join(hint_shuffle_join(groups), "node", "left")
    root = coalesce("root", "node").alias("root")
    blocked_groups = materialize(
        blocked_nodes.groupBy(root).agg(F.min("url").alias("blocked_alias"))
    )
    members = groups.join(hint_shuffle_join(blocked_groups), "root", "left")
    return materialize(
        members.unionByName(blocked_groups.withColumn("node", col("root")))
    )


def _build_rule_matcher(rules: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that adds the longest ``rule`` matching each row's ``url``, along with its ``verdict``.

    The rules are broadcast to avoid a shuffle, unless they exceed ``MAX_BROADCAST_RULE_BYTES``.
    """
    valid_rules = rules.where(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "verdict",
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("prefix"),
    )
    rule = concat("domain", "prefix")
    n_bytes, label_counts = valid_rules.agg(
        F.sum(octet_length(rule) + _RULE_OVERHEAD_BYTES),
        collect_set(size(split("domain", r"\."))),
    ).first()
    ranked_rule = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict", "prefix"
    )
    rules_by_domain = materialize(
        valid_rules.groupBy("domain").agg(collect_set(ranked_rule).alias("rules"))
    )
    lookup = (
        broadcast(rules_by_domain)
        if (n_bytes or 0) <= MAX_BROADCAST_RULE_BYTES
        else hint_shuffle_join(rules_by_domain)
    )

    def match_rules(df: DataFrame) -> DataFrame:
        url = col("url")
        null_rule = lit(None).cast(rules_by_domain.schema["rules"].dataType.elementType)
        matched = df.withColumns(
            {"host": extract_host(url), "path": extract_path(url), "best": null_rule}
        )
        longest_match = array_max(
            F.filter("rules", lambda candidate: startswith("path", candidate["prefix"]))
        )
        for n_labels in label_counts:
            matched = matched.withColumn(
                "domain", substring_index("host", ".", -n_labels)
            )
            matched = matched.join(lookup, "domain", "left").withColumn(
                "best", greatest("best", longest_match)
            )
            matched = matched.drop("rules")
        return matched.select(*df.columns, "best.rule", "best.verdict")

    return match_rules
