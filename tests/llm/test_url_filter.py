"""Test URL filter rules, aliases and their precedence. All pages and URLs are synthetic."""

from __future__ import annotations

import random
import time
from urllib.parse import urljoin

import duckdb
from pyspark.sql.functions import col

from shardlog.llm import queries, queries_sql, urls
from shardlog.llm.url_filter import classify_pages, create_rule_table
from tests.llm import support
from tests.support import assert_rows, frame, write_parquet_atomically


def make_pages_df(spark, rows):
    return support.with_conflicting_columns(
        frame(spark, "page_id bigint, url string, html string", rows)
    ).coalesce(2)


def canonical(target):
    return f'<head><link rel="canonical" href="{target}"></head>'


def refresh(target):
    return f"""<META content="0; URL='{target}'" HTTP-EQUIV=Refresh>"""


def test_query_matches_sql_and_uses_no_python_udf(spark):
    pages = duckdb.read_parquet(f"{support.sample_data_dir()}/pages.parquet")
    expected = pages.query("pages", queries_sql.URL_RULE_MATCHES).fetchall()
    verdicts_df = queries.url_verdicts(spark, support.sample_data_dir())
    assert_rows(
        verdicts_df.selectExpr(
            "page_id", "host", "path", "rule", "if(rule is null, null, verdict)"
        ),
        expected,
    )
    assert not any(
        node in support.physical_plan(verdicts_df)
        for node in ("Python", "Arrow", "ExistingRDD")
    )
    assert support.physical_plan(verdicts_df).count("SortMergeJoin") == 1


def test_query_matches_brute_force_on_random_page_graph(spark, tmp_path):
    rng = random.Random(0)
    hosts = rng.choices(
        ["a.net", "example.net", "b.example.com", "c.org", "d.test"],
        [1, 2, 3, 9, 20],
        k=900,
    )
    host_paths = [
        (host, f"/{rng.choice(['en', 'de', 'fr'])}/{n}") for n, host in enumerate(hosts)
    ]
    all_urls = [f"http://{host}{path}" for host, path in host_paths]
    edges = {
        page_id: rng.randrange(900) for page_id in range(800) if rng.random() < 0.7
    }
    html_by_page = {
        page_id: rng.choice([canonical, refresh])(all_urls[target])
        for page_id, target in edges.items()
    }
    rows = [
        (page_id, all_urls[page_id], html_by_page.get(page_id))
        for page_id in range(800)
    ]
    write_parquet_atomically(
        tmp_path / "pages.parquet", "page_id bigint, url string, html string", rows
    )

    def find_longest_rule(host, path):
        matches = [
            (domain + prefix, verdict)
            for verdict, domain, prefix in queries.URL_RULES
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        return max(matches, key=lambda rule: len(rule[0]), default=None)

    roots = support.components(range(900), edges.items())
    rules = [find_longest_rule(*host_path) for host_path in host_paths]
    blocked_roots = {
        roots[n] for n, rule in enumerate(rules) if rule and rule[1] == "block"
    }
    inherited_verdicts = [
        (None, "block" if roots[n] in blocked_roots else "allow") for n in range(800)
    ]
    expected = [
        (n, *host_paths[n], *(rules[n] or inherited_verdicts[n])) for n in range(800)
    ]
    assert 100 < sum(row[3:] == (None, "block") for row in expected) < 500
    assert_rows(
        queries.url_verdicts(spark, str(tmp_path)).drop("alias_group", "blocked_alias"),
        expected,
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://a.NET/x?q=/1#f": ("a.net", "/x", "net/", "block"),
        "https://www.Example.net/en/1": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.com/de": ("example.com", "/de", None, "allow"),
        "http://b.net?x=http://c.net/": ("b.net", "", None, "allow"),
        "http://b.net:81/": ("b.net:81", "/", None, "allow"),
        "x\n://É.ORG/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "http://tie.test/1": ("tie.test", "/1", "tie.test", "allow"),
        f"http://{'a.' * 100_000}net/": (f"{'a.' * 100_000}net", "/", "net/", "block"),
        "file:///x": ("", "/x", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    extra_rules = [
        ("block", "Tie.test", None),
        ("allow", "tie.test", ""),
        ("block", None, "/"),
        ("other", "com", "/"),
    ]
    rules_df = frame(
        spark,
        "verdict string, host string, path string",
        [*queries.URL_RULES, *extra_rules, *extra_rules],
    )
    rows = [(n or None, url, None) for n, url in enumerate(cases)] * 2
    verdicts_df = classify_pages(make_pages_df(spark, rows), rules_df).drop(
        "alias_group", "blocked_alias"
    )
    assert_rows(verdicts_df, [(page_id, *cases[url]) for page_id, url, _ in rows])


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, monkeypatch):
    monkeypatch.setattr("shardlog.llm.url_filter.MAX_BROADCAST_RULE_BYTES", 0)
    spam_url = "http://spam.net/offer"
    cases = [
        ("http://mirror.test/a/b", canonical(spam_url), "block", spam_url),
        ("http://mirror.test/a/c/d", refresh("../b"), "block", spam_url),
        (
            "https://WWW.mirror.test:443/a/c/d/?utm_source=x#top",
            None,
            "block",
            spam_url,
        ),
        ("http://short.test/1", "", "block", spam_url),
        ("http://example.net/en/kept", canonical(spam_url), "allow", None),
        ("http://behind.test/", canonical("//example.net/en/kept"), "block", spam_url),
        (
            "http://example.com/de/old",
            refresh("http://moved.test/new?a=1&amp;b=2"),
            "block",
            None,
        ),
        (
            "http://moved.test/new?a=1&b=2",
            "<p>" * 500_000,
            "block",
            "http://example.com/de/old",
        ),
        ("http://moved.test/new?a=2", None, "allow", None),
        (
            "http://quote.test/",
            f"<!-- {canonical(spam_url)} --><script>'{refresh(spam_url)}'</script>",
            "allow",
            None,
        ),
        (
            "http://style.test/",
            f'<link rel="stylesheet" href="{spam_url}"><a href="{spam_url}">',
            "allow",
            None,
        ),
        ("http://loop.test/1", canonical("/2") + canonical("#self"), "allow", None),
        (
            "http://loop.test/2",
            canonical("1") + canonical("mailto:x@spam.net/"),
            "allow",
            None,
        ),
        (None, canonical(spam_url), "allow", None),
        *(
            (f"http://farm.test/{n}", canonical(spam_url), "block", spam_url)
            for n in range(200)
        ),
    ]
    redirects = [
        ("http://short.test/1", "http://hop.test/"),
        ("http://hop.test", "http://mirror.test/a/b"),
        (None, spam_url),
    ]
    verdicts_df = classify_pages(
        make_pages_df(
            spark, [(n, url, html) for n, (url, html, *_) in enumerate(cases)]
        ),
        create_rule_table(spark, queries.URL_RULES),
        frame(spark, "url string, target string", redirects),
    )
    assert_rows(
        verdicts_df.select("page_id", "verdict", "blocked_alias"),
        [(n, *case[2:]) for n, case in enumerate(cases)],
    )


def test_resolve_href_matches_urljoin(spark):
    hrefs = [
        "g",
        "./g/",
        "/g?x=../1",
        "//other.test/g",
        "?y",
        "../../../g",
        "g/../h#s",
        "ftp://f.test/",
    ]
    hrefs += [
        "/".join(
            [*random.Random(n).choices(["..", "..", ".", "x", "y", "z"], k=n % 20), "g"]
        )
        for n in range(99)
    ]
    pairs = [
        (base, href)
        for base in ("http://a.test/b/c/d?q", "https://a.test/")
        for href in hrefs
    ]
    df = frame(spark, "base string, href string", pairs)
    assert_rows(
        df.select("*", urls.resolve_href(col("base"), col("href"))),
        [(*p, urljoin(*p)) for p in pairs],
    )


def test_fully_resolves_megabyte_href_within_time_limit(spark):
    df = frame(
        spark,
        "base string, href string",
        [("http://a.test/", "a/" * 300_000 + "../" * 150_000 + "end")],
    )
    start_time = time.monotonic()
    assert_rows(
        df.select(urls.resolve_href(col("base"), col("href"))),
        [(f"http://a.test/{'a/' * 150_000}end",)],
    )
    assert time.monotonic() - start_time < 30


def test_empty_tables(spark):
    assert_rows(
        classify_pages(
            make_pages_df(spark, []), create_rule_table(spark, queries.URL_RULES)
        ),
        [],
    )
    verdicts_df = classify_pages(
        make_pages_df(spark, [(1, "http://a.net/", "")]), create_rule_table(spark, [])
    )
    assert_rows(verdicts_df, [(1, "a.net", "/", None, "allow", "a.net", None)])
