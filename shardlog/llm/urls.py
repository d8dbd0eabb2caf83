"""Column expressions for parsing URLs and extracting canonical and redirect targets from HTML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_join,
    array_position,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    get,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from shardlog.llm.columns import ascii_lower

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAMETER_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)="

# Comments and scripts are matched outside the capture group so that tags inside them are skipped.
_LINK_OR_META_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|script\b.*?(?:</script|\z)|((?:link|meta)\s[^<>]*+))"
)
_CANONICAL_REL_PATTERN = r"(?i)(^|\s)canonical(\s|\z)"
_REFRESH_TARGET_PATTERN = (
    r"""(?is)^\s*+[\d.]*+\s*+[;,]\s*+(?:url\s*+=\s*+)?+["']?+([^"']*)"""
)


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased text from the first ``://`` up to ``/``, ``?`` or ``#``, or empty if absent."""
    return ascii_lower(_extract_url_part(url, 1))


def extract_path(url: Column) -> Column:
    """Return the text after the host up to ``?`` or ``#``, or empty if the URL is null or has no ``://``."""
    return _extract_url_part(url, 2)


def normalize_url(url: Column) -> Column:
    """Normalize a URL so that variants servers routinely redirect between compare equal.

    Strips the scheme, leading ``www.``, default port, trailing slash, tracking parameters and fragment.
    Returns null if the URL has no host.
    """
    host = regexp_replace(extract_host(url), r"^www\.|:(80|443)\z", "")
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAMETER_PATTERN),
    )
    query = nullif(array_join(query_params, "&"), lit(""))
    return when(
        host != "",
        concat_ws(
            "?", concat(host, regexp_replace(extract_path(url), r"/\z", "")), query
        ),
    )


def extract_alias_targets(url: Column, html: Column) -> Column:
    """Return the absolute URLs of a page's canonical links and meta refresh redirects."""
    tags = regexp_extract_all(coalesce(html, lit("")), lit(_LINK_OR_META_PATTERN), 1)
    hrefs = transform(array_remove(tags, ""), _extract_href)
    valid_hrefs = F.filter(hrefs, lambda href: href.rlike("^[^#]"))
    return array_compact(transform(valid_hrefs, lambda href: resolve_href(url, href)))


def resolve_href(base_url: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base_url`` to an absolute URL.

    Returns null for schemes without a host, or if ``href`` is relative and ``base_url`` has no host.
    """
    path = regexp_extract(href, r"^[^?#]*", 0)
    base_dir = regexp_extract(extract_path(base_url), r"(?s)^.*/", 0)
    merged_path = (
        when(path == "", extract_path(base_url))
        .when(path.startswith("/"), path)
        .otherwise(concat(base_dir, path))
    )
    scheme = substring_index(base_url, "://", 1)
    query_and_fragment = substr(href, length(path) + 1)
    return (
        when(href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+://"), href)
        .when(
            href.rlike(r"^[A-Za-z][A-Za-z0-9+.-]*+:") | (extract_host(base_url) == ""),
            None,
        )
        .when(href.startswith("//"), concat(scheme, lit(":"), href))
        .otherwise(
            concat(
                scheme,
                lit("://"),
                extract_host(base_url),
                _remove_dot_segments(merged_path),
                query_and_fragment,
            )
        )
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


def _extract_attribute(tag: Column, name: str) -> Column:
    raw_value = regexp_extract(
        tag, rf"""(?i)\s{name}\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", 1
    )
    return btrim(raw_value, lit("\"' \t\r\n"))


def _extract_href(tag: Column) -> Column:
    is_link = lower(tag).startswith("link")
    href = when(
        is_link & _extract_attribute(tag, "rel").rlike(_CANONICAL_REL_PATTERN),
        _extract_attribute(tag, "href"),
    ).when(
        ~is_link & (lower(_extract_attribute(tag, "http-equiv")) == "refresh"),
        regexp_extract(_extract_attribute(tag, "content"), _REFRESH_TARGET_PATTERN, 1),
    )
    return replace(href, lit("&amp;"), lit("&"))


def _remove_dot_segments(path: Column) -> Column:
    """Resolve ``.`` and ``..`` by keeping the last segment at each depth, up to the path's final depth.

    A segment's depth is derived from its index with and without the ``..`` segments, so a single sort is enough.
    """
    segments = array_remove(split(regexp_replace(path, "^/", ""), "/"), ".")
    # Append a sentinel to mark the final depth: it sorts immediately after all retained segments.
    indexed_segments = transform(
        array_append(segments, "/"),
        lambda segment, i: struct(segment.alias("step"), i.alias("place")),
    )

    def add_depth(segment: Column, rank: Column) -> Column:
        return struct(
            (2 * rank - segment["place"]).alias("level"),
            -rank,
            segment["step"].alias("step"),
        )

    def keep_last_per_depth(parts: Column) -> Column:
        return F.filter(
            parts, lambda part, i: ~part["level"].eqNullSafe(get(parts, i - 1)["level"])
        )["step"]

    def join_segments(parts: Column) -> Column:
        return concat(
            lit("/"),
            array_join(
                F.slice(parts, 1, array_position(parts, "/").cast("int") - 1), "/"
            ),
        )

    sorted_segments = sort_array(
        transform(
            F.filter(indexed_segments, lambda segment: segment["step"] != ".."),
            add_depth,
        )
    )
    resolved_path = transform(
        transform(array(sorted_segments), keep_last_per_depth), join_segments
    )[0]
    return when(path.startswith("/") & ~path.contains("/."), path).otherwise(
        resolved_path
    )
