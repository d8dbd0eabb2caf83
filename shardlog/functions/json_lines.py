"""Build and parse newline-delimited JSON in which each line has header columns followed by a verbatim JSON body."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    left,
    length,
    lit,
    regexp_replace,
    split,
    struct,
    substring_index,
    to_json,
)

# RFC 3339 with microseconds.
OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def build_json_line(header_cols: Iterable[str], body_key: str, body_col: str) -> Column:
    """Serialize ``header_cols`` as a JSON object and append the raw JSON in ``body_col`` under ``body_key``."""
    header_json = to_json(struct(*header_cols), OPTIONS | {"ignoreNullFields": "false"})
    return concat(
        regexp_replace(header_json, r"\}\z", f',"{body_key}":'), body_col, lit("}")
    )


def parse_line_header(body_key: str, schema: str) -> Column:
    """Parse the header of the line in ``value`` into a struct, ignoring everything from ``body_key`` onward."""
    return from_json(
        concat(substring_index("value", f',"{body_key}":', 1), lit("}")),
        schema,
        OPTIONS,
    )


def extract_line_body(body_key: str) -> Column:
    """Extract the raw JSON body from the line in ``value``."""
    remainder = split("value", f',"{body_key}":', 2)[1]
    return left(remainder, length(remainder) - 1)
