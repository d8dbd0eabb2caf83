"""Strictly typed access to parsed JSON.

Spark's variant casts coerce types, so ``5`` can be read as the string ``"5"`` and ``"5"`` as a
number. Log data needs strict typing: a value of the wrong type is treated as null.

Keys are read by casting to a struct, never through a path such as ``$.level``. Spark handles a
missing key in a path by throwing an exception, which costs about as much as parsing the whole log.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    expr,
    is_variant_null,
    isnotnull,
    isnull,
    lit,
    map_filter,
    schema_of_variant,
    try_element_at,
    try_variant_get,
    when,
)

# Keys set by the decoder. A log's own JSON cannot supply them.
RESERVED_KEYS = (
    "prefix",
    "postfix",
    "decoder_msg_type",
    "timestamp",
    "hostname",
    "rawlog",
)


def cast_lenient(value: Column | str, schema: str) -> Column:
    """Cast a variant to ``schema``, coercing scalars as needed. Parts that cannot be cast become null."""
    return try_variant_get(value, "$", schema)


def cast_strict(value: Column | str, schema: str = "string") -> Column:
    """Cast like :func:`cast_lenient`, except that a ``string`` in ``schema`` accepts only JSON strings.

    This relies on strings being the only JSON values that Spark casts to binary.
    """
    return cast_lenient(value, re.sub(r"\bstring\b(?!`)", "binary", schema)).cast(
        schema
    )


def get_field(value: Column | str, key: str) -> Column:
    """Return an object's ``key`` field as a variant. The result is SQL null only if the key is missing."""
    return cast_lenient(value, f"struct<`{key}`: variant>")[key]


def is_missing_or_null(value: Column | str) -> Column:
    """Check whether the value is missing or JSON null."""
    return isnull(value) | is_variant_null(value)


def is_object(value: Column | str) -> Column:
    return isnotnull(cast_lenient(value, "struct<_: binary>"))


def _is_array(value: Column | str) -> Column:
    return isnotnull(cast_lenient(value, "array<struct<_: binary>>"))


def _scalar_type(value: Column | str) -> Column:
    """Return the Spark type of a value castable to double, else null. This avoids traversing nested values."""
    return when(isnotnull(cast_lenient(value, "double")), schema_of_variant(value))


def is_integer(value: Column | str) -> Column:
    """Check whether the value is an integer literal that fits in 64 bits."""
    return _scalar_type(value).eqNullSafe("BIGINT")


def json_type(value: Column | str) -> Column:
    """Return the JSON type name: ``object``, ``array``, ``string``, ``boolean``, ``null`` or ``number``."""
    type_names = expr("map('STRING', 'string', 'BOOLEAN', 'boolean', 'VOID', 'null')")
    scalar_type_name = coalesce(
        try_element_at(type_names, schema_of_variant(value)), lit("number")
    )
    return (
        when(is_object(value), "object")
        .when(_is_array(value), "array")
        .when(isnotnull(value), scalar_type_name)
    )


def as_number(value: Column | str) -> Column:
    """Convert a JSON number to the nearest double. Numeric strings, booleans and all other types become null."""
    return when(
        ~_scalar_type(value).isin("STRING", "BOOLEAN"), cast_lenient(value, "double")
    )


def to_field_map(value: Column | str) -> Column:
    """Return the top-level fields of a log's JSON as a map, excluding the reserved keys."""
    return map_filter(
        cast_lenient(value, "map<string, variant>"),
        lambda key, _: ~key.isin(*RESERVED_KEYS),
    )


def string_field(name: str) -> Column:
    """Return a top-level field of a log's ``embedded`` JSON if it is a string, else null."""
    if name in RESERVED_KEYS:
        raise ValueError(f"{name} is reserved and never a field")
    return cast_strict("embedded", f"struct<`{name}`: string>")[name]
