"""Strictly parse JSON objects from text, once per row.

Spark's parser stops after the first value and ignores trailing content, so it would accept
``{"a": 1} and {"b": 2}``. To verify in the same pass that the entire text was consumed, a hash of the
text is inserted under a sentinel key before the final brace and must appear at the top level of the result.

Text that may be valid but exceeds parser or variant limits is reparsed into a truncated working copy. That
copy is never used for stored or exported fields, which are extracted directly from the source text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_parse_json

from shardlog.functions import json_source, outsize_json
from shardlog.functions.variants import RESERVED_KEYS, to_field_map
from shardlog.operators.frames import with_column_once, with_sql_columns
from shardlog.session import configure

# Use a reserved key so that the sentinel cannot shadow a user-visible field.
_SENTINEL_KEY = "decoder_msg_type"
_WHITESPACE_PATTERN = r"[ \t\r\n]*"


def _parse_between_braces(
    df: DataFrame, text_col: str, output_col: str, all_keys_count: bool = False
) -> DataFrame:
    """Parse ``text_col`` from its first ``{`` to its last ``}``, adding the surrounding text as ``_before`` and ``_after``."""
    configure(df.sparkSession)
    df = with_sql_columns(
        df,
        _before=f"substring_index({text_col}, '{{', 1)",
        _after=f"substring_index({text_col}, '}}', -1)",
    )
    length = (
        f"octet_length({text_col}) - octet_length(_before) - octet_length(_after) - 1"
    )
    unclosed_json = (
        f"string(substring(binary({text_col}), octet_length(_before) + 1, {length}))"
    )
    json_with_sentinel = f"""concat({unclosed_json}, ',"{_SENTINEL_KEY}":', string(xxhash64({text_col})), '}}')"""
    df = with_column_once(
        with_sql_columns(df, _sealed=f"if({length} > 0, {json_with_sentinel}, null)"),
        output_col,
        try_parse_json("_sealed"),
    )
    needs_reparse = f"""octet_length(_sealed) >= {outsize_json.MIN_OVERSIZED_BYTES} and if({output_col} is null,
        {outsize_json.may_be_valid("_sealed", _SENTINEL_KEY)}, {outsize_json.is_too_deep("_sealed")})"""
    if all_keys_count:
        needs_reparse += f" or {output_col} is not null and {json_source.has_lone_surrogate('_sealed')}"
    truncated_variant = outsize_json.to_truncated_variant(
        "_outsize", _SENTINEL_KEY, with_long_keys=all_keys_count
    )
    df = with_sql_columns(df, _outsize=f"if({needs_reparse}, _sealed, null)")
    df = with_column_once(
        df, output_col, expr(f"if(_outsize is null, {output_col}, {truncated_variant})")
    )
    sentinel_matches = f"try_variant_get({output_col}, '$.{_SENTINEL_KEY}', 'bigint') = xxhash64({text_col})"
    return df.withColumn(
        output_col, expr(f"if({sentinel_matches}, {output_col}, null)")
    ).drop("_sealed", "_outsize")


def parse_json_object(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Parse ``text`` into the variant ``output_col``, which is null unless the entire text is one valid JSON object."""
    validated_object = expr(rf"""case
        when {output_col} is not null and (_before || _after) rlike r'\A{_WHITESPACE_PATTERN}\z' then {output_col}
        when _text rlike r'\A{_WHITESPACE_PATTERN}\{{{_WHITESPACE_PATTERN}\}}{_WHITESPACE_PATTERN}\z' then parse_json(_text)
        end""")
    parsed_df = _parse_between_braces(df.withColumn("_text", text), "_text", output_col)
    return parsed_df.withColumn(output_col, validated_object).drop(
        "_text", "_before", "_after"
    )


def extract_embedded_json(df: DataFrame, body_col: str = "rawlog") -> DataFrame:
    """Extract the JSON object embedded in each log body.

    The object spans the first ``{`` to the last ``}`` and must have at least one key. Adds these columns:

    ``has_json``             whether the body contains such an object
    ``prefix``, ``postfix``  the text before and after the object
    ``n_fields``             the number of *fields*: top-level key-value pairs, excluding reserved keys
    ``embedded``             a variant that other operators use to look up individual fields; its reserved keys
                             should be ignored, and it omits data that a variant cannot represent

    To get all fields with their exact values, follow with :func:`with_fields` or :func:`with_fields_json`.
    """
    # Almost no value can be cast to this type, so the keys are listed without copying the values.
    keys_sql = "map_keys(try_cast(embedded as map<string, struct<_: binary>>))"
    n_reserved = " + ".join(
        f"int(array_contains(_keys, '{key}'))" for key in RESERVED_KEYS
    )
    return with_sql_columns(
        with_sql_columns(
            _parse_between_braces(df, body_col, "embedded", all_keys_count=True),
            _keys=keys_sql,
        ),
        has_json="embedded is not null",
        prefix="if(embedded is null, null, _before)",
        postfix="if(embedded is null, null, _after)",
        n_fields=f"coalesce(array_size(_keys) - ({n_reserved}), 0)",
    ).drop("_before", "_after", "_keys")


def _embedded_json_sql(body_col: str) -> str:
    """Return SQL for the embedded object's text, or null. Line breaks can only be JSON whitespace and become spaces."""
    length = f"octet_length({body_col}) - octet_length(prefix) - octet_length(postfix)"
    object_text = (
        f"string(substring(binary({body_col}), octet_length(prefix) + 1, {length}))"
    )
    return rf"replace(replace({object_text}, '\n', ' '), '\r', ' ')"


def with_json_members(df: DataFrame, body_col: str = "rawlog") -> DataFrame:
    """Add ``members``, the ``"key":value`` source text of each field. Requires :func:`extract_embedded_json`."""
    df = with_sql_columns(df, _object=_embedded_json_sql(body_col))
    df = with_column_once(
        df, "members", expr(json_source.extract_members_fast("_object", RESERVED_KEYS))
    )
    use_fast_path = (
        f"members is null or {json_source.is_fast_path_valid('members', 'n_fields')}"
    )
    members_sql = f"if({use_fast_path}, members, {json_source.extract_members_fallback('_object', RESERVED_KEYS)})"
    return with_sql_columns(df, members=members_sql).drop("_object")


def with_fields_json(
    df: DataFrame, *excluded_keys: str, body_col: str = "rawlog"
) -> DataFrame:
    """Add ``fields_json``, a single-line JSON object of all fields except ``excluded_keys``, exactly as logged."""
    excluded_sql = ", ".join(f"'{key}'" for key in excluded_keys)
    members_sql = (
        f"filter(members, member -> {json_source.extract_key('member')} not in ({excluded_sql}))"
        if excluded_keys
        else "members"
    )
    return with_sql_columns(
        with_json_members(df, body_col),
        fields_json=json_source.build_object(members_sql),
    ).drop("members")


def with_fields(df: DataFrame, body_col: str = "rawlog") -> DataFrame:
    """Split the fields losslessly between two new columns. Requires :func:`extract_embedded_json`.

    ``fields``      a map of the fields that a variant represents exactly, as variants; null if there is no JSON
    ``raw_fields``  a JSON object of the remaining fields, as logged; null if there are none (the usual case)

    A field is raw if it contains a value nested over 256 levels deep, a key of over 50,000 characters, an escaped lone
    surrogate, or a number whose sign and digits round-trip through neither a 38-digit decimal nor a double.
    """
    members_sql = json_source.extract_members_fallback("_object", RESERVED_KEYS)
    is_raw = json_source.let(
        "field",
        "concat('{', member, '}')",
        outsize_json.exceeds_variant_limits("field"),
    )
    variant_sql = json_source.parse_strict(
        json_source.build_object("array_except(members, raw)"), "variant"
    )
    struct_sql = f"struct({variant_sql} as held, if(size(raw) = 0, null, {json_source.build_object('raw')}) as raw)"
    split_sql = json_source.let(
        "members",
        members_sql,
        json_source.let("raw", f"filter(members, member -> {is_raw})", struct_sql),
    )
    df = with_sql_columns(df, _object=_embedded_json_sql(body_col))
    df = with_sql_columns(
        df,
        _parted=f"if({outsize_json.exceeds_variant_limits('_object')}, {split_sql}, null)",
    )
    fields = to_field_map(expr("if(_parted is null, embedded, _parted.held)"))
    return df.withColumns({"fields": fields, "raw_fields": col("_parted.raw")}).drop(
        "_object", "_parted"
    )


def prefilter_by_keyword(
    df: DataFrame, keyword: str, text_col: str = "rawlog"
) -> DataFrame:
    """Filter out logs whose JSON cannot contain ``keyword`` as a key or value, without parsing them.

    ``keyword`` must consist of letters and underscores, which JSON encodes either literally or as Unicode escapes.
    The same applies to JSON nested in an envelope, so ``text_col`` may be the body or the whole line.
    """
    return df.where(
        rf"contains({text_col}, '{keyword}') or contains({text_col}, r'\u00')"
    )


def ensure_embedded_json(df: DataFrame) -> DataFrame:
    """Apply :func:`extract_embedded_json` unless an earlier step has already parsed the bodies."""
    return df if "embedded" in df.columns else extract_embedded_json(df)
