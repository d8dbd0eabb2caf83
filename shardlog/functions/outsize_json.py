"""SQL expressions for valid JSON that exceeds the limits of Spark's variant type.

This covers keys longer than 50,000 characters, nesting deep enough to overflow an executor's stack, numbers beyond
the precision or range of Spark's types, negative zero, and escaped lone surrogates. Stored and exported data keeps
such fields as raw JSON text; see ``json_source``. This module detects them, and builds a truncated variant of the
enclosing object so that its other fields can still be read.
"""

from __future__ import annotations

from shardlog.functions.json_source import (
    STRING_PATTERN,
    has_lone_surrogate,
    extract_key,
    let,
    split_by_brackets,
    parse_strict,
    escape_lone_surrogates,
)

# Spark traverses variants recursively. The 1,000 levels it can parse may overflow the stack and kill an executor.
_MAX_DEPTH = 256
# Shorter text cannot exceed the maximum depth or hit any limit of the default parser.
MIN_OVERSIZED_BYTES = 2 * _MAX_DEPTH
_MAX_KEY_LENGTH = 50_000
# A variant is at most 128 MiB, and at most a few times the size of its source text.
_MIN_VARIANT_OVERFLOW_BYTES = 16 << 20

# Matches the start of a number that may lose precision: a decimal has 38 digits and no negative zero, and a double
# safely holds 15 digits with a two-digit exponent.
_MAYBE_LOSSY_NUMBER_PATTERN = r"-?+(?:[0-9.]{39}|[0-9.]{16,}+[eE]|[0-9.]++[eE][-+]?+[0-9]{3}|0(?<=[:,\[\s]-0)[.0]*+(?=[,\]}\s]))"


def is_too_deep(text: str) -> str:
    """Check whether valid JSON exceeds the variant depth limit. Only text with enough brackets is parsed."""
    # Cheap pre-filter: such text has more than _MAX_DEPTH / 2 opening brackets of one kind, which a byte search finds.
    prefix_sizes = ", ".join(
        f"octet_length(substring_index({text}, '{bracket}', {_MAX_DEPTH // 2 + 1}))"
        for bracket in "[{"
    )
    size = f"octet_length({text})"
    return f"({size} > {MIN_OVERSIZED_BYTES} and least({prefix_sizes}) < {size} and {_is_rejected_by_parser(text)})"


def _is_rejected_by_parser(text: str) -> str:
    return f"{parse_strict(text, 'struct<>', _MAX_DEPTH)} is null"


def _has_precision_loss(text: str) -> str:
    def significant_digits(number: str) -> str:
        return f"btrim(regexp_replace({number}, '[eE].*|[-.]', ''), '0')"

    round_tripped = "to_json(try_parse_json(number))"
    preserves_type = f"number rlike '[eE]' or not (contains({round_tripped}, 'E') or number rlike '^-[.0]+$')"
    is_lossless = f"{significant_digits('number')} = {significant_digits(round_tripped)} and ({preserves_type})"
    numbers = f"regexp_extract_all({text}, r'{STRING_PATTERN}|({_MAYBE_LOSSY_NUMBER_PATTERN}[-+.0-9eE]*+)', 1)"
    # Skipping from one run of digits to the next is faster than trying the pattern at every character.
    return rf"""({text} rlike r'\A\D*+(?:(?!(?<=[-:,\[\s]){_MAYBE_LOSSY_NUMBER_PATTERN})[0-9.]++\D*+)*+.'
        and exists({numbers}, number -> number != '' and ({is_lossless}) is not true))"""


def exceeds_variant_limits(text: str) -> str:
    """Check whether converting a valid JSON object to a variant would be lossy."""
    has_long_key = (
        f"(octet_length({text}) > {_MAX_KEY_LENGTH} and {_is_rejected_by_parser(text)})"
    )
    return f"({has_long_key} or {is_too_deep(text)} or {has_lone_surrogate(text)} or {_has_precision_loss(text)})"


def to_truncated_variant(text: str, last_key: str, with_long_keys: bool) -> str:
    """Parse the leading JSON object in column ``text`` as a variant; null if it is invalid or lacks ``last_key``.

    Arrays and objects at depth 256 are emptied. Long keys are replaced by their digests, except for top-level keys
    when ``with_long_keys`` is set. An object that exceeds the variant size limit fails the job. This is slow and
    intended only for rare inputs.
    """
    is_long_key = f"endswith(token, ':') and length(token) > {_MAX_KEY_LENGTH}"
    digest = f"sha2({extract_key('token')}, 256)"
    tokens = rf"""regexp_extract_all({text}, r'(?s){STRING_PATTERN}?(?:[ \t\r\n]*+:)?|[^"]++', 0)"""
    shortened = f"""array_join(transform({tokens}, token -> case
        when {is_long_key} then concat('"', {digest}, '":')
        when endswith(token, ':') then {escape_lone_surrogates("token")}
        else token
        end), '', '?')"""
    depth_limited = f"""array_join(transform({split_by_brackets("shortened")}, cut -> case
        when cut.depth < {_MAX_DEPTH} then cut.piece
        when cut.depth = {_MAX_DEPTH} and cut.opens then left(cut.piece, 1)
        end), '')"""
    parsed = parse_strict(depth_limited, "variant")
    if with_long_keys:
        long_keys = f"transform(filter({tokens}, token -> {is_long_key}), token -> {extract_key('token')})"
        original_key = "coalesce(get(filter(long_keys, long_key -> sha2(long_key, 256) = key), 0), key)"
        restored = f"transform_keys(try_cast({parsed} as map<string, variant>), (key, _) -> {original_key})"
        parsed = let("long_keys", long_keys, f"to_variant_object({restored})")
    # The parser validates skipped values without recursion, so this works at any depth.
    is_valid = f"{parse_strict('shortened', f'struct<{last_key}: string>')}.{last_key} is not null"
    size_error = (
        "raise_error('a JSON object is larger than the 128 MiB that Spark can hold')"
    )
    parsed_or_error = f"coalesce({parsed}, if(octet_length(shortened) >= {_MIN_VARIANT_OVERFLOW_BYTES}, {size_error}, null))"
    return let("shortened", shortened, f"if({is_valid}, {parsed_or_error}, null)")


def may_be_valid(text: str, last_key: str) -> str:
    """Check whether text rejected by the default parser is worth retrying with :func:`to_truncated_variant`."""
    is_valid = (
        f"{parse_strict(text, f'struct<{last_key}: string>')}.{last_key} is not null"
    )
    return rf"""({text} rlike r'\A\{{\s*"' and (octet_length({text}) > {_MAX_KEY_LENGTH} or {is_valid}))"""
