"""SQL expression builders that split valid JSON into members without reserializing, preserving values verbatim.

A *member* is the source text of one top-level key-value pair.
"""

from __future__ import annotations

from collections.abc import Sequence

STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'

_UNLIMITED = 2**31 - 1
# A single regex extracts members nested up to this depth. Deeper objects fall back to bracket counting.
_FAST_PATH_MAX_DEPTH = 8
# Safe as a delimiter because valid JSON never contains this character unescaped.
_SPLIT_MARKER = r"\u0001"
# Matches the text up to an escaped unpaired surrogate.
_BEFORE_LONE_SURROGATE = (
    r"(?:[^\\]++|\\u[dD][89abAB]..\\u[dD][c-fC-F]|\\(?!u[dD][89a-fA-F]).)*+"
)


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body`` so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def strict_options(max_depth: int = _UNLIMITED) -> dict[str, str]:
    """Return Spark parser options that accept only standard JSON, with no length limit on strings or numbers."""
    limits = {
        "maxNestingDepth": str(max_depth),
        "maxNumLen": str(_UNLIMITED),
        "maxStringLen": str(_UNLIMITED),
    }
    return limits | {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict(text: str, data_type: str, max_depth: int = _UNLIMITED - 1) -> str:
    """Strictly parse the leading JSON value of ``text`` as ``data_type``. Only keys have a length limit."""
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in strict_options(max_depth + 1).items()
    )
    return (
        f"get(from_json('[' || {text} || ']', 'array<{data_type}>', map({options})), 0)"
    )


def split_by_brackets(text: str) -> str:
    """Split the text before each bracket, returning each ``piece``, its ``opens`` flag and the ``depth`` after the bracket.

    Depth is derived from a bracket's index among all brackets and its rank among the opening or closing ones.
    """
    segments = rf"""regexp_extract_all({text}, r'[\[\]{{}}](?:[^\[\]{{}}"]++|{STRING_PATTERN})*+', 0)"""
    indexed_segments = f"transform({segments}, (piece, place) -> struct(place as place, piece as piece))"
    depth = "abs(2 * rank + 1 - cut.place)"
    return f"""sort_array(flatten(transform(array(true, false), opens -> transform(
        filter({indexed_segments}, cut -> opens = (left(cut.piece, 1) in ('[', '{{'))),
        (cut, rank) -> struct(cut.place as place, cut.piece as piece, opens as opens, {depth} as depth)))))"""


def has_lone_surrogate(text: str) -> str:
    """Check whether the text contains an escaped unpaired surrogate, which UTF-8 cannot encode."""
    return (
        rf"(contains({text}, r'\u') and {text} rlike r'\A{_BEFORE_LONE_SURROGATE}\\u')"
    )


def escape_lone_surrogates(text: str) -> str:
    """Replace each lone surrogate with U+FFFD followed by its four hex digits, so distinct keys stay distinct."""
    return rf"regexp_replace({text}, r'\G({_BEFORE_LONE_SURROGATE})\\u', r'$1\\ufffd')"


def extract_key(member: str) -> str:
    """Extract and unescape the key at the start of ``member``."""
    prefix = f"""substring_index({member}, '"', 2)"""
    unescaped = parse_strict(
        escape_lone_surrogates(f"regexp_extract({member}, r'{STRING_PATTERN}', 0)"),
        "string",
    )
    return rf"""if(contains({prefix}, '\\'), {unescaped}, substring_index({prefix}, '"', -1))"""


def build_object(members: str) -> str:
    return f"concat('{{', array_join({members}, ','), '}}')"


def extract_members_fast(text: str, excluded_keys: Sequence[str]) -> str:
    """Extract members other than ``excluded_keys`` in one codegen pass. Valid only if :func:`is_fast_path_valid` holds."""
    value = rf'[^\[\]{{}}"]++|{STRING_PATTERN}'
    for _ in range(_FAST_PATH_MAX_DEPTH):
        nested = rf"[\[{{](?:{value})*+[\]}}]"
        value = rf'[^\[\]{{}}"]++|{STRING_PATTERN}|{nested}'
    member = rf'(?:[^\[\]{{}}",]++|{STRING_PATTERN}|{nested})*+(?=[,}}])'
    pattern = (
        rf'(?s)\G[{{,]\s*+(?:"(?:{"|".join(excluded_keys)})"{member}|({member}|.++))'
    )
    return f"array_remove(regexp_extract_all({text} || '{_SPLIT_MARKER}', r'{pattern}', 1), '')"


def is_fast_path_valid(members: str, n_keys: str) -> str:
    """Check that :func:`extract_members_fast` consumed the whole object and found each of the ``n_keys`` expected keys once."""
    return f"(size({members}) = {n_keys} and endswith(try_element_at({members}, -1), '{_SPLIT_MARKER}') is not true)"


def extract_members_fallback(text: str, excluded_keys: Sequence[str]) -> str:
    """Like :func:`extract_members_fast`, but supports any depth and escaped keys. Keeps the last of any duplicate keys."""
    commas_replaced = rf"""regexp_replace(cut.piece, r'\G((?:[^,"]++|{STRING_PATTERN})*+),', '$1{_SPLIT_MARKER}')"""
    marked_segment = f"case cut.depth when 0 then '' when 1 then {commas_replaced} else cut.piece end"
    segments = f"transform({split_by_brackets(text)}, cut -> {marked_segment})"
    sorted_members = f"""sort_array(transform(split(substring(array_join({segments}, ''), 2), '{_SPLIT_MARKER}'),
        (member, place) -> struct({extract_key("member")} as key, place as place, member as member)))"""
    excluded_literals = ", ".join(f"'{key}'" for key in excluded_keys)
    keep_condition = f"entry.key not in ({excluded_literals}) and not entry.key <=> get(keyed, rank + 1).key"
    return let(
        "keyed",
        sorted_members,
        f"filter(keyed, (entry, rank) -> {keep_condition}).member",
    )
