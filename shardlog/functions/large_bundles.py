"""Split a large log bundle into smaller bundles with the same header, which Spark then parses one at a time.

Validation is all-or-nothing per bundle, but each chunk is parsed independently of the others. Event types are
therefore validated here, while the events are scanned.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

PIECE_BYTES = 4 << 20

_HEADER_STRING_FIELDS = ("messageType", "owner", "logGroup", "logStream")
_FILTERS = "subscriptionFilters"
_EVENTS = "logEvents"
_WHITESPACE = re.compile(r"[ \t\r\n]*")


class InvalidBundleError(Exception):
    """Raised when the text is not a single JSON object that matches the bundle schema."""


def _reject_constant(constant: str) -> None:
    raise InvalidBundleError(constant)


def _parse_bounded_int(digits: str) -> int:
    """Parse an integer, truncating long literals because Python rejects those with thousands of digits.

    Values that fit in 64 bits are exact, and out-of-range values stay out of range.
    """
    return int(digits[:21])


class _JsonScanner:
    """Scans the top levels of a JSON document and delegates nested values to the standard decoder."""

    _decode = json.JSONDecoder(
        parse_constant=_reject_constant, parse_int=_parse_bounded_int
    ).raw_decode

    def __init__(self, text: str):
        self.text, self.at = text, 0

    def takes(self, token: str) -> bool:
        self.at = _WHITESPACE.match(self.text, self.at).end()
        if matched := self.text.startswith(token, self.at):
            self.at = _WHITESPACE.match(self.text, self.at + 1).end()
        return matched

    def expect(self, token: str) -> None:
        if not self.takes(token):
            raise InvalidBundleError(f"no {token} at {self.at}")

    def value(self) -> object:
        try:
            value, self.at = self._decode(self.text, self.at)
        except json.JSONDecodeError as exc:
            raise InvalidBundleError(exc.msg) from None
        except RecursionError:
            return self._top_level()
        return value

    def key(self) -> str:
        if not isinstance(key := self.value(), str):
            raise InvalidBundleError("a key is no string")
        self.expect(":")
        return key

    def items(self, closing_token: str) -> Iterator[int]:
        """Yield the start offset of each item in the array or object just opened. The caller must consume the item."""
        if self.takes(closing_token):
            return
        yield self.at
        while self.takes(","):
            yield self.at
        self.expect(closing_token)

    def _top_level(self) -> list | dict:
        """Parse only the top level of a container too deep for the decoder, which is enough for schema validation."""
        if self.takes("["):
            return [self._scalar_or_skip() for _ in self.items("]")]
        self.expect("{")
        return {self.key(): self._scalar_or_skip() for _ in self.items("}")}

    def _scalar_or_skip(self) -> object:
        """Parse a scalar, or validate an array or object of any depth without recursion and return ``...``."""
        if not self.text.startswith(("[", "{"), self.at):
            return self.value()
        bracket_stack = []
        while True:
            closing_token = "]" if self.takes("[") else "}" if self.takes("{") else None
            if closing_token and not self.takes(closing_token):
                bracket_stack.append(closing_token)
            else:
                if not closing_token:
                    self.value()
                while bracket_stack and not self.takes(","):
                    self.expect(bracket_stack.pop())
            if not bracket_stack:
                return ...
            if bracket_stack[-1] == "}":
                self.key()


def _is_string_list(values: object) -> bool:
    return isinstance(values, list) and all(
        value is None or isinstance(value, str) for value in values
    )


def _is_valid_event(event: object) -> bool:
    if not isinstance(event, dict) or type(event.get("timestamp")) is not int:
        return False
    return -(2**63) <= event["timestamp"] < 2**63 and _is_string_list(
        [event.get("id"), event.get("message")]
    )


def _find_event_ranges(scanner: _JsonScanner) -> list[list[int]] | None:
    """Return ``[first event index, start offset, end offset]`` for each chunk, or None on a type mismatch."""
    if not scanner.takes("["):
        return [] if scanner.value() is None else None
    ranges, all_valid = [], True
    for index, start in enumerate(scanner.items("]")):
        all_valid &= _is_valid_event(scanner.value())
        if ranges and scanner.at - ranges[-1][1] <= PIECE_BYTES:
            ranges[-1][2] = scanner.at
        else:
            ranges.append([index, start, scanner.at])
    return ranges if all_valid else None


def _cut(text: str) -> list[tuple[int, bytes]]:
    scanner, header, ranges = _JsonScanner(text), {}, []
    scanner.expect("{")
    for _ in scanner.items("}"):
        if (key := scanner.key()) == _EVENTS:
            ranges = _find_event_ranges(scanner)
        elif key in (*_HEADER_STRING_FIELDS, _FILTERS):
            header[key] = scanner.value()
        else:
            scanner.value()
    filters_valid = header.get(_FILTERS) is None or _is_string_list(header[_FILTERS])
    if (
        scanner.at < len(text)
        or ranges is None
        or not filters_valid
        or not _is_string_list([*map(header.get, _HEADER_STRING_FIELDS)])
    ):
        raise InvalidBundleError("a wrong type, or text after the object")
    prefix = json.dumps({**header, _EVENTS: []}).removesuffix("]}")
    return [
        (first_index, f"{prefix}{text[start:end]}]}}".encode())
        for first_index, start, end in ranges or [[0, 0, 0]]
    ]


def split_bundle(text: bytes) -> list[tuple[int, bytes]]:
    """Split ``text`` into bundles of about ``PIECE_BYTES``, each paired with the index of its first event."""
    return (
        [(0, text)]
        if len(text) <= 2 * PIECE_BYTES
        else _cut(text.decode(errors="replace"))
    )
