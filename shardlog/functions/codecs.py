"""Decode the payload formats that Spark has no built-in function for: zlib, gzip and aggregated records.

This is the only Python UDF between records and logs. It returns raw bytes, splitting large bundles into
chunks; bundles, syslog lines and JSON are all parsed by Spark.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from shardlog.functions.large_bundles import InvalidBundleError, split_bundle

# Magic bytes of the wire formats. A zlib header specifies the deflate method and a window size, is
# divisible by 31 and has the preset dictionary flag unset (RFC 1950).
AGGREGATE_MAGIC = bytes.fromhex("F3 89 9A C2")
GZIP_MAGIC = bytes.fromhex("1F 8B")
ZLIB_HEADERS = frozenset(
    bytes((cmf, flg))
    for cmf in range(0x08, 0x80, 0x10)
    for flg in range(256)
    if (cmf * 256 + flg) % 31 == 0 and not flg & 0x20
)

# Maximum size of a Spark row.
MAX_ROW_BYTES = 2**31 - 2**20
# Compressed data is read in chunks, each of which decompresses to at most about 16 MiB.
_PIECE_BYTES = 16 << 10

_CHECKSUM_BYTES = 16
_VARINT, _FIXED_64, _DELIMITED, _GROUP_START, _GROUP_END, _FIXED_32 = range(6)
_FIXED_WIDTHS = {_FIXED_64: 8, _FIXED_32: 4}
# Protobuf tags (field number and wire type) for an aggregated record's sub-records, and for a
# sub-record's two required fields.
_RECORD_TAG = 3 << 3 | _DELIMITED
_RECORD_KEY_INDEX_TAG = 1 << 3 | _VARINT
_RECORD_DATA_TAG = 3 << 3 | _DELIMITED

_PARTS_DDL = """array<struct<
    data: binary, depth: int, is_bundle: boolean, error: string, first_event: int, layer: binary>>"""
_PART_TYPES = (
    pa.binary(),
    pa.int32(),
    pa.bool_(),
    pa.string(),
    pa.int32(),
    pa.binary(),
)
_BYTES_PER_ARROW_BATCH = 32 << 20


class PayloadPart(NamedTuple):
    """The result of decoding ``depth`` layers of a payload: a message, a bundle's JSON text or an error."""

    data: bytes | None
    depth: int = 0
    is_bundle: bool = False
    error: str | None = None
    first_event: int = 0
    """For a bundle chunk, the number of events in the preceding chunks."""
    layer: bytes | None = None
    """For nested payloads, the encoded bytes of a layer that failed to decode or may fail to parse downstream."""


_PARTS_TYPE = pa.list_(pa.struct(zip(PayloadPart._fields, _PART_TYPES, strict=True)))


class PayloadDecodeError(Exception):
    """Raised when a payload layer cannot be decoded. The argument is the row's error code."""


def _read_varint(data: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    for byte in data[offset : offset + 10]:
        offset += 1
        value |= (byte & 0x7F) << shift
        if byte < 0x80:
            return value, offset
        shift += 7
    raise PayloadDecodeError("bad_protobuf")


def _iter_protobuf_fields(data: bytes) -> Iterator[tuple[int, bytes]]:
    """Yield the tag and raw value of each top-level field of a protobuf message."""
    offset, open_groups = 0, []
    while offset < len(data):
        tag, start = _read_varint(data, offset)
        field_number, wire_type = divmod(tag, 8)
        offset = start
        if wire_type == _DELIMITED:
            length, start = _read_varint(data, start)
            offset = start + length
        elif wire_type == _VARINT:
            _, offset = _read_varint(data, start)
        elif wire_type in _FIXED_WIDTHS:
            offset += _FIXED_WIDTHS[wire_type]
        elif wire_type == _GROUP_START:
            open_groups.append(field_number)
        elif (
            wire_type != _GROUP_END
            or not open_groups
            or open_groups.pop() != field_number
        ):
            raise PayloadDecodeError("bad_protobuf")
        if field_number == 0 or offset > len(data):
            raise PayloadDecodeError("bad_protobuf")
        if not open_groups:
            yield tag, data[start:offset]
    if open_groups:
        raise PayloadDecodeError("bad_protobuf")


def deaggregate_records(data: bytes) -> list[bytes] | None:
    """Return an aggregated record's sub-records, or None if ``data`` lacks the magic bytes or a valid checksum."""
    if (
        not data.startswith(AGGREGATE_MAGIC)
        or len(data) < len(AGGREGATE_MAGIC) + _CHECKSUM_BYTES
    ):
        return None
    body = data[len(AGGREGATE_MAGIC) : -_CHECKSUM_BYTES]
    if not data.endswith(hashlib.md5(body, usedforsecurity=False).digest()):
        return None
    sub_records = [
        dict(_iter_protobuf_fields(value))
        for tag, value in _iter_protobuf_fields(body)
        if tag == _RECORD_TAG
    ]
    if not all(
        _RECORD_KEY_INDEX_TAG in record and _RECORD_DATA_TAG in record
        for record in sub_records
    ):
        raise PayloadDecodeError("bad_protobuf")
    return [record[_RECORD_DATA_TAG] for record in sub_records]


class PayloadDecoder:
    """Opens one record's payload. If it inflates to more than Spark can hold in a row, the job fails."""

    def __init__(self) -> None:
        self._n_held = 0

    def _decompress(
        self, data: bytes, window_bits: int, error: str, offset: int = 0
    ) -> tuple[bytes, int]:
        """Decompress the stream that starts at ``offset``, returning its bytes and its end offset."""
        decompressor = zlib.decompressobj(window_bits)
        chunks = []
        while not decompressor.eof:
            compressed_chunk = data[offset : offset + _PIECE_BYTES]
            if not compressed_chunk:
                raise PayloadDecodeError(error)
            try:
                chunks.append(decompressor.decompress(compressed_chunk))
            except zlib.error:
                raise PayloadDecodeError(error) from None
            bytes_read = len(compressed_chunk) - len(decompressor.unused_data)
            offset += bytes_read
            self._n_held += len(chunks[-1]) - bytes_read
            if self._n_held > MAX_ROW_BYTES:
                raise OverflowError(
                    f"a record inflates to more than the {MAX_ROW_BYTES} bytes that Spark can hold"
                )
        return b"".join(chunks), offset

    def members(self, data: bytes) -> list[PayloadPart]:
        """Split an aggregated record into sub-records without decompressing them. Other data passes through."""
        sub_records = deaggregate_records(data)
        return (
            [PayloadPart(data)]
            if sub_records is None
            else [PayloadPart(record, 1) for record in sub_records]
        )

    def inflate(self, data: bytes, depth: int = 0) -> list[PayloadPart]:
        """Decompress one layer of zlib. Other data passes through."""
        if data[:2] not in ZLIB_HEADERS:
            return [PayloadPart(data, depth)]
        return [
            PayloadPart(
                self._decompress(data, zlib.MAX_WBITS, "bad_zlib")[0], depth + 1
            )
        ]

    def decompress(self, data: bytes, depth: int = 0) -> list[PayloadPart]:
        """Decompress gzip data into one or more chunks of bundle text. Other data goes to :meth:`inflate`."""
        if not data.startswith(GZIP_MAGIC):
            return self.inflate(data, depth)
        chunks, offset = [], 0
        while offset < len(data):
            chunk, offset = self._decompress(
                data, 16 + zlib.MAX_WBITS, "bad_gzip", offset
            )
            chunks.append(chunk)
        try:
            return [
                PayloadPart(text, depth, True, first_event=event_idx)
                for event_idx, text in split_bundle(b"".join(chunks))
            ]
        except InvalidBundleError:
            raise PayloadDecodeError("bad_bundle") from None

    def deaggregate(self, data: bytes) -> list[PayloadPart]:
        """Split an aggregated record and inflate each sub-record once. Other data goes to :meth:`decompress`."""
        sub_records = deaggregate_records(data)
        if sub_records is None:
            return self.decompress(data)
        return [part for record in sub_records for part in self.inflate(record, 1)]

    def unwrap(self, data: bytes) -> list[PayloadPart]:
        """Decode all nested layers depth first. A corrupt layer becomes an error part without affecting its siblings."""
        parts, stack = [], [(data, 0)]
        while stack:
            data, depth = stack.pop()
            try:
                children = (
                    [self.inflate(data)[0].data]
                    if data[:2] in ZLIB_HEADERS
                    else deaggregate_records(data)
                )
                if children is None:
                    first, *rest = self.decompress(data, depth)
                    parts += [
                        first._replace(layer=data if first.is_bundle else None),
                        *rest,
                    ]
                else:
                    stack += [(child, depth + 1) for child in reversed(children)]
            except PayloadDecodeError as exc:
                parts.append(PayloadPart(None, depth, error=str(exc), layer=data))
        return parts


def decode_payload(
    payload: Column, method: Callable[[PayloadDecoder, bytes], list[PayloadPart]]
) -> Column:
    """Apply a :class:`PayloadDecoder` method, returning an array of :class:`PayloadPart` structs (null for null input)."""

    def decode_row(data: bytes) -> list[PayloadPart]:
        try:
            return method(PayloadDecoder(), data)
        except PayloadDecodeError as exc:
            return [PayloadPart(None, error=str(exc))]

    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Payloads can expand 1000x when decompressed, so bound the size of each output batch.
        for batch in batches:
            results, buffered_bytes = [], 0
            for data in batch.to_numpy(zero_copy_only=False):
                if data is None:
                    results.append(None)
                    continue
                results.append(decode_row(data))
                buffered_bytes += sum(
                    len(part.data) for part in results[-1] if part.data
                )
                if buffered_bytes > _BYTES_PER_ARROW_BATCH:
                    yield pa.array(results, _PARTS_TYPE)
                    results, buffered_bytes = [], 0
            if results:
                yield pa.array(results, _PARTS_TYPE)

    return arrow_udf(decode_batches, _PARTS_DDL)(payload)
