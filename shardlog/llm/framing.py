"""Length-delimited records with masked checksums, using TFRecord framing.

    uint64 length | uint32 masked CRC-32C of the length | payload | uint32 masked CRC-32C of the payload

All integers are little-endian. Masking keeps a checksum effective for data that itself contains checksums.
"""

from __future__ import annotations

import struct
from collections.abc import Sequence
from functools import cache

import numpy as np

from shardlog.llm.arrays import lengths_to_offsets

# The reflected Castagnoli polynomial, and the constant that the format adds to a rotated checksum.
_POLYNOMIAL = 0x82F63B78
_MASK_DELTA = 0xA282EAD8

_HEADER = struct.Struct("<QI")
_FOOTER = struct.Struct("<I")
_BLOCK_POWER = 5
_BLOCK_BYTES = 4 << _BLOCK_POWER


class CorruptRecordError(ValueError):
    """A record's length or checksum does not match its bytes."""


def frame(payloads: Sequence[bytes]) -> list[bytes]:
    """Encode each payload as a framed record."""
    lengths = [len(payload) for payload in payloads]
    checksums = masked_crc32c(
        [*(length.to_bytes(8, "little") for length in lengths), *payloads]
    ).tolist()
    return [
        _HEADER.pack(length, length_crc) + payload + _FOOTER.pack(payload_crc)
        for payload, length, length_crc, payload_crc in zip(
            payloads, lengths, checksums, checksums[len(payloads) :]
        )
    ]


def decode_records(records: Sequence[bytes]) -> list[bytes]:
    """Return each record's payload, or raise :class:`CorruptRecordError` with the index of the first corrupt record."""
    payloads = [record[_HEADER.size : -_FOOTER.size] for record in records]
    for index, (record, expected) in enumerate(zip(records, frame(payloads))):
        if record != expected:
            raise CorruptRecordError(index)
    return payloads


def masked_crc32c(messages: Sequence[bytes]) -> np.ndarray:
    checksums = crc32c(messages)
    return ((checksums >> 15) | (checksums << 17)) + np.uint32(_MASK_DELTA)


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Compute the CRC-32C of each message. Python's standard library has no implementation.

    A CRC is linear and ignores leading zeros, so all messages are split into blocks that are checksummed in
    one vectorized pass. Each block's CRC is then advanced over the blocks that follow it.
    """
    padded = [
        bytes(-(len(message) + 4) % _BLOCK_BYTES) + _crc_init_prefix() + message
        for message in messages
    ]
    n_blocks = np.array([len(message) // _BLOCK_BYTES for message in padded], np.int64)
    blocks = np.frombuffer(b"".join(padded), "<u4").reshape(-1, 1 << _BLOCK_POWER)
    registers = np.zeros(len(blocks), np.uint32)
    for column in blocks.T:
        registers = _advance(registers ^ column, 0)
    offsets = lengths_to_offsets(n_blocks)
    n_following = np.repeat(offsets[1:], n_blocks) - np.arange(len(blocks)) - 1
    for bit in range(int(n_following.max(initial=0)).bit_length()):
        to_advance = np.flatnonzero(n_following >> bit & 1)
        registers[to_advance] = _advance(registers[to_advance], _BLOCK_POWER + bit)
    return ~np.bitwise_xor.reduceat(registers, offsets[:-1])


def _advance(registers: np.ndarray, power: int) -> np.ndarray:
    """Return the CRC registers advanced over ``2 ** power`` 32-bit words of zeros."""
    low_table, high_table = _crc_shift_tables(power)
    return low_table.take(registers & 0xFFFF) ^ high_table.take(registers >> 16)


@cache
def _crc_shift_tables(power: int) -> np.ndarray:
    if power:
        return _advance(_crc_shift_tables(power - 1), power - 1)
    half_words = np.arange(1 << 16, dtype=np.uint32)
    registers = np.stack([half_words, half_words << 16])
    for _ in range(32):
        registers = (registers >> 1) ^ (registers & 1) * np.uint32(_POLYNOMIAL)
    return registers


@cache
def _crc_init_prefix() -> bytes:
    """Return the 4-byte prefix that takes a register from zero to all ones, the CRC-32C initial value."""
    register = 0xFFFFFFFF
    for _ in range(32):
        register = (
            (register ^ _POLYNOMIAL) << 1 | 1 if register >> 31 else register << 1
        )
    return register.to_bytes(4, "little")
