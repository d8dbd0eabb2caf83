"""Row-by-row Python reference implementations of every query, sharing no code with the library.

Each module mirrors a module in ``shardlog.queries``. Each query function takes :class:`Tables` and
yields the result rows as tuples.
"""

from __future__ import annotations

import functools
import hashlib
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from types import SimpleNamespace

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MICROSECOND = timedelta(microseconds=1)


class Tables:
    """Lazily load a directory's Parquet tables as lists of rows with one attribute per column."""

    def __init__(self, folder: str):
        self.folder = folder

    @functools.cache
    def __getattr__(self, name: str) -> list[SimpleNamespace]:
        if name.startswith("_"):
            raise AttributeError(name)
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]


def group_by_key(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def dedupe_by_key(items, key):
    return list({key(item): item for item in items}.values())


def md5(data: bytes) -> str:
    return hashlib.md5(data).hexdigest()


def digest(data: bytes | None) -> tuple:
    return (None, None) if data is None else (len(data), md5(data))


def truncate_to_minute(timestamp: datetime) -> datetime:
    return timestamp.replace(second=0, microsecond=0)


def hour(timestamp: datetime) -> datetime:
    return truncate_to_minute(timestamp).replace(minute=0)


def from_epoch_ms(epoch_ms: int) -> datetime:
    return EPOCH + timedelta(milliseconds=epoch_ms)


def is_number(text: str | None) -> bool:
    return text is not None and text.isascii() and text.isdigit()


def record_key(row) -> tuple:
    return row.shard_id, row.sequence_number, row.sub_sequence_number


def position(row) -> tuple[int, int]:
    return int(row.sequence_number), row.sub_sequence_number
