"""Track a stream's keys to deduplicate new loads without scanning the full key history.

Keys are stored per load, sorted by position, in files of bounded size. An index records each file's min/max
position per ``lane``, a logical partition such as a shard or a queue. A key above its lane's high-water mark is
known to be new without reading any key files. Other keys (duplicates and late records) are looked up only in the
files whose ranges contain them.

Each write adds an index page. The page lists the files of the most recent writes and rolls up older writes into
one range per lane for every 8, 64, 512, etc. writes. Each rolled-up range points to the page with its details. The
size of the latest page and the lookup depth therefore grow logarithmically with the number of loads.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    input_file_name,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    substring_index,
    when,
    xxhash64,
)

from shardlog.functions.positions import is_sequence_number, sortable_sequence
from shardlog.operators.frames import union_all
from shardlog.operators.records import RECORD_KEY, FALLBACK_ID
from shardlog.operators.skew import broadcast_if_small, collect_if_small
from shardlog.sinks.tables import SnapshotTable, Table

KEYS_PER_FILE = 500_000

_FANOUT = 8
# Groups use non-negative lanes. Keyless records share one lane, where their fallback IDs sort them by file.
_KEYLESS_LANE = -1
# Non-numeric sequences have no ordering, so they are hashed into dedicated lanes to keep ranges narrow.
_UNORDERED_LANES = 1024


class KeyLedger:
    """A persistent set of ``key`` values, with one lane per ``group``. The key must include ``sequence_number``.

    Rows without a record key are identified by their ``FALLBACK_ID`` column, and are always new if they have none.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = RECORD_KEY,
        group: Sequence[str] = ("shard_id",),
    ):
        self._key = [*key, FALLBACK_ID]
        self._group = group
        self._keys = Table(spark, path, options={"maxRecordsPerFile": KEYS_PER_FILE})
        self._pages = SnapshotTable(spark, f"{path}/_index")

    def exists(self) -> bool:
        return self._keys.exists()

    def read(self) -> DataFrame:
        return self._keys.read()

    def add(self, rows: DataFrame, load: str) -> None:
        """Store and index the keys of ``rows``, unless this load has already been added."""
        keys = self._located(self._keys_of(rows).distinct())
        sorted_keys = keys.repartitionByRange("lane", "place").sortWithinPartitions(
            "lane", "place"
        )
        self._keys.write_once(sorted_keys.select(*self._key), load)
        self._complete_index()

    def follow(
        self,
        table: Table,
        extract_keys: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    ) -> KeyLedger:
        """Add any missing writes of ``table`` and return this ledger. This keeps the two in sync after a crash."""
        for write_number in range(self._keys.n_writes(), table.n_writes()):
            self.add(extract_keys(table.read_writes([write_number])), str(write_number))
        return self

    def unseen(self, rows: DataFrame, load: str | None = None) -> DataFrame:
        """Drop rows whose key was added by a load other than ``load``.

        The rows are shuffled only if there are too many previously seen keys to broadcast.
        """
        if not self.exists():
            return rows
        self._complete_index()
        high_water_marks = broadcast_if_small(
            self._pages.read().groupBy("lane").agg(F.max("highest").alias("top"))
        )
        late_positions = (
            self._located(self._keys_of(rows))
            .join(high_water_marks, "lane")
            .where("place <= top")
            .select("lane", "place")
        )
        local_positions = collect_if_small(late_positions)
        current_write_number = self._keys.number_of(load) if load else None
        candidate_files = self._files_around(
            late_positions if local_positions is None else local_positions,
            are_few=local_positions is not None,
        )
        paths = [
            f"{self._keys.folder_of(number)}/{name}"
            for number, name in candidate_files
            if number != current_write_number
        ]
        if not paths:
            return rows
        stored_keys = self._located(
            rows.sparkSession.read.schema(self._keys_of(rows).schema).parquet(*paths)
        )
        if local_positions is None:
            late_ranges = late_positions.groupBy("lane").agg(
                F.min("place").alias("first"), F.max("place").alias("last")
            )
            candidate_keys = stored_keys.join(
                broadcast_if_small(late_ranges), "lane"
            ).where("place between first and last")
        else:
            candidate_keys = stored_keys.join(
                broadcast(local_positions), ["lane", "place"], "semi"
            )
        join_keys = [name for name in self._key if name in rows.columns]
        seen_keys = broadcast_if_small(
            candidate_keys.selectExpr(
                *(f"{name} as _seen_{name}" for name in join_keys)
            )
        )
        return rows.join(
            seen_keys,
            expr(" and ".join(f"{name} <=> _seen_{name}" for name in join_keys)),
            "anti",
        )

    def _keys_of(self, rows: DataFrame) -> DataFrame:
        fallback_id_expr = (
            FALLBACK_ID
            if FALLBACK_ID in rows.columns
            else f"string(null) as {FALLBACK_ID}"
        )
        return rows.selectExpr(*self._key[:-1], fallback_id_expr)

    def _located(self, keys: DataFrame) -> DataFrame:
        """Add ``lane`` and ``place`` (the sort position). Hash collisions between groups only widen their ranges."""
        lane = (
            when(is_sequence_number(), shiftrightunsigned(xxhash64(*self._group), 1))
            .when(isnotnull(FALLBACK_ID), _KEYLESS_LANE)
            .otherwise(
                _KEYLESS_LANE - 1 - pmod(xxhash64("sequence_number"), _UNORDERED_LANES)
            )
        )
        position = when(is_sequence_number(), sortable_sequence()).otherwise(
            coalesce(FALLBACK_ID, "sequence_number")
        )
        return keys.withColumns({"lane": lane, "place": position})

    def _complete_index(self) -> None:
        for write_number in range(self._pages.n_writes(), self._keys.n_writes()):
            keys = self._keys.read_writes([write_number]).withColumn(
                "file", substring_index(input_file_name(), "/", -1)
            )
            entries = self._located(keys).selectExpr(
                "lane",
                "0 as level",
                f"{write_number} as number",
                "file",
                "place as lowest",
                "place as highest",
            )
            if write_number:
                level = next(
                    power for power in count() if write_number % _FANOUT ** (power + 1)
                )
                previous_page = self._pages.read()
                needs_rollup = col("level") < level
                rollup_columns = {
                    "level": lit(level),
                    "number": lit(write_number - 1),
                    "file": lit(None),
                }
                entries = union_all(
                    entries,
                    previous_page.where(~needs_rollup),
                    previous_page.where(needs_rollup).withColumns(rollup_columns),
                )
            bounds = F.min("lowest").alias("lowest"), F.max("highest").alias("highest")
            self._pages.write(
                entries.groupBy("lane", "level", "number", "file").agg(*bounds),
                str(write_number),
            )

    def _files_around(
        self, positions: DataFrame, are_few: bool
    ) -> Iterator[tuple[int, str]]:
        """Yield the write number and name of each file whose range contains one of ``positions`` in the same lane.

        Broadcast the positions if ``are_few`` is set; otherwise broadcast the index if it is small enough.
        Either way, looking up an old key requires reading only the files that may contain it.
        """
        positions = positions.withColumnRenamed("lane", "place_lane")
        in_range = expr("lane = place_lane and place between lowest and highest")
        page_levels = {self._pages.n_writes() - 1: math.inf}
        while page_levels:
            ranges = union_all(
                *(
                    self._pages.read(str(n)).where(col("level") < level)
                    for n, level in page_levels.items()
                )
            )
            matched_ranges = (
                ranges.join(broadcast(positions), in_range, "semi")
                if are_few
                else positions.join(broadcast_if_small(ranges), in_range)
            )
            entries = (
                matched_ranges.select("level", "number", "file").distinct().collect()
            )
            yield from (
                (entry.number, entry.file) for entry in entries if not entry.level
            )
            page_levels = {
                entry.number: entry.level for entry in entries if entry.level
            }
