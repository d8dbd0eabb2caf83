"""Parquet and text tables with idempotent writes, so jobs can rerun without duplicating or losing rows.

Rows are written one named *load* at a time, such as a day or a micro-batch. Each write goes to a
new folder and is committed by a small marker file, so readers never see a partial load and jobs
can check whether a load is complete. Neither cost grows with the number of loads. Nothing is overwritten
or deleted: a replaced or uncommitted load is moved to a hidden folder that plain file readers skip;
see :meth:`Table.obsolete_folders`. A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64
from pyspark.sql.types import LongType, StructField, StructType

from shardlog.operators.frames import create_empty_df
from shardlog.workspace import PARQUET_OPTIONS, Folder, scratch

_MARKERS_PER_FOLDER = 100
_REPLACED_FOLDER = "_replaced"


def build_load_name(spark: SparkSession, source: str, *parameters: object) -> str:
    """Build a ``<source>@<revision>`` load name for the files under ``source``.

    The revision is a hash of the file listing and the job's parameters. A rerun is therefore a no-op,
    a run over changed files replaces that source's rows, and a new source appends to the table. This suits
    rows without a key. Records, which may appear in several sources, are added through ``plans.intake`` instead.
    """
    files_df = spark.read.load(source, "binaryFile", recursiveFileLookup=True)
    listing_hash = files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]
    source_hash, revision = (
        hashlib.sha256(repr(value).encode()).hexdigest()[:16]
        for value in (Folder(spark, source).path, (listing_hash, parameters))
    )
    return f"{source_hash}@{revision}"


def _marker_folder(number: int) -> str:
    return f"_loads/{number // _MARKERS_PER_FOLDER}"


def _load_index_folder(load: str) -> str:
    """Return the folder that indexes a load's writes. All revisions of a load share the same folder."""
    return f"_loads/named/load-{load.partition('@')[0]}"


def _data_folder(number: int) -> str:
    return f"load={number}"


class _LoadWrite(NamedTuple):
    """A single write of a load. ``number`` is its zero-based position in the table's commit order."""

    number: int
    load: str

    @classmethod
    def named(cls, name: str) -> _LoadWrite:
        number, _, load = name.partition("-")
        return cls(int(number), load)

    @property
    def name(self) -> str:
        return f"{self.number:09d}-{self.load}"

    @property
    def marker(self) -> str:
        return f"{_marker_folder(self.number)}/{self.name}"

    @property
    def folder(self) -> str:
        return _data_folder(self.number)


class Table:
    """A table written one load at a time. Between writes, any plain file reader can read its ``path``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        options: Mapping[str, object] | None = None,
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._partition_by = list(partition_by)
        self._format = file_format
        self._options = {**PARQUET_OPTIONS, **(options or {})}
        self._last_seen: _LoadWrite | None = None

    def n_writes(self) -> int:
        """Return the number of committed writes. Listing resumes from the last marker seen."""
        while True:
            number = self._last_seen.number + 1 if self._last_seen else 0
            marker_names = self._folder.names(f"{_marker_folder(number)}/*")
            if (
                not marker_names
                or _LoadWrite.named(marker_names[-1]) == self._last_seen
            ):
                return number
            self._last_seen = _LoadWrite.named(marker_names[-1])

    def _write_of(self, load: str) -> _LoadWrite | None:
        """Return the latest committed write of any revision of the load."""
        attempts = map(
            _LoadWrite.named,
            reversed(self._folder.names(f"{_load_index_folder(load)}/*")),
        )
        return next(
            (write for write in attempts if self._folder.exists(write.marker)), None
        )

    def _newest(self) -> dict:
        """Read the latest commit marker: the ``schema``, the ``first`` active write and the ``replaced`` write range.

        If the marker has a ``part``, only rows with that value in the first partition column were replaced.
        """
        if not self.exists():
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return json.loads(self._folder.read(self._last_seen.marker))

    def _set_aside(
        self, write_numbers: Iterable[int], partition_value: str | None = None
    ) -> None:
        partition_suffix = (
            ""
            if partition_value is None
            else f"/{self._partition_by[0]}={partition_value}"
        )
        for folder in map(_data_folder, write_numbers):
            if self._folder.exists(folder + partition_suffix):
                self._folder.create(_REPLACED_FOLDER)
                self._folder.move(
                    folder + partition_suffix,
                    f"{_REPLACED_FOLDER}/{folder}-{uuid.uuid4().hex[:8]}",
                )

    def tidy(self) -> None:
        """Clean up after a failed job by archiving any uncommitted write and any data replaced by the last commit."""
        self._set_aside([self.n_writes()])
        if self.exists():
            marker = self._newest()
            self._set_aside(range(*marker["replaced"]), marker.get("part"))

    def _save(self, df: DataFrame, load: str) -> _LoadWrite:
        if not re.fullmatch(r"[A-Za-z0-9_.@-]+", load):
            raise ValueError(f"the load name {load!r} cannot be part of a file name")
        write = _LoadWrite(self.n_writes(), load)
        self.tidy()
        df.write.save(
            f"{self.path}/{write.folder}",
            self._format,
            partitionBy=self._partition_by,
            **self._options,
        )
        return write

    def _publish(
        self,
        write: _LoadWrite,
        schema: StructType,
        replaced: range = range(0),
        **metadata: object,
    ) -> None:
        first_write_number = self._newest()["first"] if write.number else 0
        marker = {
            "schema": schema.jsonValue(),
            "first": first_write_number,
            "replaced": [replaced.start, replaced.stop],
            **metadata,
        }
        self._folder.create(f"{_load_index_folder(write.load)}/{write.name}")
        self._folder.create(_marker_folder(write.number))
        self._folder.write(write.marker, json.dumps(marker).encode())
        self._set_aside(replaced, marker.get("part"))

    def _scan(self, folders: Sequence[str], condition: str = "true") -> DataFrame:
        """Read the rows in ``folders`` that match ``condition``, which may reference ``load`` (the write number)."""
        schema = StructType.fromJson(self._newest()["schema"])
        # Without partition folders, Spark would look for the partition columns in the text files.
        if (
            not folders
            or self._format == "text"
            and not any(Folder(self.spark, name).size() for name in folders)
        ):
            return create_empty_df(self.spark, schema)
        read_schema = StructType([*schema, StructField("load", LongType())])
        df = self.spark.read.load(
            list(folders), self._format, read_schema, basePath=self.path
        )
        return df.where(condition).select(*schema.names)

    def exists(self) -> bool:
        return self.n_writes() > 0

    def has(self, load: str) -> bool:
        write = self._write_of(load)
        return write is not None and write.load == load

    def number_of(self, load: str) -> int | None:
        """Return the write number of ``load``, or None if it is not in the table."""
        return self._write_of(load).number if self.has(load) else None

    def last_load(self) -> str | None:
        return self._last_seen.load if self.exists() else None

    def write(self, df: DataFrame, load: str) -> None:
        """Write ``df`` as ``load``, replacing any previous write with that name."""
        write = self._save(df, load)
        previous_write = self._write_of(load)
        self._publish(
            write,
            df.schema,
            (
                range(previous_write.number, previous_write.number + 1)
                if previous_write
                else range(0)
            ),
        )

    def write_once(self, df: DataFrame, load: str) -> None:
        """Call :meth:`write` unless the load is already committed, in which case ``df`` is not evaluated."""
        if not self.has(load):
            self.write(df, load)

    def replace_part(self, df: DataFrame, load: str, partition_value: str) -> None:
        """Atomically append ``df`` and remove all earlier rows whose first partition column is ``partition_value``."""
        write = self._save(df, load)
        self._publish(write, df.schema, range(write.number), part=partition_value)

    def folder_of(self, number: int) -> str:
        return f"{self.path}/{_data_folder(number)}"

    def folders(self, load: str | None = None) -> list[str]:
        """Return the folders or glob patterns for the table or a single load, for tools that read files directly."""
        if load is None:
            return [f"{self.path}/load=*"]
        return [f"{self.path}/{self._write_of(load).folder}"] if self.has(load) else []

    def obsolete_folders(self) -> list[str]:
        """Return the folders that readers no longer need and a retention policy can delete."""
        active_folders = {
            folder.removeprefix(f"{self.path}/").partition("/")[0]
            for folder in self.folders()
        }
        committed_folders = filter(
            self._folder.exists,
            map(
                _data_folder,
                range(0 if "load=*" in active_folders else self.n_writes()),
            ),
        )
        archived_folders = (
            f"{_REPLACED_FOLDER}/{name}"
            for name in self._folder.names(f"{_REPLACED_FOLDER}/*")
        )
        return [
            f"{self.path}/{folder}"
            for folder in (*committed_folders, *archived_folders)
            if folder not in active_folders
        ]

    def read(self, load: str | None = None) -> DataFrame:
        if load is not None:
            return self._scan(self.folders(load))
        marker = self._newest()
        is_replaced = "load >= {} and load < {}".format(*marker["replaced"])
        if "part" in marker:
            is_replaced += f" and `{self._partition_by[0]}` = '{marker['part']}'"
        is_active = f"load between {marker['first']} and {self._last_seen.number} and not ({is_replaced})"
        return self._scan(self.folders(), is_active)

    def read_writes(self, write_numbers: Iterable[int]) -> DataFrame:
        """Read the given committed writes, excluding any data that has since been archived."""
        return self._scan(
            [
                self.folder_of(number)
                for number in write_numbers
                if self._folder.exists(_data_folder(number))
            ]
        )


class TableSet:
    """A set of tables written in a single pass over the input and committed atomically.

    Each table is a ``table=<name>`` partition within a load and has its own columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
    ):
        self._columns = columns
        self.files = Table(spark, path, ["table", *partition_by], file_format)

    def shaped(self, df: DataFrame) -> DataFrame:
        """Project ``df`` to the schema of :attr:`files`, nulling columns that are not in each row's ``table``."""
        tables_by_column: dict[str, list[str]] = {}
        for table, columns in self._columns.items():
            for column in columns:
                tables_by_column.setdefault(column, []).append(f"'{table}'")
        column_exprs = (
            f"if(`table` in ({', '.join(tables)}), {name}, null) {name}"
            for name, tables in tables_by_column.items()
        )
        return df.selectExpr("`table`", *column_exprs)

    def write(self, df: DataFrame, load: str, replacing: str | None = None) -> None:
        """Write each row to the table named by its ``table`` column, overwriting the table ``replacing`` if given."""
        if replacing is None:
            self.files.write(self.shaped(df), load)
        else:
            self.files.replace_part(self.shaped(df), load, replacing)

    def write_once(self, df: DataFrame, load: str) -> None:
        self.files.write_once(self.shaped(df), load)

    def pattern(self, table: str) -> str:
        """Return a glob pattern for one table's folders, for tools that read files directly."""
        return f"{self.files.path}/load=*/table={table}"

    def read(self, table: str, load: str | None = None) -> DataFrame:
        return (
            self.files.read(load)
            .where(col("table") == table)
            .select(*self._columns[table])
        )


class SnapshotTable(Table):
    """A table that is fully replaced by each load, for state that is small relative to the input."""

    def folders(self, load: str | None = None) -> list[str]:
        return super().folders(load or self.last_load())

    def write(self, df: DataFrame, load: str) -> None:
        self._publish(self._save(df, load), df.schema)


class MergedTable(Table):
    """A merge-on-read table with one row per key. Merging a load does not read existing data.

    ``combine`` reduces rows to one per key and must give the same result when applied in stages. Each load
    is reduced before it is written, and loads are combined on read until :meth:`compact` materializes the result.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        combine: Callable[[DataFrame], DataFrame],
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, path, partition_by)
        self._combine = combine

    def merge(self, df: DataFrame, load: str) -> None:
        """Merge ``df`` into the table. Merging the same load again is a no-op."""
        self.write_once(self._combine(df), load)

    def _is_compact(self) -> bool:
        return self._newest()["first"] == self._last_seen.number

    def read(self, load: str | None = None) -> DataFrame:
        df = super().read(load)
        return df if load or self._is_compact() else self._combine(df)

    def compact(self) -> None:
        """Rewrite the table as a single load so that readers can skip the merge and prune partitions."""
        if not self._is_compact():
            df = self.read()
            first_write_number = self._newest()["first"]
            write = self._save(df, f"compacted-{self.n_writes()}")
            self._publish(
                write,
                df.schema,
                range(first_write_number, write.number),
                first=write.number,
            )


class PeriodPartitionedTable(Table):
    """A table partitioned by ``period``, where each load replaces only the partitions it contains.

    The ``period`` column must hold a date or a string of digits and dashes.
    """

    def __init__(self, spark: SparkSession, path: str, period: str):
        super().__init__(spark, path, [period])
        self._period = period

    def _homes(self) -> dict[str, str]:
        """Map each period to the load folder that holds its current rows."""
        return self._newest()["homes"] if self.exists() else {}

    def write(self, df: DataFrame, load: str) -> None:
        write = self._save(df.hint("rebalance", self._period), load)
        folder_by_period = self._homes()
        for name in self._folder.names(f"{write.folder}/{self._period}=*"):
            folder_by_period[name.partition("=")[2]] = write.folder
        self._publish(write, df.schema, homes=folder_by_period)

    def folders(self, load: str | None = None) -> list[str]:
        if load is not None:
            return super().folders(load)
        return [
            f"{self.path}/{load_folder}/{self._period}={period}"
            for period, load_folder in self._homes().items()
        ]

    def merge(
        self, df: DataFrame, load: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` into the affected partitions. Merging the same load again is a no-op.

        ``combine`` takes the union of a period's existing and new rows and returns the rows to keep.
        """
        if self.has(load):
            return
        if not self.exists():
            self.write(combine(df), load)
            return
        with scratch(self.spark) as materialize:
            updates_df = materialize(combine(df))
            affected_periods = {
                period
                for (period,) in updates_df.select(col(self._period).cast("string"))
                .distinct()
                .collect()
            }
            existing_df = self._scan(
                [
                    folder
                    for folder in self.folders()
                    if folder.rpartition("=")[2] in affected_periods
                ]
            )
            self.write(combine(existing_df.unionByName(updates_df)), load)
