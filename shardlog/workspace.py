"""Shared storage for intermediate results that must survive executor loss."""

from __future__ import annotations

import functools
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

# A row can hold a multi-megabyte message or batch, and Spark reads thousands of rows from a row group
# at once. Small row groups, with size checks starting at the first row, keep memory usage bounded.
PARQUET_OPTIONS = {"parquet.block.size": 16 << 20, "parquet.page.size.row.check.min": 1}

# Session config key for a comma-separated list of additional local directories mounted on every executor.
SHARED_MOUNTS_SETTING = "spark.shardlog.sharedMounts"

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class Folder:
    """A directory on any file system accessible through the cluster's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._make_path(path)
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = self._fs.makeQualified(hadoop_path).toString()

    def _child(self, name: str):
        return self._make_path(f"{self.path}/{name}")

    def create(self, name: str = "") -> None:
        self._fs.mkdirs(self._child(name))

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path, which may be a glob pattern."""
        matches = self._fs.globStatus(self._child("")) or ()
        return sum(
            self._fs.getContentSummary(match.getPath()).getLength() for match in matches
        )

    def names(self, pattern: str) -> list[str]:
        """Return the sorted base names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._fs.globStatus(self._child(pattern)) or ()
        )

    def move(self, source: str, target: str) -> None:
        if not self._fs.rename(self._child(source), self._child(target)):
            raise OSError(f"cannot move {source} to {target} in {self.path}")

    def read(self, name: str) -> bytes:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_name, name)


def open_on_executor(path: str) -> tuple[FileSystem, str]:
    """Resolve a :attr:`Folder.path` to a PyArrow file system and a path within it, for use in Python tasks."""
    scheme, _, rest = path.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )


@functools.cache
def _local_root() -> str:
    return "file://" + tempfile.mkdtemp(prefix="shardlog-")


def _is_local_master(spark: SparkSession) -> bool:
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_executor_folder(spark: SparkSession, path: str) -> Folder:
    """Return a directory that tasks can write to. On a cluster, reject local paths outside known shared mounts."""
    folder = Folder(spark, path)
    if folder.path.startswith("file:") and not _is_local_master(spark):
        config_keys = ("spark.checkpoint.dir", SHARED_MOUNTS_SETTING)
        mounts = [
            spark.sparkContext.getCheckpointDir(),
            *",".join(spark.conf.get(key, "") for key in config_keys).split(","),
        ]
        if not any(
            f"{folder.path}/".startswith(f"{Folder(spark, mount).path}/")
            for mount in filter(None, mounts)
        ):
            raise ValueError(
                f"{path} would be on each executor's own disk; if not, list it in {SHARED_MOUNTS_SETTING}"
            )
    return folder


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if _is_local_master(spark):
        return _local_root()
    raise RuntimeError(
        "set spark.checkpoint.dir to a folder that every executor can reach"
    )


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under ``spark.checkpoint.dir``."""
    app_id = spark.sparkContext.applicationId
    return f"{_shared_root(spark)}/shardlog-{app_id}/{prefix}-{uuid.uuid4().hex[:16]}"


def _write_and_read(
    rows: DataFrame, path: str, partition_by: tuple[str, ...]
) -> DataFrame:
    rows.write.options(**PARQUET_OPTIONS).partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``rows`` to shared storage and read them back, so a plan can reuse them without recomputation."""
    return _write_and_read(
        rows, new_work_folder(rows.sparkSession, "rows"), partition_by
    )


class ScratchMaterializer:
    """Like :func:`materialize`, but writes to a dedicated temporary directory. See :func:`scratch`."""

    def __init__(self, spark: SparkSession):
        self._own = Folder(spark, new_work_folder(spark, "scratch"))
        self._names: dict[DataFrame, str] = {}

    def __call__(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        name = uuid.uuid4().hex
        materialized_df = _write_and_read(
            rows, f"{self._own.path}/{name}", partition_by
        )
        self._names[materialized_df] = name
        return materialized_df

    def replace(self, previous_df: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then :meth:`release` ``previous_df`` so that copies do not accumulate in a loop."""
        materialized_df = self(rows)
        self.release(previous_df)
        return materialized_df

    def release(self, materialized_df: DataFrame | None = None) -> None:
        """Delete the files backing ``materialized_df``, or all files written by this instance if it is omitted."""
        self._own._fs.delete(
            self._own._child(
                "" if materialized_df is None else self._names.pop(materialized_df)
            ),
            True,
        )


@contextmanager
def scratch(spark: SparkSession) -> Iterator[ScratchMaterializer]:
    """Yield a :class:`ScratchMaterializer` whose files are deleted when the context exits.

    Streaming jobs materialize data in every micro-batch and would otherwise fill up shared
    storage. Only the temporary directory created by this context is deleted.
    """
    materializer = ScratchMaterializer(spark)
    try:
        yield materializer
    finally:
        materializer.release()
