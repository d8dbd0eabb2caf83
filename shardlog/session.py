"""Spark session setup, including the settings required for correct results."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from importlib import resources
from importlib.resources.abc import Traversable
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from shardlog.workspace import Folder, new_work_folder

REQUIRED_SETTINGS = {
    # Dates, hours and syslog timestamps without a year are all interpreted in UTC.
    "spark.sql.session.timeZone": "UTC",
    # Keep the last value of a duplicate JSON key; otherwise the whole document is rejected.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Joins too large to broadcast rely on adaptive query execution to split skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Write timestamps with column statistics so that readers can skip files by time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_LOCAL_SETTINGS = {
    # Loopback TCP to a Python worker can stall when tens of megabytes are queued in both directions. This is
    # not set for clusters, where the default socket directory path may be too long.
    "spark.python.unix.domain.socket.enabled": "true",
    # Local files are cheap to open, so one task per row group is worthwhile even for small files.
    "spark.sql.files.openCostInBytes": "256k",
}

_ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 8 << 20

_shipped_app_ids: set[str] = set()
_ship_lock = threading.Lock()


def configure(spark: SparkSession) -> SparkSession:
    """Apply :data:`REQUIRED_SETTINGS` to an existing session. The library's readers call this."""
    for name, value in REQUIRED_SETTINGS.items():
        spark.conf.set(name, value)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes to handle large rows, unless the session already sets a limit."""
    if spark.conf.get(_ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(_ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def create_session(
    master: str | None = None, settings: Mapping[str, object] | None = None
) -> SparkSession:
    """Start a configured session. Under ``spark-submit``, leave ``master`` unset."""
    builder = SparkSession.builder.appName("shardlog").config(
        map={
            "spark.ui.enabled": "false",
            # Streaming jobs rebuild their plans in every micro-batch. These two settings reduce that overhead.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "1000",
            **(_LOCAL_SETTINGS if master and master.startswith("local") else {}),
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def _iter_module_files(folder: Traversable, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_module_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def _zip_package() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        for name, source in _iter_module_files(
            resources.files(__package__), __package__
        ):
            zip_file.writestr(name, source)
    return buffer.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors. Called by steps that run Python code on them."""
    app_id = spark.sparkContext.applicationId
    with _ship_lock:
        if app_id not in _shipped_app_ids:
            folder = Folder(spark, new_work_folder(spark, "package"))
            folder.write("shardlog-modules.zip", _zip_package())
            spark.sparkContext.addPyFile(f"{folder.path}/shardlog-modules.zip")
            _shipped_app_ids.add(app_id)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so small jobs don't underuse the cluster, and return their results."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
