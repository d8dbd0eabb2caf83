"""Helpers for running vectorized text processing on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from shardlog.llm.arrays import CHUNK_BYTES, byte_lengths, chunks, release_memory
from shardlog.llm.columns import sanitized_text
from shardlog.session import configure, ship_package

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def prepare_session(spark: SparkSession) -> SparkSession:
    """Configure a session for Python text UDFs. The Arrow batch size defaults to a few chunks unless already set."""
    ship_package(configure(spark))
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * CHUNK_BYTES)
    return spark


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as soon as each action in the block finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def hint_shuffle_join(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame that grows with the corpus is never broadcast."""
    return df.hint("merge")


def apply_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], result_type: str
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. It receives a chunk of non-null texts and returns one value per text."""
    prepare_session(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = pa.concat_arrays(
            [func(texts[chunk]) for chunk in chunks(byte_lengths(texts))]
        )
        release_memory()
        return results

    return arrow_udf(apply_in_chunks, result_type)(sanitized_text())
