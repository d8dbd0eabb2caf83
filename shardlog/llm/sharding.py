"""Distribute rows evenly across shards with consistent hashing, so adding or removing a shard moves few rows.

Each shard's name determines its preference order over the slots of a prime-sized lookup table. Shards claim
their most preferred free slot in round-robin order until the table is full (Eisenbud et al., "Maglev: A Fast
and Reliable Software Network Load Balancer", 2016). A row's slot is a hash of its key, so assigning its shard
takes one lookup in the broadcast table and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping
from itertools import count, cycle, islice

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, struct, xxhash64

from shardlog.session import configure
from shardlog.workspace import PARQUET_OPTIONS

N_SLOTS = 65_537
MAX_SLOTS = 1 << 21
MAX_NAME_LENGTH = 64


def build_lookup_table(
    shards: Iterable[str] | Mapping[str, int], n_slots: int = N_SLOTS
) -> list[str]:
    """Build the slot-to-shard lookup table. The result does not depend on the order of the shard names.

    Pass a mapping to weight the shards: each claims that many slots per round, giving it a proportional share.
    With equal weights, shares differ by at most one slot. Keep ``n_slots`` fixed when the shards change, and
    at least 100 times the number of shards.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= n_slots <= MAX_SLOTS or any(
        n_slots % factor == 0 for factor in range(2, math.isqrt(n_slots) + 1)
    ):
        raise ValueError(f"n_slots must be a prime below {MAX_SLOTS}")
    if not weights or min(weights.values()) < 1 or sum(weights.values()) > n_slots:
        raise ValueError(
            "there must be a shard, a turn for every shard and a slot for every turn"
        )
    if not all(0 < len(name) <= MAX_NAME_LENGTH for name in weights):
        raise ValueError(f"a shard's name must have 1 to {MAX_NAME_LENGTH} characters")

    preferences = {name: _iter_preferred_slots(name, n_slots) for name in weights}
    table = [""] * n_slots
    for name in islice(
        cycle(name for name in sorted(weights) for _ in range(weights[name])), n_slots
    ):
        table[next(slot for slot in preferences[name] if not table[slot])] = name
    return table


def assign_shards(df: DataFrame, table: list[str], key: str = "doc_id") -> DataFrame:
    """Add ``slot`` and ``shard`` columns to every row, replacing any existing columns with those names.

    Keys are hashed as strings, so int and bigint keys hash identically. Equal keys share a slot, as do null keys.
    Other columns are passed through without being inspected. Empty input gives an empty result.
    """
    hashed_df = df.select(
        struct("*").alias("row"), _hash_to_slot(key, len(table)).alias("slot")
    )
    joined_df = hashed_df.join(
        _broadcast_slot_tables(df.sparkSession, shard=table), "slot", "left"
    )
    row = col("row").withField("slot", col("slot")).withField("shard", col("shard"))
    return joined_df.select(row.alias("row")).select("row.*")


def find_moved_keys(
    df: DataFrame, old: list[str], new: list[str], key: str = "doc_id"
) -> DataFrame:
    """Return ``key``, ``old_shard`` and ``new_shard`` for rows whose shard differs between two lookup tables."""
    if len(old) != len(new):
        raise ValueError("both tables must have the same number of slots")
    changed_df = _broadcast_slot_tables(
        df.sparkSession, old_shard=old, new_shard=new
    ).where("old_shard != new_shard")
    return (
        df.select(col(key).alias("key"), _hash_to_slot(key, len(old)).alias("slot"))
        .join(changed_df, "slot")
        .drop("slot")
    )


def write_shards(
    df: DataFrame, path: str, table: list[str], key: str = "doc_id"
) -> DataFrame:
    """Write the output of :func:`assign_shards` to a new ``path``, partitioned by shard, and read it back.

    A large shard is split across several write tasks, even if the skew comes from a single hot key.
    """
    sharded_df = assign_shards(df, table, key)
    spark = configure(df.sparkSession)
    sharded_df.hint("rebalance", "shard").write.options(**PARQUET_OPTIONS).partitionBy(
        "shard"
    ).parquet(path)
    return spark.read.schema(sharded_df.schema).parquet(path)


def _iter_preferred_slots(name: str, n_slots: int) -> Iterator[int]:
    """Iterate over slots from a hashed offset and stride. Every slot is visited because ``n_slots`` is prime."""
    offset = xxhash.xxh64_intdigest(name.encode(), 1) % n_slots
    stride = xxhash.xxh64_intdigest(name.encode(), 2) % (n_slots - 1) + 1
    return (position % n_slots for position in count(offset, stride))


def _hash_to_slot(key: str, n_slots: int) -> Column:
    return pmod(xxhash64(col(key).cast("string")), lit(n_slots)).cast("int")


def _broadcast_slot_tables(spark: SparkSession, **tables: list[str]) -> DataFrame:
    (n_slots,) = {len(table) for table in tables.values()}
    return broadcast(
        spark.createDataFrame(
            pa.table({"slot": pa.array(range(n_slots), pa.int32()), **tables})
        )
    )
