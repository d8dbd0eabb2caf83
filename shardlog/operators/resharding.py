"""Restore the order of a partition key's records across shard splits and merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, nullif

from shardlog.operators.ordering import OrderedGroups, row_number
from shardlog.operators.records import SHARD_ORDER, with_position
from shardlog.operators.skew import broadcast_if_small, collect_if_small
from shardlog.workspace import materialize, scratch

_STEPS_PER_PASS = 8


def compute_shard_generations(leases: DataFrame) -> DataFrame:
    """Return the ``generation`` of each shard that has parents: its parents' maximum generation plus one.

    Root shards are generation 0 and are omitted. Shards in or descended from a cycle get a null.
    """
    edges = leases.selectExpr("shard_id", "explode(parent_shard_ids) as parent").where(
        "parent is not null"
    )
    if (local_edges := collect_if_small(edges)) is not None:
        # A small lineage graph fits in one partition, so the iterations below need no shuffle.
        edges = local_edges.coalesce(1).hint("shuffle_hash")
    # After n steps each shard's value is min(n, generation). Generations are contiguous, so once no
    # shard is at n - 1, any value that is still increasing comes from a cycle and will never converge.
    generations = edges.selectExpr("shard_id", "1 as generation").distinct()
    n_steps = 1
    cached = None
    with scratch(leases.sparkSession) as cache:
        while True:
            for _ in range(_STEPS_PER_PASS):
                parents = generations.toDF("parent", "generation")
                child_generation = expr(
                    "coalesce(max(generation), 0) + 1 as generation"
                )
                generations = (
                    edges.join(parents, "parent", "left")
                    .groupBy("shard_id")
                    .agg(child_generation)
                )
            generations = cached = (
                cache(generations)
                if cached is None
                else cache.replace(cached, generations)
            )
            n_steps += _STEPS_PER_PASS
            if generations.where(col("generation") == n_steps - 1).isEmpty():
                return materialize(
                    generations.withColumn(
                        "generation", nullif("generation", lit(n_steps))
                    )
                )


def replay_order_across_reshards(records: DataFrame, leases: DataFrame) -> DataFrame:
    """Number each partition key's distinct records from 1 as ``replay_no``, parent shards first.

    Also adds the shard's ``generation``. Records without a partition key or a position are dropped.
    """
    generations = broadcast_if_small(
        compute_shard_generations(leases).withColumn(
            "_in_cycle", col("generation").isNull()
        )
    )
    keyed_records = with_position(records).where("partition_key is not null")
    with_generation = keyed_records.join(generations, "shard_id", "left").fillna(
        {"_in_cycle": False, "generation": 0}
    )
    sort_columns = ("_in_cycle", "generation", "shard_id", *SHARD_ORDER)
    key_groups = OrderedGroups.of(
        with_generation, ["partition_key"], sort_columns, drop_copies=True
    )
    numbered = key_groups.scan(replay_no=row_number()).result()
    return numbered.withColumn(
        "generation", expr("if(_in_cycle, null, generation)")
    ).drop("_in_cycle")
