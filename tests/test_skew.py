"""Tests that skew-aware joins match regular joins while distributing hot keys across tasks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from shardlog.operators import skew
from tests.support import assert_rows, collect_tuples

N_ROWS = 6000


@pytest.fixture(autouse=True)
def only_explicit_broadcasts(settings):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def rows(spark):
    return spark.range(N_ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 4 > 0, 0, nullif(id % 1000, 4)) as key"
    )


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_salted_join_distributes_hot_key_across_partitions(
    spark, tiny_slices, rows, how
):
    lookup_df = spark.range(500).selectExpr("id as key", "-id as value")
    joined_df = skew.salted_join(rows, lookup_df, ["key"], how, "id")
    assert_rows(joined_df, collect_tuples(rows.join(lookup_df, "key", how)))
    partition_counts_df = (
        joined_df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    assert partition_counts_df.agg(F.max("count")).first()[0] < N_ROWS / 3


@pytest.mark.parametrize(
    ("n_keys", "width", "is_broadcast"),
    [(10, 1, True), (11, 1, False), (1, 1000, False)],
)
def test_lookup_is_broadcast_only_within_size_limits(
    spark, rows, monkeypatch, capsys, n_keys, width, is_broadcast
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 10)
    lookup_df = spark.range(n_keys).selectExpr(
        "id as key", f"repeat('x', {width}) as value"
    )
    joined_df = rows.join(skew.broadcast_if_small(lookup_df), "key")
    assert ("BroadcastHashJoin" in get_query_plan(joined_df, capsys)) == is_broadcast
    assert_rows(joined_df, collect_tuples(rows.join(lookup_df, "key")))


def test_uses_aqe_skew_join_when_lookup_is_too_large_to_broadcast(
    rows, settings, monkeypatch, capsys
):
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 10)
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    joined_df = rows.join(
        skew.broadcast_if_small(rows.groupBy("key").count()), "key", "left"
    )
    assert len(joined_df.collect()) == N_ROWS
    assert "skew=true" in get_query_plan(joined_df, capsys)
