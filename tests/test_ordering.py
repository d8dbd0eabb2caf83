"""Tests that splitting a skewed group into slices distributes the work without changing results."""

from __future__ import annotations

import random
from datetime import timedelta
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit, row_number, struct

from shardlog.operators import frames, ordering
from shardlog.operators.batching import assign_batches, collect_batches
from shardlog.operators.ordering import SLICE_COLUMN, OrderedGroups
from shardlog.operators.packing import BatchLimits
from tests.plain import delivery
from tests.support import make_arrow_table, assert_rows, at, frame, collect_tuples


def make_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "case when id % 3 = 0 then 'hot' when id % 7 > 0 then string(id % 5000) end as key",
        "hash(id) * 1000000L + id as place",
        "pmod(hash(id, 1), 50) as value",
    )


def test_scans_match_native_window_functions(spark, tiny_slices):
    df = make_skewed_df(spark, 3000)
    value_col = col("value")
    groups = OrderedGroups.of(df, ["key"], ["place"])
    scanned_groups = groups.scan(
        n=ordering.row_number(),
        total=ordering.running_sum(value_col),
        most=ordering.running_max(value_col),
        whole=ordering.group_sum(value_col),
        previous=groups.previous("value"),
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = df.select(
        "*",
        *(
            column.over(window)
            for column in (row_number(), F.sum(value_col), F.max(value_col))
        ),
        F.sum(value_col).over(Window.partitionBy("key")),
        lag(struct(value_col)).over(window),
    )
    assert groups.has_cuts
    assert_rows(scanned_groups.result(), collect_tuples(expected_df))


def test_only_hot_keys_are_split_and_slice_size_is_bounded(spark):
    groups = OrderedGroups.of(make_skewed_df(spark, 900_000), ["key"], ["place"])
    assert (
        groups.rows.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 900_000 / 16
    )
    assert_rows(groups.cut_rows().select("key").distinct(), [("hot",), (None,)])


@pytest.mark.parametrize(
    "n_copies", [2, 3000], ids=["few copies", "one row is most of the table"]
)
def test_ordered_groups_remove_duplicates(spark, tiny_slices, n_copies):
    df = (
        spark.range(1000)
        .union(spark.range(n_copies).select(lit(500)))
        .selectExpr("0 as key", "id")
    )
    groups = OrderedGroups.of(df, ["key"], ["id"], drop_copies=True)
    assert_rows(
        groups.scan(n=ordering.row_number()).result(),
        [(0, n, n + 1) for n in range(1000)],
    )


def make_message_rows(sizes, seconds=None, tags=None):
    seconds, tags = seconds or [0] * len(sizes), tags or "t" * len(sizes)
    return [
        (n, "s", str(n + 1), 0, at(seconds[n]), tags[n], b"x" * size)
        for n, size in enumerate(sizes)
    ]


@pytest.mark.parametrize(
    ("rows", "limits", "expected"),
    [
        (make_message_rows([1] * 5), BatchLimits(max_count=2), [1, 1, 2, 2, 3]),
        (
            make_message_rows([1] * 9, tags="acacacccc"),
            BatchLimits(max_count=2),
            [1, 1, 1, 1, 2, 2, 2, 3, 3],
        ),
        (make_message_rows([6, 4, 1]), BatchLimits(max_bytes=10), [1, 1, 2]),
        (make_message_rows([6, 6, 6, 6]), BatchLimits(max_bytes=10), [1, 2, 3, 4]),
        (
            make_message_rows([11, 3, 11, 0]),
            BatchLimits(max_bytes=10),
            [None, 1, None, 2],
        ),
        (
            make_message_rows([1] * 4, seconds=[0, 9, 18, 28]),
            BatchLimits(),
            [1, 1, 1, 2],
        ),
    ],
    ids=["count", "tags", "exact fit", "bytes start afresh", "oversize", "idle"],
)
def test_batch_assignment_respects_limits(spark, rows, limits, expected):
    assigned_df = assign_batches(frame(spark, "tagged_messages", rows), limits)
    assert_rows(assigned_df.select("copy_id", "batch_no"), enumerate(expected))


@pytest.mark.parametrize(
    ("max_count", "max_bytes"), [(1, 9), (3, 12), (7, 40), (40, 150), (500, 10**6)]
)
def test_sliced_batching_matches_sequential_batching(
    spark, tiny_slices, settings, max_count, max_bytes
):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    rng, n_rows, elapsed = random.Random(max_count), 900, 0
    sizes = rng.choices(
        [0, 1, 4, 9, max_bytes, max_bytes + 1], [60, 60, 60, 60, 1, 1], k=n_rows
    )
    seconds = [
        elapsed := elapsed + rng.choices([0, -1, 5, 9], [150, 2, 1, 1])[0]
        for _ in range(n_rows)
    ]
    table = make_arrow_table(
        "tagged_messages",
        make_message_rows(sizes, seconds, rng.choices("aaaabbc", k=n_rows)),
    )
    limits = BatchLimits(max_count, max_bytes, timedelta(seconds=5))

    rows = [SimpleNamespace(**row) for row in table.to_pylist()]
    batches = list(delivery.build_batches(rows, max_count, max_bytes, limits.idle))
    expected = [
        (row.copy_id, key[2], index)
        for key, batch in batches
        for index, row in enumerate(batch)
    ]
    assigned_df = assign_batches(spark.createDataFrame(table), limits).where(
        "not oversize"
    )
    assert_rows(assigned_df.select("copy_id", "batch_no", "idx_in_batch"), expected)

    batches_df = collect_batches(spark.createDataFrame(table), limits)
    expected = [
        (*key, [row.copy_id for row in batch], *delivery.summary(batch))
        for key, batch in batches
    ]
    columns = (
        "shard_id",
        "tag",
        "batch_no",
        "messages.copy_id",
        "n_messages",
        "n_bytes",
        "batch_md5",
    )
    assert_rows(batches_df.select(*columns), expected)


def test_limits_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        BatchLimits(max_count=0)


def test_explode_range_returns_all_values_for_long_ranges(spark):
    exploded_df = frames.explode_range(
        spark.range(1), "n", lit(-5), lit(30_001), step=3
    )
    assert_rows(exploded_df.select("n"), [(n,) for n in range(-5, 30_002, 3)])
