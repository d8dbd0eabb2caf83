"""Test the lookup table against a reference built from full permutations, and shard assignment against the table."""

from __future__ import annotations

from collections import Counter

import pytest
import xxhash

from shardlog.llm import queries
from shardlog.llm.__main__ import main
from shardlog.llm.sharding import (
    assign_shards,
    build_lookup_table,
    find_moved_keys,
    write_shards,
)
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df
from tests.support import assert_rows, frame

SHARD_NAMES = [f"shard-{number:05d}" for number in range(queries.N_SHARDS)]


def slot(key, table):
    unsigned_hash = 42 if key is None else xxhash.xxh64_intdigest(str(key), 42)
    return (unsigned_hash - (unsigned_hash >> 63 << 64)) % len(table)


def test_lookup_table_is_filled_round_robin_in_preference_order():
    preferences, shard_by_slot = {}, {}
    for name in "abcde":
        offset, stride = (
            xxhash.xxh64_intdigest(name, 1) % 101,
            xxhash.xxh64_intdigest(name, 2) % 100 + 1,
        )
        preferences[name] = [(offset + n * stride) % 101 for n in range(101)]
    for name in ("abcde" * 21)[:101]:
        shard_by_slot[
            next(
                slot_id for slot_id in preferences[name] if slot_id not in shard_by_slot
            )
        ] = name
    assert build_lookup_table("edcbaa", 101) == [
        shard_by_slot[slot_id] for slot_id in range(101)
    ]


def test_slots_are_distributed_evenly_or_by_weight():
    assert set(Counter(build_lookup_table(SHARD_NAMES)).values()) == {1024, 1025}
    assert Counter(build_lookup_table({"large": 3, "small": 1}, 401)) == {
        "large": 301,
        "small": 100,
    }


def test_removing_shard_reassigns_few_other_keys(spark):
    old_table = build_lookup_table(SHARD_NAMES)
    new_table = build_lookup_table(SHARD_NAMES[1:])
    assert sum(
        before != after for before, after in zip(old_table, new_table)
    ) < 1.5 * len(old_table) / len(SHARD_NAMES)
    assignments = [
        (key, old_table[slot(key, old_table)], new_table[slot(key, new_table)])
        for key in range(3000)
    ]
    assert_rows(
        find_moved_keys(spark.range(3000), old_table, new_table, "id"),
        [row for row in assignments if row[1] != row[2]],
    )


@pytest.mark.parametrize(
    ("shards", "n_slots"), [("ab", 100), ("", 7), ("abc", 2), ({"a": 0}, 7), ([""], 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError, match="must"):
        build_lookup_table(shards, n_slots)


def test_query_writes_each_document_to_its_shard(spark, tmp_path):
    main(["document_shards", support.sample_data_dir(), f"{tmp_path}/out"])
    table = build_lookup_table(SHARD_NAMES)
    expected = [
        (doc_id, slot(doc_id, table), table[slot(doc_id, table)], len(text.encode()))
        for doc_id, text in support.read_sample_rows("documents", "doc_id", "text")
    ]
    assert_rows(spark.read.parquet(f"{tmp_path}/out"), expected)


def test_edge_case_rows_round_trip(spark, tmp_path):
    table = build_lookup_table(["007", "a/b", "c"], 13)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "long " * 1_000_000], -2),
        (None, "no id"),
        *[(7, "hot")] * 50,
    ]
    written_df = write_shards(make_documents_df(spark, rows), f"{tmp_path}/some", table)
    assert_rows(support.select_id_and_text(written_df.drop("slot", "shard")), rows)
    assert_rows(
        written_df.select("doc_id", "shard"),
        [(doc_id, table[slot(doc_id, table)]) for doc_id, _ in rows],
    )
    assert_rows(
        write_shards(make_documents_df(spark, []), f"{tmp_path}/none", table), []
    )


def test_overwrites_existing_shard_and_slot_columns(spark):
    table = build_lookup_table("ab", 7)
    df = frame(spark, "shard int, slot string, url string", [(1, "old", "key")])
    assert_rows(
        assign_shards(df, table, "url"),
        [(table[slot("key", table)], slot("key", table), "key")],
    )
