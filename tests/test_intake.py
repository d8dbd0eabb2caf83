"""Tests that incremental loads never drop or duplicate records and read only overlapping files.

Records are synthetic, and some are deliberately truncated.
"""

from __future__ import annotations

import json
import os
import zlib
from contextlib import contextmanager
from itertools import pairwise

import pytest

from shardlog.operators import skew
from shardlog.plans.archive import RecordArchive
from shardlog.plans.ingest import ingest_logs, reprocess_quarantine
from shardlog.plans.records import resume_from_checkpoints
from shardlog.plans.routing import route_logs
from shardlog.sinks import ledger
from shardlog.sinks.ledger import KeyLedger
from shardlog.sinks.tables import Table
from tests.odd_tables import METRIC_ROUTE, PROGRAM
from tests.support import (
    aggregate,
    assert_rows,
    at,
    make_bundle,
    frame,
    make_record,
    make_routed_log,
    write_parquet_atomically,
)

AVAILABLE_NOW_TRIGGER = {"availableNow": True}
SAMPLE_LOG_LINE = f"2024-02-29T12:00:00Z web {PROGRAM}: {make_routed_log(METRIC_ROUTE, value=1)}".encode()


def write_lines(path, lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("\n".join(lines) + "\n")


def collect_sequence_numbers(df):
    return sorted(row.sequence_number for row in df.select("sequence_number").collect())


# Each job wrapper loads a directory of records and returns DataFrames of the valid and quarantined rows.
def ingest(spark, source, output, file_format):
    tables = ingest_logs(spark, source, output, "test", file_format=file_format)
    return tables.read("logs"), tables.read("quarantine")


def route(spark, source, output, file_format):
    tables = route_logs(spark, source, output, file_format=file_format)
    return tables.read("metrics"), tables.read("quarantine")


def archive(spark, source, output, file_format):
    tables = RecordArchive(spark, f"{output}/records", f"{output}/quarantine")
    tables.load(source, file_format=file_format)
    return tables.records.read(), tables.quarantine.read()


@contextmanager
def unreadable(paths):
    """Temporarily zero out the files so that reading them fails, preserving their sizes and timestamps."""
    originals = {path: (path.read_bytes(), path.stat()) for path in paths}

    def overwrite_files(transform):
        for path, (content, file_stat) in originals.items():
            path.write_bytes(transform(content))
            os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite_files(lambda content: bytes(len(content)))
    yield
    overwrite_files(bytes)


def list_initial_load_files(folder):
    """List the files from each table's first load, including key ledger files but not the small index pages."""
    return [
        path
        for path in folder.glob("**/load=0/**/*.parquet")
        if "_index" not in path.parts
    ]


@pytest.mark.parametrize("job", [ingest, route, archive])
def test_records_removed_from_source_remain_in_output(spark, tmp_path, job):
    for folder, sequence_numbers in [("a", "12"), ("b", "23"), ("a", "1")]:
        write_parquet_atomically(
            tmp_path / folder / "0.parquet",
            "shard_records",
            [make_record(n, SAMPLE_LOG_LINE) for n in sequence_numbers],
        )
        valid_df, _ = job(spark, f"{tmp_path}/{folder}", f"{tmp_path}/out", "parquet")
    assert collect_sequence_numbers(valid_df) == ["1", "2", "3"]


def keys(spark, sequence_numbers):
    rows = [
        (f"shard-{shard}", str(number), 0)
        for number in sequence_numbers
        for shard in range(2)
    ]
    return frame(
        spark,
        "shard_id string, sequence_number string, sub_sequence_number bigint",
        rows,
    ).coalesce(1)


def test_ledger_bounds_bytes_read_per_load_and_accepts_late_keys(
    spark, tmp_path, settings
):
    settings("parquet.hadoop.vectored.io.enabled", "false")
    key_ledger = KeyLedger(spark, str(tmp_path))
    cumulative_bytes = []
    for load_id in range(20):
        duplicate_and_late_df = spark.range(
            10_000 * load_id + 2, 10_000 * load_id + 4, numPartitions=1
        )
        ids_df = spark.range(
            10_000 * (load_id + 1), 10_000 * (load_id + 2), 2, numPartitions=1
        ).union(duplicate_and_late_df)
        sequence_expr = (
            "concat(id, lpad(crc32(string(id)), 50, '0')) as sequence_number"
        )
        unseen_df = key_ledger.unseen(
            ids_df.selectExpr(
                "string(id % 3) as shard_id", sequence_expr, "0L as sub_sequence_number"
            )
        )
        assert unseen_df.count() == 5001 + (load_id == 0)
        key_ledger.add(unseen_df, str(load_id))
        fs_stats = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
        cumulative_bytes.append(sum(stats.getBytesRead() for stats in fs_stats))
    bytes_per_load = [
        current - previous for previous, current in pairwise(cumulative_bytes)
    ]
    assert min(bytes_per_load) > 100_000 and max(bytes_per_load[10:]) < 1.3 * max(
        bytes_per_load[:5]
    )


@pytest.mark.parametrize("max_lookup_rows", [100_000, 3])
def test_ledger_finds_existing_keys_at_every_index_level(
    spark, tmp_path, monkeypatch, max_lookup_rows
):
    monkeypatch.setattr(ledger, "_FANOUT", 2)
    monkeypatch.setattr(ledger, "KEYS_PER_FILE", 3)
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", max_lookup_rows)
    key_ledger = KeyLedger(spark, str(tmp_path))
    loads = [[8, 9, "x"], [10, 99], [], ["007", 10**40], [50, "y"]]
    for load_id, sequence_numbers in enumerate(loads):
        key_ledger.add(keys(spark, sequence_numbers), str(load_id))
    lookup_df = keys(spark, [*sum(loads, []), 7, 11, "z"]).where("shard_id = 'shard-1'")
    assert collect_sequence_numbers(key_ledger.unseen(lookup_df, load="4")) == [
        "11",
        "50",
        "7",
        "y",
        "z",
    ]


def test_lookup_of_old_key_and_recent_duplicates_skips_intermediate_loads(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "_FANOUT", 2)
    monkeypatch.setattr(skew, "MAX_LOOKUP_ROWS", 20)
    key_ledger = KeyLedger(spark, str(tmp_path))
    for load_id in range(4):
        key_ledger.add(
            keys(spark, range(100 * load_id, 100 * load_id + 60, 2)), str(load_id)
        )
    intermediate_files = [
        path
        for folder in sorted(tmp_path.glob("load=*"))[1:3]
        for path in folder.glob("part-*")
    ]
    assert intermediate_files
    with unreadable(intermediate_files):
        unseen_df = key_ledger.unseen(
            keys(spark, [2, 3, *range(300, 360, 2), 301, 400])
        )
        assert collect_sequence_numbers(unseen_df.where("shard_id = 'shard-0'")) == [
            "3",
            "301",
            "400",
        ]


def test_resume_reads_only_files_with_unprocessed_records(spark, tmp_path):
    for start in (8, 10, 12):
        write_parquet_atomically(
            tmp_path / f"in/{start}.parquet",
            "shard_records",
            [make_record(n, b"") for n in (start, start + 1, "x")],
        )

    def resume_from(checkpoint):
        leases_df = frame(spark, "shard_leases", [("s", checkpoint, 0, None, at(0))])
        return collect_sequence_numbers(
            resume_from_checkpoints(
                spark, f"{tmp_path}/in", leases_df, f"{tmp_path}/bad"
            )
        )

    assert resume_from("9") == ["10", "11", "12", "13"]
    with unreadable([tmp_path / "in/8.parquet", tmp_path / "in/10.parquet"]):
        assert resume_from("12") == ["13"] and resume_from("SHARD_END") == []
    assert collect_sequence_numbers(Table(spark, f"{tmp_path}/bad").read()) == ["x"]


def test_distinct_records_with_null_sequence_numbers_are_not_merged(spark, tmp_path):
    write_parquet_atomically(
        tmp_path / "in/0.parquet",
        "shard_records",
        [(None, None, None, None, data, None) for data in "abb"],
    )
    _, quarantine_df = ingest(spark, f"{tmp_path}/in", f"{tmp_path}/out", "parquet")
    assert_rows(
        quarantine_df.select("data_b64", "error"),
        [("a", "bad_sequence"), ("b", "bad_sequence")],
    )


def test_reprocess_quarantine_moves_decodable_records_and_recovers_from_crash(
    spark, tmp_path, monkeypatch
):
    invalid_bundle = make_bundle(logEvents=5)
    leap_day_line = b"Feb 29 12:00:00 web app: leap day"
    nested_payload = zlib.compress(
        aggregate(
            zlib.compress(SAMPLE_LOG_LINE),
            b"x^ broken",
            invalid_bundle,
            leap_day_line,
            make_bundle("event"),
        )
    )
    rows = [
        make_record(1, SAMPLE_LOG_LINE),
        make_record(2, nested_payload),
        make_record(3, zlib.compress(make_bundle())),
        ("s", "4", 0, None, "***", None),
    ]
    write_parquet_atomically(tmp_path / "in/0.parquet", "shard_records", rows)
    tables = ingest_logs(spark, f"{tmp_path}/in", f"{tmp_path}/out", "test", 2023)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(tables.files, "_publish", lambda *_, **__: 1 / 0)
        reprocess_quarantine(tables, "test", 2023)
    for _ in range(2):
        reprocess_quarantine(tables, "test", 2023)
    failures = [
        (1, "bad_zlib", b"x^ broken", None),
        (2, "bad_bundle", invalid_bundle, None),
        (0, "bad_base64", None, "***"),
    ]
    columns = "part_idx", "error", "raw_message", "data_b64"
    assert_rows(
        tables.read("quarantine").select(*columns),
        [*failures, (3, "unparsable", leap_day_line, None)],
    )

    reprocess_quarantine(tables, "test", 2024)
    (tmp_path / "in/0.parquet").touch()
    ingest_logs(spark, f"{tmp_path}/in", f"{tmp_path}/out", "test", 2023)
    assert_rows(
        spark.read.parquet(tables.pattern("quarantine")).select(*columns), failures
    )
    logs_df = tables.read("logs").selectExpr("part_idx", "first_error", "size(fields)")
    assert_rows(
        logs_df,
        [
            (None, None, 2),
            (0, "unparsable", 2),
            (3, "unparsable", None),
            (4, "unparsable", None),
        ],
    )
