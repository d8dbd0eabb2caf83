"""Tests for physical plan properties that determine how the jobs scale."""

from __future__ import annotations

import os
import re

import pytest

from shardlog.analytics.log_content import find_matches_with_context
from shardlog.plans.ingest import build_log_table_rows
from shardlog.queries.catalog import QUERIES
from shardlog.sources.tables import read_table


@pytest.fixture
def data_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture
def plan(spark, capsys, data_dir):
    def explain_query(name):
        QUERIES[name](spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain_query


def count_plan_nodes(plan_text, node_pattern):
    return len(re.findall(rf"^\(\d+\) {node_pattern}", plan_text, re.MULTILINE))


@pytest.mark.parametrize(
    "name",
    [
        "unpack_aggregates",
        "inflate_zlib",
        "unpack_bundles",
        "split_records",
        "deaggregate_records",
    ],
)
def test_unpacking_uses_one_scan_one_python_eval_and_no_shuffle(plan, name):
    plan_text = plan(name)
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, "ArrowEvalPython"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 1, 0)


@pytest.mark.parametrize(
    ("name", "n_parses"),
    [
        ("parse_syslog", 0),
        ("flatten_log_fields", 1),
        ("alert_routes", 1),
        ("decode_syslog", 1),
        ("decode_fluentbit", 2),
        ("decode_logs", 2),
        ("process_messages", 2),
    ],
)
def test_decoding_runs_in_one_stage_without_reparsing_json(plan, name, n_parses):
    plan_text = plan(name)
    assert (
        count_plan_nodes(plan_text, "Scan"),
        count_plan_nodes(plan_text, r"\w*Python"),
        count_plan_nodes(plan_text, "Exchange"),
    ) == (1, 0, 0)
    assert plan_text.count("parseJson(_sealed") == n_parses


@pytest.mark.parametrize(
    ("name", "n_parses"),
    [("app_series_totals", 2), ("decode_failure_report", 1), ("app_error_rates", 2)],
)
def test_report_filters_do_not_reparse_json(plan, name, n_parses):
    assert plan(name).count("parseJson(_sealed") == n_parses


@pytest.mark.parametrize(
    "name", ["order_records", "shard_high_water", "replay_order_across_reshards"]
)
def test_position_queries_prune_payload_column(plan, name):
    assert not re.search(r"ReadSchema:.*data_b64", plan(name))


@pytest.mark.parametrize(
    "name", ["order_records", "assign_idle_sessions", "assign_batches"]
)
def test_ordered_jobs_shuffle_once(plan, name):
    assert count_plan_nodes(plan(name), "Exchange") == 1


def count_plan_nodes_with_input(plan_text, node_pattern, column):
    return len(
        re.findall(
            rf"^\(\d+\) {node_pattern}\nInput .*\b{column}#", plan_text, re.MULTILINE
        )
    )


def test_sliced_search_does_not_shuffle_log_text(
    spark, capsys, plan, data_dir, tiny_slices
):
    assert count_plan_nodes(plan("search_logs_with_context"), "Exchange") == 0
    find_matches_with_context(
        read_table(spark, data_dir, "syslog_entries"), "timed out"
    ).explain("formatted")
    plan_text = capsys.readouterr().out
    assert (
        count_plan_nodes_with_input(plan_text, "Exchange", "is_hit")
        > 0
        == count_plan_nodes_with_input(plan_text, "Exchange", "rawlog")
    )


@pytest.mark.parametrize("dropped", [(), ("fields", "raw_fields", "embedded")])
def test_codegen_methods_stay_below_jit_size_limit(spark, capsys, dropped):
    records_df = read_table(
        spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "shard_records"
    )
    build_log_table_rows(records_df, "test").drop(*dropped).explain("codegen")
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 7000
    )


def test_hostname_filter_is_pushed_down(plan):
    assert "EqualTo(hostname,aws-rds)" in plan("slow_query_digest")
