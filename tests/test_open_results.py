"""Tests for the invariants and error bounds of approximate, sampling, ML and timing-dependent queries."""

from __future__ import annotations

import math
from collections import Counter
from datetime import timedelta

import pytest

from tests.plain import (
    delivery,
    group_by_key,
    insights,
    logs,
    md5,
    metrics,
    position,
    records,
    wire,
)


@pytest.fixture(autouse=True)
def needs_input(tables):
    if not tables.shard_records:
        pytest.skip("test_queries.py covers empty tables")


@pytest.mark.parametrize("query", ["flush_quiet_stream"])
def test_quiet_stream_flushes_all_batches_when_full_or_idle(tables, rows):
    rows_by_copy_id = {row[0]: row[1:] for row in rows}
    assert len(rows_by_copy_id) == len(rows)
    for queue, messages in group_by_key(
        delivery.dedupe_queued_messages(tables.tagged_messages), delivery.queue
    ).items():
        messages.sort(key=lambda message: (position(message), message.copy_id))
        batch_no, n_messages, n_bytes = 1, 0, 0
        for message, next_message in zip(messages, [*messages[1:], None]):
            if len(delivery.content(message)) > delivery.MAX_BYTES:
                continue
            *assignment, flush_reason = rows_by_copy_id.pop(message.copy_id)
            assert assignment == [
                *queue,
                md5(delivery.content(message)),
                batch_no,
                n_messages,
            ]
            n_messages = n_messages + 1
            n_bytes = n_bytes + len(delivery.content(message))
            would_overflow = (
                next_message is not None
                and n_bytes + len(delivery.content(next_message)) > delivery.MAX_BYTES
            )
            is_full = would_overflow or n_messages == delivery.MAX_COUNT
            if (
                is_full
                or next_message is None
                or rows_by_copy_id[next_message.copy_id][3] != batch_no
            ):
                assert flush_reason == "idle" or is_full and flush_reason == "full"
                batch_no, n_messages, n_bytes = batch_no + 1, 0, 0
    assert not rows_by_copy_id


@pytest.mark.parametrize("query", ["metric_percentiles"])
def test_percentiles_are_within_rank_error(tables, rows):
    daily_values = metrics.group_values_by_day(tables)
    assert sorted(row[:2] for row in rows) == sorted(daily_values)
    for series, day, n, min_value, max_value, *estimates in rows:
        values = daily_values[series, day]
        assert (n, min_value, max_value) == (len(values), values[0], values[-1])
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates, strict=True):
            min_rank = max(1, math.floor((quantile - 0.005) * n))
            max_rank = min(n, math.ceil((quantile + 0.005) * n))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


@pytest.mark.parametrize("query", ["series_cardinality"])
def test_cardinalities_are_within_five_percent(tables, rows):
    points = logs.get_metric_points(tables)
    points_by_period = group_by_key(
        points, lambda p: (p.series, str(p.logged_at.date()))
    ) | group_by_key(points, lambda p: (p.series, "all"))
    assert sorted(row[:2] for row in rows) == sorted(points_by_period)
    for series, period, n_points, n_labels, n_hosts in rows:
        period_points = points_by_period[series, period]
        assert n_points == len(period_points)
        for estimate, distinct_values in (
            (n_labels, {p.labels for p in period_points}),
            (n_hosts, {p.hostname for p in period_points} - {None}),
        ):
            assert abs(estimate - len(distinct_values)) <= 0.05 * len(distinct_values)


@pytest.mark.parametrize("query", ["sample_logs"])
def test_sampling_keeps_errors_and_complete_requests(tables, rows):
    sampled_by_id = {
        entry_id: (request_id, weight) for entry_id, request_id, weight in rows
    }
    assert len(sampled_by_id) == len(rows)
    sampled_flags = []
    for entries in group_by_key(
        tables.syslog_entries,
        lambda entry: insights.request_id(entry) or entry.entry_id,
    ).values():
        (sample_result,) = {sampled_by_id.get(entry.entry_id) for entry in entries}
        request_id = insights.request_id(entries[0])
        if any(
            logs.embedded(entry.rawlog).fields.get("level") in ("error", "critical")
            for entry in entries
        ):
            assert sample_result == (request_id, 1)
        else:
            assert sample_result in (None, (request_id, 10))
            sampled_flags.append(sample_result is not None)
    assert (
        abs(sum(sampled_flags) - len(sampled_flags) / 10)
        <= 1.5 * math.sqrt(len(sampled_flags)) + 1
    )


@pytest.mark.parametrize("query", ["predict_log_level"])
def test_predicted_levels_beat_majority_class_baseline(tables, rows):
    labels, expected_plain_rows, texts = {}, set(), {}
    for entry in tables.syslog_entries:
        body = logs.embedded(entry.rawlog)
        text, level = logs.as_string(body.fields.get("msg")), body.fields.get("level")
        if text is not None and level in (
            "debug",
            "info",
            "warning",
            "error",
            "critical",
        ):
            labels[entry.entry_id], texts[entry.entry_id] = level, text
        elif entry.rawlog and not body.has_json:
            texts[entry.entry_id] = entry.rawlog
            expected_plain_rows.add((entry.entry_id, "plain", None))
    holdout_labels = {
        entry_id: level for entry_id, level in labels.items() if entry_id % 5 == 0
    }
    train_label_counts = Counter(
        level for entry_id, level in labels.items() if entry_id % 5
    )

    assert sorted(row[:3] for row in rows) == sorted(
        expected_plain_rows
        | {(key, "holdout", holdout_labels[key]) for key in holdout_labels}
    )
    assert {row[3] for row in rows} <= (train_label_counts.keys() or {None})
    assert len({(texts[row[0]], row[3]) for row in rows}) == len(
        {texts[row[0]] for row in rows}
    )
    if len(holdout_labels) >= 100:
        n_baseline_correct = list(holdout_labels.values()).count(
            train_label_counts.most_common(1)[0][0]
        )
        assert sum(row[2] == row[3] for row in rows) - n_baseline_correct >= 0.25 * len(
            holdout_labels
        )


@pytest.mark.parametrize("query", ["mine_log_templates"])
def test_every_log_gets_one_template(tables, rows):
    assert sorted(row[0] for row in rows) == sorted(
        entry.entry_id for entry in tables.syslog_entries
    )
    assert (
        len({row[1] for row in rows}) == len({row[2] for row in rows}) < len(rows) / 5
    )
    assert all(n_slots == template.count("<*>") for _, _, template, n_slots in rows)
    templates = {entry_id: template for entry_id, _, template, _ in rows}
    assert max(Counter(templates.values()).values()) < len(rows) / 2
    slow_query_templates = {
        templates[e.entry_id]
        for e in tables.syslog_entries
        if (e.rawlog or "").startswith("# Time:")
    }
    assert len(slow_query_templates) <= 3 and all(
        template.startswith("# Time: <*>") for template in slow_query_templates
    )


@pytest.mark.parametrize("query", ["forecast_shard_load"])
def test_forecast_covers_next_day(tables, rows):
    arrival_times = [
        record.arrival_ts
        for record, _ in wire.decode_valid_records(tables.shard_records)
        if record.arrival_ts
    ]
    next_midnight = max(arrival_times).replace(
        hour=0, minute=0, second=0, microsecond=0
    ) + timedelta(days=1)
    rows = sorted(rows)
    assert [row[0] for row in rows] == [
        next_midnight + timedelta(hours=hour) for hour in range(24)
    ]
    for _, n_records, n_bytes, high_records, high_bytes, _, n_shards, _ in rows:
        assert (
            0 <= n_records <= high_records
            and 0 <= n_bytes <= high_bytes
            and n_shards >= 1
        )
