"""Tests for the model-based jobs, using synthetic logs with known templates, levels and traffic volumes."""

from __future__ import annotations

import json
import math
import random
from datetime import date
from itertools import product

from pyspark.ml import PipelineModel

from shardlog.analytics.forecast import backtest_error, forecast_next_day
from shardlog.analytics.levels import predict_levels
from shardlog.analytics.requests import sample_logs
from shardlog.analytics.templates import mine_log_templates
from shardlog.plans.learning import train_and_predict_log_levels
from shardlog.sinks.tables import Table
from tests.support import assert_rows, at, frame, collect_tuples

ENTRIES_SCHEMA = "entry_id bigint, rawlog string"
HOURLY_STATS_SCHEMA = """hour_start timestamp, n_records bigint, n_bytes bigint,
    peak_records bigint, peak_bytes bigint, peak_shard_records bigint"""


def test_mining_recovers_known_templates(spark):
    entities = ["label", "slot", "route"]
    locations = ["Norrvale", "Südfelden", "霧ヶ森", "old fen", "Puerto de Añil"]
    cases = {
        f"no {entity} found for {location}": "no <*> found for <*>"
        for entity, location in product(entities, locations)
    }
    cases |= {
        f"{entity}  {n}ms\tstored ": "<*> <*> stored"
        for entity, n in product(entities, (1, 22))
    }
    cases |= {
        json.dumps({"msg": "id=4f2a at 192.0.2.1"}): "id=<*> at <*>",
        None: "",
        " \n ": "",
    }
    cases |= {
        text: text
        for text in ("cache loaded", "cache skipped", "started", "stopped", "paused")
    }
    cases[
        "fault\n" + "\n".join(f"  at frame {entity}.run" for entity in entities * 400)
    ] = "fault\nat frame <*>"
    templates_df = mine_log_templates(frame(spark, ENTRIES_SCHEMA, enumerate(cases)))
    assert_rows(templates_df.select("entry_id", "template"), enumerate(cases.values()))


def test_multiline_templates_are_not_fragmented_or_merged(spark):
    users = [
        "user: ada from home",
        "user: bo",
        "user: cy on pool a\nsession 4",
        "by the nightly job",
    ]
    statements = [
        "select all from parcels",
        "update slots\nwhere id is 3",
        "commit",
        "delete every old label now",
    ]
    report_template = "slow query\nbegan {}\ntook {} s\n{}\nset time {}\n{}"
    reports = [
        report_template.format(1, 2, user, 3, statement)
        for user, statement in product(users, statements)
    ]
    cases = dict.fromkeys(reports, report_template.format(*["<*>"] * 5))
    cases |= {
        f"{error}\nat main.run:7": f"{error}\nat main.run:<*>"
        for error in ("disk full", "no key", "denied")
    }
    locations = [
        "Norrvale",
        "Ulm",
        "Añil",
        "the far end of the old road past the mill by the fen",
    ]
    cases |= {
        f"no route found for {location}": "no route found for <*>"
        for location in locations
    }
    templates_df = mine_log_templates(frame(spark, ENTRIES_SCHEMA, enumerate(cases)))
    assert_rows(templates_df.select("entry_id", "template"), enumerate(cases.values()))


def test_saved_level_model_scores_new_logs(spark, tmp_path):
    rng = random.Random(1)
    templates_by_level = {
        "info": "parcel {} stored",
        "warning": "retrying parcel {}",
        "critical": "out of memory at block {}",
    }
    levels = [rng.choice(list(templates_by_level)) for _ in range(150)]
    bodies = [
        json.dumps(
            {"level": level, "msg": templates_by_level[level].format(rng.random())}
        )
        for level in levels
    ]
    bodies += [
        '{"level":"fatal","msg":"x"}',
        '{"level":"info","msg":""}',
        '{"level":"info","msg":5}',
        None,
        "",
        "42",
    ]
    train_and_predict_log_levels(
        frame(spark, ENTRIES_SCHEMA, enumerate(bodies)), str(tmp_path)
    )

    assert_rows(
        Table(spark, f"{tmp_path}/accuracy").read().where("true_level is null"),
        [(None, 30, 1.0)],
    )
    new_logs_df = frame(
        spark, "text string", [("OUT OF MEMORY!",), ("still retrying",)]
    )
    predictions_df = predict_levels(
        PipelineModel.load(f"{tmp_path}/model"), new_logs_df
    )
    assert_rows(
        predictions_df, [("OUT OF MEMORY!", "critical"), ("still retrying", "warning")]
    )


def test_forecast_is_accurate_on_holdout_day(spark):
    rng = random.Random(2)
    record_counts = [
        int((5000 + 4000 * math.sin(hour * math.pi / 12)) * rng.uniform(0.9, 1.1))
        for hour in range(24 * 8)
    ]
    hourly_stats = [
        (at((12 + hour) * 3600), count, count * 500, count // 2, count * 50, 9)
        for hour, count in enumerate(record_counts)
    ]
    forecast_rows = sorted(
        collect_tuples(
            forecast_next_day(frame(spark, HOURLY_STATS_SCHEMA, hourly_stats[:-24]))
        )
    )

    pairs = list(zip(forecast_rows, hourly_stats[-24:], strict=True))
    assert all(predicted[0] == actual[0] for predicted, actual in pairs)
    error = sum(abs(predicted[1] - actual[1]) for predicted, actual in pairs) / sum(
        record_counts[-24:]
    )
    assert error < 0.08
    assert_rows(
        spark.range(1).select(
            backtest_error(frame(spark, HOURLY_STATS_SCHEMA, hourly_stats))
        ),
        [(error,)],
    )
    assert sum(actual[1] <= predicted[3] for predicted, actual in pairs) >= 21
    assert {predicted[6] for predicted in forecast_rows} == {1, 2, 3, 4, 5}


def test_forecast_ignores_outlier_timestamps_and_uses_old_history(spark):
    hourly_stats = [
        (at((12 + hour) * 3600), 400 if hour < 24 * 10 else 100, 9, 1, 1, 1)
        for hour in range(24 * 50)
    ]
    outliers = [(at(days * 86_400), 1, 9, 1, 1, 1) for days in (-9000, 90, 91)]
    forecast_df = forecast_next_day(
        frame(spark, HOURLY_STATS_SCHEMA, hourly_stats + outliers), half_life_days=1e12
    )
    assert_rows(
        forecast_df.select("hour_start", "forecast_records"),
        [(at((1212 + n) * 3600), 160.0) for n in range(24)],
    )
    as_of_forecast_df = forecast_next_day(
        frame(spark, HOURLY_STATS_SCHEMA, hourly_stats), as_of=date(2024, 3, 5)
    )
    assert_rows(
        as_of_forecast_df.selectExpr("date(hour_start)", "forecast_records"),
        [(date(2024, 3, 6), 400.0)] * 24,
    )


def test_forecast_distinguishes_zero_traffic_from_unobserved_hours(spark):
    forecast_df = forecast_next_day(
        frame(
            spark,
            HOURLY_STATS_SCHEMA,
            [(at(0), 30, 30, 1, 1, 1), (at(7200), 60, 60, 1, 1, 1)],
        )
    )
    forecast_by_hour = {row[0].hour: row[1] for row in collect_tuples(forecast_df)}
    assert [int(forecast_by_hour[hour] + 0.5) for hour in (11, 12, 13, 14, 15)] == [
        30,
        30,
        0,
        60,
        30,
    ]


def test_sampling_is_independent_of_row_order(spark):
    rows = [
        (n, json.dumps({"request_id": str(n // 3)}) if n % 2 else "plain")
        for n in range(600)
    ]
    first_sample = collect_tuples(sample_logs(frame(spark, ENTRIES_SCHEMA, rows)))
    assert 20 < len(first_sample) < 120
    assert_rows(
        sample_logs(frame(spark, ENTRIES_SCHEMA, rows[::-1]).repartition(3)),
        first_sample,
    )
