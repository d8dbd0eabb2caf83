"""Queries over log routing metadata and the resulting route tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shardlog.analytics import routing as reports
from shardlog.operators import routes
from shardlog.plans import routing as routing_jobs
from shardlog.plans.ingest import MESSAGE_KEY
from shardlog.queries.capture import FULL_TABLE_LOAD, YEAR, read_syslog_entries
from shardlog.sinks.tables import TableSet
from shardlog.sources.replay import Replay
from shardlog.sources.tables import read_table, table_path
from shardlog.streaming.ingest import start_routing
from shardlog.workspace import new_work_folder

_ROUTE_KEY = ("entry_id", "route_idx")
_DIMENSIONS_EXPR = "array_join(dimensions, ',') as dimensions"


def extract_route_meta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each log's owning team, logger version, logger language and route count."""
    meta_df = routes.extract_route_meta(read_syslog_entries(spark, data_dir))
    return meta_df.select("entry_id", "team", "kv_version", "kv_language", "n_routes")


def rule_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routing rules that matched each log."""
    return routes.extract_rule_names(read_syslog_entries(spark, data_dir)).select(
        *_ROUTE_KEY, "rule_name", "route_type"
    )


def metrics_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics routes with defaults applied."""
    routes_df = routes.extract_metrics_routes(read_syslog_entries(spark, data_dir))
    return routes_df.selectExpr(
        *_ROUTE_KEY, "series", _DIMENSIONS_EXPR, "value_field", "rule_name"
    )


def analytics_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analytics routes."""
    return routes.extract_analytics_routes(read_syslog_entries(spark, data_dir)).select(
        *_ROUTE_KEY, "series", "rule_name"
    )


def notification_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the chat notification routes with the default icon and user applied."""
    routes_df = routes.extract_notification_routes(read_syslog_entries(spark, data_dir))
    return routes_df.select(
        *_ROUTE_KEY, "channel", "message", "icon", "post_user", "rule_name"
    )


def alert_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert routes with defaults applied."""
    routes_df = routes.alert_routes(read_syslog_entries(spark, data_dir))
    return routes_df.selectExpr(
        *_ROUTE_KEY, "series", _DIMENSIONS_EXPR, "stat_type", "value_field", "rule_name"
    )


def route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all records and return the union of the four stored route tables."""
    tables = routing_jobs.route_logs(
        spark,
        table_path(data_dir, "shard_records"),
        new_work_folder(spark, "routes"),
        YEAR,
    )
    return _read_stored_routes(tables)


def stream_route_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all records as a stream, across a restart, and return the union of the four route tables."""
    output_path = new_work_folder(spark, "routes")
    replay = Replay(spark, table_path(data_dir, "shard_records"), "shard_records")
    replay.play(lambda records_df: start_routing(records_df, output_path, YEAR))
    return _read_stored_routes(routing_jobs.get_route_tables(spark, output_path))


def _read_stored_routes(tables: TableSet) -> DataFrame:
    routes_df = tables.files.read().where("`table` != 'quarantine'")
    return routes_df.selectExpr(
        *MESSAGE_KEY,
        "route_idx",
        "logged_at",
        "container_app",
        "team",
        "`table` as route_type",
        "coalesce(channel, series) as target",
        "rule_name",
        _DIMENSIONS_EXPR,
        "value_field",
        "stat_type",
        "message",
        "icon",
        "post_user",
    )


def export_analytics_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export analytics events as JSON partitioned by series and day, then read them back."""
    lines_df = read_table(spark, data_dir, "log_lines")
    tables = routing_jobs.export_analytics_events(
        lines_df, new_work_folder(spark, "export"), FULL_TABLE_LOAD, YEAR
    )
    return routing_jobs.read_exported_events(tables).select(
        "series",
        "line_id",
        "log_date",
        "logged_at",
        "container_app",
        "n_fields",
        "event_json",
    )


def audit_routing_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches for each team's rules, flagging routes that are dropped or have no usable value."""
    return reports.audit_routing_rules(read_syslog_entries(spark, data_dir))


def routing_rule_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version history of each app's metrics rules, with validity intervals."""
    return reports.routing_rule_history(read_syslog_entries(spark, data_dir))


def log_volume_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily log volume attributed to each team and app."""
    return reports.log_volume_by_team(read_syslog_entries(spark, data_dir))
