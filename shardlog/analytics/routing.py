"""Reports on routing rules and on the teams that own them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    lit,
    to_date,
    try_divide,
    when,
)

from shardlog.functions.payloads import byte_length
from shardlog.functions.text import null_to_empty
from shardlog.operators.decode import add_container_meta
from shardlog.operators.ordering import OrderedGroups, with_run_successors
from shardlog.operators.routes import (
    ROUTE_TYPES,
    explode_routes,
    is_complete_route,
    extract_metrics_routes,
    get_owning_team,
    resolve_route_values,
)
from shardlog.workspace import materialize


def audit_routing_rules(entries: DataFrame) -> DataFrame:
    """Count how often each team's routing rules fire, grouped by ``verdict``.

    ``unknown_type`` and ``dropped`` routes are excluded from all route tables. ``no_value`` routes are included,
    but the log has no numeric value in the referenced field. All other routes are ``ok``.
    """
    types_with_value = [
        name for name, spec in ROUTE_TYPES.items() if "value_field" in spec.columns
    ]
    verdict = (
        when(~col("route_type").isin(*ROUTE_TYPES), "unknown_type")
        .when(~is_complete_route(*ROUTE_TYPES), "dropped")
        .when(
            col("route_type").isin(types_with_value) & col("value").isNull(), "no_value"
        )
        .otherwise("ok")
    )
    return (
        resolve_route_values(explode_routes(entries))
        .groupBy(
            get_owning_team().alias("team"),
            "rule_name",
            "route_type",
            verdict.alias("verdict"),
        )
        .agg(
            count("*").alias("n_routes"),
            count_distinct("entry_id").alias("n_entries"),
            F.min("entry_id").alias("first_entry_id"),
        )
    )


def routing_rule_history(entries: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each app's metrics rules, with a validity interval per version.

    A version is a run of consecutive routes with the same series, dimensions and value field, so reverting
    to an earlier definition creates a new version. ``valid_to`` is null for the current version.
    """
    rule_keys = ("container_app", "rule_name")
    order_cols = ("logged_at", "entry_id", "route_idx")
    routes_df = extract_metrics_routes(
        add_container_meta(entries.where("logged_at is not null"))
    ).selectExpr(
        *rule_keys,
        *order_cols,
        "struct(series, array_join(dimensions, ',') as dimensions, value_field) as definition",
    )
    rule_groups = OrderedGroups.of(
        materialize(routes_df).where("container_app is not null"), rule_keys, order_cols
    )
    versions = rule_groups.runs(
        lambda previous: previous["definition"] != col("definition"), ["definition"]
    )
    return (
        with_run_successors(versions.result())
        .groupBy(*rule_keys, "run_no")
        .agg(
            expr("first(definition) filter (where not is_successor) as definition"),
            expr("count_if(not is_successor) as n_routes"),
            F.min("logged_at").alias("valid_from"),
            expr("min(logged_at) filter (where is_successor) as valid_to"),
        )
        .selectExpr(
            *rule_keys,
            "int(run_no) as version_no",
            "definition.*",
            "n_routes",
            "valid_from",
            "valid_to",
        )
    )


def log_volume_by_team(entries: DataFrame) -> DataFrame:
    """Aggregate daily log and byte counts by team and app, with each row's share of the day's bytes.

    Logs without a team are attributed to the most frequent team in their app's logs. The window functions
    run over daily aggregates, never over individual logs.
    """
    volume_aggs = (F.sum("n_logs").alias("n_logs"), F.sum("n_bytes").alias("n_bytes"))
    daily_volume_df = (
        add_container_meta(entries)
        .withColumns(
            {
                "team": get_owning_team(),
                "n_logs": lit(1),
                "n_bytes": byte_length("rawlog"),
            }
        )
        .groupBy(
            to_date("arrival_ts").alias("arrival_date"),
            "team",
            null_to_empty("container_app").alias("app"),
        )
        .agg(*volume_aggs)
    )
    owner_sort_key = expr("if(team != '' and app != '', struct(-mentions, team), null)")
    return (
        daily_volume_df.repartition("app")
        .withColumn("mentions", F.sum("n_logs").over(Window.partitionBy("app", "team")))
        .withColumn("owner", F.min(owner_sort_key).over(Window.partitionBy("app")))
        .withColumn("team", expr("coalesce(nullif(team, ''), owner.team, '')"))
        .groupBy("arrival_date", "team", "app")
        .agg(*volume_aggs)
        .withColumn(
            "day_share",
            try_divide(
                "n_bytes", F.sum("n_bytes").over(Window.partitionBy("arrival_date"))
            ),
        )
    )
