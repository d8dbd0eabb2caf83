"""Write logs to the destination tables specified by their routes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    explode,
    expr,
    isnull,
    left,
    lit,
    md5,
    regexp_replace,
    struct,
    to_date,
    to_json,
    when,
)

from shardlog.functions import json_lines
from shardlog.operators.decode import decode_logs
from shardlog.operators.frames import with_column_once
from shardlog.operators.json_text import with_fields_json
from shardlog.operators.routes import (
    METADATA_FIELD,
    ROUTE_TYPES,
    explode_routes,
    is_complete_route,
    get_owning_team,
    get_routed_series,
)
from shardlog.plans.ingest import MESSAGE_KEY, QUARANTINE_COLUMNS, decode_records
from shardlog.plans.intake import Intake
from shardlog.sinks.tables import TableSet
from shardlog.sources.records import RecordFiles

_EVENT_HEADER_TYPES = {
    "series": "string",
    "line_id": "bigint",
    "logged_at": "timestamp",
    "container_app": "string",
}
_EVENT_COLUMN = "event"


def get_route_tables(spark: SparkSession, output: str) -> TableSet:
    """Return one table per route type, named after the type, plus ``quarantine``."""
    common_columns = (*MESSAGE_KEY, "route_idx", "logged_at", "container_app", "team")
    columns = {
        name: (*common_columns, *route_type.columns)
        for name, route_type in ROUTE_TYPES.items()
    }
    return TableSet(spark, output, {**columns, "quarantine": QUARANTINE_COLUMNS})


def create_route_intake(tables: TableSet, year: int | None) -> Intake:
    """Create the :class:`Intake` for :func:`get_route_tables`, shared by batch and streaming jobs."""

    def build_route_rows(records: DataFrame) -> DataFrame:
        logs = decode_records(records, year=year).withColumn("team", get_owning_team())
        table = when(col("error").isNotNull(), "quarantine").when(
            is_complete_route(*ROUTE_TYPES), col("route_type")
        )
        routes = with_column_once(
            explode_routes(logs, keep_unrouted=True), "table", table
        )
        return tables.shaped(routes.where("`table` is not null"))

    return Intake(tables.files, build_route_rows)


def route_logs(
    spark: SparkSession,
    source: str,
    output: str,
    year: int | None = None,
    file_format: str = "parquet",
) -> TableSet:
    """Deduplicate the records under ``source`` and append their valid routes to :func:`get_route_tables` under ``output``."""
    tables = get_route_tables(spark, output)
    create_route_intake(tables, year).add_files(
        RecordFiles.under(spark, source, file_format)
    )
    return tables


def _safe_folder_name(series: Column) -> Column:
    """Return the series name if it is safe and unambiguous on any file system, otherwise a sanitized name plus a hash."""
    sanitized = regexp_replace(left(series, lit(100)), "[^A-Za-z0-9._-]", "_")
    return when(series.rlike(r"\A[a-z0-9._-]{1,100}\z"), series).otherwise(
        concat_ws("~", sanitized, md5(series))
    )


def export_analytics_events(
    lines: DataFrame, output: str, load_id: str, year: int | None = None
) -> TableSet:
    """Write analytics-routed logs as newline-delimited JSON, partitioned by series and log date.

    Each log is written to ``events`` once per distinct series. Its ``event`` contains the log fields
    without the routing metadata. Lines that fail to decode go to ``quarantine``. A warehouse can load
    the result's ``pattern("events")`` directly, and :func:`read_exported_events` reads it back.
    """
    logs = decode_logs(lines, year=year)
    target_series = when(
        isnull("error"), array_distinct(get_routed_series("analytics"))
    ).otherwise(array(lit(None)))
    event_line = json_lines.build_json_line(
        [*_EVENT_HEADER_TYPES, "n_fields"], _EVENT_COLUMN, "fields_json"
    )
    quarantine_line = to_json(struct("line_id", "raw_line", "error"))
    routed_df = logs.withColumn("n_fields", col("n_fields") - 1).withColumn(
        "series", explode(target_series)
    )
    output_df = with_fields_json(routed_df, METADATA_FIELD).select(
        expr("if(error is null, 'events', 'quarantine') as `table`"),
        _safe_folder_name(col("series")).alias("series_folder"),
        to_date("logged_at").alias("log_date"),
        when(isnull("error"), event_line).otherwise(quarantine_line).alias("value"),
    )
    partition_columns = ("series_folder", "log_date")
    columns = {"events": ("value", *partition_columns), "quarantine": ("value",)}
    tables = TableSet(
        lines.sparkSession,
        output,
        columns,
        partition_by=partition_columns,
        file_format="text",
    )
    # Rebalance to write each small partition as one file and split skewed series across multiple tasks.
    tables.write_once(output_df.hint("rebalance", *partition_columns), load_id)
    return tables


def read_exported_events(tables: TableSet) -> DataFrame:
    """Read the events written by :func:`export_analytics_events`, with their verbatim JSON in ``event_json``."""
    schema = ", ".join(
        f"{name} {data_type}"
        for name, data_type in (_EVENT_HEADER_TYPES | {"n_fields": "int"}).items()
    )
    header = json_lines.parse_line_header(_EVENT_COLUMN, schema)
    event = json_lines.extract_line_body(_EVENT_COLUMN)
    parsed_df = tables.read("events").select(
        header.alias("header"), "log_date", event.alias("event_json")
    )
    return parsed_df.select("header.*", "log_date", "event_json")
