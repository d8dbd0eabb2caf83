"""Parse log subscription bundles, identify the source of their events and render syslog lines.

A bundle is a row with ``log_group``, ``log_stream`` and ``log_events``, an array of
``(event_id, epoch_ms, message)``. None of these transformations shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, expr, lit, when

from shardlog.functions.text import UUID, env_app_pattern, null_to_empty
from shardlog.functions.times import epoch_ms_to_timestamp, format_epoch_ms
from shardlog.functions.variants import cast_strict
from shardlog.operators.frames import with_column_once, explode_items, with_sql_columns
from shardlog.operators.json_text import parse_json_object

# Log group and log stream naming conventions for each service.
LAMBDA_GROUP_PATTERN = r"\A/aws/lambda/" + env_app_pattern(r"\z")
FARGATE_GROUP_PATTERN = r"\A/ecs/" + env_app_pattern(r"\z")
FARGATE_STREAM_PATTERN = (
    r"\Afargate/" + env_app_pattern(r"/[a-z0-9]++\z") + "/([a-z0-9]+)"
)
BATCH_STREAM_PATTERN = env_app_pattern(f"/default/{UUID}") + f"/default/({UUID})"
RDS_GROUP_PATTERN = r"\A/aws/rds/cluster/([a-z0-9-]+)/slowquery\z"
GLUE_GROUP_PATTERN = r"\A/aws-glue/jobs/([a-z0-9-]+)/([a-z0-9-]+)/[a-z0-9-]+\z"
GLUE_STREAM_PATTERN = r"\A(?=[^\n]*+\z)(jr_[a-z0-9-]+)-"

# Placeholders that give every source a container-style program name, so one decoder handles them all.
TASK_ARN_PREFIX = "/arn%3Aaws%3Aecs%3Aus-east-1%3A999988887777%3Atask%2F"
PLACEHOLDER_TASK_ID = "12345678-1234-1234-1234-555566667777"

CONTROL_MESSAGE = "CONTROL_MESSAGE"

_HEADER_SCHEMA = """struct<
    messageType: string, owner: string, logGroup: string, logStream: string, subscriptionFilters: array<string>>"""
_RAW_EVENTS_SCHEMA = (
    "struct<logEvents: array<struct<id: string, timestamp: variant, message: string>>>"
)
_EVENTS_SCHEMA = "array<struct<event_id: string, epoch_ms: bigint, message: string>>"


def parse_bundles(df: DataFrame, json_col: Column) -> DataFrame:
    """Parse ``json_col`` and add the bundle columns.

    Missing strings and arrays default to empty. ``log_events`` is null if the input is not a single JSON
    object, a value has the wrong type or an event has no integer timestamp.
    """
    parsed_df = parse_json_object(df, json_col, "_json").withColumns(
        {
            "_header": cast_strict("_json", _HEADER_SCHEMA),
            "_events": cast_strict("_json", _RAW_EVENTS_SCHEMA)["logEvents"],
        }
    )

    # A null from the strict cast is a type error only if the lenient cast finds a value.
    def is_valid_array_sql(strict_sql: str, key: str) -> str:
        return f"({strict_sql} is not null or try_cast(_json as struct<{key}: string>).{key} is null)"

    def all_strings_sql(key: str) -> str:
        lenient_sql = f"try_cast(_json as struct<logEvents: array<struct<{key}: string>>>).logEvents.{key}"
        return f"(forall(_events, event -> event.{key} is not null) or _events.{key} = {lenient_sql})"

    valid_timestamps_sql = """forall(_events, event -> try_cast(event.timestamp as bigint) is not null
        and schema_of_variant(event.timestamp) = 'BIGINT')"""
    is_valid_sql = f"""_header = try_cast(_json as {_HEADER_SCHEMA})
        and {is_valid_array_sql("_header.subscriptionFilters", "subscriptionFilters")}
        and {is_valid_array_sql("_events", "logEvents")}
        and (_events is null or {valid_timestamps_sql} and {all_strings_sql("id")} and {all_strings_sql("message")})"""
    log_events = expr(
        f"if(_json is not null and {is_valid_sql}, coalesce(cast(_events as {_EVENTS_SCHEMA}), array()), null)"
    )
    return with_sql_columns(
        with_column_once(parsed_df, "log_events", log_events),
        message_type="coalesce(_header.messageType, '')",
        owner_account="coalesce(_header.owner, '')",
        log_group="coalesce(_header.logGroup, '')",
        log_stream="coalesce(_header.logStream, '')",
        subscription_filters="coalesce(_header.subscriptionFilters, array())",
    ).drop("_json", "_header", "_events")


def _match_source_rules() -> Column:
    def from_group(pattern: str, index: int) -> str:
        return f"regexp_extract(log_group, r'{pattern}', {index})"

    def from_stream(pattern: str, index: int) -> str:
        return f"regexp_extract(log_stream, r'{pattern}', {index})"

    def source_sql(service: str, env: str, app: str, task: str) -> str:
        return f"named_struct('service', '{service}', 'env', {env}, 'app', {app}, 'task', {task})"

    placeholder_task = f"'{PLACEHOLDER_TASK_ID}'"
    return expr(f"""case
        when log_group rlike r'{LAMBDA_GROUP_PATTERN}'
            then {source_sql("lambda", from_group(LAMBDA_GROUP_PATTERN, 1), from_group(LAMBDA_GROUP_PATTERN, 2), placeholder_task)}
        when log_group rlike r'{FARGATE_GROUP_PATTERN}' and log_stream rlike r'{FARGATE_STREAM_PATTERN}'
            then {source_sql("fargate", from_group(FARGATE_GROUP_PATTERN, 1), from_group(FARGATE_GROUP_PATTERN, 2), from_stream(FARGATE_STREAM_PATTERN, 3))}
        when contains(log_stream, '/default/') and log_stream rlike r'{BATCH_STREAM_PATTERN}'
            then {source_sql("batch", from_stream(BATCH_STREAM_PATTERN, 1), from_stream(BATCH_STREAM_PATTERN, 2), from_stream(BATCH_STREAM_PATTERN, 3))}
        when log_group rlike r'{RDS_GROUP_PATTERN}'
            then {source_sql("rds", "null", from_group(RDS_GROUP_PATTERN, 1), "null")}
        when log_group rlike r'{GLUE_GROUP_PATTERN}' and log_stream rlike r'{GLUE_STREAM_PATTERN}'
            then {source_sql("glue", from_group(GLUE_GROUP_PATTERN, 1), from_group(GLUE_GROUP_PATTERN, 2), from_stream(GLUE_STREAM_PATTERN, 1))}
        else {source_sql("default", "log_group", "log_stream", placeholder_task)}
        end""")


def explode_events(bundles_df: DataFrame, keep_eventless: bool = False) -> DataFrame:
    """Return one row per event with ``event_idx``, ``event_id``, ``epoch_ms``, ``event_ts`` and ``message``.

    Null log groups, log streams, event ids and messages become empty strings. With ``keep_eventless``,
    bundles without events are kept with a null ``event_idx``.
    """
    events_df = with_sql_columns(
        explode_items(bundles_df, "log_events", "event_idx", "_event", keep_eventless),
        log_group="coalesce(log_group, '')",
        log_stream="coalesce(log_stream, '')",
        event_id="coalesce(_event.event_id, '')",
        epoch_ms="_event.epoch_ms",
        message="coalesce(_event.message, '')",
    )
    return events_df.withColumn(
        "event_ts", epoch_ms_to_timestamp(col("epoch_ms"))
    ).drop("_event", "log_events")


def explode_data_events(bundles_df: DataFrame) -> DataFrame:
    """Apply :func:`explode_events`, excluding control messages, which are only subscription health checks."""
    return explode_events(
        bundles_df.where(~col("message_type").eqNullSafe(CONTROL_MESSAGE))
    )


def attribute_sources(bundles_df: DataFrame, keep_eventless: bool = False) -> DataFrame:
    """Apply :func:`explode_events` and add ``service``, ``env``, ``app``, ``task``, ``hostname`` and ``programname``.

    The first matching naming convention is used: lambda, fargate, batch, rds, glue, then default.
    Patterns are matched once per bundle. Only the Lambda task, which is the first request id in the
    message, is extracted per event.
    """
    normalized_df = bundles_df.withColumns(
        {name: null_to_empty(name) for name in ("log_group", "log_stream")}
    )
    attributed_df = normalized_df.withColumn(
        "_source", when(expr("size(log_events) > 0"), _match_source_rules())
    )
    request_id_sql = f"nullif(regexp_extract(message, '{UUID}', 0), '')"
    events_df = with_sql_columns(
        explode_events(attributed_df, keep_eventless),
        service="_source.service",
        env="_source.env",
        app="_source.app",
        task=f"if(_source.service = 'lambda', coalesce({request_id_sql}, _source.task), _source.task)",
    )
    return with_sql_columns(
        events_df,
        hostname="if(service = 'default', log_stream, 'aws-' || service)",
        programname=f"if(service = 'rds', app, concat(env, '--', app, '{TASK_ARN_PREFIX}', task))",
    ).drop("_source")


def render_syslog(events_df: DataFrame) -> DataFrame:
    """Add ``syslog_line`` to attributed events. It is null for events without a timestamp.

    The timestamp is formatted in UTC with one microsecond added. Downstream consumers expect this
    offset, which keeps all six fractional digits significant.
    """
    timestamp = concat(format_epoch_ms("epoch_ms"), lit("001+00:00"))
    line = concat(
        timestamp, lit(" "), "hostname", lit(" "), "programname", lit(": "), "message"
    )
    return events_df.withColumn("syslog_line", line)
