"""Decode raw syslog and Fluent Bit lines into structured logs. None of these transformations shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, isnull, lit, when

from shardlog.functions.text import UUID, env_app_pattern
from shardlog.functions.variants import RESERVED_KEYS, json_type, cast_lenient
from shardlog.operators.frames import (
    with_column_once,
    get_passthrough_columns,
    with_sql_columns,
)
from shardlog.operators.headers import parse_fluentbit, parse_headers, parse_syslog
from shardlog.operators.json_text import ensure_embedded_json, extract_embedded_json

LOG_COLUMNS = (
    "logged_at",
    "hostname",
    "programname",
    "rawlog",
    "prefix",
    "postfix",
    "n_fields",
    "decoder_msg_type",
    "env",
    "container_env",
    "container_app",
    "container_task",
    "db_user",
    "user_id",
)
CONTAINER_COLUMNS = ("container_env", "container_app", "container_task")

# Downstream searches depend on these values: the decoder_msg_type of logs with embedded JSON, and
# the hostname used for managed databases.
JSON_LOG_TYPE = "Kayvee"
DATABASE_HOST = "aws-rds"

# Captures the user and connection id from a slow-query log entry.
SLOW_QUERY_USER_PATTERN = (
    r"#\sUser@Host:\s([a-zA-Z]+\[[a-zA-Z]+\])\s@\s.*Id:\s+([0-9]+)"
)
# A container's program name is env--app followed by a URL-encoded ARN ending in the task id.
CONTAINER_ARN_PATTERN = "/arn%3Aaws%3Aecs%3Aus-(?:west|east)-[12]%3A[0-9]{12}%3Atask%2F"
CONTAINER_TASK_PATTERN = f"{UUID}|[a-z0-9]{{32}}|jr_[a-z0-9-]+"
CONTAINER_PROGRAM_PATTERN = (
    env_app_pattern(f"{CONTAINER_ARN_PATTERN}(?:{CONTAINER_TASK_PATTERN})")
    + f"{CONTAINER_ARN_PATTERN}({CONTAINER_TASK_PATTERN})"
)

# Embedded JSON fields that can override a column. Variants distinguish a JSON null from a missing key.
_OVERRIDES_SCHEMA = """struct<
    programname: variant, container_env: variant, container_app: variant, container_task: variant,
    user: variant, user_id: variant>"""


def _slow_query_group_sql(group: int) -> str:
    """Build SQL for a capture group of :data:`SLOW_QUERY_USER_PATTERN` in database logs, or null otherwise."""
    # Java's \s includes the vertical tab, and without (?d) its dot excludes line terminators besides \n.
    pattern = "(?d)" + SLOW_QUERY_USER_PATTERN.replace(r"\s", r"[ \t\n\f\r]")
    return f"if(hostname = '{DATABASE_HOST}', nullif(regexp_extract(rawlog, r'{pattern}', {group}), ''), null)"


def extract_slowquery_users(logs_df: DataFrame) -> DataFrame:
    """Add ``db_user`` and ``user_id`` (the connection id), extracted from database slow-query logs."""
    return with_sql_columns(
        logs_df, db_user=_slow_query_group_sql(1), user_id=_slow_query_group_sql(2)
    )


def _override_sql(field_name: str) -> str:
    """Build SQL for an override field's value if it is a string, or null otherwise."""
    return f"string(try_cast(_overrides.{field_name} as binary))"


def _override_or_default_sql(field_name: str, default_sql: str) -> str:
    """Build SQL that uses :func:`_override_sql` if the key is present with any value, or ``default_sql`` otherwise."""
    return f"if(_overrides.{field_name} is null, {default_sql}, {_override_sql(field_name)})"


def _match_container(logs_df: DataFrame, condition: str = "true") -> DataFrame:
    """Add ``_overrides``, the resolved ``_program`` and, where ``condition`` is true, its ``_container`` match."""
    logs_df = logs_df.withColumn(
        "_overrides", cast_lenient("embedded", _OVERRIDES_SCHEMA)
    )
    logs_df = with_column_once(
        logs_df,
        "_program",
        expr(_override_or_default_sql("programname", "programname")),
    )
    # A single regexp_replace extracts all three groups as "env app task".
    full_match_pattern = rf"(?s)\A(?:.*?{CONTAINER_PROGRAM_PATTERN})?.*"
    groups_sql = (
        f"split(regexp_replace(_program, r'{full_match_pattern}', '$1 $2 $3'), ' ')"
    )
    return with_sql_columns(
        logs_df,
        _container=f"if({condition} and contains(_program, '/arn%3A'), {groups_sql}, null)",
    )


def _container_column_sql(index: int) -> str:
    """Build SQL for one container column, parsed from the program name unless a non-empty field overrides it."""
    override_sql = _override_sql(CONTAINER_COLUMNS[index])
    return f"if(_container[0] != '' and coalesce({override_sql}, '') = '', _container[{index}], {override_sql})"


def add_container_meta(logs_df: DataFrame) -> DataFrame:
    """Add ``container_env``, ``container_app`` and ``container_task`` from the program name.

    A log can be emitted on behalf of another container: an embedded ``programname`` field is parsed instead
    of the column, and a non-empty string field named after one of the three columns overrides the parsed value.
    """
    container_exprs = {
        name: _container_column_sql(index)
        for index, name in enumerate(CONTAINER_COLUMNS)
    }
    return with_sql_columns(
        _match_container(ensure_embedded_json(logs_df)), **container_exprs
    ).drop("_overrides", "_program", "_container")


def _enrich_logs(
    headers_df: DataFrame, source_df: DataFrame, env: str | None
) -> DataFrame:
    """Enrich logs with parsed headers by parsing each body once and applying field overrides."""
    is_syslog_sql = "line_format = 'syslog'"
    container_exprs = {
        name: f"if({is_syslog_sql}, {_container_column_sql(index)}, {_override_or_default_sql(name, f'sender.{name}')})"
        for index, name in enumerate(CONTAINER_COLUMNS)
    }
    logs_df = with_sql_columns(
        _match_container(extract_embedded_json(headers_df), is_syslog_sql),
        programname="_program",
        n_fields="if(error is null, n_fields, null)",
        decoder_msg_type=f"case when has_json then '{JSON_LOG_TYPE}' when error is null then line_format end",
        db_user=f"coalesce({_slow_query_group_sql(1)}, {_override_sql('user')})",
        user_id=f"coalesce({_slow_query_group_sql(2)}, {_override_sql('user_id')})",
        **container_exprs,
    ).withColumn("env", when(isnull("error"), lit(env).cast("string")))
    added_cols = (*LOG_COLUMNS, "has_json", "embedded", "error")
    return logs_df.selectExpr(
        *get_passthrough_columns(source_df, added_cols), *added_cols
    )


def decode_syslog(
    lines_df: DataFrame, env: str, year: int | None = None, line_col: str = "raw_line"
) -> DataFrame:
    """Decode the syslog lines in ``lines_df`` and drop all other rows. See :func:`decode_logs`."""
    headers_df = parse_syslog(lines_df, line_col, year).where("error is null")
    null_sender_sql = (
        f"struct({', '.join(f'string(null) as {name}' for name in CONTAINER_COLUMNS)})"
    )
    return _enrich_logs(
        with_sql_columns(headers_df, line_format="'syslog'", sender=null_sender_sql),
        lines_df,
        env,
    )


def decode_fluentbit(
    lines_df: DataFrame, env: str, line_col: str = "raw_line"
) -> DataFrame:
    """Decode the lines that are JSON objects into structured logs or error rows. See :func:`decode_logs`."""
    return _enrich_logs(parse_fluentbit(lines_df, line_col), lines_df, env)


def decode_logs(
    lines_df: DataFrame,
    env: str | None = None,
    year: int | None = None,
    line_col: str = "raw_line",
) -> DataFrame:
    """Decode mixed syslog lines and Fluent Bit envelopes in one pass.

    Adds :data:`LOG_COLUMNS`, the columns of ``extract_embedded_json`` and ``error``. The timestamp, host
    and body always come from the line, and ``env`` from the argument. Embedded JSON fields override
    the program name and container. The database user is extracted from slow-query logs, falling back
    to the ``user`` and ``user_id`` fields.

    Lines that cannot be decoded are kept, with null columns and ``error`` set to ``unparsable``,
    ``no_timestamp``, ``bad_timestamp`` or ``no_log``.
    """
    return _enrich_logs(parse_headers(lines_df, line_col, year), lines_df, env)


def flatten_fields(logs_df: DataFrame) -> DataFrame:
    """Return one row per top-level field of each log, with the value in the column for its JSON type."""
    key_value_pairs = explode(cast_lenient("embedded", "map<string, variant>")).alias(
        "field_name", "_value"
    )
    fields_df = (
        ensure_embedded_json(logs_df)
        .select("*", key_value_pairs)
        .where(~col("field_name").isin(*RESERVED_KEYS))
    )
    return with_sql_columns(
        fields_df.withColumn("json_type", json_type("_value")),
        string_value="if(json_type = 'string', cast(_value as string), null)",
        number_value="if(json_type = 'number', cast(_value as double), null)",
        bool_value="if(json_type = 'boolean', cast(_value as boolean), null)",
        n_children="""case json_type
            when 'object' then size(try_cast(_value as map<string, binary>))
            when 'array' then size(try_cast(_value as array<binary>))
            end""",
    ).drop("_value")
