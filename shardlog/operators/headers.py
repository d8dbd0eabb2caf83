"""Parse the header of a raw log line: a syslog prefix or a Fluent Bit JSON envelope."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, isnotnull, regexp_extract, when

from shardlog.functions import times
from shardlog.functions.variants import cast_strict
from shardlog.operators.frames import with_column_once, with_sql_columns
from shardlog.operators.json_text import parse_json_object
from shardlog.session import configure

# Placeholder hostname for all containers that log through Fluent Bit.
FLUENTBIT_HOST = "aws-fargate"

_SYSLOG_HEADER_PATTERN = rf"\A(?:{times.RFC3339_TIME}|{times.YEARLESS_TIME}) [^ ]* [^ \[:]*(?:\[[^\]]*\])?:? ?"
_YEARLESS_TIME_WIDTH = len("Feb  9 08:01:02")
_ENVELOPE_KEYS = ("log", "fluent_ts", "ecs_task_arn", "ecs_task_definition")
_ENVELOPE_SCHEMA = "struct<{}>".format(
    ", ".join(f"{key}: string" for key in _ENVELOPE_KEYS)
)


def parse_syslog(
    df: DataFrame, line_col: str = "raw_line", year: int | None = None
) -> DataFrame:
    """Parse syslog lines into ``logged_at``, ``hostname``, ``programname`` and the body ``rawlog``.

    Timestamps may be RFC 3339 or yearless RFC 3164. The latter are interpreted as UTC in ``year``, which
    defaults to the current year. For any other line, ``error`` is ``not_syslog`` and the parsed columns are null.
    """
    configure(df.sparkSession)
    is_yearless = "substr(_header, 4, 1) = ' '"
    header_df = with_sql_columns(
        with_column_once(
            df, "_header", regexp_extract(line_col, _SYSLOG_HEADER_PATTERN, 0)
        ),
        _time=f"if({is_yearless}, left(_header, {_YEARLESS_TIME_WIDTH}), substring_index(_header, ' ', 1))",
    )
    timestamp = when(
        expr(is_yearless), times.parse_yearless_timestamp("_time", year)
    ).when(expr("_time != ''"), times.parse_offset_timestamp("_time", len("+00:00")))
    timestamped_df = with_sql_columns(
        with_column_once(header_df, "logged_at", timestamp),
        _writer="if(logged_at is null, null, string(substring(binary(_header), length(_time) + 2)))",
    )
    return with_sql_columns(
        timestamped_df,
        hostname="substring_index(_writer, ' ', 1)",
        programname=r"regexp_extract(_writer, r' ([^ \[:]*)')",
        rawlog=f"if(logged_at is null, null, string(substring(binary({line_col}), octet_length(_header) + 1)))",
        error="if(logged_at is null, 'not_syslog', null)",
    ).drop("_header", "_time", "_writer")


def _parse_envelopes(df: DataFrame, text: Column) -> DataFrame:
    """Parse ``text`` into the struct ``_envelope``, its timestamp ``_sent_at`` and a nullable error code ``_refusal``."""
    parsed_df = with_column_once(
        parse_json_object(df, text, "_json"),
        "_envelope",
        cast_strict("_json", _ENVELOPE_SCHEMA),
    )
    matches_time_format = expr(
        rf"_envelope.fluent_ts rlike r'\A{times.FLUENTBIT_TIME}\z'"
    )
    timestamped_df = parsed_df.withColumn(
        "_sent_at",
        when(
            matches_time_format,
            times.parse_offset_timestamp("_envelope.fluent_ts", len("+0000")),
        ),
    )
    has_null_field = " or ".join(f"_envelope.{key} is null" for key in _ENVELOPE_KEYS)
    error_code = expr(f"""case
        when _envelope is null then 'unparsable'
        when ({has_null_field}) and _envelope != try_cast(_json as {_ENVELOPE_SCHEMA}) then 'unparsable'
        when coalesce(_envelope.fluent_ts, '') = '' then 'no_timestamp'
        when _sent_at is null then 'bad_timestamp'
        when _envelope.log is null then 'no_log'
        end""")
    return with_column_once(timestamped_df, "_refusal", error_code)


def _fill_headers_from_envelopes(df: DataFrame, text: Column) -> DataFrame:
    """Populate the header columns from the envelope in ``text`` for rows that currently have an ``error``."""
    envelope_df = with_sql_columns(
        _parse_envelopes(df, text),
        _definition="split(_envelope.ecs_task_definition, '--', 3)",
        _arn="_envelope.ecs_task_arn",
    )
    return with_sql_columns(
        envelope_df,
        line_format="case when error is null then 'syslog' when _envelope is not null then 'fluentbit' end",
        logged_at="if(_refusal is null, _sent_at, logged_at)",
        hostname=f"if(_refusal is null, '{FLUENTBIT_HOST}', hostname)",
        rawlog="if(_refusal is null, _envelope.log, rawlog)",
        error="if(error is null, null, _refusal)",
        sender="""if(_refusal is not null, null, struct(
            if(array_size(_definition) = 3, _definition[0], null) as container_env,
            if(array_size(_definition) = 3, _definition[1], null) as container_app,
            if(contains(_arn, '/'), substring_index(_arn, '/', -1), null) as container_task))""",
    ).drop("_json", "_envelope", "_sent_at", "_refusal", "_definition", "_arn")


def parse_fluentbit(df: DataFrame, line_col: str = "raw_line") -> DataFrame:
    """Parse lines that are JSON objects as :func:`parse_headers` does, and filter out all other lines."""
    null_header_columns = dict.fromkeys(
        ("hostname", "programname", "rawlog"), "string(null)"
    )
    candidate_df = df.where(col(line_col).rlike(r"\A\s*\{"))
    unparsed_df = with_sql_columns(
        candidate_df,
        **null_header_columns,
        logged_at="timestamp(null)",
        error="'not_syslog'",
    )
    return _fill_headers_from_envelopes(unparsed_df, col(line_col)).where(
        "line_format is not null"
    )


def parse_headers(
    df: DataFrame, line_col: str = "raw_line", year: int | None = None
) -> DataFrame:
    """Parse headers with :func:`parse_syslog`, falling back to a Fluent Bit envelope. Bodies are not parsed.

    Also adds ``line_format`` (``syslog`` or ``fluentbit``) and ``sender``, the container metadata from
    the envelope. ``error`` is ``unparsable``, ``no_timestamp``, ``bad_timestamp``, ``no_log``
    or null.
    """
    return _fill_headers_from_envelopes(
        parse_syslog(df, line_col, year), when(isnotnull("error"), col(line_col))
    )
