"""Log content analysis: text search, error rates, frequent messages and slow queries."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    greatest,
    least,
    min_by,
    regexp_extract,
    regexp_replace,
    split,
    struct,
    substring_index,
    translate,
    trim,
)

from shardlog.functions.text import null_to_empty
from shardlog.functions.times import HOUR, period_start
from shardlog.functions.variants import string_field
from shardlog.operators.decode import DATABASE_HOST, extract_slowquery_users
from shardlog.operators.frames import with_column_once
from shardlog.operators.ordering import OrderedGroups, RunningAggregate, row_number
from shardlog.operators.skew import broadcast_if_small
from shardlog.workspace import materialize

_QUERY_TIME = r"# Query_time: ([0-9]+\.[0-9]+)"
_STATEMENT_START_PATTERN = r"(?:\A|\n)SET timestamp=[^\n]*\n?"
# Applied in order to normalize a statement. A doubled quote is an escaped quote within a literal.
_SQL_NORMALIZATION_RULES = (
    (r"(?:'[^']*+')++", "?"),
    (r"[0-9]+(?:\.[0-9]+)?", "?"),
    (r"[ \t\r\n]+", " "),
)


def log_text() -> Column:
    """Return the log message: the ``msg`` field, falling back to ``title`` and then the raw body."""
    return coalesce(string_field("msg"), string_field("title"), col("rawlog"))


def app_error_rates(logs: DataFrame) -> DataFrame:
    """Compute each app's hourly rate of error and critical logs, with ``prior_rate`` for the preceding 24 hours."""
    app_keys = ("container_env", "container_app")
    hourly_df = (
        logs.where("error is null")
        .groupBy(
            *(null_to_empty(name).alias(name) for name in app_keys),
            period_start("logged_at", HOUR).alias("hour_start"),
        )
        .agg(
            count("*").alias("n_logs"),
            count_if(string_field("level").rlike(r"(?i)\A(?:error|critical)\z")).alias(
                "n_errors"
            ),
        )
    )
    trailing_window = (
        Window.partitionBy(*app_keys)
        .orderBy(expr("unix_seconds(hour_start) div 3600"))
        .rangeBetween(-24, -1)
    )
    return hourly_df.withColumns(
        {
            "error_rate": col("n_errors") / col("n_logs"),
            "prior_rate": F.sum("n_errors").over(trailing_window)
            / F.sum("n_logs").over(trailing_window),
        }
    )


def frequent_log_messages(logs: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the message patterns that make up at least ``min_share`` of all decoded logs.

    A pattern is the first line of :func:`log_text` with each number replaced by ``#``. Partial aggregation
    combines frequent patterns before the shuffle, so exact counts cost little more than a sketch would.
    """
    pattern = regexp_replace(substring_index(log_text(), "\n", 1), "[0-9]+", "#").alias(
        "pattern"
    )
    counts_df = materialize(
        logs.where("error is null").groupBy(pattern).agg(count("*").alias("n_logs"))
    )
    with_total_df = counts_df.withColumn(
        "n_total", counts_df.agg(F.sum("n_logs")).scalar()
    )
    return with_total_df.where(col("n_logs") / col("n_total") >= min_share)


def slow_query_digest(entries: DataFrame) -> DataFrame:
    """Aggregate query time by database, user and ``shape``, the normalized statement with literals masked."""
    slow_logs_df = extract_slowquery_users(
        entries.where(col("hostname") == DATABASE_HOST)
    )
    query = struct(
        regexp_extract("rawlog", _QUERY_TIME, 1).alias("seconds"),
        get(split("rawlog", _STATEMENT_START_PATTERN, 2), 1).alias("statement"),
    )
    normalized_sql = col("query.statement")
    seconds = col("query.seconds").cast("double")
    for pattern, replacement in _SQL_NORMALIZATION_RULES:
        normalized_sql = regexp_replace(normalized_sql, pattern, replacement)
    return (
        with_column_once(slow_logs_df, "query", query)
        .where("query.seconds != '' and query.statement is not null")
        .groupBy(
            null_to_empty("programname").alias("db_name"),
            null_to_empty("db_user").alias("db_user"),
            translate(
                trim(normalized_sql), string.ascii_uppercase, string.ascii_lowercase
            ).alias("shape"),
        )
        .agg(
            count("*").alias("n_queries"),
            F.sum(seconds).alias("total_seconds"),
            F.max(seconds).alias("max_seconds"),
            min_by("entry_id", struct(-seconds, "entry_id")).alias("slowest_entry_id"),
        )
    )


def _nearest_match(
    agg_fn, merge_fn, frame_start: int, frame_end: int
) -> RunningAggregate:
    """Build an aggregate that selects a match with ``agg_fn`` from row offsets ``frame_start`` to ``frame_end``.

    Those rows are at most that many slices away. If none of them matches, a more distant match may be returned.
    """
    hit = expr("if(is_hit, struct(place, entry_id), null)")
    return RunningAggregate(
        lambda window: agg_fn(hit).over(window.rowsBetween(frame_start, frame_end)),
        agg_fn(hit),
        lambda slice_hits, slice_window: agg_fn(slice_hits).over(
            slice_window.rowsBetween(frame_start, frame_end)
        ),
        merge_fn,
    )


def search_logs_with_context(
    entries: DataFrame, phrase: str, context: int = 2
) -> DataFrame:
    """Return entries containing ``phrase`` (ASCII case-insensitive) and surrounding entries from the same source.

    A source is a host and program pair. Each entry within ``context`` rows of a match appears once, with
    its ``distance`` from the nearest match, ``hit_entry_id``. Ties go to the earlier match.
    """
    matches_df = broadcast_if_small(
        materialize(find_matches_with_context(entries, phrase, context))
    )
    return entries.join(matches_df, "entry_id").select(
        "entry_id", "hit_entry_id", "distance", "logged_at", "rawlog"
    )


def find_matches_with_context(
    entries: DataFrame, phrase: str, context: int = 2
) -> DataFrame:
    """Compute the ids and distances for :func:`search_logs_with_context` without shuffling or sorting log text."""
    escaped_phrase = "".join(f"\\x{{{ord(char):x}}}" for char in phrase)
    flagged_df = entries.where("logged_at is not null").select(
        null_to_empty("hostname").alias("hostname"),
        null_to_empty("programname").alias("programname"),
        "logged_at",
        "entry_id",
        col("rawlog").rlike(f"(?i){escaped_phrase}").alias("is_hit"),
    )
    max_offset = max(context, 1)
    numbered = OrderedGroups.of(
        flagged_df, ["hostname", "programname"], ["logged_at", "entry_id"]
    ).scan(place=row_number())
    with_hits = numbered.scan(
        before=_nearest_match(F.max, greatest, -max_offset, -1),
        after=_nearest_match(F.min, least, 1, max_offset),
    )
    nearest_hit = expr("""case
        when is_hit then struct(place, entry_id)
        when after is null or place - before.place <= after.place - place then before
        else after
        end""")
    return (
        with_hits.rows.withColumn("hit", nearest_hit)
        .withColumn("distance", expr("abs(hit.place - place)"))
        .where(col("distance") <= context)
        .selectExpr(
            "entry_id", "hit.entry_id as hit_entry_id", "int(distance) as distance"
        )
    )
