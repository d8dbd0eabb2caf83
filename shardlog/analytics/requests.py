"""Reconstruct requests and call graphs from logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    octet_length,
    struct,
    to_date,
    try_subtract,
    when,
)

from shardlog.functions.text import null_to_empty, empty_to_null
from shardlog.functions.times import epoch_ms_to_timestamp
from shardlog.functions.variants import as_number, get_field, string_field
from shardlog.operators.bundles import (
    LAMBDA_GROUP_PATTERN,
    PLACEHOLDER_TASK_ID,
    attribute_sources,
)
from shardlog.operators.frames import with_column_once, union_all
from shardlog.operators.json_text import ensure_embedded_json, prefilter_by_keyword
from shardlog.operators.skew import salted_join
from shardlog.workspace import ScratchMaterializer, materialize, scratch

# Log titles that mark the start and end of a request, and the lowest status code that counts as a failure.
BEGIN = "request-begin"
END = "request-end"
FAILED_STATUS = 500


def function_invocations(bundles: DataFrame) -> DataFrame:
    """Return the event count, byte count, start time and duration of each serverless function invocation.

    Events are grouped by the request id in their messages. Redelivered events are deduplicated.
    """
    invocation_keys = ("env", "app", "request_id")
    events_df = attribute_sources(
        bundles.where(col("log_group").rlike(LAMBDA_GROUP_PATTERN))
    )
    return (
        with_column_once(
            events_df.where("epoch_ms is not null"), "request_id", col("task")
        )
        .where(col("request_id") != PLACEHOLDER_TASK_ID)
        .select(*invocation_keys, "event_id", "epoch_ms", "message")
        .distinct()
        .groupBy(*invocation_keys)
        .agg(
            count("*").alias("n_events"),
            F.sum(octet_length("message")).alias("n_bytes"),
            epoch_ms_to_timestamp(F.min("epoch_ms")).alias("started_at"),
            try_subtract(F.max("epoch_ms"), F.min("epoch_ms")).alias("duration_ms"),
        )
    )


def _build_parent_links(
    entries: DataFrame, materialize_temp: ScratchMaterializer
) -> DataFrame:
    """Link each request to an ``ancestor`` ``depth`` levels up. Only roots, which link to themselves, get a ``state``."""
    logs = ensure_embedded_json(prefilter_by_keyword(entries, "request_id"))
    logs = with_column_once(logs, "request_id", string_field("request_id"))
    parent_id = F.min(empty_to_null(string_field("parent_id"))).alias("parent")
    requests_df = materialize_temp(
        logs.where("request_id != ''").groupBy("request_id").agg(parent_id)
    )
    # Requests without a parent join on their own id to avoid skew on a null join key.
    keyed_df = requests_df.withColumn("ancestor", coalesce("parent", "request_id"))
    known_ids_df = requests_df.selectExpr("request_id as ancestor", "true as is_known")
    state = expr(
        "case when parent is null then 'rooted' when is_known is null then 'orphaned' end"
    )
    links_df = salted_join(
        keyed_df, known_ids_df, ["ancestor"], "left", "request_id"
    ).withColumn("state", state)
    return links_df.selectExpr(
        "request_id",
        "state",
        "if(state is null, ancestor, request_id) as ancestor",
        "bigint(state is null) as depth",
    )


def _advance_ancestor_pointers(
    pending_df: DataFrame, links_df: DataFrame, n_pending: int | None
) -> DataFrame:
    """Point each pending request at its ancestor's ancestor and propagate the ancestor's state."""
    ancestors_df = links_df.selectExpr(
        "request_id as ancestor",
        "state",
        "ancestor as next_ancestor",
        "depth as next_depth",
    )
    joined_df = salted_join(
        pending_df.drop("state"),
        ancestors_df,
        ["ancestor"],
        "inner",
        "request_id",
        n_pending,
    )
    return joined_df.selectExpr(
        "request_id",
        "state",
        "next_ancestor as ancestor",
        "depth + next_depth as depth",
    )


def request_call_trees(entries: DataFrame) -> DataFrame:
    """Resolve each request to the ``root_id`` of its call tree by following parent links.

    ``state`` is ``rooted``, ``orphaned`` if the root references a parent with no logs, or
    ``cyclic`` if the chain leads to a cycle. Cyclic requests have null ``root_id``, ``depth`` and ``tree_size``.

    Uses pointer jumping: each iteration moves a pending request to its ancestor's ancestor, so a chain of depth
    ``d`` takes ``log2(d)`` iterations. Once an iteration resolves no requests, only cyclic ones remain.
    """
    with scratch(entries.sparkSession) as materialize_temp:
        links_df = materialize_temp(_build_parent_links(entries, materialize_temp))
        resolved_df, pending_df, n_pending = (
            links_df.where("state is not null"),
            links_df.where("state is null"),
            None,
        )
        while True:
            advanced_df = materialize_temp(
                _advance_ancestor_pointers(
                    pending_df, resolved_df.union(pending_df), n_pending
                )
            )
            resolved_df, pending_df = resolved_df.union(
                advanced_df.where("state is not null")
            ), advanced_df.where("state is null")
            n_resolved, n_pending = advanced_df.selectExpr(
                "count(state)", "count_if(state is null)"
            ).first()
            if not n_resolved or not n_pending:
                break
        chains_df = materialize(resolved_df.union(pending_df))
    resolved_df = chains_df.where("state is not null")
    pending_df = chains_df.where("state is null")
    trees_df = resolved_df.selectExpr(
        "request_id", "state", "ancestor as root_id", "int(depth) as depth"
    )
    tree_sizes_df = trees_df.groupBy("root_id").agg(count("*").alias("tree_size"))
    with_size_df = salted_join(
        trees_df, tree_sizes_df, ["root_id"], "inner", "request_id"
    ).select(*trees_df.columns, "tree_size")
    return union_all(
        with_size_df, pending_df.selectExpr("request_id", "'cyclic' as state")
    )


def service_dependencies(logs: DataFrame) -> DataFrame:
    """Build the daily service dependency graph from decoded logs, with call counts, failures and latency per edge.

    A call is a request with a parent id. Its app and date come from its first log, and its status and duration
    from its first end log. If the parent has no logs, the call is orphaned and ``caller_app`` is empty.
    """
    parent_id = empty_to_null(string_field("parent_id")).alias("parent_id")
    outcome = struct(
        *(
            as_number(get_field("embedded", name)).alias(name)
            for name in ("status", "duration_ms")
        )
    )
    end_outcome = when(string_field("title") == END, outcome).alias("ending")
    parsed_df = with_column_once(
        logs,
        "mark",
        struct(string_field("request_id").alias("request_id"), parent_id, end_outcome),
    )
    events_df = parsed_df.select(
        "logged_at", "line_id", null_to_empty("container_app").alias("app"), "mark.*"
    )
    first_value_aggs = (
        expr(
            f"min_by({name}, struct(logged_at, line_id)) filter (where {name} is not null) as {name}"
        )
        for name in ("app", "parent_id", "ending")
    )
    requests_df = materialize(
        events_df.where("request_id != ''")
        .groupBy("request_id")
        .agg(*first_value_aggs, F.min("logged_at").alias("began_at"))
    )
    callers_df = requests_df.selectExpr("request_id as parent_id", "app as caller")
    calls_df = salted_join(
        requests_df.where("parent_id is not null"),
        callers_df,
        ["parent_id"],
        "left",
        "request_id",
    )
    edge_keys = (
        to_date("began_at").alias("call_date"),
        null_to_empty("caller").alias("caller_app"),
        expr("app as callee_app"),
    )
    return calls_df.groupBy(*edge_keys).agg(
        count("*").alias("n_calls"),
        count_if(isnull("caller")).alias("n_orphaned"),
        count_if(isnull("ending")).alias("n_unfinished"),
        count_if(col("ending.status") >= FAILED_STATUS).alias("n_failed"),
        avg("ending.duration_ms").alias("mean_ms"),
        F.max("ending.duration_ms").alias("max_ms"),
    )


def sample_logs(
    entries: DataFrame, downsample_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Downsample entries to reduce indexing cost, adding ``request_id`` and an inverse-probability ``weight``.

    A request's entries are kept or dropped together. Requests and standalone entries with an error or
    critical log are always kept. The rest are sampled by a hash of their id, so the sample is deterministic
    across reruns and jobs with the same seed. Only entries that belong to a request are shuffled.
    """
    request_id = empty_to_null(string_field("request_id"))
    is_error = coalesce(string_field("level").isin("error", "critical"), lit(False))
    sampling_fields = struct(request_id.alias("request_id"), is_error.alias("is_error"))
    sampling_key_sql = "coalesce('request ' || request_id, 'entry ' || entry_id)"
    candidates_df = materialize(
        with_column_once(ensure_embedded_json(entries), "marks", sampling_fields)
        .select(*entries.columns, "marks.*")
        .withColumn(
            "is_drawn",
            expr(
                f"pmod(xxhash64({seed}, {sampling_key_sql}), {downsample_factor}) = 0"
            ),
        )
        .where("request_id is not null or is_error or is_drawn")
    )
    request_entries_df = candidates_df.where("request_id is not null")
    error_requests_df = (
        request_entries_df.where("is_error").select("request_id", "is_error").distinct()
    )
    flagged_df = salted_join(
        request_entries_df.drop("is_error"),
        error_requests_df,
        ["request_id"],
        "left",
        "entry_id",
    )
    return (
        flagged_df.unionByName(candidates_df.where("request_id is null"))
        .where("is_error or is_drawn")
        .select(
            *entries.columns,
            "request_id",
            expr(f"if(is_error, 1, {downsample_factor}) as weight"),
        )
    )
