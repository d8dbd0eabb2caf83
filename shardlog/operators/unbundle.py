"""Unpack validated records into individual messages.

Each transformation takes the output of ``validate_records``, scans it once and makes one round trip
to Python, sending only the payloads that are compressed or aggregated. A record that fails to
decode becomes one row with an ``error`` and does not affect other records.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    posexplode_outer,
    row_number,
    when,
)

from shardlog.functions.codecs import PayloadDecoder, PayloadPart, decode_payload
from shardlog.functions.payloads import decode_utf8, detect_payload_format
from shardlog.operators.bundles import (
    attribute_sources,
    explode_events,
    parse_bundles,
    render_syslog,
)
from shardlog.operators.frames import get_passthrough_columns
from shardlog.operators.records import RECORD_KEY, get_fallback_id
from shardlog.session import ship_package


def _explode_parts(
    records: DataFrame,
    decode_method: Callable[[PayloadDecoder, bytes], list[PayloadPart]],
    formats: tuple[str, ...],
) -> DataFrame:
    """Return one row per part of each record, with ``part_idx`` and the fields of a ``PayloadPart``.

    A record without parts is kept as one row in which these columns are null.
    """
    ship_package(records.sparkSession)
    encoded_payload = when(
        detect_payload_format("payload").isin(*formats), col("payload")
    )
    passthrough_parts = expr(
        """array(named_struct(
        'data', payload, 'depth', 0, 'is_bundle', false, 'error', error, 'first_event', 0, 'layer', binary(null)))"""
    )
    passthrough_columns = get_passthrough_columns(records, ("payload", "error"))
    parts = posexplode_outer(
        coalesce(decode_payload(encoded_payload, decode_method), passthrough_parts)
    )
    exploded = records.select(
        *passthrough_columns, parts.alias("part_idx", "_part")
    ).select(*passthrough_columns, "part_idx", "_part.*")
    return (
        exploded if decode_method is PayloadDecoder.unwrap else exploded.drop("layer")
    )


def _parse_bundle_parts(parts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Add the bundle columns to the parts that are bundles."""
    parsed = parse_bundles(parts, when(col("is_bundle"), decode_utf8("data")))
    if not keep_empty:
        parsed = parsed.where(
            "part_idx is not null and (log_events is null or size(log_events) > 0)"
        )
    return parsed.withColumns(
        {
            "error": expr("if(is_bundle and log_events is null, 'bad_bundle', error)"),
            "data": expr("if(is_bundle, null, data)"),
        }
    )


def _keep_raw_data_where(df: DataFrame, condition: str) -> DataFrame:
    raw_columns = (name for name in ("data_b64", "layer") if name in df.columns)
    return df.withColumns(
        {name: expr(f"if({condition}, {name}, null)") for name in raw_columns}
    )


def _parts_to_messages(parts: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per message, rendering bundle events as syslog lines and passing other parts through.

    ``_place`` is a line's index within its bundle, or any other part's index within its record.
    """
    passthrough_columns = get_passthrough_columns(
        parts, ("data", "depth", "is_bundle", "error", "first_event")
    )
    # The raw data is needed to quarantine a failed record, but must not be copied to every message.
    parts = _parse_bundle_parts(
        _keep_raw_data_where(parts, "is_bundle or error is not null"), keep_empty
    )
    events = attribute_sources(
        _keep_raw_data_where(parts, "error is not null"), keep_eventless=True
    )
    return render_syslog(events).selectExpr(
        *passthrough_columns,
        "if(is_bundle and error is null, first_event + event_idx, part_idx) as _place",
        "if(event_idx is null, depth, depth + 1) as depth",
        "if(event_idx is null, data, cast(syslog_line as binary)) as message",
        "error",
    )


def _add_message_index(messages: DataFrame) -> DataFrame:
    """Add ``msg_idx``. Assumes each record is either one bundle or a list of individual messages."""
    return messages.selectExpr("*", "_place as msg_idx").drop(
        "part_idx", "_place", "depth"
    )


def unpack_aggregates(records: DataFrame) -> DataFrame:
    """Explode each KPL aggregate into one row per member, with the member as ``payload``.

    Adds ``member_idx`` and ``was_aggregate``. A payload with an invalid checksum is not treated as an
    aggregate and is left unchanged. A malformed body with a valid checksum fails with ``bad_protobuf``.
    """
    return (
        _explode_parts(records, PayloadDecoder.members, ("kpl",))
        .where("part_idx is not null")
        .selectExpr("*", "depth > 0 or error <=> 'bad_protobuf' as was_aggregate")
        .withColumnsRenamed({"part_idx": "member_idx", "data": "payload"})
        .drop("depth", "is_bundle", "first_event")
    )


def inflate_zlib(records: DataFrame) -> DataFrame:
    """Inflate each zlib ``payload`` once and add ``was_zlib``. A corrupt payload fails with ``bad_zlib``."""
    flagged = records.withColumn("was_zlib", detect_payload_format("payload") == "zlib")
    inflated = _explode_parts(flagged, PayloadDecoder.inflate, ("zlib",))
    return inflated.withColumnRenamed("data", "payload").drop(
        "part_idx", "depth", "is_bundle", "first_event"
    )


def unpack_bundles(records: DataFrame) -> DataFrame:
    """Explode gzip records into one row per event, with ``msg_idx``, the bundle header and the event fields.

    Other records are dropped. A corrupt gzip stream fails with ``bad_gzip``, and content that does not
    match the bundle schema fails with ``bad_bundle``. Failed rows have null header and event columns.
    Large bundles are parsed in chunks of a few megabytes.
    """
    parts = _explode_parts(
        records.where(detect_payload_format("payload") == "gzip"),
        PayloadDecoder.decompress,
        ("gzip",),
    )
    bundle_columns = (
        "message_type",
        "owner_account",
        "log_group",
        "log_stream",
        "subscription_filters",
    )
    bundle_columns += ("event_id", "event_ts", "message")
    return explode_events(_parse_bundle_parts(parts), keep_eventless=True).selectExpr(
        *get_passthrough_columns(records, ("payload", "data_b64", "error")),
        "coalesce(first_event + event_idx, 0) as msg_idx",
        *(f"if(error is null, {name}, null) as {name}" for name in bundle_columns),
        "error",
    )


def split_records(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Return one row per ``message``, indexed by ``msg_idx``, for records that the fetcher has already deaggregated.

    A gzip bundle yields one syslog line per event, zlib data is inflated once and anything else is a
    single message. ``data_b64`` is retained on failed rows only. With ``keep_empty``, a record without
    messages yields one row whose ``msg_idx``, ``message`` and ``error`` are all null.
    """
    return _add_message_index(
        _parts_to_messages(
            _explode_parts(records, PayloadDecoder.decompress, ("gzip", "zlib")),
            keep_empty,
        )
    )


def deaggregate_records(records: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Split records like :func:`split_records`, and also explode aggregates into members, inflating zlib members.

    One corrupt member fails the whole aggregate.
    """
    return _add_message_index(
        _parts_to_messages(
            _explode_parts(
                records, PayloadDecoder.deaggregate, ("kpl", "gzip", "zlib")
            ),
            keep_empty,
        )
    )


def unwrap_payloads(
    df: DataFrame, key_columns: Sequence[str], index_column: str
) -> DataFrame:
    """Recursively decode each ``payload``, returning one row per ``message`` with its nesting ``depth``.

    ``key_columns`` uniquely identifies each input row, and ``index_column`` numbers its results depth-first. A corrupt
    layer yields one error row at its own index, with its bytes in ``failed_layer``, and does not affect its siblings.
    """
    messages = _parts_to_messages(
        _explode_parts(df, PayloadDecoder.unwrap, ("kpl", "gzip", "zlib"))
    ).withColumnRenamed("layer", "failed_layer")
    payload_window = Window.partitionBy(*key_columns).orderBy("part_idx", "_place")
    return messages.withColumn(
        index_column, row_number().over(payload_window) - 1
    ).drop("part_idx", "_place")


def unwrap_nested_payloads(records: DataFrame) -> DataFrame:
    """Deduplicate and unpack records that relays have aggregated or compressed any number of times.

    Returns one row per ``message`` with a depth-first ``msg_idx`` and its nesting ``depth``. A
    corrupt layer yields one error row at its own index and does not affect its siblings.
    """
    # Each window partition holds one record's messages, and the window reuses the deduplication's partitioning.
    key_columns = [*RECORD_KEY, "_stray"]
    deduplicated = records.withColumn(
        "_stray", get_fallback_id(records)
    ).dropDuplicates(key_columns)
    return unwrap_payloads(deduplicated, key_columns, "msg_idx").drop(
        "_stray", "failed_layer"
    )
