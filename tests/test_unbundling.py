"""Round-trip tests for payload encoding and decoding. Payloads are synthetic, and some are deliberately corrupt."""

from __future__ import annotations

import gzip
import json
import random
import time
import zlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from shardlog.functions import codecs, large_bundles
from shardlog.functions.codecs import (
    PayloadDecodeError,
    PayloadDecoder,
    deaggregate_records,
)
from shardlog.operators import unbundle
from shardlog.operators.records import validate_records
from tests.plain import wire
from tests.support import (
    aggregate,
    assert_rows,
    make_bundle,
    checksummed,
    encode_length_delimited,
    frame,
    make_record,
)


def make_validated_df(spark, *payloads):
    return validate_records(
        frame(
            spark,
            "shard_records",
            [make_record(n, data) for n, data in enumerate(payloads)],
        )
    )


@given(st.lists(st.binary(max_size=300)))
def test_aggregation_round_trip(subrecords):
    assert deaggregate_records(aggregate(*subrecords)) == subrecords


@given(st.binary(max_size=60))
def test_arbitrary_body_decodes_or_raises_bad_protobuf(body):
    try:
        assert all(
            subrecord in body for subrecord in deaggregate_records(checksummed(body))
        )
    except PayloadDecodeError as exc:
        assert str(exc) == "bad_protobuf"


def test_skips_subrecords_in_unknown_protobuf_groups():
    subrecord = encode_length_delimited(
        3, b"\x08\x00" + encode_length_delimited(3, b"kept")
    )
    assert deaggregate_records(
        checksummed(b"\x2b" + subrecord + b"\x2c" + subrecord)
    ) == [b"kept"]
    with pytest.raises(PayloadDecodeError):
        deaggregate_records(checksummed(b"\x2b" + subrecord))


def _build_nested_payload(tree) -> tuple[bytes, list[tuple[bytes, int]]]:
    if isinstance(tree, str):
        return f"text {tree}".encode(), [(f"text {tree}".encode(), 0)]
    children = [_build_nested_payload(subtree) for subtree in tree]
    data = (
        zlib.compress(children[0][0])
        if isinstance(tree, tuple)
        else aggregate(*(data for data, _ in children))
    )
    return data, [
        (message, depth + 1) for _, leaves in children for message, depth in leaves
    ]


@given(
    st.recursive(
        st.text(max_size=9),
        lambda children: st.lists(children, max_size=3) | st.tuples(children),
    )
)
def test_nested_layers_unwrap_depth_first(tree):
    data, leaves = _build_nested_payload(tree)
    assert [part[:2] for part in PayloadDecoder().unwrap(data)] == leaves


def test_nesting_has_no_depth_limit():
    data = b"core"
    for _ in range(2000):
        data = zlib.compress(data)
    assert PayloadDecoder().unwrap(data) == [codecs.PayloadPart(b"core", 2000)]


def test_converts_bundle_to_syslog_lines(spark):
    data = make_bundle("slow\nquery", group="/aws/rds/cluster/orders-db/slowquery")
    line = b"2023-11-14T22:13:20.120001+00:00 aws-rds orders-db: slow\nquery"
    assert_rows(
        unbundle.split_records(make_validated_df(spark, data)).select(
            "message", "data_b64"
        ),
        [(line, None)],
    )


def test_large_messages_are_not_truncated(spark):
    subrecord = zlib.compress(bytes(65 << 20))
    records_df = make_validated_df(
        spark,
        zlib.compress(bytes(129 << 20)),
        aggregate(subrecord, subrecord),
        make_bundle("m" * 21_000_000, "next"),
    )
    sizes_df = unbundle.deaggregate_records(records_df).selectExpr(
        "length(message) div 1000000", "error"
    )
    assert_rows(sizes_df, [(135, None), (68, None), (68, None), (21, None), (0, None)])


def test_bundle_over_variant_size_limit_yields_all_events_or_one_error(spark):
    event_template = b'{"id":"%d","timestamp":1,"message":"' + b"m" * 1000 + b'"}'

    def make_large_bundle(n_events, last_event):
        events = b",".join(event_template % n for n in range(n_events))
        return gzip.compress(
            b'{"logEvents":[%b,%b],"logGroup":"after the events"}'
            % (events, last_event),
            1,
        )

    records_df = make_validated_df(
        spark,
        make_large_bundle(205_000, event_template % 205_000),
        make_large_bundle(9000, b'{"timestamp":1.5}'),
    )
    events_df = unbundle.unpack_bundles(records_df).selectExpr(
        "log_group", "msg_idx = event_id as is_in_place", "error"
    )
    expected = [
        ("after the events", True, None, 205_001),
        (None, None, "bad_bundle", 1),
    ]
    assert_rows(events_df.groupBy(*events_df.columns).count(), expected)


def test_split_bundle_matches_reference_parser(monkeypatch):
    monkeypatch.setattr(large_bundles, "PIECE_BYTES", 20)
    rng = random.Random(0)
    valid_json = gzip.decompress(make_bundle("a", "é]}", "c", extra={"logEvents": []}))
    mutations = [
        b"",
        b"null",
        b"1",
        b"[]",
        b",",
        b'"',
        b"}",
        b" ",
        b"NaN",
        b"\xff",
        b'"logEvents":[],',
        b'"id":1,',
        b".0",
    ]
    for _ in range(3000):
        start = rng.randrange(len(valid_json) + 1)
        text = (
            valid_json[:start]
            + rng.choice(mutations)
            + valid_json[start + rng.choice([0, 0, 1, 3, 7]) :]
        )
        try:
            header, events = wire.parse_bundle(gzip.compress(text))
        except wire.DecodeError:
            with pytest.raises(large_bundles.InvalidBundleError):
                large_bundles.split_bundle(text)
        else:
            chunks = [
                (start_idx, *wire.parse_bundle(gzip.compress(chunk)))
                for start_idx, chunk in large_bundles.split_bundle(text)
            ]
            assert chunks == (
                [(n, header, [event]) for n, event in enumerate(events)]
                or [(0, header, [])]
            )


def test_splits_bundle_with_deep_nesting_and_long_numbers(spark):
    nested_json = '[{"a":' * 20_000 + "1" + "}]" * 20_000
    long_number = "9" * 5000
    events = [f'{{"timestamp":{n},"message":"{"m" * (1 << 20)}"}}' for n in range(9)]
    events.append(
        f'{{"deep":{nested_json},"timestamp":9,"long":{long_number},"message":"last"}}'
    )
    text = f'{{"deep":{nested_json},"logGroup":"g","logEvents":[{",".join(events)}]}}'.encode()
    assert [start_idx for start_idx, _ in large_bundles.split_bundle(text)] == [0, 3, 6]
    invalid_bundles = [
        text.replace(b'"last"', nested_json.encode()),
        text.replace(b'"timestamp":9', f'"timestamp":{long_number}'.encode()),
    ]
    events_df = unbundle.unpack_bundles(
        make_validated_df(spark, *map(gzip.compress, [text, *invalid_bundles]))
    )
    expected = [
        *((n, "g", 1 << 20, None) for n in range(9)),
        (9, "g", 4, None),
        *[(0, None, None, "bad_bundle")] * 2,
    ]
    assert_rows(
        events_df.selectExpr("msg_idx", "log_group", "length(message)", "error"),
        expected,
    )


def test_json_scanner_skip_matches_stdlib_decoder():
    rng = random.Random(0)
    valid_json = '[{"a" : [1, {}, [ ]], "b":{"c":"]}"}} , null]'
    for _ in range(3000):
        start = rng.randrange(1, len(valid_json))
        text = (
            valid_json[:start]
            + rng.choice(["", *'[]{},:" 1'])
            + valid_json[start + rng.randint(0, 2) :]
        )
        scanner = large_bundles._JsonScanner(text)
        try:
            _, end = json.JSONDecoder().raw_decode(text)
        except ValueError:
            with pytest.raises(large_bundles.InvalidBundleError):
                scanner._scalar_or_skip()
        else:
            assert (
                scanner._scalar_or_skip() is ...
                and text[scanner.at :] == text[end:].lstrip()
            )


def test_record_over_max_row_size_raises_overflow_error(monkeypatch):
    monkeypatch.setattr(codecs, "MAX_ROW_BYTES", 1000)
    with pytest.raises(OverflowError, match="Spark can hold"):
        PayloadDecoder().deaggregate(aggregate(*[zlib.compress(bytes(600))] * 2))


def test_multi_member_gzip_decompresses_in_linear_time():
    start_time = time.process_time()
    assert PayloadDecoder().decompress(gzip.compress(b" ") * 200_000) == [
        codecs.PayloadPart(b" " * 200_000, is_bundle=True)
    ]
    assert time.process_time() - start_time < 5


def test_decompress_handles_stream_end_at_any_chunk_offset(monkeypatch):
    monkeypatch.setattr(codecs, "_PIECE_BYTES", 7)
    for content in map(random.Random(0).randbytes, range(15)):
        zlib_data = zlib.compress(content)
        gzip_data = gzip.compress(content) * 2
        assert PayloadDecoder().decompress(zlib_data + b"rest")[0].data == content
        assert PayloadDecoder().decompress(gzip_data)[0].data == content * 2
        for corrupt_data in (zlib_data[:-1], gzip_data[:-1], gzip_data + b"rest"):
            with pytest.raises(PayloadDecodeError):
                PayloadDecoder().decompress(corrupt_data)


def test_results_stay_aligned_with_records_across_arrow_batches(spark):
    sizes = [(20 << 20) + n for n in range(5)]
    records_df = make_validated_df(
        spark, *(zlib.compress(bytes(size)) for size in sizes), b"plain"
    ).coalesce(1)
    messages_df = unbundle.split_records(records_df).selectExpr(
        "int(sequence_number)", "length(message)"
    )
    assert_rows(messages_df, enumerate([*sizes, 5]))


def test_strict_validation_raises_on_invalid_record(spark):
    valid_record = make_record(1, b"fine")
    invalid_record = make_record("seq-2", b"fine")
    assert (
        validate_records(
            frame(spark, "shard_records", [valid_record]), strict=True
        ).count()
        == 1
    )
    with pytest.raises(PySparkException, match="bad_sequence in record s seq-2 0"):
        validate_records(
            frame(spark, "shard_records", [valid_record, invalid_record]), strict=True
        ).count()
