"""Tests that stored and exported fields match the logged values exactly. All logs are synthetic."""

from __future__ import annotations

import json
import random
from decimal import Decimal

import pytest

from shardlog.operators import json_text
from shardlog.plans.documents import export_log_documents, read_log_documents
from shardlog.plans.ingest import ingest_logs
from tests.odd_tables import PROGRAM
from tests.support import (
    assert_rows,
    frame,
    make_record,
    collect_tuples,
    write_parquet_atomically,
)

VARIANT_UNSUPPORTED_FIELDS = {
    "deep": '{"a":' * 300 + "[1,2]" + "}" * 300,
    "long_key": f'{{"{"k" * 50_001}":1}}',
    "sequence": "4957" * 14,
    "round": "1" + "0" * 55,
    "tiny": "[1e-400]",
    "huge": "-1e400",
    "precise": "9007199254740993e0",
    "fraction": "0." + "3" * 40,
    "negative_zero": "-0.0",
    "whole_negative_zero": "[1,-0]",
    "half_pair": r'"\ud83d"',
    r"\ud800": "1",
    r"\uD801": "2",
}
VARIANT_SUPPORTED_FIELDS = {
    "?": "3",
    "exponent": "1.5e12",
    "double": "1.2345678901234567e-105",
    "decimal": "9" * 38,
    "near_zero": '[0.0, -0.05, "web-0, -0 "]',
    "pair": r'"🚚 \\ud800"',
    "looks_outsize": '"' + "[" * 300 + ":1e400" + '"',
    "nested": "[" * 255 + "1" + "]" * 255,
}


def make_json_object(fields):
    return (
        "{" + ",\n ".join(f'"{key}" : {value}' for key, value in fields.items()) + "}"
    )


def parsed(text):
    return json.loads(text, parse_float=Decimal)


def get_top_level_keys(text):
    return [key for key, _ in json.loads(text, object_pairs_hook=list)]


@pytest.fixture
def source(tmp_path):
    def write_source_dir(*bodies):
        lines = (
            f"2024-02-29T12:00:00.000001Z web {PROGRAM}: {body}".encode()
            for body in bodies
        )
        rows = [
            *(make_record(n, line) for n, line in enumerate(lines)),
            make_record(99, b"no header \xff"),
        ]
        write_parquet_atomically(tmp_path / "in/0.parquet", "shard_records", rows)
        return str(tmp_path / "in")

    return write_source_dir


def test_log_table_stores_each_field_once_without_loss(spark, tmp_path, source):
    bodies = (
        make_json_object(
            VARIANT_UNSUPPORTED_FIELDS
            | VARIANT_SUPPORTED_FIELDS
            | {"hostname": "1e999"}
        ),
        make_json_object(VARIANT_SUPPORTED_FIELDS),
        "text",
    )
    logs_df = (
        ingest_logs(spark, source(*bodies), f"{tmp_path}/out", "test")
        .read("logs")
        .orderBy("sequence_number")
    )
    mixed_row, supported_row, text_row = collect_tuples(
        logs_df.selectExpr("to_json(fields)", "raw_fields", "n_fields")
    )
    assert (
        parsed(mixed_row[0])
        == parsed(supported_row[0])
        == parsed(make_json_object(VARIANT_SUPPORTED_FIELDS))
    )
    assert (
        parsed(mixed_row[1]) == parsed(make_json_object(VARIANT_UNSUPPORTED_FIELDS))
        and supported_row[1] is None
    )
    assert mixed_row[2] == len(
        VARIANT_UNSUPPORTED_FIELDS | VARIANT_SUPPORTED_FIELDS
    ) and text_row == (None, None, 0)


def test_documents_merge_decoded_values_and_preserve_fields(spark, tmp_path, source):
    conflicting_fields = {
        "env": '"own"',
        r"container_app": "7",
        "user": "null",
        "Env": "1",
        "hostname": '"own"',
    }
    body = f"before {make_json_object(VARIANT_UNSUPPORTED_FIELDS | VARIANT_SUPPORTED_FIELDS | conflicting_fields)}"
    for _ in range(2):
        tables = export_log_documents(
            spark, source(body, "text"), f"{tmp_path}/out", "test"
        )
    lines = [
        line
        for path in tmp_path.glob("out/*/table=documents/*/part-*")
        for line in path.read_text().splitlines()
    ]
    json_doc, text_doc = (
        row["document"]
        for row in sorted(map(parsed, lines), key=lambda row: row["sequence_number"])
    )
    assert text_doc["timestamp"] == "2024-02-29T12:00:00.000001Z" and (
        text_doc["env"],
        text_doc["hostname"],
    ) == ("test", "web")
    logged_fields = parsed(
        make_json_object(VARIANT_UNSUPPORTED_FIELDS | VARIANT_SUPPORTED_FIELDS)
    ) | {"user": None, "Env": 1}
    decoder_fields = {
        "rawlog": body,
        "prefix": "before ",
        "postfix": "",
        "decoder_msg_type": json_doc["decoder_msg_type"],
    }
    assert json_doc == logged_fields | text_doc | decoder_fields
    (text,) = (
        read_log_documents(tables)
        .where("sequence_number = '0'")
        .select("document_json")
        .first()
    )
    assert sorted(get_top_level_keys(text)) == sorted(json_doc)
    quarantine_df = spark.read.json(tables.pattern("quarantine")).selectExpr(
        "error", "unbase64(raw_message)"
    )
    assert_rows(quarantine_df, [("unparsable", b"no header \xff")])


def test_fields_extracted_from_random_objects_match_json_parser(spark):
    rng = random.Random(0)
    keys = [
        "a",
        "b",
        "A",
        r"a",
        "",
        "rawlog",
        r"rawlog",
        r"q\"{,",
        r"\\",
        "gone",
        "é",
        r"\udc00",
    ]
    scalars = [
        "1",
        "-0.10",
        "1e-400",
        "null",
        '"x,y"',
        r'"}\"]\\"',
        "[]",
        "{ }",
        "1" * 50,
    ]

    def make_random_value(depth):
        if depth <= 0:
            return rng.choice(scalars)
        return (
            make_random_object(depth)
            if rng.random() < 0.5
            else f"[{make_random_value(depth - 1)} , {make_random_value(0)}]"
        )

    def make_random_object(depth):
        depths = rng.sample([depth - 1, 0, 0, 0], 4)[: rng.randint(2, 4)]
        return (
            "{"
            + rng.choice([",", " ,\r\n\t"]).join(
                f'"{rng.choice(keys)}": {make_random_value(n)}' for n in depths
            )
            + "}"
        )

    texts = [make_random_object(rng.choice([1, 2, 40])) for _ in range(600)]
    texts += [
        f'{{"a":1,"a":2,"b":{"[" * depth}{"]" * depth},"c":3}}'
        for depth in range(1, 12)
    ]
    logs_df = json_text.extract_embedded_json(
        frame(spark, "id int, rawlog string", enumerate(texts))
    )
    actual_rows = sorted(
        collect_tuples(
            json_text.with_fields_json(logs_df, "gone").select(
                "id", "n_fields", "fields_json"
            )
        )
    )
    for text, (_, n_fields, fields_json) in zip(texts, actual_rows, strict=True):
        fields = {key: value for key, value in parsed(text).items() if key != "rawlog"}
        assert n_fields == len(fields)
        fields.pop("gone", None)
        assert (
            parsed(fields_json) == fields
            and len(get_top_level_keys(fields_json)) == len(fields)
            and "\n" not in fields_json
        )
