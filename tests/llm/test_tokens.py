"""Test encoding, framing and record files against the reference tokenizer and a bitwise CRC32C implementation."""

from __future__ import annotations

import struct
import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from tokenizers import Tokenizer

from shardlog.llm import framing, queries
from shardlog.llm.token_records import (
    fetch_records,
    read_index,
    read_token_records,
    write_token_records,
)
from shardlog.llm.tokens import Encoding, tokenizer_file
from tests.llm import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents_df, generate_text
from tests.support import assert_rows, collect_tuples

TEXT_FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "It",
    "'s",
    "ΟΣ",
    "É",
    "ß",
    "\u0301",
    "\x1f",
    "\x85",
    *" \t\n\v.,7",
]


@cache
def tokenizer(name=queries.VOCABULARY):
    return Tokenizer.from_file(tokenizer_file(name))


def expected_token_ids(texts, name=queries.VOCABULARY):
    encoded = tokenizer(name).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encoded]


@pytest.fixture(scope="module")
def encoding(spark):
    return Encoding.from_file(spark, tokenizer_file(queries.VOCABULARY), 2)


@pytest.mark.parametrize("name", [queries.VOCABULARY, "byte_bpe_50k.json"])
def test_encoding_matches_tokenizer_on_arbitrary_text(spark, monkeypatch, name):
    monkeypatch.setattr("shardlog.llm.tokens.MAX_REMEMBERED_BYTES", 3000)
    encoding = Encoding.from_file(spark, tokenizer_file(name), 2)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=3)).map(
                "".join
            ),
            max_size=4,
        )
    )
    def assert_matches_tokenizer(texts):
        ids, offsets = encoding.encode(pa.array(texts, pa.string()))
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected_token_ids(texts, name)

    assert_matches_tokenizer()


@pytest.mark.parametrize("added", ["new york", "Caf", "k."])
@pytest.mark.parametrize("is_special", [False, True])
def test_encoding_matches_tokenizer_with_added_tokens(
    spark, tmp_path, added, is_special
):
    extended = Tokenizer.from_file(tokenizer_file(queries.VOCABULARY))
    text = "A Café in new york. New York, again"
    (extended.add_special_tokens if is_special else extended.add_tokens)([added])
    extended.save(str(tmp_path / "extended.json"))
    ids, _ = Encoding.from_file(spark, str(tmp_path / "extended.json"), 2).encode(
        pa.array([text])
    )
    assert ids.tolist() == [*extended.encode(text, add_special_tokens=False).ids, 2]


def slow_crc32c(data):
    crc = 0xFFFFFFFF
    for byte in data:
        crc ^= byte
        for _ in range(8):
            crc = crc >> 1 ^ (0x82F63B78 if crc & 1 else 0)
    return crc ^ 0xFFFFFFFF


@settings(deadline=None)
@given(
    st.lists(
        st.binary(max_size=40).flatmap(
            lambda chunk: st.integers(0, 40).map(chunk.__mul__)
        ),
        max_size=4,
    )
)
def test_checksums_match_bitwise_reference(messages):
    assert framing.crc32c([b"123456789", *messages]).tolist() == [
        0xE3069283,
        *map(slow_crc32c, messages),
    ]
    assert framing.decode_records(framing.frame(messages)) == messages


def test_record_has_length_prefix_and_two_masked_checksums():
    def pack_masked_crc(data):
        checksum = slow_crc32c(data)
        return struct.pack(
            "<I", ((checksum >> 15 | checksum << 17) + 0xA282EAD8) % 2**32
        )

    (record,) = framing.frame([b"hello"])
    assert record == struct.pack("<Q", 5) + pack_masked_crc(
        struct.pack("<Q", 5)
    ) + b"hello" + pack_masked_crc(b"hello")
    for offset in range(len(record)):
        for corrupted in (
            record[:offset],
            record[:offset] + bytes([record[offset] ^ 1]) + record[offset + 1 :],
        ):
            with pytest.raises(framing.CorruptRecordError):
                framing.decode_records([record, corrupted])


def test_query_matches_tokenizer(spark):
    doc_ids, texts = zip(
        *sorted(support.read_sample_rows("documents", "doc_id", "text"))
    )
    encoded = expected_token_ids(texts)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for doc_id, start, ids in zip(
            doc_ids, accumulate(map(len, encoded), initial=0), encoded
        )
    ]
    assert_rows(
        queries.token_record_digests(spark, support.sample_data_dir()), expected
    )


def collect_token_ids(records_df):
    return [
        (doc_id, np.frombuffer(data, "<u4").tolist())
        for doc_id, *_, data in collect_tuples(records_df)
    ]


def test_edge_case_rows_round_trip_in_sorted_or_shuffled_order(
    spark, tmp_path, encoding
):
    path = f"{tmp_path}/with space"
    rows = [
        (-9, "long " * 900_000),
        *enumerate([*EDGE_CASE_TEXTS, *(generate_text(n, n) for n in range(30))]),
    ]
    rows += [rows[-1], (None, "last")]
    write_token_records(
        make_documents_df(spark, rows[::-1]), path, encoding, file_bytes=1
    )
    (tmp_path / "with space/records/part-0000000-00000-abandoned.rec").write_bytes(
        b"left by a lost executor"
    )

    expected = [(-9, expected_token_ids(["long"])[0][:-1] * 900_000 + [2])]
    expected += zip(
        [doc_id for doc_id, _ in rows[1:]],
        expected_token_ids([text for _, text in rows[1:]]),
    )
    assert collect_token_ids(read_token_records(spark, path)) == expected
    shuffled = collect_token_ids(read_token_records(spark, path, shuffle_seed=1))
    assert shuffled != expected and sorted(shuffled, key=expected.index) == expected
    assert (
        collect_token_ids(read_token_records(spark, path, shuffle_seed=1)) == shuffled
    )
    assert collect_token_ids(
        fetch_records(read_index(spark, path).where("doc_id = 3"), path)
    ) == [expected[4]]


def test_heavily_duplicated_row_is_written_by_multiple_tasks(
    spark, settings, tmp_path, encoding
):
    settings("spark.sql.adaptive.coalescePartitions.enabled", False)
    docs_df = spark.range(0, 3000, numPartitions=6).selectExpr(
        "if(id < 20, id, 10) as doc_id", "'same' as text"
    )
    write_token_records(docs_df, str(tmp_path), encoding)
    assert (
        max(
            count
            for _, count in collect_tuples(
                read_index(spark, str(tmp_path)).groupBy("file").count()
            )
        )
        < 2000
    )
    stored_ids = [
        doc_id
        for doc_id, _ in collect_token_ids(read_token_records(spark, str(tmp_path)))
    ]
    assert stored_ids == sorted([*range(20), *[10] * 2980])


def test_stores_token_ids_above_uint16_and_reports_corruption(spark, tmp_path):
    wide_encoding = Encoding.from_file(
        spark, tokenizer_file(queries.VOCABULARY), 70_000
    )
    write_token_records(
        make_documents_df(spark, [(1, None)]), str(tmp_path), wide_encoding
    )
    assert collect_token_ids(read_token_records(spark, str(tmp_path))) == [
        (1, [70_000])
    ]
    (record_file,) = tmp_path.glob("records/*.rec")
    record_file.write_bytes(record_file.read_bytes()[:-1])
    with pytest.raises(
        PySparkException, match=f"damaged record at byte 0 of .*{record_file.name}"
    ):
        read_token_records(spark, str(tmp_path)).collect()


def test_empty_input_writes_empty_index(spark, tmp_path, encoding):
    write_token_records(make_documents_df(spark, []), str(tmp_path), encoding)
    assert_rows(read_token_records(spark, str(tmp_path)), [])
