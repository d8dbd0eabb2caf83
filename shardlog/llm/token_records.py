"""Store token ids as binary records that a trainer can read sequentially or shuffled.

    <path>/records/part-*.rec   one record per document (see ``framing``), ordered by doc_id across sorted file names
    <path>/index/               Parquet: the doc_id, file, offset, n_bytes and n_tokens of each record

A payload consists of the document id as int64, a byte that is 0 if the id is null, a byte giving the size of
a token id, and the token ids, all little-endian.

Each task attempt writes uniquely named files, and Spark commits the index rows of only one attempt. The index
therefore acts as the manifest of valid files, and orphaned files from a lost executor are never read.
Executors open ``path`` with PyArrow, so it can be on HDFS, S3, GCS or a shared file system mounted on all of them.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from shardlog.llm.arrays import lengths_to_offsets, chunks, chunk_text_batches
from shardlog.llm.columns import doc_key_columns, sanitized_text
from shardlog.llm.framing import CorruptRecordError, frame, decode_records
from shardlog.llm.tasks import prepare_session
from shardlog.llm.tokens import Encoding
from shardlog.workspace import get_executor_folder, open_on_executor

TARGET_FILE_BYTES = 256 << 20

_INDEX_SCHEMA = (
    "doc_id bigint, file string, offset bigint, n_bytes bigint, n_tokens bigint"
)
_RECORDS_SCHEMA = (
    "doc_id bigint, file string, offset bigint, n_tokens bigint, token_bytes binary"
)
_PAYLOAD_HEADER = struct.Struct("<q?B")


def write_token_records(
    docs: DataFrame, path: str, encoding: Encoding, file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Tokenize every row of ``docs`` and write the records under ``path``, which must not already contain an index.

    Files roll over once they reach ``file_bytes``, and a record is never split across files. Null or empty
    text produces a record containing only the end-of-document id. Duplicate rows each get a record. Rows with
    the same id are ordered by text hash, and null ids sort last. Other columns are ignored. Empty input
    produces an empty index.
    """
    folder = get_executor_folder(docs.sparkSession, path)
    folder.create("records")
    # Salt with the input partition id to spread heavily duplicated rows. Unlike a random salt, it is stable on retry.
    texts = docs.select(
        *doc_key_columns(),
        spark_partition_id().alias("origin"),
        col("doc_id").cast("bigint"),
        "text",
    )
    sorted_texts = texts.repartitionByRange(
        "doc", "version", "origin"
    ).sortWithinPartitions("doc", "version")
    write_partition = partial(
        _write_files,
        folder=f"{folder.path}/records",
        encoding=encoding,
        file_bytes=file_bytes,
    )
    sorted_texts.select("doc_id", sanitized_text().alias("text")).mapInArrow(
        write_partition, _INDEX_SCHEMA
    ).write.parquet(f"{folder.path}/index")


def read_index(spark: SparkSession, path: str) -> DataFrame:
    return prepare_session(spark).read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def read_token_records(
    spark: SparkSession, path: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read all records with the schema of :func:`fetch_records`, in stored order or shuffled by ``shuffle_seed``.

    Only the index is sorted. Shuffling is global across the corpus and deterministic for a given seed.
    """
    index = read_index(spark, path)
    shuffle_keys = (
        [] if shuffle_seed is None else [xxhash64(lit(shuffle_seed), "file", "offset")]
    )
    sort_keys = [*shuffle_keys, "file", "offset"]
    # Set the partition count explicitly: index rows are much smaller than their records, so Spark must not size tasks by them.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return fetch_records(
        index.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
            *sort_keys
        ),
        path,
    )


def fetch_records(index: DataFrame, path: str) -> DataFrame:
    """Fetch the record for each row of ``index``, verifying both of its checksums.

    The columns are ``doc_id``, ``file``, ``offset``, ``n_tokens`` and ``token_bytes``, which holds the token ids
    as little-endian unsigned 32-bit integers. A corrupt or truncated record fails the job.
    """
    folder = (
        f"{get_executor_folder(prepare_session(index.sparkSession), path).path}/records"
    )
    return index.select("file", "offset", "n_bytes").mapInArrow(
        partial(_fetch_record_batches, folder=folder), _RECORDS_SCHEMA
    )


def _encode_records(
    batches: Iterator[pa.RecordBatch], encoding: Encoding
) -> Iterator[tuple[pa.Array, np.ndarray, list]]:
    """Yield the document ids, token counts and framed records for each chunk of documents."""
    for chunk in filter(len, chunk_text_batches(batches)):
        token_ids, bounds = encoding.encode(chunk["text"])
        payloads = [
            _PAYLOAD_HEADER.pack(doc_id or 0, doc_id is not None, token_ids.itemsize)
            + token_ids[start:end].tobytes()
            for doc_id, start, end in zip(
                chunk["doc_id"].to_pylist(), bounds, bounds[1:]
            )
        ]
        yield chunk["doc_id"], np.diff(bounds), frame(payloads)


def _write_files(
    batches: Iterator[pa.RecordBatch], folder: str, encoding: Encoding, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, root = open_on_executor(folder)
    partition_id = TaskContext.get().partitionId()
    attempt_id = uuid.uuid4().hex[:12]
    file_names = (
        f"part-{partition_id:07d}-{file_index:05d}-{attempt_id}.rec"
        for file_index in count()
    )
    encoded_chunks = _encode_records(batches, encoding)
    for first_chunk, file_name in zip(encoded_chunks, file_names):
        with fs.open_output_stream(f"{root}/{file_name}") as stream:
            for doc_ids, n_tokens, records in chain([first_chunk], encoded_chunks):
                sizes = np.array([len(record) for record in records], np.int64)
                offsets = stream.tell() + lengths_to_offsets(sizes)[:-1]
                stream.write(b"".join(records))
                columns = [
                    doc_ids,
                    pa.repeat(file_name, len(records)),
                    offsets,
                    sizes,
                    n_tokens,
                ]
                yield pa.record_batch(
                    columns, ["doc_id", "file", "offset", "n_bytes", "n_tokens"]
                )
                if stream.tell() >= file_bytes:
                    break


def _read_byte_ranges(
    fs: FileSystem, root: str, entries: pa.RecordBatch
) -> list[bytes]:
    """Read the byte range of each index entry, opening each file once and coalescing adjacent reads."""
    file_names = entries["file"].dictionary_encode()
    file_indices = file_names.indices.to_numpy()
    offsets = entries["offset"].to_numpy()
    sizes = entries["n_bytes"].to_numpy()
    ends = offsets + sizes
    records = [b""] * len(entries)
    for file_index, file_name in enumerate(file_names.dictionary.to_pylist()):
        rows = np.flatnonzero(file_indices == file_index)
        with fs.open_input_file(f"{root}/{file_name}") as source:
            for run in np.split(
                rows, np.flatnonzero(offsets[rows[1:]] != ends[rows[:-1]]) + 1
            ):
                start = offsets[run[0]]
                data = source.read_at(ends[run[-1]] - start, start)
                for row in run:
                    records[row] = data[offsets[row] - start : ends[row] - start]
    return records


def _fetch_record_batches(
    batches: Iterator[pa.RecordBatch], folder: str
) -> Iterator[pa.RecordBatch]:
    fs, root = open_on_executor(folder)
    for entries in (
        batch[chunk]
        for batch in batches
        for chunk in chunks(batch["n_bytes"].to_numpy())
    ):
        try:
            payloads = decode_records(_read_byte_ranges(fs, root, entries))
        except CorruptRecordError as error:
            file_name, offset = (
                entries[column][error.args[0]] for column in ("file", "offset")
            )
            raise CorruptRecordError(
                f"damaged record at byte {offset} of {folder}/{file_name}"
            ) from None
        doc_ids, sequences = [], []
        for payload in payloads:
            doc_id, has_id, bytes_per_token = _PAYLOAD_HEADER.unpack_from(payload)
            doc_ids.append(doc_id if has_id else None)
            sequences.append(
                np.frombuffer(
                    payload, f"<u{bytes_per_token}", offset=_PAYLOAD_HEADER.size
                )
            )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "file": entries["file"],
                "offset": entries["offset"],
                "n_tokens": pa.array(map(len, sequences), pa.int64()),
                "token_bytes": pa.array(
                    (token_ids.astype("<u4").tobytes() for token_ids in sequences),
                    pa.binary(),
                ),
            }
        )
