"""Greedy batch packing under count and byte limits, parallelized even within a single queue.

Each batch boundary depends on the previous one, which a window function cannot express. A long
queue is therefore packed slice by slice, in three steps:

1. Scan each slice's message sizes in reverse to compute its end state for every row at which its
   first new batch could start. There are at most ``max_count + 1`` such rows.
2. Scan those summaries (one row per slice) in order for each queue to determine where each slice's
   first batch actually starts and how many batches precede it.
3. Reassign the rows before that start to the slice whose batch they complete. Every slice then
   contains only whole batches and is packed independently.

A single-slice queue needs only the last step, which is also the only one that shuffles message payloads.
Every step streams its input in constant memory, and none runs Python code per message.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from shardlog.functions.times import to_micros
from shardlog.operators.frames import extend_schema, with_sql_columns
from shardlog.operators.ordering import SLICE_COLUMN, OrderedGroups
from shardlog.session import ship_package

SIZE_COLUMN = "n_bytes"
CLOCK_COLUMN = "_clock_us"

_SUMMARY_COLUMNS = ("first_clock", "last_clock", "sizes", "endings", "places")
_CARRYOVER_COLUMNS = ("_first_own", "_earlier_slice", "_earlier_base", "_base")

Chunks = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class BatchLimits:
    """Thresholds that close a batch: message count, total bytes, or ``idle`` time without a message for its tag."""

    max_count: int = 500
    max_bytes: int = 4 * 1024 * 1024
    idle: timedelta = timedelta(seconds=10)

    def __post_init__(self):
        if self.max_count < 1 or self.max_bytes < 1 or self.idle <= timedelta(0):
            raise ValueError("batch limits must be positive")


class PackedBatches(NamedTuple):
    """Lazily assembled batches: ``assemble`` converts Arrow chunks of ``rows`` into rows matching ``schema``.

    A downstream Python step can run in the same pass, which avoids sending the payloads back to the JVM.
    """

    rows: DataFrame
    assemble: Callable[[Chunks], Chunks]
    schema: StructType

    def frame(self) -> DataFrame:
        return self.rows.mapInArrow(self.assemble, self.schema)


def _mark_group_starts(
    chunks: Chunks, keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield each non-empty chunk of sorted rows with a boolean mask of the rows where ``keys`` change."""
    last_key = None
    for chunk in filter(len, chunks):
        is_group_start = np.zeros(len(chunk), bool)
        is_group_start[0] = [chunk[key][0].as_py() for key in keys] != last_key
        for key in keys:
            current = chunk[key][1:]
            previous = chunk[key][:-1]
            key_changed = pc.coalesce(
                pc.not_equal(current, previous),
                pc.xor(current.is_null(), previous.is_null()),
            )
            is_group_start[1:] |= key_changed.to_numpy(zero_copy_only=False)
        last_key = [chunk[key][-1].as_py() for key in keys]
        yield chunk, is_group_start


def _rows(chunk: pa.RecordBatch, *integer_columns: str) -> Iterator[tuple[int, ...]]:
    return zip(
        *(chunk[name].to_numpy().tolist() for name in integer_columns), strict=True
    )


def _with_columns(
    chunk: pa.RecordBatch, names: Sequence[str], columns: Iterable[Sequence]
) -> pa.RecordBatch:
    for name, values in zip(names, columns, strict=True):
        chunk = chunk.append_column(
            name, values if isinstance(values, pa.Array) else pa.array(values)
        )
    return chunk


def _follows_idle_gap(timestamps: np.ndarray, limits: BatchLimits) -> np.ndarray:
    """Return a mask of the rows that arrive at least ``limits.idle`` after the previous row."""
    gaps = np.diff(timestamps, prepend=timestamps[0]).view(np.uint64)
    return (gaps >= to_micros(limits.idle)) & (timestamps > np.roll(timestamps, 1))


def _find_batch_ends(
    sizes: np.ndarray, is_forced_start: np.ndarray, limits: BatchLimits
) -> np.ndarray:
    """Return the exclusive end index of a batch starting at each row. Rows in ``is_forced_start`` always begin a new batch."""
    row_indexes = np.arange(len(sizes))
    cumulative_bytes = np.cumsum(sizes)
    end_by_count = row_indexes + min(limits.max_count, len(sizes))
    end_by_bytes = np.searchsorted(
        cumulative_bytes,
        cumulative_bytes - sizes + min(limits.max_bytes, int(cumulative_bytes[-1])),
        side="right",
    )
    end_by_gap = np.append(np.flatnonzero(is_forced_start), len(sizes))[
        np.cumsum(is_forced_start)
    ]
    return np.maximum(
        np.minimum.reduce([end_by_count, end_by_bytes, end_by_gap]), row_indexes + 1
    )


class _SliceSummary:
    """Consumes a slice's rows in reverse order and tracks its possible end states.

    An *end state* is ``(batches opened, count, bytes)``, where count and bytes describe the batch left open.
    ``_sizes`` holds the row sizes of a batch starting at the most recently prepended row. ``_endings`` holds
    the end state for each of those rows, and for the row that would start the next batch, if any.
    """

    def __init__(
        self, last_row: pa.RecordBatch, keys: Sequence[str], limits: BatchLimits
    ):
        self._key = last_row.select(keys)
        self._limits = limits
        self._clock = self._last_clock = last_row[CLOCK_COLUMN][0].as_py()
        self._places = last_row["place"][:0]
        self._sizes = np.zeros(0, np.int64)
        self._endings = np.zeros((0, 3), np.int64)

    def prepend(self, chunk: pa.RecordBatch) -> None:
        limits = self._limits
        n_new = len(chunk)
        new_indexes = np.arange(len(chunk))
        sizes = np.append(chunk[SIZE_COLUMN].to_numpy()[::-1], self._sizes)
        timestamps = np.append(
            chunk[CLOCK_COLUMN].to_numpy()[::-1], np.full(len(self._sizes), self._clock)
        )
        batch_ends = _find_batch_ends(
            sizes, _follows_idle_gap(timestamps, limits), limits
        )[:n_new]

        # For a batch that reaches the end of the new rows, reuse the known end state or else leave the batch open.
        tail_states = np.column_stack(
            [
                np.zeros_like(new_indexes),
                batch_ends - new_indexes,
                np.cumsum(sizes[::-1])[::-1][:n_new],
            ]
        )
        has_known_state = (batch_ends >= n_new) & (
            batch_ends - n_new < len(self._endings)
        )
        tail_states[has_known_state] = self._endings[
            batch_ends[has_known_state] - n_new
        ]
        # Use pointer jumping to follow each row's chain of batches to that final batch.
        is_numbered = sizes[:n_new] <= limits.max_bytes
        last_start = np.where(batch_ends < n_new, batch_ends, new_indexes)
        n_prior_batches = (is_numbered & (batch_ends < n_new)).astype(np.int64)
        while (last_start[last_start] != last_start).any():
            n_prior_batches = n_prior_batches + n_prior_batches[last_start]
            last_start = last_start[last_start]
        end_states = tail_states[last_start]
        end_states[:, 0] += n_prior_batches + is_numbered[last_start]

        self._sizes, self._endings = (
            sizes[: batch_ends[0]],
            np.concatenate([end_states, self._endings])[: batch_ends[0] + 1],
        )
        self._clock = int(timestamps[0])
        self._places = pa.concat_arrays([self._places, chunk["place"]])[
            -limits.max_count - 1 :
        ]

    def row(self) -> pa.RecordBatch:
        sort_keys = pa.ListArray.from_arrays([0, len(self._places)], self._places[::-1])
        values = [
            [self._clock],
            [self._last_clock],
            [self._sizes],
            [self._endings.ravel()],
            sort_keys,
        ]
        return _with_columns(self._key, _SUMMARY_COLUMNS, values)


def _summarize_slices(
    chunks: Chunks, keys: Sequence[str], limits: BatchLimits
) -> Chunks:
    """Yield one summary row per slice from rows sorted in reverse order (step 1)."""
    summary = None
    for chunk, is_group_start in _mark_group_starts(chunks, keys):
        for start, end in pairwise(
            [0, *(np.flatnonzero(is_group_start[1:]) + 1).tolist(), len(chunk)]
        ):
            if is_group_start[start]:
                if summary:
                    yield summary.row()
                summary = _SliceSummary(chunk.take([start]), keys, limits)
            summary.prepend(chunk[start:end])
    if summary:
        yield summary.row()


def _compute_slice_offsets(
    chunks: Chunks, queue: Sequence[str], limits: BatchLimits
) -> Chunks:
    """Find where each slice's first new batch starts and its *base*, the number of batches before it (step 2)."""
    n_batches = open_count = open_bytes = last_timestamp = open_slice = open_base = 0
    for chunk, is_group_start in _mark_group_starts(chunks, queue):
        for index, (slice_no, start_timestamp, end_timestamp) in enumerate(
            _rows(chunk, SLICE_COLUMN, "first_clock", "last_clock")
        ):
            if is_group_start[index]:
                n_batches = open_count = 0
            sizes = chunk["sizes"][index].values.to_numpy()
            end_states = chunk["endings"][index].values.to_numpy().reshape(-1, 3)
            n_appended = 0
            if open_count and start_timestamp - last_timestamp < to_micros(limits.idle):
                n_within_byte_limit = np.searchsorted(
                    np.cumsum(sizes), limits.max_bytes - open_bytes, side="right"
                )
                n_appended = min(
                    limits.max_count - open_count, int(n_within_byte_limit)
                )
            starts_new_batch = n_appended < len(end_states)
            first_batch_start = chunk["places"][index].values.take(
                pa.array([n_appended if starts_new_batch else None], pa.int64())
            )
            slice_key = chunk.select([*queue, SLICE_COLUMN]).take([index])
            yield _with_columns(
                slice_key,
                _CARRYOVER_COLUMNS,
                [first_batch_start, [open_slice], [open_base], [n_batches]],
            )
            if starts_new_batch:
                n_opened, open_count, open_bytes = end_states[n_appended].tolist()
                open_slice = slice_no
                open_base = n_batches
                n_batches = n_batches + n_opened
            else:
                open_count = open_count + n_appended
                open_bytes = open_bytes + int(sizes.sum())
            last_timestamp = end_timestamp


def _number_batches(chunks: Chunks, keys: Sequence[str], limits: BatchLimits) -> Chunks:
    """Add ``batch_no`` and ``idx_in_batch`` (step 3). An oversized row acts as a full batch but consumes no batch number."""
    open_count = batch_no = open_bytes = last_timestamp = 0
    for chunk, is_group_start in _mark_group_starts(chunks, keys):
        # Row 0 is a placeholder for the batch left open by the previous chunk.
        sizes = np.append(open_bytes, chunk[SIZE_COLUMN].to_numpy())
        timestamps = np.append(last_timestamp, chunk[CLOCK_COLUMN].to_numpy())
        is_group_start = np.append(True, is_group_start)
        batch_ends = _find_batch_ends(
            sizes, is_group_start | _follows_idle_gap(timestamps, limits), limits
        )
        batch_starts = [0, min(batch_ends.item(0), limits.max_count - open_count + 1)]
        while batch_starts[-1] < len(sizes):
            batch_starts.append(batch_ends.item(batch_starts[-1]))
        batch_starts, batch_lengths = np.array(batch_starts[:-1]), np.diff(batch_starts)

        is_numbered = (sizes[batch_starts] <= limits.max_bytes) & (batch_starts > 0)
        n_opened = np.cumsum(is_numbered)
        resets_numbering = is_group_start[batch_starts]
        offsets = np.append(batch_no, chunk["_base"].to_numpy())[batch_starts] - (
            n_opened - is_numbered
        )
        batch_numbers = np.repeat(
            n_opened + offsets[resets_numbering][np.cumsum(resets_numbering) - 1],
            batch_lengths,
        )
        indexes = np.arange(len(sizes)) - np.repeat(
            np.where(batch_starts > 0, batch_starts, 1 - open_count), batch_lengths
        )
        open_count = indexes.item(-1) + 1
        batch_no = batch_numbers[-1]
        open_bytes = sizes[batch_starts[-1] :].sum()
        last_timestamp = timestamps[-1]
        new_columns = [batch_numbers[1:], indexes[1:].astype(np.int32)]
        yield _with_columns(
            chunk.drop_columns([CLOCK_COLUMN, "_base"]),
            ["batch_no", "idx_in_batch"],
            new_columns,
        )


def _nest_batch_rows(
    chunk: pa.RecordBatch, queue: Sequence[str], message_columns: Sequence[str]
) -> pa.RecordBatch:
    """Nest a chunk of complete batches into one row per batch, without copying message payloads."""
    batch_starts = np.flatnonzero(chunk["idx_in_batch"].to_numpy() == 0)
    offsets = np.append(batch_starts, len(chunk))
    messages = pa.ListArray.from_arrays(
        offsets, chunk.select(message_columns).to_struct_array()
    )
    aggregates = [
        np.diff(offsets),
        np.add.reduceat(chunk[SIZE_COLUMN].to_numpy(), batch_starts),
        messages,
    ]
    return _with_columns(
        chunk.select([*queue, "batch_no"]).take(batch_starts),
        ["n_messages", SIZE_COLUMN, "messages"],
        aggregates,
    )


def _rechunk_by_batch(chunks: Chunks, max_bytes: int) -> Chunks:
    """Drop oversized rows and rechunk the remaining numbered rows so that no batch spans two chunks."""
    pending = []
    for chunk in chunks:
        rows = pa.concat_batches(
            [*pending, chunk.filter(pc.less_equal(chunk[SIZE_COLUMN], max_bytes))]
        )
        if len(rows):
            last_start = len(rows) - 1 - rows["idx_in_batch"][-1].as_py()
            pending = [rows[last_start:]]
            if last_start:
                yield rows[:last_start]
    yield from pending


def _reassign_boundary_rows(queues: OrderedGroups, limits: BatchLimits) -> DataFrame:
    """Move each row to the slice where its batch starts, and add that slice's batch number offset as ``_base``."""
    keys = list(queues.slice_keys)
    # Cast to make the fields nullable; otherwise Arrow rejects a null sort key.
    sort_key_type = queues.rows.select(*queues.order).schema.simpleString()
    sort_key = f"cast(struct({', '.join(queues.order)}) as {sort_key_type})"
    summary_ddl = "first_clock bigint, last_clock bigint, sizes array<bigint>, endings array<bigint>"
    carryover_ddl = f"_first_own {sort_key_type}, _earlier_slice bigint, _earlier_base bigint, _base bigint"
    slice_keys_df = queues.rows.select(*keys)
    carryover_df = (
        queues.cut_rows()
        .repartition(*keys)
        .sortWithinPartitions(*keys, *(desc(name) for name in queues.order))
        .selectExpr(*keys, SIZE_COLUMN, CLOCK_COLUMN, f"{sort_key} as place")
        .mapInArrow(
            partial(_summarize_slices, keys=keys, limits=limits),
            extend_schema(
                slice_keys_df, f"{summary_ddl}, places array<{sort_key_type}>"
            ),
        )
        .repartition(*queues.keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(
            partial(_compute_slice_offsets, queue=queues.keys, limits=limits),
            extend_schema(slice_keys_df, carryover_ddl),
        )
    )
    stays_in_slice = f"_base is null or {sort_key} >= _first_own"
    reassigned_df = with_sql_columns(
        queues.attach(queues.sliced, carryover_df),
        **{SLICE_COLUMN: f"if({stays_in_slice}, {SLICE_COLUMN}, _earlier_slice)"},
        _base=f"if({stays_in_slice}, coalesce(_base, 0), _earlier_base)",
    )
    return replace(
        queues, sliced=reassigned_df.select(*queues.sliced.columns, "_base")
    ).rows


def _repartition_and_sort_slices(
    queues: OrderedGroups, limits: BatchLimits
) -> DataFrame:
    ship_package(queues.rows.sparkSession)
    df = (
        _reassign_boundary_rows(queues, limits)
        if queues.has_cuts
        else queues.rows.withColumn("_base", lit(0))
    )
    return df.repartition(*queues.slice_keys).sortWithinPartitions(
        *queues.slice_keys, *queues.order
    )


def assign_batch_numbers(queues: OrderedGroups, limits: BatchLimits) -> DataFrame:
    """Add ``batch_no``, ``idx_in_batch`` and ``oversize``. Requires :data:`SIZE_COLUMN` and :data:`CLOCK_COLUMN`."""
    sorted_df = _repartition_and_sort_slices(queues, limits)
    schema = extend_schema(
        sorted_df.drop(CLOCK_COLUMN, "_base"), "batch_no bigint, idx_in_batch int"
    )
    numbered_df = sorted_df.mapInArrow(
        partial(_number_batches, keys=queues.slice_keys, limits=limits), schema
    )
    is_oversized = f"{SIZE_COLUMN} > {limits.max_bytes}"
    return with_sql_columns(
        queues.result(numbered_df),
        batch_no=f"if({is_oversized}, null, batch_no)",
        idx_in_batch=f"if({is_oversized}, null, idx_in_batch)",
        oversize=is_oversized,
    )


def collect(
    queues: OrderedGroups, limits: BatchLimits, columns: Sequence[str]
) -> PackedBatches:
    """Return one row per batch of :func:`assign_batch_numbers`, with ``idx_in_batch`` and ``columns`` in a ``messages`` array."""
    queue_keys = queues.keys
    slice_keys = queues.slice_keys
    message_columns = ["idx_in_batch", *columns]
    sorted_df = _repartition_and_sort_slices(queues, limits).select(
        *slice_keys, *columns, SIZE_COLUMN, CLOCK_COLUMN, "_base"
    )

    def assemble_batches(chunks: Chunks) -> Chunks:
        for aligned_chunk in _rechunk_by_batch(
            _number_batches(chunks, slice_keys, limits), limits.max_bytes
        ):
            yield _nest_batch_rows(aligned_chunk, queue_keys, message_columns)

    message_type = sorted_df.selectExpr(
        "0 as idx_in_batch", *columns
    ).schema.simpleString()
    batch_ddl = f"batch_no bigint, n_messages bigint, {SIZE_COLUMN} bigint, messages array<{message_type}>"
    return PackedBatches(
        sorted_df,
        assemble_batches,
        extend_schema(sorted_df.select(*queue_keys), batch_ddl),
    )
