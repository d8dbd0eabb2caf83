"""Compute exact sums and cross-products of integer vectors with bit slicing and popcounts.

Each block of rows is shifted so that every dimension has a minimum of zero, which leaves few bits per value. Bit
``a`` of dimension ``i``, taken across the rows, is a *bit plane*, packed 64 rows per word. The cross-product of two
dimensions is then the sum, over their pairs of planes, of ``2 ** (a + b)`` times the popcount of their bitwise AND.

Each dimension has only as many planes as its own range needs, so an outlier does not widen other dimensions. Planes
are compared in tiles that fit the CPU cache, regardless of the dimensionality.

There is no rounding, so the result is deterministic across partitionings, row orders and task retries.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shardlog.llm.arrays import lengths_to_offsets, concat_ranges

# Popcounts within a block are accumulated as uint16, so the block size must fit in 16 bits.
BLOCK_ROWS = 4096
_TILE_WORDS = 1 << 16

# Moments can overflow Spark's numeric types, so they are summed as base 2 ** 32 digits.
DIGITS_SCHEMA = "cell bigint, place int, digit bigint"
_DIGIT_BITS = 32


def exact_int_dtype(max_value: int) -> type:
    """Return a dtype that represents integers up to ``max_value`` exactly."""
    return np.int64 if max_value < 2**63 else object


def bit_planes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the bit planes of unsigned values and the number of planes per dimension.

    Each plane is a row of 64-bit words. Planes are ordered by dimension, then by bit.
    """
    n_rows, n_dimensions = values.shape
    padded = np.zeros((n_dimensions, -(-n_rows // 64) * 64), np.uint64)
    padded[:, :n_rows] = values.T
    bit_widths = np.array(
        [max(max_value.bit_length(), 1) for max_value in values.max(axis=0).tolist()]
    )
    offsets = lengths_to_offsets(bit_widths)
    planes = np.empty((offsets[-1], padded.shape[1] // 64), np.uint64)
    for bit in range(bit_widths.max()):
        active_dims = np.flatnonzero(bit_widths > bit)
        planes[offsets[active_dims] + bit] = np.packbits(
            padded[active_dims] & np.uint64(1 << bit) != 0, axis=1
        ).view(np.uint64)
    return planes, bit_widths


def _pairwise_and_popcount(planes: np.ndarray, other_planes: np.ndarray) -> np.ndarray:
    """Return a matrix whose entry ``[p, q]`` is the popcount of ``planes[p] & other_planes[q]``."""
    counts = np.empty((len(planes), len(other_planes)), np.uint16)
    step = max(_TILE_WORDS // other_planes.size, 1)
    for start in range(0, len(planes), step):
        common_bits = planes[start : start + step, None] & other_planes
        np.einsum(
            "pqw->pq",
            np.bitwise_count(common_bits).astype(np.uint16),
            out=counts[start : start + step],
        )
    return counts


def cross_products(
    planes: np.ndarray, bit_widths: np.ndarray, dtype: type
) -> np.ndarray:
    """Return the Gram matrix, whose entry ``[i, j]`` sums the product of dimensions ``i`` and ``j`` over all rows.

    ``dtype`` must be wide enough to hold these sums.
    """
    offsets = lengths_to_offsets(bit_widths)
    weights = 1 << concat_ranges(np.zeros_like(bit_widths), bit_widths)
    products = np.zeros((len(bit_widths), len(bit_widths)), dtype)
    for i, (start, width) in enumerate(zip(offsets.tolist(), bit_widths.tolist())):
        dim_weights = weights[start : start + width].astype(
            exact_int_dtype(BLOCK_ROWS << width)
        )
        sums = (
            _pairwise_and_popcount(
                planes[start:], planes[start : start + width]
            ).astype(dim_weights.dtype)
            @ dim_weights
        )
        terms = sums.astype(dtype) * weights[start:].astype(dtype)
        products[i, i:] = products[i:, i] = np.add.reduceat(
            terms, offsets[i:-1] - start
        )
    return products


def _block_moments(block: np.ndarray) -> np.ndarray:
    dtype = exact_int_dtype(len(block) * (2 * int(np.abs(block).max())) ** 2)
    min_values = block.min(axis=0)
    moments = cross_products(
        *bit_planes(np.insert((block - min_values).view(np.uint64), 0, 1, axis=1)),
        dtype,
    )
    # Undo the shift, first along the rows of the matrix and then along its columns.
    moments[1:] += np.outer(min_values.astype(dtype), moments[0])
    moments[:, 1:] += np.outer(moments[:, 0], min_values.astype(dtype))
    return moments


def accumulate_moments(
    rows: np.ndarray, initial: np.ndarray | None = None
) -> np.ndarray:
    """Return ``initial`` plus the cross-products of int64 ``rows``, with a constant 1 prepended to each row.

    Entry ``[0, 0]`` is therefore the row count and ``[0, 1:]`` holds the column sums. Entries are promoted to Python
    integers when needed to avoid overflow.
    """
    total = np.zeros((rows.shape[1] + 1,) * 2, np.int64) if initial is None else initial
    for start in range(0, len(rows), BLOCK_ROWS):
        moments = _block_moments(rows[start : start + BLOCK_ROWS])
        # No cross-product exceeds the largest sum of squares.
        dtype = exact_int_dtype(
            int(total.diagonal().max()) + int(moments.diagonal().max())
        )
        total = total.astype(dtype, copy=False) + moments.astype(dtype, copy=False)
    return total


def matrix_to_digits(matrix: np.ndarray) -> Iterable[pa.RecordBatch]:
    """Encode the upper triangle of a symmetric matrix as record batches with :data:`DIGITS_SCHEMA`."""
    values = matrix[np.triu_indices(len(matrix))]
    signs = np.sign(values)
    magnitudes = np.abs(values)
    for place in range(-(-int(magnitudes.max()).bit_length() // _DIGIT_BITS)):
        digits = signs * (magnitudes >> place * _DIGIT_BITS & (1 << _DIGIT_BITS) - 1)
        places = np.full(len(values), place, np.int32)
        yield pa.record_batch(
            {
                "cell": np.arange(len(values)),
                "place": places,
                "digit": digits.astype(np.int64),
            }
        )


def sum_digit_matrices(digits: DataFrame, size: int) -> np.ndarray:
    """Sum the matrices encoded by :func:`matrix_to_digits` in Spark, collecting only the result to the driver."""
    summed = digits.groupBy("cell", "place").sum("digit").toArrow()
    cells, places, totals = (column.to_numpy() for column in summed.columns)
    values = np.zeros(size * (size + 1) // 2, object)
    np.add.at(
        values, cells, totals.astype(object) << (places * _DIGIT_BITS).astype(object)
    )
    matrix = np.zeros((size, size), object)
    upper_indices = np.triu_indices(size)
    matrix[upper_indices] = matrix.T[upper_indices] = values
    return matrix
