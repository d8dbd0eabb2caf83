"""PCA whitening: project embeddings onto their principal components and scale each to unit variance.

Raw embeddings are anisotropic, so a few directions dominate every distance. Vectors are quantized to integers on a
fixed grid, and ``bit_slices`` sums their moments exactly. The covariance is also centred in integer arithmetic,
which avoids catastrophic cancellation for any mean and defers rounding until just before the eigendecomposition.

Fitting and applying each scan the vectors once without shuffling them. Inferring the dimension takes an extra
scan. The driver holds one square matrix of that dimension.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, struct

from shardlog.llm import bit_slices
from shardlog.llm.tasks import prepare_session
from shardlog.workspace import Folder

_MAX_MAGNITUDE = 2**61
_DEVIATION_DIGITS = 38
_MOMENTS_FILE = "moments.json"


@dataclass(frozen=True)
class QuantizationGrid:
    """Quantizes a value ``c`` to the integer ``floor(scale * c) + offset``."""

    scale: float = 1024
    offset: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.scale < np.inf or abs(self.offset) > _MAX_MAGNITUDE:
            raise ValueError(
                "scale must be positive, and offset at most 2 ** 61 in size"
            )

    def read(
        self, vectors: pa.ListArray, dimension: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the valid vectors and their quantized values, one row per vector."""
        candidate_indices = np.flatnonzero(
            pc.fill_null(vectors.value_lengths(), -1).to_numpy() == dimension
        )
        values = (
            vectors.take(candidate_indices).flatten().to_numpy(zero_copy_only=False)
        )
        values = values.astype(np.float64, copy=False).reshape(
            len(candidate_indices), dimension
        )
        is_valid = (np.abs(values) < _MAX_MAGNITUDE / self.scale).all(axis=1)
        return (
            candidate_indices[is_valid],
            np.floor(values[is_valid] * self.scale).astype(np.int64) + self.offset,
        )


@dataclass(frozen=True)
class WhiteningModel:
    """The model fitted by :func:`fit_whitening`. All values are in quantization grid units."""

    grid: QuantizationGrid
    n_vectors: int
    sums: np.ndarray
    """The exact sum of each dimension."""
    axes: np.ndarray
    """Unit eigenvectors of the covariance as columns, by descending eigenvalue, each with its largest entry positive."""
    variances: np.ndarray
    """The corresponding eigenvalues."""
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    def apply(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the whitened rows and, for each row, the exact sum of ``(n_vectors * row - sums) ** 2``."""
        n = max(self.n_vectors, 1)
        # Subtract the integer part of the mean first, so neither result loses precision far from zero.
        centered = rows - (self.sums // n).astype(np.int64)
        remainder = self.sums % n
        whitened = (centered - (remainder / n).astype(np.float64)) @ (
            self.axes / np.sqrt(self.variances)
        )
        dtype = bit_slices.exact_int_dtype(
            len(remainder) * max(int(np.abs(centered).max(initial=0)), n) ** 2
        )
        centered = centered.astype(dtype)
        squared_norms = (centered * centered).sum(axis=1).astype(object)
        dot_products = (centered @ remainder.astype(dtype)).astype(object)
        return (
            whitened,
            n * n * squared_norms - 2 * n * dot_products + remainder @ remainder,
        )


@dataclass(frozen=True)
class Moments:
    """Sufficient statistics for whitening: the exact count, sums and cross-products of a set of vectors.

    Addition and subtraction are exact, so a model can be refitted incrementally from only the added and removed
    vectors, with the same result as a full recomputation.
    """

    grid: QuantizationGrid
    matrix: np.ndarray
    """Python integers in the layout of ``bit_slices.accumulate_moments``."""

    @property
    def n_vectors(self) -> int:
        return self.matrix[0, 0]

    @property
    def dimension(self) -> int:
        return len(self.matrix) - 1

    def __add__(self, other: Moments) -> Moments:
        """Merge two sets of moments. Empty moments are compatible with any grid and dimension."""
        if not self.matrix.any() or not other.matrix.any():
            return self if self.matrix.any() else other
        if (self.grid, self.dimension) != (other.grid, other.dimension):
            raise ValueError(
                "moments of different grids or dimensions cannot be combined"
            )
        return Moments(self.grid, self.matrix + other.matrix)

    def __sub__(self, other: Moments) -> Moments:
        """Subtract ``other``, whose vectors must already be included in these moments."""
        if other.n_vectors > self.n_vectors:
            raise ValueError("more vectors are withdrawn than were counted")
        return self + Moments(other.grid, -other.matrix)

    def whitening(self, n_components: int | None = None) -> WhiteningModel:
        """Build a model from the top ``n_components`` (default: all) of the population covariance.

        Zero-variance directions cannot be whitened and are dropped, so empty or constant input gives no components.
        Components with equal variance form an arbitrary but deterministic orthonormal basis of their eigenspace.
        """
        n, sums = self.n_vectors, self.matrix[0, 1:]
        covariance = (
            (n * self.matrix[1:, 1:] - np.outer(sums, sums)) / max(n * n, 1)
        ).astype(np.float64)
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        tolerance = eigenvalues[-1] * self.dimension * np.finfo(np.float64).eps
        top_indices = np.flatnonzero(eigenvalues > tolerance)[::-1][:n_components]
        signs = np.sign(
            eigenvectors[np.abs(eigenvectors).argmax(axis=0), np.arange(self.dimension)]
        )
        return WhiteningModel(
            self.grid,
            n,
            sums,
            (eigenvectors * signs)[:, top_indices],
            eigenvalues[top_indices],
            float(np.trace(covariance)),
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the moments at full precision to a folder that does not already contain any."""
        folder = Folder(spark, path)
        if folder.exists(_MOMENTS_FILE):
            raise FileExistsError(f"{folder.path} holds moments already")
        folder.write(
            _MOMENTS_FILE,
            json.dumps(
                {"grid": asdict(self.grid), "matrix": self.matrix.tolist()}
            ).encode(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Moments:
        payload = json.loads(Folder(spark, path).read(_MOMENTS_FILE))
        return cls(
            QuantizationGrid(**payload["grid"]), np.array(payload["matrix"], object)
        )


def compute_moments(
    vectors_df: DataFrame,
    grid: QuantizationGrid = QuantizationGrid(),
    dimension: int | None = None,
) -> Moments:
    """Compute the moments of all valid ``embedding`` values in ``vectors_df``. Rows are not deduplicated.

    A vector is invalid if it is null or empty, if any entry is null, non-finite or beyond 2 ** 61 on the grid,
    or if its length is not ``dimension``, which defaults to the most common length (the longest on ties).
    """
    prepare_session(vectors_df.sparkSession)
    embeddings_df = vectors_df.select(_get_embedding_column(vectors_df))
    dimension = dimension or _infer_dimension(embeddings_df)
    digits_df = embeddings_df.mapInArrow(
        partial(_compute_partition_moments, grid=grid, dimension=dimension),
        bit_slices.DIGITS_SCHEMA,
    )
    return Moments(grid, bit_slices.sum_digit_matrices(digits_df, dimension + 1))


def fit_whitening(
    vectors_df: DataFrame,
    n_components: int | None = None,
    grid: QuantizationGrid = QuantizationGrid(),
    dimension: int | None = None,
) -> WhiteningModel:
    """Fit a model with :func:`compute_moments` and :meth:`Moments.whitening`. Empty input gives no components."""
    return compute_moments(vectors_df, grid, dimension).whitening(n_components)


def whiten(vectors_df: DataFrame, whitening_model: WhiteningModel) -> DataFrame:
    """Return ``vec_id``, the ``whitened`` array and ``deviation`` for every row with a valid vector.

    ``deviation`` is the squared distance from the mean in grid units, times ``n_vectors ** 2``. It is an exact
    decimal for outlier detection, and is null only if it overflows 38 digits. Duplicate rows and null ids are
    preserved, and other columns are ignored. Empty input gives an empty result.
    """
    broadcast_model = prepare_session(vectors_df.sparkSession).sparkContext.broadcast(
        whitening_model
    )

    def whiten_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = broadcast_model.value
        for batch in batches:
            valid_indices, rows = model.grid.read(batch["embedding"], len(model.sums))
            whitened, deviations = model.apply(rows)
            deviations[deviations >= 10**_DEVIATION_DIGITS] = None
            offsets = np.arange(len(rows) + 1) * whitened.shape[1]
            yield pa.record_batch(
                {
                    "vec_id": batch["vec_id"].take(valid_indices),
                    "whitened": pa.ListArray.from_arrays(offsets, whitened.ravel()),
                    "deviation": pa.array(
                        deviations, pa.decimal128(_DEVIATION_DIGITS, 0)
                    ),
                }
            )

    input_df = vectors_df.select(
        col("vec_id").cast("bigint"), _get_embedding_column(vectors_df)
    )
    return input_df.mapInArrow(
        whiten_partition,
        f"vec_id bigint, whitened array<double>, deviation decimal({_DEVIATION_DIGITS})",
    )


def compute_identity_error(whitened_df: DataFrame, n_components: int) -> float:
    """Return the max absolute difference between the covariance of ``whitened`` and the identity, or 0 if empty."""

    def compute_partition_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_components + 1,) * 2)
        for batch in batches:
            rows = np.insert(
                batch["whitened"]
                .flatten()
                .to_numpy()
                .reshape(len(batch), n_components),
                0,
                1,
                axis=1,
            )
            sums += rows.T @ rows
        if sums[0, 0]:
            yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    prepare_session(whitened_df.sparkSession)
    partial_sums_df = whitened_df.select("whitened").mapInArrow(
        compute_partition_sums, "cell bigint, value double"
    )
    sums = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
    )
    if not len(sums):
        return 0.0
    means = sums.reshape(n_components + 1, -1) / sums[0]
    covariance = means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    return float(np.abs(covariance - np.eye(n_components)).max(initial=0))


def _get_embedding_column(vectors_df: DataFrame) -> Column:
    """Return ``embedding`` as floats or doubles. Tasks upcast floats because Spark's cast would box every element."""
    is_float = vectors_df.select("embedding").dtypes[0][1] == "array<float>"
    return col("embedding") if is_float else col("embedding").cast("array<double>")


def _infer_dimension(embeddings_df: DataFrame) -> int:
    length_counts_df = (
        embeddings_df.groupBy(array_size("embedding").alias("length"))
        .count()
        .where("length > 0")
    )
    return (
        length_counts_df.agg(F.max(struct("count", "length"))["length"]).collect()[0][0]
        or 1
    )


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch], grid: QuantizationGrid, dimension: int
) -> Iterator[pa.RecordBatch]:
    moments = np.zeros((dimension + 1,) * 2, np.int64)
    for batch in batches:
        moments = bit_slices.accumulate_moments(
            grid.read(batch["embedding"], dimension)[1], moments
        )
    yield from bit_slices.matrix_to_digits(moments)
