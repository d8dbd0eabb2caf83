"""Test bit-sliced moments against exact integer arithmetic, and whitening against an SVD reference."""

from __future__ import annotations

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shardlog.llm import bit_slices, queries
from shardlog.llm.whitening import (
    QuantizationGrid,
    Moments,
    fit_whitening,
    compute_identity_error,
    compute_moments,
    whiten,
)
from tests.llm import support
from tests.support import assert_rows, frame, collect_tuples, write_parquet_atomically

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def make_embeddings_df(spark, rows):
    return support.with_conflicting_columns(
        frame(spark, EMBEDDINGS_SCHEMA, rows)
    ).coalesce(3)


def reference_whitening(embeddings, n_components):
    """Return the whitened rows, each row's deviation and each component's explained variance ratio."""
    rows = np.array(
        [[math.floor(1024 * entry) for entry in embedding] for embedding in embeddings],
        object,
    )
    centred = len(rows) * rows - rows.sum(axis=0)
    left_vectors, singular_values, _ = np.linalg.svd(
        (centred / len(rows)).astype(float), full_matrices=False
    )
    variance_ratios = singular_values**2 / (singular_values**2).sum()
    return (
        left_vectors[:, :n_components] * math.sqrt(len(rows)),
        (centred**2).sum(axis=1),
        variance_ratios[:n_components],
    )


def assert_allclose_up_to_sign(actual, expected):
    np.testing.assert_allclose(
        actual, expected * np.sign((actual * expected).sum(axis=0)), atol=1e-8
    )


@pytest.mark.parametrize(
    ("n_rows", "largest"),
    [(1, 5), (63, 1), (64, 2**20), (65, 2**62 - 1), (9000, 2**26)],
)
def test_popcount_moments_are_exact(n_rows, largest):
    rows = np.random.default_rng(n_rows).integers(
        -largest, largest, (n_rows, 5), endpoint=True
    )
    augmented = np.insert(rows, 0, 1, axis=1).astype(object)
    assert (bit_slices.accumulate_moments(rows) == augmented.T @ augmented).all()


def test_moments_stay_exact_when_sum_exceeds_int64():
    rows = np.array([[2**30 - 1, 1 - 2**30], [2**30 - 2, 5]])
    total = None
    augmented = np.insert(rows, 0, 1, axis=1).astype(object)
    for n_batches in range(1, 12):
        total = bit_slices.accumulate_moments(rows, total)
        assert total.tolist() == (n_batches * augmented.T @ augmented).tolist()
        assert (total.dtype == object) == (n_batches > 4)


def test_peak_memory_is_bounded_for_high_dimensional_vectors_with_outlier():
    rows = np.random.default_rng(0).integers(-50, 50, (bit_slices.BLOCK_ROWS, 256))
    rows[7, 3] = 2**60
    tracemalloc.start()
    try:
        actual, (_, peak_bytes) = (
            bit_slices.accumulate_moments(rows),
            tracemalloc.get_traced_memory(),
        )
    finally:
        tracemalloc.stop()
    assert peak_bytes < 6 * rows.nbytes
    assert (
        actual[3:6, 1:].tolist()
        == (rows[:, 2:5].astype(object).T @ rows.astype(object)).tolist()
    )


def test_query_matches_brute_force(spark):
    ids, embeddings = zip(
        *sorted(support.read_sample_rows("embeddings", "vec_id", "embedding"))
    )
    whitened, deviations, variance_ratios = reference_whitening(embeddings, 8)
    actual = sorted(
        collect_tuples(queries.whitened_embeddings(spark, support.sample_data_dir()))
    )
    expected = [
        (vec_id, n, len(ids), deviation)
        for vec_id, deviation in zip(ids, deviations)
        for n in range(1, 9)
    ]
    assert [row[:4] for row in actual] == expected
    values, explained, errors = np.array([row[4:] for row in actual]).T.reshape(
        3, -1, 8
    )
    assert_allclose_up_to_sign(values, whitened)
    np.testing.assert_allclose(
        explained, np.tile(variance_ratios, (len(ids), 1)), rtol=1e-10
    )
    assert len(np.unique(errors)) == 1 and errors[0, 0] < 1e-12


def test_handles_edge_cases_and_large_mean_regardless_of_partitioning(spark):
    valid_rows = list(
        enumerate(
            (
                np.random.default_rng(0).normal(size=(300, 4)) * [1, 2, 3, 4e6] - 1e12
            ).tolist()
        )
    )
    valid_rows += [valid_rows[0], (None, valid_rows[1][1])]
    invalid_embeddings = [
        None,
        [],
        [1.0],
        [1.0] * 5,
        *([1.0, 2.0, 3.0, entry] for entry in (None, math.nan, -math.inf, 1e300)),
    ]
    df = make_embeddings_df(
        spark, [*valid_rows, *((-1, embedding) for embedding in invalid_embeddings)]
    )
    whitening = fit_whitening(df)
    refitted = fit_whitening(df.repartition(2), grid=QuantizationGrid(offset=7))
    assert (whitening.axes == refitted.axes).all() and (
        whitening.variances == refitted.variances
    ).all()

    ids, whitened, deviations = zip(*collect_tuples(whiten(df, whitening)))
    expected, expected_deviations, _ = reference_whitening(
        [embedding for _, embedding in valid_rows], 1
    )
    assert (
        list(ids) == [vec_id for vec_id, _ in valid_rows]
        and list(deviations) == expected_deviations.tolist()
    )
    assert max(deviations) > 2**63
    assert_allclose_up_to_sign(np.array(whitened)[:, :1], expected)


def test_float32_is_upcast_before_quantization():
    embeddings = pa.array(
        [[0.7, -0.1], [None, 1.0], None, [math.inf, 1.0]], pa.list_(pa.float32())
    )
    valid_indices, rows = QuantizationGrid(scale=10).read(embeddings, dimension=2)
    assert valid_indices.tolist() == [0] and rows.tolist() == [[6, -2]]


def test_drops_zero_variance_components(spark):
    df = make_embeddings_df(
        spark,
        enumerate(
            [[1.0, 0.0, 5.0], [-1.0, 0.0, 5.0], [0.0, 1.0, 5.0], [0.0, -1.0, 5.0]]
        ),
    )
    whitening = fit_whitening(df, n_components=8)
    assert whitening.explained.tolist() == [0.5, 0.5]
    assert compute_identity_error(whiten(df, whitening), 2) < 1e-12
    assert compute_identity_error(
        whiten(df.where("vec_id < 2"), whitening), 2
    ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, [0.5, 0.25])] * 2])
def test_query_returns_no_rows_when_input_has_no_variance(spark, tmp_path, rows):
    write_parquet_atomically(tmp_path / "embeddings.parquet", EMBEDDINGS_SCHEMA, rows)
    assert_rows(queries.whitened_embeddings(spark, str(tmp_path)), [])


def test_saved_moments_stay_exact_after_adding_and_removing_vectors(spark, tmp_path):
    rows = list(
        enumerate((np.random.default_rng(0).normal(size=(90, 4)) + 1e9).tolist())
    )
    initial, added, removed, empty = (
        compute_moments(make_embeddings_df(spark, subset))
        for subset in (rows[:60], rows[60:], rows[:10], [])
    )
    initial.save(spark, str(tmp_path))
    updated = empty + Moments.load(spark, str(tmp_path)) + added - removed - empty
    augmented = np.array(
        [
            [1, *(math.floor(1024 * entry) for entry in embedding)]
            for _, embedding in rows[10:]
        ],
        object,
    )
    assert (
        updated.matrix == augmented.T @ augmented
    ).all() and updated.matrix.max() > 2**64
    assert (
        updated.whitening(3).axes
        == fit_whitening(make_embeddings_df(spark, rows[10:]), 3).axes
    ).all()
    with pytest.raises(FileExistsError):
        updated.save(spark, str(tmp_path))


def test_subtraction_rejects_incompatible_moments():
    def make_moments(shape, grid=QuantizationGrid()):
        return Moments(
            grid, bit_slices.accumulate_moments(np.ones(shape, np.int64)).astype(object)
        )

    for incompatible in (
        make_moments((2, 4)),
        make_moments((2, 3), QuantizationGrid(scale=2)),
        make_moments((6, 3)),
    ):
        with pytest.raises(ValueError):
            make_moments((5, 3)) - incompatible
