"""Test whitening against NumPy's eigensolver, and the exact-arithmetic steps against rational references."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.support import column
from tests.support.compare import collect_rows
from trovemart.llm import queries, spectrum
from trovemart.llm.whitening import WhiteningModel, fit_whitening, whiten
from trovemart.operators.frames import create_small_df


def make_embeddings_df(spark, vectors):
    return create_small_df(
        spark, enumerate(vectors), "vec_id long, embedding array<double>"
    ).repartition(3)


def reference_characteristic_polynomial(matrix: np.ndarray) -> list[int]:
    """Compute the characteristic polynomial coefficients with the Faddeev-LeVerrier algorithm."""
    coefficients, power = [1], np.zeros_like(matrix)
    for step in range(1, len(matrix) + 1):
        power = matrix @ (power + coefficients[-1] * np.eye(len(matrix), dtype=object))
        coefficients.append(-power.trace() // step)
    return coefficients


def reference_whitening(
    vectors: list[list[float]], num_components: int
) -> tuple[int, list[int], np.ndarray, np.ndarray]:
    quantized = [
        tuple(math.floor(256 * value) for value in vector) for vector in vectors
    ]
    distinct_vectors = np.array(sorted(set(quantized)), object)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    centred = ((n * distinct_vectors - sums) / n).astype(float)
    offsets = n * np.array(quantized, object) - sums
    eigenvalues, eigenvectors = np.linalg.eigh(centred.T @ centred / n)
    top_eigenvalues = eigenvalues[::-1][:num_components]
    whitened = (
        (offsets / n).astype(float)
        @ eigenvectors[:, ::-1][:, :num_components]
        / np.sqrt(top_eigenvalues)
    )
    return (
        n,
        (offsets * offsets).sum(axis=1).tolist(),
        whitened,
        top_eigenvalues / eigenvalues.sum(),
    )


def assert_equal_up_to_sign(actual: np.ndarray, expected: np.ndarray) -> None:
    np.testing.assert_allclose(
        actual * np.sign((actual * expected).sum(axis=0)), expected, atol=1e-9
    )


@pytest.mark.parametrize("prime", [2, 7, 2**31 - 1])
def test_hessenberg_reduction_preserves_characteristic_polynomial(prime):
    rng = np.random.default_rng(prime)
    for size in range(9):
        matrix = (
            rng.integers(-9, 9, (size, size)) * (rng.random((size, size)) < 0.5)
        ).astype(object)
        assert spectrum.characteristic_polynomial_mod(matrix, prime).tolist() == [
            c % prime for c in reference_characteristic_polynomial(matrix)
        ]


def test_chinese_remainder_theorem_reconstructs_large_coefficients(spark):
    matrix = np.random.default_rng(1).integers(-(2**60), 2**60, (7, 9)).astype(object)
    assert spectrum.characteristic_polynomial(
        spark, matrix.T @ matrix
    ) == reference_characteristic_polynomial(matrix.T @ matrix)


def test_close_and_repeated_roots_are_isolated():
    roots = [10**30 + 1, 10**30, 64, 64, 64, 3, 1]
    polynomial = reference_characteristic_polynomial(np.diag(np.array(roots, object)))
    for rank, root in enumerate(roots):
        assert abs(spectrum.isolate_root(polynomial, rank) / root - 1) <= Fraction(
            1, 2**spectrum.ROOT_BITS
        )


def test_eigenvalues_equal_in_double_precision_have_distinct_eigenvectors(spark):
    scatter = np.array([[10**30, 1], [1, 10**30]], object)
    _, eigenvectors = spectrum.leading_eigenpairs(spark, scatter, 2)
    assert_equal_up_to_sign(eigenvectors.T, np.array([[1, 1], [1, -1]]) / math.sqrt(2))


def test_sample_whitening_matches_floating_point_reference(spark, sample_dir):
    vectors = dict(sorted(column(sample_dir, "embeddings", "embedding").items()))
    n, deviations, whitened, explained = reference_whitening(list(vectors.values()), 4)
    result_df = queries.whitened_embeddings(spark, sample_dir)
    assert [dtype for _, dtype in result_df.dtypes[:7]] == [
        "bigint",
        "int",
        "bigint",
        "bigint",
        *["double"] * 3,
    ]
    rows = sorted(collect_rows(result_df))
    assert all(row[3] == row[7] for row in rows)
    assert [row[:4] for row in rows] == [
        (i, c, n, d) for i, d in zip(vectors, deviations) for c in (1, 2, 3, 4)
    ]
    actual = np.array([row[4:7] for row in rows]).reshape(-1, 4, 3)
    assert_equal_up_to_sign(actual[:, :, 0], whitened)
    assert (
        np.allclose(actual[:, :, 1], explained, rtol=1e-12)
        and actual[:, :, 2].max() < 1e-12
    )


@pytest.mark.parametrize(("offset", "spread"), [(0, 1), (1e12, 1), (-1e9, 1e9)])
def test_fit_deduplicates_and_drops_invalid_vectors(spark, offset, spread):
    valid_vectors = (
        offset
        + spread * np.random.default_rng(2).normal(size=(40, 5)) * [1, 2, 3, 4, 0]
    ).tolist()
    valid_vectors += [valid_vectors[0]] * 30
    invalid_vectors = [
        [1.0, 2.0],
        [],
        None,
        [None] * 5,
        *([1.0, 2.0, 3.0, 4.0, value] for value in (math.nan, math.inf, -math.inf)),
    ]
    embeddings_df = make_embeddings_df(
        spark, valid_vectors + invalid_vectors
    ).selectExpr("*", "1 AS whitened", "2 AS x", "3 AS `a.b`")
    model = fit_whitening(embeddings_df, 9)
    result_df = whiten(embeddings_df, model)
    assert result_df.columns == [
        "vec_id",
        "embedding",
        "x",
        "a.b",
        "whitened",
        "deviation",
    ]

    *rows, short_row, empty_row = sorted(
        collect_rows(result_df.select("vec_id", "deviation", "whitened"))
    )
    n, deviations, whitened, _ = reference_whitening(valid_vectors, 4)
    assert (model.n, [row[1] for row in rows]) == (n, deviations) and short_row[
        1:
    ] == empty_row[1:] == (None, None)
    assert_equal_up_to_sign(np.array([row[2] for row in rows]), whitened)


def test_saved_model_whitens_embeddings_in_later_run(spark, sample_dir, tmp_path):
    embeddings = column(sample_dir, "embeddings", "embedding")
    path = str(tmp_path / "axes.json")
    _, deviations, expected, explained = reference_whitening(
        [embeddings[vec_id] for vec_id in sorted(embeddings)], 2
    )
    np.testing.assert_allclose(
        collect_rows(queries.whitening_model(spark, sample_dir, path, 2)),
        [*enumerate(explained, 1)],
    )
    _, whitened, actual_deviations = zip(
        *sorted(collect_rows(queries.whitened_by_model(spark, sample_dir, path)))
    )
    assert list(actual_deviations) == deviations
    assert_equal_up_to_sign(np.array(whitened), expected)


def test_save_preserves_large_sums_and_rejects_overwrite(spark, tmp_path):
    sums = np.array([2**90 + 1, -3], object)
    path = str(tmp_path / "axes.json")
    WhiteningModel(256, 1, sums, np.zeros((0, 2)), np.zeros(0), np.zeros(0)).save(
        spark, path
    )
    loaded_model = WhiteningModel.open(spark, path)
    assert (
        loaded_model.sums.tolist() == sums.tolist()
        and loaded_model.components.shape == (0, 2)
    )
    with pytest.raises(FileExistsError):
        loaded_model.save(spark, path)


def test_equal_variances_yield_orthogonal_components(spark):
    model = fit_whitening(
        make_embeddings_df(spark, np.vstack([np.eye(6), -np.eye(6)]).tolist()), 6
    )
    assert np.allclose(model.explained, 1 / 6) and model.identity_error < 1e-12


def test_empty_table_returns_no_rows(spark, tmp_path):
    make_embeddings_df(spark, []).write.parquet(str(tmp_path / "embeddings.parquet"))
    assert collect_rows(queries.whitened_embeddings(spark, str(tmp_path))) == []


@pytest.mark.parametrize(
    "vectors",
    [[], [None], [[]], [[0.5, 1.0]] * 3],
    ids=["no rows", "null", "empty", "copies"],
)
def test_zero_variance_yields_no_components(spark, vectors):
    embeddings_df = make_embeddings_df(spark, vectors)
    result_df = whiten(embeddings_df, fit_whitening(embeddings_df, 4)).select(
        "whitened", "deviation"
    )
    assert collect_rows(result_df) == [
        ([], 0) for vector in vectors if vector is not None
    ]
