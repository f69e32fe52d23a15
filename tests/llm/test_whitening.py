import math

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tallyhouse.llm.spectral import eigenpairs, polar_factor
from tallyhouse.llm.whitening import WhiteningModel, fit_whitening, moments
from tests.comparing import assert_rows, get_physical_plan
from tests.llm.corpus import table

EDGE_CASE_VALUES = [
    0.0,
    0.0,
    1.0,
    1.0,
    1 + 1e-15,
    1 + 1e-13,
    1 + 1e-9,
    1e-12,
    2.0,
    -3.0,
    1e6,
]


def embeddings(spark, rows):
    df = table(spark, rows, vec_id=pa.int64(), embedding=pa.list_(pa.float64()))
    return df.selectExpr("*", "'x' AS vector", "'x' AS whitened")


def test_polar_factor_matches_svd():
    left, _, right = np.linalg.svd(np.random.default_rng(0).standard_normal((30, 30)))
    matrix = left * np.logspace(0, -6, 30) @ right
    assert np.allclose(polar_factor(matrix), left @ right, rtol=0, atol=1e-9)


@hypothesis_settings(max_examples=400, deadline=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_VALUES), min_size=1, max_size=24),
    st.integers(0, 24),
)
def test_eigenpairs_handles_repeated_clustered_and_zero_eigenvalues(
    spectrum, n_rotated
):
    size = len(spectrum)
    n_rotated = min(n_rotated, len(spectrum))
    rotation = np.eye(size)
    rng = np.random.default_rng(size)
    rotation[:n_rotated, :n_rotated] = np.linalg.qr(
        rng.standard_normal((n_rotated, n_rotated))
    )[0]
    matrix = rotation * spectrum @ rotation.T
    tolerance = 1e-13 * max(map(abs, spectrum))
    values, vectors = eigenpairs(matrix)
    assert np.allclose(values, sorted(spectrum, reverse=True), rtol=0, atol=tolerance)
    assert np.allclose(matrix @ vectors, vectors * values, rtol=0, atol=tolerance)
    assert np.allclose(vectors.T @ vectors, np.eye(size), rtol=0, atol=1e-13)
    assert np.allclose(eigenpairs(matrix, 3)[0], values[:3], rtol=0, atol=tolerance)


def test_shift_equal_to_an_eigenvalue_is_replaced():
    tridiagonal = 2 * np.eye(3) + np.eye(3, k=1) + np.eye(3, k=-1)
    assert np.allclose(
        eigenpairs(tridiagonal)[0], [2 + math.sqrt(2), 2, 2 - math.sqrt(2)]
    )


def test_whitening_matches_dense_decomposition_with_large_offset(spark):
    rng = np.random.default_rng(1)
    vectors = (
        np.rint(rng.standard_normal((900, 20)) @ rng.uniform(-50, 50, (20, 20))) + 1e9
    )
    vectors[:300] = vectors[0]
    invalid_vectors = [
        [value, *vectors[0, 1:]] for value in (None, math.nan, -math.inf, 1e300)
    ]
    invalid_rows = [(-1, vector) for vector in (None, [], [1.0, 2.0], *invalid_vectors)]
    df = embeddings(spark, [*enumerate(vectors.tolist()), *invalid_rows])
    model = fit_whitening(df.repartition(13), 5)

    centred = vectors - vectors.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(vectors))
    expected = (centred @ components / np.sqrt(variances))[:, :-6:-1]
    whitened = model.whiten(df)
    actual = np.array([vector for _, vector in sorted(whitened.collect())])
    assert np.allclose(
        actual, expected * np.sign(actual[0] * expected[0]), rtol=0, atol=1e-7
    )
    assert np.allclose(
        model.explained, variances[:-6:-1] / variances.sum(), rtol=1e-9, atol=0
    )
    assert (model.moments.n, list(model.moments.sums)) == (
        900,
        list(vectors.sum(axis=0)),
    )
    assert (
        model.identity_error(whitened)
        < 1e-9
        < model.identity_error(whitened.limit(500))
    )
    assert "Exchange" not in get_physical_plan(whitened)


def test_multilevel_tree_aggregation_computes_global_moments(spark):
    vectors = np.random.default_rng(2).standard_normal((200, 4)) + 1e6
    df = embeddings(spark, list(enumerate(vectors.tolist()))).repartition(17)
    merged = moments(df, "embedding", 4, fan_in=2)
    assert merged.n == 200
    assert np.allclose(
        merged.covariance, np.cov(vectors.T, bias=True), rtol=0, atol=1e-9
    )


def test_reloaded_model_whitens_new_vectors_identically(spark, out):
    model = fit_whitening(
        embeddings(spark, [(n, [n, n * n % 7, 1.0]) for n in range(20)])
    )
    model.save(out / "fit.npz")
    loaded = WhiteningModel.load(out / "fit.npz")
    new_df = embeddings(spark, [(0, [3.5, -2.0, 9.0])])
    assert_rows(loaded.whiten(new_df), model.whiten(new_df).collect())
    assert loaded.moments.n == 20 and list(loaded.explained) == list(model.explained)


@pytest.mark.parametrize(
    ("vectors", "n_components"),
    [
        ([], 0),
        ([None], 0),
        ([[0.1, 0.7]] * 30, 0),
        ([[n, 2 * n, 5.0] for n in range(9)], 1),
        ([[1, 0], [-1, 0], [0, 1], [0, -1]], 2),
    ],
    ids=["empty", "null", "one vector", "a line", "tied variances"],
)
def test_zero_variance_components_are_dropped(spark, vectors, n_components):
    df = embeddings(spark, [(None, vector) for vector in vectors])
    model = fit_whitening(df, 8)
    whitened = model.whiten(df)
    sizes = [len(row.whitened) for row in whitened.collect()]
    assert sizes == [n_components for vector in vectors if vector]
    assert model.identity_error(whitened) < 1e-12
