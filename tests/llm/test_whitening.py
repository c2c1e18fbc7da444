"""Whitening against numpy's eigenvectors on small made-up vectors with odd rows."""

import numpy as np
import pytest

from flowlens.llm import singular_values, whitening

SCHEMA = "vec_id long, embedding array<double>, label int, whitened string, size int"


def _frame(spark, rows):
    return spark.createDataFrame([(i, v, 1, "x", 3) for i, v in rows], SCHEMA)


@pytest.mark.parametrize("matrix", [
    np.random.default_rng(0).standard_normal((30, 30)), np.diag([3.0, 3, 2, 2, 2, 1, 1]), np.eye(9), np.triu(np.ones((20, 20))),
    np.linalg.qr(np.random.default_rng(1).standard_normal((90, 30)) * np.logspace(0, -7, 30), mode="r"), np.ones((5, 5)), np.array([[2.0]]),
], ids=["random", "equal values", "identity", "triangle of ones", "graded", "rank one", "single"])
def test_axes_of_a_matrix(matrix):
    values, axes = singular_values.principal_axes(matrix, 8)
    want = np.linalg.svd(matrix, compute_uv=False) ** 2
    np.testing.assert_allclose(values, want[:len(values)], rtol=1e-12)
    assert len(values) == min(8, np.linalg.matrix_rank(matrix))
    scaled = matrix @ axes / np.sqrt(values)
    np.testing.assert_allclose(scaled.T @ scaled, np.eye(len(values)), atol=1e-9)


def test_small_singular_values_keep_their_digits():
    diagonal, above = np.array([1.0, 1e-5, 1e-9]), np.array([1e-3, 1e-7])
    found = np.sqrt(singular_values.squared_singular_values(diagonal, above))
    assert np.prod(found) == pytest.approx(1e-14, rel=1e-12)  # the determinant


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(2)
    rows = [(i, v.tolist()) for i, v in enumerate(draw.standard_normal((300, 6)) @ draw.standard_normal((6, 6)) + 500)]
    rows += [(5, rows[5][1]), (None, rows[6][1])]
    odd = [(400, None), (401, [None] * 6), (402, [float("nan")] * 6), (403, [float("inf")] * 6), (404, [1.0]), (405, []), (406, [1e300] * 6)]
    got = whitening.whiten(whitening.fixed_point(_frame(spark, rows + odd), steps=1024).repartition(40), components=4).toPandas()
    x = np.floor(np.array([v for _, v in rows]) * 1024)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    assert len(got) == 4 * len(rows) and (got["n"] == len(rows)).all() and got["identity_error"].max() < 1e-9
    exact = {i: sum((len(rows) * int(a) - int(s)) ** 2 for a, s in zip(r, x.sum(axis=0), strict=True)) for (i, _), r in zip(rows, x, strict=True)}
    for k in range(4):
        part = got[(got["component"] == k + 1) & got["vec_id"].notna() & (got["vec_id"] != 5)].sort_values("vec_id")
        ids = part["vec_id"].astype(int).to_list()
        want = ((x - x.mean(axis=0)) @ axes[:, -1 - k] / np.sqrt(values[-1 - k]))[ids]
        np.testing.assert_allclose(part["whitened"] * np.sign(part["whitened"].iloc[0] * want[0]), want, atol=1e-9)
        assert part["deviation"].to_list() == [exact[i] for i in ids]
        np.testing.assert_allclose(part["explained"], values[-1 - k] / values.sum(), rtol=1e-10)


def test_equal_few_and_no_vectors(spark):
    vectors = whitening.fixed_point(_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])]))
    assert whitening.whiten(vectors).collect() == []  # nothing varies
    assert whitening.whiten(vectors.limit(0)).collect() == []
    got = whitening.whiten(whitening.fixed_point(_frame(spark, [(1, [1.0, 2.0]), (2, [1.0, 4.0])]))).collect()
    assert sorted(abs(r["whitened"]) for r in got) == pytest.approx([1, 1]) and {r["component"] for r in got} == {1}
