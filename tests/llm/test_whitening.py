"""Whitening against a direct eigendecomposition, on small vectors made up for the tests."""

import numpy as np
import pytest

from halfhour.llm import whitening

RANDOM = np.random.default_rng(3)
SHIFTED = np.round(RANDOM.standard_normal((300, 6)) * [90, 60, 40, 20, 10, 5]).astype(int) + 10**9
CORNERS = np.array([[a, b, c, 0] for a in (-7, 7) for b in (-7, 7) for c in (-3, 3)])


@pytest.mark.parametrize("vectors, components", [(SHIFTED, 4), (SHIFTED, 9), (CORNERS, 4)])
def test_components(spark, vectors, components):
    rows = spark.createDataFrame([(n, list(map(int, x)), "other") for n, x in enumerate(vectors)], "id long, x array<long>, rows string")
    got = sorted(whitening.whiten(rows.repartition(3), "x", components).collect(), key=lambda r: r.record.id)
    assert [r.record.rows for r in got] == ["other"] * len(vectors)
    values = np.array([[part.value for part in r.whitened] for r in got])
    explained = np.array([part.explained for part in got[0].whitened])

    near = vectors - vectors[0]
    centred = near - near.mean(0)
    variances = np.linalg.eigvalsh(centred.T @ centred / len(vectors))[::-1]
    wanted = variances[variances > 1e-9][:components]
    assert np.allclose(explained, wanted / variances.sum(), rtol=1e-10)
    assert np.allclose(values.T @ values / len(vectors), np.eye(len(wanted)), atol=1e-10)
    assert got[0].identity_error < 1e-10
    # The values times the deviations are the vectors, turned: products between rows stay, if no component is missing.
    if len(wanted) == (variances > 1e-9).sum():
        assert np.allclose((values * wanted) @ values.T, centred @ centred.T, atol=1e-6)
    exact = [sum((len(vectors) * int(x) - int(s)) ** 2 for x, s in zip(row, vectors.sum(0))) for row in vectors]
    assert [r.deviation for r in got] == exact


def test_odd_vectors(spark):
    rows = [(1, [1, 2]), (2, None), (3, [None, 4]), (4, [3, 6]), (5, [1, 2, 3]), (6, []), (1, [1, 2])]
    table = spark.createDataFrame(rows, "id long, x array<long>")
    got = {r.record.id: [round(part.value, 9) for part in r.whitened] for r in whitening.whiten(table, "x").collect()}
    assert set(got) == {1, 4} and abs(got[4][0]) == round(2**0.5, 9)
    assert whitening.whiten(table.where("id = 2"), "x").count() == 0
    assert [r.whitened for r in whitening.whiten(table.where("id = 1"), "x").collect()] == [[], []]
    wide = spark.createDataFrame([(1, [2**62, 0]), (2, [-(2**62), 0])], "id long, x array<long>")
    assert [r.deviation for r in whitening.whiten(wide, "x").collect()] == [None, None]
