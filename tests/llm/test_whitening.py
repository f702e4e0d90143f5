"""Whitened embeddings against a dense eigendecomposition; the vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from repairlens.llm.whitening import leading_eigenvectors, whiten

SCHEMA = "id long, vector array<float>, n string"


@pytest.mark.parametrize("spectrum", ["falling", "flat", "tied", "low rank"])
def test_eigenvectors_of_known_matrices(spectrum):
    size, k = 150, 6
    random = np.random.Generator(np.random.PCG64(3))
    turn, _ = np.linalg.qr(random.standard_normal((size, size)))
    values = {
        "falling": 0.9 ** np.arange(size), "flat": np.linspace(1.1, 1, size),
        "tied": np.repeat([3.0, 2.0, 1.0], 50), "low rank": np.r_[5.0, 4.0, 3.0, np.zeros(size - 3)],
    }[spectrum]
    matrix = (turn * values) @ turn.T
    found = leading_eigenvectors(lambda block: matrix @ block, size, k)
    assert np.allclose(found.values, values[:k], atol=1e-10)
    assert np.allclose(matrix @ found.vectors, found.vectors * found.values, atol=1e-10)
    assert np.allclose(found.vectors.T @ found.vectors, np.eye(k), atol=1e-12)


def test_whitening_equals_dense_algebra(spark):
    random = np.random.Generator(np.random.PCG64(5))
    x = (random.standard_normal((400, 30)) * np.linspace(3, 0.5, 30) + 2).astype(np.float32)
    rows = [(i, v.tolist(), "clash") for i, v in enumerate(x)]
    odd = [(900, None, ""), (901, [], ""), (902, [1.0, None] * 15, ""), (903, [float("nan")] * 30, ""), (904, [float("inf")] * 30, "")]
    got = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5), k=4).orderBy("id", "component").collect()
    grid = np.floor(x.astype(float) * 64).astype(int)
    apart = grid * 400 - grid.sum(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / 400**3)
    expected = (apart / 400) @ vectors[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert [(r.id, r.component) for r in got] == [(i, c) for i in range(400) for c in (1, 2, 3, 4)]
    assert np.allclose(np.abs([r.whitened for r in got]), np.abs(expected.ravel()), atol=1e-9)
    assert [int(r.deviation) for r in got[::4]] == (apart**2).sum(axis=1).tolist()
    assert np.allclose([r.explained for r in got[:4]], values[:-5:-1] / values.sum()) and got[0].identity_error < 1e-9


def test_whitening_of_odd_tables(spark):
    frame = lambda rows: spark.createDataFrame([(*r, "") for r in rows], SCHEMA)
    assert whiten(frame([])).collect() == []
    assert whiten(frame([(1, [1.0, 2.0]), (1, [1.0, 2.0])])).collect() == []
    rows = whiten(frame([(None, [1.0, 0.0]), (2**60 + 1, [3.0, 0.0]), (2**60 + 1, [3.0, 0.0])])).collect()
    assert sorted((str(r.id), r.component, round(abs(r.whitened), 6)) for r in rows) == [
        (str(2**60 + 1), 1, 0.707107), (str(2**60 + 1), 1, 0.707107), ("None", 1, 1.414214)
    ]
    with pytest.raises(ValueError, match="differ in length"):
        whiten(frame([(1, [1.0]), (2, [1.0, 2.0])]).repartition(2, "id")).collect()
