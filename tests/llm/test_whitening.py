"""Whitened vectors against numpy, and eigenvectors where eigenvalues lie close together."""

import numpy as np

from spanscope.llm import eigen, whitening


def test_whitened_vectors(spark):
    rng = np.random.default_rng(3)
    rows = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) + 1e5
    odd = [(900, None), (901, []), (902, [None] * 6), (903, [float("nan")] * 6), (904, [1.0] * 5 + [float("-inf")]), (905, [1.0, 2.0])]
    table = spark.createDataFrame([(k, row, "x") for k, row in enumerate(rows.tolist())] + [(*r, "x") for r in odd], "id long, v array<double>, whitened string").repartition(4)
    vectors = whitening.usable(table, "v")
    found = whitening.fit(vectors, "v", components=4)
    done = sorted(whitening.whiten(vectors, "v", found).select("id", "whitened").collect())
    values, axes = np.linalg.eigh(np.cov(rows.T, bias=True))
    expected = (rows - rows.mean(axis=0)) @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert [r.id for r in done] == list(range(400))
    assert np.allclose(np.abs([r.whitened for r in done]), np.abs(expected), atol=1e-8)
    assert np.allclose(found.explained, values[::-1][:4] / values.sum())


def test_repeated_rows_and_flat_directions(spark):
    table = spark.createDataFrame([(k, [k % 2, 7, 2 * (k % 2)]) for k in range(10)], "id long, v array<long>")
    found = whitening.fit(table, "v", components=3)
    assert len(found.values) == 1 and {round(abs(r.whitened[0]), 9) for r in whitening.whiten(table, "v", found).collect()} == {1.0}
    assert len(whitening.fit(table.where("id = 1"), "v", 3).values) == 0
    assert whitening.fit(table.limit(0), "v", 3) is None and whitening.usable(table.limit(0), "v").count() == 0


def test_close_eigenvalues():
    rng, size = np.random.default_rng(0), 30
    axes = np.linalg.qr(rng.normal(size=(size, size)))[0].astype(np.longdouble)
    for _ in range(5):
        axes = axes @ (1.5 * np.eye(size) - 0.5 * axes.T @ axes)
    values = np.concatenate([[5, 5, 5, 3 + 2e-9, 3 + 1e-9, 3], np.linspace(1, 0.1, size - 6)]).astype(np.longdouble)
    matrix = (axes * values) @ axes.T
    found, vectors = eigen.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(found - values).max() < 1e-15 * 5 and np.abs(vectors.T @ vectors - np.eye(size)).max() < 1e-14
    overlap = np.abs(axes.T @ vectors)
    # A double precision solver mixes the vectors of eigenvalues 1e-9 apart by about 1e-7.
    assert np.abs(overlap[3:, 3:] - np.eye(size - 3)).max() < 1e-9
    assert np.abs(overlap[3:, :3]).max() < 1e-14


def test_no_variance():
    values, vectors = eigen.eigenvectors(np.zeros((3, 3)))
    assert not values.any() and np.array_equal(vectors, np.eye(3))
