"""Whitened components against an eigendecomposition of all vectors at once."""

import numpy as np

from starmart.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


def table(spark, vectors):
    return spark.createDataFrame([(n, vector, "x", None) for n, vector in enumerate(vectors)], SCHEMA)


def plain(vectors):
    """n, deviation, absolute whitened values and explained shares of each vector, by component."""
    grid = np.floor(64 * np.array(vectors, dtype=np.float32).astype(float)).astype(np.int64) + 1_000_000
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, directions = np.linalg.eigh((fit - sums / n).T @ (fit - sums / n) / n)
    order = np.argsort(-values)[:16]
    kept = order[values[order] > 1e-9 * values.max()]
    whitened = np.abs((grid - sums / n) @ directions[:, kept] / np.sqrt(values[kept]))
    return n, ((n * grid - sums) ** 2).sum(axis=1), whitened, values[kept] / values.sum()


def compare(spark, vectors, usable):
    n, deviation, whitened, explained = plain([vectors[place] for place in usable])
    rows = sorted(whitening.whiten(table(spark, vectors)).collect(), key=lambda row: (row["vec_id"], row["component"]))
    assert [(row["vec_id"], row["component"]) for row in rows] == [(v, c + 1) for v in usable for c in range(len(explained))]
    assert {row["n"] for row in rows} == {n}
    assert [row["deviation"] for row in rows] == np.repeat(deviation, len(explained)).tolist()
    assert np.allclose([abs(row["whitened"]) for row in rows], whitened.ravel(), atol=1e-6)
    assert np.allclose([row["explained"] for row in rows], np.tile(explained, len(usable)), rtol=1e-9)
    assert max(row["identity_error"] for row in rows) < 1e-9


def test_components_of_odd_vectors(spark):
    vectors = np.random.default_rng(1).normal(size=(300, 20)).astype(np.float32) @ np.diag(np.geomspace(30, 0.5, 20))
    vectors = vectors.tolist()
    odd = [None, [], [None] * 20, [float("nan")] * 20, [1.0] * 19 + [float("inf")], [1.0, 2.0]]
    compare(spark, vectors + odd + vectors[:1] * 70, [*range(300), *range(306, 376)])


def test_dependent_and_constant_dimensions(spark):
    numbers = np.random.default_rng(2).integers(-50, 50, size=(200, 3)).astype(float)
    vectors = np.column_stack([numbers, numbers[:, 0] + numbers[:, 1], np.full(200, 7.0)]).tolist()
    compare(spark, vectors, range(200))


def test_tables_without_variance_have_no_components(spark):
    for vectors in ([], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 5):
        assert whitening.whiten(table(spark, vectors)).collect() == []


def test_a_deviation_beyond_a_long_is_null(spark):
    rows = whitening.whiten(table(spark, [[0.0, 1.0], [3e30, 1.0], [1.0, 2.0]])).collect()
    assert {row["deviation"] for row in rows if row["vec_id"] == 1} == {None}
