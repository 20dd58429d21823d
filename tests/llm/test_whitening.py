"""Whitening against numpy's eigenvectors, on made-up vectors with repeated, null, infinite and empty ones."""

import numpy as np
import pytest

from chatpulse.llm.vector_search import whole_weights
from chatpulse.llm.whitening import fit_whitening, whiten

COLUMNS = "vec_id long, embedding array<float>, weights string, component string"


def frame(spark, vectors):
    return spark.createDataFrame([(i, None if v is None else [None if c is None else float(c) for c in v], "clash", "clash")
                                  for i, v in enumerate(vectors)], COLUMNS).repartition(3)


def fitted(spark, vectors, components=4):
    found = whole_weights(frame(spark, vectors), scale=256)
    fit = fit_whitening(found, components)
    return (fit, {} if fit is None else {(r["id"], r["component"]): (r["deviation"], r["whitened"]) for r in whiten(found, fit[0]).collect()})


@pytest.mark.parametrize("width,spread", [(3, 1.0), (40, 0.05), (40, 0.0)])
def test_components_are_those_of_the_distinct_vectors(spark, width, spread):
    rng = np.random.default_rng(3)
    usable = [list(v) for v in rng.normal(0.3, 1, (200, width)) * (0.5 + spread * np.arange(width))]
    usable += [usable[0]] * 50
    vectors = usable + [None, [None] * width, [float("inf")] * width, [float("nan")] * width, []]
    (fit, error), rows = fitted(spark, vectors)
    x = np.floor(256 * np.array(usable, dtype=np.float32).astype(float)).astype(int)
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(0)
    values, directions = np.linalg.eigh(np.cov(distinct.T, bias=True))
    top = min(4, width)
    want = ((x - sums / n) @ directions / np.sqrt(values))[:, ::-1][:, :top]
    got = np.array([[rows[i, c + 1][1] for c in range(top)] for i in range(len(usable))])
    assert len(rows) == top * len(usable) and fit.n == n and error < 1e-9
    assert np.abs(got - want * np.sign((got * want).sum(0))).max() < 1e-8
    assert np.allclose(fit.explained, values[::-1][:top] / values.sum(), rtol=1e-10)
    assert all(rows[i, 1][0] == sum((n * int(a) - int(s)) ** 2 for a, s in zip(v, sums)) for i, v in enumerate(x))


def test_vectors_without_variance_have_fewer_components(spark):
    (fit, error), rows = fitted(spark, [[1, 2, 3], [2, 4, 6], [2, 4, 6], [3, 6, 9]])
    assert {c for _, c in rows} == {1} and error < 1e-9 and fit.explained[0] == pytest.approx(1)
    assert [rows[i, 1][1] for i in (1, 2)] == pytest.approx([0, 0], abs=1e-9)
    assert fitted(spark, [[1, 2], [1, 2]])[1] == {}
    assert fitted(spark, [None, []]) == (None, {})


def test_vectors_of_different_lengths_are_refused(spark):
    with pytest.raises(Exception, match="different lengths"):
        fitted(spark, [[1, 2], [1, 2, 3]])
