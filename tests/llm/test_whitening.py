"""Whitening against a plain computation with whole numbers and fractions."""

import math
import random
from fractions import Fraction

import numpy as np
import pytest

from marketframe.llm import whitening


def _expected(vectors):
    """Distinct whole vectors, their sums and their exact covariance."""
    fit = sorted({tuple(math.floor(256 * c) for c in v) for v in vectors})
    n, sums = len(fit), [sum(c) for c in zip(*fit)]
    centred = [[n * x - s for x, s in zip(v, sums)] for v in fit]
    size = len(sums)
    covariance = [[float(Fraction(sum(v[i] * v[j] for v in centred), n**3)) for j in range(size)] for i in range(size)]
    return n, sums, np.array(covariance)


@pytest.mark.parametrize("scale", [1.0, 3e9])
def test_equals_exact_covariance(spark, scale):
    """Vectors made up for the test, with copies, repeated rows, unusable entries and clashing column names."""
    rng = random.Random(4)
    vectors = [[rng.gauss(0, 1) * (k + 1) * scale for k in range(6)] for _ in range(150)]
    vectors += vectors[:20] * 3
    rows = [(i, v, None) for i, v in enumerate(vectors)] + [(3, vectors[3], 9)]
    odd = [(900, None, 1), (901, [None] * 6, 1), (902, [float("nan")] + [0.0] * 5, 1), (903, [float("inf")] + [0.0] * 5, 1), (904, [1.0], 1), (905, [], 1)]
    got = whitening.whiten(spark.createDataFrame(rows + odd, "vec_id int, embedding array<double>, n int").repartition(5)).collect()
    n, sums, covariance = _expected(vectors)
    variances, directions = np.linalg.eigh(covariance)
    assert len(got) == 4 * len(rows) and {r.n for r in got} == {n}
    signs = {}
    for r in got:
        x = [math.floor(256 * c) for c in vectors[r.vec_id]]
        assert int(r.deviation) == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        e = variances[-r.component]
        assert r.explained == pytest.approx(e / np.trace(covariance), rel=1e-9)
        value = float(np.dot([a - s / n for a, s in zip(x, sums)], directions[:, -r.component]) / math.sqrt(e))
        sign = signs.setdefault(r.component, 1 if value * r.whitened > 0 else -1)
        assert r.whitened * sign == pytest.approx(value, rel=1e-6, abs=1e-7)
        assert r.identity_error < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    # two vectors have one component with variance
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [3.0, 5.0])], schema)).count() == 2
