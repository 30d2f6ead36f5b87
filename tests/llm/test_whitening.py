"""Whitened components against numpy on the distinct vectors. All vectors are made up."""

import random

import numpy as np
import pytest

from retailscope.llm import search, whitening

VECTORS = "vec_id long, embedding array<double>, whitened int"


@pytest.mark.parametrize("by_copies", [False, True])
def test_components_match_numpy(spark, by_copies):
    r = random.Random(5)
    made = [[r.gauss(0, 1 + 3 * d) for d in range(6)] for _ in range(150)]
    rows = [(i, v, 0) for i, v in enumerate(made)] + [(1000 + i, made[3], 0) for i in range(300)]
    rows += [(2000, None, 0), (2001, [1.0, None] * 3, 0), (2002, [float("nan")] * 6, 0), (None, made[5], 0)]
    table = search.quantised(spark.createDataFrame(rows, VECTORS), 256)
    found = whitening.whiten(table, 3, by_copies=by_copies).collect()
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v, _ in rows[:450] + rows[-1:]}
    x = np.array(list(whole.values()) if by_copies else list({tuple(v) for v in whole.values()}))
    n, sums = len(x), x.sum(0)
    values, axes = np.linalg.eigh(np.cov(x.T, bias=True))
    want = lambda v: (v - sums / n) @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    signs = np.sign(want(whole[0]) * [f for f in found if f.vec_id == 0][0].whitened)
    assert len(found) == len(whole)
    for f in found:
        v = whole[f.vec_id]
        assert f.n == n and int(f.deviation) == int(((n * v - sums) ** 2).sum()) and f.identity_error < 1e-9
        assert np.allclose(signs * f.whitened, want(v)) and np.allclose(f.explained, values[::-1][:3] / values.sum())


def test_vectors_without_variance_large_ones_and_none(spark):
    same = spark.createDataFrame([(i, [5, 6]) for i in range(4)], "vec_id long, weights array<long>")
    assert [r.whitened for r in whitening.whiten(same).collect()] == [[]] * 4
    assert whitening.whiten(same.limit(0)).count() == 0
    large = [(0, [2 ** 40, 1]), (1, [-2 ** 40]), (2, [0, 7, 0])]  # shorter ones end in zeros
    found = {r.vec_id: r for r in whitening.whiten(spark.createDataFrame(large, "vec_id long, weights array<long>")).collect()}
    assert int(found[0].deviation) == (3 * 2 ** 40) ** 2 + (3 - 8) ** 2
    assert len(found[0].whitened) == 1  # the rest of the variance is below the rounding of the first axis
