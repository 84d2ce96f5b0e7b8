"""Whitening against the same sums in plain Python and numpy."""

from __future__ import annotations

import math

import numpy as np
import pytest

from recordflow.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<float>, x int, key string"


@pytest.mark.parametrize("weigh_copies", [False, True])
def test_whitened_vectors_equal_a_direct_computation(spark, weigh_copies):
    random = np.random.default_rng(3)
    vectors = (random.normal(size=(60, 5)) * [1, 2, 3, 4, 5]).astype(np.float32).tolist()
    vectors += vectors[:1] * 30 + vectors[:10]  # one vector is frequent
    rows = [(i, v, 0, "") for i, v in enumerate(vectors)]
    found: dict = {}
    for r in whiten(spark.createDataFrame(rows, SCHEMA), 3, weigh_copies).collect():
        found.setdefault(r.vec_id, {})[r.component] = r
    x = np.floor(np.array(vectors, np.float64) * 64) + 1_000_000
    fitted = x if weigh_copies else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(axis=0)
    variances, directions = np.linalg.eigh(np.cov(fitted.T, bias=True))
    wanted = np.abs((x - sums / n) @ directions / np.sqrt(variances))[:, ::-1]
    assert sorted(found) == list(range(len(rows)))
    for i, parts in found.items():
        assert sorted(parts) == [1, 2, 3]
        for component, r in parts.items():
            assert r.n == n and r.identity_error < 1e-9
            assert r.deviation == sum((n * int(a) - int(s)) ** 2 for a, s in zip(x[i], sums))
            assert math.isclose(abs(r.whitened), wanted[i, component - 1], abs_tol=1e-7)
            assert math.isclose(r.explained, variances[-component] / variances.sum(), rel_tol=1e-9)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (None, [1.0, 2.0]), (2, [1.0, 3.0]), (3, [7.0]), (4, []), (5, None), (6, [nan, 1.0]),
            (7, [inf, 1.0]), (8, [None, 1.0]), (9, [1e9, 0.0, 0.0]), (9, [-1e9, 0.0, 0.0])]
    table = spark.createDataFrame([(*r, None, None) for r in rows], SCHEMA)
    found = [(r.vec_id, r.component, r.n, r.deviation, r.whitened and abs(round(r.whitened, 9)), r.explained)
             for r in whiten(table).collect()]
    pairs = [(i, c, 2, 64**2, 1.0 if c == 1 else None, 2.0 - c) for i in (1, 2, None) for c in (1, 2)]
    far = [(9, c, 2, None, 1.0 if c == 1 else None, float(c == 1)) for c in (1, 2, 3)] * 2
    assert sorted(found, key=str) == sorted([*pairs, *far, (3, 1, 1, 0, None, None)], key=str)
    assert whiten(table.limit(0)).collect() == []
