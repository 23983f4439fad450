"""Whitening against numpy's eigenvectors, on small made-up vectors."""

from __future__ import annotations

import numpy as np

from keyline.llm.whitening import whiten

SCHEMA = "vec_id bigint, embedding array<double>, x string, component string"


def expected(vectors):
    points = [[int(np.floor(256 * c)) for c in v] for v in vectors]
    fit = np.array(sorted(set(map(tuple, points))))
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    order = np.argsort(-values)[:4]
    places = (np.array(points) - sums / n) @ axes[:, order] / np.sqrt(values[order])
    return n, [sum((n * x - s) ** 2 for x, s in zip(p, sums.tolist())) for p in points], places, values[order] / values.sum()


def check(found, vectors, ids):
    n, deviation, places, explained = expected(vectors)
    by_component = {}
    for r in found:
        assert (r.n, int(r.deviation)) == (n, deviation[ids.index(r.vec_id)])
        assert abs(r.explained / explained[r.component - 1] - 1) < 1e-9 and r.identity_error < 1e-9
        by_component.setdefault(r.component, {})[r.vec_id] = r.whitened
    for k, got in by_component.items():
        own, want = np.array([got[i] for i in ids]), places[:, k - 1]
        assert min(abs(own - want).max(), abs(own + want).max()) < 1e-6
    return len(by_component)


def test_components_match_eigenvectors(spark):
    rnd = np.random.default_rng(6)
    vectors = (rnd.normal(size=(300, 7)) * [3, 2, 1, .5, .3, .2, .1] + 5).round(2).tolist()
    vectors += [vectors[0]] * 200  # copies carry no weight
    rows = [(i, v, "a", "b") for i, v in enumerate(vectors)]
    odd = [(900, None, None, None), (901, [1.0, None] + [0.0] * 5, "", ""), (902, [float("nan")] * 7, "", ""),
           (903, [float("inf")] * 7, "", ""), (904, [1.0], "", ""), (905, [], "", "")]
    found = whiten(spark.createDataFrame(rows + odd, SCHEMA).repartition(5)).collect()
    assert len(found) == 4 * len(rows)
    assert check(found, vectors, [r[0] for r in rows]) == 4


def test_directions_without_variance(spark):
    # Two directions only: the third is their sum, the fourth constant.
    rnd = np.random.default_rng(7)
    two = rnd.integers(-50, 50, (40, 2))
    vectors = [[float(a), float(b), float(a + b), 1e6] for a, b in two]
    found = whiten(spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    assert check(found, vectors, list(range(40))) == 2


def test_large_entries_stay_exact(spark):
    vectors = [[2.0 ** 40 + i, float(-i)] for i in range(3)]
    found = whiten(spark.createDataFrame([(i, v, "", "") for i, v in enumerate(vectors)], SCHEMA)).collect()
    n, deviation, _, _ = expected(vectors)
    assert {(r.vec_id, int(r.deviation)) for r in found} == set(enumerate(deviation))


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, None, "", "")], [(1, [1.0, 2.0], "", "")] * 3):
        found = whiten(spark.createDataFrame(rows, SCHEMA))
        assert found.columns == ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"]
        assert found.count() == 0
