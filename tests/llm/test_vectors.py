"""Vector operators against plain computations, on made-up vectors with ties, repeats and odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import blocks, centroids, curves, hard_negatives

SCHEMA = "vec_id long, vector array<double>, label int"


def rows_of(rng, many, width=6, size=3.0):
    """Vectors on a coarse grid, so that ties are frequent; one in ten is repeated under another id."""
    values = np.rint(rng.normal(size=(many, width)) * size)
    values[9::10] = values[: 10 * (many // 10) : 10]
    return [(i, v.tolist(), int(rng.integers(3))) for i, v in enumerate(values)]


def whole(spark, rows):
    table = spark.createDataFrame(rows, SCHEMA)
    return table.where(blocks.finite(F.col("vector"))).withColumn("vector", blocks.on_grid(F.col("vector"), 1))


def test_grid_rounds_down_and_odd_vectors_are_told_apart(spark):
    rows = [(1, [-0.1, 0.1], 0), (2, None, 0), (3, [1.0, None], 0), (4, [float("nan"), 1.0], 0), (5, [float("inf"), 1.0], 0), (6, [], 0)]
    table = spark.createDataFrame(rows, SCHEMA).where(blocks.finite(F.col("vector")))
    found = {r.vec_id: r.g for r in table.select("vec_id", blocks.on_grid(F.col("vector"), 256).alias("g")).collect()}
    assert found == {1: [-26, 25], 6: []}


def test_products_are_exact_beyond_floating_point():
    big = np.array([[(1 << 30) + 1, 3]], np.int64)
    assert blocks.products(big, big)[0, 0] == ((1 << 30) + 1) ** 2 + 9
    with pytest.raises(OverflowError):
        blocks.products(big * 4, big * 4)


def plain_clusters(points, ids, k, rounds):
    order = sorted(range(len(ids)), key=lambda i: ids[i])[:k]
    centres = [points[i].tolist() for i in order]
    nearest = lambda p: min(range(len(centres)), key=lambda c: (sum((a - b) ** 2 for a, b in zip(p, centres[c])), c))
    for _ in range(rounds):
        assigned = [nearest(p) for p in points.tolist()]
        for c in set(assigned):
            own = [p for p, a in zip(points.tolist(), assigned) if a == c]
            centres[c] = [sum(x) // len(own) for x in zip(*own)]
    assigned = [nearest(p) for p in points.tolist()]
    return {i: (c, sum((a - b) ** 2 for a, b in zip(p, centres[c]))) for i, p, c in zip(ids, points.tolist(), assigned)}


@pytest.mark.parametrize("many,k", [(300, 7), (300, 8), (5, 9), (1, 1)])
def test_clusters_equal_a_plain_computation(spark, many, k):
    rows = rows_of(np.random.default_rng(many + k), many)
    found = centroids.cluster(whole(spark, rows), k, 3, F.col("vec_id")).collect()
    want = plain_clusters(np.array([r[1] for r in rows], int), [r[0] for r in rows], k, 3)
    assert {r.vec_id: (r.cluster, r.distance) for r in found} == want
    assert {r.inertia for r in found} == {sum(d for _, d in want.values())}
    for r in found:
        assert r.cluster_inertia == sum(d for c, d in want.values() if c == r.cluster)
        assert r.label is not None  # other columns stay


def test_no_vectors_have_no_clusters_and_wrong_ones_are_refused(spark):
    assert centroids.cluster(whole(spark, rows_of(np.random.default_rng(1), 3)).limit(0), 4, 2, F.col("vec_id")).count() == 0
    with pytest.raises(ValueError):
        centroids.cluster(whole(spark, [(1, [1.0], 0), (2, [1.0, 2.0], 0)]), 2, 1, F.col("vec_id"))


def plain_negatives(rows, asks, positives, k):
    rows = [r for r in rows if r[1] is not None and r[2] is not None and None not in r[1]]
    dot = lambda a, b: int(sum(x * y for x, y in zip(a[1], b[1])))
    found = []
    for a in (r for r in rows if asks(r[0])):
        best = sorted(((-dot(a, r), r[0], r) for r in rows if r is not a and len(r[1]) == len(a[1])), key=lambda t: t[:2])
        for ps, pid, _ in [t for t in best if t[2][2] == a[2]][:positives]:
            fit = [t for t in best if t[2][2] != a[2] and 30 * -ps <= 100 * -t[0] <= 90 * -ps][:k]
            found += [(a[0], pid, i + 1, t[1], -ps, -t[0]) for i, t in enumerate(fit)]
    return sorted(found)


def test_hard_negatives_equal_a_plain_computation(spark, monkeypatch):
    rows = rows_of(np.random.default_rng(3), 400)
    rows += [(900, None, 1), (902, [1.0] * 6, None), (903, [0.0] * 6, 1), (905, [2.0, 1.0], 0), (910, [3.0, 1.0], 0), (911, [2.0, 0.0], 1)]
    monkeypatch.setattr(blocks, "ROWS", 64)  # several blocks on either side
    mined = hard_negatives.mine(whole(spark, rows), F.col("vec_id") % 5 == 0, 3, 4, 30, 90)
    assert sorted(map(tuple, mined.collect())) == plain_negatives(rows, lambda i: i % 5 == 0, 3, 4)


def test_angles_bound_every_product(spark):
    measured = hard_negatives._with_angles(blocks.store_rows(whole(spark, rows_of(np.random.default_rng(5), 120)), "rows")).toPandas()
    low, high = hard_negatives.bounds(measured, measured)
    scores = blocks.products(blocks.matrix(measured.vector), blocks.matrix(measured.vector))
    assert (low <= scores).all() and (scores <= high).all()


def test_curve_visits_neighbours_one_after_another():
    x, y = np.divmod(np.arange(256), 16)
    at = curves.hilbert(x, y, 4)
    assert sorted(at) == list(range(256))
    order = np.argsort(at)
    assert (np.abs(np.diff(x[order])) + np.abs(np.diff(y[order])) == 1).all()


def recall(found, vectors, ids, asks, k):
    hits = total = 0
    for i in np.flatnonzero(asks):
        scores = vectors @ vectors[i]
        scores[i] = -np.inf
        best = set(ids[np.argsort(-scores, kind="stable")[:k]])
        total, hits = total + len(best), hits + len(best & found.get(ids[i], set()))
    return hits / total


@pytest.mark.parametrize("uneven", ["", "lengths", "lengths and a frequent vector"])
def test_neighbours_reach_nine_in_ten(spark, monkeypatch, uneven):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(4000, 32))
    vectors /= np.linalg.norm(vectors, axis=1)[:, None]
    if uneven:
        vectors *= rng.uniform(0.5, 2, (4000, 1))
    if "frequent" in uneven:
        vectors[::3] = vectors[0]
    ids = np.arange(4000)
    table = spark.createDataFrame([(int(i), v.tolist(), 0) for i, v in zip(ids, vectors)], SCHEMA)
    monkeypatch.setattr(curves, "LEAST_ROWS", 100)  # as many ranges as large tables have
    rows = curves.search(table, F.col("vec_id") % 40 == 1, 10).collect()
    found = {}
    for r in rows:
        assert r.vec_id != r.query_id and abs(r.score - vectors[r.query_id] @ vectors[r.vec_id]) < 1e-12
        found.setdefault(r.query_id, []).append((r.rank, -r.score, r.vec_id))
    for own in found.values():
        assert [n for n, _, _ in sorted(own)] == list(range(1, 11))
        assert [t[1:] for t in sorted(own)] == sorted(t[1:] for t in own)
    assert recall({q: {t[2] for t in own} for q, own in found.items()}, vectors, ids, ids % 40 == 1, 10) >= 0.9


def test_neighbours_of_few_and_odd_rows(spark):
    rows = [(0, [1.0, 0.0], 0), (1, [0.5, 0.5], 0), (2, [2.0, 0.0], 0), (3, None, 0), (4, [0.0, 0.0], 0), (5, [float("nan"), 1.0], 0), (6, [1.0], 0)]
    found = [tuple(r) for r in curves.search(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, 5).collect()]
    assert sorted(found) == [(0, 1, 2, 2.0), (0, 2, 1, 0.5)]
    assert curves.search(spark.createDataFrame([], SCHEMA), F.lit(True), 5).count() == 0
