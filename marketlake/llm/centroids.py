"""k-means on whole numbers, assigned by a tournament between centroids.

The points nearer to one centroid than to another lie on one side of a plane, so
one product with the plane's normal settles which of the two is farther. After
one such test for each centroid but the first, one is left; only its distance is
worked out. All numbers are whole, so ties are true ties and go to the smaller
number.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.blocks import matrix, products, store_rows
from marketlake.llm.tables import keep

LARGEST = 1 << 27  # components below this keep every sum within 64 bits, for up to 64 of them


class Tournament:
    """Normals and thresholds of the planes between all pairs of centroids."""

    def __init__(self, centroids: list[list[int]]):
        self.centroids = np.array(centroids, np.int64) if centroids else np.empty((0, 0), np.int64)
        squares = (self.centroids**2).sum(1)
        # Of a pair (a, b), b is nearer if the product with the normal exceeds the threshold.
        self.normals = 2 * (self.centroids[None] - self.centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def winners(self, points: np.ndarray) -> np.ndarray:
        """Number of the nearest centroid of each point."""
        # First round: neighbours meet, the same pairs for all points.
        k = len(self.centroids)
        left = np.arange(0, k - 1, 2)
        second = products(points, self.normals[left, left + 1]) > self.thresholds[left, left + 1] if k > 1 else np.zeros((len(points), 0), bool)
        alive = left + second
        if k % 2:
            alive = np.column_stack([alive, np.full(len(points), k - 1)])
        # Then the winner so far meets the winner of each later pair.
        best = alive[:, 0]
        for other in alive.T[1:]:
            beaten = np.einsum("ij,ij->i", points, self.normals[best, other]) > self.thresholds[best, other]
            best = np.where(beaten, other, best)
        return best

    def distances(self, points: np.ndarray, winners: np.ndarray) -> np.ndarray:
        return ((points - self.centroids[winners]) ** 2).sum(1)


def _sums(rows: DataFrame, centroids: list[list[int]]) -> dict[int, tuple[list[int], int]]:
    """Sum and number of the points of each non-empty cluster, as exact integers."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tournament = Tournament(centroids)
        for batch in batches:
            points = matrix(batch.vector)
            order = np.argsort(cluster := tournament.winners(points), kind="stable")
            found, starts, counts = np.unique(cluster[order], return_index=True, return_counts=True)
            yield pd.DataFrame({"cluster": found, "total": list(np.add.reduceat(points[order], starts)), "n": counts})

    partial = rows.select("vector").mapInPandas(run, "cluster int, total array<long>, n long")
    # One row for each cluster and component, whatever the number of points.
    whole = partial.select("cluster", "n", F.posexplode("total")).groupBy("cluster", "pos").agg(F.sum(F.col("col").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    clusters: dict[int, tuple[dict[int, int], int]] = {}
    for r in whole.collect():
        clusters.setdefault(r.cluster, ({}, r.n))[0][r.pos] = int(r.total)
    return {c: ([total[i] for i in range(len(total))], n) for c, (total, n) in clusters.items()}


def cluster(vectors: DataFrame, k: int, rounds: int, order: Column) -> DataFrame:
    """Nearest centroid of every vector after ``rounds`` of k-means: the input columns, cluster, distance, and
    cluster_inertia, inertia (distances summed over the cluster and over all) and centroid_sha256.

    ``vectors`` has an array of whole numbers ``vector``; all have one width of
    64 at most and stay below ``LARGEST``. The first ``k`` vectors in
    ``order`` are the first centroids (all, if fewer; name columns that tell rows
    apart). Means are rounded down; empty clusters keep their centroid.
    ``centroid_sha256`` is the hash of a centroid's components joined by commas.
    Columns of these names are replaced.
    """
    made = ["cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256", "row"]
    rows = store_rows(vectors.drop(*made), "points")
    fits = rows.agg(F.max(F.array_max(F.transform("vector", F.abs))), F.min(F.size("vector")), F.max(F.size("vector"))).first()
    if fits[0] is not None and (fits[0] >= LARGEST or fits[1] != fits[2] or fits[2] > 64):
        raise ValueError(f"vectors need one width of 64 at most and components below {LARGEST}")
    centroids = [list(r.vector) for r in rows.orderBy(order, "vector").limit(k).select("vector").collect()]
    for _ in range(rounds if centroids else 0):
        for number, (total, n) in _sums(rows, centroids).items():
            centroids[number] = [t // n for t in total]

    @F.pandas_udf("cluster int, distance long")
    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        tournament = Tournament(centroids)
        for batch in batches:
            points = matrix(batch)
            winners = tournament.winners(points)
            yield pd.DataFrame({"cluster": winners, "distance": tournament.distances(points, winners)})

    assigned = keep(rows.withColumn("row", nearest("vector")).select("*", "row.cluster", "row.distance").drop("row"), "assigned")
    # One row for each cluster.
    totals = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).collect()
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c])).encode()).hexdigest()
    figures = [(r.cluster, r.cluster_inertia, sum(t.cluster_inertia for t in totals), digest(r.cluster)) for r in totals]
    schema = "cluster int, cluster_inertia long, inertia long, centroid_sha256 string"
    known = F.broadcast(rows.sparkSession.createDataFrame(figures, schema))
    return assigned.join(known, "cluster").select(*[c for c in vectors.columns if c not in made], *made[:-1])
