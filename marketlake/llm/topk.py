"""Exact search for the vectors with the largest inner products, pruned by length and direction.

Vectors are grouped into buckets of similar length. A first pass over a bucket
of the longest vectors gives each query a score that its results must reach.
In every other bucket that score becomes a least cosine: a bucket whose longest
vector is too short for it is skipped; where it is high, only vectors whose
coordinate on the query's largest axis lies in the range that the cosine leaves
are looked at, and where it is low, only those long enough. Their products are
then computed in full, so no result is missed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.tables import keep

BLOCK = 4096  # candidates compared at once
QUERIES = 1024  # queries sent to a block at once
COORDINATE_FROM = 0.3  # least cosine from which a coordinate range prunes better than length
STEPS_PER_OCTAVE = 4  # buckets for each doubling of the length


def valid(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd), F.lit(False))


class Bucket:
    """Candidates of similar length, ready for pruned searches."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        lengths = np.sqrt((vectors.astype(float) ** 2).sum(1))
        order = np.argsort(-lengths, kind="stable")
        self.ids, self.vectors, self.lengths = ids[order], vectors[order], lengths[order]
        unit = self.vectors / np.maximum(self.lengths, 1e-300)[:, None]
        self.by_axis = np.argsort(unit, axis=0, kind="stable")
        self.sorted = np.take_along_axis(unit, self.by_axis, axis=0)

    def candidates(self, query: np.ndarray, least: float) -> np.ndarray:
        """Rows that may have a product of ``least`` or more with the query."""
        size = float(np.sqrt((query.astype(float) ** 2).sum()))
        longest = self.lengths[0] if len(self.lengths) else 0.0
        every = np.arange(len(self.ids))
        if least <= 0 or size == 0 or longest == 0:
            return every if least <= 0 else every[:0]
        cosine = least / (size * longest) * (1 - 1e-9)
        if cosine > 1:
            return every[:0]
        if cosine < COORDINATE_FROM:
            return every[: np.searchsorted(-self.lengths, -least / size * (1 - 1e-9), side="right")]
        # A unit vector within an angle of the query has its coordinate within that angle of the query's.
        axis = int(np.abs(query).argmax())
        at, angle = np.arccos(np.clip(query[axis] / size, -1, 1)), np.arccos(cosine)
        low, high = np.cos(min(at + angle, np.pi)) - 1e-9, np.cos(max(at - angle, 0)) + 1e-9
        a, b = np.searchsorted(self.sorted[:, axis], [low, high], side="left")
        return self.by_axis[a:b, axis]

    def search(self, query_id: int, query: np.ndarray, least: float, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best candidates from ``least`` up, ties to smaller ids; never the query itself."""
        rows = self.candidates(query, least)
        scores, ids = self.vectors[rows] @ query, self.ids[rows]
        fit = (scores >= least) & (ids != query_id)
        scores, ids = scores[fit], ids[fit]
        best = np.lexsort((ids, -scores))[:k]
        return ids[best], scores[best]


def _matrix(vectors) -> np.ndarray:
    return np.stack([np.asarray(v, np.int64) for v in vectors]) if len(vectors) else np.empty((0, 0), np.int64)


def _search(pairs: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, score) of the k best in each pair of a query group and a candidate block."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                bucket, queries = Bucket(np.asarray(row.ids), _matrix(row.vectors)), _matrix(row.queries)
                found = [bucket.search(i, q, t, k) for i, q, t in zip(row.query_ids, queries, row.least)]
                yield pd.DataFrame(
                    {
                        "query_id": np.repeat(np.asarray(row.query_ids), [len(f[0]) for f in found]),
                        "vec_id": np.concatenate([f[0] for f in found]),
                        "score": np.concatenate([f[1] for f in found]),
                    }
                )

    return pairs.mapInPandas(run, "query_id long, vec_id long, score long")


def _best(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """The k largest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and an array of whole numbers ``vector``; ``queries``
    tells which rows are queries. Products and lengths must stay below 2 ** 63.
    Null vectors and ids take no part; vectors of different dimensions are not
    compared. Ties go to the smaller id. Ids tell rows apart: a query has no
    result with its own id.

    Every query group is sent to each block that may hold results under that
    block's own key, so the work spreads over blocks even if all vectors are alike.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    sized = vectors.where("vec_id is not null and vector is not null").select(
        "vec_id", "vector", F.size("vector").alias("width"), queries.alias("asks"),
        F.floor(F.log2(F.greatest(length, F.lit(1.0))) * STEPS_PER_OCTAVE).cast("int").alias("bucket"),
    )
    sized = keep(sized.withColumn("length", length), "vectors")
    # One row for each bucket: no more than doublings of the length times STEPS_PER_OCTAVE, for each width.
    sizes = sized.groupBy("width", "bucket").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = keep(
        sized.join(F.broadcast(sizes), ["width", "bucket"])
        .groupBy("width", "bucket", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"))
        .agg(F.collect_list(F.struct("vec_id", "vector")).alias("rows"))
        .select("width", "bucket", "block", F.col("rows.vec_id").alias("ids"), F.col("rows.vector").alias("vectors")),
        "vector-blocks",
    )

    asked = sized.where("asks").select("vec_id", "vector", "width", "length")
    parts = max(math.ceil(asked.count() / QUERIES), 1)

    def groups(asked: DataFrame) -> DataFrame:
        # The shortest candidate that could reach the least score of any query of the group.
        needed = F.min(F.col("least") / F.greatest("length", F.lit(1.0))).alias("needed")
        return (
            asked.groupBy("width", F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias("part"))
            .agg(F.collect_list(F.struct("vec_id", "vector", "least")).alias("rows"), needed)
            .select(
                "width", "part", "needed",
                F.col("rows.vec_id").alias("query_ids"), F.col("rows.vector").alias("queries"), F.col("rows.least").alias("least"),
            )
        )

    lowest = F.lit(-(1 << 62))
    longest = blocks.groupBy("width").agg(F.max(F.struct("bucket", F.size("ids").alias("n"), "block")).alias("top"))
    top = blocks.join(longest, "width").where("bucket = top.bucket and block = top.block").drop("top")
    top = top.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
    first = keep(_search(groups(asked.withColumn("least", lowest)).join(top, ["width", "part"]), k), "first-results")
    reached = first.groupBy("query_id").agg(F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    known = asked.join(reached, F.col("vec_id") == F.col("query_id"), "left").select(
        "vec_id", "vector", "width", "length", F.coalesce("reached", lowest).alias("least")
    )
    rest = blocks.join(longest, "width").where("bucket != top.bucket or block != top.block").drop("top")
    longest_in = F.pow(F.lit(2.0), (F.col("bucket") + 1) / STEPS_PER_OCTAVE) * (1 + 1e-9)
    sent = (
        groups(keep(known, "queries"))
        .join(F.broadcast(sizes), "width")
        .where(F.col("needed") <= longest_in)
        .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
    )
    found = _search(sent.join(rest, ["width", "bucket", "block"]), k).unionByName(first)
    return _best(found, k).select("query_id", "rank", "vec_id", "score")
