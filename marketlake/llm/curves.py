"""Approximate nearest neighbours by inner product along many space-filling curves.

Vectors are turned at random and cut into planes. In each plane they lie along a
Hilbert curve, shifted by a random step so that no border is shared by all
planes; the curve's order is cut into ranges of equal size. A query looks only at
the planes that hold most of its length, and there at its own range and the two
beside it. What it finds is merged, and the best are scored again in full.

Before that, a coordinate is added that makes all vectors equally long (none for
queries), so that near on the curve means a large inner product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm import blocks
from marketlake.llm.tables import keep

PLANES = 32  # curves, at most one for two coordinates
VISITED = 8  # curves that a query looks at
RANGES = 32  # that each curve is cut into; a query looks at three of them
LEAST_ROWS = 1024  # of a range: smaller tables have fewer ranges, or one
BITS = 20  # of each coordinate on a curve
REVIEWED = 3  # times as many vectors as asked for are scored in full
SEED = 7


def hilbert(x: np.ndarray, y: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of points in a square of ``2**bits`` steps."""
    x, y, at = x.astype(np.int64), y.astype(np.int64), np.zeros(len(x), np.int64)
    for bit in range(bits - 1, -1, -1):
        right, up = (x >> bit) & 1, (y >> bit) & 1
        at = (at << 2) | ((3 * right) ^ up)
        mirrored = (up == 0) & (right == 1)
        low = (1 << bit) - 1
        x, y = np.where(mirrored, low - (x & low), x & low), np.where(mirrored, low - (y & low), y & low)
        x, y = np.where(up == 0, y, x), np.where(up == 0, x, y)
    return at


class Planes:
    """Random planes for vectors of one width, with a shift for each."""

    def __init__(self, width: int):
        rng = np.random.default_rng(SEED)
        size = width + 1 + (width + 1) % 2
        self.turn = np.linalg.qr(rng.normal(size=(size, size)))[0]
        self.count = min(PLANES, size // 2)
        self.shift = rng.uniform(0, 0.25, (self.count, 2))

    def place(self, vectors: np.ndarray, longest: float, asks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Curve positions of each vector in each plane, and the rank of the planes by the share of its length."""
        lengths = np.sqrt((vectors**2).sum(1))
        scaled = vectors / np.where(asks, lengths, longest)[:, None]
        rest = np.where(asks, 0, np.sqrt(np.maximum(1 - (scaled**2).sum(1), 0)))
        full = np.zeros((len(vectors), len(self.turn)))
        full[:, : vectors.shape[1]], full[:, vectors.shape[1]] = scaled, rest
        flat = (full @ self.turn)[:, : 2 * self.count].reshape(len(full), self.count, 2)
        # Unit vectors spread by about 1 / sqrt(size) along a coordinate; eight times that is the square's side.
        square = np.clip(flat * np.sqrt(len(self.turn)) / 8 + 0.5, 0, 1) * 0.75 + self.shift
        steps = np.minimum(square * (1 << BITS), (1 << BITS) - 1).astype(np.int64)
        keys = np.stack([hilbert(steps[:, c, 0], steps[:, c, 1]) for c in range(self.count)], 1)
        return keys, np.argsort(np.argsort(-(flat**2).sum(2), axis=1, kind="stable"), axis=1)


def _placed(rows: DataFrame, longest: float, queries: bool, codes: bool) -> DataFrame:
    """A row for each vector and plane: row, width, curve, at, and with ``codes`` the vector on 255 levels.

    Of queries, only the planes to look at.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[int, Planes] = {}
        for batch in batches:
            for width, part in batch.groupby(batch.vector.map(len)):
                planes = known.setdefault(width, Planes(width))
                vectors = np.stack(part.vector).astype(float)
                keys, ranks = planes.place(vectors, longest, np.full(len(part), queries))
                wanted = ranks < VISITED if queries else np.ones_like(ranks, bool)
                at, curve = np.nonzero(wanted)
                found = {"row": part["row"].to_numpy()[at], "width": width, "curve": curve, "at": keys[at, curve]}
                if codes:
                    step = np.abs(vectors).max(1) / 127
                    levels = np.rint(vectors / step[:, None]).astype(np.int8)
                    whole = np.array([v.tobytes() for v in levels], object)
                    found |= {"vec_id": part.vec_id.to_numpy()[at], "step": step[at], "code": whole[at]}
                yield pd.DataFrame(found)

    schema = "row long, width int, curve int, at long" + (", vec_id long, step double, code binary" if codes else "")
    return rows.select("row", "vec_id", "vector").mapInPandas(run, schema)


def _scores(k: int):
    """The k best candidates of a block for each of its queries, by rounded components; ties go to smaller ids."""

    def best_of(near: np.ndarray) -> np.ndarray:
        if near.shape[1] <= k:
            return np.broadcast_to(np.arange(near.shape[1]), near.shape)
        best = np.argpartition(-near, k - 1, axis=1)[:, :k]
        least = np.take_along_axis(near, best, 1).min(1)
        # Equal vectors may be many. Candidates come in order of their ids, which a stable sort keeps.
        tied = np.flatnonzero((near >= least[:, None]).sum(1) > k)
        best[tied] = np.argsort(-near[tied], axis=1, kind="stable")[:, :k]
        return best

    def run(asked: pd.DataFrame, offered: pd.DataFrame) -> pd.DataFrame:
        read = lambda codes: np.frombuffer(b"".join(codes), np.int8).reshape(len(codes), -1).astype(np.float32)
        if asked.empty or offered.empty:
            return pd.DataFrame({"query": [], "row": [], "vec_id": [], "near": []}, dtype="int64")
        offered = offered.sort_values(["vec_id", "row"])
        candidates, ids, steps, parts = read(offered.code), offered["row"].to_numpy(), offered.step.to_numpy(), []
        for i in range(0, len(asked), 512):
            part = asked[i : i + 512]
            near = (read(part.code) @ candidates.T) * steps * part.step.to_numpy()[:, None]
            near[part["row"].to_numpy()[:, None] == ids] = -np.inf
            best = best_of(near)
            asker = np.repeat(part["row"].to_numpy(), best.shape[1])
            names, scores = offered.vec_id.to_numpy()[best], np.take_along_axis(near, best, 1)
            parts.append(pd.DataFrame({"query": asker, "row": ids[best].ravel(), "vec_id": names.ravel(), "near": scores.ravel()}))
        found = pd.concat(parts)
        return found[found.near > -np.inf]

    return run


def search(vectors: DataFrame, queries: Column, k: int) -> DataFrame:
    """About the k largest inner products of each query with all other rows: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and an array of numbers ``vector``. Null and zero
    vectors, and those with null or non-finite components, take no part;
    vectors of different widths are not compared. Scores are exact, ties go to
    the smaller id, repeated rows count each. Up to some hundred results, a query
    gets k if there are as many. Tables below about 3,000 rows are searched whole.
    """
    # A sum of squares above zero leaves out zero vectors.
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x.cast("double") * x))
    fit = vectors.where(blocks.finite(F.col("vector")))
    rows = blocks.store_rows(fit.select("vec_id", "vector", queries.alias("asks"), size.alias("size")).where("size > 0"), "vectors")
    longest = rows.agg(F.max("size")).first()[0]
    if longest is None:
        return rows.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", "size").toDF("query_id", "rank", "vec_id", "score")

    curve, asking = ["width", "curve"], rows.where("asks")
    light = keep(_placed(rows, longest, False, False), "curve-positions")
    cuts = [i / RANGES for i in range(1, RANGES)]
    # One row for each curve, with the positions that cut it into ranges.
    sizes = light.groupBy(*curve).agg(F.percentile_approx("at", F.array(*map(F.lit, cuts)), F.lit(20 * RANGES)).alias("cuts"), F.count("*").alias("n"))
    # Frequent vectors may fill several ranges, which then are one.
    sizes = sizes.withColumn("cuts", F.array_distinct("cuts"))
    wide = F.greatest(F.ceil(F.lit(RANGES * LEAST_ROWS) / F.col("n")), F.lit(1)).cast("int")
    sizes = keep(sizes.withColumn("wide", wide), "curve-ranges")
    span = F.floor(F.size(F.filter("cuts", lambda c: c <= F.col("at"))) / F.col("wide")).cast("int")
    spans = F.ceil((F.size("cuts") + 1) / F.col("wide")).cast("int")

    own = [*curve, "span"]
    placed = lambda table: table.join(F.broadcast(sizes), curve).withColumn("span", span)
    # One row for each range of a curve: in how many blocks its vectors are compared.
    counts = keep(placed(light).groupBy(*own).agg(F.ceil(F.count("*") / blocks.ROWS).cast("int").alias("parts")), "range-blocks")
    first = F.greatest(F.least(F.col("span") - 1, spans - 3), F.lit(0))
    seen = F.sequence(first, F.least(first + 2, spans - 1))
    looked = lambda table: placed(table).withColumn("span", F.explode(seen)).drop("at", "cuts", "n", "wide")
    lots = looked(_placed(asking, longest, True, False)).groupBy(*own).agg(F.ceil(F.count("*") / blocks.ROWS).cast("int").alias("lots"))
    shape = keep(counts.join(lots, own), "range-shapes")
    spread = lambda many: F.explode(F.sequence(F.lit(0), F.col(many) - 1))
    deal = lambda many: F.pmod(F.xxhash64("row"), F.col(many)).cast("int")
    asked = looked(_placed(asking, longest, True, True)).join(F.broadcast(shape), own)
    offered = placed(_placed(rows, longest, False, True)).drop("at", "cuts", "n", "wide").join(F.broadcast(shape), own)
    block = [*own, "part", "lot"]
    asked = asked.withColumn("part", spread("parts")).withColumn("lot", deal("lots"))
    offered = offered.withColumn("lot", spread("lots")).withColumn("part", deal("parts"))
    sent = ["row", "vec_id", "step", "code", *block]
    near = blocks.compare(asked.select(*sent), offered.select(*sent), block, _scores(REVIEWED * k), "query long, row long, vec_id long, near double")

    merged = near.groupBy("query", "row", "vec_id").agg(F.max("near").alias("near"))
    best = merged.withColumn("n", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("near"), "vec_id", "row"))).where(F.col("n") <= REVIEWED * k)
    pairs = keep(best.select("query", "row"), "nearest-found")
    asker = asking.select(F.col("row").alias("query"), F.col("vec_id").alias("query_id"), F.col("vector").alias("asked"))
    full = pairs.join(rows.select("row", "vec_id", "vector"), "row").join(asker, "query")
    score = F.aggregate(F.zip_with("asked", "vector", lambda a, b: a.cast("double") * b), F.lit(0.0), lambda s, x: s + x)
    ranked = full.withColumn("score", score).withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id", "row")))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
