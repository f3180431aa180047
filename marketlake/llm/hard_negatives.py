"""Hard negatives: rows of another label that score just below an anchor's positives.

The angles of every vector to a few reference directions are stored. Two vectors
whose angles to a direction are a and b enclose an angle between |a - b| and a + b,
so their inner product lies in a known interval. Only rows whose interval meets
the scores that are looked for are scored, in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.blocks import compare, deal, matrix, products, store_rows
from marketlake.llm.tables import keep

DIRECTIONS = 8  # reference directions: vectors of the table itself
ANCHORS = 256  # compared with a block at once


def _with_angles(rows: DataFrame) -> DataFrame:
    """Rows with their length and their angles to the reference directions of their width."""
    order = Window.partitionBy(F.size("vector")).orderBy(F.xxhash64("vec_id", "row"))
    some = rows.where(F.exists("vector", lambda x: x != 0)).withColumn("n", F.row_number().over(order)).where(F.col("n") <= DIRECTIONS)
    # A few rows for each width of vectors.
    directions: dict[int, list[list[int]]] = {}
    for r in some.select("vector").collect():
        directions.setdefault(len(r.vector), []).append(list(r.vector))

    @F.pandas_udf("length double, angles array<double>")
    def measure(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        unit = {w: np.array(d, float) / np.linalg.norm(np.array(d, float), axis=1)[:, None] for w, d in directions.items()}
        for batch in batches:
            found = []
            for v in batch:
                length = float(np.sqrt((np.asarray(v, float) ** 2).sum()))
                cosines = unit[len(v)] @ np.asarray(v, float) / length if length else np.zeros(len(unit.get(len(v), ())))
                found.append((length, np.arccos(np.clip(cosines, -1, 1))))
            yield pd.DataFrame(found, columns=["length", "angles"])

    return rows.withColumn("_m", measure("vector")).select(*rows.columns, "_m.length", "_m.angles")


def bounds(left: pd.DataFrame, right: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Least and largest inner product that the angles allow for every pair, with room for rounding."""
    sizes = left.length.to_numpy()[:, None] * right.length.to_numpy()
    near, far = np.zeros(sizes.shape), np.full(sizes.shape, np.pi)
    for a, b in zip(np.stack(left.angles).T, np.stack(right.angles).T):
        near = np.maximum(near, np.abs(a[:, None] - b))
        both = a[:, None] + b
        far = np.minimum(far, np.minimum(both, 2 * np.pi - both))
    room = 1 + sizes * 1e-6
    return sizes * np.cos(np.maximum(far, near)) - room, sizes * np.cos(near) + room


def _by_width(anchors: pd.DataFrame, rows: pd.DataFrame) -> Iterator[tuple[pd.DataFrame, pd.DataFrame]]:
    """Anchors and rows of the same width, some anchors at a time."""
    widths = rows.vector.map(len)
    for width, own in anchors.groupby(anchors.vector.map(len)):
        same = rows[widths == width]
        for i in range(0, len(own) if len(same) else 0, ANCHORS):
            yield own[i : i + ANCHORS], same


def _score(anchor: np.ndarray, candidates: np.ndarray, may: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows = np.flatnonzero(may)
    return rows, products(anchor[None], candidates[rows])[0]


def _best(ids: np.ndarray, rows: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((rows, ids, -scores))[:k]


def _positives(k: int):
    """The k best rows of a block for each anchor of the same label."""

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, same in _by_width(anchors, rows):
            ids, numbers, vectors, asked = same.vec_id.to_numpy(), same["row"].to_numpy(), matrix(same.vector), matrix(own.vector)
            least, most = bounds(own, same)
            others = own["row"].to_numpy()[:, None] != numbers
            # The k-th largest of the sure scores is a score that the k best reach.
            sure = np.where(others, least, -np.inf)
            reached = np.partition(sure, -k, axis=1)[:, -k] if len(same) >= k else np.full(len(own), -np.inf)
            for i, anchor in enumerate(own["row"]):
                at, scores = _score(asked[i], vectors, others[i] & (most[i] >= reached[i]))
                best = _best(ids[at], numbers[at], scores, k)
                found.append(pd.DataFrame({"anchor": anchor, "positive": numbers[at[best]], "positive_id": ids[at[best]], "positive_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "positive", "positive_id", "positive_score"], dtype="int64")

    return run


def _negatives(k: int, low: int, high: int):
    """The k best rows of a block in the window of each anchor and positive, of another label."""

    def run(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        found = []
        for own, same in _by_width(anchors, rows):
            ids, numbers, vectors, asked = same.vec_id.to_numpy(), same["row"].to_numpy(), matrix(same.vector), matrix(own.vector)
            least, most = bounds(own, same)
            other = own.label.to_numpy()[:, None] != same.label.to_numpy()
            for i, (anchor, places, positives) in enumerate(zip(own["row"], own.places, own.scores)):
                positives = np.asarray(positives, np.int64)
                # Only a positive score leaves room between its lower and upper share.
                floor, ceiling = low * max(positives.min(), 0) / 100, high * max(positives.max(), 0) / 100
                at, scores = _score(asked[i], vectors, other[i] & (most[i] >= floor) & (least[i] <= ceiling))
                for place, positive in zip(places, positives):
                    fit = np.flatnonzero((100 * scores >= low * positive) & (100 * scores <= high * positive))
                    best = fit[_best(ids[at[fit]], numbers[at[fit]], scores[fit], k)]
                    found.append(pd.DataFrame({"anchor": anchor, "place": place, "negative": numbers[at[best]], "negative_id": ids[at[best]], "negative_score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame(columns=["anchor", "place", "negative", "negative_id", "negative_score"], dtype="int64")

    return run


def mine(rows: DataFrame, anchors: Column, positives: int, k: int, low: int, high: int) -> DataFrame:
    """For each anchor and each of its positives, the k best rows of other labels between two shares of its score.

    ``rows`` has vec_id, label (a whole number) and an array of whole numbers
    ``vector``; rows with a null in any of them take no part, and vectors of
    different widths are not compared. An anchor's positives are its
    ``positives`` best other rows of the same label. Negatives score between
    ``low`` and ``high`` percent of the positive. Scores are inner products, ties
    go to the smaller id, repeated rows count each. Columns: anchor_id,
    positive_id, rank, negative_id, positive_score, negative_score.
    """
    whole = rows.where("vec_id is not null and label is not null and vector is not null")
    whole = whole.select("vec_id", F.col("label").cast("long").alias("label"), "vector", anchors.alias("asks"))
    measured = keep(_with_angles(store_rows(whole, "labelled-vectors")), "vector-angles")
    asked, needed = measured.where("asks"), ["row", "vec_id", "label", "vector", "length", "angles"]
    every = lambda many: F.explode(F.sequence(F.lit(0), F.col(many) - 1))

    # Blocks hold rows of one label here, and rows of all labels below.
    same, blocks = deal(measured, ["label"], "block")
    groups, lots = deal(asked, ["label"], "lot")
    groups = groups.join(F.broadcast(blocks), "label").withColumn("block", every("blocks"))
    same = same.join(F.broadcast(lots), "label").withColumn("lot", every("lots"))
    sent = [*needed, "block", "lot"]
    schema = "anchor long, positive long, positive_id long, positive_score long"
    found = compare(groups.select(*sent), same.select(*sent), ["label", "block", "lot"], _positives(positives), schema)
    order = Window.partitionBy("anchor").orderBy(F.desc("positive_score"), "positive_id", "positive")
    chosen = keep(found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives), "positives")

    each = chosen.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("place", "positive_score"))).alias("p"))
    wanted = each.select("anchor", F.col("p.place").alias("places"), F.col("p.positive_score").alias("scores"))
    groups = asked.join(wanted, F.col("row") == F.col("anchor")).select(*needed, "places", "scores", F.lit(0).alias("all"))
    rest, blocks = deal(measured.select(*needed, F.lit(0).alias("all")), ["all"], "block")
    groups, lots = deal(groups, ["all"], "lot")
    groups = groups.join(F.broadcast(blocks), "all").withColumn("block", every("blocks")).drop("all", "blocks")
    rest = rest.join(F.broadcast(lots), "all").withColumn("lot", every("lots")).drop("all", "lots")
    schema = "anchor long, place int, negative long, negative_id long, negative_score long"
    found = compare(groups, rest, ["block", "lot"], _negatives(k, low, high), schema)
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("negative_score"), "negative_id", "negative")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    named = asked.select(F.col("row").alias("anchor"), F.col("vec_id").alias("anchor_id"))
    return (
        best.join(chosen, ["anchor", "place"])
        .join(named, "anchor")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
