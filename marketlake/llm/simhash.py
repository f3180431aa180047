"""Near-duplicate documents by SimHash fingerprints at a small bit distance.

Distinct fingerprints are sorted into tiles by how many bits are set in each of
their four 16-bit words. Fingerprints within the radius differ by no more than
the radius in these counts taken together, so most pairs of tiles are skipped
and the others are compared in full with exclusive-or and bit counts. Links
between fingerprints become connected components; equal fingerprints are one
node, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product, repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketlake.llm.tables import keep, small_batches
from marketlake.operators.components import connected_components

SEED = 42
BLOCK = 2048  # fingerprints compared at once, on either side
_STRIDE = 1 << 15  # shingles whose bits are counted at once


def fingerprint(text: str | None, width: int) -> int:
    """64-bit SimHash of the text's word shingles; 0 without words.

    Words are split at ASCII white space and A-Z are lower-cased. A text with
    fewer words than a shingle has one shingle of them all.
    """
    words = text.encode("utf-8", "surrogatepass").lower().split() if text else []
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width)))) if len(words) >= width else [b" ".join(words)]
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), _STRIDE):
        part = hashes[i : i + _STRIDE].astype("<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(text: Column, width: int) -> Column:
    """The fingerprint of each text as a signed 64-bit number."""

    @F.pandas_udf("long")
    def made(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([fingerprint(t, width) for t in texts], dtype="int64")

    return made(text)


def _links(left: np.ndarray, right: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints within the radius into the same groups as all of their pairs."""
    roots: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := roots.get(x, x)) != x:
            roots[x] = x = roots.get(up, up)
        return x

    found = []
    for i in range(0, len(left), 256):
        near = np.bitwise_count(left[i : i + 256, None] ^ right[None, :]) <= radius
        for a, b in zip(*np.nonzero(near)):
            x, y = int(left[i + a]), int(right[b])
            if (p := root(x)) != (q := root(y)):
                roots[max(p, q)] = min(p, q)
                found.append((x, y))
    return found


def link(distinct: DataFrame, radius: int) -> DataFrame:
    """(src, dst) links between the values of a one-column table of distinct fingerprints.

    Every two values within ``radius`` bits end up connected, directly or
    through others; redundant links inside a pair of blocks are left out.
    """
    value = F.col(distinct.columns[0])
    counts = [F.bit_count(F.shiftright(value, 16 * i).bitwiseAND(F.lit(0xFFFF))).cast("int") for i in range(4)]
    tiled = distinct.select(value.alias("value"), F.struct(*(c.alias(f"w{i}") for i, c in enumerate(counts))).alias("tile"))
    # A tile for each combination of four counts from 0 to 16: never more than 17**4.
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    blocks = (
        tiled.join(F.broadcast(sizes), "tile")
        .groupBy("tile", F.pmod(F.xxhash64("value"), F.col("blocks")).alias("block"))
        .agg(F.collect_list("value").alias("values"))
    )
    # Of a tile and its neighbour, the one with the smaller counts looks for the other.
    steps = [s for s in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, s)) <= radius and s >= (0,) * 4]
    near = F.array(*(F.struct(*((F.col(f"tile.w{i}") + F.lit(d)).alias(f"w{i}") for i, d in enumerate(s))) for s in steps))
    seekers = blocks.select(
        F.col("tile").alias("own"), F.col("block").alias("own_block"), F.col("values").alias("left"), F.explode(near).alias("tile")
    )
    pairs = seekers.join(blocks, "tile").where("own != tile or own_block <= block").select("left", F.col("values").alias("right"))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [p for a, b in zip(batch.left, batch.right) for p in _links(np.asarray(a), np.asarray(b), radius)]
            yield pd.DataFrame(rows, columns=["src", "dst"], dtype="int64")

    return pairs.mapInPandas(compare, "src long, dst long")


def near_duplicates(documents: DataFrame, width: int, radius: int) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``documents`` (doc_id, text).

    Documents are linked if their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest doc_id that links lead to. Texts
    without words, null ones included, share fingerprint 0. A null doc_id is
    no candidate for the smallest.
    """
    small_batches(documents.sparkSession)
    own = keep(documents.select("doc_id", fingerprints(F.col("text"), width).alias("fingerprint")), "fingerprints")
    distinct = keep(own.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(link(distinct.select("fingerprint"), radius))
    members = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("label", "fingerprint").alias("label")
    )
    components = members.groupBy("label").agg(F.min("first").alias("component_id"))
    found = members.join(components, "label").select("fingerprint", "component_id")
    return own.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")
