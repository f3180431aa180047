"""Comparing stored queries with all rows of a table, block by block."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import keep

ROWS = 4096  # rows of a block, on either side


def finite(vector: Column) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd), F.lit(False))


def on_grid(vector: Column, steps: int) -> Column:
    """Each component times ``steps``, rounded down to a whole number."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * steps))


def store_rows(table: DataFrame, name: str) -> DataFrame:
    """A stored copy whose column ``row`` tells every row apart, repeated ones too."""
    return keep(table.withColumn("row", F.monotonically_increasing_id()), name)


def deal(rows: DataFrame, keys: list[str], name: str) -> tuple[DataFrame, DataFrame]:
    """Rows with a block number ``name``, about ``ROWS`` to a block, and the number of blocks of each key."""
    # One row for each combination of keys.
    counts = rows.groupBy(*keys).agg(F.ceil(F.count("*") / ROWS).cast("int").alias(f"{name}s"))
    number = F.pmod(F.xxhash64("row"), F.col(f"{name}s")).cast("int").alias(name)
    return rows.join(F.broadcast(counts), keys).select(*rows.columns, number), counts


def compare(left: DataFrame, right: DataFrame, key: list[str], find: Callable, schema: str) -> DataFrame:
    """What ``find`` returns for the rows on both sides that share a key, both as pandas tables."""
    # New names of the same form keep columns of one stored table apart when both sides come from it.
    grouped = lambda table: table.toDF(*table.columns).groupBy(*key)
    return grouped(left).cogroup(grouped(right)).applyInPandas(find, schema)


def matrix(vectors: pd.Series) -> np.ndarray:
    """Whole-number vectors of one width as a matrix."""
    return np.stack([np.asarray(v, np.int64) for v in vectors])


def products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``left`` with every row of ``right``.

    Sums below 2**53 are exact in floating point too, which is much faster.
    Fails if a sum might not fit 64 bits.
    """
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * left.shape[1]
    if largest < 1 << 53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    if largest >= 1 << 63:
        raise OverflowError("components are too large for exact products")
    return left @ right.T
