"""Connected components of an undirected graph given as an edge DataFrame.

Min-label propagation with pointer jumping: every node starts labelled with
itself; each round a node takes the smallest label among itself and its
neighbours, then jumps to its label's label. Labels only decrease, and the
loop ends when a round changes nothing, leaving each node labelled with the
smallest node of its component. Each round is a few joins and aggregations;
its result is checkpointed to the shared checkpoint folder so lineage stays
short and a lost executor only recomputes the current round. Hub nodes
(a label shared by a large component) are skewed join keys that adaptive
execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.session import checkpoint_dir


def star_edges(members: DataFrame, group_col: str, node_col: str) -> DataFrame:
    """Link every node of a group to the group's smallest node, instead of all pairs.

    Input: (group, node) rows. Output: distinct (src, dst) edges with src != dst.
    """
    pairs = members.select(F.col(group_col).alias("g"), F.col(node_col).alias("n")).distinct()
    mins = pairs.groupBy("g").agg(F.min("n").alias("m"))
    return pairs.join(mins, "g").where(F.col("n") != F.col("m")).select(
        F.col("n").alias("src"), F.col("m").alias("dst")
    ).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of ``edges`` (src, dst); label = smallest node of its component."""
    spark = edges.sparkSession
    checkpoint_dir(spark)
    both = (
        edges.select("src", "dst")
        .unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
        .checkpoint()
    )
    labels = both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")).checkpoint()
    while True:
        offers = (
            both.join(labels.withColumnRenamed("node", "dst"), "dst")
            .groupBy(F.col("src").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offers, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = (
            stepped.alias("a")
            .join(stepped.alias("b"), F.col("a.label") == F.col("b.node"))
            .select(F.col("a.node").alias("node"), F.least("a.label", "b.label").alias("label"))
            .checkpoint()
        )
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(
            F.col("label") != F.col("old")
        )
        labels = jumped
        if changed.isEmpty():
            return labels
