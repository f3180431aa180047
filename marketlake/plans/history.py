"""How the terms of each posting changed over time."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TERMS = ("salaire_brut", "teletravail", "date_expiration")


def posting_history(postings: DataFrame) -> DataFrame:
    """Validity periods of each posting's pay, remote policy and expiry.

    Every receipt of an id is a version; of several rows received at once, the
    greatest by file and terms counts (null lowest). A version with unchanged
    terms extends the period before it. Columns: id_offre, version (from 1),
    the three terms, valide_de, and valide_a, which is null for the open period.
    """
    received = postings.groupBy("id_offre", "recu_le").agg(F.max(F.struct("fichier_source", *TERMS)).alias("_v"))
    in_order = Window.partitionBy("id_offre").orderBy("recu_le")
    terms = F.struct(*[F.col("_v")[c].alias(c) for c in TERMS])
    before = F.lag("_t").over(in_order)
    opened = (
        received.select("id_offre", "recu_le", terms.alias("_t"))
        .withColumn("_opens", before.isNull() | ~F.col("_t").eqNullSafe(before))
        .where("_opens")
    )
    return opened.select(
        "id_offre",
        F.row_number().over(in_order).cast("long").alias("version"),
        *[F.col("_t")[c].alias(c) for c in TERMS],
        F.col("recu_le").alias("valide_de"),
        F.lead("recu_le").over(in_order).alias("valide_a"),
    )


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The terms in force at a moment: one row for each posting received by then."""
    at = F.lit(moment).cast("timestamp_ntz")
    return history.where((F.col("valide_de") <= at) & (F.col("valide_a").isNull() | (F.col("valide_a") > at)))
