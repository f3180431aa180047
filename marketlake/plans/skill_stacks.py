"""Sets of skills that postings of a profile often ask for together."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C
from marketlake.session import run_folder

_SEPARATOR = "\t"  # between profile and skill in an item; no profile holds one


def skill_stacks(skills: DataFrame, smallest: int = 3, least_postings: int = 10, least_pct: float = 1.0) -> DataFrame:
    """Every set of ``smallest`` or more skills that enough postings of a profile have, whatever else they ask for.

    Enough are ``least_postings`` distinct ids and ``least_pct`` percent of the
    profile's ids. Columns: profil, competences (ascending), taille, nb_offres,
    pct_profil.

    FP-growth mines several profiles in one run, with items that name profile
    and skill, so sets never mix profiles. Profiles share a run only if their
    least counts are within a factor of two: a lower count than a profile needs
    would make it return far more sets.
    """
    spark = skills.sparkSession
    folder = run_folder(spark, "skill-stacks")
    found = F.collect_set(F.when(F.col("competence") != config.NO_SKILL, F.concat("profil", F.lit(_SEPARATOR), "competence")))
    skills.groupBy("profil", "id_offre").agg(found.alias("items")).write.parquet(f"{folder}/postings")
    postings = spark.read.parquet(f"{folder}/postings")
    # One row for each profile; there are fourteen.
    totals = {r.profil: r["count"] for r in postings.groupBy("profil").count().collect()}
    least = {p: max(least_postings, n * least_pct / 100) for p, n in totals.items()}
    runs: dict[int, list[str]] = {}
    for profile, count in least.items():
        runs.setdefault(int(count).bit_length(), []).append(profile)
    rare = spark.createDataFrame(list((p, totals[p], float(least[p])) for p in totals), "profil string, _total long, _least double")
    parts = []
    for profiles in runs.values():
        own = postings.where(F.col("profil").isin(profiles) & (F.size("items") >= smallest)).select("items")
        rows = own.count()
        lowest = min(least[p] for p in profiles)
        if rows >= lowest:
            # Half a posting less, so that no rounding loses a set that just reaches the count.
            parts.append(FPGrowth(itemsCol="items", minSupport=(lowest - 0.5) / rows).fit(own).freqItemsets)
    if not parts:
        parts = [spark.createDataFrame([], "items array<string>, freq long")]
    sets = reduce(DataFrame.unionByName, parts).where(F.size("items") >= smallest)
    named = sets.select(
        F.split_part(F.col("items")[0], F.lit(_SEPARATOR), F.lit(1)).alias("profil"),
        F.array_sort(F.transform("items", lambda i: F.substring_index(i, _SEPARATOR, -1))).alias("competences"),
        F.size("items").cast("long").alias("taille"),
        F.col("freq").alias("nb_offres"),
    )
    return (
        named.join(F.broadcast(rare), "profil")
        .where("nb_offres >= _least")
        .select("profil", "competences", "taille", "nb_offres", C.exact_pct("nb_offres", "_total", 2).alias("pct_profil"))
    )
