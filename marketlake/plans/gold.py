"""Gold layer: the five aggregate tables built from silver.

Each function is a plain aggregation: partial aggregates are computed inside
each task and only per-group partial results cross the network, so a profile
or a company holding a large share of the rows costs no more than any other
group. Distinct counts are exact; medians are exact and hold each group's
distinct values, which are bounded because salaries are bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C
from marketlake.plans.silver import detected


def top_skills(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """``top_competences``: per (profile, family, skill) distinct postings, share and rank.

    The share's denominator is the number of distinct posting ids of all
    postings, mentioned or not, computed once as a scalar subquery.
    """
    total = postings.select(F.count_distinct("id_offre")).scalar()
    counts = (
        detected(skills)
        .groupBy("profil", "famille", "competence")
        .agg(F.count_distinct("id_offre").alias("nb_offres_mentionnent"))
    )
    rank_window = Window.partitionBy("profil").orderBy(F.desc("nb_offres_mentionnent"))
    return counts.select(
        "profil",
        "famille",
        "competence",
        "nb_offres_mentionnent",
        C.exact_pct(F.col("nb_offres_mentionnent"), total, 2).alias("pct_offres_total"),
        F.rank().over(rank_window).cast("long").alias("rang_dans_profil"),
    )


def salary_by_profile(silver: DataFrame, min_rows: int = 5) -> DataFrame:
    """``salaires_par_profil``: volume and pay figures per profile with at least ``min_rows`` rows."""
    known = F.col("salaire_connu")
    return (
        silver.groupBy(F.col("profil_normalise").alias("profil"))
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.count_if(known).alias("nb_offres_avec_salaire"),
            F.round(F.median(F.when(known, F.col("salaire_median_mad"))), 0).alias("salaire_median_mad"),
            C.decimal_mean(F.when(known, F.col("salaire_median_mad"))).alias("salaire_moyen_mad"),
            F.round(F.min(F.when(known, F.col("salaire_min_mad"))), 0).alias("salaire_min_observe"),
            F.round(F.max(F.when(known, F.col("salaire_max_mad"))), 0).alias("salaire_max_observe"),
        )
        .where(F.col("nb_offres") >= min_rows)
    )


def offers_by_city(silver: DataFrame) -> DataFrame:
    """``offres_par_ville``: postings and remote-friendly postings per city (case-normalised) and profile."""
    return (
        silver.where(C.is_present("ville"))
        .groupBy(C.city(F.col("ville")).alias("ville"), F.col("profil_normalise").alias("profil"))
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.count_if(C.is_remote(F.col("teletravail"))).alias("nb_offres_remote"),
        )
    )


def top_recruiters(silver: DataFrame, min_rows: int = 3, top: int = 100) -> DataFrame:
    """``entreprises_recruteurs``: the ``top`` companies by postings, with variety, pay and dates.

    The cut is a top-k (``TakeOrderedAndProject``): each task keeps its own
    best ``top`` groups, so the final sort handles at most tasks x ``top`` rows.
    """
    known = F.col("salaire_connu")
    return (
        silver.where(C.is_present("entreprise"))
        .groupBy("entreprise")
        .agg(
            F.count(F.lit(1)).alias("nb_offres_publiees"),
            F.count_distinct("profil_normalise").alias("nb_profils_differents"),
            C.decimal_mean(F.when(known, F.col("salaire_median_mad"))).alias("salaire_moyen_propose"),
            F.min("date_publication").alias("premiere_offre"),
            F.max("date_publication").alias("derniere_offre"),
        )
        .where(F.col("nb_offres_publiees") >= min_rows)
        .orderBy(F.desc("nb_offres_publiees"), F.asc("entreprise"))
        .limit(top)
    )


def monthly_trends(silver: DataFrame) -> DataFrame:
    """``tendances_mensuelles``: postings and mean pay per (year, month, profile) of the date text."""
    known = F.col("salaire_connu")
    return (
        silver.where(C.is_present("date_publication"))
        .groupBy(
            C.year_slice(F.col("date_publication")).alias("annee"),
            C.month_slice(F.col("date_publication")).alias("mois"),
            F.col("profil_normalise").alias("profil"),
        )
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            C.decimal_mean(F.when(known, F.col("salaire_median_mad"))).alias("salaire_moyen_mois"),
        )
    )


def build_all(silver: DataFrame, skills: DataFrame) -> dict[str, DataFrame]:
    """The five gold tables by name, in build order."""
    return dict(
        zip(
            config.GOLD_TABLES,
            (
                top_skills(skills, silver),
                salary_by_profile(silver),
                offers_by_city(silver),
                top_recruiters(silver),
                monthly_trends(silver),
            ),
        )
    )
