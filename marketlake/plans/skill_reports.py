"""Reports over the skill table: coverage, demand by city and month, pay premium, pairs, estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C
from marketlake.operators import skills as S
from marketlake.plans.silver import detected
from marketlake.sources.tables import ROW_KEY


def skill_coverage(skills: DataFrame, postings: DataFrame) -> DataFrame:
    """Skill rows (placeholders included), postings with a detected skill, postings read."""
    nb_offres = postings.select(F.count(F.lit(1))).scalar()
    return skills.agg(
        F.count(F.lit(1)).alias("nb_lignes_competences"),
        F.count_distinct(F.when(F.col("competence") != F.lit(config.NO_SKILL), F.col("id_offre"))).alias(
            "nb_offres_avec_competence"
        ),
    ).select("nb_lignes_competences", "nb_offres_avec_competence", nb_offres.alias("nb_offres"))


def skill_demand_by_city(skills: DataFrame) -> DataFrame:
    """Distinct postings per (city, skill), cities with a present name only."""
    return (
        detected(skills)
        .where(C.is_present("ville"))
        .groupBy("ville", "competence")
        .agg(F.count_distinct("id_offre").alias("nb_offres"))
    )


def skill_monthly_trend(skills: DataFrame) -> DataFrame:
    """Distinct postings per (year, month, skill) of the publication date text."""
    return (
        detected(skills)
        .where(C.is_present("date_pub"))
        .groupBy("annee", "mois", "competence")
        .agg(F.count_distinct("id_offre").alias("nb_offres"))
    )


def skill_trend_growth(skills: DataFrame) -> DataFrame:
    """Per skill and publication month: distinct postings, the previous calendar month's, and the change.

    Months come from the month key of the publication date (first seven
    characters, unknown months left out). The previous month's count is 0
    when the skill has no posting then; the percentage change (1 place) is
    null in that case. Both sides of the month-to-previous-month join are
    already aggregated, one row per skill and month.
    """
    monthly = (
        detected(skills)
        .select("competence", "id_offre", C.month_key(F.col("date_pub")).alias("month_key"))
        .where(F.col("month_key") != F.lit(config.UNKNOWN_MONTH_KEY))
        .groupBy("competence", "month_key")
        .agg(F.count_distinct("id_offre").alias("nb_offres"))
    )
    prev_key = F.date_format(F.add_months(F.to_date(F.col("month_key"), "yyyy_MM"), -1), "yyyy_MM")
    previous = monthly.select(
        "competence", F.col("month_key").alias("_prev"), F.col("nb_offres").alias("nb_offres_mois_precedent")
    )
    return (
        monthly.withColumn("_prev", prev_key)
        .join(previous, ["competence", "_prev"], "left")
        .select(
            "competence",
            "month_key",
            "nb_offres",
            F.coalesce("nb_offres_mois_precedent", F.lit(0)).cast("long").alias("nb_offres_mois_precedent"),
        )
        .withColumn("variation", F.col("nb_offres") - F.col("nb_offres_mois_precedent"))
        .withColumn(
            "pct_variation",
            F.when(
                F.col("nb_offres_mois_precedent") > 0,
                F.round(F.lit(100.0) * F.col("variation") / F.col("nb_offres_mois_precedent"), 1),
            ),
        )
    )


def skill_salary_premium(skills_with_pay: DataFrame, silver: DataFrame, min_rows: int = 10) -> DataFrame:
    """Median pay of postings mentioning each skill against the median of all known salaries.

    ``skills_with_pay`` carries ``salaire_connu`` and ``salaire_median_mad`` on
    each skill row. The global median is one scalar subquery.
    """
    overall = silver.where(F.col("salaire_connu")).select(F.median("salaire_median_mad")).scalar()
    per_skill = (
        detected(skills_with_pay)
        .where(F.col("salaire_connu"))
        .groupBy("competence")
        .agg(F.count(F.lit(1)).alias("nb_offres"), F.median("salaire_median_mad").alias("_med"))
        .where(F.col("nb_offres") >= min_rows)
    )
    return per_skill.select(
        "competence",
        "nb_offres",
        F.round("_med", 0).alias("salaire_median_avec"),
        F.round(overall, 0).alias("salaire_median_global"),
        F.round(F.lit(100.0) * (F.col("_med") - overall) / overall, 1).alias("ecart_pct"),
    )


def skill_pair_cooccurrence(keyed_skills: DataFrame) -> DataFrame:
    """Distinct postings per unordered pair of skills found in the same input row.

    Pairs are formed inside each row from its own skill set, which is bounded
    by the dictionary size, then counted like any other key.
    """
    per_row = (
        detected(keyed_skills)
        .groupBy(*ROW_KEY, "id_offre")
        .agg(F.array_sort(F.collect_set("competence")).alias("s"))
        .where(F.size("s") > 1)
    )
    pairs = F.flatten(
        F.transform(
            "s",
            lambda a, i: F.transform(
                F.slice(F.col("s"), i + 2, F.size(F.col("s"))), lambda b: F.struct(a.alias("a"), b.alias("b"))
            ),
        )
    )
    return (
        per_row.select("id_offre", F.explode(pairs).alias("p"))
        .groupBy(F.col("p.a").alias("competence_a"), F.col("p.b").alias("competence_b"))
        .agg(F.count_distinct("id_offre").alias("nb_offres"))
    )


def document_skills(documents: DataFrame, referentiel: DataFrame) -> DataFrame:
    """Skills found in each document's whole text: one row per (doc_id, skill)."""
    patterns = S.alias_patterns(S.skill_dictionary(referentiel))
    docs = documents.where(C.is_present("text")).select("doc_id", "text")
    found = S.find_aliases(docs, ["doc_id"], F.lower(F.col("text")), patterns)
    return S.skills_per_key(found, ["doc_id"])


def approx_skill_reach(skills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct postings per skill (HyperLogLog++, relative error ``rsd``)."""
    return (
        detected(skills)
        .groupBy("competence")
        .agg(F.approx_count_distinct("id_offre", rsd).cast("double").alias("nb_offres_estime"))
    )


def approx_salary_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Estimated pay quartiles per profile (rank error at most n / ``accuracy``), exact counts."""
    x = F.col("salaire_median_mad")
    return (
        silver.where(F.col("salaire_connu"))
        .groupBy(F.col("profil_normalise").alias("profil"))
        .agg(
            F.count(F.lit(1)).alias("nb_salaires"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias("_q"),
        )
        .select(
            "profil",
            "nb_salaires",
            F.col("_q")[0].alias("q1_estime"),
            F.col("_q")[1].alias("mediane_estimee"),
            F.col("_q")[2].alias("q3_estimee"),
        )
    )


def approx_distinct_companies_by_month(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct company names (exact text) per publication month key."""
    mk = C.month_key(F.col("date_publication"))
    return (
        postings.where(C.is_present("entreprise"))
        .select(mk.alias("month_key"), "entreprise")
        .where(F.col("month_key") != F.lit(config.UNKNOWN_MONTH_KEY))
        .groupBy("month_key")
        .agg(F.approx_count_distinct("entreprise", rsd).cast("double").alias("nb_entreprises_estime"))
    )
