"""Market analyses over gold and silver.

Analyses that read a gold table take that table as a DataFrame, so they can
run on stored gold or on a freshly computed plan alike. Top-k reports sort
with explicit tie-breaks so that their output is deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C


def top_skills_overall(top_skills: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` (family, skill) groups with the most mentions summed over profiles."""
    return (
        top_skills.groupBy("famille", "competence")
        .agg(F.sum("nb_offres_mentionnent").cast("long").alias("total_mentions"))
        .orderBy(F.desc("total_mentions"), F.asc("famille"), F.asc("competence"))
        .limit(k)
    )


def top_skills_by_profile(top_skills: DataFrame, profiles=config.DATA_PROFILES, max_rank: int = 5) -> DataFrame:
    """Skills ranked within the first ``max_rank`` of each given profile, ties kept."""
    return top_skills.where(F.col("profil").isin(*profiles) & (F.col("rang_dans_profil") <= max_rank)).select(
        "profil", "competence", "nb_offres_mentionnent", "rang_dans_profil"
    )


def city_remote_share(offers_by_city: DataFrame, cities=config.MAIN_CITIES) -> DataFrame:
    """Volume and remote share of the main cities, spelled exactly."""
    return (
        offers_by_city.where(F.col("ville").isin(*cities))
        .groupBy("ville")
        .agg(
            F.sum("nb_offres").cast("long").alias("total_offres"),
            F.sum("nb_offres_remote").cast("long").alias("total_remote"),
        )
        .withColumn("pct_remote_global", C.exact_pct(F.col("total_remote"), F.col("total_offres"), 1))
    )


def city_comparison(
    offers_by_city: DataFrame, city: str = config.COMPARED_CITY, reference: str = config.REFERENCE_CITY
) -> DataFrame:
    """Per profile, postings in ``city`` and in ``reference`` and the first as a percentage of the second."""

    def volume(name: str):
        return F.coalesce(F.sum(F.when(F.col("ville") == F.lit(name), F.col("nb_offres"))), F.lit(0)).cast("long")

    return (
        offers_by_city.where(F.col("ville").isin(city, reference))
        .groupBy("profil")
        .agg(volume(city).alias("offres_tanger"), volume(reference).alias("offres_casa"))
        .where((F.col("offres_tanger") > 0) | (F.col("offres_casa") > 0))
        .withColumn("ratio_tanger_vs_casa_pct", C.exact_pct(F.col("offres_tanger"), F.col("offres_casa"), 1))
    )


def city_geo_volume(city_share: DataFrame, villes: DataFrame) -> DataFrame:
    """Main-city volumes with coordinates; cities absent from the dimension are dropped.

    Both sides are tiny (a handful of cities); the join strategy is left to
    the optimizer, whose broadcast threshold is a checked size bound.
    """
    return city_share.join(villes.select("ville", "lat", "lon"), "ville", "inner").select(
        "ville", "total_offres", "pct_remote_global", "lat", "lon"
    )


def national_salaries(salary_by_profile: DataFrame, min_known: int = 10) -> DataFrame:
    """Pay per classified profile with at least ``min_known`` known salaries."""
    return salary_by_profile.where(
        (F.col("profil") != F.lit(config.DEFAULT_PROFILE)) & (F.col("nb_offres_avec_salaire") >= min_known)
    ).select(
        "profil",
        F.col("nb_offres_avec_salaire").alias("echantillon"),
        F.col("salaire_median_mad").alias("mediane_nationale"),
        F.col("salaire_min_observe").alias("minimum_observe"),
        F.col("salaire_max_observe").alias("maximum_observe"),
    )


def salary_by_experience(silver: DataFrame) -> DataFrame:
    """Postings and median pay per experience band, on rows with both known."""
    kept = silver.where(F.col("salaire_connu") & F.col("experience_min_ans").isNotNull())
    return (
        kept.groupBy(C.experience_band(F.col("experience_min_ans")).alias("tranche_experience"))
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.round(F.median("salaire_median_mad"), 0).alias("salaire_median"),
        )
        .where(F.col("tranche_experience").isNotNull())
    )


def _experience_pay_rows(silver: DataFrame) -> DataFrame:
    return silver.where(
        F.col("salaire_connu")
        & F.col("experience_min_ans").isNotNull()
        & (F.col("profil_normalise") != F.lit(config.DEFAULT_PROFILE))
    ).select(
        F.col("profil_normalise").alias("profil"),
        F.col("experience_min_ans").cast("double").alias("x"),
        F.col("salaire_median_mad").alias("y"),
    )


def experience_salary_corr(silver: DataFrame, min_rows: int = 10) -> DataFrame:
    """Pearson correlation of minimum experience and pay per profile with more than ``min_rows`` rows."""
    stats = (
        _experience_pay_rows(silver)
        .groupBy("profil")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.covar_pop("x", "y").alias("cov"),
            F.var_pop("x").alias("vx"),
            F.var_pop("y").alias("vy"),
        )
        .where(F.col("n") > min_rows)
    )
    corr = F.when((F.col("vx") > 0) & (F.col("vy") > 0), F.col("cov") / F.sqrt(F.col("vx") * F.col("vy")))
    return stats.select("profil", F.round(corr, 3).alias("correlation_pearson"))


def salary_trend_fit(silver: DataFrame, min_rows: int = 10) -> DataFrame:
    """Least-squares line of pay on minimum experience per profile: slope (MAD per year) and intercept."""
    stats = (
        _experience_pay_rows(silver)
        .groupBy("profil")
        .agg(
            F.count(F.lit(1)).alias("nb_points"),
            F.covar_pop("x", "y").alias("cov"),
            F.var_pop("x").alias("vx"),
            F.avg("x").alias("mx"),
            F.avg("y").alias("my"),
        )
        .where(F.col("nb_points") > min_rows)
    )
    slope = F.when(F.col("vx") > 0, F.col("cov") / F.col("vx"))
    return stats.select(
        "profil",
        "nb_points",
        slope.alias("pente"),
        (F.col("my") - slope * F.col("mx")).alias("ordonnee"),
    )


def top_recruiters(recruiters: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies of the recruiter table with the most postings."""
    return (
        recruiters.orderBy(F.desc("nb_offres_publiees"), F.asc("entreprise"))
        .limit(k)
        .select("entreprise", "nb_offres_publiees", "salaire_moyen_propose")
    )


def local_competitors(
    silver: DataFrame, city: str = config.COMPARED_CITY, profiles=config.DATA_PROFILES, k: int = 5
) -> DataFrame:
    """The ``k`` companies posting the most ``profiles`` jobs in ``city``, with mean pay."""
    kept = silver.where(
        (C.city(F.col("ville")) == F.lit(city))
        & F.col("profil_normalise").isin(*profiles)
        & C.is_present("entreprise")
    )
    return (
        kept.groupBy("entreprise")
        .agg(
            F.count(F.lit(1)).alias("nb_offres_data"),
            C.decimal_mean(F.col("salaire_median_mad")).alias("salaire_moyen_concurrent"),
        )
        .orderBy(F.desc("nb_offres_data"), F.asc("entreprise"))
        .limit(k)
    )


def salary_distribution(silver: DataFrame, profiles=config.DISTRIBUTION_PROFILES) -> DataFrame:
    """Every known salary midpoint of the given profiles."""
    return silver.where(F.col("salaire_connu") & F.col("profil_normalise").isin(*profiles)).select(
        F.col("profil_normalise").alias("profil"), "salaire_median_mad"
    )


def salary_box_stats(distribution: DataFrame) -> DataFrame:
    """Box-plot figures per profile: quartiles, whiskers within 1.5 IQR and outlier count.

    Quartiles are exact aggregates per profile. The per-profile limits are a
    table with one row per profile (bounded by the title rules), joined back
    to the values to find the whiskers, so no profile's values are ever
    gathered in one place.
    """
    x = F.col("salaire_median_mad")
    quart = (
        distribution.groupBy("profil")
        .agg(
            F.count(F.lit(1)).alias("nb_valeurs"),
            F.percentile(x, [0.25, 0.5, 0.75]).alias("_q"),
        )
        .select(
            "profil",
            "nb_valeurs",
            F.col("_q")[0].alias("q1"),
            F.col("_q")[1].alias("mediane"),
            F.col("_q")[2].alias("q3"),
        )
        .withColumn("iqr", F.col("q3") - F.col("q1"))
        .withColumn("_lo", F.col("q1") - F.lit(1.5) * F.col("iqr"))
        .withColumn("_hi", F.col("q3") + F.lit(1.5) * F.col("iqr"))
    )
    limits = quart.select("profil", "_lo", "_hi")
    whiskers = (
        distribution.join(limits, "profil")
        .groupBy("profil")
        .agg(
            F.min(F.when(x >= F.col("_lo"), x)).alias("moustache_basse"),
            F.max(F.when(x <= F.col("_hi"), x)).alias("moustache_haute"),
            F.count_if((x < F.col("_lo")) | (x > F.col("_hi"))).alias("nb_aberrantes"),
        )
    )
    return quart.join(whiskers, "profil").select(
        "profil", "nb_valeurs", "q1", "mediane", "q3", "iqr", "moustache_basse", "moustache_haute", "nb_aberrantes"
    )


def profile_monthly_trend(monthly: DataFrame, profiles=config.DATA_PROFILES, from_year: str = "2023") -> DataFrame:
    """Monthly counts of the given profiles from ``from_year`` on (text comparison), labelled 'YYYY-MM'."""
    return monthly.where(F.col("profil").isin(*profiles) & (F.col("annee") >= F.lit(from_year))).select(
        F.concat(F.col("annee"), F.lit("-"), F.col("mois")).alias("date_mois"), "profil", "nb_offres"
    )


def remote_share_by_profile(silver: DataFrame) -> DataFrame:
    """Remote-friendly postings and their share per profile."""
    return (
        silver.groupBy(F.col("profil_normalise").alias("profil"))
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.count_if(C.is_remote(F.col("teletravail"))).alias("nb_remote"),
        )
        .withColumn("pct_remote", C.exact_pct(F.col("nb_remote"), F.col("nb_offres"), 1))
    )


def salary_by_city_profile(silver: DataFrame, min_known: int = 5) -> DataFrame:
    """Median pay per (city, profile) with at least ``min_known`` known salaries."""
    kept = silver.where(F.col("salaire_connu") & C.is_present("ville"))
    return (
        kept.groupBy(C.city(F.col("ville")).alias("ville"), F.col("profil_normalise").alias("profil"))
        .agg(
            F.count(F.lit(1)).alias("nb_salaires"),
            F.round(F.median("salaire_median_mad"), 0).alias("salaire_median"),
        )
        .where(F.col("nb_salaires") >= min_known)
    )


def unmatched_cities(postings: DataFrame, villes: DataFrame) -> DataFrame:
    """Case-normalised city spellings absent from the city dimension, with posting counts.

    Postings are counted per spelling first, so the anti join only sees one
    row per spelling whatever the data volume.
    """
    counts = (
        postings.where(C.is_present("ville"))
        .groupBy(C.city(F.col("ville")).alias("ville"))
        .agg(F.count(F.lit(1)).alias("nb_offres"))
    )
    return counts.join(villes.select("ville"), "ville", "left_anti")


def company_enrichment(postings: DataFrame, register: DataFrame) -> DataFrame:
    """Postings and companies per register sector and size, matched on normalised names.

    Postings are first counted per normalised name, so a company with a large
    share of the postings becomes one row before the join with the register.
    """
    name = C.strip_lower(F.col("entreprise"))
    per_name = (
        postings.select(F.when(name != F.lit(""), name).alias("nom"))
        .groupBy("nom")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    reg = (
        register.select(C.strip_lower(F.col("nom_entreprise")).alias("nom"), "secteur", "taille")
        .where(F.col("nom") != F.lit(""))
        .distinct()
        .withColumn("_in_register", F.lit(True))
    )
    joined = per_name.join(reg, "nom", "left").withColumn(
        "trouve", F.coalesce(F.col("_in_register"), F.lit(False))
    )
    return joined.groupBy("trouve", "secteur", "taille").agg(
        F.sum("n").cast("long").alias("nb_offres"),
        F.count_distinct("nom").alias("nb_entreprises"),
    )


def language_demand(silver: DataFrame) -> DataFrame:
    """Per required language: postings asking for it, those with a known salary, and their median pay.

    A posting listing a language twice counts once for it; postings without a
    language list are left out.
    """
    langs = silver.select(
        F.explode(F.array_distinct(F.filter("langue_requise", lambda x: x.isNotNull()))).alias("langue"),
        "salaire_connu",
        "salaire_median_mad",
    )
    return langs.groupBy("langue").agg(
        F.count(F.lit(1)).alias("nb_offres"),
        F.count_if("salaire_connu").alias("nb_salaires"),
        F.round(F.median(F.when(F.col("salaire_connu"), F.col("salaire_median_mad"))), 0).alias("salaire_median"),
    )


def contract_type_mix(silver: DataFrame) -> DataFrame:
    """Per contract type (trimmed, lower-cased): postings, remote share and median pay."""
    return (
        silver.select(
            C.strip_lower(F.col("type_contrat")).alias("type_contrat"),
            C.is_remote(F.col("teletravail")).alias("remote"),
            "salaire_connu",
            "salaire_median_mad",
        )
        .groupBy("type_contrat")
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.count_if("remote").alias("nb_remote"),
            F.round(F.median(F.when(F.col("salaire_connu"), F.col("salaire_median_mad"))), 0).alias("salaire_median"),
        )
        .withColumn("pct_remote", C.exact_pct(F.col("nb_remote"), F.col("nb_offres"), 1))
    )
