"""Market reports over cities and contract types whose spellings are folded through maps, and over time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C


def city_names(villes: DataFrame, aliases: DataFrame) -> DataFrame:
    """(cle, ville): each known spelling, trimmed and lower-cased, with its city.

    Display names come before aliases; of several cities, the first in code
    point order counts.
    """
    known = villes.select(C.strip_lower("ville").alias("cle"), F.lit(0).alias("rang"), "ville")
    other = aliases.select(C.strip_lower("alias").alias("cle"), F.lit(1).alias("rang"), "ville")
    return known.unionByName(other).groupBy("cle").agg(F.min(F.struct("rang", "ville"))["ville"].alias("ville"))


def with_merged_city(silver: DataFrame, villes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Postings with ``ville_fusionnee``: the known city of the spelling, else the spelling with its case adjusted.

    Null where the posting names no city.
    """
    names = city_names(villes, aliases).withColumnRenamed("ville", "_connue")
    found = silver.join(names, C.strip_lower("ville") == names.cle, "left")
    merged = F.when(C.is_present("ville"), F.coalesce("_connue", C.city(F.col("ville"))))
    return found.withColumn("ville_fusionnee", merged).drop("cle", "_connue")


def merged_offers_by_city(silver: DataFrame, villes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Postings per merged city and profile, with those that the adjustment of case alone would count there."""
    placed = with_merged_city(silver, villes, aliases).where("ville_fusionnee is not null")
    return placed.groupBy(F.col("ville_fusionnee").alias("ville"), F.col("profil_normalise").alias("profil")).agg(
        F.count("*").alias("nb_offres"),
        F.count_if(C.is_remote("teletravail")).alias("nb_offres_remote"),
        F.count_if(C.city(placed.ville) == F.col("ville_fusionnee")).alias("nb_offres_casse"),
    )


def _median_pay() -> Column:
    return F.round(F.median(F.when(F.col("salaire_connu"), F.col("salaire_median_mad"))), 0)


def contract_types(silver: DataFrame, synonyms: DataFrame) -> DataFrame:
    """Postings, remote share and median pay per contract type, synonyms folded into the usual name."""
    usual = synonyms.groupBy(C.strip_lower("synonyme").alias("_nom")).agg(F.min(C.strip_lower("type_contrat")).alias("_usuel"))
    named = silver.withColumn("_type", F.nullif(C.strip_lower("type_contrat"), F.lit("")))
    return (
        named.join(usual, F.col("_type") == F.col("_nom"), "left")
        .groupBy(F.coalesce("_usuel", "_type").alias("type_contrat"))
        .agg(F.count("*").alias("nb_offres"), F.count_if(C.is_remote("teletravail")).alias("_remote"), _median_pay().alias("salaire_median"))
        .select("type_contrat", "nb_offres", C.exact_pct("_remote", "nb_offres", 1).alias("pct_remote"), "salaire_median")
    )


def region_cube(silver: DataFrame, villes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Volume, hiring companies, remote share and median pay for the country, regions and cities.

    Each level has a row for every profile and one for all of them (null).
    """
    regions = villes.groupBy(F.col("ville").alias("ville_fusionnee")).agg(F.min("region").alias("region"))
    placed = with_merged_city(silver, villes, aliases).drop("ville").join(regions, "ville_fusionnee", "left")
    rows = placed.select(
        "region", F.col("ville_fusionnee").alias("ville"), F.col("profil_normalise").alias("profil"),
        "entreprise", C.is_remote("teletravail").alias("remote"), "salaire_connu", "salaire_median_mad",
    )
    r, v, p = (F.col(c) for c in ("region", "ville", "profil"))
    level = F.when(F.grouping("ville") == 0, "ville").when(F.grouping("region") == 0, "region").otherwise("pays")
    return (
        rows.groupingSets([[p], [], [r, p], [r], [r, v, p], [r, v]], r, v, p)
        .agg(
            level.alias("niveau"),
            F.count("*").alias("nb_offres"),
            F.count_distinct(F.when(C.is_present("entreprise"), F.col("entreprise"))).alias("nb_entreprises"),
            F.count_if("remote").alias("_remote"),
            _median_pay().alias("salaire_median"),
        )
        .select("niveau", "region", "ville", "profil", "nb_offres", "nb_entreprises", C.exact_pct("_remote", "nb_offres", 1).alias("pct_remote"), "salaire_median")
    )


def _open_by_day(periods: DataFrame, key: str, name: str) -> DataFrame:
    """Distinct values of ``key`` open on each day, per profile.

    Overlapping periods of a value are first cut into disjoint ones, so that
    counting their begins and ends is enough; no row is repeated for each day.
    """
    longest = periods.where(C.is_present(key)).groupBy("profil", key, "debut").agg(F.max("fin").alias("fin"))
    own = Window.partitionBy("profil", key).orderBy("debut").rowsBetween(Window.unboundedPreceding, -1)
    pieces = longest.withColumn("debut", F.greatest("debut", F.date_add(F.max("fin").over(own), 1))).where("debut <= fin")
    edges = pieces.select("profil", F.explode(F.array(F.struct(F.col("debut").alias("jour"), F.lit(1).alias("n")), F.struct(F.date_add("fin", 1).alias("jour"), F.lit(-1).alias("n")))).alias("e"))
    changes = edges.groupBy("profil", "e.jour").agg(F.sum("e.n").alias("n"))
    # At most one row for each profile and day from here on.
    days = Window.partitionBy("profil").orderBy("jour")
    spans = changes.select("profil", "jour", F.sum("n").over(days).alias(name), F.date_sub(F.lead("jour").over(days), 1).alias("dernier"))
    return spans.where(F.col(name) > 0).select(F.explode(F.sequence("jour", "dernier")).alias("jour"), "profil", name)


def open_postings(silver: DataFrame) -> DataFrame:
    """Distinct postings and hiring companies open on each day from publication to expiry, per profile."""
    periods = silver.select(
        F.col("profil_normalise").alias("profil"), "id_offre", "entreprise",
        C.iso_date("date_publication").alias("debut"), C.iso_date("date_expiration").alias("fin"),
    ).where("debut <= fin")
    companies = _open_by_day(periods, "entreprise", "nb_entreprises")
    postings = _open_by_day(periods.withColumn("id", F.concat(F.lit("#"), "id_offre")), "id", "nb_offres")
    return postings.join(companies, ["jour", "profil"], "left").select("jour", "profil", "nb_offres", F.coalesce("nb_entreprises", F.lit(0)).alias("nb_entreprises"))


def salary_index(silver: DataFrame, base_year: str = "2023") -> DataFrame:
    """Offered pay per quarter for the mix of profiles and experience of the base year (100 = base year).

    Columns: profil (null over all profiles), trimestre, indice, nb_offres,
    couverture_pct (share of the base year's postings whose profile and band
    are also hired for in the quarter).
    """
    month = C.month_key("date_publication")
    cells = (
        silver.where(F.col("salaire_connu") & F.col("experience_min_ans").isNotNull())
        .where((F.col("profil_normalise") != config.DEFAULT_PROFILE) & (month != config.UNKNOWN_MONTH_KEY))
        .select(
            F.col("profil_normalise").alias("profil"),
            C.experience_band("experience_min_ans").alias("tranche"),
            F.substring(month, 1, 4).alias("annee"),
            F.concat(F.substring(month, 1, 4), F.lit("-Q"), F.ceil(F.substring(month, 6, 2).cast("int") / 3).cast("string")).alias("trimestre"),
            "salaire_median_mad",
        )
        .groupBy("profil", "tranche", "annee", "trimestre")
        .agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("salaire_median_mad").cast("decimal(20,4)")).alias("total"))
    )
    base = cells.where(F.col("annee") == base_year).groupBy("profil", "tranche").agg(F.sum("n").alias("w"), F.sum("total").alias("base"))
    pay = lambda total, n: F.col(total).cast("double") / F.col(n)
    # Levels: each profile, and all together.
    levels = lambda df: df.withColumn("niveau", F.explode(F.array("profil", F.lit(None).cast("string")))).drop("profil")
    everywhere = levels(base).groupBy(F.col("niveau").alias("_niveau")).agg(F.sum("w").alias("all_w"))
    matched = levels(cells.join(base, ["profil", "tranche"]))
    index = matched.groupBy("niveau", "trimestre").agg(
        (100 * F.sum(F.col("w") * pay("total", "n")) / F.sum(F.col("w") * pay("base", "w"))).alias("indice"),
        F.sum("n").alias("nb_offres"),
        F.sum("w").alias("_w"),
    )
    return index.join(everywhere, F.col("niveau").eqNullSafe(F.col("_niveau"))).select(
        F.col("niveau").alias("profil"), "trimestre", "indice", "nb_offres", (100 * F.col("_w") / F.col("all_w")).alias("couverture_pct")
    )
