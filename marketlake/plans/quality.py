"""Data-quality and deduplication jobs over raw posting records.

Row identity checks (verbatim repeats) group on a SHA-256 digest of the whole
record's JSON form instead of on the record itself: equal records have equal
digests, and only 32 bytes per row cross the network instead of the full
description text. Aggregations combine map-side, so a record repeated many
times is counted inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C
from marketlake.operators.components import connected_components, star_edges
from marketlake.sources.bronze import JSON_OPTIONS
from marketlake.sources.tables import RECORD_COLUMNS


def record_digest(columns=RECORD_COLUMNS) -> Column:
    """SHA-256 of the record's JSON form: nulls explicit, lists element by element."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in columns]), JSON_OPTIONS), 256)


def exact_duplicate_rows(postings: DataFrame) -> DataFrame:
    """Groups of records equal in every column, with their copy count."""
    return (
        postings.groupBy(record_digest().alias("_d"))
        .agg(
            F.count(F.lit(1)).alias("nb_copies"),
            F.first("id_offre").alias("id_offre"),
            F.first("fichier_source").alias("fichier_source"),
            F.first("recu_le").alias("recu_le"),
        )
        .where(F.col("nb_copies") > 1)
        .select("id_offre", "fichier_source", "recu_le", "nb_copies")
    )


def latest_versions(postings: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """The latest received version of each posting id (ties: greater file name).

    A max-by aggregation rather than a window: each task keeps only its best
    version per id before the shuffle, so an id delivered very many times
    does not concentrate its rows in one task.
    """
    return (
        postings.groupBy("id_offre")
        .agg(F.max_by(F.struct(*[F.col(c) for c in columns]), F.struct("recu_le", "fichier_source")).alias("_v"))
        .select(*[F.col("_v")[c].alias(c) for c in columns])
    )


def _fingerprint(df: DataFrame) -> DataFrame:
    parts = {
        "entreprise_norm": C.strip_lower(F.col("entreprise")),
        "titre_norm": C.strip_lower(F.col("titre_poste")),
        "ville_norm": C.strip_lower(F.col("ville")),
    }
    out = df.withColumns(parts)
    has = C.is_present("entreprise_norm") & C.is_present("titre_norm") & C.is_present("ville_norm") & C.is_present(
        "date_publication"
    )
    return out.where(has)


FINGERPRINT = ("entreprise_norm", "titre_norm", "ville_norm", "date_publication")


def cross_source_reposts(postings: DataFrame) -> DataFrame:
    """Fingerprints (company, title, city, date) carried by at least two distinct ids.

    Ids and boards are gathered as sets, which each task reduces before the
    one shuffle, so repeated deliveries do not inflate the groups.
    """
    fp = _fingerprint(postings).select(*FINGERPRINT, "id_offre", C.source_key(F.col("source")).alias("sk"))
    return (
        fp.groupBy(*FINGERPRINT)
        .agg(F.collect_set("id_offre").alias("_ids"), F.collect_set("sk").alias("_boards"))
        .select(
            *FINGERPRINT,
            F.size("_ids").cast("long").alias("nb_ids"),
            F.size("_boards").cast("long").alias("nb_sources"),
            F.array_sort("_ids").alias("ids"),
        )
        .where(F.col("nb_ids") >= 2)
    )


def repost_clusters(postings: DataFrame, min_description: int = 200) -> DataFrame:
    """Clusters of ids linked by a shared fingerprint or an identical long description.

    Each group links its ids to the group's smallest id (a star, never all
    pairs); clusters are the connected components of those links.
    """
    fp = _fingerprint(postings).select(
        F.sha2(F.to_json(F.struct(*FINGERPRINT)), 256).alias("g"), "id_offre"
    )
    desc = postings.where(F.col("description").isNotNull() & (F.length("description") >= min_description)).select(
        F.concat(F.lit("d"), F.sha2(F.col("description"), 256)).alias("g"), "id_offre"
    )
    edges = star_edges(fp.unionByName(desc), "g", "id_offre")
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("taille_cluster"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("id_offre"), F.col("label").alias("cluster_id"), "taille_cluster"
    )


def _quality_flags(postings: DataFrame) -> DataFrame:
    pub = C.iso_date(F.col("date_publication"))
    exp = C.iso_date(F.col("date_expiration"))
    return postings.select(
        C.source_key(F.col("source")).alias("source_key"),
        C.is_blank(F.col("titre_poste")).alias("titre_absent"),
        pub.isNull().alias("date_invalide"),
        F.coalesce(exp < pub, F.lit(False)).alias("expiree_avant"),
        (~C.salary_columns(F.col("salaire_brut"))["salaire_connu"]).alias("salaire_inconnu"),
        (~C.is_present("ville")).alias("ville_absente"),
    )


def posting_quality_report(postings: DataFrame) -> DataFrame:
    """Per board key: rows and counts of each data-quality problem, repeats counted."""
    flags = _quality_flags(postings)
    counts = flags.groupBy("source_key").agg(
        F.count(F.lit(1)).alias("nb_offres"),
        F.count_if("titre_absent").alias("nb_titre_absent"),
        F.count_if("date_invalide").alias("nb_date_invalide"),
        F.count_if("expiree_avant").alias("nb_expiree_avant"),
        F.count_if("salaire_inconnu").alias("nb_salaire_inconnu"),
        F.count_if("ville_absente").alias("nb_ville_absente"),
    )
    repeats = (
        postings.groupBy(record_digest().alias("_d"), C.source_key(F.col("source")).alias("source_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy("source_key")
        .agg(F.sum(F.col("n") - 1).cast("long").alias("nb_doublons"))
    )
    return counts.join(repeats, "source_key", "left").select(
        "source_key",
        "nb_offres",
        "nb_titre_absent",
        "nb_date_invalide",
        "nb_expiree_avant",
        "nb_salaire_inconnu",
        "nb_ville_absente",
        F.coalesce("nb_doublons", F.lit(0)).cast("long").alias("nb_doublons"),
    )


def invalid_reasons(postings: DataFrame) -> Column:
    """Reasons a record cannot be used: 'date_invalide' and/or 'titre_absent' (empty when valid)."""
    return F.array_compact(
        F.array(
            F.when(C.iso_date(F.col("date_publication")).isNull(), F.lit("date_invalide")),
            F.when(C.is_blank(F.col("titre_poste")), F.lit("titre_absent")),
        )
    )


def split_valid(postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean records, quarantined records with a ``raisons`` array)."""
    tagged = postings.withColumn("raisons", invalid_reasons(postings))
    clean = tagged.where(F.size("raisons") == 0).drop("raisons")
    bad = tagged.where(F.size("raisons") > 0)
    return clean, bad


def quarantine_reasons(quarantined: DataFrame) -> DataFrame:
    """One row per quarantined record and reason."""
    return quarantined.select("id_offre", "fichier_source", "recu_le", F.explode("raisons").alias("raison"))


def expired_before_publication(postings: DataFrame) -> DataFrame:
    """Per board key: rows with two valid dates, those expiring before publication, and their share."""
    pub = C.iso_date(F.col("date_publication"))
    exp = C.iso_date(F.col("date_expiration"))
    both = pub.isNotNull() & exp.isNotNull()
    return (
        postings.groupBy(C.source_key(F.col("source")).alias("source_key"))
        .agg(
            F.count_if(both).alias("nb_dates_valides"),
            F.count_if(both & (exp < pub)).alias("nb_expiree_avant"),
        )
        .withColumn("pct_expiree_avant", C.exact_pct(F.col("nb_expiree_avant"), F.col("nb_dates_valides"), 1))
    )


def late_arrivals(postings: DataFrame, late_days: int = 30) -> DataFrame:
    """Per month key: rows with a valid date, rows received more than ``late_days`` late, largest delay."""
    pub = C.iso_date(F.col("date_publication"))
    delay = F.datediff(F.to_date(F.col("recu_le")), pub)
    return (
        postings.where(pub.isNotNull())
        .select(C.month_key(F.col("date_publication")).alias("month_key"), delay.alias("retard"))
        .groupBy("month_key")
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.count_if(F.col("retard") > late_days).alias("nb_tardives"),
            F.max("retard").cast("long").alias("retard_max_jours"),
        )
    )


def unclassified_titles(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent normalised titles left as the default profile."""
    return (
        silver.where(F.col("profil_normalise") == F.lit(config.DEFAULT_PROFILE))
        .groupBy("profil_source")
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .orderBy(F.desc("nb_offres"), F.asc_nulls_last("profil_source"))
        .limit(k)
    )


def unparsed_salary_texts(silver: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent non-null pay texts that yield no valid salary."""
    return (
        silver.where(F.col("salaire_brut").isNotNull() & ~F.col("salaire_connu"))
        .groupBy("salaire_brut")
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .orderBy(F.desc("nb_offres"), F.asc("salaire_brut"))
        .limit(k)
    )
