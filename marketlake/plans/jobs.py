"""Runnable jobs: each takes a session and the folder of input tables and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Jobs that write
tables put them in a new folder under the shared checkpoint folder
(``spark.checkpoint.dir``) unless a ``lake_root`` is given.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlake import config
from marketlake.functions import cleaning as C
from marketlake.operators import skills as S
from marketlake.plans import analyses as A
from marketlake.plans import companies as E
from marketlake.plans import feed_reports as FR
from marketlake.plans import gold as G
from marketlake.plans import history as H
from marketlake.plans import lake as L
from marketlake.plans import markets as K
from marketlake.plans import model as M
from marketlake.plans import profiles as P
from marketlake.plans import quality as Q
from marketlake.plans import silver as SV
from marketlake.plans import skill_reports as R
from marketlake.plans.skill_stacks import skill_stacks as mine_skill_stacks
from marketlake.session import run_folder, spread_rows
from marketlake.sources import bronze as B
from marketlake.sources import feeds
from marketlake.sources import versions as V
from marketlake.sources.tables import RECORD_COLUMNS, read_postings, read_table


def _postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_postings(spark, data_dir)


def _silver(spark: SparkSession, data_dir: str, keyed: bool = False) -> DataFrame:
    return SV.clean_postings(spread_rows(read_postings(spark, data_dir, keyed=keyed)))


def _skills(spark: SparkSession, data_dir: str, boundary: str = "word", extra: tuple[str, ...] = (), keep_key: bool = False):
    silver = _silver(spark, data_dir, keyed=True)
    ref = read_table(spark, data_dir, "referentiel")
    return SV.extract_skills(silver, ref, boundary=boundary, extra=extra, keep_key=keep_key)


def _lake(spark: SparkSession, name: str, lake_root: str | None) -> str:
    return lake_root or run_folder(spark, name)


# Cleaning ------------------------------------------------------------------


def classify_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every posting's title (last matching rule wins)."""
    return _silver(spark, data_dir).select("id_offre", "titre_poste", "profil_source", "profil_normalise")


def normalize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly MAD bounds, midpoint and validity of every posting's pay text."""
    return _silver(spark, data_dir).select(
        "id_offre", "salaire_brut", "salaire_min_mad", "salaire_max_mad", "salaire_connu", "salaire_median_mad"
    )


def normalize_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum and maximum years of every posting's experience text."""
    return _silver(spark, data_dir).select("id_offre", "experience_requise", "experience_min_ans", "experience_max_ans")


def normalize_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Case-normalised form of each raw city spelling, with its posting count."""
    return (
        _postings(spark, data_dir)
        .groupBy(F.col("ville").alias("ville_brute"))
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .select("ville_brute", C.city(F.col("ville_brute")).alias("ville"), "nb_offres")
    )


def remote_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote-friendliness of each remote-policy text, with its posting count."""
    return (
        _postings(spark, data_dir)
        .groupBy("teletravail")
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .select("teletravail", C.is_remote(F.col("teletravail")).alias("remote"), "nb_offres")
    )


def publication_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and month slices of each publication date text, with its posting count."""
    return (
        _postings(spark, data_dir)
        .groupBy("date_publication")
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .select(
            "date_publication",
            C.year_slice(F.col("date_publication")).alias("annee"),
            C.month_slice(F.col("date_publication")).alias("mois"),
            "nb_offres",
        )
    )


def experience_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings per band of minimum required experience."""
    return (
        _silver(spark, data_dir)
        .where(F.col("experience_min_ans").isNotNull())
        .groupBy(C.experience_band(F.col("experience_min_ans")).alias("tranche_experience"))
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .where(F.col("tranche_experience").isNotNull())
    )


def non_empty_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings whose company name is present (neither null nor empty)."""
    return _postings(spark, data_dir).where(C.is_present("entreprise")).select("id_offre", "fichier_source", "entreprise")


def title_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, postings left unclassified, and classified postings."""
    return (
        _silver(spark, data_dir)
        .agg(
            F.count(F.lit(1)).alias("nb_offres"),
            F.count_if(F.col("profil_normalise") == F.lit(config.DEFAULT_PROFILE)).alias("nb_autre_it"),
        )
        .withColumn("nb_classees", F.col("nb_offres") - F.col("nb_autre_it"))
    )


def salary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, postings with a valid salary, and their share."""
    return (
        _silver(spark, data_dir)
        .agg(F.count(F.lit(1)).alias("nb_offres"), F.count_if("salaire_connu").alias("nb_salaire_connu"))
        .withColumn("pct_salaire_connu", C.exact_pct(F.col("nb_salaire_connu"), F.col("nb_offres"), 1))
    )


# Skills --------------------------------------------------------------------


def skill_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lower-cased alias with the skill and family it resolves to."""
    return S.skill_dictionary(read_table(spark, data_dir, "referentiel"))


def dictionary_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aliases defined more than once and the definition kept."""
    return S.dictionary_conflicts(read_table(spark, data_dir, "referentiel"))


def extract_skills(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the skill rows of every posting (whole-word matching), with placeholder rows, and return them."""
    return L.replace_table(_skills(spark, data_dir), _lake(spark, "skills", lake_root), L.SKILLS)


def extract_skills_lookaround(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill rows with edge-neutral boundaries, so 'c#', 'c++' and '.net' match when bare."""
    return _skills(spark, data_dir, boundary="lookaround")


def extract_skills_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skills found in each shared document's whole text."""
    docs = spread_rows(read_table(spark, data_dir, "documents"))
    return R.document_skills(docs, read_table(spark, data_dir, "referentiel"))


def skill_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Skill rows, postings with a detected skill, postings read."""
    return R.skill_coverage(_skills(spark, data_dir), _postings(spark, data_dir))


def skill_demand_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per (city, skill)."""
    return R.skill_demand_by_city(_skills(spark, data_dir))


def skill_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per (year, month, skill)."""
    return R.skill_monthly_trend(_skills(spark, data_dir))


def skill_salary_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay with each skill against the overall median."""
    skills = _skills(spark, data_dir, extra=("salaire_connu", "salaire_median_mad"))
    return R.skill_salary_premium(skills, _silver(spark, data_dir))


def skill_trend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per skill and month: distinct postings against the previous month."""
    return R.skill_trend_growth(_skills(spark, data_dir))


def skill_pair_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per pair of skills found together."""
    return R.skill_pair_cooccurrence(_skills(spark, data_dir, keep_key=True))


def skill_stacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more skills that postings of a profile often ask for together."""
    return mine_skill_stacks(_skills(spark, data_dir))


def approx_skill_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct postings per skill."""
    return R.approx_skill_reach(_skills(spark, data_dir))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated pay quartiles per profile."""
    return R.approx_salary_quantiles(_silver(spark, data_dir))


def approx_distinct_companies_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct hiring companies per publication month."""
    return R.approx_distinct_companies_by_month(_postings(spark, data_dir))


# Gold ----------------------------------------------------------------------


def _gold(spark: SparkSession, name: str, table: DataFrame, lake_root: str | None) -> DataFrame:
    """Write one gold table, replacing its previous version, and read it back."""
    return L.replace_table(table, _lake(spark, "gold", lake_root), name)


def gold_top_skills(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Skills ranked within each profile by distinct postings, with their share of all postings."""
    return _gold(spark, "top_competences", G.top_skills(_skills(spark, data_dir), _postings(spark, data_dir)), lake_root)


def gold_salary_by_profile(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Pay summary per profile."""
    return _gold(spark, "salaires_par_profil", G.salary_by_profile(_silver(spark, data_dir)), lake_root)


def gold_offers_by_city(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Postings and remote-friendly postings per city and profile."""
    return _gold(spark, "offres_par_ville", G.offers_by_city(_silver(spark, data_dir)), lake_root)


def gold_top_recruiters(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """The hundred companies with the most postings."""
    return _gold(spark, "entreprises_recruteurs", G.top_recruiters(_silver(spark, data_dir)), lake_root)


def gold_monthly_trends(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Postings and mean pay per publication year, month and profile."""
    return _gold(spark, "tendances_mensuelles", G.monthly_trends(_silver(spark, data_dir)), lake_root)


# Analyses ------------------------------------------------------------------


def top_skills_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty skills with the most mentions summed over profiles."""
    return A.top_skills_overall(G.top_skills(_skills(spark, data_dir), _postings(spark, data_dir)))


def top_skills_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-five-ranked skills (ties kept) of the three data profiles."""
    return A.top_skills_by_profile(G.top_skills(_skills(spark, data_dir), _postings(spark, data_dir)))


def city_remote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting volume and remote share of the five main cities."""
    return A.city_remote_share(G.offers_by_city(_silver(spark, data_dir)))


def city_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tanger against Casablanca per profile, with Tanger's volume as a percentage."""
    return A.city_comparison(G.offers_by_city(_silver(spark, data_dir)))


def city_geo_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main-city volumes with coordinates from the city dimension, for mapping."""
    return A.city_geo_volume(city_remote_share(spark, data_dir), read_table(spark, data_dir, "villes"))


def national_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay per classified profile with at least ten known salaries."""
    return A.national_salaries(G.salary_by_profile(_silver(spark, data_dir)))


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and median pay per experience band."""
    return A.salary_by_experience(_silver(spark, data_dir))


def experience_salary_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of minimum experience and pay per profile."""
    return A.experience_salary_corr(_silver(spark, data_dir))


def salary_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope and intercept of pay on experience per profile."""
    return A.salary_trend_fit(_silver(spark, data_dir))


def top_recruiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten companies with the most postings and their mean pay."""
    return A.top_recruiters(G.top_recruiters(_silver(spark, data_dir)))


def local_competitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five companies posting the most data jobs in Tanger."""
    return A.local_competitors(_silver(spark, data_dir))


def salary_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every known pay midpoint of five key profiles."""
    return A.salary_distribution(_silver(spark, data_dir))


def salary_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures (quartiles, whiskers, outliers) of five key profiles' pay."""
    return A.salary_box_stats(salary_distribution(spark, data_dir))


def profile_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly posting counts of the data profiles from 2023 on."""
    return A.profile_monthly_trend(G.monthly_trends(_silver(spark, data_dir)))


def remote_share_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remote-friendly postings and their share per profile."""
    return A.remote_share_by_profile(_silver(spark, data_dir))


def salary_by_city_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median pay per city and profile with at least five known salaries."""
    return A.salary_by_city_profile(_silver(spark, data_dir))


def unmatched_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """City spellings absent from the city dimension, with posting counts."""
    return A.unmatched_cities(_postings(spark, data_dir), read_table(spark, data_dir, "villes"))


def company_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and companies per register sector and size."""
    return A.company_enrichment(_postings(spark, data_dir), read_table(spark, data_dir, "entreprises"))


def language_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and median pay per required language."""
    return A.language_demand(_silver(spark, data_dir))


def contract_type_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, remote share and median pay per contract type."""
    return A.contract_type_mix(_silver(spark, data_dir))


def contract_type_synonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, remote share and median pay per contract type, synonyms folded."""
    return K.contract_types(_silver(spark, data_dir), read_table(spark, data_dir, "synonymes_contrat"))


def city_alias_merge(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the city table with spellings merged, and the three city reports made from it; return the first."""
    root = f"{_lake(spark, 'cities', lake_root)}/gold_villes_fusionnees"
    villes = read_table(spark, data_dir, "villes")
    merged = K.merged_offers_by_city(_silver(spark, data_dir), villes, read_table(spark, data_dir, "alias_villes"))
    L.write_table(merged, f"{root}/offres_par_ville_fusionnee")
    stored = spark.read.parquet(f"{root}/offres_par_ville_fusionnee")
    share = A.city_remote_share(stored)
    L.write_table(share, f"{root}/city_remote_share")
    L.write_table(A.city_comparison(stored), f"{root}/city_comparison")
    L.write_table(A.city_geo_volume(share, villes), f"{root}/city_geo_volume")
    return stored


def region_market_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, companies, remote share and median pay by region, city and profile, with subtotals."""
    return K.region_cube(_silver(spark, data_dir), read_table(spark, data_dir, "villes"), read_table(spark, data_dir, "alias_villes"))


def open_postings_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and companies open on each day, per profile."""
    return K.open_postings(_silver(spark, data_dir))


def salary_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pay per quarter for an unchanging mix of profiles and experience, per profile and overall."""
    return K.salary_index(_silver(spark, data_dir))


def hiring_waves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spells of each company's postings without a long pause."""
    return E.hiring_waves(_silver(spark, data_dir))


def hiring_reach_spans(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Store a sketch of hiring companies per month and profile; estimate their number over longer spans from it."""
    return E.companies_over_spans(L.replace_table(E.monthly_companies(_silver(spark, data_dir)), _lake(spark, "reach", lake_root), "entreprises_par_mois"))


def company_name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """The register's name for every recruiter account, allowing for typing errors."""
    return E.match_names(read_table(spark, data_dir, "comptes_recruteurs"), read_table(spark, data_dir, "entreprises"))


def posting_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity periods of each posting's pay, remote policy and expiry."""
    return H.posting_history(_postings(spark, data_dir))


# Quality -------------------------------------------------------------------


def posting_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality problem counts per board."""
    return Q.posting_quality_report(_postings(spark, data_dir))


def latest_posting_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest received version of each posting id."""
    return Q.latest_versions(_postings(spark, data_dir))


def exact_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records repeated verbatim, with their copy counts."""
    return Q.exact_duplicate_rows(_postings(spark, data_dir))


def cross_source_reposts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings published under several ids, by company, title, city and date."""
    return Q.cross_source_reposts(_postings(spark, data_dir))


def repost_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clusters of ids that are the same job (shared fingerprint or long description)."""
    return Q.repost_clusters(_postings(spark, data_dir))


def expired_before_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per board, postings that expire before they are published."""
    return Q.expired_before_publication(_postings(spark, data_dir))


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per publication month, how late records arrive."""
    return Q.late_arrivals(_postings(spark, data_dir))


def unclassified_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent titles left unclassified."""
    return Q.unclassified_titles(_silver(spark, data_dir))


def unparsed_salary_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent pay texts that yield no valid salary."""
    return Q.unparsed_salary_texts(_silver(spark, data_dir))


def quarantine_invalid_postings(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write clean and quarantined records; return one row per quarantined record and reason."""
    root = _lake(spark, "quarantine", lake_root)
    clean, bad = Q.split_valid(_postings(spark, data_dir))
    L.write_table(clean, f"{root}/offres_valides")
    L.write_table(bad, f"{root}/offres_quarantaine")
    return Q.quarantine_reasons(spark.read.parquet(f"{root}/offres_quarantaine"))


# Bronze --------------------------------------------------------------------


def feed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per posting of every landable feed delivery."""
    return feeds.scan(read_table(spark, data_dir, "flux"))


def feed_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fields that feed postings carry per month of receipt, with their JSON types."""
    return FR.field_drift(read_table(spark, data_dir, "flux"))


def silver_extra_fields(
    spark: SparkSession, data_dir: str, further: StructType = StructType().add("salaire_devise", "string"), lake_root: str | None = None
) -> DataFrame:
    """Write silver postings of the feed with further fields that the caller declares, and return them."""
    rows = feeds.scan(spread_rows(read_table(spark, data_dir, "flux")), further)
    return L.replace_table(SV.with_derived(rows), _lake(spark, "feed-silver", lake_root), "offres_flux")


def feed_quarantine(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the deliveries that cannot be landed to a quarantine table and return it."""
    root = _lake(spark, "feed-quarantine", lake_root)
    L.write_table(feeds.quarantine(read_table(spark, data_dir, "flux")), f"{root}/quarantine_flux")
    return spark.read.parquet(f"{root}/quarantine_flux")


def bronze_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each record's bronze board and month keys."""
    return B.with_partition_keys(_postings(spark, data_dir)).select(
        "id_offre", "fichier_source", "source", "date_publication", "source_key", "month_key"
    )


def bronze_roundtrip(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write posting records to bronze JSON Lines and read them back."""
    root = _lake(spark, "bronze", lake_root)
    B.write_bronze(B.records_from_rows(_postings(spark, data_dir)), f"{root}/bronze")
    return B.read_folder(spark, f"{root}/bronze")


def bronze_manifest(
    spark: SparkSession, data_dir: str, lake_root: str | None = None, run_time: dt.datetime | None = None
) -> DataFrame:
    """Land posting records and return the manifest written beside bronze."""
    root = _lake(spark, "bronze", lake_root)
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    L.land_existing(spark, _postings(spark, data_dir), root, run_time)
    return B.read_manifest(spark, root)


def bronze_consolidate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed records and feed postings in one table, matched by field name."""
    return B.consolidate(_postings(spark, data_dir), read_table(spark, data_dir, "flux"))


def ingestion_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings landed per board key and in total, with partitions."""
    return B.ingestion_stats(read_table(spark, data_dir, "flux"))


def bronze_ingest(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Land the feed into bronze (touched partitions replaced) with manifest and quarantine."""
    root = _lake(spark, "bronze", lake_root)
    return B.land_feeds(spark, read_table(spark, data_dir, "flux"), root)


# Lake ----------------------------------------------------------------------


def silver_build(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write silver postings and skills from all posting records; return stored silver postings."""
    root = _lake(spark, "lake", lake_root)
    return L.build_silver(spark, _postings(spark, data_dir), read_table(spark, data_dir, "referentiel"), root)


def silver_roundtrip(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write silver postings as Parquet and read them back."""
    return L.replace_table(SV.silver_postings(_postings(spark, data_dir)), _lake(spark, "lake", lake_root), L.POSTINGS)


def gold_build(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write silver, then the five gold tables; return the gold row counts."""
    root = _lake(spark, "lake", lake_root)
    silver_build(spark, data_dir, root)
    return L.build_gold(spark, root)


def gold_roundtrip(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Write the five gold tables and return their row counts read back."""
    return gold_build(spark, data_dir, lake_root)


def end_to_end_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Bronze from the landed records, then land the feed and rebuild silver and gold."""
    root = _lake(spark, "lake", lake_root)
    L.land_existing(spark, _postings(spark, data_dir), root)
    return L.refresh(spark, read_table(spark, data_dir, "flux"), read_table(spark, data_dir, "referentiel"), root)


def incremental_refresh(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Like end_to_end_refresh, but silver is kept by board and month and only touched partitions are redone."""
    root = _lake(spark, "lake", lake_root)
    ref = read_table(spark, data_dir, "referentiel")
    L.land_existing(spark, _postings(spark, data_dir), root)
    L.silver_by_month(spark, ref, root)
    return L.refresh_incremental(spark, read_table(spark, data_dir, "flux"), ref, root)


def lake_versions(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Publish a lake built from the landed records, then one refreshed with the feed; list both versions."""
    root = _lake(spark, "lake", lake_root)
    ref = read_table(spark, data_dir, "referentiel")
    L.start(spark, _postings(spark, data_dir), ref, root)
    try:
        L.refresh(spark, read_table(spark, data_dir, "flux"), ref, root)
    except B.NothingLanded:
        pass  # the first version stays the current one
    return V.history(spark, root).where(F.col("table_name").isin(B.BRONZE, *L.DERIVED_TABLES))


def silver_upsert(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Silver from the landed records, then merge the feed's postings by id (latest version wins)."""
    root = _lake(spark, "lake", lake_root)
    ref = read_table(spark, data_dir, "referentiel")
    L.build_silver(spark, _postings(spark, data_dir).select(*RECORD_COLUMNS), ref, root)
    return L.upsert_silver(spark, read_table(spark, data_dir, "flux"), ref, root)


def withdraw_postings(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Fill a lake from the landed records, then remove the postings whose withdrawal was requested from all its tables."""
    root = _lake(spark, "lake", lake_root)
    ref = read_table(spark, data_dir, "referentiel")
    L.start(spark, _postings(spark, data_dir), ref, root)
    return L.withdraw(spark, read_table(spark, data_dir, "retraits"), ref, root)


def market_report(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Build silver and gold, run every market analysis, write each result; return their row counts."""
    root = _lake(spark, "report", lake_root)
    silver_build(spark, data_dir, root)
    L.build_gold(spark, root)
    found = V.parts(spark, root)
    gold = {name: V.read(spark, root, name, found) for name in config.GOLD_TABLES}
    silver = V.read(spark, root, L.POSTINGS, found)
    villes = read_table(spark, data_dir, "villes")
    share = A.city_remote_share(gold["offres_par_ville"])
    distribution = A.salary_distribution(silver)
    reports = {
        "top_skills_overall": A.top_skills_overall(gold["top_competences"]),
        "top_skills_by_profile": A.top_skills_by_profile(gold["top_competences"]),
        "city_remote_share": share,
        "city_comparison": A.city_comparison(gold["offres_par_ville"]),
        "national_salaries": A.national_salaries(gold["salaires_par_profil"]),
        "salary_by_experience": A.salary_by_experience(silver),
        "experience_salary_corr": A.experience_salary_corr(silver),
        "top_recruiters": A.top_recruiters(gold["entreprises_recruteurs"]),
        "local_competitors": A.local_competitors(silver),
        "salary_distribution": distribution,
        "salary_box_stats": A.salary_box_stats(distribution),
        "profile_monthly_trend": A.profile_monthly_trend(gold["tendances_mensuelles"]),
        "city_geo_volume": A.city_geo_volume(share, villes),
    }
    paths = {}
    for name, df in reports.items():
        paths[name] = f"{root}/report/{name}"
        L.write_table(df, paths[name])
    return L.table_counts(spark, paths)


# Model ---------------------------------------------------------------------


def salary_estimate_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the pay model on known salaries and estimate pay for postings without one."""
    features = M.posting_features(_silver(spark, data_dir, keyed=True), read_table(spark, data_dir, "referentiel"))
    root = run_folder(spark, "model")
    L.write_table(features, f"{root}/features")
    stored = spark.read.parquet(f"{root}/features")
    model, _ = M.fit(stored)
    return M.estimate_unknown(model, stored)


def suggest_profiles(spark: SparkSession, data_dir: str, lake_root: str | None = None) -> DataFrame:
    """Suggest a profile for every posting from its texts; how often that is right is written beside."""
    vectors = B.store_records(P.word_vectors(_silver(spark, data_dir)))
    root = _lake(spark, "profiles", lake_root)
    suggested = L.replace_table(P.suggest(vectors, P.fit(vectors)), root, "profils_suggeres")
    L.replace_table(P.held_out_accuracy(suggested), root, "justesse_profils")
    return suggested
