"""Storage jobs of the lake: silver and gold builds, refreshes and merges.

Every job writes new files and then publishes a version of the lake (see
``marketlake.sources.versions``), so readers never see a half-written table and
a job that fails leaves everything as it was. Jobs that derive one table from
another read the stored table back, which cuts the lineage: a lost executor
recomputes from the last written table, never from the raw feed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlake import config
from marketlake.plans import gold as G
from marketlake.plans import silver as SV
from marketlake.session import spread_rows
from marketlake.sources import bronze as B
from marketlake.sources import feeds
from marketlake.sources import versions as V
from marketlake.sources.files import read_feed_files, read_skill_dictionary
from marketlake.sources.tables import POSTING_COLUMNS, RECORD_COLUMNS

POSTINGS, SKILLS = config.SILVER_POSTINGS_TABLE, config.SILVER_SKILLS_TABLE
DERIVED_TABLES = (POSTINGS, SKILLS, *config.GOLD_TABLES)


def write_table(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("compression", "snappy").parquet(path)


def table_counts(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """(table_name, nb_lignes) of stored tables, in the given order."""
    parts = [
        spark.read.parquet(p).agg(F.count(F.lit(1)).alias("nb_lignes")).select(
            F.lit(name).alias("table_name"), "nb_lignes"
        )
        for name, p in paths.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def replace_table(df: DataFrame, lake_root: str, name: str) -> DataFrame:
    """Publish a version of the lake with this table replaced, and read it back."""
    written = V.write(df, lake_root, name, V.new_run())
    V.publish(df.sparkSession, lake_root, [written])
    return V.read(df.sparkSession, lake_root, name, [written])


def write_silver(
    spark: SparkSession, records: DataFrame, referentiel: DataFrame, lake_root: str, run: str, by_month: bool = False
) -> list[V.Part]:
    """Write silver postings, then the skill table computed from the stored postings; nothing is published.

    ``by_month`` stores both by board and month like bronze; ``records`` then
    needs the partition keys.
    """
    keys = V.PARTITION_COLS if by_month else ()
    # Coverage figures are gathered while the table is written, not by another pass.
    coverage = Observation()
    silver = SV.clean_postings(spread_rows(records.select(*RECORD_COLUMNS, *keys))).select(*SV.SILVER_COLUMNS, *keys).observe(
        coverage,
        F.count(F.lit(1)).alias("nb_offres"),
        F.count_if(F.col("profil_normalise") == F.lit(config.DEFAULT_PROFILE)).alias("nb_autre_it"),
        F.count_if("salaire_connu").alias("nb_salaire_connu"),
    )
    write = V.write_partitions if by_month else lambda *args: [V.write(*args)]
    postings = write(silver, lake_root, POSTINGS, run)
    metrics = V.write(spark.createDataFrame([coverage.get]), lake_root, "run_metrics", run)
    stored = spread_rows(V.read(spark, lake_root, POSTINGS, postings, keyed=True))
    skills = SV.extract_skills(stored, referentiel, extra=keys)
    return [*postings, *write(skills, lake_root, SKILLS, run), metrics]


def write_gold(spark: SparkSession, lake_root: str, silver: list[V.Part], run: str) -> list[V.Part]:
    """Write the five gold tables from stored silver; nothing is published."""
    postings = V.read(spark, lake_root, POSTINGS, silver).select(*SV.SILVER_COLUMNS)
    skills = V.read(spark, lake_root, SKILLS, silver).select(*SV.SKILL_COLUMNS)
    return [V.write(df, lake_root, name, run) for name, df in G.build_all(postings, skills).items()]


def build_silver(spark: SparkSession, records: DataFrame, referentiel: DataFrame, lake_root: str) -> DataFrame:
    """Replace silver postings and skills by those of ``records``; returns the stored postings.

    Fails when there is no input row.
    """
    if records.isEmpty():
        raise ValueError("no posting record to build silver from")
    written = write_silver(spark, records, referentiel, lake_root, V.new_run())
    V.publish(spark, lake_root, written)
    return V.read(spark, lake_root, POSTINGS, written)


def build_gold(spark: SparkSession, lake_root: str) -> DataFrame:
    """Replace the five gold tables by those of the stored silver; returns their row counts."""
    written = write_gold(spark, lake_root, V.parts(spark, lake_root), V.new_run())
    V.publish(spark, lake_root, written)
    return V.table_rows(spark, written, config.GOLD_TABLES)


def land_existing(spark: SparkSession, records: DataFrame, lake_root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Land already-received records (the ``offres`` layout) into bronze."""
    return B.land(spark, B.store_records(B.records_from_rows(spread_rows(records))), lake_root, run_time)


def refresh(
    spark: SparkSession,
    flux: DataFrame,
    referentiel: DataFrame,
    lake_root: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Land the feed into bronze, then rebuild silver and gold from all of bronze.

    All tables change together, in one version of the lake. Fails when no feed
    posting lands; the lake then stays as it was. Returns one row per derived
    table with its row count.
    """
    bronze, new = B.stage_feeds(spark, spread_rows(flux), lake_root, V.parts(spark, lake_root), run_time)
    if not new:
        raise B.NothingLanded("no posting could be landed from the feed")
    return _derive(spark, bronze, referentiel, lake_root)


def _derive(spark: SparkSession, bronze: list[V.Part], referentiel: DataFrame, lake_root: str) -> DataFrame:
    """Publish bronze with the silver and gold tables made from it; returns the derived tables' row counts."""
    run = V.new_run()
    silver = write_silver(spark, B.read_bronze(spark, lake_root, bronze), referentiel, lake_root, run)
    gold = write_gold(spark, lake_root, silver, run)
    V.publish(spark, lake_root, [*bronze, *silver, *gold])
    return V.table_rows(spark, silver + gold, DERIVED_TABLES)


def start(spark: SparkSession, records: DataFrame, referentiel: DataFrame, lake_root: str) -> DataFrame:
    """Fill a lake with already-received records and all tables made from them, in one version."""
    bronze, _ = B.stage(spark, B.store_records(B.records_from_rows(spread_rows(records))), lake_root, V.parts(spark, lake_root))
    return _derive(spark, bronze, referentiel, lake_root)


def rebuild(spark: SparkSession, referentiel: DataFrame, lake_root: str) -> DataFrame:
    """Rebuild silver and gold from all of bronze, in one version; returns their row counts."""
    return _derive(spark, [p for p in V.parts(spark, lake_root) if p.table_name == B.BRONZE], referentiel, lake_root)


def versions(records: DataFrame, flux: DataFrame) -> DataFrame:
    """Every version of every posting: stored records and feed postings, with their order keys."""
    stored = records.select(*RECORD_COLUMNS, F.lit(-1).cast("long").alias("position"))
    fed = feeds.scan(flux).select(
        *POSTING_COLUMNS, F.col("fichier").alias("fichier_source"), "recu_le", "position"
    )
    return stored.unionByName(fed).where(F.col("id_offre").isNotNull())


def latest_of(versions_df: DataFrame) -> DataFrame:
    """Latest version per id: latest receipt, then greater file, then later position."""
    return (
        versions_df.groupBy("id_offre")
        .agg(
            F.max_by(
                F.struct(*[F.col(c) for c in RECORD_COLUMNS]),
                F.struct("recu_le", "fichier_source", "position"),
            ).alias("_v")
        )
        .select(*[F.col("_v")[c].alias(c) for c in RECORD_COLUMNS])
    )


def upsert_silver(spark: SparkSession, flux: DataFrame, referentiel: DataFrame, lake_root: str) -> DataFrame:
    """Merge feed postings into the lake's silver postings; returns the merged postings.

    Keeps the latest version of each id. Skill rows are copied for ids whose
    old table held exactly one row, kept unchanged; every other merged posting
    (replaced, new, or repeated before) is tagged again. Merging the same feed
    again leaves the same tables.
    """
    before, run = V.parts(spark, lake_root), V.new_run()
    old = V.read(spark, lake_root, POSTINGS, before)
    merged = V.write(SV.silver_postings(latest_of(versions(old.select(*RECORD_COLUMNS), flux))), lake_root, POSTINGS, run)
    stored = spread_rows(V.read(spark, lake_root, POSTINGS, [merged], keyed=True))
    # Skill rows can be copied when the base held this id exactly once, with
    # the same receipt time and file as the kept version.
    same = ["id_offre", "recu_le", "fichier_source"]
    single = old.groupBy("id_offre").agg(
        F.count(F.lit(1)).alias("_n"), F.first("recu_le").alias("recu_le"), F.first("fichier_source").alias("fichier_source")
    ).where(F.col("_n") == 1).select(*same)
    copied_ids = stored.join(single, same, "left_semi").select("id_offre")
    retag = stored.join(copied_ids, "id_offre", "left_anti")
    old_skills = V.read(spark, lake_root, SKILLS, before).select(*SV.SKILL_COLUMNS)
    skills = old_skills.join(copied_ids, "id_offre", "left_semi").unionByName(SV.extract_skills(retag, referentiel))
    V.publish(spark, lake_root, [merged, V.write(skills, lake_root, SKILLS, run)])
    return V.read(spark, lake_root, POSTINGS, [merged])


def withdraw(spark: SparkSession, requests: DataFrame, referentiel: DataFrame, lake_root: str) -> DataFrame:
    """Remove postings from every table of the lake on request, in one version.

    A row of ``requests`` (id_offre, demande_le) withdraws what was received
    under that id until then; later receipts stay. Requests without an id or a
    time, and those for unknown ids, withdraw nothing. Bronze partitions without
    such postings keep their files; silver is written again as a whole, so the
    next incremental refresh derives it in full. Returns table_name, nb_avant
    and nb_apres, the rows of each table before and after. Earlier versions
    still hold the postings until their folders are deleted.
    """
    before, run = V.parts(spark, lake_root), V.new_run()
    known = requests.where("id_offre is not null and demande_le is not null")
    asked = B.store_records(known.groupBy("id_offre").agg(F.max("demande_le").alias("jusqua")))
    bronze, rewritten = B.withdraw(spark, lake_root, before, asked)
    after = before
    if rewritten:
        silver = _withdraw_silver(spark, asked, referentiel, lake_root, before, run)
        changed = [*bronze, *silver, *write_gold(spark, lake_root, silver, run)]
        V.publish(spark, lake_root, changed)
        after = changed
    old, new = V.count_rows(before), V.count_rows(after)
    rows = [(name, old[name], new[name]) for name in (B.BRONZE, *DERIVED_TABLES)]
    return spark.createDataFrame(rows, "table_name string, nb_avant long, nb_apres long")


def _withdraw_silver(
    spark: SparkSession, asked: DataFrame, referentiel: DataFrame, lake_root: str, before: list[V.Part], run: str
) -> list[V.Part]:
    """Silver without the withdrawn postings; the skills of asked ids are tagged again, as skill rows hold no receipt time."""
    old = V.read(spark, lake_root, POSTINGS, before).select(*SV.SILVER_COLUMNS)
    gone = (old.id_offre == asked.id_offre) & (old.recu_le <= asked.jusqua)
    postings = V.write(old.join(asked, gone, "left_anti"), lake_root, POSTINGS, run)
    stored = V.read(spark, lake_root, POSTINGS, [postings], keyed=True)
    again = SV.extract_skills(stored.join(asked, "id_offre", "left_semi"), referentiel)
    others = V.read(spark, lake_root, SKILLS, before).select(*SV.SKILL_COLUMNS).join(asked, "id_offre", "left_anti")
    return [postings, V.write(others.unionByName(again), lake_root, SKILLS, run)]


def register_views(spark: SparkSession, lake_root: str, version: int | None = None) -> list[str]:
    """Register the silver and gold tables of a version as temporary views for ad hoc SQL; returns their names."""
    found = V.parts(spark, lake_root, version)
    names = [n for n in DERIVED_TABLES if any(p.table_name == n for p in found)]
    for name in names:
        V.read(spark, lake_root, name, found).createOrReplaceTempView(name)
    return names


def refresh_from_files(
    spark: SparkSession, feed_folder: str, dictionary_path: str, lake_root: str, pattern: str = "*.json"
) -> DataFrame:
    """Land the JSON feed files under ``feed_folder`` and rebuild silver and gold in ``lake_root``.

    File names have to match ``pattern``. The dictionary is the JSON skill dictionary file. Fails when a path is
    missing or no feed posting lands. Returns one row per derived table.
    """
    return refresh(spark, read_feed_files(spark, feed_folder, pattern), read_skill_dictionary(spark, dictionary_path), lake_root)


def silver_by_month(spark: SparkSession, referentiel: DataFrame, lake_root: str) -> None:
    """Rebuild silver from all of bronze, stored by board and month like bronze."""
    written = write_silver(spark, B.read_bronze(spark, lake_root), referentiel, lake_root, V.new_run(), by_month=True)
    V.publish(spark, lake_root, written)


def refresh_incremental(
    spark: SparkSession,
    flux: DataFrame,
    referentiel: DataFrame,
    lake_root: str,
    run_time: dt.datetime | None = None,
) -> DataFrame:
    """Land the feed, derive silver again for the partitions that it touched, and rebuild gold.

    Gives the same silver and gold contents as ``refresh``, at a cost that
    follows the feed instead of the whole history. Silver is kept by board and
    month; a lake whose silver is not is derived in full the first time.
    """
    old, run = V.parts(spark, lake_root), V.new_run()
    bronze, new = B.stage_feeds(spark, spread_rows(flux), lake_root, old, run_time)
    if not new:
        raise B.NothingLanded("no posting could be landed from the feed")
    kept = [p for p in old if p.table_name in (POSTINGS, SKILLS) and p.source_key is not None]
    records = B.read_bronze(spark, lake_root, new if kept else bronze)
    silver = V.with_replaced(kept, write_silver(spark, records, referentiel, lake_root, run, by_month=True))
    gold = write_gold(spark, lake_root, silver, run)
    V.publish(spark, lake_root, [*bronze, *silver, *gold])
    return V.table_rows(spark, silver + gold, DERIVED_TABLES)
