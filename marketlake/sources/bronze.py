"""Bronze layer: raw posting records as JSON Lines, partitioned by board and month.

Layout: ``<lake>/bronze/run=<run>/source_key=<board>/month_key=<YYYY_MM>/part-*.txt.snappy``.
Each line is one record ``{"fichier_source": ..., "recu_le": ..., "offre": {...}}``.
``offre`` holds every key and value of the posting as delivered; the order of
its keys, white space and the spelling of numbers (``1.10``, ``1e5``) may differ.

A landing writes to a folder of its own and then publishes a version of the lake
that holds it. Until then readers see the old version, so a landing that stops
part-way changes nothing and can be run again. A batch landing replaces the
partitions that earlier batches wrote; a stream only adds, and no batch replaces
what it added. A delivery landed both ways therefore counts twice. A manifest beside bronze records, per partition
and origin file, how many records landed and when.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake.functions import cleaning as C
from marketlake.session import run_folder, spread_rows
from marketlake.sources import feeds
from marketlake.sources import versions as V
from marketlake.sources.tables import POSTING_COLUMNS, POSTING_SCHEMA

TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
JSON_OPTIONS = {"timestampNTZFormat": TS_FORMAT, "timestampFormat": TS_FORMAT, "ignoreNullFields": "false"}

BRONZE_SCHEMA = T.StructType(
    [
        T.StructField("fichier_source", T.StringType()),
        T.StructField("recu_le", T.TimestampNTZType()),
        T.StructField("offre", POSTING_SCHEMA),
        T.StructField("source_key", T.StringType()),
        T.StructField("month_key", T.StringType()),
    ]
)
PARTITION_COLS = V.PARTITION_COLS
_LINES = T.StructType([T.StructField("value", T.StringType()), *BRONZE_SCHEMA.fields[-2:]])
BRONZE = "bronze"
MANIFEST = "bronze_manifest"
QUARANTINE = "quarantine_flux"
ADDED = "-ajout"  # ends the names of runs that no batch landing replaces
# Bronze text files are compressed; Snappy cuts JSON Lines about 4x and makes
# writing and reading faster than plain text.
BRONZE_COMPRESSION = "snappy"


class NothingLanded(ValueError):
    """A feed without a single posting to land."""


def partition_keys(source: Column, date_publication: Column) -> dict[str, Column]:
    return {"source_key": C.source_key(source), "month_key": C.month_key(date_publication)}


def with_partition_keys(df: DataFrame) -> DataFrame:
    return df.withColumns(partition_keys(F.col("source"), F.col("date_publication")))


def record_line(raw_posting: Column, fichier: Column, recu_le: Column) -> Column:
    """One bronze JSON line wrapping the posting's raw JSON text with its origin."""
    meta = F.to_json(F.struct(fichier.alias("fichier_source"), recu_le.alias("recu_le")), JSON_OPTIONS)
    return F.concat(
        F.substr(meta, F.lit(1), F.length(meta) - 1),
        F.lit(',"offre":'),
        F.coalesce(raw_posting, F.lit("null")),
        F.lit("}"),
    )


def records_from_rows(rows: DataFrame) -> DataFrame:
    """Bronze lines and keys of typed posting records (the ``offres`` layout)."""
    raw = F.to_json(F.struct(*[F.col(c) for c in POSTING_COLUMNS]), JSON_OPTIONS)
    return with_partition_keys(rows).select(
        record_line(raw, F.col("fichier_source"), F.col("recu_le")).alias("value"), "fichier_source", *PARTITION_COLS
    )


def records_from_feeds(flux: DataFrame) -> DataFrame:
    """Bronze lines and keys of every posting of every landable delivery."""
    return _feed_records(feeds.raw_postings(flux))


def _feed_records(raw: DataFrame, *more: str) -> DataFrame:
    typed = feeds.typed_posting(F.col("brut"))
    return raw.select(
        record_line(F.to_json("brut"), F.col("fichier"), F.col("recu_le")).alias("value"),
        F.col("fichier").alias("fichier_source"),
        *[v.alias(k) for k, v in partition_keys(typed["source"], typed["date_publication"]).items()],
        *more,
    )


def write_bronze(records: DataFrame, path: str) -> None:
    """Write record lines to a folder, replacing only the partitions present in ``records``.

    A rebalance on the partition keys gives each task few partitions to write
    (few files), while adaptive execution splits any partition that holds a
    large share of the rows.
    """
    (
        records.select("value", *PARTITION_COLS)
        .hint("rebalance", *PARTITION_COLS)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", BRONZE_COMPRESSION)
        .partitionBy(*PARTITION_COLS)
        .text(path)
    )


def read_folder(spark: SparkSession, path: str) -> DataFrame:
    """Typed records of one bronze folder: the 17 posting fields, fichier_source, recu_le and both keys."""
    return _typed(spark.read.schema(BRONZE_SCHEMA).options(**JSON_OPTIONS).json(path))


def _typed(stored: DataFrame) -> DataFrame:
    # Keys are never null when written, but an empty key is stored as the
    # default partition and reads back as null: map it back to ''.
    return stored.select(
        *[F.col("offre")[c].alias(c) for c in POSTING_COLUMNS],
        "fichier_source",
        "recu_le",
        *[F.coalesce(F.col(k), F.lit("")).alias(k) for k in PARTITION_COLS],
    )


def _stored(spark: SparkSession, lake_root: str, found: list[V.Part], schema: T.StructType) -> DataFrame:
    """Bronze lines of the listed partitions, read with ``schema``."""
    own = [p for p in found if p.table_name == BRONZE]
    schema = T.StructType([*schema.fields, T.StructField("run", T.StringType())])
    reader = spark.read.schema(schema).option("basePath", f"{lake_root}/{BRONZE}")
    paths = V.paths(lake_root, own, BRONZE)
    stored = reader.options(**JSON_OPTIONS).json(paths) if "offre" in schema.names else reader.text(paths)
    return V.only(stored, own)


def read_bronze(spark: SparkSession, lake_root: str, found: list[V.Part] | None = None) -> DataFrame:
    """Typed records of a lake's bronze in the current version, or in the one that ``found`` describes."""
    found = V.parts(spark, lake_root) if found is None else found
    return _typed(_stored(spark, lake_root, found, BRONZE_SCHEMA))


def manifest(records: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per partition and origin file: record count and the run's ingestion time."""
    return (
        records.groupBy(*PARTITION_COLS, F.col("fichier_source").alias("source_fichier"))
        .agg(F.count(F.lit(1)).alias("nb_offres"))
        .select(
            F.concat_ws("/", "source_key", "month_key").alias("partition"),
            *PARTITION_COLS,
            "source_fichier",
            "nb_offres",
            F.lit(run_time).cast("timestamp").alias("date_ingestion"),
        )
    )


def read_manifest(spark: SparkSession, lake_root: str) -> DataFrame:
    """Per partition and origin file of the current bronze: record count and time of the landing."""
    own = [p for p in V.parts(spark, lake_root) if p.table_name == BRONZE]
    folders = V.paths(lake_root, [p._replace(table_name=MANIFEST) for p in own], MANIFEST)
    return V.only(spark.read.option("basePath", f"{lake_root}/{MANIFEST}").parquet(*folders), own).drop("run")


def stage(
    spark: SparkSession, records: DataFrame, lake_root: str, old: list[V.Part], run_time: dt.datetime | None = None, add: bool = False
) -> tuple[list[V.Part], list[V.Part]]:
    """Write records and their manifest to the lake without publishing them.

    ``records`` is read several times, so it should be a stored table. With
    ``add`` the records join those of their partitions; otherwise they replace
    those of earlier batches. Returns the partitions of the new bronze, and those written.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    old = [p for p in old if p.table_name == BRONZE]
    new = _write_run(spark, records, lake_root, V.new_run() + (ADDED if add else ""), run_time)
    added = old if add else [p for p in old if p.run.endswith(ADDED)]
    return added + V.with_replaced([p for p in old if p not in added], new), new


def _write_run(spark: SparkSession, records: DataFrame, lake_root: str, run: str, run_time: dt.datetime) -> list[V.Part]:
    """Write records and their manifest to the folders of a run; returns the partitions written."""
    V.write(manifest(records, run_time), lake_root, MANIFEST, run)
    counts = spark.read.parquet(V.run_path(lake_root, MANIFEST, run)).groupBy(*PARTITION_COLS).agg(F.sum("nb_offres"))
    write_bronze(records, V.run_path(lake_root, BRONZE, run))
    return [V.Part(BRONZE, run, *row) for row in counts.collect()]


def _lines(spark: SparkSession, lake_root: str, found: list[V.Part], *more: Column | str) -> DataFrame:
    """Bronze lines as text with their origin file and keys, and further columns."""
    keys = [F.coalesce(F.col(k), F.lit("")).alias(k) for k in PARTITION_COLS]
    origin = F.get_json_object("value", "$.fichier_source").alias("fichier_source")
    return _stored(spark, lake_root, found, _LINES).select("value", origin, *keys, *more)


def withdraw(spark: SparkSession, lake_root: str, found: list[V.Part], asked: DataFrame) -> tuple[list[V.Part], list[V.Part]]:
    """Leave out postings received up to the time that ``asked`` (id_offre, jusqua) names for their id.

    Only partitions that hold such postings are written again, their other
    lines as they were. Returns the partitions of the new bronze and those that
    they replace; nothing is published.
    """
    bronze = [p for p in found if p.table_name == BRONZE]
    filled = [p for p in bronze if p.nb_lignes]
    if not filled:
        return bronze, []
    record = F.from_json("value", "recu_le timestamp_ntz, offre struct<id_offre string>", JSON_OPTIONS).alias("r")
    gone = (F.col("r.offre.id_offre") == F.col("id_offre")) & (F.col("r.recu_le") <= F.col("jusqua"))
    held = _lines(spark, lake_root, filled, record, "run").join(asked, gone, "left_semi")
    touched = {tuple(row) for row in held.select("run", *PARTITION_COLS).distinct().collect()}
    rewritten = [p for p in filled if (p.run, p.source_key, p.month_key) in touched]
    new: list[V.Part] = []
    for added in (False, True):
        own = [p for p in rewritten if p.run.endswith(ADDED) == added]
        if own:
            run = V.new_run() + (ADDED if added else "")
            left = store_records(_lines(spark, lake_root, own, record).join(asked, gone, "left_anti").drop("r"))
            written = _write_run(spark, left, lake_root, run, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))
            emptied = {p[2:4] for p in own} - {p[2:4] for p in written}
            new += written + [V.Part(BRONZE, run, *keys, 0) for keys in sorted(emptied)]
    return [p for p in bronze if p not in rewritten] + new, rewritten


def merge_small_runs(spark: SparkSession, lake_root: str, found: list[V.Part]) -> list[V.Part]:
    """Bronze partitions once the small runs that landings added are one; nothing is published."""
    small = V.small_runs(p for p in found if p.table_name == BRONZE and p.run.endswith(ADDED))
    if not small:
        return found
    _, merged = stage(spark, store_records(_lines(spark, lake_root, small)), lake_root, [], add=True)
    return [p for p in found if p not in small] + merged


def land(spark: SparkSession, records: DataFrame, lake_root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Land stored bronze records and their manifest; return one row per partition written.

    Columns of the result: source_key, month_key, nb_offres.
    """
    bronze, new = stage(spark, records, lake_root, V.parts(spark, lake_root), run_time)
    V.publish(spark, lake_root, bronze)
    return landed(spark, new)


def landed(spark: SparkSession, new: list[V.Part]) -> DataFrame:
    rows = [(p.source_key, p.month_key, p.nb_lignes) for p in new]
    return spark.createDataFrame(rows, "source_key string, month_key string, nb_offres long")


def store_records(records: DataFrame) -> DataFrame:
    """Records written to the shared run folder, so that they are derived once and survive lost executors."""
    path = run_folder(records.sparkSession, "landing")
    records.write.parquet(path)
    return records.sparkSession.read.schema(records.schema).parquet(path)


def stage_feeds(
    spark: SparkSession,
    flux: DataFrame,
    lake_root: str,
    old: list[V.Part],
    run_time: dt.datetime | None = None,
    add: bool = False,
) -> tuple[list[V.Part], list[V.Part]]:
    """Like ``stage``, for every landable delivery; the others join the quarantine table.

    Returns the partitions of bronze and the runs of the quarantine table, and
    the bronze partitions written: none if the feed holds no posting.
    """
    run_time = run_time or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    both = store_records(_feed_records(feeds.postings_and_rejects(flux), "raison", "recu_le"))
    # Rejected deliveries stay listed until someone has repaired them.
    rejected = both.where("raison is not null").select(
        F.col("fichier_source").alias("fichier"), "recu_le", "raison", F.lit(run_time).cast("timestamp").alias("date_ingestion")
    )
    quarantine = [p for p in old if p.table_name == QUARANTINE] + [V.write(rejected, lake_root, QUARANTINE, V.new_run())]
    records = both.where("raison is null").select("value", "fichier_source", *PARTITION_COLS)
    if records.isEmpty():
        return [p for p in old if p.table_name == BRONZE] + quarantine, []
    bronze, new = stage(spark, records, lake_root, old, run_time, add)
    return bronze + quarantine, new


def land_feeds(spark: SparkSession, flux: DataFrame, lake_root: str, run_time: dt.datetime | None = None) -> DataFrame:
    """Land every landable delivery into bronze and list the others in a quarantine table.

    Fails, and leaves the lake as it was, when no posting could be landed.
    """
    bronze, new = stage_feeds(spark, spread_rows(flux), lake_root, V.parts(spark, lake_root), run_time)
    if not new:
        raise NothingLanded("no posting could be landed from the feed")
    V.publish(spark, lake_root, bronze)
    return landed(spark, new)


def consolidate(offres: DataFrame, flux: DataFrame) -> DataFrame:
    """Landed rows and parsed feed postings in one table, matched by field name."""
    scanned = feeds.scan(flux).select(
        *POSTING_COLUMNS, F.col("fichier").alias("fichier_source"), "recu_le"
    )
    return offres.select(*POSTING_COLUMNS, "fichier_source", "recu_le").unionByName(scanned, allowMissingColumns=True)


def ingestion_stats(flux: DataFrame) -> DataFrame:
    """Postings landed per source key plus a total row (null key), with partitions counted."""
    recs = records_from_feeds(flux)
    return recs.rollup("source_key").agg(
        F.count(F.lit(1)).alias("nb_offres"),
        F.count_distinct("source_key", "month_key").alias("nb_partitions"),
    )
