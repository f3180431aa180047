"""Complete versions of a lake: what every table consists of, published in one step.

Each run writes its rows to a folder of its own, ``<lake>/<table>/run=<run>``, and
never touches files that are already there. A version lists the runs (for
partitioned tables: the run of each partition) that make up every table. It
becomes visible when its one file appears in ``<lake>/versions``, so readers see
the version before or the version after, whole. A run that fails or is stopped
publishes nothing; its folder is never read, and the job can simply run again.

One job at a time changes a lake; any number may read it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from marketlake.sources.tables import with_row_key

PARTITION_COLS = ("source_key", "month_key")

# A filter names the partitions to read if they are at most this many (boards x months x runs).
MAX_LISTED_PARTITIONS = 10_000

# Tables and partitions that keep growing are tidied up when they consist of this many runs.
MAX_RUNS = 50


class Part(NamedTuple):
    """Rows that one run wrote to a table, or to one partition of it (keys are null otherwise)."""

    table_name: str
    run: str
    source_key: str | None
    month_key: str | None
    nb_lignes: int


_PART = "table_name string, run string, source_key string, month_key string, nb_lignes long"
_LOG = f"version long, lot long, {_PART}"


def new_run() -> str:
    """A name for the folders of one run; later runs sort after earlier ones."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def run_path(lake_root: str, table: str, run: str) -> str:
    return f"{lake_root}/{table}/run={run}"


def _log(spark: SparkSession, lake_root: str) -> DataFrame:
    """Every publication, in order; restoring a version publishes it again under its old number."""
    try:
        return spark.read.schema(f"{_LOG}, publication long").parquet(f"{lake_root}/versions")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{_LOG}, publication long")


def _last(log: DataFrame):
    """Number of the last publication, its version and stream batch, and the highest version; None in a new lake."""
    last = log.agg(
        F.max("publication").alias("publication"), F.max_by("version", "publication").alias("current"),
        F.max_by("lot", "publication").alias("lot"), F.max("version").alias("highest"),
    ).first()
    return last if last.publication is not None else None


def parts(spark: SparkSession, lake_root: str, version: int | None = None) -> list[Part]:
    """What the current version, or an earlier one, consists of; nothing in a new lake."""
    log = _log(spark, lake_root)
    last = _last(log)
    if last is None and version is None:
        return []
    chosen = log.where(F.col("publication") == last.publication) if last and version is None else log.where(F.col("version") == version)
    found = chosen.select(*Part._fields).distinct().collect()
    if not found:
        raise ValueError(f"{lake_root} has no version {version}")
    return [Part(*row) for row in found]


def publish(spark: SparkSession, lake_root: str, changed: Iterable[Part], lot: int | None = None) -> int:
    """Make a new version of the current one with the tables in ``changed`` replaced; returns its number.

    ``lot`` is the batch of a stream that the version completes; it is
    remembered, so that a repeated batch can be told from a new one.
    """
    changed = list(changed)
    log = _log(spark, lake_root)
    last = _last(log)
    replaced = {p.table_name for p in changed}
    kept = [p for p in parts(spark, lake_root) if p.table_name not in replaced]
    version = (last.highest if last else 0) + 1
    _append(spark, lake_root, version, lot if lot is not None else last and last.lot, kept + changed, last)
    return version


def restore(spark: SparkSession, lake_root: str, version: int) -> None:
    """Make an earlier version the current one again; no version changes."""
    last = _last(_log(spark, lake_root))
    _append(spark, lake_root, version, last and last.lot, parts(spark, lake_root, version), last)


def _append(spark: SparkSession, lake_root: str, version: int, lot: int | None, rows: list[Part], last) -> None:
    """Write a publication as one file, which appears only when it is complete."""
    number = (last.publication if last else 0) + 1
    table = spark.createDataFrame([(version, lot, *p) for p in rows], _LOG)
    table.coalesce(1).write.mode("append").parquet(f"{lake_root}/versions/publication={number}")


def last_lot(spark: SparkSession, lake_root: str) -> int:
    """The last batch of a stream that the lake holds; -1 before the first."""
    last = _last(_log(spark, lake_root))
    return -1 if last is None or last.lot is None else last.lot


def history(spark: SparkSession, lake_root: str) -> DataFrame:
    """Rows of each table in every version: version, table_name, nb_lignes, courante."""
    log = _log(spark, lake_root)
    last = _last(log)
    once = log.select("version", *Part._fields).distinct()
    return (
        once.groupBy("version", "table_name")
        .agg(F.sum("nb_lignes").alias("nb_lignes"))
        .withColumn("courante", F.col("version") == F.lit(last.current if last else None))
    )


def table_rows(spark: SparkSession, found: Iterable[Part], names: Iterable[str]) -> DataFrame:
    """(table_name, nb_lignes) of the named tables, in their order, as counted when they were written."""
    rows = count_rows(found)
    return spark.createDataFrame([(n, rows[n]) for n in names], "table_name string, nb_lignes long")


def count_rows(found: Iterable[Part]) -> Counter[str]:
    """Rows of each table, as counted when they were written."""
    rows = Counter()
    for p in found:
        rows[p.table_name] += p.nb_lignes
    return rows


def paths(lake_root: str, found: Iterable[Part], table: str) -> list[str]:
    """Folders that hold the rows of a table."""
    runs = sorted({p.run for p in found if p.table_name == table})
    if not runs:
        raise FileNotFoundError(f"{lake_root} holds no {table}")
    return [run_path(lake_root, table, r) for r in runs]


def read(spark: SparkSession, lake_root: str, table: str, found: Iterable[Part] | None = None, keyed: bool = False) -> DataFrame:
    """A table in the current version, or in the one that ``found`` describes; ``keyed`` attaches row keys."""
    own = [p for p in (parts(spark, lake_root) if found is None else found) if p.table_name == table]
    reader = spark.read.option("basePath", f"{lake_root}/{table}")
    stored = reader.parquet(*paths(lake_root, own, table))
    if own[0].source_key is not None:
        # Keys such as 007 are text, whatever they look like in a folder's name.
        text = [StructField(f.name, StringType()) if f.name in PARTITION_COLS else f for f in stored.schema]
        stored = reader.schema(StructType(text)).parquet(*paths(lake_root, own, table))
    return only(with_row_key(stored) if keyed else stored, own).drop("run")


def only(stored: DataFrame, found: list[Part]) -> DataFrame:
    """Rows of the listed partitions; the others are not read.

    An empty key is stored as the default partition, which reads back as null.
    """
    if all(p.source_key is None for p in found):
        return stored
    keys = ["run", *PARTITION_COLS]
    wanted = {(p.run, p.source_key, p.month_key) for p in found}
    own = [F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys]
    if len(wanted) <= MAX_LISTED_PARTITIONS:
        named = lambda values: F.struct(*(v.alias(k) for v, k in zip(values, keys)))
        return stored.where(named(own).isin(*(named(map(F.lit, w)) for w in wanted)))
    listed = stored.sparkSession.createDataFrame(list(wanted), "_r string, _s string, _m string")
    return stored.join(listed, [a == F.col(b) for a, b in zip(own, ["_r", "_s", "_m"])], "left_semi")


def write(df: DataFrame, lake_root: str, table: str, run: str) -> Part:
    """Write a whole table to the run's folder; its rows are counted from the files' footers."""
    path = run_path(lake_root, table, run)
    df.write.option("compression", "snappy").parquet(path)
    return Part(table, run, None, None, df.sparkSession.read.schema(df.schema).parquet(path).count())


def write_partitions(df: DataFrame, lake_root: str, table: str, run: str) -> list[Part]:
    """Write rows by board and month to the run's folder; few files per partition, large months split."""
    path = run_path(lake_root, table, run)
    df.hint("rebalance", *PARTITION_COLS).write.option("compression", "snappy").partitionBy(*PARTITION_COLS).parquet(path)
    keys = [F.coalesce(F.col(k).cast("string"), F.lit("")).alias(k) for k in PARTITION_COLS]
    counts = df.sparkSession.read.schema(df.schema).parquet(path).groupBy(*keys).count()
    return [Part(table, run, *row) for row in counts.collect()]


def with_replaced(old: Iterable[Part], new: Iterable[Part]) -> list[Part]:
    """Partitions of a table after a run that replaces those it wrote."""
    new = list(new)
    touched = {(p.table_name, p.source_key, p.month_key) for p in new}
    return [p for p in old if (p.table_name, p.source_key, p.month_key) not in touched] + new


def small_runs(found: Iterable[Part]) -> list[Part]:
    """The smaller half of the runs of each table or partition that consists of ``MAX_RUNS`` or more.

    Writing them again as one run keeps the number of files in bounds, while
    large runs are seldom rewritten.
    """
    runs: dict[tuple, list[Part]] = {}
    for p in found:
        runs.setdefault((p.table_name, p.source_key, p.month_key), []).append(p)
    return [p for own in runs.values() if len(own) >= MAX_RUNS for p in sorted(own, key=lambda p: p.nb_lignes)[: (len(own) + 1) // 2]]


def merge_small_runs(spark: SparkSession, lake_root: str, found: list[Part], table: str) -> list[Part]:
    """Parts of a Parquet table once its small runs are one; nothing is published."""
    small = small_runs(p for p in found if p.table_name == table)
    if not small:
        return found
    rows, run = read(spark, lake_root, table, small), new_run()
    by_month = small[0].source_key is not None
    merged = write_partitions(rows, lake_root, table, run) if by_month else [write(rows, lake_root, table, run)]
    return [p for p in found if p not in small] + merged
