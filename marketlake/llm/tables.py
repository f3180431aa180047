"""Tables kept between the steps of an operator, and row numbers over a whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.session import run_folder


TEXTS_PER_BATCH = 500


def small_batches(spark: SparkSession) -> None:
    """Send Python workers no more than ``TEXTS_PER_BATCH`` rows at a time.

    Rows hold whole documents here, so the default of 10,000 would take
    hundreds of megabytes in every worker. A lower setting stays.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(name)) <= TEXTS_PER_BATCH:
        spark.conf.set(name, str(TEXTS_PER_BATCH))


def keep(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared run folder and read it back.

    Cuts the lineage: a lost executor costs only the step that reads it.
    """
    path = run_folder(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def number_rows(table: DataFrame, order: list[Column | str], name: str = "position") -> DataFrame:
    """Number all rows from 0 in a total order, without bringing them into one task.

    Rows are dealt out by ranges of the order, numbered within each range,
    and shifted by the rows of the ranges before. Name columns that tell rows
    apart last, so that a frequent value is spread over ranges.
    """
    low = F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    placed = keep(
        table.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", F.monotonically_increasing_id()),
        "numbered",
    ).withColumn("_range", F.shiftright("_at", 33))
    # One row for each range: as many as the shuffle has partitions.
    ranges = placed.groupBy("_range").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranges.select("_range", before.alias("_before"))
    return placed.join(F.broadcast(starts), "_range").withColumn(name, low + F.col("_before")).drop("_range", "_at", "_before")


def with_next(table: DataFrame, key: str, columns: list[str], prefix: str = "next_") -> DataFrame:
    """Each row with ``columns`` of the row of the next larger ``key``; the last row gets those of the first.

    Rows are dealt out once, by ranges of the key. The first row of a range is
    also sent to the range before, so no row has to look beyond its own. Keys
    are numbers, unique but for null; a lone row is its own next. Rows without a
    key have no place in the order: they stay, each as its own next.
    """
    spark = table.sparkSession
    lone = table.where(F.col(key).isNull()).withColumns({prefix + c: F.col(c) for c in columns})
    table = table.where(F.col(key).isNotNull())
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2)
    shares = [i / parts for i in range(1, parts)]
    bounds = table.select(F.percentile_approx(key, F.array(*map(F.lit, shares)), F.lit(20 * parts)).alias("b")).first().b
    bounds = sorted(set(bounds or []))
    part = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col(key))) if bounds else F.lit(0)
    placed = table.withColumn("_part", part)
    # One key for each range: as many as the shuffle has partitions.
    firsts = {r._part: r.first for r in placed.groupBy("_part").agg(F.min(key).alias("first")).collect()}
    if not firsts:
        return lone
    order = sorted(firsts)
    before = {firsts[p]: order[i - 1] for i, p in enumerate(order)}
    pairs = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))
    ends = F.struct(pairs[F.col(key)].alias("part"), F.lit(True).alias("guest"))
    own = F.struct(F.col("_part").alias("part"), F.lit(False).alias("guest"))
    is_first = F.col(key).isin(list(before))
    sent = placed.withColumn("_to", F.explode(F.when(is_first, F.array(own, ends)).otherwise(F.array(own))))
    within = Window.partitionBy("_to.part").orderBy("_to.guest", key)
    found = sent.select("*", *(F.lead(c).over(within).alias(prefix + c) for c in columns))
    return found.where("not _to.guest").drop("_to", "_part").unionByName(lone)
