"""Mix sources to target amounts of text by entropy balancing.

Each source has a number of words that the mix should take from it. Of all
rates (expected copies of each document) that meet these targets and stay
below a cap, entropy balancing picks those closest to one copy of everything.
They have the form ``exp(tilt * size)``, with one tilt for each source that
solves a convex dual problem; Newton steps find all tilts at once. Rates depend
on source and size only, so the steps run on counts of documents by source and
size. Rates then become whole copies: along a source's documents from the
longest to the shortest, the copies given so far never stray from the sum of
the rates by a whole copy, and one last document settles what is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from marketlake.llm.tables import keep, number_rows

STEPS = 40  # Newton steps at most; the usual number is below ten
CLOSE = 1e-6  # a source's words may be off by this share while its tilt is sought


def count_words(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def shared_targets(sources: DataFrame, total: float, cap: float) -> DataFrame:
    """Share ``total`` words among sources by weight, none above ``cap`` times its own size.

    ``sources`` has source, source_size and weight. What a capped source
    cannot take is shared again by weight among the others until none is
    above its cap.
    """
    limit = F.col("source_size") * F.lit(float(cap))
    level = 0.0
    while True:
        # All sources whose share at the present level would exceed their cap are held at it.
        held = F.col("weight") * F.lit(level) >= limit
        left = sources.agg(
            F.sum(F.when(held, limit).otherwise(0.0)).alias("given"), F.sum(F.when(held, 0.0).otherwise(F.col("weight"))).alias("weights")
        ).first()
        found = (total - (left.given or 0.0)) / left.weights if left.weights else level
        if found <= level * (1 + 1e-12):
            break
        level = found
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), limit))


def balance(sizes: DataFrame, targets: DataFrame, cap: float) -> DataFrame:
    """Rates for counts of documents: ``sizes`` has source, size and n, ``targets`` source and target.

    Returns ``sizes`` with a column rate, ``least(cap, exp(tilt * size / scale))``.
    Nulls are a source of their own.
    """
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("words"), F.sum("n").alias("docs"))
    # The unit of length makes tilts of different sources alike in size.
    state = totals.join(targets.select(F.col("source").alias("_s"), "target"), F.col("source").eqNullSafe(F.col("_s"))).select(
        "source", "target", (F.greatest("words", F.lit(1)) / F.col("docs")).alias("scale"),
        F.lit(0.0).alias("tilt"), F.lit(-1e3).alias("low"), F.lit(1e3).alias("high"), F.lit(False).alias("done"),
    )
    length = F.col("size") / F.col("scale")
    rate = F.least(F.lit(float(cap)), F.exp(F.least(F.col("tilt") * length, F.lit(50.0))))
    with_state = lambda state: sizes.join(state.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s"))).drop("_s")
    state = keep(state, "mix-tilts")
    for _ in range(STEPS):
        taken = F.col("n") * F.col("size") * rate
        sums = (
            with_state(state)
            .groupBy("source", "target", "scale", "tilt", "low", "high")
            .agg(F.sum(taken).alias("taken"), F.sum(F.when(rate < cap, taken * length).otherwise(0.0)).alias("slope"))
        )
        gap = F.col("target") - F.col("taken")
        low = F.when(gap > 0, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(gap < 0, F.col("tilt")).otherwise(F.col("high"))
        newton = F.col("tilt") + gap / F.col("slope")
        # A step that leaves the bracket, or has no slope, is replaced by half of it.
        inside = (F.col("slope") > 0) & (newton > low) & (newton < high)
        done = F.abs(gap) <= F.greatest(F.col("target") * CLOSE, F.lit(0.5))
        state = keep(
            sums.select(
                "source", "target", "scale",
                F.when(done, F.col("tilt")).when(inside, newton).otherwise((low + high) / 2).alias("tilt"),
                low.alias("low"), high.alias("high"), done.alias("done"),
            ),
            "mix-tilts",
        )
        if state.where(~F.col("done")).isEmpty():
            break
    return with_state(state).select("source", "size", "n", "target", rate.alias("rate"))


def mix(documents: DataFrame, weigh, share: float = 1.5, cap: int = 2) -> DataFrame:
    """How many copies of each document the mix takes.

    ``documents`` has doc_id, source and size; ``weigh`` maps the position of
    a source in code point order (null last) to its weight. The mix takes
    ``share`` times all words, no source or document more than ``cap`` times.
    Returns doc_id, size, source, source_size, target and copies for every row.
    Documents without words get one copy and count nothing. A hot source is no
    single task: its rows are spread by size and a hash of the id.
    """
    rows = number_rows(
        keep(documents.select("doc_id", "source", "size"), "mix-sized"),
        [F.col("source").asc_nulls_last(), F.col("size").desc(), F.xxhash64("doc_id"), F.col("doc_id")],
    )
    rows = keep(rows, "mix-rows")
    sizes = keep(rows.groupBy("source", "size").agg(F.count("*").alias("n"), F.min("position").alias("first")), "mix-sizes")
    totals = sizes.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    ranked = number_rows(totals, [F.col("source").asc_nulls_last()], "rank").withColumn("weight", weigh(F.col("rank")).cast("double"))
    ranked = keep(ranked, "mix-sources")
    total = (ranked.agg(F.sum("source_size")).first()[0] or 0) * share
    targets = keep(shared_targets(ranked, total, cap), "mix-targets")
    rates = balance(sizes.where("size > 0").select("source", "size", "n"), targets, cap)

    # Copies for each size of a source, so that their running sum follows that of the rates.
    running = Window.partitionBy("source").orderBy(F.col("size").desc())
    upto = F.round(F.sum(F.col("n") * F.col("rate")).over(running), 6)
    given = F.floor(upto + 0.5)
    counted = rates.withColumn("upto", given).withColumn(
        "copies", F.least(F.col("upto") - F.coalesce(F.lag("upto").over(running), F.lit(0)), cap * F.col("n"))
    )
    counted = keep(counted.select("source", "size", "n", "target", "copies"), "mix-copies")
    for _ in range(3):
        counted = _settle(counted, cap)
    plan = (
        sizes.alias("s")
        .join(counted.alias("c"), F.col("s.source").eqNullSafe(F.col("c.source")) & (F.col("s.size") == F.col("c.size")), "left")
        .select("s.source", "s.size", "s.first", "s.n", F.coalesce("c.copies", "s.n").alias("sum"))
        .join(targets.select(F.col("source").alias("_s"), "source_size", "target"), F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("source").alias("_s"), F.col("size").alias("_z"), "first", "n", "sum", "source_size", "target")
    )
    extra = (F.col("position") - F.col("first") < F.col("sum") % F.col("n")).cast("int")
    return rows.join(plan, F.col("source").eqNullSafe(F.col("_s")) & (F.col("size") == F.col("_z"))).select(
        "doc_id", "size", "source", "source_size", "target", (F.floor(F.col("sum") / F.col("n")) + extra).cast("int").alias("copies")
    )


def _settle(counted: DataFrame, cap: int) -> DataFrame:
    """Give or take one copy in each source, of the size nearest to what the source is off by."""
    sums = counted.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("gap"))
    same = F.col("source").eqNullSafe(F.col("_s"))
    off = counted.join(sums.withColumnRenamed("source", "_s"), same).drop("_s")
    room = F.when(F.col("gap") > 0, F.col("copies") < cap * F.col("n")).otherwise(F.col("copies") > 0)
    miss = F.abs(F.abs("gap") - F.col("size"))
    best = (
        off.where(room & (miss < F.abs("gap")))
        .groupBy("source")
        .agg(F.min(F.struct(miss.alias("miss"), F.col("size").alias("size"), F.signum("gap").cast("long").alias("step"))).alias("best"))
        .select(F.col("source").alias("_s"), "best")
    )
    step = F.when(F.col("size") == F.col("best.size"), F.col("best.step")).otherwise(0)
    moved = counted.join(best, same, "left").select("source", "size", "n", "target", (F.col("copies") + step).alias("copies"))
    return keep(moved, "mix-copies")
