"""Reports on hiring companies: their waves of postings, their number over any span, and misspelt names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C

PAUSE_DAYS = 14
SPANS = (1, 3, 12)  # months
# log2 of a sketch's buckets: a relative error of 0.6% (one standard deviation), in 32 KB at most.
SKETCH_SIZE = 15

MAX_EDITS = 2
CHARACTERS_PER_EDIT = 5
# Names longer than this are found by thirds instead of by what remains after deletions.
LONG_NAME = 40


def hiring_waves(silver: DataFrame, pause_days: int = PAUSE_DAYS) -> DataFrame:
    """Spells of a company's postings with no more than ``pause_days`` between two publication dates.

    Columns: entreprise_norm, debut, fin, nb_offres and nb_profils (distinct),
    profil_principal (ties to the smallest name), pause_jours since the wave
    before (null for the first).
    """
    name = F.lower(F.regexp_replace("entreprise", r"(?U)^\s+|\s+$", ""))
    posted = (
        silver.select(name.alias("entreprise_norm"), C.iso_date("date_publication").alias("jour"), "profil_normalise", "id_offre")
        .where("jour is not null and entreprise_norm != ''")
        .distinct()
    )
    # Waves are found on distinct dates, so a company with very many postings is no larger than its calendar.
    in_order = Window.partitionBy("entreprise_norm").orderBy("jour")
    pause = F.date_diff("jour", F.lag("jour").over(in_order))
    dates = posted.select("entreprise_norm", "jour").distinct().withColumn("_pause", pause)
    opens = F.col("_pause").isNull() | (F.col("_pause") > pause_days)
    numbered = dates.withColumn("_wave", F.sum(opens.cast("int")).over(in_order)).withColumn("_pause", F.when(opens, F.col("_pause")))
    wave = ["entreprise_norm", "_wave"]
    spans = numbered.groupBy(*wave).agg(F.min("jour").alias("debut"), F.max("jour").alias("fin"), F.max("_pause").alias("_pause"))
    placed = posted.join(numbered.drop("_pause"), ["entreprise_norm", "jour"])
    per_profile = placed.groupBy(*wave, "profil_normalise").agg(F.count_distinct("id_offre").alias("n"))
    profiles = per_profile.groupBy(*wave).agg(
        F.count(F.lit(1)).alias("nb_profils"), F.min(F.struct(-F.col("n"), "profil_normalise"))["profil_normalise"].alias("profil_principal")
    )
    postings = placed.groupBy(*wave).agg(F.count_distinct("id_offre").alias("nb_offres"))
    return (
        spans.join(postings, wave)
        .join(profiles, wave)
        .select("entreprise_norm", "debut", "fin", "nb_offres", "nb_profils", "profil_principal", F.col("_pause").cast("long").alias("pause_jours"))
    )


def monthly_companies(silver: DataFrame) -> DataFrame:
    """A sketch of the hiring companies of each profile and publication month: profil, month_key, entreprises."""
    month = C.month_key("date_publication")
    return (
        silver.where(C.is_present("entreprise"))
        .select(F.col("profil_normalise").alias("profil"), month.alias("month_key"), "entreprise")
        .where(F.col("month_key") != config.UNKNOWN_MONTH_KEY)
        .groupBy("profil", "month_key")
        .agg(F.hll_sketch_agg("entreprise", F.lit(SKETCH_SIZE)).alias("entreprises"))
    )


def companies_over_spans(monthly: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """Estimated distinct companies over the months up to each month, from stored monthly sketches.

    Columns: profil (null for all together), month_key, nb_mois,
    nb_entreprises_estime. Months without postings have no row of their own.
    """
    together = monthly.groupBy("month_key").agg(F.hll_union_agg("entreprises").alias("entreprises"))
    both = monthly.unionByName(together.withColumn("profil", F.lit(None).cast("string")))
    first = F.to_date("month_key", "yyyy_MM")
    spread = both.withColumn("nb_mois", F.explode(F.array(*map(F.lit, spans)))).select(
        "profil", "nb_mois", "entreprises",
        F.explode(F.transform(F.sequence(F.lit(0), F.col("nb_mois") - 1), lambda i: F.date_format(F.add_months(first, i), "yyyy_MM"))).alias("month_key"),
    )
    asked = both.select(F.col("profil").alias("_profil"), F.col("month_key").alias("_month"))
    due = F.col("profil").eqNullSafe(F.col("_profil")) & (F.col("month_key") == F.col("_month"))
    return (
        spread.join(asked, due, "left_semi")
        .groupBy("profil", "month_key", "nb_mois")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("entreprises")).cast("double").alias("nb_entreprises_estime"))
        .select("profil", "month_key", F.col("nb_mois").cast("long").alias("nb_mois"), "nb_entreprises_estime")
    )


def normal_name(name: Column | str) -> Column:
    """A name in lower case, without white space at its ends, and with one space for each run within."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def _without(name: Column, times: int) -> Column:
    """Hashes of what remains of a name after up to ``times`` deletions of a character."""
    found = left = F.array(name)
    for _ in range(times):
        cut = lambda n: F.transform(F.sequence(F.lit(1), F.char_length(n)), lambda i: F.concat(F.substring(n, F.lit(1), i - 1), F.substring(n, i + 1, F.char_length(n))))
        left = F.array_distinct(F.flatten(F.transform(left, lambda n: F.when(n != "", cut(n)).otherwise(F.array(n)))))
        found = F.concat(found, left)
    return F.array_distinct(F.transform(found, lambda n: F.xxhash64(n)))


def _thirds(name: Column, length: Column) -> Column:
    """Start and size of the three parts of a name of some length."""
    size = F.floor(length / 3).cast("int")
    return F.array(*(F.struct(F.lit(i).alias("part"), (size * i + 1).alias("at"), (size if i < 2 else length - 2 * size).alias("size")) for i in range(3)))


def match_names(accounts: DataFrame, register: DataFrame) -> DataFrame:
    """The register's name for each account, allowing for typing errors.

    Two names match if no more than two characters have to be inserted, deleted
    or replaced, and no more than one in five of the typed name. The nearest
    name wins, ties go to the smallest. Columns: id_compte, nom_saisi,
    nom_entreprise, distance; the last two are null without a match.

    Names are only compared if they share a key, and names within reach always
    do: after as many deletions as there may be errors, two such names leave a
    common rest. For long names, which leave too many rests, one third of the
    register's name stands unchanged, at most two places away, in the typed one.
    """
    typed = accounts.select("id_compte", "nom_saisi", normal_name("nom_saisi").alias("_typed"))
    length = F.char_length("_typed")
    edits = F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(MAX_EDITS)).cast("int")
    names = typed.select("_typed").where("_typed != ''").distinct().withColumn("_edits", edits)
    known = register.groupBy(normal_name("nom_entreprise").alias("_known")).agg(F.min("nom_entreprise").alias("nom_entreprise"))
    key = lambda *parts: F.xxhash64(*parts)

    # The number of deletions is a literal in each case, so that short names make few keys.
    few = lambda name, n: F.when(n == 0, _without(name, 0)).when(n == 1, _without(name, 1)).otherwise(_without(name, 2))
    is_long = length > LONG_NAME
    shifts = F.sequence(F.lit(-MAX_EDITS), F.lit(MAX_EDITS))
    # For every length and place that the register's third may have, the text that stands there.
    probes = F.flatten(F.transform(shifts, lambda d: F.flatten(F.transform(_thirds(F.col("_typed"), length + d), lambda t: F.transform(
        shifts, lambda s: key(length + d, t["part"], F.substring(F.col("_typed"), F.greatest(t["at"] + s, F.lit(1)), t["size"]))
    )))))
    asked = names.withColumn("_key", F.explode(F.array_distinct(F.when(is_long, probes).otherwise(few(F.col("_typed"), F.col("_edits"))))))
    size = F.char_length("_known")
    thirds = F.transform(_thirds(F.col("_known"), size), lambda t: key(size, t["part"], F.substring(F.col("_known"), t["at"], t["size"])))
    rests = F.when(size <= LONG_NAME + MAX_EDITS, few(F.col("_known"), F.least(F.floor((size + MAX_EDITS) / CHARACTERS_PER_EDIT), F.lit(MAX_EDITS))))
    keys = F.concat(F.coalesce(rests, F.array().cast("array<bigint>")), F.when(size > LONG_NAME - MAX_EDITS, thirds).otherwise(F.array().cast("array<bigint>")))
    offered = known.where("_known != ''").withColumn("_key", F.explode(F.array_distinct(keys)))

    distance = F.levenshtein("_typed", "_known").cast("long")
    best = (
        # A name makes hundreds of keys, which Spark's size estimate leaves out: it would broadcast them all.
        asked.join(offered.hint("merge"), "_key")
        .where(F.abs(F.char_length("_typed") - F.char_length("_known")) <= F.col("_edits"))
        .withColumn("distance", distance)
        .where("distance <= _edits")
        .groupBy("_typed")
        .agg(F.min(F.struct("distance", "nom_entreprise")).alias("_best"))
    )
    return typed.join(best, "_typed", "left").select("id_compte", "nom_saisi", F.col("_best.nom_entreprise"), F.col("_best.distance"))
