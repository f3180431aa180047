"""Suggest a job profile for postings whose title says nothing.

A naive Bayes classifier learns the words of descriptions and skill lists from
postings that the title rules do classify. The texts are read once: learning
and suggesting both use the stored numbers of their words. The model keeps one
weight for each profile and hashed word, whatever the number of postings. About
a fifth of the ids is kept out to measure it.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake import config

WORD_BUCKETS = 1 << 16
# Weight of a word never seen with a profile. The usual 1 would add more made-up than real words to rare profiles.
SMOOTHING = 0.01
HELD_OUT_IN = 5  # one id in this many is kept out of learning


def words(df: DataFrame) -> Column:
    """Lower-case words of the description and the skill list; empty without either."""
    text = F.lower(F.concat_ws(" ", "description", "competences_brut"))
    # Cutting at the characters between words is faster than extracting the words; only the ends can be empty.
    return F.array_remove(F.split(text, r"(?U)[^\w+#.]+"), "")


def word_vectors(silver: DataFrame) -> DataFrame:
    """Every posting with the hashed words of its texts: id_offre, profil_normalise, appris, _mots.

    ``fit`` and ``suggest`` read it several times, so it should be stored; they
    accept silver postings too, whose texts they then cut on each pass.
    """
    if "_mots" in silver.columns:
        return silver
    texts = silver.select("id_offre", "profil_normalise", words(silver).alias("mots"))
    hashed = HashingTF(inputCol="mots", outputCol="_mots", numFeatures=WORD_BUCKETS, binary=True).transform(texts)
    return hashed.select("id_offre", "profil_normalise", is_learned().alias("appris"), "_mots")


def fit(postings: DataFrame) -> PipelineModel:
    """Learn from the postings with a profile; fails if there are none."""
    learned = word_vectors(postings).where("appris").select("profil_normalise", "_mots")
    names = StringIndexer(inputCol="profil_normalise", outputCol="_label", stringOrderType="alphabetAsc").fit(learned)
    steps = [
        names,
        NaiveBayes(
            featuresCol="_mots", labelCol="_label", predictionCol="_guess", probabilityCol="_odds", rawPredictionCol="_raw", smoothing=SMOOTHING
        ),
        IndexToString(inputCol="_guess", outputCol="profil_suggere", labels=names.labels),
    ]
    return Pipeline(stages=steps).fit(learned)


def is_learned() -> Column:
    """Whether the model learns from a posting: it has a profile, and its id is not kept out."""
    kept_out = F.pmod(F.xxhash64("id_offre"), F.lit(HELD_OUT_IN)) == 0
    return (F.col("profil_normalise") != config.DEFAULT_PROFILE) & ~kept_out


def suggest(postings: DataFrame, model: PipelineModel) -> DataFrame:
    """A profile for every posting: id_offre, profil_normalise, appris, profil_suggere, confiance."""
    scorer = PipelineModel(model.stages[1:])
    return scorer.transform(word_vectors(postings)).select(
        "id_offre", "profil_normalise", "appris", "profil_suggere", F.array_max(vector_to_array("_odds")).alias("confiance")
    )


def held_out_accuracy(suggested: DataFrame) -> DataFrame:
    """Share of right suggestions over the postings kept out, and what the most frequent profile would reach.

    Columns: nb_offres, part_juste, part_profil_frequent; both shares are null if nothing was kept out.
    """
    measured = suggested.where(~F.col("appris") & (F.col("profil_normalise") != config.DEFAULT_PROFILE))
    per_profile = measured.groupBy("profil_normalise").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("profil_suggere") == F.col("profil_normalise")).alias("right")
    )
    total = F.sum("n")
    return per_profile.agg(
        F.coalesce(total, F.lit(0)).alias("nb_offres"),
        F.try_divide(F.sum("right"), total).alias("part_juste"),
        F.try_divide(F.max("n"), total).alias("part_profil_frequent"),
    )
