"""From a table of web documents to token ids for training, in five stages.

Each stage takes ``(spark, documents, tables_folder)`` and returns the documents
it keeps; ``run`` writes each result to the shared run folder and hands it on.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import bpe, mixing, queries, secret_scan, simhash, toxicity
from marketlake.llm.tables import keep


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    model = toxicity.fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return toxicity.score(docs, model, name="_toxicity").where("_toxicity.score < 0.5").drop("_toxicity")


def _with_row(docs: DataFrame) -> tuple[DataFrame, str]:
    """A stored copy with a column that tells rows apart, and that column's name; ids may be null or repeated."""
    name = "_row"
    while name in docs.columns:
        name += "_"
    return keep(docs.withColumn(name, F.monotonically_increasing_id()), "documents"), name


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first row of each group of near-duplicates, whatever the ids."""
    rows, row = _with_row(docs)
    groups = simhash.near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), queries.SIMHASH_WORDS, queries.SIMHASH_BITS)
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(row))
    return rows.join(copies, row, "left_anti").select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark; a column n_chars follows."""
    masked = secret_scan.mask(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target shares."""
    rows, row = _with_row(docs)
    sized = rows.select(F.col(row).alias("doc_id"), "source", mixing.count_words(F.col("text")).alias("size"))
    plan = mixing.mix(sized, queries.mix_weight, queries.MIX_SHARE, queries.MIX_CAP)
    taken = plan.where("copies > 0").select(F.col("doc_id").alias(row), F.array_repeat(F.lit(0), F.col("copies").cast("int")).alias(f"{row}s"))
    return rows.join(taken, row).withColumn(f"{row}s", F.explode(f"{row}s")).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each text, with the columns that a training reader needs."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER)
    encoded = bpe.tokenize(docs.select("doc_id", "source", "lang", "text"), path).drop("text")
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents table through all stages."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
