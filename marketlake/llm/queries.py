"""The operators over the standard tables, with production parameters.

Each function takes ``(spark, tables_folder)`` and returns its full result.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import blocks, bpe, centroids, curves, hard_negatives, mixing, quality, secret_scan, sharding, simhash, syncmers, topk, toxicity, urlfilter
from marketlake.llm.tables import small_batches, with_next

MIX_WEIGHTS = (5, 2, 1)  # of the sources in code point order, repeating
MIX_SHARE, MIX_CAP = 1.5, 2
SHARDS = 40
TOP = 10
URL_RULES = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow", "com/de/": "block"}
NEIGHBOURS = 20
POSITIVES, NEGATIVES = 5, 10  # for each anchor, and for each of its positives
NEGATIVE_LOW, NEGATIVE_HIGH = 30, 90  # percent of the positive's score
GRID = 256  # steps between whole numbers, for exact scores and distances
CLUSTERS, CLUSTER_WIDTH, CLUSTER_ROUNDS = 40, 64, 5
SHARD_ROW_BYTES = 16  # that a row takes beside its text

SIMHASH_WORDS, SIMHASH_BITS = 3, 2
TOKENIZER = "byte_bpe_50k.json"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; one in five labelled ids is held out of training."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = toxicity.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score(documents, model)
    return scored.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= 0.5).cast("int").alias("predicted"),
        F.col("toxicity.found").alias("evidence"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    The tokenizer lies in the folder that ``TOKENIZER_DIR`` names.
    """
    spec = bpe.read_tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    made = _table(spark, folder, "documents").select("doc_id", bpe.round_trip(F.col("text"), spec).alias("r"))
    return made.select("doc_id", "r.ids", "r.decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document by fingerprints of three-word shingles."""
    found = simhash.near_duplicates(_table(spark, folder, "documents"), SIMHASH_WORDS, SIMHASH_BITS)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    sized = _table(spark, folder, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size"))
    mixed = mixing.mix(sized, mix_weight, MIX_SHARE, MIX_CAP)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def mix_weight(rank: Column) -> Column:
    """Weight of the source at a position from 0."""
    return F.element_at(F.array(*map(F.lit, MIX_WEIGHTS)), (rank % len(MIX_WEIGHTS) + 1).cast("int"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """A shard for every document: near equal bytes, equal texts together."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, folder, "documents").select(
        "doc_id",
        (F.octet_length(text) + SHARD_ROW_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("text_hash"),
    )
    placed = sharding.assign(rows, F.col("text_hash"), F.col("size"), SHARDS, ["text_hash", "doc_id"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page by rules, and by the links of its host where no rule fits."""
    found = urlfilter.judge(_table(spark, folder, "pages"), URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "trust", "distrust")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten largest inner products of one vector in a hundred with all others, on a grid of 1/1024."""
    table = _table(spark, folder, "embeddings").where(topk.valid(F.col("embedding")))
    grid = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    rows = table.select("vec_id", grid.alias("vector"))
    return topk.search(rows, F.col("vec_id") % 100 == 0, TOP)


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, and of an edit whose second half comes from the next document.

    Each document's likeness to the edit and to the next document comes with the passages they share.
    """
    rows = _table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    small_batches(spark)
    rows = rows.withColumn("fingerprint", syncmers.fingerprints(F.col("text")))
    pairs = with_next(rows, "doc_id", ["text", "fingerprint"])
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    made = pairs.select(
        "doc_id", size.cast("long").alias("n_chars"), "fingerprint", "next_fingerprint", edited.alias("edited"),
        syncmers.shared(F.col("text"), edited, F.col("next_text")).alias("shared"),
    ).withColumn("edited_fingerprint", syncmers.fingerprints(F.col("edited")))
    return made.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        syncmers.likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        syncmers.likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
        F.col("shared")[0].alias("shared_edited"),
        F.col("shared")[1].alias("shared_next"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known kinds, and all spans."""
    found = secret_scan.find(_table(spark, folder, "documents"))
    named = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("spans", lambda s: s["kind"] != "random")
    return found.select(
        "doc_id",
        *map(count, secret_scan.KINDS[:3]),
        F.sha2(named(known).cast("binary"), 256).alias("base_sha256"),
        named(F.col("spans")).alias("spans"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document; one in five labelled ids is held out of training."""
    documents = _table(spark, folder, "documents").select("doc_id", "text", "source", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = quality.fit(documents, _table(spark, folder, "labels").where(~held_out))
    scored = quality.score(documents, model)
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality").alias("score"), (F.col("quality") >= 0.5).cast("int").alias("keep"))


def approximate_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """About twenty nearest vectors by inner product, for one vector in twenty."""
    table = _table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return curves.search(table, F.col("vec_id") % 20 == 0, NEIGHBOURS)


def hard_negative_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of one vector in a hundred, with one label in seven moved on to make noisy labels."""
    table = _table(spark, folder, "embeddings").where(blocks.finite(F.col("embedding")))
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = table.select("vec_id", label.alias("label"), blocks.on_grid(F.col("embedding"), GRID).alias("vector"))
    return hard_negatives.mine(rows, F.col("vec_id") % 100 == 0, POSITIVES, NEGATIVES, NEGATIVE_LOW, NEGATIVE_HIGH)


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Forty clusters of all vectors, with centroids drawn by a hash of the id."""
    table = _table(spark, folder, "embeddings").where(blocks.finite(F.col("embedding")) & (F.size("embedding") == CLUSTER_WIDTH))
    rows = table.select("vec_id", blocks.on_grid(F.col("embedding"), GRID).alias("vector"))
    drawn = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    return centroids.cluster(rows, CLUSTERS, CLUSTER_ROUNDS, drawn).drop("vector")
