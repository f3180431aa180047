"""Readers for file-based inputs: JSON feed files and the JSON skill dictionary.

Feed files are whole JSON documents (an object with an ``offres`` array,
possibly with an ``export`` or ``metadata`` header), one per delivery. They
are read as one row per file in the shape of the ``flux`` table, so every
feed job (landing, quarantine, scan, upsert) runs on them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_DICTIONARY_SCHEMA = "familles map<string, map<string, array<string>>>"


def read_feed_files(spark: SparkSession, folder: str, pattern: str = "*.json") -> DataFrame:
    """One row per feed file found under ``folder`` (recursively): fichier, recu_le, contenu.

    ``recu_le`` is the file's modification time. A file is one JSON document,
    so it cannot be split; each file is read whole by one task.
    """
    df = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", pattern)
        .text(folder, wholetext=True)
    )
    return df.select(
        F.col("_metadata.file_path").alias("fichier"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("recu_le"),
        F.col("value").alias("contenu"),
    )


def read_skill_dictionary(spark: SparkSession, path: str) -> DataFrame:
    """The skill dictionary file ``{"familles": {famille: {competence: [aliases]}}}`` as a table.

    Columns match the ``referentiel`` table: id_entree (position of the
    skill in the file, from 1), famille, competence, aliases.
    """
    doc = spark.read.option("multiLine", True).schema(_DICTIONARY_SCHEMA).json(path)
    fams = doc.select(F.posexplode("familles").alias("fpos", "famille", "skills"))
    skills = fams.select("fpos", "famille", F.posexplode("skills").alias("spos", "competence", "aliases"))
    # The dictionary is one small document, so one ordered window is fine.
    in_file_order = Window.orderBy("fpos", "spos")
    return skills.select(
        F.row_number().over(in_file_order).cast("long").alias("id_entree"),
        "famille",
        "competence",
        F.coalesce("aliases", F.array().cast("array<string>")).alias("aliases"),
    )
