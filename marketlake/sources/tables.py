"""Schemas and readers of the raw input tables.

Inputs are Parquet tables named after their content (``offres``, ``flux``,
``referentiel``, ``villes``, ``entreprises``, ``documents``) inside one folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# The 17 fields of a job posting, in feed order.
POSTING_FIELDS = (
    ("id_offre", T.StringType()),
    ("source", T.StringType()),
    ("titre_poste", T.StringType()),
    ("description", T.StringType()),
    ("competences_brut", T.StringType()),
    ("entreprise", T.StringType()),
    ("ville", T.StringType()),
    ("type_contrat", T.StringType()),
    ("experience_requise", T.StringType()),
    ("salaire_brut", T.StringType()),
    ("niveau_etudes", T.StringType()),
    ("secteur", T.StringType()),
    ("date_publication", T.StringType()),
    ("date_expiration", T.StringType()),
    ("nb_postes", T.LongType()),
    ("teletravail", T.StringType()),
    ("langue_requise", T.ArrayType(T.StringType())),
)
POSTING_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in POSTING_FIELDS])
POSTING_COLUMNS = tuple(n for n, _ in POSTING_FIELDS)

# A landed posting record: the posting plus the file that delivered it and
# when it arrived.
RECORD_COLUMNS = POSTING_COLUMNS + ("fichier_source", "recu_le")
RECORD_SCHEMA = T.StructType(
    list(POSTING_SCHEMA.fields)
    + [
        T.StructField("fichier_source", T.StringType(), True),
        T.StructField("recu_le", T.TimestampNTZType(), True),
    ]
)

FLUX_SCHEMA = T.StructType(
    [
        T.StructField("fichier", T.StringType(), False),
        T.StructField("recu_le", T.TimestampNTZType(), False),
        T.StructField("contenu", T.StringType(), False),
    ]
)

# Hidden columns that identify one physical input row, so that repeated rows
# stay apart in per-row operators. They come from the Parquet file metadata
# and are stable when a task is retried.
ROW_KEY = ("_rk_file", "_rk_row")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def with_row_key(df: DataFrame) -> DataFrame:
    """Attach a per-row key to a DataFrame read straight from files.

    The key is a hash of the file path and the row's index in that file, both
    taken from the file-source metadata, so it is deterministic across task
    retries and distinguishes rows that repeat verbatim.
    """
    return df.withColumns(
        {
            ROW_KEY[0]: F.xxhash64(F.col("_metadata.file_path")),
            ROW_KEY[1]: F.col("_metadata.row_index"),
        }
    )


def read_postings(spark: SparkSession, data_dir: str, keyed: bool = False) -> DataFrame:
    """Read the landed posting records (``offres``), optionally row-keyed."""
    df = read_table(spark, data_dir, "offres")
    return with_row_key(df) if keyed else df
