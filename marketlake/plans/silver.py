"""Silver layer: typed postings and the per-posting skill table.

Silver postings are the raw records with eight derived columns (title
profile, salary bounds, experience years). They are one narrow projection of
the input, so building them never shuffles. The skill table is the token join
of ``marketlake.operators.skills`` over the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake import config
from marketlake.functions import cleaning as C
from marketlake.operators import skills as S
from marketlake.sources.tables import RECORD_COLUMNS, ROW_KEY

DERIVED_COLUMNS = (
    "profil_normalise",
    "profil_source",
    "salaire_min_mad",
    "salaire_max_mad",
    "salaire_connu",
    "salaire_median_mad",
    "experience_min_ans",
    "experience_max_ans",
)
SILVER_COLUMNS = RECORD_COLUMNS + DERIVED_COLUMNS
SKILL_COLUMNS = ("id_offre", "profil", "ville", "competence", "famille", "date_pub", "annee", "mois")


def derived_columns(df: DataFrame) -> dict:
    src = C.profile_source(F.col("titre_poste"))
    cols = {"profil_normalise": C.profile(src), "profil_source": src}
    cols.update(C.salary_columns(F.col("salaire_brut")))
    cols.update(C.experience_columns(F.col("experience_requise")))
    return cols


def clean_postings(df: DataFrame) -> DataFrame:
    """Silver postings: every input column unchanged, then the eight derived columns."""
    cols = derived_columns(df)
    extra = [c for c in df.columns if c not in RECORD_COLUMNS]
    return df.select(*RECORD_COLUMNS, *extra, *[cols[c].alias(c) for c in DERIVED_COLUMNS])


def with_derived(df: DataFrame) -> DataFrame:
    """Any table with the posting fields, all columns kept, then the eight derived columns."""
    return df.select("*", *[column.alias(name) for name, column in derived_columns(df).items()])


def silver_postings(df: DataFrame) -> DataFrame:
    """Silver postings with exactly the published columns."""
    return clean_postings(df).select(*SILVER_COLUMNS)


def skill_context(silver: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per-row context carried onto each skill row."""
    return silver.select(
        *ROW_KEY,
        "competences_brut",
        "description",
        "id_offre",
        F.col("profil_normalise").alias("profil"),
        C.city(F.col("ville")).alias("ville"),
        F.col("date_publication").alias("date_pub"),
        *extra,
    )


def extract_skills(
    silver_keyed: DataFrame,
    referentiel: DataFrame,
    boundary: str = "word",
    extra: tuple[str, ...] = (),
    keep_key: bool = False,
) -> DataFrame:
    """Skill rows of row-keyed silver postings (see ``SKILL_COLUMNS``).

    ``extra`` names more silver columns to carry on each skill row, for
    analyses that need them (salary, for instance); ``keep_key`` keeps the
    input row key, for analyses that regroup skills per input row.
    """
    ctx = skill_context(silver_keyed, extra)
    patterns = S.alias_patterns(S.skill_dictionary(referentiel))
    text = S.posting_text(F.col("competences_brut"), F.col("description"))
    tagged = S.tag_rows(
        ctx,
        ROW_KEY,
        text,
        ("id_offre", "profil", "ville", "date_pub", *extra),
        patterns,
        boundary=boundary,
    )
    return tagged.select(
        *(ROW_KEY if keep_key else ()),
        "id_offre",
        "profil",
        "ville",
        "competence",
        "famille",
        "date_pub",
        C.year_slice(F.col("date_pub")).alias("annee"),
        C.month_slice(F.col("date_pub")).alias("mois"),
        *extra,
    )


def detected(skills: DataFrame) -> DataFrame:
    """Skill rows without the 'nothing found' placeholder."""
    return skills.where(F.col("competence") != F.lit(config.NO_SKILL))
