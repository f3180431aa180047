"""Cleaning expressions on hand-built rows, including awkward values."""

import pytest
from pyspark.sql import functions as F

from marketlake.functions import cleaning as C


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


TITLES = [
    ("Big Data Engineer", "Data Engineer"),
    ("ETL Developer", "Data Engineer"),
    ("DATA ANALYST", "Data Analyst"),
    ("Ingénieur Big Data", "Data Analyst"),
    ("Reporting Officer", "Data Analyst"),
    ("Data Scientist", "Data Scientist"),
    ("HTML Engineer", "Data Scientist"),
    ("Computer Vision Lead", "Data Scientist"),
    ("Dev Fullstack", "Développeur Full Stack"),
    ("Back-End Developer", "Développeur Backend"),
    ("Frontend Developer", "Développeur Frontend"),
    ("Android Developer", "Développeur Mobile"),
    ("Fullstack / DevOps", "DevOps / SRE"),
    ("Cloud Architect", "Cloud Engineer"),
    ("Ingénieur Système", "Admin Systèmes & Réseaux"),
    ("SOC Analyst", "Cybersécurité"),
    ("Scrum Master", "Chef de Projet IT"),
    ("Architecte Cloud", "Architecte IT"),
    ("Développeur Mobile", "Autre IT"),
    ("System Administrator", "Autre IT"),
    ("AI Engineer", "Autre IT"),
    ("Analyste BI", "Autre IT"),
    ("Full-Stack Developer", "Autre IT"),
    ("\tData Engineer (H/F)  ", "Data Engineer"),
    (None, "Autre IT"),
]


def test_title_profiles(spark):
    got = one_col(spark, [t for t, _ in TITLES], lambda c: C.profile(C.profile_source(c)))
    assert got == [p for _, p in TITLES]


def test_profile_source_strips_unicode_space(spark):
    got = one_col(spark, ["  Data\tEngineer \n", None, ""], C.profile_source)
    assert got == ["data\tengineer", None, ""]


SALARIES = [
    ("9000-14000 MAD", 9000.0, 14000.0),
    ("7K-9.5K", 7000.0, 9500.0),
    ("32.3k", 32299.0, 32299.0),
    ("1000-2000 EUR", 10800.0, 21600.0),
    ("2k€", 21600.0, 21600.0),
    ("12 000 DH", 12000.0, 12000.0),
    ("12\u202f000 DH", 12000.0, 12000.0),  # narrow no-break space is deleted
    ("14000-9000", 9000.0, 14000.0),
    ("8000-9000 + 13e mois", 8000.0, 9000.0),
    ("3000-100000", 3000.0, 100000.0),
    ("5000 selon valeur", 54000.0, 54000.0),
    ("2999-5000", None, None),
    ("5000-9500 EUR", None, None),
    ("7-9K", None, None),
    ("7K 9K", None, None),
    ("12,000 MAD", None, None),
    ("12\u00a0000 MAD", None, None),  # no-break space is kept and splits the number
    ("A négocier", None, None),
    ("Confidentiel", None, None),
    ("SELON PROFIL", None, None),
    ("null", None, None),
    ("", None, None),
    ("99999999999999999999999k", None, None),
    (None, None, None),
]


def test_salaries(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(SALARIES)], "i int, s string")
    cols = C.salary_columns(F.col("s"))
    rows = df.orderBy("i").select(*[v.alias(k) for k, v in cols.items()]).collect()
    for (text, lo, hi), r in zip(SALARIES, rows):
        assert r["salaire_min_mad"] == (None if lo is None else pytest.approx(lo)), text
        assert r["salaire_max_mad"] == (None if hi is None else pytest.approx(hi)), text
        assert r["salaire_connu"] is (lo is not None), text
        if lo is not None:
            assert r["salaire_median_mad"] == pytest.approx((lo + hi) / 2)
    assert rows[2]["salaire_min_mad"] == 32299.0  # truncated, not rounded


EXPERIENCE = [
    ("3-5 ans", 3, 5),
    ("2 à 6 ans", 2, 6),
    ("7-2 ans", 7, 2),
    ("6-12 mois", 6, 12),
    ("min 4 ans", 4, None),
    ("3 to 5 years", 5, None),
    ("Junior 3-5 ans", 0, 2),
    ("Senior ou junior", 0, 2),
    ("Confirmé", 5, None),
    ("5+ ans", None, None),
    ("Debutant", None, None),
    ("Sans expérience", 0, 2),
    ("2 ans", 2, None),
    (None, None, None),
]


def test_experience(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _, _) in enumerate(EXPERIENCE)], "i int, s string")
    cols = C.experience_columns(F.col("s"))
    rows = df.orderBy("i").select(*[v.alias(k) for k, v in cols.items()]).collect()
    assert [(r[0], r[1]) for r in rows] == [(lo, hi) for _, lo, hi in EXPERIENCE]


def test_city_case_only(spark):
    got = one_col(spark, ["EL JADIDA", "casa", "tng", " Rabat", "", None, "fès"], C.city)
    assert got == ["El jadida", "Casa", "Tng", " rabat", "", None, "Fès"]


def test_remote_flag(spark):
    got = one_col(spark, ["Pas de télétravail", "HYBRIDE", "Full Remote", "teletravail", "Présentiel", "", None], C.is_remote)
    assert got == [True, True, True, False, False, False, False]


def test_period_slices(spark):
    got = one_col(spark, ["09/03/2024", "2024-3-5", "", None, "2024-11-30"], lambda c: F.struct(C.year_slice(c), C.month_slice(c)))
    assert [tuple(g) if g is not None else None for g in got] == [
        ("09/0", "/2"),
        ("2024", "3-"),
        ("", ""),
        (None, None),
        ("2024", "11"),
    ]


def test_bronze_keys(spark):
    sources = ["Job Board", None, "x", "x", "x", "x", "x", "x", "x"]
    dates = ["2024-03-09", "2023-02-31", "2023-1", "2023-1-5", "2023-13-01", "09/03/2024", "", None, "2024-03-09T09:30:00"]
    df = spark.createDataFrame(list(zip(range(9), sources, dates)), "i int, s string, d string")
    rows = df.orderBy("i").select(C.source_key(F.col("s")), C.month_key(F.col("d"))).collect()
    assert [tuple(r) for r in rows] == [
        ("job_board", "2024_03"),
        ("inconnu", "2023_02"),
        ("x", "2023_01"),
        ("x", "date_inconnue"),
        ("x", "date_inconnue"),
        ("x", "date_inconnue"),
        ("x", "date_inconnue"),
        ("x", "date_inconnue"),
        ("x", "2024_03"),
    ]


def test_iso_date_validation(spark):
    got = one_col(spark, ["2024-02-29", "2023-02-29", "2024-2-01", "2024-02-01T10:00", None], lambda c: C.iso_date(c).isNotNull())
    assert got == [True, False, False, False, False]


def test_exact_pct_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 8), (1, 3), (2, 3), (0, 5), (3, 0), (1, 16)], "n long, d long")
    got = [r[0] for r in df.select(C.exact_pct(F.col("n"), F.col("d"), 1)).collect()]
    assert got == [12.5, 33.3, 66.7, 0.0, None, 6.3]


def test_experience_bands(spark):
    got = one_col(spark, [0, 1, 2, 3, 4, 5, 7, 8, 30, None], C.experience_band, "int")
    assert got == ["0 - Débutant", "1-2 ans", "1-2 ans", "3-4 ans", "3-4 ans", "5-7 ans", "5-7 ans",
                   "8+ ans - Senior", "8+ ans - Senior", None]
