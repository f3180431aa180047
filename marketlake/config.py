"""Business constants of the job-market pipeline.

Every value here is a default that callers can override through function
parameters. Labels stay in French because they are part of the data contract
of the silver and gold tables.
"""

from __future__ import annotations

# Profile given to a title that no rule matches.
DEFAULT_PROFILE = "Autre IT"

# Ordered title rules: (profile, patterns). A rule fires when any of its
# patterns occurs in the lower-cased, stripped title; every rule that fires
# overwrites the previous result, so the last matching rule wins.
TITLE_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("Data Engineer", (r"data\s*eng", r"ingénieur\s+data")),
    ("Data Engineer", (r"etl\s*dev", r"pipeline\s*dev", r"ingénieur\s+etl")),
    ("Data Analyst", (r"data\s*analyst", r"data\s*analytics", r"analyste?\s+data", r"bi\s+anal")),
    ("Data Analyst", (r"business\s+intel", r"ingénieur\s+bi", r"développeur\s+bi")),
    ("Data Analyst", (r"reporting\s+anal", r"reporting\s+spec", r"reporting\s+officer")),
    ("Data Scientist", (r"data\s*scientist", r"data\s*science", r"machine\s*learn", r"ml\s*eng", r"ia\s*eng")),
    ("Data Scientist", (r"deep\s*learn", r"nlp\s*eng", r"computer\s*vision")),
    ("Développeur Full Stack", (r"full\s*stack",)),
    ("Développeur Backend", (r"back[\s-]*end",)),
    ("Développeur Frontend", (r"front[\s-]*end",)),
    ("Développeur Mobile", (r"dev\s+mobile", r"developpeur\s+mobile", r"developer\s+mobile", r"ios\s+dev", r"android\s+dev")),
    ("DevOps / SRE", (r"devops", r"sre", r"site\s*reliab")),
    ("Cloud Engineer", (r"cloud\s*arch", r"cloud\s*eng", r"cloud\s*admin", r"aws\s+eng", r"gcp\s+eng", r"azure\s+eng")),
    ("Admin Systèmes & Réseaux", (r"sysadmin", r"système", r"réseau\s+inf", r"network\s+eng")),
    ("Cybersécurité", (r"cyber", r"sécurité\s+info", r"pentester", r"soc\s+anal")),
    ("Chef de Projet IT", (r"chef\s+de\s+proj", r"project\s+man", r"scrum\s*master")),
    ("Architecte IT", (r"architecte?\s+log", r"architecte?\s+tech", r"architecte?\s+data", r"architecte?\s+cloud", r"architecte?\s+sol")),
)

# Salary parsing: pay texts meaning "unknown" (compared after lower-casing),
# the euro to dirham rate, and the plausible monthly range in MAD.
SALARY_PLACEHOLDERS = ("", "null", "confidentiel", "selon profil")
EUR_TO_MAD = 10.8
SALARY_FLOOR_MAD = 3000.0
SALARY_CEILING_MAD = 100000.0

# Experience parsing keywords, tested in this order on the lower-cased text.
JUNIOR_WORDS = ("débutant", "junior", "stage", "sans expérience")
SENIOR_WORDS = ("senior", "confirmé", "expert", "lead")
JUNIOR_YEARS = (0, 2)
SENIOR_MIN_YEARS = 5

# Experience bands on the minimum years: (label, lowest, highest or None).
EXPERIENCE_BANDS = (
    ("0 - Débutant", 0, 0),
    ("1-2 ans", 1, 2),
    ("3-4 ans", 3, 4),
    ("5-7 ans", 5, 7),
    ("8+ ans - Senior", 8, None),
)

# Remote-policy words: a posting is remote-friendly when its lower-cased
# policy text contains any of them.
REMOTE_WORDS = ("télétravail", "remote", "hybride")

# Skill tagging labels for postings where nothing is found.
NO_SKILL = "non_détecté"
NO_SKILL_FAMILY = "inconnu"

# Bronze folder keys.
UNKNOWN_SOURCE_KEY = "inconnu"
UNKNOWN_MONTH_KEY = "date_inconnue"

# Report parameters.
DATA_PROFILES = ("Data Engineer", "Data Analyst", "Data Scientist")
DISTRIBUTION_PROFILES = DATA_PROFILES + ("Développeur Full Stack", "DevOps / SRE")
MAIN_CITIES = ("Casablanca", "Rabat", "Tanger", "Marrakech", "Fès")
COMPARED_CITY = "Tanger"
REFERENCE_CITY = "Casablanca"

# Gold table names, in build order.
GOLD_TABLES = (
    "top_competences",
    "salaires_par_profil",
    "offres_par_ville",
    "entreprises_recruteurs",
    "tendances_mensuelles",
)
SILVER_POSTINGS_TABLE = "offres_clean"
SILVER_SKILLS_TABLE = "competences"
