"""SQL oracles (DuckDB dialect) for the jobs of ``marketlake.plans.jobs``.

Each constant computes, straight from the input tables registered as views
under their names (``offres``, ``referentiel``, ``villes``, ``entreprises``,
``documents``), what the job of the same name returns. They are written
independently of the Spark code, as a brute-force statement of the rules,
and serve as test oracles.
"""

from __future__ import annotations

from marketlake import config

# Unicode white space (what Java's (?U)\s matches), for RE2 character classes.
WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WORD = r"\pL\pN_"


def _re2(pattern: str) -> str:
    return pattern.replace(r"[\s-]", "[" + WS + "-]").replace(r"\s", "[" + WS + "]")


def _profile_case(src: str) -> str:
    whens = " ".join(
        f"WHEN regexp_matches({src}, '{'|'.join(_re2(p) for p in pats)}') THEN '{name}'"
        for name, pats in reversed(config.TITLE_RULES)
    )
    return f"CASE {whens} ELSE '{config.DEFAULT_PROFILE}' END"


def _contains_any(col: str, words) -> str:
    return "(" + " OR ".join(f"contains({col}, '{w}')" for w in words) + ")"


_EXP_RANGE = f"([0-9]+)[{WS}]*[-àa][{WS}]*([0-9]+)"
_EXP_MIN = f"([0-9]+)[{WS}]*(?:an|year)"
_PLACEHOLDERS = ", ".join(f"'{p}'" for p in config.SALARY_PLACEHOLDERS)

# Silver postings: every offres column plus the eight derived columns.
SILVER_CTE = f"""
silver_base AS (
  SELECT *,
    regexp_replace(lower(titre_poste), '^[{WS}]+|[{WS}]+$', '', 'g') AS profil_source,
    replace(replace(lower(salaire_brut), ' ', ''), chr(8239), '') AS _s1,
    lower(experience_requise) AS _e
  FROM offres
),
silver_tok AS (
  SELECT *,
    (contains(_s1, 'eur') OR contains(_s1, '€')) AS _eur,
    regexp_extract_all(replace(replace(replace(replace(_s1, 'eur', ''), '€', ''), 'mad', ''), 'dh', ''),
                       '(?s)[0-9]+(?:\\.[0-9]+)?k|.') AS _tok
  FROM silver_base
),
silver_num AS (
  SELECT *,
    regexp_extract_all(array_to_string(list_transform(_tok, lambda t: CASE WHEN length(t) > 1 AND suffix(t, 'k')
        THEN coalesce(CAST(TRY_CAST(trunc(TRY_CAST(left(t, length(t) - 1) AS DOUBLE) * 1000) AS BIGINT) AS VARCHAR),
                      '999999999999999999999999')
        ELSE t END), ''), '[0-9]+(?:\\.[0-9]+)?') AS _nums
  FROM silver_tok
),
silver_amt AS (
  SELECT *,
    TRY_CAST(_nums[1] AS DOUBLE) * (CASE WHEN _eur THEN CAST({config.EUR_TO_MAD} AS DOUBLE) ELSE 1.0 END) AS _a1,
    TRY_CAST(coalesce(_nums[2], _nums[1]) AS DOUBLE) * (CASE WHEN _eur THEN CAST({config.EUR_TO_MAD} AS DOUBLE) ELSE 1.0 END) AS _a2
  FROM silver_num
),
silver_flag AS (
  SELECT *,
    CASE WHEN salaire_brut IS NULL OR lower(salaire_brut) IN ({_PLACEHOLDERS}) THEN false
         WHEN _a1 IS NULL OR _a2 IS NULL THEN false
         WHEN least(_a1, _a2) < {config.SALARY_FLOOR_MAD} OR greatest(_a1, _a2) > {config.SALARY_CEILING_MAD} THEN false
         ELSE true END AS salaire_connu
  FROM silver_amt
),
silver AS (
  SELECT id_offre, source, titre_poste, description, competences_brut, entreprise, ville, type_contrat,
    experience_requise, salaire_brut, niveau_etudes, secteur, date_publication, date_expiration, nb_postes,
    teletravail, langue_requise, fichier_source, recu_le,
    {_profile_case('profil_source')} AS profil_normalise,
    profil_source,
    CASE WHEN salaire_connu THEN least(_a1, _a2) END AS salaire_min_mad,
    CASE WHEN salaire_connu THEN greatest(_a1, _a2) END AS salaire_max_mad,
    salaire_connu,
    CASE WHEN salaire_connu THEN (least(_a1, _a2) + greatest(_a1, _a2)) / 2 END AS salaire_median_mad,
    CAST(CASE WHEN _e IS NULL THEN NULL
         WHEN {_contains_any('_e', config.JUNIOR_WORDS)} THEN {config.JUNIOR_YEARS[0]}
         WHEN {_contains_any('_e', config.SENIOR_WORDS)} THEN {config.SENIOR_MIN_YEARS}
         WHEN regexp_matches(_e, '{_EXP_RANGE}') THEN TRY_CAST(regexp_extract(_e, '{_EXP_RANGE}', 1) AS INTEGER)
         WHEN regexp_matches(_e, '{_EXP_MIN}') THEN TRY_CAST(regexp_extract(_e, '{_EXP_MIN}', 1) AS INTEGER)
         END AS INTEGER) AS experience_min_ans,
    CAST(CASE WHEN _e IS NULL THEN NULL
         WHEN {_contains_any('_e', config.JUNIOR_WORDS)} THEN {config.JUNIOR_YEARS[1]}
         WHEN {_contains_any('_e', config.SENIOR_WORDS)} THEN NULL
         WHEN regexp_matches(_e, '{_EXP_RANGE}') THEN TRY_CAST(regexp_extract(_e, '{_EXP_RANGE}', 2) AS INTEGER)
         END AS INTEGER) AS experience_max_ans
  FROM silver_flag
)"""


def _city(col: str) -> str:
    return f"(upper(left({col}, 1)) || lower(substr({col}, 2)))"


def _remote(col: str) -> str:
    return "coalesce(" + _contains_any(f"lower({col})", config.REMOTE_WORDS) + ", false)"


def _pct(num: str, den: str, places: int) -> str:
    scale = 10**places
    return (
        f"CASE WHEN {den} > 0 THEN CAST((2 * {100 * scale} * CAST({num} AS BIGINT) + {den}) // (2 * {den}) AS DOUBLE)"
        f" / {float(scale)} END"
    )


def _mean0(expr: str) -> str:
    return f"round(sum(CAST({expr} AS DECIMAL(20,4))) / count({expr}), 0)"


def _source_key(col: str) -> str:
    return f"coalesce(replace(lower({col}), ' ', '_'), '{config.UNKNOWN_SOURCE_KEY}')"


def _month_key(col: str) -> str:
    head = f"left({col}, 7)"
    return (
        f"CASE WHEN regexp_matches({head}, '^[0-9]{{4}}-[0-9]{{1,2}}$')"
        f" AND CAST(regexp_extract({head}, '^[0-9]{{4}}-([0-9]{{1,2}})$', 1) AS INTEGER) BETWEEN 1 AND 12"
        f" THEN left({col}, 4) || '_' || lpad(CAST(CAST(regexp_extract({head}, '^[0-9]{{4}}-([0-9]{{1,2}})$', 1)"
        f" AS INTEGER) AS VARCHAR), 2, '0') ELSE '{config.UNKNOWN_MONTH_KEY}' END"
    )


def _iso_date(col: str) -> str:
    return f"CASE WHEN regexp_matches({col}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN CAST(try_strptime({col}, '%Y-%m-%d') AS DATE) END"


def _band(col: str) -> str:
    whens = " ".join(
        f"WHEN {col} >= {lo}" + ("" if hi is None else f" AND {col} <= {hi}") + f" THEN '{label}'"
        for label, lo, hi in config.EXPERIENCE_BANDS
    )
    return f"CASE {whens} END"


def _in(values) -> str:
    return "(" + ", ".join(f"'{v}'" for v in values) + ")"


CLASSIFY_TITLES_SQL = f"WITH {SILVER_CTE} SELECT id_offre, titre_poste, profil_source, profil_normalise FROM silver"

NORMALIZE_SALARIES_SQL = (
    f"WITH {SILVER_CTE} SELECT id_offre, salaire_brut, salaire_min_mad, salaire_max_mad, salaire_connu,"
    " salaire_median_mad FROM silver"
)

NORMALIZE_EXPERIENCE_SQL = (
    f"WITH {SILVER_CTE} SELECT id_offre, experience_requise, experience_min_ans, experience_max_ans FROM silver"
)

NORMALIZE_CITIES_SQL = f"""
SELECT ville AS ville_brute, {_city('ville')} AS ville, count(*) AS nb_offres FROM offres GROUP BY ville
"""

REMOTE_FLAG_SQL = f"""
SELECT teletravail, {_remote('teletravail')} AS remote, count(*) AS nb_offres FROM offres GROUP BY teletravail
"""

PUBLICATION_PERIOD_SQL = """
SELECT date_publication, substr(date_publication, 1, 4) AS annee, substr(date_publication, 6, 2) AS mois,
       count(*) AS nb_offres
FROM offres GROUP BY date_publication
"""

EXPERIENCE_BANDS_SQL = f"""
WITH {SILVER_CTE}
SELECT {_band('experience_min_ans')} AS tranche_experience, count(*) AS nb_offres
FROM silver WHERE experience_min_ans IS NOT NULL GROUP BY 1
"""

NON_EMPTY_FILTER_SQL = """
SELECT id_offre, fichier_source, entreprise FROM offres WHERE entreprise IS NOT NULL AND entreprise <> ''
"""

TITLE_COVERAGE_SQL = f"""
WITH {SILVER_CTE}
SELECT count(*) AS nb_offres, count(*) FILTER (WHERE profil_normalise = '{config.DEFAULT_PROFILE}') AS nb_autre_it,
       count(*) - count(*) FILTER (WHERE profil_normalise = '{config.DEFAULT_PROFILE}') AS nb_classees
FROM silver
"""

SALARY_COVERAGE_SQL = f"""
WITH {SILVER_CTE}, c AS (SELECT count(*) AS n, count(*) FILTER (WHERE salaire_connu) AS k FROM silver)
SELECT n AS nb_offres, k AS nb_salaire_connu, {_pct('k', 'n', 1)} AS pct_salaire_connu FROM c
"""

BRONZE_PARTITION_KEYS_SQL = f"""
SELECT id_offre, fichier_source, source, date_publication, {_source_key('source')} AS source_key,
       {_month_key('date_publication')} AS month_key
FROM offres
"""

GOLD_SALARY_BY_PROFILE_SQL = f"""
WITH {SILVER_CTE}
SELECT profil_normalise AS profil, count(*) AS nb_offres,
       count(*) FILTER (WHERE salaire_connu) AS nb_offres_avec_salaire,
       round(median(salaire_median_mad) FILTER (WHERE salaire_connu), 0) AS salaire_median_mad,
       {_mean0('CASE WHEN salaire_connu THEN salaire_median_mad END')} AS salaire_moyen_mad,
       round(min(salaire_min_mad) FILTER (WHERE salaire_connu), 0) AS salaire_min_observe,
       round(max(salaire_max_mad) FILTER (WHERE salaire_connu), 0) AS salaire_max_observe
FROM silver GROUP BY profil_normalise HAVING count(*) >= 5
"""

GOLD_OFFERS_BY_CITY_SQL = f"""
WITH {SILVER_CTE}
SELECT {_city('ville')} AS ville, profil_normalise AS profil, count(*) AS nb_offres,
       count(*) FILTER (WHERE {_remote('teletravail')}) AS nb_offres_remote
FROM silver WHERE ville IS NOT NULL AND ville <> '' GROUP BY 1, 2
"""

GOLD_TOP_RECRUITERS_SQL = f"""
WITH {SILVER_CTE}
SELECT entreprise, count(*) AS nb_offres_publiees, count(DISTINCT profil_normalise) AS nb_profils_differents,
       {_mean0('CASE WHEN salaire_connu THEN salaire_median_mad END')} AS salaire_moyen_propose,
       min(date_publication) AS premiere_offre, max(date_publication) AS derniere_offre
FROM silver WHERE entreprise IS NOT NULL AND entreprise <> ''
GROUP BY entreprise HAVING count(*) >= 3
ORDER BY nb_offres_publiees DESC, entreprise ASC LIMIT 100
"""

GOLD_MONTHLY_TRENDS_SQL = f"""
WITH {SILVER_CTE}
SELECT substr(date_publication, 1, 4) AS annee, substr(date_publication, 6, 2) AS mois, profil_normalise AS profil,
       count(*) AS nb_offres, {_mean0('CASE WHEN salaire_connu THEN salaire_median_mad END')} AS salaire_moyen_mois
FROM silver WHERE date_publication IS NOT NULL AND date_publication <> '' GROUP BY 1, 2, 3
"""

NATIONAL_SALARIES_SQL = f"""
WITH g AS ({GOLD_SALARY_BY_PROFILE_SQL})
SELECT profil, nb_offres_avec_salaire AS echantillon, salaire_median_mad AS mediane_nationale,
       salaire_min_observe AS minimum_observe, salaire_max_observe AS maximum_observe
FROM g WHERE profil <> '{config.DEFAULT_PROFILE}' AND nb_offres_avec_salaire >= 10
"""

CITY_REMOTE_SHARE_SQL = f"""
WITH g AS ({GOLD_OFFERS_BY_CITY_SQL}),
c AS (SELECT ville, sum(nb_offres) AS t, sum(nb_offres_remote) AS r FROM g
      WHERE ville IN {_in(config.MAIN_CITIES)} GROUP BY ville)
SELECT ville, t AS total_offres, r AS total_remote, {_pct('r', 't', 1)} AS pct_remote_global FROM c
"""

CITY_COMPARISON_SQL = f"""
WITH g AS ({GOLD_OFFERS_BY_CITY_SQL}),
c AS (SELECT profil,
        coalesce(sum(nb_offres) FILTER (WHERE ville = '{config.COMPARED_CITY}'), 0) AS t,
        coalesce(sum(nb_offres) FILTER (WHERE ville = '{config.REFERENCE_CITY}'), 0) AS k
      FROM g GROUP BY profil)
SELECT profil, t AS offres_tanger, k AS offres_casa, {_pct('t', 'k', 1)} AS ratio_tanger_vs_casa_pct
FROM c WHERE t > 0 OR k > 0
"""

CITY_GEO_VOLUME_SQL = f"""
WITH s AS ({CITY_REMOTE_SHARE_SQL})
SELECT s.ville, s.total_offres, s.pct_remote_global, v.lat, v.lon FROM s JOIN villes v ON s.ville = v.ville
"""

REMOTE_SHARE_BY_PROFILE_SQL = f"""
WITH {SILVER_CTE}, c AS (
  SELECT profil_normalise AS profil, count(*) AS n, count(*) FILTER (WHERE {_remote('teletravail')}) AS r
  FROM silver GROUP BY 1)
SELECT profil, n AS nb_offres, r AS nb_remote, {_pct('r', 'n', 1)} AS pct_remote FROM c
"""

SALARY_BY_CITY_PROFILE_SQL = f"""
WITH {SILVER_CTE}
SELECT {_city('ville')} AS ville, profil_normalise AS profil, count(*) AS nb_salaires,
       round(median(salaire_median_mad), 0) AS salaire_median
FROM silver WHERE salaire_connu AND ville IS NOT NULL AND ville <> '' GROUP BY 1, 2 HAVING count(*) >= 5
"""

SALARY_BY_EXPERIENCE_SQL = f"""
WITH {SILVER_CTE}
SELECT {_band('experience_min_ans')} AS tranche_experience, count(*) AS nb_offres,
       round(median(salaire_median_mad), 0) AS salaire_median
FROM silver WHERE salaire_connu AND experience_min_ans IS NOT NULL GROUP BY 1
"""

_EXP_PAY = f"""
{SILVER_CTE}, k AS (
  SELECT profil_normalise AS profil, CAST(experience_min_ans AS DOUBLE) AS x, salaire_median_mad AS y FROM silver
  WHERE salaire_connu AND experience_min_ans IS NOT NULL AND profil_normalise <> '{config.DEFAULT_PROFILE}')
"""

EXPERIENCE_SALARY_CORR_SQL = f"""
WITH {_EXP_PAY}
SELECT profil, round(CASE WHEN var_pop(x) > 0 AND var_pop(y) > 0
                     THEN covar_pop(x, y) / sqrt(var_pop(x) * var_pop(y)) END, 3) AS correlation_pearson
FROM k GROUP BY profil HAVING count(*) > 10
"""

SALARY_TREND_FIT_SQL = f"""
WITH {_EXP_PAY}
SELECT profil, count(*) AS nb_points,
       CASE WHEN var_pop(x) > 0 THEN covar_pop(x, y) / var_pop(x) END AS pente,
       CASE WHEN var_pop(x) > 0 THEN avg(y) - covar_pop(x, y) / var_pop(x) * avg(x) END AS ordonnee
FROM k GROUP BY profil HAVING count(*) > 10
"""

TOP_RECRUITERS_SQL = f"""
WITH g AS ({GOLD_TOP_RECRUITERS_SQL})
SELECT entreprise, nb_offres_publiees, salaire_moyen_propose FROM g
ORDER BY nb_offres_publiees DESC, entreprise ASC LIMIT 10
"""

LOCAL_COMPETITORS_SQL = f"""
WITH {SILVER_CTE}
SELECT entreprise, count(*) AS nb_offres_data, {_mean0('salaire_median_mad')} AS salaire_moyen_concurrent
FROM silver
WHERE {_city('ville')} = '{config.COMPARED_CITY}' AND profil_normalise IN {_in(config.DATA_PROFILES)}
  AND entreprise IS NOT NULL AND entreprise <> ''
GROUP BY entreprise ORDER BY nb_offres_data DESC, entreprise ASC LIMIT 5
"""

SALARY_DISTRIBUTION_SQL = f"""
WITH {SILVER_CTE}
SELECT profil_normalise AS profil, salaire_median_mad FROM silver
WHERE salaire_connu AND profil_normalise IN {_in(config.DISTRIBUTION_PROFILES)}
"""

SALARY_BOX_STATS_SQL = f"""
WITH d AS ({SALARY_DISTRIBUTION_SQL}),
q AS (SELECT profil, count(*) AS nb_valeurs, quantile_cont(salaire_median_mad, 0.25) AS q1,
             quantile_cont(salaire_median_mad, 0.5) AS mediane, quantile_cont(salaire_median_mad, 0.75) AS q3
      FROM d GROUP BY profil),
l AS (SELECT *, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
SELECT l.profil, l.nb_valeurs, l.q1, l.mediane, l.q3, l.iqr,
       min(d.salaire_median_mad) FILTER (WHERE d.salaire_median_mad >= l.lo) AS moustache_basse,
       max(d.salaire_median_mad) FILTER (WHERE d.salaire_median_mad <= l.hi) AS moustache_haute,
       count(*) FILTER (WHERE d.salaire_median_mad < l.lo OR d.salaire_median_mad > l.hi) AS nb_aberrantes
FROM l JOIN d ON l.profil = d.profil
GROUP BY l.profil, l.nb_valeurs, l.q1, l.mediane, l.q3, l.iqr
"""

PROFILE_MONTHLY_TREND_SQL = f"""
WITH g AS ({GOLD_MONTHLY_TRENDS_SQL})
SELECT annee || '-' || mois AS date_mois, profil, nb_offres FROM g
WHERE profil IN {_in(config.DATA_PROFILES)} AND annee >= '2023'
"""

UNMATCHED_CITIES_SQL = f"""
SELECT {_city('ville')} AS ville, count(*) AS nb_offres FROM offres
WHERE ville IS NOT NULL AND ville <> '' AND {_city('ville')} NOT IN (SELECT ville FROM villes)
GROUP BY 1
"""

_NORM = f"regexp_replace(lower(%s), '^[{WS}]+|[{WS}]+$', '', 'g')"

COMPANY_ENRICHMENT_SQL = f"""
WITH p AS (SELECT CASE WHEN {_NORM % 'entreprise'} <> '' THEN {_NORM % 'entreprise'} END AS nom FROM offres),
r AS (SELECT DISTINCT {_NORM % 'nom_entreprise'} AS nom, secteur, taille FROM entreprises
      WHERE {_NORM % 'nom_entreprise'} <> ''),
j AS (SELECT p.nom, r.nom IS NOT NULL AS trouve, r.secteur, r.taille FROM p LEFT JOIN r ON p.nom = r.nom)
SELECT trouve, secteur, taille, count(*) AS nb_offres, count(DISTINCT nom) AS nb_entreprises
FROM j GROUP BY trouve, secteur, taille
"""

EXPIRED_BEFORE_PUBLICATION_SQL = f"""
WITH d AS (SELECT {_source_key('source')} AS source_key, {_iso_date('date_publication')} AS p,
                  {_iso_date('date_expiration')} AS e FROM offres),
c AS (SELECT source_key, count(*) FILTER (WHERE p IS NOT NULL AND e IS NOT NULL) AS v,
             count(*) FILTER (WHERE p IS NOT NULL AND e IS NOT NULL AND e < p) AS x FROM d GROUP BY source_key)
SELECT source_key, v AS nb_dates_valides, x AS nb_expiree_avant, {_pct('x', 'v', 1)} AS pct_expiree_avant FROM c
"""

LATE_ARRIVALS_SQL = f"""
WITH d AS (SELECT {_month_key('date_publication')} AS month_key,
                  date_diff('day', {_iso_date('date_publication')}, CAST(recu_le AS DATE)) AS r
           FROM offres WHERE {_iso_date('date_publication')} IS NOT NULL)
SELECT month_key, count(*) AS nb_offres, count(*) FILTER (WHERE r > 30) AS nb_tardives,
       max(r) AS retard_max_jours
FROM d GROUP BY month_key
"""

LATEST_POSTING_VERSION_SQL = """
SELECT id_offre, source, titre_poste, description, competences_brut, entreprise, ville, type_contrat,
       experience_requise, salaire_brut, niveau_etudes, secteur, date_publication, date_expiration, nb_postes,
       teletravail, langue_requise, fichier_source, recu_le
FROM offres
QUALIFY row_number() OVER (PARTITION BY id_offre ORDER BY recu_le DESC, fichier_source DESC) = 1
"""

_ALL = (
    "id_offre, source, titre_poste, description, competences_brut, entreprise, ville, type_contrat,"
    " experience_requise, salaire_brut, niveau_etudes, secteur, date_publication, date_expiration, nb_postes,"
    " teletravail, langue_requise, fichier_source, recu_le"
)

EXACT_DUPLICATE_ROWS_SQL = f"""
SELECT id_offre, fichier_source, recu_le, count(*) AS nb_copies FROM offres GROUP BY {_ALL} HAVING count(*) > 1
"""

_FP = f"""
fp AS (SELECT {_NORM % 'entreprise'} AS entreprise_norm, {_NORM % 'titre_poste'} AS titre_norm,
              {_NORM % 'ville'} AS ville_norm, date_publication, id_offre, {_source_key('source')} AS sk
       FROM offres),
fpk AS (SELECT * FROM fp WHERE entreprise_norm <> '' AND titre_norm <> '' AND ville_norm <> ''
        AND date_publication IS NOT NULL AND date_publication <> '')
"""

CROSS_SOURCE_REPOSTS_SQL = f"""
WITH {_FP}
SELECT entreprise_norm, titre_norm, ville_norm, date_publication, count(DISTINCT id_offre) AS nb_ids,
       count(DISTINCT sk) AS nb_sources, list_sort(list(DISTINCT id_offre)) AS ids
FROM fpk GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT id_offre) >= 2
"""

POSTING_QUALITY_REPORT_SQL = f"""
WITH {SILVER_CTE},
f AS (SELECT {_source_key('source')} AS source_key,
             (titre_poste IS NULL OR regexp_replace(titre_poste, '[{WS}]', '', 'g') = '') AS ta,
             {_iso_date('date_publication')} AS p, {_iso_date('date_expiration')} AS e,
             NOT salaire_connu AS si, (ville IS NULL OR ville = '') AS va FROM silver),
c AS (SELECT source_key, count(*) AS nb_offres, count(*) FILTER (WHERE ta) AS nb_titre_absent,
             count(*) FILTER (WHERE p IS NULL) AS nb_date_invalide,
             count(*) FILTER (WHERE p IS NOT NULL AND e IS NOT NULL AND e < p) AS nb_expiree_avant,
             count(*) FILTER (WHERE si) AS nb_salaire_inconnu, count(*) FILTER (WHERE va) AS nb_ville_absente
      FROM f GROUP BY source_key),
g AS (SELECT {_source_key('source')} AS source_key, count(*) - 1 AS extra FROM offres GROUP BY {_ALL}),
d AS (SELECT source_key, sum(extra) AS nb_doublons FROM g GROUP BY source_key)
SELECT c.*, coalesce(d.nb_doublons, 0) AS nb_doublons FROM c LEFT JOIN d USING (source_key)
"""

QUARANTINE_INVALID_POSTINGS_SQL = f"""
SELECT id_offre, fichier_source, recu_le, 'date_invalide' AS raison FROM offres
WHERE {_iso_date('date_publication')} IS NULL
UNION ALL
SELECT id_offre, fichier_source, recu_le, 'titre_absent' AS raison FROM offres
WHERE titre_poste IS NULL OR regexp_replace(titre_poste, '[{WS}]', '', 'g') = ''
"""

UNCLASSIFIED_TITLES_SQL = f"""
WITH {SILVER_CTE}
SELECT profil_source, count(*) AS nb_offres FROM silver WHERE profil_normalise = '{config.DEFAULT_PROFILE}'
GROUP BY profil_source ORDER BY nb_offres DESC, profil_source ASC NULLS LAST LIMIT 100
"""

UNPARSED_SALARY_TEXTS_SQL = f"""
WITH {SILVER_CTE}
SELECT salaire_brut, count(*) AS nb_offres FROM silver WHERE salaire_brut IS NOT NULL AND NOT salaire_connu
GROUP BY salaire_brut ORDER BY nb_offres DESC, salaire_brut ASC LIMIT 100
"""

# Dictionary flattening: last definition of each lower-cased alias wins.
DICTIONARY_CTE = """
defs AS (SELECT id_entree, competence, famille, lower(a.alias) AS alias, a.pos
         FROM (SELECT id_entree, competence, famille,
                      unnest(aliases) AS alias, unnest(range(1, len(aliases) + 1)) AS pos
               FROM referentiel) a WHERE a.alias IS NOT NULL),
dict AS (SELECT alias, arg_max(competence, id_entree * 100000 + pos) AS competence,
                arg_max(famille, id_entree * 100000 + pos) AS famille
         FROM defs GROUP BY alias)
"""

SKILL_DICTIONARY_SQL = f"WITH {DICTIONARY_CTE} SELECT alias, competence, famille FROM dict"

DICTIONARY_CONFLICTS_SQL = f"""
WITH {DICTIONARY_CTE}
SELECT alias, count(*) AS nb_definitions, list_sort(list(DISTINCT competence)) AS competences,
       arg_max(competence, id_entree * 100000 + pos) AS retenue
FROM defs GROUP BY alias HAVING count(*) > 1
"""

LANGUAGE_DEMAND_SQL = f"""
WITH {SILVER_CTE},
l AS (SELECT DISTINCT rk, langue, salaire_connu, salaire_median_mad FROM (
        SELECT row_number() OVER () AS rk, unnest(langue_requise) AS langue, salaire_connu, salaire_median_mad
        FROM silver) WHERE langue IS NOT NULL)
SELECT langue, count(*) AS nb_offres, count(*) FILTER (WHERE salaire_connu) AS nb_salaires,
       round(median(salaire_median_mad) FILTER (WHERE salaire_connu), 0) AS salaire_median
FROM l GROUP BY langue
"""

CONTRACT_TYPE_MIX_SQL = f"""
WITH {SILVER_CTE},
c AS (SELECT {_NORM % 'type_contrat'} AS type_contrat, count(*) AS n,
             count(*) FILTER (WHERE {_remote('teletravail')}) AS r,
             round(median(salaire_median_mad) FILTER (WHERE salaire_connu), 0) AS m
      FROM silver GROUP BY 1)
SELECT type_contrat, n AS nb_offres, r AS nb_remote, m AS salaire_median, {_pct('r', 'n', 1)} AS pct_remote FROM c
"""


# Feed deliveries: status of each file, then one row per element of its offres array.
FEED_CTE = """
deliveries AS (
  SELECT fichier, recu_le, contenu,
    CASE WHEN NOT json_valid(contenu) THEN 'json_invalide'
         WHEN json_type(contenu) <> 'OBJECT' THEN 'json_invalide'
         WHEN coalesce(json_type(contenu, '$.offres'), '') <> 'ARRAY' THEN 'offres_absent' END AS raison
  FROM flux),
elements AS (
  SELECT fichier, recu_le, contenu, unnest(range(CAST(json_array_length(contenu, '$.offres') AS BIGINT))) AS i
  FROM deliveries WHERE raison IS NULL),
postings AS (
  SELECT fichier, recu_le, CAST(i AS BIGINT) AS position, json_extract(contenu, '$.offres[' || i || ']') AS o
  FROM elements)
"""


def _feed_text(field: str) -> str:
    return f"CASE WHEN json_type(o, '$.{field}') = 'VARCHAR' THEN json_extract_string(o, '$.{field}') END AS {field}"


_FEED_FIELDS = ",\n  ".join(
    [_feed_text(f) for f in ("id_offre", "source", "titre_poste", "description", "competences_brut", "entreprise",
                             "ville", "type_contrat", "experience_requise", "salaire_brut", "niveau_etudes",
                             "secteur", "date_publication", "date_expiration")]
    + [
        "CASE WHEN json_type(o, '$.nb_postes') IN ('UBIGINT', 'BIGINT') THEN TRY_CAST(json_extract_string(o, '$.nb_postes') AS BIGINT) END AS nb_postes",
        _feed_text("teletravail"),
        "CASE WHEN json_type(o, '$.langue_requise') = 'ARRAY' AND coalesce(list_bool_and(list_transform("
        "json_extract(o, '$.langue_requise[*]'), lambda e: json_type(e) IN ('VARCHAR', 'NULL'))), true) "
        "THEN CAST(json_extract_string(o, '$.langue_requise[*]') AS VARCHAR[]) END AS langue_requise",
    ]
)

FEED_QUARANTINE_SQL = f"WITH {FEED_CTE} SELECT fichier, recu_le, raison FROM deliveries WHERE raison IS NOT NULL"

FEED_SCAN_SQL = f"""
WITH {FEED_CTE}
SELECT fichier, position, recu_le,
  {_FEED_FIELDS}
FROM postings
"""

INGESTION_STATS_SQL = f"""
WITH {FEED_CTE}, scanned AS ({FEED_SCAN_SQL.replace("WITH " + FEED_CTE, "", 1)}),
k AS (SELECT {_source_key('source')} AS source_key, {_month_key('date_publication')} AS month_key FROM scanned)
SELECT source_key, count(*) AS nb_offres, count(DISTINCT month_key) AS nb_partitions FROM k GROUP BY source_key
UNION ALL
SELECT NULL, count(*), count(DISTINCT (source_key, month_key)) FROM k
"""

BRONZE_CONSOLIDATE_SQL = f"""
WITH {FEED_CTE}, scanned AS ({FEED_SCAN_SQL.replace("WITH " + FEED_CTE, "", 1)})
SELECT {_ALL} FROM offres
UNION ALL
SELECT id_offre, source, titre_poste, description, competences_brut, entreprise, ville, type_contrat,
       experience_requise, salaire_brut, niveau_etudes, secteur, date_publication, date_expiration, nb_postes,
       teletravail, langue_requise, fichier AS fichier_source, recu_le
FROM scanned
"""

BRONZE_INGEST_SQL = f"""
WITH {FEED_CTE}, scanned AS ({FEED_SCAN_SQL.replace("WITH " + FEED_CTE, "", 1)})
SELECT {_source_key('source')} AS source_key, {_month_key('date_publication')} AS month_key, count(*) AS nb_offres
FROM scanned GROUP BY 1, 2
"""

BRONZE_ROUNDTRIP_SQL = f"""
SELECT {_ALL}, {_source_key('source')} AS source_key, {_month_key('date_publication')} AS month_key FROM offres
"""

_SILVER_COLUMNS = (
    _ALL + ", profil_normalise, profil_source, salaire_min_mad, salaire_max_mad, salaire_connu, salaire_median_mad,"
    " experience_min_ans, experience_max_ans"
)

SILVER_BUILD_SQL = f"WITH {SILVER_CTE} SELECT {_SILVER_COLUMNS} FROM silver"

STREAM_MONTHLY_TRENDS_SQL = f"""
WITH {SILVER_CTE},
d AS (SELECT strftime(p, '%Y-%m') AS mois_publication, profil_normalise AS profil,
             CAST(recu_le AS DATE) > last_day(p) + 30 AS late
      FROM (SELECT *, {_iso_date('date_publication')} AS p FROM silver) WHERE p IS NOT NULL)
SELECT mois_publication, profil, count(*) FILTER (WHERE NOT late) AS nb_offres,
       count(*) FILTER (WHERE late) AS nb_tardives
FROM d GROUP BY 1, 2
"""

SILVER_UPSERT_SQL = f"""
WITH {FEED_CTE}, scanned AS ({FEED_SCAN_SQL.replace("WITH " + FEED_CTE, "", 1)}),
versions AS (
  SELECT {_ALL}, CAST(-1 AS BIGINT) AS position FROM offres
  UNION ALL
  SELECT id_offre, source, titre_poste, description, competences_brut, entreprise, ville, type_contrat,
         experience_requise, salaire_brut, niveau_etudes, secteur, date_publication, date_expiration, nb_postes,
         teletravail, langue_requise, fichier AS fichier_source, recu_le, position
  FROM scanned),
latest AS (
  SELECT {_ALL} FROM versions WHERE id_offre IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id_offre ORDER BY recu_le DESC, fichier_source DESC, position DESC) = 1),
{SILVER_CTE.replace("FROM offres", "FROM latest", 1).lstrip()}
SELECT {_SILVER_COLUMNS} FROM silver
"""

REPOST_CLUSTERS_SQL = f"""
WITH RECURSIVE {_FP.strip()},
members AS (
  SELECT DISTINCT g, id_offre FROM (
    SELECT 'f' || entreprise_norm || chr(1) || titre_norm || chr(1) || ville_norm || chr(1) || date_publication AS g,
           id_offre FROM fpk
    UNION ALL
    SELECT 'd' || description AS g, id_offre FROM offres WHERE description IS NOT NULL AND length(description) >= 200)),
edges AS (SELECT DISTINCT a.id_offre AS s, b.id_offre AS t FROM members a JOIN members b
          ON a.g = b.g AND a.id_offre <> b.id_offre),
reach(n, m) AS (SELECT s, s FROM edges UNION SELECT r.n, e.t FROM reach r JOIN edges e ON r.m = e.s),
comp AS (SELECT n AS id_offre, min(m) AS cluster_id FROM reach GROUP BY n),
sizes AS (SELECT cluster_id, count(*) AS taille_cluster FROM comp GROUP BY cluster_id)
SELECT id_offre, cluster_id, taille_cluster FROM comp JOIN sizes USING (cluster_id)
"""

ORACLES = {
    "repost_clusters": REPOST_CLUSTERS_SQL,
    "bronze_ingest": BRONZE_INGEST_SQL,
    "bronze_ingest_rerun": BRONZE_INGEST_SQL,
    "bronze_roundtrip": BRONZE_ROUNDTRIP_SQL,
    "silver_build": SILVER_BUILD_SQL,
    "silver_roundtrip": SILVER_BUILD_SQL,
    "silver_upsert": SILVER_UPSERT_SQL,
    "bronze_consolidate": BRONZE_CONSOLIDATE_SQL,
    "feed_quarantine": FEED_QUARANTINE_SQL,
    "feed_scan": FEED_SCAN_SQL,
    "ingestion_stats": INGESTION_STATS_SQL,
    "language_demand": LANGUAGE_DEMAND_SQL,
    "contract_type_mix": CONTRACT_TYPE_MIX_SQL,
    "classify_titles": CLASSIFY_TITLES_SQL,
    "normalize_salaries": NORMALIZE_SALARIES_SQL,
    "normalize_experience": NORMALIZE_EXPERIENCE_SQL,
    "normalize_cities": NORMALIZE_CITIES_SQL,
    "remote_flag": REMOTE_FLAG_SQL,
    "publication_period": PUBLICATION_PERIOD_SQL,
    "experience_bands": EXPERIENCE_BANDS_SQL,
    "non_empty_filter": NON_EMPTY_FILTER_SQL,
    "title_coverage": TITLE_COVERAGE_SQL,
    "salary_coverage": SALARY_COVERAGE_SQL,
    "bronze_partition_keys": BRONZE_PARTITION_KEYS_SQL,
    "gold_salary_by_profile": GOLD_SALARY_BY_PROFILE_SQL,
    "gold_offers_by_city": GOLD_OFFERS_BY_CITY_SQL,
    "gold_top_recruiters": GOLD_TOP_RECRUITERS_SQL,
    "gold_monthly_trends": GOLD_MONTHLY_TRENDS_SQL,
    "national_salaries": NATIONAL_SALARIES_SQL,
    "city_remote_share": CITY_REMOTE_SHARE_SQL,
    "city_comparison": CITY_COMPARISON_SQL,
    "city_geo_volume": CITY_GEO_VOLUME_SQL,
    "remote_share_by_profile": REMOTE_SHARE_BY_PROFILE_SQL,
    "salary_by_city_profile": SALARY_BY_CITY_PROFILE_SQL,
    "salary_by_experience": SALARY_BY_EXPERIENCE_SQL,
    "experience_salary_corr": EXPERIENCE_SALARY_CORR_SQL,
    "salary_trend_fit": SALARY_TREND_FIT_SQL,
    "top_recruiters": TOP_RECRUITERS_SQL,
    "local_competitors": LOCAL_COMPETITORS_SQL,
    "salary_distribution": SALARY_DISTRIBUTION_SQL,
    "salary_box_stats": SALARY_BOX_STATS_SQL,
    "profile_monthly_trend": PROFILE_MONTHLY_TREND_SQL,
    "unmatched_cities": UNMATCHED_CITIES_SQL,
    "company_enrichment": COMPANY_ENRICHMENT_SQL,
    "expired_before_publication": EXPIRED_BEFORE_PUBLICATION_SQL,
    "late_arrivals": LATE_ARRIVALS_SQL,
    "latest_posting_version": LATEST_POSTING_VERSION_SQL,
    "exact_duplicate_rows": EXACT_DUPLICATE_ROWS_SQL,
    "cross_source_reposts": CROSS_SOURCE_REPOSTS_SQL,
    "posting_quality_report": POSTING_QUALITY_REPORT_SQL,
    "quarantine_invalid_postings": QUARANTINE_INVALID_POSTINGS_SQL,
    "unclassified_titles": UNCLASSIFIED_TITLES_SQL,
    "unparsed_salary_texts": UNPARSED_SALARY_TEXTS_SQL,
    "skill_dictionary": SKILL_DICTIONARY_SQL,
    "dictionary_conflicts": DICTIONARY_CONFLICTS_SQL,
}
