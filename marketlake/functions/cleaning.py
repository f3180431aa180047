"""Column expressions that turn free-text posting fields into typed values.

Each function takes and returns ``Column`` objects built only from Spark's
built-in functions, so every cleaning step runs inside whole-stage code
generation with no Python worker and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake import config

# Java regular expressions: (?U) makes \s match any Unicode white space.
_STRIP_PATTERN = r"(?U)^\s+|\s+$"
# A number written with ASCII digits and an optional '.' decimal part,
# followed by 'k' (thousands); or any single character.
_K_TOKEN_PATTERN = r"(?s)[0-9]+(?:\.[0-9]+)?k|."
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_EXPERIENCE_RANGE = r"(?U)([0-9]+)\s*[-àa]\s*([0-9]+)"
_EXPERIENCE_MIN = r"(?U)([0-9]+)\s*(?:an|year)"
_ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_YEAR_MONTH = r"^([0-9]{4})-([0-9]{1,2})\z"
# Replacement for a thousands amount too large for a 64-bit integer; any
# value this large is rejected by the plausibility check.
_HUGE_AMOUNT = "9" * 24


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_lower(c: Column | str) -> Column:
    """Lower-case and remove white space (any Unicode space) at both ends."""
    return F.regexp_replace(F.lower(_col(c)), _STRIP_PATTERN, "")


def profile_source(title: Column | str) -> Column:
    return strip_lower(title)


def profile(source: Column | str, rules=config.TITLE_RULES, default: str = config.DEFAULT_PROFILE) -> Column:
    """Profile of a normalised title: the last rule that fires wins.

    Rules are tested in reverse order in one CASE expression, which gives the
    same result as overwriting in rule order.
    """
    src = _col(source)
    expr = None
    for name, patterns in reversed(rules):
        cond = src.rlike("(?U)" + "|".join(patterns))
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def salary_columns(
    raw: Column | str,
    eur_rate: float = config.EUR_TO_MAD,
    floor: float = config.SALARY_FLOOR_MAD,
    ceiling: float = config.SALARY_CEILING_MAD,
    placeholders: Sequence[str] = config.SALARY_PLACEHOLDERS,
) -> dict[str, Column]:
    """Monthly MAD bounds, validity flag and midpoint of a free-text pay value.

    Steps: placeholders and nulls are unknown; lower-case; delete U+0020 and
    U+202F; detect euros; delete currency words; expand each ``<number>k`` to
    the truncated thousands value; take the first two numbers, convert euros,
    order them and reject implausible ranges.
    """
    text = _col(raw)
    low = F.lower(text)
    unknown = text.isNull() | low.isin(*placeholders)
    s = F.replace(F.replace(low, F.lit(" "), F.lit("")), F.lit("\u202f"), F.lit(""))
    in_euros = s.contains("eur") | s.contains("€")
    for word in ("eur", "€", "mad", "dh"):
        s = F.replace(s, F.lit(word), F.lit(""))
    pieces = F.regexp_extract_all(s, F.lit(_K_TOKEN_PATTERN), F.lit(0))

    def expand(piece: Column) -> Column:
        thousands = (F.substring(piece, 1, F.length(piece) - 1).try_cast("double") * F.lit(1000.0)).try_cast("bigint")
        return F.when(
            (F.length(piece) > 1) & piece.endswith("k"),
            F.coalesce(thousands.cast("string"), F.lit(_HUGE_AMOUNT)),
        ).otherwise(piece)

    expanded = F.array_join(F.transform(pieces, expand), "")
    numbers = F.regexp_extract_all(expanded, F.lit(_NUMBER_PATTERN), F.lit(0))
    factor = F.when(in_euros, F.lit(float(eur_rate))).otherwise(F.lit(1.0))
    first = F.try_element_at(numbers, F.lit(1)).try_cast("double") * factor
    second = F.coalesce(F.try_element_at(numbers, F.lit(2)), F.try_element_at(numbers, F.lit(1))).try_cast("double") * factor
    low_amt = F.least(first, second)
    high_amt = F.greatest(first, second)
    known = (
        ~unknown
        & (F.size(numbers) > 0)
        & first.isNotNull()
        & second.isNotNull()
        & (low_amt >= F.lit(float(floor)))
        & (high_amt <= F.lit(float(ceiling)))
    )
    known = F.coalesce(known, F.lit(False))
    lo = F.when(known, low_amt)
    hi = F.when(known, high_amt)
    return {
        "salaire_min_mad": lo,
        "salaire_max_mad": hi,
        "salaire_connu": known,
        "salaire_median_mad": (lo + hi) / F.lit(2.0),
    }


def _contains_any(text: Column, words: Sequence[str]) -> Column:
    cond = None
    for w in words:
        c = text.contains(w)
        cond = c if cond is None else (cond | c)
    return cond


def experience_columns(raw: Column | str) -> dict[str, Column]:
    """Minimum and maximum years of a free-text experience requirement.

    The first applicable step wins: junior keywords, senior keywords, a range
    of two integers, an integer followed by 'an'/'year'; else unknown.
    """
    s = F.lower(_col(raw))
    junior = _contains_any(s, config.JUNIOR_WORDS)
    senior = _contains_any(s, config.SENIOR_WORDS)
    has_range = s.rlike(_EXPERIENCE_RANGE)
    has_min = s.rlike(_EXPERIENCE_MIN)
    range_lo = F.regexp_extract(s, _EXPERIENCE_RANGE, 1).try_cast("int")
    range_hi = F.regexp_extract(s, _EXPERIENCE_RANGE, 2).try_cast("int")
    min_only = F.regexp_extract(s, _EXPERIENCE_MIN, 1).try_cast("int")
    lo = (
        F.when(junior, F.lit(config.JUNIOR_YEARS[0]))
        .when(senior, F.lit(config.SENIOR_MIN_YEARS))
        .when(has_range, range_lo)
        .when(has_min, min_only)
    )
    hi = (
        F.when(junior, F.lit(config.JUNIOR_YEARS[1]))
        .when(senior, F.lit(None).cast("int"))
        .when(has_range, range_hi)
    )
    return {"experience_min_ans": lo.cast("int"), "experience_max_ans": hi.cast("int")}


def city(raw: Column | str) -> Column:
    """Upper-case the first character of the whole value, lower-case the rest."""
    c = _col(raw)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 2147483647)))


def is_remote(policy: Column | str, words: Sequence[str] = config.REMOTE_WORDS) -> Column:
    """True when the lower-cased policy text contains a remote word; never null."""
    return F.coalesce(_contains_any(F.lower(_col(policy)), words), F.lit(False))


def year_slice(date_text: Column | str) -> Column:
    """Characters 1 to 4 of the date text, unvalidated."""
    return F.substring(_col(date_text), 1, 4)


def month_slice(date_text: Column | str) -> Column:
    """Characters 6 to 7 of the date text, unvalidated."""
    return F.substring(_col(date_text), 6, 2)


def is_present(c: Column | str) -> Column:
    """Neither null nor the empty string (white space counts as present)."""
    col = _col(c)
    return col.isNotNull() & (col != F.lit(""))


def is_blank(c: Column | str) -> Column:
    """Null or made only of white space."""
    col = _col(c)
    return col.isNull() | (F.regexp_replace(col, r"(?U)\s", "") == F.lit(""))


def iso_date(c: Column | str) -> Column:
    """The date of a text written exactly 'YYYY-MM-DD' that is a real calendar day; else null."""
    col = _col(c)
    return F.when(col.rlike(_ISO_DATE), F.try_to_date(col, "yyyy-MM-dd"))


def source_key(source: Column | str) -> Column:
    """Bronze folder of a board name: lower-cased, spaces to '_', 'inconnu' when null."""
    return F.coalesce(F.replace(F.lower(_col(source)), F.lit(" "), F.lit("_")), F.lit(config.UNKNOWN_SOURCE_KEY))


def month_key(date_text: Column | str) -> Column:
    """Bronze month folder 'YYYY_MM' from the first seven characters of the date text.

    Those characters must be four digits, '-', and a month 1 to 12 in one or
    two digits; the day is never checked. Anything else is 'date_inconnue'.
    """
    head = F.substring(_col(date_text), 1, 7)
    year = F.regexp_extract(head, _YEAR_MONTH, 1)
    month = F.regexp_extract(head, _YEAR_MONTH, 2).try_cast("int")
    valid = head.rlike(_YEAR_MONTH) & month.between(1, 12)
    return F.when(F.coalesce(valid, F.lit(False)), F.concat(year, F.lit("_"), F.lpad(month.cast("string"), 2, "0"))).otherwise(
        F.lit(config.UNKNOWN_MONTH_KEY)
    )


def experience_band(min_years: Column | str, bands=config.EXPERIENCE_BANDS) -> Column:
    """Band label of a minimum number of years; null when unknown or below every band."""
    y = _col(min_years)
    expr = None
    for label, lo, hi in bands:
        cond = (y >= lo) if hi is None else y.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def exact_pct(num: Column | str, den: Column | str, places: int) -> Column:
    """100 * num / den rounded half away from zero on the exact fraction.

    Integer arithmetic on non-negative counts, so no floating-point error can
    move a value across a rounding boundary. Null when ``den`` is 0.
    """
    n = _col(num).cast("long")
    d = _col(den).cast("long")
    scale = 10**places
    scaled = n * F.lit(100 * scale)
    top = scaled * 2 + d
    q = (top - F.pmod(top, d * 2)) / (d * 2)
    return F.when(d > 0, F.round(q, 0) / F.lit(float(scale)))


def decimal_mean(x: Column | str) -> Column:
    """Mean of salary values summed as decimals, rounded to 0 places as a double.

    Summing fixed-point decimals makes the result independent of row order,
    so a mean on a rounding boundary rounds the same way on every run.
    """
    return F.round(F.avg(_col(x).cast("decimal(20,4)")), 0).cast("double")
