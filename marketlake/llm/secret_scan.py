"""Find secrets in texts by known patterns and by tests for randomness.

Known kinds have fixed patterns. Other keys and tokens are found because they
look random: long runs of letters, digits and ``+/_=-`` are tested whole and in
the parts that a name, a path or a prefix may leave of them. For each part, the
smallest encoding that fits is inferred, and three tests ask whether its characters
could be drawn from it at random: chi-squared for an even use of the alphabet, a
runs test and a test of serial correlation. Ordinary names and paths fail. How low a
value rules out a random string is set for each encoding and length by the
Benjamini-Hochberg procedure over the whole corpus, so that of all strings ruled
out, only a small share can be real secrets.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.tables import keep, small_batches

KINDS = ("assign", "access", "hex", "random")  # in the order of equal starts
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
_ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
LEAST_VALUE, LEAST_ACCESS = 6, 20

# Alphabets from the smallest to the largest; the first that fits is taken.
_DIGITS, _LOWER, _UPPER = "0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ENCODINGS = {
    "hex": _DIGITS + "abcdef",
    "HEX": _DIGITS + "ABCDEF",
    "base32": _UPPER + "234567",
    "base36": _DIGITS + _LOWER,
    "BASE36": _DIGITS + _UPPER,
    "base62": _DIGITS + _UPPER + _LOWER,
    "base64": _DIGITS + _UPPER + _LOWER + "+/",
    "base64url": _DIGITS + _UPPER + _LOWER + "-_",
}
_RANKS = {name: {c: i for i, c in enumerate(letters)} for name, letters in ENCODINGS.items()}
_GROUPS = {
    name: np.array([0 if c in _DIGITS else 1 if c in _UPPER else 2 if c in _LOWER else 3 for c in letters])
    for name, letters in ENCODINGS.items()
}
LEAST_LENGTH = 16
LEAST_BITS = 80  # that a random string of its length and encoding would hold
MISSED = 0.01  # share of real secrets among the strings ruled out
_LEVELS, _LEVEL = 120, 0.25  # steps of the p-values' exponents, for the procedure

# Marks the characters of a candidate; one byte stands for one code point.
_RUN = bytes(120 if chr(i) in _DIGITS + _LOWER + _UPPER + "+/_=-" else 32 for i in range(256))
_LONG = b"x" * LEAST_LENGTH

# An equals sign ends a name, unless it is padding at the end of the run.
_VALUE = re.compile(r"[^=]+(?:=+\Z)?")
# Parts in which base64url, base64 and encodings without signs fit.
_PARTS = (re.compile(r"[^+/]+"), re.compile(r"[^_-]+"), re.compile(r"[^+/_-]+"))


def runs(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of each run of at least ``LEAST_LENGTH`` characters that encodings use."""
    marks = text.encode("latin-1", "replace").translate(_RUN) + b" "
    at = marks.find(_LONG)
    while at >= 0:
        end = marks.index(b" ", at)
        yield at, end
        at = marks.find(_LONG, end)


def parts(run: str) -> Iterator[tuple[int, int]]:
    """Start and end of each part of a run that may be a key of its own, by start, longer ones first.

    ``name=key`` is cut at the equals sign. The value is a part, and so is what
    lies between its signs, as in a path that holds a key.
    """
    for value in _VALUE.finditer(run):
        found = {value.span()}.union(*({m.span() for m in cut.finditer(run, *value.span())} for cut in _PARTS))
        yield from sorted((s for s in found if s[1] - s[0] >= LEAST_LENGTH), key=lambda s: (s[0], -s[1]))


def encoding(token: str) -> str | None:
    """The smallest encoding that holds the token, padding aside; None for numbers and plain words."""
    body = token.rstrip("=")
    digits = any(c in _DIGITS for c in body)
    letters = any(c not in _DIGITS for c in body)
    mixed = any(a in _LOWER and b in _UPPER for a, b in zip(body, body[1:]))
    if not letters or not (digits or mixed):
        return None
    return next((name for name, ranks in _RANKS.items() if all(c in ranks for c in body)), None)


def _tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def _uneven(counts: np.ndarray, expected: np.ndarray) -> float:
    """Chi-squared probability of counts, by Wilson and Hilferty's normal approximation."""
    used = expected > 0
    free = int(used.sum()) - 1
    if not free:
        return 1.0
    chi = float(((counts - expected)[used] ** 2 / expected[used]).sum())
    return _tail(((chi / free) ** (1 / 3) - (1 - 2 / (9 * free))) / math.sqrt(2 / (9 * free)))


def randomness(token: str, name: str) -> float:
    """Probability that a random string of the encoding looks at least as uneven or ordered as the token."""
    ranks = _RANKS[name]
    codes = np.array([ranks[c] for c in token.rstrip("=")])
    n, m = len(codes), len(ranks)
    even = _uneven(np.bincount(codes, minlength=m), np.full(m, n / m))
    # Digits, capitals, small letters and signs: few groups, so that short strings tell.
    groups = _GROUPS[name]
    even = 2 * min(even, _uneven(np.bincount(groups[codes], minlength=4), np.bincount(groups, minlength=4) * n / m))
    high = codes >= m / 2
    above, below = int(high.sum()), int(n - high.sum())
    if above and below:
        mean = 1 + 2 * above * below / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        order = 2 * _tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / spread)
    else:
        order = 2.0 ** (1 - n)
    centred = codes - (m - 1) / 2
    linked = 2 * _tail(abs((centred[1:] * centred[:-1]).sum()) / ((m * m - 1) / 12 * math.sqrt(n - 1)))
    return min(1.0, 3 * min(even, order, linked))


def scan(text: str | None) -> list[tuple[str, int, int, str | None, float | None, list[tuple[str, float]]]]:
    """All spans of known kinds, and candidates of kind random with their class and probability.

    Last come the class and probability of each candidate around a candidate.
    No limit is above ``MISSED``, so what lies in a candidate above it is not tested.
    """
    found: list = []
    if not text:
        return found
    low = text.lower()
    if any(word in low for word in _ASSIGN_WORDS):
        found += [("assign", m.start(), m.end(), None, None, []) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    candidates = []
    for start, end in runs(text):
        token = text[start:end]
        found += [("access", start + m.start(), start + m.end(), None, None, []) for m in _ACCESS.finditer(token) if len(m[0]) >= LEAST_ACCESS]
        found += [("hex", start + m.start(), start + m.end(), None, None, []) for m in _HEX.finditer(token)]
        candidates += [(start + a, start + b) for a, b in parts(token)]
    known = sorted((s, e) for _, s, e, *_ in found)
    around: list = []  # candidates that reach beyond the current start: at most one for each way to cut
    passed, reach = 0, 0
    for start, end in candidates:
        while passed < len(known) and known[passed][0] <= start:
            reach = max(reach, known[passed][1])
            passed += 1
        if reach > start or (passed < len(known) and known[passed][0] < end):
            continue
        around = [c for c in around if c[0] > start]
        if any(c[0] >= end and c[2] > MISSED for c in around):
            continue
        token = text[start:end]
        name = encoding(token)
        if name and len(token.rstrip("=")) * math.log2(len(ENCODINGS[name])) >= LEAST_BITS:
            group, p = f"{name}:{min(len(token), 128) // 8}", randomness(token, name)
            found.append(("random", start, end, group, p, [c[1:] for c in around if c[0] >= end]))
            around.append((end, group, p))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _scanned(text: Column) -> Column:
    fields = ("kind", "start", "end", "class", "p")

    def row(span: tuple) -> dict:
        return dict(zip(fields, span)) | {"around": [{"class": c, "p": p} for c, p in span[5]]}

    @F.pandas_udf("array<struct<kind:string,start:long,end:long,class:string,p:double,around:array<struct<class:string,p:double>>>>")
    def spans(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([[row(s) for s in scan(t)] for t in texts], dtype=object)

    return spans(text)


def limits(levels: pd.DataFrame) -> dict[str, float]:
    """For each class, the p-value up to which its strings are ruled out as not random.

    ``levels`` counts strings by class and level, the exponent of their p-value
    in steps of ``_LEVEL``.
    """
    found = {}
    for name, rows in levels.groupby("class"):
        counts = np.bincount(rows.level.to_numpy(int), rows.n.to_numpy(float), minlength=_LEVELS + 1)
        below = counts[::-1].cumsum()[::-1]  # strings whose p-value is at most that of the level
        bound = 10.0 ** (-_LEVEL * np.arange(_LEVELS + 1))
        fits = np.flatnonzero((below > 0) & (bound * counts.sum() <= MISSED * below))
        found[name] = float(bound[fits[0]]) if len(fits) else 0.0
    return found


def _limits(scanned: DataFrame) -> Column:
    """Map from class to limit, over the spans of all rows."""
    level = F.least(F.floor(-F.log10(F.greatest("s.p", F.lit(1e-300))) / _LEVEL), F.lit(_LEVELS))
    # A row for each class and level: at most 8 encodings, 17 lengths and 121 levels.
    levels = (
        scanned.select(F.explode("spans").alias("s"))
        .where("s.kind = 'random'")
        .groupBy(F.col("s.class"), level.alias("level"))
        .agg(F.count("*").alias("n"))
    )
    return F.create_map(*(F.lit(x) for pair in {"": 0.0, **limits(levels.toPandas())}.items() for x in pair))


def _kept(spans: Column, bound: Column) -> Column:
    """Kind, start and end of the spans that stay: known kinds, and the longest strings that the tests do not rule out."""
    random = lambda s: s["p"] > F.coalesce(bound[s["class"]], F.lit(0.0))
    stays = F.filter(spans, lambda s: (s["kind"] != "random") | (random(s) & ~F.exists(s["around"], random)))
    return F.transform(stays, lambda s: F.struct(*(s[c].alias(c) for c in ("kind", "start", "end"))))


def find(documents: DataFrame) -> DataFrame:
    """doc_id and ``spans``, an array of kind, start and end (code points, end exclusive), of each document.

    ``documents`` has doc_id and text. Spans are sorted by start, then kind. Null
    and empty texts have none. Repeated rows are answered each.
    """
    small_batches(documents.sparkSession)
    scanned = keep(documents.select("doc_id", _scanned(F.col("text")).alias("spans")), "secret-spans")
    return scanned.select("doc_id", _kept(F.col("spans"), _limits(scanned)).alias("spans"))


def mask(documents: DataFrame, text: str = "text", mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret in column ``text`` replaced by a mark.

    Texts are scanned twice, once for the limits of the tests and once to
    replace, so that no row has to be moved.
    """
    small_batches(documents.sparkSession)
    bound = _limits(documents.select(_scanned(F.col(text)).alias("spans")))
    return documents.withColumn(text, redact(F.col(text), _kept(_scanned(F.col(text)), bound), mark))


def redact(text: Column, spans: Column, mark: str) -> Column:
    """The text with each span, or group of overlapping spans, replaced by a mark."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).cast("long").alias("at"))

    def step(done: Column, span: Column) -> Column:
        gap = F.substring(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        fresh = span["start"] >= done["at"]
        out = F.when(fresh, F.concat(done["out"], gap, F.lit(mark))).otherwise(done["out"])
        return F.struct(out.alias("out"), F.greatest(done["at"], span["end"]).alias("at"))

    rest = lambda done: F.concat(done["out"], F.substring(text, (done["at"] + 1).cast("int"), F.char_length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, step, rest)).otherwise(text)
