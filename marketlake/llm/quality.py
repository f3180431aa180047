"""Judge document quality by co-training two classifiers on two views.

One view reads the text (signs, capitals, repetition, word lengths), the other
the page's metadata (source, language, length, layout). Each is a logistic
regression. Over several rounds, each view labels the unlabelled documents it is
surest of for the other. A last regression on labelled documents that neither
trained on weighs the two views, which calibrates the final score. All documents
take part: Spark fits every regression over the whole table of views.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from marketlake.llm.tables import keep, small_batches

ROUNDS = 5
SURE = 3.9  # log-odds from which a view teaches the other, a probability of 0.98
TAUGHT = 0.1  # share of the unlabelled documents taught in a round, ties aside
LEVELS = 20  # steps of the log-odds, to pick the surest documents
FARTHEST = 15.0  # log-odds at most
RIDGE, STEPS = 0.3, 40  # penalty and most iterations of a regression
_SLOTS = 32  # places for sources and languages
_CAPITALS = string.ascii_uppercase.encode()
_SIGNS = b"!|#$%&*<>{}[]~^=+@\\_"


def text_view(text: str | None) -> list[float]:
    """What the text itself shows; a null text counts as empty."""
    text = text or ""
    words, stored = text.split(), text.encode()
    size, many, different = max(len(text), 1), max(len(words), 1), len(set(words))
    # These signs and letters are one byte each, and no byte of another character.
    signs, capitals = (len(stored) - len(stored.translate(None, these)) for these in (_SIGNS, _CAPITALS))
    return [
        min(signs / size * 20, 3),
        min(capitals / size * 10, 5),
        different / many,
        np.log(many) / 10,
        different / many * np.log(many) / 10,
        min(len("".join(words)) / many / 5, 5),
        min((text.count(".") + text.count(",")) / many * 5, 3),
    ]


def page_view(source: str | None, lang: str | None, size: float, lines: float) -> list[float]:
    """What is known about the page: source and language by hash, length and layout."""
    slots = [0.0] * _SLOTS
    for name in (f"s{source}", f"l{lang}"):
        slots[xxh32_intdigest(name) % _SLOTS] += 1
    return [np.log1p(size) / 10, np.log1p(lines) / 5, np.log1p(size / max(lines, 1)) / 10, *slots]


def _margin(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.clip(weights[0] + values @ weights[1:], -FARTHEST, FARTHEST)


@dataclass
class Model:
    """Weights of both views and of their combination, each with its constant first."""

    views: tuple[np.ndarray, np.ndarray]
    joint: np.ndarray

    def score(self, text: np.ndarray, page: np.ndarray) -> np.ndarray:
        """Probability of good quality."""
        both = np.column_stack([_margin(text, self.views[0]), _margin(page, self.views[1])])
        return 1 / (1 + np.exp(-_margin(both, self.joint)))


def _views(text: Column, source: Column, lang: Column) -> Column:
    @F.pandas_udf("text array<double>, page array<double>")
    def made(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, sources, langs in batches:
            rows = [
                (text_view(t), page_view(s, g, len(t or ""), (t or "").count("\n") + 1)) for t, s, g in zip(texts, sources, langs)
            ]
            yield pd.DataFrame(rows, columns=["text", "page"])

    return made(text, source, lang)


def _learn(rows: DataFrame, values: Column, label: str, width: int) -> np.ndarray:
    """Weights of a logistic regression on the rows that have a label; zeros if none has."""
    known = rows.where(F.col(label).isNotNull()).select(array_to_vector(values).alias("features"), F.col(label).alias("label"))
    many = known.count()
    if not many:
        return np.zeros(width + 1)
    model = LogisticRegression(regParam=RIDGE / many, standardization=False, maxIter=STEPS, tol=1e-5).fit(known)
    return np.array([model.intercept, *model.coefficients.toArray()])


def _log_odds(view: str, weights: np.ndarray) -> Column:
    product = F.zip_with(view, F.array(*map(F.lit, weights[1:].tolist())), lambda x, w: x * w)
    odds = F.aggregate(product, F.lit(float(weights[0])), lambda total, x: total + x)
    return F.greatest(F.least(odds, F.lit(FARTHEST)), F.lit(-FARTHEST))


def _least_sure(new: dict[int, int], most: float) -> int:
    """The lowest level of sureness that is taught: about ``most`` rows lie there or above, and one level at least."""
    levels = sorted(new, reverse=True)
    above = np.cumsum([new[n] for n in levels])
    return levels[max(int(np.searchsorted(above, most, side="right")) - 1, 0)]


def co_train(rows: DataFrame) -> Model:
    """Fit on stored ``rows``: both views, ``label`` (null if unknown) and ``aside``, the rows kept for the combination."""
    widths = {"text": len(text_view("")), "page": len(page_view(None, None, 0, 0))}
    other = {"text": "page", "page": "text"}
    own = F.when(~F.col("aside"), F.col("label"))
    taught = rows.withColumns({f"for_{v}": own for v in widths})  # what each view learns from
    share = TAUGHT * rows.where("label is null").count()
    for turn in range(ROUNDS):
        weights = {v: _learn(taught, F.col(v), f"for_{v}", n) for v, n in widths.items()}
        if turn == ROUNDS - 1:
            break
        judged = taught.withColumns({f"odds_{v}": _log_odds(v, w) for v, w in weights.items()})
        level = {v: F.floor(F.abs(f"odds_{v}") * LEVELS).cast("int") for v in widths}
        new = {v: F.col("label").isNull() & F.col(f"for_{other[v]}").isNull() & (F.abs(f"odds_{v}") >= SURE) for v in widths}
        # One row for each view and level of sureness.
        counts = judged.select(F.explode(F.array(*(F.when(new[v], F.struct(F.lit(v).alias("view"), level[v].alias("level"))) for v in widths))).alias("n"))
        found: dict[str, dict[int, int]] = {v: {} for v in widths}
        for r in counts.where("n is not null").groupBy("n.view", "n.level").count().collect():
            found[r.view][r.level] = r["count"]
        if not any(found.values()):
            break
        teach = {
            f"for_{other[v]}": F.when(new[v] & (level[v] >= _least_sure(found[v], share)), (F.col(f"odds_{v}") >= 0).cast("double")).otherwise(F.col(f"for_{other[v]}"))
            for v in widths
            if found[v]
        }
        taught = keep(judged.withColumns(teach).select(taught.columns), "taught")
    odds = F.array(*(_log_odds(v, w) for v, w in weights.items()))
    return Model(tuple(weights.values()), _learn(rows.where("aside"), odds, "label", 2))


def fit(documents: DataFrame, labels: DataFrame) -> Model:
    """Learn from all ``documents`` (doc_id, text, source, lang) and ``labels`` (doc_id, quality 0 or 1).

    Null labels count as unknown, and documents without an id have none. Without
    any labels all scores are 0.5. Only weights and counts reach the driver.
    """
    small_batches(documents.sparkSession)
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").cast("double").alias("label"))
    views = documents.select("doc_id", _views(F.col("text"), F.col("source"), F.col("lang")).alias("v"))
    aside = F.col("label").isNotNull() & (F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0)
    rows = views.join(known, "doc_id", "left").select("v.text", "v.page", "label", aside.alias("aside"))
    return co_train(keep(rows, "quality-views"))


def score(documents: DataFrame, model: Model, name: str = "quality") -> DataFrame:
    """``documents`` (text, source, lang and others) with the probability of good quality."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for texts, sources, langs in batches:
            text = np.array([text_view(t) for t in texts])
            page = np.array([page_view(s, g, len(t or ""), (t or "").count("\n") + 1) for t, s, g in zip(texts, sources, langs)])
            yield pd.Series(model.score(text, page) if len(text) else np.empty(0))

    small_batches(documents.sparkSession)
    return documents.withColumn(name, rate("text", "source", "lang"))
