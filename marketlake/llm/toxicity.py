"""Score documents for toxicity on text restored from disguised spellings.

Three things are learned from the tables and sent to the executors, each of a
fixed size: letter trigram counts of the whole corpus (for
:mod:`marketlake.llm.deobfuscation`), the word stems that mark toxic documents,
and a small logistic regression that weighs how many such words a text holds
against its length. Stems rather than words, so that inflected and compounded
forms count too.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.deobfuscation import Restorer, trigram_counts
from marketlake.llm.tables import keep, small_batches

MAX_TRAINING_ROWS = 20_000
MAX_STEMS = 500
MAX_CANDIDATES = 20_000
MAX_WORDS = 100_000  # words, or stems, that a worker holds at a time
SHORTEST, LONGEST = 3, 8  # letters of a stem; a whole shorter word ends with a space


_RUNS = re.compile(r"(.)\1+", re.S)


def single(word: str) -> str:
    """The word with every run of one letter shortened to a single one."""
    return _RUNS.sub(r"\1", word)


def units(word: str) -> list[str]:
    """The stems a word offers: its beginnings, and the word itself closed by a space."""
    return [word[:n] for n in range(SHORTEST, min(LONGEST, len(word)) + 1)] + [word + " "]


@dataclass
class Lexicon:
    """Toxic stems with their log-ratios, and the weights that turn their sum into a probability."""

    stems: dict[str, float]
    weights: list[float] = field(default_factory=lambda: [-4.0, 2.0, 0.0, 0.0])

    def __post_init__(self):
        self._starts = {s[:SHORTEST] for s in self.stems}
        self._singles = {single(s.rstrip()) for s in self.stems}
        self._lengths = sorted({len(s) for s in self._singles})

    def weigh(self, word: str) -> float:
        """Log-ratio of a restored word, 0 for most; a reading of several words adds up."""
        known = [w for w in word.split() if (w + " ")[:SHORTEST] in self._starts]
        return sum(next((self.stems[u] for u in reversed(units(w)) if u in self.stems), 0.0) for w in known)

    def may_hide(self, letters: str) -> bool:
        """Whether a word of letters only could carry weight if some of its doubled letters were single."""
        short = single(letters)
        return any(short[:n] in self._singles for n in self._lengths)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probabilities of (evidence, words) rows."""
        return 1 / (1 + np.exp(-np.clip(design(features) @ np.array(self.weights), -30, 30)))


def design(features: np.ndarray) -> np.ndarray:
    """Regression inputs: damped evidence, evidence a word, and length."""
    evidence, words = features[:, 0], np.maximum(features[:, 1], 1)
    return np.column_stack(
        [np.ones(len(words)), np.log1p(evidence), np.minimum(evidence / words, 1) * 10, np.log(words) / 5]
    )


def choose_stems(counts: pd.DataFrame, toxic: int, clean: int, least: float = 8.0) -> dict[str, float]:
    """Stems whose documents are toxic far more often than the rest, strongest first, without overlaps.

    ``counts`` has unit, toxic and clean (documents). A stem's strength is the
    log-likelihood gain of its own toxic share over the overall one.
    """
    base = min(max(toxic / max(toxic + clean, 1), 1e-6), 1 - 1e-6)
    a, n = counts.toxic.to_numpy(float), (counts.toxic + counts.clean).to_numpy(float)
    share = np.clip(a / n, 1e-9, 1 - 1e-9)
    gain = n * (share * np.log(share / base) + (1 - share) * np.log((1 - share) / (1 - base)))
    ratio = np.log((a + 0.5) / (toxic + 1)) - np.log((n - a + 0.5) / (clean + 1))
    order = np.lexsort((counts.unit.to_numpy(str), -gain))
    names = counts.unit.tolist()
    chosen: dict[str, float] = {}
    for i in order:
        if gain[i] < least or len(chosen) == MAX_STEMS:
            break
        if ratio[i] < 1.5 or any(names[i].startswith(c) or c.startswith(names[i]) for c in chosen):
            continue
        # Of the longer stems that explain nearly as much, the longest is the most specific.
        alike = [j for j in order if gain[j] >= 0.9 * gain[i] and names[j].startswith(names[i]) and names[j][-1] != " "]
        best = max(alike, key=lambda j: len(names[j]), default=i)
        chosen[names[best]] = float(ratio[best])
    return chosen


def fit_weights(features: np.ndarray, toxic: np.ndarray, ridge: float = 0.1, steps: int = 30) -> list[float]:
    """Ridge logistic regression by Newton steps."""
    x, w = design(features), np.zeros(4)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - ridge * w
        bend = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(4)
        step = np.linalg.solve(bend, slope)
        w += step
        if np.abs(step).max() < 1e-6:
            break
    return w.tolist()


class Scorer:
    """Finds a text's evidence with a lexicon and a restorer; words seen before are remembered."""

    def __init__(self, lexicon: Lexicon, restorer: Restorer):
        self.lexicon, self.restorer = lexicon, restorer
        self._known: dict[str, float] = {}

    def reading(self, word: str) -> str:
        """The word as written if that carries weight, and else restored.

        Decoding changes a word of letters only by dropping doubled letters; if
        no stem can come of that, the word is not decoded.
        """
        plain = self.restorer.plain(word)
        if self.lexicon.weigh(plain) or (plain.isalpha() and not self.lexicon.may_hide(plain)):
            return plain
        return self.restorer.word(word)

    def evidence(self, text: str | None) -> tuple[float, int, list[str]]:
        """(summed log-ratios, number of words, restored words that carry weight)."""
        low = (text or "").lower()
        words = low.split()
        known, found, total = self._known, [], 0.0
        if len(known) > MAX_WORDS:
            known.clear()
        for word in set(words).difference(known):
            known[word] = self.lexicon.weigh(self.reading(word))
        marked = [w for w in words if known[w]]
        for word in marked:
            total += known[word]
            found.append(self.reading(word))
        for reading in self.restorer.spaced(low):
            if weight := self.lexicon.weigh(reading):
                total += weight
                found.append(reading)
        return total, len(words), found


@dataclass
class Model:
    """What scoring needs; a few megabytes whatever the size of the corpus."""

    lexicon: Lexicon
    trigrams: np.ndarray
    key: str = field(default_factory=lambda: uuid.uuid4().hex)


_SCORERS: dict[str, Scorer] = {}


def _scorer(model: Broadcast) -> Scorer:
    """This worker's scorer for a model; it keeps what it knows of words between tasks."""
    found = model.value
    if found.key not in _SCORERS:
        _SCORERS.clear()
        _SCORERS[found.key] = Scorer(found.lexicon, Restorer(found.trigrams))
    return _SCORERS[found.key]


def corpus_trigrams(texts: DataFrame) -> np.ndarray:
    """Letter trigram counts over every row of a one-column table of texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = sum(trigram_counts(b.iloc[:, 0].dropna()) for b in batches)
        if isinstance(total, np.ndarray):
            seen = np.flatnonzero(total)
            yield pd.DataFrame({"cell": seen, "n": total[seen]})

    rows = texts.mapInPandas(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table = trigram_counts([])
    table[rows.cell.to_numpy(int)] = rows.n.to_numpy(int)
    return table


def _stem_counts(sample: DataFrame) -> pd.DataFrame:
    """Documents that hold each stem, by label: the stems that most toxic documents share."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: tuple[Counter, Counter] = (Counter(), Counter())

        def flush() -> pd.DataFrame:
            names = list(found[0].keys() | found[1].keys())
            out = pd.DataFrame(
                {"unit": names, "toxic": [found[1][u] for u in names], "clean": [found[0][u] for u in names]}
            )
            found[0].clear()
            found[1].clear()
            return out

        for batch in batches:
            for text, toxic in zip(batch.text, batch.toxic):
                words = {w.strip(".,;:?!\"'()[]") for w in text.lower().split()}
                found[int(toxic)].update({u for w in words for u in units(w)})
                if len(found[0]) + len(found[1]) > MAX_WORDS:
                    yield flush()
        if found[0] or found[1]:
            yield flush()

    return (
        sample.select("text", "toxic")
        .mapInPandas(count, "unit string, toxic long, clean long")
        .groupBy("unit")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where("toxic >= 3 and toxic > clean")
        .orderBy(F.desc("toxic"), "unit")
        .limit(MAX_CANDIDATES)
        .toPandas()
    )


def fit(documents: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS) -> Model:
    """Learn to score from ``documents`` (doc_id, text) and ``labels`` (doc_id, toxic 0 or 1).

    The character model counts every document. Stems and weights are learned
    from about ``max_rows`` labelled documents, picked by a hash of their id;
    of equal texts one is used. Null labels and texts are left out. With no
    toxic example, every score is near 0.
    """
    spark = documents.sparkSession
    small_batches(spark)
    known = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where("toxic in (0, 1)")
    total = known.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, max_rows / max(total, 1)))
    sample = keep(
        documents.select("doc_id", "text")
        .where("text is not null")
        .join(F.broadcast(known.where(part)), "doc_id")
        .withColumn("text_hash", F.xxhash64("text"))
        .dropDuplicates(["text_hash"])
        .select("text", "toxic"),
        "toxicity-sample",
    )
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    trigrams = corpus_trigrams(documents.select("text"))
    stems = choose_stems(_stem_counts(sample), sizes.get(1, 0), sizes.get(0, 0))
    model = Model(Lexicon(stems), trigrams)
    if not stems:
        return model
    seen = sample.select(evidence(F.col("text"), spark.sparkContext.broadcast(model)).alias("e"), "toxic")
    rows = seen.select("e.evidence", "e.words", "toxic").toPandas()
    weights = fit_weights(rows[["evidence", "words"]].to_numpy(float), rows.toxic.to_numpy(float))
    return Model(Lexicon(stems, weights), trigrams)


def evidence(text: Column, model: Broadcast) -> Column:
    """Struct of score, summed evidence, number of words and the restored words that carry weight."""

    @F.pandas_udf("score double, evidence double, words long, found array<string>")
    def weigh(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        scorer = _scorer(model)
        for texts in batches:
            rows = [scorer.evidence(t) for t in texts]
            features = np.array([r[:2] for r in rows], float).reshape(-1, 2)
            yield pd.DataFrame(
                {
                    "score": scorer.lexicon.score(features),
                    "evidence": features[:, 0],
                    "words": features[:, 1].astype(int),
                    "found": [r[2] for r in rows],
                }
            )

    return weigh(text)


def score(documents: DataFrame, model: Model, text: str = "text", name: str = "toxicity") -> DataFrame:
    """``documents`` with a struct column ``name``: score from 0 to 1 and the restored words behind it.

    Null and empty texts have no words and get the score of a text without evidence.
    """
    small_batches(documents.sparkSession)
    return documents.withColumn(name, evidence(F.col(text), documents.sparkSession.sparkContext.broadcast(model)))
