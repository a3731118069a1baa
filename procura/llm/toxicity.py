"""Toxicity grading with a cumulative-link (proportional-odds) ordinal regression.

A document's severity grade runs from 0 (clean) upwards.  One weight per word
is shared by all grades; each grade only adds a threshold:

    P(grade <= k | words) = sigmoid(threshold[k] - sum of the weights of the document's words)

The features are sparse (which words and word beginnings occur), and an L1 penalty first picks the
few words that carry the signal, so that ordinary vocabulary adds nothing to
the score of a long document.  The expected severity is the sum over the
grades of the probability of reaching them.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.labelled import labelled_sample
from procura.llm.workers import free_tables

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the word beginnings that serve as features.
STEMS = (4, 5, 6)
SCORES = "severity double, toxic_probability double"


@dataclass(frozen=True)
class SeverityModel:
    """Word weights and the ascending thresholds between the grades."""

    weights: dict[str, float]
    thresholds: np.ndarray

    def reach(self, score: float) -> np.ndarray:
        """The probability of reaching each grade above 0."""
        return 1.0 / (1.0 + np.exp(np.clip(self.thresholds - score, -500, 500)))


def words_of(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def features_of(words: Iterable[str], lengths: Iterable[int] = STEMS) -> set[str]:
    """The distinct words and their beginnings ("abus*"), which stand for inflected and compound forms."""
    words = set(words)
    return words.union(*({w[:n] + "*" for w in words if len(w) >= n} for n in lengths))


def _descend(x: np.ndarray, y: np.ndarray, grades: int, l1: np.ndarray | float, l2: float, steps: int = 400,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Weights and thresholds that minimise the penalised negative log likelihood.

    Proximal AdaGrad.  ``x`` has a row per document and a column per word.
    """
    n = len(y)
    share = np.array([(y <= k).mean() for k in range(grades - 1)]).clip(1e-3, 1 - 1e-3)
    cuts, w = np.log(share / (1 - share)), np.zeros(x.shape[1])
    seen_w, seen_c = np.full(x.shape[1], 1e-8), np.full(grades - 1, 1e-8)
    rows = np.arange(n)
    for _ in range(steps):
        edges = np.concatenate(([-np.inf], cuts, [np.inf]))
        below = 1 / (1 + np.exp(-np.clip(edges[None, :] - (x @ w.astype(np.float32))[:, None], -40, 40)))
        below[:, 0], below[:, -1] = 0.0, 1.0
        low, high = below[rows, y], below[rows, y + 1]
        mass = np.maximum(high - low, 1e-12)
        grad_w = x.T @ (1 - low - high).astype(np.float32) / n + l2 * w
        up = np.bincount(y, -high * (1 - high) / mass, grades)[:-1]
        down = np.bincount(y, low * (1 - low) / mass, grades)[1:]
        grad_c = (up + down) / n
        seen_w += grad_w**2
        seen_c += grad_c**2
        rate = 0.3 / np.sqrt(seen_w)
        w = w - rate * grad_w
        w = np.sign(w) * np.maximum(np.abs(w) - rate * l1, 0)
        cuts = np.maximum.accumulate(cuts - 0.3 / np.sqrt(seen_c) * grad_c + 1e-6 * np.arange(grades - 1))
    return w, cuts


def _document_counts(texts: list[str], marked: list[bool]) -> tuple[Counter, Counter]:
    """In how many marked documents, and in how many others, each feature occurs."""
    inside, outside = Counter(), Counter()
    for text, m in zip(texts, marked):
        (inside if m else outside).update(features_of(words_of(text)))
    return inside, outside


def fit_severity(texts: list[str], grades: list[int], min_documents: int = 5, max_features: int = 1000,
                 l2: float = 1e-5) -> SeverityModel:
    """Fit on graded texts (grades 0, 1, ...).

    Features in fewer than ``min_documents`` texts are noise and left out; of the rest, the
    ``max_features`` whose presence goes furthest with a grade above 0 are candidates.  An L1
    penalty, as high as chance alone would reach over all features, selects among them; the selected
    ones are then fitted again without it.  Without texts, or with one grade only, every text scores 0.
    """
    y = np.asarray(grades, dtype=np.int64)
    if not len(y) or y.max() == y.min():
        return SeverityModel({}, np.full(1, 40.0))
    inside, outside = _document_counts(texts, list(y > 0))
    share = (y > 0).mean()
    lift = {f: inside[f] * (1 - share) - outside[f] * share
            for f in inside.keys() | outside.keys() if inside[f] + outside[f] >= min_documents}
    names = sorted(lift, key=lambda f: (-abs(lift[f]), f))[:max_features]
    index = {f: i for i, f in enumerate(names)}
    x = np.zeros((len(y), len(names)), dtype=np.float32)
    for row, text in enumerate(texts):
        x[row, [index[f] for f in features_of(words_of(text)) & index.keys()]] = 1
    n_grades = int(y.max()) + 1
    often = x.mean(axis=0)
    chance = np.sqrt(2 * np.log(len(lift) + 1) * share * (1 - share) * often * (1 - often) / len(y))
    chosen = np.flatnonzero(_descend(x, y, n_grades, chance, 0.0, steps=200)[0])
    w, cuts = _descend(x[:, chosen], y, n_grades, 0.0, l2)
    return SeverityModel({names[i]: float(v) for i, v in zip(chosen, w)}, cuts)


def severity_grades(texts: list[str], toxic: list[int], min_documents: int = 5) -> list[int]:
    """Grades 0 to 3 from yes/no labels: 0 for clean; toxic texts by how many telling words they use.

    Telling features are at least twenty times as frequent among toxic documents as among the others.
    Toxic texts below the median count get grade 1, those from it on grade 2, and those from the
    ninth decile on grade 3.
    """
    marked = [bool(t) for t in toxic]
    inside, outside = _document_counts(texts, marked)
    bad, good = max(1, sum(marked)), max(1, len(marked) - sum(marked))
    telling = {f for f, c in inside.items() if c >= min_documents and c / bad >= 20 * (outside[f] + 1) / good}
    uses = {i: sum(not telling.isdisjoint(features_of([w])) for w in words_of(text))
            for i, (text, m) in enumerate(zip(texts, marked)) if m}
    middle, high = np.quantile(list(uses.values()) or [0], [0.5, 0.9])
    grade = lambda n: 1 + int(n >= max(middle, 1)) + int(n >= max(high, middle + 1))
    return [grade(uses[i]) if m else 0 for i, m in enumerate(marked)]


def learn_severity(documents: DataFrame, labels: DataFrame, max_rows: int = 10_000) -> SeverityModel:
    """Learn the model from a bounded sample (``max_rows``) of the documents that ``labels`` calls toxic or not."""
    rows = labelled_sample(documents, labels, "toxic", max_rows).collect()
    texts = [r.text for r in rows]
    return fit_severity(texts, severity_grades(texts, [r.label for r in rows]))


def score_severity(documents: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``severity`` (expected grade) and ``toxic_probability`` (of any grade above 0) to every row.

    Whole texts are scored; an empty or null text has no words and gets the base rate.
    """

    @F.pandas_udf(SCORES)
    def grade(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        free_tables()
        weights = model.weights
        lengths = sorted({len(f) - 1 for f in weights if f.endswith("*")})
        for texts in batches:
            scores = [sum(weights[w] for w in weights.keys() & features_of(words_of(t), lengths)) for t in texts]
            reach = [model.reach(s) for s in scores]
            yield pd.DataFrame({"severity": [float(r.sum()) for r in reach],
                                "toxic_probability": [float(r[0]) for r in reach]})

    names = [c for c in documents.columns if c not in ("severity", "toxic_probability", "_grade")]
    scored = documents.select(*names, grade(F.col("text")).alias("_grade"))
    return scored.select(*names, "_grade.severity", "_grade.toxic_probability")
