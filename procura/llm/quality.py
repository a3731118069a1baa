"""Text quality classifier on supervised subword embeddings.

Every word and every character n-gram of it hashes to a learned vector.  A word
is the mean of its vectors, a document the mean of its words, and a softmax
layer turns that mean into class probabilities.  Vectors and layer are learned
together by stochastic gradient descent.  A word that merely repeats the one
before it adds the vector of a shared word pair, since runs of one word are a
mark of junk whatever the word.

The layer before the softmax is linear, so that scoring needs one number per
word; each Python worker keeps those of the words it has met, up to a bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.llm.labelled import labelled_sample

BUCKETS = 1 << 15
NGRAMS = (3, 4)
#: Stands for "the same word again"; no text yields it as a word.
REPEAT = " again "


def subwords(word: str) -> list[int]:
    """The buckets of a word and of its character n-grams, with marks at both ends."""
    marked = f"<{word}>"
    parts = [marked, *(marked[i:i + n] for n in NGRAMS for i in range(len(marked) - n + 1))]
    return [crc32(p.encode("utf-8", "surrogatepass")) % BUCKETS for p in parts]


class WordScores(dict):
    """Word -> score, computed on first use; forgets everything when ``limit`` words are held."""

    def __init__(self, buckets: list[float], limit: int = 300_000):
        super().__init__()
        self.buckets, self.limit = buckets, limit

    def __missing__(self, word: str) -> float:
        if len(self) >= self.limit:
            self.clear()
        ids = subwords(word)
        value = self[word] = sum(self.buckets[i] for i in ids) / len(ids)
        return value


def tokens_of(text: str | None) -> list[str]:
    words = (text or "").split()
    return words + [REPEAT] * sum(map(eq, words, words[1:]))


def bag(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The document's buckets and their shares in its mean vector."""
    tokens = tokens_of(text)
    ids = [subwords(t) for t in tokens]
    flat = np.fromiter((i for x in ids for i in x), dtype=np.int64)
    shares = np.repeat([1 / len(x) for x in ids], [len(x) for x in ids]) / max(1, len(tokens))
    total = np.bincount(flat, shares, BUCKETS)
    found = np.flatnonzero(total)
    return found, total[found]


def fit_quality(texts: list[str], labels: list[int], dimensions: int = 8, epochs: int = 5, rate: float = 4.0,
                seed: int = 7) -> tuple[list[float], float]:
    """Learn from texts labelled 0 or 1; returns each bucket's score and the bias, both in log odds of label 1.

    Without texts every document scores one half.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / dimensions, 1 / dimensions, (BUCKETS, dimensions))
    layer, bias = np.zeros((dimensions, 2)), np.zeros(2)
    bags = [bag(t) for t in texts]
    steps, done = max(1, epochs * len(bags)), 0
    for _ in range(epochs):
        for i in rng.permutation(len(bags)):
            ids, shares = bags[i]
            speed = rate * (1 - done / steps)
            done += 1
            hidden = shares @ vectors[ids]
            out = hidden @ layer + bias
            p = np.exp(out - out.max())
            error = p / p.sum()
            error[labels[i]] -= 1
            back = layer @ error
            layer -= speed * np.outer(hidden, error)
            bias -= speed * 0.05 * error
            vectors[ids] -= speed * np.outer(shares, back)
    return (vectors @ (layer[:, 1] - layer[:, 0])).tolist(), float(bias[1] - bias[0])


def learn_quality(documents: DataFrame, labels: DataFrame, usable: Column | None = None,
                  max_rows: int = 2_500) -> tuple[list[float], float]:
    """Learn from a bounded sample (``max_rows``) of ``labels.quality``, of ids that satisfy ``usable``."""
    rows = labelled_sample(documents, labels, "quality", max_rows, usable).collect()
    return fit_quality([r.text for r in rows], [int(r.label > 0) for r in rows])


def score_quality(documents: DataFrame, model: tuple[list[float], float], column: str = "score") -> DataFrame:
    """Add the probability of good quality, from each row's whole text; a text without words gets the bias alone."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        buckets, bias = model
        known = WordScores(buckets)
        for texts in batches:
            tokens = map(tokens_of, texts)
            odds = np.array([sum(map(known.__getitem__, t)) / max(1, len(t)) for t in tokens]) + bias
            yield pd.Series(1 / (1 + np.exp(-np.clip(odds, -500, 500))))

    return documents.withColumn(column, score(F.col("text")))
