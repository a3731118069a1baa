"""Stretches of a text in which the same words come round again and again.

A run is a stretch of consecutive words with smallest period q (words q apart are equal) that is at least three periods
and ``SHORTEST`` words long and that no neighbouring word extends.

Periods are searched by octave, from P to 2P - 1.  In each octave a document is cut into overlapping tiles whose size
grows with the period, so that a run fills at least one block between two boundaries.  A tile compares the words on both
sides of its boundary by Z-functions: one pass gives for every period how far it holds to the right, and one how far to the
left.  Tiles do not know of each other; the fragments that they find are dealt out by document and period and joined to
whole runs.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

SHORTEST = 24

#: Words between two boundaries, at least; the run of the shortest allowed length still fills such a block.
BLOCK = 8


def z_function(codes: list[int]) -> list[int]:
    """For each place, how many elements from there on equal the first ones."""
    size = len(codes)
    z, left, right = [size] + [0] * (size - 1), 0, 0
    for i in range(1, size):
        same = min(right - i, z[i - left]) if i < right else 0
        while i + same < size and codes[same] == codes[i + same]:
            same += 1
        if i + same > right:
            left, right = i, i + same
        z[i] = same
    return z


def boundaries(codes: np.ndarray, words: int, period: int, block: int) -> np.ndarray:
    """The boundaries from which some period of the octave holds for ``BLOCK`` words; ``codes`` has room behind the words."""
    at = np.arange(0, words - block - period + 1, block)
    row, shift = np.nonzero(codes[at][:, None] == codes[at[:, None] + np.arange(period, 2 * period)])
    start, shift = at[row], shift + period
    for further in range(1, BLOCK):
        same = codes[start + further] == codes[start + shift + further]
        start, shift = start[same], shift[same]
    return np.unique(start)


def tile_fragments(codes: np.ndarray, at: int, period: int, block: int) -> Iterator[tuple[int, int, int]]:
    """(period, first, end) of the words around the boundary ``at`` that equal the word one period later."""
    right = z_function(codes[at:at + 2 * (block + period)].tolist())
    # A shorter period that holds for a whole longer one makes the longer one no smallest period.
    shorter = max(right[1:period], default=0)
    left = None
    for p in range(period, 2 * period):
        if right[p] >= block and shorter < p:
            if left is None:
                low = max(0, at - block)
                before = codes[low:at][::-1].tolist()
                left = z_function([*before, -1, *codes[low:at + 2 * period][::-1].tolist()])[len(before) + 1:]
            yield p, at - left[2 * period - p], at + min(right[p], 2 * block)
        shorter = max(shorter, right[p])


def fragments(text: str | None) -> Iterator[tuple[int, int, int]]:
    """The fragments of all tiles of a text."""
    words = (text or "").encode("utf-8", "surrogatepass").split()
    if len(words) < SHORTEST:
        return
    number = defaultdict(count().__next__)
    octaves = [1 << i for i in range((len(words) // 3).bit_length())]
    room = np.arange(-2, -2 - 6 * max(BLOCK, octaves[-1]), -1)  # equal to nothing
    codes = np.concatenate([np.fromiter(map(number.__getitem__, words), np.int64, len(words)), room])
    for period in octaves:
        block = max(BLOCK, period)
        for at in boundaries(codes, len(words), period, block).tolist():
            yield from tile_fragments(codes, at, period, block)


def text_runs(texts: DataFrame) -> DataFrame:
    """(key, runs) of the rows of ``texts`` (key, text; keys differ) that have runs.

    ``runs`` holds start, length and period of each, in words, by start and then period.
    """
    key = texts.schema["key"].dataType.simpleString()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = [], []
            for row, text in enumerate(batch.column(1)):
                new = list(fragments(text.as_py()))
                found += new
                rows += [row] * len(new)
            columns = zip(*found) if found else ([], [], [])
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                                             ["key", "period", "first", "end"])

    tiles = texts.select("key", "text").mapInArrow(search, f"key {key}, period bigint, first bigint, end bigint")
    by_period = Window.partitionBy("key", "period").orderBy("first", "end")
    reached = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    joined = (tiles.withColumn("new", F.coalesce(F.col("first") > reached, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("new").over(by_period))
              .groupBy("key", "period", "run").agg(F.min("first").alias("start"), (F.max("end") - F.min("first") + F.col("period")).alias("length")))
    long = joined.filter((F.col("length") >= SHORTEST) & (F.col("length") >= 3 * F.col("period")))
    return long.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")).select(
        "key", F.transform("runs", lambda r: F.struct(r.start.alias("start"), r.length.alias("length"), r.period.alias("period"))).alias("runs"))


@F.pandas_udf(StringType())
def without_repeats(text: pd.Series, runs: pd.Series) -> pd.Series:
    """The words that no run holds after its first period, joined by blanks."""
    out = []
    for whole, found in zip(text, runs):
        words = (whole or "").encode("utf-8", "surrogatepass").split()
        if found is not None and len(found):
            kept = np.ones(len(words), dtype=bool)
            for run in found:
                kept[run["start"] + run["period"]:run["start"] + run["length"]] = False
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        out.append(b" ".join(words).decode("utf-8", "surrogatepass"))
    return pd.Series(out, dtype=object)


def periodic_runs(documents: DataFrame) -> DataFrame:
    """(doc_id, runs, collapsed) for every row of ``documents`` (doc_id, text), from its whole text.

    ``collapsed`` is the text without the repetitions of its runs, ``runs`` is empty where there is none.
    Words lie between ASCII white space; a null text has none.  Rows may share an id or have none.
    """
    key = F.struct("doc_id", F.xxhash64(F.lit(1), "text").alias("x"), F.xxhash64(F.lit(2), "text").alias("y"))
    keyed = documents.select("doc_id", "text", key.alias("key"))
    found = text_runs(keyed)
    # Repeated rows find the same fragments, which join to the same runs.
    return keyed.join(found, keyed["key"].eqNullSafe(found["key"]), "left").select(
        "doc_id", F.coalesce("runs", F.array().cast("array<struct<start:bigint,length:bigint,period:bigint>>")).alias("runs"),
        without_repeats("text", "runs").alias("collapsed"))


def run_digests(found: DataFrame) -> DataFrame:
    """For each row of ``periodic_runs``: the number of runs, the one with most repetitions, and hashes of all runs and of the collapsed text.

    Of runs with equally many repetitions the first counts, then the one of the shorter period.
    """
    # start * period of the other side: length / period is compared as whole numbers.
    more = lambda a, b: ((b.length * a.period > a.length * b.period)
                         | ((b.length * a.period == a.length * b.period)
                            & ((b.start < a.start) | ((b.start == a.start) & (b.period < a.period)))))
    none = F.lit(None).cast("struct<start:bigint,length:bigint,period:bigint>")
    best = F.aggregate("runs", none, lambda a, b: F.when(a.isNull() | more(a, b), b).otherwise(a))
    line = lambda r: F.concat_ws(",", r.start, r.length, r.period)
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", lambda r: F.concat(line(r), F.lit("\n"))), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
