"""Document fingerprints that follow the edit distance: Order MinHash.

A text is the set of its k-mers, each numbered by its occurrence ("abcd" for the first time, for the second
time, ...).  Each of the fingerprint's parts has a random order of all k-mers of its own, takes the first few
of the text's k-mers in it, puts them back into the order in which the text has them, and hashes that tuple.  Two texts agree in a part if they have the same k-mers there in the same order;
moving passages around therefore lowers the likeness, as it raises the edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

KMER = 8
PARTS = 64
TUPLE = 2
ODD = np.uint64(0x9E3779B97F4A7C15)
#: K-mers that are put into all orders at a time.
BLOCK = 4096


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Values in order, cut to the bits that their places leave free, and their places; ties by place."""
    bits = np.uint64(max(1, int(len(values)).bit_length()))
    packed = np.sort(values >> bits << bits | np.arange(len(values), dtype=np.uint64))
    return packed >> bits << bits, (packed & (np.uint64(1) << bits) - np.uint64(1)).astype(np.int64)


#: Scrambled k-mers times an odd factor: the order of each part.
ORDERS = (_scramble(np.arange(1, PARTS + 1, dtype=np.uint64) * ODD) | np.uint64(1))[:, None]


def _first(kmers: np.ndarray) -> np.ndarray:
    """For each part, the places of the TUPLE first k-mers in its order, or of all if there are fewer."""
    found = []
    for at in range(0, len(kmers), BLOCK):
        keys = kmers[at:at + BLOCK] * ORDERS
        for _ in range(min(TUPLE, keys.shape[1])):
            place = keys.argmin(axis=1)[:, None]
            np.put_along_axis(keys, place, np.uint64(2**64 - 1), axis=1)
            found.append(place + at)
    places = np.hstack(found)
    return np.take_along_axis(places, np.argsort(kmers[places] * ORDERS, axis=1)[:, :TUPLE], axis=1)


def fingerprint(text: str | None) -> str:
    """PARTS hashes of eight hexadecimal digits each, from the whole text's bytes; a null text is empty.

    A text shorter than a k-mer is one k-mer.
    """
    data = (text or "").encode("utf-8", "surrogatepass")
    size = max(1, len(data) - KMER + 1)
    kmers = _scramble(np.ndarray((size,), "<u8", data + bytes(KMER), strides=(1,)).astype(np.uint64) + ODD)
    equal, place = _ranked(kmers)
    begins = np.r_[True, equal[1:] != equal[:-1]]
    index = np.arange(size)
    number = np.empty(size, dtype=np.uint64)
    number[place] = index - np.maximum.accumulate(np.where(begins, index, 0))
    numbered = _scramble(kmers + number * ODD)
    chosen = np.sort(_first(numbered), axis=1)
    parts = np.zeros(PARTS, dtype=np.uint64)
    for column in numbered[chosen].T:
        parts = _scramble(parts * ODD + column)
    return (parts >> np.uint64(32)).astype(">u4").tobytes().hex()


@F.pandas_udf(StringType())
def order_minhash(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """The fingerprint of each text."""
    for texts in batches:
        yield texts.map(fingerprint, na_action=None).astype(object)


def likeness(a: Column, b: Column) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1; null if either is null."""
    part = lambda c, i: F.substring(c, 8 * i + 1, 8)
    return sum(((part(a, i) == part(b, i)).cast("int") for i in range(PARTS)), F.lit(0)) / F.lit(float(PARTS))
