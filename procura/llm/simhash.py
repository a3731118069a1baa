"""Near-duplicate documents by SimHash, linked through a Gray-order hierarchical index.

A document's 64-bit fingerprint has a bit set where more than half of its word
shingles' hashes have it.  Documents whose fingerprints differ in few bits are linked.

To find all such pairs, the 64 bits are cut into blocks, two more than the bits
that may differ; two linked fingerprints agree in two blocks at least, so every
pair of blocks deals the distinct fingerprints into buckets that hold all links.
Inside a bucket they are sorted by Gray rank, which brings those with long common bit
patterns together, and a tree is built over them whose nodes hold the bits that all
members share.  A search goes down from the root and adds up the differences in the bits that
each node newly shares; beyond the limit the whole node is left out.  Where
even the bits not shared keep within the limit, the whole node is linked at once.

Equal fingerprints enter the search once, so copies cost nothing, however many.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType
from xxhash import xxh64_intdigest

from procura.functions.components import connected_components
from procura.session import checkpoint_dir

BITS = 64
FANOUT = 8
ALL = np.uint64(2**64 - 1)


def fingerprint(text: str | None, shingle: int = 4, seed: int = 42) -> int:
    """The SimHash of the text's word shingles, repeats included, as a signed 64-bit number.

    A-Z are lower-cased; words lie between ASCII white space.  A text of fewer words is one shingle;
    without words the fingerprint is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    size = min(shingle, len(words))
    pieces = map(joined.__getitem__, map(slice, starts[:len(words) - size + 1].tolist(), (ends[size - 1:] - 1).tolist()))
    hashes = np.fromiter(map(xxh64_intdigest, pieces, repeat(seed)), dtype="<u8", count=len(words) - size + 1)
    counts = np.zeros(BITS, dtype=np.int64)
    for at in range(0, len(hashes), 1 << 14):
        rows = hashes[at:at + (1 << 14)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(rows, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


@F.pandas_udf(LongType())
def simhash(texts: pd.Series, shingle: pd.Series) -> pd.Series:
    return pd.Series([fingerprint(t, k) for t, k in zip(texts, shingle)], dtype="int64")


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each 64-bit word in the reflected Gray code."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _levels(codes: np.ndarray, starts: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The index from its roots down to the codes: per level the shared bits, their pattern and each node's first child.

    ``starts`` are the buckets' first rows; every bucket has one root.
    """
    ones = zeros = codes
    levels = [(np.full(len(codes), ALL), codes, np.arange(len(codes) + 1))]
    while len(ones) > len(starts):
        sizes = np.diff(np.append(starts, len(ones)))
        groups = -(-sizes // FANOUT)
        upper = np.concatenate(([0], np.cumsum(groups)))[:-1]
        inner = np.arange(groups.sum()) - np.repeat(upper, groups)
        first = np.repeat(starts, groups) + inner * FANOUT
        ones, zeros = np.bitwise_and.reduceat(ones, first), np.bitwise_or.reduceat(zeros, first)
        shared = ~(ones ^ zeros)
        levels.append((shared, ones & shared, np.append(first, len(levels[-1][0]))))
        starts = upper
    return levels[::-1]


def _ranges(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For ranges first..last-1: which range each element is of, and the element."""
    sizes = last - first
    owner = np.repeat(np.arange(len(first)), sizes)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[owner]


def linked_rows(codes: np.ndarray, buckets: np.ndarray, distance: int, chunk: int = 20_000) -> np.ndarray:
    """For rows ordered by bucket, the first row that each is connected to through links inside its bucket."""
    order = np.lexsort((gray_rank(codes), buckets))
    codes = codes[order]
    starts = np.flatnonzero(np.r_[True, buckets[1:] != buckets[:-1]])
    levels = _levels(codes, starts)
    root_of = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(codes))))
    label = np.arange(len(codes))
    leaf = [np.arange(len(codes))]
    for _, _, first in reversed(levels[:-1]):
        leaf.append(leaf[-1][first[:-1]])
    leaf = leaf[::-1]  # each node's first row
    for at in range(0, len(codes), chunk):
        query = np.arange(at, min(at + chunk, len(codes)))
        node, apart = root_of[query], np.zeros(len(query), dtype=np.int64)
        for depth, (shared, _, first) in enumerate(levels):
            whole = apart + BITS - np.bitwise_count(shared[node]) <= distance
            a, b = query[whole], leaf[depth][node[whole]]
            while len(a):
                x, y = label[a], label[b]
                differ = x != y
                if not differ.any():
                    break
                a, b, low = a[differ], b[differ], np.minimum(x, y)[differ]
                np.minimum.at(label, x[differ], low)
                np.minimum.at(label, y[differ], low)
                while (label[label] != label).any():
                    label = label[label]
            if depth == len(levels) - 1:
                break
            query, node, apart = query[~whole], node[~whole], apart[~whole]
            owner, child = _ranges(first[node], first[node + 1])
            below, pattern, _ = levels[depth + 1]
            fresh = below[child] & ~shared[node][owner]
            apart = apart[owner] + np.bitwise_count((codes[query][owner] ^ pattern[child]) & fresh)
            near = apart <= distance
            query, node, apart = query[owner][near], child[near], apart[near]
    found = np.empty(len(codes), dtype=np.int64)
    found[order] = order[label]
    return found


def _block_masks(distance: int) -> list[int]:
    """A mask for each pair of blocks; fingerprints within ``distance`` agree under at least one."""
    cuts = np.linspace(0, BITS, distance + 3).round().astype(int).tolist()
    blocks = [(1 << high) - (1 << low) for low, high in zip(cuts, cuts[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def fingerprint_links(nodes: DataFrame, distance: int) -> DataFrame:
    """Edges (a, b) that connect all ``nodes`` (node, fingerprint; distinct fingerprints) within ``distance`` bits."""
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in _block_masks(distance)]
    keys = F.array(*[F.struct(F.lit(i).alias("masked"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits"))
                     for i, m in enumerate(signed)])
    dealt = (nodes.select("node", "fingerprint", F.explode(keys).alias("key"))
             .select("node", "fingerprint", "key.masked", "key.bits")
             .repartition("masked", "bits").sortWithinPartitions("masked", "bits"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def edges(rows: np.ndarray) -> pa.RecordBatch:
            change = np.any(rows[1:, 2:] != rows[:-1, 2:], axis=1)
            first = linked_rows(rows[:, 1].view(np.uint64), np.r_[0, np.cumsum(change)], distance)
            a, b = rows[:, 0], rows[first, 0]
            return pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
            if not len(rows):
                continue
            # The last bucket may go on in the next batch.
            open_from = len(rows) - int(np.argmin(np.r_[np.all(rows[::-1, 2:] == rows[-1, 2:], axis=1), False]))
            if held and (open_from or np.any(held[-1][-1, 2:] != rows[0, 2:])):
                held.append(rows[:open_from])
                yield edges(np.concatenate(held))
                held = []
            elif open_from:
                yield edges(rows[:open_from])
            held.append(rows[open_from:])
        if held:
            yield edges(np.concatenate(held))

    return dealt.mapInArrow(link, "a long, b long").distinct()


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4, also: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint, component_id, nearest) for every row of ``documents``, from its whole text, with the columns ``also``.

    Texts are linked at ``distance`` or fewer differing bits; ``component_id`` is the smallest ``doc_id``
    reachable over links, null if no row reached has an id.  ``nearest`` is equal for all rows of a group.  A null text has no words.
    """
    checkpoint_dir(documents.sparkSession)
    prints = documents.select("doc_id", *also, simhash(F.col("text"), F.lit(shingle)).alias("fingerprint")).checkpoint()
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest"))
    links = fingerprint_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), distance)
    parts = connected_components(links).withColumnRenamed("node", "fingerprint")
    grouped = nodes.join(parts, "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("component", "fingerprint").alias("nearest"))
    least = grouped.groupBy("nearest").agg(F.min("smallest").alias("component_id"))
    known = grouped.join(least, "nearest").select("fingerprint", "nearest", "component_id")
    return prints.join(known, "fingerprint").select("doc_id", hexadecimal("fingerprint").alias("fingerprint"), "component_id", "nearest", *also)


def hexadecimal(name: str) -> Column:
    return F.lower(F.lpad(F.hex(F.col(name)), 16, "0"))
