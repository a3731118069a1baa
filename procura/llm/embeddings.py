"""Near-duplicate vectors by random-hyperplane hashing in several tables.

A vector's key in a table says on which sides of some random planes it lies, so that vectors at a small
angle often share it.  Vectors that share a key in any table are compared exactly, in double precision, and
linked from a given cosine on.  Connected components of the links are the groups of near-duplicates.

Keys get longer as the vectors grow in number, so that a bucket of unrelated vectors keeps its size, and
tables are added until a link at the very threshold is missed with a probability below ``MISSED``.

Equal vectors are one node, however many copies there are.  A bucket of many near copies is cut into blocks,
and each pair of blocks is a task of its own.  Links are counted where they are found, never listed: a pair
counts in the first table only in which its vectors share a key.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.functions.components import connected_components
from procura.session import checkpoint_dir, stored

#: Chance of missing a link at the threshold itself; nearer vectors are missed far less often.
MISSED = 1e-6

#: Unrelated vectors that share a bucket, about.
BUCKET = 128

#: Vectors in a block of a crowded bucket.
BLOCK = 2048


def key_shape(vectors: int, cosine: float) -> tuple[int, int]:
    """How many planes make a key, and how many tables there are."""
    planes = min(62, max(1, round(math.log2(max(2, vectors) / BUCKET))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, max(1, math.ceil(math.log(MISSED) / math.log(1 - together)))


@lru_cache(maxsize=8)
def random_planes(size: int, planes: int, tables: int) -> np.ndarray:
    """Normals with whole components, which make the sides in ``table_keys`` exact on every machine."""
    return np.rint(np.random.default_rng(size).standard_normal((size, tables * planes)) * 2**10)


def table_keys(units: np.ndarray, planes: int, tables: int) -> np.ndarray:
    """The key of each unit vector in each table."""
    sides = np.rint(units * 2**22) @ random_planes(units.shape[1], planes, tables) >= 0
    return sides.reshape(len(units), tables, planes) @ (1 << np.arange(planes))


def unit_vectors(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """Vectors of ``size`` finite components, not all zero, scaled to length 1 in double precision."""
    flat = pa.concat_arrays([c.flatten() for c in column.chunks]) if isinstance(column, pa.ChunkedArray) else column.flatten()
    rows = flat.to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def connect(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the ends of all links the smallest label that they reach; labels are row numbers."""
    while len(a):
        x, y = label[a], label[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(label, np.maximum(x, y), np.minimum(x, y))
        while (label[label] != label).any():
            label[:] = label[label]


def bucket_links(units: np.ndarray, copies: np.ndarray, block: np.ndarray, at: int, planes: int, tables: int,
                 cosine: float, chunk: int = 512) -> tuple[np.ndarray, np.ndarray]:
    """For each row: to how many vectors it links here first, and a row that it is connected to.

    Rows are of one or two blocks; those of two are compared across only.  ``at`` is the bucket's table.
    """
    links, label = np.zeros(len(units), dtype=np.int64), np.arange(len(units))
    ones, others = np.flatnonzero(block == block.min()), np.flatnonzero(block == block.max())
    across = block.min() != block.max()
    keys = None
    for start in range(0, len(ones), chunk):
        some = ones[start:start + chunk]
        i, j = np.nonzero(units[some] @ units[others].T >= cosine)
        a, b = some[i], others[j]
        if not across:
            a, b = a[a < b], b[a < b]
        if not len(a):
            continue
        if at:
            keys = table_keys(units, planes, tables) if keys is None else keys
            fresh = np.ones(len(a), dtype=bool)
            for earlier in range(at):
                fresh &= keys[a, earlier] != keys[b, earlier]
            a, b = a[fresh], b[fresh]
        np.add.at(links, a, copies[b])
        np.add.at(links, b, copies[a])
        connect(label, a, b)
    return links, label


def near_vectors(vectors: DataFrame, cosine: float = 0.95, block: int = BLOCK) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding).

    ``n_links`` counts the other rows linked directly, ``component_id`` is the smallest ``vec_id`` reachable, and
    ``kept`` marks the row that has it.  Vectors of different sizes never link.  A vector that is null, empty or zero, or
    has a null or non-finite component, links with nothing; its component is itself.  Repeated rows are copies like any
    others.  A row without id links too, but gives no component its number.
    """
    spark = vectors.sparkSession
    checkpoint_dir(spark)
    size = F.size("embedding")
    odd = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.coalesce((size > 0) & ~odd & F.exists("embedding", lambda x: x != 0), F.lit(False))
    # Two hashes from different seeds stand for the vector where rows meet their node.
    print_of = F.when(usable, F.struct(F.xxhash64(F.lit(1), "embedding").alias("x"), F.xxhash64(F.lit(2), "embedding").alias("y")))
    rows = vectors.select("vec_id", "embedding", print_of.alias("print"))
    nodes = stored(rows.filter(F.col("print").isNotNull()).groupBy("print").agg(
        F.min("vec_id").alias("smallest"), F.count(F.lit(1)).alias("copies"), F.any_value("embedding").alias("embedding"))
        .withColumn("node", F.monotonically_increasing_id()))
    planes, tables = key_shape(nodes.count(), cosine)

    @F.pandas_udf("array<long>")
    def keys(embedding: pd.Series) -> pd.Series:
        out = pd.Series([None] * len(embedding), dtype=object)
        sizes = embedding.map(len)
        for n in sizes.unique():
            same = np.flatnonzero(sizes == n)
            out.iloc[same] = list(table_keys(unit_vectors(pa.array(embedding.iloc[same].tolist()), n), planes, tables))
        return out

    bucket = ["at", "key", "length"]
    dealt = nodes.select("node", "copies", "embedding", F.size("embedding").alias("length"),
                         F.posexplode(keys("embedding")).alias("at", "key"))
    crowded = stored(dealt.groupBy(*bucket).agg(F.count(F.lit(1)).alias("members")).filter(F.col("members") > block))
    place = F.pmod(F.hash("node"), F.col("blocks")).alias("own")
    parts = (dealt.join(crowded, bucket, "left")
             .withColumn("blocks", F.coalesce(F.ceil(F.col("members") / block), F.lit(1)).cast("int"))
             .select("node", "copies", "embedding", *bucket, place, F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
             .withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}))

    def compare(key: tuple, group: pa.Table) -> pa.Table:
        if len(group) < 2:
            return pa.table({"node": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        node = group["node"].to_numpy()
        links, label = bucket_links(unit_vectors(group["embedding"], key[2].as_py()), group["copies"].to_numpy(), group["own"].to_numpy(),
                                    key[0].as_py(), planes, tables, cosine)
        some = links > 0
        return pa.table({"node": node[some], "links": links[some], "root": node[label[some]]})

    found = stored(parts.groupBy(*bucket, "low", "high").applyInArrow(compare, "node long, links long, root long"))
    members = connected_components(found.select(F.col("root").alias("a"), F.col("node").alias("b")))
    near = nodes.select("node", "print", "smallest", "copies").join(members, "node", "left")
    first = near.filter("component is not null").groupBy("component").agg(F.min("smallest").alias("least"))
    linked = (near.join(first, "component", "left").join(found.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
              .select("print", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                      F.coalesce("least", "smallest").alias("component_id")))
    return (rows.select("vec_id", "print").join(linked, "print", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.when(F.col("n_links").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
