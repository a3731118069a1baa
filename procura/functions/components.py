"""Connected components of a graph given as edges, at any size.

Alternating large-star and small-star steps: every step points the neighbours
of a node to the smallest one, which at least halves long chains, so the number of rounds grows with the
logarithm of the longest chain.  The edges of each round are checkpointed in
the shared folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.session import checkpoint_dir


def _point_to_smallest(edges: DataFrame, upwards: bool) -> DataFrame:
    """One star step: (node, smallest) for the larger neighbours of each node, or else for its smaller ones and itself."""
    forward = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if upwards:
        around = forward.unionByName(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    else:
        around = forward.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    smallest = around.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = around.join(smallest, "u")
    if upwards:
        pairs = joined.filter(F.col("v") > F.col("u")).select(F.col("v").alias("a"), F.col("m").alias("b"))
    else:
        pairs = joined.select(F.col("v").alias("a"), F.col("m").alias("b")).unionByName(
            smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return pairs.filter(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that ``edges`` (columns a, b) links to another one.

    The component is its smallest node.  Edges with a null end and loops are ignored.
    """
    checkpoint_dir(edges.sparkSession)
    edges = edges.filter(F.col("a") != F.col("b")).select("a", "b").distinct().checkpoint()
    state = None
    while True:
        edges = _point_to_smallest(_point_to_smallest(edges, True), False).checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    members = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members.unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
