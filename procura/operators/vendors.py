"""Vendor master deduplication: which vendor numbers likely belong to one company.

Two vendor records are linked when their normalised names or normalised
phone numbers are equal; clusters are the connected components of those
links.  They are found in the bipartite graph of vendors and link keys (a name
or a phone), so no pair of vendors sharing a key is ever materialised: a key
shared by many vendors costs one row per vendor.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.functions.components import connected_components


@F.pandas_udf(T.StringType())
def fold_name(names: pd.Series) -> pd.Series:
    """Unicode case folding, trimmed, with white-space runs collapsed to one space."""
    return names.map(lambda v: None if v is None else " ".join(v.casefold().split()))


def phone_digits(phone: F.Column) -> F.Column:
    return F.regexp_replace(phone, "[^0-9]", "")


def vendor_links(lfa1: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """(lifnr, key) pairs: one per usable normalised name and phone of each vendor."""
    base = lfa1.select("lifnr", fold_name(F.col("name1")).alias("nm"), phone_digits(F.col("telf1")).alias("ph"))
    names = base.filter(F.col("nm").isNotNull() & (F.col("nm") != "")).select(
        "lifnr", F.concat(F.lit("n:"), F.col("nm")).alias("key"))
    phones = base.filter(F.length("ph") >= min_phone_digits).select(
        "lifnr", F.concat(F.lit("p:"), F.col("ph")).alias("key"))
    return names.unionByName(phones).distinct()


def connected_labels(links: DataFrame) -> DataFrame:
    """(lifnr, label): the smallest lifnr reachable through shared keys."""
    # Vendor nodes sort before key nodes, so that a component is named after a vendor.
    edges = links.select(F.concat(F.lit("0"), "lifnr").alias("a"), F.concat(F.lit("1"), "key").alias("b"))
    members = connected_components(edges).filter(F.col("node").startswith("0"))
    return members.select(F.substring("node", 2, 1000).alias("lifnr"), F.substring("component", 2, 1000).alias("label"))


def vendor_identity_clusters(lfa1: DataFrame, min_phone_digits: int = 7) -> DataFrame:
    """Vendors in clusters of two or more vendor numbers, with cluster id and size."""
    labels = connected_labels(vendor_links(lfa1, min_phone_digits))
    sizes = labels.groupBy("label").agg(F.count_distinct("lifnr").alias("cluster_size"))
    return (labels.join(sizes, "label").filter(F.col("cluster_size") >= 2)
            .select("lifnr", F.col("label").alias("cluster_id"), "cluster_size")
            .orderBy("cluster_id", "lifnr"))
