"""Typed master and document tables (vendors, materials, POs, receipts, invoices).

``conform_table`` casts any input to a table's declared schema by column
name; columns the input lacks take their defaults.  Present values are never
repaired: a null deletion flag stays null (and is therefore not live).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.sources.schemas import TABLES


def conform_table(df: DataFrame, name: str) -> DataFrame:
    by_lower = {c.lower(): c for c in df.columns}
    cols = []
    for c, kind, default in TABLES[name]:
        if c in by_lower:
            cols.append(F.col(by_lower[c]).cast(kind).alias(c))
        elif default == "now":
            cols.append(F.localtimestamp().cast(kind).alias(c))
        else:
            cols.append(F.lit(default).cast(kind).alias(c))
    return df.select(cols)


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one typed table stored as Parquet under ``data_dir`` and conform it."""
    return conform_table(spark.read.parquet(table_path(data_dir, name)), name)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> dict[str, DataFrame]:
    return {n: read_table(spark, data_dir, n) for n in names}
