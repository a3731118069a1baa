"""Staging of the flat extracts (PO, requisition, receipt and invoice files).

An extract arrives as text: upper-case headers, every value a string, dates as
``yyyy-MM-dd``, decimals as plain text and booleans as ``True``/``False``.
Staging reads it with a declared text schema and types each field by *name*,
so column order in the file does not matter and nothing is inferred.  Every
record is kept, with ``rec_no`` as its position in the export; the cleansing
steps use it to decide which of several copies came first.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.sources.schemas import EXTRACTS, extract_text_schema
from procura.sources.storage import path_exists

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
PLAIN_DECIMAL = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
PLAIN_INTEGER = r"^[+-]?[0-9]+$"


def typed_field(text: Column, kind: str) -> Column:
    """Parse one text field; text that does not parse or fit becomes null."""
    if kind == "string":
        return text
    if kind == "date":
        return F.when(text.rlike(ISO_DATE), text.try_cast("date"))
    if kind == "boolean":
        return F.when(text == "True", F.lit(True)).when(text == "False", F.lit(False))
    if kind in ("smallint", "int", "bigint"):
        return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(kind))
    if kind.startswith("decimal"):
        return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(kind))
    if kind in ("double", "float"):
        return text.try_cast(kind)
    raise ValueError(f"unknown field type {kind}")


def staged_columns(raw: DataFrame, name: str) -> list[Column]:
    """``rec_no`` and the typed fields of a raw extract, for ``stage``."""
    by_upper = {c.upper(): c for c in raw.columns}
    missing = [c for c in ["REC_NO"] + [c for c, _ in EXTRACTS[name]] if c not in by_upper]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = [F.col(by_upper["REC_NO"]).cast("bigint").alias("rec_no")]
    for c, kind in EXTRACTS[name]:
        text = F.col(by_upper[c]).cast("string")
        cols.append(typed_field(text, kind).cast(kind).alias(c.lower()))
    return cols


def stage(raw: DataFrame, name: str) -> DataFrame:
    """Type a raw extract by column name.

    ``raw`` holds the delivered text columns (any order, any case) and
    ``REC_NO``.  Returns ``rec_no`` plus the extract's fields in lower case.
    """
    return raw.select(staged_columns(raw, name))


def read_extract(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    """Read a delivered extract with its declared text schema.

    ``fmt`` is ``parquet`` or ``csv``; by default it follows the file suffix.
    CSV files are read by header with every column as text, then matched by
    name, because an explicit CSV schema would bind by position.
    """
    fmt = fmt or ("csv" if path.lower().endswith(".csv") else "parquet")
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        if "REC_NO" not in [c.upper() for c in raw.columns]:
            raise ValueError(f"{name}: the extract must carry REC_NO, its record position")
        return raw
    return spark.read.schema(extract_text_schema(name)).parquet(path)


def stage_extract(spark: SparkSession, path: str, name: str, fmt: str | None = None) -> DataFrame:
    return stage(read_extract(spark, path, name, fmt), name)


def extract_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def load_staging(spark: SparkSession, data_dir: str, required: tuple[str, ...] = ("po_extract",)
                 ) -> dict[str, DataFrame | None]:
    """Stage every extract present under ``data_dir``.

    A missing PO extract is an error; any other missing extract maps to None
    and the later steps treat it as empty.
    """
    staged: dict[str, DataFrame | None] = {}
    for name in EXTRACTS:
        path = extract_path(data_dir, name)
        if path_exists(spark, path):
            staged[name] = stage_extract(spark, path, name)
        elif name in required:
            raise FileNotFoundError(f"required extract {name} not found at {path}")
        else:
            staged[name] = None
    return staged


def empty_staged(spark: SparkSession, name: str) -> DataFrame:
    from procura.sources.schemas import staged_schema

    return spark.createDataFrame([], staged_schema(name))
