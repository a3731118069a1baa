"""Publishing layers atomically, and reading them back with declared schemas.

A run writes every table of a layer into its own folder
``<root>/runs/<run_id>/<table>`` and, only when all of them are written,
writes one commit record under ``<root>/_commits``.  A record can cover several layers, which
then change together.  Readers take the newest committed run.  A run that stops midway leaves an uncommitted folder that no
reader sees, and a rerun replaces the visible outputs without deleting
anything an earlier run wrote.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from procura.session import new_run_id
from procura.sources.extracts import typed_field
from procura.sources.storage import path_exists

COMMIT_SCHEMA = "run_id string, layer string, tables array<string>, committed_at timestamp"


def write_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    writer = df.write.mode("errorifexists")
    if fmt == "csv":
        writer.option("header", True).csv(path)
    else:
        writer.parquet(path)


def write_tables(root: str, run_id: str, tables: dict[str, DataFrame], fmt: str = "parquet") -> None:
    """Write ``tables`` into the folder of one run, which readers see once ``commit`` names it."""
    # The tables are independent: submit their write jobs concurrently so
    # that small outputs do not leave executors idle.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(tables)))) as pool:
        done = [pool.submit(write_table, df, os.path.join(root, "runs", run_id, name), fmt)
                for name, df in tables.items()]
        for d in done:
            d.result()


def commit(spark: SparkSession, root: str, run_id: str, layers: dict[str, list[str]]) -> None:
    """Make the written tables of all ``layers`` visible at once, by one record."""
    # Each commit record is its own small dataset, so publishers running
    # at the same time never share an output folder.
    record = spark.createDataFrame([(run_id, layer, names, None) for layer, names in layers.items()], COMMIT_SCHEMA)
    record.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("errorifexists").json(
        os.path.join(root, "_commits", uuid.uuid4().hex))


def publish(spark: SparkSession, root: str, layer: str, tables: dict[str, DataFrame],
            fmt: str = "parquet", run_id: str | None = None) -> str:
    """Write ``tables`` as one committed run of ``layer``; returns the run id."""
    run_id = run_id or new_run_id()
    write_tables(root, run_id, tables, fmt)
    commit(spark, root, run_id, {layer: list(tables)})
    return run_id


def committed_runs(spark: SparkSession, root: str, layer: str) -> DataFrame:
    """Commit records of ``layer``; unfinished writes (hidden ``_temporary`` folders) are not read.

    No record folder means that nothing was committed; any other failure to list it is an error.
    """
    records = os.path.join(root, "_commits")
    if not path_exists(spark, records):
        return spark.createDataFrame([], COMMIT_SCHEMA)
    commits = spark.read.schema(COMMIT_SCHEMA).option("recursiveFileLookup", True).json(records)
    return commits.filter(F.col("layer") == layer)


def latest_run(spark: SparkSession, root: str, layer: str) -> tuple[str, list[str]] | None:
    """The newest committed run of ``layer`` and its tables, or None."""
    row = (committed_runs(spark, root, layer).orderBy(F.col("run_id").desc()).limit(1).collect())
    if not row:
        return None
    return row[0]["run_id"], list(row[0]["tables"])


def read_layer(spark: SparkSession, root: str, run_id: str, name: str, schema: T.StructType,
               fmt: str = "parquet") -> DataFrame:
    """A table of one given run, read with its declared schema."""
    return _read(spark, os.path.join(root, "runs", run_id, name), schema, fmt)


def _read(spark: SparkSession, path: str, schema: T.StructType, fmt: str) -> DataFrame:
    if fmt == "csv":
        raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
        return raw.select([_layer_field(F.col(f.name).cast("string"), f.dataType.simpleString())
                           .cast(f.dataType).alias(f.name) for f in schema.fields])
    return spark.read.schema(schema).parquet(path)


def _layer_field(text, kind: str):
    # Layers are written by Spark, whose CSV booleans are 'true' / 'false'.
    if kind == "boolean":
        return text.try_cast("boolean")
    return typed_field(text, kind)


def read_published(spark: SparkSession, root: str, layer: str, name: str, schema: T.StructType,
                   fmt: str = "parquet") -> DataFrame | None:
    """A table of the newest committed run, read with its declared schema.

    CSV layers are read as text and typed by name; text that is not a valid
    date or number reads as null.  Returns None when the table was never
    published.
    """
    latest = latest_run(spark, root, layer)
    if latest is None or name not in latest[1]:
        return None
    return read_layer(spark, root, latest[0], name, schema, fmt)
