"""From raw documents to training ids, in five stages.

Toxic documents go; of near-duplicates one stays; strings that the corpus repeats are cut to their first
occurrence; documents that contain benchmark items go; the rest is encoded for training.
Each stage reads what the one before it has written, so that a run can be followed, and its lineage stays short.

A document is an id with a text: rows that agree in both are one document, of which the second stage leaves one row;
different texts that share an id, or have none, are judged each on its own.  Null texts are empty.  Further columns may have any name.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import decontamination, repeats, simhash, toxicity
from procura.llm.jobs import TOXIC_FROM, table, with_pieces
from procura.session import new_run_id, shared_dir


KEY = ["doc_id", "x", "y"]


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with two hashes of the text, and all but id and text under names that no operator uses."""
    others = [F.col(c).alias(f"column_{i}") for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")]
    return docs.select("doc_id", "text", F.xxhash64(F.lit(1), "text").alias("x"), F.xxhash64(F.lit(2), "text").alias("y"), *others)


def named(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``keyed`` made of it."""
    return rows.select(*[c if c in ("doc_id", "text") else F.col(f"column_{i}").alias(c) for i, c in enumerate(docs.columns)])


def same_document(rows: DataFrame, others: DataFrame) -> Column:
    return reduce(and_, [rows[c].eqNullSafe(others[c]) for c in KEY])


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any grade of toxicity, by a model learnt from the labelled ones."""
    model = toxicity.learn_severity(docs, table(spark, data_dir, "labels"))
    return named(toxicity.score_severity(keyed(docs), model).filter(F.col("toxic_probability") < TOXIC_FROM), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group of near-duplicates: that of the smallest id."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows, shingle=4, distance=4, also=("x", "y"))
    first = groups.groupBy("nearest").agg(F.min(F.struct(F.col("doc_id").isNull(), *KEY)).alias("first")).select("first.*").select(KEY)
    return named(rows.join(first, same_document(rows, first), "left_semi").dropDuplicates(KEY), docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without strings of 100 bytes or more that occur earlier in the corpus."""
    kept = named(repeats.remove_repeats(keyed(docs)).withColumn("text", F.col("kept_text")), docs)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    rows = keyed(docs)
    leaks = decontamination.contained_items(rows.select(F.struct(KEY).alias("doc_id"), "text"), table(spark, data_dir, "benchmark"))
    gone = leaks.select("doc_id.*").distinct()
    return named(rows.join(gone, same_document(rows, gone), "left_anti"), docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their SentencePiece ids, checked by decoding them; columns of the new names are replaced."""
    coded = with_pieces(keyed(docs).drop("x", "y"))
    new = ["ids", "n_pieces", "lossless"]
    old = [F.col(c if c in ("doc_id", "text") else f"column_{i}").alias(c) for i, c in enumerate(docs.columns) if c not in new]
    return coded.select(*old, *new)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; their results stay in the shared folder."""
    folder = shared_dir(spark, "corpus", new_run_id())
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
