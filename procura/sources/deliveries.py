"""Extracts delivered as CSV with a header and without a position column.

A record's position is its place in the delivery: files in the order of their names, headers not counted.  Large files are
read in splits, and a quoted text may hold line breaks, so neither the number nor the beginning of a split's
first record can be told from the split alone.  A first pass counts quotation marks and possible record starts per
split; summed up in file order they say where every split stands.  A second pass then numbers the lines where they are.
Only records of several lines are brought together.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.sources.extracts import staged_columns
from procura.sources.schemas import EXTRACTS, extract_text_schema
from procura.sources.storage import path_exists

#: Quotation marks inside a quoted text are doubled.  A field is missing if nothing stands in it, and empty if quotation marks do;
#: the reader tells them apart by a mark that no text is equal to.
CSV = {"quote": '"', "escape": '"', "multiLine": "true", "nullValue": "\0missing\0"}

SPLIT = ["file", "begin"]
NUMBERS = "position long, line long, whole boolean, text string"


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of all files, in order inside each split, which is a part of a file from some byte on."""
    return spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("begin"), "value")


def _stretches(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, int], pa.Array, np.ndarray, np.ndarray]]:
    """For each split in a batch: its lines, the quotation marks in each, and which lines are not blank."""
    file, begin = batch.column("file").dictionary_encode(), batch.column("begin").to_numpy()
    number = file.indices.to_numpy()
    cuts = np.flatnonzero(np.r_[True, (number[1:] != number[:-1]) | (begin[1:] != begin[:-1]), True]) if len(begin) else []
    for low, high in zip(cuts, cuts[1:]):
        lines = batch.column("value").slice(low, high - low)
        filled = pc.not_equal(pc.utf8_rtrim(lines, "\r"), "").to_numpy(zero_copy_only=False)
        yield (file[low].as_py(), int(begin[low])), lines, pc.count_substring(lines, '"').to_numpy().astype(np.int64), filled


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each split: its quotation marks, and the records that start there if it begins outside or inside a quoted text."""
    seen: dict[tuple[str, int], int] = {}
    for batch in batches:
        rows = []
        for split, _, quotes, filled in _stretches(batch):
            odd = (seen.get(split, 0) + np.cumsum(quotes) - quotes) % 2 == 1
            seen[split] = seen.get(split, 0) + int(quotes.sum())
            rows.append((*split, int(quotes.sum()), int((filled & ~odd).sum()), int((filled & odd).sum())))
        columns = list(zip(*rows)) or [()] * 5
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [pa.string(), *[pa.int64()] * 4])],
                                         [*SPLIT, "quotes", "outside", "inside"])


def _split_starts(lines: DataFrame) -> dict[tuple[str, int], tuple[bool, int, int]]:
    """For each split: whether it begins inside a quoted text, the records before it in its file, and those of earlier files."""
    counted = (lines.mapInArrow(_count, "file string, begin long, quotes long, outside long, inside long")
               .groupBy(*SPLIT).agg(*[F.sum(c).alias(c) for c in ("quotes", "outside", "inside")]).collect())
    starts, file, odd, here, earlier = {}, None, False, 1, 0
    for r in sorted(counted):
        if r.file != file:
            file, odd, here, earlier = r.file, False, 0, earlier + here - 1  # without the header
        starts[r.file, r.begin] = (odd, here, earlier)
        here += r.inside if odd else r.outside
        odd ^= r.quotes % 2 == 1
    return starts


def numbered_records(spark: SparkSession, path: str) -> DataFrame:
    """(position, text) of every record of the CSV file or files at ``path``; headers have position 0.

    Blank lines are no records.  Of each split (128 MB by Spark's defaults) one short row goes to the driver and back to the tasks.
    """
    lines = _lines(spark, path)
    starts = _split_starts(lines)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, int], tuple[int, int, int]] = {}
        for batch in batches:
            for split, text, quotes, filled in _stretches(batch):
                odd, here, earlier = starts[split]
                marks, records, line = seen.get(split, (int(odd), here, split[1]))
                outside = (marks + np.cumsum(quotes) - quotes) % 2 == 0
                first = outside & filled
                record = records + np.cumsum(first) - 1  # in its file; the header is 0
                seen[split] = (marks + int(quotes.sum()), records + int(first.sum()), line + len(text))
                kept = pa.array(first | ~outside)
                columns = [np.where(record > 0, record + earlier, 0), line + np.arange(len(text)), first & (quotes % 2 == 0)]
                yield pa.RecordBatch.from_arrays([*map(pa.array, columns), text], ["position", "line", "whole", "text"]).filter(kept)

    numbered = lines.mapInArrow(number, NUMBERS)
    parts = numbered.filter("not whole").groupBy("position").agg(F.sort_array(F.collect_list(F.struct("line", "text"))).alias("lines"))
    return numbered.filter("whole").select("position", "text").unionByName(
        parts.select("position", F.array_join(F.transform("lines", lambda p: p.text), "\n").alias("text")))


def read_delivery(spark: SparkSession, path: str, name: str) -> DataFrame:
    """The extract ``name`` from CSV files at ``path``: its fields as text, by header name, and ``REC_NO``.

    An unquoted empty field is missing.  All files of a delivery must have the same header.
    """
    header = spark.read.option("header", True).options(quote=CSV["quote"], escape=CSV["escape"]).csv(path).columns
    if missing := {c for c, _ in EXTRACTS[name]} - {c.upper() for c in header}:
        raise ValueError(f"{name}: missing columns {sorted(missing)}")
    layout = ", ".join(f"`{c}` string" for c in header)
    records = numbered_records(spark, path).filter("position > 0")
    return records.select(F.col("position").alias("REC_NO"), F.from_csv(F.rtrim("text", F.lit("\r")), layout, CSV).alias("r")).select("REC_NO", "r.*")


def stage_delivery(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` typed by field name, and in ``unreadable`` the (field, value) of every delivered value that is neither missing nor empty and has no valid type."""
    by_upper = {c.upper(): c for c in raw.columns}
    fields = [c for c, kind in EXTRACTS[name] if kind != "string"]
    typed = raw.select(*staged_columns(raw, name), F.struct(*[F.col(by_upper[c]).alias(c) for c in fields]).alias("_text"))
    text = F.col("_text")
    bad = {c: F.col(c.lower()).isNull() & (text[c] != "") for c in fields}
    listed = F.array_compact(F.array(*[F.when(is_bad, F.struct(F.lit(c).alias("field"), text[c].alias("value"))) for c, is_bad in bad.items()]))
    return typed.withColumn("unreadable", F.when(reduce(Column.__or__, bad.values()), listed)).drop("_text")


def unreadable_values(staged: dict[str, DataFrame]) -> DataFrame:
    """(extract, position, field, value) of every unreadable value in the staged extracts."""
    return reduce(DataFrame.unionByName, [
        df.select(F.lit(name.removesuffix("_extract")).alias("extract"), F.col("rec_no").alias("position"), F.explode("unreadable").alias("v"))
        .select("extract", "position", "v.field", "v.value") for name, df in staged.items()])


def take_in(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four extracts from ``<extract>.csv`` under ``folder``, staged with their unreadable values.

    A missing order extract is an error, any other missing one is empty.
    """
    def read(name: str) -> DataFrame:
        path = os.path.join(folder, f"{name}.csv")
        if path_exists(spark, path):
            return stage_delivery(read_delivery(spark, path, name), name)
        if name == "po_extract":
            raise FileNotFoundError(f"required extract {name} not found at {path}")
        return stage_delivery(spark.createDataFrame([], extract_text_schema(name)), name)

    # Side by side, so that the last tasks of one extract leave no executor idle.
    with ThreadPoolExecutor(len(EXTRACTS)) as pool:
        return dict(zip(EXTRACTS, pool.map(read, EXTRACTS)))
