"""Documents that contain benchmark items, by size-partitioned MinHash containment search.

An item is contained in a document that has at least ``min_containment`` of its
word shingles, however long the document is.  Items are partitioned by size.
Each partition sets how many of an item's smallest shingle hashes form its sketch,
so that a document which lacks no more shingles than allowed must hit a known
number of them: the search misses nothing, and a document is held only against
sketches that it is large enough for.  Pairs that hit often enough are then
verified on the shingles themselves.

Everything runs as Spark SQL expressions.  Words are runs of letters and digits, lower-cased.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.session import checkpoint_dir

#: Tables of up to so many narrow rows are sent to all tasks; larger ones are joined by a shuffle.
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), "")


def _starts(words: Column, width: Column | int) -> Column:
    """1, 2, ... for each shingle of ``width`` words; empty if the text is shorter."""
    last = F.size(words) - F.lit(width) + 1 if isinstance(width, int) else F.size(words) - width + 1
    return F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))


def shingles(words: Column, width: Column) -> Column:
    """The distinct word shingles as text."""
    return F.array_distinct(F.transform(_starts(words, width), lambda i: F.array_join(F.slice(words, i, width), " ")))


def shingle_hashes(words: Column, width: int) -> Column:
    hashed = F.transform(_starts(words, width), lambda i: F.xxhash64(*[F.get(words, i + (j - 1)) for j in range(width)]))
    return F.array_distinct(hashed)


def bounded(df: DataFrame) -> DataFrame:
    """The rows, written once, with leave to broadcast them if there are few."""
    checkpoint_dir(df.sparkSession)
    df = df.checkpoint()
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def sketch_items(items: DataFrame, width: int, min_containment: float) -> DataFrame:
    """Per distinct item text: a number of its own (``item``), its shingles, how many of them a document needs, and its size partition's sketch.

    An item of fewer words than ``width`` is one shingle; an item without words is left out.  The numbers hold
    only once the result is stored.
    """
    sized = (items.select("item_id", "text").distinct().select("item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
             .withColumn("width", F.least(F.lit(width), F.size("words")))
             .select("item_id", "width", "words", shingles(F.col("words"), F.col("width")).alias("shingles"))
             .withColumn("needed", F.ceil(F.size("shingles") * min_containment - 1e-9).cast("int")))
    largest = F.pow(F.lit(2), F.floor(F.log2(F.size("shingles"))) + 1) - 1  # of the size partition
    sketch = (2 * F.floor(largest * (1 - min_containment) + 1e-9) + 2).cast("int")
    hashes = F.transform("shingles", lambda s: F.xxhash64(*[F.get(F.split(s, " "), F.lit(j)) for j in range(width)]))
    sketched = F.slice(F.array_sort(hashes), F.lit(1), sketch)
    return sized.select("item_id", "width", "shingles", "needed", sketched.alias("sketch")).withColumns({
        "item": F.monotonically_increasing_id(), "hits_needed": F.size("sketch") - (F.size("shingles") - F.col("needed"))})


def contained_items(documents: DataFrame, items: DataFrame, width: int = 5, min_containment: float = 0.8) -> DataFrame:
    """(doc_id, item_id, shared, item_shingles, containment) for every item contained in a document.

    ``documents`` has doc_id and text, ``items`` item_id and text; whole texts are searched.  Null and
    empty texts contain nothing and are contained in nothing.  Rows that share an id count as one
    pair, with the best containment.
    """
    checkpoint_dir(items.sparkSession)
    sketches = sketch_items(items, width, min_containment).checkpoint()
    widths = sorted(r.width for r in sketches.select("width").distinct().collect())
    if not widths:
        widths = [width]
    wanted = bounded(sketches.select("item", "width", "needed", "hits_needed", F.explode("sketch").alias("hash")))
    # The outer form of explode keeps the optimizer from evaluating the shingles a second time in a filter.
    split = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    hashed = split.select("doc_id", F.explode_outer(F.array(*[
        F.struct(F.lit(w).alias("width"), shingle_hashes(F.col("words"), w).alias("hashes")) for w in widths])).alias("own"))
    probes = hashed.select("doc_id", "own.width", F.size("own.hashes").alias("shingles"),
                           F.explode_outer("own.hashes").alias("hash"))
    hits = probes.join(wanted, ["width", "hash"]).filter(F.col("shingles") >= F.col("needed"))
    pairs = (hits.groupBy("doc_id", "item").agg(F.count("*").alias("hits"), F.max("hits_needed").alias("hits_needed"))
             .filter(F.col("hits") >= F.col("hits_needed")).select("doc_id", "item"))
    candidates = bounded(pairs).alias("c")
    texts = documents.select("doc_id", "text").alias("d")
    found = texts.join(candidates, F.col("d.doc_id").eqNullSafe(F.col("c.doc_id"))).select("d.doc_id", "d.text", "c.item")
    both = found.join(sketches, "item").select(
        "doc_id", "item_id", "width", "needed", F.col("shingles").alias("wanted"), words_of(F.col("text")).alias("words"))
    shared = F.size(F.array_intersect("wanted", shingles(F.col("words"), F.col("width"))))
    verified = (both.select("doc_id", "item_id", "needed", shared.alias("shared"), F.size("wanted").alias("item_shingles"))
                .groupBy("doc_id", "item_id")
                .agg(F.max(F.struct(F.col("shared") / F.col("item_shingles"), "shared", "item_shingles", "needed")).alias("best")))
    # Filtering after the aggregation keeps the optimizer from splitting the text once per shingle.
    return verified.filter(F.col("best.shared") >= F.col("best.needed")).select(
        "doc_id", "item_id", "best.shared", "best.item_shingles",
        (F.col("best.shared") / F.col("best.item_shingles")).alias("containment"))
