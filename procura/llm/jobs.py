"""Corpus jobs: each takes (spark, data_dir) and works on the whole tables in that folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from procura.llm import context_tree, decontamination, embeddings, pieces, quality, repeats, simhash, token_counts, token_files, toxicity
from procura.session import new_run_id, shared_dir

#: A document is toxic from this probability of any severity above 0.
TOXIC_FROM = 0.3

#: Documents of more tokens exceed a training context.
TOKEN_LIMIT = 512


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity and a verdict for every document, learnt from ``labels.toxic``."""
    documents = table(spark, data_dir, "documents")
    model = toxicity.learn_severity(documents, table(spark, data_dir, "labels"))
    return toxicity.score_severity(documents.select("doc_id", "text"), model).select(
        "doc_id", "severity", "toxic_probability", (F.col("toxic_probability") >= TOXIC_FROM).alias("toxic"))


def held_out(divisor: int) -> Column:
    """Whether a document is kept out of training: crc32 of its id as text leaves 2."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % divisor == 2, F.lit(False))


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from ``labels.quality`` of three quarters of the ids.

    ``predicted`` is 1 (good) from a score of 0.7.
    """
    documents = table(spark, data_dir, "documents")
    model = quality.learn_quality(documents, table(spark, data_dir, "labels"), ~held_out(4))
    return quality.score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out(4).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def token_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the training context."""
    documents = table(spark, data_dir, "documents").select("doc_id", "text")
    return token_counts.count_tokens(documents, tokenizer_file("byte_bpe_50k.json")).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint over four-word shingles and its group at 4 or fewer differing bits."""
    return simhash.near_duplicates(table(spark, data_dir, "documents"), shingle=4, distance=4)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item that a document contains, by 80 % or more of its five-word shingles."""
    return decontamination.contained_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids to the shared folder, and report each as read back."""
    path = shared_dir(spark, "tokens", new_run_id())
    token_files.write_tokens(table(spark, data_dir, "documents"), path, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.read_tokens(spark, path)


def with_pieces(documents: DataFrame) -> DataFrame:
    """Add each document's SentencePiece ids, their number, and whether decoding them gives the text again."""
    model = tokenizer_file("piece_bpe_32k.model")
    decoded = pieces.decode_pieces(pieces.encode_pieces(documents, model), model)
    return decoded.withColumns({
        "n_pieces": F.size(F.coalesce("ids", F.array())).cast("long"),
        "lossless": F.col("decoded") == F.coalesce("text", F.lit(""))}).drop("decoded")


def piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SentencePiece encoding of every document, checked by decoding it."""
    return with_pieces(table(spark, data_dir, "documents").select("doc_id", "text")).drop("text")


def repeated_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occur earlier in the corpus."""
    return repeats.remove_repeats(table(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document under a context-tree model and under word frequencies.

    Both learn from the documents of six in seven ids.
    """
    return context_tree.score_texts(table(spark, data_dir, "documents"), held_out(7))


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The links of every vector at a cosine of 0.95 or more, and its group of near-duplicates."""
    return embeddings.near_vectors(table(spark, data_dir, "embeddings"), cosine=0.95)
