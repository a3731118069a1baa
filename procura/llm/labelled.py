"""Bounded training samples of labelled documents for the text classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, max_rows: int,
                    usable: Column | None = None) -> DataFrame:
    """(text, label): at most ``max_rows`` labelled documents, the same ones on every run.

    The rows are chosen by a hash of their id among all labels that are not
    null (and ``usable``, a condition on ``doc_id``), before any text is read.
    Rows without id or text do not count as labelled.
    """
    chosen = labels.filter(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
    if usable is not None:
        chosen = chosen.filter(usable)
    chosen = (chosen.groupBy("doc_id").agg(F.max(label).alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = documents.filter(F.col("text").isNotNull()).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").select("text", "label")
