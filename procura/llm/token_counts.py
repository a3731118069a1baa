"""Token counts of whole texts by a two-tier lookup on the map side.

A first pass finds the most frequent pre-tokens of all documents: each task keeps
a bounded summary of its own, and only the summaries meet.  Their token lengths
are sent to every task as one compact table.  The second pass adds up lengths
from that table; pre-tokens that it lacks go to the tokenizer once per worker,
which keeps them in a bounded cache.  Pre-tokens are never shuffled, and a count
does not depend on what either tier holds.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from itertools import chain
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procura.llm.pretokens import Encoder, WordTable, keys_of, splits_at_spaces

#: Longest pre-token, in characters, that the shared table takes.
LONGEST = 64


def frequent_keys(documents: DataFrame, size: int = 50_000, per_task: int = 20_000) -> list[str]:
    """At most ``size`` of the most frequent pre-tokens, from every text; a task reports its ``per_task`` leading ones."""

    def leading(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for group in WordTable().groups(batch.column(0).to_pylist()):
                for part in chain.from_iterable(group):
                    counts.update(keys_of(part))
                if len(counts) > 20 * per_task:
                    counts = Counter(dict(counts.most_common(5 * per_task)))
        top = [(k, n) for k, n in counts.most_common(per_task) if len(k) <= LONGEST and n > 1]
        yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in top], pa.string()),
                                          pa.array([n for _, n in top], pa.int64())], ["key", "n"])

    summaries = documents.select("text").mapInArrow(leading, "key string, n long")
    best = summaries.groupBy("key").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "key").limit(size)
    return [r.key for r in best.collect()]


def n_ids(ids: bytes) -> int:
    return len(ids) // 4


def _whole_text_counter(path: str) -> Callable[[Iterable[str | None]], Iterator[int]]:
    """Counts by the library alone, for tokenizers whose words do not encode independently."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_proto=Path(path).read_bytes())
        return lambda texts: (len(model.encode(t or "")) for t in texts)
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: (len(tokenizer.encode(t or "", add_special_tokens=False)) for t in texts)


def count_tokens(documents: DataFrame, tokenizer_path: str, column: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each row's ``text``, as the library for that tokenizer file counts them.

    ``.json`` files are for ``tokenizers``, ``.model`` files for ``sentencepiece``.  No special tokens are
    added; their strings inside a text count as the library has it by default.  A null text has no tokens.
    """
    definition = None if tokenizer_path.endswith(".model") else Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = definition is not None and splits_at_spaces(definition)
    lengths = {}
    if by_word:
        first = Encoder(definition, n_ids)
        keys = frequent_keys(documents)
        table = first.learn(keys)
        lengths = {k: table[k] for k in keys}
    shared = documents.sparkSession.sparkContext.broadcast(lengths)

    @F.pandas_udf("long")
    def tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if by_word:
            encoder = Encoder(definition, n_ids, shared.value)
            count = lambda texts: encoder.encode(texts, sum)
        else:
            count = _whole_text_counter(tokenizer_path)
        for texts in batches:
            yield pd.Series(list(count(texts)), dtype="int64")

    return documents.withColumn(column, tokens(F.col("text")))
