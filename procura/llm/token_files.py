"""Token ids on disk, compressed by Re-Pair grammars that allow random access.

Documents are encoded in ascending id order and cut into shards.  In every shard
the most frequent pairs of neighbouring ids are replaced by new symbols, again
and again; the file keeps these rules, how many ids each of them expands to, and the
remaining symbols.  The expansion lengths lead straight to the symbols behind
any range of ids, so that one document is read without decoding its shard.

The file format is a Parquet dataset with a row per shard, so that Spark's commit
protocol, storage connectors and recovery apply:

===========  ==================================================================
part, shard  the shard's place: parts in order, and shards in order inside them
doc_ids      ids of its documents
ends         for each document, the number of ids in the shard up to its end
base         first symbol that stands for a rule
rules        pairs of symbols, as unsigned 32-bit little-endian numbers
lengths      number of ids that each rule expands to, likewise
symbols      the compressed sequence; numbers of ``width`` bytes
===========  ==================================================================
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from procura.llm.pretokens import gather, splits_at_spaces, worker_encoder

SHARD = pa.schema([("part", pa.int32()), ("shard", pa.int32()), ("n_tokens", pa.int64()),
                   ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int64())), ("base", pa.int64()),
                   ("rules", pa.binary()), ("lengths", pa.binary()), ("symbols", pa.binary()), ("width", pa.int32())])
SHARD_SQL = ("part int, shard int, n_tokens long, doc_ids array<long>, ends array<long>, base long, "
             "rules binary, lengths binary, symbols binary, width int")


def _slot(pairs: np.ndarray) -> np.ndarray:
    return (pairs.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(48)).view(np.int64)


def compress(ids: np.ndarray, base: int, rounds: int | None = None, per_round: int = 4000, min_count: int = 8,
             ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rules (pairs), their expansion lengths and the remaining symbols; ``base`` exceeds every id.

    A round replaces the ``per_round`` most frequent pairs that occur ``min_count`` times or more at
    once.  Where occurrences overlap, the leftmost goes first.  Rounds go on until no pair occurs that often,
    or for ``rounds`` rounds.
    """
    symbols = ids.astype(np.int64)
    rules, lengths = np.empty((0, 2), np.int64), np.ones(0, np.int64)
    # Where the pair may still be frequent: a rare pair stays rare, so that only those with new symbols are counted again.
    maybe = np.ones(len(symbols), dtype=bool)
    for _ in count() if rounds is None else range(rounds):
        places = np.flatnonzero(maybe[:-1])
        pairs = symbols[places] << 32 | symbols[places + 1]
        ordered = np.sort(pairs)
        first = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]][:len(ordered)])
        counts = np.diff(np.append(first, len(ordered)))
        often = np.flatnonzero(counts >= min_count)
        if not len(often):
            break
        frequent = ordered[first[often]]
        best = np.sort(frequent[np.argsort(-counts[often], kind="stable")[:per_round]])
        slot, open_slots = _slot(pairs), np.zeros(1 << 16, dtype=bool)
        open_slots[_slot(frequent)] = True
        maybe[places] = open_slots[slot]
        slots = np.zeros(1 << 16, dtype=np.int64)  # of pairs that share a slot, all but one wait for the next round
        slots[_slot(best)] = np.arange(len(best))
        rule = slots[slot]
        found = np.flatnonzero(best[rule] == pairs)
        at = places[found]
        begin = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        run = np.arange(len(at)) - np.repeat(begin, np.diff(begin, append=len(at)))
        leftmost = np.flatnonzero(run & 1 == 0)
        at, found = at[leftmost], found[leftmost]
        symbols[at] = base + len(rules) + rule[found]
        maybe[at] = maybe[at - 1] = True
        kept = np.ones(len(symbols), dtype=bool)
        kept[at + 1] = False
        left = np.flatnonzero(kept)
        symbols, maybe = symbols[left], maybe[left]
        new = np.column_stack([best >> 32, best & 0xFFFFFFFF])
        rules = np.concatenate([rules, new])
        known = np.append(lengths, 1)
        lengths = np.append(lengths, known[np.where(new >= base, new - base, len(lengths))].sum(axis=1))
    return rules, lengths, symbols


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """The ids behind a sequence of symbols; each different rule is spelled out once."""
    plain = symbols < base
    rule = np.where(plain, len(rules), symbols - base)
    number = np.zeros(len(rules) + 1, dtype=np.int64)
    number[rule] = 1
    used = np.flatnonzero(number)
    number[used] = owner = np.arange(len(used))
    ids = np.where(used < len(rules), used + base, 0)
    while (inner := ids >= base).any():
        places = np.cumsum(1 + inner) - 1 - inner
        out = np.empty(len(ids) + inner.sum(), dtype=np.int64)
        out[places] = ids
        pairs = rules[ids[inner] - base]
        out[places[inner]], out[places[inner] + 1] = pairs[:, 0], pairs[:, 1]
        ids, owner = out, np.repeat(owner, 1 + inner)
    sizes, which = np.bincount(owner), number[rule]
    size = sizes[which]
    out = gather(ids, (np.cumsum(sizes) - sizes)[which], size)
    out[(np.cumsum(size) - size)[plain]] = symbols[plain]
    return out


class Shard:
    """One row of the file, ready for reading any range of its ids."""

    def __init__(self, row: dict):
        self.doc_ids, self.ends, self.base = row["doc_ids"], row["ends"], row["base"]
        self.rules = np.frombuffer(row["rules"], "<u4").astype(np.int64).reshape(-1, 2)
        self.symbols = np.frombuffer(row["symbols"], f"<u{row['width']}").astype(np.int64)
        lengths = np.append(np.frombuffer(row["lengths"], "<u4").astype(np.int64), 1)
        self.reach = np.cumsum(lengths[np.where(self.symbols >= self.base, self.symbols - self.base, len(lengths) - 1)])

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` - 1 of the shard; only the symbols that cover them are expanded."""
        low, high = np.searchsorted(self.reach, [start, stop - 1], side="right") if stop > start else (0, -1)
        skipped = int(self.reach[low - 1]) if low else 0
        return expand(self.symbols[low:high + 1], self.rules, self.base)[start - skipped:stop - skipped].astype("<u4")

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Document id, place of its first id in the shard, and its ids."""
        ids, start = self.read(0, self.ends[-1]), 0
        for doc, end in zip(self.doc_ids, self.ends):
            yield doc, start, ids[start:end]
            start = end


def write_tokens(documents: DataFrame, path: str, tokenizer_path: str, end_id: int, shard_tokens: int = 1 << 20) -> None:
    """Encode ``text`` of all rows in ascending ``doc_id`` order (null ids first) and write the file to the new folder ``path``.

    ``end_id`` closes every document; a null text is empty.  A shard ends with the document that brings it
    to ``shard_tokens`` ids.  The tokenizer must be byte-level.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if not splits_at_spaces(definition):
        raise ValueError("token files need a byte-level tokenizer without normalizer")
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(definition)
        base = max(len(encoder.blank), end_id + 1)
        part, made = TaskContext.get().partitionId(), 0
        docs: list[int | None] = []
        held: list[bytes] = []
        size = 0

        def shard() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(held), "<u4")
            rules, lengths, symbols = compress(ids, base)
            width = 2 if base + len(rules) <= 1 << 16 else 4
            row = {"part": part, "shard": made, "n_tokens": len(ids), "doc_ids": docs,
                   "ends": np.cumsum([len(h) // 4 for h in held]).tolist(), "base": base,
                   "rules": rules.astype("<u4").tobytes(), "lengths": lengths.astype("<u4").tobytes(),
                   "symbols": symbols.astype(f"<u{width}").tobytes(), "width": width}
            return pa.RecordBatch.from_pylist([row], SHARD)

        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), encoder.encode_column(batch.column(1))):
                docs.append(doc)
                held.append(ids + end)
                size += len(ids) // 4 + 1
                if size >= shard_tokens:
                    yield shard()
                    docs, held, size, made = [], [], 0, made + 1
        if held:
            yield shard()

    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARD_SQL).write.mode("errorifexists").option("compression", "zstd").parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) per document, decoded from the file.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the checksum of its ids as
    unsigned 32-bit little-endian numbers.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                record = {name: batch.column(i)[row].as_py() for i, name in enumerate(batch.schema.names)}
                rows = [(record["part"], record["shard"], doc, start, len(ids), crc32(ids.tobytes()))
                        for doc, start, ids in Shard(record).documents()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
                    zip(*rows), [pa.int32(), pa.int32(), *[pa.int64()] * 4])],
                    ["part", "shard", "doc_id", "inside", "n_tokens", "ids_crc32"])

    file = spark.read.schema(SHARD_SQL).parquet(path)
    decoded = file.mapInArrow(documents, "part int, shard int, doc_id long, inside long, n_tokens long, ids_crc32 long")
    # Parts are as many as the writing job's tasks, so their running total is small work.
    sizes = file.select("part", "shard", "n_tokens")
    parts = sizes.groupBy("part").agg(F.sum("n_tokens").alias("total")).select(
        "part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))
    inside = Window.partitionBy("part").orderBy("shard")
    shards = sizes.withColumn("within", F.sum("n_tokens").over(inside) - F.col("n_tokens")).join(parts, "part")
    return decoded.join(shards.select("part", "shard", (F.col("before") + F.col("within")).alias("offset")),
                        ["part", "shard"]).select(
        "doc_id", (F.col("offset") + F.col("inside")).alias("start"), "n_tokens", "ids_crc32")
