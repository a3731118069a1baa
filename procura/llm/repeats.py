"""Removal of repeated byte strings by a distributed suffix sort.

Every byte is removed that lies in a window of ``WINDOW`` bytes which also starts earlier in the corpus.
Sorting all suffixes would multiply the corpus; sorting a sample chosen by content does not, and loses nothing:

1. In each window the gram of ``GRAM`` bytes with the least hash is its anchor.  Equal windows have
   equal anchors at equal places.  An anchor and the windows it serves form a *context*.
2. Contexts meet by the hash of their anchor.  Repeats of a whole context are settled there.  What stays
   open are different contexts around one anchor, which may still share windows.
3. For those, the suffixes that start at the anchors are sorted by a distributed merge sort.  Tasks send
   sorted, front-coded runs (each suffix as the length of the prefix it shares with the one before, and the rest);
   the receiving task merges them with a tournament tree of losers that compares suffixes only beyond
   the prefix known to be shared.  Suffixes with a common anchor come out next to each other, and their windows are compared.

Copies within a task's batch are collapsed before anything is sent.  An anchor around which
very many contexts meet (a boilerplate line) is resolved window by window, so that its work spreads over all tasks.

A document is known by its id and a hash of its text (``doc`` and ``body``), as ids may be missing or shared.
Rows that agree in both are one document, delivered more than once; it does not repeat itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from procura.llm.workers import free_tables, in_parts
from procura.session import new_run_id, shared_dir

WINDOW = 100
#: More than half a window, so that three grams cover any context.
GRAM = 52
#: An anchor with more contexts than this is resolved by single windows.
CROWD = 256
#: Runs are sent after so many suffixes.
RUN = 200_000
WORDS = [*range(0, GRAM - 8, 8), GRAM - 8]
MIX = [np.uint64(0x9E3779B97F4A7C15 * (2 * i + 1) % 2**64 | 1) for i in range(len(WORDS) + 3)]
PLACE = np.uint64(2**30 - 1)

CONTEXTS = "gram long, context long, doc long, body long, first long, last long, anchor long, settled boolean"
RUNS = ("part int, shared binary, sizes binary, tails binary, before binary, heads binary, docs binary, bodies binary, places binary")
SPANS = "doc long, body long, begin long, stop long"


def _scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * MIX[0]
    return x ^ x >> np.uint64(29)


def contexts(text: bytes) -> tuple[np.ndarray, ...] | None:
    """Gram hash, context hash, first and last window and anchor of each context of the text; none if it has no window."""
    n = len(text) - GRAM + 1
    if len(text) < WINDOW:
        return None
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    grams = np.zeros(n, dtype=np.uint64)
    for offset, factor in zip(WORDS, MIX):
        grams ^= grams >> np.uint64(29)
        grams += words[offset:offset + n]
        grams *= factor
    grams ^= grams >> np.uint64(32)
    least = (grams & ~PLACE) | np.arange(n, dtype=np.uint64)  # the leftmost of equal ones
    span, reach = WINDOW - GRAM + 1, 1
    while 2 * reach <= span:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if span > reach:
        least = np.minimum(least[:reach - span], least[span - reach:])
    anchor = (least & PLACE).astype(np.int64)
    first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    last, anchor = np.append(first[1:], len(anchor)) - 1, anchor[first]
    whole = _scramble(grams[first] + MIX[-1] * (last - first).astype(np.uint64))
    whole = _scramble(whole + grams[anchor] * MIX[-2])
    whole = _scramble(whole + grams[last + WINDOW - GRAM] * MIX[-3] + (anchor - first).astype(np.uint64))
    return grams[anchor], whole, first, last, anchor


def batch_contexts(batch: pa.RecordBatch) -> pa.RecordBatch | None:
    """The contexts of a batch of (doc, body, text) rows; those that repeat an earlier one come as settled stretches.

    None if there are none.  They are many more than the rows, so each working array goes as soon as it has served.
    """
    found, docs, sizes, known = [bytearray() for _ in range(5)], [], [], set()
    for doc, body, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
        if (doc, body) in known:
            continue
        known.add((doc, body))
        data = text.as_buffer().to_pybytes() if text.is_valid else b""
        for at in range(0, max(1, len(data) - WINDOW + 1), 1 << 24):  # texts beyond 16 MB by pieces
            rows = contexts(data[at:at + (1 << 24) + WINDOW - 1])
            if rows:
                for column, values in zip(found, (*rows[:2], *(r + at for r in rows[2:]))):
                    column += values.tobytes()
                docs.append((doc, body))
                sizes.append(len(rows[0]))
    if not docs:
        return None
    gram, context, first, last, anchor = map(np.frombuffer, found, [np.uint64] * 2 + [np.int64] * 3)
    del found, column, values, rows, data
    doc, body = (np.repeat(np.array(ids, dtype=np.int64), sizes) for ids in zip(*docs))
    order = np.lexsort((first, body, doc, context, gram))
    again = np.ones(len(order) - 1, dtype=bool)
    for x in (gram, context):
        x = x[order]
        again &= x[1:] == x[:-1]
    settled = np.zeros(len(order), dtype=bool)
    settled[order[1:]] = again
    del order, x
    # Neighbouring settled contexts of a document become one stretch.
    goes_on = np.r_[False, settled[1:] & settled[:-1] & (doc[1:] == doc[:-1]) & (body[1:] == body[:-1])
                    & (first[1:] == last[:-1] + 1)]
    start = np.flatnonzero(~goes_on)
    last = last[np.append(start[1:], len(last)) - 1]
    gram, context, doc, body = gram[start], context[start], doc[start], body[start]
    first, anchor, settled = first[start], anchor[start], settled[start]
    gram = np.where(settled, _scramble(context + first.astype(np.uint64)), gram)  # settled ones need not meet
    return pa.RecordBatch.from_arrays(
        [pa.array(x) for x in (gram.view(np.int64), context.view(np.int64), doc, body, first, last, anchor, settled)],
        ["gram", "context", "doc", "body", "first", "last", "anchor", "settled"])


def corpus_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The contexts of (doc, body, text) rows, some rows at a time."""
    free_tables()
    return (found for found in map(batch_contexts, in_parts(batches, 2500)) if found is not None)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, of which ``known`` bytes need no comparison."""
    size = min(len(a), len(b))
    apart = int.from_bytes(a[known:size]) ^ int.from_bytes(b[known:size])
    return size - (apart.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, tuple]]]) -> Iterator[tuple[int, bytes, tuple]]:
    """Merge sorted runs of (prefix shared with the one before, suffix, payload); yields the same of the whole.

    A tournament tree of losers.  Each head knows the prefix that it shares with the last suffix put out: of two
    heads the one that shares more is smaller, and only equal lengths need a comparison, from there on.
    """
    heads = [next(r, None) for r in runs]
    known = [0] * len(runs)
    size = 1 << max(0, len(runs) - 1).bit_length()

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser learns what it shares with the winner."""
        if b >= len(runs) or heads[b] is None:
            return a, b
        if a >= len(runs) or heads[a] is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = heads[a][1], heads[b][1]
        common = shared_prefix(x, y, known[a])
        first = x[common:common + 1] <= y[common:common + 1]
        winner, loser = (a, b) if first else (b, a)
        known[loser] = common
        return winner, loser

    losers = [0] * size
    winners = [0] * size + list(range(size))
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    while runs and heads[best] is not None:
        yield known[best], heads[best][1], heads[best][2]
        heads[best] = next(runs[best], None)
        if heads[best] is not None:
            known[best] = heads[best][0]
        node = (best + size) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2


def _pack(part: int, run: list[tuple[bytes, bytes, int, int, int]]) -> dict:
    """A sorted run as one row: (suffix, text before it, doc, body, place of that text) each."""
    shared = [0, *(shared_prefix(a[0], b[0]) for a, b in zip(run, run[1:]))]
    tails = [r[0][s:] for r, s in zip(run, shared)]
    numbers = lambda values, kind: np.array(values, dtype=kind).tobytes()
    return {"part": part, "shared": numbers(shared, "<u2"), "sizes": numbers([len(t) for t in tails], "<u2"),
            "tails": b"".join(tails), "before": numbers([len(r[1]) for r in run], "<u2"),
            "heads": b"".join(r[1] for r in run), "docs": numbers([r[2] for r in run], "<i8"),
            "bodies": numbers([r[3] for r in run], "<i8"), "places": numbers([r[4] for r in run], "<i8")}


def _unpack(row: dict) -> Iterator[tuple[int, bytes, tuple]]:
    numbers = lambda name, kind: np.frombuffer(row[name], kind).tolist()
    suffix, tail, head = b"", 0, 0
    for shared, size, before, *place in zip(numbers("shared", "<u2"), numbers("sizes", "<u2"), numbers("before", "<u2"),
                                            numbers("docs", "<i8"), numbers("bodies", "<i8"), numbers("places", "<i8")):
        suffix = suffix[:shared] + row["tails"][tail:tail + size]
        yield shared, suffix, (row["heads"][head:head + before], *place)
        tail, head = tail + size, head + before


def suffix_runs(parts: int):
    """Sorted runs of the suffixes at the open anchors of (doc, body, text, open) rows, one for each part that they go to."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("part", pa.int32()), *((n.split()[0], pa.binary()) for n in RUNS.split(", ")[1:])])
        held: dict[int, list] = {}
        count = 0

        def runs() -> pa.RecordBatch:
            """The runs held; each goes as soon as it is packed."""
            return pa.RecordBatch.from_pylist([_pack(p, sorted(held.pop(p))) for p in list(held)], schema)

        for batch in batches:
            for doc, body, text, open_ in zip(*batch.columns):
                if not open_.is_valid or not text.is_valid:
                    continue
                doc, body, data = doc.as_py(), body.as_py(), text.as_buffer().to_pybytes()
                for c in open_.as_py():
                    first, last, anchor = c["first"], c["last"], c["anchor"]
                    if c["crowded"]:  # the windows themselves, each a suffix of its own
                        items = [(b"\1" + data[p:p + WINDOW], b"", doc, body, p) for p in range(first, last + 1)]
                    else:
                        items = [(b"\0" + data[anchor:last + WINDOW], data[first:anchor], doc, body, first)]
                    for item in items:
                        key = item[0] if c["crowded"] else item[0][:GRAM + 1]
                        held.setdefault(xxh3_64_intdigest(key) % parts, []).append(item)
                    count += len(items)
                if count >= RUN:
                    yield runs()
                    count = 0
        if held:
            yield runs()

    return send


def _repeated(members: list[tuple[bytes, tuple]]) -> Iterator[tuple[int, int, int, int]]:
    """(doc, body, begin, stop) of the windows that an earlier one equals, among contexts around one anchor."""
    seen: set[bytes] = set()
    for doc, body, place, text in sorted({(*place, before + suffix[1:]) for suffix, (before, *place) in members}):
        again = []
        for at in range(len(text) - WINDOW + 1):
            window = text[at:at + WINDOW]
            if window in seen:
                again.append(at)
            seen.add(window)
        for _, stretch in groupby(enumerate(again), lambda x: x[1] - x[0]):
            ats = [at for _, at in stretch]
            yield doc, body, place + ats[0], place + ats[-1] + WINDOW


def merged_repeats(rows: Iterable[dict]) -> Iterator[tuple[int, int, int, int]]:
    """The repeated windows among the runs of one part."""
    group: list[tuple[bytes, tuple]] = []
    earliest = None  # of equal crowded windows
    for shared, suffix, payload in merge_runs([_unpack(r) for r in rows]):
        if suffix[0] == 1:
            place = payload[1:]
            if earliest is not None and shared == len(suffix):
                earliest, later = min(earliest, place), max(earliest, place)
                if later != earliest:
                    yield *later, later[-1] + WINDOW
            else:
                earliest = place
            continue
        if group and shared <= GRAM:
            if len(group) > 1:
                yield from _repeated(group)
            group = []
        group.append((suffix, payload))
    if len(group) > 1:
        yield from _repeated(group)


def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each part; rows come ordered by part."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, runs in groupby(rows, lambda r: r["part"]):
        spans = list(merged_repeats(runs))
        if spans:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*spans)], ["doc", "body", "begin", "stop"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """(doc, body, begin, stop): stretches of bytes of (doc, body, text) rows that repeat earlier text; they may overlap."""
    spark = documents.sparkSession
    by_gram = Window.partitionBy("gram")
    ordered = by_gram.orderBy("context", "doc", "body", "first")
    place = F.struct("context", "doc", "body", "first")
    met = documents.mapInArrow(corpus_contexts, CONTEXTS).select(
        "*", F.coalesce(F.lag(place).over(ordered) == place, F.lit(False)).alias("same"),  # from another row of the document
        (F.lag("context").over(ordered) == F.col("context")).alias("again"),
        (F.min("context").over(by_gram) != F.max("context").over(by_gram)).alias("open"), F.count("*").over(by_gram).alias("around"))
    repeat = F.col("settled") | F.coalesce("again", F.lit(False))
    path = shared_dir(spark, "repeats", new_run_id())
    met.filter(F.col("settled") | ~F.col("same") & (repeat | F.col("open"))).select(
        "doc", "body", "first", "last", "anchor", repeat.alias("repeat"), (F.col("around") > CROWD).alias("crowded")).write.parquet(path)
    met = spark.read.parquet(path)
    settled = met.filter("repeat").select("doc", "body", F.col("first").alias("begin"), (F.col("last") + WINDOW).alias("stop"))
    open_ = met.filter("not repeat").groupBy("doc", "body").agg(
        F.collect_list(F.struct("first", "last", "anchor", "crowded")).alias("open"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    runs = documents.join(open_, ["doc", "body"], "left").select("doc", "body", "text", "open").mapInArrow(suffix_runs(parts), RUNS)
    return settled.unionByName(runs.repartition("part").sortWithinPartitions("part").mapInArrow(merge_parts, SPANS))


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """The text without the spans, and the number of separate stretches removed."""
    kept, at, stretches, end = [], 0, 0, -1
    for begin, stop in sorted(spans):
        stop = min(stop, len(text))
        if begin > end and begin < stop:
            stretches += 1
        if begin > at:
            kept.append(text[at:begin])
        at, end = max(at, stop), max(end, stop)
    return b"".join([*kept, text[at:]]), stretches


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Add kept_text, n_bytes, n_removed, n_spans and kept_sha256 to every row of ``documents``.

    Texts count as UTF-8 bytes, a null text as empty.  Earlier means a smaller ``doc_id``, or the same text and an
    earlier start; a null id is the largest.  Different texts that share an id, or have none, are documents of their
    own, in the order of a hash; rows that agree in id and text are one document and are cut alike.  ``kept_text`` drops the remains of characters that were cut apart.
    """
    names = [c for c in documents.columns if c not in ("kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256")]
    largest = F.lit(2**63 - 1)
    # The hash skips a null id, and so tells it from the largest number.
    key = [F.coalesce("doc_id", largest).alias("doc"), F.xxhash64("text", "doc_id").alias("body")]
    keyed = documents.select(*key, F.struct(*names).alias("row"))  # with the text, which is sent once
    spans = repeated_spans(documents.select(*key, "text")).groupBy("doc", "body").agg(
        F.collect_list(F.struct("begin", "stop")).alias("spans"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_tables()
        for batch in in_parts(batches):
            rows = []
            for text, found in zip(batch.column("row").field("text"), batch.column("spans")):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                kept, stretches = cut(data, [(s["begin"], s["stop"]) for s in found.as_py() or []])
                rows.append((kept.decode("utf-8", "ignore"), len(data), len(data) - len(kept), stretches, sha256(kept).hexdigest()))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("row"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                             ["row", "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    schema = f"row {keyed.schema['row'].dataType.simpleString()}, kept_text string, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    return keyed.join(spans, ["doc", "body"], "left").select("row", "spans").mapInArrow(apply, schema).select(
        "row.*", "kept_text", "n_bytes", "n_removed", "n_spans", "kept_sha256")
