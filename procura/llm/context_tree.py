"""Language-model scores by context-tree weighting, next to a word-frequency baseline.

A text is its words (A-Z lower-cased, split at ASCII white space), each followed by a blank, and an end mark.
Every byte is eight yes/no decisions.  For each decision and each number of preceding bytes the
training corpus gives a Krichevsky-Trofimov estimate.  Context-tree weighting mixes the estimates of all depths, from
none to DEPTH preceding bytes: at every node of the tree the estimate of the node itself counts against the mixture of the
nodes below it in proportion to how well either would have coded the training texts.  Where the corpus never had the
longer context, the estimate of the longest one that it had stands for the nodes below.
A text's score is the base-10 logarithm of its probability, so its negative times log2(10) is the code length in bits.

The counts of a large corpus fit no single machine, so none gets them all.  Documents are dealt into blocks.
A block lists its distinct words and byte strings with their counts; the lists are summed over all blocks, the
trees are built one group of contexts at a time, and each block gets back just the values that it asked for.

A group holds the contexts that share their last GROUPED bytes.  The nodes above the groups need the evidence of all of
them, so it is summed first.  These nodes are at most one for each byte and decision, whatever the size of the corpus, and every
group gets them.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from procura.session import new_run_id, shared_dir

DEPTH = 5
#: Last context bytes that the grams of one group share; the levels above are in ``top_of_trees``.
GROUPED = 2
BLOCK_BYTES = 24 << 20
#: Texts of a block that are scored together.
SLICE_BYTES = 2 << 20
END = b"\n"
#: Leads the keys of byte strings; those of words have a null byte there.
GRAM = b"\1"
NODES = ["last", "path", "ones", "zeros", "evidence"]


def words_of(text: bytes) -> list[bytes]:
    return text.lower().split()


def grams_of(words: list[bytes]) -> np.ndarray:
    """For each byte of the text, the byte and its DEPTH predecessors as one number, the byte last."""
    data = np.frombuffer(END * DEPTH + b" ".join([*words, END]), np.uint8).astype(np.uint64)
    size = len(data) - DEPTH
    grams = np.zeros(size, dtype=np.uint64)
    for i in range(DEPTH + 1):
        grams = grams << np.uint64(8) | data[i:i + size]
    return grams


def gram_keys(grams: np.ndarray) -> pa.Array:
    """The grams as keys of DEPTH + 2 bytes."""
    coded = grams.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 6 - DEPTH:].copy()
    coded[:, 0] = GRAM[0]
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(DEPTH + 2), len(grams), [None, pa.py_buffer(coded)]).cast(pa.binary())


def grams_in(keys: pa.ChunkedArray) -> np.ndarray:
    """The grams behind such keys."""
    fixed = pa.concat_arrays([c.cast(pa.binary(DEPTH + 2)) for c in keys.chunks] or [pa.array([], pa.binary(DEPTH + 2))])
    coded = np.zeros((len(fixed), 8), np.uint8)
    size = DEPTH + 2
    data = np.frombuffer(fixed.buffers()[1], np.uint8)[fixed.offset * size:(fixed.offset + len(fixed)) * size]
    coded[:, 7 - DEPTH:] = data.reshape(-1, size)[:, 1:]
    return coded.view(">u8").ravel().astype(np.uint64)


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after moving the argument up by 6."""
    shift = np.log(x * (x + 1) * (x + 2)) + np.log((x + 3) * (x + 4) * (x + 5))
    y = x + 6
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


def weighed(ones: np.ndarray, zeros: np.ndarray, below: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of each node the estimate of a one, its weight against the nodes below, and how well node and subtree code the corpus.

    ``below`` is the evidence of the nodes below, None for leaves.
    """
    estimate = (ones + 0.5) / (ones + zeros + 1)
    own = log_gamma(ones + 0.5) + log_gamma(zeros + 0.5) - log_gamma(ones + zeros + 1) - np.log(np.pi)
    if below is None:
        return estimate, np.ones(len(own)), own
    both = np.logaddexp(own, below)
    return estimate, np.exp(own - both), both - np.log(2)


def decisions(grams: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each bit of the last byte the decisions made before it, after a leading one, and whether it is set."""
    byte = grams & np.uint64(255)
    for bit in range(8):
        yield np.uint64(1 << bit) | byte >> np.uint64(8 - bit), (byte >> np.uint64(7 - bit) & np.uint64(1)).astype(bool)


def nodes_at(grams: np.ndarray, path: np.ndarray, depth: int) -> np.ndarray:
    """The node of each gram: its last ``depth`` context bytes and the decisions made."""
    return (grams >> np.uint64(8) & np.uint64(256**depth - 1)) << np.uint64(8) | path


def subtrees(grams: np.ndarray, counts: np.ndarray, path: np.ndarray, one: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """Nodes with their ones, zeros, estimates, weights and evidence, one depth after the other from DEPTH up to GROUPED."""
    below = evidence = None
    for depth in range(DEPTH, GROUPED - 1, -1):
        nodes, place = np.unique(nodes_at(grams, path, depth), return_inverse=True)
        ones, zeros = np.bincount(place, counts * one, len(nodes)), np.bincount(place, counts * ~one, len(nodes))
        if below is not None:
            evidence = np.bincount(np.searchsorted(nodes, below & np.uint64(256**(depth + 1) - 1)), evidence, len(nodes))
        estimate, weight, evidence = weighed(ones, zeros, evidence)
        yield nodes, ones, zeros, estimate, weight, evidence
        below = nodes


def group_nodes(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """What the levels above need: rows of last context byte, decisions made, ones, zeros and evidence of the nodes at GROUPED.

    All ``counts`` are above 0.
    """
    found = []
    for path, one in decisions(grams):
        *_, (nodes, ones, zeros, _, _, evidence) = subtrees(grams, counts, path, one)
        found.append(np.column_stack([nodes >> np.uint64(8) & np.uint64(255), nodes & np.uint64(255), ones, zeros, evidence]))
    return np.concatenate(found)


def top_of_trees(nodes: np.ndarray) -> np.ndarray:
    """The levels of no and one context byte, from rows that ``group_nodes`` made of the whole corpus.

    By last context byte and decisions made: the chance of a one if no longer context is known, the part of it that is
    settled whatever follows, and the weight left for longer contexts.
    """
    at = (256 * nodes[:, 0] + nodes[:, 1]).astype(np.int64)
    ones, zeros, below = (np.bincount(at, nodes[:, i], 1 << 16) for i in (2, 3, 4))
    estimate, weight, evidence = (x.reshape(256, 256) for x in weighed(ones, zeros, below))
    known = (ones + zeros > 0).reshape(256, 256)
    root, root_weight, _ = weighed(*(x.reshape(256, 256).sum(axis=0) for x in (ones, zeros, evidence)))
    settled, left = root_weight * root, 1 - root_weight
    return np.stack([np.where(known, settled + left * estimate, root),
                     np.where(known, settled + left * weight * estimate, settled),
                     np.where(known, left * (1 - weight), left)])


def tree_scores(grams: np.ndarray, counts: np.ndarray, top: np.ndarray | None = None) -> np.ndarray:
    """log10 P(last byte | bytes before) of each of some distinct grams.

    ``counts`` are those of the training corpus, 0 for grams that only other texts have.  ``top`` has the uppermost levels of
    the trees; without it the grams are all that the corpus has.  Grams that share the last GROUPED context bytes go together.
    """
    seen = counts > 0
    learnt, times = grams[seen], counts[seen]
    if top is None:
        top = top_of_trees(group_nodes(learnt, times))
    last = (grams >> np.uint64(8) & np.uint64(255)).astype(np.int64)
    total = np.zeros(len(grams))
    for path, one in decisions(grams):
        chance, mixed, left = top[:, last, path.astype(np.int64)]
        live = np.ones(len(grams), dtype=bool)
        levels = list(subtrees(learnt, times, path[seen], one[seen])) if len(learnt) else []
        for depth, (nodes, _, _, estimate, weight, _) in zip(range(GROUPED, DEPTH + 1), reversed(levels)):  # as far as the context was seen
            key = nodes_at(grams, path, depth)
            at = np.minimum(np.searchsorted(nodes, key), len(nodes) - 1)
            live &= nodes[at] == key
            chance = np.where(live, mixed + left * estimate[at], chance)
            mixed = np.where(live, mixed + left * weight[at] * estimate[at], mixed)
            left = np.where(live, left * (1 - weight[at]), left)
        total += np.log10(np.where(one, chance, 1 - chance))
    return total


def summed_runs(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ones of sorted keys and the sums of their counts."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def block_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct words and grams of each block, with their training counts; rows (block, text, held_out) come by block."""
    words: Counter[bytes] = Counter()
    grams: list[tuple[np.ndarray, np.ndarray]] = []
    fresh: list[np.ndarray] = []  # each gram with a last bit that says whether it is held out
    now, waiting = None, 0

    def fold() -> None:
        """Sum the grams gathered so far into one list."""
        if fresh:
            codes = np.concatenate(fresh)
            codes.sort()
            fresh.clear()
            learnt = codes & np.uint64(1) == 0
            codes >>= np.uint64(1)
            keys, counts = summed_runs(codes, learnt)
            if grams:
                keys, counts = np.concatenate([grams[0][0], keys]), np.concatenate([grams[0][1], counts])
                order = np.argsort(keys, kind="stable")  # merges two sorted lists
                keys, counts = summed_runs(keys[order], counts[order])
            grams[:] = [(keys, counts)]

    def lists() -> pa.RecordBatch:
        fold()
        keys, counts = grams[0]
        names = pa.concat_arrays([pa.array((b"\0" + w for w in words), pa.binary(), size=len(words)), gram_keys(keys)])
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(names), now)), names,
             pa.array(np.concatenate([np.fromiter(words.values(), np.int64, len(words)), counts]))],
            ["block", "key", "n"])

    for batch in batches:
        for block, text, held in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2).to_pylist()):
            if block != now and now is not None:
                yield lists()
                words, grams, fresh, waiting = Counter(), [], [], 0
            now = block
            tokens = words_of(text.as_buffer().to_pybytes() if text.is_valid else b"")
            fresh.append(grams_of(tokens) << np.uint64(1) | np.uint64(held))
            waiting += len(fresh[-1])
            if waiting > 1 << 21:
                fold()
                waiting = 0
            if held:
                words.update(dict.fromkeys([*tokens, END], 0))
            else:
                words.update([*tokens, END])
    if now is not None:
        yield lists()


def answers_by_kind(found: pa.Table) -> tuple[np.ndarray, np.ndarray, dict[bytes, float]]:
    """Sorted grams, their scores, and the training counts of words, from (key, value) rows."""
    is_gram = pc.starts_with(found["key"], GRAM)
    named = found.filter(pc.invert(is_gram))
    words = {k.as_py()[1:]: v for k, v in zip(named["key"], named["value"].to_numpy().tolist())}
    asked = found.filter(is_gram)
    grams = grams_in(asked["key"])
    order = np.argsort(grams)
    return grams[order], asked["value"].to_numpy()[order], words


def sums_by_text(texts: list[np.ndarray], grams: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """For each of up to 65,536 lists of grams the sum of their scores; ``grams`` are sorted and hold all that the lists have.

    All lists are sorted together, so that each gram of the table is looked for once.
    """
    codes = np.concatenate([text << np.uint64(16) | np.uint64(i) for i, text in enumerate(texts)])
    codes.sort()
    found = np.repeat(scores, np.diff(np.searchsorted(codes, grams << np.uint64(16)), append=len(codes)))
    codes &= np.uint64(65535)
    return np.bincount(codes.view(np.int64), found, len(texts))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score) for every row's whole text.

    Rows where ``held_out`` is true are scored without having been learnt from.  Tokens are the words and one
    end per text; a null text has the end alone.  ``base_score`` adds log10((c + 1) / (N + V + 1)) over the tokens: c is
    the token's count, N the number of all and V of distinct tokens in the training texts.
    """
    spark = documents.sparkSession
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-size // BLOCK_BYTES) or 1
    dealt = documents.select(F.pmod(F.xxhash64("doc_id", F.substring("text", 1, 64)), F.lit(blocks)).alias("block"), "text",
                             held_out.alias("held_out"), "doc_id")
    asked, summed = (shared_dir(spark, "context-tree", new_run_id()) for _ in range(2))
    (dealt.select("block", "text", "held_out").repartition("block").sortWithinPartitions("block")
     .mapInArrow(block_keys, "block long, key binary, n long").write.parquet(asked))
    requests = spark.read.parquet(asked)
    requests.groupBy("key").agg(F.sum("n").alias("n")).write.parquet(summed)
    totals = spark.read.parquet(summed)
    is_word = F.substring("key", 1, 1) == F.lit(b"\0")
    counts = totals.filter(is_word).agg(F.sum("n"), F.count(F.when(F.col("n") > 0, 1))).first()
    train, distinct = counts[0] or 0, counts[1]
    grams, context = totals.filter(~is_word), F.substring("key", DEPTH - GROUPED + 2, GROUPED)

    def nodes(group: pa.Table) -> pa.Table:
        return pa.table(list(group_nodes(grams_in(group["key"]), group["n"].to_numpy().astype(float)).T), NODES)

    # One row for each byte and decision at most.
    above = grams.filter("n > 0").groupBy(context).applyInArrow(nodes, ", ".join(f"{c} double" for c in NODES)).groupBy(*NODES[:2]).agg(
        *[F.sum(c).alias(c) for c in NODES[2:]]).toArrow()
    top = top_of_trees(np.column_stack([c.to_numpy() for c in above.columns]))

    def scores(group: pa.Table) -> pa.Table:
        return pa.table([group["key"], tree_scores(grams_in(group["key"]), group["n"].to_numpy().astype(float), top)], ["key", "value"])

    trees = grams.groupBy(context).applyInArrow(scores, "key binary, value double")
    values = totals.filter(is_word).select("key", F.col("n").cast("double").alias("value")).unionByName(trees)
    answers = requests.select("block", "key").join(values, "key").select("block", "key", "value")

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        grams, scores, words = answers_by_kind(found)
        slices = np.cumsum(pc.fill_null(pc.binary_length(texts["text"]), 0).to_numpy()) // SLICE_BYTES
        starts = np.flatnonzero((np.diff(slices, prepend=-1) > 0) | (np.arange(len(slices)) % 65536 == 0))
        rows, sums = [], []
        for start, end in zip(starts, [*starts[1:], len(slices)]):
            part = [words_of(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in texts["text"].slice(start, end - start)]
            sums.append(sums_by_text([grams_of(tokens) for tokens in part], grams, scores))
            for tokens in part:
                seen = np.fromiter(map(words.__getitem__, [*tokens, END]), float, len(tokens) + 1)
                rows.append((len(seen), int((seen > 0).sum()), train, float(np.log10((seen + 1) / (train + distinct + 1)).sum())))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.float64()])]
        return pa.table([texts["doc_id"], texts["held_out"], *columns, pa.array(np.concatenate(sums))],
                        ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return dealt.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
