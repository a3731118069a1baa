"""Order MinHash and context-tree weighting on small made-up texts."""

import math
import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from procura.llm import context_tree
from procura.llm.order_minhash import PARTS, fingerprint, likeness, order_minhash


def same(a, b):
    a, b = fingerprint(a), fingerprint(b)
    return sum(a[i:i + 8] == b[i:i + 8] for i in range(0, len(a), 8)) / PARTS


def test_likeness_follows_edits_and_order():
    rng = random.Random(1)
    text = "".join(rng.choice("abcdefghij ") for _ in range(4000))
    swapped = "".join(text[i:i + 40] for i in sorted(range(0, 4000, 40), key=lambda i: -i))
    few, many = text[:100] + "changed" + text[107:], text[:2000] + text[:2000]
    assert same(text, text) == 1 > same(text, few) > same(text, many) > same(text, text[::-1]) == 0
    assert same(text, swapped) < 0.75 * same(text, few)


def test_parts_of_short_texts_choose_independently():
    text = "nineteen bytes long"
    parts = fingerprint(text)
    assert len({parts[i:i + 8] for i in range(0, len(parts), 8)}) > 2 * (len(text) - 7)  # of 66 pairs of its 12 k-mers


def test_fingerprints_of_odd_rows(odd_documents, no_documents):
    rows = odd_documents.withColumn("f", order_minhash("text")).withColumn("like", likeness(F.col("f"), F.col("f"))).collect()
    assert all(r.f == fingerprint(r.text) and len(r.f) == 8 * PARTS and r.like == 1 for r in rows)
    assert no_documents.withColumn("f", order_minhash("text")).count() == 0


def sequential_mixture(counts, query, depth, root):
    """log10 P of the query gram by the textbook recursion over one tree per decision."""

    def evidence(one, zero):
        return math.lgamma(one + 0.5) + math.lgamma(zero + 0.5) - math.lgamma(one + zero + 1) - math.log(math.pi)

    total = 0.0
    for bit in range(8):
        head = query[-1] >> (8 - bit)
        rows = [(g, n) for g, n in counts.items() if n and g[-1] >> (8 - bit) == head]

        def split(context):
            own = [(g, n) for g, n in rows if g[:-1].endswith(context)]
            one = sum(n for g, n in own if g[-1] >> (7 - bit) & 1)
            return own, one, sum(n for _, n in own) - one

        def coded(context):
            own, one, zero = split(context)
            if len(context) == depth:
                return evidence(one, zero)
            below = {g[-2 - len(context):-1] for g, _ in own}
            return np.logaddexp(evidence(one, zero), sum(coded(c) for c in below)) - math.log(2)

        def chance(context):
            own, one, zero = split(context)
            here = (one + 0.5) / (one + zero + 1)
            longer = query[-2 - len(context):-1]
            if len(context) == depth or not split(longer)[0]:
                return here
            weight = math.exp(evidence(one, zero) - math.log(2) - coded(context))
            return weight * here + (1 - weight) * chance(longer)

        start = query[-1 - root:-1]
        p = chance(start) if split(start)[0] else 0.5
        total += math.log10(p if query[-1] >> (7 - bit) & 1 else 1 - p)
    return total


def test_tree_equals_textbook_recursion():
    rng = random.Random(4)
    grams = {bytes([*(rng.choice(b"ab") for _ in range(3)), *b"xy", rng.choice(b"abcz")]): rng.randint(0, 9) for _ in range(25)}
    numbers = np.array([int.from_bytes(g) for g in grams], dtype=np.uint64)
    got = context_tree.tree_scores(numbers, np.array(list(grams.values()), dtype=float))
    want = [sequential_mixture(grams, g, context_tree.DEPTH, 0) for g in grams]
    assert np.allclose(got, want, atol=1e-6)


def test_texts_are_scored_from_contexts_of_every_length(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 20)
    texts = ["abab ba", "bb aab", "ca b", "abba", "bac zq"]  # the last is not learnt: new bytes after known ones, and the reverse
    padded = [b"\n" * context_tree.DEPTH + b" ".join([*t.encode().split(), b"\n"]) for t in texts]
    grams = [[p[i:i + context_tree.DEPTH + 1] for i in range(len(p) - context_tree.DEPTH)] for p in padded]
    counts = Counter(g for text in grams[:-1] for g in text)
    want = [sum(sequential_mixture(counts, g, context_tree.DEPTH, 0) for g in text) for text in grams]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in context_tree.score_texts(df, F.col("doc_id") == 4).collect()}
    assert np.allclose([got[i] for i in range(len(texts))], want, atol=1e-6)


def test_scores(spark, monkeypatch):
    monkeypatch.setattr(context_tree, "BLOCK_BYTES", 5000)
    rng = random.Random(6)
    word = lambda: "".join(rng.choices(["ka", "to"], k=rng.randint(9, 11)))  # mostly words that occur once
    rows = [(i, " ".join(word() for _ in range(rng.randint(0, 60))).upper()) for i in range(200)] + [(201, None)]
    rows.append((200, "".join(rng.sample(rows[195][1], len(rows[195][1])))))  # the letters of text 195 in disorder
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in context_tree.score_texts(df, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*(t or "").lower().split(), ""] for i, t in rows}
    counts = Counter(t for i, ts in tokens.items() if i % 5 for t in ts)
    total = sum(counts.values())
    for i, ts in tokens.items():
        base = sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in ts)
        r = got[i]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (i % 5 == 0, len(ts), sum(counts[t] > 0 for t in ts), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9)
    assert rows[195][1] and 0 > got[195].score > 0.5 * got[200].score


def test_scores_of_odd_and_empty_tables(odd_documents, no_documents):
    assert context_tree.score_texts(odd_documents, F.lit(False)).count() == odd_documents.count()
    assert context_tree.score_texts(odd_documents, F.lit(True)).filter("score < 0 and train_tokens = 0").count() == odd_documents.count()
    assert context_tree.score_texts(no_documents, F.lit(False)).count() == 0
