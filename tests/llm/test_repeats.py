"""Removal of repeated strings against a direct scan for windows seen before."""

import hashlib
import random
import tracemalloc

import pyarrow as pa
import pytest

from procura.llm import repeats


def scan(texts):
    """Expected (n_removed, n_spans, hash) of each text, in order."""
    seen, out = set(), []
    for text in texts:
        data = text.encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = b"\1" * 100
            seen.add(window)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        out.append((len(data) - len(kept), (b"\0" + bytes(gone)).count(b"\0\1"), hashlib.sha256(kept).hexdigest()))
    return out


def corpus(seed):
    """Made-up texts with shared passages of lengths around the limit, periodic stretches and copies."""
    rng = random.Random(seed)
    text = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    shared = [text(n) for n in (99, 100, 101, 120, 150, 400)]
    texts = ["".join(text(rng.randint(0, 90)) + rng.choice(shared)[rng.randint(0, 3):] for _ in range(rng.randint(1, 4)))
             for _ in range(60)]
    return texts + [texts[3], "ab" * 200, "x" + "ab" * 200, "z" * 150, text(50)]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
def test_equals_direct_scan(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)  # 1: every open anchor goes window by window
    texts = corpus(4)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(df).collect()}
    assert [got[i] for i in range(len(texts))] == scan(texts)


@pytest.mark.parametrize("doc_id", [None, 7])
@pytest.mark.parametrize("partitions", [1, 3])
def test_texts_under_one_id_are_cut_apart(spark, doc_id, partitions):
    rng = random.Random(5)
    text = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    known, own = text(150), [text(400) for _ in range(3)]
    rows = [(1, known), (doc_id, known + own[0]), (doc_id, own[1]), (doc_id, own[2][:200] + known + own[2][200:])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    assert sorted(r.kept_text for r in repeats.remove_repeats(df).collect()) == sorted([known, *own])


@pytest.mark.parametrize("crowd", [repeats.CROWD, 1])
@pytest.mark.parametrize("partitions", [1, 7])
def test_rows_delivered_again_do_not_repeat_themselves(spark, monkeypatch, partitions, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    texts = corpus(6)
    rows = [*enumerate(texts), *enumerate(texts), *enumerate(texts[:20])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(partitions)
    got = sorted((r.doc_id, r.n_removed, r.n_spans, r.kept_sha256) for r in repeats.remove_repeats(df).collect())
    want = scan(texts)
    assert got == sorted((i, *want[i]) for i, _ in rows)


def test_merge_keeps_order_and_shared_prefixes():
    rng = random.Random(1)
    runs = [sorted("".join(rng.choice("ab") for _ in range(rng.randint(1, 12))).encode() for _ in range(rng.randint(0, 40)))
            for _ in range(7)]
    front = [iter([(repeats.shared_prefix(a, b), b, ()) for a, b in zip([b"", *r], r)]) for r in runs]
    merged = list(repeats.merge_runs(front))
    assert [m[1] for m in merged] == sorted(x for r in runs for x in r)
    assert all(b[0] == repeats.shared_prefix(a[1], b[1]) for a, b in zip(merged, merged[1:]))


def test_odd_and_empty_tables(odd_documents, no_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count() and all(r.n_removed == 0 and r.score in ("x", None) for r in rows)
    assert repeats.remove_repeats(no_documents).count() == 0


def test_contexts_take_little_memory():
    """A context has 57 bytes; with its working arrays it may take three times that, and no array outlives its batch."""
    rng = random.Random(5)
    ids = pa.array(range(1000), pa.int64())
    texts = pa.array([rng.randbytes(1000).hex() for _ in ids])  # made-up texts without repeats
    batch = pa.RecordBatch.from_arrays([ids, ids, texts], ["doc", "body", "text"])
    tracemalloc.start()
    try:
        largest = max(found.num_rows for found in repeats.corpus_contexts(iter([batch] * 3)))
        assert tracemalloc.get_traced_memory()[1] < 180 * largest
    finally:
        tracemalloc.stop()
