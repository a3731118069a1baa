"""Containment search against a direct comparison of shingle sets."""

import random
import re

import pytest

from procura.llm.decontamination import contained_items


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(documents, items):
    found = set()
    for d, text in documents:
        for i, item in items:
            wanted = shingles(item)
            size = min(map(len, wanted), default=5)
            words = re.findall(r"[^\W_]+", (text or "").lower())
            own = {tuple(words[k:k + size]) for k in range(len(words) - size + 1)}
            if wanted and len(wanted & own) >= 0.8 * len(wanted) - 1e-9:
                found.add((d, i))
    return found


def test_equals_direct_comparison(spark):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(60)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(6, 50)))) for i in range(40)] + [(40, "Short Item!"), (41, ""), (42, None)]
    documents = []
    for d in range(80):
        parts = items[rng.randrange(40)][1].split()
        for _ in range(rng.randint(0, 4)):  # near misses on both sides of the limit
            parts[rng.randrange(len(parts))] = "changed"
        documents.append((d, ", ".join([*rng.choices(words, k=200), *parts, *rng.choices(words, k=100)]).upper()))
    documents += [(80, "a short, item here"), (81, None), (82, "")]
    got = contained_items(spark.createDataFrame(documents, "doc_id long, text string"),
                          spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected(documents, items)
    assert len(got) == len({(r.doc_id, r.item_id) for r in got}) > 10


@pytest.mark.parametrize("item_id", [None, 3])
def test_texts_under_one_item_id_are_found_apart(spark, item_id):
    words = [f"w{i}" for i in range(120)]
    short, long = words[:10], words[10:114]  # 6 and 100 shingles
    items = spark.createDataFrame([(item_id, " ".join(short)), (item_id, " ".join(long))], "item_id long, text string")
    documents = [(i, " ".join([*short, "and", *long[i:i + 5], *["so", "on"] * 60])) for i in range(100)]
    documents.append((100, " ".join([*short, *long])))
    got = contained_items(spark.createDataFrame(documents, "doc_id long, text string"), items).collect()
    assert sorted((r.doc_id, r.item_id, r.containment) for r in got) == [(i, item_id, 1.0) for i in range(101)]


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, "one two three four five six"), (1, "one two three four five six"), (None, None)],
                                  "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contained_items(odd_documents, items).collect()} == {(6, 1), (7, 1)}
    assert contained_items(no_documents, items).count() == 0
    assert contained_items(odd_documents, items.limit(0)).count() == 0
