"""SimHash groups against a brute-force comparison of all pairs."""

import numpy as np
import pytest

from procura.llm import simhash


def components(codes, distance):
    label = np.arange(len(codes))
    near = np.bitwise_count(codes[:, None] ^ codes[None]) <= distance
    while True:
        new = np.where(near, label[None], len(codes)).min(axis=1)
        if (new == label).all():
            return label
        label = new


@pytest.mark.parametrize("flips", [1, 3, 6])
def test_index_finds_every_link(flips):
    rng = np.random.default_rng(flips)
    codes = rng.integers(0, 2**63, 40, dtype=np.uint64)[rng.integers(0, 40, 1500)]
    for _ in range(flips):
        codes = codes ^ (np.uint64(1) << rng.integers(0, 64, len(codes), dtype=np.uint64))
    codes = np.unique(codes)
    found = simhash.linked_rows(codes, np.zeros(len(codes), dtype=int), 4)
    expected = components(codes, 4)
    pairs = set(zip(found.tolist(), expected.tolist()))
    assert len(pairs) == len(set(found.tolist())) == len(set(expected.tolist()))


def test_fingerprints_within_distance_share_a_mask():
    masks = simhash._block_masks(4)
    assert all(any(not (flipped & m) for m in masks) for flipped in
               (sum(1 << b for b in np.random.default_rng(i).choice(64, 4, replace=False).tolist()) for i in range(200)))


def test_groups_of_documents(spark):
    words = [f"w{i}" for i in range(3000)]
    near = " ".join(words[:1500] + ["other"] + words[1501:])
    rows = [(5, " ".join(words)), (3, near), (9, " ".join(words)), (1, " ".join(reversed(words))), (2, ""), (4, None)]
    got = {r.doc_id: r for r in simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.component_id for i, r in got.items()} == {5: 3, 3: 3, 9: 3, 1: 1, 2: 2, 4: 2}
    assert got[2].fingerprint == "0" * 16


def test_odd_and_empty_tables(odd_documents, no_documents):
    assert simhash.near_duplicates(odd_documents).count() == odd_documents.count()
    assert simhash.near_duplicates(no_documents).count() == 0
