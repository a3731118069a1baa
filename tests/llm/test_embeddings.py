"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from procura.llm import embeddings

SCHEMA = "vec_id long, embedding array<float>, n_links string"


def every_pair(rows, cosine):
    """Links and components by comparing each row with each other one."""
    usable = [i for i, (_, v, _) in enumerate(rows)
              if v and None not in v and np.isfinite(v).all() and np.any(v)]
    links, label = [set() for _ in rows], list(range(len(rows)))
    for i in usable:
        for j in usable:
            a, b = np.array(rows[i][1], "f4").astype("f8"), np.array(rows[j][1], "f4").astype("f8")
            if i != j and len(a) == len(b) and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= cosine:
                links[i].add(j)
    changed = True
    while changed:
        changed = False
        for i, near in enumerate(links):
            low = min([label[i], *(label[j] for j in near)])
            changed |= low != label[i]
            label[i] = low
    least = {c: min((rows[i][0] for i in range(len(rows)) if label[i] == c and rows[i][0] is not None), default=None) for c in set(label)}
    return sorted(repr((rows[i][0], len(links[i]), least[label[i]], rows[i][0] == least[label[i]])) for i in range(len(rows)))


@pytest.mark.parametrize("block", [embeddings.BLOCK, 16])
def test_links_and_groups_equal_a_full_comparison(spark, block):
    rng = np.random.default_rng(1)
    vectors = rng.standard_normal((300, 12))
    crowd = vectors[0] + rng.standard_normal((150, 12)) * 0.2  # about half of these pairs lie near the threshold
    every = np.concatenate([vectors, crowd, vectors[1:40] * 3, vectors[1:20]])
    order = rng.permutation(len(every)).tolist()
    rows = [(i, every[at].tolist(), None) for i, at in enumerate(order)]
    rows += [(900, None, None), (901, [], None), (902, [0.0] * 12, None), (903, [float("nan")] * 12, None), (904, [None] * 12, None),
             (905, [float("inf")] + [1.0] * 11, None), (906, [1.0, 2.0], None), (907, [2.0, 4.0], None), (None, [-3.0, 4.0], None), rows[3], rows[3]]
    found = embeddings.near_vectors(spark.createDataFrame(rows, SCHEMA), 0.95, block=block)
    assert sorted(repr(tuple(r)) for r in found.collect()) == every_pair(rows, 0.95)


def test_no_vectors(spark):
    assert embeddings.near_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tables_keep_the_chance_of_a_missed_link_low():
    for vectors in (2, 10**4, 10**7, 10**10):
        planes, tables = embeddings.key_shape(vectors, 0.95)
        assert (1 - (1 - np.arccos(0.95) / np.pi) ** planes) ** tables <= embeddings.MISSED
        assert vectors / 2**planes <= 2 * embeddings.BUCKET
