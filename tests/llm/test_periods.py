"""Periodic runs against a comparison of all periods."""

import hashlib
import random

import pytest

from procura.llm import periods


def every_run(words):
    """All runs by trying each period from the shortest on."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        start = None
        for i in range(n - q + 1):
            if i < n - q and words[i] == words[i + q]:
                start = i if start is None else start
            elif start is not None:
                length = i - start + q
                piece = words[start:start + length]
                smaller = any(piece[d:] == piece[:-d] for d in range(1, q))
                if length >= max(24, 3 * q) and not smaller:
                    found.append((start, length, q))
                start = None
    return sorted(found, key=lambda r: (r[0], r[2]))


def looped(rng, size, letters):
    words = [rng.choice(letters) for _ in range(size)]
    for _ in range(rng.randint(0, 3)):
        at, q, times = rng.randrange(size), rng.randint(1, 40), rng.uniform(2.5, 9)
        words[at:at] = [words[(at + i % q) % size] for i in range(int(q * times))]
    return words


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefghijklmnopq"])
def test_runs_equal_a_search_of_all_periods(spark, letters):
    rng = random.Random(len(letters))
    texts = [looped(rng, rng.randint(1, 90), letters) for _ in range(60)]
    texts += [list(letters) * 90, [letters[0]] * 23, [letters[0]] * 24, list("abcdefgh") * 3, list("abcdefghi") * 3 + ["j"]]
    rows = [(i, " \n".join(t), 1) for i, t in enumerate(texts)]
    found = periods.periodic_runs(spark.createDataFrame(rows, "doc_id long, text string, runs int")).collect()
    assert len(found) == len(texts)
    for row in found:
        words = texts[row.doc_id]
        runs = every_run(words)
        assert [tuple(r) for r in row.runs] == runs, (row.doc_id, words)
        gone = {i for s, length, q in runs for i in range(s + q, s + length)}
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_long_text_and_odd_rows(spark, odd_documents, no_documents):
    words = [str(i) for i in range(30_000)]
    words[500:] = [words[500 + i % 7001] for i in range(29_500)]
    rows = [(1, " ".join(words), "a", 2), (2, "x " * 5000, "a", 2), (2, "x " * 5000, "a", 2), (2, "y " * 24, "a", 2), (None, "z " * 30, "a", 2)]
    every = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    found = periods.run_digests(periods.periodic_runs(every)).collect()
    assert len(found) == every.count()
    assert sorted((r.start, r.length, r.period, r.exponent_milli) for r in found if r.n_runs) == [
        (0, 24, 1, 24_000), (0, 30, 1, 30_000), (0, 5000, 1, 5_000_000), (0, 5000, 1, 5_000_000), (500, 29_500, 7001, 4213)]
    nothing = hashlib.sha256().hexdigest()
    assert next(r[1:] for r in found if r.doc_id == 0) == (0, None, None, None, None, nothing, nothing)
    assert periods.periodic_runs(no_documents).count() == 0


def test_run_with_most_repetitions(spark):
    runs = [(90, 40, 10), (5, 30, 3), (2, 20, 2), (2, 30, 3), (40, 24, 8)]
    found = spark.createDataFrame([(1, runs, "")], "doc_id long, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string")
    row = periods.run_digests(found).first()
    assert (row.start, row.length, row.period) == (2, 20, 2)
    assert row.runs_sha256 == hashlib.sha256("".join(f"{s},{n},{p}\n" for s, n, p in runs).encode()).hexdigest()
