"""Toxicity and quality models: accuracy on made-up texts that were not trained on, and odd input."""

import random

import numpy as np

from procura.llm import quality, toxicity

# Made-up words stand for abuse.
ABUSE = ["grobble", "snarkle", "blimpf"]


def texts(n, seed):
    """Texts and labels; a marked text has one to six abusive words, some with an ending."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(500)]
    out = []
    for _ in range(n):
        words, toxic = rng.choices(vocabulary, k=rng.randint(5, 300)), rng.random() < 0.2
        for _ in range(rng.randint(1, 6) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(ABUSE) + rng.choice(["", "en", "ist"]))
        out.append((" ".join(words), int(toxic)))
    return out


def test_severity_separates_and_grows():
    rows = texts(1500, 1)
    train, test = rows[:1000], rows[1000:]
    grades = toxicity.severity_grades([t for t, _ in train], [y for _, y in train])
    assert max(grades) == 3 and all((g > 0) == bool(y) for g, (_, y) in zip(grades, train))
    model = toxicity.fit_severity([t for t, _ in train], grades)
    score = lambda t: sum(model.weights[f] for f in model.weights.keys() & toxicity.features_of(toxicity.words_of(t)))
    reach = np.array([model.reach(score(t)) for t, _ in test])
    assert np.mean((reach[:, 0] >= 0.3) == [bool(y) for _, y in test]) > 0.97
    assert (np.diff(reach, axis=1) <= 1e-9).all()
    assert model.reach(score("grobble")).sum() < model.reach(score("grobble snarkle blimpf")).sum()


def test_quality_finds_junk_it_never_saw():
    rng = random.Random(3)
    rows = []
    for text, _ in texts(900, 2):
        kind = rng.choice(["good", "good", "symbols", "repeats"])
        if kind == "symbols":
            text = " ".join(w + rng.choice(["%%%", "&&&"]) for w in text.split())
        if kind == "repeats":
            text = " ".join(w for w in text.split()[:5] for _ in range(12))
        rows.append((text, int(kind == "good")))
    model = quality.fit_quality([t for t, _ in rows[:600]], [y for _, y in rows[:600]])
    table = quality.WordScores(model[0], limit=100)
    odds = [sum(map(table.__getitem__, quality.tokens_of(t))) / max(1, len(quality.tokens_of(t))) + model[1] for t, _ in rows[600:]]
    assert np.mean((np.array(odds) > 0) == [bool(y) for _, y in rows[600:]]) > 0.97


def test_odd_and_empty_tables(spark, odd_documents, no_documents):
    labels = spark.createDataFrame([(0, 1, 1), (6, 0, 0), (6, 0, 0), (7, 1, 1), (None, 1, 1), (5, None, None)],
                                   "doc_id long, quality int, toxic int")
    for documents in (odd_documents, no_documents):
        for known in (labels, labels.limit(0)):
            scored = toxicity.score_severity(documents, toxicity.learn_severity(documents, known))
            assert scored.filter("severity is null").count() == 0 and scored.count() == documents.count()
            scored = quality.score_quality(documents, quality.learn_quality(documents, known))
            assert scored.filter("score between 0 and 1").count() == documents.count()
