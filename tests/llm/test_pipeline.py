"""The stages of the corpus pipeline on odd rows.  All texts are made up for the test."""

import random

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")
STAGES = dict(corpus_pipeline.STAGES)
SCHEMA = "doc_id long, text string, gone string, n_bytes long, severity int, x string, n_chars long"


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(3)
    spark.createDataFrame([(1, prose(rng, 12)), (2, None), (3, "")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    rows = [(i, i % 2) for i in range(1000, 1200)]
    spark.createDataFrame(rows, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def prose(rng, size):
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(size))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "g", 1, 2, "x", len(t or "")) for i, t in rows], SCHEMA)


def pairs(df):
    assert df.columns[:7] == [c.split()[0] for c in SCHEMA.split(", ")]
    rows = df.collect()
    assert all((r.gone, r.n_bytes, r.severity, r.x) == ("g", 1, 2, "x") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=repr)


def test_near_duplicates_lose_and_repeat_nothing(spark, data_dir):
    rng = random.Random(1)
    a, unique, other, last = (prose(rng, 50) for _ in range(4))
    docs = frame(spark, [(3, a), (7, a), (7, unique), (9, other), (9, other), (None, other), (None, last), (None, last), (4, None), (5, "")])
    kept = STAGES["near_duplicates"](spark, docs, data_dir)
    assert pairs(kept) == sorted([(3, a), (7, unique), (9, other), (None, last), (4, None)], key=repr)


def test_toxic_documents_go(spark, data_dir):
    rng = random.Random(2)
    docs = [(i, prose(rng, 30) + " vileword nastyword" * (i % 2)) for i in range(1000, 1200)]
    odd = [(1, None), (2, ""), (3, prose(rng, 40_000)), (3, "short"), (None, "no id")]
    kept = STAGES["toxicity"](spark, frame(spark, docs + odd), data_dir)
    assert pairs(kept) == sorted([d for d in docs if d[0] % 2 == 0] + odd, key=repr)


def test_repeated_text_is_cut_once(spark, data_dir):
    rng = random.Random(4)
    passage, own = prose(rng, 40), prose(rng, 30)
    docs = frame(spark, [(1, passage), (2, own + " " + passage), (3, passage), (3, own[:90]), (None, None)])
    cut = STAGES["repeated_text"](spark, docs, data_dir)
    assert pairs(cut) == sorted([(1, passage), (2, own + " "), (3, ""), (3, own[:90]), (None, "")], key=repr)
    assert all(r.n_chars == len(r.text) for r in cut.collect())


def test_only_the_leaking_text_of_an_id_goes(spark, data_dir):
    item = spark.read.parquet(f"{data_dir}/benchmark.parquet").filter("item_id = 1").first().text
    clean = [(1, "clean"), (1, None), (None, "no id"), (2, "")]
    kept = STAGES["benchmark_leaks"](spark, frame(spark, [*clean, (1, f"before {item} after"), (None, item)]), data_dir)
    assert pairs(kept) == sorted(clean, key=repr)


def test_encoding_keeps_all_rows(spark, data_dir):
    docs = [(1, "Two words."), (1, None), (None, ""), (2, "x" * 200_000)]
    coded = STAGES["pieces"](spark, frame(spark, docs), data_dir)
    assert pairs(coded) == sorted(docs, key=repr)
    assert all(r.lossless for r in coded.collect())


@pytest.mark.parametrize("name", list(STAGES))
def test_no_documents(spark, data_dir, name):
    assert STAGES[name](spark, frame(spark, []), data_dir).count() == 0
