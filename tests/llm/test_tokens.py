"""Token counts, token files and pieces against the tokenizers' own results."""

import os
import random
import weakref
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from procura.llm import pieces, pretokens, repeats, token_counts, token_files

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
PARTS = [" ", " ", "\n", "\t", "\r", "\xa0", "　", "\x1c", "\0", "a", "don't", "'s", "12", "ß", "é", "!", "▁", "語", "🤯", "the",
         "ing", "<|endoftext|>", "</s>", "<0x41>", "Ġ"]


def mixed(n, seed=5):
    rng = random.Random(seed)
    return ["".join(rng.choices(PARTS, k=rng.randint(0, 14))) for _ in range(n)]


def test_words_encode_like_whole_texts():
    texts = mixed(8000)
    encoder = pretokens.Encoder(open(BYTES, encoding="utf-8").read(), limit=500)
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode(texts, b"".join)]
    assert got == [e.ids for e in Tokenizer.from_file(BYTES).encode_batch(texts, add_special_tokens=False)]


def test_columns_encode_like_whole_texts():
    texts = [*mixed(8000), None, "", "it's", "œuvre, été.", "a.b_c|", "x<|endoftext|>.", "a\xa0 b", "été\u3000 b"]
    encoder = pretokens.ColumnEncoder(open(BYTES, encoding="utf-8").read(), limit=500)
    column = pa.array(["not part of it", *texts])[1:]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in encoder.encode_column(column, at_once=1000)]
    assert got == [e.ids for e in Tokenizer.from_file(BYTES).encode_batch([t or "" for t in texts], add_special_tokens=False)]
    data, places = np.frombuffer("".join(t or "" for t in texts).encode(), np.uint8), np.cumsum([0, *(len((t or "").encode()) for t in texts)])
    assert encoder.starts(data, places, step=7).tolist() == encoder.starts(data, places).tolist()


def test_a_word_is_encoded_once_whatever_follows_it():
    encoder = pretokens.ColumnEncoder(open(BYTES, encoding="utf-8").read())
    list(encoder.encode_column(pa.array(["so a word, a word. a word; a word"])))
    assert set(encoder.known) == {"so", " a", " word", ",", ".", ";"}


def test_a_word_is_encoded_once_beside_line_feeds_and_accents():
    encoder = pretokens.ColumnEncoder(open(BYTES, encoding="utf-8").read())
    list(encoder.encode_column(pa.array(["word\nword", "un été, un été. un été"])))
    assert set(encoder.known) == {"word", "\n", "un", " un", " été", ",", "."}


def test_a_full_table_keeps_the_words_in_use():
    encoder = pretokens.ColumnEncoder(open(BYTES, encoding="utf-8").read(), limit=3)
    asked, merge = [], encoder.merge
    encoder.merge = lambda word: asked.append(word) or merge(word)
    for text in (" one two three four", " two three four five"):
        list(encoder.encode_column(pa.array([text])))
    assert sorted(asked) == ["Ġfive", "Ġfour", "Ġone", "Ġthree", "Ġtwo"]
    assert set(encoder.known) == {" two", " three", " four", " five"}


def test_other_work_frees_the_tables_of_a_worker():
    table = weakref.ref(pieces.worker_table(open(PIECES, "rb").read()))
    table().vocabulary.halves("the")
    vocabulary = weakref.ref(table().vocabulary)
    assert not list(repeats.corpus_contexts(iter([]))) and table() is None and vocabulary() is None


def test_slices_of_long_texts_encode_like_the_whole():
    text = " ".join(mixed(400))
    encoder = pretokens.Encoder(open(BYTES, encoding="utf-8").read(), token_counts.n_ids)
    parts = list(encoder.slices(text, 50))
    assert "".join(parts) == text and len(parts) > 20
    assert sum(encoder._one_by_one(parts)) == len(Tokenizer.from_file(BYTES).encode(text, add_special_tokens=False).ids)


@pytest.mark.parametrize("path", [BYTES, WORDS, PIECES])
def test_counts(spark, odd_documents, no_documents, path):
    got = {(r.doc_id, r.text): r.n for r in token_counts.count_tokens(odd_documents, path, "n").collect()}
    library = SentencePieceProcessor(model_file=path) if path == PIECES else Tokenizer.from_file(path)
    count = (lambda t: len(library.encode(t))) if path == PIECES else (lambda t: len(library.encode(t, add_special_tokens=False).ids))
    assert got == {key: count(key[1] or "") for key in got}
    assert token_counts.count_tokens(no_documents, path).count() == 0


@settings(max_examples=80, deadline=None)
@given(st.lists(st.integers(0, 4), min_size=1, max_size=300), st.data())
def test_grammar_round_trip_and_random_access(ids, data):
    ids = np.array(ids, dtype="<u4")
    rules, lengths, symbols = token_files.compress(ids, 5, rounds=6, per_round=3, min_count=2)
    shard = token_files.Shard({"doc_ids": [1], "ends": [len(ids)], "base": 5, "rules": rules.astype("<u4").tobytes(),
                               "lengths": lengths.astype("<u4").tobytes(), "symbols": symbols.astype("<u4").tobytes(), "width": 4})
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert shard.read(start, stop).tolist() == ids[start:stop].tolist()


def test_grammar_leaves_no_frequent_pair():
    copies = np.tile(np.random.default_rng(1).integers(0, 1000, 64, dtype="<u4"), 1024)
    rules, lengths, symbols = token_files.compress(copies, 1000)
    assert len(symbols) < 16 and lengths.max() > 64
    assert token_files.expand(symbols, rules, 1000).tolist() == copies.tolist()


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 3), max_size=200), st.integers(1, 9))
def test_grammar_leaves_no_frequent_pair_however_few_rules_a_round_makes(ids, per_round):
    rules, _, symbols = token_files.compress(np.array(ids, dtype="<u4"), 4, per_round=per_round, min_count=3)
    left = symbols.tolist()
    assert max(Counter(zip(left, left[1:])).values(), default=0) < 3
    assert token_files.expand(symbols, rules, 4).tolist() == ids


def test_token_file(spark, tmp_path):
    texts = mixed(300, 9)
    df = spark.createDataFrame([(i * 3, t) for i, t in enumerate(texts)] + [(None, None)], "doc_id long, text string").repartition(4)
    path = str(tmp_path / "file")
    token_files.write_tokens(df, path, BYTES, end_id=2, shard_tokens=200)
    got = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    library, start = Tokenizer.from_file(BYTES), 0
    for row, (doc, text) in zip(got, [(None, ""), *((i * 3, t) for i, t in enumerate(texts))], strict=True):
        ids = np.array([*library.encode(text, add_special_tokens=False).ids, 2], dtype="<u4")
        assert tuple(row) == (doc, start, len(ids), crc32(ids.tobytes()))
        start += len(ids)
    token_files.write_tokens(df.limit(0), path + "-empty", BYTES, end_id=2)
    assert token_files.read_tokens(spark, path + "-empty").count() == 0


def test_pieces_equal_the_library():
    texts = mixed(6000, 11)
    table = pieces.PieceTable(open(PIECES, "rb").read(), limit=500)
    got = [np.frombuffer(b, "<u4").tolist() for b in table.encode(texts, b"".join)]
    assert got == SentencePieceProcessor(model_file=PIECES).encode(texts)


def test_pieces_round_trip(odd_documents, no_documents):
    decoded = pieces.decode_pieces(pieces.encode_pieces(odd_documents, PIECES), PIECES)
    assert decoded.columns == ["doc_id", "text", "score", "ids", "decoded"]
    assert all(r.decoded == (r.text or "") for r in decoded.collect())
    assert pieces.decode_pieces(pieces.encode_pieces(no_documents, PIECES), PIECES).count() == 0
