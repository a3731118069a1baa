import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

ODD_TEXTS = [None, "", " ", "\n\n", "a", "ä ö\tü\xa0 ", "One two three four five six.", "One two three four five six."]


@pytest.fixture
def odd_documents(spark):
    """Null and empty texts, repeated rows, a repeated and a missing id, and columns whose names operators use."""
    rows = [(i, t, "x", 1) for i, t in enumerate(ODD_TEXTS)] + [(7, ODD_TEXTS[7], "x", 1), (None, "text without id", None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, ids int")


@pytest.fixture
def no_documents(odd_documents):
    return odd_documents.limit(0)


@pytest.fixture
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
