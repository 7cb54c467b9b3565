from __future__ import annotations

import os

import pytest

#: Texts with the odd cases that every operator must take.
ODD = [(1, None), (2, ""), (3, " \n\t"), (4, "Über Maß 日本 🙂"), (5, "same text here"), (6, "SAME text here"),
       (7, "word " * 5000), (8, "same text here")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts, and columns whose names clash with those that operators use inside."""
    rows = [(i, t, None if i % 2 else "en", f"s{i}", "x", 0) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, words string, row int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("doc_id < 0")


@pytest.fixture(scope="session")
def tokenizers():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
