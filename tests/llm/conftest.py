"""Small documents with the odd cases that every text operator must handle."""

import pytest

#: Made-up texts: null, empty, wordless, repeated, very long, and one with characters outside ASCII.
ODD_TEXTS = [(1, "The cat sat on the mat."), (1, "The cat sat on the mat."), (None, "a row without a key"), (2, None), (3, ""), (4, " \n\t "),
             (5, "word " * 3000), (6, "Ünïcödé – 数字 12\n\nnext  line end "), (7, "!!! ### 123")]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """The odd texts with extra columns named like those that operators add."""
    rows = [(key, text, "x", 1, 2.0) for key, text in ODD_TEXTS]
    return spark.createDataFrame(rows, "doc_id long, text string, shard string, piece int, score double")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
