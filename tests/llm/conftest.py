"""Small tables that hold what real ones hold now and then."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    # Made up for the tests: nulls, repeated rows and ids, blank, tiny and long texts.
    return [
        (None, "a b c"), (1, None), (2, ""), (3, "  \n\t x\n x\n"), (3, "  \n\t x\n x\n"),
        (1, "é\x1cb c É# $\n\n a b c a b c a b c"), (5, "X x"), (4, "x\nX"), (6, "MIT\x00License, mit license cc-by CC BY"),
        (7, "a " * 60), (8, "a " * 70), (9, "w1 w2 w3 " * 5000), (10, "w1 w2 w3 " * 5000 + "end"),
    ]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame([(*r, "x", 5) for r in odd_rows], "doc_id long, text string, n_words string, start int")


@pytest.fixture(scope="session")
def documents(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/documents.parquet")


@pytest.fixture(scope="session")
def rows(documents):
    return [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def both(documents, rows, odd_docs, odd_rows):
    return ((documents, rows), (odd_docs, odd_rows))
