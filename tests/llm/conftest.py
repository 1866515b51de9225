"""Small tables for the text operators. All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, n long, size string, hash string"


@pytest.fixture(scope="session")
def prose():
    """A function that invents a text of so many words."""
    rng = random.Random(5)
    syllables = "ba de fi go lu ma ne pi ro su ta ve".split()

    def make(words: int) -> str:
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def documents(spark):
    """Rows of (id, text) as a documents table with extra columns whose names clash with common ones."""
    def make(rows, source="a"):
        return spark.createDataFrame(
            [(i, t, "en", source, len(t or ""), 1, "x", "y") for i, t in rows], DOCUMENTS)

    return make


@pytest.fixture(scope="session")
def odd_documents(documents, prose):
    """Null and empty texts, a null id, repeated rows, a repeated id and a very long text."""
    text = prose(80)
    return documents([
        (1, None), (2, ""), (3, " \n\t "), (4, text), (4, text), (5, text), (5, prose(60)), (None, prose(30)),
        (None, None), (6, prose(20_000)), (7, "ha " * 3_000), (8, "é" * 5_000),
    ])
