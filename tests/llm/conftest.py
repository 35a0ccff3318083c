"""Small document tables with odd rows.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaks string"


def words(seed: int, n: int) -> list[str]:
    pick = random.Random(seed)
    return ["".join(pick.choice("aeinorst") for _ in range(pick.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null ids and texts, empty texts, a repeated row, an id with two texts, and an extra column named like a result."""
    long = " ".join(words(1, 20_000))
    shared = " ".join(words(2, 60))
    rows = [
        (1, shared, "en", "a", 1, "x"),
        (2, shared + " tail", "en", "a", 1, None),
        (2, shared + " tail", "en", "a", 1, None),
        (3, None, None, None, None, None),
        (4, "", "de", "b", 0, "y"),
        (None, shared, "en", "b", 3, "z"),
        (5, long, "en", "b", 3, "z"),
        (6, "a" * 70_000 + "  \n\t é漢字 <|endoftext|> 12", "de", "c", 3, "z"),
        (6, "!!! ... ???", "de", "c", 3, "z"),
    ]
    return spark.createDataFrame(rows, SCHEMA).coalesce(2)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
