"""Small tables with odd rows. All texts, addresses and numbers here are made up for the tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, score string, shard string, node string, size string"


def words(rng: random.Random, n: int, letters: str = "abcdefgh") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Null, empty, one-word and very long texts, copies, near copies, and columns whose names clash."""
    rng = random.Random(3)
    base = words(rng, 120)
    edited = base.split(" ")
    edited[60] = "changed"
    texts = [None, "", " \n\t", "One", "two words", base, base, " ".join(edited), base.upper(), words(rng, 30_000), "!!! 123 ???",
             "æøå éàü ßœ", *(words(rng, rng.randint(1, 60)) for _ in range(60))]
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "b"][i % 3] if i % 5 else "a", "x", None, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
