"""Small document tables for the training-data tests."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, found string, spans int"


@pytest.fixture(scope="session")
def rows() -> list[tuple[int, str | None]]:
    """Documents made up for the tests: copies, shared passages, periodic, long, blank and null texts."""
    rng = random.Random(7)
    words = ["".join(rng.choices("aeiorstnl", k=rng.randint(2, 8))) for _ in range(400)]
    text = lambda n: " ".join(rng.choices(words, k=n))
    passage, base = text(60), text(150)
    texts = [None, "", " \n\t", "One.", "ab " * 300, text(4000), base, base, base.replace(" ", "  ", 1), base + " end",
             text(40) + " " + passage + " " + text(30), passage, text(20) + "\n" + passage, "Ünï çödé " * 40,
             base.upper(), "x" * 500, "x" * 120, "中文" * 90, "<|endoftext|> a b"]
    texts += [text(rng.randint(1, 120)) for _ in range(30)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="session")
def docs(spark, rows):
    """The documents with further columns whose names the operators also use."""
    return spark.createDataFrame([(i, t, "en", None, 0, "x", 1) for i, t in rows], SCHEMA).repartition(3)
