"""Small document tables for the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCUMENT = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a documents table from texts; ids count from 0."""

    def make(texts, lang=None):
        rows = [(i, t, lang[i] if lang else "en", "s", None if t is None else len(t)) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, DOCUMENT)

    return make


@pytest.fixture
def prose():
    """Random sentences over a small made-up vocabulary."""
    draw = random.Random(7)
    syllables = ["ka", "lo", "mi", "ter", "an", "ros", "vel", "du", "pin", "sor"]
    vocabulary = ["".join(draw.choices(syllables, k=draw.randint(1, 3))) for _ in range(300)]

    def make(words: int) -> str:
        out = [draw.choice(vocabulary) for _ in range(words)]
        for i in range(0, words, 9):
            out[i] = out[i].capitalize()
            if i:
                out[i - 1] += "."
        return " ".join(out) + "."

    return make
