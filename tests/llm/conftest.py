"""Small documents that the tests build, odd ones among them."""

from __future__ import annotations

import os
import random

import pytest

# Made-up texts: every kind of odd row the jobs must handle.
ODD = [(900, None), (901, ""), (902, " \n\t"), (903, "word"), (904, "!!! ???"), (905, "naïve çà 漢字 x"), (906, "long word " * 20_000)]


def sentence(rng: random.Random, words: int) -> str:
    letters = "etaoinshrdlu"
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def rng():
    return random.Random(5)


@pytest.fixture(scope="session")
def texts(rng):
    """(id, text): 60 texts, copies of some of them, and odd rows."""
    own = [(i, sentence(rng, rng.randint(20, 60))) for i in range(60)]
    copies = [(100 + i, own[i % 7][1].replace(" ", "  ", i % 3)) for i in range(40)]
    return own + copies + ODD


@pytest.fixture
def docs(spark, texts):
    return spark.createDataFrame(texts, "id long, text string").repartition(5)


@pytest.fixture(scope="session")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
