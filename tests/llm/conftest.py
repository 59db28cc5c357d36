"""Small documents that the tests make up, odd ones among them."""

from __future__ import annotations

import random

import pytest

#: Invented texts that no corpus should break on.
ODD_TEXTS = [
    None,
    "",
    "   \n\t ",
    "one",
    "it's 2 a.m. — naïve café   déjà vu　…",
    "same words here again and again",
    "same words here again and again",
    "x" * 3000,
    "\n".join(["the very same line of text"] * 30),
    "emoji 👩‍👩‍👧 and \x00 control \x0b\x0c bytes  ",
]


def made_up_text(rng: random.Random, words: int) -> str:
    """Invented words with some capitals, symbols and line ends."""
    syllables = ["th", "on", "er", "ing", "Ra", "é", "to", "li", "#", "."]
    return "".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice([" ", " ", " ", "\n", "  "]) for _ in range(words))


@pytest.fixture(scope="session")
def made_up() -> list[tuple]:
    """(doc_id, text, lang, source) rows: odd texts, random ones, and near copies of one."""
    rng = random.Random(5)
    texts = [*ODD_TEXTS, *(made_up_text(rng, rng.randint(1, 400)) for _ in range(40))]
    base = made_up_text(rng, 300).split(" ")
    for _ in range(12):
        copy = list(base)
        for _ in range(rng.randint(0, 12)):
            copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy))
    return [(i * 3, text, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", None])) for i, text in enumerate(texts)]


@pytest.fixture(scope="session")
def documents(spark, made_up):
    """The made-up rows with a null id, a repeated row and extra columns named like results."""
    rows = [(*row, 1, "mine") for row in [*made_up, (None, "no id at all", "en", "b"), made_up[12]]]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score int, `key` string").repartition(5).cache()


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
