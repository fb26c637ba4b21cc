"""Small document tables that the tests build; all texts are made up."""

from __future__ import annotations

import random

import pytest

SYLLABLES = {"north": "an el tor wick ham ley don burg".split(), "south": "ça lou ré mi sol eau tié vé".split()}


def prose(seed: int, words: int, lang: str = "north") -> str:
    r = random.Random(seed)
    return " ".join("".join(r.choices(SYLLABLES[lang], k=r.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="session")
def frame(spark):
    """A table of ``(doc_id, text)`` rows with a further column named like one the operators use."""

    def make(rows: list[tuple]):
        return spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string").repartition(3)

    return make


#: Null, empty and blank texts, a null id, a repeated row, and a text without spaces.
ODD = [(1, None), (2, ""), (3, " \n"), (None, "no id here"), (5, "same row"), (5, "same row"), (6, "x" * 3000)]
