"""Small made-up corpora for the tests, odd rows included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, shard int, kept int, row int"
WORDS = {
    "en": "the of and to in river stone market window early silver garden walking after bright".split(),
    "de": "der die und in den fluss stein markt fenster frühe silber garten gehen nach heller".split(),
}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join(rng.choice(WORDS[lang]) + ("." if k % 9 == 8 else "") for k in range(n))


def corpus(n: int = 60, seed: int = 1) -> list[tuple]:
    """Rows of ``SCHEMA``: ordinary texts and null, empty, blank, long and repeated ones."""
    rng, rows = random.Random(seed), []
    for k in range(n):
        lang = rng.choice(["en", "de"])
        rows.append((k, sentence(rng, lang, rng.choice([5, 60, 150, 400])), lang, f"site{k % 4}"))
    rows += [(n, None, "en", "site0"), (n + 1, "", None, None), (n + 2, " \t\n", "de", "site1"), (None, None, None, None)]
    rows += [(None, "a text without id", None, "site2"), (n + 3, "é" * 50 + " \u3000 x", "fr", None)]
    rows += [(n + 4, sentence(rng, "en", 30_000), "en", "site3"), (n + 5, rows[7][1], "en", "site2"), rows[3], rows[3]]
    return [(*row, len(row[1] or ""), "x", 7, 8, 9) for row in rows]


@pytest.fixture(scope="session")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3).persist()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
