"""Small made-up documents with the oddities the operators must stand: nulls, repeats, ties, blanks and long texts."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, fingerprint string, score double"


def _prose(rng: random.Random, n: int, letters: str) -> str:
    return " ".join("".join(rng.choice(letters) for _ in range(rng.randint(2, 5))) for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    rng = random.Random(3)
    rows = []
    for i in range(120):
        lang, letters = (("en", "abcdeth"), ("de", "uvwxyzß"))[i % 2]
        rows.append((i, _prose(rng, rng.randint(1, 90), letters), lang, f"s{i % 3}"))
    rows += [(200 + i, rows[4][1] + " end", "en", "s0") for i in range(40)]
    rows += [(300, None, None, None), (301, "", "en", "s1"), (302, " \n\t ", "de", None), (None, "no id", "en", "s1")]
    rows += [(303, "x" * 30_000, "en", "s2"), (304, _prose(rng, 4000, "abcdeth"), "en", "s2"), rows[5], rows[5]]
    return rows


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table whose further columns clash with names the operators use."""
    return spark.createDataFrame([(*r, 0, "clash", 0.0) for r in texts], DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
