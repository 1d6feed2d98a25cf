"""Vector codes against a comparison with every codebook entry."""

from __future__ import annotations

import random

import numpy as np
import pytest

from feedlens.llm import codes
from tests.llm.plain import vector_codes

VECTORS = "id long, v array<long>, error string"


@pytest.mark.parametrize(("n", "entries", "reach"), [(400, 64, 30), (300, 40, 3), (20, 64, 30), (60, 16, 2**29)])
def test_codes_equal_the_plain_search(spark, n, entries, reach):
    rng = random.Random(n)
    rows = [(i, [rng.randint(-reach, reach) for _ in range(8)]) for i in range(n)]
    rows += [(n + i, rows[3][1]) for i in range(n // 2)]
    df = spark.createDataFrame([(*r, "clash") for r in rows], VECTORS).repartition(4)
    books = codes.codebooks(df, parts=4, entries=entries, rounds=3)
    want_books, want = vector_codes(rows, 4, entries, 3)
    assert books.tolist() == want_books
    got = {r["id"]: (r["code"], r["error"]) for r in codes.encode(df, books).collect()}
    assert got == {i: ("".join(f"{e:02x}" for e in code), error) for i, (code, error) in want.items()}


def test_ties_go_to_the_lower_number():
    book = np.array([[5, 5], [0, 0], [10, 0], [0, 0]])
    found, away = codes.nearest(np.array([[5, 0], [0, 0]]), book)
    assert found.tolist() == [0, 1] and away.tolist() == [25, 0]


def test_no_vectors_and_uneven_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert codes.encode(none, codes.codebooks(none)).collect() == []
    with pytest.raises(ValueError, match="equally long"):
        codes.codebooks(spark.createDataFrame([(1, [1, 2, 3, 4], ""), (2, [1], "")], VECTORS))
