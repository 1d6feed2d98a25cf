"""The tree of conversation openings, and running sums, against plain versions on made-up chat turns."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedlens.llm import prefixes
from feedlens.llm.hot_keys import join_summary
from feedlens.llm.running import along
from tests.llm.plain import opening_tree

TURNS = "conv_id long, turn long, role string, text string, depth long"


def _tree(spark, turns, ids=None):
    df = spark.createDataFrame([(c, t, r, x, 0) for c, t, r, x in turns], TURNS).repartition(5)
    return Counter(map(tuple, prefixes.tree(df, ids).collect()))


@pytest.fixture(scope="module")
def chats():
    """Made-up chats: many share openings, a third are copies, one is long, some say nothing in a turn."""
    rng, said = random.Random(5), {}
    for c in range(90):
        said[c] = [(rng.choice(["user", "bot"]), rng.choice("abc") * rng.randint(0, 2)) for _ in range(rng.randint(1, 6))]
    for c in range(100, 150):
        said[c] = list(said[7])
    said[200] = [("user", "on")] * 70
    said[201] = said[200][:65] + [("bot", "off")]
    return said


def test_tree_of_openings(spark, chats):
    turns = [(c, i, *s) for c, said in chats.items() for i, s in enumerate(said)]
    silent = spark.createDataFrame([(c,) for c in [*chats, 300, 301, None]], "conv_id long")
    assert _tree(spark, turns, silent) == Counter(opening_tree(chats | {300: [], 301: []}))


def test_a_full_sketch_changes_nothing(spark, chats, monkeypatch):
    few = {c: said for c, said in chats.items() if c < 150}
    turns = [(c, i, *s) for c, said in few.items() for i, s in enumerate(said)]
    want = _tree(spark, turns)
    monkeypatch.setattr(prefixes, "repeated_cells", lambda openings, cells: np.full((2, cells // 8), 255, np.uint8))
    assert _tree(spark, turns) == want == Counter(opening_tree(few))


def test_odd_turns(spark):
    turns = [(1, None, None, "a"), (1, 0, "u", None), (2, 5, "", "a"), (2, 9, "u", ""), (None, 0, "u", "x"), (3, 1, "u", "b"), (3, 1, "u", "b")]
    want = opening_tree({1: [("", "a"), ("u", "")], 2: [("", "a"), ("u", "")], 3: [("u", "b"), ("u", "b")]})
    assert _tree(spark, turns) == Counter(want)
    assert not _tree(spark, [])


@pytest.mark.parametrize("base", [1, 0x9E3779B97F4A7C15])
def test_running_sums(spark, base):
    rng = random.Random(1)
    rows = [(1 if i % 3 else i, i, rng.randint(-(2**62), 2**62)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k long, t long, v long").repartition(7)
    got = {(r["k"], r["t"]): r for r in along(df, "k", ["t"], ["v"], base).collect()}
    held = {}
    last = {k: t for k, t, _ in rows}
    wrap = lambda x: (x + 2**63) % 2**64 - 2**63
    for k, t, v in rows:
        n, before = held.get(k, (0, 0))
        upto = before + v * pow(base, n, 2**64)
        r = got[k, t]
        assert (r["place"], r["v_before"], r["v_upto"], r["is_last"]) == (n + 1, wrap(before), wrap(upto), t == last[k])
        held[k] = (n + 1, upto)
    assert len(got) == len(rows)


def test_summaries_reach_frequent_rare_and_null_keys(spark):
    rows = [(None if i % 3 == 0 else 1 if i % 3 == 1 else i, i) for i in range(6000)] + [(-1, -1)]
    df = spark.createDataFrame(rows, "k long, id long")
    summary = df.filter("k IS NULL OR k >= 0").groupBy("k").agg(F.count("*").alias("n"), F.max("id").alias("top"))
    got = join_summary(df, summary, ["k"], "n", F.col("id")).collect()
    sizes = Counter(k for k, _ in rows)
    assert len(got) == len(rows)
    assert all(r["n"] == (None if r["k"] == -1 else sizes[r["k"]]) for r in got)
