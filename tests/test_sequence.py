"""The two-level neighbour searches against a direct walk over sorted rows."""

from __future__ import annotations

import random

from feedlens.operators.sequence import first_after, previous


def _rows(seed: int) -> list[tuple]:
    rnd = random.Random(seed)
    rows, sid = [], 0
    # One hot key with most rows, a few small keys; equal times, and gaps of many empty buckets.
    for key, n in (("hot", 300), ("a", 7), ("b", 1), ("c", 20)):
        t = 0
        for _ in range(n):
            t += rnd.choice([0, 0, 1, 3, 10, 250])
            sid += 1
            rows.append((key, t, rnd.randint(1, 10_000) * 1000 + sid))
    return rows


def test_first_after_matches_walk(spark):
    rows = _rows(1)
    probes = [(k, t + d, sid) for k, t, sid in rows for d in (0, 5, 40)][::2]
    pdf = spark.createDataFrame(rows, "k string, t long, sid long")
    qdf = spark.createDataFrame(probes, "k string, t long, src long")
    got = {(r.src, r.nxt) for r in first_after(pdf, qdf, ["k"], bucket_ms=7).collect()}
    want = set()
    for k, t, src in probes:
        later = sorted((pt, ps) for pk, pt, ps in rows if pk == k and pt > t)
        want.add((src, later[0][1] if later else None))
    assert got == want


def test_previous_matches_walk(spark):
    rows = _rows(2)
    df = spark.createDataFrame(rows, "k string, t long, sid long")
    got = {r.sid: r.prev for r in previous(df, ["k"], bucket_ms=7).collect()}
    want = {}
    for k in {r[0] for r in rows}:
        ordered = sorted((t, sid) for rk, t, sid in rows if rk == k)
        for i, (_, sid) in enumerate(ordered):
            want[sid] = ordered[i - 1][1] if i else None
    assert got == want
