"""Edit distance between page texts, exact and fast for long pages.

Levenshtein distance is quadratic in the text length when computed cell by
cell; Spark's built-in ``levenshtein`` does exactly that, which takes seconds
for one pair of 20,000-character pages. Here the distance is computed per row
inside an Arrow-batched stage with the bit-parallel algorithm of Myers (1999)
in the form given by Hyyrö (2001): one column of the dynamic-programming table
is held as two bit vectors (Python integers of any width), so each character
of the longer text costs a handful of word-parallel operations. The common
prefix and suffix are removed first; the distance of the remaining middles
equals the distance of the whole texts, so a small edit of a long page costs
little. Lengths and positions count Unicode code points, as Spark does.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf


def _affix_trimmed(a: str, b: str) -> tuple[str, str]:
    """Remove the longest common prefix and then the longest common suffix."""
    n = min(len(a), len(b))
    lo, hi = 0, n  # the common prefix length lies in [lo, hi]
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[:mid] == b[:mid]:
            lo = mid
        else:
            hi = mid - 1
    a, b = a[lo:], b[lo:]
    n = min(len(a), len(b))
    lo, hi = 0, n
    while lo < hi:
        mid = (lo + hi + 1) // 2
        if a[len(a) - mid:] == b[len(b) - mid:]:
            lo = mid
        else:
            hi = mid - 1
    return a[: len(a) - lo], b[: len(b) - lo]


def levenshtein(a: str, b: str) -> int:
    """Exact Levenshtein distance (insert, delete, substitute; each costs 1)."""
    a, b = _affix_trimmed(a, b)
    if len(a) < len(b):
        a, b = b, a
    m = len(b)
    if m == 0:
        return len(a)
    # Bit i of peq[c] is set where the shorter text has character c at position i.
    peq: dict[str, int] = {}
    for i, c in enumerate(b):
        peq[c] = peq.get(c, 0) | (1 << i)
    mask = (1 << m) - 1
    top = 1 << (m - 1)
    pv, mv, score = mask, 0, m
    for c in a:
        eq = peq.get(c, 0)
        xv = eq | mv
        xh = (((eq & pv) + pv) ^ pv) | eq
        ph = mv | (~(xh | pv) & mask)
        mh = pv & xh
        if ph & top:
            score += 1
        elif mh & top:
            score -= 1
        ph = ((ph << 1) | 1) & mask
        mh = (mh << 1) & mask
        pv = mh | (~(xv | ph) & mask)
        mv = ph & xv
    return score


def _distances(a: pd.Series, b: pd.Series) -> pd.Series:
    out = [None if x is None or y is None else levenshtein(x, y) for x, y in zip(a, b)]
    return pd.Series(out, dtype="Int64")


_distance_udf = None


def edit_distance(a: Column, b: Column) -> Column:
    """Levenshtein distance of two string columns in characters; null if either is null."""
    global _distance_udf
    if _distance_udf is None:  # built on first use: a pandas UDF needs a running session
        _distance_udf = pandas_udf(_distances, "long")
    return _distance_udf(a, b)


def with_edit_distance(df: DataFrame, a: str, b: str, out: str = "distance") -> DataFrame:
    """Add ``out``: the edit distance of columns a and b."""
    return df.withColumn(out, edit_distance(F.col(a), F.col(b)))


def change_ratio(distance: Column, a: Column, b: Column) -> Column:
    """Distance over the sum of both lengths; null when both texts are empty."""
    total = F.char_length(a) + F.char_length(b)
    return F.when(total > 0, distance / total)
