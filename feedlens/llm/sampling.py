"""Samples of labelled texts in which copies of a text count once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TEXT_ID = "_text_id"


def text_id() -> Column:
    """The hash by which texts are counted and drawn; on rows that go through a join first, it spares moving the texts."""
    return F.xxhash64("text").alias(TEXT_ID)


def distinct_texts(rows: DataFrame, label: str, size: int) -> tuple[list, DataFrame]:
    """The labels in order, and about ``size`` distinct texts of each, drawn by a hash of the text.

    ``rows`` hold ``text`` and ``label``, without nulls, and perhaps ``text_id()``.
    """
    rows = rows if TEXT_ID in rows.columns else rows.select("text", label, text_id())
    sizes = {r[label]: r["count"] for r in rows.select(label, TEXT_ID).distinct().groupBy(label).count().collect()}
    if not sizes:
        return [], rows.select("text", label)
    slots = 1 << 30
    shares = {x: round(slots * min(1.0, size / n)) for x, n in sizes.items()}
    share = F.create_map(*(F.lit(y) for x in shares.items() for y in x))[F.col(label)]
    slot = F.pmod(TEXT_ID, F.lit(slots))
    # The first condition needs no label, so it holds back most texts before a join.
    drawn = rows.filter(slot < max(shares.values())).filter(slot < share)
    return sorted(sizes), drawn.select("text", label).distinct()
