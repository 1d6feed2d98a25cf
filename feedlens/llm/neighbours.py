"""The next row in key order, for every row of a table too large for one ordered task.

Quantiles of the key cut the table into ranges of about equal row counts. Each
range also gets a copy of the row that opens the following range, so the search
for the next row never leaves the range and the rows are shuffled once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 256
MAX_RANGES = 16_384
_LAST = 2**63 - 1


def _range_of(key: Column, bounds: list[int]) -> Column:
    """How many bounds but the first are at most ``key``, by a search in two levels."""
    step = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + step] for i in range(0, len(bounds), step)]
    longs = lambda xs: F.lit(xs).cast("array<bigint>")
    heads = longs([g[0] for g in groups])
    inner = F.array(*(longs(g) for g in groups))
    group = F.size(F.filter(heads, lambda b: b <= key)) - 1
    return (group * step + F.size(F.filter(F.get(inner, group), lambda b: b <= key)) - 1).cast("int")


def in_key_order(df: DataFrame, key: str, tie: str, rows_per_range: int = ROWS_PER_RANGE) -> tuple[DataFrame, Window]:
    """``df`` with its range columns, and the window in which ``lead`` finds the next row.

    ``key`` is a long; null keys come last and equal keys are ordered by
    ``tie``. After the last row comes the first one. Rows with ``_copy`` true
    only serve as somebody's next row: drop them after the last use of the
    window.
    """
    order = F.coalesce(F.col(key), F.lit(_LAST))
    rows = df.count()
    n = max(1, min(MAX_RANGES, rows // rows_per_range))
    found = df.agg(F.min(order), F.percentile_approx(order, [i / n for i in range(n)], 20 * n + 1000)).first()
    bounds = sorted({found[0], *found[1]}) if rows else [0]
    placed = df.withColumn("_key", order).withColumn("_range", _range_of(F.col("_key"), bounds))
    opens = F.array_contains(F.lit(bounds).cast("array<bigint>"), F.col("_key"))
    before = F.when(F.col("_range") == 0, F.lit(len(bounds) - 1)).otherwise(F.col("_range") - 1)
    own = F.struct(F.col("_range").alias("r"), F.lit(False).alias("copy"))
    copy = F.struct(before.cast("int").alias("r"), F.lit(True).alias("copy"))
    dealt = placed.withColumn("_to", F.explode(F.when(opens, F.array(own, copy)).otherwise(F.array(own))))
    dealt = dealt.withColumns({"_range": F.col("_to.r"), "_copy": F.col("_to.copy")}).drop("_to")
    return dealt, Window.partitionBy("_range").orderBy("_copy", "_key", tie)
