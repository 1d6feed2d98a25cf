"""Joins of many rows with one summary row per key, where one key may hold much of the table.

Keys with more than a thousandth of all rows number fewer than a thousand, so their
summaries are broadcast. The rows they matched are spread by another column in the
join that finds the summaries of all other keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SHARE = 1000


def join_summary(rows: DataFrame, summary: DataFrame, keys: Sequence[str], size: str, spread: Column) -> DataFrame:
    """``rows`` with the other columns of ``summary``, null where a key has no summary.

    ``summary`` holds one row per key and is read twice; ``size`` is the number
    of rows with that key. Null keys match. ``spread`` differs between rows of a key.
    """
    total = summary.agg(F.sum(size)).first()[0] or 0
    values = [c for c in summary.columns if c not in keys]
    named = [F.col(k).alias(f"_{k}") for k in keys]
    large = F.col(size) * SHARE > F.lit(total)
    matches = F.lit(True)
    for k in keys:
        matches &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    most = summary.filter(large).select(*named, F.struct(*values).alias("_large"))
    rest = summary.filter(~large).select(*named, F.struct(*values).alias("_small"), F.lit(0).cast("long").alias("_zero"))
    drop = [f"_{k}" for k in keys]
    found = rows.join(F.broadcast(most), matches, "left").drop(*drop)
    found = found.withColumn("_spread", F.when(F.col("_large").isNull(), F.lit(0)).otherwise(F.xxhash64(spread)))
    found = found.join(rest, matches & (F.col("_spread") == F.col("_zero")), "left")
    return found.select(*rows.columns, *(F.coalesce(f"_large.{v}", f"_small.{v}").alias(v) for v in values))
