"""Neighbours in time order per key, without one key's history in one task.

A busy page or feed can hold a large share of all rows, so an ordered window
partitioned by the key alone would put all of its rows into one task. Both
searches here are two-level instead: rows are cut into fixed time buckets per
key, the ordered scan runs inside each (key, bucket), and a second scan runs
over one row per non-empty bucket of a key, which is small whatever the key's
size. Order within a key is ``(time, id)``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def _bucket(t: str, width: int):
    return F.floor(F.col(t) / F.lit(width))


def first_after(points: DataFrame, probes: DataFrame, keys: Sequence[str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For every probe, the first point of its key strictly later than the probe's time.

    ``points``: keys, ``t``, ``sid``. ``probes``: keys, ``t``, ``src``.
    Returns ``(src, nxt)``; ``nxt`` is the ``sid`` with the least ``(t, sid)``
    above the probe's ``t``, or null when there is none.
    """
    keys = list(keys)
    p = points.select(*keys, "t", F.lit(0).alias("kind"), "sid", F.lit(None).cast("long").alias("src"))
    q = probes.select(*keys, "t", F.lit(1).alias("kind"), F.lit(None).cast("long").alias("sid"), "src")
    both = p.unionByName(q).withColumn("b", _bucket("t", bucket_ms))
    # Scanning a bucket backwards, the last point seen before a probe is the first one after it;
    # a probe sorts before points of the same time, so those do not count as later.
    back = (
        Window.partitionBy(*keys, "b")
        .orderBy(F.desc("t"), F.desc("kind"), F.desc_nulls_last("sid"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    inside = both.withColumn("nxt_in", F.last("sid", ignorenulls=True).over(back)).filter(F.col("kind") == 1)
    # Per key and bucket: its first point (null for buckets holding probes only), then
    # for each bucket the first point of any later bucket.
    firsts = both.groupBy(*keys, "b").agg(
        F.min(F.when(F.col("kind") == 0, F.struct("t", "sid"))).alias("first")
    )
    later = Window.partitionBy(*keys).orderBy(F.desc("b")).rowsBetween(Window.unboundedPreceding, -1)
    firsts = firsts.select(*keys, "b", F.last("first.sid", ignorenulls=True).over(later).alias("nxt_later"))
    return inside.join(firsts, [*keys, "b"], "left").select(
        "src", F.coalesce("nxt_in", "nxt_later").alias("nxt")
    )


def previous(rows: DataFrame, keys: Sequence[str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """For every row, the row of its key just before it in ``(t, sid)`` order.

    ``rows``: keys, ``t``, ``sid``. Returns ``(sid, prev)``; ``prev`` is null
    for the first row of a key.
    """
    keys = list(keys)
    r = rows.select(*keys, "t", "sid").withColumn("b", _bucket("t", bucket_ms))
    inside = r.withColumn("prev_in", F.lag("sid").over(Window.partitionBy(*keys, "b").orderBy("t", "sid")))
    lasts = r.groupBy(*keys, "b").agg(F.max(F.struct("t", "sid")).alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("b")
    lasts = lasts.select(*keys, "b", F.lag("last.sid").over(earlier).alias("prev_bucket"))
    return inside.join(lasts, [*keys, "b"], "left").select(
        "sid", F.coalesce("prev_in", "prev_bucket").alias("prev")
    )
