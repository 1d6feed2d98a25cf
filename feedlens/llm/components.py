"""Connected components of a graph given as links, in a few rounds of joins.

Every round points each node at the smallest node among its neighbours and
itself, then lets the nodes so linked follow on (the large-star and small-star
steps of Kiveris et al., 2014). Links only ever get fewer, and no step gathers a
node's neighbours in one place: each is a minimum by key and a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame, both_ways: bool) -> DataFrame:
    """Links each node's neighbours (all greater ones, or all smaller ones) to its smallest neighbour or itself."""
    if both_ways:
        near = links.union(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        near = links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    least = near.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    joined = near.join(least, "u")
    moved = joined.filter(F.col("v") > F.col("u")) if both_ways else joined.union(least.select("u", F.col("u").alias("v"), "m"))
    return moved.filter(F.col("v") != F.col("m")).select(F.col("m").alias("u"), "v").distinct()


def connected(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node it is connected to, for all linked nodes but the roots.

    ``links`` has two columns of longs. Needs a checkpoint folder.
    """
    now = links.toDF("u", "v").filter(F.col("u") != F.col("v")).checkpoint()
    state = None
    while True:
        total = now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if tuple(total) == state:
            return now.select(F.col("v").alias("node"), F.col("u").alias("root"))
        state = tuple(total)
        now = _star(_star(now, True), False).checkpoint()
