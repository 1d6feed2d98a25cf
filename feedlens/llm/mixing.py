"""Mixing sources to target weights.

Every source gets a share of the token budget by its weight, but at most a
fixed number of passes over its documents; what a source cannot take goes to
the others by weight. Within a source, documents stand in the order of a random
hash key, and the mix takes whole passes plus the first documents of that order,
up to the exact budget.

The order is never sorted as a whole: sums over ranges of the key give running
totals, which name the one range per source where the budget ends, and only that
range is sorted. Each document then decides by comparing its own key with its
source's cut, so texts are not shuffled while the table of sources is small enough to
broadcast. Reruns give the same mix.

Defined results: a null text has no words; the null source is a source, last in
order; rows repeated in full share what falls to their common key evenly; an
empty table gives an empty mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import let, word_count, words
from feedlens.session import work_root

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MAX_PASSES = 2
RANGE_BITS = 12
BROADCAST_ROWS = 100_000


def targets(totals: DataFrame, weights: Sequence[int], budget: float, max_passes: int) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    With sources ordered by how soon they fill up, the common level per unit of
    weight is the greatest that any source would set if all before it were full.
    """
    by_name = Window.orderBy(F.asc_nulls_last("source"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weighed = totals.withColumn("weight", F.get(F.lit(list(weights)), place).cast("double")).withColumn(
        "room", F.lit(float(max_passes)) * F.col("source_size")
    )
    filling = Window.orderBy(F.col("room") / F.col("weight"), F.asc_nulls_last("source"))
    every = Window.partitionBy()
    full = F.coalesce(F.sum("room").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) * F.lit(budget) - full) / open_weight
    leveled = weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
    return leveled.select("source", "source_size", F.least(F.col("level") * F.col("weight"), "room").alias("target"))


def _small(df: DataFrame) -> DataFrame:
    """A broadcast hint for a stored table of at most ``BROADCAST_ROWS`` rows; a larger one is shuffled."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def mix(
    docs: DataFrame, weights: Sequence[int] = WEIGHTS, budget: float = BUDGET, max_passes: int = MAX_PASSES, seed: int = 7
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``, ``source``, ...) with ``_size``, ``_source_size``, ``_target`` and ``_taken``.

    ``_taken`` counts the words that the mix takes of the document, repeats included.
    """
    work_root(docs.sparkSession)
    key = F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))
    keyed = docs.withColumn("_key", key)
    part = F.shiftright("_key", 64 - RANGE_BITS)
    sums = keyed.groupBy("source", part.alias("part")).agg(F.sum(word_count(F.col("text"))).alias("size")).checkpoint()
    sources = targets(sums.groupBy("source").agg(F.sum("size").alias("source_size")), weights, budget, max_passes)
    wanted = F.round("target").cast("long")
    sources = sources.withColumn(
        "passes", F.when(F.col("source_size") > 0, F.floor(wanted / F.col("source_size"))).otherwise(0)
    ).withColumn("rest", wanted - F.col("passes") * F.col("source_size")).checkpoint()

    running = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ends = (
        sums.withColumn("before", F.coalesce(F.sum("size").over(running), F.lit(0)))
        .join(sources.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .filter((F.col("before") < F.col("rest")) & (F.col("rest") <= F.col("before") + F.col("size")))
        .select("_s", F.col("part").alias("_p"), F.col("rest") - F.col("before"))
        .toDF("_s", "_p", "_left")
        .checkpoint()
    )
    last = keyed.join(_small(ends), F.col("source").eqNullSafe(F.col("_s")) & (part == F.col("_p")))
    last = last.groupBy("_s", "_left", "_key").agg(F.sum(word_count(F.col("text"))).alias("size"))
    inside = Window.partitionBy("_s").orderBy("_key").rowsBetween(Window.unboundedPreceding, -1)
    last = last.withColumn("_left", F.col("_left") - F.coalesce(F.sum("size").over(inside), F.lit(0)))
    cuts = last.filter((F.col("_left") > 0) & (F.col("_left") <= F.col("size"))).select(
        F.col("_s").alias("_s2"), F.col("_key").alias("_cut"), (F.col("_left") / F.col("size")).alias("_share")
    )
    plan = sources.join(cuts, F.col("source").eqNullSafe(F.col("_s2")), "left").select(
        F.col("source").alias("_source"), F.col("source_size").alias("_source_size"), F.col("target").alias("_target"),
        F.col("passes").alias("_passes"), "_cut", "_share",
    ).checkpoint()
    rest = F.when(F.col("_key") < F.col("_cut"), F.col("_size")).when(
        F.col("_key") == F.col("_cut"), F.round(F.col("_size") * F.col("_share")).cast("long")
    ).otherwise(F.lit(0))
    return (
        keyed.join(_small(plan), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("_size", word_count(F.col("text")))
        .withColumn("_taken", (F.col("_passes") * F.col("_size") + rest).cast("long"))
        .drop("_key", "_source", "_passes", "_cut", "_share")
    )


def _opening(text: Column, n: Column) -> Column:
    """The first ``n`` words of a text, single-spaced."""
    return let(words(text), lambda w: F.array_join(F.slice(w, 1, n.cast("int")), " "))


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The mixed corpus itself, with the columns of ``docs``.

    A document comes once per full pass. The one at which a source's budget ends
    comes with its first words only. Documents without words are kept once.
    """
    columns = docs.columns
    taken, size = F.col("_taken"), F.col("_size")
    copies = F.when(size == 0, F.array(F.lit(0))).otherwise(
        F.filter(
            F.transform(F.sequence(F.lit(0), F.lit(settings.get("max_passes", MAX_PASSES))),
                        lambda i: F.least(size, taken - i * size)),
            lambda n: n > 0,
        )
    )
    dealt = mix(docs, **settings).withColumn("_words", F.explode(copies))
    text = F.when(F.col("_words") == size, F.col("text")).otherwise(_opening(F.col("text"), F.col("_words")))
    return dealt.withColumn("text", text).select(*columns)
