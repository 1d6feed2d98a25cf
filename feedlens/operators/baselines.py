"""Page baselines and change detection, in batch.

Per page (``site_url, url``) the snapshots with text are taken in
``(polled_ms, snap_id)`` order. The first is the baseline. A later snapshot
whose time is strictly greater than the baseline's time plus the TTL becomes
the new baseline; any other snapshot is compared with the baseline and the
baseline stays (a hit never extends it).

The baselines form a chain: each baseline's successor is the first snapshot
later than its expiry. The chain is found without gathering a page's
snapshots in one place: each snapshot first gets its would-be successor
(a two-level scan over time buckets, ``feedlens.operators.sequence``), then
the chain from the first snapshot is followed by pointer doubling, a
logarithmic number of joins.
Every snapshot then finds its period by an equi-join on time buckets as wide
as the TTL, so a busy page is spread over many buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.operators.edits import change_ratio, with_edit_distance
from feedlens.operators.sequence import first_after
from feedlens.session import work_root

KEYS = ["site_url", "url"]
DEFAULT_TTL_MS = 30 * 60 * 1000
DEFAULT_THRESHOLD = 0.10


def _successors(snaps: DataFrame) -> DataFrame:
    """``(src, nxt)``: for each snapshot the first one strictly later than its expiry."""
    points = snaps.select(*KEYS, F.col("polled_ms").alias("t"), F.col("snap_id").alias("sid"))
    probes = snaps.select(*KEYS, (F.col("polled_ms") + F.col("ttl_ms")).alias("t"), F.col("snap_id").alias("src"))
    return first_after(points, probes, KEYS)


def _checkpointed(df: DataFrame) -> DataFrame:
    """Materialize a doubling step in the shared checkpoint folder, cutting its growing lineage."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def baseline_ids(snaps: DataFrame) -> DataFrame:
    """``(snap_id, is_first)`` of every baseline. ``snaps``: site_url, url, snap_id, polled_ms, ttl_ms."""
    heads = snaps.groupBy(*KEYS).agg(F.min(F.struct("polled_ms", "snap_id")).alias("h")).select(
        F.col("h.snap_id").alias("sid"), F.lit(True).alias("is_first")
    )
    jumps = _checkpointed(_successors(snaps).filter(F.col("nxt").isNotNull()))
    found = _checkpointed(heads)
    while not jumps.isEmpty():
        reached = found.join(jumps, found.sid == jumps.src).select(F.col("nxt").alias("sid"), F.lit(False).alias("is_first"))
        found = _checkpointed(found.unionByName(reached))
        a, b = jumps.alias("a"), jumps.alias("b")
        jumps = _checkpointed(
            a.join(b, F.col("a.nxt") == F.col("b.src")).select(F.col("a.src").alias("src"), F.col("b.nxt").alias("nxt"))
        )
    return found.withColumnRenamed("sid", "snap_id")


def _bucket(t: Column, width: Column) -> Column:
    return F.floor(t / width)


def periods(snaps: DataFrame) -> DataFrame:
    """Every snapshot with its baseline: adds ``baseline_snap_id``, ``baseline_ms``, ``baseline_text``,
    ``is_baseline`` and ``is_first``.

    ``snaps``: site_url, url, snap_id, polled_ms, ttl_ms, text.
    """
    ids = baseline_ids(snaps)
    width = F.greatest(F.col("ttl_ms"), F.lit(1))
    # Both joins carry texts, which must not be collected for a broadcast.
    bases = snaps.hint("merge").join(ids, "snap_id").select(
        *KEYS, F.col("snap_id").alias("baseline_snap_id"), F.col("polled_ms").alias("baseline_ms"),
        F.col("text").alias("baseline_text"), F.col("ttl_ms").alias("b_ttl"), "is_first",
        F.explode(F.array(_bucket(F.col("polled_ms"), width), _bucket(F.col("polled_ms"), width) + 1)).alias("bucket"),
    )
    rows = snaps.withColumn("bucket", _bucket(F.col("polled_ms"), width))
    joined = rows.hint("merge").join(bases, [*KEYS, "bucket"]).filter(
        (F.col("polled_ms") >= F.col("baseline_ms")) & (F.col("polled_ms") <= F.col("baseline_ms") + F.col("b_ttl"))
    )
    return joined.select(
        *snaps.columns, "baseline_snap_id", "baseline_ms", "baseline_text",
        (F.col("snap_id") == F.col("baseline_snap_id")).alias("is_baseline"), "is_first",
    )


def baseline_periods(assigned: DataFrame) -> DataFrame:
    """One row per baseline period: its time, expiry, snapshots covered and last snapshot time."""
    return assigned.groupBy(*KEYS, "baseline_snap_id", "baseline_ms").agg(
        F.max("ttl_ms").alias("ttl_ms"), F.count(F.lit(1)).alias("covered"), F.max("polled_ms").alias("last_ms")
    ).select(
        "baseline_snap_id", *KEYS, "baseline_ms", (F.col("baseline_ms") + F.col("ttl_ms")).alias("expires_ms"),
        "covered", "last_ms",
    )


def changes(assigned: DataFrame) -> DataFrame:
    """Emitted snapshots: baselines ('new' or 'expired') and those changed beyond their threshold.

    ``assigned`` comes from ``periods`` and carries a ``threshold`` column.
    A snapshot whose text equals its baseline's has ratio 0 (or none, when
    both are empty) and is never a change, so only differing texts reach the
    edit-distance stage.
    """
    bases = assigned.filter("is_baseline").select(
        *assigned.columns, F.lit(None).cast("double").alias("ratio"),
        F.when(F.col("is_first"), "new").otherwise("expired").alias("reason"),
    )
    compared = assigned.filter(~F.col("is_baseline") & ~F.col("text").eqNullSafe(F.col("baseline_text")))
    compared = with_edit_distance(compared, "baseline_text", "text", "distance")
    ratio = change_ratio(F.col("distance"), F.col("baseline_text"), F.col("text"))
    changed = compared.withColumn("ratio", ratio).filter(F.col("ratio") > F.col("threshold")).select(
        *assigned.columns, "ratio", F.lit("changed").alias("reason"),
    )
    return bases.unionByName(changed)
