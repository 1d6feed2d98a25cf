"""One-hop crawl over stored snapshots: root anchors to resolved links, scope, and fetched children.

A crawl is a root fetch (``url = site_url``) and the pages fetched a few
seconds later from the root's links. Links resolve by concatenation against
the site URL (``feedlens.functions.urls.resolve_link``) and are followed when
they are not the site URL itself and share its host exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.urls import host, resolve_link
from feedlens.sources import pages as pg


def is_root() -> Column:
    return F.col("url") == F.col("site_url")


def scope_reason(site_url: Column, resolved: Column) -> Column:
    """'self', 'bad_url', 'other_host' or 'followed'."""
    h = host(resolved)
    return (
        F.when(resolved == site_url, "self")
        .when(h.isNull(), "bad_url")
        .when(~F.coalesce(h == host(site_url), F.lit(False)), "other_host")
        .otherwise("followed")
    )


def root_links(snapshots: DataFrame, read: DataFrame) -> DataFrame:
    """Every anchor of every root snapshot with its resolved URL and scope decision."""
    roots = snapshots.filter(is_root() & F.col("html").isNotNull()).select(
        "snap_id", "crawl_id", "site_url", "polled_ms"
    )
    a = pg.anchors(read).join(roots, "snap_id")
    resolved = resolve_link(F.col("site_url"), F.col("href"))
    a = a.withColumn("resolved_url", resolved)
    reason = scope_reason(F.col("site_url"), F.col("resolved_url"))
    return a.withColumn("reason", reason).withColumn("follow", F.col("reason") == "followed")


def followed_targets(links: DataFrame) -> DataFrame:
    """Distinct followed ``(crawl_id, site_url, target_url)`` per crawl."""
    return links.filter("follow").select("crawl_id", "site_url", F.col("resolved_url").alias("target_url")).distinct()


def one_hop(snapshots: DataFrame, links: DataFrame) -> DataFrame:
    """Per crawl with a fetched root: the root (depth 0) and each distinct followed link fetched in the crawl (depth 1)."""
    cols = ["crawl_id", "url", "site_url", "snap_id", "polled_ms", "html"]
    roots = snapshots.filter(is_root() & F.col("html").isNotNull()).select(*cols, F.lit(0).alias("depth"))
    fetched = snapshots.filter(F.col("html").isNotNull()).select(
        "crawl_id", F.col("url").alias("target_url"), F.col("snap_id"), "polled_ms", "html"
    )
    targets = followed_targets(links)
    # Joins that carry HTML sort it; a broadcast would collect it on the driver.
    children = targets.join(fetched.hint("merge"), ["crawl_id", "target_url"]).select(
        "crawl_id", F.col("target_url").alias("url"), "site_url", "snap_id", "polled_ms", "html", F.lit(1).alias("depth")
    )
    both = roots.unionByName(children)
    # A URL fetched twice in one crawl keeps its earliest snapshot.
    first = both.groupBy("crawl_id", "url").agg(F.min(F.struct("depth", "snap_id")).alias("k"))
    return both.hint("merge").join(
        first.select("crawl_id", "url", F.col("k.snap_id").alias("snap_id")), ["crawl_id", "url", "snap_id"]
    ).select("crawl_id", "url", "site_url", "snap_id", "polled_ms", F.col("depth").cast("int").alias("depth"), "html")
