"""Jobs over crawled page snapshots: anchors, text, links, the one-hop crawl and change detection."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.operators import baselines as bl
from feedlens.operators import crawl as cr
from feedlens.operators.edits import change_ratio, with_edit_distance
from feedlens.operators.sequence import previous
from feedlens.session import new_work_dir
from feedlens.sources import pages as pg
from feedlens.sources.tables import read_stream, read_table
from feedlens.streaming import pages as ps

DAY_MS = 86_400_000
DEFAULT_DEPTH = 1
DEFAULT_CACHE_MINUTES = 30


def _snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "page_snapshots")


def _read(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    snaps = _snapshots(spark, data_dir)
    return snaps, pg.read_pages(snaps)


def page_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anchors with an href and visible text, in document order per snapshot."""
    _, read = _read(spark, data_dir)
    return pg.anchors(read)


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visible body text of each fetched page."""
    _, read = _read(spark, data_dir)
    return read.select("snap_id", "body_text")


def _root_links(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    snaps = _snapshots(spark, data_dir)
    return snaps, cr.root_links(snaps, pg.read_pages(snaps.filter(cr.is_root())))  # only roots are parsed


def link_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Root page anchors resolved into absolute URLs by concatenation, as the crawler does."""
    _, links = _root_links(spark, data_dir)
    return links.select("snap_id", "anchor_index", "href", "resolved_url")


def link_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which resolved root links the crawler follows, and why not the others."""
    _, links = _root_links(spark, data_dir)
    return links.select("snap_id", "anchor_index", "resolved_url", "follow", "reason")


def crawl_one_hop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each crawl's pages: the root and every distinct followed link fetched in the same crawl."""
    snaps, links = _root_links(spark, data_dir)
    return cr.one_hop(snaps, links)


def site_link_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """The link graph the crawler sees: one edge per site and resolved link target."""
    _, links = _root_links(spark, data_dir)
    return links.groupBy("site_url", "resolved_url").agg(
        F.first("follow").alias("follow"),
        F.count_distinct("crawl_id").alias("crawls"),
        F.min("polled_ms").alias("first_seen_ms"),
        F.max("polled_ms").alias("last_seen_ms"),
        F.count(F.lit(1)).alias("anchors"),
    )


def broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Followed links of each crawl whose target was not fetched successfully in that crawl."""
    snaps, links = _root_links(spark, data_dir)
    targets = cr.followed_targets(links)
    per_url = snaps.groupBy("crawl_id", F.col("url").alias("target_url")).agg(
        F.count(F.when(F.col("html").isNotNull(), 1)).alias("ok"),
        F.min(F.struct("snap_id", "http_status", "error")).alias("s"),
    )
    j = targets.join(per_url, ["crawl_id", "target_url"], "left").filter(F.coalesce(F.col("ok"), F.lit(0)) == 0)
    return j.select(
        "crawl_id", "site_url", "target_url",
        F.when(F.col("s").isNull(), "missing").otherwise("failed").alias("status"),
        F.col("s.http_status").alias("http_status"), F.col("s.error").alias("error"),
    )


def _texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots with html and their body text.

    Parsing is the costly Python step and the change rule reads its input
    several times, so the parsed rows are kept (spilling to disk) rather than
    parsed again for every branch of the plan.
    """
    snaps, read = _read(spark, data_dir)
    # Cached and parsed texts look smaller to the planner than they are, so texts are joined by sorting: a broadcast
    # would collect them on the driver.
    texts = snaps.filter(F.col("html").isNotNull()).hint("merge").join(read.select("snap_id", F.col("body_text").alias("text")), "snap_id")
    return texts.persist(StorageLevel.MEMORY_AND_DISK)


def page_change_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edit distance and change ratio of each page's text against its previous fetch."""
    t = _texts(spark, data_dir)
    rows = t.select("site_url", "url", F.col("polled_ms").alias("t"), F.col("snap_id").alias("sid"))
    pairs = previous(rows, ["site_url", "url"]).filter(F.col("prev").isNotNull())
    pairs = pairs.join(t.select(F.col("snap_id").alias("sid"), "text").hint("merge"), "sid").join(
        t.select(F.col("snap_id").alias("prev"), F.col("text").alias("prev_text")).hint("merge"), "prev"
    )
    d = with_edit_distance(pairs, "prev_text", "text", "distance")
    return d.select(
        F.col("sid").alias("snap_id"), F.col("prev").alias("prev_snap_id"), "distance",
        change_ratio(F.col("distance"), F.col("prev_text"), F.col("text")).alias("ratio"),
    )


def _assigned(texts: DataFrame, ttl_ms, threshold) -> DataFrame:
    snaps = texts.withColumn("ttl_ms", ttl_ms).withColumn("threshold", threshold)
    return bl.periods(snaps)


def page_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every baseline period of every page: when the cached copy was taken and when it expired."""
    a = _assigned(_texts(spark, data_dir), F.lit(bl.DEFAULT_TTL_MS), F.lit(bl.DEFAULT_THRESHOLD))
    return bl.baseline_periods(a)


def page_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that are new, whose baseline expired, or whose text moved beyond 0.10 from the baseline."""
    a = _assigned(_texts(spark, data_dir), F.lit(bl.DEFAULT_TTL_MS), F.lit(bl.DEFAULT_THRESHOLD))
    return bl.changes(a).select("snap_id", "site_url", "url", "polled_ms", "baseline_snap_id", "ratio", "reason")


def page_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's current baseline, last sight and emitted-change count, merged batch by batch.

    ``page_snapshots`` is read as a stream; every micro-batch upserts the pages it
    touched into the page table (see ``feedlens.streaming.pages``).
    """
    work = new_work_dir(spark, "page_state_merge")
    query = ps.run_page_table_stream(spark, read_stream(spark, data_dir, "page_snapshots"), work)
    query.awaitTermination()
    query.stop()
    return ps.current_pages(spark, work)


def changed_words(changed: DataFrame) -> DataFrame:
    """The words whose counts differ between ``baseline_text`` and ``text``, with both counts, per ``snap_id``."""
    keys = ["snap_id", "site_url", "url", "baseline_snap_id"]
    words = lambda text, side: F.transform(F.split(text, " "), lambda w: F.struct(w.alias("word"), F.lit(side).alias("after")))
    both = changed.select(*keys, F.explode(F.concat(words("baseline_text", 0), words("text", 1))).alias("w")).filter("w.word != ''")
    counts = both.groupBy(*keys, F.col("w.word").alias("word")).agg(F.count(F.lit(1)).alias("n"), F.sum("w.after").alias("count_after"))
    counts = counts.withColumn("count_before", F.col("n") - F.col("count_after")).filter("count_before != count_after")
    return counts.select("snap_id", "word", "site_url", "url", "baseline_snap_id", "count_before", "count_after")


def page_change_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """What changed on each changed page: the words it gained or lost against its baseline."""
    a = _assigned(_texts(spark, data_dir), F.lit(bl.DEFAULT_TTL_MS), F.lit(bl.DEFAULT_THRESHOLD))
    return changed_words(bl.changes(a).filter("reason = 'changed'"))


def page_fetch_latency_by_site(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per site: approximate median and 95th percentile of child fetch delay after the crawl's root."""
    snaps = _snapshots(spark, data_dir)
    roots = snaps.filter(cr.is_root()).groupBy("crawl_id").agg(F.min("polled_ms").alias("root_ms"))
    kids = snaps.filter(~cr.is_root()).join(roots, "crawl_id")
    q = F.percentile_approx(F.col("polled_ms") - F.col("root_ms"), [0.5, 0.95], accuracy)
    return kids.groupBy("site_url").agg(F.count(F.lit(1)).alias("fetches"), q.alias("q")).select(
        "site_url", "fetches", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms")
    )


def site_settings(sites: DataFrame) -> DataFrame:
    """Watched sites with defaults filled in: depth 1, threshold 0.10, 30 cache minutes."""
    return sites.select(
        "site_url",
        F.coalesce("max_depth", F.lit(DEFAULT_DEPTH)).alias("max_depth"),
        F.coalesce("edit_threshold", F.lit(bl.DEFAULT_THRESHOLD)).alias("threshold"),
        (F.coalesce("cache_minutes", F.lit(DEFAULT_CACHE_MINUTES)).cast("long") * 60_000).alias("ttl_ms"),
    )


def watched_changes(snaps: DataFrame, sites: DataFrame) -> DataFrame:
    """Crawl candidates of configured sites that pass the change rule with their site's settings."""
    read = pg.read_pages(snaps)
    links = cr.root_links(snaps, read)
    cand = cr.one_hop(snaps, links)
    # The site table grows with the number of watched sites; the join is left to
    # adaptive execution, which broadcasts it only when its measured size is small.
    cand = cand.join(site_settings(sites), "site_url")
    cand = cand.filter((F.col("depth") == 0) | (F.col("max_depth") >= 1))
    texts = cand.hint("merge").join(read.select("snap_id", F.col("body_text").alias("text")), "snap_id").persist(StorageLevel.MEMORY_AND_DISK)
    a = bl.periods(texts.select("snap_id", "crawl_id", "site_url", "url", "polled_ms", "html", "text", "ttl_ms", "threshold"))
    return bl.changes(a).select("snap_id", "crawl_id", "site_url", "url", "polled_ms", "html", "reason")


def watch_sites_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The watched-site changes over the whole snapshot table at once."""
    return watched_changes(_snapshots(spark, data_dir), read_table(spark, data_dir, "watched_sites"))


def site_change_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per watched site and day: crawls, snapshots, failed fetches and emitted changes."""
    snaps = _snapshots(spark, data_dir).withColumn("day_ms", F.floor(F.col("polled_ms") / DAY_MS) * DAY_MS)
    base = snaps.groupBy("site_url", "day_ms").agg(
        F.count_distinct("crawl_id").alias("crawls"),
        F.count(F.lit(1)).alias("snapshots"),
        F.count(F.when(F.col("html").isNull() | ~F.coalesce(F.col("http_status") == 200, F.lit(False)), 1)).alias("failed"),
    )
    ch = watch_sites_batch(spark, data_dir).withColumn("day_ms", F.floor(F.col("polled_ms") / DAY_MS) * DAY_MS)
    em = ch.groupBy("site_url", "day_ms").agg(
        F.count(F.lit(1)).alias("emitted"), F.count(F.when(F.col("reason") == "changed", 1)).alias("changed")
    )
    return base.join(em, ["site_url", "day_ms"], "left").select(
        "site_url", "day_ms", "crawls", "snapshots", "failed",
        F.coalesce("emitted", F.lit(0)).alias("emitted"), F.coalesce("changed", F.lit(0)).alias("changed"),
    )
