"""Acquisition jobs: poll configured feeds and crawl watched sites over the network into tables.

Only these jobs touch the network or the clock. Their output tables have the
schemas of ``feed_polls`` and ``page_snapshots``, which every other job reads,
so the analysis stays a deterministic, replayable transform of stored rows.
``schedule_feed_polls`` runs a fetch round on a processing-time trigger.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedlens.operators import crawl as cr
from feedlens.plans.entries import feed_urls
from feedlens.plans.pages import site_settings
from feedlens.session import new_work_dir
from feedlens.sources import fetch as ft
from feedlens.sources import pages as pg
from feedlens.sources.tables import FEED_POLLS, PAGE_SNAPSHOTS, read_table
from feedlens.sources.ticks import TICK_MS, read_ticks


def _written(df: DataFrame, path: str, schema) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


def _period_seconds() -> Column:
    """Seconds between polls of a source: at least one, a minute unless set."""
    return F.greatest(F.coalesce("poll_seconds", F.lit(TICK_MS // 1000)), F.lit(1))


def _due(since: Column, now: Column, first: Column) -> Column:
    """Whether a poll is planned after ``since`` and not after ``now``; polls are planned from ``first`` on."""
    period = _period_seconds().cast("long") * 1000
    return F.floor((now - first) / period) > F.floor((since - first) / period)


def feed_requests(sources: DataFrame, due_at_ms: int | None = None, since_ms: int | None = None) -> DataFrame:
    """One request per distinct polled URL (the lowest source id's settings).

    With ``due_at_ms`` only sources with a poll planned since ``since_ms`` (by
    default one minute earlier) are kept.
    """
    urls = feed_urls(sources).select("source_id", "feed_url")
    req = urls.join(sources.select("source_id", "request_headers", "connect_timeout_ms", "read_timeout_ms", "poll_seconds"), "source_id")
    if due_at_ms is not None:
        since = due_at_ms - TICK_MS if since_ms is None else since_ms
        req = req.filter(_due(F.lit(since), F.lit(due_at_ms), F.lit(0)))
    # Of the sources that are due with the same URL, one fetches it.
    lowest = Window.partitionBy("feed_url").orderBy("source_id")
    req = req.withColumn("_r", F.row_number().over(lowest)).filter("_r = 1")
    return req.select(
        F.col("source_id").alias("request_id"), F.col("feed_url").alias("url"),
        F.col("request_headers").alias("headers"),
        F.col("connect_timeout_ms").alias("connect_ms"), F.col("read_timeout_ms").alias("read_ms"),
    )


def feed_poll_schedule(spark: SparkSession, data_dir: str, start_ms: int = 1_772_409_600_000, ticks: int = 1440) -> DataFrame:
    """Which sources are due at each one-minute tick after ``start_ms``, and which of them fetches a shared URL.

    Polls are planned from one second after the start. A source is due at a tick
    when at least one of its polls was planned since the tick before.
    """
    sources = read_table(spark, data_dir, "feed_sources")
    tick = F.explode(F.sequence(F.lit(start_ms + TICK_MS), F.lit(start_ms + ticks * TICK_MS), F.lit(TICK_MS)))
    due = sources.select("*", tick.alias("tick_ms")).filter(_due(F.col("tick_ms") - TICK_MS, F.col("tick_ms"), F.lit(start_ms + 1000)))
    return due.join(feed_urls(sources).select("source_id", "feed_url"), "source_id").select(
        "source_id", "tick_ms", "feed_url", _period_seconds().cast("int").alias("period_seconds"),
        F.coalesce("connect_timeout_ms", F.lit(ft.DEFAULT_CONNECT_MS)).alias("connect_timeout_ms"),
        F.coalesce("read_timeout_ms", F.lit(ft.DEFAULT_READ_MS)).alias("read_timeout_ms"),
        (F.col("source_id") == F.min("source_id").over(Window.partitionBy("feed_url", "tick_ms"))).alias("fetch"),
    )


def poll_rows(responses: DataFrame) -> DataFrame:
    """Responses as ``feed_polls`` rows; the poll id is a hash of URL and poll time."""
    return responses.select(
        F.abs(F.xxhash64("url", "polled_ms")).alias("poll_id"), F.col("url").alias("feed_url"), "polled_ms",
        "http_status", "body", "error",
    )


def poll_feeds(spark: SparkSession, sources: DataFrame, out: str, transport=None, due_at_ms=None,
               since_ms=None) -> DataFrame:
    """One fetch round over the configured feeds, written to ``out`` as ``feed_polls`` rows."""
    responses = ft.fetch(feed_requests(sources, due_at_ms, since_ms), transport)
    return _written(poll_rows(responses), out, FEED_POLLS)


def fetch_feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every configured feed URL once and store each response as a poll row."""
    return poll_feeds(spark, read_table(spark, data_dir, "feed_sources"), f"{new_work_dir(spark, 'fetch_feed_polls')}/polls")


def schedule_feed_polls(spark: SparkSession, sources: DataFrame, table: str, checkpoint: str,
                        every: str = "60 seconds", transport=None) -> StreamingQuery:
    """Poll the feeds that are due on every tick of a processing-time trigger, appending poll rows.

    A source is due when a poll was planned since the last finished tick, however late this
    one comes. The position is kept in the checkpoint, so a restart continues the schedule.
    """

    def on_ticks(ticks: DataFrame, batch_id: int) -> None:
        first, last = ticks.agg(F.min("tick_ms"), F.max("tick_ms")).first()
        if first is not None:
            poll_feeds(spark, sources, f"{table}/batch={batch_id}", transport, due_at_ms=last, since_ms=first - TICK_MS)

    start_ms = (int(time.time() * 1000) // TICK_MS - 1) * TICK_MS
    return (read_ticks(spark, start_ms).writeStream.foreachBatch(on_ticks).option("checkpointLocation", checkpoint)
            .trigger(processingTime=every).start())


def crawl_sites(spark: SparkSession, sites: DataFrame, out: str, transport=None) -> DataFrame:
    """Fetch each watched site's root, then its distinct followed same-host links (one hop).

    A root that fails ends its crawl; a site with depth below 1 gets its root
    only. Every fetch is stored as a ``page_snapshots`` row.
    """
    settings = site_settings(sites)
    roots_req = sites.select(
        F.col("site_id").alias("request_id"), F.col("site_url").alias("url"), F.col("request_headers").alias("headers"),
        F.lit(None).cast("int").alias("connect_ms"), F.lit(None).cast("int").alias("read_ms"),
    )
    roots = _written(ft.fetch(roots_req, transport), f"{out}/roots", ft.RESPONSE_SCHEMA)
    roots = roots.join(sites.select(F.col("site_id").alias("request_id"), "site_url"), "request_id").select(
        F.abs(F.xxhash64("site_url", "polled_ms")).alias("crawl_id"), "site_url", "url", "polled_ms",
        "http_status", F.when(F.col("error").isNull(), F.col("body")).alias("html"), "error",
    ).withColumn("snap_id", F.abs(F.xxhash64("crawl_id", "url", "polled_ms")))
    links = cr.root_links(roots, pg.read_pages(roots))
    deep = settings.filter(F.col("max_depth") >= 1).select("site_url")
    targets = cr.followed_targets(links).join(deep, "site_url")
    headers = sites.select("site_url", F.col("request_headers").alias("headers"))
    kids_req = targets.join(headers, "site_url").select(
        F.abs(F.xxhash64("crawl_id", "target_url")).alias("request_id"), F.col("target_url").alias("url"), "headers",
        F.lit(None).cast("int").alias("connect_ms"), F.lit(None).cast("int").alias("read_ms"),
    )
    kids_meta = targets.select(F.abs(F.xxhash64("crawl_id", "target_url")).alias("request_id"), "crawl_id", "site_url")
    kids = _written(ft.fetch(kids_req, transport), f"{out}/children", ft.RESPONSE_SCHEMA).join(kids_meta, "request_id")
    kids = kids.select(
        "crawl_id", "site_url", "url", "polled_ms", "http_status",
        F.when(F.col("error").isNull(), F.col("body")).alias("html"), "error",
    ).withColumn("snap_id", F.abs(F.xxhash64("crawl_id", "url", "polled_ms")))
    cols = PAGE_SNAPSHOTS.fieldNames()
    return _written(roots.select(*cols).unionByName(kids.select(*cols)), f"{out}/snapshots", PAGE_SNAPSHOTS)


def fetch_site_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl each watched site and its same-host links once and store every fetch as a snapshot row."""
    return crawl_sites(spark, read_table(spark, data_dir, "watched_sites"), new_work_dir(spark, "fetch_site_pages"))
