"""Configured feeds as a stream of documents, each URL fetched on its own schedule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.plans.entries import feed_urls
from feedlens.session import new_work_dir
from feedlens.sources.tables import FEED_POLLS, read_table
from feedlens.sources.ticks import TICK_MS, read_ticks
from feedlens.streaming import batches as st

START_MS = 1_772_409_600_000
WEEK_TICKS = 10_080
FETCHED_SCHEMA = "poll_id long, source_id long, tick_ms long, feed_url string, polled_ms long, http_status int, body string, error string"


def _next_fetch(polled_ms: Column, period_ms: Column, start_ms: int) -> Column:
    """The first tick, not before ``polled_ms``, at which a source with this period is due; polls are planned from a second after the start."""
    since = F.greatest(F.ceil((polled_ms - start_ms) / TICK_MS) - 1, F.lit(0)) * TICK_MS
    planned = F.greatest(F.floor((since - 1000) / period_ms) + 1, F.lit(0)) * period_ms + 1000
    return (F.ceil(planned / TICK_MS) * TICK_MS + start_ms).cast("long")


def received_documents(sources: DataFrame, documents: DataFrame, start_ms: int = START_MS) -> DataFrame:
    """Each stored document at the fetch that receives it first, with the source that fetches.

    ``documents`` stand for what the network would answer: a fetch receives its URL's newest
    one. Documents replaced before the next fetch give no row. The fetch is computed from
    the period of each source, so the schedule itself is never listed.
    """
    period = (F.greatest(F.coalesce("poll_seconds", F.lit(60)), F.lit(1)).cast("long") * 1000).alias("period_ms")
    plans = feed_urls(sources).join(sources.select("source_id", period), "source_id")
    plans = plans.groupBy("feed_url").agg(F.collect_list(F.struct("source_id", "period_ms")).alias("plans"))
    first = F.array_min(F.transform("plans", lambda p: F.struct(
        _next_fetch(F.col("polled_ms"), p["period_ms"], start_ms).alias("tick_ms"), p["source_id"].alias("source_id"))))
    found = documents.join(plans, "feed_url").withColumn("f", first)
    newest = F.max(F.struct("polled_ms", "poll_id", "f.source_id", "http_status", "body", "error")).alias("d")
    return found.groupBy("feed_url", F.col("f.tick_ms").alias("tick_ms")).agg(newest).select(
        "d.poll_id", "d.source_id", "tick_ms", "feed_url", "d.polled_ms", "d.http_status", "d.body", "d.error"
    )


def run_feed_source(spark: SparkSession, sources: DataFrame, documents: DataFrame, out: str, end_ms: int, start_ms: int = START_MS) -> None:
    """Append to ``out`` what the fetches up to ``end_ms`` receive, from where the last run stopped."""
    received = received_documents(sources, documents.select(*FEED_POLLS.fieldNames()), start_ms)

    def on_ticks(ticks: DataFrame, batch_id: int) -> None:
        first, last = ticks.agg(F.min("tick_ms"), F.max("tick_ms")).first()
        if first is not None:
            st.write_batch(received.filter(F.col("tick_ms").between(first, last)), f"{out}/fetched", batch_id)

    query = read_ticks(spark, start_ms, end_ms).writeStream.foreachBatch(on_ticks)
    query.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start().awaitTermination()


def feed_source_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """A week of fetches of the configured feeds: every document that a fetch receives anew."""
    out = new_work_dir(spark, "feed_source_stream")
    run_feed_source(spark, read_table(spark, data_dir, "feed_sources"), read_table(spark, data_dir, "feed_polls"), out, START_MS + WEEK_TICKS * TICK_MS)
    return st.read_batches(spark, f"{out}/fetched", FETCHED_SCHEMA).drop("batch")
