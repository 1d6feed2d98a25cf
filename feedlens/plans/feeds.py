"""Feed ingestion jobs over fetched documents (``feed_polls``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.session import new_work_dir
from feedlens.sources import feeds as fd
from feedlens.sources.tables import FEED_ITEMS, read_table


def _parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.parse_polls(read_table(spark, data_dir, "feed_polls"))


def _entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.typed_entries(_parsed(spark, data_dir))


def feed_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every entry of every parsed document, in document order, with its id and title."""
    return _entries(spark, data_dir).select("poll_id", "position", "uri", "title")


def feed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.metadata(_parsed(spark, data_dir))


def feed_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each entry's links: the primary link first, then every listed link."""
    e = _entries(spark, data_dir)
    return e.select("poll_id", "position", F.posexplode("links").alias("link_index", "l")).select(
        "poll_id", "position", F.col("link_index").cast("int").alias("link_index"),
        F.col("l.href").alias("href"), F.col("l.title").alias("title"),
    )


def feed_content(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir).select("poll_id", "position", "description", "content")


def feed_enclosures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir).select("poll_id", "position", "enclosures")


def feed_people(spark: SparkSession, data_dir: str) -> DataFrame:
    return _entries(spark, data_dir).select("poll_id", "position", "authors", "contributors")


def feed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published and updated dates as epoch ms, and the same with the poll time for a missing date."""
    return _entries(spark, data_dir).select(
        "poll_id", "position", "published_ms", "updated_ms",
        F.coalesce("published_ms", "polled_ms").alias("published_or_poll_ms"),
        F.coalesce("updated_ms", "polled_ms").alias("updated_or_poll_ms"),
    )


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return fd.rejects(_parsed(spark, data_dir))


def ingest(spark: SparkSession, polls: DataFrame, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Parse polls once, write entries (entry-stream schema) and rejects to their own tables.

    The parsed polls are written first, which cuts the lineage: both tables
    are derived from that one parse even if a task is re-run.
    """
    parsed_dir, entries_dir, rejects_dir = f"{out_dir}/parsed", f"{out_dir}/entries", f"{out_dir}/rejects"
    fd.parse_polls(polls).write.mode("overwrite").parquet(parsed_dir)
    parsed = spark.read.schema(fd.PARSED_POLL).parquet(parsed_dir)
    entries = fd.typed_entries(parsed).select(*FEED_ITEMS.fieldNames())
    entries.write.mode("overwrite").parquet(entries_dir)
    fd.rejects(parsed).write.mode("overwrite").parquet(rejects_dir)
    return spark.read.schema(FEED_ITEMS).parquet(entries_dir), spark.read.parquet(rejects_dir)


def ingest_feed_polls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed entry rows of every parsed poll; failed or unparseable polls go to a rejects table."""
    entries, _ = ingest(spark, read_table(spark, data_dir, "feed_polls"), new_work_dir(spark, "ingest_feed_polls"))
    return entries


def feed_poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: polls, failures by reason, empty documents, entries and the polled time span."""
    parsed = _parsed(spark, data_dir)
    n = F.size("entries")
    agg = parsed.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("polls"),
        F.count(F.when(F.col("status") == "fetch_error", 1)).alias("fetch_errors"),
        F.count(F.when(F.col("status") == "malformed", 1)).alias("malformed"),
        F.count(F.when(F.col("status") == "not_a_feed", 1)).alias("not_a_feed"),
        F.count(F.when((F.col("status") == "parsed") & (n == 0), 1)).alias("empty"),
        F.sum(F.when(F.col("status") == "parsed", n).otherwise(0)).cast("long").alias("entries"),
        F.min("polled_ms").alias("first_poll_ms"),
        F.max("polled_ms").alias("last_poll_ms"),
    )
    return agg.withColumn(
        "failure_share", (F.col("fetch_errors") + F.col("malformed") + F.col("not_a_feed")) / F.col("polls")
    )
