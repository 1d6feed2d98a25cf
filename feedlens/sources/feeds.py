"""Feed ingestion: fetched feed documents (``feed_polls``) to typed entry rows and rejects.

One Arrow-batched stage reads each document (``feedlens.functions.feedxml``)
and returns, per poll, its status, its feed metadata and its entries as raw
text. Everything after that is Spark: the entries are exploded in document
order, dates become epoch milliseconds and lengths whole numbers with native
expressions, and the rows take the entry-stream schema of ``feed_items``.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.functions.dates import epoch_ms
from feedlens.functions.feedxml import read_feed
from feedlens.sources.slices import slices
from feedlens.sources.tables import CONTENT, LINK, PERSON

S = T.StringType()

RAW_ENCLOSURE = T.StructType([T.StructField("url", S), T.StructField("enclosure_type", S), T.StructField("length", S)])
RAW_ENTRY = T.StructType([
    T.StructField("uri", S), T.StructField("title", S),
    T.StructField("links", T.ArrayType(LINK)), T.StructField("content", T.ArrayType(CONTENT)),
    T.StructField("description", CONTENT), T.StructField("enclosures", T.ArrayType(RAW_ENCLOSURE)),
    T.StructField("published", S), T.StructField("published_alt", S), T.StructField("updated", S),
    T.StructField("authors", T.ArrayType(PERSON)), T.StructField("contributors", T.ArrayType(PERSON)),
])
RAW_FEED = T.StructType([T.StructField(n, S) for n in ("feed_type", "title", "description", "link")])
PARSED_POLL = T.StructType([
    T.StructField("poll_id", T.LongType()), T.StructField("feed_url", S), T.StructField("polled_ms", T.LongType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("status", S),
    T.StructField("feed", RAW_FEED), T.StructField("entries", T.ArrayType(RAW_ENTRY)),
])
_ARROW_SCHEMA = to_arrow_schema(PARSED_POLL)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for r in batch.to_pylist():
            doc = read_feed(r["body"], r["error"])
            rows.append({
                "poll_id": r["poll_id"], "feed_url": r["feed_url"], "polled_ms": r["polled_ms"],
                "http_status": r["http_status"], **doc,
            })
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW_SCHEMA)


def parse_polls(polls: DataFrame) -> DataFrame:
    """One row per poll: ``status`` ('parsed', 'fetch_error', 'malformed', 'not_a_feed'), feed and raw entries."""
    cols = polls.select("poll_id", "feed_url", "polled_ms", "http_status", "body", "error")
    return cols.mapInArrow(_read_batches, PARSED_POLL)


def _length(c):
    t = F.trim(c)
    return F.coalesce(F.when(t.rlike(r"^[+-]?\d+\z"), t.try_cast("long")), F.lit(0).cast("long"))


def typed_entries(parsed: DataFrame) -> DataFrame:
    """Entry rows in the entry-stream schema (``feed_items``), from parsed polls."""
    ok = parsed.filter(F.col("status") == "parsed")
    source = F.struct(
        F.col("feed.feed_type").alias("feed_type"), F.col("feed_url").alias("uri"),
        F.col("feed.title").alias("title"), F.col("feed.description").alias("description"),
        F.col("feed.link").alias("link"),
    )
    rows = ok.select("poll_id", "feed_url", "polled_ms", source.alias("source"), F.posexplode("entries").alias("position", "e"))
    enclosures = F.transform(
        "e.enclosures",
        lambda x: F.struct(x["url"].alias("url"), x["enclosure_type"].alias("enclosure_type"), _length(x["length"]).alias("length")),
    )
    return rows.select(
        "poll_id", "feed_url", "polled_ms", F.col("position").cast("int").alias("position"), "source",
        F.col("e.uri").alias("uri"), F.col("e.title").alias("title"),
        F.col("e.links").alias("links"), F.col("e.content").alias("content"),
        F.col("e.description").alias("description"), enclosures.alias("enclosures"),
        F.coalesce(epoch_ms("e.published"), epoch_ms("e.published_alt")).alias("published_ms"),
        epoch_ms("e.updated").alias("updated_ms"),
        F.col("e.authors").alias("authors"), F.col("e.contributors").alias("contributors"),
    )


def rejects(parsed: DataFrame) -> DataFrame:
    """Polls that failed to fetch or did not parse as a feed, with the reason."""
    return parsed.filter(F.col("status") != "parsed").select(
        "poll_id", "feed_url", "polled_ms", "http_status", F.col("status").alias("reason")
    )


def metadata(parsed: DataFrame) -> DataFrame:
    """Feed-level metadata per parsed poll; the polled URL is the feed's identity."""
    return parsed.filter(F.col("status") == "parsed").select(
        "poll_id", F.col("feed.feed_type").alias("feed_type"), F.col("feed_url").alias("uri"),
        F.col("feed.title").alias("title"), F.col("feed.description").alias("description"),
        F.col("feed.link").alias("link"),
    )
