"""Declared schemas of the tables the jobs read, and a reader for them.

Every table is a Parquet dataset ``<data_dir>/<name>.parquet``. Schemas are
declared here, never inferred, so that a drifted input fails at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
I = T.IntegerType()

HEADER = T.StructType([T.StructField("name", S), T.StructField("value", S)])
PERSON = T.StructType([T.StructField("name", S), T.StructField("uri", S), T.StructField("email", S)])
CONTENT = T.StructType([T.StructField("content_type", S), T.StructField("mode", S), T.StructField("value", S)])
LINK = T.StructType([T.StructField("href", S), T.StructField("title", S)])
ENCLOSURE = T.StructType([T.StructField("url", S), T.StructField("enclosure_type", S), T.StructField("length", L)])
FEED_SOURCE = T.StructType(
    [T.StructField(n, S) for n in ("feed_type", "uri", "title", "description", "link")]
)


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


FEED_SOURCES = _struct(
    ("source_id", L), ("base_url", S), ("search_query", S), ("request_headers", T.ArrayType(HEADER)),
    ("connect_timeout_ms", I), ("read_timeout_ms", I), ("poll_seconds", I),
)
WATCHED_SITES = _struct(
    ("site_id", L), ("site_url", S), ("max_depth", I), ("edit_threshold", T.DoubleType()),
    ("cache_minutes", I), ("poll_seconds", I), ("request_headers", T.ArrayType(HEADER)),
)
# The entry-stream schema: one row per entry listed by one poll of one feed.
FEED_ITEMS = _struct(
    ("poll_id", L), ("feed_url", S), ("polled_ms", L), ("position", I), ("source", FEED_SOURCE),
    ("uri", S), ("title", S), ("links", T.ArrayType(LINK)), ("content", T.ArrayType(CONTENT)),
    ("description", CONTENT), ("enclosures", T.ArrayType(ENCLOSURE)), ("published_ms", L),
    ("updated_ms", L), ("authors", T.ArrayType(PERSON)), ("contributors", T.ArrayType(PERSON)),
)
FEED_POLLS = _struct(
    ("poll_id", L), ("feed_url", S), ("polled_ms", L), ("http_status", I), ("body", S), ("error", S),
)
PAGE_SNAPSHOTS = _struct(
    ("snap_id", L), ("crawl_id", L), ("site_url", S), ("url", S), ("polled_ms", L),
    ("http_status", I), ("html", S), ("error", S),
)
LABELLED_POSTS = _struct(("item_id", S), ("sentiment", S), ("sentiment_source", S), ("sentiment_text", S))
LABELLED_ENTRIES = _struct(
    ("label_id", L), ("feed_url", S), ("uri", S), ("language", S), ("text", S), ("sentiment", I), ("published_ms", L), ("labelled_ms", L),
)
DOCUMENTS = _struct(("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L))
LABELS = _struct(("doc_id", L), ("quality", I), ("toxic", I))
CONVERSATIONS = _struct(("conv_id", L), ("turn", L), ("role", S), ("text", S))

SCHEMAS = {
    "feed_sources": FEED_SOURCES,
    "watched_sites": WATCHED_SITES,
    "feed_items": FEED_ITEMS,
    "feed_polls": FEED_POLLS,
    "page_snapshots": PAGE_SNAPSHOTS,
    "labelled_posts": LABELLED_POSTS,
    "labelled_entries": LABELLED_ENTRIES,
    "documents": DOCUMENTS,
    "labels": LABELS,
    "conversations": CONVERSATIONS,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream with its declared schema.

    The table may be one Parquet file or a folder of them; files added later
    are picked up by the next micro-batch.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # A one-letter character class makes the path a glob that matches exactly
    # this table, which lets the file source take a single file as well as a folder.
    return reader.parquet(f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet")
