"""Jobs over the entry stream table ``feed_items``: marks, new entries and entry analytics.

``feed_items`` holds one row per entry listed by one poll of one feed; rows
equal in ``(poll_id, position)`` are copies. The ``*_SQL`` constants state the
results in DuckDB SQL over views named after the tables; the tests compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.functions.urls import host_or_empty
from feedlens.operators import marks as mk
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_stream, read_table
from feedlens.streaming import entry_table

HOUR_MS = 3_600_000
DAY_MS = 86_400_000
BATCH_MS = 60_000
DEFAULT_QUERY = "hate+OR+love"


def _items(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_items")


def feed_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries newer than their feed's mark from before the poll."""
    judged, _ = mk.judged_entries(_items(spark, data_dir))
    return judged.filter("passes").select(
        "poll_id", "position", "feed_url", "polled_ms", "entry_date_ms", "mark_before_ms"
    )


def feed_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each feed's mark before and after every poll, with listed and passing entries."""
    judged, _ = mk.judged_entries(_items(spark, data_dir))
    return judged.groupBy("feed_url", "poll_id", "polled_ms", "mark_before_ms").agg(
        F.greatest(F.col("mark_before_ms"), F.max("mark_value_ms")).alias("mark_after_ms"),
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("passes"), 1)).alias("passed"),
    ).select("feed_url", "poll_id", "polled_ms", "mark_before_ms", "mark_after_ms", "entries", "passed")


def _hourly(judged: DataFrame, width_ms: int, name: str) -> DataFrame:
    return judged.withColumn(name, F.floor(F.col("polled_ms") / width_ms) * width_ms)


def feed_activity_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed and hour: polls, listed entries and new entries."""
    judged, _ = mk.judged_entries(_items(spark, data_dir))
    return _hourly(judged, HOUR_MS, "hour_start_ms").groupBy("feed_url", "hour_start_ms").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.count(F.lit(1)).alias("listed"),
        F.count(F.when(F.col("passes"), 1)).alias("new_entries"),
    )


def batch_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entry stream replayed as 60-second batches of poll time, summarized per batch."""
    judged, _ = mk.judged_entries(_items(spark, data_dir))
    return _hourly(judged, BATCH_MS, "batch_start_ms").groupBy("batch_start_ms").agg(
        F.count_distinct("poll_id").alias("polls"),
        F.count_distinct("feed_url").alias("feeds"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("passes"), 1)).alias("new_rows"),
    )


def duplicate_entries_in_poll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries that one feed document lists more than once (same id, title, text and dates)."""
    d = mk.distinct_entries(_items(spark, data_dir))
    keys = ["poll_id", "feed_url", "uri", "title", F.col("description.value").alias("dv"), "published_ms", "updated_ms"]
    return (
        d.groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("copies"), F.min("position").alias("first_position"))
        .filter("copies >= 2")
        .select("poll_id", "first_position", "feed_url", "uri", "copies")
    )


def late_entry_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries dropped on their first appearance because they were late or tied with the mark."""
    judged, _ = mk.judged_entries(_items(spark, data_dir))
    named = judged.filter(F.col("uri").isNotNull())
    first = named.groupBy("feed_url", "uri").agg(F.min(F.struct("polled_ms", "poll_id")).alias("f"))
    first = first.select("feed_url", "uri", F.col("f.poll_id").alias("poll_id"))
    dropped = named.filter(~F.col("passes")).join(first, ["feed_url", "uri", "poll_id"])
    return dropped.select(
        "poll_id", "position", "feed_url", "uri", "entry_date_ms", "mark_before_ms",
        F.when(F.col("entry_date_ms") == F.col("mark_before_ms"), "tie").otherwise("late").alias("kind"),
    )


def entry_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose updated date changed across polls."""
    items = _items(spark, data_dir).filter(F.col("uri").isNotNull())
    upd = F.when(F.col("updated_ms").isNotNull() & (F.col("updated_ms") != 0), F.col("updated_ms"))
    return (
        items.groupBy("feed_url", "uri")
        .agg(
            F.count_distinct(upd).alias("versions"),
            F.min(upd).alias("first_updated_ms"),
            F.max(upd).alias("last_updated_ms"),
            F.min("polled_ms").alias("first_seen_ms"),
            F.max("polled_ms").alias("last_seen_ms"),
        )
        .filter("versions >= 2")
    )


def entry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The entries table keyed by (feed_url, uri): every micro-batch of polled rows is merged into it."""
    work = new_work_dir(spark, "entry_upsert")
    entry_table.merge_entries(spark, read_stream(spark, data_dir, "feed_items"), work)
    return entry_table.current_entries(spark, work).select(
        "feed_url", "uri", "v.title", "v.description_value", "v.published_ms", "v.updated_ms",
        "first_seen_ms", "last_seen_ms", "polls",
    )


def feed_urls(sources: DataFrame) -> DataFrame:
    """The URL polled for each configured feed search."""
    q = F.col("search_query")
    used = F.when(q.isNotNull() & (q != "") & ~q.startswith("-"), q).otherwise(F.lit(DEFAULT_QUERY))
    rank = Window.partitionBy("feed_url").orderBy("source_id")
    return (
        sources.select("source_id", used.alias("query_used"), "base_url")
        .withColumn("feed_url", F.concat("base_url", "query_used"))
        .withColumn("distinct_url_rank", F.row_number().over(rank))
        .select("source_id", "query_used", "feed_url", "distinct_url_rank")
    )


def build_feed_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed_urls(read_table(spark, data_dir, "feed_sources"))


def stale_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Configured feeds with no new entry in the last 24 hours of the data."""
    items = _items(spark, data_dir)
    judged, _ = mk.judged_entries(items)
    end_ms = items.agg(F.max("polled_ms")).first()[0]
    start = F.lit((end_ms or 0) - DAY_MS)
    per_feed = judged.groupBy("feed_url").agg(
        F.max(F.when(F.col("passes"), F.col("polled_ms"))).alias("last_new_ms"),
        F.count(F.when(F.col("passes") & (F.col("polled_ms") > start), 1)).alias("new_in_window"),
        F.count_distinct(F.when(F.col("polled_ms") > start, F.col("poll_id"))).alias("polls_in_window"),
    )
    feeds = build_feed_urls(spark, data_dir).select("feed_url").distinct()
    joined = feeds.join(per_feed, "feed_url", "left")
    return joined.filter(F.coalesce(F.col("new_in_window"), F.lit(0)) == 0).select(
        "feed_url", "last_new_ms", F.coalesce(F.col("polls_in_window"), F.lit(0)).alias("polls_in_window")
    )


def top_linked_hosts(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The hosts that most entries link to."""
    items = _items(spark, data_dir).filter(F.col("uri").isNotNull())
    links = items.select("feed_url", "uri", F.explode("links.href").alias("href"))
    hosts = links.select("feed_url", "uri", F.lower(host_or_empty("href")).alias("host")).filter(
        F.col("host").isNotNull()
    )
    counted = hosts.distinct().groupBy("host").agg(F.count(F.lit(1)).alias("entries"))
    top = counted.orderBy(F.desc("entries"), F.asc("host")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("entries"), F.asc("host"))).alias("rank"), "host", "entries"
    )


def _trimmed(c):
    return F.regexp_replace(c, r"^\s+|\s+\z", "")


def author_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author name: distinct entries and feeds, and the earliest publication."""
    items = _items(spark, data_dir).filter(F.col("uri").isNotNull())
    first_pub = items.groupBy("feed_url", "uri").agg(F.min("published_ms").alias("pub"))
    names = (
        items.select("feed_url", "uri", F.explode("authors.name").alias("name"))
        .filter(F.col("name").isNotNull())
        .select("feed_url", "uri", _trimmed(F.col("name")).alias("name"))
        .distinct()
    )
    return names.join(first_pub, ["feed_url", "uri"]).groupBy("name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("feed_url").alias("feeds"),
        F.min("pub").alias("first_published_ms"),
    )


def distinct_authors_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: rows, and an estimate of distinct author names (HyperLogLog++, 1% standard error)."""
    items = _items(spark, data_dir)
    rows = items.groupBy("feed_url").agg(F.count(F.lit(1)).alias("exact_rows"))
    names = items.select("feed_url", F.explode("authors.name").alias("name")).filter(F.col("name").isNotNull())
    approx = names.groupBy("feed_url").agg(F.approx_count_distinct("name", 0.01).alias("authors_approx"))
    return rows.join(approx, "feed_url", "left").select(
        "feed_url", "exact_rows", F.coalesce(F.col("authors_approx"), F.lit(0)).cast("bigint").alias("authors_approx")
    )


def enclosure_bytes_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attachment bytes per feed and media type, each attachment (feed, url) counted once."""
    items = _items(spark, data_dir)
    enc = items.select("feed_url", F.explode("enclosures").alias("e")).select("feed_url", "e.*")
    per_attachment = (
        enc.filter(F.col("url").isNotNull())
        .groupBy("feed_url", "url")
        .agg(F.max("enclosure_type").alias("t"), F.max("length").alias("length"))
        .withColumn("media_type", F.coalesce("t", F.lit("unknown")))
    )
    return per_attachment.groupBy("feed_url", "media_type").agg(
        F.count(F.lit(1)).alias("attachments"),
        F.sum("length").alias("total_bytes"),
        F.count(F.when(F.col("length") == 0, 1)).alias("zero_length"),
    )


def feed_publish_lag_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Per feed: approximate quantiles of the delay from publication to the first poll listing an entry."""
    items = _items(spark, data_dir).filter(F.col("uri").isNotNull())
    first = items.groupBy("feed_url", "uri").agg(
        F.min(F.struct("polled_ms", F.col("published_ms").isNull().alias("nopub"), "published_ms")).alias("f")
    )
    lags = first.filter(F.col("f.published_ms").isNotNull()).select(
        "feed_url", (F.col("f.polled_ms") - F.col("f.published_ms")).alias("lag_ms")
    )
    q = F.percentile_approx("lag_ms", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("feed_url").agg(F.count(F.lit(1)).alias("entries"), q.alias("q")).select(
        "feed_url", "entries",
        F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p90_ms"), F.col("q")[2].alias("p99_ms"),
    )


def described_entries(items: DataFrame) -> DataFrame:
    """Distinct entries with a description value, and their cleaned text."""
    d = mk.distinct_entries(items).filter(F.col("description.value").isNotNull())
    return d.withColumn("text", tx.normalize(F.col("description.value")))


def empty_after_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed: how many entry descriptions clean down to nothing."""
    e = described_entries(_items(spark, data_dir))
    return e.groupBy("feed_url").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count(F.when(F.col("text") == "", 1)).alias("empty"),
    ).withColumn("share_empty", F.col("empty") / F.col("entries"))


def top_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The terms held by most cleaned entry descriptions."""
    d = mk.distinct_entries(_items(spark, data_dir)).filter(F.col("description.value").isNotNull())
    terms = d.select("poll_id", "position", F.explode(F.array_distinct(tx.normalize_tokens(F.col("description.value")))).alias("term"))
    counted = terms.groupBy("term").agg(F.count(F.lit(1)).alias("entries"))
    top = counted.orderBy(F.desc("entries"), F.asc("term")).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(F.desc("entries"), F.asc("term"))).alias("rank"), "term", "entries"
    )


# ---------------------------------------------------------------------------
# DuckDB statements over views named after the tables.

_JUDGED_CTE = """
WITH d AS (
  SELECT * FROM feed_items QUALIFY row_number() OVER (PARTITION BY poll_id, position ORDER BY poll_id) = 1
), e AS (
  SELECT *, greatest(coalesce(published_ms, polled_ms), coalesce(updated_ms, polled_ms)) AS entry_date_ms,
         CASE WHEN coalesce(updated_ms, polled_ms) = 0 THEN coalesce(published_ms, polled_ms)
              ELSE coalesce(updated_ms, polled_ms) END AS mark_value_ms
  FROM d
), p AS (
  SELECT feed_url, poll_id, polled_ms, max(mark_value_ms) AS poll_mark, count(*) AS n FROM e GROUP BY ALL
), m AS (
  SELECT *, max(poll_mark) OVER (PARTITION BY feed_url ORDER BY polled_ms, poll_id
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark_before_ms
  FROM p
), j AS (
  SELECT e.*, m.mark_before_ms,
         (m.mark_before_ms IS NULL OR e.entry_date_ms > m.mark_before_ms) AS passes
  FROM e JOIN m USING (poll_id)
)
"""

FEED_NEW_ENTRIES_SQL = _JUDGED_CTE + """
SELECT poll_id, position, feed_url, polled_ms, entry_date_ms, mark_before_ms FROM j WHERE passes
"""

FEED_MARKS_SQL = _JUDGED_CTE + """
SELECT feed_url, poll_id, polled_ms, mark_before_ms,
       greatest(mark_before_ms, max(mark_value_ms)) AS mark_after_ms,
       count(*) AS entries, count(*) FILTER (WHERE passes) AS passed
FROM j GROUP BY feed_url, poll_id, polled_ms, mark_before_ms
"""

FEED_ACTIVITY_HOURLY_SQL = _JUDGED_CTE + """
SELECT feed_url, (polled_ms // 3600000) * 3600000 AS hour_start_ms, count(DISTINCT poll_id) AS polls,
       count(*) AS listed, count(*) FILTER (WHERE passes) AS new_entries
FROM j GROUP BY ALL
"""

BATCH_REPLAY_SQL = _JUDGED_CTE + """
SELECT (polled_ms // 60000) * 60000 AS batch_start_ms, count(DISTINCT poll_id) AS polls,
       count(DISTINCT feed_url) AS feeds, count(*) AS rows, count(*) FILTER (WHERE passes) AS new_rows
FROM j GROUP BY ALL
"""

DUPLICATE_ENTRIES_IN_POLL_SQL = """
WITH d AS (
  SELECT * FROM feed_items QUALIFY row_number() OVER (PARTITION BY poll_id, position ORDER BY poll_id) = 1
)
SELECT poll_id, min(position) AS first_position, feed_url, uri, count(*) AS copies
FROM d GROUP BY poll_id, feed_url, uri, title, description.value, published_ms, updated_ms
HAVING count(*) >= 2
"""

LATE_ENTRY_DROPS_SQL = _JUDGED_CTE + """
, f AS (
  SELECT feed_url, uri, arg_min(poll_id, (polled_ms, poll_id)) AS poll_id
  FROM j WHERE uri IS NOT NULL GROUP BY ALL
)
SELECT j.poll_id, j.position, j.feed_url, j.uri, j.entry_date_ms, j.mark_before_ms,
       CASE WHEN j.entry_date_ms = j.mark_before_ms THEN 'tie' ELSE 'late' END AS kind
FROM j JOIN f USING (feed_url, uri, poll_id) WHERE NOT j.passes
"""

ENTRY_EDITS_SQL = """
SELECT feed_url, uri,
       count(DISTINCT updated_ms) FILTER (WHERE updated_ms IS NOT NULL AND updated_ms <> 0) AS versions,
       min(updated_ms) FILTER (WHERE updated_ms IS NOT NULL AND updated_ms <> 0) AS first_updated_ms,
       max(updated_ms) FILTER (WHERE updated_ms IS NOT NULL AND updated_ms <> 0) AS last_updated_ms,
       min(polled_ms) AS first_seen_ms, max(polled_ms) AS last_seen_ms
FROM feed_items WHERE uri IS NOT NULL GROUP BY ALL HAVING versions >= 2
"""

ENTRY_UPSERT_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (
    PARTITION BY feed_url, uri
    ORDER BY coalesce(updated_ms, published_ms) DESC NULLS LAST, polled_ms DESC, poll_id DESC, position DESC) AS rn,
    min(polled_ms) OVER (PARTITION BY feed_url, uri) AS first_seen_ms,
    max(polled_ms) OVER (PARTITION BY feed_url, uri) AS last_seen_ms,
    count(DISTINCT poll_id) OVER (PARTITION BY feed_url, uri) AS polls
  FROM feed_items WHERE uri IS NOT NULL
)
SELECT feed_url, uri, title, description.value AS description_value, published_ms, updated_ms,
       first_seen_ms, last_seen_ms, polls
FROM r WHERE rn = 1
"""

BUILD_FEED_URLS_SQL = """
WITH q AS (
  SELECT source_id, base_url,
         CASE WHEN search_query IS NOT NULL AND search_query <> '' AND NOT starts_with(search_query, '-')
              THEN search_query ELSE 'hate+OR+love' END AS query_used
  FROM feed_sources
)
SELECT source_id, query_used, base_url || query_used AS feed_url,
       CAST(row_number() OVER (PARTITION BY base_url || query_used ORDER BY source_id) AS INTEGER) AS distinct_url_rank
FROM q
"""

STALE_FEEDS_SQL = _JUDGED_CTE + """
, w AS (SELECT max(polled_ms) - 86400000 AS start_ms FROM feed_items),
cfg AS (
  SELECT DISTINCT base_url || CASE WHEN search_query IS NOT NULL AND search_query <> ''
                                        AND NOT starts_with(search_query, '-')
                                   THEN search_query ELSE 'hate+OR+love' END AS feed_url
  FROM feed_sources
),
s AS (
  SELECT feed_url,
         max(polled_ms) FILTER (WHERE passes) AS last_new_ms,
         count(*) FILTER (WHERE passes AND polled_ms > (SELECT start_ms FROM w)) AS new_in_window,
         count(DISTINCT poll_id) FILTER (WHERE polled_ms > (SELECT start_ms FROM w)) AS polls_in_window
  FROM j GROUP BY feed_url
)
SELECT cfg.feed_url, s.last_new_ms, coalesce(s.polls_in_window, 0) AS polls_in_window
FROM cfg LEFT JOIN s USING (feed_url) WHERE coalesce(s.new_in_window, 0) = 0
"""

TOP_LINKED_HOSTS_SQL = """
WITH l AS (
  SELECT DISTINCT feed_url, uri, lower(regexp_extract(u.l.href, '://([^/:?#]*)', 1)) AS host
  FROM feed_items, unnest(links) AS u(l)
  WHERE uri IS NOT NULL AND contains(u.l.href, '://')
), c AS (SELECT host, count(*) AS entries FROM l GROUP BY host)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, host) AS INTEGER) AS rank, host, entries
FROM c ORDER BY entries DESC, host LIMIT 20
"""

AUTHOR_ACTIVITY_SQL = """
WITH n AS (
  SELECT DISTINCT feed_url, uri, regexp_replace(a.a.name, '^\\s+|\\s+$', '', 'g') AS name
  FROM feed_items, unnest(authors) AS a(a)
  WHERE uri IS NOT NULL AND a.a.name IS NOT NULL
), p AS (
  SELECT feed_url, uri, min(published_ms) AS pub FROM feed_items WHERE uri IS NOT NULL GROUP BY ALL
)
SELECT name, count(*) AS entries, count(DISTINCT feed_url) AS feeds, min(pub) AS first_published_ms
FROM n JOIN p USING (feed_url, uri) GROUP BY name
"""

ENCLOSURE_BYTES_BY_TYPE_SQL = """
WITH e AS (
  SELECT feed_url, x.e.url AS url, x.e.enclosure_type AS t, x.e.length AS length
  FROM feed_items, unnest(enclosures) AS x(e)
), a AS (
  SELECT feed_url, url, coalesce(max(t), 'unknown') AS media_type, max(length) AS length
  FROM e WHERE url IS NOT NULL GROUP BY feed_url, url
)
SELECT feed_url, media_type, count(*) AS attachments, sum(length) AS total_bytes,
       count(*) FILTER (WHERE length = 0) AS zero_length
FROM a GROUP BY ALL
"""

EMPTY_AFTER_CLEANING_SQL_TEMPLATE = """
WITH d AS (
  SELECT * FROM feed_items QUALIFY row_number() OVER (PARTITION BY poll_id, position ORDER BY poll_id) = 1
), t AS (SELECT feed_url, {clean} AS text FROM d WHERE description.value IS NOT NULL)
SELECT feed_url, count(*) AS entries, count(*) FILTER (WHERE text = '') AS empty,
       count(*) FILTER (WHERE text = '') / count(*) AS share_empty
FROM t GROUP BY feed_url
"""

TOP_TERMS_SQL_TEMPLATE = """
WITH d AS (
  SELECT * FROM feed_items QUALIFY row_number() OVER (PARTITION BY poll_id, position ORDER BY poll_id) = 1
), t AS (SELECT poll_id, position, {clean} AS text FROM d WHERE description.value IS NOT NULL),
w AS (SELECT DISTINCT poll_id, position, unnest(string_split(text, ' ')) AS term FROM t),
c AS (SELECT term, count(*) AS entries FROM w WHERE term <> '' GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, term) AS INTEGER) AS rank, term, entries
FROM c ORDER BY entries DESC, term LIMIT 20
"""


def _with_clean(template: str) -> str:
    from feedlens.plans.text import normalize_sql

    return template.format(clean=normalize_sql("description.value"))


EMPTY_AFTER_CLEANING_SQL = _with_clean(EMPTY_AFTER_CLEANING_SQL_TEMPLATE)
TOP_TERMS_SQL = _with_clean(TOP_TERMS_SQL_TEMPLATE)
