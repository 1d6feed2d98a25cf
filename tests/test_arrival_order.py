"""Streams give the batch result also when rows arrive late, split or twice."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from support import rows_of, same_rows
from feedlens.functions.text import normalize
from feedlens.ml import sentiment as ml
from feedlens.operators import marks as mk
from feedlens.plans import entries, pages, streams
from feedlens.sources import feeds as fd
from feedlens.sources.tables import FEED_ITEMS, PAGE_SNAPSHOTS, WATCHED_SITES, read_stream, read_table
from feedlens.streaming import entry_table
from feedlens.streaming import pages as ps
from feedlens.streaming.reports import report_rows


class Feed:
    """A folder that rows are added to, one file per micro-batch."""

    def __init__(self, spark, name):
        self.spark, self.name, self.work = spark, name, tempfile.mkdtemp(prefix="run-")

    def add(self, df):
        df.coalesce(1).write.mode("append").parquet(f"{self.work}/in/{self.name}.parquet")

    def stream(self):
        return read_stream(self.spark, f"{self.work}/in", self.name, max_files_per_trigger=1)


def _entry(poll_id, polled_ms, position, date_ms, uri="u", text="good day"):
    row = dict.fromkeys(FEED_ITEMS.fieldNames())
    row |= {"poll_id": poll_id, "feed_url": "f", "polled_ms": polled_ms, "position": position, "uri": uri, "title": f"t{poll_id}",
            "description": ("text", None, text), "published_ms": date_ms, "updated_ms": 0}
    return tuple(row.values())


def _items(spark, *rows):
    return spark.createDataFrame(list(rows), FEED_ITEMS)


def _keys(df):
    return sorted((r.poll_id, r.position) for r in df.select("poll_id", "position").collect())


def test_late_poll_is_judged_by_poll_time(spark):
    feed = Feed(spark, "feed_items")
    # Poll 3 arrives before poll 2: poll 2 passes by the mark of poll 1, and its entry of date 50 makes the one of date 40 old.
    feed.add(_items(spark, _entry(1, 1000, 0, 10)))
    feed.add(_items(spark, _entry(3, 3000, 0, 40), _entry(3, 3000, 1, 60)))
    feed.add(_items(spark, _entry(2, 2000, 0, 50), _entry(2, 2000, 1, 5)))
    streams.new_entries_table(spark, feed.stream(), f"{feed.work}/ck", f"{feed.work}/out").awaitTermination()
    assert _keys(streams.new_entries_in(spark, f"{feed.work}/ck", f"{feed.work}/out")) == [(1, 0), (2, 0), (3, 1)]


def test_shuffled_polls_give_the_batch_entries(spark, small_dir):
    items = read_table(spark, small_dir, "feed_items")
    feed = Feed(spark, "feed_items")
    for part in range(4):
        feed.add(items.filter(F.pmod(F.hash("poll_id"), F.lit(4)) == part))
    streams.new_entries_table(spark, feed.stream(), f"{feed.work}/ck", f"{feed.work}/out").awaitTermination()
    assert _keys(streams.new_entries_in(spark, f"{feed.work}/ck", f"{feed.work}/out")) == _keys(mk.new_entries(items))


def test_late_poll_takes_back_scored_rows(spark, small_dir):
    feed = Feed(spark, "feed_items")
    feed.add(_items(spark, _entry(3, 3000, 0, 40)))
    feed.add(_items(spark, _entry(2, 2000, 0, 50)))
    work = feed.work
    model = ml.saved_model(spark, small_dir)
    streams.scoring_stream(spark, feed.stream(), model, work).awaitTermination()
    changes = spark.read.parquet(f"{work}/scored").select("poll_id", "change").collect()
    assert sorted(map(tuple, changes)) == [(2, 1), (3, -1), (3, 1)]


def test_documents_to_scores_in_parts_equal_the_whole(spark, small_dir):
    polls = read_table(spark, small_dir, "feed_polls")
    feed, model = Feed(spark, "feed_polls"), ml.saved_model(spark, small_dir)
    for part in (2, 0, 1):
        feed.add(polls.filter(F.pmod("poll_id", F.lit(3)) == part))
        streams.score_documents(spark, feed.stream(), model, feed.work, console=False)  # the same checkpoints each time
    parsed = fd.parse_polls(polls)
    new = mk.new_entries(fd.typed_entries(parsed)).filter("description.value IS NOT NULL")
    want = ml.score(model, new.withColumn("text", normalize(F.col("description.value"))))
    columns = ["poll_id", "position", "uri", "text", "prediction", "p_positive"]
    got = rows_of(streams.scored_rows(spark, feed.work).select(*columns))
    assert got and same_rows(got, rows_of(want.select(*columns)))
    assert same_rows(rows_of(spark.read.parquet(f"{feed.work}/rejects")), rows_of(fd.rejects(parsed)))
    lines = report_rows(spark, f"{feed.work}/report").groupBy("batch_start_ms").count().collect()
    assert sum(r["count"] - 5 for r in lines) == len(got)
    printed = spark.read.text(f"{feed.work}/report/text").groupBy("batch").count().collect()
    assert sorted(map(tuple, printed)) == sorted(map(tuple, lines))


def test_entries_table_is_the_same_for_any_batches(spark, small_dir):
    items = read_table(spark, small_dir, "feed_items")
    feed = Feed(spark, "feed_items")
    for part in range(3):
        feed.add(items.filter(F.pmod(F.hash("position", "poll_id"), F.lit(3)) == part))
    feed.add(items.filter("position < 3"))  # delivered again
    entry_table.merge_entries(spark, feed.stream(), f"{feed.work}/state")
    got = entry_table.current_entries(spark, f"{feed.work}/state").select("feed_url", "uri", "v.title", "first_seen_ms", "last_seen_ms", "polls")
    want = entries.entry_upsert(spark, small_dir).select("feed_url", "uri", "title", "first_seen_ms", "last_seen_ms", "polls")
    assert same_rows(rows_of(got), rows_of(want))


def test_entries_table_counts_polls_once(spark):
    feed = Feed(spark, "feed_items")
    feed.add(_items(spark, _entry(2, 2000, 0, 20), _entry(2, 2000, 1, 20), _entry(2, 2000, 2, 20, uri=None)))
    feed.add(_items(spark, _entry(1, 1000, 0, 10), _entry(2, 2000, 0, 20)))
    entry_table.merge_entries(spark, feed.stream(), f"{feed.work}/state")
    got = entry_table.current_entries(spark, f"{feed.work}/state").select("uri", "v.title", "first_seen_ms", "last_seen_ms", "polls")
    assert rows_of(got) == [("u", "t2", 1000, 2000, 2)]


ROOT, CHILD = "http://s.example/", "http://s.example/a"


def _snap(snap_id, crawl_id, url, polled_ms, body):
    html = f"<html><body><p>{body}</p>" + ("<a href='/a'>a</a>" if url == ROOT else "") + "</body></html>"
    return (snap_id, crawl_id, ROOT, url, polled_ms, 200, html, None)


# Three made-up crawls of a site with one link; its pages expire after 30 minutes.
CRAWLS = [
    _snap(1, 1, ROOT, 0, "one two three"), _snap(2, 1, CHILD, 1000, "first text of the page"),
    _snap(3, 2, ROOT, 600_000, "one two three"), _snap(4, 2, CHILD, 601_000, "something else altogether"),
    _snap(5, 3, ROOT, 2_400_000, "one two three"), _snap(6, 3, CHILD, 2_401_000, "something else altogether"),
]


def _site(spark, minutes=None):
    row = dict.fromkeys(WATCHED_SITES.fieldNames()) | {"site_id": 1, "site_url": ROOT, "cache_minutes": minutes}
    return spark.createDataFrame([tuple(row.values())], WATCHED_SITES)


@pytest.mark.parametrize("batches", [[[0, 2, 4], [1, 3, 5]], [[4, 5], [2, 3], [0, 1]], [[1], [0, 5], [2, 3, 4]]])
def test_split_and_late_crawls_give_the_batch_pages(spark, batches):
    feed = Feed(spark, "page_snapshots")
    for batch in batches:
        feed.add(spark.createDataFrame([CRAWLS[i] for i in batch], PAGE_SNAPSHOTS))
    ps.run_watch_stream(spark, feed.stream(), pages.site_settings(_site(spark)), f"{feed.work}/out").awaitTermination()
    got = {r.snap_id: r.reason for r in ps.emitted_pages(spark, f"{feed.work}/out").collect()}
    assert got == {1: "new", 2: "new", 4: "changed", 5: "expired", 6: "expired"}
    whole = pages.watched_changes(spark.createDataFrame(CRAWLS, PAGE_SNAPSHOTS), _site(spark))
    assert got == {r.snap_id: r.reason for r in whole.collect()}


def test_restart_with_another_cache_time(spark):
    feed = Feed(spark, "page_snapshots")
    for batch, minutes in (([0, 1], 30), ([2, 3], 5)):
        feed.add(spark.createDataFrame([CRAWLS[i] for i in batch], PAGE_SNAPSHOTS))
        settings = pages.site_settings(_site(spark, minutes))
        ps.run_watch_stream(spark, feed.stream(), settings, f"{feed.work}/out").awaitTermination()
    got = {r.snap_id: r.reason for r in ps.emitted_pages(spark, f"{feed.work}/out").collect()}
    assert got == {1: "new", 2: "new", 3: "expired", 4: "expired"}
