"""Streams equal their batch jobs, across batchings and restarts; reports are well formed."""

from __future__ import annotations

import tempfile
import zlib
from collections import defaultdict
from datetime import datetime, timezone

from pyspark.sql import functions as F

from support import rows_of, same_rows
from feedlens.operators import marks as mk
from feedlens.plans import entries as entry_plans
from feedlens.plans import reports, streams
from feedlens.plans import sentiment as sentiment_plans
from feedlens.sources.tables import FEED_ITEMS, read_stream, read_table
from feedlens.streaming.feeds import by_poll, new_entries_of, parts_for, raised_polls, standing
from feedlens.streaming.reports import packed_lines, report_rows


def _keys(df):
    return sorted((r.poll_id, r.position) for r in df.select("poll_id", "position").collect())


def test_new_entries_stream_equals_batch(spark, mid_dir):
    got = streams.new_entries_to_table(spark, mid_dir)
    want = entry_plans.feed_new_entries(spark, mid_dir)
    assert _keys(got) == _keys(want)
    assert got.columns == FEED_ITEMS.fieldNames()


def test_stream_in_two_parts_with_restart_equals_batch(spark, mid_dir):
    items = read_table(spark, mid_dir, "feed_items")
    cut = items.agg(F.percentile_approx("polled_ms", 0.5)).first()[0]
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/in/feed_items.parquet"
    items.filter(F.col("polled_ms") <= cut).write.parquet(table)
    q = streams.new_entries_table(spark, read_stream(spark, f"{work}/in", "feed_items"), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    items.filter(F.col("polled_ms") > cut).write.mode("append").parquet(table)
    # The same checkpoint: the second start resumes with the marks of the first.
    q = streams.new_entries_table(spark, read_stream(spark, f"{work}/in", "feed_items"), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    got = spark.read.parquet(f"{work}/out")
    assert _keys(got) == _keys(mk.new_entries(items))
    # Running again from the same checkpoint finds nothing new and writes nothing twice.
    q = streams.new_entries_table(spark, read_stream(spark, f"{work}/in", "feed_items"), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    assert _keys(spark.read.parquet(f"{work}/out")) == _keys(got)


def test_redelivered_poll_is_ignored(spark, small_dir):
    items = read_table(spark, small_dir, "feed_items")
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/in/feed_items.parquet"
    items.write.parquet(table)
    q = streams.new_entries_table(spark, read_stream(spark, f"{work}/in", "feed_items"), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    items.limit(50).write.mode("append").parquet(table)
    q = streams.new_entries_table(spark, read_stream(spark, f"{work}/in", "feed_items"), f"{work}/ck", f"{work}/out")
    q.awaitTermination()
    assert _keys(spark.read.parquet(f"{work}/out")) == _keys(mk.new_entries(items))


def test_scoring_stream_equals_batch(spark, small_dir):
    got = rows_of(streams.score_feed_stream(spark, small_dir))
    want = rows_of(sentiment_plans.scored_new_entries(spark, small_dir))
    assert len(got) == len(want) and same_rows(got, want)


def test_report_sink_blocks(spark, small_dir):
    got = rows_of(streams.report_sink(spark, small_dir))
    want = rows_of(reports.report_blocks(spark, small_dir))
    assert got and same_rows(got, want)


def test_window_stream_equals_batch_counts(spark, small_dir):
    got = rows_of(streams.sentiment_window_stream(spark, small_dir).select(
        "feed_url", "window_start_ms", "scored", "positive", "negative"))
    s = sentiment_plans.scored_new_entries(spark, small_dir)
    want = rows_of(s.groupBy("feed_url", (F.floor(F.col("polled_ms") / 600000) * 600000).alias("w")).agg(
        F.count(F.lit(1)), F.count(F.when(F.col("prediction") > 0, 1)),
        F.count(F.lit(1)) - F.count(F.when(F.col("prediction") > 0, 1))))
    assert same_rows(got, want)


def test_resume_rows_match_the_rule(spark, small_dir):
    items = read_table(spark, small_dir, "feed_items")
    r = streams.restart_poll(items)
    got = sorted((x.poll_id, x.position) for x in streams.feed_stream_resume(spark, small_dir, r).collect())
    r_ms = items.filter(F.col("poll_id") == r).first().polled_ms
    first = (F.col("polled_ms") < r_ms) | ((F.col("polled_ms") == r_ms) & (F.col("poll_id") <= r))
    fresh = mk.new_entries(items.filter(first)).unionByName(mk.new_entries(items.filter(~first)))
    whole = mk.new_entries(items)
    want = sorted((x.poll_id, x.position) for x in fresh.join(whole, ["poll_id", "position"], "left_anti")
                  .select("poll_id", "position").distinct().collect())
    assert got == want


def test_report_blocks_and_lines(spark, small_dir):
    lines = {(r.poll_id, r.position): r.line for r in reports.report_lines(spark, small_dir).collect()}
    scored = sentiment_plans.scored_new_entries(spark, small_dir).collect()
    assert len(lines) == len(scored)
    for s in scored:
        assert lines[(s.poll_id, s.position)][11:] == s.text
    blocks = reports.report_blocks(spark, small_dir).collect()
    per = {}
    for b in blocks:
        per.setdefault(b.batch_start_ms, []).append(b)
    assert sum(len(v) - 5 for v in per.values()) == len(scored)


def test_watch_stream_equals_batch(spark, mid_dir):
    from feedlens.plans import pages as page_plans

    got = rows_of(streams.watch_sites_stream(spark, mid_dir))
    want = rows_of(page_plans.watch_sites_batch(spark, mid_dir))
    assert len(got) == len(want) and same_rows(got, want)


def test_watch_stream_in_two_parts_equals_batch(spark, mid_dir):
    from feedlens.plans import pages as page_plans
    from feedlens.streaming import pages as ps

    snaps = read_table(spark, mid_dir, "page_snapshots")
    crawl_start = snaps.groupBy("crawl_id").agg(F.min("polled_ms").alias("start"))
    cut = crawl_start.agg(F.percentile_approx("start", 0.5)).first()[0]
    tagged = snaps.join(crawl_start, "crawl_id").select(*snaps.columns, "start")
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/in/page_snapshots.parquet"
    settings = page_plans.site_settings(read_table(spark, mid_dir, "watched_sites"))
    tagged.filter(F.col("start") <= cut).drop("start").write.parquet(table)
    ps.run_watch_stream(spark, read_stream(spark, f"{work}/in", "page_snapshots"), settings, f"{work}/out").awaitTermination()
    tagged.filter(F.col("start") > cut).drop("start").write.mode("append").parquet(table)
    ps.run_watch_stream(spark, read_stream(spark, f"{work}/in", "page_snapshots"), settings, f"{work}/out").awaitTermination()
    got = rows_of(ps.emitted_pages(spark, f"{work}/out"))
    want = rows_of(page_plans.watch_sites_batch(spark, mid_dir))
    assert len(got) == len(want) and same_rows(got, want)


def _parts_by_time(df, time_col: str, parts: int):
    """Split rows into ``parts`` consecutive ranges of ``time_col`` (whole groups stay together)."""
    cuts = df.agg(F.percentile_approx(time_col, [i / parts for i in range(1, parts)])).first()[0]
    bounds = [None, *cuts, None]
    out = []
    for lo, hi in zip(bounds, bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(time_col) > lo)
        if hi is not None:
            cond = cond & (F.col(time_col) <= hi)
        out.append(df.filter(cond))
    return out


def test_entry_stream_over_many_batches_equals_batch(spark, mid_dir):
    items = read_table(spark, mid_dir, "feed_items")
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/in/feed_items.parquet"
    for part in _parts_by_time(items, "polled_ms", 8):
        part.coalesce(1).write.mode("append").parquet(table)
    source = read_stream(spark, f"{work}/in", "feed_items", max_files_per_trigger=1)
    streams.new_entries_table(spark, source, f"{work}/ck", f"{work}/out").awaitTermination()
    assert _keys(spark.read.parquet(f"{work}/out")) == _keys(mk.new_entries(items))
    # The whole input delivered again in one more file: every poll was seen, nothing passes twice.
    items.coalesce(1).write.mode("append").parquet(table)
    source = read_stream(spark, f"{work}/in", "feed_items", max_files_per_trigger=1)
    streams.new_entries_table(spark, source, f"{work}/ck", f"{work}/out").awaitTermination()
    assert _keys(spark.read.parquet(f"{work}/out")) == _keys(mk.new_entries(items))


def test_watch_stream_over_many_batches_equals_batch(spark, mid_dir):
    from feedlens.plans import pages as page_plans
    from feedlens.streaming import pages as ps

    snaps = read_table(spark, mid_dir, "page_snapshots")
    crawl_start = snaps.groupBy("crawl_id").agg(F.min("polled_ms").alias("start"))
    tagged = snaps.join(crawl_start, "crawl_id").select(*snaps.columns, "start")
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/in/page_snapshots.parquet"
    for part in _parts_by_time(tagged, "start", 8):
        part.drop("start").coalesce(1).write.mode("append").parquet(table)
    settings = page_plans.site_settings(read_table(spark, mid_dir, "watched_sites"))
    source = read_stream(spark, f"{work}/in", "page_snapshots", max_files_per_trigger=1)
    ps.run_watch_stream(spark, source, settings, f"{work}/out", report=True, console=False).awaitTermination()
    emitted = ps.emitted_pages(spark, f"{work}/out")
    got = rows_of(emitted)
    lines = defaultdict(list)
    for r in sorted(emitted.collect(), key=lambda r: (r.site_url, r.polled_ms, r.snap_id)):
        lines[r.polled_ms // 60_000 * 60_000].append(f"[{r.reason}] {r.url}")
    blocks = defaultdict(dict)
    for r in report_rows(spark, f"{work}/out/report").collect():
        blocks[r.batch_start_ms][r.line_no] = r.line
    assert blocks.keys() == lines.keys()
    for start, block in blocks.items():
        time = datetime.fromtimestamp(start / 1000, timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        want = ["", time, "---start-of-stream---", *lines[start], "---end-of-stream---", ""]
        assert [block[i] for i in range(len(block))] == want
    want = rows_of(page_plans.watch_sites_batch(spark, mid_dir))
    assert len(got) == len(want) and same_rows(got, want)


def test_entries_of_one_file_are_dealt_out_by_poll(spark):
    rows = spark.range(400, numPartitions=1).select(F.col("id") % 40, F.col("id")).toDF("poll_id", "position")
    entry, none = F.struct("poll_id", "position"), F.lit(None).cast("struct<poll_id: long>")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        dealt = by_poll(rows.select(entry.alias("entry"), none.alias("poll"))).select("entry.poll_id", F.spark_partition_id().alias("part")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert len({r.part for r in dealt}) > 1
    assert len({(r.poll_id, r.part) for r in dealt}) == 40


def test_a_batch_is_judged_where_it_lies(spark):
    # Entries and judgements made up for the test: poll 2 lists a place twice and one without a number, poll 3 was judged before.
    schema = "entry struct<poll_id: long, position: int, polled_ms: long, published_ms: long, updated_ms: long>, poll struct<poll_id: long, known: boolean, mark_before_ms: long>"
    listed = [(1, 0, 50, 10, None), (2, 0, 60, 70, 5), (2, 0, 60, 70, 5), (2, None, 60, 80, 5), (2, 1, 60, 20, 5), (3, 0, 70, 90, 90), (4, 0, 80, 90, 90)]
    judged = [(1, False, None), (2, False, 60), (3, True, 10)]
    rows = spark.createDataFrame([(e, None) for e in listed] + [(None, p) for p in judged], schema)
    batch = by_poll(rows, 20).persist()
    new = new_entries_of(batch)
    places = lambda df: {(r.poll_id, r.part) for r in df.select("poll_id", F.spark_partition_id().alias("part")).collect()}
    assert sorted((r.poll_id, str(r.position), r.entry_date_ms) for r in new.collect()) == [(1, "0", 50), (2, "0", 70), (2, "None", 80)]
    assert places(new) <= places(batch)
    batch.unpersist()


def test_entries_stay_in_place_when_no_poll_was_raised(spark, tmp_path):
    entries = spark.range(20).select(F.col("id").alias("poll_id"), F.col("id").alias("entry_date_ms"))
    kept = standing(entries, raised_polls(spark, str(tmp_path)))
    assert sorted(map(tuple, kept.collect())) == [(i, i) for i in range(20)]
    plan = kept._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan and "Aggregate" not in plan


def test_console_lines_travel_compressed_and_in_order(spark):
    lines = [f"[positive] words that many lines share {i}" for i in range(5000)] + [""]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(lines)], "n int, line string").orderBy("n")
    packed = [r.lines for r in packed_lines(df).collect()]
    assert "\n".join(zlib.decompress(p).decode() for p in packed).split("\n") == lines
    assert sum(map(len, packed)) < sum(map(len, lines)) / 3


def test_parts_of_a_backlog_do_not_grow_with_it(spark):
    rows = spark.range(1000).select(F.struct(F.col("id").alias("poll_id")).alias("entry"), F.lit(None).cast("struct<poll_id: long>").alias("poll"))
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert by_poll(rows, parts_for(1000)).rdd.getNumPartitions() <= usual
    for entries in (1_000_000, 20_000_000):
        parts = by_poll(rows, parts_for(entries)).rdd.getNumPartitions()
        assert parts > usual and entries / parts <= 50_000
