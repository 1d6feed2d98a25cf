"""The stream of fetched feed documents equals a fetch-by-fetch replay, also when it is stopped and restarted."""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict

from feedlens.plans import acquisition as ac
from feedlens.plans.fetching import feed_poll_schedule
from feedlens.sources.tables import read_table
from feedlens.streaming.batches import read_batches


def test_stream_continues_its_schedule(spark, small_dir, tmp_path):
    sources, polls = (read_table(spark, small_dir, t) for t in ("feed_sources", "feed_polls"))
    stored = defaultdict(list)
    for r in polls.select("feed_url", "polled_ms", "poll_id").collect():
        stored[r.feed_url].append((r.polled_ms, r.poll_id))
    for rows in stored.values():
        rows.sort()
    want, last = set(), {}
    fetches = feed_poll_schedule(spark, small_dir, ticks=ac.WEEK_TICKS).filter("fetch").select("tick_ms", "feed_url", "source_id")
    for tick, url, source in sorted(map(tuple, fetches.collect())):
        at = bisect_right(stored[url], (tick, float("inf")))
        if at and last.get(url) != at:
            last[url] = at
            want.add((stored[url][at - 1][1], source, tick))
    end = ac.START_MS + ac.WEEK_TICKS * ac.TICK_MS
    for stop in (ac.START_MS + 1000 * ac.TICK_MS, ac.START_MS + 1000 * ac.TICK_MS, end):
        ac.run_feed_source(spark, sources, polls, str(tmp_path), stop)
    got = [tuple(r) for r in read_batches(spark, f"{tmp_path}/fetched", ac.FETCHED_SCHEMA).select("poll_id", "source_id", "tick_ms").collect()]
    assert want and len(got) == len(set(got)) and set(got) == want
    assert {r.poll_id for r in ac.feed_source_stream(spark, small_dir).collect()} == {p for p, _, _ in want}
