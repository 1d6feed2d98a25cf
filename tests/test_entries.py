"""Feed marks, new entries and entry analytics against DuckDB statements and hand-made cases."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import duck, rows_of, same_rows
from feedlens.operators import marks as mk
from feedlens.plans import entries as plans
from feedlens.sources.tables import FEED_ITEMS

SQL_CASES = [
    ("feed_new_entries", plans.FEED_NEW_ENTRIES_SQL),
    ("feed_marks", plans.FEED_MARKS_SQL),
    ("feed_activity_hourly", plans.FEED_ACTIVITY_HOURLY_SQL),
    ("batch_replay", plans.BATCH_REPLAY_SQL),
    ("duplicate_entries_in_poll", plans.DUPLICATE_ENTRIES_IN_POLL_SQL),
    ("late_entry_drops", plans.LATE_ENTRY_DROPS_SQL),
    ("entry_edits", plans.ENTRY_EDITS_SQL),
    ("entry_upsert", plans.ENTRY_UPSERT_SQL),
    ("build_feed_urls", plans.BUILD_FEED_URLS_SQL),
    ("stale_feeds", plans.STALE_FEEDS_SQL),
    ("top_linked_hosts", plans.TOP_LINKED_HOSTS_SQL),
    ("author_activity", plans.AUTHOR_ACTIVITY_SQL),
    ("enclosure_bytes_by_type", plans.ENCLOSURE_BYTES_BY_TYPE_SQL),
    ("empty_after_cleaning", plans.EMPTY_AFTER_CLEANING_SQL),
    ("top_terms", plans.TOP_TERMS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_entry_jobs_match_sql(spark, name, sql, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of(getattr(plans, name)(spark, data_dir))
    want = duck(data_dir, ["feed_items", "feed_sources"]).sql(sql).fetchall()
    assert len(got) == len(want)
    assert same_rows(got, want)


def _item(feed, poll, polled, pos, uri, published, updated):
    return (poll, feed, polled, pos, None, uri, None, [], [], None, [], published, updated, [], [])


def test_mark_rule_hand_cases(spark):
    # Poll n happens at 4000 + 1000 n; a missing date becomes the poll time.
    rows = [
        _item("A", 1, 5000, 0, "a", 1000, 0),
        _item("A", 1, 5000, 1, "b", 900, 0),
        _item("A", 2, 6000, 0, "a", 1000, 0),
        _item("A", 2, 6000, 1, "c", 1000, 0),
        _item("A", 2, 6000, 2, "d", 950, 0),
        _item("A", 2, 6000, 3, "e", 1100, 0),
        _item("A", 2, 6000, 4, "b", 900, 1200),
        _item("A", 3, 7000, 0, "f", 1500, 1300),
        _item("A", 4, 8000, 0, "f", 1500, 1300),
        _item("B", 5, 5000, 0, "g", 1000, None),
        _item("B", 6, 6000, 0, "g", 1000, None),
    ]
    items = spark.createDataFrame(rows, FEED_ITEMS)
    judged, marks = mk.judged_entries(items)
    got = {(r.poll_id, r.uri): (r.mark_before_ms, r.passes) for r in judged.collect()}
    assert got == {
        (1, "a"): (None, True), (1, "b"): (None, True),
        (2, "a"): (1000, False), (2, "c"): (1000, False), (2, "d"): (1000, False),
        (2, "e"): (1000, True), (2, "b"): (1000, True),
        (3, "f"): (1200, True), (4, "f"): (1300, True),
        (5, "g"): (None, True), (6, "g"): (5000, True),
    }


def test_mark_scan_crosses_buckets(spark):
    # Polls an hour or more apart land in different buckets of the prefix scan.
    hour = 3_600_000
    rows = [_item("A", i, i * hour + 7, 0, f"u{i}", (10 - i) * 1000 if i % 2 else i * 5000, 0) for i in range(1, 9)]
    items = spark.createDataFrame(rows, FEED_ITEMS)
    _, marks = mk.judged_entries(items)
    got = {r.poll_id: r.mark_before_ms for r in marks.collect()}
    running, want = None, {}
    for i in range(1, 9):
        want[i] = running
        v = (10 - i) * 1000 if i % 2 else i * 5000
        running = v if running is None else max(running, v)
    assert got == want


def test_quantiles_within_rank_tolerance(spark, mid_dir):
    got = {r.feed_url: r for r in plans.feed_publish_lag_quantiles(spark, mid_dir).collect()}
    lags = duck(mid_dir, ["feed_items"]).sql("""
        WITH f AS (SELECT feed_url, uri, min(polled_ms) AS fs FROM feed_items WHERE uri IS NOT NULL GROUP BY ALL),
        p AS (SELECT f.feed_url, f.uri, f.fs, min(i.published_ms) AS pub FROM f JOIN feed_items i
              ON i.feed_url = f.feed_url AND i.uri = f.uri AND i.polled_ms = f.fs GROUP BY ALL)
        SELECT feed_url, list(fs - pub ORDER BY fs - pub) FROM p WHERE pub IS NOT NULL GROUP BY ALL
    """).fetchall()
    assert set(got) == {f for f, _ in lags}
    for feed, values in lags:
        n = len(values)
        assert got[feed].entries == n
        for q, col in ((0.5, "p50_ms"), (0.9, "p90_ms"), (0.99, "p99_ms")):
            v = getattr(got[feed], col)
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_distinct_authors_close_to_exact(spark, mid_dir):
    got = {r.feed_url: r for r in plans.distinct_authors_approx(spark, mid_dir).collect()}
    exact = dict(duck(mid_dir, ["feed_items"]).sql("""
        SELECT feed_url, count(DISTINCT a.a.name) FROM feed_items LEFT JOIN unnest(authors) AS a(a) ON true
        GROUP BY ALL""").fetchall())
    rows = dict(duck(mid_dir, ["feed_items"]).sql("SELECT feed_url, count(*) FROM feed_items GROUP BY ALL").fetchall())
    assert set(got) == set(exact)
    for feed, n in exact.items():
        assert got[feed].exact_rows == rows[feed]
        assert abs(got[feed].authors_approx - n) <= 0.05 * n


def test_new_entries_keep_columns(spark, small_dir):
    items = plans._items(spark, small_dir)
    out = mk.new_entries(items)
    assert set(items.columns) <= set(out.columns)
    assert out.filter(F.col("entry_date_ms").isNull()).count() == 0
