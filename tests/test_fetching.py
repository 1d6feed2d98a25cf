"""Fetching with an injected transport: failures become rows, crawls follow one hop."""

from __future__ import annotations

from feedlens.plans import fetching
from feedlens.sources.tables import FEED_SOURCES, WATCHED_SITES


def _transport(pages):
    def get(url, headers, connect_s, read_s):
        assert 0 < connect_s < 60 and 0 < read_s < 60
        if url not in pages:
            return None, None, "ConnectionError: unreachable"
        status, body = pages[url]
        return status, body, None if status == 200 else f"HTTP {status}"

    return get


def test_feed_polls_one_per_url(spark, tmp_path):
    # Made-up feed endpoints for the test.
    sources = spark.createDataFrame(
        [
            (1, "http://f.example/s?q=", "cats", [], 500, 500, 60),
            (2, "http://f.example/s?q=", "cats", [], None, None, None),
            (3, "http://g.example/s?q=", None, [{"name": "User-Agent", "value": "t"}], None, None, 0),
        ],
        FEED_SOURCES,
    )
    pages = {"http://f.example/s?q=cats": (200, "<rss version='2.0'><channel/></rss>"),
             "http://g.example/s?q=hate+OR+love": (503, "busy")}
    rows = {r.feed_url: r for r in fetching.poll_feeds(spark, sources, str(tmp_path / "polls"), _transport(pages)).collect()}
    assert set(rows) == set(pages)
    assert rows["http://f.example/s?q=cats"].error is None and rows["http://f.example/s?q=cats"].http_status == 200
    assert rows["http://g.example/s?q=hate+OR+love"].error == "HTTP 503"


def test_due_sources_follow_their_period(spark):
    sources = spark.createDataFrame(
        [(1, "http://a.example/?q=", "x", [], None, None, 60), (2, "http://b.example/?q=", "y", [], None, None, 300)],
        FEED_SOURCES,
    )
    due = {r.url for r in fetching.feed_requests(sources, due_at_ms=600_000).collect()}
    assert due == {"http://a.example/?q=x", "http://b.example/?q=y"}
    due = {r.url for r in fetching.feed_requests(sources, due_at_ms=660_000).collect()}
    assert due == {"http://a.example/?q=x"}


def test_crawl_one_hop(spark, tmp_path):
    # Made-up sites for the test.
    sites = spark.createDataFrame(
        [(1, "http://s.example/home", 1, None, None, None, []), (2, "http://t.example/", 0, None, None, None, []),
         (3, "http://down.example/", 1, None, None, None, [])],
        WATCHED_SITES,
    )
    pages = {
        "http://s.example/home": (200, "<a href='/a'>a</a><a href='/a'>a</a><a href='/gone'>g</a>"
                                       "<a href='http://x.example/'>x</a>"),
        "http://s.example/a": (200, "<p>a</p><a href='/deeper'>d</a>"),
        "http://s.example/gone": (404, "<p>missing</p>"),
        "http://t.example/": (200, "<a href='/b'>b</a>"),
    }
    rows = fetching.crawl_sites(spark, sites, str(tmp_path / "crawl"), _transport(pages)).collect()
    got = sorted((r.site_url, r.url, r.http_status, r.html is not None) for r in rows)
    assert got == [
        ("http://down.example/", "http://down.example/", None, False),
        ("http://s.example/home", "http://s.example/a", 200, True),
        ("http://s.example/home", "http://s.example/gone", 404, False),
        ("http://s.example/home", "http://s.example/home", 200, True),
        ("http://t.example/", "http://t.example/", 200, True),
    ]
    crawl = {r.crawl_id for r in rows if r.site_url == "http://s.example/home"}
    assert len(crawl) == 1


def test_scheduled_polls_run_on_the_stored_ticks(spark, tmp_path):
    # A made-up feed endpoint for the test.
    sources = spark.createDataFrame([(1, "http://f.example/s?q=", "cats", [], None, None, 60)], FEED_SOURCES)
    transport = _transport({"http://f.example/s?q=cats": (200, "<rss version='2.0'><channel/></rss>")})
    query = fetching.schedule_feed_polls(spark, sources, str(tmp_path / "polls"), str(tmp_path / "state"), "1 second", transport)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    rows = spark.read.parquet(str(tmp_path / "polls")).collect()
    assert rows and all(r.http_status == 200 for r in rows)
