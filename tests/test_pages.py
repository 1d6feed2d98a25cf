"""Pages: HTML reading, link resolution and scope, the one-hop crawl, baselines and change detection."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedlens.functions.htmldoc import read_page
from feedlens.functions.urls import resolve_link
from feedlens.operators import baselines as bl
from feedlens.operators import crawl as cr
from feedlens.plans import pages as plans

# An invented site; the pages below are made up for the test.
SITE = "http://example.com:8080/blog"
RESOLVE_CASES = [
    ("https://example.com/a", "https://example.com/a", "followed"),
    ("http://www.example.com/a", "http://www.example.com/a", "other_host"),
    ("/", SITE, "self"),
    ("///", SITE, "self"),
    ("   ", SITE, "self"),
    ("/about", "http://example.com:8080/about", "followed"),
    ("/about#", "http://example.com:8080/about", "followed"),
    ("/about?#", "http://example.com:8080/about?", "followed"),
    ("/about#team", "http://example.com:8080/about#team", "followed"),
    ("post.html", "http://example.com:8080/blog/post.html", "followed"),
    ("../x", "http://example.com:8080/blog/../x", "followed"),
    ("//cdn.example.net/x", "http://example.com:8080//cdn.example.net/x", "followed"),
    ("mailto:a@example.com", "http://example.com:8080/blog/mailto:a@example.com", "followed"),
    ("#", "http://example.com:8080/blog/", "followed"),
    ("", "http://example.com:8080/blog/", "followed"),
    ("http://", "http:///http://", "followed"),
]


def test_link_resolution_and_scope(spark):
    df = spark.createDataFrame([(SITE, h) for h, _, _ in RESOLVE_CASES], "site_url string, href string")
    out = df.select(resolve_link(F.col("site_url"), F.col("href")).alias("r"), "site_url").select(
        "r", cr.scope_reason(F.col("site_url"), F.col("r")).alias("reason")
    ).collect()
    for (href, want, reason), row in zip(RESOLVE_CASES[:-1], out):
        assert row.r == want, href
        assert row.reason == reason, href


def test_bad_url_is_not_followed(spark):
    df = spark.createDataFrame([("http://a.example/", "https://")], "s string, r string")
    assert df.select(cr.scope_reason(F.col("s"), F.col("r"))).first()[0] == "bad_url"


def test_page_reading():
    # A made-up page with the awkward markup real pages carry.
    html = (
        "<html><head><title>T</title><script>var x='</p><a href=q>no</a>';</script><style>p{}</style></head>"
        "<body><!-- <a href='c'>comment</a> --><p>one<b>two</p><div>three&amp;four&nbsp;five</div>"
        "<a href='/a?x=1&amp;y=2'> first\n link </a><a href='i.png'><img src='i.png'></a>"
        "<a>no href</a><a href=''>empty href</a><a href='/a?x=1&amp;y=2'> first link</a>"
        "<ul><li>six</li><li>seven</li></ul>eight<br>nine</body></html>"
    )
    page = read_page(html)
    assert page["body_text"] == "onetwo three&four five first link no hrefempty href first link six seven eight nine"
    assert page["anchors"] == [
        {"href": "/a?x=1&y=2", "text": "first link"},
        {"href": "", "text": "empty href"},
        {"href": "/a?x=1&y=2", "text": "first link"},
    ]
    assert read_page("<p> </p>")["body_text"] == ""
    assert read_page(None) is None


def test_one_hop_crawl(spark):
    snaps = spark.createDataFrame(
        [
            (1, 10, "http://s.example/r", "http://s.example/r", 1000, 200,
             "<a href='/a'>a</a><a href='/a'>a again</a><a href='/b'>b</a><a href='/c'>c</a>"
             "<a href='http://o.example/x'>o</a><a href='/'>self</a>", None),
            (2, 10, "http://s.example/r", "http://s.example/a", 1001, 200, "<a href='/deep'>d</a>", None),
            (3, 10, "http://s.example/r", "http://s.example/b", 1002, 404, None, "HTTP 404"),
            (4, 10, "http://s.example/r", "http://s.example/deep", 1003, 200, "<p>x</p>", None),
            (5, 11, "http://s.example/r", "http://s.example/r", 2000, None, None, "timeout"),
            (6, 11, "http://s.example/r", "http://s.example/a", 2001, 200, "<p>y</p>", None),
        ],
        "snap_id long, crawl_id long, site_url string, url string, polled_ms long, http_status int, html string, error string",
    )
    read = plans.pg.read_pages(snaps)
    links = cr.root_links(snaps, read)
    got = sorted((r.crawl_id, r.url, r.depth, r.snap_id) for r in cr.one_hop(snaps, links).collect())
    assert got == [(10, "http://s.example/a", 1, 2), (10, "http://s.example/r", 0, 1)]
    targets = sorted((r.crawl_id, r.target_url) for r in cr.followed_targets(links).collect())
    assert targets == [(10, "http://s.example/a"), (10, "http://s.example/b"), (10, "http://s.example/c")]


MINUTE = 60_000


def _snaps(spark, rows):
    return spark.createDataFrame(
        [(sid, "s", url, m * MINUTE, text, bl.DEFAULT_TTL_MS, bl.DEFAULT_THRESHOLD) for sid, url, m, text in rows],
        "snap_id long, site_url string, url string, polled_ms long, text string, ttl_ms long, threshold double",
    )


def test_change_detection_hand_cases(spark):
    rows = [
        (1, "u", 0, "aaaaaaaaaa"), (2, "u", 1, "aaaaaaaaaa"), (3, "u", 2, "aaaaaaaabb"),
        (4, "u", 3, "aaaaaaabbb"), (5, "u", 4, "aaaaaaabbb"), (6, "u", 30, "aaaaaaaaaa"),
        (7, "u", 31, "aaaaaaaaaa"), (8, "u", 32, "aaaaaaaaaa"),
        (9, "v", 0, ""), (10, "v", 1, ""),
    ]
    a = bl.periods(_snaps(spark, rows))
    got = {r.snap_id: (r.reason, None if r.ratio is None else round(r.ratio, 4)) for r in bl.changes(a).collect()}
    assert got == {1: ("new", None), 4: ("changed", 0.15), 5: ("changed", 0.15), 7: ("expired", None), 9: ("new", None)}
    periods = {r.baseline_snap_id: (r.covered, r.last_ms) for r in bl.baseline_periods(a).collect()}
    assert periods == {1: (6, 30 * MINUTE), 7: (2, 32 * MINUTE), 9: (2, MINUTE)}


def test_out_of_order_rows_are_placed_by_time(spark):
    rows = [(3, "u", 40, "b"), (1, "u", 0, "a"), (2, "u", 20, "a")]
    got = {r.snap_id: r.reason for r in bl.changes(bl.periods(_snaps(spark, rows))).collect()}
    assert got == {1: "new", 3: "expired"}


def _lev(a: str, b: str) -> int:
    i = 0
    while i < min(len(a), len(b)) and a[i] == b[i]:
        i += 1
    a, b = a[i:], b[i:]
    j = 0
    while j < min(len(a), len(b)) and a[-1 - j] == b[-1 - j]:
        j += 1
    a, b = a[: len(a) - j], b[: len(b) - j]
    prev = list(range(len(b) + 1))
    for x, ca in enumerate(a, 1):
        cur = [x]
        for y, cb in enumerate(b, 1):
            cur.append(min(prev[y] + 1, cur[y - 1] + 1, prev[y - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _sequential(snaps, ttl=bl.DEFAULT_TTL_MS, thr=bl.DEFAULT_THRESHOLD):
    """The change rule walked one snapshot at a time, per page."""
    by_key = {}
    for s in snaps:
        by_key.setdefault((s["site_url"], s["url"]), []).append(s)
    out = {}
    for rows in by_key.values():
        base = None
        for s in sorted(rows, key=lambda r: (r["polled_ms"], r["snap_id"])):
            if base is None or s["polled_ms"] > base["polled_ms"] + ttl:
                out[s["snap_id"]] = ("new" if base is None else "expired", None)
                base = s
                continue
            total = len(base["text"]) + len(s["text"])
            if total and _lev(base["text"], s["text"]) / total > thr:
                out[s["snap_id"]] = ("changed", round(_lev(base["text"], s["text"]) / total, 9))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_changes_match_sequential_walk(spark, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    texts = plans._texts(spark, data_dir).select("snap_id", "site_url", "url", "polled_ms", "text").collect()
    want = _sequential([r.asDict() for r in texts])
    got = {r.snap_id: (r.reason, None if r.ratio is None else round(r.ratio, 9))
           for r in plans.page_changes(spark, data_dir).collect()}
    assert got == want


def test_change_ratio_matches_brute_force(spark, mid_dir):
    texts = {r.snap_id: r.text for r in plans._texts(spark, mid_dir).select("snap_id", "text").collect()}
    for r in plans.page_change_ratio(spark, mid_dir).collect():
        a, b = texts[r.prev_snap_id], texts[r.snap_id]
        assert r.distance == _lev(a, b)
        assert r.ratio == (r.distance / (len(a) + len(b)) if a or b else None)


def test_state_merge_law(spark, mid_dir):
    state = plans.page_state_merge(spark, mid_dir).collect()
    bases = plans.page_baselines(spark, mid_dir).collect()
    last = {}
    for b in bases:
        k = (b.site_url, b.url)
        if k not in last or b.baseline_ms > last[k].baseline_ms:
            last[k] = b
    assert {(s.site_url, s.url): s.baseline_snap_id for s in state} == {k: v.baseline_snap_id for k, v in last.items()}
    changes = plans.page_changes(spark, mid_dir).count()
    assert sum(s.emitted for s in state) == changes


def test_state_merge_any_batch_order_equals_whole_table(spark, mid_dir):
    import random
    import tempfile

    from feedlens.sources.tables import read_stream, read_table
    from feedlens.streaming import pages as ps
    from support import rows_of, same_rows

    snaps = read_table(spark, mid_dir, "page_snapshots")
    crawls = sorted(r.crawl_id for r in snaps.select("crawl_id").distinct().collect())
    random.Random(5).shuffle(crawls)
    groups = [crawls[i::6] for i in range(6)]
    work = tempfile.mkdtemp(prefix="run-")
    table = f"{work}/in/page_snapshots.parquet"
    # Crawls arrive in shuffled order, six files, one per micro-batch; the first file is delivered twice.
    for g in [*groups, groups[0]]:
        snaps.filter(F.col("crawl_id").isin(g)).coalesce(1).write.mode("append").parquet(table)
    source = read_stream(spark, f"{work}/in", "page_snapshots", max_files_per_trigger=1)
    ps.run_page_table_stream(spark, source, f"{work}/state").awaitTermination()
    got = rows_of(ps.current_pages(spark, f"{work}/state"))
    want = rows_of(plans.page_state_merge(spark, mid_dir))
    assert len(got) == len(want) and same_rows(got, want)


def test_page_texts_are_not_collected_for_joins(spark, small_dir):
    """Small as the table is here, texts are joined by sorting and not by a broadcast through the driver."""
    plan = plans.page_change_ratio(spark, small_dir)._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [sid#" in plan and "SortMergeJoin [prev#" in plan
