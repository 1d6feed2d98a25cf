"""Feed ingestion on hand-written RSS 2.0, RSS 1.0 and Atom documents, and laws over the tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

from feedlens.plans import feeds as plans
from feedlens.sources import feeds as fd
from feedlens.sources.tables import FEED_POLLS

# Made-up feed documents for the test: invented hosts, names and addresses. TRUNCATED and
# HTML_BROKEN are deliberately malformed, HTML_PAGE is an invented cookie page.
RSS2 = """
<?xml version="1.0" encoding="UTF-8"?>
<rss version="2.0" xmlns:dc="http://purl.org/dc/elements/1.1/" xmlns:content="http://purl.org/rss/1.0/modules/content/">
<channel><title> Chan &amp; co </title><link>http://f.example/</link><description>About</description>
<item><title><![CDATA[Hello <b>world</b>]]></title><link>http://f.example/1</link>
<guid isPermaLink="false">id-1</guid><description><![CDATA[<p>great &amp; day</p>]]></description>
<content:encoded><![CDATA[<p>full</p>]]></content:encoded>
<pubDate>Sun, 01 Mar 2026 12:00:00 EST</pubDate><dc:creator>Ann</dc:creator><author>a@f.example</author>
<enclosure url="http://f.example/a.mp3" type="audio/mpeg" length="123"/>
<enclosure url="http://f.example/b.mp3" type="audio/mpeg" length="many"/></item>
<item><guid>http://f.example/2</guid><pubDate>01 Mar 2026 12:00:00 +0100</pubDate></item>
<item><title>no dates</title><dc:date>2026-03-01T10:00:00Z</dc:date></item>
</channel></rss>"""

RSS1 = """<?xml version="1.0"?>
<rdf:RDF xmlns:rdf="http://www.w3.org/1999/02/22-rdf-syntax-ns#" xmlns="http://purl.org/rss/1.0/"
         xmlns:dc="http://purl.org/dc/elements/1.1/">
<channel rdf:about="http://r.example/"><title>R</title><link>http://r.example/</link><description>d</description></channel>
<item rdf:about="http://r.example/x"><title>X</title><link>http://r.example/x</link>
<description>text</description><dc:date>2026-03-01T10:00:00.250+02:00</dc:date><dc:creator>Bo</dc:creator></item>
</rdf:RDF>"""

ATOM = """<?xml version="1.0" encoding="utf-8"?>
<feed xmlns="http://www.w3.org/2005/Atom"><title>A</title><subtitle>sub</subtitle>
<link rel="self" href="http://a.example/self"/><link href="http://a.example/"/>
<entry><id>urn:1</id><title>T</title>
<link rel="alternate" href="http://a.example/1"/><link rel="replies" href="http://a.example/1/c" title="C"/>
<link rel="enclosure" href="http://a.example/v.mp4" type="video/mp4" length="77"/>
<published>2026-03-01T02:36:22Z</published><updated>2026-03-01T03:00:00+00:00</updated>
<author><name>Al</name><uri>http://al.example</uri><email>al@a.example</email></author>
<contributor><name>Cy</name></contributor>
<summary>plain</summary>
<content type="xhtml"><div xmlns="http://www.w3.org/1999/xhtml"><p>x &amp; <b>y</b></p></div></content>
</entry></feed>"""

EMPTY = '<?xml version="1.0"?><rss version="0.91"><channel><title>E</title></channel></rss>'
TRUNCATED = '<?xml version="1.0"?><rss version="2.0"><channel><title>E</title><item><title>x'
HTML_PAGE = "<!DOCTYPE html><html><body><p>Please enable cookies &amp; retry</p></body></html>"
HTML_BROKEN = "<html><body><p>one<br>two</body></html>"


def _polls(spark):
    rows = [
        (1, "http://f.example/q=a", 1000, 200, RSS2, None),
        (2, "http://r.example/q=b", 2000, 200, RSS1, None),
        (3, "http://a.example/q=c", 3000, 200, ATOM, None),
        (4, "http://e.example/q=d", 4000, 200, EMPTY, None),
        (5, "http://t.example/q=e", 5000, 200, TRUNCATED, None),
        (6, "http://h.example/q=f", 6000, 200, HTML_PAGE, None),
        (7, "http://h.example/q=f", 7000, 200, HTML_BROKEN, None),
        (8, "http://h.example/q=f", 8000, None, None, "timeout"),
        (9, "http://h.example/q=f", 9000, 503, "busy", "HTTP 503"),
    ]
    return spark.createDataFrame(rows, FEED_POLLS)


def test_statuses_and_rejects(spark):
    parsed = fd.parse_polls(_polls(spark))
    status = {r.poll_id: r.status for r in parsed.collect()}
    assert status == {1: "parsed", 2: "parsed", 3: "parsed", 4: "parsed", 5: "malformed",
                      6: "not_a_feed", 7: "malformed", 8: "fetch_error", 9: "fetch_error"}
    meta = {r.poll_id: r for r in fd.metadata(parsed).collect()}
    assert meta[1].feed_type == "rss_2.0" and meta[1].title == "Chan & co" and meta[1].uri == "http://f.example/q=a"
    assert meta[2].feed_type == "rss_1.0" and meta[3].feed_type == "atom_1.0" and meta[4].feed_type == "rss_0.91"
    assert meta[3].link == "http://a.example/" and meta[3].description == "sub"
    rejected = {r.poll_id for r in fd.rejects(parsed).collect()}
    assert rejected.isdisjoint(meta) and rejected | set(meta) == set(range(1, 10))


def test_entry_fields(spark):
    e = {(r.poll_id, r.position): r for r in fd.typed_entries(fd.parse_polls(_polls(spark))).collect()}
    assert sorted(e) == [(1, 0), (1, 1), (1, 2), (2, 0), (3, 0)]
    a = e[(1, 0)]
    assert a.uri == "id-1" and a.title == "Hello <b>world</b>"
    assert [tuple(x) for x in a.links] == [("http://f.example/1", "")]
    assert tuple(a.description) == ("text/html", None, "<p>great &amp; day</p>")
    assert [tuple(x) for x in a.content] == [("html", None, "<p>full</p>")]
    assert [tuple(x) for x in a.enclosures] == [("http://f.example/a.mp3", "audio/mpeg", 123),
                                                 ("http://f.example/b.mp3", "audio/mpeg", 0)]
    assert a.published_ms == 1772384400000 and a.updated_ms is None
    assert [tuple(x) for x in a.authors] == [("Ann", None, None), (None, None, "a@f.example")]
    b = e[(1, 1)]
    assert b.uri == "http://f.example/2" and [tuple(x) for x in b.links] == [("http://f.example/2", "")]
    assert b.description is None and b.published_ms == 1772362800000
    assert e[(1, 2)].published_ms == 1772359200000
    r1 = e[(2, 0)]
    assert r1.uri == "http://r.example/x" and r1.published_ms == 1772352000250
    assert [tuple(x) for x in r1.authors] == [("Bo", None, None)]
    at = e[(3, 0)]
    assert at.uri == "urn:1"
    assert [tuple(x) for x in at.links] == [("http://a.example/1", ""), ("http://a.example/1", None),
                                             ("http://a.example/1/c", "C"), ("http://a.example/v.mp4", None)]
    assert [tuple(x) for x in at.enclosures] == [("http://a.example/v.mp4", "video/mp4", 77)]
    assert at.published_ms == 1772332582000 and at.updated_ms == 1772334000000
    assert tuple(at.description) == ("text", None, "plain")
    assert tuple(at.content[0]) == (
        "xhtml", None, '<div xmlns="http://www.w3.org/1999/xhtml"><p>x &amp; <b>y</b></p></div>'
    )
    assert [tuple(x) for x in at.authors] == [("Al", "http://al.example", "al@a.example")]
    assert [tuple(x) for x in at.contributors] == [("Cy", None, None)]


def test_rejects_and_metadata_partition_polls(spark, mid_dir):
    meta = {r.poll_id for r in plans.feed_metadata(spark, mid_dir).collect()}
    rej = {r.poll_id for r in plans.feed_rejects(spark, mid_dir).collect()}
    polls = {r.poll_id for r in spark.read.parquet(f"{mid_dir}/feed_polls.parquet").collect()}
    assert meta.isdisjoint(rej) and meta | rej == polls


def test_ingest_writes_entry_schema(spark, mid_dir):
    entries = plans.ingest_feed_polls(spark, mid_dir)
    items = spark.read.parquet(f"{mid_dir}/feed_items.parquet")
    assert entries.columns == items.columns
    assert entries.filter(F.col("links").isNull() | F.col("authors").isNull()).count() == 0
    health = plans.feed_poll_health(spark, mid_dir).agg(F.sum("entries")).first()[0]
    assert health == entries.count()


def test_documents_are_parsed_a_few_at_a_time():
    """However many documents a batch holds, a worker has few of them as Python objects."""
    rows = [{"poll_id": i, "feed_url": "http://f.example/feed", "polled_ms": i, "http_status": 200, "body": RSS2, "error": None} for i in range(300)]
    found = list(fd._read_batches(iter([pa.RecordBatch.from_pylist(rows)])))
    assert max(b.num_rows for b in found) <= 128
    assert [i for b in found for i in b.column("poll_id").to_pylist()] == list(range(300))
