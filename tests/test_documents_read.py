"""Cases of the document readers that real feeds and pages bring; all documents here are made up for the test."""

from __future__ import annotations

from pyspark.sql import functions as F

from feedlens.functions.dates import epoch_ms
from feedlens.functions.feedxml import read_feed
from feedlens.functions.htmldoc import read_page

RSS = """<rss version="2.0" xmlns:atom="http://www.w3.org/2005/Atom" xmlns:media="http://search.yahoo.com/mrss/">
<channel><atom:link href="http://a.example/self"/><title>Feed</title><link>http://a.example/</link>
<item><media:title>Picture</media:title><media:description>Of a cat</media:description>
<title>Entry</title><description>Text</description><link>http://a.example/1</link></item></channel></rss>"""

ATOM = """<feed xmlns="http://www.w3.org/2005/Atom" xmlns:html="http://www.w3.org/1999/xhtml">
<entry><id>1</id><content type="xhtml" src="http://a.example/1"/></entry>
<entry><id>2</id><content type="xhtml"><html:div>two</html:div></content>
<summary type="xhtml"><html:div>short <html:b>text</html:b></html:div></summary></entry></feed>"""


def test_elements_of_other_namespaces_are_not_taken_for_rss_ones():
    found = read_feed(RSS, None)
    assert (found["feed"]["title"], found["feed"]["link"]) == ("Feed", "http://a.example/")
    entry = found["entries"][0]
    assert (entry["title"], entry["description"]["value"]) == ("Entry", "Text")


def test_xhtml_content_belongs_to_its_own_entry_and_a_summary_is_text():
    first, second = read_feed(ATOM, None)["entries"]
    assert first["content"][0]["value"] == ""
    assert second["content"][0]["value"] == "<html:div>two</html:div>"
    assert second["description"]["value"] == "short text"


def test_xhtml_content_is_the_markup_between_its_own_tags():
    wrap = "<?xml version='1.0' encoding='iso-8859-1'?><feed xmlns='http://www.w3.org/2005/Atom'>{}</feed>"
    contents = ["<!-- note -->", "<b>ü</b> &amp; <i/>", "", " <content type='xhtml'>inner</content> ", "<![CDATA[<b>]]>x"]
    entries = "".join(f"<entry><summary><![CDATA[<content type='xhtml'>no</content>]]></summary><content a='>' type='xhtml'>{c}</content></entry>" for c in contents)
    found = read_feed("\ufeff\n" + wrap.format(entries), None)["entries"]
    assert [e["content"][0]["value"] for e in found] == [c.strip() for c in contents]


def test_two_digit_years(spark):
    row = spark.range(1).select(epoch_ms(F.lit("Sun, 01 Mar 26 12:00:00 GMT")), epoch_ms(F.lit("Sun, 01 Mar 2026 12:00:00 GMT"))).first()
    assert row[0] == row[1] is not None


def test_an_unclosed_head_ends_where_the_body_begins():
    page = read_page('<head><title>T</title><p>hello <a href="/x">there</a>')
    assert page == {"anchors": [{"href": "/x", "text": "there"}], "body_text": "hello there"}
    assert read_page("<head><title>T</title>hello")["body_text"] == "hello"
