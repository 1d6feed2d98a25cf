"""Verdicts on web addresses: rules, and trust and distrust over made-up links."""

from __future__ import annotations

import pytest

from feedlens.llm import links

RULES = [("block", "bad.test", "/"), ("allow", "good.test", "/"), ("allow", "bad.test", "/ok/"), ("block", "half.test", "/x")]
PAGES = "page_id long, url string, html string, host string, verdict string, pages long"


def _judged(spark, pages):
    df = spark.createDataFrame([(i, u, h, "clash", "clash", 0) for i, (u, h) in enumerate(pages)], PAGES)
    return {r["page_id"]: r for r in links.judged_urls(df, RULES).collect()}


def test_addresses_and_rules(spark):
    cases = {
        "http://BAD.test/a?b#c": ("bad.test", "/a", "bad.test/", "block"),
        "https://sub.bad.test/ok/1": ("sub.bad.test", "/ok/1", "bad.test/ok/", "allow"),
        "http://notbad.test/": ("notbad.test", "/", None, "allow"),
        "http://bad.test": ("bad.test", "", None, "block"),
        "x://half.test#/x": ("half.test", "", None, "allow"),
        "x://half.test/xy://z": ("half.test", "/xy://z", "half.test/x", "block"),
        "http://ÄB.test\n/q": ("Äb.test\n", "/q", None, "allow"),
        "no address": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [*((u, None) for u in cases), ("x://half.test/y", None)]
    got = _judged(spark, pages)
    assert len(got) == len(pages)
    for i, want in enumerate(cases.values()):
        assert (got[i]["host"], got[i]["path"], got[i]["rule"], got[i]["verdict"]) == want


def test_links_decide_where_no_rule_fits(spark):
    to = lambda *hosts: "".join(f"<a class=x HREF='https://{h}/p'>t</a>" for h in hosts) + "<a href=/own>o</a>"
    pages = [
        ("http://bad.test/", to("bad.test")), ("http://good.test/", to("liked.test")),
        ("http://farm.test/", to("bad.test")), ("http://feeder.test/", to("FARM.test")),
        ("http://liked.test/", None), ("http://alone.test/", to()), ("http://liked.test/2", to("unseen.test")),
    ]
    got = {r["url"]: r["verdict"] for r in _judged(spark, pages).values()}
    blocked = {u for u, v in got.items() if v == "block"}
    assert blocked == {"http://bad.test/", "http://farm.test/", "http://feeder.test/"}


def test_shares_equal_plain_pagerank(spark):
    hosts = [f"h{i}.test" for i in range(6)] + ["good.test", "bad.test"]
    edges = {(a, b) for i, a in enumerate(hosts) for j, b in enumerate(hosts) if a != b and (i * 5 + j * 3) % 7 < 2}
    pages = [(f"http://{a}/", "".join(f'<a href="//{b}">' for x, b in sorted(edges) if x == a)) for a in hosts]
    df = spark.createDataFrame([(i, *p, "", "", 0) for i, p in enumerate(pages)], PAGES)
    got = {r["host"]: r for r in links.host_standing(links.with_rule(df, RULES)).collect()}
    for column, seed, arcs in (("trust", "good.test", edges), ("distrust", "bad.test", {(b, a) for a, b in edges})):
        score = {h: float(h == seed) for h in hosts}
        for _ in range(links.ROUNDS):
            new = {h: (1 - links.FOLLOW) * (h == seed) for h in hosts}
            for h in hosts:
                out = [b for a, b in arcs if a == h] or [h]
                for b in out:
                    new[b] += links.FOLLOW * score[h] / len(out)
            score = new
        for h in hosts:
            assert got[h][column] == pytest.approx(score[h], abs=1e-12)
        assert sum(r[column] for r in got.values()) == pytest.approx(1)


def test_a_host_with_few_blocked_pages_stays(spark):
    got = _judged(spark, [("x://half.test/x", None), ("x://half.test/y", None), ("x://half.test/z", None)])
    assert [got[i]["verdict"] for i in range(3)] == ["block", "allow", "allow"]


def test_no_pages(spark):
    assert _judged(spark, []) == {}
