"""Which web addresses to keep: listed rules first, then what the links between hosts say.

A rule allows or blocks a host with its subdomains, below a path. The longest rule
that fits an address decides. For all others the link graph does. Hosts that have half
or more of their pages allowed by rules are trusted, those with as many blocked are not.
Trust follows links; distrust goes against them, since who links to blocked hosts is
suspect. Both are personalised PageRank with shares that add up to one, and start in
proportion to pages. A host is blocked if its share of the distrust exceeds both its
share of the trust and ``limit`` times its share of all pages.

Links within a host do not count. A host without links to pass its share on keeps it.

Defined results: a null address, or one without ``://``, has an empty host and path
and is allowed unless a rule fits; null or broken markup has no links; each row counts
as a page, repeated ones too. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hot_keys import join_summary
from feedlens.session import work_root

ROUNDS = 8
FOLLOW = 0.85
LIMIT = 0.5
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINK = r"""(?i)\bhref\s*=\s*["']?\s*(?:[a-z][a-z0-9+.-]*:)?//([^/?#"'\s>]+)"""


def _lower(text: Column) -> Column:
    return F.translate(text, UPPER, UPPER.lower())


def with_rule(pages: DataFrame, rules: Sequence[tuple[str, str, str]]) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and its ``verdict``. A rule is ``(verdict, host, path)``; the list is short."""
    url, host, path = F.coalesce("url", F.lit("")), F.col("host"), F.col("path")
    found = pages.withColumns({"host": _lower(F.regexp_extract(url, ADDRESS, 1)), "path": F.regexp_extract(url, ADDRESS, 2)})
    rule = verdict = F.lit(None).cast("string")
    for decides, domain, below in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(below)
        rule, verdict = F.when(fits, domain + below).otherwise(rule), F.when(fits, decides).otherwise(verdict)
    return found.withColumns({"rule": rule, "verdict": verdict})


def host_links(pages: DataFrame) -> DataFrame:
    """``source``, ``target``, ``pages``: on how many pages one host links to another. ``pages`` has ``host`` and ``html``."""
    targets = F.array_distinct(F.transform(F.regexp_extract_all(F.coalesce("html", F.lit("")), F.lit(LINK), F.lit(1)), _lower))
    links = pages.filter("host != ''").select(F.col("host").alias("source"), F.explode(targets).alias("target"))
    return links.filter("source != target").groupBy("source", "target").agg(F.count("*").alias("pages"))


def _spread(seeds: DataFrame, links: DataFrame, rounds: int, follow: float) -> DataFrame:
    """PageRank from ``seeds`` (``kind``, ``host``, ``seed``) over ``links`` (``kind``, ``host``, ``target``, ``weight``)."""
    out = links.groupBy("kind", "host").agg(F.count("*").alias("n"), F.sum("weight").alias("all"))
    seeds = seeds.join(out, ["kind", "host"], "left").select("kind", "host", "seed", F.coalesce("n", F.lit(0)).alias("n"), "all").checkpoint()
    # In a fixed order of terms the sums, and so the verdicts, would not depend on the shuffle; decimals give that.
    exact = lambda c: c.cast("decimal(38,18)")
    now = seeds.select("kind", "host", "n", "all", F.col("seed").alias("score"))
    for _ in range(rounds):
        sent = join_summary(links, now, ["kind", "host"], "n", F.col("target")).select(
            "kind", F.col("target").alias("host"), exact(follow * F.col("score") * F.col("weight") / F.col("all")).alias("score")
        )
        kept = now.filter("n = 0").select("kind", "host", exact(follow * F.col("score")))
        begun = seeds.select("kind", "host", exact((1 - follow) * F.col("seed")), "n", "all")
        flows = sent.union(kept).select("*", F.lit(None).cast("long").alias("n"), F.lit(None).cast("long").alias("all")).union(begun)
        now = flows.groupBy("kind", "host").agg(
            F.max("n").alias("n"), F.max("all").alias("all"), F.sum("score").cast("double").alias("score")
        ).checkpoint()
    return now.select("kind", "host", "score")


def host_standing(judged: DataFrame, rounds: int = ROUNDS, follow: float = FOLLOW) -> DataFrame:
    """``host``, ``pages``, ``trust``, ``distrust``, ``size``: each host's pages and its shares. ``judged`` comes from ``with_rule``."""
    work_root(judged.sparkSession)
    links = host_links(judged).checkpoint()
    hosts = judged.filter("host != ''").groupBy("host").agg(
        F.count("*").alias("pages"), F.count_if(F.col("verdict") == "allow").alias("allow"),
        F.count_if(F.col("verdict") == "block").alias("block"),
    )
    linked = links.select(F.explode(F.array("source", "target")).alias("host")).distinct()
    hosts = hosts.join(linked, "host", "full").na.fill(0)
    hosts = hosts.withColumns({c: F.when(2 * F.col(c) >= F.col("pages"), F.col("pages")).otherwise(0) for c in ("allow", "block")}).checkpoint()
    total = hosts.agg(*(F.sum(c).alias(c) for c in ("pages", "allow", "block"))).first()
    share = lambda c: F.col(c) / F.lit(float(total[c] or 1))
    seeds = hosts.select("host", F.explode(F.create_map(F.lit("allow"), share("allow"), F.lit("block"), share("block"))).alias("kind", "seed"))
    both = links.select(F.lit("allow").alias("kind"), F.col("source").alias("host"), "target", F.col("pages").alias("weight")).union(
        links.select(F.lit("block"), "target", "source", "pages")
    )
    scores = _spread(seeds, both, rounds, follow).groupBy("host").agg(
        F.sum(F.when(F.col("kind") == "allow", F.col("score"))).alias("trust"),
        F.sum(F.when(F.col("kind") == "block", F.col("score"))).alias("distrust"),
    )
    return hosts.select("host", "pages", share("pages").alias("size")).join(scores, "host")


def judged_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], limit: float = LIMIT) -> DataFrame:
    """``pages`` (``url``, ``html`` and others) without ``html``, with ``host``, ``path``, ``rule`` and ``verdict``."""
    judged = with_rule(pages, rules)
    standing = host_standing(judged).checkpoint()
    blocked = F.col("distrust") > F.greatest(F.col("trust"), limit * F.col("size"))
    hosts = standing.select("host", "pages", blocked.alias("_blocked"))
    short = judged.drop("html")
    found = join_summary(short, hosts.withColumnRenamed("pages", "_pages"), ["host"], "_pages", F.xxhash64(*short.columns))
    method = F.when(F.col("_blocked"), "block").otherwise("allow")
    return found.withColumn("verdict", F.coalesce("verdict", method)).drop("_blocked", "_pages")
