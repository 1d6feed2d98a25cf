"""Terms behind the scores, trends, model comparison, changed words and CSV import, against plain counts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from support import duck, rows_of, same_rows
from feedlens.ml import sentiment as ml
from feedlens.plans import insight, pages, sentiment
from feedlens.sources.posts import read_posts_csv

DAY = 86_400_000


@pytest.fixture(scope="module")
def scored(spark, small_dir):
    return sentiment.scored_new_entries(spark, small_dir).collect()


def test_drivers_add_up_to_the_log_odds(spark, small_dir, scored):
    got = insight.feed_sentiment_drivers(spark, small_dir).collect()
    intercept = ml.weights(ml.saved_model(spark, small_dir))[1]
    odds, pushes, terms = defaultdict(float), defaultdict(float), Counter()
    known = set(ml.vocabulary(ml.saved_model(spark, small_dir)))
    for r in scored:
        key = r.feed_url, r.polled_ms // DAY * DAY
        odds[key] += math.log(r.p_positive / (1 - r.p_positive)) - intercept
        terms.update((*key, t) for t in r.text.split(" ") if t in known)
    for r in got:
        pushes[r.feed_url, r.day_ms] += r.push
        assert 0 < r.entries <= r.occurrences
    assert {(r.feed_url, r.day_ms, r.term): r.occurrences for r in got} == terms
    assert all(pushes[k] == pytest.approx(v, abs=1e-6) for k, v in odds.items())


def test_vocabulary_coverage(spark, small_dir, scored):
    known = {r.term for r in sentiment.vocabulary(spark, small_dir).collect()}
    want = defaultdict(lambda: [0, 0, 0, 0])
    for r in scored:
        tokens = r.text.split()
        hits = sum(t in known for t in tokens)
        row = want[r.feed_url, r.polled_ms // DAY * DAY]
        for i, n in enumerate((1, len(tokens), hits, hits == 0)):
            row[i] += n
    got = insight.feed_vocabulary_coverage(spark, small_dir).collect()
    assert {(r.feed_url, r.day_ms): [r.scored, r.tokens, r.known_tokens, r.unread] for r in got} == want
    assert all(r.known_share == (r.known_tokens / r.tokens if r.tokens else None) for r in got)


def test_trending_terms(spark, mid_dir):
    got, want = rows_of(insight.trending_terms(spark, mid_dir)), duck(mid_dir, ["feed_items"]).execute(insight.TRENDING_TERMS_SQL).fetchall()
    assert got and same_rows(got, want)


def test_retraining_leaves_the_saved_model(spark, small_dir):
    before = ml.weights(ml.saved_model(spark, small_dir))
    rows = insight.retrain_impact(spark, small_dir).collect()
    assert ml.weights(ml.saved_model(spark, small_dir)) == before
    entries = Counter(r.feed_url for r in sentiment.entry_texts(spark, small_dir).collect())
    assert {r.feed_url: r.entries for r in rows} == entries
    assert len({r.reg_param for r in rows}) == 1 and rows[0].reg_param in sentiment.PENALTIES
    assert all(r.to_positive + r.to_negative <= r.entries and 0 <= r.mean_gap < 1 for r in rows)
    if rows[0].reg_param == ml.REG_PARAM:
        assert max(r.mean_gap for r in rows) < 0.001


def test_changed_words(spark):
    rows = [(1, "s", "u", 9, "a b b C", "b a c b b"), (2, "s", "u", 9, "x y", "y x"), (3, "s", "u", 9, "", "é"), (4, "s", "u", 9, "gone", "")]
    df = spark.createDataFrame(rows, "snap_id long, site_url string, url string, baseline_snap_id long, baseline_text string, text string")
    got = {(r.snap_id, r.word, r.count_before, r.count_after) for r in pages.changed_words(df).collect()}
    assert got == {(1, "b", 2, 3), (1, "C", 1, 0), (1, "c", 0, 1), (3, "é", 0, 1), (4, "gone", 1, 0)}


def test_change_words_add_up(spark, mid_dir):
    sums = pages.page_change_words(spark, mid_dir).groupBy("snap_id").agg(F.sum(F.col("count_after") - F.col("count_before")).alias("d"))
    sums = {r.snap_id: r.d for r in sums.collect()}
    texts = {r.snap_id: len((r.body_text or "").split(" ")) if r.body_text else 0 for r in pages.page_text(spark, mid_dir).collect()}
    changed = pages.page_changes(spark, mid_dir).filter("reason = 'changed'").collect()
    assert changed and all(sums.get(r.snap_id, 0) == texts[r.snap_id] - texts[r.baseline_snap_id] for r in changed)


def test_csv_fields_come_back_as_written(spark, tmp_path):
    # Made-up records, with columns in another order and one too many.
    (tmp_path / "a.csv").write_bytes(
        b'SentimentText,Sentiment,More,ItemID,SentimentSource\n'
        b'"a ""b"", c\r\nd\\",1.0,x,1, s \n,"",,2,\n" \rx\n\n",\t0,,3,"\\"\n'
    )
    (tmp_path / "b.csv").write_bytes("ItemID,Sentiment,SentimentSource,SentimentText\n4,1,é,#no comment\n,,,\n".encode())
    got = rows_of(read_posts_csv(spark, str(tmp_path / "a.csv"))) + rows_of(read_posts_csv(spark, str(tmp_path / "b.csv")))
    assert got == [
        ("1", "1.0", " s ", 'a "b", c\r\nd\\'), ("2", "", None, None), ("3", "\t0", "\\", " \rx\n\n"),
        ("4", "1", "é", "#no comment"), (None, None, None, None),
    ]


def test_one_sentiment_per_entry(spark, small_dir):
    got = sentiment.entry_sentiment(spark, small_dir).collect()
    want = duck(small_dir, ["feed_items"]).execute(
        "SELECT feed_url, uri, count(DISTINCT poll_id) FROM feed_items WHERE uri IS NOT NULL GROUP BY ALL").fetchall()
    polls = {(f, u): n for f, u, n in want}
    assert got and len({(r.feed_url, r.uri) for r in got}) == len(got)
    assert all(r.polls == polls[r.feed_url, r.uri] for r in got)
