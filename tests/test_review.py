"""Label queue, searched terms, sentiment shifts, languages and walk-forward evaluation, against plain versions."""

from __future__ import annotations

from collections import Counter, defaultdict

import duckdb
import pytest
from pyspark.sql import functions as F

from support import rows_of, same_rows
from feedlens.ml import sentiment as ml
from feedlens.plans import review, sentiment
from feedlens.functions.text import normalize
from feedlens.sources.tables import read_table

DAY = 86_400_000


@pytest.fixture(scope="module")
def labelled(spark, small_dir):
    """The labelled entries with their cleaned texts and the saved model's predictions."""
    rows = read_table(spark, small_dir, "labelled_entries").withColumn("raw", F.col("text")).withColumn("text", normalize("text"))
    return ml.score(ml.saved_model(spark, small_dir), rows.filter("text IS NOT NULL")).collect()


def test_queue_holds_the_least_certain_entries(spark, small_dir):
    got = defaultdict(list)
    for r in review.label_queue(spark, small_dir).orderBy("feed_url", "rank").collect():
        got[r.feed_url].append((r.uri, r.text, r.p_positive))
    done = {(r.feed_url, r.uri) for r in read_table(spark, small_dir, "labelled_entries").collect()}
    best = defaultdict(dict)
    for r in sentiment.entry_sentiment(spark, small_dir).collect():
        if r.text and (r.feed_url, r.uri) not in done:
            best[r.feed_url][r.text] = min(best[r.feed_url].get(r.text, (r.uri, r.text, r.p_positive)), (r.uri, r.text, r.p_positive))
    want = {f: sorted(rows.values(), key=lambda x: (abs(x[2] - 0.5), x[0].encode()))[:20] for f, rows in best.items()}
    assert got == want and got


def test_searched_terms_match_whole_words(spark, small_dir):
    got = {(r.feed_url, r.term): (r.entries, r.positive, r.feed_entries) for r in review.search_term_sentiment(spark, small_dir).collect()}
    scored = defaultdict(list)
    for r in sentiment.scored_new_entries(spark, small_dir).collect():
        scored[r.feed_url].append((f" {r.text} ", r.sentiment == "positive"))
    assert any(n for n, _, _ in got.values())
    for (feed, term), counts in got.items():
        held = [up for text, up in scored[feed] if f" {term} " in text]
        assert counts == (len(held), sum(held), len(scored[feed]))


def test_terms_of_made_up_searches(spark):
    rows = [(1, "u?", "b,red,car+OR+Love+OR+love+OR+#"), (2, "u?", None), (3, "v?", "a+or+hate")]
    made = spark.createDataFrame(rows, "source_id long, base_url string, search_query string")
    assert {(r.feed_url[0], r.term) for r in review.searched_terms(made).collect()} == {("u", "red car"), ("u", "love"), ("u", "hate"), ("v", "hate")}


def test_shifts_equal_their_sql_and_swap_with_the_sentiment(spark):
    hour = 3_600_000
    rows = [("a", h * hour, 40, 36 if h == 30 else 4 if h == 40 else 20 + h % 3) for h in range(60) if h % 7]
    rows += [("b", 0, 5, 5), ("b", hour, 3, 3), ("b", 2 * hour, 4, 0), ("b", 27 * hour, 4, 1)]
    schema = "feed_url string, hour_start_ms long, scored long, positive long"
    hours = spark.createDataFrame(rows, schema)
    con = duckdb.connect()
    con.register("hours", hours.toPandas())
    got = rows_of(review.shifts(hours))
    assert same_rows(got, con.execute(review.SENTIMENT_SHIFTS_SQL).fetchall())
    found = {(r[0], r[1] // hour): r[-1] for r in got}
    assert (found["a", 30], found["a", 40], found["a", 1], found["b", 27]) == ("up", "down", "none", "none")
    swapped = rows_of(review.shifts(spark.createDataFrame([(*r[:3], r[2] - r[3]) for r in rows], schema)))
    other = {"up": "down", "down": "up", "none": "none"}
    assert {(r[0], r[1] // hour): other[r[-1]] for r in swapped} == found


def test_languages(spark, small_dir, labelled):
    want = defaultdict(Counter)
    for r in labelled:
        w = want[(r.language or "").strip().split("-")[0].lower() or "und"]
        w["entries"] += 1
        w["letters"] += sum(c.isalpha() for c in r.raw)
        w["letters_kept"] += len(r.text.replace(" ", ""))
        w["emptied"] += r.text == ""
    got = {r.language: r for r in review.language_accuracy(spark, small_dir).collect()}
    assert got.keys() == want.keys()
    for language, w in want.items():
        assert all(got[language][k] == w[k] for k in ("entries", "letters", "letters_kept", "emptied"))
        assert 0 <= got[language].correct <= got[language].judged <= w["entries"]


def test_walk_forward_uses_earlier_labels_only(spark, small_dir):
    before = ml.weights(ml.saved_model(spark, small_dir))
    got = review.walk_forward_evaluation(spark, small_dir).collect()
    assert ml.weights(ml.saved_model(spark, small_dir)) == before
    used = [r for r in read_table(spark, small_dir, "labelled_entries").collect()
            if r.text is not None and r.published_ms is not None and r.sentiment in (0, 1)]
    tests = Counter((r.published_ms // DAY * DAY, r.feed_url) for r in used)
    days = {r.day_ms for r in got}
    assert got and {(r.day_ms, r.feed_url): r.test_rows for r in got} == {k: n for k, n in tests.items() if k[0] in days}
    for r in got:
        known = [x.sentiment for x in used if x.published_ms < r.day_ms and x.labelled_ms < r.day_ms]
        common = int(2 * sum(known) >= len(known))
        right = sum(x.sentiment == common for x in used if (x.published_ms // DAY * DAY, x.feed_url) == (r.day_ms, r.feed_url))
        assert (r.train_rows, r.majority_correct) == (len(known), right)
        assert max(r.retrained_correct, r.saved_correct) <= r.test_rows
