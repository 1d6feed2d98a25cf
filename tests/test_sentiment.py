"""Sentiment jobs: DuckDB statements for the features, and laws for the fitted model."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from support import duck, rows_of, same_rows
from feedlens.ml import sentiment as ml
from feedlens.plans import sentiment as plans

SQL_CASES = [
    ("labelled_csv", plans.LABELLED_CSV_SQL),
    ("labelled_rejects", plans.LABELLED_REJECTS_SQL),
    ("tokens", plans.TOKENS_SQL),
    ("vocabulary", plans.VOCABULARY_SQL),
    ("term_counts", plans.TERM_COUNTS_SQL),
    ("tfidf", plans.TFIDF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", SQL_CASES)
def test_feature_jobs_match_sql(spark, name, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    got = rows_of(getattr(plans, name)(spark, data_dir))
    want = duck(data_dir, ["labelled_posts", "feed_items"]).sql(sql).fetchall()
    if name == "tokens":
        got = [(a, tuple(b)) for a, b in got]
        want = [(a, tuple(b)) for a, b in want]
    assert len(got) == len(want)
    assert same_rows(got, want)


def test_training_texts_are_cleaned_once(spark, small_dir):
    plan = ml.training_rows(spark, small_dir).select("text", "label")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_label_reading(spark):
    df = spark.createDataFrame([(" 1 ",), ("1.0",), ("2",), ("positive",), ("",), (None,), ("0",)], "s string")
    got = [r[0] for r in df.select(ml.read_label(F.col("s"))).collect()]
    assert got == [1.0, 1.0, 2.0, None, None, None, 0.0]


def test_rejects_and_used_rows_cover_all(spark, mid_dir):
    total = spark.read.parquet(f"{mid_dir}/labelled_posts.parquet").count()
    rejects = plans.labelled_rejects(spark, mid_dir).count()
    used = ml.training_rows(spark, mid_dir).count()
    assert rejects + used == total


@pytest.fixture(scope="module")
def trained(spark, small_dir):
    return plans.train_sentiment_model(spark, small_dir).first()


def test_train_reports_accuracy(spark, small_dir, trained):
    total = spark.read.parquet(f"{small_dir}/labelled_posts.parquet").count()
    assert trained.rows_used + trained.rows_dropped == total
    assert 0.5 < trained.training_accuracy <= 1.0


def test_scores_follow_the_weights(spark, small_dir, trained):
    scored = {(r.poll_id, r.position): r for r in plans.sentiment_score(spark, small_dir).collect()}
    model = ml.saved_model(spark, small_dir)
    coef, intercept = ml.weights(model)
    w = dict(zip(ml.vocabulary(model), coef))
    margins = {}
    for r in plans.tfidf(spark, small_dir).collect():
        margins[(r.poll_id, r.position)] = margins.get((r.poll_id, r.position), 0.0) + r.weight * w[r.term]
    assert scored
    by_text = {}
    for key, r in scored.items():
        assert abs(r.p_negative + r.p_positive - 1) < 1e-9
        want = 1 / (1 + math.exp(-(intercept + margins.get(key, 0.0))))
        assert abs(r.p_positive - want) < 1e-6
        assert r.prediction == (1.0 if r.p_positive > 0.5 else 0.0)
        assert by_text.setdefault(r.text, r.p_positive) == r.p_positive


def test_model_roundtrip_is_exact(spark, small_dir):
    r = plans.model_roundtrip(spark, small_dir).first()
    assert r.rows == ml.training_rows(spark, small_dir).count()
    assert r.mismatches == 0 and r.max_probability_gap == 0.0


def test_accuracy_by_source_totals(spark, small_dir, trained):
    rows = plans.prediction_accuracy_by_source(spark, small_dir).collect()
    total = [r for r in rows if r.is_total]
    assert len(total) == 1 and total[0].source == "ALL"
    assert total[0].rows == sum(r.rows for r in rows if not r.is_total)
    assert abs(total[0].accuracy - trained.training_accuracy) < 1e-12


def test_holdout_split_is_stable(spark, mid_dir):
    a = rows_of(plans.holdout_split(spark, mid_dir))
    b = rows_of(plans.holdout_split(spark, mid_dir))
    assert sorted(a, key=str) == sorted(b, key=str)
    per_id = {}
    for item, split in a:
        assert per_id.setdefault(item, split) == split


def test_holdout_share_on_many_rows(spark):
    rows = spark.range(20000).select(F.col("id").cast("string").alias("item_id"))
    share = rows.select(plans.split_column().alias("s")).agg(F.avg((F.col("s") == "test").cast("double"))).first()[0]
    assert abs(share - 0.30) < 0.02


def test_separable_texts_are_learned(spark):
    # Made-up posts for the test: one word decides the label.
    good = [(f"great day number {w}", 1.0) for w in ("one", "two", "three", "four", "five", "six")]
    bad = [(f"awful day number {w}", 0.0) for w in ("one", "two", "three", "four", "five", "six")]
    df = spark.createDataFrame(good + bad, "text string, label double")
    model = ml.fit(df)
    out = ml.score(model, spark.createDataFrame([("great day",), ("awful day",)], "text string")).collect()
    assert [r.sentiment for r in out] == ["positive", "negative"]


def test_tune_has_one_best(spark, small_dir):
    rows = plans.sentiment_tune(spark, small_dir).collect()
    assert sorted(r.reg_param for r in rows) == [0.1, 1.0, 10.0]
    assert sum(r.best for r in rows) == 1
    assert all(0.0 <= r.mean_auc <= 1.0 for r in rows)


def test_holdout_evaluation_row(spark, small_dir):
    r = plans.holdout_evaluation(spark, small_dir).first()
    assert r.train_rows + r.test_rows == ml.training_rows(spark, small_dir).count()
    assert 0.0 <= r.test_accuracy <= 1.0 and 0.5 <= r.majority_accuracy <= 1.0


def test_term_weights_ranks(spark, small_dir, trained):
    rows = plans.term_weights(spark, small_dir).collect()
    pos = sorted((r for r in rows if r.direction == "positive"), key=lambda r: r.rank)
    neg = sorted((r for r in rows if r.direction == "negative"), key=lambda r: r.rank)
    assert len(pos) == 20 and len(neg) == 20
    assert all(a.weight >= b.weight for a, b in zip(pos, pos[1:]))
    assert all(a.weight <= b.weight for a, b in zip(neg, neg[1:]))


def test_documents_and_conversations(spark, small_dir, trained):
    docs = plans.documents_sentiment(spark, small_dir)
    assert docs.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
    conv = plans.conversation_sentiment(spark, small_dir).collect()
    assert conv and all(0 <= r.share_positive <= 1 and r.positive_turns <= r.turns for r in conv)


def test_entry_sentiment_scores_each_newest_version_once(spark, small_dir):
    from feedlens.functions import text as tx
    from feedlens.ml import sentiment as ml
    from feedlens.plans import entries as entry_plans

    got = plans.entry_sentiment(spark, small_dir).collect()
    keys = [(r.feed_url, r.uri) for r in got]
    assert len(keys) == len(set(keys))
    # The newest version per entry is the entries-table row; score its description directly.
    upsert = entry_plans.entry_upsert(spark, small_dir).filter(F.col("description_value").isNotNull())
    texts = upsert.select("feed_url", "uri", tx.normalize(F.col("description_value")).alias("text"))
    want = ml.score(ml.saved_model(spark, small_dir), texts).select("feed_url", "uri", "text", "prediction").collect()
    assert sorted((r.feed_url, r.uri, r.text, r.prediction) for r in got) == sorted(tuple(r) for r in want)


def test_terms_are_counted_within_their_text(spark):
    rows = spark.createDataFrame([(1, "b a b A"), (2, ""), (3, None), (4, " q  q")], "id long, text string")
    uses = rows.select("id", F.inline(plans.term_uses(F.col("text"))))
    assert sorted(rows_of(uses)) == [(1, "a", 2), (1, "b", 2), (2, "", 1), (4, "", 2), (4, "q", 2)]
    assert "Aggregate" not in uses._jdf.queryExecution().sparkPlan().toString()
