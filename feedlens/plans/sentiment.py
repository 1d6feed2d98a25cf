"""Sentiment jobs: loading and quarantining labelled text, features, training, scoring and evaluation."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.ml import sentiment as ml
from feedlens.operators import marks as mk
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table

SPLIT_SEED = 7
TEST_SHARE = 0.30
PENALTIES = (0.1, 1.0, 10.0)
FOLDS = 3


def _labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    return ml.labelled_rows(read_table(spark, data_dir, "labelled_posts"))


def labelled_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every labelled post with its cleaned text and numeric label; nothing dropped."""
    return _labelled(spark, data_dir).select("item_id", "text", "label")


def labelled_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows that cannot be used for training, with the first reason that applies.

    The rejects are also written to their own table under the work folder.
    """
    rows = _labelled(spark, data_dir)
    rejects = rows.withColumn("reason", ml.reject_reason()).filter(F.col("reason").isNotNull()).select(
        "item_id", "sentiment", "sentiment_text", "reason"
    )
    out = new_work_dir(spark, "labelled_rejects")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def split_words(text):
    return F.split(F.lower(text), r"\s")


def term_uses(text: Column) -> Column:
    """Each distinct term of one text and how often it occurs there: an array of ``term`` and ``n``.

    Sorted words put equal ones side by side, so they are counted within the row, without a grouping over all texts.
    """

    def count(words: Column) -> Column:
        begins = F.filter(F.sequence(F.lit(0), F.size(words) - 1), lambda i: ~F.get(words, i).eqNullSafe(F.get(words, i - 1)))
        use = lambda a, k, b: F.struct(F.get(words, a).alias("term"), (F.coalesce(F.get(b, k + 1), F.size(words)) - a).cast("long").alias("n"))
        return F.flatten(F.transform(F.array(begins), lambda b: F.transform(b, lambda a, k: use(a, k, b))))

    return F.flatten(F.transform(F.array(F.array_sort(split_words(text))), count))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-case word tokens of each used training text, as the model's tokenizer makes them."""
    rows = ml.training_rows(spark, data_dir)
    return rows.select("item_id", split_words(F.col("text")).alias("words"))


def vocabulary_table(rows: DataFrame, limit: int = ml.VOCAB_SIZE) -> DataFrame:
    """``(term, term_count, doc_count)`` over the used rows, capped at ``limit`` terms by count."""
    vocab = rows.select(F.inline(term_uses(F.col("text")))).groupBy("term").agg(F.sum("n").alias("term_count"), F.count(F.lit(1)).alias("doc_count"))
    return vocab.orderBy(F.desc("term_count"), F.asc("term")).limit(limit)


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    return vocabulary_table(ml.training_rows(spark, data_dir))


def entry_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    items = read_table(spark, data_dir, "feed_items")
    d = mk.distinct_entries(items).filter(F.col("description.value").isNotNull())
    return d.select("poll_id", "position", "feed_url", "polled_ms", tx.normalize(F.col("description.value")).alias("text"))


def _term_counts(spark: SparkSession, data_dir: str, vocab: DataFrame) -> DataFrame:
    e = entry_texts(spark, data_dir)
    counts = e.select("poll_id", "position", F.inline(term_uses(F.col("text"))).alias("term", "count"))
    # The vocabulary is capped at VOCAB_SIZE terms, so broadcasting it is bounded.
    return counts.join(F.broadcast(vocab), "term")


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of vocabulary terms in each feed entry's cleaned description."""
    vocab = vocabulary(spark, data_dir).select("term")
    return _term_counts(spark, data_dir, vocab).select("poll_id", "position", "term", "count")


def tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts weighted by the inverse document frequency of the training texts."""
    rows = ml.training_rows(spark, data_dir)
    n = rows.count()
    vocab = vocabulary_table(rows).select("term", "doc_count")
    c = _term_counts(spark, data_dir, vocab)
    idf = F.log((F.lit(n) + 1) / (F.col("doc_count") + 1))
    return c.select("poll_id", "position", "term", "count", idf.alias("idf"), (F.col("count") * idf).alias("weight"))


def train_sentiment_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all usable labelled posts, save (overwriting), reload and report training accuracy."""
    # Cleaned once and kept: the drop count, the fit and the accuracy all read these rows.
    rows = _labelled(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    dropped = rows.filter(~ml.usable()).count()
    model, _ = ml.train_and_save(spark, data_dir)
    acc = ml.score(model, rows.filter(ml.usable())).agg(
        F.count(F.lit(1)).alias("rows_used"), ml.accuracy().alias("training_accuracy")
    )
    return acc.select("rows_used", F.lit(dropped).cast("bigint").alias("rows_dropped"), "training_accuracy")


def sentiment_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed entry's cleaned description scored with the saved model."""
    model = ml.saved_model(spark, data_dir)
    scored = ml.score(model, entry_texts(spark, data_dir))
    return scored.select("poll_id", "position", "text", "p_negative", "p_positive", "prediction", "sentiment")


def model_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions before a save and after a reload, compared on every training row."""
    used = ml.training_rows(spark, data_dir).select("text", "label").persist(StorageLevel.MEMORY_AND_DISK)
    model = ml.fit(used)
    path = new_work_dir(spark, "model_roundtrip")
    ml.save(model, path)
    reloaded = ml.PipelineModel.load(path)
    first = ml.score(model, used).select(
        "text", "label", F.col("prediction").alias("pred_a"), F.col("p_positive").alias("pos_a")
    )
    second = ml.score(reloaded, first)
    return second.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("pred_a") != F.col("prediction"), 1)).alias("mismatches"),
        F.coalesce(F.max(F.abs(F.col("pos_a") - F.col("p_positive"))), F.lit(0.0)).alias("max_probability_gap"),
    )


def prediction_accuracy_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training accuracy of the saved model per label source and overall."""
    model = ml.saved_model(spark, data_dir)
    scored = ml.score(model, ml.training_rows(spark, data_dir))
    agg = scored.rollup("sentiment_source").agg(
        F.grouping("sentiment_source").alias("g"),
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("prediction") == F.col("label"), 1)).alias("correct"),
    )
    return agg.select(
        F.when(F.col("g") == 1, F.lit("ALL")).otherwise(F.col("sentiment_source")).alias("source"),
        (F.col("g") == 1).alias("is_total"), "rows", "correct",
        (F.col("correct") / F.col("rows")).alias("accuracy"),
    )


def split_column(seed: int = SPLIT_SEED, test_share: float = TEST_SHARE):
    """'test' or 'train' from a hash of item_id and the seed: reruns give the same split."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), F.col("item_id")), F.lit(1_000_000)) / 1_000_000.0
    return F.when(bucket < test_share, "test").otherwise("train")


def holdout_rows(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    return ml.training_rows(spark, data_dir).withColumn("split", split_column(seed))


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible 70/30 split of the usable labelled rows by item_id."""
    return holdout_rows(spark, data_dir).select("item_id", "split")


def _auc(scored: DataFrame) -> float:
    ev = BinaryClassificationEvaluator(rawPredictionCol="p_positive", labelCol="label", metricName="areaUnderROC")
    return float(ev.evaluate(scored))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on the training part only and measure accuracy and ROC area on the held-out part."""
    rows = holdout_rows(spark, data_dir).persist()
    train = rows.filter(F.col("split") == "train")
    test = rows.filter(F.col("split") == "test")
    model = ml.fit(train)
    scored_test = ml.score(model, test).persist()
    m = scored_test.agg(
        F.count(F.lit(1)).alias("n"), ml.accuracy().alias("acc"), F.avg("label").alias("pos")
    ).first()
    train_m = ml.score(model, train).agg(F.count(F.lit(1)).alias("n"), ml.accuracy().alias("acc")).first()
    auc = _auc(scored_test) if m["n"] else None
    majority = max(m["pos"], 1 - m["pos"]) if m["n"] else None
    scored_test.unpersist()
    rows.unpersist()
    schema = "train_rows bigint, test_rows bigint, test_accuracy double, test_auc double, " \
             "majority_accuracy double, training_accuracy double"
    return spark.createDataFrame([(train_m["n"], m["n"], m["acc"], auc, majority, train_m["acc"])], schema)


def sentiment_tune(spark: SparkSession, data_dir: str, parallelism: int = 3) -> DataFrame:
    """Three-fold cross-validation of the penalty over 0.1, 1 and 10 by ROC area.

    Features (vocabulary and IDF) are fitted once per fold on that fold's
    training part and shared by the three penalties. The nine fits are
    independent Spark jobs and run ``parallelism`` at a time, as
    ``CrossValidator`` does with its parallelism setting.
    """
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.ml import Pipeline

    rows = ml.training_rows(spark, data_dir).select(
        "text", "label", F.pmod(F.xxhash64(F.lit(SPLIT_SEED + 1), "item_id"), F.lit(FOLDS)).alias("fold")
    ).persist(StorageLevel.MEMORY_AND_DISK)
    featurizer = Pipeline(stages=ml.pipeline().getStages()[:3])
    folds = []
    for k in range(FOLDS):
        train = rows.filter(F.col("fold") != k)
        test = rows.filter(F.col("fold") == k)
        feats = featurizer.fit(train)
        ftrain = feats.transform(train).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        ftest = feats.transform(test).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
        folds.append((ftrain, ftest))

    def area(task: tuple[float, int]) -> tuple[float, float]:
        p, k = task
        ftrain, ftest = folds[k]
        lr = ml.pipeline(p).getStages()[3].fit(ftrain)
        ev = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", labelCol="label")
        return p, float(ev.evaluate(lr.transform(ftest)))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        results = list(pool.map(area, [(p, k) for k in range(FOLDS) for p in PENALTIES]))
    for ftrain, ftest in folds:
        ftrain.unpersist()
        ftest.unpersist()
    rows.unpersist()
    totals = {p: [a for q, a in results if q == p] for p in PENALTIES}
    means = {p: sum(v) / len(v) for p, v in totals.items()}
    best = max(means.values())
    best_p = min(p for p, v in means.items() if v == best)
    return spark.createDataFrame(
        [(p, means[p], p == best_p) for p in PENALTIES], "reg_param double, mean_auc double, best boolean"
    )


def term_weights(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The most positive and most negative vocabulary terms of the saved model."""
    model = ml.saved_model(spark, data_dir)
    vocab = ml.vocabulary(model)
    coef, _ = ml.weights(model)
    # The vocabulary and the weights are already held by the model, at most VOCAB_SIZE entries.
    import pandas as pd

    table = spark.createDataFrame(pd.DataFrame({"term": vocab, "weight": coef}), "term string, weight double")
    pos = table.orderBy(F.desc("weight"), F.asc("term")).limit(k).withColumn("direction", F.lit("positive"))
    neg = table.orderBy(F.asc("weight"), F.asc("term")).limit(k).withColumn("direction", F.lit("negative"))
    both = pos.unionByName(neg)
    order = F.when(F.col("direction") == "positive", -F.col("weight")).otherwise(F.col("weight"))
    rank = F.row_number().over(Window.partitionBy("direction").orderBy(order, F.asc("term")))
    return both.select("direction", rank.alias("rank"), "term", "weight")


def documents_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on shared documents with ``1 - toxic`` standing in for sentiment; tag every document."""
    raw = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", (1 - F.col("toxic")).cast("double").alias("label"))
    labelled = raw.join(labels, "doc_id").filter(F.col("text").isNotNull() & F.col("label").isNotNull())
    model = ml.fit(labelled.select(tx.normalize(F.col("text")).alias("text"), "label"))
    # A missing text is scored as one without known terms: cleaned texts hold letters only, never the digit.
    clean = tx.normalize(F.col("text"))
    scored = ml.score(model, raw.select("doc_id", F.coalesce(clean, F.lit("0")).alias("text"), F.col("text").isNull().alias("missing")))
    return scored.select("doc_id", F.when(~F.col("missing"), F.col("text")).alias("text"), "prediction", "sentiment")


def conversation_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversation turns scored with the saved model, summarized per conversation."""
    model = ml.saved_model(spark, data_dir)
    turns = (
        read_table(spark, data_dir, "conversations")
        .filter(F.col("text").isNotNull())
        .dropDuplicates(["conv_id", "turn"])
        .select("conv_id", "turn", tx.normalize(F.col("text")).alias("text"))
    )
    scored = ml.score(model, turns)
    return scored.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("turns"), F.count(F.when(F.col("prediction") > 0, 1)).alias("positive_turns")
    ).withColumn("share_positive", F.col("positive_turns") / F.col("turns"))


def scored_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """New entries (by the mark rule) with a description value, cleaned and scored with the saved model."""
    items = read_table(spark, data_dir, "feed_items")
    new = mk.new_entries(items).filter(F.col("description.value").isNotNull())
    texts = new.select("poll_id", "position", "feed_url", "polled_ms", tx.normalize(F.col("description.value")).alias("text"))
    scored = ml.score(ml.saved_model(spark, data_dir), texts)
    return scored.select("poll_id", "position", "feed_url", "polled_ms", "text", "prediction", "p_positive", "sentiment")


def entry_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """One sentiment per distinct entry ``(feed_url, uri)``, scored on its newest version.

    Feeds list the same entry in many polls, so scoring every listing repeats
    the work and weights an entry by how often it was listed. Entries are first
    reduced to their newest version (an associative maximum per key, partially
    aggregated before the shuffle), then each description is cleaned and
    scored once. Entries without an id or whose newest version has no
    description value give no row.
    """
    from feedlens.operators.versions import newest_version

    v = newest_version(read_table(spark, data_dir, "feed_items").filter("uri IS NOT NULL"), F.count_distinct("poll_id").alias("polls"))
    texts = v.filter(F.col("v.description_value").isNotNull()).select(
        "feed_url", "uri", "polls", F.col("v.polled_ms").alias("version_polled_ms"),
        tx.normalize(F.col("v.description_value")).alias("text"),
    )
    scored = ml.score(ml.saved_model(spark, data_dir), texts)
    return scored.select("feed_url", "uri", "polls", "version_polled_ms", "text", "prediction", "p_positive", "sentiment")


def feed_sentiment_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of positive scored new entries per feed and hour."""
    s = scored_new_entries(spark, data_dir).withColumn(
        "hour_start_ms", F.floor(F.col("polled_ms") / 3_600_000) * 3_600_000
    )
    return s.groupBy("feed_url", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("scored"), F.count(F.when(F.col("prediction") > 0, 1)).alias("positive")
    ).withColumn("share_positive", F.col("positive") / F.col("scored"))



# ---------------------------------------------------------------------------
# DuckDB statements over views named after the tables.


def _labelled_sql() -> str:
    from feedlens.plans.text import normalize_sql

    label = "regexp_replace(sentiment, '^\\s+|\\s+$', '', 'g')"
    return f"""
    SELECT item_id, sentiment, sentiment_source, sentiment_text, {normalize_sql('sentiment_text')} AS text,
           CASE WHEN regexp_full_match({label}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')
                THEN TRY_CAST({label} AS DOUBLE) END AS label
    FROM labelled_posts
    """


_LABELLED = _labelled_sql()
_USED = f"SELECT * FROM ({_LABELLED}) WHERE text IS NOT NULL AND label IN (0, 1)"

LABELLED_CSV_SQL = f"SELECT item_id, text, label FROM ({_LABELLED})"

LABELLED_REJECTS_SQL = f"""
SELECT item_id, sentiment, sentiment_text,
       CASE WHEN text IS NULL THEN 'null_text' WHEN label IS NULL THEN 'bad_label'
            ELSE 'label_out_of_range' END AS reason
FROM ({_LABELLED}) WHERE NOT (text IS NOT NULL AND coalesce(label IN (0, 1), false))
"""

TOKENS_SQL = f"SELECT item_id, string_split(lower(text), ' ') AS words FROM ({_USED})"

VOCABULARY_SQL = f"""
WITH u AS (SELECT row_number() OVER () AS doc, string_split(lower(text), ' ') AS words FROM ({_USED})),
t AS (SELECT doc, unnest(words) AS term FROM u),
d AS (SELECT doc, term, count(*) AS n FROM t GROUP BY ALL)
SELECT term, sum(n)::BIGINT AS term_count, count(*) AS doc_count FROM d GROUP BY term
"""


def _entry_terms_sql() -> str:
    from feedlens.plans.text import normalize_sql

    return f"""
    WITH dd AS (
      SELECT * FROM feed_items QUALIFY row_number() OVER (PARTITION BY poll_id, position ORDER BY poll_id) = 1
    ), et AS (
      SELECT poll_id, position, unnest(string_split(lower({normalize_sql('description.value')}), ' ')) AS term
      FROM dd WHERE description.value IS NOT NULL
    ), ec AS (SELECT poll_id, position, term, count(*) AS count FROM et GROUP BY ALL),
    v AS ({VOCABULARY_SQL})
    """


TERM_COUNTS_SQL = _entry_terms_sql() + """
SELECT ec.poll_id, ec.position, ec.term, ec.count FROM ec JOIN v USING (term)
"""

TFIDF_SQL = _entry_terms_sql() + f"""
, n AS (SELECT count(*) AS n FROM ({_USED}))
SELECT ec.poll_id, ec.position, ec.term, ec.count, ln((n.n + 1) / (v.doc_count + 1)) AS idf,
       ec.count * ln((n.n + 1) / (v.doc_count + 1)) AS weight
FROM ec JOIN v USING (term), n
"""
