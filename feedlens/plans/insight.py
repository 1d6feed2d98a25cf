"""What lies behind the scores: terms that drive or trend, text the model cannot read, and the effect of a new model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.ml import sentiment as ml
from feedlens.plans.sentiment import entry_texts, scored_new_entries, sentiment_tune, term_uses, vocabulary
from feedlens.plans.text import normalize_sql
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table

DAY_MS = 86_400_000


def _day(polled_ms: Column) -> Column:
    return (F.floor(polled_ms / DAY_MS) * DAY_MS).alias("day_ms")


def feed_sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which terms pushed a feed's scored entries up or down on a day, and how strongly?

    An entry's log-odds are the model's intercept plus ``count x idf x weight`` of each
    term, so the pushes of a feed's day add up to its log-odds.
    """
    terms = ml.term_pushes(spark, ml.saved_model(spark, data_dir))
    counts = scored_new_entries(spark, data_dir).select("feed_url", _day(F.col("polled_ms")), F.inline(term_uses(F.col("text"))))
    # At most VOCAB_SIZE terms, so the broadcast is bounded.
    return counts.join(F.broadcast(terms), "term").groupBy("feed_url", "day_ms", "term").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("n").alias("occurrences"), F.sum(F.col("n") * F.col("push")).alias("push")
    )


def feed_vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of a feed's scored text does the model know on each day? Low shares mean that scores say little."""
    known = vocabulary(spark, data_dir).select("term", F.lit(1).alias("known"))
    keys = ["feed_url", "day_ms", "poll_id", "position"]
    text = F.when(F.col("text") != "", F.split("text", " "))
    words = scored_new_entries(spark, data_dir).select(*keys[:1], _day(F.col("polled_ms")), *keys[2:], F.explode_outer(text).alias("term"))
    # At most VOCAB_SIZE terms, so the broadcast is bounded.
    entries = words.join(F.broadcast(known), "term", "left").groupBy(*keys).agg(F.count("term").alias("tokens"), F.count("known").alias("known"))
    return entries.groupBy("feed_url", "day_ms").agg(
        F.count(F.lit(1)).alias("scored"), F.sum("tokens").alias("tokens"), F.sum("known").alias("known_tokens"),
        F.count_if(F.col("known") == 0).alias("unread"),
        (F.sum("known") / F.nullif(F.sum("tokens"), F.lit(0))).alias("known_share"),
    )


def retrain_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many entries of each feed would change sentiment if a model with the best tuned penalty replaced the saved one?

    The candidate is saved beside the current model, which stays as it is.
    """
    current = ml.saved_model(spark, data_dir)
    penalty = sentiment_tune(spark, data_dir).filter("best").first()["reg_param"]
    path = new_work_dir(spark, "candidate_model")
    ml.save(ml.fit(ml.training_rows(spark, data_dir), penalty), path)
    score = lambda model, rows, name: ml.score(model, rows).withColumnRenamed("p_positive", name).select(*rows.columns, name)
    both = score(current, entry_texts(spark, data_dir).select("feed_url", "text"), "now")
    both = score(ml.PipelineModel.load(path), both, "then")
    return both.groupBy("feed_url").agg(
        F.lit(penalty).alias("reg_param"), F.count(F.lit(1)).alias("entries"),
        F.count_if((F.col("now") <= 0.5) & (F.col("then") > 0.5)).alias("to_positive"),
        F.count_if((F.col("now") > 0.5) & (F.col("then") <= 0.5)).alias("to_negative"),
        F.avg(F.abs(F.col("now") - F.col("then"))).alias("mean_gap"),
    )


def trending_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The terms of each day whose use in fresh feed entries rose most since the day before."""
    items = read_table(spark, data_dir, "feed_items").filter("uri IS NOT NULL")
    first = F.min(F.struct("polled_ms", "poll_id", "position", F.col("description.value").alias("text"))).alias("f")
    fresh = items.groupBy("feed_url", "uri").agg(first).select(_day(F.col("f.polled_ms")), F.col("f.text").alias("text"))
    start = fresh.agg(F.min("day_ms")).first()[0]
    terms = fresh.filter("text IS NOT NULL").select("day_ms", F.explode(F.array_distinct(tx.normalize_tokens(F.col("text")))).alias("term"))
    # Each entry counts for its own day and, as what came before, for the next.
    day, n = F.col("day_ms"), F.count(F.lit(1))
    counts = terms.groupBy("day_ms", "term").agg(n.alias("n")).select("term", "n", F.explode(F.array(
        F.struct(day.alias("day_ms"), F.lit(True).alias("own")), F.struct((day + DAY_MS).alias("day_ms"), F.lit(False).alias("own"))
    )).alias("d"))
    of = lambda own: F.coalesce(F.sum(F.when(F.col("d.own") == own, F.col("n"))), F.lit(0))
    counts = counts.groupBy("d.day_ms", "term").agg(of(True).alias("entries"), of(False).alias("entries_before"))
    rise = F.col("entries") - F.col("entries_before")
    best = Window.partitionBy("day_ms").orderBy(F.desc(rise), "term")
    risen = counts.filter((rise > 0) & (F.col("day_ms") > F.lit(start))).withColumn("rank", F.row_number().over(best))
    return risen.filter(F.col("rank") <= k).select("day_ms", "rank", "term", "entries", "entries_before")


TRENDING_TERMS_SQL = f"""
WITH f AS (
  SELECT *, polled_ms // {DAY_MS} * {DAY_MS} AS day_ms FROM feed_items WHERE uri IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY feed_url, uri ORDER BY polled_ms, poll_id, position) = 1
), t AS (
  SELECT DISTINCT day_ms, feed_url, uri, unnest(string_split({normalize_sql('description.value')}, ' ')) AS term FROM f
), c AS (SELECT day_ms, term, count(*) AS entries FROM t WHERE term <> '' GROUP BY ALL),
r AS (
  SELECT c.*, coalesce(b.entries, 0) AS entries_before
  FROM c LEFT JOIN c b ON b.term = c.term AND b.day_ms = c.day_ms - {DAY_MS}
  WHERE c.day_ms > (SELECT min(day_ms) FROM f)
)
SELECT day_ms, CAST(row_number() OVER w AS INTEGER) AS rank, term, entries, entries_before
FROM r WHERE entries > entries_before
WINDOW w AS (PARTITION BY day_ms ORDER BY entries - entries_before DESC, term) QUALIFY rank <= 20
"""
