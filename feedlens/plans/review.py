"""Where the model can be trusted: entries to label next, languages it can't read, clear shifts, searched terms, later posts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.ml import sentiment as ml
from feedlens.operators.versions import newest_version
from feedlens.plans.entries import feed_urls
from feedlens.plans.sentiment import feed_sentiment_hourly, scored_new_entries
from feedlens.session import new_work_dir
from feedlens.sources.tables import read_table

HOUR_MS = 3_600_000
DAY_MS = 86_400_000


def label_queue(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Per feed, the ``k`` entries that people should label next: those whose sentiment the saved model is least sure of.

    Entries that somebody has labelled and entries that clean to nothing are left out; of
    a feed's entries with equal text, the one with the least id stays.
    """
    entries = newest_version(read_table(spark, data_dir, "feed_items").filter("uri IS NOT NULL"))
    done = read_table(spark, data_dir, "labelled_entries").select("feed_url", "uri").distinct()
    open_ = entries.join(done, ["feed_url", "uri"], "left_anti").select("feed_url", "uri", F.col("v.description_value").alias("description"))
    texts = open_.withColumn("text", tx.normalize(F.col("description"))).filter("text <> ''")
    once = texts.groupBy("feed_url", "text").agg(F.min(F.struct("uri", "description")).alias("e")).select("feed_url", "text", "e.*")
    # Spark keeps only each partition's k best rows per feed before the shuffle, so large feeds stay small.
    best = Window.partitionBy("feed_url").orderBy(F.abs(F.col("p_positive") - 0.5), "uri")
    ranked = ml.score(ml.saved_model(spark, data_dir), once).withColumn("rank", F.row_number().over(best))
    return ranked.filter(F.col("rank") <= k).select("feed_url", "rank", "uri", "description", "text", "p_positive")


def searched_terms(sources: DataFrame) -> DataFrame:
    """``feed_url``, ``term``: the distinct cleaned terms that each polled URL searches for."""
    pieces = feed_urls(sources).select("feed_url", F.explode(F.split("query_used", r"\+OR\+")).alias("piece"))
    return pieces.select("feed_url", tx.normalize(F.col("piece")).alias("term")).filter("term <> ''").distinct()


def search_term_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many scored entries of a feed hold each term that it searches for, and how many of them are positive?

    Terms match as whole words. A term that no entry holds gives a row with zeros.
    """
    terms = searched_terms(read_table(spark, data_dir, "feed_sources")).groupBy("feed_url").agg(F.collect_set("term").alias("terms"))
    scored = scored_new_entries(spark, data_dir)
    holds = lambda t: F.concat(F.lit(" "), F.col("text"), F.lit(" ")).contains(F.concat(F.lit(" "), t, F.lit(" ")))
    # The terms come from the configuration, so a feed has few.
    held = scored.join(terms, "feed_url").select(
        "feed_url", F.explode("terms").alias("term"), "text", (F.col("sentiment") == "positive").alias("up")
    ).withColumn("held", holds(F.col("term")))
    counts = held.groupBy("feed_url", "term").agg(
        F.count_if("held").alias("entries"), F.count_if(F.col("held") & F.col("up")).alias("positive"), F.count(F.lit(1)).alias("feed_entries")
    )
    every = terms.select("feed_url", F.explode("terms").alias("term"))
    return every.join(counts, ["feed_url", "term"], "left").na.fill(0, ["entries", "positive", "feed_entries"])


def shifts(hours: DataFrame, limit: float = 3.0) -> DataFrame:
    """Compares each hour's share of positive entries with that of the feed's 24 hours before, by a two-sample z-score.

    ``hours`` holds ``feed_url``, ``hour_start_ms``, ``scored`` and ``positive``. ``z`` is null
    where there is nothing before, or nothing but one sentiment; ``shift`` is then ``none``.
    """
    before = Window.partitionBy("feed_url").orderBy("hour_start_ms").rangeBetween(-24 * HOUR_MS, -1)
    earlier = lambda name: F.coalesce(F.sum(name).over(before), F.lit(0))
    n, k, m, j = (F.col(c) for c in ("scored", "positive", "scored_before", "positive_before"))
    p = (k + j) / (n + m)
    spread = F.sqrt(p * (1 - p) * (1 / n + 1 / F.nullif(m, F.lit(0))))
    z = F.when((m > 0) & (k + j > 0) & (k + j < n + m), (k / n - j / F.nullif(m, F.lit(0))) / F.nullif(spread, F.lit(0.0)))
    rows = hours.select(
        "feed_url", "hour_start_ms", "scored", "positive",
        earlier("scored").alias("scored_before"), earlier("positive").alias("positive_before"),
    ).withColumn("z", z)
    return rows.withColumn("shift", F.when(F.col("z") >= limit, "up").when(F.col("z") <= -limit, "down").otherwise("none"))


def sentiment_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """In which hours does a feed's sentiment depart clearly from its previous 24 hours?"""
    return shifts(feed_sentiment_hourly(spark, data_dir))


def _language(tag: Column) -> Column:
    """The primary language of a tag such as ``en-GB``; ``und`` if there is none."""
    trimmed = F.regexp_replace(F.coalesce(tag, F.lit("")), r"(?U)^\s+|\s+\z", "")
    first = F.lower(F.substring_index(trimmed, "-", 1))
    return F.when(first == "", "und").otherwise(first)


def language_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per language, how much of the labelled entries' text survives cleaning, and how often is the saved model right?"""
    letters = lambda c: F.char_length(F.regexp_replace(c, r"\P{L}+", "")).cast("long")
    rows = read_table(spark, data_dir, "labelled_entries").filter("text IS NOT NULL").select(
        _language(F.col("language")).alias("language"), "sentiment", letters(F.col("text")).alias("letters"), tx.normalize(F.col("text")).alias("text")
    )
    scored = ml.score(ml.saved_model(spark, data_dir), rows.withColumnRenamed("sentiment", "judgement"))
    judged = F.coalesce(F.col("judgement").isin(0, 1), F.lit(False))
    return scored.groupBy("language").agg(
        F.count(F.lit(1)).alias("entries"), F.sum("letters").alias("letters"), F.sum(letters(F.col("text"))).alias("letters_kept"),
        F.count_if(F.col("text") == "").alias("emptied"), F.count_if(judged).alias("judged"),
        F.count_if(judged & (F.col("judgement") == F.col("prediction"))).alias("correct"),
    )


def walk_forward_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day by day, how well does a model trained on the entries labelled before read those published that day?

    It is compared with the saved model, which stays as it is, and with always giving the
    commoner label. Days before which only one label was given have no rows.
    """
    day = F.floor(F.col("published_ms") / DAY_MS) * DAY_MS
    used = read_table(spark, data_dir, "labelled_entries").filter("text IS NOT NULL AND published_ms IS NOT NULL AND sentiment IN (0, 1)").select(
        "feed_url", "published_ms", "labelled_ms", day.alias("day_ms"), F.col("sentiment").cast("double").alias("label"), tx.normalize(F.col("text")).alias("text")
    ).persist()
    schema = "day_ms long, feed_url string, train_rows long, test_rows long, retrained_correct long, saved_correct long, majority_correct long"
    out = new_work_dir(spark, "walk_forward_evaluation")
    spark.createDataFrame([], schema).write.mode("append").parquet(out)
    try:
        saved = ml.saved_model(spark, data_dir)
        for (start,) in used.select("day_ms").distinct().orderBy("day_ms").collect():  # one model per day
            known = used.filter((F.col("published_ms") < start) & (F.col("labelled_ms") < start))
            n, ones = known.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()
            if 0 < ones < n:
                rows = used.filter(F.col("day_ms") == start).select("day_ms", "feed_url", "text", "label")
                both = ml.score(saved, rows).select(*rows.columns, F.col("prediction").alias("saved"))
                right = lambda guess: F.count_if(guess == F.col("label"))
                ml.score(ml.fit(known), both).groupBy("day_ms", "feed_url").agg(
                    F.lit(n).cast("long").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"),
                    right(F.col("prediction")).alias("retrained_correct"), right(F.col("saved")).alias("saved_correct"),
                    right(F.lit(float(2 * ones >= n))).alias("majority_correct"),
                ).write.mode("append").parquet(out)
    finally:
        used.unpersist()
    return spark.read.schema(schema).parquet(out)


SENTIMENT_SHIFTS_SQL = """
SELECT h.*, CASE WHEN z >= 3 THEN 'up' WHEN z <= -3 THEN 'down' ELSE 'none' END AS shift FROM (
  SELECT *, CASE WHEN m > 0 AND k + j > 0 AND k + j < n + m THEN
    (k / n - j / m) / sqrt((k + j) / (n + m) * (1 - (k + j) / (n + m)) * (1 / n + 1 / m)) END AS z
  FROM (SELECT a.feed_url, a.hour_start_ms, a.scored AS n, a.positive AS k,
               coalesce(sum(b.scored), 0)::BIGINT AS m, coalesce(sum(b.positive), 0)::BIGINT AS j
        FROM hours a LEFT JOIN hours b ON b.feed_url = a.feed_url
             AND b.hour_start_ms < a.hour_start_ms AND b.hour_start_ms >= a.hour_start_ms - 86400000
        GROUP BY ALL)
) h
"""
