"""Labelled posts from CSV files with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedlens.sources.tables import LABELLED_POSTS

COLUMNS = {"ItemID": "item_id", "Sentiment": "sentiment", "SentimentSource": "sentiment_source", "SentimentText": "sentiment_text"}
#: Stands for a missing value while reading; without it an empty text in quotes would be null as well.
MISSING = "\ufdd0"


def read_posts_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the files under ``path``, every field as text and exactly as written.

    Columns are found by their names in the header. A value in double quotes may
    hold commas, line breaks and doubled quotes. Nothing between commas is null,
    two quotes are an empty text. A file is read by one task, so large collections
    should come in many files.
    """
    rows = spark.read.options(
        header=True, inferSchema=False, multiLine=True, quote='"', escape='"', nullValue=MISSING, emptyValue="", mode="FAILFAST",
        ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False, lineSep="\n", maxCharsPerColumn=-1,
    ).csv(path)
    return rows.select(*(rows[c].alias(COLUMNS[c]) for c in COLUMNS)).select(*LABELLED_POSTS.fieldNames())
