"""Entries listed by many polls, reduced to their newest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEYS = ["feed_url", "uri"]
VERSION_SCHEMA = (
    "v struct<dated: boolean, when: long, polled_ms: long, poll_id: long, position: int, "
    "title: string, description_value: string, published_ms: long, updated_ms: long>"
)


def newest_version(entries: DataFrame, *more: Column) -> DataFrame:
    """One row per ``(feed_url, uri)``: its newest version ``v``, when it was first and last seen, and ``more`` aggregates.

    The kept version is the row with the greatest (updated_ms, else
    published_ms; then polled_ms, poll_id, position).
    """
    version = F.struct(
        F.coalesce("updated_ms", "published_ms").isNotNull().alias("dated"),
        F.coalesce("updated_ms", "published_ms").alias("when"),
        "polled_ms", "poll_id", "position",
        "title", F.col("description.value").alias("description_value"), "published_ms", "updated_ms",
    )
    return entries.groupBy(*KEYS).agg(
        F.max(version).alias("v"), F.min("polled_ms").alias("first_seen_ms"), F.max("polled_ms").alias("last_seen_ms"), *more
    )
