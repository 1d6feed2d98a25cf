"""The entries table, keyed by ``(feed_url, uri)`` and merged batch by batch in any order.

Two streaming aggregations keep it in Spark's state store. The first holds an entry's
newest version and when it was first and last seen; greatest and least do not change
when rows are delivered again. The second counts the polls that list it, each once. A
micro-batch writes the entries it changed, and ``current_entries`` reads the newest row of each:

    <out>/versions/batch=N   (feed_url, uri, v, first_seen_ms, last_seen_ms)
    <out>/listings/batch=N   (feed_url, uri, polls)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.versions import KEYS, VERSION_SCHEMA, newest_version
from feedlens.streaming import batches as st

VERSIONS_SCHEMA = f"feed_url string, uri string, {VERSION_SCHEMA}, first_seen_ms long, last_seen_ms long"
LISTINGS_SCHEMA = "feed_url string, uri string, polls long"


def merge_entries(spark: SparkSession, source: DataFrame, out: str, trigger: dict | None = None) -> None:
    """Merge a stream of entry rows into the entries table, as far as it reaches now."""
    st.use_state_store(spark)
    named = source.filter("uri IS NOT NULL")
    listings = named.filter("poll_id IS NOT NULL").dropDuplicates([*KEYS, "poll_id"]).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("polls"))
    for name, rows in (("versions", newest_version(named)), ("listings", listings)):
        writer = rows.writeStream.outputMode("update").foreachBatch(lambda df, batch_id, path=f"{out}/{name}": st.write_batch(df, path, batch_id))
        writer = writer.option("checkpointLocation", f"{out}/{name}_checkpoint").trigger(**(trigger or {"availableNow": True}))
        query = writer.start()
        query.awaitTermination()


def current_entries(spark: SparkSession, out: str) -> DataFrame:
    """The entries table after all merged batches."""

    def newest(name: str, schema: str, values: list[str]) -> DataFrame:
        rows = st.read_batches(spark, f"{out}/{name}", schema)
        return rows.groupBy(*KEYS).agg(F.max_by(F.struct(*values), "batch").alias("n")).select(*KEYS, "n.*")

    versions = newest("versions", VERSIONS_SCHEMA, ["v", "first_seen_ms", "last_seen_ms"])
    return versions.join(newest("listings", LISTINGS_SCHEMA, ["polls"]), KEYS)
