"""The per-feed high-water mark and the new-entry rule, in batch.

A feed's polls are ordered by ``(polled_ms, poll_id)``. A missing date is the
poll time: ``P = published_ms or polled_ms`` and ``U = updated_ms or
polled_ms``. An entry's date is ``max(P, U)``; its mark value is ``P`` when
``U`` is 0 (never updated), else ``U``. The mark before a poll is the greatest
mark value of all entries of the feed's earlier polls (none for the first
poll). An entry passes when there is no mark or its date is strictly greater;
all entries of one poll are judged against the same mark, so ties and late
entries drop and repeats within a poll all pass or all fail.

In batch a running maximum over earlier polls is exact: an entry that was
dropped could never have raised the mark. The running maximum is computed as
a two-level prefix scan so that one busy feed does not end up in one task:
entries are first reduced to one row per poll, polls are grouped into time
buckets per feed, the scan runs inside each bucket, and a second, much smaller
scan runs over the bucket maxima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def distinct_entries(items: DataFrame, placed: bool = False) -> DataFrame:
    """Rows equal in (poll_id, position) are copies of one entry listing: keep one.

    Rows are placed by ``poll_id`` (one feed document, a small unit, never a hot
    key). That one shuffle serves the deduplication, the per-poll aggregation of
    the mark rule and the join of entries with their poll's mark, none of which
    then moves the entry rows again. Rows that lie by ``poll_id`` already (``placed``) stay where they are.
    """
    return (items if placed else items.repartition("poll_id")).dropDuplicates(["poll_id", "position"])


def entry_date(published_ms: Column | str = "published_ms", updated_ms: Column | str = "updated_ms",
               polled_ms: Column | str = "polled_ms") -> Column:
    p = F.coalesce(F.col(published_ms) if isinstance(published_ms, str) else published_ms, F.col(polled_ms))
    u = F.coalesce(F.col(updated_ms) if isinstance(updated_ms, str) else updated_ms, F.col(polled_ms))
    return F.greatest(p, u)


def mark_value(published_ms: str = "published_ms", updated_ms: str = "updated_ms", polled_ms: str = "polled_ms") -> Column:
    p = F.coalesce(F.col(published_ms), F.col(polled_ms))
    u = F.coalesce(F.col(updated_ms), F.col(polled_ms))
    return F.when(u == 0, p).otherwise(u)


def with_dates(entries: DataFrame) -> DataFrame:
    return entries.withColumn("entry_date_ms", entry_date()).withColumn("mark_value_ms", mark_value())


def poll_values(dated: DataFrame) -> DataFrame:
    """One row per poll with its number of entries and greatest mark value (``poll_mark_ms``)."""
    return dated.groupBy("feed_url", "poll_id", "polled_ms").agg(
        F.count(F.lit(1)).alias("entries"), F.max("mark_value_ms").alias("poll_mark_ms")
    )


def with_greatest_before(polls: DataFrame, values: dict[str, str], bucket_ms: int = BUCKET_MS) -> DataFrame:
    """Adds, for each ``{new column: value column}``, the greatest value of the feed's earlier polls."""
    polls = polls.withColumn("bucket", F.floor(F.col("polled_ms") / F.lit(bucket_ms)))
    inside = (
        Window.partitionBy("feed_url", "bucket")
        .orderBy("polled_ms", "poll_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    across = Window.partitionBy("feed_url").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    buckets = polls.groupBy("feed_url", "bucket").agg(*[F.max(v).alias(f"{n}_bucket") for n, v in values.items()])
    buckets = buckets.select("feed_url", "bucket", *[F.max(f"{n}_bucket").over(across).alias(f"{n}_across") for n in values])
    columns = [c for c in polls.columns if c != "bucket"]
    polls = polls.select("*", *[F.max(v).over(inside).alias(f"{n}_inside") for n, v in values.items()])
    return polls.join(buckets, ["feed_url", "bucket"], "left").select(
        *columns, *[F.greatest(f"{n}_inside", f"{n}_across").alias(n) for n in values]
    )


def poll_marks(dated: DataFrame) -> DataFrame:
    """One row per poll: ``feed_url, poll_id, polled_ms, entries, poll_mark_ms, mark_before_ms, mark_after_ms``.

    ``dated`` holds deduplicated entries with ``mark_value_ms`` (see ``with_dates``).
    """
    polls = with_greatest_before(poll_values(dated), {"mark_before_ms": "poll_mark_ms"})
    return polls.withColumn("mark_after_ms", F.greatest("mark_before_ms", "poll_mark_ms"))


def passes() -> Column:
    """An entry is new if its feed had no mark yet or its date is later than the mark."""
    return F.col("mark_before_ms").isNull() | (F.col("entry_date_ms") > F.col("mark_before_ms"))


def judge_entries(dated: DataFrame, marks: DataFrame) -> DataFrame:
    """Attach ``mark_before_ms`` and ``passes`` to every deduplicated entry."""
    return dated.join(marks.select("poll_id", "mark_before_ms"), "poll_id", "left").withColumn("passes", passes())


def judged_entries(items: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate, date and judge entries. Returns ``(judged entries, poll marks)``."""
    dated = with_dates(distinct_entries(items))
    marks = poll_marks(dated)
    return judge_entries(dated, marks), marks


def new_entries(items: DataFrame) -> DataFrame:
    """The entries that pass the new-entry rule, with every input column kept."""
    judged, _ = judged_entries(items)
    return judged.filter("passes")
