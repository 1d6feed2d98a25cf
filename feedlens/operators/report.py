"""The text report of scored entries: one tagged line per entry, one block per batch.

A block is: an empty line, the batch time as ``yyyy-MM-dd HH:mm:ss`` (UTC),
``---start-of-stream---``, one line per scored entry ordered by
``(feed_url, polled_ms, poll_id, position)``, ``---end-of-stream---`` and an
empty line. Lines carry a ``line_no`` so the block can be written by many tasks
and read back in order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START = "---start-of-stream---"
END = "---end-of-stream---"
POSITIVE = "[positive] "
NEGATIVE = "[negative] "
BATCH_MS = 60_000


def report_line(prediction: Column, text: Column) -> Column:
    """'[positive] ' or '[negative] ' followed by the cleaned text."""
    return F.concat(F.when(prediction > 0, POSITIVE).otherwise(NEGATIVE), text)


def utc_time_text(ms: Column) -> Column:
    """Epoch milliseconds as ``yyyy-MM-dd HH:mm:ss`` in UTC, whatever the session time zone."""
    ts = F.to_utc_timestamp(F.timestamp_millis(ms), F.current_timezone())
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")


def batch_start() -> Column:
    """The start of the 60-second batch that a row belongs to by its poll time."""
    return F.floor(F.col("polled_ms") / BATCH_MS) * BATCH_MS


def blocks(scored: DataFrame, batch_col: str, time_col: str) -> DataFrame:
    """``(batch, line_no, line)`` for every batch with at least one scored row.

    ``scored`` holds feed_url, polled_ms, poll_id, position, prediction, text,
    the batch key ``batch_col`` and the batch time ``time_col`` (epoch ms).
    """
    # Line numbers without one batch in one task: rows are counted per poll (one
    # feed document, a small unit), each poll's offset is a running sum over the
    # batch's polls (one short row per poll), and rows are numbered within their poll.
    poll_keys = [batch_col, "feed_url", "polled_ms", "poll_id"]
    per_poll = scored.groupBy(*poll_keys).agg(F.count(F.lit(1)).alias("rows"))
    before = Window.partitionBy(batch_col).orderBy("feed_url", "polled_ms", "poll_id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = per_poll.select(*poll_keys, F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy(*poll_keys).orderBy("position")
    body = scored.withColumn("n_in_poll", F.row_number().over(within)).join(offsets, poll_keys).select(
        F.col(batch_col).alias("batch"), (F.col("offset") + F.col("n_in_poll") + 2).alias("line_no"),
        report_line(F.col("prediction"), F.col("text")).alias("line"),
    )
    heads = scored.groupBy(F.col(batch_col).alias("batch")).agg(
        F.count(F.lit(1)).alias("n"), F.max(time_col).alias("t")
    )
    frame = heads.select(
        "batch",
        F.explode(F.array(
            F.struct(F.lit(0).alias("line_no"), F.lit("").alias("line")),
            F.struct(F.lit(1).alias("line_no"), utc_time_text(F.col("t")).alias("line")),
            F.struct(F.lit(2).alias("line_no"), F.lit(START).alias("line")),
            F.struct((F.col("n") + 3).cast("int").alias("line_no"), F.lit(END).alias("line")),
            F.struct((F.col("n") + 4).cast("int").alias("line_no"), F.lit("").alias("line")),
        )).alias("l"),
    ).select("batch", "l.line_no", "l.line")
    return body.select("batch", F.col("line_no").cast("int").alias("line_no"), "line").unionByName(frame)


def page_blocks(pages: DataFrame) -> DataFrame:
    """The report of emitted pages: ``(batch_start_ms, line_no, line)``, a block per 60-second batch.

    ``pages`` has site_url, url, polled_ms, snap_id, reason and ``batch_start_ms``.
    """
    # A block holds a minute of crawls, so its pages can be numbered in one window; hot sites are spread over minutes.
    order = Window.partitionBy("batch_start_ms").orderBy("site_url", "polled_ms", "snap_id")
    line = F.concat(F.lit("["), "reason", F.lit("] "), "url")
    body = pages.select("batch_start_ms", (F.row_number().over(order) + 2).alias("line_no"), line.alias("line"))
    return body.unionByName(_frames(pages.groupBy("batch_start_ms").agg(F.count(F.lit(1)).alias("n"))))


def _frames(batches: DataFrame) -> DataFrame:
    """The lines around each block of ``n`` rows."""
    lines = [(0, F.lit("")), (1, utc_time_text(F.col("batch_start_ms"))), (2, F.lit(START)), (F.col("n") + 3, F.lit(END)), (F.col("n") + 4, F.lit(""))]
    lines = [F.struct((F.lit(n) if isinstance(n, int) else n).cast("int").alias("line_no"), text.alias("line")) for n, text in lines]
    return batches.select("batch_start_ms", F.explode(F.array(*lines)).alias("l")).select("batch_start_ms", "l.*")
