"""The entry stream: new entries per feed, the same whatever the order and grouping of the polls.

Each feed's marks live in Spark's state store, keyed by feed: the newest poll with
the greatest mark so far, and one short record per poll. A poll in time order reads
the former alone. Only a poll that arrives after later polls of its feed reads the
records, because it can raise the marks of these.

Marks only rise, so entries that passed can turn out not to be new, never the
reverse. Such polls are handed on as *raised* polls ``(poll_id, mark_was_ms,
mark_before_ms)``, and ``standing`` leaves out the entries that they withdraw.

Entries do not pass through the state operator. It sees their dates only and returns
a row per judged poll; each micro-batch then joins these with its own entries.

A poll is assumed to arrive whole in one micro-batch (one poll's rows are
written together); a poll delivered again in a later batch is ignored. A
replayed batch overwrites its own partitions. A restart with the same
checkpoint resumes with the marks; a new checkpoint starts without any.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedlens.operators import marks as mk
from feedlens.streaming import batches as st

JUDGED_SCHEMA = "poll_id long, known boolean, mark_was_ms long, mark_before_ms long"
RAISED_SCHEMA = "poll_id long, mark_was_ms long, mark_before_ms long"
ENTRIES_PER_PART = 50_000


class FeedMarks(StatefulProcessor):
    """Judges the polls of one feed, given the mark value of every entry they list."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.newest = handle.getValueState("newest", "polled_ms long, poll_id long, mark_ms long")
        self.polls = handle.getMapState("polls", "poll_id long", "polled_ms long, mark_ms long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        listed: dict[int, tuple[int, int]] = {}
        for chunk in rows:
            for poll_id, polled_ms, mark_ms in chunk.groupby("poll_id", as_index=False).max()[["poll_id", "polled_ms", "mark_ms"]].itertuples(index=False):
                listed[int(poll_id)] = (int(polled_ms), max(int(mark_ms), listed.get(int(poll_id), (0, int(mark_ms)))[1]))
        new = sorted((ms, i, mark) for i, (ms, mark) in listed.items() if not self.polls.containsKey((i,)))
        if not new:
            return
        newest = self.newest.get()
        late = newest is not None and new[0][:2] < tuple(newest)[:2]
        if late:
            known = [(r[0], k[0], r[1]) for k, r in self.polls.iterator()]
            was = now = None
        else:
            known, was, now = [], newest and newest[2], newest and newest[2]
        judged = []
        for (_, poll_id, mark), is_known in sorted([(p, False) for p in new] + [(p, True) for p in known]):
            if not is_known or was != now:
                judged.append((poll_id, is_known, was, now))
            now = mark if now is None else max(now, mark)
            if is_known:
                was = mark if was is None else max(was, mark)
        for ms, poll_id, mark in new:
            self.polls.updateValue((poll_id,), (ms, mark))
        last = max(new)[:2] if newest is None else max(max(new)[:2], tuple(newest)[:2])
        self.newest.update((*last, now))
        found = pd.DataFrame(judged, columns=["poll_id", "known", "mark_was_ms", "mark_before_ms"])
        yield found.astype({"mark_was_ms": "Int64", "mark_before_ms": "Int64"})


def with_judged_polls(source: DataFrame) -> DataFrame:
    """A stream of ``entry`` (the source's rows) and ``poll`` (judged polls), one of them null in each row."""
    dates = source.select("feed_url", "poll_id", "polled_ms", mk.mark_value().alias("mark_ms"))
    polls = dates.groupBy("feed_url").transformWithStateInPandas(FeedMarks(), JUDGED_SCHEMA, "Append", "None")
    entry, poll = F.struct(*source.columns), F.struct(*polls.columns)
    none = lambda df, column: F.lit(None).cast(df.select(column.alias("x")).schema["x"].dataType)
    return source.select(entry.alias("entry"), none(polls, poll).alias("poll")).union(polls.select(none(source, entry), poll))


def parts_for(entries: int) -> int:
    """How many parts a backlog of that many entries is kept in, so that a part does not grow with the backlog."""
    return max(1, -(-entries // ENTRIES_PER_PART))


def by_poll(rows: DataFrame, least_parts: int = 1) -> DataFrame:
    """The rows of ``with_judged_polls`` with their ``poll_id``, dealt out by it, a small unit, whatever files they came in."""
    parts = max(least_parts, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    return rows.withColumn("poll_id", F.coalesce("poll.poll_id", "entry.poll_id")).repartition(parts, "poll_id")


def new_entries_of(batch: DataFrame) -> DataFrame:
    """The passing entries of a batch laid out ``by_poll``; as judged polls lie beside their entries, no row moves."""
    entry = [f"entry.{c}" for c in batch.select("entry.*").columns if c != "poll_id"]
    listed = batch.filter("entry IS NOT NULL").select("poll_id", *entry)
    judged = batch.filter("poll IS NOT NULL AND NOT poll.known").select("poll_id", "poll.mark_before_ms")
    return mk.with_dates(mk.distinct_entries(listed, placed=True)).join(judged, "poll_id").filter(mk.passes())


def standing(entries: DataFrame, raised: DataFrame, date: str = "entry_date_ms") -> DataFrame:
    """The entries that passed and that no poll raised later has withdrawn."""
    highest = raised.groupBy("poll_id").agg(F.max("mark_before_ms").alias("_mark"))
    kept = entries.join(highest, "poll_id", "left").filter(F.col("_mark").isNull() | (F.col(date) > F.col("_mark")))
    return kept.select(*entries.columns)


def withdrawn(entries: DataFrame, raised: DataFrame) -> DataFrame:
    """The entries that stood until the polls ``raised`` by one batch withdrew them."""
    date, was = F.col("entry_date_ms"), F.col("mark_was_ms")
    gone = entries.join(raised, "poll_id").filter((date <= F.col("mark_before_ms")) & (was.isNull() | (date > was)))
    return gone.select(*entries.columns)


def raised_polls(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every poll whose mark a late poll raised, over all batches so far."""
    return st.read_batches(spark, f"{checkpoint}/raised", RAISED_SCHEMA)


def run_entry_stream(
    spark: SparkSession,
    source: DataFrame,
    checkpoint: str,
    handle: Callable[[DataFrame, DataFrame | None, int], None],
    trigger: dict | None = None,
    least_parts: int = 1,
) -> StreamingQuery:
    """Start the entry stream; ``handle(new_entries, raised, batch_id)`` receives each batch's passing entries.

    New entries have all source columns plus ``entry_date_ms``, ``mark_value_ms``
    and ``mark_before_ms``. ``raised`` holds the known polls whose mark the batch
    raised, or is None when there are none, as in any batch in time order.
    ``trigger`` defaults to ``{"availableNow": True}``; a service would pass
    ``{"processingTime": "60 seconds"}``. A batch is kept in as many parts as a shuffle has, or in
    ``least_parts`` (see ``parts_for``) if these are more, as for a large backlog.
    """

    def on_batch(df: DataFrame, batch_id: int) -> None:
        # Kept as they were read, the entries of a large file would be one part, read whole by one task in each step.
        df = by_poll(df, least_parts).persist()
        try:
            polls = df.filter("poll IS NOT NULL").select("poll.*")
            if polls.isEmpty():
                return
            raised = polls.filter("known").drop("known")
            late = not raised.isEmpty()
            if late:
                st.write_batch(raised, f"{checkpoint}/raised", batch_id)
            handle(new_entries_of(df), raised if late else None, batch_id)
        finally:
            df.unpersist()

    st.use_state_store(spark)
    writer = with_judged_polls(source).writeStream.foreachBatch(on_batch).option("checkpointLocation", f"{checkpoint}/query")
    return writer.trigger(**(trigger or {"availableNow": True})).start()
