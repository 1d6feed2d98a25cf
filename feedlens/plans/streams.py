"""Streaming jobs: new entries to a table, scoring with reports, windowed counts, and restarts.

Each job reads its table as a stream, runs to the end of the available input
(``availableNow``) and returns the table it wrote, so that the final result can
be compared with the batch job of the same name. As a service the same
functions take a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions import text as tx
from feedlens.ml import sentiment as ml
from feedlens.operators import marks as mk
from feedlens.operators import report as rp
from feedlens.session import new_work_dir
from feedlens.sources import feeds as fd
from feedlens.sources.tables import FEED_ITEMS, read_stream, read_table
from feedlens.plans.pages import site_settings
from feedlens.streaming import feeds as fs
from feedlens.streaming import pages as ps
from feedlens.streaming import reports as rs
from feedlens.streaming import batches as st

SCORED_SCHEMA = (
    "poll_id long, position int, feed_url string, polled_ms long, text string, prediction double, "
    "p_positive double, sentiment string, uri string, entry_date_ms long, change int"
)
SCORED_COLUMNS = ["poll_id", "position", "feed_url", "polled_ms", "text", "prediction", "p_positive", "sentiment"]
ENTRY_SCHEMA = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FEED_ITEMS.fields)


def _stop_when_done(query) -> None:
    query.awaitTermination()
    query.stop()


def new_entries_table(spark: SparkSession, source: DataFrame, checkpoint: str, table: str, trigger=None, least_parts: int = 1):
    """Append each batch's passing entries, with all entry columns, to ``table``.

    ``new_entries_in`` reads the table without the entries that late polls withdrew.
    """

    def handle(new: DataFrame, raised: DataFrame | None, batch_id: int) -> None:
        st.write_batch(new.select(*FEED_ITEMS.fieldNames()), table, batch_id)

    return fs.run_entry_stream(spark, source, checkpoint, handle, trigger, least_parts)


def new_entries_in(spark: SparkSession, checkpoint: str, table: str) -> DataFrame:
    """The entries table as it stands after all polls processed so far."""
    rows = st.read_batches(spark, table, ENTRY_SCHEMA).withColumn("_date", mk.entry_date())
    return fs.standing(rows, fs.raised_polls(spark, checkpoint), "_date").select(*FEED_ITEMS.fieldNames())


def new_entries_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the new entries of every feed into an entries table; marks survive restarts."""
    work = new_work_dir(spark, "new_entries_to_table")
    source, parts = read_stream(spark, data_dir, "feed_items"), fs.parts_for(read_table(spark, data_dir, "feed_items").count())
    _stop_when_done(new_entries_table(spark, source, f"{work}/checkpoint", f"{work}/entries", least_parts=parts))
    return new_entries_in(spark, f"{work}/checkpoint", f"{work}/entries")


def scoring_stream(spark: SparkSession, source: DataFrame, model, out: str, trigger=None, console: bool = True, least_parts: int = 1):
    """Score each batch's new entries, append them, and write the report blocks they belong to.

    The model is loaded once, before the stream starts. A batch with no scored
    row writes nothing. Under ``out`` lie the ``checkpoint``, the ``scored`` rows and the
    ``report`` (see ``feedlens.streaming.reports``). Scored rows are appended with ``change`` 1;
    when a late poll shows that entries scored before were not new, they are
    appended again with ``change`` -1, so sums over the table are right at any time.
    """

    def handle(new: DataFrame, raised: DataFrame | None, batch_id: int) -> None:
        texts = new.filter(F.col("description").isNotNull()).select(
            "poll_id", "position", "feed_url", "polled_ms", "uri", tx.normalize(F.col("description")).alias("text"), "entry_date_ms"
        )
        changes = ml.score(model, texts).select(*SCORED_COLUMNS, "uri", "entry_date_ms", F.lit(1).alias("change"))
        if raised is not None:
            earlier = st.read_batches(spark, f"{out}/scored", SCORED_SCHEMA).filter((F.col("batch") < batch_id) & (F.col("change") == 1))
            changes = changes.unionByName(fs.withdrawn(earlier.drop("batch"), raised).withColumn("change", F.lit(-1)))
        changes = changes.persist()
        try:
            if changes.isEmpty():
                return
            st.write_batch(changes, f"{out}/scored", batch_id)
            touched = changes.select(rp.batch_start().alias("batch_start_ms")).distinct().persist()
            rows = rs.touched_rows(scored_rows(spark, out), touched)
            lines = rp.blocks(rows, "batch_start_ms", "batch_start_ms").withColumnRenamed("batch", "batch_start_ms")
            rs.write_blocks(lines, touched, f"{out}/report", batch_id, console)
            touched.unpersist()
        finally:
            changes.unpersist()

    # Each batch is kept while it is judged and scored; contents, links and people take no part in that.
    source = source.select(
        "poll_id", "position", "feed_url", "polled_ms", "uri", F.col("description.value").alias("description"), "published_ms", "updated_ms"
    )
    return fs.run_entry_stream(spark, source, f"{out}/checkpoint", handle, trigger, least_parts)


def scored_rows(spark: SparkSession, out: str) -> DataFrame:
    """The rows that the scoring stream wrote under ``out``, without those that late polls withdrew."""
    rows = st.read_batches(spark, f"{out}/scored", SCORED_SCHEMA).filter("change = 1")
    return fs.standing(rows, fs.raised_polls(spark, f"{out}/checkpoint"))


def _run_scoring(spark: SparkSession, data_dir: str, kind: str) -> str:
    work = new_work_dir(spark, kind)
    # An empty first partition lets readers of the scored table start before any batch is scored.
    st.write_batch(spark.createDataFrame([], SCORED_SCHEMA), f"{work}/scored", -1)
    source, parts = read_stream(spark, data_dir, "feed_items"), fs.parts_for(read_table(spark, data_dir, "feed_items").count())
    _stop_when_done(scoring_stream(spark, source, ml.saved_model(spark, data_dir), work, least_parts=parts))
    return work


def score_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the entry stream, keep new entries, clean and score each description, report each batch."""
    return scored_rows(spark, _run_scoring(spark, data_dir, "score_feed_stream")).select(*SCORED_COLUMNS)


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report lines the scoring stream wrote, one block per non-empty 60-second batch."""
    return rs.report_rows(spark, f"{_run_scoring(spark, data_dir, 'report_sink')}/report")


def score_documents(spark: SparkSession, polls: DataFrame, model, out: str, console: bool = True) -> None:
    """Run the whole scoring job over a stream of fetched feed documents, as far as it reaches now.

    Three queries with checkpoints of their own: documents are parsed into
    ``<out>/parsed``, those that failed are set aside in ``<out>/rejects`` with the reason,
    and the entries of the others are scored (``scoring_stream``).
    """

    def append(rows: DataFrame, name: str) -> None:
        sink = rows.writeStream.format("parquet").option("path", f"{out}/{name}")
        _stop_when_done(sink.option("checkpointLocation", f"{out}/{name}_checkpoint").trigger(availableNow=True).start())

    append(fd.parse_polls(polls), "parsed")
    parsed = spark.readStream.schema(fd.PARSED_POLL).parquet(f"{out}/parsed")
    append(fd.rejects(parsed), "rejects")
    listed = spark.read.schema(fd.PARSED_POLL).parquet(f"{out}/parsed").agg(F.sum(F.size("entries.uri"))).first()[0]
    entries = fd.typed_entries(parsed).select(*FEED_ITEMS.fieldNames())
    _stop_when_done(scoring_stream(spark, entries, model, out, console=console, least_parts=fs.parts_for(listed or 0)))


def score_feed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """From raw feed documents to scored new entries, reports and rejected polls, in one job."""
    work = new_work_dir(spark, "score_feed_documents")
    score_documents(spark, read_stream(spark, data_dir, "feed_polls"), ml.saved_model(spark, data_dir), work)
    return scored_rows(spark, work).select("poll_id", "position", "feed_url", "polled_ms", "uri", *SCORED_COLUMNS[4:])


WINDOW_MS = 600_000
WINDOW_SCHEMA = "feed_url string, window_start_ms long, scored long, positive long"


def sentiment_window_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored new entries streamed into 10-minute per-feed counts held in checkpointed state.

    The scoring stream appends scored rows to a table; a second stream reads
    that table and keeps the counts as a streaming aggregation. No watermark is
    set, so no row is dropped as late. Entries withdrawn by late polls are taken
    off again. Each batch writes only the windows it changed; the newest count of a window holds.
    """
    work = _run_scoring(spark, data_dir, "sentiment_window_stream")
    scored = spark.readStream.schema(f"{SCORED_SCHEMA}, batch long").parquet(f"{work}/scored")
    counts = scored.groupBy(
        "feed_url", (F.floor(F.col("polled_ms") / WINDOW_MS) * WINDOW_MS).alias("window_start_ms")
    ).agg(F.sum("change").alias("scored"), F.sum(F.when(F.col("prediction") > 0, F.col("change")).otherwise(0)).alias("positive"))
    table = f"{work}/window_counts"

    q = (counts.writeStream.outputMode("update").foreachBatch(lambda df, batch_id: st.write_batch(df, table, batch_id))
         .option("checkpointLocation", f"{work}/window_checkpoint").trigger(availableNow=True).start())
    _stop_when_done(q)
    keys, values = ["feed_url", "window_start_ms"], ["scored", "positive"]
    rows = st.read_batches(spark, table, WINDOW_SCHEMA)
    newest = rows.groupBy(*keys).agg(F.max(F.struct("batch", *values)).alias("n")).filter("n.scored > 0")
    return newest.select(*keys, *[f"n.{v}" for v in values], (F.col("n.scored") - F.col("n.positive")).alias("negative"))


def restart_poll(items: DataFrame) -> int:
    """The poll in the middle of the global (polled_ms, poll_id) order."""
    polls = items.select("poll_id", "polled_ms").distinct()
    mid = polls.agg(F.percentile_approx("polled_ms", 0.5)).first()[0]
    return polls.filter(F.col("polled_ms") >= mid).agg(F.min(F.struct("polled_ms", "poll_id"))).first()[0]["poll_id"]


def feed_stream_resume(spark: SparkSession, data_dir: str, restart: int | None = None) -> DataFrame:
    """Entries a fresh restart after poll ``restart`` passes again, compared with a resumed run.

    Run A processes the polls up to the restart poll, stops, and resumes from
    its checkpoint for the rest; it equals the batch rule. Run B is the same up
    to there and then processes the rest with a new checkpoint, so its marks
    start empty and the backlog passes again. The rows that pass in B but not in
    A are returned; they can only come from the second part.
    """
    items = read_table(spark, data_dir, "feed_items")
    r = restart if restart is not None else restart_poll(items)
    r_ms = items.filter(F.col("poll_id") == r).agg(F.min("polled_ms")).first()[0]
    first = (F.col("polled_ms") < r_ms) | ((F.col("polled_ms") == r_ms) & (F.col("poll_id") <= r))
    work = new_work_dir(spark, "feed_stream_resume")
    items.filter(first).write.parquet(f"{work}/resumed/feed_items.parquet")
    items.filter(~first).write.parquet(f"{work}/fresh/feed_items.parquet")

    def run(kind: str) -> DataFrame:
        source, checkpoint, table = read_stream(spark, f"{work}/{kind}", "feed_items"), f"{work}/{kind}_state", f"{work}/{kind}_out"
        parts = fs.parts_for(read_table(spark, f"{work}/{kind}", "feed_items").count())
        _stop_when_done(new_entries_table(spark, source, checkpoint, table, least_parts=parts))
        return new_entries_in(spark, checkpoint, table)

    run("resumed")
    items.filter(~first).write.mode("append").parquet(f"{work}/resumed/feed_items.parquet")
    a, b = run("resumed"), run("fresh")
    return b.join(a, ["poll_id", "position"], "left_anti").dropDuplicates(["poll_id", "position"]).select(
        "poll_id", "position", "feed_url", F.lit("fresh_state").alias("restart_kind")
    )


def _watch(spark: SparkSession, data_dir: str, kind: str, report: bool) -> str:
    settings = site_settings(read_table(spark, data_dir, "watched_sites"))
    work = new_work_dir(spark, kind)
    _stop_when_done(ps.run_watch_stream(spark, read_stream(spark, data_dir, "page_snapshots"), settings, work, report=report))
    return work


def watch_sites_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Watch configured sites through the stored crawls, emitting new, expired and changed pages."""
    return ps.emitted_pages(spark, _watch(spark, data_dir, "watch_sites_stream", report=False))


def page_change_stream_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the pages that the watched sites emit, one text block per 60-second batch."""
    return rs.report_rows(spark, f"{_watch(spark, data_dir, 'page_change_stream_report', report=True)}/report")
