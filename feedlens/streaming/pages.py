"""Watching pages as a stream: which fetched pages are new, expired or changed, in any order of arrival.

The history of each page lives in Spark's state store, keyed by site and URL: its
current baseline, and per crawl whether the crawl's root linked to the page and what
was fetched. A root's links are sent to the pages they lead to, so a page learns there
that it belongs to the crawl, whichever arrives first.

A page fetched after its baseline is judged by the baseline alone. One that proves
older than the baseline, or replaces what was judged, reopens the page: all its
snapshots are judged again, one text at a time.

HTML does not pass through the state operator. It is stored per micro-batch, and joined with the
verdicts of the batch:

    <out>/fetched/batch=N   the pages that batch N brought
    <out>/emitted/batch=N   verdicts of batch N; a null reason takes an earlier one back
    <out>/report            report blocks of the emitted pages, if asked for

A replayed batch overwrites its own partitions, so no page is emitted twice.
Thresholds and cache times are those of the current settings, also after a restart
with others.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from feedlens.functions.urls import resolve_link
from feedlens.operators import baselines as bl
from feedlens.operators import crawl as cr
from feedlens.operators import report as rp
from feedlens.operators.edits import levenshtein
from feedlens.sources import pages as pg
from feedlens.streaming import reports as rs
from feedlens.streaming import batches as st

EMITTED_COLUMNS = ["snap_id", "crawl_id", "site_url", "url", "polled_ms", "html", "reason"]
EMITTED_SCHEMA = "snap_id long, crawl_id long, site_url string, url string, polled_ms long, html string, reason string"
FETCHED_SCHEMA = "snap_id long, crawl_id long, site_url string, url string, polled_ms long, html string"
VERDICT_SCHEMA = "snap_id long, polled_ms long, reason string"
PAGE_SCHEMA = (
    "site_url string, url string, baseline_snap_id long, baseline_ms long, baseline_text string, "
    "expires_ms long, last_seen_ms long, emitted long"
)


class PageHistory(StatefulProcessor):
    """Judges the snapshots of one page. ``remember_ms`` bounds how long the texts of past crawls are kept."""

    def __init__(self, remember_ms: int | None = None):
        self.remember_ms = remember_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.baseline = handle.getValueState("baseline", "snap_id long, polled_ms long, text string, last_ms long, emitted long")
        self.crawls = handle.getMapState(
            "crawls", "crawl_id long", "linked boolean, snap_id long, polled_ms long, text string", ttlDurationMs=self.remember_ms
        )

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        seen: dict[int, list] = {}
        for chunk in rows:
            for r in chunk.itertuples(index=False):
                linked, snap = seen.get(r.crawl_id, (False, None))
                if not pd.isna(r.snap_id) and (snap is None or r.snap_id < snap[0]):
                    snap = (int(r.snap_id), int(r.polled_ms), r.text)
                seen[r.crawl_id] = [linked or r.linked, snap]
                self.ttl_ms, self.threshold = int(r.ttl_ms), r.threshold
        base = self.baseline.get()
        base = base and tuple(base)
        due, texts, reopened = [], {}, False
        for crawl, (linked, snap) in seen.items():
            old = tuple(self.crawls.getValue((crawl,))) if self.crawls.containsKey((crawl,)) else (False, None, None, None)
            held = old[1:] if old[1] is not None else None
            linked, first = bool(linked or old[0]), min((s for s in (snap, held) if s), key=lambda s: s[0], default=None)
            if (linked, first) == (old[0], held):
                continue
            self.crawls.updateValue((crawl,), (linked, *(first or (None, None, None))))
            if linked and first:
                due.append((first[1], first[0], crawl))
                texts[crawl] = first[2]
                reopened |= old[0] and held is not None or base is not None and (first[1], first[0]) < (base[1], base[0])
        if not due:
            return
        if reopened:
            due = [(r[2], r[1], k[0]) for k, r in self.crawls.iterator() if r[0] and r[1] is not None]
            base = None
        verdicts = []
        for polled_ms, snap_id, crawl in sorted(due):
            text = self.crawls.getValue((crawl,))[3] if reopened else texts[crawl]
            reason = self._reason(base, polled_ms, text)
            last, emitted = (base[3], base[4]) if base else (polled_ms, 0)
            kept = (snap_id, polled_ms, text) if reason in ("new", "expired") else base[:3]
            base = (*kept, max(last, polled_ms), emitted + (reason is not None))
            verdicts.append((snap_id, polled_ms, reason))
        self.baseline.update(base)
        yield self.result(key, verdicts, base)

    def _reason(self, base: tuple | None, polled_ms: int, text: str) -> str | None:
        if base is None:
            return "new"
        if polled_ms > base[1] + self.ttl_ms:
            return "expired"
        if text == base[2]:
            return None
        return "changed" if levenshtein(base[2], text) / (len(base[2]) + len(text)) > self.threshold else None

    def result(self, key: tuple, verdicts: list[tuple], base: tuple) -> pd.DataFrame:
        return pd.DataFrame(verdicts, columns=["snap_id", "polled_ms", "reason"])


class PageTable(PageHistory):
    """Returns the page's row of the page table instead of the verdicts."""

    def result(self, key: tuple, verdicts: list[tuple], base: tuple) -> pd.DataFrame:
        row = (*key, *base[:3], base[1] + self.ttl_ms, *base[3:])
        return pd.DataFrame([row], columns=[c.split()[0] for c in PAGE_SCHEMA.split(", ")])


def _judged(rows: DataFrame, processor: PageHistory, schema: str) -> DataFrame:
    mode = "ProcessingTime" if processor.remember_ms else "None"
    return rows.groupBy(*bl.KEYS).transformWithStateInPandas(processor, schema, "Append", mode)


def _sightings(snaps: DataFrame, settings: DataFrame) -> DataFrame:
    """Per page and crawl what was fetched, and which pages the crawl's root links to."""
    read = pg.with_content(snaps.filter("html IS NOT NULL").join(settings, "site_url"))
    site, none = F.col("site_url"), F.lit(None)
    row = lambda url, snap_id, polled_ms, text, linked: F.struct(
        url.alias("url"), snap_id.cast("long").alias("snap_id"), polled_ms.cast("long").alias("polled_ms"),
        text.cast("string").alias("text"), linked.alias("linked"),
    )
    targets = F.array_distinct(F.transform("anchors", lambda a: resolve_link(site, a["href"])))
    followed = F.filter(targets, lambda url: cr.scope_reason(site, url) == "followed")
    links = F.transform(followed, lambda url: row(url, none, none, none, F.lit(True)))
    own = F.array(row(F.col("url"), F.col("snap_id"), F.col("polled_ms"), F.col("body_text"), cr.is_root()))
    every = F.when(cr.is_root() & (F.col("max_depth") >= 1), F.concat(own, links)).otherwise(own)
    return read.select("site_url", "crawl_id", "ttl_ms", "threshold", F.explode(every).alias("s")).select("*", "s.*").drop("s")


def _with_html(spark: SparkSession, verdicts: DataFrame, out: str) -> DataFrame:
    """The verdicts with their pages, of which earlier batches may have brought some; these are found by time."""
    span = verdicts.agg(F.min("polled_ms").alias("a"), F.max("polled_ms").alias("b")).first()
    pages = st.read_batches(spark, f"{out}/fetched", FETCHED_SCHEMA).filter(F.col("polled_ms").between(span["a"], span["b"]))
    html = F.when(F.col("reason").isNotNull(), F.col("html")).alias("html")
    found = pages.drop("polled_ms", "batch").dropDuplicates(["snap_id"]).join(verdicts, "snap_id")
    return found.select(*(html if c == "html" else c for c in EMITTED_COLUMNS))


def emitted_pages(spark: SparkSession, out: str) -> DataFrame:
    """The pages emitted so far, each snapshot by its newest verdict."""
    rows = st.read_batches(spark, f"{out}/emitted", EMITTED_SCHEMA)
    newest = rows.groupBy("snap_id").agg(F.max("batch").alias("batch"))
    return rows.filter("reason IS NOT NULL").join(newest, ["snap_id", "batch"]).select(*EMITTED_COLUMNS)


def run_watch_stream(spark: SparkSession, source: DataFrame, settings: DataFrame, out: str, trigger: dict | None = None,
                     report: bool = False, console: bool = True, remember_ms: int | None = None) -> StreamingQuery:
    """Start the watch stream over page snapshots (see ``emitted_pages``).

    ``remember_ms`` drops the state of crawls that long after they came, by the
    clock; it needs a processing-time trigger. By default nothing is dropped.
    """

    def on_batch(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        try:
            st.write_batch(df.filter("page IS NOT NULL").select("page.*"), f"{out}/fetched", batch_id)
            verdicts = df.filter("verdict IS NOT NULL").select("verdict.*")
            if verdicts.isEmpty():
                return
            st.write_batch(_with_html(spark, verdicts, out), f"{out}/emitted", batch_id)
            if report:
                touched = verdicts.select(rp.batch_start().alias("batch_start_ms")).distinct()
                pages = rs.touched_rows(emitted_pages(spark, out).drop("html"), touched)
                rs.write_blocks(rp.page_blocks(pages), touched, f"{out}/report", batch_id, console)
        finally:
            df.unpersist()

    pages = source.filter("html IS NOT NULL").select(F.struct(*(c.split()[0] for c in FETCHED_SCHEMA.split(", "))).alias("page"))
    verdicts = _judged(_sightings(source, settings), PageHistory(remember_ms), VERDICT_SCHEMA)
    verdicts = verdicts.select(F.struct(*verdicts.columns).alias("verdict"))
    st.use_state_store(spark)
    writer = pages.unionByName(verdicts, allowMissingColumns=True).writeStream.foreachBatch(on_batch)
    return writer.option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def run_page_table_stream(spark: SparkSession, source: DataFrame, out: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep a table of every page's current baseline, one upsert per micro-batch (see ``current_pages``)."""
    rows = pg.with_content(source.filter("html IS NOT NULL")).select(
        *bl.KEYS, F.col("snap_id").alias("crawl_id"), "snap_id", "polled_ms", F.col("body_text").alias("text"), F.lit(True).alias("linked"),
        F.lit(bl.DEFAULT_TTL_MS).cast("long").alias("ttl_ms"), F.lit(bl.DEFAULT_THRESHOLD).alias("threshold"),
    )
    st.use_state_store(spark)
    writer = _judged(rows, PageTable(), PAGE_SCHEMA).writeStream.foreachBatch(lambda df, batch_id: st.write_batch(df, f"{out}/pages", batch_id))
    return writer.option("checkpointLocation", f"{out}/checkpoint").trigger(**(trigger or {"availableNow": True})).start()


def current_pages(spark: SparkSession, out: str) -> DataFrame:
    """The page table: for every page, the row of the latest batch that touched it."""
    rows = st.read_batches(spark, f"{out}/pages", PAGE_SCHEMA)
    newest = rows.groupBy(*bl.KEYS).agg(F.max("batch").alias("batch"))
    return rows.join(newest, [*bl.KEYS, "batch"]).select(*(c.split()[0] for c in PAGE_SCHEMA.split(", ")))
