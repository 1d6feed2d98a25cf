"""Crawled pages: one Arrow-batched stage reads each page into anchors and body text."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from feedlens.functions.htmldoc import read_page
from feedlens.sources.slices import slices

S = T.StringType()
ANCHOR = T.StructType([T.StructField("href", S), T.StructField("text", S)])
READ = T.StructType([
    T.StructField("snap_id", T.LongType()),
    T.StructField("anchors", T.ArrayType(ANCHOR)),
    T.StructField("body_text", S),
])
_ARROW = to_arrow_schema(READ)


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        rows = []
        for r in batch.to_pylist():
            page = read_page(r["html"])
            rows.append({"snap_id": r["snap_id"], "anchors": page["anchors"], "body_text": page["body_text"]})
        yield pa.RecordBatch.from_pylist(rows, schema=_ARROW)


def read_pages(snapshots: DataFrame) -> DataFrame:
    """``(snap_id, anchors, body_text)`` for every snapshot with html."""
    pages = snapshots.filter(F.col("html").isNotNull()).select("snap_id", "html")
    return pages.mapInArrow(_read_batches, READ)


def anchors(read: DataFrame) -> DataFrame:
    """One row per kept anchor, ``anchor_index`` from 0 per snapshot in document order."""
    return read.select("snap_id", F.posexplode("anchors").alias("anchor_index", "a")).select(
        "snap_id", F.col("anchor_index").cast("int").alias("anchor_index"),
        F.col("a.href").alias("href"), F.col("a.text").alias("text"),
    )


def with_content(snapshots: DataFrame) -> DataFrame:
    """Snapshots with html, which their ``anchors`` and ``body_text`` replace; other columns stay. Works on streams too."""
    kept = [f for f in snapshots.schema.fields if f.name != "html"]
    schema = T.StructType([*kept, *READ.fields[1:]])
    arrow = to_arrow_schema(T.StructType(READ.fields[1:]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            html = batch.column(batch.schema.get_field_index("html")).to_pylist()
            read = pa.RecordBatch.from_pylist([read_page(h) for h in html], schema=arrow)
            columns = [batch.column(batch.schema.get_field_index(f.name)) for f in kept]
            yield pa.RecordBatch.from_arrays([*columns, *read.columns], names=schema.names)

    return snapshots.mapInArrow(run, schema)
