"""Report blocks of a stream: one text block per 60-second batch of poll time, whatever the micro-batches.

A micro-batch can bring rows for several such batches, and late rows for earlier
ones. It writes the blocks it touched again as a whole, so a block always holds all
of its rows:

    <report>/rows/batch=N       the lines of the blocks that micro-batch N wrote
    <report>/text/batch=T       the newest block of the batch that starts at T, as text

``report_rows`` reads the newest version of each block. A block whose rows were all
withdrawn leaves a row without a line there, and its text stays as it was printed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators.report import BATCH_MS, batch_start
from feedlens.streaming import batches as st

SCHEMA = "batch_start_ms long, line_no int, line string"


def touched_rows(rows: DataFrame, touched: DataFrame) -> DataFrame:
    """The rows of the 60-second batches in ``touched`` (``batch_start_ms``), read by their range of poll times."""
    span = touched.agg(F.min("batch_start_ms").alias("a"), F.max("batch_start_ms").alias("b")).first()
    if span["a"] is None:
        return rows.limit(0).withColumn("batch_start_ms", batch_start())
    near = rows.filter((F.col("polled_ms") >= span["a"]) & (F.col("polled_ms") < span["b"] + BATCH_MS))
    return near.withColumn("batch_start_ms", batch_start()).join(touched, "batch_start_ms", "left_semi")


def packed_lines(lines: DataFrame) -> DataFrame:
    """The ``line`` column in order, many lines to a row and compressed: the console's process receives every line."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                yield pa.RecordBatch.from_pydict({"lines": [zlib.compress("\n".join(map(str, b.column(0).to_pylist())).encode())]})

    return lines.select("line").mapInArrow(pack, "lines binary")


def write_blocks(lines: DataFrame, touched: DataFrame, report: str, batch_id: int, console: bool) -> None:
    """Write the blocks ``lines`` (``batch_start_ms``, ``line_no``, ``line``) of the ``touched`` batches."""
    emptied = touched.join(lines.select("batch_start_ms").distinct(), "batch_start_ms", "left_anti").select(
        "batch_start_ms", F.lit(-1).alias("line_no"), F.lit(None).cast("string").alias("line")
    )
    st.write_batch(lines.select("batch_start_ms", "line_no", "line").union(emptied), f"{report}/rows", batch_id)
    spark = lines.sparkSession
    written = spark.read.schema(SCHEMA).parquet(f"{report}/rows/batch={batch_id}").filter("line_no >= 0")
    # Ranges of lines become part files in order, so a block of any length is written by many tasks. A backlog
    # has thousands of small blocks, each a folder; a fixed number of ranges keeps them from being written one by one.
    order = ["batch_start_ms", "line_no"]
    text = written.repartitionByRange(spark.sparkContext.defaultParallelism, *order).sortWithinPartitions(*order).select(F.col("batch_start_ms").alias("batch"), "line")
    text.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch").text(f"{report}/text")
    if console:
        for chunk in packed_lines(written.orderBy(*order)).toLocalIterator():
            print(zlib.decompress(chunk.lines).decode())


def report_rows(spark: SparkSession, report: str) -> DataFrame:
    """The lines of every block as they stand, each block by its newest version."""
    rows = st.read_batches(spark, f"{report}/rows", SCHEMA)
    newest = rows.groupBy("batch_start_ms").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["batch_start_ms", "batch"]).filter("line_no >= 0").select("batch_start_ms", "line_no", "line")
