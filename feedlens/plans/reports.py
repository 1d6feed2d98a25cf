"""Report jobs over scored new entries, replayed in batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import report as rp
from feedlens.plans.sentiment import scored_new_entries


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scored new entry as a report line with its sentiment tag."""
    s = scored_new_entries(spark, data_dir)
    return s.select("poll_id", "position", rp.report_line(F.col("prediction"), F.col("text")).alias("line"))


def report_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report block of each 60-second batch of poll time with scored new entries."""
    s = scored_new_entries(spark, data_dir).withColumn("batch_start_ms", rp.batch_start())
    b = rp.blocks(s, "batch_start_ms", "batch_start_ms")
    return b.select(F.col("batch").alias("batch_start_ms"), "line_no", "line")
