"""A streaming source of one-minute ticks, whose position is stored in the query's checkpoint.

Acquisition jobs read it to learn which minutes are due. After a restart the ticks go on
where the last finished batch ended, so no planned fetch is repeated or skipped.
"""

from __future__ import annotations

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, SimpleDataSourceStreamReader

TICK_MS = 60_000


class TickReader(SimpleDataSourceStreamReader):
    def __init__(self, start_ms: int, end_ms: int | None):
        self.start_ms, self.end_ms = start_ms, end_ms

    def initialOffset(self) -> dict:
        return {"tick_ms": self.start_ms}

    def read(self, start: dict) -> tuple[Iterator[tuple], dict]:
        now = self.end_ms or int(time.time() * 1000)
        last = start["tick_ms"] + max(0, now - start["tick_ms"]) // TICK_MS * TICK_MS
        end = {"tick_ms": last}
        return self.readBetweenOffsets(start, end), end

    def readBetweenOffsets(self, start: dict, end: dict) -> Iterator[tuple]:
        return iter([(t,) for t in range(start["tick_ms"] + TICK_MS, end["tick_ms"] + 1, TICK_MS)])


class TickSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "minute_ticks"

    def schema(self) -> str:
        return "tick_ms long"

    def simpleStreamReader(self, schema) -> TickReader:
        end = self.options.get("end_ms")
        return TickReader(int(self.options["start_ms"]), int(end) if end else None)


def read_ticks(spark: SparkSession, start_ms: int, end_ms: int | None = None) -> DataFrame:
    """The ticks after ``start_ms`` as a stream, up to ``end_ms`` or else to the present."""
    spark.dataSource.register(TickSource)
    reader = spark.readStream.format("minute_ticks").option("start_ms", start_ms)
    return (reader.option("end_ms", end_ms) if end_ms else reader).load()
