"""Near-duplicates by SimHash: 64-bit fingerprints that differ in few bits, found exactly.

A fingerprint bit is set if more than half of a text's shingle hashes have it.
Documents link when their fingerprints differ in at most ``radius`` bits, and
linked documents form groups.

Equal fingerprints are reduced to one first. Then comparison is tiled: cut into
``radius + 1`` segments, two fingerprints within the radius agree on at least one
segment, so the low bits of a segment gather everything that can be in range. As
many bits count as keep a gathering near one block of rows; a larger one is dealt
over pairs of blocks, each of bounded size. Within these, rows stand in order of their bit counts, tiles are compared by exclusive-or
and bit count, and tile pairs whose counts differ by more than the radius are
skipped. A task reports only as many links as connect its rows, so a group of
``n`` copies never yields its n² pairs.

Defined results: a text without words has the fingerprint zero, linked like any
other; null documents ids take part but never name a group that has another id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.components import connected
from feedlens.session import new_work_dir, work_root
from feedlens.sources.slices import slices

SHINGLE = 4
RADIUS = 4
SEED = 42
BLOCK = 2048
TILE = 512


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """The 64-bit SimHash of a whole text; white space and the case of A-Z do not count."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in spans], np.uint64)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The ``keys`` of each row (longs) and its ``fingerprint`` (the 64 bits as a signed long)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            fp = np.array([fingerprint(t, shingle) for t in b.column("text").to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(b.column(k) for k in keys), pa.array(fp)], names=[*keys, "fingerprint"])

    return docs.select(*keys, "text").mapInArrow(run, ", ".join(f"{k} long" for k in (*keys, "fingerprint")))


def _near_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions in ``a`` and ``b`` of all fingerprints within the radius, tile by tile; both in order of bit count."""
    ca, cb = np.bitwise_count(a).astype(np.int64), np.bitwise_count(b).astype(np.int64)
    for i in range(0, len(a), TILE):
        low, high = ca[i] - radius, ca[min(i + TILE, len(a)) - 1] + radius
        for j in range(0, len(b), TILE):
            if cb[j] > high or cb[min(j + TILE, len(b)) - 1] < low:
                continue
            near = np.bitwise_count(a[i : i + TILE, None] ^ b[None, j : j + TILE]) <= radius
            x, y = np.nonzero(near)
            yield x + i, y + j


def _forest(n: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """For each of ``n`` rows the smallest row that the pairs connect it to."""
    label = np.arange(n)
    for x, y in pairs:
        while len(x):
            a, b = label[x], label[y]
            apart = a != b
            if not apart.any():
                break
            x, y = x[apart], y[apart]
            high, low = np.maximum(a[apart], b[apart]), np.minimum(a[apart], b[apart])
            np.minimum.at(label, high, low)
            while True:
                further = label[label]
                if (further == label).all():
                    break
                label = further
    return label


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(a, b)`` that connect all fingerprints of ``distinct`` within the radius of one another."""
    width = 64 // (radius + 1)
    bits = min(width, (distinct.count() // BLOCK).bit_length())
    fp = F.col("fingerprint")
    segments = F.array(
        *(
            F.struct(F.lit(i).alias("seg"), F.shiftrightunsigned(fp, i * width).bitwiseAND((1 << bits) - 1).alias("value"))
            for i in range(radius + 1 if bits else 1)
        )
    )
    dealt = distinct.select("fingerprint", F.inline(segments))
    sizes = dealt.groupBy("seg", "value").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    tasks = (
        dealt.join(sizes, ["seg", "value"])
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select(
            "fingerprint", "seg", "value", "own",
            F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"),
        )
    )

    def compare(pdf: pd.DataFrame) -> pd.DataFrame:
        fps = pdf["fingerprint"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(np.bitwise_count(fps), kind="stable")
        fps, own = fps[order], pdf["own"].to_numpy()[order]
        left, right = np.flatnonzero(own == pdf["first"].iat[0]), np.flatnonzero(own == pdf["second"].iat[0])
        label = _forest(len(fps), ((left[x], right[y]) for x, y in _near_pairs(fps[left], fps[right], radius)))
        linked = np.flatnonzero(label != np.arange(len(fps)))
        signed = fps.view(np.int64)
        return pd.DataFrame({"a": signed[label[linked]], "b": signed[linked]})

    return tasks.groupBy("seg", "value", "first", "second").applyInPandas(compare, "a long, b long").distinct()


def _first_of_groups(prints: DataFrame, value: Column, radius: int) -> DataFrame:
    """Each ``fingerprint`` of the stored ``prints`` with the smallest ``value`` in its group as ``first``."""
    nodes = prints.groupBy("fingerprint").agg(F.min(value).alias("own")).checkpoint()
    labels = connected(links(nodes.select("fingerprint"), radius))
    grouped = nodes.join(labels, nodes["fingerprint"] == labels["node"], "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    smallest = grouped.groupBy("root").agg(F.min("own").alias("first"))
    return grouped.join(smallest, "root").select("fingerprint", "first")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint``, ``component_id`` (the group's smallest ``doc_id``)."""
    work_root(docs.sparkSession)
    prints = fingerprints(docs, shingle).checkpoint()
    named = _first_of_groups(prints, F.col("doc_id"), radius).withColumnRenamed("first", "component_id")
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def deduplicated(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest ``doc_id``, rows without an id last.

    Ids may repeat or be missing, so rows are told apart by a number that is stored with them.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "near-duplicates")
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    numbered.write.parquet(folder)
    rows = spark.read.schema(numbered.schema).parquet(folder)
    prints = fingerprints(rows, shingle, ("doc_id", "_row")).checkpoint()
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row")
    dropped = prints.join(_first_of_groups(prints, order, radius), "fingerprint").filter(F.col("_row") != F.col("first._row"))
    return rows.join(dropped.select("_row"), "_row", "left_anti").select(*docs.columns)
