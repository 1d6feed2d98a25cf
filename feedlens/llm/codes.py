"""Compressing vectors into short codes: every part of a vector becomes the number of its nearest codebook entry.

Codebooks are learned in rounds: each part goes to its nearest entry, then each
entry moves to the mean of its parts, rounded down. Tasks add up their own parts,
so a round moves at most one row per entry and task.

The nearest entry is found by equal-average search. Entries are sorted by the sum
of their components. The squared gap between the sums of two vectors, divided by
their length, never exceeds their squared distance. So the search goes outward
from the part's own sum, a block of entries at a time, and leaves out what lies
beyond the best distance so far.

Defined results: vectors are integers and equally long, and their length is a
multiple of the number of parts; others raise an error. Equal vectors get equal
codes, and each row counts. With fewer rows than entries there are as many entries
as rows. Ties go to the entry with the lower number; entries that no part is
nearest to stay. An empty table gives no codebook and no codes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PARTS = 4
ENTRIES = 256
ROUNDS = 4
BLOCK = 32


def nearest(rows: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the number of the nearest entry of ``book`` and the squared distance to it, both exact."""
    length = rows.shape[1]
    reach = max(int(np.abs(rows).max(initial=0)), int(np.abs(book).max(initial=0)))
    # Whole numbers up to 2^53 are exact as floats; Python integers take over beyond.
    kind = np.float64 if 4 * length * length * (reach + 1) ** 2 < 2**53 else object
    rows, book = rows.astype(kind), book.astype(kind)
    sums, norms, own = book.sum(axis=1), (book * book).sum(axis=1), rows.sum(axis=1)
    by_sum = np.argsort(sums, kind="stable")
    blocks = [np.sort(by_sum[i : i + BLOCK]) for i in range(0, len(book), BLOCK)]
    low, high = [sums[b].min() for b in blocks], [sums[b].max() for b in blocks]
    home = np.maximum(np.searchsorted(np.array(low, kind), own, side="right") - 1, 0)
    squares = (rows * rows).sum(axis=1)
    best, found = np.full(len(rows), np.inf, kind), np.full(len(rows), len(book))
    for h in range(len(blocks)):
        members = np.flatnonzero(home == h)
        for b in sorted(range(len(blocks)), key=lambda b: abs(b - h)) if len(members) else ():
            gap = np.maximum(np.maximum(low[b] - own[members], own[members] - high[b]), 0)
            asked = members[(gap * gap <= best[members] * length).astype(bool)]
            if len(asked):
                away = norms[blocks[b]] - 2 * (rows[asked] @ book[blocks[b]].T)
                at = away.argmin(axis=1)
                away, entry = away[np.arange(len(asked)), at] + squares[asked], blocks[b][at]
                closer = ((away < best[asked]) | ((away == best[asked]) & (entry < found[asked]))).astype(bool)
                best[asked[closer]], found[asked[closer]] = away[closer], entry[closer]
    return found, best.astype(np.int64)


def _parts(batch: pa.RecordBatch, books: np.ndarray) -> np.ndarray:
    """The vectors of a batch as an array by part, row and component."""
    column = batch.column(batch.schema.get_field_index("v"))
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths != books.shape[0] * books.shape[2]).any():
        raise ValueError("vectors differ in length")
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(lengths), books.shape[0], books.shape[2]).swapaxes(0, 1)


def codebooks(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Integer entries by part, entry and component. ``vectors`` has ``id`` (long) and ``v`` (``array<bigint>``).

    The vectors with the smallest ids are the first entries. ``vectors`` is read once per round.
    """
    first = vectors.select("id", "v").orderBy(F.asc_nulls_last("id"), "v").limit(entries).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    if len({len(r["v"]) for r in first}) > 1 or len(first[0]["v"]) % parts:
        raise ValueError(f"vectors must be equally long and cut into {parts} equal parts")
    books = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, -1).swapaxes(0, 1).copy()
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round."""
    parts, entries, length = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros_like(books), np.zeros((parts, entries), np.int64)
        for b in batches:
            for p, rows in enumerate(_parts(b, books) if b.num_rows else ()):
                entry, _ = nearest(rows, books[p])
                np.add.at(total[p], entry, rows)
                count[p] += np.bincount(entry, minlength=entries)
        part, entry = np.nonzero(count)
        sums = pa.array(total[part, entry].tolist(), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part.astype(np.int32)), pa.array(entry.astype(np.int32)), pa.array(count[part, entry]), sums],
            names=["part", "entry", "n", "total"],
        )

    sums = vectors.select("v").mapInArrow(run, "part int, entry int, n long, total array<long>")
    sums = sums.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.get("total", F.lit(i))) for i in range(length))).alias("total"))
    moved = books.copy()
    for r in sums.collect():
        moved[r["part"], r["entry"]] = [t // r["n"] for t in r["total"]]
    return moved


def encode(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` without ``v`` but with ``code``, two hexadecimal digits a part, and ``error``, the squared distance."""
    kept = [f for f in vectors.schema.fields if f.name not in ("v", "code", "error")]
    schema = T.StructType([*kept, T.StructField("code", T.StringType()), T.StructField("error", T.LongType())])
    digits = max(2, len(f"{max(books.shape[1] - 1, 0):x}"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                found = [nearest(rows, books[p]) for p, rows in enumerate(_parts(b, books))]
                code = ["".join(f"{e:0{digits}x}" for e in row) for row in np.stack([f[0] for f in found], axis=1).tolist()]
                columns = [b.column(b.schema.get_field_index(f.name)) for f in kept]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(code), pa.array(sum(f[1] for f in found))], names=schema.names)

    return vectors.select("v", *(f.name for f in kept)).mapInArrow(run, schema)
