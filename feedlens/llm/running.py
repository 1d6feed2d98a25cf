"""Places and running sums along the ordered rows of each key, for keys of any size.

Rows are sorted by key and order over all partitions. A key that reaches over
several partitions takes up in each what the earlier ones left. Only one short
row per partition goes through the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.session import work_root


def _longs(batch: pa.RecordBatch, names: Sequence[str]) -> np.ndarray:
    found = [batch.column(batch.schema.get_field_index(n)).to_numpy(zero_copy_only=False) for n in names]
    return np.stack(found, axis=1).astype(np.int64).view(np.uint64) if found else np.zeros((batch.num_rows, 0), np.uint64)


def _scan(keys: np.ndarray, values: np.ndarray, carry: tuple | None, base: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, tuple]:
    """Places from 0, sums before and up to each row, and what the last key carries on. Sums wrap at 2^64."""
    n = len(keys)
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    group = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, n]))
    earlier, held = np.zeros(len(starts), np.int64), np.zeros((len(starts), values.shape[1]), np.uint64)
    if carry and carry[0] == keys[0]:
        earlier[0], held[0] = carry[1], carry[2]
    place = earlier[group] + np.arange(n) - starts[group]
    terms = values * np.power(np.uint64(base), place.astype(np.uint64))[:, None]
    before = np.cumsum(terms, axis=0, dtype=np.uint64) - terms
    before = before - before[starts][group] + held[group]
    upto = before + terms
    return place, before, upto, (keys[-1], int(place[-1]) + 1, upto[-1])


def along(rows: DataFrame, key: str, order: Sequence[str], sums: Sequence[str] = (), base: int = 1) -> DataFrame:
    """Adds ``place`` (from 1), ``is_last``, and for each column in ``sums`` ``<name>_before`` and ``<name>_upto``.

    ``key`` and ``sums`` are longs without nulls. The value at place ``i`` counts
    ``base ** (i - 1)`` times, modulo 2^64, which makes the sums depend on the order.
    Nulls come first. Needs a checkpoint folder.
    """
    work_root(rows.sparkSession)
    by = [key, *order]
    placed = rows.repartitionByRange(*by).sortWithinPartitions(*by).withColumn("_part", F.spark_partition_id()).checkpoint()
    sums = list(sums)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, carry, part = None, None, None
        for b in batches:
            if b.num_rows:
                keys = _longs(b, [key])[:, 0].view(np.int64)
                if first is None:
                    first, part = keys[0], b.column(b.schema.get_field_index("_part"))[0].as_py()
                *_, carry = _scan(keys, _longs(b, sums), carry, base)
        if carry:
            yield pa.RecordBatch.from_pylist([{
                "part": part, "first": int(first), "last": int(carry[0]), "n": carry[1], "sums": carry[2].view(np.int64).tolist(),
            }], pa.schema([("part", pa.int32()), ("first", pa.int64()), ("last", pa.int64()), ("n", pa.int64()), ("sums", pa.list_(pa.int64()))]))

    short = placed.select("_part", *dict.fromkeys([key, *sums]))
    parts = sorted(short.mapInArrow(summarize, "part int, first long, last long, n long, sums array<long>").collect())
    carries, following, carry = {}, {}, None
    for i, p in enumerate(parts):
        carries[p["part"]] = carry
        following[p["part"]] = parts[i + 1]["first"] if i + 1 < len(parts) else None
        own = np.array(p["sums"], np.int64).view(np.uint64)
        if carry and p["first"] == p["last"] == carry[0]:
            power = np.power(np.uint64(base), np.array([carry[1]], np.uint64))
            carry = (carry[0], carry[1] + p["n"], carry[2] + own * power)
        else:
            carry = (p["last"], p["n"], own)
    names = [f"{s}_{end}" for s in sums for end in ("before", "upto")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, held = None, None

        def done(b: pa.RecordBatch, carry: tuple | None, after: int | None) -> tuple[pa.RecordBatch, tuple]:
            keys = _longs(b, [key])[:, 0].view(np.int64)
            place, before, upto, carry = _scan(keys, _longs(b, sums), carry, base)
            last = np.r_[keys[1:] != keys[:-1], after is None or after != keys[-1]]
            added = [x[:, i].copy().view(np.int64) for i in range(len(sums)) for x in (before, upto)]
            columns = [c for c, n in zip(b.columns, b.schema.names) if n != "_part"]
            kept = [n for n in b.schema.names if n != "_part"]
            new = [pa.array(place + 1), pa.array(last.astype(bool)), *map(pa.array, added)]
            return pa.RecordBatch.from_arrays([*columns, *new], names=[*kept, "place", "is_last", *names]), carry

        for b in batches:
            if not b.num_rows:
                continue
            if held is None:
                part = b.column(b.schema.get_field_index("_part"))[0].as_py()
                state = carries[part]
            else:
                out, state = done(held, state, int(_longs(b.slice(0, 1), [key])[0, 0].view(np.int64)))
                yield out
            held = b
        if held is not None:
            yield done(held, state, following[part])[0]

    added = [T.StructField("place", T.LongType()), T.StructField("is_last", T.BooleanType())]
    added += [T.StructField(n, T.LongType()) for n in names]
    return placed.mapInArrow(run, T.StructType([*rows.schema.fields, *added]))
