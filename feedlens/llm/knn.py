"""Exact top-k search by inner product: a kNN join over Voronoi cells.

Pivots cut the vectors into cells, and queries into groups of nearby ones.
Summaries of the cells (radius, distances of the members closest to the pivot)
and of the groups (range of inner products with each pivot, largest norm) give
each group a score that its queries are sure to reach, and each cell a score that
its members cannot exceed for that group. A cell's vectors are sent only to the
groups for which that bound reaches the sure score. There, blocks of queries meet
blocks of vectors, and the best of each block are merged.

All numbers collected on the driver are summaries: at most ``PIVOTS`` cells by
``MAX_GROUPS`` groups. Scores are exact integers.

Defined results: vectors that are null, or hold null, NaN or infinite components,
take no part, nor do vectors of another length than the most common one. Repeated
rows count once. Fewer candidates than ``k`` give fewer rows. Ties go to the
smaller id. A row never matches its own id, while another id with the same vector
does.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import work_root

PIVOTS = 64
MAX_GROUPS = 1024
QUERY_BLOCK = 1024
DATA_BLOCK = 8192


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.float64) if len(column) else np.zeros((0, 0))


def _cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Adds the nearest pivot (``cell``) and the distance to it (``away``)."""
    norms = (pivots**2).sum(axis=1)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                v = _matrix(b["v"])
                far = norms - 2 * v @ pivots.T
                cell = far.argmin(axis=1)
                squared = far[np.arange(len(v)), cell] + (v**2).sum(axis=1)
                yield b.assign(cell=cell.astype(np.int32), away=np.sqrt(np.maximum(squared, 0)))

    return vectors.mapInPandas(run, "id long, v array<long>, is_query boolean, cell int, away double")


def _group_summaries(queries: DataFrame, pivots: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per group of queries: least and greatest inner product with every pivot, and the largest norm."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            if len(b):
                v = _matrix(b["v"])
                with_pivots = v @ pivots.T
                norm = np.sqrt((v**2).sum(axis=1))
                for g in np.unique(b["grp"]):
                    own = (b["grp"] == g).to_numpy()
                    yield pd.DataFrame({
                        "grp": g, "pivot": np.arange(len(pivots)), "low": with_pivots[own].min(axis=0),
                        "high": with_pivots[own].max(axis=0), "norm": norm[own].max(),
                    })

    parts = queries.mapInPandas(run, "grp int, pivot int, low double, high double, norm double")
    rows = parts.groupBy("grp", "pivot").agg(F.min("low"), F.max("high"), F.max("norm")).toPandas().to_numpy()
    low, high, norm = np.zeros((groups, len(pivots))), np.zeros((groups, len(pivots))), np.zeros(groups)
    g, p = rows[:, 0].astype(int), rows[:, 1].astype(int)
    low[g, p], high[g, p], norm[g] = rows[:, 2], rows[:, 3], rows[:, 4]
    return low, high, norm


def top_k(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank``, ``id``, ``score``: the ``k`` best other rows for each row where ``queries`` holds.

    ``vectors`` has ``id`` (long) and ``v`` (``array<bigint>``).
    """
    spark = vectors.sparkSession
    work_root(spark)
    result = "query_id long, id long, score long"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    rank = F.row_number().over(best)
    length = vectors.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], result).withColumn("rank", rank).select("query_id", "rank", "id", "score")
    usable = vectors.filter(F.size("v") == length["n"]).select("id", "v", F.coalesce(queries, F.lit(False)).alias("is_query"))
    usable = usable.dropDuplicates(["id", "v"])
    picked = usable.select("v").distinct().orderBy(F.xxhash64("v")).limit(PIVOTS).collect()
    pivots = np.array([r["v"] for r in picked], np.float64)

    placed = _cells(usable, pivots).checkpoint()
    closest = Window.partitionBy("cell").orderBy("away")
    sure = placed.withColumn("n", F.row_number().over(closest)).filter(F.col("n") <= k + 1)
    sure = dict(sure.groupBy("cell").agg(F.when(F.count("*") == k + 1, F.max("away"))).toPandas().to_numpy())
    cells = placed.groupBy("cell").agg(
        F.max("away").alias("radius"), F.count("*").alias("n"), F.count_if("is_query").alias("q")
    ).orderBy("cell").collect()
    asked = sum(c["q"] for c in cells)

    # Queries of neighbouring cells form a group; cells are chained by similarity from the first pivot on.
    groups = int(max(1, min(MAX_GROUPS, len(cells), asked // QUERY_BLOCK)))
    chain, left = [0], set(range(1, len(pivots)))
    while left:
        chain.append(max(left, key=lambda j: (pivots[chain[-1]] @ pivots[j], -j)))
        left.remove(chain[-1])
    held = {c["cell"]: c["q"] for c in cells}
    group_of, seen = [0] * len(pivots), 0
    for j in chain:
        group_of[j] = min(groups - 1, seen * groups // max(1, asked))
        seen += held.get(j, 0)
    asking = placed.filter("is_query").withColumn("grp", F.get(F.lit(group_of), F.col("cell")))
    low, high, norm = _group_summaries(asking, pivots, groups)

    reach = np.full(groups, -np.inf)
    for j, away in sure.items():
        if away is not None and not np.isnan(away):
            reach = np.maximum(reach, low[:, int(j)] - norm * away)
    needs: list[list[int]] = [[] for _ in pivots]
    rows_for = np.zeros(groups, np.int64)
    for c in cells:
        slack = 1e-6 * (1 + np.abs(high[:, c["cell"]]) + norm * c["radius"])
        wanted = np.flatnonzero(high[:, c["cell"]] + norm * c["radius"] + slack >= reach)
        needs[c["cell"]] = wanted.tolist()
        rows_for[wanted] += c["n"]
    blocks = F.lit([int(-(-n // DATA_BLOCK)) or 1 for n in rows_for])
    query_blocks = [0] * groups
    for c in cells:
        query_blocks[group_of[c["cell"]]] += c["q"]
    query_blocks = F.lit([int(-(-n // QUERY_BLOCK)) or 1 for n in query_blocks])

    part = F.pmod(F.xxhash64("id", "v"), F.get(blocks, F.col("grp"))).cast("int")
    query_part = F.pmod(F.xxhash64("id", "v"), F.get(query_blocks, F.col("grp"))).cast("int")
    lists = F.array(*(F.lit(n).cast("array<int>") for n in needs))
    data = placed.select("id", "v", F.explode(F.get(lists, F.col("cell"))).alias("grp")).withColumn("part", part)
    data = data.withColumn("qpart", F.explode(F.sequence(F.lit(0), F.get(query_blocks, F.col("grp")) - 1)))
    sent = asking.select("id", "v", "grp", query_part.alias("qpart")).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.get(blocks, F.col("grp")) - 1))
    )

    def solve(q: pd.DataFrame, d: pd.DataFrame) -> pd.DataFrame:
        if not len(q) or not len(d):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype=np.int64)
        d = d.sort_values("id", kind="stable")
        a, b = _matrix(q["v"]), _matrix(d["v"])
        exact = np.abs(a).max() * np.abs(b).max() * a.shape[1] < 2**53
        if not exact:
            a, b = np.stack(q["v"].to_numpy()), np.stack(d["v"].to_numpy())
        ids, found = d["id"].to_numpy(np.int64), []
        for qid, row in zip(q["id"].to_numpy(np.int64), a):
            score = (b @ row).astype(np.int64)
            take = min(len(ids), k + 1)
            least = np.partition(score, len(ids) - take)[len(ids) - take]
            top = np.flatnonzero(score >= least)
            top = top[np.argsort(-score[top], kind="stable")]
            top = top[ids[top] != qid][:k]
            found.append(pd.DataFrame({"query_id": qid, "id": ids[top], "score": score[top]}))
        return pd.concat(found)

    keys = ["grp", "part", "qpart"]
    near = sent.groupBy(*keys).cogroup(data.groupBy(*keys)).applyInPandas(solve, result)
    return near.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "id", "score")
