"""The tree of conversation openings: which turns do conversations share before they part?

Every distinct sequence of first turns is a node. Its digest is a running sum over
the turns, so no conversation is gathered in one place and texts are never moved:
only their hashes and lengths are.

Most openings belong to one conversation alone. A count-min sketch of all digests
shows that without a shuffle: it never counts too few, so a count of one is
proof, and the node is finished where it was read. Only openings that may be shared
are grouped exactly. The sketch has at least ``CELLS_PER_TURN`` cells for every turn up to
``MAX_CELLS`` cells; a fuller sketch proves less and sends more rows to the exact
grouping, with the same result.

Within the tree each node belongs to the smallest of its conversations. What a
conversation owns is the end of its own path, so sums over subtrees are sums over
members of one number per conversation.

Defined results: turns are ordered by ``turn``, nulls first, equal ones by their
hashes; a null role or text is an empty one; rows without ``conv_id`` take no part.
The root stands for the empty opening and there is none without conversations.
Texts are compared by 128 bits of hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.hot_keys import join_summary
from feedlens.llm.running import along
from feedlens.session import work_root

CELLS_PER_TURN = 8
MIN_CELLS = 1 << 16
MAX_CELLS = 1 << 26
BLOCK = 1 << 16
#: An odd number; its powers tell the places of turns apart.
BASE = 0x9E3779B97F4A7C15
KEY = ["a", "b"]
PARENT = ["parent_a", "parent_b"]


def _cells_of(column: pa.Array, cells: int) -> np.ndarray:
    """The sketch cells of 64-bit digests: their leading bits."""
    return (column.to_numpy(zero_copy_only=False).view(np.uint64) >> np.uint64(65 - cells.bit_length())).astype(np.int64)


def repeated_cells(openings: DataFrame, cells: int) -> np.ndarray:
    """For both rows of the sketch, one bit per cell: was it hit more than once?

    Counts above one are all alike here, so a task keeps two bits per cell, and sketches merge by bit operations.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, cells), np.uint8)
        for batch in batches:
            for lane in range(2):
                cell, n = np.unique(_cells_of(batch.column(lane), cells), return_counts=True)
                seen[lane, cell] = np.minimum(seen[lane, cell] + np.minimum(n, 2), 2)
        for i, block in enumerate(seen.reshape(-1, BLOCK)):
            if block.any():
                once, twice = np.packbits(block > 0).tobytes(), np.packbits(block > 1).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([once]), pa.array([twice])], names=["block", "once", "twice"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, once, twice in zip(*(c.to_pylist() for c in batch.columns)):
                new = np.stack([np.frombuffer(once, np.uint8), np.frombuffer(twice, np.uint8)])
                old = merged.setdefault(i, np.zeros_like(new))
                old[1] |= new[1] | (old[0] & new[0])
                old[0] |= new[0]
        for i, bits in merged.items():
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([bits[1].tobytes()])], names=["block", "twice"])

    parts = openings.select(*KEY).mapInArrow(run, "block int, once binary, twice binary")
    twice = np.zeros((2 * cells // BLOCK, BLOCK // 8), np.uint8)
    for r in parts.repartition("block").mapInArrow(merge, "block int, twice binary").toLocalIterator():
        twice[r["block"]] = np.frombuffer(r["twice"], np.uint8)
    return twice.reshape(2, -1)


def screened(openings: DataFrame, cells: int) -> DataFrame:
    """Adds ``shared`` and ``parent_shared``, false where the sketch proves that only one conversation begins so."""
    twice = openings.sparkSession.sparkContext.broadcast(repeated_cells(openings, cells))
    schema = openings.select("*", F.lit(True).alias("shared"), F.lit(True).alias("parent_shared")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            found = []
            for names in (KEY, PARENT):
                hit = np.ones(batch.num_rows, bool)
                for lane, name in enumerate(names):
                    cell = _cells_of(column(name), cells)
                    hit &= (twice.value[lane, cell >> 3] >> (7 - (cell & 7)).astype(np.uint8) & 1).astype(bool)
                found.append(hit)
            found[1] |= column("depth").to_numpy() == 1  # the root is everybody's
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=schema.names)

    return openings.mapInArrow(run, schema)


def _ends(members: DataFrame) -> DataFrame:
    """Per node the SHA-256 of its members' ids, ascending and comma-joined.

    The digest has to read the ids of a node in order, so they pass through one task as a sorted stream, a batch at a time.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        names = [*KEY, "ends_sha256"]
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b, ids = (c.to_numpy() for c in batch.columns)
            starts = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
            done = []
            for i, j in zip(starts, [*starts[1:], len(a)]):
                text = ",".join(map(str, ids[i:j].tolist())).encode()
                if node == (a[i], b[i]):
                    digest.update(b"," + text)
                else:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = (a[i], b[i]), hashlib.sha256(text)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], names=names)

    ordered = members.select(*KEY, "conv_id").repartition(*KEY).sortWithinPartitions(*KEY, "conv_id")
    return ordered.mapInArrow(run, "a long, b long, ends_sha256 string")


def openings(turns: DataFrame) -> DataFrame:
    """One row per turn: the digest of all turns up to it and of those before it, its depth and the length of its text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    short = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.xxhash64(role, text).alias("x"),
        F.xxhash64(F.lit(1), role, text).alias("y"), F.char_length(text).cast("long").alias("chars"),
    )
    return along(short, "conv_id", ["turn", "x", "y"], ["x", "y"], BASE).select(
        "conv_id", F.col("place").alias("depth"), F.col("x_upto").alias("a"), F.col("y_upto").alias("b"),
        F.col("x_before").alias("parent_a"), F.col("y_before").alias("parent_b"), "chars", "is_last",
    )


def tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. ``conversations``
    (``conv_id``) names those to count in the root even if they have no turn.

    Columns: ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (text that members beyond the first repeat, in the
    whole subtree) and ``ends_sha256`` (the members that end here).
    """
    work_root(turns.sparkSession)
    every = openings(turns)
    cells = min(MAX_CELLS, max(MIN_CELLS, 1 << (CELLS_PER_TURN * every.count()).bit_length()))
    every = screened(every, cells).checkpoint()
    alone = every.filter(~F.col("shared"))

    begun = every.filter("depth = 1").select("conv_id")
    roots = begun.select("conv_id", F.lit(False).alias("is_last"))
    if conversations is not None:
        ids = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id IS NOT NULL").distinct()
        roots = roots.union(ids.join(begun, "conv_id", "left_anti").select("conv_id", F.lit(True)))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = roots.select(
        "conv_id", zero.alias("depth"), zero.alias("a"), zero.alias("b"), none.alias("parent_a"), none.alias("parent_b"),
        zero.alias("chars"), "is_last",
    )
    shared = every.filter("shared").select(*roots.columns).unionByName(roots)

    nodes = shared.groupBy(*KEY).agg(
        F.min("conv_id").alias("owner"), F.min("depth").alias("depth"), F.count("*").alias("n_convs"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"), F.min("is_last").alias("is_leaf"),
        ((F.count("*") - 1) * F.max("chars")).alias("saved"),
    )
    nodes = along(nodes, "owner", ["depth"], ["saved"]).checkpoint()

    # What each conversation adds to every node it is a member of.
    count = lambda rows, saved, leaves, n: rows.select(
        F.col("owner").alias("conv_id") if "owner" in rows.columns else "conv_id",
        saved.alias("saved"), leaves.cast("long").alias("leaves"), n.cast("long").alias("n"),
    )
    given = count(nodes, F.col("saved"), F.col("is_leaf"), zero).union(count(alone.filter("is_last"), zero, F.lit(1), zero))
    given = given.union(count(shared, zero, zero, F.lit(1))).groupBy("conv_id").agg(
        F.sum("saved").alias("saved"), F.sum("leaves").alias("leaves"), F.sum("n").alias("n")
    ).checkpoint()
    members = join_summary(shared.select(*KEY, "conv_id", "depth"), given, ["conv_id"], "n", F.col("depth"))
    children = nodes.filter("depth > 0").select(*PARENT).union(alone.filter("parent_shared").select(*PARENT))
    sums = members.select(*KEY, "saved", "leaves", zero.alias("children")).union(
        children.select(*PARENT, zero, zero, F.lit(1).cast("long"))
    ).groupBy(*KEY).agg(F.sum("saved").alias("all_saved"), F.sum("leaves").alias("n_leaves"), F.sum("children").alias("n_children"))
    nodes = nodes.join(sums, KEY).join(_ends(shared.filter("is_last")), KEY, "left").checkpoint()

    # A node further down a conversation's own path has its parent there; only the first one's belongs to another.
    own = F.col("conv_id")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    found = nodes.select(
        F.col("owner").alias("conv_id"), "depth", *PARENT, "n_convs", "n_children", "n_leaves",
        (F.col("all_saved") - F.col("saved_before")).alias("saved_tokens"), F.coalesce("ends_sha256", nothing).alias("ends_sha256"),
        ((F.col("place") == 1) & (F.col("depth") > 0)).alias("joins"),
    )
    single = alone.select(
        "conv_id", "depth", *PARENT, F.lit(1).cast("long"), F.when(F.col("is_last"), 0).otherwise(1).cast("long"), F.lit(1).cast("long"),
        zero, F.when(F.col("is_last"), F.sha2(own.cast("string").cast("binary"), 256)).otherwise(nothing), F.col("parent_shared"),
    )
    both = found.union(single)
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("owner").alias("parent_conv_id"), "n_children")
    parents = parents.withColumnRenamed("n_children", "_n")
    joined = join_summary(both.filter("joins"), parents, PARENT, "_n", own).withColumn("parent_conv_id", F.coalesce("parent_conv_id", own))
    rest = both.filter("NOT joins").withColumn("parent_conv_id", F.when(F.col("depth") > 0, own))
    return joined.select(*rest.columns).union(rest).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
