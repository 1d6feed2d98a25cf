"""Packing tokenized documents into training sequences of a fixed length with little padding.

A document longer than a sequence is cut into full sequences and a rest. Piece
lengths are counted in a histogram of ``GRAINS`` classes. All combinations of up
to three classes that fill a sequence are enumerated, and non-negative least
squares finds how often to repeat each so that together they use up the
histogram. The counts are rounded, and what is left over is packed greedily,
longest first. That plan is made of counts, so its size does not depend on the
number of documents. Pieces then find their place by their number within their
class, which running totals over parts of a class give without ordering it as a
whole.

Defined results: a null or empty text is a document of the end id alone; repeated
documents are packed once each; an empty table gives no sequence.
"""

from __future__ import annotations

import base64
import functools
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import work_root
from feedlens.sources.slices import slices

WINDOW = 2048
END_ID = 1
#: The one special token of the vocabulary; its id follows those of the ordinary tokens.
END_OF_TEXT = "<|endoftext|>"
GRAINS = 128
PIECES_PER_PART = 4096
#: How a text is split before its parts are encoded; it belongs to the vocabulary.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def default_vocabulary() -> str:
    """The byte-level BPE rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@functools.lru_cache(1)  # building it costs a worker more than encoding a batch does
def encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from text to token ids as little-endian unsigned 32-bit integers."""
    import tiktoken

    vocabulary = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    special = {END_OF_TEXT: len(vocabulary)}
    bpe = tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=vocabulary, special_tokens=special)
    return lambda text: bpe.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def token_pieces(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, end_id: int = END_ID,
                 short: bool = False) -> DataFrame:
    """Every document's ids and the end id, cut at ``window``.

    Columns: ``doc_id``, ``start`` (ids before the piece), ``length``, ``doc_tokens``,
    ``ids`` (binary, little-endian unsigned 32-bit, or 16-bit if ``short``).
    """
    with open(vocabulary or default_vocabulary(), "rb") as f:
        ranks = f.read()
    end = np.array([end_id], "<u4").tobytes()

    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "length", "doc_tokens")] + [("ids", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks)
        for b in slices(batches):
            rows = []
            for doc_id, text in zip(*(c.to_pylist() for c in b.columns)):
                ids = encode(text or "") + end
                n = len(ids) // 4
                for at in range(0, n, window):
                    piece = ids[4 * at : 4 * (at + window)]
                    length = len(piece) // 4
                    rows.append((doc_id, at, length, n, np.frombuffer(piece, "<u4").astype("<u2").tobytes() if short else piece))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, start long, length long, doc_tokens long, ids binary")


def combinations(grains: int = GRAINS) -> list[tuple[int, ...]]:
    """All ways to fill ``grains`` with up to three classes, in ascending order."""
    pairs = [(a, grains - a) for a in range(1, grains // 2 + 1)]
    triples = [(a, b, grains - a - b) for a in range(1, grains // 3 + 1) for b in range(a, (grains - a) // 2 + 1)]
    return [(grains,), *pairs, *triples]


def nnls(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``x >= 0`` that minimises ``|a x - b|``, by the active-set method of Lawson and Hanson."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = np.where(free, -np.inf, a.T @ (b - a @ x))
        best = int(gain.argmax())
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while True:
            trial = np.zeros_like(x)
            trial[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            below = free & (trial <= 0)
            if not below.any():
                x = trial
                break
            step = np.min(x[below] / np.maximum(x[below] - trial[below], 1e-300))
            x = x + step * (trial - x)
            free &= x > 1e-12 * max(1.0, x.max())
            x[~free] = 0
    return x


def plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Which classes share a sequence, and how many such sequences there are.

    ``histogram[c]`` counts the pieces of class ``c`` (1 to ``GRAINS``). Every
    piece gets a place.
    """
    grains, left = len(histogram) - 1, histogram.astype(np.int64).copy()
    shapes = combinations(grains)
    uses = np.zeros((grains, len(shapes)))
    for j, shape in enumerate(shapes):
        for c in shape:
            uses[c - 1, j] += 1
    found = []

    def take(shape: tuple[int, ...], most: int) -> None:
        classes, need = np.unique(shape, return_counts=True)
        times = min(most, int((left[classes] // need).min()))
        if times > 0:
            left[classes] -= times * need
            found.append((shape, times))

    if left.sum():
        repeats = np.rint(nnls(uses, left[1:].astype(float))).astype(np.int64)
        for j in np.argsort(-repeats, kind="stable"):
            take(shapes[j], int(repeats[j]))
    while left.any():
        shape, room = [], grains
        used = np.zeros_like(left)
        while room and (fits := np.flatnonzero((left - used)[: room + 1] > 0)).size:
            shape.append(int(fits[-1]))
            used[fits[-1]] += 1
            room -= int(fits[-1])
        take(tuple(shape), int(left.max()))
    return found


def pack(pieces: DataFrame, window: int = WINDOW) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``start`` and ``length``.

    ``pieces`` is read several times; store it first if it is costly to make.
    """
    spark = pieces.sparkSession
    grain = -(-window // GRAINS)
    keyed = pieces.withColumn("_class", F.ceil(F.col("length") / grain).cast("int")).withColumn(
        "_hash", F.xxhash64("doc_id", "start", "length")
    )
    parts = max(1, keyed.count() // PIECES_PER_PART)
    keyed = keyed.withColumn("_part", F.pmod("_hash", F.lit(parts)).cast("int"))
    counts = keyed.groupBy("_class", "_part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("_class").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("_class", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))

    histogram = np.zeros(GRAINS + 1, np.int64)
    for c, n in counts.groupBy("_class").agg(F.sum("n")).collect():
        histogram[c] = n
    slots, used, sequence = [], np.zeros(GRAINS + 1, np.int64), 0
    for shape, times in plan(histogram):
        for place, c in enumerate(sorted(shape, reverse=True)):
            slots.append((c, int(used[c]), int(used[c]) + times, sequence, place))
            used[c] += times
        sequence += times
    slots = spark.createDataFrame(slots, "_class int, _from long, _to long, _sequence long, _place int")

    inside = Window.partitionBy("_class", "_part").orderBy("_hash", "doc_id", "start")
    numbered = keyed.withColumn("_n", F.row_number().over(inside) - 1).join(before, ["_class", "_part"])
    numbered = numbered.withColumn("_n", F.col("_n") + F.col("_before"))
    # The slots are bounded by the number of length classes, so they always fit a broadcast.
    placed = numbered.join(
        F.broadcast(slots.withColumnRenamed("_class", "_c")),
        (F.col("_class") == F.col("_c")) & (F.col("_n") >= F.col("_from")) & (F.col("_n") < F.col("_to")),
    ).withColumn("sequence_id", F.col("_sequence") + F.col("_n") - F.col("_from"))
    earlier = Window.partitionBy("sequence_id").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset")
    return placed.select(*pieces.columns, "sequence_id", offset)


def packed_documents(docs: DataFrame, vocabulary: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """The packed pieces with their token ids, which are moved once, after the places are known.

    Ids below 2^16 are stored and moved in half the space.
    """
    work_root(docs.sparkSession)
    with open(vocabulary or default_vocabulary(), "rb") as f:
        short = max(end_id, sum(1 for _ in f)) < 2**16
    pieces = token_pieces(docs, vocabulary, window, end_id, short).withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    packed = pieces.select("_row", "ids").join(pack(pieces.drop("ids"), window), "_row").drop("_row")
    return packed.mapInArrow(_widened, packed.schema) if short else packed


def _widened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with 32-bit instead of 16-bit ids."""
    for b in slices(batches, 1024):
        at = b.schema.get_field_index("ids")
        ids = [np.frombuffer(x, "<u2").astype("<u4").tobytes() for x in b.column(at).to_pylist()]
        yield b.set_column(at, b.schema.field(at), pa.array(ids, pa.binary()))
