"""Document fingerprints: the ``k`` smallest hashes of a text's word shingles.

Such a bottom-k sketch is a uniform sample of the distinct shingles, so two
sketches estimate how alike two texts are, how far one is contained in the
other, and how many distinct shingles a text has. Sketches of parts merge into
the sketch of the whole. Below ``k`` distinct shingles every estimate is exact.

Everything is a column expression on one row, evaluated in the JVM.

Defined results: a null text counts as empty; a text of fewer words than a
shingle is one shingle; a text without words has an empty sketch, which is
entirely like another empty one and entirely unlike any other. Equal texts have
equal sketches.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.words import let, words

SIZE = 256
SHINGLE = 5
_SPAN = float(2**64)


def sketch(text: Column, k: int = SIZE, shingle: int = SHINGLE) -> Column:
    """The ``k`` smallest distinct shingle hashes of a text, ascending (``array<bigint>``)."""

    def shingles(h: Column) -> Column:
        rolling = F.transform(
            F.sequence(F.lit(0), F.size(h) - shingle),
            lambda i: F.xxhash64(*(F.get(h, i + j) for j in range(shingle))),
        )
        return F.when(F.size(h) == 0, F.array().cast("array<bigint>")).when(
            F.size(h) < shingle, F.array(F.xxhash64(h))
        ).otherwise(rolling)

    hashed = F.transform(words(text), lambda w: F.xxhash64(w))
    return F.slice(F.sort_array(F.array_distinct(let(hashed, shingles))), 1, k)


def merge(a: Column, b: Column, k: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, k)


def merge_by(sketches: DataFrame, keys: Sequence[str], column: str, k: int = SIZE) -> DataFrame:
    """One sketch per key from the sketches of its parts; a key's task never sees more than ``k`` hashes per part."""
    hashes = sketches.select(*keys, F.explode(column).alias("_hash")).distinct()
    first = Window.partitionBy(*keys).orderBy("_hash")
    kept = hashes.withColumn("_n", F.row_number().over(first)).filter(F.col("_n") <= k)
    return kept.groupBy(*keys).agg(F.sort_array(F.collect_list("_hash")).alias(column))


def distinct_shingles(a: Column, k: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact below ``k``, else from the k-th smallest hash."""
    kth = (F.element_at(a, -1).cast("double") + F.lit(_SPAN / 2)) / F.lit(_SPAN)
    return F.when(F.size(a) < k, F.size(a).cast("double")).otherwise(F.lit(k - 1.0) / kth)


def resemblance(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of common shingles among all shingles of both texts, 0 to 1."""

    def share(union: Column) -> Column:
        common = F.size(F.array_intersect(F.array_intersect(union, a), b))
        return F.when(F.size(union) == 0, F.lit(1.0)).otherwise(common / F.size(union))

    return let(merge(a, b, k), share)


def containment(a: Column, b: Column, k: int = SIZE) -> Column:
    """Estimated share of the first text's shingles that the second has too, 0 to 1."""
    common = resemblance(a, b, k) * distinct_shingles(merge(a, b, k), k)
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.least(F.lit(1.0), common / distinct_shingles(a, k)))


def encode(a: Column) -> Column:
    """A sketch as text: its hashes as big-endian bytes in base 64, without line breaks."""
    digits = F.array_join(F.transform(a, lambda h: F.lpad(F.hex(h), 16, "0")), "")
    return F.regexp_replace(F.base64(F.unhex(digits)), "[\r\n]", "")
