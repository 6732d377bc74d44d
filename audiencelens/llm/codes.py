"""Compress vectors to a few bytes each, with every step exact.

Vectors are cut into parts, and each part is replaced by the number of the
nearest entry in a small codebook for its position.  Codebooks are learned by
k-means.  Components are turned into integers first, so neither the order of
rows nor the number of tasks can change a result.

Nearest entries come from matrix products.  The integers are broken into limbs
so small that float64 products and their sums stay below 2^53, where they are
exact; the products of the limbs are then put together in 64-bit integers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows compared with a codebook at once.
STRIP_ROWS = 2048


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Parts of the integers ``x``, lowest first, each of at most ``bits`` bits with its sign."""
    found = []
    while not found or x.any():
        rest = (x + (1 << (bits - 1))) >> bits
        found.append((x - (rest << bits)).astype(np.float64))
        x = rest
    return found


def exact_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` for 64-bit integers, by float64 products that are all exact.

    The true results must fit 64 bits.
    """
    bits = (55 - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    for i, x in enumerate(limbs(a, bits)):
        for j, y in enumerate(limbs(b, bits)):
            total += (x @ y.T).astype(np.int64) << (bits * (i + j))
    return total


def nearest(rows: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest of ``entries`` for each row, the first of equals, and the squared distance."""
    found, error = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    sizes = (entries**2).sum(axis=1)
    for at in range(0, len(rows), STRIP_ROWS):
        strip = rows[at : at + STRIP_ROWS]
        beyond = sizes - 2 * exact_products(strip, entries)
        best = beyond.argmin(axis=1)
        found[at : at + STRIP_ROWS] = best
        error[at : at + STRIP_ROWS] = beyond[np.arange(len(strip)), best] + (strip**2).sum(axis=1)
    return found, error


@dataclass(frozen=True)
class Codebooks:
    """``entries[part, number]`` are the integer components of one entry; ``scale`` turns floats into them."""

    entries: np.ndarray
    scale: float

    @property
    def length(self) -> int:
        """Components of a whole vector."""
        return self.entries.shape[0] * self.entries.shape[2]

    def parts_of(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``vectors`` are usable, and the integer parts of those: ``(part, row, component)``."""
        parts, _, size = self.entries.shape
        usable, whole = integers(vectors, self.length, self.scale)
        # No squared distance may leave the range of 64 bits.
        small = (np.abs(whole) < 2.0**30 / max(self.length, 1) ** 0.5).all(axis=1)
        usable[usable] = small
        return usable, whole[small].astype(np.int64).reshape(-1, parts, size).transpose(1, 0, 2)


def integers(vectors: pa.Array, length: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``vectors`` have ``length`` finite components, and ``floor(scale * x)`` of those, still as floats."""
    ends = vectors.offsets.to_numpy()
    usable = vectors.is_valid().to_numpy(zero_copy_only=False) & (np.diff(ends) == length)
    values = vectors.values.to_numpy(zero_copy_only=False).astype(np.float64)
    rows = values[ends[:-1][usable, None] + np.arange(length)]
    finite = np.isfinite(rows).all(axis=1)
    usable[usable] = finite
    return usable, np.floor(scale * rows[finite])


def train(
    df: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    parts: int = 4,
    entries: int = 256,
    rounds: int = 4,
    scale: float = 1024,
) -> Codebooks:
    """Codebooks for ``df``, learned from all of its usable vectors.

    They start as the vectors with the ``entries`` smallest ids and move
    ``rounds`` times to the floored mean of the parts nearest to them; an entry
    that is nearest to none stays.  Usable vectors have no null, infinite or NaN
    component, the length that most of those first vectors have, and components
    whose squared distances fit 64 bits.  Without any, the codebooks are empty.
    Each round reads ``df`` once and only sums reach Spark's driver.
    """
    vectors = df.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    largest = F.lit(2.0**30 / scale) / F.sqrt(F.size("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < largest))
    first = [r["vector"] for r in vectors.where(finite & (F.size("vector") > 0)).orderBy("id", "vector").limit(entries).collect()]
    if not first:
        return Codebooks(np.zeros((parts, 0, 0), np.int64), scale)
    length = Counter(map(len, first)).most_common(1)[0][0]
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    start = np.floor(scale * np.array([v for v in first if len(v) == length])).astype(np.int64)
    books = Codebooks(start.reshape(len(start), parts, -1).transpose(1, 0, 2).copy(), scale)
    for _ in range(rounds):
        books = _moved(df.select(F.col(vector).alias("vector")), books)
    return books


def _moved(vectors: DataFrame, books: Codebooks) -> Codebooks:
    """``books`` with each entry at the floored mean of the parts nearest to it."""
    parts, entries, size = books.entries.shape
    kind = pa.schema([("part", pa.int32()), ("entry", pa.int32()), ("count", pa.int64()), ("sums", pa.list_(pa.int64()))])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, entries), np.int64), np.zeros((parts, entries, size), np.int64)
        for batch in batches:
            for part, rows in enumerate(books.parts_of(batch.column(0))[1]):
                found, _ = nearest(rows, books.entries[part])
                order = np.argsort(found, kind="stable")
                used, starts = np.unique(found[order], return_index=True)
                if len(used):
                    sums[part, used] += np.add.reduceat(rows[order], starts)
                    counts[part] += np.bincount(found, minlength=entries)
        part, entry = np.nonzero(counts)
        yield pa.record_batch([pa.array(part, pa.int32()), pa.array(entry, pa.int32()), counts[part, entry], sums[part, entry].tolist()], schema=kind)

    found = vectors.mapInArrow(summed, "part int, entry int, count long, sums array<long>")
    totals = found.groupBy("part", "entry").agg(F.sum("count"), *(F.sum(F.col("sums")[i]) for i in range(size)))
    moved = books.entries.copy()
    for part, entry, count, *sums in totals.collect():
        moved[part, entry] = [s // count for s in sums]
    return Codebooks(moved, books.scale)


def encode(df: DataFrame, books: Codebooks, vector: str = "embedding", code: str = "code", error: str = "error") -> DataFrame:
    """``df`` with the entry numbers that stand for ``vector`` and the squared distance to them, in scaled integers.

    Both are null for unusable vectors (see ``train``).  Columns of these names
    are replaced.
    """
    parts = len(books.entries)

    @F.arrow_udf("struct<code:array<int>,error:long>")
    def encoded(vectors: pa.Array) -> pa.Array:
        if not books.length:
            return pa.nulls(len(vectors), pa.struct([("code", pa.list_(pa.int32())), ("error", pa.int64())]))
        usable, rows = books.parts_of(vectors)
        numbers, errors = np.zeros((len(vectors), parts), np.int32), np.zeros(len(vectors), np.int64)
        for part in range(parts):
            found, distance = nearest(rows[part], books.entries[part])
            numbers[usable, part] = found
            errors[usable] += distance
        ends = pa.array(np.arange(len(vectors) + 1) * parts, pa.int32())
        codes = pa.ListArray.from_arrays(ends, pa.array(numbers.ravel()), mask=pa.array(~usable))
        return pa.StructArray.from_arrays([codes, pa.array(errors, mask=~usable)], ["code", "error"])

    others = [c for c in df.columns if c not in (code, error)]
    rows = df.select(F.struct(*others).alias("row"), encoded(F.col(vector)).alias("found"))
    return rows.select(*(F.col("row")[c].alias(c) for c in others), F.col("found.code").alias(code), F.col("found.error").alias(error))


def decode(df: DataFrame, books: Codebooks, code: str = "code", vector: str = "embedding") -> DataFrame:
    """``df`` with the vector that the entry numbers in ``code`` stand for, in the middle of its integer steps."""
    parts = np.arange(len(books.entries))

    @F.arrow_udf("array<double>")
    def decoded(codes: pa.Array) -> pa.Array:
        found = [None if c is None else ((books.entries[parts, c].ravel() + 0.5) / books.scale).tolist() for c in codes.to_pylist()]
        return pa.array(found, pa.list_(pa.float64()))

    return df.withColumn(vector, decoded(F.col(code)))
